"""Column expressions for coded survey cells.

A coded cell is looked up in a codebook by its *code key*: the integer part of
the value written as text, or ``BLANK`` for a missing value.  The codebook
itself may hold keys that can never match a code key (long ranges such as
``65-99``, ``OTHER``, zero-padded ``01``); those rows are kept as documented
but simply never match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavelore.functions.text import STRIP_PATTERN

# Codes whose labels are nulled before labelling: the survey's "don't know",
# "refused" and "missing" codes at every field width, plus the key of a blank
# cell.  The rule is applied to every variable regardless of meaning.
SENTINEL_CODES: tuple[str, ...] = (
    "7", "77", "777", "7777", "77777",
    "9", "99", "999", "9999", "99999",
    "BLANK",
)

BLANK_KEY = "BLANK"

# Decimal numbers in text, written for a SQL string literal.
NUMBER_PATTERN = r"^\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*$"


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_number_sql(expr: str, is_text: bool) -> str:
    """The numeric reading of a cell: text is parsed as a number first, and
    NULL when it is none (``12d`` is not)."""
    if not is_text:
        return f"CAST({expr} AS DOUBLE)"
    return f"CASE WHEN {expr} RLIKE '{NUMBER_PATTERN}' THEN try_cast({expr} AS DOUBLE) END"


def code_key_sql(expr: str, is_text: bool = False) -> str:
    """SQL text of :func:`code_key` over the SQL expression ``expr``."""
    num = as_number_sql(expr, is_text)
    whole = f"coalesce(CAST(try_cast({num} AS BIGINT) AS STRING), format_number({num}, '0'))"
    return f"coalesce(CASE WHEN abs({num}) < CAST('Infinity' AS DOUBLE) THEN {whole} END, '{BLANK_KEY}')"


def code_key(name: str, is_text: bool = False) -> Column:
    """Codebook lookup key of the cells of column ``name``.

    NULL, NaN, infinities and text that is not a number give ``'BLANK'``.  Otherwise the
    number is truncated toward zero and written as integer text without
    leading zeros: 2.9 gives ``'2'``, -2.9 gives ``'-2'``, ``'007'`` gives ``'7'``.
    """
    return F.expr(code_key_sql(quoted(name), is_text))


def is_sentinel(key: Column, codes: tuple[str, ...] = SENTINEL_CODES) -> Column:
    """True where the upper-cased key is one of the sentinel codes."""
    return F.upper(key).isin(list(codes))


def narrow_sql(expr: str) -> str:
    """SQL text narrowing a double to float for storage; NaN becomes NULL."""
    return f"CASE WHEN NOT isnan({expr}) THEN CAST({expr} AS FLOAT) END"


def decimal_text_sql(expr: str) -> str:
    """SQL text writing a number with a decimal point and no exponent."""
    text = f"CAST({expr} AS STRING)"
    return f"CASE WHEN {text} LIKE '%E%' THEN format_number(CAST({text} AS DOUBLE), '0.0{'#' * 50}') ELSE {text} END"


def narrow_to_float(col: Column) -> Column:
    """Double narrowed to float for storage; NaN becomes NULL."""
    return F.when(~F.isnan(col), col.cast("float"))


def expand_code_spec(spec: Column, max_span: int = 20) -> Column:
    """Lookup keys one code spec of a format program stands for.

    * ``lo-hi`` with ``0 < hi - lo <= max_span`` gives every integer from lo
      to hi (``'-2--1'`` gives ``-2`` and ``-1``); any other range stays one
      key, inner spaces kept.
    * A spec with a comma that does not start with a single quote gives its
      trimmed comma-separated parts.
    * Anything else loses surrounding quotes: ``'01'`` gives ``01``.
    """
    range_re = r"^(-?\d+)\s*-\s*(-?\d+)$"
    lo = F.regexp_extract(spec, range_re, 1).try_cast("bigint")
    hi = F.regexp_extract(spec, range_re, 2).try_cast("bigint")
    is_range = spec.rlike(range_re)
    span = hi - lo
    short_range = is_range & (span > 0) & (span <= max_span)
    expanded = F.transform(F.sequence(lo, hi), lambda v: v.cast("string"))
    parts = F.transform(F.split(spec, ","), lambda p: F.regexp_replace(p, STRIP_PATTERN, ""))
    unquoted = F.regexp_replace(spec, r"""^['"]+|['"]+$""", "")
    return (
        F.when(short_range, expanded)
        .when(is_range, F.array(spec))
        .when(spec.contains(",") & ~spec.startswith("'"), parts)
        .otherwise(F.array(unquoted))
    )
