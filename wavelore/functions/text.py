"""Text helpers expressed as Spark column expressions.

Codebook programs and layout pages were written for tools whose notion of
"whitespace" and "integer text" is broader than Spark's ``trim`` and ``cast``.
These helpers pin those notions down once so every parser agrees.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace when trimming: Unicode white space (the
# ``(?U)\s`` class) plus the ASCII information separators 0x1C-0x1F, which
# scripting languages also strip.
_WS = r"[\s\x{1c}-\x{1f}]"
STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace, tabs and newlines included.

    Spark's ``trim`` removes only the space character, so a label followed by
    a newline would keep it.
    """
    return F.regexp_replace(col, STRIP_PATTERN, "")


def lenient_int(col: Column) -> Column:
    """Integer from text such as ``' 1,234 '``; NULL when it is not an integer.

    Thousands separators are dropped and surrounding whitespace ignored.
    Decimal text (``'1.5'``) and words (``'N/A'``) give NULL.
    """
    return F.regexp_replace(strip_ws(col), ",", "").try_cast("int")


def last_path_segment(col: Column) -> Column:
    """File name at the end of a URL path or file path, case kept."""
    return F.substring_index(col, "/", -1)


def quoted_assignments(text: str) -> str:
    """SQL text: every ``= 'label'`` or ``= "label"`` in document order, as an array of
    ``struct(left, label)`` with what stands before the equals sign and the trimmed label."""
    pattern = sql_literal(r"""([^=]*)=\s*("[^"]*"|'[^']*')""")
    return (
        f"transform(arrays_zip(regexp_extract_all({text}, {pattern}, 1), regexp_extract_all({text}, {pattern}, 2)), "
        f"a -> named_struct('left', a['0'], 'label', "
        f"regexp_replace(substr(a['1'], 2, length(a['1']) - 2), {sql_literal(STRIP_PATTERN)}, '')))"
    )


def sql_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
