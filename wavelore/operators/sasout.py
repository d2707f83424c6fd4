"""Value labels from early DATA-step programs ("sasout" programs).

Early years ship no format library.  Their codes are documented in comments
right after each ``LABEL <var> = <description>`` statement, in two styles:

* a ``/* ... */`` block comment, after a quoted or unquoted description and
  an optional ``;``;
* a ``* ... ;`` comment statement on the line after ``description;``.

Inside a comment, pairs are ``<integer> = '<label>'`` found anywhere, so a
range ``1-30 = '...'`` yields the code ``-30`` and an apostrophe ends a
single-quoted label.  Codes lose leading zeros, empty labels are dropped and
the last pair for a code wins.  Per upper-cased variable the *first* comment
with pairs wins, every block comment ranking before every star comment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelore.functions.text import quoted_assignments, sql_literal

# A variable and its description: quoted, or up to a line end, ';' or '/'.
_DESCRIBED = r"""^\w+\s*=\s*('[^']*'|"[^"]*"|[^\n;/]*)"""

# What follows a description where a comment opens, and what closes the comment.
_STYLES = ((r"\s*;?\s*/[*]", "*/"), (r"\s*;\s*\n\s*[*]", ";"))


def _comments(text: str) -> str:
    """SQL text: the comments after LABEL statements as an array of ``struct(var, body)``.

    The program is cut at each LABEL that describes a variable.  Block
    comments come before star comments, each in document order.
    """
    statements = f"filter(split({text}, '(?i)label\\\\s+(?=\\\\w+\\\\s*=)'), (x, i) -> i > 0)"
    found = []
    for opening, closing in _STYLES:
        opened = f"regexp_extract(s, {sql_literal(_DESCRIBED + opening)}, 0)"
        rest = f"substr(s, length({opened}) + 1)"
        found.append(
            f"transform(filter({statements}, s -> {opened} != '' AND contains({rest}, '{closing}')), s -> named_struct("
            f"'var', upper(regexp_extract(s, '^\\\\w+', 0)), 'body', substring_index({rest}, '{closing}', 1)))"
        )
    return f"concat({', '.join(found)})"


_EMPTY_CODES = "cast(map() as map<string, string>)"
_EMPTY_VARS = "cast(map() as map<string, map<string, string>>)"


def _codes(body: str) -> str:
    """SQL text: the code map of one comment; the last pair for a code wins
    and pairs with empty labels or unreadable codes are skipped."""
    code = "cast(try_cast(regexp_extract(p.left, '(-?[0-9]+)\\\\s*$', 1) AS BIGINT) AS STRING)"
    entries = (
        f"filter(transform({quoted_assignments(body)}, p -> named_struct('code', {code}, 'label', p.label)), "
        f"e -> e.code IS NOT NULL AND e.label != '')"
    )
    return (
        f"aggregate({entries}, {_EMPTY_CODES}, "
        f"(acc, e) -> map_concat(map_filter(acc, (k, v) -> k != e.code), map(e.code, e.label)))"
    )


def sasout_labels(documents: DataFrame, key: tuple[str, ...] = ("year", "path")) -> DataFrame:
    """Code-to-label rows of every program: ``*key, var, value, label``.

    Each document is resolved within its own row: its comments (block
    comments first, then star comments, each in text order) are folded into
    one map per variable where the first comment with pairs wins, so no
    shuffle is needed however many documents there are.
    """
    per_comment = f"transform({_comments('text')}, c -> named_struct('var', c.var, 'codes', {_codes('c.body')}))"
    per_var = (
        f"aggregate({per_comment}, {_EMPTY_VARS}, (acc, c) -> CASE "
        f"WHEN size(c.codes) > 0 AND NOT map_contains_key(acc, c.var) THEN map_concat(acc, map(c.var, c.codes)) "
        f"ELSE acc END)"
    )
    by_var = documents.select(*key, F.explode(F.expr(per_var)).alias("var", "codes"))
    return by_var.select(*key, "var", F.explode("codes").alias("value", "label"))
