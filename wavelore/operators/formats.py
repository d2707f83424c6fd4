"""Value labels from SAS ``PROC FORMAT`` programs.

A program is a run of ``VALUE <name>`` blocks, each a list of
``<spec> = '<label>'`` pairs.  Parsing is two regex passes run by Spark on
every document at once: one splits the text into blocks, the next finds the
pairs inside each block.  The arrays keep program order, and folding them
in order applies the precedence rules inside each document's own row:

* within a block the last pair for a code wins;
* a later block with pairs replaces an earlier block of the same name
  entirely; a block without pairs gives nothing.

Known damage is reproduced on purpose: the words VALUE, RUN or QUIT inside a
label end the block there, and long ranges stay one unmatched key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelore.functions.codes import expand_code_spec
from wavelore.functions.text import quoted_assignments, sql_literal, strip_ws

# What may end the text before an equals sign: a quoted key, OTHER, a range or a list of integers.
_SPEC = r"""(?i)('[^']*'|"[^"]*"|other|-?\d+\s*-\s*-?\d+|-?\d+(?:\s*,\s*-?\d+)*)\s*$"""


def _blocks(text: str) -> str:
    """SQL text: the program cut at each word VALUE, as an array of ``struct(name, pairs)``.

    A block ends where RUN or QUIT follows.  Its pairs are the labels that a
    code spec precedes, as ``struct(spec, label)``.
    """
    parts = f"filter(split({text}, '(?i)\\\\bvalue\\\\b'), (x, i) -> i > 0)"
    body = "split(part, '(?i)\\\\b(run|quit)\\\\b')[0]"
    spec = f"regexp_extract(a.left, {sql_literal(_SPEC)}, 1)"
    pairs = f"transform({quoted_assignments(body)}, a -> named_struct('spec', {spec}, 'label', a.label))"
    name = "regexp_extract(part, '^\\\\s+([$]?\\\\w+)', 1)"
    return (
        f"filter(transform({parts}, part -> named_struct('name', {name}, "
        f"'pairs', filter({pairs}, p -> p.spec != ''))), b -> b.name != '')"
    )


def normalise_format_name(name):
    """Format names lose a leading ``$`` and are upper-cased."""
    return F.upper(F.regexp_replace(strip_ws(name), r"^\$+", ""))


def format_pairs(documents: DataFrame) -> DataFrame:
    """Every pair of every block, with positions.

    Input: ``year, path, text`` (extra columns are carried).  Output adds
    ``format, block_pos, pair_pos, spec, label``.
    """
    blocks = documents.select("*", F.posexplode(F.expr(_blocks("text"))).alias("block_pos", "_block")).drop("text")
    pairs = blocks.select("*", F.posexplode("_block.pairs").alias("pair_pos", "_pair"))
    return pairs.select(
        *[c for c in pairs.columns if not c.startswith("_")],
        normalise_format_name(F.col("_block.name")).alias("format"),
        F.col("_pair.spec").alias("spec"),
        F.col("_pair.label").alias("label"),
    )


def expand_code_specs(documents: DataFrame) -> DataFrame:
    """Every code spec of the programs with the lookup keys it stands for:
    ``year, format, spec, value``, distinct rows."""
    pairs = format_pairs(documents)
    return (
        pairs.select(
            F.col("year").cast("smallint").alias("year"),
            "format",
            "spec",
            F.explode(expand_code_spec(F.col("spec"))).alias("value"),
        )
        .distinct()
    )


def _block_codes(pairs) -> F.Column:
    """The code map of one block: every pair's spec expanded to its keys,
    the last pair for a key winning."""

    def entries(p):
        return F.transform(expand_code_spec(p["spec"]), lambda v: F.struct(v.alias("value"), p["label"].alias("label")))

    return F.aggregate(
        F.flatten(F.transform(pairs, entries)),
        F.expr("cast(map() as map<string, string>)"),
        lambda acc, e: F.map_concat(F.map_filter(acc, lambda k, v: k != e["value"]), F.create_map(e["value"], e["label"])),
    )


def format_labels(documents: DataFrame, key: tuple[str, ...] = ("year", "path")) -> DataFrame:
    """Code-to-label rows of every program: ``*key, format, value, label``.

    ``key`` identifies a document.  Each document is resolved within its own
    row: blocks are folded in program order into one code map per format,
    where a later block with pairs replaces an earlier one and, inside a
    block, the last pair for a code wins; no shuffle is needed.
    """
    per_block = F.transform(
        F.expr(_blocks("text")),
        lambda b: F.struct(normalise_format_name(b["name"]).alias("name"), _block_codes(b["pairs"]).alias("codes")),
    )
    start = F.expr("cast(map() as map<string, map<string, string>>)")
    per_format = F.aggregate(
        per_block,
        start,
        lambda acc, b: F.when(
            F.size(b["codes"]) > 0,
            F.map_concat(F.map_filter(acc, lambda k, v: k != b["name"]), F.create_map(b["name"], b["codes"])),
        ).otherwise(acc),
    )
    by_format = documents.select(*key, F.explode(per_format).alias("format", "codes"))
    return by_format.select(*key, "format", F.explode("codes").alias("value", "label"))
