"""Respondent deliveries as streams.

Deliveries land as Parquet files in a folder.  Structured Streaming picks up
new files and labels each micro-batch with the same code table and projection
as the batch jobs (a stream-static join).

* ``ingest_stream`` adds the labelled rows to their years in the wave store.
* ``monitor_prevalence`` keeps running per-year counts in the state store and
  writes the small result table after every batch.

A stop between writing a batch and committing it makes Spark repeat the batch
with the same number and rows.  Both jobs read only the last copy of a batch, so
every delivered row counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelore.functions.stats import rounded_percent
from wavelore.operators.analysis import DEFAULT_LABELS, DEFAULT_VARIABLE, in_label_set, label_of
from wavelore.operators.labelling import label_frame
from wavelore.plans.build import store_rows, stored_unified
from wavelore.plans.store import batch_years, new_version, read_written, versioned, write_parquet
from wavelore.sources.tables import YEAR_COLUMN
from wavelore.survey import Survey

STREAM_WAVES = "stream_waves"
MONITOR = "prevalence_monitor"
CHECKPOINTS = "_checkpoints"

#: Input of one micro-batch, 64 GiB.
BATCH_BYTES = 64 << 30


def delivery_stream(survey: Survey, source: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Deliveries shaped like wave table ``table`` arriving in ``source``, a
    folder or a path pattern."""
    schema = survey.tables.waves[table].schema
    return survey.spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(source)


def label_delivery(survey: Survey, rows: DataFrame, table: str) -> DataFrame:
    """Label and conform delivered rows, with the columns of the years that they
    hold.  A year without a list of variables keeps all of the table's."""
    years = [int(r[0]) for r in rows.where(F.col(YEAR_COLUMN).isNotNull()).select(YEAR_COLUMN).distinct().collect()]
    types = survey.table_types[table]
    columns = dict.fromkeys(survey.unified_columns(set(years)) or ["YEAR"])
    if not all(y in survey.year_variables for y in years):
        columns |= dict.fromkeys(types)
    listed = [y for y in years if y in survey.year_variables]
    text_vars = {v for v, is_text in types.items() if is_text}
    return label_frame(survey, rows, table, list(columns), text_vars, listed if len(listed) == len(years) else [])


def ingest_stream(
    survey: Survey, source: str, store: str, table: str = "dual_waves", batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Label deliveries and add them to their years in the store; runs until the
    deliveries present now are processed, then returns all stored rows that
    arrived by stream.  Deliveries may bring years that were not there before."""
    query = (
        delivery_stream(survey, source, table, batch_bytes)
        .writeStream.foreachBatch(
            lambda rows, number: store_rows(label_delivery(survey, rows, table), store, f"{STREAM_WAVES}/{number}")
        )
        .option("checkpointLocation", f"{store.rstrip('/')}/{CHECKPOINTS}/{STREAM_WAVES}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    years = batch_years(survey.spark, store, STREAM_WAVES)
    if not years:
        return survey.spark.createDataFrame([], "YEAR smallint")
    return stored_unified(survey.spark, store, years)


def monitor_prevalence(
    survey: Survey,
    source: str,
    store: str,
    table: str = "dual_waves",
    batch_bytes: int = BATCH_BYTES,
    variable: str = DEFAULT_VARIABLE,
    labels: Sequence[str] = DEFAULT_LABELS,
    ignore_case: bool = False,
) -> DataFrame:
    """Keep the yearly share of ``labels`` among labelled answers current as
    deliveries arrive; returns ``YEAR, pct`` after the deliveries present
    now are processed."""
    lbl = label_of(variable)
    stream = delivery_stream(survey, source, table, batch_bytes)
    labelled = label_frame(survey, stream, table, ["YEAR", lbl], set())
    counts = (
        labelled.where(F.col(lbl).isNotNull())
        .groupBy("YEAR")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(in_label_set(F.col(lbl), labels, ignore_case)).alias("hits"))
    )
    target = f"{store.rstrip('/')}/{MONITOR}"

    def publish(batch: DataFrame, number: int) -> None:
        # each batch holds the whole current result
        copy = F.struct(F.lit(number).cast("bigint").alias("batch"), F.lit(new_version()).alias("version"))
        write_parquet(batch.withColumn("copy", copy).coalesce(1), versioned(store, MONITOR))

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{store.rstrip('/')}/{CHECKPOINTS}/{MONITOR}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = "YEAR smallint, n bigint, hits bigint, copy struct<batch: bigint, version: string>"
    published = read_written(survey.spark, f"{store.rstrip('/')}/{MONITOR}/*", schema)
    last = published.agg(F.max("copy").alias("copy"))
    return (
        published.join(F.broadcast(last), "copy")
        .select("YEAR", rounded_percent(F.col("hits"), F.col("n")).alias("pct"))
        .orderBy("YEAR")
    )
