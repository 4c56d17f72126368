"""Structured Streaming versions of the landing and silver jobs.

Feeds arrive as files in a landing folder. Each stream keeps its progress in a checkpoint
folder, so a restart resumes after the last committed micro-batch: files are neither
skipped nor read twice. Sinks are either Spark's exactly-once file sink (append) or a
``foreachBatch`` writer whose effect is idempotent per batch (the history load applies only
what the table does not reflect yet, and the running counts are replaced whole), so a batch
replayed after a failure changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carestar.plans import silver, specs
from carestar.plans.bronze import claims_table, tag_claims
from carestar.sources.warehouse import Warehouse

# published with the claims table: the stream and the number of the last batch that it holds
BATCH_PROPERTY = "carestar.last_batch"


def _files(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def ingest_claims(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    wh: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Tag claim files and append them to the bronze claims table as they land.

    Runs until every file present has been processed (``availableNow``), then returns the
    table. A batch becomes visible together with its number; one that a restart repeats is
    recognised by it and left out, so every file is in the table exactly once. Columns that
    the table lacks are added.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def append(batch: DataFrame, number: int) -> None:
        table = claims_table(wh, batch)
        owner, _, last = (table.get(BATCH_PROPERTY) or "").partition("-")
        if owner != stream or int(last) < number:
            table.publish([*table.parts(), table.write(batch)], {BATCH_PROPERTY: f"{stream}-{number}"})

    query = (
        tag_claims(_files(spark, landing, schema, files_per_batch))
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return wh.read("bronze", "claims_data")


def stream_transactions_history(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    wh: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply transaction extracts to silver history as their files land.

    A micro-batch is applied from its own rows. Where the stream runs after every extract, all
    files of the extract make one batch and one write, however many they are; where several
    extracts wait, one file per extract and ``files_per_batch`` of 1 do the same. Only where a batch brings rows
    of an extract that was applied before, or of an older one, are that extract and those after
    it read again from the landing folder, so the table ends as if all had come whole and on
    time. A batch replayed after a stop changes nothing.
    """

    def apply(batch: DataFrame, _number: int) -> None:
        days = silver.extract_dates(batch)
        if days and any(day >= days[0] for day in silver.applied_rows(wh, "transactions")):
            batch = spark.read.schema(schema).parquet(landing).where(F.col("extract_date") >= F.lit(days[0]))
        silver.silver_transactions(wh, batch)

    query = (
        _files(spark, landing, schema, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return silver.history_table(wh, "transactions", specs.TRANSACTIONS_DDL, specs.TRANSACTIONS_HISTORY).read()


def stream_daily_quarantine_counts(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    wh: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running incoming and quarantined row counts per hospital and service day.

    No watermark: late rows for an old day still update that day's counts. The state is
    one row per hospital and day. Every batch replaces the result table with the complete
    counts, which makes a replayed batch harmless.
    """
    from carestar.functions.columns import parse_date

    rows = _files(spark, landing, schema, files_per_batch).select(
        "datasource",
        parse_date("ServiceDate").alias("service_day"),
        specs.transaction_quarantined().alias("_q"),
    ).where(F.col("service_day").isNotNull())
    counts = rows.groupBy("datasource", "service_day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_q")).alias("quarantined")
    )

    def publish(batch: DataFrame, _epoch: int) -> None:
        wh.publish("silver", "daily_quarantine_counts", batch)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return wh.read("silver", "daily_quarantine_counts")


def stream_encounter_dedup(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Pass each distinct encounter row once, with the first extract that carried it.

    Extract files are read one per micro-batch in landing order, so the first copy seen
    of a row is from its earliest extract. Where the stream runs after every extract,
    ``files_per_batch`` may be None: all files of the extract are then read together. The
    de-duplication state keeps one entry per distinct row.
    """
    stream = _files(spark, landing, schema, files_per_batch)
    cols = [c for c in stream.columns if c != "extract_date"]
    query = (
        stream.dropDuplicates(cols)
        .withColumnRenamed("extract_date", "first_extract")
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table_path)
