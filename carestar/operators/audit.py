"""Load log: recording loads, reading watermarks and selecting incremental extract rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.columns import parse_date


def next_log_id(log: DataFrame) -> int:
    """The highest id in the log (0 for an empty log); one aggregated value."""
    return log.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).collect()[0]["m"]


def log_rows(log: DataFrame, loads: DataFrame, as_of: Column) -> DataFrame:
    """New log rows for ``loads`` (data_source, tablename, rows_copied, watermarkcolumnname).

    Ids continue after the log's highest id, in ascending (data_source, tablename) order.
    The numbering window has no partition, which is fine because a run logs one row per
    hospital and source table, a handful of rows.
    """
    base = next_log_id(log)
    order = Window.orderBy(F.col("data_source").asc_nulls_first(), F.col("tablename").asc_nulls_first())
    return loads.select(
        (F.lit(base) + F.row_number().over(order)).cast("long").alias("id"),
        "data_source",
        "tablename",
        F.col("rows_copied").cast("int").alias("numberofrowscopied"),
        "watermarkcolumnname",
        as_of.cast("timestamp").alias("loaddate"),
    )


def last_watermarks(log: DataFrame) -> DataFrame:
    """Per source and table: the last load time (NULL if none succeeded) and load count."""
    return log.groupBy("data_source", "tablename").agg(
        F.max("loaddate").alias("last_loaddate"),
        F.count("loaddate").alias("loads"),
    )


def read_incremental(
    extract: DataFrame,
    log: DataFrame,
    source: str,
    table: str,
    watermark_column: str,
    source_column: str = "datasource",
) -> DataFrame:
    """Rows of one source whose watermark date is on or after its last logged load date.

    The cut-off is the date part (UTC) of the greatest non-NULL load time of that source and
    table; a NULL or unreadable watermark keeps the row, and with no usable log row every
    row is returned. The cut-off is one aggregated value, applied as a literal filter.
    """
    last = (
        log.where((F.col("data_source") == F.lit(source)) & (F.col("tablename") == F.lit(table)))
        .agg(F.max(F.unix_seconds("loaddate")).alias("s"))
        .collect()[0]["s"]
    )
    rows = extract.where(F.col(source_column) == F.lit(source)) if source_column else extract
    if last is None:
        return rows
    cut = dt.date(1970, 1, 1) + dt.timedelta(days=last // 86400)
    wm = parse_date(watermark_column, trim=True)
    return rows.where(wm.isNull() | (wm >= F.lit(cut)))
