"""File I/O: CSV and JSON landing and Parquet copies.

CSV is read by its headers with every column a string; nothing is inferred from values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landed source table, stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


#: How text stands in CSV: quotes doubled within quotes, backslashes for themselves, empty text for NULL.
CSV = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """CSV files with the same header; every column is a nullable string.

    Values may hold commas, doubled quotes, backslashes and line breaks. Files whose headers
    differ raise instead of misaligning silently.
    """
    return spark.read.options(**CSV).option("enforceSchema", False).csv(path)


def read_csv_files(spark: SparkSession, folder: str, path_column: str) -> DataFrame:
    """All CSV files below a folder, whatever columns each has and in whatever order.

    A first pass takes the header line of every file. Files with the same one are read
    together, and the groups put together by column name; a column that a file lacks is NULL.
    ``path_column`` holds the file's path below the folder.
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(folder)
    numbered = lines.where("_metadata.file_block_start = 0").select(path.alias("path"), "value", F.monotonically_increasing_id().alias("at"))
    starts = numbered.groupBy("path").agg(F.min_by("value", "at").alias("header"))
    groups = starts.groupBy("header").agg(F.collect_list("path").alias("paths")).orderBy("header").collect()
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath()
    below = F.substring_index(path, f"{root.rstrip('/')}/", -1)
    frames = [read_csv(spark, group.paths).withColumn(path_column, below) for group in groups]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Landed JSON documents (one per line) read with an explicit schema, never inferred."""
    return spark.read.schema(schema).json(path)


def land_parquet(df: DataFrame, path: str) -> None:
    """Write a bronze Parquet copy, replacing whatever the folder held."""
    df.write.mode("overwrite").parquet(path)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a frame to SQL under ``name`` for this session; returns the frame."""
    df.createOrReplaceTempView(name)
    return df
