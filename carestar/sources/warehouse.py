"""Catalog tables backed by versioned Parquet folders.

Every write of a table goes to a fresh folder; the table is then pointed at that folder in
one catalog operation (``ALTER TABLE ... SET LOCATION``). Readers therefore see either the
old or the new version, never a half-written one, a table can be rebuilt from itself (the
old folder is still there while the new one is written), and a job that dies mid-write
leaves only an orphan folder that the next run ignores. Re-reading the published table
after each write also cuts the lineage, so iterative loads keep small plans.

The warehouse root should be shared storage on a cluster (the session's
``spark.checkpoint.dir`` is used by default; see :func:`work_root`).
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold", "audit")
# session setting naming the bucket count of key-bucketed history tables
BUCKETS_CONF = "spark.carestar.history.buckets"


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints: the session's checkpoint folder.

    Uses ``spark.checkpoint.dir`` when the cluster names one. Only when it is unset (a local
    test session) a private temporary folder is created and registered as the checkpoint
    folder, so that ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    local = tempfile.mkdtemp(prefix="carestar-")
    sc.setCheckpointDir(local)
    return local


def cast_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in its order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class Warehouse:
    """Namespaces ``bronze``, ``silver``, ``gold`` and ``audit`` under one root folder.

    ``prefix`` is prepended to every namespace, so that independent runs can share one
    session catalog without seeing each other's tables.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    buckets: int = 0

    def __post_init__(self) -> None:
        if not self.buckets:
            # bucket count of key-bucketed tables, fixed when a table is created: the
            # session's setting for it, else its shuffle partition count
            conf = self.spark.conf
            self.buckets = int(conf.get(BUCKETS_CONF, None) or conf.get("spark.sql.shuffle.partitions", "200"))

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """A new, empty warehouse under the session's shared work folder."""
        tag = uuid.uuid4().hex[:12]
        return cls(spark, f"{work_root(spark)}/carestar/{purpose}-{tag}", f"w{tag}_")

    # names and namespaces
    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def ensure_schema(self, layer: str, comment: str | None = None) -> None:
        db = self.database(layer)
        note = f" COMMENT '{comment}'" if comment else ""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {db}{note} LOCATION '{self.path(layer)}'"
        )

    def ensure_all_schemas(self) -> None:
        for layer in LAYERS:
            self.ensure_schema(layer)

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def _version_path(self, layer: str, table: str) -> str:
        return self.path(layer, table, f"v-{uuid.uuid4().hex}")

    # reads
    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    # writes
    def ensure_table(
        self, layer: str, table: str, schema: StructType, bucket_key: str | None = None
    ) -> DataFrame:
        """Create an empty typed table if it does not exist yet; return the table.

        With ``bucket_key`` the table is bucketed by that column into ``self.buckets``
        buckets, so joins on the key read it already partitioned (no shuffle of its side).
        """
        self.ensure_schema(layer)
        if not self.exists(layer, table):
            path = self._version_path(layer, table)
            self.spark.createDataFrame([], schema).write.parquet(path)
            if bucket_key:
                cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
                self.spark.sql(
                    f"CREATE TABLE {self.name(layer, table)} ({cols}) USING parquet "
                    f"CLUSTERED BY (`{bucket_key}`) INTO {self.buckets} BUCKETS LOCATION '{path}'"
                )
            else:
                self.spark.catalog.createTable(
                    self.name(layer, table), path=path, source="parquet", schema=schema
                )
        return self.read(layer, table)

    def publish(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        schema: StructType | None = None,
        bucket_key: str | None = None,
    ) -> DataFrame:
        """Replace the table with ``df`` in one atomic step; return the published table.

        With ``schema`` the rows are cast to it by name (a full refresh that keeps the
        table's schema); without it the table takes ``df``'s schema. With ``bucket_key``
        the new version is written bucketed (the table must have been created bucketed
        by :meth:`ensure_table`); rows that arrive partitioned by the key, as a join on
        it leaves them, are written as one file per bucket per task.
        """
        self.ensure_schema(layer)
        rows = cast_to(df, schema) if schema is not None else df
        path = self._version_path(layer, table)
        if bucket_key:
            stage = self.name(layer, f"{table}__v{uuid.uuid4().hex[:12]}")
            rows.write.bucketBy(self.buckets, bucket_key).option("path", path).format("parquet").saveAsTable(stage)
            # the staging entry only names the written folder; dropping it keeps the files
            self.spark.sql(f"DROP TABLE {stage}")
        else:
            rows.write.parquet(path)
        name = self.name(layer, table)
        if self.exists(layer, table):
            old = [f.simpleString() for f in self.spark.table(name).schema.fields]
            new = [f.simpleString() for f in rows.schema.fields]
            if schema is None and old != new and new[: len(old)] == old:
                # the new version only adds columns: widen the table first (old files read
                # them as NULL), then swap, so readers never miss the table
                added = ", ".join(
                    f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[len(old):]
                )
                self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({added})")
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(name)
            elif schema is None and old != new:
                self.spark.sql(f"DROP TABLE {name}")
                self.spark.catalog.createTable(name, path=path, source="parquet")
            else:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(name)
        else:
            self.spark.catalog.createTable(name, path=path, source="parquet")
        return self.read(layer, table)

    def drop(self, layer: str, table: str) -> None:
        """Take a table out of the catalog."""
        self.spark.sql(f"DROP TABLE {self.name(layer, table)}")

    def set_property(self, layer: str, table: str, key: str, value: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(layer, table)} SET TBLPROPERTIES ('{key}' = '{value}')")

    def get_property(self, layer: str, table: str, key: str) -> str | None:
        """A table property, or None when the table does not carry it."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(layer, table)}").collect()
        for r in rows:
            if r[0] == key:
                return r[1]
        return None

    def replace_keeping_schema(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Full refresh of an existing table: rows are cast to its current schema."""
        return self.publish(layer, table, df, self.read(layer, table).schema)

    def publish_unless_empty(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Replace the table, but keep the old rows when ``df`` has none."""
        if df.isEmpty() and self.exists(layer, table):
            return self.read(layer, table)
        return self.publish(layer, table, df)

    def publish_evolving(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Replace the rows and merge the schema: new columns are added, missing ones NULL."""
        if self.exists(layer, table):
            old = self.read(layer, table).schema
            df = self.spark.createDataFrame([], old).unionByName(df, allowMissingColumns=True)
        return self.publish(layer, table, df)

    def append(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Append rows matched to the table's columns by name."""
        name = self.name(layer, table)
        schema = self.read(layer, table).schema
        cast_to(df, schema).write.insertInto(name)
        self.spark.catalog.refreshTable(name)
        return self.read(layer, table)
