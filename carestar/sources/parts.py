"""Tables put together from parts, each written once.

A part becomes visible, or gives way to another, only when the table's view is replaced, which
is one step in the catalog. The same step records what the table now reflects, so a run that
stops at any point leaves the table as it was, and a repeated one knows what is done.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carestar.operators.history import HistorySpec
from carestar.sources.warehouse import Warehouse

PART = "part"
PARTS_PROPERTY = "carestar.parts"
# names of parts that hold all current rows begin with this
WHOLE = "whole-"
# a history table gets such a part again after so many parts, so that few files make up its current rows
PARTS_PER_WHOLE = 16


class PartedTable:
    """`layer.table` as a view over a store of parts.

    With ``history`` a part holds the versions that one extract closed and those that it inserted.
    A version counts as current until a later part closes it. Now and then a part holds all current
    rows instead, and earlier parts count only with what they closed. Parts are bucketed by the
    history's key, so that joins on it do not shuffle them.
    """

    def __init__(self, wh: Warehouse, layer: str, table: str, schema: StructType, history: HistorySpec | None = None) -> None:
        self.wh, self.layer, self.table, self.history = wh, layer, table, history
        self.store, self.columns = f"{table}__{PART}s", schema.fieldNames()
        wh.ensure_schema(layer)
        if not wh.exists(layer, self.store):
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            split = f", `{history.current_col}`" if history else ""
            buckets = f"CLUSTERED BY (`{history.key}`) INTO {wh.buckets} BUCKETS" if history else ""
            wh.spark.sql(
                f"CREATE TABLE {wh.name(layer, self.store)} ({ddl}, {PART} string) USING parquet "
                f"PARTITIONED BY ({PART}{split}) {buckets} LOCATION '{wh.path(layer, self.store)}'"
            )
        else:
            self._widen(schema)
        if not wh.exists(layer, table):
            self.publish([], {})

    def _widen(self, schema: StructType) -> None:
        """Add the columns that the store lacks, and keep those that the schema lacks."""
        stored = [c for c in self.wh.read(self.layer, self.store).columns if c != PART]
        known = {c.lower() for c in stored}
        new = [f for f in schema.fields if f.name.lower() not in known]
        if new:
            added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            self.wh.spark.sql(f"ALTER TABLE {self.wh.name(self.layer, self.store)} ADD COLUMNS ({added})")
        if not self.history:
            self.columns = [*stored, *(f.name for f in new)]

    def read(self) -> DataFrame:
        """The table as last published."""
        return self.wh.read(self.layer, self.table)

    def parts(self) -> list[str]:
        """The published parts, oldest first."""
        return [p for p in (self.get(PARTS_PROPERTY) or "").split(",") if p]

    def get(self, key: str) -> str | None:
        """A property that was published with the table."""
        return self.wh.get_property(self.layer, self.table, key)

    def select(self, parts: list[str]) -> DataFrame:
        """The rows of the table if it consisted of these parts."""
        return self.wh.spark.sql(self._query(parts))

    def current(self, parts: list[str]) -> DataFrame:
        """The current rows of a history table if it consisted of these parts."""
        return self.wh.spark.sql(self._current(parts))

    def whole_due(self, parts: list[str]) -> bool:
        """Whether the part after these should hold all current rows."""
        return not any(p.startswith(WHOLE) for p in parts[1 - PARTS_PER_WHOLE :])

    def write(self, rows: DataFrame, whole: bool = False) -> str:
        """Store rows, matched by name, as a part that is not visible yet; columns they lack are NULL.

        ``whole``: they hold all current rows of a history table, not only changes.
        """
        part, there = f"{WHOLE if whole else 'p-'}{uuid.uuid4().hex}", {c.lower() for c in rows.columns}
        store = self.wh.read(self.layer, self.store).schema
        values = {PART: F.lit(part)}
        rows.select(
            [values.get(f.name, F.col(f.name) if f.name.lower() in there else F.lit(None)).cast(f.dataType).alias(f.name) for f in store.fields]
        ).write.insertInto(self.wh.name(self.layer, self.store))
        self.wh.spark.catalog.refreshTable(self.wh.name(self.layer, self.store))
        return part

    def publish(self, parts: list[str], properties: dict[str, str]) -> DataFrame:
        """Let the table consist of these parts, oldest first; properties are replaced with it."""
        listed = ", ".join(f"'{k}' = '{v}'" for k, v in {**properties, PARTS_PROPERTY: ",".join(parts)}.items())
        self.wh.spark.sql(
            f"CREATE OR REPLACE VIEW {self.wh.name(self.layer, self.table)} TBLPROPERTIES ({listed}) AS {self._query(parts)}"
        )
        return self.read()

    def _rows(self, parts: list[str], condition: str = "true", closed_in: list[str] | None = None) -> str:
        """Rows of parts that meet a condition, without versions that other parts close."""
        store, columns = self.wh.name(self.layer, self.store), ", ".join(f"`{c}`" for c in self.columns)
        listed = f"{PART} IN ({', '.join(map(repr, parts))})" if parts else "false"
        without = ""
        if closed_in:
            h = self.history
            closed = f"SELECT `{h.key}` AS closed_key, `{h.modified_col}` AS closed_at FROM {store} WHERE {PART} IN ({', '.join(map(repr, closed_in))}) AND NOT `{h.current_col}`"
            without = f"LEFT ANTI JOIN ({closed}) ON `{h.key}` = closed_key AND `{h.inserted_col}` < closed_at"
        return f"SELECT {columns} FROM {store} {without} WHERE {listed} AND {condition}"

    def _current(self, parts: list[str]) -> str:
        start = max((i for i, p in enumerate(parts) if p.startswith(WHOLE)), default=0)
        return self._rows(parts[start:], f"`{self.history.current_col}`", closed_in=parts[start + 1 :])

    def _query(self, parts: list[str]) -> str:
        if not self.history or len(parts) < 2:
            return self._rows(parts)
        return f"{self._current(parts)} UNION ALL {self._rows(parts, f'NOT `{self.history.current_col}`')}"
