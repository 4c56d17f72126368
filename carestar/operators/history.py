"""Type 2 history (SCD2) and in-place upserts as joins.

``apply_batch`` applies one extract to a history table with a single full outer join of
the table's current rows against the extract's winning row per key, and emits one or two
rows per key with ``inline``: untouched, closed-and-replaced, or inserted. Closed rows never
change and are carried through without joining. Rows whose key is NULL cannot be matched
by key; they are inserted only when no current row equals them on every column, which is
a left anti join on null-safe equality (an equi-join, so it hashes instead of looping).

Duplicates within an extract are resolved before the join by one aggregation per key that
takes the maximum of a struct (ordering columns first, then the row as text); Spark
combines it map-side, so a hot key is pre-reduced before the shuffle. The join output is
expanded by a one- or two-element action code and each column picked by a small CASE,
which keeps the generated code compact for wide tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HistorySpec:
    """How one entity keeps history.

    ``columns`` are the non-bookkeeping columns in table order; ``tracked`` the ones
    whose change makes a new version; ``order_by`` the columns that pick the winner among
    differing rows of one key in one extract (greatest first), after which the whole row
    compared as text decides.
    """

    key: str
    columns: tuple[str, ...]
    tracked: tuple[str, ...]
    current_col: str = "is_current"
    inserted_col: str = "inserted_date"
    modified_col: str = "modified_date"
    order_by: tuple[str, ...] = field(default_factory=tuple)
    null_safe: bool = True

    @property
    def bookkeeping(self) -> tuple[str, str, str]:
        return (self.inserted_col, self.modified_col, self.current_col)

    @property
    def table_columns(self) -> tuple[str, ...]:
        return (*self.columns, self.inserted_col, self.modified_col, self.current_col)


def _and_all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def _or_all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def latest_per_key(batch: DataFrame, spec: HistorySpec) -> DataFrame:
    """One row per non-NULL key: greatest ``order_by`` values, then greatest row as text.

    Identical rows collapse to one. Implemented as ``max(struct)`` per key, an aggregation
    with a map-side partial step. Strings, dates (``yyyy-mm-dd``) and booleans already
    order like their text, so only numeric columns are compared through their text form;
    their typed values ride along after the comparison fields.
    """
    cols = list(spec.columns)
    types = dict((f.name, f.dataType.typeName()) for f in batch.schema.fields)
    textual = {"string", "date", "boolean"}
    numeric = [c for c in cols if types[c] not in textual]
    ranking = [F.col(c) for c in spec.order_by] + [
        F.col(c) if types[c] in textual else F.col(c).cast("string") for c in cols
    ]
    names = [f"_o{i}" for i in range(len(ranking))]
    packed = F.struct(
        *[r.alias(n) for r, n in zip(ranking, names)],
        *[F.col(c).alias(f"_v_{c}") for c in numeric],
    )
    best = (
        batch.where(F.col(spec.key).isNotNull())
        .groupBy(spec.key)
        .agg(F.max(packed).alias("_best"))
    )
    offset = len(spec.order_by)
    out = []
    for i, c in enumerate(cols):
        if c == spec.key:
            # the grouping column itself, so the result stays partitioned by the key
            out.append(F.col(spec.key))
            continue
        src = f"_best._v_{c}" if c in numeric else f"_best._o{offset + i}"
        out.append(F.col(src).alias(c))
    return best.select(*out)


def _differs(t: str, s: str, cols: tuple[str, ...], null_safe: bool) -> Column:
    if null_safe:
        return _or_all([~F.col(f"{t}.{c}").eqNullSafe(F.col(f"{s}.{c}")) for c in cols])
    return _or_all([F.coalesce(F.col(f"{t}.{c}") != F.col(f"{s}.{c}"), F.lit(False)) for c in cols])


def _differs_flat(cols: tuple[str, ...], null_safe: bool) -> Column:
    if null_safe:
        return _or_all([~F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}")) for c in cols])
    return _or_all([F.coalesce(F.col(f"t_{c}") != F.col(f"s_{c}"), F.lit(False)) for c in cols])


def _new_keyless_rows(stored: DataFrame, batch: DataFrame, spec: HistorySpec, as_of: Column) -> DataFrame:
    """Distinct batch rows without a key that equal no row of ``stored``, as current rows."""
    cols = list(spec.columns)
    rows = batch.where(F.col(spec.key).isNull()).select(cols).distinct()
    same = _and_all([F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in cols])
    return rows.alias("s").join(stored.alias("t"), same, "left_anti").select(
        *cols,
        as_of.alias(spec.inserted_col),
        as_of.alias(spec.modified_col),
        F.lit(True).alias(spec.current_col),
    )


def _merged(current: DataFrame, batch: DataFrame, spec: HistorySpec, as_of: Column, untouched: bool) -> DataFrame:
    """Current rows with a key joined once with the extract's: closed and new versions, and those left alone on demand."""
    cols = list(spec.columns)
    ins, mod, cur = spec.bookkeeping
    # one row per key from each side, columns prefixed, joined once
    keyed_cur = current.where(F.col(spec.key).isNotNull()).select(
        F.col(spec.key).alias("_k"), F.lit(True).alias("_t"),
        *[F.col(c).alias(f"t_{c}") for c in spec.table_columns],
    )
    keyed_src = latest_per_key(batch, spec).select(
        F.col(spec.key).alias("_k"), F.lit(True).alias("_s"), *[F.col(c).alias(f"s_{c}") for c in cols]
    )
    joined = keyed_cur.join(keyed_src, "_k", "full_outer" if untouched else "right_outer")

    # action per output row: 0 keep the current row, 1 close it, 2 insert the source row
    keep = F.array(F.lit(0)) if untouched else F.array().cast("array<int>")
    actions = (
        F.when(F.col("_s").isNull(), keep)
        .when(F.col("_t").isNull(), F.array(F.lit(2)))
        .when(_differs_flat(spec.tracked, spec.null_safe), F.array(F.lit(1), F.lit(2)))
        .otherwise(keep)
    )
    act = F.col("_a")
    return joined.select("*", F.explode(actions).alias("_a")).select(
        *[F.when(act == 2, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in cols],
        F.when(act == 2, as_of).otherwise(F.col(f"t_{ins}")).alias(ins),
        F.when(act == 0, F.col(f"t_{mod}")).otherwise(as_of).alias(mod),
        F.when(act == 0, F.col(f"t_{cur}")).otherwise(act == 2).alias(cur),
    )


def changed_versions(current: DataFrame, batch: DataFrame, spec: HistorySpec, as_of: Column) -> DataFrame:
    """Only what one extract changes: the versions that it closes, as closed, and those that it inserts.

    ``current`` are the current rows of the table. With the rest of the table these rows are
    what :func:`apply_batch` returns.
    """
    as_of = as_of.cast(current.schema[spec.inserted_col].dataType)
    fresh = _new_keyless_rows(current.where(F.col(spec.key).isNull()), batch, spec, as_of)
    return _merged(current, batch, spec, as_of, untouched=False).unionByName(fresh)


def apply_batch(
    table: DataFrame,
    batch: DataFrame,
    spec: HistorySpec,
    as_of: Column,
) -> DataFrame:
    """The history table after applying one extract at ``as_of`` (SCD type 2).

    ``table`` holds ``spec.table_columns``; ``batch`` holds ``spec.columns``.
    Per key: no current row -> insert as current with both stamps ``as_of``; current row
    with equal tracked values -> untouched; differing -> close the current row (flag false,
    modified stamp ``as_of``) and insert the new one; key absent from the batch -> untouched.
    """
    as_of = as_of.cast(table.schema[spec.inserted_col].dataType)
    closed = table.where(~F.col(spec.current_col))
    current = table.where(F.col(spec.current_col))
    merged = _merged(current, batch, spec, as_of, untouched=True)
    null_cur = current.where(F.col(spec.key).isNull())
    fresh = _new_keyless_rows(null_cur, batch, spec, as_of)
    order = list(spec.table_columns)
    return (
        closed.select(order)
        .unionByName(merged.select(order))
        .unionByName(null_cur.select(order))
        .unionByName(fresh.select(order))
    )


def initial_load(batch: DataFrame, spec: HistorySpec, as_of: Column, stamp_type) -> DataFrame:
    """The history table made from a first extract: every winning row is a current version.

    Equal to :func:`apply_batch` against an empty table, without the join.
    """
    cols = list(spec.columns)
    as_of = as_of.cast(stamp_type)
    rows = latest_per_key(batch, spec).unionByName(
        batch.where(F.col(spec.key).isNull()).select(cols).distinct()
    )
    return rows.select(
        *cols,
        as_of.alias(spec.inserted_col),
        as_of.alias(spec.modified_col),
        F.lit(True).alias(spec.current_col),
    )


def expire_changed(table: DataFrame, batch: DataFrame, spec: HistorySpec, as_of: Column) -> DataFrame:
    """Only the expire half: close current rows whose tracked values changed; insert nothing."""
    order = list(spec.table_columns)
    stamp_type = table.schema[spec.inserted_col].dataType
    as_of = as_of.cast(stamp_type)
    src = latest_per_key(batch, spec).select(
        F.col(spec.key).alias("_k"), F.struct(*[F.col(c) for c in spec.columns]).alias("s")
    )
    cur = table.where(F.col(spec.current_col) & F.col(spec.key).isNotNull())
    rest = table.where(~F.col(spec.current_col) | F.col(spec.key).isNull())
    j = cur.alias("t").join(src, F.col(f"t.{spec.key}") == F.col("_k"), "left")
    changed = F.col("_k").isNotNull() & _differs("t", "s", spec.tracked, spec.null_safe)
    out = []
    for c in order:
        if c == spec.current_col:
            out.append(F.when(changed, F.lit(False)).otherwise(F.col(f"t.{c}")).alias(c))
        elif c == spec.modified_col:
            out.append(F.when(changed, as_of).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return rest.select(order).unionByName(j.select(out))


def insert_unmatched(table: DataFrame, batch: DataFrame, spec: HistorySpec, as_of: Column) -> DataFrame:
    """Only the insert half: add batch rows whose key has no current row, and new rows without a key."""
    cols = list(spec.columns)
    stamp_type = table.schema[spec.inserted_col].dataType
    as_of = as_of.cast(stamp_type)
    current_keys = table.where(F.col(spec.current_col) & F.col(spec.key).isNotNull()).select(spec.key)
    new_rows = latest_per_key(batch, spec).join(current_keys, spec.key, "left_anti")
    new_rows = new_rows.select(
        *cols,
        as_of.alias(spec.inserted_col),
        as_of.alias(spec.modified_col),
        F.lit(True).alias(spec.current_col),
    )
    keyless = _new_keyless_rows(table.where(F.col(spec.current_col) & F.col(spec.key).isNull()), batch, spec, as_of)
    return table.select(list(spec.table_columns)).unionByName(new_rows).unionByName(keyless)


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    compare: str,
    updates: dict[str, Column],
    null_safe: bool = True,
    retire_on_change: bool = False,
    current_col: str = "is_current_flag",
) -> DataFrame:
    """Match on ``key`` alone: update ``updates`` in place where ``compare`` differs, insert new keys.

    ``source`` must hold one row per key and the target's columns. Expressions in
    ``updates`` may refer to ``t.<col>`` (target) and ``s.<col>`` (source). Keys missing
    from the source stay as they are. With ``retire_on_change`` a changed row also loses its
    current flag (and is not replaced).
    """
    cols = target.columns
    t = target.withColumn("_tp", F.lit(True)).alias("t")
    s = source.select(*cols).withColumn("_sp", F.lit(True)).alias("s")
    j = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    if null_safe:
        changed = ~F.col(f"t.{compare}").eqNullSafe(F.col(f"s.{compare}"))
    else:
        changed = F.coalesce(F.col(f"t.{compare}") != F.col(f"s.{compare}"), F.lit(False))
    t_missing = F.col("t._tp").isNull()
    s_missing = F.col("s._sp").isNull()
    out = []
    for c in cols:
        upd = updates.get(c)
        if retire_on_change and c == current_col:
            upd = F.lit(False)
        expr = F.when(t_missing, F.col(f"s.{c}")).when(s_missing, F.col(f"t.{c}"))
        if upd is not None:
            expr = expr.when(changed, upd)
        out.append(expr.otherwise(F.col(f"t.{c}")).alias(c))
    return j.select(out)
