"""Quality flags, publication filters, duplicate measures and source-contract checks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import parse_date, parse_decimal, parse_int, parse_long


def any_of(rules: list[Column]) -> Column:
    """OR of rules where a NULL rule counts as false; never NULL itself."""
    return reduce(lambda a, b: a | b, [F.coalesce(r, F.lit(False)) for r in rules], F.lit(False))


def flag_quarantine(df: DataFrame, rules: list[Column], column: str = "is_quarantined") -> DataFrame:
    """Add a never-NULL quarantine flag; every row is kept."""
    return df.withColumn(column, any_of(rules))


def publishable(
    df: DataFrame,
    current_col: str | None = "is_current",
    quarantine_col: str | None = "is_quarantined",
) -> DataFrame:
    """Rows fit for gold: current (if the table keeps history) and not quarantined."""
    cond = F.lit(True)
    if current_col:
        cond = cond & F.col(current_col)
    if quarantine_col:
        cond = cond & ~F.col(quarantine_col)
    return df.where(cond)


def distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Whole-row distinct after projecting ``columns``."""
    return df.select(columns).distinct()


def rows_per_key(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """``count(*)`` per key, NULL keys forming one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def non_null_per_key(df: DataFrame, keys: list[str], column: str, name: str = "n") -> DataFrame:
    """Non-NULL values of ``column`` per key; 0 is possible."""
    return df.groupBy(*keys).agg(F.count(column).alias(name))


def order_by_count(df: DataFrame, count_col: str, keys: list[str]) -> DataFrame:
    """Largest counts first, then keys ascending with NULLs last."""
    return df.orderBy(F.col(count_col).desc(), *[F.col(k).asc_nulls_last() for k in keys])


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Total, distinct and surplus row counts; all columns compared exactly, NULL equal to NULL.

    One aggregation grouped by every column (nested ones included), combined map-side, then
    a global count of the groups.
    """
    per_row = df.groupBy(*[F.col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).withColumn("surplus_rows", F.col("total_rows") - F.col("distinct_rows"))


@dataclass(frozen=True)
class ColumnRule:
    """A declared source column: its type (``text``, ``date``, ``int``, ``bigint``, ``float``)
    and, for text, its maximum length in code points."""

    name: str
    kind: str = "text"
    max_length: int = 50


def _type_ok(c: Column, kind: str) -> Column:
    if kind == "date":
        return parse_date(c, trim=True).isNotNull()
    if kind == "int":
        return parse_int(c, trim=True).isNotNull()
    if kind == "bigint":
        return parse_long(c, trim=True).isNotNull()
    if kind == "float":
        return parse_decimal(c, trim=True).isNotNull()
    return F.lit(True)


def check_contract(
    df: DataFrame,
    table_name: str,
    rules: list[ColumnRule],
    group_cols: list[str],
    pk_scope: list[str],
) -> DataFrame:
    """Violations of a table definition per ``group_cols`` value.

    Rules: ``not_null`` (NULL values), ``max_length`` (text longer than allowed),
    ``type`` (non-NULL values that are not valid for the declared type, outer spaces
    ignored) and ``primary_key`` (rows whose non-NULL first-column value occurs more than
    once within ``pk_scope``; all copies counted). One row per group, rule and column,
    zeros included. The key count is one aggregation by key; everything else is a single
    pass of conditional counts.
    """
    pk = rules[0].name
    counted = []
    for r in rules:
        c = F.col(r.name)
        counted.append(F.count_if(c.isNull()).alias(f"not_null|{r.name}"))
        if r.kind == "text":
            counted.append(F.count_if(F.char_length(c) > r.max_length).alias(f"max_length|{r.name}"))
        else:
            counted.append(F.count_if(c.isNotNull() & ~_type_ok(c, r.kind)).alias(f"type|{r.name}"))
    per_group = df.groupBy(*group_cols).agg(*counted)
    # key repeats: per key count, then per group the rows of keys seen more than once;
    # grouping NULL keys too keeps every group present, with 0 when nothing repeats
    per_key = df.groupBy(*dict.fromkeys([*group_cols, *pk_scope, pk])).agg(F.count(F.lit(1)).alias("_n"))
    dup = per_key.groupBy(*group_cols).agg(
        F.sum(F.when(F.col(pk).isNotNull() & (F.col("_n") > 1), F.col("_n")).otherwise(F.lit(0))).alias("_dups")
    )
    metric_cols = [c for c in per_group.columns if "|" in c]
    pairs = ", ".join(f"'{m.split('|')[0]}', '{m.split('|')[1]}', CAST(`{m}` AS BIGINT)" for m in metric_cols)
    rule_rows = per_group.select(
        F.lit(table_name).alias("table_name"),
        *[F.col(g) for g in group_cols],
        F.expr(f"stack({len(metric_cols)}, {pairs}) AS (rule, column_name, violations)"),
    )
    key_rows = dup.select(
        F.lit(table_name).alias("table_name"),
        *[F.col(g) for g in group_cols],
        F.lit("primary_key").alias("rule"),
        F.lit(pk).alias("column_name"),
        F.col("_dups").cast("long").alias("violations"),
    )
    return rule_rows.unionByName(key_rows)
