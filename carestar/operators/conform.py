"""Conforming source feeds onto one model: renames, tags, unions and header clean-up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_columns(df: DataFrame, lower: bool = False) -> DataFrame:
    """Replace spaces in column names by ``_`` (and lower-case them if asked), in one rename.

    Names are compared ignoring case, as Spark resolves them, so two headers that would
    collide (``Code`` and ``code``, or ``a b`` and ``a_b``) raise instead of shadowing.
    """
    names = [c.replace(" ", "_") for c in df.columns]
    if lower:
        names = [n.lower() for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        folded = new.lower()
        if folded in seen:
            raise ValueError(f"columns {seen[folded]!r} and {original!r} collide as {new!r}")
        seen[folded] = original
    return df.toDF(*names)


def tag_source(df: DataFrame, tag: str, column: str = "datasource") -> DataFrame:
    """Add a constant source tag such as ``hos-a``."""
    return df.withColumn(column, F.lit(tag))


def tag_by_path(path: Column, patterns: list[tuple[str, str]]) -> Column:
    """Tag from a file path: the first pattern the path contains (case-sensitive) wins, else NULL."""
    out = None
    for needle, tag in patterns:
        out = F.when(path.contains(needle), F.lit(tag)) if out is None else out.when(
            path.contains(needle), F.lit(tag)
        )
    return out if out is not None else F.lit(None).cast("string")


def conform(df: DataFrame, mapping: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Select and rename source columns onto the common model (``source -> target``).

    Columns are matched by name, never by position; ``keep`` columns pass through unchanged.
    """
    cols = [F.col(src).alias(dst) for src, dst in mapping.items()]
    cols += [F.col(c) for c in (keep or [])]
    return df.select(cols)


def union_sources(frames: dict[str, DataFrame], column: str = "datasource") -> DataFrame:
    """Bag union of feeds tagged by source; column sets must match."""
    tagged = [tag_source(df, tag, column) for tag, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def union_conformed(
    frames: dict[str, tuple[DataFrame, dict[str, str]]],
    keep: list[str] | None = None,
    column: str = "datasource",
) -> DataFrame:
    """Conform each source with its own mapping, tag it, and union them by name."""
    return union_sources(
        {tag: conform(df, mapping, keep) for tag, (df, mapping) in frames.items()}, column
    )


def stamp(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add load-time stamps and constant flags."""
    return df.withColumns(values)
