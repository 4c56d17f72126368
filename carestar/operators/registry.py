"""Provider registry: picking search hits, looking up their detail documents, flattening.

A registry extract is a search (state and city) limited to a fixed number of hits, then
one detail document per hit. Here both are landed tables: the hit list is a top-k by
number (Spark's ordered take, bounded by the limit), and the detail lookup is a semi join
against those k ids, which Spark broadcasts because the side is bounded by the limit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGISTRY_COLUMNS = ("npi_id", "first_name", "last_name", "position", "organisation_name", "last_updated")


def search_hits(search: DataFrame, state: str, city: str, extract: dt.date, limit: int = 20) -> DataFrame:
    """The ``limit`` smallest distinct registry numbers found for a state and city in one extract.

    State must match exactly; city matches after trimming spaces, ignoring case.
    """
    return (
        search.where(
            (F.col("extract_date") == F.lit(extract))
            & (F.col("state") == F.lit(state))
            & (F.lower(F.trim(F.col("city"))) == F.lit(city.strip().lower()))
        )
        .select("number")
        .distinct()
        .orderBy("number")
        .limit(limit)
    )


def lookup_details(details: DataFrame, hits: DataFrame, extract: dt.date) -> DataFrame:
    """Successful detail responses of one extract for the given hit numbers."""
    return details.where(
        (F.col("extract_date") == F.lit(extract)) & (F.col("status_code") == 200)
    ).join(F.broadcast(hits), "number", "left_semi")


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def flatten_registry(docs: DataFrame, as_of: Column) -> DataFrame:
    """One row per ``results`` element; persons use their own names, others the official's.

    Missing or NULL text becomes ``""``; identical rows count once.
    """
    r = docs.select(F.explode("results").alias("r"))
    person = F.col("r.enumeration_type") == F.lit("NPI-1")
    basic = "r.basic"
    return r.select(
        _text(F.col("r.number")).alias("npi_id"),
        _text(F.when(person, F.col(f"{basic}.first_name")).otherwise(F.col(f"{basic}.authorized_official_first_name"))).alias("first_name"),
        _text(F.when(person, F.col(f"{basic}.last_name")).otherwise(F.col(f"{basic}.authorized_official_last_name"))).alias("last_name"),
        _text(F.col(f"{basic}.authorized_official_title_or_position")).alias("position"),
        _text(F.col(f"{basic}.organization_name")).alias("organisation_name"),
        _text(F.col(f"{basic}.last_updated")).alias("last_updated"),
        as_of.alias("refreshed_at"),
    ).distinct()


def registry_extract(
    search: DataFrame,
    details: DataFrame,
    state: str,
    city: str,
    extract: dt.date,
    as_of: Column,
    limit: int = 20,
) -> DataFrame:
    """Bronze registry rows for one extract: hits, their successful details, flattened."""
    hits = search_hits(search, state, city, extract, limit)
    return flatten_registry(lookup_details(details, hits, extract), as_of)
