"""Control totals: what became of every landed row of every history load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import utc_midnight
from carestar.operators.history import HistorySpec


def load_control_totals(landed: DataFrame, history: DataFrame, spec: HistorySpec, source_key: str) -> DataFrame:
    """Rows and keys of each hospital's extracts, and what the stored history shows of them.

    ``landed`` has id, datasource and extract_date; ``source_key`` names the history's column
    with the same id. Every key of an extract is looked up among the versions stored for it: a
    version with the extract's stamp was made by it (``changed_keys`` if there was one before,
    else ``new_keys``), and one in force before and after was left alone (``unchanged_keys``). A
    key that an extract lost shows as a gap between ``keys`` and the sum of the three.
    """
    rows = landed.groupBy("datasource", "extract_date", "id").agg(F.count("*").alias("n"))
    stamp = utc_midnight(F.col("extract_date")).cast(history.schema[spec.inserted_col].dataType)
    versions = history.where(F.col(source_key).isNotNull()).select(
        F.col(source_key).alias("id"), "datasource", F.col(spec.inserted_col).alias("made"),
        F.when(~F.col(spec.current_col), F.col(spec.modified_col)).alias("ended"),
    )
    found = rows.join(versions, ["id", "datasource"], "left").groupBy("datasource", "extract_date", "id", "n").agg(
        F.bool_or(F.col("made") == stamp).alias("stored"),
        F.bool_or(F.col("made") < stamp).alias("older"),
        F.bool_or((F.col("made") < stamp) & (F.col("ended").isNull() | (F.col("ended") > stamp))).alias("kept"),
    )
    has_key, stored, older, kept = F.col("id").isNotNull(), *(F.coalesce(c, F.lit(False)) for c in ("stored", "older", "kept"))
    return found.groupBy("datasource", "extract_date").agg(
        F.sum("n").alias("landed_rows"),
        F.coalesce(F.sum(F.when(~has_key, F.col("n"))), F.lit(0)).alias("null_key_rows"),
        F.count("id").alias("keys"),
        F.coalesce(F.sum(F.when(has_key, F.col("n") - 1)), F.lit(0)).alias("surplus_rows"),
        F.count_if(has_key & stored & ~older).alias("new_keys"),
        F.count_if(has_key & stored & older).alias("changed_keys"),
        F.count_if(has_key & ~stored & kept).alias("unchanged_keys"),
    )
