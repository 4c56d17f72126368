"""Silver loads: typed, flagged, history-keeping tables built from bronze extracts.

History tables (patients, encounters, transactions, procedure codes, registry records) are
loaded one extract at a time, in ascending extract date, with one write per extract: the versions
that the extract closed and those that it inserted. Rows that it leaves alone are not written again.
Both become visible in one catalog step, which also records the extract and a checksum of its
rows. A run stopped at any point therefore resumes to the same final table. An extract whose rows
have changed since, or which arrives after newer ones, is applied in its place: the table goes
back to the state before it and takes that extract and the newer ones again.

Full-refresh tables (providers, departments) are replaced whole, keeping their schema.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import utc_midnight
from carestar.operators.history import HistorySpec, apply_batch, changed_versions, initial_load, upsert
from carestar.plans import specs
from carestar.sources.parts import PartedTable
from carestar.sources.warehouse import Warehouse


# published with a table: number and checksum of the rows of each extract that it reflects
APPLIED_PROPERTY = "carestar.applied_extracts"


def extract_dates(extracts: DataFrame, column: str = "extract_date") -> list[dt.date]:
    """The distinct extract dates present, ascending (a handful of values per feed)."""
    rows = extracts.select(column).where(F.col(column).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def _stamp_for(day: dt.date, stamp_type: str) -> Column:
    lit = F.lit(day).cast("date")
    return utc_midnight(lit) if stamp_type == "timestamp" else lit


def landed_rows(extracts: DataFrame) -> dict[dt.date, str]:
    """Number and checksum of the rows of each extract present, in ascending order of extract date."""
    row = F.xxhash64(*[F.col(c) for c in sorted(extracts.columns)])
    rows = (
        extracts.where(F.col("extract_date").isNotNull())
        .select("extract_date", row.alias("h"))
        .groupBy("extract_date")
        .agg(F.count("*").alias("n"), F.bit_xor("h").alias("x"), F.sum(F.pmod("h", F.lit(1 << 20))).alias("s"))
        .collect()
    )
    return dict(sorted((r.extract_date, f"{r.n}:{(r.x ^ r.s) & (1 << 64) - 1:x}") for r in rows))


def _recorded(value: str | None) -> dict[dt.date, str]:
    return {dt.date.fromisoformat(day): rows for day, rows in json.loads(value or "{}").items()}


def _record(applied: dict[dt.date, str]) -> str:
    return json.dumps({day.isoformat(): rows for day, rows in applied.items()})


def applied_rows(wh: Warehouse, table: str) -> dict[dt.date, str]:
    """Number and checksum of the rows of each extract that ``silver.<table>`` reflects."""
    return _recorded(wh.get_property("silver", table, APPLIED_PROPERTY)) if wh.exists("silver", table) else {}


def due_extracts(landed: dict[dt.date, str], applied: dict[dt.date, str], until: dt.date | None) -> list[dt.date]:
    """Extracts to apply: from the first one that is new or has changed on, older ones excepted.

    Extracts beyond ``until`` wait unless they were applied before. Raises if rows are missing
    that an earlier load has seen, since applying the rest would lose them.
    """
    def size(rows: str) -> int:
        return int(rows.split(":")[0])

    wanted = {d: rows for d, rows in landed.items() if until is None or d <= until or d in applied}
    stale = [d for d, rows in wanted.items() if applied.get(d) != rows]
    if not stale:
        return []
    gone = [d for d, rows in applied.items() if d >= stale[0] and size(landed.get(d, "0")) < size(rows)]
    if gone:
        raise ValueError(f"rows of applied extracts are missing: {', '.join(map(str, sorted(gone)))}")
    return [d for d in wanted if d >= stale[0]]


def history_table(wh: Warehouse, table: str, ddl: str, spec: HistorySpec) -> PartedTable:
    """``silver.<table>``, created empty if it does not exist."""
    return PartedTable(wh, "silver", table, specs.schema(ddl), history=spec)


def load_history(
    wh: Warehouse,
    table: str,
    ddl: str,
    spec: HistorySpec,
    extracts: DataFrame,
    stamp_type: str = "timestamp",
    until: dt.date | None = None,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Apply every not yet applied extract to ``silver.<table>``; return the published table.

    ``extracts`` holds the conformed rows with an ``extract_date`` column: of each extract that
    it names every row landed so far, and with an extract older than the newest applied one all
    that followed it. Extracts that were applied before may be left out otherwise. The current
    rows are bucketed by key, so their join with an extract shuffles only the extract. ``raw`` are
    the columns that ``extracts`` were made from; their checksums need no parsing.
    """
    schema, stored = specs.schema(ddl), history_table(wh, table, ddl, spec)
    landed, applied = landed_rows(extracts if raw is None else raw), applied_rows(wh, table)
    due = due_extracts(landed, applied, until)
    if not due:
        return stored.read()
    amended = any(day >= due[0] for day in applied)
    applied = {day: rows for day, rows in applied.items() if day < due[0]}
    # each applied extract has one part, so those before an extract's own hold the state before it
    parts = stored.parts()[: len(applied)]
    for day in due:
        batch = extracts.where(F.col("extract_date") == F.lit(day)).drop("extract_date")
        stamp, whole = _stamp_for(day, stamp_type), stored.whole_due(parts)
        if not parts:
            step = initial_load(batch, spec, stamp, schema[spec.inserted_col].dataType)
        else:
            step = (apply_batch if whole else changed_versions)(stored.current(parts), batch, spec, stamp)
        parts = [*parts, stored.write(step, whole)]
        applied[day] = landed[day]
        # an extract that goes in before newer ones shows together with them
        if not amended or day == due[-1]:
            stored.publish(parts, {APPLIED_PROPERTY: _record(applied)})
    return stored.read()


def silver_patients(wh: Warehouse, patients_a: DataFrame, patients_b: DataFrame, until=None) -> DataFrame:
    """Patient history from both hospitals' extracts (``until``: stop after that extract)."""
    return load_history(
        wh, "patients", specs.PATIENTS_DDL, specs.PATIENTS_HISTORY,
        specs.conform_patients(patients_a, patients_b), until=until,
    )


def silver_encounters(wh: Warehouse, encounters: DataFrame, until=None) -> DataFrame:
    """Encounter history (``until``: stop after that extract)."""
    return load_history(
        wh, "encounters", specs.ENCOUNTERS_DDL, specs.ENCOUNTERS_HISTORY,
        specs.conform_encounters(encounters), until=until,
    )


def silver_transactions(wh: Warehouse, transactions: DataFrame, until=None) -> DataFrame:
    """Billing line history (``until``: stop after that extract)."""
    return load_history(
        wh, "transactions", specs.TRANSACTIONS_DDL, specs.TRANSACTIONS_HISTORY,
        specs.conform_transactions(transactions), until=until,
        raw=transactions.select(*specs.TRANSACTION_SOURCE),
    )


def silver_cpt_codes(wh: Warehouse, cpt_bronze: DataFrame, reset: bool = False, until=None) -> DataFrame:
    """Procedure code history. ``reset`` empties the table first, so no history survives."""
    if reset:
        history_table(wh, "cptcodes", specs.CPT_DDL, specs.CPT_HISTORY).publish([], {})
    return load_history(
        wh, "cptcodes", specs.CPT_DDL, specs.CPT_HISTORY, specs.conform_cpt(cpt_bronze), until=until
    )


def silver_npi_extract(wh: Warehouse, npi_rows: DataFrame, until=None) -> DataFrame:
    """Registry record history with date stamps; ``npi_rows`` are bronze rows per extract."""
    conformed = npi_rows.select(*specs.NPI_HISTORY.columns, "extract_date")
    return load_history(
        wh, "npi_extract", specs.NPI_DDL, specs.NPI_HISTORY, conformed, stamp_type="date", until=until
    )


def silver_providers(wh: Warehouse, providers: DataFrame) -> DataFrame:
    """Full refresh: distinct conformed provider rows."""
    wh.ensure_table("silver", "providers", specs.schema(specs.PROVIDERS_DDL))
    return wh.replace_keeping_schema("silver", "providers", specs.conform_providers(providers).distinct())


def silver_departments(wh: Warehouse, departments: DataFrame) -> DataFrame:
    """Full refresh: one row per source row, repeats kept."""
    wh.ensure_table("silver", "departments", specs.schema(specs.DEPARTMENTS_DDL))
    return wh.replace_keeping_schema("silver", "departments", specs.conform_departments(departments))


def silver_icd_codes(
    wh: Warehouse, icd_leaves: DataFrame, retire_on_change: bool = False, until=None
) -> DataFrame:
    """Upsert diagnosis code releases in ascending release order; one row per code.

    ``icd_leaves`` are bronze leaf rows with ``extract_date``. Per release the greatest
    description of a code wins; a changed description updates it in place with the
    release date as ``updated_date``.
    """
    stored = PartedTable(wh, "silver", "icd_codes", specs.schema(specs.ICD_DDL))
    current = stored.read()
    landed, applied = landed_rows(icd_leaves), applied_rows(wh, "icd_codes")
    due = due_extracts(landed, applied, until)
    late = bool(due) and any(day >= due[0] for day in applied)
    if late:
        # updates in place keep no older state to return to: take all releases again, and show the last result
        due, applied = due_extracts(landed, {}, max([*applied, until or dt.date.min])), {}
        current = current.limit(0)
    for day in due:
        release = (
            icd_leaves.where(F.col("extract_date") == F.lit(day))
            .groupBy("icd_code")
            .agg(F.max(F.struct("code_description", "icd_code_type")).alias("_w"))
            .select(
                "icd_code",
                F.col("_w.icd_code_type").alias("icd_code_type"),
                F.col("_w.code_description").alias("code_description"),
                F.lit(day).alias("inserted_date"),
                F.lit(day).alias("updated_date"),
                F.lit(True).alias("is_current_flag"),
            )
        )
        merged = upsert(
            current,
            release,
            key="icd_code",
            compare="code_description",
            updates={"code_description": F.col("s.code_description"), "updated_date": F.lit(day)},
            retire_on_change=retire_on_change,
        )
        part = stored.write(merged)
        current = stored.select([part])
        applied[day] = landed[day]
        if not late or day == due[-1]:
            stored.publish([part], {APPLIED_PROPERTY: _record(applied)})
    return stored.read()
