"""Oracle SQL for jobs whose result plain SQL can state, one ``<job>.sql`` file each.

The statements run on any SQL engine that has the landed tables as views under their own
names (they are written in a portable dialect and checked with DuckDB); the tests compare
each job's rows with its statement's rows.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Job name -> oracle SQL text, for every ``.sql`` file here."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
