"""DuckDB statements of the reports, written from their definitions, used to check the Spark code.

Each ``<name>.sql`` file computes the report of the same name over the raw
exported tables (registered as views under their table names), with the
default parameters.  Daily database and file snapshots are taken as the
(server, UTC day) of their collection time.
"""

from __future__ import annotations

from importlib import resources


def duckdb_statement(name: str) -> str:
    """The DuckDB statement of one report."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
