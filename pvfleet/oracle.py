"""Reference SQL (DuckDB dialect) that states what some queries return.

Each file under ``operators/sql`` is named for the query it checks and reads
the fleet's tables as views of the same names. The tests run them over the
same Parquet files and compare the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    folder = resources.files("pvfleet.operators").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql_text(name: str) -> str:
    return resources.files("pvfleet.operators").joinpath("sql", f"{name}.sql").read_text()
