"""DuckDB statements that state the expected result of a job.

Each ``<job>.sql`` reads the input tables as views named after them. Tests run
the statement next to the Spark job on small tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
