"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the job it restates and reads the tables as views
under their own names.  The tests run it over small data and compare the
job's rows with it.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
