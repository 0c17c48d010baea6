"""Reference SQL for the reports, as plain DuckDB queries over the raw tables.

Each ``sql/NAME.sql`` file states, in straightforward single-node SQL, what the
Spark job ``NAME`` returns on the default reporting period. They are used by the
tests as independent answers; the Spark jobs do not use them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    folder = resources.files("shopfloor.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of report ``name``."""
    return resources.files("shopfloor.plans").joinpath("sql", f"{name}.sql").read_text()
