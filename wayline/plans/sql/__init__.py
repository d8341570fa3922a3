"""Reference SQL for the jobs, written for DuckDB over the same tables.

Each ``NAME.sql`` states in plain SQL what the job ``NAME`` returns; the
tests run it on small inputs and compare it with the Spark job. Tables are
registered as views under their own names, with the session time zone UTC.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
