"""Reference SQL for the jobs whose result plain SQL can state.

Each file ``sql/<job>.sql`` is a DuckDB query over the input tables
registered as views under their own names (``corpus_lines``, ``name_list``,
``link_lines``, ``lineitem``, ``documents``).  It states the job's result
independently of the Spark plan, so tests can compare the two on any folder
of tables.  Rounds of iterative jobs are unrolled, one CTE per round.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(job: str) -> str:
    """The reference SQL of ``job``."""
    return resources.files(__package__).joinpath("sql", f"{job}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {job: load(job) for job in available()}
