"""Reference SQL definitions of job outputs."""

import inspect
from collections.abc import Callable
from pathlib import Path


def load_sql_definition(job: Callable) -> str | None:
    """Load the DuckDB query stored next to ``job``, or None if the job has no SQL equivalent.

    The query reads the input tables as views of the same names and assumes default job settings.
    """
    path = Path(inspect.getfile(inspect.unwrap(job))).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
