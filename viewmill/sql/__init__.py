"""Reference implementations of the jobs in DuckDB SQL, used by the tests to verify results.

A job's query is stored in ``<job name>.sql`` next to its module. It references the input tables by name
and can include shared definitions from this directory as ``${name}``. Timestamps are returned as
timezone-naive UTC. The queries favour clarity and correctness over performance.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def expand_shared_definitions(statement: str) -> str:
    """Recursively replace each ``${name}`` placeholder with its shared SQL definition."""

    def resolve_placeholder(match: re.Match) -> str:
        return expand_shared_definitions(
            Path(__file__).with_name(f"{match[1]}.sql").read_text(encoding="utf-8")
        ).strip()

    return re.sub(r"\$\{(\w+)\}", resolve_placeholder, statement)


def _sql_file_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def has_sql(job: Callable) -> bool:
    return _sql_file_path(job).exists()


def load_job_sql(job: Callable) -> str:
    """Load the reference query equivalent to running the job with its default arguments."""
    return expand_shared_definitions(_sql_file_path(job).read_text(encoding="utf-8"))
