"""Helpers for passing arbitrarily named input columns through an operator."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Return a top-level column, quoting its name to escape special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def get_passthrough_columns(
    input_columns: Iterable[str], added_columns: Iterable[str]
) -> list[str]:
    """Return the input columns not replaced by an added column. Names are compared case-insensitively."""
    added_names = {name.lower() for name in added_columns}
    return [name for name in input_columns if name.lower() not in added_names]
