"""Column-name normalisation, in Python and as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: str) -> str:
    """Remove every backtick and lower-case the letters."""
    return name.replace("`", "").lower()


def normalize_name_col(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, "`", ""))
