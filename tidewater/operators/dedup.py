"""Keep the newest row per key.

``row_number() == 1`` over a key window compiles to a partial
``WindowGroupLimit`` before the shuffle: each map task keeps only its newest
row per key, so a key holding a large share of all rows shrinks to one row
per task before it is exchanged and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, MapType

# Version order of a change-log row: newest update time first (NULL lowest),
# then the highest change sequence, then the latest load stamp.
CHANGE_LOG_ORDER = (("local_row_update_time", "desc"), ("change_id", "desc"), ("cdc_sync_date", "desc"))


def _order_cols(order) -> list[Column]:
    cols = []
    for item in order:
        if isinstance(item, Column):
            cols.append(item)
            continue
        name, direction = item
        cols.append(F.col(name).desc_nulls_last() if direction == "desc" else F.col(name).asc_nulls_first())
    return cols


def _tiebreak(df: DataFrame, keys: list[str], order) -> list[Column]:
    """Every column not already a key or in ``order``, descending with NULLs
    last (map columns, which have no order, by a hash). Later sort keys are
    only compared when the earlier ones tie, so this costs little."""
    used = set(keys) | {item[0] for item in order if not isinstance(item, Column)}
    rest = [f for f in df.schema.fields if f.name not in used]
    cols = [F.col(f"`{f.name}`").desc_nulls_last() for f in rest if not isinstance(f.dataType, MapType)]
    maps = [F.col(f"`{f.name}`") for f in rest if isinstance(f.dataType, MapType)]
    if maps:
        cols.append(F.xxhash64(*maps).desc())
    return cols


def latest_per_key(df: DataFrame, keys: list[str] | str = "md5_id", order=CHANGE_LOG_ORDER,
                   deterministic: bool = True) -> DataFrame:
    """One row per key: the first in ``order`` (``(column, "desc"|"asc")``
    pairs or Columns). NULL keys form one group. With ``deterministic``,
    rows still tied after ``order`` are ranked by their remaining columns,
    so the result never depends on input order, even when tied versions are
    not identical rows."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = _order_cols(order)
    if deterministic:
        cols += _tiebreak(df, keys, order)
    window = Window.partitionBy(*keys).orderBy(*cols)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def distinct_rows(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One of each group of rows equal in every column. NULL equals NULL, and numbers
    compare by value: 0.0 equals -0.0, NaN equals NaN. Values stay as they were.

    ``within`` names the columns by which the result is to lie together, as for a write
    partitioned by them. Equal rows are equal there too, so one exchange by these columns
    serves both the comparison and the write."""
    if within:
        df = df.repartition(*[F.col(f"`{c}`") for c in within])
    numbers = [f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))]
    if not numbers:
        return df.distinct()
    rows = df.select(*[F.col(f"`{c}`") for c in df.columns], F.struct(*[F.col(f"`{c}`") for c in numbers]).alias("_own"))
    compared = [*within, *[c for c in df.columns if c not in within]]
    kept = rows.groupBy(*[F.col(f"`{c}`") for c in compared]).agg(F.first("_own").alias("_own"))
    return kept.select(*[F.col(f"_own.`{c}`") if c in numbers else F.col(f"`{c}`") for c in df.columns])
