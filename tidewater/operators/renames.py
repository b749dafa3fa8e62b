"""Renamed columns, told from lost ones by their values.

When a source's schema drifts, a column that vanished and one that appeared may be the
same column under another name. A sample of the new column's distinct values, taken by
their hashes, is looked up in all values of the old columns; the share found there says
how much of the new column the old one held.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

SAMPLE = 10_000
HASHES = 1 << 63


def _hashes(df: DataFrame, columns: list[tuple[str, str]], limits: list[int], name: str) -> DataFrame:
    """``(name, kind, hash)`` per value whose hash lies below its column's limit."""

    def entry(column: str, kind: str, limit: int) -> Column:
        value = F.col(f"`{column}`")
        hashed = F.shiftrightunsigned(F.xxhash64(value), 1)
        return F.when(value.isNotNull() & (hashed < limit),
                      F.struct(F.lit(column).alias(name), F.lit(kind).alias("kind"), hashed.alias("hash")))

    entries = F.array(*[entry(*column, limit) for column, limit in zip(columns, limits)])
    return df.select(F.explode(entries).alias("entry")).where("entry IS NOT NULL").select("entry.*")


def probable_renames(old: DataFrame, new: DataFrame, least: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """``(new_column, old_column, overlap)`` for columns of ``new`` that probably are renamed columns of ``old``.

    Compared are columns whose name, in any case, is on one side only, with columns of the same type; names play
    no further part. ``overlap`` is the share of the new column's distinct values that the old column holds. Each
    new column is listed with the old column of greatest overlap (ties: the first by name) if that is at least
    ``least``. Columns without values, and columns of types that have no hash, are never listed.

    About ``sample`` distinct values stand for a new column: columns with fewer are measured exactly, and others
    with a standard error of at most ``0.5 / sqrt(sample)``. The samples are all that is sent to the old table's
    rows, so their size depends on the number of new columns and not on either table.
    """
    def alone(df: DataFrame, other: DataFrame) -> list[tuple[str, str]]:
        names = {c.lower() for c in other.columns}
        return [(f.name, f.dataType.simpleString()) for f in df.schema
                if f.name.lower() not in names and not isinstance(f.dataType, (MapType, VariantType))]

    lost, added = alone(old, new), alone(new, old)
    kinds = {kind for _, kind in lost} & {kind for _, kind in added}
    lost, added = ([c for c in side if c[1] in kinds] for side in (lost, added))
    if not kinds:
        return old.sparkSession.createDataFrame([], "new_column string, old_column string, overlap double")

    counts = new.agg(*[F.approx_count_distinct(F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`")))) for c, _ in added]).first()
    limits = [HASHES - 1 if n <= sample else HASHES // n * sample for n in counts]
    highest = [max(limit for limit, (_, kind) in zip(limits, added) if kind == own) for _, own in lost]

    taken = _hashes(new, added, limits, "new_column").distinct()
    sizes = taken.groupBy("new_column").agg(F.count("*").alias("size"))
    found = _hashes(old, lost, highest, "old_column").join(F.broadcast(taken), ["kind", "hash"])
    shared = found.select("new_column", "old_column", "hash").distinct().groupBy("new_column", "old_column").agg(F.count("*").alias("shared"))
    best = F.row_number().over(Window.partitionBy("new_column").orderBy(F.desc("overlap"), "old_column"))
    return (shared.join(sizes, "new_column").select("new_column", "old_column", (F.col("shared") / F.col("size")).alias("overlap"))
            .withColumn("best", best).where((F.col("best") == 1) & (F.col("overlap") >= least)).drop("best"))
