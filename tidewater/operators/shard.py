"""Hex resharding of entity keys and per-shard load counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import pick_shard_key, shard_ids


def hex_shard(df: DataFrame, key: str | None = None, db_shards: int = 16, table_shards: int = 16) -> DataFrame:
    """Add ``db_id`` and ``table_id`` from the key's second-last and last hex
    digits; NULL when the key is NULL, too short, or the digit is not hex."""
    key = pick_shard_key(df.columns, key)
    db_id, table_id = shard_ids(F.col(key), db_shards, table_shards)
    return df.withColumn("db_id", db_id).withColumn("table_id", table_id)


def shard_counts(df: DataFrame, key: str | None = None, db_shards: int = 16, table_shards: int = 16) -> DataFrame:
    """Rows per target shard, every shard listed even when empty, plus one
    row (both ids NULL) counting rows without a valid shard.

    The per-shard counts are a partial-then-final aggregate (at most one row
    per shard and map task crosses the shuffle); the shard grid is generated
    by Spark and joined to it, so nothing is collected to the driver.
    """
    sharded = hex_shard(df.select(pick_shard_key(df.columns, key)), key, db_shards, table_shards)
    bad = F.col("db_id").isNull() | F.col("table_id").isNull()
    counts = (sharded
              .select(F.when(bad, None).otherwise(F.col("db_id")).alias("db_id"),
                      F.when(bad, None).otherwise(F.col("table_id")).alias("table_id"))
              .groupBy("db_id", "table_id").agg(F.count(F.lit(1)).alias("rows")))
    spark = df.sparkSession
    grid = spark.range(db_shards * table_shards).select(
        (F.col("id") / table_shards).cast("int").alias("db_id"),
        (F.col("id") % table_shards).cast("int").alias("table_id"))
    grid = grid.unionByName(spark.range(1).select(F.lit(None).cast("int").alias("db_id"),
                                                  F.lit(None).cast("int").alias("table_id")))
    joined = grid.join(counts, grid.db_id.eqNullSafe(counts.db_id) & grid.table_id.eqNullSafe(counts.table_id), "left")
    return joined.select(grid.db_id, grid.table_id, F.coalesce(counts.rows, F.lit(0)).alias("rows"))


def shard_skew(df: DataFrame, key: str | None = None, db_shards: int = 16, table_shards: int = 16) -> DataFrame:
    """Per shard: rows, distinct keys and the rows of its largest key.

    Rows are counted per (shard, key) first, a partial-then-final aggregate
    in which even a key holding a large share of all rows is reduced on the
    map side; the per-shard figures are a second small aggregate.
    """
    key = pick_shard_key(df.columns, key)
    sharded = hex_shard(df.select(key), key, db_shards, table_shards)
    per_key = sharded.groupBy("db_id", "table_id", key).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.groupBy("db_id", "table_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"), F.count(F.col(key)).alias("distinct_keys"),
        F.max("_rows").cast("bigint").alias("largest_key_rows"))
