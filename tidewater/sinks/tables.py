"""Catalog-table maintenance and keyed loads.

Plain file tables reject ``MERGE`` and ``DELETE``, and Spark refuses to
overwrite a table it is reading. Keyed loads therefore compute the new state
of the affected data, stage it under the shared checkpoint folder (which also
cuts the lineage, so a lost executor only recomputes from the staged files),
and then overwrite the target from the stage. Partitioned targets rewrite only
the partitions the load touches.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_scratch_dir, remove_scratch_dir


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _partition_literal(value) -> str:
    if value is None:
        raise ValueError("a partition value may not be NULL here")
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the checkpoint folder and read it back."""
    path = new_scratch_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` written under the checkpoint folder and read back; the files go
    when the block ends."""
    spark = df.sparkSession
    path = new_scratch_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_scratch_dir(spark, path)


def create_table_like(spark: SparkSession, table: str, schema_df: DataFrame, partition_by: list[str] = (),
                      fmt: str = "orc") -> None:
    """Create an empty table with the schema of ``schema_df`` if missing."""
    if spark.catalog.tableExists(table):
        return
    writer = schema_df.limit(0).write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def insert_overwrite(df: DataFrame, table: str) -> None:
    """Replace the partitions present in ``df`` (all data if unpartitioned),
    matching columns by name."""
    spark = df.sparkSession
    cols = [c.name for c in spark.catalog.listColumns(table)]
    parts = partition_columns(spark, table)
    ordered = df.select(*[F.col(_q(c)) for c in cols if c not in parts], *[F.col(_q(p)) for p in parts])
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        ordered.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)


def insert_append(df: DataFrame, table: str) -> None:
    spark = df.sparkSession
    cols = [c.name for c in spark.catalog.listColumns(table)]
    parts = partition_columns(spark, table)
    df.select(*[F.col(_q(c)) for c in cols if c not in parts], *[F.col(_q(p)) for p in parts]).write.insertInto(table)


def drop_partition(spark: SparkSession, table: str, spec: dict) -> None:
    """Remove one partition and keep the rest; a missing one is ignored."""
    clause = ", ".join(f"{_q(k)} = {_partition_literal(v)}" for k, v in spec.items())
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({clause})")


def truncate_load(df: DataFrame, table: str) -> None:
    """Empty the table but keep its definition, then load ``df``. An empty
    ``df`` still empties the table."""
    spark = df.sparkSession
    if partition_columns(spark, table):
        spark.sql(f"TRUNCATE TABLE {table}")
        insert_append(df, table)
    else:
        insert_overwrite(df, table)


def reject_null_keys(batch: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(rows with every key set, rows missing a key)``."""
    ok = F.lit(True)
    for k in keys:
        ok = ok & F.col(_q(k)).isNotNull()
    return batch.where(ok), batch.where(~ok)


def merged_state(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Whole-row replace by key: batch rows, plus target rows whose key the
    batch lacks. ``batch`` must hold one row per key."""
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def key_bucket(keys: list[str], buckets: int) -> Column:
    """Bucket of a key: ``pmod(xxhash64(keys), buckets)``."""
    return F.pmod(F.xxhash64(*[F.col(_q(k)) for k in keys]), F.lit(buckets)).cast("int")


def _in_partitions(parts: list[str], values: list[tuple]) -> Column:
    match = F.lit(False)
    for row in values:
        cond = F.lit(True)
        for col, value in zip(parts, row):
            cond = cond & F.col(_q(col)).eqNullSafe(F.lit(value))
        match = match | cond
    return match


def _replace_partitions(new_state: DataFrame, table: str, parts: list[str], touched: list[tuple]) -> None:
    """Put ``new_state`` in place of the touched partitions; one left without
    rows is dropped."""
    spark = new_state.sparkSession
    with staged(new_state, "new-state") as rows:
        kept = {tuple(r) for r in rows.select(*parts).distinct().collect()}
        insert_overwrite(rows, table)
    for values in touched:
        if values not in kept:
            drop_partition(spark, table, dict(zip(parts, values)))


def upsert(batch: DataFrame, table: str, keys: list[str], bucket_column: str | None = None,
           buckets: int | None = None) -> int:
    """Merge a batch with one row per key into a keyed table: an incoming
    row replaces the whole row with the same key; other rows stay. A batch
    that repeats a key raises. Rows without a key are left out; returns their
    number.

    On a partitioned table only the partitions that hold or receive rows of
    the batch's keys are rewritten. When the table is partitioned by
    ``bucket_column`` holding ``key_bucket(keys, buckets)``, those follow
    from the batch alone.
    """
    spark = batch.sparkSession
    target = spark.table(table)
    parts = partition_columns(spark, table)
    if bucket_column is not None:
        if buckets is None:
            raise ValueError("a bucketed upsert needs the bucket count")
        batch = batch.withColumn(bucket_column, key_bucket(keys, buckets))
    with staged(batch.select(*target.columns), "upsert") as every_row:
        rows, keyless = reject_null_keys(every_row, keys)
        rejected = keyless.count()
        repeated = rows.groupBy(*keys).count().where("count > 1").first()
        if repeated is not None:
            raise ValueError(f"the batch repeats the key {tuple(repeated)[:-1]}")
        if not parts:
            with staged(merged_state(target, rows, keys), "new-state") as new_state:
                insert_overwrite(new_state, table)
            return rejected
        places = rows.select(*parts)
        if bucket_column is None:
            places = places.unionByName(target.join(rows.select(*keys), keys, "left_semi").select(*parts))
        touched = [tuple(r) for r in places.distinct().collect()]
        if touched:
            _replace_partitions(merged_state(target.where(_in_partitions(parts, touched)), rows, keys), table, parts, touched)
    return rejected


def period(time_column: str) -> Column:
    """Month of a time as ``yyyyMM``."""
    return F.date_format(F.col(_q(time_column)), "yyyyMM")


def replace_window(batch: DataFrame, table: str, in_window: Column, period_column: str | None = None,
                   time_column: str | None = None) -> None:
    """Delete target rows inside the load window, then load the batch, so
    deletions at the source within the window carry over. Rows whose window
    test is NULL (NULL update time) stay. An empty batch still clears the
    window.

    On a partitioned table only the partitions holding window rows or
    receiving batch rows are rewritten; one left without rows is dropped. When
    the table is partitioned by ``period_column`` holding ``period(time_column)``,
    the batch gets that column here, and a window over ``time_column`` touches
    only the months it reaches into.
    """
    spark = batch.sparkSession
    target = spark.table(table)
    if period_column is not None:
        if time_column is None:
            raise ValueError("a table partitioned by period needs the time column")
        batch = batch.withColumn(period_column, period(time_column))
    batch = batch.select(*target.columns)
    inside = F.coalesce(in_window, F.lit(False))
    parts = partition_columns(spark, table)
    if not parts:
        with staged(target.where(~inside).unionByName(batch), "replace-window") as new_state:
            insert_overwrite(new_state, table)
        return
    places = target.where(inside).select(*parts).unionByName(batch.select(*parts))
    touched = [tuple(r) for r in places.distinct().collect()]
    if touched:
        _replace_partitions(target.where(_in_partitions(parts, touched) & ~inside).unionByName(batch), table, parts, touched)
