"""Warehouse file writers.

Partition overwrite uses Spark's dynamic mode: only partitions present in the
batch are replaced, so an empty batch leaves the table untouched. Text output
is delimited by U+0001 with ``\\N`` for NULL; backslashes, line breaks and
the separator inside values are escaped, so text round-trips exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..sources.warehouse import TEXT_NULL, TEXT_SEPARATOR, escape_text


def _as_text_lines(df: DataFrame, separator: str = TEXT_SEPARATOR, null_marker: str = TEXT_NULL,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    fields = [F.coalesce(escape_text(F.col(f"`{c}`").cast("string"), separator), F.lit(null_marker))
              for c in df.columns if c not in keep]
    return df.select(F.concat_ws(separator, *fields).alias("value"), *[F.col(k) for k in keep])


def _writer(df: DataFrame, fmt: str, compression: str | None, partition_by: tuple[str, ...] = (),
            separator: str = TEXT_SEPARATOR):
    if fmt == "text":
        df = _as_text_lines(df, separator, keep=partition_by)
    writer = df.write.format(fmt)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def write_files(df: DataFrame, path: str, fmt: str = "orc", truncate: bool = False,
                compression: str | None = None, separator: str = TEXT_SEPARATOR) -> None:
    """Write a load into a table directory: append, or replace the
    directory's contents first when the task truncates. ``separator`` stands
    between the fields of text files."""
    _writer(df, fmt, compression, separator=separator).mode("overwrite" if truncate else "append").save(path)


def overwrite_partition(df: DataFrame, path: str, partition_column: str = "partition_date",
                        fmt: str = "orc", compression: str | None = None) -> None:
    """Replace the partitions present in ``df``; leave every other one."""
    (_writer(df, fmt, compression, (partition_column,))
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path))


def replace_text_partitions(df: DataFrame, path: str, partition_columns: tuple[str, ...], separator: str = TEXT_SEPARATOR,
                            compression: str | None = None) -> None:
    """Replace the partitions present in ``df`` by delimited text files."""
    (_writer(df, "text", compression, partition_columns, separator)
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path))


def overwrite_table(df: DataFrame, path: str, partition_column: str | None = "partition_date",
                    fmt: str = "orc", compression: str | None = None, skip_empty: bool = True) -> bool:
    """Replace the whole table, history included. An empty batch leaves the
    table untouched unless ``skip_empty`` is off. Returns whether it wrote."""
    if skip_empty and df.isEmpty():
        return False
    parts = (partition_column,) if partition_column else ()
    (_writer(df, fmt, compression, parts)
     .mode("overwrite").option("partitionOverwriteMode", "static").save(path))
    return True


def append_partition(df: DataFrame, path: str, partition_column: str = "partition_date",
                     fmt: str = "orc", compression: str | None = None) -> None:
    """Add rows to their partitions; a rerun adds them again."""
    _writer(df, fmt, compression, (partition_column,)).mode("append").save(path)


def write_sharded(df: DataFrame, path: str, mode: str, partition_column: str = "partition_date",
                  fmt: str = "orc", key: str = "md5_id", skip_empty: bool = True,
                  rows: Observation | None = None) -> None:
    """Write under ``partition/db_id/table_id``: a full run (``all``)
    overwrites the target, other modes append. An empty full run leaves the
    target untouched; callers that checked emptiness already (for instance
    on a frame carrying an observation, which binds to the first action)
    pass ``skip_empty=False``. ``rows`` counts the rows written; it is
    attached after the range exchange, whose sampling pass would otherwise
    be counted too.

    Rows are range-partitioned on the partition, the shard ids and the key.
    Each task then covers a contiguous run of shards and writes into few
    directories, while a shard larger than a task's share is split across
    tasks by key, so no shard is written by a single oversized task.
    """
    if skip_empty and mode == "all" and df.isEmpty():
        return
    out = df.repartitionByRange(F.col(partition_column), F.col("db_id"), F.col("table_id"), F.col(key))
    if rows is not None:
        out = out.observe(rows, F.count(F.lit(1)).alias("rows"))
    writer = out.write.format(fmt).partitionBy(partition_column, "db_id", "table_id")
    if mode == "all":
        writer.mode("overwrite").option("partitionOverwriteMode", "static").save(path)
    else:
        writer.mode("append").save(path)


def cluster_by_partition(df: DataFrame, partition_column: str, *within: str) -> DataFrame:
    """Range-partition rows on the partition column (then ``within``) before a
    write that spans many partitions: each task writes to few partitions and
    a large partition is still split across tasks."""
    return df.repartitionByRange(F.col(partition_column), *[F.col(c) for c in within])
