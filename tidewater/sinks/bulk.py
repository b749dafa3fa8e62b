"""Bulk loads into serving tables in bounded batches.

Rows are serialised once as JSON lines (the payload a bulk-load endpoint
takes). Each Spark partition cuts its rows into consecutive batches of at
most ``max_rows`` rows and ``max_bytes`` payload bytes, in one Arrow pass
with no shuffle. Payloads are staged under the checkpoint folder with their
batch number, checked against the target's types, and loaded from there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StructField, StructType

from ..session import new_scratch_dir, remove_scratch_dir
from ..operators.documents import JSON_OPTIONS
from .tables import insert_append, replace_window

BATCH_MAX_ROWS = 5_000_000
BATCH_MAX_BYTES = 100_000_000


def _batcher(max_rows: int, max_bytes: int):
    """Greedy consecutive batches per task, found with cumulative sums: one
    vectorised step per batch boundary, never one Python step per row."""
    def assign(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        local, rows, size = 0, 0, 0
        for batch in batches:
            lengths = batch.column("_bytes").to_numpy(zero_copy_only=False).astype(np.int64)
            n = len(lengths)
            ids = np.empty(n, dtype=np.int64)
            i = 0
            while i < n:
                cum = np.cumsum(lengths[i:i + (max_rows - rows)]) + size
                k = int(np.searchsorted(cum, max_bytes, side="right"))
                if k == 0:
                    if rows:
                        local, rows, size = local + 1, 0, 0
                        continue
                    k = 1
                ids[i:i + k] = (part << 32) | local
                rows, size, i = rows + k, int(cum[k - 1]), i + k
                if i < n:
                    local, rows, size = local + 1, 0, 0
            yield batch.append_column("_batch", pa.array(ids, type=pa.int64()))
    return assign


def assign_batches(df: DataFrame, max_rows: int = BATCH_MAX_ROWS, max_bytes: int = BATCH_MAX_BYTES) -> DataFrame:
    """Add ``payload`` (JSON line), ``_bytes`` and ``_batch`` columns."""
    payload = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), JSON_OPTIONS)
    with_len = df.select(payload.alias("payload")).withColumn("_bytes", F.octet_length("payload").cast("long"))
    schema = StructType(with_len.schema.fields + [StructField("_batch", LongType())])
    return with_len.mapInArrow(_batcher(max_rows, max_bytes), schema)


def match_names(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with the column names and order of ``schema``, matched whatever their case.
    Missing, surplus and doubled columns raise."""
    own, wanted = sorted(c.lower() for c in df.columns), sorted(f.name.lower() for f in schema)
    if own != wanted:
        raise ValueError(f"columns differ: the source has {own}, the target {wanted}")
    sources = {c.lower(): F.col(f"`{c}`") for c in df.columns}
    return df.select(*[sources[f.name.lower()].alias(f.name) for f in schema])


@dataclass
class BulkLoadResult:
    rows: int
    failed_rows: int
    batches: int
    max_batch_rows: int
    max_batch_bytes: int
    payload_path: str


def bulk_load(df: DataFrame, table: str, *, max_rows: int = BATCH_MAX_ROWS, max_bytes: int = BATCH_MAX_BYTES,
              pre_statements: list[str] = (), truncate: bool = False,
              delete_window: Column | None = None) -> BulkLoadResult:
    """Pre-delete (``truncate`` the table, or delete the rows matching
    ``delete_window``), run the pre-statements, then load ``df`` into
    ``table``. Columns match by name, whatever their case; one that either side
    lacks raises. A row with a value that does not convert to the target's type
    counts as failed, and any failed row fails the run (raises) before the
    target is touched."""
    spark = df.sparkSession
    target_schema = spark.table(table).schema
    path = new_scratch_dir(spark, "bulk-payload")
    assign_batches(match_names(df, target_schema), max_rows, max_bytes).write.parquet(path)
    staged = spark.read.parquet(path)
    stats = staged.groupBy("_batch").agg(F.count(F.lit(1)).alias("n"), F.sum("_bytes").alias("b")).agg(
        F.count(F.lit(1)).alias("batches"), F.max("n").alias("max_rows"), F.max("b").alias("max_bytes"),
        F.sum("n").alias("rows")).first()
    parsed = staged.select(F.from_json("payload", target_schema, JSON_OPTIONS).alias("r"),
                           F.from_json("payload", "map<string,string>").alias("sent"))
    lost, values = F.lit(False), []
    for field in target_schema.fields:
        value, sent = F.col(f"r.`{field.name}`"), F.col("sent")[field.name]
        if not isinstance(field.dataType, (ArrayType, MapType, StructType)):
            value = F.coalesce(value, sent.try_cast(field.dataType))
        lost = lost | (sent.isNotNull() & value.isNull())
        values.append(value.alias(field.name))
    failed = parsed.where(F.coalesce(lost, F.lit(True))).count()
    if failed:
        remove_scratch_dir(spark, path)
        raise ValueError(f"{failed} rows failed to load into {table}")
    if truncate:
        spark.sql(f"TRUNCATE TABLE {table}")
    elif delete_window is not None:
        replace_window(spark.table(table).limit(0), table, delete_window)
    for statement in pre_statements:
        spark.sql(statement)
    insert_append(parsed.select(*values), table)
    return BulkLoadResult(int(stats["rows"] or 0), failed, int(stats["batches"] or 0), int(stats["max_rows"] or 0),
                          int(stats["max_bytes"] or 0), path)
