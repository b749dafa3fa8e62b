"""Bulk loads that resume after an interruption.

Every batch of a load has a label. The serving store takes a labelled batch whole or
not at all, and takes no label twice. A load that is repeated asks the store which
labels it holds and sends only the others, so rows are neither lost nor doubled even
if the earlier run ended before it learned that its last batch had arrived.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .bulk import BATCH_MAX_BYTES, BATCH_MAX_ROWS, JSON_OPTIONS, _batcher, match_names

LABEL = "_label"


@dataclass
class Sent(WriterCommitMessage):
    batches: int


class BatchWriter(DataSourceArrowWriter):
    """Sends the batches of one task, whose rows arrive sorted by label."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Sent:
        sent = 0
        for label, parts in groupby(self._runs(iterator), lambda run: run[0]):
            self.send(label, pa.Table.from_batches([rows for _, rows in parts]))
            sent += 1
        return Sent(sent)

    def _runs(self, iterator: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in iterator:
            ends = pc.run_end_encode(batch[LABEL])
            start = 0
            for label, end in zip(ends.values.to_pylist(), ends.run_ends.to_pylist()):
                yield label, batch.slice(start, end - start).drop_columns([LABEL])
                start = end

    def send(self, label: str, rows: pa.Table) -> None:
        """Add a batch unless the store has one of that label. A file appears under
        its final name only when it is complete."""
        files, folder = pa.fs.FileSystem.from_uri(self.folder)
        files.create_dir(folder)
        if files.get_file_info(f"{folder}/{label}.parquet").type == pa.fs.FileType.NotFound:
            unfinished = f"{folder}/.{label}-{uuid.uuid4().hex}"
            pq.write_table(rows, unfinished, filesystem=files)
            files.move(unfinished, f"{folder}/{label}.parquet")


class LabelledFiles(DataSource):
    """A serving store kept as one Parquet file per label. A store behind a bulk-load
    interface needs a subclass of ``BatchWriter`` with its own ``send``."""

    @classmethod
    def name(cls) -> str:
        return "labelled_files"

    def writer(self, schema: StructType, overwrite: bool) -> BatchWriter:
        return BatchWriter(self.options["path"])


def _exists(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(f.getPath().getParent()) for f in found or [])


def matched_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with the names, order and types of ``schema``, see ``match_names``. A value
    that the target's type can't hold raises when it is read."""
    df = match_names(df, schema)
    columns = []
    for field in schema:
        source = F.col(f"`{field.name}`")
        value = source.try_cast(field.dataType)
        lost = F.raise_error(F.lit(f"a value of {field.name} does not fit {field.dataType.simpleString()}"))
        columns.append(F.when(source.isNotNull() & value.isNull(), lost.cast(field.dataType)).otherwise(value).alias(field.name))
    return df.select(*columns)


def resume_bulk_load(df: DataFrame, target: str, schema: StructType, load: str, journal: str, *,
                     max_rows: int = BATCH_MAX_ROWS, max_bytes: int = BATCH_MAX_BYTES,
                     store: type[DataSource] = LabelledFiles) -> int:
    """Load ``df`` into the store at ``target`` and return the number of batches sent.

    The first run cuts the rows into labelled batches and keeps them in the folder
    ``journal``; a repeated run of the same ``load`` finds them there, so that equal
    labels mean equal rows. Nothing is sent before every row has been checked. The
    journal stays when the load is done: with it, repeating the load sends nothing.
    """
    spark = df.sparkSession
    labelled = StructType([*schema, StructField(LABEL, StringType())])
    if not (complete := _exists(spark, f"{journal}/{load}-*/_SUCCESS")):
        rows = matched_columns(df, schema)
        size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns]), JSON_OPTIONS)).cast("long")
        sized = rows.withColumn("_bytes", size)
        numbered = sized.mapInArrow(_batcher(max_rows, max_bytes), StructType([*sized.schema, StructField("_batch", LongType())]))
        path = f"{journal}/{load}-{uuid.uuid4().hex}"
        numbered.select(*[f"`{f.name}`" for f in schema], F.concat(F.lit(f"{load}-"), F.hex("_batch")).alias(LABEL)).write.parquet(path)
        complete = [path]
    waiting = spark.read.schema(labelled).parquet(complete[0])
    if _exists(spark, f"{target}/*.parquet"):
        held = spark.read.schema(schema).parquet(target).select(
            F.regexp_replace("_metadata.file_name", r"\.parquet$", "").alias(LABEL)).distinct()
        waiting = waiting.join(held, LABEL, "left_anti").select(*labelled.names)
    sent = waiting.select(LABEL).distinct().count()
    if sent:
        spark.dataSource.register(store)
        waiting.repartition(LABEL).sortWithinPartitions(LABEL).write.format(store.name()).mode("append").save(target)
    return sent
