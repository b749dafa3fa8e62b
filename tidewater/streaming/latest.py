"""Keep the latest row per key in a target, fed by a stream of landed files.

Each micro-batch is reduced to one row per key, then merged into the target
by rewriting only the key buckets the batch touches: the target is
partitioned by ``_bucket = pmod(xxhash64(keys), buckets)``. Within a touched
bucket the new state is the top-1 per key over the target rows and the
batch, so a late older version never replaces a newer one and replaying a
batch changes nothing. The stream's checkpoint records which files were
processed, so a restart resumes where it stopped and no file is taken twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..operators.dedup import latest_per_key
from ..session import new_scratch_dir, remove_scratch_dir

BUCKET, SLICE = "_bucket", "_slice"


def bucket_of(keys: list[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _current_target(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The target read with a declared schema (no inference job), or None
    before the first batch has written it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def _fix_buckets(spark: SparkSession, path: str, buckets: int) -> None:
    """Note the bucket count beside the target's files; raise if it has another one,
    with which keys would be looked for in the wrong buckets."""
    note = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_buckets")
    files = note.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(note):
        stream = files.open(note)
        known = stream.readInt()
        if known != buckets:
            raise ValueError(f"{path} has {known} buckets, not {buckets}")
    else:
        stream = files.create(note)
        stream.writeInt(buckets)
    stream.close()


def _complete(spark: SparkSession, path: str) -> bool:
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def _by_bucket(rows: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Gather rows by bucket. With more shuffle partitions than buckets, each bucket is cut
    into slices by key, so that as many tasks share the work."""
    slices = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // buckets)
    return rows.withColumn(SLICE, F.pmod(F.hash(*[F.col(k) for k in keys]), F.lit(slices))).repartition(BUCKET, SLICE)


def merge_latest(batch: DataFrame, target_path: str, keys: list[str], order, buckets: int,
                 stage_path: str | None = None) -> None:
    """Merge one batch into the target, rewriting only touched buckets.

    The target rows of the touched buckets are selected by a semi-join on
    the bucket partition column, so dynamic partition pruning skips the
    other buckets' files; the merged rows only hold touched buckets, so the
    dynamic overwrite replaces exactly those. The batch is cut to one row per key
    first. Then the target's rows are exchanged once, by bucket: keys are compared
    and files written where the rows lie.

    The overwrite is not atomic. ``stage_path``, the same for every attempt at
    a batch, holds the merged rows until they are in place: an attempt that
    finds them complete applies them again instead of reading a target that
    an interrupted attempt may have left without some of its buckets.
    """
    spark = batch.sparkSession
    columns = batch.columns
    stage = stage_path or new_scratch_dir(spark, "latest-merge")
    schema = StructType([*batch.schema.fields, StructField(BUCKET, IntegerType())])
    _fix_buckets(spark, target_path, buckets)
    if not _complete(spark, stage):
        incoming = latest_per_key(batch, keys, order).withColumn(BUCKET, bucket_of(keys, buckets))
        current = _current_target(spark, target_path, schema)
        merged = incoming
        if current is not None:
            touched = batch.select(bucket_of(keys, buckets).alias(BUCKET)).distinct()
            current = current.join(F.broadcast(touched), BUCKET, "left_semi").select(*columns, BUCKET)
            merged = current.unionByName(incoming)
        merged = _by_bucket(merged, keys, buckets)
        if current is not None:
            merged = latest_per_key(merged, [BUCKET, SLICE, *keys], order)
        (merged.select(*columns, BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(BUCKET).parquet(stage))
    staged = spark.read.schema(schema).parquet(stage)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(target_path))
    remove_scratch_dir(spark, stage)


def read_latest(spark: SparkSession, target_path: str, schema: StructType) -> DataFrame:
    """The target without its bucket column; without rows before the first batch."""
    stored = _current_target(spark, target_path, StructType([*schema.fields, StructField(BUCKET, IntegerType())]))
    return spark.createDataFrame([], schema) if stored is None else stored.select(*schema.names)


def stream_latest(spark: SparkSession, landing_path: str, schema: StructType, target_path: str,
                  checkpoint_location: str, keys: list[str], order, *, buckets: int = 64,
                  max_files_per_trigger: int | None = None, available_now: bool = True,
                  after: Callable[[SparkSession, int], None] | None = None):
    """Start the stream over ``landing_path`` (declared schema, never
    inferred). With ``available_now`` it processes every file present and
    stops; otherwise it keeps running. ``after`` is called with the session and the
    batch's number once a batch is merged, again if the batch is repeated after a
    restart. Returns the streaming query."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.load(landing_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, target_path, keys, order, buckets, f"{checkpoint_location}/merge-{batch_id}")
        if after:
            after(batch.sparkSession, batch_id)

    writer = (source.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
