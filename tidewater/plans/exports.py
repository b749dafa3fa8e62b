"""Reports on exports: warehouse file batches prepared for subscribers and
the per-file deliveries to them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_scratch_dir
from ..sinks.files import cluster_by_partition, replace_text_partitions
from ..sources.tables import read_table
from ..sources.warehouse import read_text_lines, text_scan

# The seven delivery states of an exported file, in workflow order.
DELIVERY_STATES = ["sync_ready", "syncing", "sync_success", "sync_fail", "executing", "exec_success", "exec_fail"]


def newest_delivery() -> Column:
    """Whether a delivery is the newest of its file to its subscriber. One
    without a file id counts on its own."""
    order = Window.partitionBy("customer_id", "file_id").orderBy(F.col("exec_id").desc())
    return (F.row_number().over(order) == 1) | F.col("file_id").isNull()


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """The newest delivery (greatest ``exec_id``) of each file to each subscriber."""
    order = Window.partitionBy("customer_id", "file_id").orderBy(F.col("exec_id").desc())
    return deliveries.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank")


def export_progress(deliveries: DataFrame, batches: DataFrame) -> DataFrame:
    """Per subscriber and batch: executed rows as a percentage of the
    batch's rows, rounded half up to two decimals (exact integer rounding);
    NULL when the batch is missing or empty. A batch whose files were all
    delivered again in later batches stays, with 0 rows."""
    counted = F.when(F.col("newest"), F.col("exec_rows"))
    per = (deliveries.withColumn("newest", newest_delivery()).groupBy("customer_id", "batch_id")
           .agg(F.coalesce(F.sum(counted), F.lit(0)).cast("bigint").alias("exec_rows")))
    joined = per.join(batches.select("batch_id", F.col("row_num").alias("total_rows")), "batch_id", "left")
    total, done = F.col("total_rows"), F.col("exec_rows")
    hundredths = F.floor((done * 20000 + total) / (total * 2))
    progress = F.when(total.isNull() | (total == 0), F.lit(None)).otherwise(hundredths / F.lit(100.0))
    return joined.select("customer_id", "batch_id", "exec_rows", "total_rows", progress.cast("double").alias("progress"))


def run_export_progress(spark: SparkSession, tables: str) -> DataFrame:
    return export_progress(read_table(spark, tables, "deliveries"), read_table(spark, tables, "export_batches"))


EXPORT_PROGRESS_SQL = """
WITH ranked AS (SELECT *, file_id IS NULL
                OR row_number() OVER (PARTITION BY customer_id, file_id ORDER BY exec_id DESC) = 1 AS newest FROM deliveries),
per AS (SELECT customer_id, batch_id, CAST(sum(CASE WHEN newest THEN coalesce(exec_rows, 0) ELSE 0 END) AS BIGINT) AS exec_rows
        FROM ranked GROUP BY customer_id, batch_id)
SELECT per.customer_id, per.batch_id, per.exec_rows, b.row_num AS total_rows,
       CASE WHEN b.row_num IS NULL OR b.row_num = 0 THEN NULL
            ELSE floor((per.exec_rows * 20000 + b.row_num) / (b.row_num * 2)) / 100.0 END AS progress
FROM per LEFT JOIN export_batches b USING (batch_id)
"""


def export_status_totals(deliveries: DataFrame) -> DataFrame:
    """Delivered files in each of the seven states, zero-filled; other
    status values are not counted."""
    wide = deliveries.agg(*[F.count_if(F.col("status") == s).alias(s) for s in DELIVERY_STATES])
    return wide.unpivot([], DELIVERY_STATES, "status", "files")


def run_export_status_totals(spark: SparkSession, tables: str) -> DataFrame:
    return export_status_totals(read_table(spark, tables, "deliveries"))


EXPORT_STATUS_TOTALS_SQL = """
SELECT s.status, CAST(count(d.exec_id) AS BIGINT) AS files
FROM (VALUES ('sync_ready'), ('syncing'), ('sync_success'), ('sync_fail'), ('executing'), ('exec_success'),
             ('exec_fail')) s(status)
LEFT JOIN deliveries d ON d.status = s.status GROUP BY s.status
"""


def export_manifest(batches: DataFrame) -> DataFrame:
    """Per exported table partition: valid batches, files, rows and the
    largest shard count."""
    return (batches.where(F.col("is_valid")).groupBy("db", "tb", "partition_date").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("hdfs_file_num").cast("bigint").alias("files"),
        F.sum("row_num").cast("bigint").alias("rows"),
        F.max(F.col("db_shard_num").cast("bigint") * F.col("tb_shard_num")).cast("bigint").alias("shards")))


def run_export_manifest(spark: SparkSession, tables: str) -> DataFrame:
    return export_manifest(read_table(spark, tables, "export_batches"))


EXPORT_MANIFEST_SQL = """
SELECT db, tb, partition_date, count(*) AS batches, CAST(sum(hdfs_file_num) AS BIGINT) AS files,
       CAST(sum(row_num) AS BIGINT) AS rows, CAST(max(CAST(db_shard_num AS BIGINT) * tb_shard_num) AS BIGINT) AS shards
FROM export_batches WHERE is_valid GROUP BY db, tb, partition_date
"""


def file_manifest(table: DataFrame, partition_column: str = "partition_date",
                  shard_columns: tuple[str, ...] = ("db_id", "table_id")) -> DataFrame:
    """Per partition of a written file table: data files, rows and distinct
    shards, from each row's ``_metadata.file_path``. This is what an export
    batch records about the files it ships. One partial-then-final
    aggregate; the file names never reach the driver."""
    shards = [F.col(c) for c in shard_columns if c in table.columns]
    rows = table.select(F.col(partition_column), F.col("_metadata.file_path").alias("_file"), *shards)
    aggs = [F.countDistinct("_file").cast("bigint").alias("files"), F.count(F.lit(1)).alias("rows")]
    if shards:
        aggs.append(F.countDistinct(F.struct(*shards)).cast("bigint").alias("shards"))
    return rows.groupBy(partition_column).agg(*aggs)


def recent_deliveries(deliveries: DataFrame, page: int = 1, per_page: int = 25, customer_id: int | None = None,
                      batch_id: int | None = None) -> DataFrame:
    """Newest deliveries first (``create_time``, then ``exec_id``,
    descending), one page, optionally for one subscriber or batch. Only the
    first ``page * per_page`` rows are kept by a top-k sort."""
    if customer_id is not None:
        deliveries = deliveries.where(F.col("customer_id") == customer_id)
    if batch_id is not None:
        deliveries = deliveries.where(F.col("batch_id") == batch_id)
    upto = page * per_page
    order = [F.col("create_time").desc_nulls_last(), F.col("exec_id").desc()]
    top = deliveries.orderBy(*order).limit(upto)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.where(F.col("position") > upto - per_page).select(
        "position", "exec_id", "batch_id", "customer_id", "file_id", "status", "create_time")


DELIVERED_FILE = ("customer_id", "batch_id", "hdfs_url")


def retry_deliveries(deliveries: DataFrame, batches: DataFrame) -> DataFrame:
    """Files of valid batches that a subscriber still lacks after a failed attempt.

    A failed download starts again at ``download``, a failed execution at
    ``execute``. Files that were executed once, or whose last attempt is still
    under way, are left out.
    """
    newest = F.max_by(F.struct("exec_id", "status", "message"), "exec_id")
    files = deliveries.groupBy(*DELIVERED_FILE).agg(
        F.count(F.lit(1)).alias("attempts"), newest.alias("last"),
        F.max(F.coalesce(F.col("status") == "exec_success", F.lit(False))).alias("done"))
    stage = F.when(F.col("last.status") == "sync_fail", "download").when(F.col("last.status") == "exec_fail", "execute")
    lacking = files.where(~F.col("done")).withColumn("restart_from", stage).where("restart_from IS NOT NULL")
    return lacking.join(batches.where("is_valid").select("batch_id"), "batch_id", "left_semi").select(
        *DELIVERED_FILE, "attempts", F.col("last.exec_id").alias("last_exec_id"), F.col("last.message").alias("message"),
        "restart_from")


def new_attempts(files: DataFrame, deliveries: DataFrame, created: datetime) -> DataFrame:
    """A delivery row for each file of ``retry_deliveries``, to append to ``deliveries``.

    The attempt waits for its first stage: ``sync_ready`` before a download,
    ``sync_success`` before an execution. Columns that describe the file come from
    its last attempt, times and executed rows are empty, and ids follow the greatest.
    """
    last_id = deliveries.agg(F.coalesce(F.max("exec_id"), F.lit(0))).first()[0]
    fresh = {"exec_id": F.monotonically_increasing_id() + last_id + 1,
             "status": F.when(F.col("restart_from") == "download", "sync_ready").otherwise("sync_success"),
             "create_time": F.lit(created.isoformat(sep=" "))}
    carried = {"batch_id", "customer_id", "file_id", "hdfs_url", "file_rows"}
    again = deliveries.join(files.select(F.col("last_exec_id").alias("exec_id"), "restart_from"), "exec_id")
    return again.select(*[(F.col(f.name) if f.name in carried else fresh.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
                          for f in deliveries.schema])


def run_retry_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    return retry_deliveries(read_table(spark, tables, "deliveries"), read_table(spark, tables, "export_batches"))


RETRY_DELIVERIES_SQL = """
WITH f AS (SELECT customer_id, batch_id, hdfs_url, count(*) AS attempts, max(exec_id) AS last_exec_id,
                  count(*) FILTER (WHERE status = 'exec_success') AS done
           FROM deliveries GROUP BY ALL)
SELECT f.customer_id, f.batch_id, f.hdfs_url, f.attempts, f.last_exec_id, d.message,
       CASE d.status WHEN 'sync_fail' THEN 'download' ELSE 'execute' END AS restart_from
FROM f JOIN deliveries d ON d.exec_id = f.last_exec_id
WHERE f.done = 0 AND d.status IN ('sync_fail', 'exec_fail') AND f.batch_id IN (SELECT batch_id FROM export_batches WHERE is_valid)
"""

TABLE_PARTITION = ("db", "tb", "partition_date")


def export_tables(rows: DataFrame, path: str, separator: str = "|", compression: str | None = None) -> None:
    """Write every table partition of ``rows`` as delimited text in a folder of its
    own. Partitions that were exported before are replaced."""
    clustered = cluster_by_partition(rows, *TABLE_PARTITION, "row_id")
    replace_text_partitions(clustered, path, TABLE_PARTITION, separator, compression)


def exported_batches(spark: SparkSession, path: str, created: datetime) -> DataFrame:
    """One valid export batch per table partition below ``path``, with the number of
    its files and rows. A file with n rows has n lines, so no field is parsed."""
    lines = read_text_lines(spark, path, TABLE_PARTITION)
    batches = lines.groupBy(*TABLE_PARTITION).agg(
        F.count_distinct("_metadata.file_path").cast("int").alias("hdfs_file_num"), F.count(F.lit(1)).alias("row_num"))
    stamp = F.lit(created.isoformat(sep=" ")).cast("timestamp_ntz")
    number = F.shiftrightunsigned(F.xxhash64(*TABLE_PARTITION, stamp.cast("string")), 1)
    return batches.select(number.alias("batch_id"), *TABLE_PARTITION, "hdfs_file_num", "row_num",
                          F.lit(True).alias("is_valid"), stamp.alias("create_time"))


def run_export_tables(spark: SparkSession, tables: str, separator: str = "|", compression: str | None = "gzip") -> DataFrame:
    """Export all warehouse tables, register their batches, and read the files back
    as a subscriber does."""
    rows = read_table(spark, tables, "dwd_rows")
    path = new_scratch_dir(spark, "export")
    export_tables(rows, f"{path}/files", separator, compression)
    exported_batches(spark, f"{path}/files", datetime.now()).write.parquet(f"{path}/batches")
    return text_scan(spark, f"{path}/files", rows.schema, partition_column=TABLE_PARTITION, separator=separator,
                     escaped=True).select(*rows.columns)


EXPORT_TABLES_SQL = "SELECT * FROM dwd_rows"
