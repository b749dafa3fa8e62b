"""Loads: reruns are safe, neighbouring partitions survive, empty input
behaves, and written data reads back exactly."""

import tempfile
import uuid
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from tidewater.operators.dedup import latest_per_key
from tidewater.operators.shard import hex_shard
from tidewater.operators.windows import run_window_predicate
from tidewater.sinks import files, tables
from tidewater.sinks.bulk import assign_batches
from tidewater.sinks.ledger import LEDGER_SCHEMA, append_runs, expire_runs, read_ledger
from tidewater.sources.warehouse import sharded_partition_scan, text_scan
from tidewater.spec import RunContext
from tidewater.streaming.jobs import incremental_sync
from tidewater.streaming.latest import read_latest

SCHEMA = StructType([StructField("k", StringType()), StructField("v", LongType()),
                     StructField("u", TimestampNTZType()), StructField("partition_date", StringType())])


def _folder():
    return tempfile.mkdtemp(prefix="tidewater-test-")


def _db(spark):
    name = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{_folder()}'")
    return name


def _bag(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_overwrite_partition_is_idempotent_and_local(spark):
    path = _folder() + "/t"
    base = spark.createDataFrame([("a", 1, None, "20240101"), ("b", 2, None, "20240102"), ("b", 2, None, "20240102")],
                                 SCHEMA)
    files.append_partition(base, path, fmt="parquet")
    batch = spark.createDataFrame([("c", 3, None, "20240102")], SCHEMA)
    for _ in range(2):
        files.overwrite_partition(batch, path, fmt="parquet")
    def read():
        return spark.read.schema(SCHEMA).parquet(path)

    assert _bag(read()) == _bag(spark.createDataFrame([("a", 1, None, "20240101"), ("c", 3, None, "20240102")], SCHEMA))
    files.overwrite_partition(batch.limit(0), path, fmt="parquet")
    assert read().count() == 2


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    table = f"{_db(spark)}.t"
    spark.createDataFrame([("a", 1, datetime(2024, 1, 2), "p"), ("b", 2, None, "p")], SCHEMA).write.saveAsTable(table)
    batch = spark.createDataFrame([("a", 9, datetime(2024, 1, 1), "q"), ("c", 3, None, "q")], SCHEMA)
    for _ in range(2):
        tables.upsert(batch, table, ["k"])
    assert _bag(spark.table(table)) == _bag(spark.createDataFrame(
        [("a", 9, datetime(2024, 1, 1), "q"), ("b", 2, None, "p"), ("c", 3, None, "q")], SCHEMA))


def test_replace_window_keeps_null_versions_and_clears_on_empty_batch(spark):
    table = f"{_db(spark)}.t"
    rows = [("in", 1, datetime(2024, 2, 15, 5), "p"), ("out", 2, datetime(2024, 2, 14, 5), "p"),
            ("null", 3, None, "p"), ("edge", 4, datetime(2024, 2, 16), "p")]
    spark.createDataFrame(rows, SCHEMA).write.saveAsTable(table)
    window = run_window_predicate("u", RunContext("update", "20240215"))
    tables.replace_window(spark.createDataFrame([], SCHEMA), table, window)
    assert sorted(r.k for r in spark.table(table).collect()) == ["edge", "null", "out"]


def test_truncate_load_keeps_definition(spark):
    table = f"{_db(spark)}.t"
    spark.createDataFrame([("a", 1, None, "p")] * 3, SCHEMA).write.saveAsTable(table)
    before = spark.table(table).schema
    tables.truncate_load(spark.createDataFrame([("b", 2, None, "p")], SCHEMA), table)
    tables.truncate_load(spark.createDataFrame([("b", 2, None, "p")], SCHEMA), table)
    assert spark.table(table).schema == before and [r.k for r in spark.table(table).collect()] == ["b"]
    tables.truncate_load(spark.createDataFrame([], SCHEMA), table)
    assert spark.table(table).count() == 0


def test_drop_partition_and_missing_partition(spark):
    table = f"{_db(spark)}.t"
    rows = [("a", 1, None, "20240101"), ("b", 2, None, "20240102")]
    spark.createDataFrame(rows, SCHEMA).write.partitionBy("partition_date").saveAsTable(table)
    tables.drop_partition(spark, table, {"partition_date": "20240102"})
    tables.drop_partition(spark, table, {"partition_date": "19990101"})
    assert [r.k for r in spark.table(table).collect()] == ["a"]


def test_expire_runs_rewrites_only_affected_days(spark):
    table = f"{_db(spark)}.runs"
    def run(i, state, created):
        return (i, 1, "20240101", "update", "x", state, None, None, None, None, 0, None, None, None, None, created,
                created)
    rows = [run(1, 1, datetime(2024, 1, 1)), run(2, 0, datetime(2024, 1, 1)), run(3, 1, datetime(2024, 1, 2)),
            run(4, 1, datetime(2024, 3, 30))]
    append_runs(spark.createDataFrame(rows, LEDGER_SCHEMA), table)
    days = expire_runs(spark, table, datetime(2024, 3, 31))
    assert sorted(days) == ["20240101", "20240102"]
    assert sorted(r.run_id for r in read_ledger(spark, table).collect()) == [2, 4]


def test_resharded_files_reunite(spark):
    path = _folder() + "/r"
    keys = ["00", "ab", "AB", "zz", None, "f", "ff", "3f7f52dbc1d2afbd53061c0f26715787"]
    df = spark.createDataFrame([(k, i, None, "20240215") for i, k in enumerate(keys)], SCHEMA)
    files.write_sharded(hex_shard(df.withColumnRenamed("k", "md5_id"), "md5_id"), path, "all", fmt="parquet")
    back = sharded_partition_scan(spark, path, df.withColumnRenamed("k", "md5_id").schema,
                                  RunContext("update", "20240215"), fmt="parquet")
    assert _bag(back.select("md5_id", "v")) == _bag(df.select("k", "v"))


def test_text_round_trip_keeps_odd_text(spark):
    path = _folder() + "/text"
    schema = StructType([StructField("id", LongType()), StructField("remark", StringType()),
                         StructField("amount", DecimalType(38, 6)), StructField("n", IntegerType()),
                         StructField("partition_date", StringType())])
    # made-up remarks covering quotes, the word NULL, unicode and empty text
    rows = [(1, "", Decimal("1.500000"), 1, "20240215"), (2, "NULL", None, None, "20240215"),
            (3, 'say "hi"', Decimal("0.000001"), 3, "20240215"), (4, None, Decimal("-2"), 4, "20240215"),
            (5, "注册资本 變更", Decimal("123456789.123456"), 5, "20240215"),
            (6, "line one\nline two\r\n\tend", None, 6, "20240215"), (7, "a\u0001b\\c\\\\n", None, 7, "20240215"),
            (8, "\\N", None, 8, "20240215"), (9, "\\", None, 9, "20240215"), (10, "\\1\\n", None, 10, "20240215")]
    df = spark.createDataFrame(rows, schema)
    files.overwrite_table(df, path, "partition_date", fmt="text")
    back = text_scan(spark, path, schema, RunContext("update", "20240215"), escaped=True)
    assert _bag(back) == _bag(df)


def test_bulk_batches_respect_both_caps(spark):
    df = spark.range(0, 1000).select(F.col("id"), F.repeat(F.lit("x"), (F.col("id") % 17).cast("int")).alias("s"))
    batched = assign_batches(df.repartition(3), max_rows=50, max_bytes=900)
    stats = batched.groupBy("_batch").agg(F.count(F.lit(1)).alias("n"), F.sum("_bytes").alias("b")).collect()
    assert sum(r.n for r in stats) == 1000
    assert max(r.n for r in stats) <= 50 and max(r.b for r in stats) <= 900


def test_incremental_sync_equals_one_batch_over_everything(spark):
    landing, target, ckpt = _folder() + "/in", _folder() + "/out", _folder() + "/ck"
    schema = StructType([StructField("md5_id", StringType()), StructField("change_id", LongType()),
                         StructField("local_row_update_time", TimestampNTZType()),
                         StructField("cdc_sync_date", TimestampNTZType())])
    t = datetime(2024, 1, 1)
    parts = [[("a", 1, t, t), ("b", 2, None, t)], [("a", 3, None, t), (None, 4, t, t)], [("b", 5, t, t), (None, 6, None, t)]]
    for i, p in enumerate(parts):
        spark.createDataFrame(p, schema).write.mode("append").parquet(landing)
        incremental_sync(spark, landing, schema, target, ckpt, buckets=4, max_files_per_trigger=1).awaitTermination()
    incremental_sync(spark, landing, schema, target, ckpt, buckets=4).awaitTermination()
    everything = spark.createDataFrame([r for p in parts for r in p], schema)
    assert _bag(read_latest(spark, target, schema)) == _bag(latest_per_key(everything))


def test_bucketed_upsert_rewrites_only_touched_buckets(spark):
    table = f"{_db(spark)}.t"
    rows = [(f"k{i}", i, None, "p") for i in range(40)]
    base = spark.createDataFrame(rows, SCHEMA).withColumn("b", tables.key_bucket(["k"], 8))
    base.write.partitionBy("b").saveAsTable(table)
    files_before = {r[0] for r in spark.table(table).select(F.input_file_name()).collect()}
    batch = spark.createDataFrame([("k3", 300, None, "q"), ("new", 1, None, "q")], SCHEMA)
    for _ in range(2):
        tables.upsert(batch, table, ["k"], bucket_column="b", buckets=8)
    got = {r.k: r.v for r in spark.table(table).collect()}
    assert len(got) == 41 and got["k3"] == 300 and got["new"] == 1 and got["k4"] == 4
    files_after = {r[0] for r in spark.table(table).select(F.input_file_name()).collect()}
    touched = {r[0] for r in batch.select(tables.key_bucket(["k"], 8)).collect()}
    kept = {f for f in files_before if not any(f"b={t}/" in f for t in touched)}
    assert kept and kept <= files_after


def test_empty_full_loads_leave_the_target(spark):
    path = _folder() + "/full"
    rows = spark.createDataFrame([("0a", 1, None, "20240101")], SCHEMA)
    files.overwrite_table(rows, path, fmt="parquet")
    assert files.overwrite_table(rows.limit(0), path, fmt="parquet") is False
    assert spark.read.schema(SCHEMA).parquet(path).count() == 1
    sharded = _folder() + "/sharded"
    keyed = hex_shard(rows.withColumnRenamed("k", "md5_id"), "md5_id")
    files.write_sharded(keyed, sharded, "all", fmt="parquet")
    files.write_sharded(keyed.limit(0), sharded, "all", fmt="parquet")
    assert spark.read.parquet(sharded).count() == 1


def test_file_manifest_counts_files_rows_and_shards(spark):
    from tidewater.plans.exports import file_manifest

    path = _folder() + "/m"
    keys = ["00", "01", "10", "ff", "ff", "zz"]
    rows = spark.createDataFrame([(k, i, None, "20240215" if i < 4 else "20240216") for i, k in enumerate(keys)],
                                 SCHEMA).withColumnRenamed("k", "md5_id")
    files.write_sharded(hex_shard(rows, "md5_id"), path, "all", fmt="parquet")
    schema = StructType(list(rows.schema.fields) + [StructField("db_id", IntegerType()),
                                                    StructField("table_id", IntegerType())])
    table = spark.read.schema(schema).parquet(path)
    got = {r.partition_date: (r.files, r.rows, r.shards) for r in file_manifest(table).collect()}
    assert got == {"20240215": (4, 4, 4), "20240216": (2, 2, 2)}


def test_replace_window_rewrites_only_touched_partitions(spark):
    table = f"{_db(spark)}.t"
    rows = [("a", 1, datetime(2024, 2, 15, 5), "p1"), ("b", 2, datetime(2024, 2, 10), "p1"),
            ("c", 3, datetime(2024, 2, 15, 6), "p2"), ("d", 4, None, "p3"), ("e", 5, datetime(2024, 2, 1), "p4")]
    spark.createDataFrame(rows, SCHEMA).write.partitionBy("partition_date").saveAsTable(table)
    before = {r[0] for r in spark.table(table).where("partition_date IN ('p3', 'p4')")
              .select(F.input_file_name()).collect()}
    window = run_window_predicate("u", RunContext("update", "20240215"))
    batch = spark.createDataFrame([("a", 10, datetime(2024, 2, 15, 7), "p1"), ("z", 9, datetime(2024, 2, 15, 8), "p5")],
                                  SCHEMA)
    for _ in range(2):
        tables.replace_window(batch, table, window)
    got = sorted((r.k, r.v, r.partition_date) for r in spark.table(table).collect())
    assert got == [("a", 10, "p1"), ("b", 2, "p1"), ("d", 4, "p3"), ("e", 5, "p4"), ("z", 9, "p5")]
    after = {r[0] for r in spark.table(table).where("partition_date IN ('p3', 'p4')")
             .select(F.input_file_name()).collect()}
    assert before == after


def test_scans_of_a_missing_partition_read_no_rows(spark):
    path = _folder() + "/scan"
    rows = spark.createDataFrame([("00", 1, None, "20240101")], SCHEMA).withColumnRenamed("k", "md5_id")
    files.append_partition(rows, path, fmt="parquet")
    ctx = RunContext("update", "20240301")
    from tidewater.sources.warehouse import columnar_scan

    assert columnar_scan(spark, path, ["md5_id", "v", "u"], ctx, fmt="parquet").count() == 0
    assert columnar_scan(spark, path, ["md5_id", "v", "u"], RunContext("update", "20240101"),
                         fmt="parquet").count() == 1
    text = _folder() + "/text"
    files.overwrite_table(rows, text, "partition_date", fmt="text")
    assert text_scan(spark, text, rows.schema, ctx).count() == 0
    sharded = _folder() + "/sh"
    files.write_sharded(hex_shard(rows, "md5_id"), sharded, "all", fmt="parquet")
    assert sharded_partition_scan(spark, sharded, rows.schema, ctx, fmt="parquet").count() == 0
