"""Loads that must not lose, repeat or silently change rows."""

import os
import tempfile
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidewater.functions.logs import ROWS_READ_MARKER, marker_count
from tidewater.plans.custom import RunVariables, run_sql_step
from tidewater.plans.exports import export_progress
from tidewater.plans.feeds import subscription_rows
from tidewater.plans.loads import LoadResult, retry_failed
from tidewater.plans.reports import blocked_loads, outcome_events, record_run_outcomes
from tidewater.sinks.bulk import bulk_load
from tidewater.sinks import tables
from tidewater.sinks.files import write_files
from tidewater.sinks.tables import upsert
from tidewater.sources.shards import physical_tables
from tidewater.sources.warehouse import columnar_scan, text_scan
from tidewater.spec import RunContext, ShardRule
from tidewater.streaming import latest


@pytest.fixture
def table(spark):
    db = f"s_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tempfile.mkdtemp(prefix='tidewater-test-')}'")
    return f"{db}.t"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_bulk_load_fails_before_touching_the_target(spark, table):
    spark.createDataFrame([(1, "a")], "k int, v string").write.saveAsTable(table)
    bad = spark.createDataFrame([("2", "b"), ("x3", "c")], "k string, v string")
    with pytest.raises(ValueError, match="1 rows failed"):
        bulk_load(bad, table, truncate=True)
    assert rows(spark.table(table)) == [(1, "a")]
    assert bulk_load(bad.where("k = '2'"), table, truncate=True).rows == 1
    assert rows(spark.table(table)) == [(2, "b")]


def test_bulk_load_matches_names_whatever_their_case(spark, table):
    spark.createDataFrame([], "id int, name string").write.saveAsTable(table)
    bulk_load(spark.createDataFrame([("a", 1)], "Name string, ID int"), table)
    assert rows(spark.table(table)) == [(1, "a")]
    for columns in ("id int", "id int, name string, more int"):
        with pytest.raises(ValueError, match="columns differ"):
            bulk_load(spark.createDataFrame([], columns), table)


def test_upsert_counts_rows_without_a_key(spark, table):
    spark.createDataFrame([("a", 1)], "k string, v int").write.saveAsTable(table)
    for _ in range(2):
        assert upsert(spark.createDataFrame([(None, 5), ("a", 2)], "k string, v int"), table, ["k"]) == 1
    assert rows(spark.table(table)) == [("a", 2)]


def test_upsert_moves_a_key_between_partitions(spark, table):
    first = spark.createDataFrame([("a", 1, "p1"), ("b", 1, "p2"), ("c", 1, "p3")], "k string, v int, p string")
    first.write.partitionBy("p").saveAsTable(table)
    untouched = spark.table(table).where("p = 'p3'").select("_metadata.file_path").first()[0]
    upsert(spark.createDataFrame([("a", 2, "p2")], first.schema), table, ["k"])
    assert rows(spark.table(table)) == [("a", 2, "p2"), ("b", 1, "p2"), ("c", 1, "p3")]
    assert spark.table(table).where("p = 'p3'").select("_metadata.file_path").first()[0] == untouched
    with pytest.raises(ValueError, match="repeats"):
        upsert(spark.createDataFrame([("a", 2, "p2"), ("a", 3, "p1")], first.schema), table, ["k"])


def test_window_replace_touches_only_its_months(spark, table):
    old = spark.createDataFrame([(i, datetime(2024, m, 9)) for i, m in enumerate((1, 2, 2, 3))] + [(9, None)], "k int, t timestamp_ntz")
    old.withColumn("month", tables.period("t")).write.format("parquet").partitionBy("month").saveAsTable(table)
    files = {r.k: r.file_path for r in spark.table(table).select("k", "_metadata.file_path").collect()}
    batch = spark.createDataFrame([(7, datetime(2024, 2, 9))], old.schema)
    for _ in range(2):
        tables.replace_window(batch, table, F.to_date("t") == "2024-02-09", "month", "t")
    found = {r.k: (r.month, r.file_path) for r in spark.table(table).select("k", "month", "_metadata.file_path").collect()}
    assert found.pop(7)[0] == "202402"
    assert found == {0: ("202401", files[0]), 3: ("202403", files[3]), 9: (None, files[9])}


def test_scans_keep_all_columns_and_report_missing_tables(spark):
    path = tempfile.mkdtemp(prefix="tidewater-test-") + "/t"
    spark.createDataFrame([(1, 2, "20240101")], "a int, b int, partition_date string").write.partitionBy(
        "partition_date").parquet(path)
    with pytest.raises(ValueError, match="without a name"):
        columnar_scan(spark, path, ["a"], fmt="parquet")
    wide = columnar_scan(spark, path, ["a", "b", "c"], fmt="parquet").first()
    assert tuple(wide) == (1, 2, None, "20240101")
    for ctx in (None, RunContext("update", "20240101")):
        with pytest.raises(Exception, match="PATH_NOT_FOUND"):
            text_scan(spark, path + "-missing", spark.read.parquet(path).schema, ctx).count()
    os.makedirs(f"{path}/partition_date=20240100")
    with open(f"{path}/partition_date=20240100/a.parquet", "w") as broken:  # deliberately corrupted for the test
        broken.write("no table file")
    assert columnar_scan(spark, path, ["a", "b"], RunContext("update", "20240101"), fmt="parquet").count() == 1


def test_plain_text_and_other_separators(spark):
    path = tempfile.mkdtemp(prefix="tidewater-test-") + "/t"
    data = spark.createDataFrame([("C:\\new", "ab|cd")], "a string, b string")
    data.select(F.concat_ws("|", "a", F.lit("x")).alias("value")).write.text(path)
    assert rows(text_scan(spark, path, data.schema, partition_column=None, separator="|")) == [("C:\\new", "x")]
    write_files(data, path + "2", fmt="text", separator="|")
    assert rows(text_scan(spark, path + "2", data.schema, partition_column=None, separator="|", escaped=True)) == rows(data)


def test_long_logs_with_emoji(spark):
    text = "line 😀\n" * 200_000 + f"{ROWS_READ_MARKER} : 42\n{ROWS_READ_MARKER} : 7"
    logs = spark.createDataFrame([(text,), (f"{ROWS_READ_MARKER} none {ROWS_READ_MARKER}: 5",)], "content string")
    assert [r[0] for r in logs.select(marker_count(F.col("content"), ROWS_READ_MARKER)).collect()] == [42, 0]


def test_custom_suffixes_add_to_numbered_shards():
    rule = ShardRule("ent", "branch", tb_split=True, tb_start=0, tb_end=1, custom_db_suffixes=("_log",))
    assert physical_tables(rule) == [("ent", "branch_0"), ("ent", "branch_1"), ("ent_log", "branch")]


def test_outcomes_are_recorded_once(spark, sf_small):
    runs = spark.read.parquet(f"{sf_small}/sync_runs.parquet").limit(50)
    logs = spark.read.parquet(f"{sf_small}/job_logs.parquet").join(runs.select("run_id"), "run_id", "left_semi")
    ledger, clock = runs, datetime(2024, 5, 1)
    for _ in range(3):
        current = outcome_events(record_run_outcomes(logs, runs), ledger, clock)
        ledger = ledger.unionByName(current.select(*ledger.columns)).checkpoint()
    changed = outcome_events(record_run_outcomes(logs, runs), runs, clock).count()
    assert 0 < changed and ledger.count() == runs.count() + changed


def test_interrupted_merge_is_applied_again(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="tidewater-test-")
    order, schema = (("v", "desc"),), "k string, v int"
    latest.merge_latest(spark.createDataFrame([(str(i), 1) for i in range(20)], schema), root + "/t", ["k"], order, 4)
    batch = spark.createDataFrame([(str(i), 2) for i in range(10)], schema)
    with monkeypatch.context() as patch:
        patch.setattr(latest, "remove_scratch_dir", lambda spark, path: None)
        latest.merge_latest(batch, root + "/t", ["k"], order, 4, root + "/stage")
    bucket = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"file:{root}/t/_bucket=1")
    bucket.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(bucket, True)
    latest.merge_latest(batch, root + "/t", ["k"], order, 4, root + "/stage")
    assert rows(latest.read_latest(spark, root + "/t", batch.schema)) == sorted(
        [(str(i), 2 if i < 10 else 1) for i in range(20)], key=str)


def test_merged_rows_lie_by_bucket_before_they_replace_the_target(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="tidewater-test-")
    order, schema = (("v", "desc"),), "k string, v int"
    batches = [[(None if i % 9 == 0 else str(i % 50), i * 7 % 101 + step) for i in range(200)] for step in (1, 0, 2)]
    monkeypatch.setattr(latest, "remove_scratch_dir", lambda spark, path: None)
    for n, batch in enumerate(batches):
        latest.merge_latest(spark.createDataFrame(batch, schema), root + "/t", ["k"], order, 2, f"{root}/stage-{n}")
        assert {x for x in os.listdir(f"{root}/stage-{n}") if not x.startswith((".", "_S"))} == {"_bucket=0", "_bucket=1"}
    newest = {}
    for k, v in sum(batches, []):
        newest[k] = max(v, newest.get(k, v))
    assert rows(latest.read_latest(spark, root + "/t", spark.createDataFrame([], schema).schema)) == sorted(newest.items(), key=str)


def test_retry_keeps_mode_and_window(spark):
    start, end, failed = datetime(2024, 3, 1), datetime(2024, 3, 5), datetime(2024, 3, 20, 3)
    runs = spark.createDataFrame(
        [(1, 7, None, "other", 0, start, end, failed), (2, 8, "20240319", "action", 0, None, None, failed)],
        "run_id long, task_id long, partition_date string, execute_way string, complit_state int, "
        "window_start timestamp_ntz, window_end timestamp_ntz, created_at timestamp_ntz")
    seen = {}

    def runner(task, ctx):
        seen[task] = (ctx.mode, ctx.partition_date, ctx.start, ctx.end)
        return LoadResult("success", 1)

    ledger = f"retries_{uuid.uuid4().hex[:8]}"
    retry_failed(spark, runs, datetime(2024, 3, 20, 12), runner, ledger_table=ledger)
    assert seen == {7: ("other", None, start, end), 8: ("action", "20240319", None, None)}
    assert {r.task_id: (r.window_start, r.window_end) for r in spark.table(ledger).collect()} == {7: (start, end), 8: (None, None)}


def test_a_successful_unknown_upstream_does_not_block(spark):
    tasks = spark.createDataFrame([(1, 100), (2, 200), (3, 2)], "task_id long, depends_on_task_id long")
    runs = spark.createDataFrame([(100, "20240310", 1), (2, "20240310", 0)], "task_id long, partition_date string, complit_state int")
    assert rows(blocked_loads(tasks, runs, "20240310")) == [(2, 200, 1), (3, 2, 1)]


def test_batch_stays_when_its_file_is_delivered_again(spark):
    deliveries = spark.createDataFrame([(1, 1, 5, 9, 10), (2, 2, 5, 9, 20), (3, 1, 6, None, 1), (4, 1, 6, None, 2)],
                                       "exec_id long, batch_id long, customer_id long, file_id long, exec_rows long")
    batches = spark.createDataFrame([(1, 10), (2, 40)], "batch_id long, row_num long")
    assert rows(export_progress(deliveries, batches)) == [(5, 1, 0, 10, 0.0), (5, 2, 20, 40, 50.0), (6, 1, 3, 10, 30.0)]


def test_unset_run_variables_are_null(spark):
    variables = RunVariables.of(RunContext("all", "20240215"), "a.b", "c.d", source_columns=("x", "y"))
    row = run_sql_step(spark, "SELECT :start_time AS s, :source_columns AS c", variables).first()
    assert tuple(row) == (None, "x, y")


def test_feed_without_filters_serves_each_table(spark):
    subs = spark.createDataFrame([(1, 5, "d", "t", "20240101", None, "1", "0", None, None, True)],
                                 "sub_id long, customer_id long, db string, tb string, full_partition string, "
                                 "start_partition_date string, is_full_syncing string, is_increment_syncing string, "
                                 "sync_config string, filter string, is_valid boolean")
    data = spark.createDataFrame([("d", "t", "20240101", "k1"), ("e", "t", "20240101", "k2")],
                                 "db string, tb string, partition_date string, md5_id string")
    found = subscription_rows(subs, data, order=())
    assert rows(found) == [(1, 5, "append", "full", "d", "t", "20240101", "k1")]
