"""Job steps around the loads: ledger rows, side tables, retries, outcome
recording and target creation."""

import tempfile
import uuid
from datetime import date, datetime

from pyspark.sql import functions as F

from tidewater.plans import changelog, loads, metadata, reports
from tidewater.sinks.ledger import LEDGER_SCHEMA, append_runs, current_runs, read_ledger
from tidewater.sources.tables import read_table
from tidewater.spec import RunContext


def _db(spark):
    name = f"j_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tempfile.mkdtemp(prefix='tidewater-test-')}'")
    return name


def _run(i, task, partition, mode, state, code, created, updated=None):
    return (i, task, partition, mode, state, code, None, None, created, updated, 0, None, None, None, None, created,
            updated or created)


def test_publish_records_a_ledger_row_per_partition_and_merges(spark, sf_small):
    db = _db(spark)
    log = read_table(spark, sf_small, "reg_changes")
    counts = loads.publish(spark, log, "20240101", "20240131", f"{db}.t", ledger_table=f"{db}.runs")
    ledger = read_ledger(spark, f"{db}.runs")
    assert ledger.count() == len(counts)
    assert {r.partition_date: r.numrows for r in ledger.collect()} == {p: n for p, (n, _) in counts.items()}
    loads.publish(spark, log, "20240201", "20240229", f"{db}.t")
    one_pass, _ = loads.publish_state(log, "20240101", "20240229")
    got = sorted(str(tuple(r)) for r in spark.table(f"{db}.t").collect())
    assert got == sorted(str(tuple(r)) for r in one_pass.collect())


def test_quarantine_writes_side_table_and_passes_valid_rows(spark, sf_small):
    side = tempfile.mkdtemp(prefix="tidewater-test-") + "/bad"
    log = read_table(spark, sf_small, "reg_changes")
    valid = changelog.quarantine_keys(log, side)
    bad = spark.read.parquet(side)
    assert valid.count() + bad.count() == log.count()
    assert valid.where(~F.col("md5_id").rlike("^[0-9a-f]{32}$") | F.col("md5_id").isNull()).count() == 0
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"null_key", "bad_length",
                                                                               "upper_case", "non_hex"}


def test_retry_reruns_failed_loads_once_each(spark):
    db = _db(spark)
    day = datetime(2024, 3, 20, 8)
    rows = [_run(1, 1, "20240319", "update", "fail", 0, day), _run(2, 1, "20240319", "update", "fail", 0, day),
            _run(3, 2, "20240319", "update", "fail", 0, day), _run(4, 2, "20240319", "update", "success", 1, day),
            _run(5, 3, None, "all", "fail", 0, day), _run(6, 4, "20240318", "update", "fail", 0, datetime(2024, 3, 19))]
    runs = spark.createDataFrame(rows, LEDGER_SCHEMA)
    calls = []

    def runner(task_id, ctx):
        calls.append((task_id, ctx.mode, ctx.partition_date))
        return loads.LoadResult("success", 10)

    attempts = loads.retry_failed(spark, runs, datetime(2024, 3, 20, 12), runner, ledger_table=f"{db}.runs")
    assert sorted(a[0] for a in attempts) == [1, 3]
    assert (1, "update", "20240319") in calls and (3, "all", None) in calls
    ledger = read_ledger(spark, f"{db}.runs")
    assert ledger.count() == 2 and ledger.where("complit_state = 1 AND numrows = 10").count() == 2


def test_recorded_outcomes_become_the_last_state(spark):
    db = _db(spark)
    t0 = datetime(2024, 3, 20, 1)
    append_runs(spark.createDataFrame([_run(1, 1, "20240319", "update", "process", 2, t0),
                                       _run(2, 2, "20240319", "update", "process", 2, t0)], LEDGER_SCHEMA), f"{db}.runs")
    # made-up job logs for the test
    logs = spark.createDataFrame([(10, 1, "datax", 0, "读出记录总数: 42\n读写失败总数: 0"),
                                  (11, 2, "spark", 1, "Traceback: boom")],
                                 "log_id long, run_id long, engine string, exit_code int, content string")
    assert reports.record_outcomes(spark, logs, f"{db}.runs", datetime(2024, 3, 20, 3)) == 2
    state = {r.task_id: (r.executed_state, r.complit_state, r.numrows)
             for r in current_runs(read_ledger(spark, f"{db}.runs")).collect()}
    assert state == {1: ("success", 1, 42), 2: ("fail", 0, 0)}


def test_create_missing_targets_is_idempotent(spark, sf_small):
    inventory, tasks = read_table(spark, sf_small, "column_inventory"), read_table(spark, sf_small, "sync_tasks")
    prefix = f"c_{uuid.uuid4().hex[:8]}_"
    ids = [r.task_id for r in tasks.where("target_kind = 'hive'").orderBy("task_id").limit(3).collect()]
    created = metadata.create_missing_targets(spark, inventory, tasks, database_for=lambda db: prefix + db,
                                              task_ids=ids, fmt="parquet")
    assert len(created) == len(ids)
    assert metadata.create_missing_targets(spark, inventory, tasks, database_for=lambda db: prefix + db,
                                           task_ids=ids, fmt="parquet") == []
    defs = metadata.run_create_target(spark, sf_small).where(F.col("task_id") == ids[0]).orderBy("position").collect()
    first = [t for t in created if t.endswith("." + tasks.where(F.col("task_id") == ids[0]).first().target_table)][0]
    cols = spark.catalog.listColumns(first)
    assert sorted(c.name for c in cols) == sorted(d.name for d in defs)
    assert {c.name for c in cols if c.isPartition} == {d.name for d in defs if d.is_partition}


def test_recent_runs_search(spark, sf_small):
    runs = read_table(spark, sf_small, "sync_runs")
    task = runs.first().task_id
    page = reports.recent_runs_for(runs, 1, 10, task_id=task).collect()
    assert page and all(r.task_id == task for r in page)
    assert [r.position for r in page] == list(range(1, len(page) + 1))


def test_ingest_conforms_and_fails_on_bad_casts(spark):
    from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType, TimestampNTZType

    db = _db(spark)
    path = tempfile.mkdtemp(prefix="tidewater-test-") + "/t"
    ctx = RunContext("update", "20240215", clock=datetime(2024, 2, 16, 2))
    good = spark.createDataFrame([("k1", "Firm", "12.5", "2020-01-02", "x")],
                                 "MD5_ID string, firm_name string, reg_cap string, est_date string, junk string")
    target = StructType([StructField("md5_id", StringType()), StructField("ent_name", StringType()),
                         StructField("reg_cap", DecimalType(38, 6)), StructField("est_date", DateType()),
                         StructField("phone", StringType()), StructField("cdc_sync_date", TimestampNTZType()),
                         StructField("partition_date", StringType())])
    result = loads.ingest_database(spark, good, ctx, path, target=target, rename={"firm_name": "ent_name"},
                                   exclude=("junk",), ledger_table=f"{db}.runs")
    assert result.state == "success" and result.rows == 1
    row = spark.read.schema(target).parquet(path).first()
    assert row.ent_name == "Firm" and str(row.reg_cap) == "12.500000" and row.phone is None
    bad = spark.createDataFrame([("k2", "F", "not a number", "2020-01-02", "x")], good.schema)
    try:
        loads.ingest_database(spark, bad, ctx, path, target=target, rename={"firm_name": "ent_name"},
                              ledger_table=f"{db}.runs")
        raise AssertionError("a failed cast must fail the run")
    except ValueError:
        pass
    assert [r.md5_id for r in spark.read.schema(target).parquet(path).collect()] == ["k1"]
    assert sorted(r.executed_state for r in read_ledger(spark, f"{db}.runs").collect()) == ["fail", "success"]


def test_dedup_and_reshard_empty_input_keeps_target(spark, sf_small):
    db = _db(spark)
    path = tempfile.mkdtemp(prefix="tidewater-test-") + "/r"
    log = read_table(spark, sf_small, "reg_changes")
    first = loads.dedup_and_reshard(spark, log, RunContext("all", "20240215"), path, fmt="parquet",
                                    ledger_table=f"{db}.runs")
    assert first.rows == log.where("partition_date <= '20240215'").select("md5_id").distinct().count()
    empty = loads.dedup_and_reshard(spark, log.limit(0), RunContext("all", "20240216"), path, fmt="parquet",
                                    ledger_table=f"{db}.runs")
    assert empty.state == "success" and empty.rows == 0
    assert spark.read.parquet(path).count() == first.rows


def test_recorded_row_counts_match_written_rows(spark, sf_small):
    from tidewater.plans import extract
    from tidewater.sinks.tables import create_table_like
    from tidewater.spec import ShardRule

    db = _db(spark)
    ctx = RunContext("update", "20240215", clock=datetime(2024, 2, 16, 2))
    rule = ShardRule("ent", "branch", db_split=True, db_start=0, db_end=3, db_other=True,
                     tb_split=True, tb_start=0, tb_end=7, tb_other=True)
    path = tempfile.mkdtemp(prefix="tidewater-test-") + "/i"
    batch = loads.sharded_batch(extract.branch_store(spark, sf_small), rule, ctx)
    ingested = loads.ingest_database(spark, batch, ctx, path, ledger_table=f"{db}.runs")
    assert ingested.rows == spark.read.parquet(path).count() > 0
    docs = tempfile.mkdtemp(prefix="tidewater-test-") + "/d"
    indexed = loads.ingest_index(spark, read_table(spark, sf_small, "case_index"), ctx, docs)
    assert indexed.rows == spark.read.parquet(docs).count()
    table = f"{db}.branch"
    create_table_like(spark, table, extract.logical_branch(spark, sf_small), fmt="parquet")
    full = RunContext("all", "20240331")
    copied = loads.replicate(spark, loads.sharded_batch(extract.branch_store(spark, sf_small), rule, full), full,
                             table, "update_time", ledger_table=f"{db}.runs")
    assert copied.rows == spark.table(table).count() > 0
    counts = loads.backfill(spark, extract.logical_branch(spark, sf_small), "update_time", date(2024, 2, 1),
                            date(2024, 2, 8), tempfile.mkdtemp(prefix="tidewater-test-") + "/b")
    assert sum(counts.values()) == extract.logical_branch(spark, sf_small).where(
        "update_time >= '2024-02-01' AND update_time < '2024-02-08'").count()
    recorded = {r.execute_way: r.numrows for r in read_ledger(spark, f"{db}.runs").collect()}
    assert recorded == {"update": ingested.rows, "all": copied.rows}


def test_ledger_rows_carry_the_data_window(spark):
    db = _db(spark)
    path = tempfile.mkdtemp(prefix="tidewater-test-") + "/w"
    batch = spark.createDataFrame([("k", datetime(2024, 2, 15, 3))], "md5_id string, update_time timestamp_ntz")
    loads.ingest_database(spark, batch, RunContext("update", "20240215"), path, ledger_table=f"{db}.runs")
    row = read_ledger(spark, f"{db}.runs").first()
    assert (row.window_start, row.window_end) == (datetime(2024, 2, 15), datetime(2024, 2, 16))
    assert row.numrows == 1 and row.executed_state == "success" and row.complit_state == 1


def test_replicate_aligns_to_target_and_rejects_bad_casts(spark):
    db = _db(spark)
    table = f"{db}.t"
    spark.createDataFrame([], "id bigint, name string, amount decimal(10,2), update_time timestamp_ntz, extra string") \
        .write.saveAsTable(table)
    ctx = RunContext("all", "20240215")
    batch = spark.createDataFrame([("7", "a", "1.50", datetime(2024, 2, 1), "junk")],
                                  "ID string, name string, amount string, update_time timestamp_ntz, other string")
    for _ in range(2):
        loads.replicate(spark, batch, ctx, table, "update_time", ledger_table=f"{db}.runs")
    rows = spark.table(table).collect()
    assert len(rows) == 1 and rows[0].id == 7 and str(rows[0].amount) == "1.50" and rows[0].extra is None
    bad = spark.createDataFrame([("x", "b", "1.5", datetime(2024, 2, 2), "j")], batch.schema)
    try:
        loads.replicate(spark, bad, ctx, table, "update_time")
        raise AssertionError("a failed cast must fail the run")
    except ValueError:
        pass
    assert spark.table(table).count() == 1


def test_bulk_load_pre_delete(spark):
    from tidewater.operators.windows import run_window_predicate
    from tidewater.sinks.bulk import bulk_load

    db = _db(spark)
    table = f"{db}.t"
    old = [(1, datetime(2024, 2, 15, 1)), (2, datetime(2024, 2, 14, 1)), (3, None)]
    spark.createDataFrame(old, "id long, u timestamp_ntz").write.saveAsTable(table)
    batch = spark.createDataFrame([(9, datetime(2024, 2, 15, 2))], "id long, u timestamp_ntz")
    window = run_window_predicate("u", RunContext("update", "20240215"))
    result = bulk_load(batch, table, delete_window=window, max_rows=1)
    assert result.rows == 1 and result.batches == 1
    assert sorted(r.id for r in spark.table(table).collect()) == [2, 3, 9]
    bulk_load(batch, table, truncate=True)
    assert [r.id for r in spark.table(table).collect()] == [9]


def test_reshard_ledger_row_counts_shards(spark):
    db = _db(spark)
    path = tempfile.mkdtemp(prefix="tidewater-test-") + "/s"
    keys = ["00", "01", "11", "1f", "zz"]
    log = spark.createDataFrame([(i, k, datetime(2024, 2, 1), datetime(2024, 2, 2), "20240201")
                                 for i, k in enumerate(keys)],
                                "change_id long, md5_id string, local_row_update_time timestamp_ntz, "
                                "cdc_sync_date timestamp_ntz, partition_date string")
    loads.dedup_and_reshard(spark, log, RunContext("all", "20240201"), path, ledger_table=f"{db}.runs")
    row = read_ledger(spark, f"{db}.runs").first()
    assert (row.db_num, row.t_num, row.t_num_0) == (2, 4, 252) and row.numrows == 5
