"""Loads that switch a table at once, resume after an interruption, or watch a stream."""

import os
import random
import tempfile
import uuid
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tidewater.operators.dedup import distinct_rows
from tidewater.plans import loads
from tidewater.sinks.labelled import BatchWriter, LabelledFiles, resume_bulk_load
from tidewater.sinks.ledger import LEDGER_SCHEMA
from tidewater.sinks.states import reload_at_once
from tidewater.streaming import jobs, latest, stalled


def folder():
    return tempfile.mkdtemp(prefix="tidewater-test-")


@pytest.fixture
def database(spark):
    name = f"r_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder()}'")
    return name


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_readers_see_one_state(spark, database):
    table = f"{database}.t"
    reload_at_once(spark.createDataFrame([(1, "a"), (2, "b")], "k int, p string"), table, ("p",))
    begun = spark.table(table)
    begun.schema, begun._jdf.queryExecution().executedPlan()
    reload_at_once(spark.table(table).withColumn("k", F.col("k") + 10).where("p = 'b'"), table, ("p",))
    assert rows(begun) == [(1, "a"), (2, "b")] and rows(spark.table(table)) == [(12, "b")]


def test_a_failed_reload_leaves_nothing(spark, database):
    table = f"{database}.t"
    reload_at_once(spark.range(4).selectExpr("id", "id % 2 AS p"), table, ("p",))
    place = spark.catalog.getDatabase(database).locationUri.removeprefix("file:")
    before = sorted(os.listdir(place)), sorted(t.name for t in spark.catalog.listTables(database))
    broken = spark.table(table).withColumn("id", F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("made to fail"))))
    with pytest.raises(Exception, match="made to fail"):
        reload_at_once(broken, table, ("p",))
    assert (sorted(os.listdir(place)), sorted(t.name for t in spark.catalog.listTables(database))) == before
    assert spark.table(table).count() == 4
    spark.range(1).write.saveAsTable(f"{database}.plain")
    with pytest.raises(ValueError, match="holds rows itself"):
        reload_at_once(spark.range(2), f"{database}.plain")


def test_distinct_rows_compare_numbers_by_value(spark):
    data = [(0.0, "a"), (-0.0, "a"), (float("nan"), None), (float("nan"), None), (-0.0, "b")]
    found = distinct_rows(spark.createDataFrame(data, "x double, s string")).collect()
    assert len(found) == 3 and str(next(r.x for r in found if r.s == "b")) == "-0.0"


def test_distinct_rows_of_a_partitioned_table_are_exchanged_once(spark):
    data = [(0.0, "a", "p"), (-0.0, "a", "p"), (0.0, "a", "q"), (None, None, "q"), (None, None, "q"), (1.0, "b", None), (1.0, "b", None)]
    found = distinct_rows(spark.createDataFrame(data, "x double, s string, day string"), ("day",))
    assert found.columns == ["x", "s", "day"]
    assert rows(found) == sorted([(0.0, "a", "p"), (0.0, "a", "q"), (None, None, "q"), (1.0, "b", None)], key=str)
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning(day") == plan.count("Exchange ") == 1


class Cut(BatchWriter):
    """Ends the run right after a batch has arrived."""

    def send(self, label, rows):
        super().send(label, rows)
        raise ConnectionError("made to fail")


class CutStore(LabelledFiles):
    @classmethod
    def name(cls):
        return "cut_store"

    def writer(self, schema, overwrite):
        return Cut(self.options["path"])


def test_an_interrupted_load_resumes(spark):
    source = spark.createDataFrame([(i % 7, None if i % 5 else f"t{i % 3}\n") for i in range(200)], "ID long, Name string").repartition(2)
    schema = spark.createDataFrame([], "name string, id long").schema
    target, journal = f"{folder()}/t", folder()
    with pytest.raises(Exception, match="made to fail"):
        resume_bulk_load(source, target, schema, "run", journal, max_rows=9, store=CutStore)
    held = spark.read.parquet(target).count()
    assert 0 < held < 200
    assert resume_bulk_load(source, target, schema, "run", journal, max_rows=9) > 0
    assert rows(spark.read.schema(schema).parquet(target)) == rows(source.select("name", "id"))
    assert resume_bulk_load(source, target, schema, "run", journal, max_rows=9) == 0
    sizes = [r["count"] for r in spark.read.parquet(target).groupBy("_metadata.file_name").count().collect()]
    assert max(sizes) <= 9


def test_nothing_is_sent_when_a_row_fails(spark):
    target = f"{folder()}/t"
    schema = spark.createDataFrame([], "id int").schema
    bad = spark.createDataFrame([("1",), ("x",)], "id string")
    with pytest.raises(Exception, match="does not fit int"):
        resume_bulk_load(bad, target, schema, "run", folder(), max_rows=1)
    with pytest.raises(ValueError, match="columns differ"):
        resume_bulk_load(bad.withColumn("more", F.lit(1)), target, schema, "run", folder())
    assert not os.path.exists(target)


START = datetime(2024, 3, 1)


def ledger_rows():
    """Runs of 30 loads within three days, the last of each at random in any state."""
    rng = random.Random(9)
    out = []
    for run in range(150):
        at = START + timedelta(minutes=rng.randrange(72 * 60))
        state = rng.choice((0, 1, 2, 2))
        out.append((run, rng.randrange(15), rng.choice((None, "20240301")), "update", "", state, None, None, at, None, 0, None, None,
                    None, None, at, at))
    return out


def test_stalled_loads_do_not_depend_on_arrival(spark):
    data = ledger_rows()
    last = {}
    for r in sorted(data, key=lambda r: (r[16], r[0])):
        last[r[1:4]] = r
    due = max(r[16] for r in data) - timedelta(hours=24)
    expected = sorted(r[0] for r in last.values() if r[5] == 2 and r[16] <= due)
    assert expected
    for seed in (1, 2):
        order, landing, state, reports, notes = random.Random(seed).sample(data, len(data)), *(folder() for _ in range(4))
        for part in range(3):
            spark.createDataFrame(order[part::3], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
            stalled.watch_loads(spark, landing, f"{state}/s", f"{reports}/r", notes, buckets=4).awaitTermination()
        current = latest.read_latest(spark, f"{state}/s", LEDGER_SCHEMA)
        assert sorted(r.run_id for r in stalled.stalled_loads(current).collect()) == expected
        told = [r.run_id for r in spark.read.parquet(f"{reports}/r").collect()]
        assert len(told) == len(set(told)) and set(expected) <= set(told)


def test_streams_without_rows_and_with_other_buckets(spark):
    landing, state = folder(), f"{folder()}/s"
    jobs.stream_run_ledger(spark, landing, state, folder(), buckets=4).awaitTermination()
    assert latest.read_latest(spark, state, LEDGER_SCHEMA).count() == 0
    batch = spark.createDataFrame([(1, 2)], "k int, v int")
    latest.merge_latest(batch, f"{landing}/t", ["k"], (("v", "desc"),), 4)
    with pytest.raises(ValueError, match="has 4 buckets"):
        latest.merge_latest(batch, f"{landing}/t", ["k"], (("v", "desc"),), 8)


def test_a_small_publish_keeps_other_buckets(spark, database):
    def log(keys, version):
        return spark.createDataFrame([(k, "20240101", datetime(2024, 1, version), version, None) for k in keys],
                                     "md5_id string, partition_date string, local_row_update_time timestamp_ntz, change_id long, cdc_sync_date timestamp_ntz")

    table = f"{database}.t"
    loads.publish(spark, log([f"k{i}" for i in range(50)], 1), "20240101", "20240101", table, buckets=8)
    files = {r[0] for r in spark.table(table).select("_metadata.file_path").collect()}
    loads.publish(spark, log(["k3"], 2), "20240101", "20240101", table)
    assert spark.table(table).count() == 50 and spark.table(table).where("change_id = 2").count() == 1
    assert len(files & {r[0] for r in spark.table(table).select("_metadata.file_path").collect()}) == len(files) - 1
