"""Percentiles, key ranges, column types and messages against plain rules."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tidewater.operators.value_types import infer_column_types
from tidewater.plans import causes, durations, schedule
from tidewater.sources.ranges import balanced_ranges, range_conditions


def test_percentiles_are_within_one_percent_of_ranks(spark, tmp_path):
    rng = random.Random(3)
    start = datetime(2024, 3, 1)
    data = [(i, rng.randrange(4), start, start + timedelta(seconds=rng.lognormvariate(4, 2)) if i % 9 else None,
             start + timedelta(days=rng.randrange(20))) for i in range(60_000)]
    runs = spark.createDataFrame(data, "run_id long, task_id long, started_at timestamp_ntz, finished_at timestamp_ntz, updated_at timestamp_ntz")
    tasks = spark.createDataFrame([(0, 1), (1, 1), (2, 2)], "task_id long, project_id long")
    path = str(tmp_path / "summaries")
    summaries = durations.daily_summaries(runs, tasks)
    durations.store_summaries(summaries, path)
    durations.store_summaries(summaries.where("day = '2024-03-02'"), path)
    stored = spark.read.schema(durations.SUMMARY_SCHEMA).parquet(path)
    spans = [(date(2024, 3, 1), date(2024, 3, 31)), (date(2024, 3, 2), date(2024, 3, 2)), (date(2023, 1, 1), date(2023, 1, 2))]
    found = durations.duration_percentiles(stored, spans).collect()
    assert len(found) == 4
    for row in found:
        own = sorted((end - begin).total_seconds() for _, task, begin, end, at in data
                     if end and {0: 1, 1: 1, 2: 2}.get(task) == row.project_id and row.first_day <= at.date() <= row.last_day)
        assert row.runs == len(own) and row.p50 <= row.p90 <= row.p99
        for p in durations.PERCENTILES:
            low, high = (p - 1) * len(own) // 100, -(-(p + 1) * len(own) // 100)
            assert own[max(low, 1) - 1] <= row[f"p{p}"] <= own[min(high, len(own)) - 1]


@pytest.mark.parametrize("keys", [
    [5] * 3000 + list(range(2000)), [7] * 100, list(range(30)), [int(1.2**i) for i in range(200)] * 9, [-3, 2**62] * 50, []])
def test_ranges_hold_equal_numbers_of_rows(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    ranges = balanced_ranges(df, "k", 16)
    assert len(ranges) <= 16 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    found = [[k for k in keys if first <= k <= last] for first, last in ranges]
    assert sum(map(len, found)) == len(keys)
    assert all(own and (len(own) <= 2 * len(keys) / 16 or len(set(own)) == 1) for own in found)
    assert [df.where(c).count() for c in range_conditions("k", ranges)[:3]] == [len(own) for own in found[:3]]


def test_types_hold_every_value(spark):
    columns = {"bigint": ["0", "-5", "9223372036854775807"], "decimal(19,0)": ["9223372036854775808", "1"],
               "decimal(5,3)": ["-12.5", "0.125", "7"], "date": ["2024-02-29", None], "string": ["2023-02-29", None],
               "timestamp_ntz": ["2024-02-15 08:00:00.000000"], "text 1": ["+1"], "text 2": ["007"], "text 3": ["1 "], "text 4": [""],
               "text 5": [None], "text 6": ["1.", "2"], "text 7": ["9" * 39], "text 8": ["2024-02-15", "5"], "text 9": ["1\n"]}
    longest = max(map(len, columns.values()))
    data = [("d", "t", *[(own + [None] * longest)[i] for own in columns.values()]) for i in range(longest)]
    df = spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in ("db", "tb", *columns)))
    found = {r.column_name: r.column_type for r in infer_column_types(df).collect()}
    assert found == {c: "string" if c.startswith("text") else c for c in columns}


def test_messages_lose_numbers_and_spacing(spark):
    lines = {"a  12 :\t3x0 ": "a #:#x0", "0 rows": "0 rows", "10 rows": "# rows", "05：0": "#:0", " \r": "", "x : : y": "x::y"}
    df = spark.createDataFrame(list(lines.items()), "line string, expected string")
    assert df.where(causes.message(F.col("line")) != F.col("expected")).collect() == []


def test_long_chains_and_cycles(spark):
    """A chain of 300 loads, a cycle of three, and a load behind the cycle."""
    tasks = [(i, i - 1 if i else None) for i in range(300)] + [(400, 402), (401, 400), (402, 401), (403, 402), (500, 999), (501, 501)]
    start = datetime(2024, 3, 1)
    runs = [(t, 1, start, start + timedelta(seconds=2, milliseconds=900)) for t, _ in tasks]
    found = {r.task_id: tuple(r)[1:] for r in schedule.critical_loads(
        spark.createDataFrame(tasks, "task_id long, depends_on_task_id long"),
        spark.createDataFrame(runs, "task_id long, complit_state int, started_at timestamp_ntz, finished_at timestamp_ntz")).collect()}
    assert all(found[i] == (2, 2 * i, 2 * i + 2, 0, True) for i in range(300))
    assert all(found[i] == (2, None, None, None, False) for i in (400, 401, 402, 403, 501))
    assert found[500] == (2, 0, 2, 598, False)
