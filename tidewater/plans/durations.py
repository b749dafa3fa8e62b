"""How long runs take, for any range of days, from one stored summary per project and day.

A summary is a quantile sketch. Sketches merge without growing, so a year is answered
from 365 small rows per project, whatever the number of runs behind them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_scratch_dir
from ..sources.tables import read_table

# Size of a sketch: ranks are off by about 0.25 % of the runs.
SKETCH_SIZE = 2000
SUMMARY_SCHEMA = "project_id long, runs long, durations binary, day date"
PERCENTILES = (50, 90, 99)


def daily_summaries(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Durations in seconds per project and day of last update, as mergeable sketches.
    Runs without a start or an end, or of unknown tasks, are left out."""
    micros = F.unix_micros(F.col("finished_at").cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp"))
    timed = runs.select("task_id", F.to_date("updated_at").alias("day"), (micros / 1e6).alias("seconds")).where("seconds IS NOT NULL")
    return timed.join(tasks.select("task_id", "project_id"), "task_id").groupBy("project_id", "day").agg(
        F.count(F.lit(1)).alias("runs"), F.kll_sketch_agg_double("seconds", SKETCH_SIZE).alias("durations"))


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Replace the stored summaries of the days present; other days stay."""
    (summaries.select("project_id", "runs", "durations", "day").repartition("day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def duration_percentiles(summaries: DataFrame, ranges: list[tuple[date, date]]) -> DataFrame:
    """Number of runs and duration percentiles per range of days (both ends included)
    and project, from the summaries alone."""
    spans = summaries.sparkSession.createDataFrame(ranges, "first_day date, last_day date")
    days = spans.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = summaries.join(days, "day").groupBy("first_day", "last_day", "project_id").agg(
        F.sum("runs").alias("runs"), F.kll_merge_agg_double("durations", SKETCH_SIZE).alias("durations"))
    return merged.select("first_day", "last_day", "project_id", "runs", *[
        F.kll_sketch_get_quantile_double("durations", F.lit(p / 100)).alias(f"p{p}") for p in PERCENTILES])


def run_duration_percentiles(spark: SparkSession, tables: str, ranges: tuple[tuple[date, date], ...] = (
        (date(2024, 1, 1), date(2024, 4, 30)), (date(2024, 2, 1), date(2024, 2, 29)),
        (date(2024, 3, 4), date(2024, 3, 10)))) -> DataFrame:
    """Summaries stored once, then asked for a season, a month and a week."""
    path = new_scratch_dir(spark, "duration-summaries")
    store_summaries(daily_summaries(read_table(spark, tables, "sync_runs"), read_table(spark, tables, "sync_tasks")), path)
    return duration_percentiles(spark.read.schema(SUMMARY_SCHEMA).parquet(path), list(ranges))
