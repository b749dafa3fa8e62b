"""Planning a day of dependent loads: starts, finishes and the chain that decides."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.tables import stage
from ..sources.tables import read_table


def mean_durations(runs: DataFrame) -> DataFrame:
    """``(task_id, duration_seconds)``: the mean time of successful runs, rounded down."""
    micros = F.unix_micros(F.col("finished_at").cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp"))
    done = runs.where("complit_state = 1").select("task_id", micros.alias("micros")).where("micros IS NOT NULL")
    total, unit = F.sum("micros"), F.count(F.lit(1)) * 1_000_000
    return done.groupBy("task_id").agg(total.alias("total"), unit.alias("unit")).select(
        "task_id", F.expr("(total - pmod(total, unit)) div unit").alias("duration_seconds"))


def critical_loads(tasks: DataFrame, runs: DataFrame) -> DataFrame:
    """When each task can start and finish, in seconds from the day's start, and how long
    it may slip without delaying the day.

    A task starts when its upstream finishes, or at 0 if that is unknown. Tasks on a
    dependency cycle or behind one can't start; they have no times.

    Each round doubles the number of dependencies looked at: ``ahead`` is the next upstream
    not yet counted, ``start_seconds`` the time of those passed, and ``onward`` the longest
    chain of loads from this one on. A chain of a million loads takes twenty rounds. What
    still has an upstream ahead after as many rounds as any chain can need is in a cycle.
    """
    known = tasks.select("task_id").withColumnRenamed("task_id", "ahead")
    ended = F.lit(None).cast("bigint")
    start = tasks.select("task_id", F.col("depends_on_task_id").alias("ahead")).join(
        known.withColumn("found", F.lit(True)), "ahead", "left").join(mean_durations(runs), "task_id", "left")
    duration = F.coalesce("duration_seconds", F.lit(0)).cast("bigint")
    start = start.select("task_id", F.when(F.col("found"), F.col("ahead")).otherwise(ended).alias("ahead"),
                         duration.alias("duration_seconds"))
    passed = start.select(F.col("task_id").alias("ahead"), F.col("duration_seconds").alias("start_seconds"))
    state = stage(start.join(passed, "ahead", "left").select(
        "task_id", "ahead", "duration_seconds", F.coalesce("start_seconds", F.lit(0)).alias("start_seconds"),
        F.col("duration_seconds").alias("onward")), "load-chains")
    for _ in range(math.ceil(math.log2(state.count() + 1))):
        longest = state.where("ahead IS NOT NULL").groupBy(F.col("ahead").alias("task_id")).agg(
            F.max(F.col("start_seconds") + F.col("onward")).alias("behind"))
        further = state.select(F.col("task_id").alias("ahead"), F.col("ahead").alias("next"), F.col("start_seconds").alias("more"))
        state = stage(state.join(further, "ahead", "left").join(longest, "task_id", "left").select(
            "task_id", F.col("next").alias("ahead"), "duration_seconds",
            (F.col("start_seconds") + F.coalesce("more", F.lit(0))).alias("start_seconds"),
            F.greatest("onward", "behind").alias("onward")), "load-chains")
        if state.where("ahead IS NOT NULL").isEmpty():
            break
    runs_at_all = F.col("ahead").isNull()
    last = state.where(runs_at_all).agg(F.max(F.col("start_seconds") + F.col("duration_seconds"))).first()[0]
    slack = F.when(runs_at_all, F.lit(last).cast("bigint") - F.col("start_seconds") - F.col("onward"))
    return state.select(
        "task_id", "duration_seconds", F.when(runs_at_all, F.col("start_seconds")).alias("start_seconds"),
        F.when(runs_at_all, F.col("start_seconds") + F.col("duration_seconds")).alias("finish_seconds"),
        slack.alias("slack_seconds"), F.coalesce(slack == 0, F.lit(False)).alias("critical"))


def run_critical_loads(spark: SparkSession, tables: str) -> DataFrame:
    return critical_loads(read_table(spark, tables, "sync_tasks"), read_table(spark, tables, "sync_runs"))


CRITICAL_LOADS_SQL = """
WITH RECURSIVE mean AS (
  SELECT task_id, CAST(floor(sum(epoch_us(finished_at) - epoch_us(started_at)) // (count(*) * 1000000)) AS BIGINT) AS seconds
  FROM sync_runs WHERE complit_state = 1 AND finished_at IS NOT NULL AND started_at IS NOT NULL GROUP BY task_id),
task AS (SELECT task_id, depends_on_task_id AS upstream, coalesce(seconds, 0) AS seconds FROM sync_tasks LEFT JOIN mean USING (task_id)),
planned AS (
  SELECT task_id, CAST(0 AS BIGINT) AS start, seconds FROM task
  WHERE upstream IS NULL OR upstream NOT IN (SELECT task_id FROM sync_tasks)
  UNION ALL
  SELECT t.task_id, p.start + p.seconds, t.seconds FROM planned p JOIN task t ON t.upstream = p.task_id),
behind AS (
  SELECT task_id AS top, task_id FROM planned
  UNION ALL
  SELECT b.top, t.task_id FROM behind b JOIN task t ON t.upstream = b.task_id),
latest AS (SELECT top AS task_id, max(start + seconds) AS finish FROM behind JOIN planned USING (task_id) GROUP BY top)
SELECT t.task_id, t.seconds AS duration_seconds, p.start AS start_seconds, p.start + p.seconds AS finish_seconds,
       (SELECT max(finish) FROM latest) - l.finish AS slack_seconds,
       coalesce((SELECT max(finish) FROM latest) = l.finish, false) AS critical
FROM task t LEFT JOIN planned p USING (task_id) LEFT JOIN latest l USING (task_id)
"""
