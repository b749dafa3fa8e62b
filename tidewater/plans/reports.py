"""Reports over the run ledger and the task configuration.

The ledger (``sync_runs``) can be large; tasks and projects are small
configuration tables. Joins are written plainly: the planner broadcasts the
configuration side when its size estimate is under the broadcast threshold,
and adaptive execution re-checks that against the real size at run time.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.logs import FAILED_ROWS_MARKER, ROWS_READ_MARKER, has_empty_input, marker_count
from ..functions.time import days_between, format_partition, midnight, ntz, parse_partition, seconds_between
from ..session import checkpoint_root
from ..sinks.ledger import LOAD_KEY, current_runs
from ..sources.tables import read_table

STATE_NAMES = ["fail", "success", "running", "bak", "stop"]


def _tables(spark: SparkSession, tables: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables, n) for n in names]


def duration_us(start: str = "started_at", end: str = "finished_at") -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def mean_seconds(micros: Column) -> Column:
    """Mean of a microsecond column in seconds: an exact integer sum divided
    once, so the result does not depend on summation order."""
    return (F.sum(micros).cast("double") / F.count(micros) / F.lit(1_000_000.0)).alias("avg_duration_seconds")


def null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


# -- ledger selection ------------------------------------------------------

def _parse_day(text: str | None) -> date | None:
    if not text:
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        return None


def filter_runs(runs: DataFrame, tasks: DataFrame, projects: DataFrame, project: str | None = None,
                start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Runs of one project (exact name) created from the start date through
    the whole end date. An unparsable date drops only its bound."""
    out = runs
    if project is not None:
        ids = (tasks.join(projects.where(F.col("name") == project).select("project_id"), "project_id")
               .select("task_id").distinct())
        out = out.join(ids, "task_id", "left_semi")
    start, end = _parse_day(start_date), _parse_day(end_date)
    if start is not None:
        out = out.where(F.col("created_at") >= ntz(start))
    if end is not None:
        out = out.where(F.col("created_at") <= ntz(end + timedelta(days=1)))
    return out.select(*runs.columns)


def run_filter_runs(spark: SparkSession, tables: str, project: str | None = "bo_dwd_sync",
                    start_date: str | None = "2024-02-01", end_date: str | None = "2024-02-29") -> DataFrame:
    runs, tasks, projects = _tables(spark, tables, "sync_runs", "sync_tasks", "sync_projects")
    return filter_runs(runs, tasks, projects, project, start_date, end_date)


FILTER_RUNS_SQL = """
SELECT r.* FROM sync_runs r
WHERE r.task_id IN (SELECT t.task_id FROM sync_tasks t JOIN sync_projects p USING (project_id)
                    WHERE p.name = 'bo_dwd_sync')
  AND r.created_at >= TIMESTAMP '2024-02-01 00:00:00' AND r.created_at <= TIMESTAMP '2024-03-01 00:00:00'
"""


def failed_runs(runs: DataFrame, clock: datetime) -> DataFrame:
    """The retry set: runs that failed since midnight of the clock's day."""
    return runs.where((F.col("complit_state") == 0) & (F.col("created_at") >= ntz(midnight(clock.date()))))


def run_failed_runs(spark: SparkSession, tables: str, clock: datetime = datetime(2024, 3, 20, 12)) -> DataFrame:
    return failed_runs(read_table(spark, tables, "sync_runs"), clock)


FAILED_RUNS_SQL = """
SELECT * FROM sync_runs WHERE complit_state = 0 AND created_at >= TIMESTAMP '2024-03-20 00:00:00'
"""


def run_current_runs(spark: SparkSession, tables: str) -> DataFrame:
    return current_runs(read_table(spark, tables, "sync_runs"))


CURRENT_RUNS_SQL = """
SELECT * EXCLUDE (_rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY task_id, partition_date, execute_way
                               ORDER BY updated_at DESC NULLS LAST, run_id DESC) AS _rank FROM sync_runs)
WHERE _rank = 1
"""


def expire_runs_view(runs: DataFrame, clock: datetime, keep_days: int = 30) -> DataFrame:
    """The ledger without successful runs older than ``keep_days``."""
    cutoff = ntz(clock - timedelta(days=keep_days))
    return runs.where(~((F.col("complit_state") == 1) & (F.col("created_at") < cutoff)))


EXPIRE_RUNS_SQL = """
SELECT * FROM sync_runs WHERE NOT (complit_state = 1 AND created_at < TIMESTAMP '2024-03-01 00:00:00')
"""


def recent_runs(runs: DataFrame, page: int = 1, per_page: int = 25) -> DataFrame:
    """Newest runs first (created_at, then run_id, descending), one page.

    Only the first ``page * per_page`` rows are kept by a top-k sort, which
    keeps that many rows per task before merging; numbering a page is then
    done on at most that many rows.
    """
    upto = page * per_page
    top = runs.orderBy(F.col("created_at").desc_nulls_last(), F.col("run_id").desc()).limit(upto)
    order = Window.orderBy(F.col("created_at").desc_nulls_last(), F.col("run_id").desc())
    numbered = top.withColumn("position", F.row_number().over(order).cast("int"))
    return numbered.where(F.col("position") > upto - per_page).select(
        "position", "run_id", "task_id", "partition_date", "execute_way", "executed_state", "created_at")


def run_recent_runs(spark: SparkSession, tables: str, page: int = 3, per_page: int = 25) -> DataFrame:
    return recent_runs(read_table(spark, tables, "sync_runs"), page, per_page)


RECENT_RUNS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, run_id DESC) AS INTEGER) AS position,
         run_id, task_id, partition_date, execute_way, executed_state, created_at FROM sync_runs)
WHERE position BETWEEN 51 AND 75
"""


# -- enrichment and statistics ----------------------------------------------

def enrich_runs(runs: DataFrame, tasks: DataFrame, projects: DataFrame) -> DataFrame:
    """Task, project and table names and the duration of every ledger row."""
    t = tasks.select(
        "task_id", "project_id", F.col("name").alias("task_name"),
        F.concat_ws(".", "source_db", "source_table").alias("source"),
        F.concat_ws(".", "target_db", "target_table").alias("target"))
    p = projects.select("project_id", F.col("name").alias("project"))
    return (runs.join(t, "task_id", "left").join(p, "project_id", "left")
            .select("run_id", "task_id", "task_name", "project", "source", "target", "executed_state",
                    "created_at", seconds_between("started_at", "finished_at").alias("duration_seconds")))


def run_enrich_runs(spark: SparkSession, tables: str) -> DataFrame:
    return enrich_runs(*_tables(spark, tables, "sync_runs", "sync_tasks", "sync_projects"))


ENRICH_RUNS_SQL = """
SELECT r.run_id, r.task_id, t.name AS task_name, p.name AS project,
       t.source_db || '.' || t.source_table AS source, t.target_db || '.' || t.target_table AS target,
       r.executed_state, r.created_at,
       date_diff('microsecond', r.started_at, r.finished_at) / 1000000.0 AS duration_seconds
FROM sync_runs r LEFT JOIN sync_tasks t USING (task_id) LEFT JOIN sync_projects p ON p.project_id = t.project_id
"""


def status_counts(runs: DataFrame) -> DataFrame:
    """Runs in each of the five states, zero-filled, ``process`` shown as
    ``running``. One partial-then-final aggregate, then an unpivot."""
    state = F.col("executed_state")
    wide = runs.agg(*[F.count_if(state == (s if s != "running" else "process")).alias(s) for s in STATE_NAMES])
    return wide.unpivot([], STATE_NAMES, "state", "runs")


def run_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    return status_counts(read_table(spark, tables, "sync_runs"))


STATUS_COUNTS_SQL = """
SELECT s.state, CAST(count(r.run_id) AS BIGINT) AS runs
FROM (VALUES ('fail', 'fail'), ('success', 'success'), ('running', 'process'), ('bak', 'bak'), ('stop', 'stop'))
     s(state, raw)
LEFT JOIN sync_runs r ON r.executed_state = s.raw
GROUP BY s.state
"""


def project_stats(runs: DataFrame, tasks: DataFrame, projects: DataFrame) -> DataFrame:
    """Per project name with runs: counts by state, total, mean duration of
    finished runs; ordered by name."""
    named = (runs.join(tasks.select("task_id", "project_id"), "task_id")
             .join(projects.select("project_id", F.col("name").alias("project")), "project_id"))
    state = F.col("executed_state")
    return (named.groupBy("project").agg(
        F.count_if(state == "success").alias("success"), F.count_if(state == "fail").alias("fail"),
        F.count_if(state == "process").alias("running"), F.count_if(state == "bak").alias("bak"),
        F.count_if(state == "stop").alias("stop"), F.count(F.lit(1)).alias("total"),
        mean_seconds(duration_us()))
        .orderBy("project"))


def run_project_stats(spark: SparkSession, tables: str) -> DataFrame:
    return project_stats(*_tables(spark, tables, "sync_runs", "sync_tasks", "sync_projects"))


PROJECT_STATS_SQL = """
SELECT p.name AS project,
  count(*) FILTER (WHERE executed_state = 'success') AS success,
  count(*) FILTER (WHERE executed_state = 'fail') AS fail,
  count(*) FILTER (WHERE executed_state = 'process') AS running,
  count(*) FILTER (WHERE executed_state = 'bak') AS bak,
  count(*) FILTER (WHERE executed_state = 'stop') AS stop,
  count(*) AS total,
  CAST(sum(date_diff('microsecond', started_at, finished_at)) AS DOUBLE)
    / count(date_diff('microsecond', started_at, finished_at)) / 1000000.0 AS avg_duration_seconds
FROM sync_runs r JOIN sync_tasks t USING (task_id) JOIN sync_projects p ON p.project_id = t.project_id
GROUP BY p.name ORDER BY p.name
"""


def daily_stats(runs: DataFrame) -> DataFrame:
    """Per calendar day of ``updated_at``: runs and mean finished duration."""
    return (runs.groupBy(F.to_date("updated_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("runs"), mean_seconds(duration_us())).orderBy("day"))


def run_daily_stats(spark: SparkSession, tables: str) -> DataFrame:
    return daily_stats(read_table(spark, tables, "sync_runs"))


DAILY_STATS_SQL = """
SELECT CAST(updated_at AS DATE) AS day, count(*) AS runs,
  CAST(sum(date_diff('microsecond', started_at, finished_at)) AS DOUBLE)
    / count(date_diff('microsecond', started_at, finished_at)) / 1000000.0 AS avg_duration_seconds
FROM sync_runs GROUP BY 1 ORDER BY 1
"""


def _zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint")


def project_day_report(projects: DataFrame, tasks: DataFrame, runs: DataFrame, today: date) -> DataFrame:
    """Per active project, with or without runs: today's runs by state,
    active tasks, the span from the first run created to the last update
    today, and a status (first match): complete, running_or_failed,
    stopped, not_run, partial."""
    day0, day1 = ntz(midnight(today)), ntz(midnight(today + timedelta(days=1)))
    todays = (runs.where((F.col("created_at") >= day0) & (F.col("created_at") < day1))
              .join(tasks.select("task_id", "project_id"), "task_id"))
    st = F.col("complit_state")
    per_run = todays.groupBy("project_id").agg(
        F.count_if(st == 1).alias("success"), F.count_if(st == 0).alias("fail"),
        F.count_if(st == 2).alias("process"), F.count_if(st == 3).alias("bak"),
        F.count_if(st == 4).alias("stopped"), F.count(F.lit(1)).alias("_runs"),
        F.timestamp_diff("SECOND", F.min("created_at"), F.max("updated_at")).alias("span_seconds"))
    per_task = tasks.where(F.col("is_active")).groupBy("project_id").agg(F.count(F.lit(1)).alias("total_tasks"))
    active = projects.where(F.col("is_active")).select("project_id", F.col("name").alias("project"))
    out = active.join(per_run, "project_id", "left").join(per_task, "project_id", "left")
    out = out.select("project", _zero("success").alias("success"), _zero("fail").alias("fail"),
                     _zero("process").alias("process"), _zero("bak").alias("bak"), _zero("stopped").alias("stopped"),
                     _zero("total_tasks").alias("total_tasks"), F.col("span_seconds").cast("bigint").alias("span_seconds"),
                     _zero("_runs").alias("_runs"))
    status = (F.when(F.col("success") >= F.col("total_tasks"), "complete")
              .when((F.col("process") > 0) | (F.col("fail") > 0), "running_or_failed")
              .when(F.col("stopped") > 0, "stopped")
              .when((F.col("total_tasks") > 0) & (F.col("_runs") == 0), "not_run")
              .otherwise("partial"))
    return out.withColumn("status", status).drop("_runs")


def run_project_day_report(spark: SparkSession, tables: str, today: date = date(2024, 3, 20)) -> DataFrame:
    projects, tasks, runs = _tables(spark, tables, "sync_projects", "sync_tasks", "sync_runs")
    return project_day_report(projects, tasks, runs, today)


PROJECT_DAY_REPORT_SQL = """
WITH todays AS (
  SELECT r.*, t.project_id FROM sync_runs r JOIN sync_tasks t USING (task_id)
  WHERE r.created_at >= TIMESTAMP '2024-03-20 00:00:00' AND r.created_at < TIMESTAMP '2024-03-21 00:00:00'),
per_run AS (
  SELECT project_id,
    count(*) FILTER (WHERE complit_state = 1) AS success, count(*) FILTER (WHERE complit_state = 0) AS fail,
    count(*) FILTER (WHERE complit_state = 2) AS process, count(*) FILTER (WHERE complit_state = 3) AS bak,
    count(*) FILTER (WHERE complit_state = 4) AS stopped, count(*) AS n,
    CAST(trunc(date_diff('microsecond', min(created_at), max(updated_at)) / 1000000) AS BIGINT) AS span_seconds
  FROM todays GROUP BY project_id),
per_task AS (SELECT project_id, count(*) AS total_tasks FROM sync_tasks WHERE is_active GROUP BY project_id),
j AS (
  SELECT p.name AS project, coalesce(success, 0) AS success, coalesce(fail, 0) AS fail,
    coalesce(process, 0) AS process, coalesce(bak, 0) AS bak, coalesce(stopped, 0) AS stopped,
    coalesce(total_tasks, 0) AS total_tasks, CAST(span_seconds AS BIGINT) AS span_seconds, coalesce(n, 0) AS n
  FROM sync_projects p LEFT JOIN per_run USING (project_id) LEFT JOIN per_task USING (project_id)
  WHERE p.is_active)
SELECT project, CAST(success AS BIGINT) AS success, CAST(fail AS BIGINT) AS fail, CAST(process AS BIGINT) AS process,
  CAST(bak AS BIGINT) AS bak, CAST(stopped AS BIGINT) AS stopped, CAST(total_tasks AS BIGINT) AS total_tasks,
  span_seconds,
  CASE WHEN success >= total_tasks THEN 'complete'
       WHEN process > 0 OR fail > 0 THEN 'running_or_failed'
       WHEN stopped > 0 THEN 'stopped'
       WHEN total_tasks > 0 AND n = 0 THEN 'not_run'
       ELSE 'partial' END AS status
FROM j
"""


# -- load readiness ---------------------------------------------------------

def successes(runs: DataFrame, partition_date: str | None = None, mode: str | None = None) -> DataFrame:
    out = runs.where(F.col("complit_state") == 1)
    if partition_date is not None:
        out = out.where(F.col("partition_date") == partition_date)
    if mode is not None:
        out = out.where(F.col("execute_way") == mode)
    return out


def pending_loads(tasks: DataFrame, runs: DataFrame, first: str, last: str, mode: str = "update") -> DataFrame:
    """Daily loads of active tasks over ``[first, last]`` with no successful
    run for their task, mode and date. Each task is expanded with the list
    of days (no join of two tables without a key)."""
    days = [format_partition(d) for d in days_between(parse_partition(first),
                                                      parse_partition(last) + timedelta(days=1))]
    expected = tasks.where(F.col("is_active")).select(
        "task_id", F.explode(F.array(*[F.lit(d) for d in days])).alias("partition_date"))
    done = successes(runs, mode=mode).select("task_id", "partition_date")
    return expected.join(done, ["task_id", "partition_date"], "left_anti")


def run_pending_loads(spark: SparkSession, tables: str, first: str = "20240301", last: str = "20240310") -> DataFrame:
    tasks, runs = _tables(spark, tables, "sync_tasks", "sync_runs")
    return pending_loads(tasks, runs, first, last)


PENDING_LOADS_SQL = """
SELECT t.task_id, strftime(d, '%Y%m%d') AS partition_date
FROM sync_tasks t, range(DATE '2024-03-01', DATE '2024-03-11', INTERVAL 1 DAY) r(d)
WHERE t.is_active AND NOT EXISTS (
  SELECT 1 FROM sync_runs s WHERE s.task_id = t.task_id AND s.partition_date = strftime(d, '%Y%m%d')
    AND s.execute_way = 'update' AND s.complit_state = 1)
"""


def ready_loads(tasks: DataFrame, runs: DataFrame, partition_date: str) -> DataFrame:
    """Active tasks with ``ready``: no dependency, or the direct upstream
    has a successful run for the date in any mode."""
    done = successes(runs, partition_date).select(F.col("task_id").alias("_up")).distinct().withColumn("_done", F.lit(True))
    active = tasks.where(F.col("is_active")).select("task_id", "depends_on_task_id")
    joined = active.join(done, active.depends_on_task_id == done._up, "left")
    return joined.select("task_id", "depends_on_task_id",
                         (F.col("depends_on_task_id").isNull() | F.coalesce(F.col("_done"), F.lit(False))).alias("ready"))


def run_ready_loads(spark: SparkSession, tables: str, partition_date: str = "20240310") -> DataFrame:
    tasks, runs = _tables(spark, tables, "sync_tasks", "sync_runs")
    return ready_loads(tasks, runs, partition_date)


READY_LOADS_SQL = """
SELECT t.task_id, t.depends_on_task_id,
  t.depends_on_task_id IS NULL OR EXISTS (SELECT 1 FROM sync_runs s WHERE s.task_id = t.depends_on_task_id
                                          AND s.partition_date = '20240310' AND s.complit_state = 1) AS ready
FROM sync_tasks t WHERE t.is_active
"""


def blocked_loads(tasks: DataFrame, runs: DataFrame, partition_date: str) -> DataFrame:
    """Tasks not done for the date whose upstream chain reaches a task not
    done, followed to any depth: ``blocked_by`` is the first such task and
    ``hops`` the steps to it. A chain that ends, or cycles back to a task
    already walked, does not block; an upstream id naming no task is done or
    not by the same rule. All tasks count, active or not.

    The walk is a breadth-first frontier advanced by one join per hop; each
    frontier row carries the tasks it has passed, so cycles stop. The loop
    ends when the frontier is empty, after at most the longest chain.
    """
    done = successes(runs, partition_date).select("task_id").distinct().withColumn("done", F.lit(True))
    unknown = tasks.select(F.col("depends_on_task_id").alias("task_id")).where("task_id IS NOT NULL").distinct().join(
        tasks, "task_id", "left_anti").withColumn("parent", F.lit(None).cast("bigint"))
    nodes = (tasks.select("task_id", F.col("depends_on_task_id").alias("parent")).unionByName(unknown)
             .join(done, "task_id", "left").select("task_id", "parent", F.coalesce("done", F.lit(False)).alias("done")))
    checkpoint_root(tasks.sparkSession)
    frontier = (nodes.where(~F.col("done") & F.col("parent").isNotNull())
                .select("task_id", F.col("parent").alias("at"), F.lit(1).alias("hops"),
                        F.array(F.col("task_id")).alias("path")))
    step = nodes.select(F.col("task_id").alias("at"), F.col("parent").alias("next"), F.col("done").alias("at_done"))
    found = None
    while True:
        cur = frontier.join(step, "at", "left")
        cur = cur.checkpoint()
        blocked = cur.where(~F.coalesce(F.col("at_done"), F.lit(False)) & ~F.array_contains("path", F.col("at")))
        hit = blocked.select("task_id", F.col("at").alias("blocked_by"), F.col("hops").cast("int").alias("hops"))
        found = hit if found is None else found.unionByName(hit)
        frontier = (cur.where(F.col("at_done") & F.col("next").isNotNull() & ~F.array_contains("path", F.col("at")))
                    .select("task_id", F.col("next").alias("at"), (F.col("hops") + 1).alias("hops"),
                            F.array_append("path", F.col("at")).alias("path")))
        if frontier.isEmpty():
            break
    return found


def run_blocked_loads(spark: SparkSession, tables: str, partition_date: str = "20240310") -> DataFrame:
    tasks, runs = _tables(spark, tables, "sync_tasks", "sync_runs")
    return blocked_loads(tasks, runs, partition_date)


BLOCKED_LOADS_SQL = """
WITH RECURSIVE done AS (
  SELECT DISTINCT task_id FROM sync_runs WHERE partition_date = '20240310' AND complit_state = 1),
nodes AS (SELECT t.task_id, t.parent, d.task_id IS NOT NULL AS is_done
          FROM (SELECT task_id, depends_on_task_id AS parent FROM sync_tasks
                UNION ALL SELECT DISTINCT depends_on_task_id, CAST(NULL AS BIGINT) FROM sync_tasks
                WHERE depends_on_task_id NOT IN (SELECT task_id FROM sync_tasks)) t LEFT JOIN done d USING (task_id)),
walk AS (
  SELECT n.task_id, n.parent AS at, 1 AS hops, [n.task_id] AS path
  FROM nodes n WHERE NOT n.is_done AND n.parent IS NOT NULL
  UNION ALL
  SELECT w.task_id, n.parent, w.hops + 1, list_append(w.path, w.at)
  FROM walk w JOIN nodes n ON n.task_id = w.at
  WHERE n.is_done AND n.parent IS NOT NULL AND NOT list_contains(w.path, w.at))
SELECT w.task_id, w.at AS blocked_by, CAST(w.hops AS INTEGER) AS hops
FROM walk w LEFT JOIN nodes n ON n.task_id = w.at
WHERE NOT coalesce(n.is_done, false) AND NOT list_contains(w.path, w.at)
"""


def retry_failed_loads(runs: DataFrame, clock: datetime) -> DataFrame:
    """Loads with a failed run since midnight of the clock's day and no
    successful run ever; NULL partition dates are one value."""
    day0 = ntz(midnight(clock.date()))
    failed = (runs.where((F.col("complit_state") == 0) & (F.col("created_at") >= day0))
              .groupBy(*LOAD_KEY).agg(F.count(F.lit(1)).alias("failed_runs"),
                                      F.max("created_at").alias("last_failed_at")))
    ok = successes(runs).select(*LOAD_KEY).distinct()
    return failed.join(ok, null_safe_keys(failed, ok, LOAD_KEY), "left_anti")


def run_retry_failed_loads(spark: SparkSession, tables: str, clock: datetime = datetime(2024, 3, 20, 12)) -> DataFrame:
    return retry_failed_loads(read_table(spark, tables, "sync_runs"), clock)


RETRY_FAILED_LOADS_SQL = """
SELECT task_id, partition_date, execute_way, count(*) AS failed_runs, max(created_at) AS last_failed_at
FROM sync_runs f
WHERE complit_state = 0 AND created_at >= TIMESTAMP '2024-03-20 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM sync_runs s WHERE s.complit_state = 1 AND s.task_id = f.task_id
                  AND s.execute_way = f.execute_way AND s.partition_date IS NOT DISTINCT FROM f.partition_date)
GROUP BY task_id, partition_date, execute_way
"""


# -- job logs -----------------------------------------------------------------

def parse_job_logs(logs: DataFrame, *keep: str | Column) -> DataFrame:
    """Rows read, failed rows and the empty-input flag of every log, and the columns in ``keep``."""
    text = F.trim(F.col("content"), F.lit(" \t\r\n"))
    return logs.select("log_id", "run_id", marker_count(text, ROWS_READ_MARKER).alias("rows_read"),
                       marker_count(text, FAILED_ROWS_MARKER).alias("failed_rows"),
                       has_empty_input(text).alias("empty_input"), "engine", "exit_code", *keep)


def run_parse_job_logs(spark: SparkSession, tables: str) -> DataFrame:
    return parse_job_logs(read_table(spark, tables, "job_logs")).drop("engine", "exit_code")


def outcome_col() -> Column:
    """First match wins: a Spark job with a non-zero or missing exit code
    fails; failed rows fail; empty input succeeds; exit code 0 succeeds;
    anything else fails."""
    exit_code = F.col("exit_code")
    return (F.when((F.col("engine") == "spark") & (exit_code.isNull() | (exit_code != 0)), "fail")
            .when(F.col("failed_rows") > 0, "fail")
            .when(F.col("empty_input"), "success")
            .when(exit_code == 0, "success")
            .otherwise("fail"))


def classify_runs(parsed: DataFrame) -> DataFrame:
    """Outcome and recorded row count from parsed log counts."""
    out = parsed.withColumn("outcome", outcome_col())
    return out.withColumn("numrows", F.when((F.col("outcome") == "success") & ~F.col("empty_input"),
                                            F.col("rows_read")).otherwise(F.lit(0)).cast("bigint"))


def run_classify_runs(spark: SparkSession, tables: str) -> DataFrame:
    parsed = parse_job_logs(read_table(spark, tables, "job_logs"))
    return classify_runs(parsed).select("log_id", "run_id", "engine", "outcome", "numrows")


def record_run_outcomes(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Ledger values per run from its newest log (greatest ``log_id``)."""
    newest = Window.partitionBy("run_id").orderBy(F.col("log_id").desc())
    last = logs.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")
    parsed = classify_runs(parse_job_logs(last))
    joined = parsed.join(runs.select("run_id", "task_id"), "run_id")
    return joined.select("run_id", "task_id", "log_id", "rows_read", "failed_rows", "empty_input", "outcome",
                         "numrows", F.when(F.col("outcome") == "success", 1).otherwise(0).cast("int").alias("complit_state"))


def run_record_run_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    logs, runs = _tables(spark, tables, "job_logs", "sync_runs")
    return record_run_outcomes(logs, runs)


LOG_COUNT_SQL = """
coalesce(TRY_CAST(nullif(regexp_extract(
  CASE WHEN position('{m}' IN content) > 0
       THEN substr(content, position('{m}' IN content) + length('{m}')) END,
  '^[ \t]*[:：][ \t]*([0-9]+)', 1), '') AS BIGINT), 0)
"""
PARSE_JOB_LOGS_SQL = f"""
SELECT log_id, run_id, {LOG_COUNT_SQL.format(m=ROWS_READ_MARKER)} AS rows_read,
       {LOG_COUNT_SQL.format(m=FAILED_ROWS_MARKER)} AS failed_rows,
       (contains(content, '您尝试读取的文件目录为空') OR contains(content, '读取数据为空')) AS empty_input
FROM job_logs
"""
_CLASSIFIED_SQL = f"""
WITH p AS ({PARSE_JOB_LOGS_SQL.replace("FROM job_logs", ", engine, exit_code FROM job_logs")}),
o AS (SELECT *, CASE WHEN engine = 'spark' AND (exit_code IS NULL OR exit_code <> 0) THEN 'fail'
                     WHEN failed_rows > 0 THEN 'fail' WHEN empty_input THEN 'success'
                     WHEN exit_code = 0 THEN 'success' ELSE 'fail' END AS outcome FROM p)
SELECT *, CAST(CASE WHEN outcome = 'success' AND NOT empty_input THEN rows_read ELSE 0 END AS BIGINT) AS numrows
FROM o
"""
CLASSIFY_RUNS_SQL = f"""
SELECT log_id, run_id, engine, outcome, numrows FROM ({_CLASSIFIED_SQL})
"""
RECORD_RUN_OUTCOMES_SQL = f"""
WITH c AS ({_CLASSIFIED_SQL}),
last AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY log_id DESC) = 1)
SELECT l.run_id, r.task_id, l.log_id, l.rows_read, l.failed_rows, l.empty_input, l.outcome, l.numrows,
       CAST(CASE WHEN l.outcome = 'success' THEN 1 ELSE 0 END AS INTEGER) AS complit_state
FROM last l JOIN sync_runs r USING (run_id)
"""


# -- operator digests -------------------------------------------------------------

def log_statistics(runs: DataFrame, tasks: DataFrame, projects: DataFrame, project: str | None = None,
                   start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Run statistics for a project and date range in one long table:
    ``section`` is ``state`` (runs per state), ``project`` (counts by state
    and mean duration per project) or ``day`` (runs and mean duration per
    day of last update)."""
    chosen = filter_runs(runs, tasks, projects, project, start_date, end_date)
    states = status_counts(chosen).select(
        F.lit("state").alias("section"), F.col("state").alias("name"), F.lit(None).cast("date").alias("day"),
        F.col("runs"), F.lit(None).cast("bigint").alias("success"), F.lit(None).cast("bigint").alias("fail"),
        F.lit(None).cast("bigint").alias("running"), F.lit(None).cast("bigint").alias("bak"),
        F.lit(None).cast("bigint").alias("stop"), F.lit(None).cast("double").alias("avg_duration_seconds"))
    per_project = project_stats(chosen, tasks, projects).select(
        F.lit("project").alias("section"), F.col("project").alias("name"), F.lit(None).cast("date").alias("day"),
        F.col("total").alias("runs"), "success", "fail", "running", "bak", "stop", "avg_duration_seconds")
    per_day = daily_stats(chosen).select(
        F.lit("day").alias("section"), F.lit(None).cast("string").alias("name"), "day", "runs",
        *[F.lit(None).cast("bigint").alias(state) for state in ("success", "fail", "running", "bak", "stop")],
        "avg_duration_seconds")
    return states.unionByName(per_project).unionByName(per_day)


def run_log_statistics(spark: SparkSession, tables: str, project: str | None = None,
                       start_date: str | None = "2024-03-01", end_date: str | None = "2024-03-31") -> DataFrame:
    runs, tasks, projects = _tables(spark, tables, "sync_runs", "sync_tasks", "sync_projects")
    return log_statistics(runs, tasks, projects, project, start_date, end_date)


def daily_alert_digest(projects: DataFrame, tasks: DataFrame, runs: DataFrame, inventory: DataFrame,
                       today: date) -> DataFrame:
    """Message lines for operators: ``project`` lines from the day report,
    ``failed`` lines for today's failed runs, ``drift`` lines per task with
    its source-only and target-only columns."""
    from ..operators.inventory import drift_report

    report = project_day_report(projects, tasks, runs, today).select(
        F.lit("project").alias("section"), F.col("project").alias("subject"),
        F.format_string("%s: %d/%d succeeded, %d failed, %d running, %d stopped", "status", "success",
                        "total_tasks", "fail", "process", "stopped").alias("detail"))
    names = tasks.select("task_id", F.col("name").alias("task_name"))
    until = datetime(today.year, today.month, today.day) + timedelta(days=1)
    failed = (failed_runs(runs, until - timedelta(days=1)).where(F.col("created_at") < ntz(until)).join(names, "task_id", "left")
              .select(F.lit("failed").alias("section"), F.coalesce("task_name", F.col("task_id").cast("string"))
                      .alias("subject"),
                      F.format_string("run %d, partition %s, mode %s", "run_id",
                                      F.coalesce("partition_date", F.lit("-")), "execute_way").alias("detail")))
    drift = (drift_report(inventory, tasks).groupBy("task_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("side") == "source_only", F.col("column_name")))).alias("src"),
        F.sort_array(F.collect_list(F.when(F.col("side") == "target_only", F.col("column_name")))).alias("tgt"))
        .join(names, "task_id", "left")
        .select(F.lit("drift").alias("section"), F.coalesce("task_name", F.col("task_id").cast("string")).alias("subject"),
                F.format_string("source only [%s]; target only [%s]", F.array_join("src", ", "),
                                F.array_join("tgt", ", ")).alias("detail")))
    return report.unionByName(failed).unionByName(drift)


def run_daily_alert_digest(spark: SparkSession, tables: str, today: date = date(2024, 3, 20)) -> DataFrame:
    projects, tasks, runs, inventory = _tables(spark, tables, "sync_projects", "sync_tasks", "sync_runs",
                                               "column_inventory")
    return daily_alert_digest(projects, tasks, runs, inventory, today)


def last_rows(runs: DataFrame) -> DataFrame:
    """The current row of every run of an append-only ledger."""
    latest = Window.partitionBy("run_id").orderBy(F.col("updated_at").desc_nulls_last())
    return runs.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").drop("_rank")


def outcome_events(outcomes: DataFrame, runs: DataFrame, clock: datetime) -> DataFrame:
    """Ledger rows that record each run's outcome: the run's current row
    with state, row count and update time replaced. Appended to the
    append-only ledger, they become the load's last state. Runs whose current
    row already says so have none."""
    from ..sinks.ledger import LEDGER_COLUMNS

    joined = last_rows(runs).join(outcomes.select("run_id", "outcome", F.col("numrows").alias("_rows"),
                                       F.col("complit_state").alias("_state")), "run_id")
    recorded = (F.col("executed_state").eqNullSafe(F.col("outcome")) & F.col("complit_state").eqNullSafe(F.col("_state"))
                & F.col("numrows").eqNullSafe(F.col("_rows")))
    joined = joined.where(~recorded)
    replaced = {"executed_state": F.col("outcome"), "complit_state": F.col("_state"), "numrows": F.col("_rows"),
                "updated_at": ntz(clock), "finished_at": F.coalesce(F.col("finished_at"), ntz(clock))}
    return joined.select(*[replaced.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS])


def record_outcomes(spark: SparkSession, logs: DataFrame, ledger_table: str, clock: datetime) -> int:
    """Classify every run's newest log and append the resulting ledger rows;
    returns the number of runs recorded."""
    from ..sinks.ledger import append_runs, read_ledger

    runs = last_rows(read_ledger(spark, ledger_table))
    events = outcome_events(record_run_outcomes(logs, runs), runs, clock)
    # The events are computed from the ledger they are appended to; stage them first.
    from ..sinks.tables import staged

    with staged(events, "run-outcomes") as rows:
        append_runs(rows, ledger_table)
        return rows.count()


def recent_runs_for(runs: DataFrame, page: int = 1, per_page: int = 25, task_id: int | None = None,
                    partition_date: str | None = None) -> DataFrame:
    """``recent_runs`` narrowed to one task and/or one load date."""
    if task_id is not None:
        runs = runs.where(F.col("task_id") == task_id)
    if partition_date is not None:
        runs = runs.where(F.col("partition_date") == partition_date)
    return recent_runs(runs, page, per_page)


def ledger_gaps(runs: DataFrame) -> DataFrame:
    """Per task and mode, the load dates between its first and last run's
    partition with no run at all. Each (task, mode) expands only its own
    range of days, then an anti-join removes the days that have runs."""
    day = F.to_date(F.try_to_timestamp(F.col("partition_date"), F.lit("yyyyMMdd")))
    dated = runs.select("task_id", "execute_way", day.alias("_day")).where(F.col("_day").isNotNull())
    spans = dated.groupBy("task_id", "execute_way").agg(F.min("_day").alias("_first"), F.max("_day").alias("_last"))
    expected = spans.select("task_id", "execute_way", F.explode(F.sequence("_first", "_last")).alias("_day"))
    present = dated.distinct()
    missing = expected.join(present, ["task_id", "execute_way", "_day"], "left_anti")
    return missing.select("task_id", "execute_way", F.date_format("_day", "yyyyMMdd").alias("partition_date"))


def run_ledger_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return ledger_gaps(read_table(spark, tables, "sync_runs"))


LEDGER_GAPS_SQL = """
WITH d AS (SELECT task_id, execute_way, TRY_CAST(try_strptime(partition_date, '%Y%m%d') AS DATE) AS day
           FROM sync_runs),
d2 AS (SELECT * FROM d WHERE day IS NOT NULL),
s AS (SELECT task_id, execute_way, min(day) AS f, max(day) AS l FROM d2 GROUP BY ALL),
e AS (SELECT task_id, execute_way, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT task_id, execute_way, strftime(day, '%Y%m%d') AS partition_date FROM e
WHERE NOT EXISTS (SELECT 1 FROM d2 WHERE d2.task_id = e.task_id AND d2.execute_way = e.execute_way AND d2.day = e.day)
"""
