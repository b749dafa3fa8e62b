"""Open-ended reports agree with the reports they summarise; custom steps
bind run variables."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tidewater.operators.inventory import drift_report
from tidewater.plans import custom, reports
from tidewater.sources.tables import read_table
from tidewater.spec import RunContext


def test_log_statistics_sections_agree(spark, sf_small):
    runs, tasks, projects = (read_table(spark, sf_small, n) for n in ("sync_runs", "sync_tasks", "sync_projects"))
    stats = reports.log_statistics(runs, tasks, projects, None, "2024-03-01", "2024-03-31")
    chosen = reports.filter_runs(runs, tasks, projects, None, "2024-03-01", "2024-03-31")
    states = {r.name: r.runs for r in stats.where("section = 'state'").collect()}
    assert states == {r.state: r.runs for r in reports.status_counts(chosen).collect()}
    assert sum(r.runs for r in stats.where("section = 'day'").collect()) == chosen.count()
    per_project = {r.name: r.runs for r in stats.where("section = 'project'").collect()}
    assert per_project == {r.project: r.total for r in reports.project_stats(chosen, tasks, projects).collect()}


def test_alert_digest_lines(spark, sf_small):
    projects, tasks, runs, inventory = (read_table(spark, sf_small, n) for n in
                                        ("sync_projects", "sync_tasks", "sync_runs", "column_inventory"))
    digest = reports.daily_alert_digest(projects, tasks, runs, inventory, date(2024, 3, 20))
    counts = {r.section: r["count"] for r in digest.groupBy("section").count().collect()}
    assert counts.get("project", 0) == projects.where("is_active").count()
    assert counts.get("failed", 0) == reports.failed_runs(runs, datetime(2024, 3, 20, 12)).where(
        "created_at < timestamp_ntz '2024-03-21'").count()
    assert counts.get("drift", 0) == drift_report(inventory, tasks).select("task_id").distinct().count()


def test_custom_sql_step_binds_run_variables(spark, sf_small):
    read_table(spark, sf_small, "reg_changes").createOrReplaceTempView("reg_changes")
    variables = custom.RunVariables.of(RunContext("update", "20240215"), "reg_changes", "dwd.x", "update_time")
    assert variables.today == "20240216" and variables.yesterday == "20240215"
    assert variables.start_time == "2024-02-15 00:00:00" and variables.end_time == "2024-02-16 00:00:00"
    out = custom.run_sql_step(spark, "SELECT count(*) AS n FROM IDENTIFIER(:source) "
                                     "WHERE partition_date = :partition_date", variables).first().n
    assert out == read_table(spark, sf_small, "reg_changes").where("partition_date = '20240215'").count()


def test_custom_python_step(spark, sf_small):
    df = read_table(spark, sf_small, "reg_changes")
    variables = custom.RunVariables.of(RunContext("all", "20240215"), "ods.reg", "dwd.reg")

    def step(d, v):
        return d.where(F.col("partition_date") <= v.partition_date).select("md5_id")

    assert custom.run_python_step(df, step, variables).count() == df.where("partition_date <= '20240215'").count()
