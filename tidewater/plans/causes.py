"""Why loads fail: log messages without their values, counted over all logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .reports import CLASSIFY_RUNS_SQL, classify_runs, parse_job_logs


def message(line: Column) -> Column:
    """A log line without what changes from run to run: numbers other than a plain 0
    become ``#``, and spacing is evened out."""
    text = F.regexp_replace(line, "[0-9]{2,}|[1-9]", "#")
    text = F.regexp_replace(F.replace(text, F.lit("："), F.lit(":")), r"[ \t\r]*:[ \t\r]*", ":")
    return F.trim(F.regexp_replace(text, r"[ \t\r]+", " "))


def failure_causes(logs: DataFrame) -> DataFrame:
    """Each message of failed logs, with the failed and the other logs that hold it.

    A log counts once per message. Repeats go within the row, before anything moves;
    counts are summed per task, so a line that every log holds is no burden.
    """
    lines = F.array_distinct(F.transform(F.split("content", "\n"), message))
    found = classify_runs(parse_job_logs(logs, lines.alias("lines"))).select(
        (F.col("outcome") == "fail").alias("failed"), F.explode("lines").alias("message"))
    return (found.where(F.col("message") != "").groupBy("message")
            .agg(F.count_if("failed").alias("failed_logs"), F.count_if(~F.col("failed")).alias("other_logs"))
            .where("failed_logs > 0"))


def run_failure_causes(spark: SparkSession, tables: str) -> DataFrame:
    return failure_causes(read_table(spark, tables, "job_logs"))


FAILURE_CAUSES_SQL = f"""
WITH lines AS (
  SELECT DISTINCT log_id, outcome, trim(regexp_replace(regexp_replace(replace(
    regexp_replace(unnest(string_split(content, chr(10))), '[0-9]{{2,}}|[1-9]', '#', 'g'), '：', ':'),
    '[ \t\r]*:[ \t\r]*', ':', 'g'), '[ \t\r]+', ' ', 'g')) AS message
  FROM job_logs JOIN ({CLASSIFY_RUNS_SQL}) USING (log_id))
SELECT message, count(*) FILTER (outcome = 'fail') AS failed_logs, count(*) FILTER (outcome <> 'fail') AS other_logs
FROM lines WHERE message <> '' GROUP BY message HAVING count(*) FILTER (outcome = 'fail') > 0
"""
