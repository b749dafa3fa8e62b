"""Which physical tables each task reads in a full load, from its own sharding rules."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.shards import physical_tables
from ..sources.tables import read_table
from ..spec import RunContext, ShardRule

PAIRS = "array<struct<physical_db string, physical_table string>>"


def task_rule(task: dict) -> ShardRule | None:
    """A task's sharding rule; None if it lacks a value it needs or a range starts after
    its end. NULL switches are off, NULL lists empty."""
    spans = [(task["db_split_start"], task["db_split_end"])] * bool(task["db_split"])
    spans += [(task["tb_split_start"], task["tb_split_end"])] * bool(task["tb_split"])
    if task["tb_time_suffix"]:
        open_end = task["tb_time_end"] is None
        if not task["tb_time_format"] or open_end and task["tb_time_frequency"] is None:
            return None
        spans = [(task["tb_time_start"], task["tb_time_start"] if open_end else task["tb_time_end"])]
    if any(first is None or last is None or first > last for first, last in spans):
        return None
    return ShardRule(
        task["source_db"], task["source_table"], db_split=bool(task["db_split"]), db_start=task["db_split_start"],
        db_end=task["db_split_end"], db_other=bool(task["db_other"]), tb_split=bool(task["tb_split"]),
        tb_start=task["tb_split_start"], tb_end=task["tb_split_end"], tb_other=bool(task["tb_other"]),
        custom_db_suffixes=tuple(task["custom_db_suffixes"] or ()), custom_tb_suffixes=tuple(task["custom_tb_suffixes"] or ()),
        time_suffix=bool(task["tb_time_suffix"]), time_format=task["tb_time_format"], time_start=task["tb_time_start"],
        time_end=task["tb_time_end"], time_frequency=task["tb_time_frequency"])


def listed_tables(tasks: DataFrame, today: date) -> DataFrame:
    """``(task_id, tables)`` for every active task; ``tables`` is NULL if its rule is incomplete."""
    ctx = RunContext("all", (today - timedelta(days=1)).strftime("%Y%m%d"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rules = map(task_rule, batch.to_pylist())
            tables = [rule and [{"physical_db": d, "physical_table": t} for d, t in physical_tables(rule, ctx)] for rule in rules]
            yield pa.RecordBatch.from_arrays([batch["task_id"], pa.array(tables, pa.list_(pa.struct(
                [("physical_db", pa.string()), ("physical_table", pa.string())])))], ["task_id", "tables"])

    return tasks.where("is_active").mapInArrow(listed, f"task_id long, tables {PAIRS}")


def incomplete_rules(tasks: DataFrame, today: date) -> DataFrame:
    """Active tasks whose sharding rule names no tables because it is incomplete."""
    return listed_tables(tasks, today).where("tables IS NULL").select("task_id")


def run_physical_tables(spark: SparkSession, tables: str, today: date = date(2024, 4, 1)) -> DataFrame:
    """Every physical table of every active task, each once."""
    return listed_tables(read_table(spark, tables, "sync_tasks"), today).select("task_id", F.inline("tables"))


PHYSICAL_TABLES_SQL = """
WITH t AS (SELECT *, coalesce(db_split, false) AS d, coalesce(tb_split, false) AS s FROM sync_tasks
           WHERE is_active AND NOT coalesce(tb_time_suffix, false)),
whole AS (SELECT * FROM t WHERE (NOT d OR db_split_start <= db_split_end) AND (NOT s OR tb_split_start <= tb_split_end)),
named AS (SELECT *,
  CASE WHEN d THEN list_transform(range(db_split_start, db_split_end + 1), lambda i: source_db || '_' || i)
                   || CASE WHEN db_other THEN [source_db || '_other'] ELSE [] END ELSE [source_db] END AS dbs,
  CASE WHEN s THEN list_transform(range(tb_split_start, tb_split_end + 1), lambda i: source_table || '_' || i)
                   || CASE WHEN tb_other THEN [source_table || '_other'] ELSE [] END ELSE [source_table] END AS tbs,
  coalesce(len(custom_db_suffixes), 0) AS cd, coalesce(len(custom_tb_suffixes), 0) AS ct FROM whole),
pairs AS (
  SELECT task_id, unnest(dbs) AS physical_db, tbs AS tbs FROM named WHERE d OR s OR cd + ct = 0
  UNION ALL
  SELECT task_id, unnest(CASE WHEN cd > 0 THEN list_transform(custom_db_suffixes, lambda x: source_db || x) ELSE [source_db] END),
         CASE WHEN ct > 0 THEN list_transform(custom_tb_suffixes, lambda x: source_table || x) ELSE [source_table] END
  FROM named WHERE cd + ct > 0)
SELECT DISTINCT task_id, physical_db, physical_table FROM (SELECT task_id, physical_db, unnest(tbs) AS physical_table FROM pairs)
UNION
SELECT task_id, source_db, source_table || '_' || strftime(day, '%Y%m%d') FROM (
  SELECT *, unnest(range(CAST(tb_time_start AS TIMESTAMP), CAST(coalesce(tb_time_end, DATE '2024-04-01' - (tb_time_frequency - 1)) AS TIMESTAMP),
                         INTERVAL 1 DAY)) AS day
  FROM sync_tasks WHERE is_active AND tb_time_suffix AND tb_time_format = '%Y%m%d')
"""
