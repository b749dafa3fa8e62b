"""The run ledger: one row per load attempt, kept as an append-only table.

A load is ``(task_id, partition_date, execute_way)``. The ledger's current
state of a load is its newest row (``current_runs``). The ledger table is
partitioned by the day a run was created, so expiring old runs rewrites only
the days that lose rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from .tables import drop_partition, insert_overwrite, stage

LEDGER_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("task_id", LongType()),
    StructField("partition_date", StringType()), StructField("execute_way", StringType()),
    StructField("executed_state", StringType()), StructField("complit_state", IntegerType()),
    StructField("window_start", TimestampNTZType()), StructField("window_end", TimestampNTZType()),
    StructField("started_at", TimestampNTZType()), StructField("finished_at", TimestampNTZType()),
    StructField("numrows", LongType()), StructField("db_num", IntegerType()), StructField("t_num", IntegerType()),
    StructField("t_num_0", IntegerType()), StructField("remark", StringType()),
    StructField("created_at", TimestampNTZType()), StructField("updated_at", TimestampNTZType()),
])
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
LOAD_KEY = ["task_id", "partition_date", "execute_way"]

# Ledger states: code and name.
STATES = {0: "fail", 1: "success", 2: "process", 3: "bak", 4: "stop"}
STATE_CODES = {name: code for code, name in STATES.items()}
DAY_COLUMN = "created_day"


def run_tuple(*, run_id: int, task_id: int, partition_date: str | None, execute_way: str, state: str, numrows: int,
              started_at: datetime, finished_at: datetime | None, window_start: datetime | None = None,
              window_end: datetime | None = None, remark: str | None = None, db_num: int | None = None,
              t_num: int | None = None, t_num_0: int | None = None) -> tuple:
    """One ledger row for one load attempt, as a tuple in ledger order.
    ``db_num``/``t_num`` count the database and table shards written and
    ``t_num_0`` the shards left empty."""
    return (run_id, task_id, partition_date, execute_way, state, STATE_CODES[state], window_start, window_end,
            started_at, finished_at, numrows, db_num, t_num, t_num_0, remark, started_at, finished_at or started_at)


def run_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def run_row(spark: SparkSession, **fields) -> DataFrame:
    """One ledger row for one load attempt."""
    return run_rows(spark, [run_tuple(**fields)])


def _with_day(runs: DataFrame) -> DataFrame:
    return runs.select(*LEDGER_COLUMNS, F.date_format("created_at", "yyyyMMdd").alias(DAY_COLUMN))


def append_runs(runs: DataFrame, table: str) -> None:
    """Append ledger rows (events); nothing is updated in place. The first
    append creates the table, partitioned by the day a run was created."""
    rows = _with_day(runs)
    if runs.sparkSession.catalog.tableExists(table):
        rows.write.insertInto(table)
    else:
        rows.write.format("parquet").partitionBy(DAY_COLUMN).saveAsTable(table)


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*LEDGER_COLUMNS)


def current_runs(runs: DataFrame) -> DataFrame:
    """The last state per load: newest ``updated_at``, ties by greatest
    ``run_id``. A NULL partition date is one value."""
    order = Window.partitionBy(*LOAD_KEY).orderBy(F.col("updated_at").desc_nulls_last(), F.col("run_id").desc())
    return runs.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank")


def expired(runs: DataFrame, clock: datetime, keep_days: int = 30):
    return (F.col("complit_state") == 1) & (F.col("created_at") < F.lit(
        (clock - timedelta(days=keep_days)).isoformat(sep=" ")).cast("timestamp_ntz"))


def expire_runs(spark: SparkSession, table: str, clock: datetime, keep_days: int = 30) -> list[str]:
    """Delete successful runs created more than ``keep_days`` before
    ``clock``; keep everything else. Only ledger days that lose rows are
    rewritten; a day that loses every row is dropped. Returns those days."""
    ledger = spark.table(table)
    gone = expired(ledger, clock, keep_days)
    days = [r[0] for r in ledger.where(gone).select(DAY_COLUMN).distinct().collect()]
    if not days:
        return []
    affected = ledger.where(F.col(DAY_COLUMN).isin(days))
    kept = stage(affected.where(~gone), "ledger-expire")
    kept_days = {r[0] for r in kept.select(DAY_COLUMN).distinct().collect()}
    insert_overwrite(kept, table)
    for day in days:
        if day not in kept_days:
            drop_partition(spark, table, {DAY_COLUMN: day})
    return days
