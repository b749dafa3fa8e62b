"""Loads that started and never finished, found while the run ledger streams in.

Time is the ledger's own: the clock stands at the newest update of any load. So a load
becomes overdue because others go on, without a row of its own, and neither the order in
which rows arrive nor the computer's time matters. An event-time watermark would drop
late rows, and with them loads that are stalled; the state of every load is kept instead.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..plans.reports import null_safe_keys
from ..sinks.ledger import LEDGER_SCHEMA, LOAD_KEY
from .jobs import stream_run_ledger
from .latest import read_latest

IN_PROCESS = 2
REPORT = [*LOAD_KEY, "run_id", "started_at", "updated_at"]
REPORT_SCHEMA = StructType([LEDGER_SCHEMA[name] for name in REPORT])


def stalled_loads(current: DataFrame, patience: timedelta = timedelta(hours=24)) -> DataFrame:
    """Loads in process whose last update is ``patience`` or more before the newest update
    of all. ``current`` holds the last row of every load."""
    clock = current.agg((F.max("updated_at") - F.lit(patience)).alias("due"))
    running = current.where(F.col("complit_state") == IN_PROCESS).select(*REPORT)
    return running.join(F.broadcast(clock), F.col("updated_at") <= F.col("due")).drop("due")


def report_stalled_loads(spark: SparkSession, state_path: str, report_path: str, batch_id: int,
                         patience: timedelta = timedelta(hours=24)) -> None:
    """Write the loads that are overdue now and were not reported for the same run state.

    Each batch has a folder of its own, which a repeated batch replaces.
    """
    now = stalled_loads(read_latest(spark, state_path, LEDGER_SCHEMA), patience)
    if batch_id:
        past = spark.read.schema(StructType([*REPORT_SCHEMA]).add("batch", "long")).parquet(report_path)
        past = past.where(F.col("batch") < batch_id)
        now = now.join(past, null_safe_keys(now, past, [*LOAD_KEY, "run_id", "updated_at"]), "left_anti")
    now.write.mode("overwrite").parquet(f"{report_path}/batch={batch_id}")


def watch_loads(spark: SparkSession, landing_path: str, state_path: str, report_path: str, checkpoint_location: str, *,
                patience: timedelta = timedelta(hours=24), **options):
    """Follow the ledger files that land in a folder and report stalled loads after each
    batch. ``options`` are those of ``stream_run_ledger``. Returns the streaming query."""
    return stream_run_ledger(spark, landing_path, state_path, checkpoint_location, **options, after=lambda session, batch:
                             report_stalled_loads(session, state_path, report_path, batch, patience))
