"""Streaming jobs: the incremental change-log sync and the run-ledger state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ..operators.dedup import CHANGE_LOG_ORDER
from ..sinks.ledger import LEDGER_SCHEMA, LOAD_KEY
from .latest import stream_latest

# Order of ledger events for one load: the newest update, then the highest run.
LEDGER_ORDER = (("updated_at", "desc"), ("run_id", "desc"))


def incremental_sync(spark: SparkSession, landing_path: str, schema: StructType, target_path: str,
                     checkpoint_location: str, *, key: str = "md5_id", buckets: int = 64,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Load each newly landed change-log file once and keep the latest row
    per key in the target across restarts."""
    return stream_latest(spark, landing_path, schema, target_path, checkpoint_location, [key], CHANGE_LOG_ORDER,
                         buckets=buckets, max_files_per_trigger=max_files_per_trigger, available_now=available_now)


def stream_run_ledger(spark: SparkSession, landing_path: str, target_path: str, checkpoint_location: str, *,
                      buckets: int = 16, max_files_per_trigger: int | None = None, available_now: bool = True,
                      after: Callable[[SparkSession, int], None] | None = None):
    """Maintain the current state of every load from ledger events. ``after`` is called
    after each batch, see ``stream_latest``."""
    return stream_latest(spark, landing_path, LEDGER_SCHEMA, target_path, checkpoint_location, LOAD_KEY,
                         LEDGER_ORDER, buckets=buckets, max_files_per_trigger=max_files_per_trigger,
                         available_now=available_now, after=after)
