"""End-to-end loads: extract, window, conform, stamp, write and record.

Each job takes its source as a DataFrame or shard store, a run context and
the target location, writes the target and appends a ledger row with the
loaded row count. Row counts are taken with ``observe`` during the write, so
no load reads its input twice. Because partition overwrite is dynamic, an
empty batch replaces nothing and leaves the target untouched.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

from ..functions.time import days_between, format_partition, midnight, ntz
from ..operators.conform import add_partition_date, add_sync_time, conform_to_target
from ..operators.dedup import CHANGE_LOG_ORDER, latest_per_key
from ..operators.documents import nested_to_json, stringify_id
from ..operators.shard import hex_shard
from ..operators.windows import partition_window, run_bounds, run_window_predicate
from ..sinks import files
from ..sinks.ledger import LOAD_KEY, append_runs, read_ledger, run_row, run_rows, run_tuple
from ..sinks.tables import key_bucket, reject_null_keys, replace_window, stage, upsert
from ..sources.documents import document_window, index_window
from ..sources.shards import ColocatedShards, physical_tables
from ..spec import RunContext, ShardRule

_run_ids = itertools.count(int(datetime.now().timestamp() * 1000) << 8)


@dataclass
class LoadResult:
    """Outcome of one load: state, rows written and rows rejected."""

    state: str
    rows: int
    rejected: int = 0
    skipped: bool = False
    schema: object = None


def _count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` with a row counter observed during its action; ``name`` only
    documents the call site (Spark names each observation uniquely)."""
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _observed(obs: Observation) -> int:
    return int(obs.get.get("rows") or 0)


def record(spark: SparkSession, ledger_table: str | None, task_id: int, ctx: RunContext, result: LoadResult,
           started_at: datetime, window: tuple | None = None, shards: tuple | None = None) -> None:
    """Append the run's ledger row when a ledger table is given. The data
    window defaults to the run's bounds."""
    if ledger_table is None:
        return
    if window is None:
        try:
            window = run_bounds(ctx)
        except ValueError:
            window = None
    row = run_row(spark, run_id=next(_run_ids), task_id=task_id, partition_date=ctx.partition_date,
                  execute_way=ctx.mode, state=result.state, numrows=result.rows, started_at=started_at,
                  finished_at=datetime.now(), window_start=window[0] if window else None,
                  window_end=window[1] if window else None, db_num=shards[0] if shards else None,
                  t_num=shards[1] if shards else None, t_num_0=shards[2] if shards else None)
    append_runs(row, ledger_table)


def already_loaded(spark: SparkSession, ledger_table: str | None, task_id: int, ctx: RunContext) -> bool:
    """True when the ledger holds a successful run for the task, mode and date."""
    if ledger_table is None or not spark.catalog.tableExists(ledger_table):
        return False
    done = read_ledger(spark, ledger_table).where(
        (F.col("task_id") == task_id) & (F.col("execute_way") == ctx.mode)
        & (F.col("partition_date") == ctx.partition_date) & (F.col("complit_state") == 1))
    return not done.isEmpty()


# -- database to warehouse ----------------------------------------------------

def sharded_batch(store: ColocatedShards, rule: ShardRule, ctx: RunContext, update_column: str | None = "update_time",
                  epoch_ms: bool = False, drop: tuple[str, ...] = ("shard_db", "shard_table")) -> DataFrame:
    """Rows of the run's window from every physical table of the rule, each
    physical table read once; the window is pushed into the read."""
    where = run_window_predicate(update_column, ctx, epoch_ms=epoch_ms) if update_column else None
    return store.read(physical_tables(rule, ctx), where=where).drop(*drop)


def ingest_database(spark: SparkSession, batch: DataFrame, ctx: RunContext, target_path: str, *, task_id: int = 0,
                    sync_time_column: str = "cdc_sync_date", partition_column: str = "partition_date",
                    fmt: str = "parquet", ledger_table: str | None = None, target: StructType | None = None,
                    columns: tuple[str, ...] = (), exclude: tuple[str, ...] = (),
                    rename: dict[str, str] | None = None) -> LoadResult:
    """Stamp sync time and partition on a windowed batch and overwrite the
    run's partition only; a rerun gives the same partition.

    With a ``target`` schema the batch is first conformed to it (select,
    exclude, rename, normalise, align, cast). The conformed rows are then
    staged under the checkpoint folder while failed casts are counted; if
    any value failed, the run is recorded as failed and the target is left
    untouched.
    """
    started = datetime.now()
    if target is None:
        stamped = add_partition_date(add_sync_time(batch, sync_time_column, ctx.run_clock), partition_column,
                                     ctx.partition_date)
        counted, obs = _count(stamped, "ingest")
        files.overwrite_partition(counted, target_path, partition_column, fmt)
        result = LoadResult("success", _observed(obs), schema=stamped.schema)
        record(spark, ledger_table, task_id, ctx, result, started)
        return result
    conformed = conform_to_target(batch, target, columns=list(columns), exclude=list(exclude), rename=rename,
                                  sync_time_column=sync_time_column, clock=ctx.run_clock,
                                  partition_column=partition_column, partition_date=ctx.partition_date)
    staged = stage(conformed.df, "ingest-conformed") if conformed.needs_cast else conformed.df
    rejected = conformed.rejected_count()
    if rejected:
        result = LoadResult("fail", 0, rejected=rejected, schema=conformed.df.schema)
        record(spark, ledger_table, task_id, ctx, result, started)
        raise ValueError(f"{rejected} values failed their cast to the target; the target was not changed")
    counted, obs = _count(staged, "ingest")
    files.overwrite_partition(counted, target_path, partition_column, fmt)
    result = LoadResult("success", _observed(obs), schema=conformed.df.schema)
    record(spark, ledger_table, task_id, ctx, result, started)
    return result


def backfill(spark: SparkSession, source: DataFrame, update_column: str, first: date, end: date, target_path: str, *,
             task_id: int = 0, sync_time_column: str = "cdc_sync_date", partition_column: str = "partition_date",
             fmt: str = "parquet", ledger_table: str | None = None,
             clock_for=lambda day: midnight(day) + timedelta(days=1, hours=2)) -> dict[str, int]:
    """The daily load for every day in ``[first, end)`` in one job.

    Each row goes to the partition of its update day, stamped with that
    day's load time; dynamic overwrite then replaces each day's partition
    once and leaves every other partition alone, exactly as running the
    daily loads one after another. One ledger row is recorded per day with
    its row count (0 for a day without rows, whose partition is untouched).
    """
    started = datetime.now()
    rows = source.where((F.col(update_column) >= ntz(midnight(first))) & (F.col(update_column) < ntz(midnight(end))))
    day = F.to_date(F.col(update_column))
    days = days_between(first, end)
    clocks = F.create_map(*[x for d in days for x in (F.lit(d.isoformat()), ntz(clock_for(d)))])
    stamped = rows.withColumn(sync_time_column, clocks[day.cast("string")]).withColumn(
        partition_column, F.date_format(day, "yyyyMMdd"))
    files.overwrite_partition(files.cluster_by_partition(stamped, partition_column, update_column), target_path,
                              partition_column, fmt)
    counts = {format_partition(d): 0 for d in days}
    # Per-day counts read only the update column of the source.
    for r in rows.groupBy(F.date_format(day, "yyyyMMdd").alias("p")).count().collect():
        counts[r["p"]] = int(r["count"])
    if ledger_table is not None:
        finished = datetime.now()
        entries = [run_tuple(run_id=next(_run_ids), task_id=task_id, partition_date=p, execute_way="update",
                             state="success", numrows=n, started_at=started, finished_at=finished)
                   for p, n in counts.items()]
        append_runs(run_rows(spark, entries), ledger_table)
    return counts


# -- document stores ------------------------------------------------------------

def ingest_documents(spark: SparkSession, docs: DataFrame, ctx: RunContext, target_path: str, *, task_id: int = 0,
                     update_field: str = "update_time", sync_time_column: str = "cdc_sync_date",
                     partition_column: str = "partition_date", fmt: str = "parquet",
                     ledger_table: str | None = None) -> LoadResult:
    """Collection slice with the id as text and nested fields as JSON,
    stamped and written over the run's partition."""
    batch = nested_to_json(stringify_id(document_window(docs, ctx, update_field)))
    return ingest_database(spark, batch, ctx, target_path, task_id=task_id, sync_time_column=sync_time_column,
                           partition_column=partition_column, fmt=fmt, ledger_table=ledger_table)


def ingest_index(spark: SparkSession, docs: DataFrame, ctx: RunContext, target_path: str, *, task_id: int = 0,
                 update_field: str = "update_time", partition_column: str = "partition_date", fmt: str = "parquet",
                 ledger_table: str | None = None) -> LoadResult:
    """Index slice (open start, closed end) with nesting kept, appended to
    the run's partition. An empty slice writes nothing."""
    started = datetime.now()
    batch = add_partition_date(index_window(docs, ctx, update_field), partition_column, ctx.partition_date)
    counted, obs = _count(batch, "ingest-index")
    files.append_partition(counted, target_path, partition_column, fmt)
    result = LoadResult("success", _observed(obs), schema=batch.schema)
    record(spark, ledger_table, task_id, ctx, result, started)
    return result


# -- change log ---------------------------------------------------------------------

def dedup_and_reshard(spark: SparkSession, change_log: DataFrame, ctx: RunContext, target_path: str, *,
                      task_id: int = 0, key: str = "md5_id", order=CHANGE_LOG_ORDER, fmt: str = "parquet",
                      ledger_table: str | None = None) -> LoadResult:
    """Latest row per key over the run's partitions, spread over 16 x 16 hex
    shards under ``partition_date/db_id/table_id``. A full run overwrites
    the target, other modes append. Skipped when the ledger already holds a
    success for the task, mode and date; an empty input succeeds with 0 rows
    and leaves the target untouched."""
    if already_loaded(spark, ledger_table, task_id, ctx):
        return LoadResult("success", 0, skipped=True)
    started = datetime.now()
    latest = latest_per_key(partition_window(change_log, ctx), key, order)
    sharded = hex_shard(add_partition_date(latest, "partition_date", ctx.partition_date), key)
    if partition_window(change_log, ctx).isEmpty():
        result = LoadResult("success", 0)
        record(spark, ledger_table, task_id, ctx, result, started)
        return result
    obs = Observation()
    files.write_sharded(sharded, target_path, ctx.mode, fmt=fmt, key=key, skip_empty=False, rows=obs)
    result = LoadResult("success", _observed(obs))
    record(spark, ledger_table, task_id, ctx, result, started,
           shards=written_shards(spark, target_path, ctx.partition_date, fmt))
    return result


def written_shards(spark: SparkSession, target_path: str, partition_date: str, fmt: str = "parquet",
                   db_shards: int = 16, table_shards: int = 16) -> tuple[int, int, int]:
    """``(database shards, table shards, empty shards)`` of one written
    partition, from its directory columns only."""
    from ..sources.warehouse import sharded_partition_scan

    part = sharded_partition_scan(spark, target_path, StructType([]), RunContext("update", partition_date), fmt)
    row = part.agg(F.count_distinct("db_id").alias("d"),
                   F.count_distinct("db_id", "table_id").alias("t")).first()
    return int(row["d"]), int(row["t"]), db_shards * table_shards - int(row["t"])


def publish_state(change_log: DataFrame, first: str, last: str, key: str = "md5_id", order=CHANGE_LOG_ORDER,
                  audit_columns: tuple[str, ...] = ("cdc_sync_date", "partition_date", "rw")) -> tuple[DataFrame, DataFrame]:
    """The serving table after loading partitions ``first..last`` one by one
    in date order by whole-row replace, computed in one pass.

    Replaying daily replaces leaves, per key, the row of the latest partition
    holding the key (the best version within that partition). That is one
    top-1 per key ordered by partition first, so the whole replay is a single
    shuffle. Rows without a key are rejected. Returns ``(state, per-partition
    counts)`` where counts hold rows loaded and rejected per partition.
    """
    rows = change_log.where((F.col("partition_date") >= first) & (F.col("partition_date") <= last))
    ok, rejected = reject_null_keys(rows, [key])
    ranked_order = [("partition_date", "desc"), *order]
    state = latest_per_key(ok, key, ranked_order)
    keep = [c for c in change_log.columns if c not in audit_columns]
    # Rows loaded per partition are its distinct keys (one row per key after
    # the in-partition reduction); one aggregate counts them and the rejects.
    counts = rows.groupBy("partition_date").agg(F.countDistinct(F.col(key)).alias("rows"),
                                                F.count_if(F.col(key).isNull()).alias("rejected"))
    return state.select(*keep), counts


def replicate(spark: SparkSession, batch: DataFrame, ctx: RunContext, table: str, update_column: str, *,
              task_id: int = 0, ledger_table: str | None = None, period_column: str | None = None) -> LoadResult:
    """Copy a windowed batch into a plain table, first deleting the target
    rows inside the same window, so a rerun leaves the same rows. On a table
    partitioned by ``period_column``, the month of the update column, only the
    months in the window are rewritten.

    The batch is aligned to the target table's columns (target order, NULL
    for target-only columns, source-only ones dropped, values cast); a
    value that fails its cast fails the run and leaves the target as it was.
    """
    started = datetime.now()
    conformed = conform_to_target(batch, spark.table(table).schema)
    # Only a batch that needs casts is staged and checked before the target is touched.
    staged = stage(conformed.df, "replicate-batch") if conformed.needs_cast else conformed.df
    rejected = conformed.rejected_count()
    if rejected:
        result = LoadResult("fail", 0, rejected=rejected)
        record(spark, ledger_table, task_id, ctx, result, started)
        raise ValueError(f"{rejected} values failed their cast to {table}; the target was not changed")
    counted, obs = _count(staged, "replicate")
    replace_window(counted, table, run_window_predicate(update_column, ctx), period_column, update_column)
    result = LoadResult("success", _observed(obs))
    record(spark, ledger_table, task_id, ctx, result, started)
    return result


KEY_BUCKET = "key_bucket"


def publish(spark: SparkSession, change_log: DataFrame, first: str, last: str, table: str, *, key: str = "md5_id",
            order=CHANGE_LOG_ORDER, task_id: int = 0, ledger_table: str | None = None,
            buckets: int | None = None) -> dict[str, tuple[int, int]]:
    """Publish change-log partitions ``first..last`` to a keyed serving
    table by whole-row replace in date order, in one merge.

    The serving table keeps its other keys; each published key takes the
    row of the latest partition holding it. One ledger row per partition
    records the rows loaded; rows without a key are rejected and counted.
    With ``buckets``, a new serving table is partitioned by a hash of the key
    (column ``key_bucket``), and this and later publishes rewrite only the buckets
    whose keys they bring.
    Returns ``{partition: (loaded, rejected)}``.
    """
    started = datetime.now()
    state, counts = publish_state(change_log, first, last, key, order)
    if spark.catalog.tableExists(table):
        made_with = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get("key_buckets")
        upsert(state, table, [key], *((KEY_BUCKET, int(made_with)) if made_with else ()))
    elif buckets:
        placed = state.withColumn(KEY_BUCKET, key_bucket([key], buckets)).hint("rebalance", F.col(KEY_BUCKET))
        placed.write.format("parquet").partitionBy(KEY_BUCKET).saveAsTable(table)
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('key_buckets' = '{buckets}')")
    else:
        state.write.format("parquet").saveAsTable(table)
    per_partition = {r["partition_date"]: (int(r["rows"]), int(r["rejected"])) for r in counts.collect()}
    if ledger_table is not None:
        finished = datetime.now()
        rows = [run_tuple(run_id=next(_run_ids), task_id=task_id, partition_date=p, execute_way="update",
                          state="success", numrows=n, started_at=started, finished_at=finished,
                          remark=f"rejected {bad} rows without a key" if bad else None)
                for p, (n, bad) in sorted(per_partition.items())]
        append_runs(run_rows(spark, rows), ledger_table)
    return per_partition


def retry_failed(spark: SparkSession, runs: DataFrame, clock: datetime, runner, *,
                 ledger_table: str | None = None) -> list[tuple]:
    """Re-run every load that failed since midnight and still lacks a
    success, with its own mode and partition and the window of its last
    failed run.

    ``runner(task_id, ctx)`` performs one load and returns a ``LoadResult``.
    The retry list is small (today's failed loads), so it is collected; one
    ledger row is appended per attempt. Returns ``(task_id, partition_date,
    mode, state, rows)`` per attempt.
    """
    from .reports import retry_failed_loads

    attempts, rows = [], []
    failed = retry_failed_loads(runs, clock)
    newest = F.max_by(F.struct("window_start", "window_end"), F.struct("created_at", "run_id"))
    windows = runs.where(F.col("complit_state") == 0).groupBy(*LOAD_KEY).agg(newest.alias("window")).select(
        *[F.col(c).alias(f"_{c}") for c in LOAD_KEY], "window")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LOAD_KEY]
    for load in failed.join(windows, same).collect():
        window = load["window"]
        ctx = RunContext(load["execute_way"], load["partition_date"], clock=clock, start=window["window_start"],
                         end=window["window_end"])
        started = datetime.now()
        try:
            result = runner(load["task_id"], ctx)
        except Exception as exc:
            result = LoadResult("fail", 0)
            remark = f"retry failed: {type(exc).__name__}"
        else:
            remark = "retry"
        attempts.append((load["task_id"], load["partition_date"], load["execute_way"], result.state, result.rows))
        rows.append(run_tuple(run_id=next(_run_ids), task_id=load["task_id"], partition_date=load["partition_date"],
                              execute_way=load["execute_way"], state=result.state, numrows=result.rows,
                              started_at=started, finished_at=datetime.now(), remark=remark,
                              window_start=window["window_start"], window_end=window["window_end"]))
    if ledger_table is not None and rows:
        append_runs(run_rows(spark, rows), ledger_table)
    return attempts
