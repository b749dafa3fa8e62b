"""Jobs and reports over the warehouse change log (``reg_changes``): one row
per loaded version of a registry row, partitioned by load date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType, TimestampNTZType

from ..functions.keys import key_problem
from ..operators.conform import (add_partition_date, add_sync_time, conform_to_target, exclude_columns,
                                 rename_columns, select_columns)
from ..operators.dedup import latest_per_key
from ..operators.shard import hex_shard, shard_counts
from ..operators.windows import partition_window
from ..sources.tables import read_table
from ..spec import RunContext


def change_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "reg_changes")


def run_table_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The dedup job's input: the change log whole, partition as a string."""
    return change_log(spark, tables)


TABLE_SCAN_SQL = "SELECT * FROM reg_changes"


def run_add_sync_time(spark: SparkSession, tables: str, clock: datetime = datetime(2024, 2, 16, 2)) -> DataFrame:
    return add_sync_time(change_log(spark, tables), "cdc_sync_date", clock)


ADD_SYNC_TIME_SQL = """
SELECT * REPLACE (TIMESTAMP '2024-02-16 02:00:00' AS cdc_sync_date) FROM reg_changes
"""


def run_add_partition_date(spark: SparkSession, tables: str, partition_date: str = "20240215") -> DataFrame:
    return add_partition_date(change_log(spark, tables), "partition_date", partition_date)


ADD_PARTITION_DATE_SQL = """
SELECT * REPLACE ('20240215' AS partition_date) FROM reg_changes
"""


def run_select_columns(spark: SparkSession, tables: str,
                       columns: tuple[str, ...] = ("md5_id", "firm_eid", "upper(province) as province_uc",
                                                   "reg_cap")) -> DataFrame:
    return select_columns(change_log(spark, tables), list(columns))


SELECT_COLUMNS_SQL = """
SELECT md5_id, firm_eid, upper(province) AS province_uc, reg_cap FROM reg_changes
"""


def run_exclude_columns(spark: SparkSession, tables: str,
                        names: tuple[str, ...] = ("create_time", "CREATE_TIME", "unknown_col",
                                                  "cdc_sync_date")) -> DataFrame:
    return exclude_columns(change_log(spark, tables), list(names))


EXCLUDE_COLUMNS_SQL = """
SELECT * EXCLUDE (create_time, cdc_sync_date) FROM reg_changes
"""


def run_rename_columns(spark: SparkSession, tables: str, mapping: dict | None = None) -> DataFrame:
    mapping = mapping or {"id": "md5_id", "md5_id": "id", "firm_name": "ent_name", "no_such": "x"}
    return rename_columns(change_log(spark, tables), mapping)


RENAME_COLUMNS_SQL = """
SELECT change_id, id AS md5_id, md5_id AS id, firm_eid, firm_name AS ent_name, br_name, oper_name, province,
       ope_status, est_date, reg_cap, penal_amt, alt_before, source, is_history, is_delete, create_time,
       local_row_update_time, cdc_sync_date, partition_date
FROM reg_changes
"""

# Target schema of the conform example: a registry table whose firm name
# column is called ent_name, with a phone column the source lacks.
CONFORM_TARGET = StructType([
    StructField("md5_id", StringType()), StructField("ent_name", StringType()),
    StructField("reg_cap", DecimalType(38, 6)), StructField("province", StringType()),
    StructField("phone", StringType()), StructField("est_date", DateType()),
    StructField("cdc_sync_date", TimestampNTZType()), StructField("partition_date", StringType()),
])


def run_conform_to_target(spark: SparkSession, tables: str, partition_date: str = "20240215",
                          clock: datetime = datetime(2024, 2, 16, 2)) -> DataFrame:
    batch = partition_window(change_log(spark, tables), RunContext("update", partition_date))
    conformed = conform_to_target(batch, CONFORM_TARGET, exclude=["create_time"], rename={"firm_name": "ent_name"},
                                  sync_time_column="cdc_sync_date", clock=clock,
                                  partition_column="partition_date", partition_date=partition_date)
    return conformed.df


CONFORM_TO_TARGET_SQL = """
SELECT md5_id, firm_name AS ent_name, reg_cap, province, CAST(NULL AS VARCHAR) AS phone, est_date,
       TIMESTAMP '2024-02-16 02:00:00' AS cdc_sync_date, '20240215' AS partition_date
FROM reg_changes WHERE partition_date = '20240215'
"""


def run_partition_window(spark: SparkSession, tables: str, start: str = "20240210", end: str = "20240220") -> DataFrame:
    ctx = RunContext("other", end, start=datetime.strptime(start, "%Y%m%d"), end=datetime.strptime(end, "%Y%m%d"))
    return partition_window(change_log(spark, tables), ctx)


PARTITION_WINDOW_SQL = """
SELECT * FROM reg_changes WHERE partition_date > '20240210' AND partition_date <= '20240220'
"""


# Rows still tied after the version order are ranked by their other columns.
CHANGE_LOG_TIEBREAK_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "id", "firm_eid", "firm_name", "br_name", "oper_name", "province", "ope_status", "est_date", "reg_cap",
    "penal_amt", "alt_before", "source", "is_history", "is_delete", "create_time", "partition_date"))
CHANGE_LOG_ORDER_SQL = ("local_row_update_time DESC NULLS LAST, change_id DESC NULLS LAST, "
                        "cdc_sync_date DESC NULLS LAST, " + CHANGE_LOG_TIEBREAK_SQL)


def run_latest_per_key(spark: SparkSession, tables: str, first: str = "20240201", last: str = "20240229") -> DataFrame:
    rows = change_log(spark, tables).where((F.col("partition_date") >= first) & (F.col("partition_date") <= last))
    return latest_per_key(rows, "md5_id")


LATEST_PER_KEY_SQL = f"""
SELECT * EXCLUDE (_rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY md5_id ORDER BY {CHANGE_LOG_ORDER_SQL}) AS _rank
  FROM reg_changes WHERE partition_date BETWEEN '20240201' AND '20240229')
WHERE _rank = 1
"""


def run_hex_shard(spark: SparkSession, tables: str) -> DataFrame:
    return hex_shard(change_log(spark, tables).select("change_id", "md5_id"), "md5_id")


HEX_DIGIT_SQL = """
CASE WHEN length({key}) >= {n} AND regexp_matches(substr({key}, length({key}) - {n} + 1, 1), '^[0-9A-Fa-f]$')
     THEN CAST(instr('0123456789abcdef', lower(substr({key}, length({key}) - {n} + 1, 1))) - 1 AS INTEGER) END
"""
HEX_SHARD_SQL = f"""
SELECT change_id, md5_id, {HEX_DIGIT_SQL.format(key='md5_id', n=2)} AS db_id,
       {HEX_DIGIT_SQL.format(key='md5_id', n=1)} AS table_id
FROM reg_changes
"""


def run_load_audit(spark: SparkSession, tables: str, partition_date: str = "20240215") -> DataFrame:
    batch = partition_window(change_log(spark, tables), RunContext("update", partition_date))
    return shard_counts(batch, "md5_id")


LOAD_AUDIT_SQL = f"""
WITH s AS (
  SELECT {HEX_DIGIT_SQL.format(key='md5_id', n=2)} AS d, {HEX_DIGIT_SQL.format(key='md5_id', n=1)} AS t
  FROM reg_changes WHERE partition_date = '20240215'),
g AS (SELECT CASE WHEN d IS NULL OR t IS NULL THEN NULL ELSE d END AS db_id,
             CASE WHEN d IS NULL OR t IS NULL THEN NULL ELSE t END AS table_id, 1 AS one FROM s),
grid AS (SELECT CAST(i // 16 AS INTEGER) AS db_id, CAST(i % 16 AS INTEGER) AS table_id FROM range(256) r(i)
         UNION ALL SELECT NULL, NULL)
SELECT grid.db_id, grid.table_id, CAST(count(g.one) AS BIGINT) AS rows
FROM grid LEFT JOIN g ON g.db_id IS NOT DISTINCT FROM grid.db_id AND g.table_id IS NOT DISTINCT FROM grid.table_id
GROUP BY grid.db_id, grid.table_id
"""


def run_load_lag_report(spark: SparkSession, tables: str) -> DataFrame:
    return load_lag_report(change_log(spark, tables))


def load_lag_report(rows: DataFrame, version: str = "local_row_update_time",
                    partition_column: str = "partition_date") -> DataFrame:
    """Per load partition: rows, rows without a version, rows that landed
    after their update day (missed by daily windows) and the largest lag."""
    part_day = F.to_date(F.try_to_timestamp(F.col(partition_column), F.lit("yyyyMMdd")))
    update_day = F.to_date(F.col(version))
    lag = F.datediff(part_day, update_day)
    late = update_day < part_day
    return rows.groupBy(partition_column).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(version).isNull()).alias("null_version_rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.max(F.when(late, lag)), F.lit(0)).cast("int").alias("max_lag_days"),
    )


LOAD_LAG_REPORT_SQL = """
SELECT partition_date, count(*) AS rows,
       count(*) FILTER (WHERE local_row_update_time IS NULL) AS null_version_rows,
       count(*) FILTER (WHERE CAST(local_row_update_time AS DATE) < strptime(partition_date, '%Y%m%d')::DATE)
         AS late_rows,
       CAST(coalesce(max(CASE WHEN CAST(local_row_update_time AS DATE) < strptime(partition_date, '%Y%m%d')::DATE
            THEN date_diff('day', CAST(local_row_update_time AS DATE), strptime(partition_date, '%Y%m%d')::DATE)
            END), 0) AS INTEGER) AS max_lag_days
FROM reg_changes GROUP BY partition_date
"""


def split_keys(rows: DataFrame, key: str = "md5_id") -> tuple[DataFrame, DataFrame]:
    """``(valid rows, quarantined rows with a reason)``; a valid key is a
    32-character lower-case hex digest."""
    reason = key_problem(F.col(key))
    return rows.where(reason.isNull()), rows.withColumn("reason", reason).where(F.col("reason").isNotNull())


def run_quarantine_bad_keys(spark: SparkSession, tables: str) -> DataFrame:
    _, bad = split_keys(change_log(spark, tables))
    return bad.select("change_id", "md5_id", "partition_date", "reason")


QUARANTINE_BAD_KEYS_SQL = """
SELECT change_id, md5_id, partition_date,
  CASE WHEN md5_id IS NULL THEN 'null_key'
       WHEN length(md5_id) <> 32 THEN 'bad_length'
       WHEN regexp_full_match(md5_id, '[0-9A-Fa-f]{32}') THEN 'upper_case'
       ELSE 'non_hex' END AS reason
FROM reg_changes
WHERE md5_id IS NULL OR NOT regexp_full_match(md5_id, '[0-9a-f]{32}')
"""


def key_cardinality(rows: DataFrame, key: str = "md5_id", partition_column: str = "partition_date",
                    relative_error: float = 0.01) -> DataFrame:
    """Per partition: exact rows and an HLL++ estimate of distinct non-NULL
    keys. The sketch is a fixed-size partial aggregate, so the estimate costs
    one pass and no shuffle of keys."""
    return rows.groupBy(partition_column).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.col(key), relative_error).cast("double").alias("distinct_keys_estimate"),
    )


def run_key_cardinality_estimate(spark: SparkSession, tables: str) -> DataFrame:
    return key_cardinality(change_log(spark, tables))


def current_shards(rows: DataFrame, ctx: RunContext, key: str = "md5_id") -> DataFrame:
    """The read side of dedup and reshard: the run's partitions, the latest
    row per key, its hex shard, and the run's partition stamped."""
    latest = latest_per_key(partition_window(rows, ctx), key)
    return hex_shard(add_partition_date(latest, "partition_date", ctx.partition_date), key)


def run_current_shards(spark: SparkSession, tables: str, partition_date: str = "20240215") -> DataFrame:
    return current_shards(change_log(spark, tables), RunContext("all", partition_date))


CURRENT_SHARDS_SQL = f"""
SELECT * EXCLUDE (_rank) REPLACE ('20240215' AS partition_date),
       {HEX_DIGIT_SQL.format(key='md5_id', n=2)} AS db_id, {HEX_DIGIT_SQL.format(key='md5_id', n=1)} AS table_id
FROM (SELECT *, row_number() OVER (PARTITION BY md5_id ORDER BY {CHANGE_LOG_ORDER_SQL}) AS _rank
      FROM reg_changes WHERE partition_date <= '20240215')
WHERE _rank = 1
"""


def quarantine_keys(rows: DataFrame, side_path: str, key: str = "md5_id", fmt: str = "parquet") -> DataFrame:
    """Append rows whose key is malformed, with the reason, to the side
    table at ``side_path`` and return the valid rows for the next step."""
    valid, bad = split_keys(rows, key)
    bad.write.mode("append").format(fmt).save(side_path)
    return valid


def run_shard_skew_report(spark: SparkSession, tables: str) -> DataFrame:
    """Skew of the whole change log over the 16 x 16 hex shards."""
    from ..operators.shard import shard_skew

    return shard_skew(change_log(spark, tables), "md5_id")


SHARD_SKEW_REPORT_SQL = f"""
WITH s AS (SELECT {HEX_DIGIT_SQL.format(key='md5_id', n=2)} AS db_id,
                  {HEX_DIGIT_SQL.format(key='md5_id', n=1)} AS table_id, md5_id FROM reg_changes),
k AS (SELECT db_id, table_id, md5_id, count(*) AS n FROM s GROUP BY ALL)
SELECT db_id, table_id, CAST(sum(n) AS BIGINT) AS rows, count(md5_id) AS distinct_keys,
       CAST(max(n) AS BIGINT) AS largest_key_rows
FROM k GROUP BY db_id, table_id
"""


def late_version_report(rows: DataFrame, key: str = "md5_id", version: str = "local_row_update_time",
                        partition_column: str = "partition_date") -> DataFrame:
    """Per load partition: rows, rows whose version is older than a version
    of the same key loaded in an earlier partition (a daily whole-row
    publish would apply them out of order), and the keys affected.

    Versions are first reduced to their maximum per (key, partition), a
    partial-then-final aggregate, so the running maximum per key walks at
    most one row per partition even for a key holding many rows. Rows meet
    that maximum through a join on (key, partition), which spreads a hot
    key over its partitions. NULL keys form one key; NULL versions are
    never late.
    """
    per_part = rows.groupBy(key, partition_column).agg(F.max(version).alias("_max"))
    earlier = Window.partitionBy(key).orderBy(partition_column).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_part.select(F.col(key).alias("_pk"), F.col(partition_column).alias("_pp"),
                            F.max("_max").over(earlier).alias("_prior"))
    slim = rows.select(F.col(key).alias("_key"), F.col(partition_column).alias("_p"), F.col(version).alias("_v"))
    cond = F.col("_key").eqNullSafe(F.col("_pk")) & (F.col("_p") == F.col("_pp"))
    joined = slim.join(prior, cond, "left")
    late = F.col("_v") < F.col("_prior")
    return joined.groupBy(F.col("_p").alias(partition_column)).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
        F.count_distinct(F.when(late, F.coalesce(F.col("_key"), F.lit("\u0000null")))).alias("keys_affected"))


def run_late_version_report(spark: SparkSession, tables: str) -> DataFrame:
    return late_version_report(change_log(spark, tables))


LATE_VERSION_REPORT_SQL = """
WITH m AS (SELECT md5_id, partition_date, max(local_row_update_time) AS mx FROM reg_changes GROUP BY ALL),
p AS (SELECT md5_id, partition_date, max(mx) OVER (PARTITION BY md5_id ORDER BY partition_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM m),
j AS (SELECT r.md5_id, r.partition_date, r.local_row_update_time < p.prior AS late
      FROM reg_changes r LEFT JOIN p ON r.md5_id IS NOT DISTINCT FROM p.md5_id AND r.partition_date = p.partition_date)
SELECT partition_date, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows,
       count(DISTINCT CASE WHEN late THEN coalesce(md5_id, chr(0) || 'null') END) AS keys_affected
FROM j GROUP BY partition_date
"""
