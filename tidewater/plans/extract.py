"""Extraction: windows on the update column, sharded-table scans and
document scans over the source tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.documents import nested_to_json, stringify_id
from ..operators.union import union_all
from ..operators.windows import daily_window, epoch_window, full_window, range_window, run_window_predicate
from ..sources.documents import document_scan, index_scan, range_context
from ..sources.ranges import balanced_ranges, range_conditions
from ..sources.shards import ColocatedShards, physical_tables
from ..sources.tables import read_table
from ..spec import RunContext, ShardRule

# Databases of the source that hold day tables, not the numbered shards.
DAY_TABLE_DATABASES = ["ent_log"]
SHARD_COLUMNS = ["shard_db", "shard_table"]


def branch_store(spark: SparkSession, tables: str) -> ColocatedShards:
    return ColocatedShards(read_table(spark, tables, "src_branches"))


def logical_branch(spark: SparkSession, tables: str, where=None) -> DataFrame:
    """Logical table ``branch``: every numbered and catch-all shard, shard
    columns dropped, duplicates across shards kept."""
    return branch_store(spark, tables).read_except(DAY_TABLE_DATABASES, where).drop(*SHARD_COLUMNS)


def run_full_window(spark: SparkSession, tables: str, partition_date: str = "20240215") -> DataFrame:
    return full_window(read_table(spark, tables, "src_branches"), "update_time", RunContext("all", partition_date))


FULL_WINDOW_SQL = """
SELECT * FROM src_branches WHERE update_time < TIMESTAMP '2024-02-16 00:00:00'
"""


def run_daily_window(spark: SparkSession, tables: str, partition_date: str = "20240215",
                     closed: str = "left") -> DataFrame:
    return daily_window(read_table(spark, tables, "src_branches"), "update_time",
                        RunContext("update", partition_date), closed)


DAILY_WINDOW_SQL = """
SELECT * FROM src_branches
WHERE update_time >= TIMESTAMP '2024-02-15 00:00:00' AND update_time < TIMESTAMP '2024-02-16 00:00:00'
"""


def run_range_window(spark: SparkSession, tables: str, start: datetime = datetime(2024, 2, 1),
                     end: datetime = datetime(2024, 2, 8, 12), closed: str = "left") -> DataFrame:
    return range_window(read_table(spark, tables, "src_branches"), "update_time", start, end, closed)


RANGE_WINDOW_SQL = """
SELECT * FROM src_branches
WHERE update_time >= TIMESTAMP '2024-02-01 00:00:00' AND update_time < TIMESTAMP '2024-02-08 12:00:00'
"""


def run_epoch_window(spark: SparkSession, tables: str, partition_date: str = "20240215") -> DataFrame:
    return epoch_window(read_table(spark, tables, "src_branches"), "create_time", RunContext("update", partition_date))


EPOCH_WINDOW_SQL = """
SELECT * FROM src_branches WHERE create_time >= 1707955200000 AND create_time < 1708041600000
"""


def run_jdbc_scan(spark: SparkSession, tables: str, db: str = "ent_0", table: str = "branch_0",
                  partition_date: str = "20240215") -> DataFrame:
    """One physical table with the daily window pushed into the read."""
    window = run_window_predicate("update_time", RunContext("update", partition_date))
    return branch_store(spark, tables).read([(db, table)], where=window)


JDBC_SCAN_SQL = """
SELECT * FROM src_branches WHERE shard_db = 'ent_0' AND shard_table = 'branch_0'
  AND update_time >= TIMESTAMP '2024-02-15 00:00:00' AND update_time < TIMESTAMP '2024-02-16 00:00:00'
"""


def run_numbered_shard_scan(spark: SparkSession, tables: str) -> DataFrame:
    rule = ShardRule("ent_1", "branch", tb_split=True, tb_start=2, tb_end=5, tb_other=True)
    return branch_store(spark, tables).read(physical_tables(rule))


NUMBERED_SHARD_SCAN_SQL = """
SELECT * FROM src_branches WHERE shard_db = 'ent_1'
  AND shard_table IN ('branch_2', 'branch_3', 'branch_4', 'branch_5', 'branch_other')
"""


def run_grid_shard_scan(spark: SparkSession, tables: str) -> DataFrame:
    rule = ShardRule("ent", "branch", db_split=True, db_start=0, db_end=2, db_other=True,
                     tb_split=True, tb_start=0, tb_end=7, tb_other=True)
    return branch_store(spark, tables).read(physical_tables(rule))


GRID_SHARD_SCAN_SQL = """
SELECT * FROM src_branches
WHERE shard_db IN ('ent_0', 'ent_1', 'ent_2', 'ent_other')
  AND shard_table IN ('branch_0', 'branch_1', 'branch_2', 'branch_3', 'branch_4', 'branch_5', 'branch_6',
                      'branch_7', 'branch_other')
"""


def run_custom_shard_scan(spark: SparkSession, tables: str) -> DataFrame:
    rule = ShardRule("ent", "branch", custom_db_suffixes=("_0", "_3", "_other"),
                     custom_tb_suffixes=("_1", "_6", "_other"))
    return branch_store(spark, tables).read(physical_tables(rule))


CUSTOM_SHARD_SCAN_SQL = """
SELECT * FROM src_branches
WHERE shard_db IN ('ent_0', 'ent_3', 'ent_other') AND shard_table IN ('branch_1', 'branch_6', 'branch_other')
"""


def run_dated_shard_scan(spark: SparkSession, tables: str, start: date = date(2024, 2, 1),
                         end: date = date(2024, 2, 15)) -> DataFrame:
    rule = ShardRule("ent_log", "branch_log", time_suffix=True, time_format="%Y%m%d",
                     time_start=start, time_end=end, time_frequency=1)
    ctx = RunContext("all", end.strftime("%Y%m%d"))
    return branch_store(spark, tables).read(physical_tables(rule, ctx))


DATED_SHARD_SCAN_SQL = """
SELECT * FROM src_branches
WHERE shard_db = 'ent_log' AND shard_table >= 'branch_log_20240201' AND shard_table < 'branch_log_20240215'
  AND regexp_matches(shard_table, '^branch_log_[0-9]{8}$')
"""


def run_union_shards(spark: SparkSession, tables: str) -> DataFrame:
    return logical_branch(spark, tables)


UNION_SHARDS_SQL = """
SELECT * EXCLUDE (shard_db, shard_table) FROM src_branches WHERE shard_db <> 'ent_log'
"""


def run_document_scan(spark: SparkSession, tables: str, partition_date: str = "20240229") -> DataFrame:
    return document_scan(read_table(spark, tables, "notice_docs"), RunContext("all", partition_date))


def run_index_scan(spark: SparkSession, tables: str, start: str = "20240201", end: str = "20240210") -> DataFrame:
    return index_scan(read_table(spark, tables, "case_index"), range_context(start, end))


INDEX_SCAN_SQL = """
SELECT * FROM case_index
WHERE update_time > TIMESTAMP '2024-02-01 00:00:00' AND update_time <= TIMESTAMP '2024-02-10 00:00:00'
"""


def run_stringify_id(spark: SparkSession, tables: str) -> DataFrame:
    return stringify_id(read_table(spark, tables, "notice_docs"))


STRINGIFY_ID_SQL = """
SELECT _id.oid AS _id, * EXCLUDE (_id) FROM notice_docs
"""


def run_nested_to_json(spark: SparkSession, tables: str) -> DataFrame:
    return nested_to_json(read_table(spark, tables, "notice_docs"))


def _json_field(name: str, value: str) -> str:
    return f"""CASE WHEN {value} IS NOT NULL THEN '"{name}":' || to_json({value}) END"""


# Compact JSON of the notice columns with NULL object fields left out.
NOTICE_JSON_COLUMNS_SQL = {
    "firm": f"""CASE WHEN firm IS NULL THEN NULL ELSE '{{' || concat_ws(',', {_json_field('eid', 'firm.eid')},
        {_json_field('name', 'firm.name')}) || '}}' END""",
    "tags": "CAST(to_json(tags) AS VARCHAR)",
    "attachments": f"""CASE WHEN attachments IS NULL THEN NULL ELSE '[' || array_to_string(list_transform(attachments,
        lambda a: CASE WHEN a IS NULL THEN 'null' ELSE '{{' || concat_ws(',', {_json_field('name', 'a.name')},
        {_json_field('size', 'a.size')}) || '}}' END), ',') || ']' END""",
}
NESTED_TO_JSON_SQL = f"""
SELECT '{{"oid":' || to_json(_id.oid) || '}}' AS _id, update_time, {NOTICE_JSON_COLUMNS_SQL['firm']} AS firm, title,
       {NOTICE_JSON_COLUMNS_SQL['tags']} AS tags, {NOTICE_JSON_COLUMNS_SQL['attachments']} AS attachments,
       body, amount, status, publish_date
FROM notice_docs
"""
DOCUMENT_SCAN_SQL = f"""
SELECT _id.oid AS _id, update_time, {NOTICE_JSON_COLUMNS_SQL['firm']} AS firm, title,
       {NOTICE_JSON_COLUMNS_SQL['tags']} AS tags, {NOTICE_JSON_COLUMNS_SQL['attachments']} AS attachments,
       body, amount, status, publish_date
FROM notice_docs WHERE update_time < TIMESTAMP '2024-03-01 00:00:00'
"""


def shard_names(df: DataFrame) -> DataFrame:
    """Distinct physical tables present in a read."""
    return df.select(*SHARD_COLUMNS).distinct().orderBy(*[F.col(c) for c in SHARD_COLUMNS])


def run_balanced_reads(spark: SparkSession, tables: str) -> DataFrame:
    """The rows that each of at most 64 parallel reads of the branch table finds."""
    branch = logical_branch(spark, tables)
    ranges = balanced_ranges(branch, "id")
    if not ranges:
        return spark.createDataFrame([], "range_no int, first_id long, last_id long, rows long")
    reads = [branch.where(condition).select(F.lit(i).alias("range_no"), F.lit(first).cast("long").alias("first_id"),
                                            F.lit(last).cast("long").alias("last_id"))
             for i, (condition, (first, last)) in enumerate(zip(range_conditions("id", ranges), ranges), 1)]
    return union_all(reads).groupBy("range_no", "first_id", "last_id").agg(F.count(F.lit(1)).alias("rows"))
