"""Metadata jobs over the column inventory of every task at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.inventory import (align_inventory, cast_inventory, drift_report, name_collisions,
                                   normalized_inventory, step_columns, target_definitions)
from ..sources.tables import read_table


def run_normalize_names(spark: SparkSession, tables: str) -> DataFrame:
    return normalized_inventory(read_table(spark, tables, "column_inventory"))


NORMALIZE_NAMES_SQL = """
SELECT task_id, side, position, lower(replace(name, '`', '')) AS name FROM column_inventory
WHERE task_id NOT IN (SELECT task_id FROM column_inventory GROUP BY task_id, side, lower(replace(name, '`', ''))
                      HAVING count(*) > 1)
"""


def run_name_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Tasks that can't be loaded because two columns differ only in case or quotes."""
    return name_collisions(read_table(spark, tables, "column_inventory"))


NAME_COLLISIONS_SQL = """
SELECT task_id, side, lower(replace(name, '`', '')) AS column_name, list_sort(list(name)) AS names
FROM column_inventory WHERE name IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def run_align_to_target(spark: SparkSession, tables: str) -> DataFrame:
    return align_inventory(read_table(spark, tables, "column_inventory"))


ALIGN_TO_TARGET_SQL = """
WITH n AS (SELECT task_id, side, position, lower(replace(name, '`', '')) AS name FROM column_inventory),
s AS (SELECT DISTINCT task_id, name FROM n WHERE side = 'source')
SELECT t.task_id, t.position, t.name AS target_name, s.name AS source_name, s.name IS NULL AS null_filled
FROM n t LEFT JOIN s ON s.task_id = t.task_id AND s.name = t.name
WHERE t.side = 'target' AND t.name <> 'partition_date'
"""


def run_cast_for_target(spark: SparkSession, tables: str) -> DataFrame:
    return cast_inventory(read_table(spark, tables, "column_inventory"))


def run_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    return drift_report(read_table(spark, tables, "column_inventory"), read_table(spark, tables, "sync_tasks"))


SCHEMA_DRIFT_SQL = """
WITH n AS (SELECT DISTINCT task_id, side, lower(replace(name, '`', '')) AS name FROM column_inventory),
s AS (SELECT task_id, name FROM n WHERE side = 'source'),
t AS (SELECT task_id, name FROM n WHERE side = 'target')
SELECT task_id, name AS column_name, 'source_only' AS side FROM s
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.task_id = s.task_id AND t.name = s.name)
UNION ALL
SELECT t.task_id, t.name, 'target_only' FROM t LEFT JOIN sync_tasks k ON k.task_id = t.task_id
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.task_id = t.task_id AND s.name = t.name)
  AND t.name IS DISTINCT FROM lower(k.partition_column) AND t.name IS DISTINCT FROM lower(k.sync_time_column)
"""


def run_create_target(spark: SparkSession, tables: str) -> DataFrame:
    return target_definitions(read_table(spark, tables, "column_inventory"), read_table(spark, tables, "sync_tasks"))


_BASE = "trim(lower(split_part(type, '(', 1)))"
_DECIMAL = ("CASE WHEN regexp_matches(lower(type), '^\\s*decimal\\s*\\(\\s*\\d+') THEN 'decimal(' || "
            "regexp_extract(lower(type), '^\\s*decimal\\s*\\(\\s*(\\d+)', 1) || ',' || "
            "coalesce(nullif(regexp_extract(lower(type), '^\\s*decimal\\s*\\(\\s*\\d+\\s*,\\s*(\\d+)', 1), ''), '0')"
            " || ')' ELSE 'decimal(10,0)' END")
CAST_FOR_TARGET_SQL = f"""
SELECT task_id, position, name, type AS source_type,
  CASE WHEN {_BASE} IN ('tinyint', 'smallint', 'mediumint', 'int', 'bigint', 'largeint') THEN 'long'
       WHEN {_BASE} IN ('float', 'double', 'decimal') THEN 'double'
       WHEN {_BASE} IN ('date', 'datetime', 'timestamp', 'time') THEN 'date'
       WHEN {_BASE} IN ('bit', 'bool', 'boolean') THEN 'boolean'
       WHEN {_BASE} IN ('tinyblob', 'blob', 'mediumblob', 'longblob', 'binary', 'varbinary') THEN 'bytes'
       ELSE 'string' END AS logical_type,
  CASE WHEN {_BASE} IN ('tinyint', 'smallint', 'mediumint', 'int', 'bigint') THEN 'bigint'
       WHEN {_BASE} = 'largeint' THEN 'decimal(38,0)'
       WHEN {_BASE} IN ('float', 'double') THEN 'double'
       WHEN {_BASE} = 'decimal' THEN {_DECIMAL}
       WHEN {_BASE} = 'date' THEN 'date'
       WHEN {_BASE} IN ('datetime', 'timestamp') THEN 'timestamp_ntz'
       WHEN {_BASE} IN ('bit', 'bool', 'boolean') THEN 'boolean'
       WHEN {_BASE} IN ('tinyblob', 'blob', 'mediumblob', 'longblob', 'binary', 'varbinary') THEN 'binary'
       ELSE 'string' END AS spark_type
FROM column_inventory WHERE side = 'source'
"""

CREATE_TARGET_SQL = f"""
WITH t AS (SELECT * FROM sync_tasks WHERE target_kind = 'hive'),
cols AS (
  SELECT c.task_id, 0 AS grp, c.position AS ord, lower(replace(c.name, '`', '')) AS name,
    CASE WHEN {_BASE} IN ('tinyint', 'smallint', 'mediumint', 'int', 'bigint', 'largeint') THEN 'bigint'
         WHEN {_BASE} IN ('float', 'double') THEN 'double'
         WHEN {_BASE} = 'decimal' THEN {_DECIMAL}
         WHEN {_BASE} IN ('date', 'datetime', 'timestamp', 'time') THEN 'timestamp'
         WHEN {_BASE} IN ('bit', 'bool', 'boolean') THEN 'boolean'
         ELSE 'string' END AS column_type,
    c.comment, false AS is_partition
  FROM column_inventory c JOIN t USING (task_id)
  WHERE c.side = 'source' AND NOT coalesce(list_contains(list_transform(t.exclude_columns, lambda x: lower(x)),
                                                         lower(replace(c.name, '`', ''))), false)
  UNION ALL
  SELECT task_id, 1, 0, sync_time_column, 'timestamp', NULL, false FROM t
  WHERE is_add_sync_time AND sync_time_column IS NOT NULL
  UNION ALL
  SELECT task_id, 2, 0, partition_column, 'string', NULL, true FROM t
  WHERE is_partition AND partition_column IS NOT NULL)
SELECT task_id, CAST(row_number() OVER (PARTITION BY task_id ORDER BY grp, ord) AS INTEGER) AS position, name,
       column_type, comment, is_partition
FROM cols
"""


def run_bind_run_variables(spark: SparkSession, tables: str) -> DataFrame:
    """The column lists that user-written steps receive as run variables."""
    return step_columns(read_table(spark, tables, "sync_tasks"), read_table(spark, tables, "column_inventory"))


BIND_RUN_VARIABLES_SQL = """
WITH t AS (SELECT * FROM sync_tasks WHERE is_active),
raw AS (
  SELECT task_id, i AS position, columns[i] AS entry,
         regexp_extract(columns[i], '(?is)^(.*\\S)\\s+as\\s+([^\\s()]+)\\s*$', 2) AS alias,
         regexp_extract(columns[i], '(?is)^(.*\\S)\\s+as\\s+([^\\s()]+)\\s*$', 1) AS reads
  FROM (SELECT task_id, columns, unnest(range(1, len(columns) + 1)) AS i FROM t)
  UNION ALL
  SELECT i.task_id, i.position, i.name, '', '' FROM column_inventory i JOIN t USING (task_id)
  WHERE side = 'source' AND coalesce(len(columns), 0) = 0),
called AS (SELECT task_id, position, CASE alias WHEN '' THEN entry ELSE alias END AS name,
                  CASE alias WHEN '' THEN entry ELSE reads END AS reads FROM raw),
renames AS (SELECT task_id, r.source AS old, r.target AS new FROM (SELECT task_id, unnest(rename_columns) AS r FROM t)),
src AS (SELECT c.task_id, lower(replace(coalesce(r.new, c.name), '`', '')) AS name, arg_min(c.reads, c.position) AS reads
        FROM called c JOIN t USING (task_id) LEFT JOIN renames r ON r.task_id = c.task_id AND r.old = c.name
        WHERE NOT coalesce(list_contains(t.exclude_columns, c.name), false) GROUP BY 1, 2),
tgt AS (SELECT t.task_id, i.position, lower(replace(i.name, '`', '')) AS name,
               CASE WHEN t.is_add_sync_time THEN t.sync_time_column END AS stamped
        FROM column_inventory i JOIN t USING (task_id)
        WHERE i.side = 'target' AND NOT coalesce(list_contains(t.exclude_columns, i.name), false)
          AND NOT (t.is_partition AND lower(replace(i.name, '`', '')) IS NOT DISTINCT FROM t.partition_column))
SELECT t.task_id,
       coalesce(list(CASE WHEN g.name = g.stamped THEN 'now()' ELSE coalesce(s.reads, 'NULL') END ORDER BY g.position)
                FILTER (WHERE g.name IS NOT NULL), []) AS reader_columns,
       coalesce(list(g.name ORDER BY g.position) FILTER (WHERE g.name IS NOT NULL), []) AS writer_columns
FROM t LEFT JOIN tgt g ON g.task_id = t.task_id LEFT JOIN src s ON s.task_id = g.task_id AND s.name = g.name
GROUP BY t.task_id
"""


def _spark_column_type(column_type: str) -> str:
    # Warehouse timestamps hold naive local time.
    return "timestamp_ntz" if column_type == "timestamp" else column_type


def _sql_text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return "'" + escaped + "'"


def target_ddl(table: str, columns: list, fmt: str = "orc") -> str:
    """``CREATE TABLE IF NOT EXISTS`` text for one task's column definitions
    (rows with name, column_type, comment, is_partition, in position order)."""
    data = [c for c in columns if not c["is_partition"]]
    parts = [c for c in columns if c["is_partition"]]
    defs = []
    for c in data + parts:
        text = f"`{c['name']}` {_spark_column_type(c['column_type'])}"
        if c["comment"]:
            text += f" COMMENT {_sql_text(c['comment'])}"
        defs.append(text)
    ddl = f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(defs)}) USING {fmt}"
    if parts:
        ddl += f" PARTITIONED BY ({', '.join('`' + c['name'] + '`' for c in parts)})"
    return ddl


def create_missing_targets(spark: SparkSession, inventory: DataFrame, tasks: DataFrame, *, fmt: str = "orc",
                           database_for=lambda db: db, task_ids: list[int] | None = None) -> list[str]:
    """Create every missing warehouse target from its source column list;
    existing tables are left as they are. The definitions are task
    metadata (a few columns per task), so they are collected to issue DDL.
    Returns the tables created."""
    defs = target_definitions(inventory, tasks)
    names = tasks.where(F.col("target_kind") == "hive").select("task_id", "target_db", "target_table")
    if task_ids is not None:
        defs = defs.where(F.col("task_id").isin(task_ids))
        names = names.where(F.col("task_id").isin(task_ids))
    by_task: dict[int, list] = {}
    for row in defs.orderBy("task_id", "position").collect():
        by_task.setdefault(row["task_id"], []).append(row)
    created = []
    for row in names.collect():
        db = database_for(row["target_db"])
        table = f"{db}.{row['target_table']}"
        if row["task_id"] not in by_task or spark.catalog.tableExists(table):
            continue
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        spark.sql(target_ddl(table, by_task[row["task_id"]], fmt))
        created.append(table)
    return created
