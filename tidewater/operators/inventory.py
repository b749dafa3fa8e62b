"""Operators over the column inventory: every task's ordered source and
target column lists in one table. Metadata work for all tasks is one Spark
job instead of one catalog lookup per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import normalize_name_col
from ..functions.types import logical_type_col, spark_type_col, warehouse_type_col


def _lower_names(inventory: DataFrame) -> DataFrame:
    return inventory.select("task_id", "side", "position", normalize_name_col(F.col("name")).alias("name"))


def normalized_inventory(inventory: DataFrame) -> DataFrame:
    """Names with backticks removed and letters lower-cased.

    Two names of one task and side that normalise to the same name are a
    collision; that task fails, so none of its rows are returned.
    ``name_collisions`` reports it.
    Normalising twice equals normalising once.
    """
    norm = _lower_names(inventory)
    per_name = Window.partitionBy("task_id", "side", "name")
    flagged = norm.withColumn("_copies", F.count(F.lit(1)).over(per_name))
    collided = flagged.where("_copies > 1").select("task_id").distinct()
    return norm.join(collided, "task_id", "left_anti")


def name_collisions(inventory: DataFrame) -> DataFrame:
    """Columns whose names are equal once normalised, with the names as they are
    written; a load of such a task can't tell them apart."""
    names = F.sort_array(F.collect_list("name")).alias("names")
    return (inventory.where("name IS NOT NULL")
            .groupBy("task_id", "side", normalize_name_col(F.col("name")).alias("column_name"))
            .agg(names).where(F.size("names") > 1))


def align_inventory(inventory: DataFrame, partition_column: str = "partition_date") -> DataFrame:
    """Per target column (except the partition column), the source column it
    takes its values from, or NULL when the target column is filled with
    NULLs. Source-only columns do not appear. Target columns whose names
    collide keep a row each; ``name_collisions`` reports them."""
    norm = _lower_names(inventory)
    target = norm.where(F.col("side") == "target").where(F.col("name") != F.lit(partition_column))
    source = (norm.where(F.col("side") == "source")
              .select("task_id", F.col("name").alias("source_name")).distinct())
    joined = target.join(source, (target.task_id == source.task_id) & (target.name == source.source_name), "left")
    return joined.select(
        target.task_id, target.position, target.name.alias("target_name"), F.col("source_name"),
        F.col("source_name").isNull().alias("null_filled"),
    )


def cast_inventory(inventory: DataFrame) -> DataFrame:
    """Per source column: its store type, logical type and lossless Spark type."""
    source = inventory.where(F.col("side") == "source")
    return source.select(
        "task_id", "position", "name", F.col("type").alias("source_type"),
        logical_type_col(F.col("type")).alias("logical_type"),
        spark_type_col(F.col("type")).alias("spark_type"),
    )


def drift_report(inventory: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per task, normalised column names present on one side only.

    Target names equal to the task's partition or sync-time column are
    exempt. Types are not compared. Drift only warns; nothing is altered.
    """
    norm = inventory.select("task_id", "side", normalize_name_col(F.col("name")).alias("column_name")).distinct()
    src = norm.where("side = 'source'").select("task_id", "column_name", F.lit(True).alias("in_source"))
    tgt = norm.where("side = 'target'").select("task_id", "column_name", F.lit(True).alias("in_target"))
    both = src.join(tgt, ["task_id", "column_name"], "full_outer")
    exempt = tasks.select(
        "task_id",
        F.lower(F.col("partition_column")).alias("_pc"),
        F.lower(F.col("sync_time_column")).alias("_sc"),
    )
    side = F.when(F.col("in_target").isNull(), F.lit("source_only")).when(F.col("in_source").isNull(), F.lit("target_only"))
    out = both.join(exempt, "task_id", "left").where(side.isNotNull())
    is_exempt = (F.col("in_source").isNull() & (
        F.coalesce(F.col("column_name") == F.col("_pc"), F.lit(False))
        | F.coalesce(F.col("column_name") == F.col("_sc"), F.lit(False))))
    return out.where(~is_exempt).select("task_id", "column_name", side.alias("side"))


def target_definitions(inventory: DataFrame, tasks: DataFrame, target_kind: str = "hive") -> DataFrame:
    """Column definitions of a missing warehouse target, per task.

    Source columns in position order with normalised names, minus exclusions
    (ignoring case), typed for the warehouse and with their comments; then
    the sync-time column as ``timestamp`` when the task stamps one; then the
    partition column as ``string``. ``position`` numbers the result from 1.
    """
    wanted = tasks.where(F.col("target_kind") == target_kind).select(
        "task_id", "exclude_columns", "is_add_sync_time", "sync_time_column", "is_partition", "partition_column")
    source = inventory.where("side = 'source'").join(wanted.select("task_id", "exclude_columns"), "task_id")
    name = normalize_name_col(F.col("name"))
    excluded = F.coalesce(F.array_contains(F.transform(F.col("exclude_columns"), lambda x: F.lower(x)), name), F.lit(False))
    cols = source.where(~excluded).select(
        "task_id", F.lit(0).alias("_grp"), F.col("position").alias("_ord"), name.alias("name"),
        warehouse_type_col(F.col("type")).alias("column_type"), F.col("comment"), F.lit(False).alias("is_partition"))
    sync = wanted.where(F.col("is_add_sync_time") & F.col("sync_time_column").isNotNull()).select(
        "task_id", F.lit(1).alias("_grp"), F.lit(0).alias("_ord"), F.col("sync_time_column").alias("name"),
        F.lit("timestamp").alias("column_type"), F.lit(None).cast("string").alias("comment"),
        F.lit(False).alias("is_partition"))
    part = wanted.where(F.col("is_partition") & F.col("partition_column").isNotNull()).select(
        "task_id", F.lit(2).alias("_grp"), F.lit(0).alias("_ord"), F.col("partition_column").alias("name"),
        F.lit("string").alias("column_type"), F.lit(None).cast("string").alias("comment"),
        F.lit(True).alias("is_partition"))
    allcols = cols.unionByName(sync).unionByName(part)
    order = Window.partitionBy("task_id").orderBy("_grp", "_ord")
    return allcols.select(
        "task_id", F.row_number().over(order).cast("int").alias("position"), "name", "column_type", "comment",
        "is_partition")


def step_columns(tasks: DataFrame, inventory: DataFrame) -> DataFrame:
    """What each active task's user-written step reads and writes, column by column.

    ``writer_columns`` are the target's columns in order; ``reader_columns`` has what
    feeds each of them: a source column or expression, ``now()`` for the sync time,
    or ``NULL``. Exclusions and renames match names exactly. A task's own column
    list, when it has one, stands for its source columns.
    """
    def listed(side: str):
        columns = F.sort_array(F.collect_list(F.when(F.col("side") == side, F.struct("position", "name"))))
        return F.transform(columns, lambda c: c["name"]).alias(f"_{side}")

    def entry(text):
        alias = F.regexp_extract(text, r"(?is)^.*\sas\s+([^\s()]+)\s*$", 1)
        reads = F.regexp_extract(text, r"(?is)^(.*\S)\s+as\s+[^\s()]+\s*$", 1)
        return F.struct(F.when(alias == "", text).otherwise(alias).alias("name"),
                        F.when(alias == "", text).otherwise(reads).alias("reads"))

    def renamed(name):
        return F.coalesce(F.get(F.filter("rename_columns", lambda r: r["source"] == name), F.lit(0))["target"], name)

    nothing = F.array().cast("array<string>")
    excluded = F.coalesce("exclude_columns", nothing)
    names = inventory.groupBy("task_id").agg(listed("source"), listed("target"))
    known = tasks.where("is_active").join(names, "task_id", "left")
    source = F.when(F.size("columns") > 0, F.transform("columns", entry)).otherwise(
        F.transform("_source", lambda n: F.struct(n.alias("name"), n.alias("reads"))))
    source = F.filter(source, lambda c: ~F.array_contains(excluded, c["name"]))
    source = F.transform(source, lambda c: F.struct(normalize_name_col(renamed(c["name"])).alias("name"), c["reads"].alias("reads")))
    target = F.transform(F.filter("_target", lambda n: ~F.array_contains(excluded, n)), normalize_name_col)
    partition = F.when(F.col("is_partition"), F.col("partition_column"))
    target = F.filter(target, lambda n: ~n.eqNullSafe(partition))
    stamped = F.when(F.col("is_add_sync_time"), F.col("sync_time_column"))
    both = known.select("task_id", stamped.alias("_stamped"), source.alias("_reads"), F.coalesce(target, nothing).alias("writer_columns"))
    feeds = F.transform("writer_columns", lambda n: F.when(n.eqNullSafe(F.col("_stamped")), "now()").otherwise(
        F.coalesce(F.get(F.filter("_reads", lambda c: c["name"] == n), F.lit(0))["reads"], F.lit("NULL"))))
    return both.select("task_id", feeds.alias("reader_columns"), "writer_columns")
