"""Warehouse tables over time: every version of an entity with the span in
which it was valid, the state after a set of loads, and the differences between
two states.

An entity is a key within a warehouse table, so jobs take the key columns
``db``, ``tb`` and ``md5_id`` by default.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.dedup import latest_per_key
from ..session import new_scratch_dir
from ..sources.tables import read_table

log = logging.getLogger(__name__)

ENTITY = ("db", "tb", "md5_id")
VERSION = "local_row_update_time"
# Newest version first; the row id settles ties.
NEWEST = ((VERSION, "desc"), ("row_id", "desc"))
COMPARED = ("firm_name", "province", "ope_status", "est_date", "reg_cap", "remark")


def set_aside(rows: DataFrame, side_path: str, columns: tuple[str, ...]) -> DataFrame:
    """Write rows that are NULL in any of ``columns`` to ``side_path``, log how
    many there are, and return the others."""
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull()
    counted = Observation()
    rows.where(~complete).observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(side_path)
    log.info("%s rows without %s set aside in %s", counted.get["rows"], " or ".join(columns), side_path)
    return rows.where(complete)


def version_history(rows: DataFrame, entity: tuple[str, ...] = ENTITY, version: str = VERSION,
                    row_id: str = "row_id") -> DataFrame:
    """One row per version with ``valid_from``, ``valid_to`` and ``is_current``.

    Rows of an entity with the same version time are one version, shown by the
    greatest row id. A version ends where the next one begins. Versions are
    numbered within one day, and only the first version of each day is compared
    across days, so the versions of a frequent entity are spread over tasks.
    """
    versions = latest_per_key(rows, [*entity, version], ((row_id, "desc"),)).withColumn("_day", F.to_date(version))
    days = rows.groupBy(*entity, F.to_date(version).alias("_day")).agg(F.min(version).alias("_first"))
    following = F.lead("_first").over(Window.partitionBy(*entity).orderBy("_day"))
    days = days.select(*entity, "_day", following.alias("_next_day"))
    in_day = F.lead(version).over(Window.partitionBy(*entity, "_day").orderBy(version))
    ended = versions.join(days, [*entity, "_day"]).withColumn("valid_to", F.coalesce(in_day, "_next_day"))
    kept = [c for c in rows.columns if c != version]
    return ended.select(*kept, F.col(version).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


def run_history_tables(spark: SparkSession, tables: str) -> DataFrame:
    """The history of every warehouse table; rows without key or time are set aside."""
    rows = set_aside(read_table(spark, tables, "dwd_rows"), new_scratch_dir(spark, "history-aside"), ("md5_id", VERSION))
    return version_history(rows)


HISTORY_TABLES_SQL = """
WITH v AS (SELECT * FROM dwd_rows WHERE md5_id IS NOT NULL AND local_row_update_time IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY db, tb, md5_id, local_row_update_time ORDER BY row_id DESC) = 1),
n AS (SELECT *, lead(local_row_update_time) OVER (PARTITION BY db, tb, md5_id ORDER BY local_row_update_time) AS valid_to
      FROM v)
SELECT * EXCLUDE (local_row_update_time, valid_to), local_row_update_time AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM n
"""


def table_state(rows: DataFrame, entity: tuple[str, ...] = ENTITY, deleted: str = "is_delete") -> DataFrame:
    """The newest row of every entity that has a key, without deleted entities."""
    newest = latest_per_key(rows.where(F.col(entity[-1]).isNotNull()), list(entity), NEWEST)
    return newest.where(~F.col(deleted).eqNullSafe(F.lit(1)))


def reconcile(source: DataFrame, copy: DataFrame, entity: tuple[str, ...] = ENTITY,
              compared: tuple[str, ...] = COMPARED, row_id: str = "row_id") -> DataFrame:
    """Entities on which two states of the same tables disagree: ``missing`` from
    the copy, ``surplus`` in it, or ``different`` in the columns listed. Both sides
    hold one row per entity. NULL equals NULL."""
    def side(state: DataFrame, name: str) -> DataFrame:
        return state.select(*entity, F.struct(row_id, *compared).alias(name))

    both = side(source, "source").join(side(copy, "copy"), list(entity), "full_outer")
    differs = F.array_compact(F.array(*[
        F.when(~F.col(f"source.{c}").eqNullSafe(F.col(f"copy.{c}")), F.lit(c)) for c in compared]))
    status = (F.when(F.col("copy").isNull(), "missing").when(F.col("source").isNull(), "surplus")
              .when(F.size(differs) > 0, "different"))
    nothing = F.array().cast("array<string>")
    return both.withColumn("status", status).where("status IS NOT NULL").select(
        *entity, "status", F.when(F.col("status") == "different", differs).otherwise(nothing).alias("different_columns"),
        F.col(f"source.{row_id}").alias(f"source_{row_id}"), F.col(f"copy.{row_id}").alias(f"copy_{row_id}"))


def after_loads(loaded: DataFrame, cleared: DataFrame, entity: tuple[str, ...] = ENTITY) -> DataFrame:
    """Keyed tables after loads that each clear one day and then replace rows by key.

    ``loaded`` holds the rows of all loads with their ``load_no``; ``cleared`` holds
    ``(load_no, day)``, also for loads without rows. An entity shows the row of the
    last load that brought it, unless a later load cleared the day of that row's
    version. This equals running the loads one after the other, in one pass.
    """
    last = latest_per_key(loaded.where(F.col(entity[-1]).isNotNull()), list(entity), (("load_no", "desc"), *NEWEST))
    clears = cleared.groupBy(F.col("day").alias("_day")).agg(F.max("load_no").alias("_cleared"))
    gone = (F.to_date(last[VERSION]) == clears["_day"]) & (clears["_cleared"] > last["load_no"])
    return last.join(clears, gone, "left_anti").drop("load_no")
