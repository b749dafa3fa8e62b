"""Deliveries of what changed: new, changed and withdrawn entities per subscription.

What was delivered last is kept as one row per entity and table. Digests over ranges of
entities show where the present state differs from it; equal ranges are never compared
row by row, so a delivery costs what has changed rather than what there is.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import latest_per_key
from ..session import new_scratch_dir
from ..sources.tables import read_table
from .history import COMPARED, ENTITY, NEWEST

RANGES = 1 << 16


def changed_ranges(present: DataFrame, copy: DataFrame) -> DataFrame:
    """``(db, tb, range)`` of the ranges of entities whose rows are not all the same."""

    def digests(state: DataFrame, sign: int) -> DataFrame:
        # a sum of 64-bit hashes, in decimals so that it can't overflow
        return state.select(*ENTITY[:-1], "range", (F.xxhash64(*[F.col(c) for c in copy.columns]).cast("decimal(38,0)") * sign).alias("digest"),
                            F.lit(sign).alias("rows"))

    both = digests(present, 1).unionByName(digests(copy, -1)).groupBy(*ENTITY[:-1], "range")
    return both.agg(F.sum("digest").alias("digest"), F.sum("rows").alias("rows")).where("digest != 0 OR rows != 0").drop("digest", "rows")


def usable_filters(table: DataFrame, subscriptions: DataFrame) -> list[str]:
    """The different filters that ``table`` can evaluate."""
    usable = []
    for (text,) in subscriptions.select("filter").where("trim(filter) != ''").distinct().orderBy("filter").collect():
        try:
            table.where(text).schema
            usable.append(text)
        except AnalysisException:
            continue
    return usable


def _with_passed(state: DataFrame, filters: list[str]) -> DataFrame:
    """Add ``passed``, the filters a row passes. A value that a filter can't convert is
    NULL there, so it fails no other subscription."""
    spark = state.sparkSession
    strict = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        passed = [F.when(F.expr(text), F.lit(text)) for text in filters]
        return state.withColumn("passed", F.array_compact(F.array(*passed)) if passed else F.array().cast("array<string>"))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", strict)


def changes(present: DataFrame, copy: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """What each subscription must insert, update or delete to get from ``copy`` to ``present``.

    Both states hold one row per entity. A subscription sees an entity if its row is not
    deleted and passes the filter; NULL or blank filters pass all. Rows come from
    ``present``, for ``delete`` from ``copy``. A subscription whose filter can't be
    evaluated gets nothing; ``usable_filters`` tells which can.
    """
    columns = [c for c in copy.columns if c != "range"]
    filters = usable_filters(present, subscriptions)
    found = changed_ranges(present, copy)

    def side(state: DataFrame, name: str) -> DataFrame:
        changed = _with_passed(state, filters).join(found, [*ENTITY[:-1], "range"], "left_semi")
        return changed.select(*ENTITY, F.struct(*columns, "passed").alias(name))

    pairs = side(present, "now").join(side(copy, "then"), list(ENTITY), "full_outer").where(~F.col("now").eqNullSafe(F.col("then")))
    subs = subscriptions.select("sub_id", "db", "tb", F.nullif(F.trim("filter"), F.lit("")).isNull().alias("all"), "filter")
    subs = subs.where(F.col("all") | F.col("filter").isin(filters))

    def seen(name: str) -> Column:
        passes = F.col("all") | F.array_contains(f"{name}.passed", F.col("filter"))
        return F.col(name).isNotNull() & ~F.col(f"{name}.is_delete").eqNullSafe(F.lit(1)) & F.coalesce(passes, F.lit(False))

    same = F.lit(True)
    for c in COMPARED:
        same &= F.col(f"now.{c}").eqNullSafe(F.col(f"then.{c}"))
    change = (F.when(seen("now") & ~seen("then"), "insert").when(~seen("now") & seen("then"), "delete")
              .when(seen("now") & seen("then") & ~same, "update"))
    told = pairs.join(subs, list(ENTITY[:-1])).withColumn("change", change).where("change IS NOT NULL")
    row = F.when(F.col("change") == "delete", F.col("then")).otherwise(F.col("now"))
    return told.select("sub_id", "change", row.alias("row")).select("sub_id", "change", *[f"row.{c}" for c in columns])


def store_state(rows: DataFrame, path: str) -> DataFrame:
    """Write the newest row of every entity with a key, deleted ones too, as the copy that
    the next delivery starts from."""
    state = latest_per_key(rows.where(F.col(ENTITY[-1]).isNotNull()), list(ENTITY), NEWEST)
    state = state.withColumn("range", F.pmod(F.xxhash64(ENTITY[-1]), F.lit(RANGES)))
    state.write.parquet(path)
    return rows.sparkSession.read.schema(state.schema).parquet(path)


def run_deliver_changes(spark: SparkSession, tables: str, delivered: str = "20240229") -> DataFrame:
    """Changes since a delivery that held the partitions up to ``delivered``."""
    rows, subscriptions = read_table(spark, tables, "dwd_rows"), read_table(spark, tables, "subscriptions")
    copy = store_state(rows.where(F.col("partition_date") <= delivered), new_scratch_dir(spark, "delivered"))
    present = store_state(rows, new_scratch_dir(spark, "delivered"))
    return changes(present, copy, subscriptions.where("is_valid AND is_increment_syncing = '1'"))


# The filters of the sample subscriptions, as SQL can't evaluate text.
_FILTERS = ("ope_status IN (1, 2)", "is_delete = 0 AND est_date >= DATE '2000-01-01'", "province = 'Donglin'", "reg_cap >= 1000000")
_SEEN = """SELECT s.sub_id, r.* FROM subscriptions s JOIN (
    SELECT * FROM dwd_rows WHERE md5_id IS NOT NULL AND {where} QUALIFY row_number() OVER (
      PARTITION BY db, tb, md5_id ORDER BY local_row_update_time DESC NULLS LAST, row_id DESC) = 1) r USING (db, tb)
  WHERE s.is_valid AND s.is_increment_syncing = '1' AND r.is_delete IS DISTINCT FROM 1
    AND CASE WHEN trim(coalesce(s.filter, '')) = '' THEN true {cases} ELSE false END"""
_CASES = " ".join("WHEN s.filter = '" + f.replace("'", "''") + f"' THEN ({f})" for f in _FILTERS)
_COLUMNS = ("row_id", "db", "tb", "partition_date", "md5_id", "firm_name", "province", "ope_status", "est_date", "reg_cap", "remark",
            "is_delete", "local_row_update_time")
DELIVER_CHANGES_SQL = f"""
WITH now AS ({_SEEN.format(where="true", cases=_CASES)}), past AS ({_SEEN.format(where="partition_date <= '20240229'", cases=_CASES)})
SELECT coalesce(n.sub_id, p.sub_id) AS sub_id,
  CASE WHEN p.sub_id IS NULL THEN 'insert' WHEN n.sub_id IS NULL THEN 'delete' ELSE 'update' END AS change,
  {", ".join(f"CASE WHEN n.sub_id IS NULL THEN p.{c} ELSE n.{c} END AS {c}" for c in _COLUMNS)}
FROM now n FULL JOIN past p ON n.sub_id = p.sub_id AND n.md5_id = p.md5_id
WHERE n.sub_id IS NULL OR p.sub_id IS NULL OR {" OR ".join(f"n.{c} IS DISTINCT FROM p.{c}" for c in COMPARED)}
"""
