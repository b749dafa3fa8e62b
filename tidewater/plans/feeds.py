"""Subscription feeds: deliver each valid subscription's table to its
subscriber as a full partition and/or the increments since a start date,
narrowed by the subscription's row filter, to be applied by truncate,
upsert or append.

The table is scanned once for all subscriptions. Subscriptions are expanded
to the load partitions they take, and rows meet their subscriptions through an
equi-join on the warehouse table and the partition; each row is then tested
with the filter of the subscription it met. No subscription is handled by a driver loop
over data.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import CHANGE_LOG_ORDER, latest_per_key
from ..session import new_scratch_dir, remove_scratch_dir

FEED_MODES = ("truncate", "upsert", "append")


def valid_subscriptions(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.where(F.col("is_valid") & F.col("customer_id").isNotNull())


def _day(c):
    return F.to_date(F.try_to_timestamp(c, F.lit("yyyyMMdd")))


def subscription_partitions(subs: DataFrame, first: str, last: str) -> DataFrame:
    """``(sub_id, partition_date, kind)`` for every partition a subscription
    takes within ``[first, last]``: its full partition when full sync is on,
    every day from its start date when incremental sync is on. Days are
    generated per subscription, so rows later meet subscriptions through an
    equi-join on the partition."""
    full = (subs.where((F.col("is_full_syncing") == "1") & F.col("full_partition").isNotNull())
            .select("sub_id", F.col("full_partition").alias("partition_date"), F.lit("full").alias("kind")))
    start = F.greatest(_day(F.col("start_partition_date")), _day(F.lit(first)))
    incr = (subs.where((F.col("is_increment_syncing") == "1") & F.col("start_partition_date").isNotNull())
            .where(start <= _day(F.lit(last)))
            .select("sub_id", F.explode(F.sequence(start, _day(F.lit(last)))).alias("_day"))
            .select("sub_id", F.date_format("_day", "yyyyMMdd").alias("partition_date"),
                    F.lit("increment").alias("kind")))
    both = full.unionByName(incr)
    # A partition delivered as full and as increment is delivered once, as full.
    return both.groupBy("sub_id", "partition_date").agg(F.min("kind").alias("kind"))


@contextmanager
def _errors_as_null(spark: SparkSession) -> Iterator[None]:
    """Expressions built inside give NULL where a cast or a division fails."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def _row_filter(table: DataFrame, text: str) -> Column:
    """The filter, or false if ``table`` can't be filtered by it."""
    try:
        table.where(text)
    except AnalysisException:
        return F.lit(False)
    return F.expr(text)


def _own_filter(filters: list[tuple[str, Column]]) -> Column:
    """The filter whose text is in ``_filter``, found by halving the sorted texts: a row
    compares few of them, however many there are."""
    if len(filters) == 1:
        return filters[0][1]
    half = len(filters) // 2
    return F.when(F.col("_filter") < filters[half][0], _own_filter(filters[:half])).otherwise(_own_filter(filters[half:]))


def subscription_rows(subscriptions: DataFrame, table: DataFrame, key: str = "md5_id",
                      order=CHANGE_LOG_ORDER, columns: list[str] | None = None, rejected: Observation | None = None) -> DataFrame:
    """Rows delivered per valid subscription, tagged with ``sub_id``,
    ``customer_id``, ``sync_config`` and ``kind``. Upsert subscribers get
    one row per key (the latest) per subscription; rows without a key are
    rejected, and ``rejected`` counts them as ``rows``. ``columns`` narrows the
    delivered columns after the filters are evaluated on whole rows.

    When ``table`` holds several warehouse tables (columns ``db`` and ``tb``),
    a subscription gets rows of its own one. Each filter is evaluated only on
    rows that meet its subscriptions. A blank filter lets all rows pass, one that
    doesn't fit the table none; a row on which a filter fails is left out."""
    subs = valid_subscriptions(subscriptions).withColumn("_mode", F.coalesce(F.col("sync_config"), F.lit("append")))
    keep = list(columns) if columns else table.columns
    tags = ["sub_id", "customer_id", "sync_config", "kind"]
    named = [c for c in ("db", "tb") if c in table.columns]
    bounds = table.agg(F.min("partition_date"), F.max("partition_date")).first()
    if bounds[0] is None:
        return table.limit(0).select(F.lit(None).cast("bigint").alias("sub_id"), F.lit(None).cast("bigint").alias("customer_id"),
                                     F.lit(None).cast("string").alias("sync_config"), F.lit(None).cast("string").alias("kind"), *keep)
    text = F.when(F.btrim("filter", F.lit(" \t\r\n")) != "", F.col("filter"))
    taken = subscription_partitions(subs, bounds[0], bounds[1]).join(
        subs.select("sub_id", "customer_id", F.col("_mode").alias("sync_config"), text.alias("_filter"), *named), "sub_id")
    texts = [r[0] for r in subs.select(text).distinct().collect() if r[0] is not None]
    with _errors_as_null(table.sparkSession):
        filters = [(text, _row_filter(table, text)) for text in sorted(texts, key=str.encode)]
        passes = F.col("_filter").isNull()
        if filters:
            passes = F.when(passes, True).otherwise(_own_filter(filters))
        delivered = table.join(taken, [*named, "partition_date"]).where(passes)
    upserts = delivered.where(F.col("sync_config") == "upsert")
    if rejected is not None:
        upserts = upserts.observe(rejected, F.count_if(F.col(key).isNull()).alias("rows"))
    upserts = latest_per_key(upserts.where(F.col(key).isNotNull()), ["sub_id", key], order)
    return upserts.unionByName(delivered.where(F.col("sync_config") != "upsert")).select(*tags, *keep)


def feed_manifest(delivered: DataFrame) -> DataFrame:
    """Rows delivered per subscription, mode, kind and partition."""
    return (delivered.groupBy("sub_id", "customer_id", "sync_config", "kind", "partition_date")
            .agg(F.count(F.lit(1)).alias("rows")))


# Newest load first, then the newest version in it; the row id settles ties.
WAREHOUSE_ORDER = (("partition_date", "desc"), ("local_row_update_time", "desc"), ("row_id", "desc"))
FEED_COLUMNS = ("row_id", "db", "tb", "partition_date", "md5_id", "firm_name", "province", "ope_status", "est_date",
                "reg_cap", "remark", "is_delete", "local_row_update_time")


def run_subscription_feed(spark, tables: str) -> DataFrame:
    """Rows of the subscribed warehouse tables, as each subscriber gets them."""
    from ..sources.tables import read_table

    found = subscription_rows(read_table(spark, tables, "subscriptions"), read_table(spark, tables, "dwd_rows"),
                              order=WAREHOUSE_ORDER, rejected=Observation("rows_without_key"))
    return found.select("sub_id", *FEED_COLUMNS)


# Row filters are predicates in the data; the SQL spells out those that the sample subscriptions use.
SUBSCRIPTION_FEED_SQL = f"""
WITH taken AS (
  SELECT s.sub_id, s.sync_config, d.*
  FROM subscriptions s JOIN dwd_rows d USING (db, tb)
  WHERE s.is_valid AND s.customer_id IS NOT NULL
    AND ((s.is_full_syncing = '1' AND d.partition_date = s.full_partition)
      OR (s.is_increment_syncing = '1' AND d.partition_date >= s.start_partition_date))
    AND CASE s.filter WHEN 'ope_status IN (1, 2)' THEN ope_status IN (1, 2)
      WHEN 'province = ''Donglin''' THEN province = 'Donglin'
      WHEN 'reg_cap >= 1000000' THEN reg_cap >= 1000000
      WHEN 'is_delete = 0 AND est_date >= DATE ''2000-01-01''' THEN is_delete = 0 AND est_date >= DATE '2000-01-01'
      ELSE trim(coalesce(s.filter, '')) = '' END)
SELECT sub_id, {", ".join(FEED_COLUMNS)} FROM taken
WHERE sync_config IS DISTINCT FROM 'upsert' OR md5_id IS NOT NULL
QUALIFY sync_config IS DISTINCT FROM 'upsert' OR row_number() OVER (
  PARTITION BY sub_id, sync_config, md5_id ORDER BY partition_date DESC, local_row_update_time DESC NULLS LAST, row_id DESC) = 1
"""


def apply_feed(delivered: DataFrame, table_for, key: str = "md5_id") -> dict[int, tuple[str, int]]:
    """Apply delivered rows to each subscriber's table by its mode.

    ``table_for(sub_id, customer_id)`` names the subscriber's catalog table;
    a missing table is created from the first delivery. ``truncate``
    replaces the table, ``upsert`` replaces rows by key, ``append`` adds
    rows. The delivery is staged once, partitioned by subscription, so each
    write of the loop over the subscriptions reads its own rows. Returns
    ``{sub_id: (mode, rows)}``.
    """
    from ..sinks.tables import insert_append, truncate_load, upsert

    spark = delivered.sparkSession
    path = new_scratch_dir(spark, "feed-delivery")
    delivered.repartition("sub_id", "partition_date").write.partitionBy("sub_id").parquet(path)
    staged = spark.read.schema(delivered.schema).parquet(path)
    data_cols = [c for c in staged.columns if c not in ("sub_id", "customer_id", "sync_config", "kind")]
    plan = staged.groupBy("sub_id", "customer_id", "sync_config").agg(F.count(F.lit(1)).alias("rows")).collect()
    applied = {}
    for sub in plan:
        rows = staged.where(F.col("sub_id") == sub["sub_id"]).select(*data_cols)
        table = table_for(sub["sub_id"], sub["customer_id"])
        if not spark.catalog.tableExists(table):
            rows.limit(0).write.format("parquet").saveAsTable(table)
        if sub["sync_config"] == "truncate":
            truncate_load(rows, table)
        elif sub["sync_config"] == "upsert":
            upsert(rows.where(F.col(key).isNotNull()), table, [key])
        else:
            insert_append(rows, table)
        applied[sub["sub_id"]] = (sub["sync_config"], int(sub["rows"]))
    remove_scratch_dir(spark, path)
    return applied
