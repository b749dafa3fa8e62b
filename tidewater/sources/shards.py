"""Sharded source tables: listing the physical tables of one logical table
and reading them as one input.

A logical table lives in physical tables ``db_i.table_j``, in tables with
custom suffixes, or in one table per day. ``physical_tables`` lists each
physical table once. A ``ShardStore`` reads a list of them: ``ColocatedShards``
for physical tables exported side by side into one dataset (a single scan
with the shard filter pushed down), ``JdbcShards`` for live databases (one
JDBC read per physical table, unioned as a balanced tree).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import parse_partition
from ..operators.union import union_all
from ..spec import RunContext, ShardRule


def _unique(items):
    seen, out = set(), []
    for item in items:
        if item not in seen:
            seen.add(item)
            out.append(item)
    return out


def dated_tables(rule: ShardRule, ctx: RunContext) -> list[tuple[str, str]]:
    """Day tables ``table_<date>``.

    Full mode: every day in ``[start, end)``, ``end`` defaulting to the run
    day minus ``frequency - 1``. Other modes: the one table due, the run day
    minus ``frequency``. The run day is the day after the partition date.
    Each formatted name is listed once, so a monthly format reads each month
    once.
    """
    today = parse_partition(ctx.partition_date) + timedelta(days=1)
    freq = rule.time_frequency or 1
    if ctx.mode == "all":
        start: date = rule.time_start
        end: date = rule.time_end or (today - timedelta(days=freq - 1))
        days = [start + timedelta(days=i) for i in range((end - start).days)]
    else:
        days = [today - timedelta(days=freq)]
    return _unique((rule.db, f"{rule.table}_{d.strftime(rule.time_format)}") for d in days)


def physical_tables(rule: ShardRule, ctx: RunContext | None = None) -> list[tuple[str, str]]:
    """Every physical ``(db, table)`` of the logical table, each once: the
    numbered grid, then the product of the custom suffixes."""
    if rule.time_suffix:
        if ctx is None:
            raise ValueError("a date-suffixed table needs a run context")
        return dated_tables(rule, ctx)
    numbered_dbs = [f"{rule.db}_{i}" for i in range(rule.db_start, rule.db_end + 1)] if rule.db_split else []
    if rule.db_split and rule.db_other:
        numbered_dbs.append(f"{rule.db}_other")
    numbered = [f"{rule.table}_{j}" for j in range(rule.tb_start, rule.tb_end + 1)] if rule.tb_split else []
    if rule.tb_split and rule.tb_other:
        numbered.append(f"{rule.table}_other")
    grids = []
    if numbered_dbs or numbered:
        grids.append((numbered_dbs or [rule.db], numbered or [rule.table]))
    if rule.custom_db_suffixes or rule.custom_tb_suffixes:
        grids.append(([f"{rule.db}{s}" for s in rule.custom_db_suffixes] or [rule.db],
                      [f"{rule.table}{s}" for s in rule.custom_tb_suffixes] or [rule.table]))
    return _unique((d, t) for dbs, tables in grids or [([rule.db], [rule.table])] for d in dbs for t in tables)


class ColocatedShards:
    """Physical tables stored side by side in one dataset, each row tagged
    with its database and table.

    Reading a list of physical tables is one scan: ``db IN (...)`` and
    ``table IN (...)`` push down to the files, and an exact pair test keeps
    only the listed combinations. A listed table without rows adds nothing.
    """

    def __init__(self, data: DataFrame, db_column: str = "shard_db", table_column: str = "shard_table"):
        self.data = data
        self.db_column = db_column
        self.table_column = table_column

    def shard_filter(self, tables: list[tuple[str, str]]) -> Column:
        dbs = sorted({d for d, _ in tables})
        names = sorted({t for _, t in tables})
        pairs = sorted({f"{d}\u0001{t}" for d, t in tables})
        db, tb = F.col(self.db_column), F.col(self.table_column)
        return db.isin(dbs) & tb.isin(names) & F.concat_ws("\u0001", db, tb).isin(pairs)

    def read(self, tables: list[tuple[str, str]], where: Column | None = None) -> DataFrame:
        cond = self.shard_filter(_unique(tables))
        if where is not None:
            cond = cond & where
        return self.data.where(cond)

    def read_except(self, excluded_dbs: list[str], where: Column | None = None) -> DataFrame:
        """Every stored physical table outside the given databases."""
        cond = ~F.col(self.db_column).isin(excluded_dbs)
        if where is not None:
            cond = cond & where
        return self.data.where(cond)


class JdbcShards:
    """Physical tables in live databases, one JDBC read per table.

    ``url_for(db)`` gives the JDBC URL of a database. ``where`` is SQL text
    sent to the database with every read, so the load window is applied at
    the source. ``partition_column``/``bounds``/``num_partitions`` split a
    large physical table into parallel range reads.
    """

    def __init__(self, spark: SparkSession, url_for, properties: dict | None = None,
                 partition_column: str | None = None, bounds: tuple[int, int] | None = None,
                 num_partitions: int = 1, tag_columns: tuple[str, str] | None = None):
        self.spark = spark
        self.url_for = url_for
        self.properties = dict(properties or {})
        self.partition_column = partition_column
        self.bounds = bounds
        self.num_partitions = num_partitions
        self.tag_columns = tag_columns

    def read_one(self, db: str, table: str, columns: list[str] | None = None, where: str | None = None) -> DataFrame:
        select = ", ".join(columns) if columns else "*"
        query = f"(SELECT {select} FROM {table}" + (f" WHERE {where}" if where else "") + ") AS src"
        reader = self.spark.read.format("jdbc").option("url", self.url_for(db)).option("dbtable", query)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        if self.partition_column and self.bounds:
            reader = (reader.option("partitionColumn", self.partition_column)
                      .option("lowerBound", self.bounds[0]).option("upperBound", self.bounds[1])
                      .option("numPartitions", self.num_partitions))
        df = reader.load()
        if self.tag_columns:
            df = df.select(F.lit(db).alias(self.tag_columns[0]), F.lit(table).alias(self.tag_columns[1]), "*")
        return df

    def read(self, tables: list[tuple[str, str]], columns: list[str] | None = None, where: str | None = None) -> DataFrame:
        return union_all([self.read_one(d, t, columns, where) for d, t in _unique(tables)])
