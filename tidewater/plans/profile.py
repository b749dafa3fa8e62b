"""Column profiles of loaded partitions: a load with lost or emptied columns
shows before it is published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DataType, DoubleType, FloatType, StringType

from ..operators.union import union_all
from ..sources.tables import read_table

DIGEST_CHARS = 64


def comparable_text(value: Column, kind: DataType) -> Column:
    """Text that is equal for equal values of one column only. Long texts become
    their SHA-256 digest, which no shorter text can equal."""
    if isinstance(kind, (DoubleType, FloatType)):
        value = F.when(value == 0, F.lit(0.0)).otherwise(value)  # one zero, whatever its sign
    if isinstance(kind, BinaryType):
        return F.when(value.isNotNull(), F.sha2(value, 256))
    if not isinstance(kind, AtomicType):
        value = F.when(value.isNotNull(), F.to_json(F.struct(value.alias("v")), {"ignoreNullFields": "false"}))
    text = value.cast("string")
    if isinstance(kind, AtomicType) and not isinstance(kind, StringType):
        return text
    return F.when(F.octet_length(text) < DIGEST_CHARS, text).otherwise(F.sha2(text.cast("binary"), 256))


def profile_partitions(rows: DataFrame, partition_column: str = "partition_date") -> DataFrame:
    """Per partition and column: rows, NULLs and the exact number of distinct values.

    Equal values of a partition are counted before they are exchanged, so a value
    that fills a column costs one row per task. Each column is read by tasks of its own,
    which hold the distinct values of one column of their input and not of all.
    """
    fields = [f for f in rows.schema.fields if f.name != partition_column]
    values = union_all([rows.select(partition_column, F.lit(f.name).alias("column_name"),
                                    comparable_text(F.col(f"`{f.name}`"), f.dataType).alias("value")) for f in fields])
    counted = values.groupBy(partition_column, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(partition_column, "column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"))


def run_profile_partitions(spark: SparkSession, tables: str) -> DataFrame:
    return profile_partitions(read_table(spark, tables, "reg_changes"))


PROFILE_PARTITIONS_SQL = "\nUNION ALL ".join(f"""
SELECT partition_date, '{name}' AS column_name, count(*) AS rows, count(*) - count({name}) AS nulls,
       count(DISTINCT {name}) AS distinct_values
FROM reg_changes GROUP BY partition_date""" for name in (
    "change_id", "id", "md5_id", "firm_eid", "firm_name", "br_name", "oper_name", "province", "ope_status", "est_date",
    "reg_cap", "penal_amt", "alt_before", "source", "is_history", "is_delete", "create_time", "local_row_update_time",
    "cdc_sync_date"))
