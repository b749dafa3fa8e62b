"""Warehouse file tables: columnar or delimited text, partitioned by a
``yyyyMMdd`` string and optionally by database and table shard.

Partition values are always read with a declared type, so ``20240215`` stays
a string and never becomes an integer by inference.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ..spec import RunContext

# Separator and NULL marker of delimited warehouse text.
TEXT_SEPARATOR = "\u0001"
TEXT_NULL = "\\N"
# Escapes inside text fields: backslash, line feed, carriage return and the
# separator, each written as a backslash pair.
TEXT_ESCAPES = (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"))
SEPARATOR_ESCAPE = "\\1"


def escape_text(value: Column, separator: str = TEXT_SEPARATOR) -> Column:
    """Escape a text field so it holds no line break or separator. Line breaks and
    the characters that escapes consist of can't be separators."""
    if len(separator) != 1 or separator in "\\\n\rnr1N":
        raise ValueError(f"not a separator for escaped text: {separator!r}")
    for raw, escaped in (*TEXT_ESCAPES, (separator, SEPARATOR_ESCAPE)):
        value = F.replace(value, F.lit(raw), F.lit(escaped))
    return value


def unescape_text(value: Column, separator: str = TEXT_SEPARATOR) -> Column:
    """Undo ``escape_text``. Splitting on escaped backslashes first leaves
    chunks in which every backslash starts one of the other escapes."""
    def chunk(c: Column) -> Column:
        for raw, escaped in (*TEXT_ESCAPES[1:], (separator, SEPARATOR_ESCAPE)):
            c = F.replace(c, F.lit(escaped), F.lit(raw))
        return c
    return F.array_join(F.transform(F.split(value, r"\\\\", -1), chunk), "\\")


def _partition_paths(base: str, ctx: RunContext | None, partition_column: str) -> list[str]:
    if ctx is None or ctx.mode == "all":
        return [base]
    return [f"{base.rstrip('/')}/{partition_column}={ctx.partition_date}"]


def _load_or_empty(spark: SparkSession, reader, base: str, paths: list[str], schema: StructType) -> DataFrame:
    """Load ``paths``; a run partition that was never written reads as no rows,
    but a table that doesn't exist raises."""
    try:
        return reader.load(paths)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) or paths == [base]:
            raise
        spark.read.format("binaryFile").load(base)
        return spark.createDataFrame([], schema)


def columnar_scan(spark: SparkSession, base: str, names: list[str], ctx: RunContext | None = None,
                  fmt: str = "orc", partition_column: str | None = "partition_date") -> DataFrame:
    """Read a columnar table, naming data fields by position from ``names``.

    A full run reads every partition; other runs list and read the run's
    partition only. Unpartitioned tables are read whole.
    """
    if partition_column is None:
        df = spark.read.format(fmt).load(base)
        return df.select(*_by_position(df.schema.fields, names))
    paths = _partition_paths(base, ctx, partition_column)
    reader = spark.read.format(fmt).option("basePath", base)
    try:
        stored = reader.load(paths).schema
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) or paths == [base]:
            raise
        stored = reader.load(base).schema
    data_fields = [f for f in stored.fields if f.name != partition_column]
    schema = StructType(data_fields + [StructField(partition_column, StringType())])
    df = _load_or_empty(spark, reader.schema(schema), base, paths, schema)
    if ctx is not None and ctx.mode != "all":
        df = df.where(F.col(partition_column) == ctx.partition_date)
    return df.select(*_by_position(data_fields, names), F.col(partition_column))


def _by_position(fields: list[StructField], names: list[str]) -> list[Column]:
    """Stored fields under the given names; names beyond the stored fields are
    NULL, and stored fields without a name raise."""
    if len(fields) > len(names):
        raise ValueError(f"stored columns without a name: {[f.name for f in fields[len(names):]]}")
    return ([F.col(f"`{f.name}`").alias(n) for f, n in zip(fields, names)]
            + [F.lit(None).cast("string").alias(n) for n in names[len(fields):]])


def read_text_lines(spark: SparkSession, base: str, partitions: tuple[str, ...], ctx: RunContext | None = None) -> DataFrame:
    """Lines of a text table as ``value``, with its partition columns as text."""
    paths = _partition_paths(base, ctx, partitions[0]) if partitions else [base]
    schema = StructType([StructField(c, StringType()) for c in ("value", *partitions)])
    reader = spark.read.format("text").option("lineSep", "\n").option("basePath", base).schema(schema)
    lines = _load_or_empty(spark, reader, base, paths, schema)
    if partitions and ctx is not None and ctx.mode != "all":
        lines = lines.where(F.col(partitions[0]) == ctx.partition_date)
    return lines


def text_scan(spark: SparkSession, base: str, schema: StructType, ctx: RunContext | None = None,
              partition_column: str | tuple[str, ...] | None = "partition_date", separator: str = TEXT_SEPARATOR,
              null_marker: str = TEXT_NULL, escaped: bool = False) -> DataFrame:
    """Read delimited warehouse text by position into ``schema``.

    Lines are split on the separator and ``null_marker`` becomes NULL;
    every other field, the empty string included, is cast to its declared
    type. ``escaped`` undoes the escapes of this package's own text files.
    Several partition columns can be named for a full read.
    """
    partitions = (partition_column,) if isinstance(partition_column, str) else partition_column or ()
    raw = read_text_lines(spark, base, partitions, ctx)
    parts = F.split(F.col("value"), re.escape(separator), -1)
    cols = []
    for i, field in enumerate(f for f in schema.fields if f.name not in partitions):
        value = parts.getItem(i)
        value = F.when(value == F.lit(null_marker), F.lit(None)).otherwise(unescape_text(value, separator) if escaped else value)
        cols.append(value.cast(field.dataType).alias(field.name) if field.dataType != StringType()
                    else value.alias(field.name))
    return raw.select(*cols, *partitions)


SHARD_PARTITION_FIELDS = [StructField("db_id", IntegerType()), StructField("table_id", IntegerType())]


def sharded_partition_scan(spark: SparkSession, base: str, data_schema: StructType, ctx: RunContext | None = None,
                           fmt: str = "orc", partition_column: str = "partition_date") -> DataFrame:
    """Read a resharded table through ``partition/db_id/table_id``
    sub-directories; rows without a shard sit under the NULL directories."""
    fields = [f for f in data_schema.fields if f.name not in (partition_column, "db_id", "table_id")]
    schema = StructType(fields + [StructField(partition_column, StringType())] + SHARD_PARTITION_FIELDS)
    paths = _partition_paths(base, ctx, partition_column)
    df = _load_or_empty(spark, spark.read.format(fmt).schema(schema).option("basePath", base), base, paths, schema)
    if ctx is not None and ctx.mode != "all":
        df = df.where(F.col(partition_column) == ctx.partition_date)
    return df
