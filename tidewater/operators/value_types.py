"""Column types of tables that arrive as text, found from their values.

Each value has a narrowest type, and types merge upwards: whole numbers fit decimals,
everything fits text. So one aggregate over the table finds the type of every column,
and no value is lost when the table is typed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_type(value: Column) -> Column:
    """The first type that holds all non-NULL values of a text column as they are written:
    ``bigint``, ``decimal(p,s)``, ``date``, ``timestamp_ntz`` or ``string``."""

    def all_of(test: Column) -> Column:
        return F.coalesce(F.bool_and(F.when(value.isNotNull(), test)), F.lit(False))

    whole = value.rlike(r"^(0|-?[1-9][0-9]*)\z") & value.try_cast("bigint").isNotNull()
    number = value.rlike(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z")
    day = value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & value.try_cast("date").isNotNull()
    time = value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z") & value.try_cast("timestamp_ntz").isNotNull()
    digits = F.length(F.replace(F.substring_index(value, ".", 1), F.lit("-")))
    scale = F.max(F.when(number, F.length(value) - F.length(F.substring_index(value, ".", 1)) - value.contains(".").cast("int")))
    precision = F.max(F.when(number, digits)) + scale
    return (F.when(all_of(whole), "bigint")
            .when(all_of(number) & (precision <= 38), F.format_string("decimal(%d,%d)", precision, scale))
            .when(all_of(day), "date").when(all_of(time), "timestamp_ntz").otherwise("string"))


def infer_column_types(df: DataFrame, tables: tuple[str, ...] = ("db", "tb"), keep_text: tuple[str, ...] = ()) -> DataFrame:
    """``(*tables, column_name, column_type)`` for every text column of every table in ``df``,
    whose rows name their table in the columns ``tables``. Columns in ``keep_text`` are
    left out; a column without values is text."""
    columns = [c for c in df.columns if c not in (*tables, *keep_text)]
    found = df.groupBy(*tables).agg(*[column_type(F.col(f"`{c}`")).alias(f"_{i}") for i, c in enumerate(columns)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("column_type")) for i, c in enumerate(columns)]
    return found.select(*tables, F.explode(F.array(*pairs)).alias("found")).select(*tables, "found.*")
