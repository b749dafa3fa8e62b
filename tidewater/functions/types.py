"""Store type names (MySQL, StarRocks, Hive) mapped to logical and Spark types.

Type names ignore case and lose their parameters after ``(`` before matching;
decimals keep their stored precision and scale so loads stay lossless.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Store type name -> (logical type, Spark type it loads as). "decimal" is
# resolved separately because its Spark type carries the stored parameters.
STORE_TYPES: dict[str, tuple[str, str]] = {
    "tinyint": ("long", "bigint"),
    "smallint": ("long", "bigint"),
    "mediumint": ("long", "bigint"),
    "int": ("long", "bigint"),
    "bigint": ("long", "bigint"),
    "largeint": ("long", "decimal(38,0)"),
    "float": ("double", "double"),
    "double": ("double", "double"),
    "decimal": ("double", "decimal"),
    "char": ("string", "string"),
    "varchar": ("string", "string"),
    "tinytext": ("string", "string"),
    "text": ("string", "string"),
    "mediumtext": ("string", "string"),
    "longtext": ("string", "string"),
    "year": ("string", "string"),
    "string": ("string", "string"),
    "date": ("date", "date"),
    "datetime": ("date", "timestamp_ntz"),
    "timestamp": ("date", "timestamp_ntz"),
    "time": ("date", "string"),
    "bit": ("boolean", "boolean"),
    "bool": ("boolean", "boolean"),
    "boolean": ("boolean", "boolean"),
    "tinyblob": ("bytes", "binary"),
    "blob": ("bytes", "binary"),
    "mediumblob": ("bytes", "binary"),
    "longblob": ("bytes", "binary"),
    "binary": ("bytes", "binary"),
    "varbinary": ("bytes", "binary"),
}
UNKNOWN_TYPE = ("string", "string")

# Warehouse column types used when a missing warehouse target is created.
WAREHOUSE_TYPES: dict[str, str] = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "mediumint": "bigint",
    "int": "bigint",
    "bigint": "bigint",
    "largeint": "bigint",
    "float": "double",
    "double": "double",
    "decimal": "decimal",
    "date": "timestamp",
    "datetime": "timestamp",
    "timestamp": "timestamp",
    "time": "timestamp",
    "bit": "boolean",
    "bool": "boolean",
    "boolean": "boolean",
}

_DECIMAL_RE = r"^\s*decimal\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)"


def base_type(type_name: str) -> str:
    return type_name.split("(", 1)[0].strip().lower()


def decimal_type(type_name: str) -> str:
    """``decimal(p,s)`` with the stored parameters; plain decimal is (10,0)."""
    match = re.match(_DECIMAL_RE, type_name.lower())
    if not match:
        return "decimal(10,0)"
    return f"decimal({match.group(1)},{match.group(2) or 0})"


def spark_type_of(type_name: str) -> str:
    """The lossless Spark type for a store type name."""
    base = base_type(type_name)
    spark_type = STORE_TYPES.get(base, UNKNOWN_TYPE)[1]
    return decimal_type(type_name) if spark_type == "decimal" else spark_type


def _base_type_col(type_col: Column) -> Column:
    return F.trim(F.lower(F.substring_index(type_col, "(", 1)))


def _decimal_col(type_col: Column) -> Column:
    lowered = F.lower(type_col)
    precision = F.regexp_extract(lowered, _DECIMAL_RE, 1)
    scale = F.regexp_extract(lowered, _DECIMAL_RE, 2)
    return F.when(
        precision == "", F.lit("decimal(10,0)")
    ).otherwise(
        F.concat(F.lit("decimal("), precision, F.lit(","), F.when(scale == "", "0").otherwise(scale), F.lit(")"))
    )


def _lookup(base: Column, table: dict[str, str], default: str) -> Column:
    mapping = F.create_map(*[F.lit(x) for pair in table.items() for x in pair])
    return F.coalesce(mapping[base], F.lit(default))


def logical_type_col(type_col: Column) -> Column:
    return _lookup(_base_type_col(type_col), {k: v[0] for k, v in STORE_TYPES.items()}, UNKNOWN_TYPE[0])


def spark_type_col(type_col: Column) -> Column:
    mapped = _lookup(_base_type_col(type_col), {k: v[1] for k, v in STORE_TYPES.items()}, UNKNOWN_TYPE[1])
    return F.when(mapped == "decimal", _decimal_col(type_col)).otherwise(mapped)


def warehouse_type_col(type_col: Column) -> Column:
    mapped = _lookup(_base_type_col(type_col), WAREHOUSE_TYPES, "string")
    return F.when(mapped == "decimal", _decimal_col(type_col)).otherwise(mapped)
