"""Flattening of document-store rows for warehouse loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def stringify_id(df: DataFrame, column: str = "_id") -> DataFrame:
    """Turn a document id into plain text: the ``oid`` of an ObjectId
    struct, else the value as text with square brackets removed."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, StructType) and "oid" in dtype.fieldNames():
        value = F.col(f"{_q(column)}.oid").cast("string")
    else:
        value = F.regexp_replace(F.col(_q(column)).cast("string"), r"[\[\]]", "")
    return df.select(*[value.alias(c) if c == column else F.col(_q(c)) for c in df.columns])


# Nested timestamps keep their microseconds in JSON text.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def nested_to_json(df: DataFrame) -> DataFrame:
    """Serialise every top-level array, struct or map column as compact JSON
    text: fields in schema order, NULL fields omitted, non-ASCII kept, an
    empty array as ``[]``, timestamps with microseconds and a NULL value
    left NULL."""
    nested = (ArrayType, StructType, MapType)
    return df.select(*[
        F.to_json(F.col(_q(f.name)), JSON_OPTIONS).alias(f.name) if isinstance(f.dataType, nested)
        else F.col(_q(f.name))
        for f in df.schema.fields
    ])
