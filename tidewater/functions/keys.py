"""Entity-key expressions: hex shard digits and key validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order in which a shard key is chosen when none is given.
SHARD_KEY_PREFERENCE = ("md5_id", "firm_eid", "id")


def pick_shard_key(columns: list[str], key: str | None = None) -> str:
    """The explicit key, else the first of md5_id, firm_eid, id present."""
    if key is not None:
        return key
    for name in SHARD_KEY_PREFERENCE:
        if name in columns:
            return name
    raise ValueError(f"no shard key: none of {SHARD_KEY_PREFERENCE} in {columns}")


def hex_digit_from_end(key: Column, offset: int) -> Column:
    """Value 0-15 of the character ``offset`` places from the end (1 = last).

    NULL when the key is NULL, shorter than ``offset`` characters, or the
    character is not a hex digit in either case.
    """
    length = F.length(key)
    char = F.substring(key, length - (offset - 1), 1)
    value = F.conv(char, 16, 10).cast("int")
    return F.when((length >= offset) & char.rlike("^[0-9A-Fa-f]$"), value)


def shard_ids(key: Column, db_shards: int = 16, table_shards: int = 16) -> tuple[Column, Column]:
    """``(db_id, table_id)``: the second-last and last hex digits of the key,
    each taken modulo the shard count."""
    db_id = hex_digit_from_end(key, 2)
    table_id = hex_digit_from_end(key, 1)
    if db_shards != 16:
        db_id = F.pmod(db_id, F.lit(db_shards))
    if table_shards != 16:
        table_id = F.pmod(table_id, F.lit(table_shards))
    return db_id, table_id


def key_problem(key: Column) -> Column:
    """Why a key is not a 32-character lower-case hex digest, or NULL if it is.

    First match wins: ``null_key``, ``bad_length``, ``upper_case`` (32 hex
    digits with some of A-F), ``non_hex``.
    """
    return (
        F.when(key.isNull(), F.lit("null_key"))
        .when(F.length(key) != 32, F.lit("bad_length"))
        .when(key.rlike("^[0-9a-f]{32}$"), F.lit(None).cast("string"))
        .when(key.rlike("^[0-9A-Fa-f]{32}$"), F.lit("upper_case"))
        .otherwise(F.lit("non_hex"))
    )
