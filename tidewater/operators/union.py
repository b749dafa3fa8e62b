"""Union of many physical shards into one logical input."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_all(frames: list[DataFrame]) -> DataFrame:
    """``UNION ALL`` by name, duplicates kept, built as a balanced tree so a
    plan over hundreds of shards stays shallow."""
    if not frames:
        raise ValueError("nothing to union")
    level = list(frames)
    while len(level) > 1:
        level = [level[i].unionByName(level[i + 1]) if i + 1 < len(level) else level[i]
                 for i in range(0, len(level), 2)]
    return level[0]

