"""Document collections and search indexes.

Both arrive as DataFrames with nested columns: from a connector
(``spark.read.format("mongodb")`` or the Elasticsearch data source, where the
window predicate is pushed into the query) or from JSON or Parquet dumps read
with a declared schema. The window of the index path is open at the start
and closed at the end, as its reader defines it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from ..functions.time import midnight, parse_partition
from ..operators.documents import nested_to_json, stringify_id
from ..operators.windows import run_bounds, time_window
from ..spec import RunContext


def document_window(docs: DataFrame, ctx: RunContext, update_field: str = "update_time") -> DataFrame:
    """Full: ``u < D1``; daily: ``D0 <= u < D1``; range: ``S <= u < E``."""
    lower, upper = run_bounds(ctx)
    return time_window(docs, update_field, lower, upper, "left")


def document_scan(docs: DataFrame, ctx: RunContext, update_field: str = "update_time",
                  id_field: str = "_id") -> DataFrame:
    """A collection slice with the id as text and nested fields as JSON."""
    return nested_to_json(stringify_id(document_window(docs, ctx, update_field), id_field))


def index_bounds(ctx: RunContext) -> tuple[datetime | None, datetime]:
    """Index path bounds: days derive from the partition; a range's start and
    end are cut to midnight."""
    if ctx.mode == "other":
        if ctx.start is None or ctx.end is None:
            raise ValueError("a range run needs both a start and an end")
        return midnight(ctx.start.date()), midnight(ctx.end.date())
    return run_bounds(ctx)


def index_window(docs: DataFrame, ctx: RunContext, update_field: str = "update_time") -> DataFrame:
    """Full: ``u <= D1``; daily: ``D0 < u <= D1``; range: ``S < u <= E``."""
    lower, upper = index_bounds(ctx)
    return time_window(docs, update_field, lower, upper, "right")


def index_scan(docs: DataFrame, ctx: RunContext, update_field: str = "update_time") -> DataFrame:
    """A search-index slice; nesting and element order are kept."""
    return index_window(docs, ctx, update_field)


def range_context(start_partition: str, end_partition: str, partition_date: str | None = None) -> RunContext:
    """A range run from two ``yyyyMMdd`` days."""
    start = midnight(parse_partition(start_partition))
    end = midnight(parse_partition(end_partition))
    return RunContext("other", partition_date or end_partition, start=start, end=end)
