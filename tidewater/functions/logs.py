"""Job-log text extraction: row counts and the empty-input flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers written by the copy and Spark jobs into their logs.
ROWS_READ_MARKER = "读出记录总数"
FAILED_ROWS_MARKER = "读写失败总数"
EMPTY_INPUT_MARKERS = ("您尝试读取的文件目录为空", "读取数据为空")


def marker_count(content: Column, marker: str) -> Column:
    """Digits after the first occurrence of ``marker`` (optional spaces or
    tabs, one ``:`` or ``：``, optional spaces or tabs), else 0. A later
    occurrence is never used when the first one is not followed by a count."""
    at = F.instr(content, marker)
    rest = F.when(at > 0, F.substring(content, at + len(marker), F.length(content)))
    digits = F.regexp_extract(rest, r"^[ \t]*[:：][ \t]*([0-9]+)", 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("bigint"), F.lit(0).cast("bigint"))


def has_empty_input(content: Column) -> Column:
    cond = F.lit(False)
    for marker in EMPTY_INPUT_MARKERS:
        cond = cond | (F.instr(content, marker) > 0)
    return F.coalesce(cond, F.lit(False))
