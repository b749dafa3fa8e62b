"""Projections that conform source rows to a target schema.

Order of application: select, exclude, rename, normalise names, align to the
target, cast, then stamp the sync time and partition date. Everything is one
``select`` per step, so Catalyst collapses the steps into a single projection
inside the scan's code-generated stage.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.names import normalize_name
from ..functions.time import ntz

log = logging.getLogger(__name__)

_IDENT = re.compile(r"^`?[A-Za-z_][A-Za-z0-9_$]*`?$")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def select_columns(df: DataFrame, entries: list[str]) -> DataFrame:
    """Project an explicit column list; an entry may be ``expr as name``."""
    cols: list[Column] = []
    for entry in entries:
        if _IDENT.match(entry.strip()):
            cols.append(F.col(_quote(entry.strip().strip("`"))))
        else:
            cols.append(F.expr(entry))
    return df.select(*cols)


def exclude_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the named columns ignoring case; unknown names are ignored."""
    dropped = {n.lower() for n in names}
    return df.select(*[F.col(_quote(c)) for c in df.columns if c.lower() not in dropped])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by ``{source: target}`` in one projection, so names can swap.

    Columns keep their positions; unknown source names are ignored.
    """
    return df.select(*[F.col(_quote(c)).alias(mapping.get(c, c)) for c in df.columns])


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case column names and strip backticks; collisions raise."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {original!r} both normalise to {name!r}")
        seen[name] = original
    return df.toDF(*names)


def add_sync_time(df: DataFrame, column: str, clock: datetime) -> DataFrame:
    """Stamp one load time on every row, replacing a column of that name in
    place, or appending it."""
    stamp = ntz(clock).alias(column)
    if column in df.columns:
        return df.select(*[stamp if c == column else F.col(_quote(c)) for c in df.columns])
    return df.select(*[F.col(_quote(c)) for c in df.columns], stamp)


def add_partition_date(df: DataFrame, column: str, partition_date: str) -> DataFrame:
    """Stamp the run's partition on every row, replacing any value."""
    value = F.lit(partition_date).alias(column)
    if column in df.columns:
        return df.select(*[value if c == column else F.col(_quote(c)) for c in df.columns])
    return df.select(*[F.col(_quote(c)) for c in df.columns], value)


@dataclass
class Drift:
    """Column names found on one side only (target side minus exempt ones)."""

    source_only: list[str]
    target_only: list[str]

    @property
    def has_drift(self) -> bool:
        return bool(self.source_only or self.target_only)


def schema_drift(source_columns: list[str], target: StructType, exempt: tuple[str, ...] = ()) -> Drift:
    src = {normalize_name(c) for c in source_columns}
    tgt = [normalize_name(f.name) for f in target.fields]
    skip = {normalize_name(e) for e in exempt if e}
    return Drift(
        source_only=sorted(n for n in src if n not in set(tgt)),
        target_only=[n for n in tgt if n not in src and n not in skip],
    )


def align_to_target(df: DataFrame, target: StructType, partition_column: str | None = None,
                    rejected: Observation | None = None) -> DataFrame:
    """Emit the target's columns in target order, cast to the target types.

    Matched columns are cast with ``try_cast``; target-only columns become
    typed NULLs; source-only columns are dropped. The partition column is
    left to the writer. When ``rejected`` is given it counts non-NULL values
    that fail their cast, observed during whatever action runs the plan.
    """
    by_name = {normalize_name(c): c for c in df.columns}
    out: list[Column] = []
    failures: list[Column] = []
    for field in target.fields:
        name = normalize_name(field.name)
        if partition_column and name == normalize_name(partition_column):
            continue
        source = by_name.get(name)
        if source is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        col = F.col(_quote(source))
        if df.schema[source].dataType == field.dataType:
            out.append(col.alias(field.name))
        else:
            cast = col.try_cast(field.dataType)
            out.append(cast.alias(field.name))
            failures.append(F.when(col.isNotNull() & cast.isNull(), 1).otherwise(0))
    if rejected is not None:
        total = sum(failures[1:], failures[0]) if failures else F.lit(0)
        df = df.observe(rejected, F.sum(total).alias("rejected"))
    return df.select(*out)


@dataclass
class Conformed:
    """A conformed DataFrame, its drift and a counter of failed casts.

    ``rejected`` is filled once an action has run over ``df``;
    ``check()`` then fails the run if any value failed its cast.
    """

    df: DataFrame
    drift: Drift
    rejected: Observation
    needs_cast: bool = True

    def rejected_count(self) -> int:
        """Values that failed their cast; 0 without waiting when no column
        needed a cast."""
        if not self.needs_cast:
            return 0
        return int(self.rejected.get.get("rejected") or 0)

    def check(self) -> None:
        n = self.rejected_count()
        if n:
            raise ValueError(f"{n} values failed their cast to the target type")


def conform_to_target(df: DataFrame, target: StructType, *, columns: list[str] = (),
                      exclude: list[str] = (), rename: dict[str, str] | None = None,
                      sync_time_column: str | None = None, clock: datetime | None = None,
                      partition_column: str | None = None, partition_date: str | None = None) -> Conformed:
    """Conform rows to ``target``: select, exclude, rename, normalise, align
    and cast, then stamp the sync time and the partition. Drift is logged as
    a warning and never alters the target."""
    if columns:
        df = select_columns(df, list(columns))
    if exclude:
        df = exclude_columns(df, list(exclude))
    if rename:
        df = rename_columns(df, rename)
    df = normalize_names(df)
    exempt = tuple(c for c in (sync_time_column, partition_column) if c)
    drift = schema_drift(df.columns, target, exempt)
    if drift.has_drift:
        log.warning("schema drift: source only %s, target only %s", drift.source_only, drift.target_only)
    data_target = StructType([f for f in target.fields
                              if normalize_name(f.name) not in {normalize_name(e) for e in exempt}])
    rejected = Observation()
    by_name = {normalize_name(c): c for c in df.columns}
    needs_cast = any(normalize_name(f.name) in by_name and df.schema[by_name[normalize_name(f.name)]].dataType
                     != f.dataType for f in data_target.fields)
    out = align_to_target(df, data_target, rejected=rejected if needs_cast else None)
    names = [f.name for f in target.fields]
    if sync_time_column and clock is not None:
        out = add_sync_time(out, sync_time_column, clock)
    if partition_column and partition_date is not None:
        out = add_partition_date(out, partition_column, partition_date)
    present = [n for n in names if n in out.columns]
    missing = [f for f in target.fields if f.name not in out.columns]
    out = out.select(*[F.col(_quote(n)) for n in present],
                     *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
    out = out.select(*[F.col(_quote(n)) for n in names])
    return Conformed(out, drift, rejected, needs_cast)
