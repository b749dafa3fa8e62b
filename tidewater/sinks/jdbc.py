"""Database targets over JDBC.

Spark's JDBC writer inserts in parallel from every task in batches of
``batchsize`` rows. ``truncate_load_jdbc`` empties the table with
``TRUNCATE`` and keeps its definition (columns, keys, grants) instead of
dropping and re-creating it. ``merge_jdbc`` replaces rows by key or window:
the tasks load a staging table, and the database itself merges it.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame

DEFAULT_BATCH_ROWS = 10_000


def _writer(df: DataFrame, url: str, table: str, properties: dict | None, batch_rows: int, partitions: int | None):
    out = df.coalesce(partitions) if partitions else df
    writer = (out.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_rows)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    return writer


def append_jdbc(df: DataFrame, url: str, table: str, *, properties: dict | None = None,
                batch_rows: int = DEFAULT_BATCH_ROWS, max_connections: int | None = None) -> None:
    """Insert ``df`` into an existing table. ``max_connections`` caps the
    number of tasks writing at once (one connection each)."""
    _writer(df, url, table, properties, batch_rows, max_connections).mode("append").save()


def truncate_load_jdbc(df: DataFrame, url: str, table: str, *, properties: dict | None = None,
                       batch_rows: int = DEFAULT_BATCH_ROWS, max_connections: int | None = None) -> None:
    """Empty the table but keep its definition, then insert ``df``; an empty
    ``df`` still empties the table."""
    (_writer(df, url, table, properties, batch_rows, max_connections)
     .option("truncate", "true").mode("overwrite").save())


def merge_statements(table: str, stage: str, columns: list[str], keys: list[str] | None = None,
                     window: str | None = None) -> list[str]:
    """SQL that moves the rows of ``stage`` into ``table``: rows in the window and
    rows with a staged key are deleted first. Names are quoted with backticks."""
    def quoted(name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    names = ", ".join(map(quoted, columns))
    statements = [f"DELETE FROM {table} WHERE {window}"] if window else []
    if keys:
        same = " AND ".join(f"{stage}.{quoted(k)} = {table}.{quoted(k)}" for k in keys)
        statements.append(f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {stage} WHERE {same})")
    return [*statements, f"INSERT INTO {table} ({names}) SELECT {names} FROM {stage}"]


def merge_jdbc(df: DataFrame, url: str, table: str, stage: str, connect: Callable, *, keys: list[str] | None = None,
               window: str | None = None, properties: dict | None = None, batch_rows: int = DEFAULT_BATCH_ROWS,
               max_connections: int | None = None) -> None:
    """Replace rows of ``table`` by key, or all rows in a window, with those of ``df``.

    ``stage`` is an existing table with the same columns, used by this load alone; it
    is emptied and loaded by the tasks. ``connect`` opens a Python database connection
    (DB-API) on which the merge runs as one transaction, so a failed load leaves the
    table as it was and can be repeated. ``window`` is a condition in the database's
    SQL; an empty ``df`` still clears it. A repeated or NULL key raises before the merge.
    """
    if not keys and not window:
        raise ValueError("a merge needs keys or a window")
    if keys:
        wrong = df.groupBy(*keys).count().where(" OR ".join(["count > 1", *[f"`{k}` IS NULL" for k in keys]])).first()
        if wrong is not None:
            raise ValueError(f"the batch has a repeated or NULL key: {tuple(wrong)[:-1]}")
    truncate_load_jdbc(df, url, stage, properties=properties, batch_rows=batch_rows, max_connections=max_connections)
    with closing(connect()) as connection:
        try:
            with closing(connection.cursor()) as cursor:
                for statement in merge_statements(table, stage, df.columns, keys, window):
                    cursor.execute(statement)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
