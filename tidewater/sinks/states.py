"""Tables that switch to a new state at once.

The table that readers know is a view over its current state. A reload writes the
new state beside it, in a table and a folder of its own, and then points the view
there in a single change of the catalog. Readers thus find the old rows or the new
ones, and one that began before the switch goes on reading the files it planned for.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ..session import remove_scratch_dir
from .tables import _q


def reload_at_once(rows: DataFrame, table: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> str:
    """Replace all rows of ``table`` (``database.name``) and return the name of its new state.

    The first load creates the view. ``rows`` may read the table itself. If the load
    fails, the table stays as it was and what the load wrote is removed. Earlier states
    stay, for their readers; drop them once those have finished.
    """
    spark = rows.sparkSession
    known = spark.catalog.tableExists(table)
    if known and spark.catalog.getTable(table).tableType != "VIEW":
        raise ValueError(f"{table} holds rows itself; only a view over a state can be switched")
    database, name = table.rsplit(".", 1)
    state = f"{name}_{uuid.uuid4().hex[:12]}"
    folder = f"{spark.catalog.getDatabase(database).locationUri}/{state}"
    try:
        writer = rows.write.format(fmt).option("path", folder)
        (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(f"{database}.{state}")
        columns = ", ".join(map(_q, rows.columns))
        spark.sql(f"{'ALTER' if known else 'CREATE'} VIEW {table} AS SELECT {columns} FROM {database}.{state}")
    except BaseException:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{state}")
        remove_scratch_dir(spark, folder)
        raise
    return f"{database}.{state}"
