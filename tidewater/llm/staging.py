"""Intermediate tables in the cluster's shared checkpoint folder.

A staged table cuts the lineage: when an executor is lost, later stages read
the files again instead of repeating the work that made them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import new_scratch_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet and read back."""
    path = new_scratch_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
