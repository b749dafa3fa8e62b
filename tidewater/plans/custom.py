"""User-written steps run with the run's variables.

A step is SQL text with named parameters (``:partition_date``) and
identifier parameters (``IDENTIFIER(:source_table)``), bound by Spark itself,
or a Python function ``DataFrame -> DataFrame`` applied with ``transform``.
Credentials are never among the variables.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ..functions.time import format_partition, parse_partition
from ..spec import RunContext


@dataclass(frozen=True)
class RunVariables:
    source_db: str
    source_table: str
    target_db: str
    target_table: str
    partition_date: str
    today: str
    yesterday: str
    start_time: str | None
    end_time: str | None
    execute_way: str
    is_split: bool
    update_column: str | None
    source_columns: tuple[str, ...] = ()
    target_columns: tuple[str, ...] = ()

    @classmethod
    def of(cls, ctx: RunContext, source: str, target: str, update_column: str | None = None,
           is_split: bool = False, source_columns: tuple[str, ...] = (),
           target_columns: tuple[str, ...] = ()) -> "RunVariables":
        today = parse_partition(ctx.partition_date) + timedelta(days=1)
        sdb, _, stb = source.rpartition(".")
        tdb, _, ttb = target.rpartition(".")
        fmt = "%Y-%m-%d %H:%M:%S"
        start = ctx.start or (ctx.day_start if ctx.daily else None)
        end = ctx.end or ctx.day_end
        return cls(sdb, stb, tdb, ttb, ctx.partition_date, format_partition(today),
                   format_partition(today - timedelta(days=1)), start.strftime(fmt) if start else None,
                   end.strftime(fmt) if isinstance(end, datetime) else None, ctx.mode, is_split, update_column,
                   tuple(source_columns), tuple(target_columns))

    def args(self) -> dict:
        values = asdict(self)
        values["source"] = f"{self.source_db}.{self.source_table}" if self.source_db else self.source_table
        values["target"] = f"{self.target_db}.{self.target_table}" if self.target_db else self.target_table
        for side in ("source_columns", "target_columns"):
            values[side] = ", ".join(values[side])
        return values


def run_sql_step(spark: SparkSession, sql_text: str, variables: RunVariables) -> DataFrame:
    """Run SQL text with the run variables bound as named parameters; only
    the parameters the text uses are passed, and one without a value is NULL."""
    args = {k: v for k, v in variables.args().items() if f":{k}" in sql_text}
    return spark.sql(sql_text, args=args)


def run_python_step(df: DataFrame, step, variables: RunVariables) -> DataFrame:
    return df.transform(lambda d: step(d, variables))


# An example step: per load partition of the run's range, the rows and the
# distinct keys loaded, and how many rows carry a deletion flag.
PARTITION_PROFILE_STEP = """
SELECT partition_date, count(*) AS rows, count(DISTINCT md5_id) AS keys,
       count_if(is_delete = 1) AS deleted_rows
FROM IDENTIFIER(:source)
WHERE partition_date <= :partition_date
GROUP BY partition_date
"""


def run_custom_step(spark: SparkSession, tables: str, partition_date: str = "20240215") -> DataFrame:
    from ..sources.tables import read_table

    read_table(spark, tables, "reg_changes").createOrReplaceTempView("reg_changes")
    variables = RunVariables.of(RunContext("all", partition_date), "reg_changes", "dwd.reg_profile")
    return run_sql_step(spark, PARTITION_PROFILE_STEP, variables)
