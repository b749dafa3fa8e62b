"""Readers that need no live database: JDBC read options and run contexts."""

from datetime import datetime

import pytest

from tidewater.sources.shards import JdbcShards
from tidewater.spec import RunContext


class _Reader:
    """Records the options a JDBC read would be opened with."""

    def __init__(self, log):
        self.log = log
        self.options = {}

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        self.log.append(self.options)
        return _Frame(self.options)


class _Frame:
    def __init__(self, options):
        self.options = options

    def select(self, *cols):
        return self

    def unionByName(self, other):
        return self


class _Session:
    def __init__(self):
        self.log = []

    @property
    def read(self):
        return _Reader(self.log)


def test_jdbc_reads_each_physical_table_once_with_the_window():
    spark = _Session()
    shards = JdbcShards(spark, lambda db: f"jdbc:mysql://db-host/{db}", {"user": "reader"},
                        partition_column="id", bounds=(1, 1000), num_partitions=4)
    where = "update_time >= '2024-02-15 00:00:00' AND update_time < '2024-02-16 00:00:00'"
    shards.read([("ent_0", "branch_0"), ("ent_0", "branch_0"), ("ent_1", "branch_other")], ["id", "md5_id"], where)
    assert [o["url"] for o in spark.log] == ["jdbc:mysql://db-host/ent_0", "jdbc:mysql://db-host/ent_1"]
    first = spark.log[0]
    assert first["dbtable"] == f"(SELECT id, md5_id FROM branch_0 WHERE {where}) AS src"
    assert first["partitionColumn"] == "id" and first["numPartitions"] == 4 and first["user"] == "reader"


def test_run_context_rules():
    with pytest.raises(ValueError):
        RunContext("weekly", "20240215")
    ctx = RunContext.daily_for(datetime(2024, 2, 16, 2))
    assert ctx.partition_date == "20240215" and ctx.day_start == datetime(2024, 2, 15)
    assert ctx.day_end == datetime(2024, 2, 16) and ctx.run_clock == datetime(2024, 2, 16, 2)


class _Writer:
    def __init__(self, log):
        self.log, self.opts = log, {}

    def format(self, name):
        self.opts["format"] = name
        return self

    def option(self, key, value):
        self.opts[key] = value
        return self

    def mode(self, mode):
        self.opts["mode"] = mode
        return self

    def save(self):
        self.log.append(self.opts)


class _Out:
    def __init__(self, log):
        self.log = log

    def coalesce(self, n):
        self.log.append({"coalesce": n})
        return self

    @property
    def write(self):
        return _Writer(self.log)


def test_jdbc_sinks_keep_definition_and_batch():
    from tidewater.sinks.jdbc import append_jdbc, truncate_load_jdbc

    log = []
    truncate_load_jdbc(_Out(log), "jdbc:mysql://h/db", "t", properties={"user": "w"}, batch_rows=500,
                       max_connections=4)
    append_jdbc(_Out(log), "jdbc:mysql://h/db", "stage_t")
    assert log[0] == {"coalesce": 4}
    assert log[1]["truncate"] == "true" and log[1]["mode"] == "overwrite" and log[1]["batchsize"] == "500"
    assert log[2]["mode"] == "append" and log[2]["dbtable"] == "stage_t" and "truncate" not in log[2]


class _Connection:
    """Records statements instead of running them; one that holds ``fail`` raises."""

    def __init__(self, fail="never"):
        self.log, self.fail = [], fail

    def cursor(self):
        return self

    def execute(self, statement):
        self.log.append(statement)
        if self.fail in statement:
            raise RuntimeError(statement)

    def commit(self):
        self.log.append("commit")

    def rollback(self):
        self.log.append("rollback")

    def close(self):
        pass


def test_jdbc_merge_runs_in_one_transaction(spark, monkeypatch):
    from tidewater.sinks import jdbc

    loads = []
    monkeypatch.setattr(jdbc, "truncate_load_jdbc", lambda df, url, table, **options: loads.append(table))
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    done, failed = _Connection(), _Connection("INSERT")
    jdbc.merge_jdbc(batch, "jdbc:mysql://h/db", "t", "t_stage", lambda: done, keys=["id"], window="day = '2024-01-01'")
    assert done.log == ["DELETE FROM t WHERE day = '2024-01-01'",
                        "DELETE FROM t WHERE EXISTS (SELECT 1 FROM t_stage WHERE t_stage.`id` = t.`id`)",
                        "INSERT INTO t (`id`, `name`) SELECT `id`, `name` FROM t_stage", "commit"]
    with pytest.raises(RuntimeError):
        jdbc.merge_jdbc(batch, "jdbc:mysql://h/db", "t", "t_stage", lambda: failed, keys=["id"])
    assert failed.log[-1] == "rollback" and loads == ["t_stage"] * 2
    for wrong in (batch.union(batch), batch.selectExpr("CAST(NULL AS int) AS id", "name")):
        with pytest.raises(ValueError):
            jdbc.merge_jdbc(wrong, "jdbc:mysql://h/db", "t", "t_stage", lambda: done, keys=["id"])
    assert len(loads) == 2


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    from tidewater.session import RECOMMENDED_CONF, checkpoint_root, new_scratch_dir

    root = checkpoint_root(spark)
    a, b = new_scratch_dir(spark, "x"), new_scratch_dir(spark, "x")
    assert a.startswith(root + "/x-") and b.startswith(root + "/x-") and a != b
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
