"""Operators on small hand-built rows, including odd ones, checked against
plain-Python versions of the same rules."""

import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tidewater.functions.keys import key_problem, shard_ids
from tidewater.functions.logs import FAILED_ROWS_MARKER, ROWS_READ_MARKER, marker_count
from tidewater.operators.conform import exclude_columns, normalize_names, rename_columns, select_columns
from tidewater.operators.dedup import latest_per_key
from tidewater.operators.shard import shard_counts
from tidewater.operators.windows import daily_window, epoch_window, partition_window, range_window
from tidewater.plans.exports import export_progress
from tidewater.plans.reports import blocked_loads, classify_runs, parse_job_logs, recent_runs
from tidewater.sources.shards import physical_tables
from tidewater.spec import RunContext, ShardRule

D0, D1 = datetime(2024, 2, 15), datetime(2024, 2, 16)
US = timedelta(microseconds=1)


def _times(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, u timestamp_ntz")


def test_daily_window_bounds(spark):
    values = [D0 - US, D0, D0 + US, D1 - US, D1, D1 + US, None]
    df = _times(spark, values)
    ctx = RunContext("update", "20240215")
    got = {c: sorted(r.id for r in daily_window(df, "u", ctx, c).collect()) for c in ("left", "right", "both")}
    assert got["left"] == [1, 2, 3]
    assert got["right"] == [2, 3, 4]
    assert got["both"] == [1, 2, 3, 4]


def test_adjacent_left_windows_neither_overlap_nor_leave_gaps(spark):
    start = datetime(2024, 2, 1)
    values = [start + timedelta(hours=7 * i, microseconds=i) for i in range(40)] + [datetime(2024, 2, 3)]
    df = _times(spark, values)
    seen = []
    for d in range(14):
        p = (start + timedelta(days=d)).strftime("%Y%m%d")
        seen += [r.id for r in daily_window(df, "u", RunContext("update", p)).collect()]
    assert sorted(seen) == list(range(len(values)))


def test_range_window_needs_both_ends(spark):
    df = _times(spark, [D0])
    with pytest.raises(ValueError):
        range_window(df, "u", D0, None)
    with pytest.raises(ValueError):
        range_window(df, "u", None, D1)


def test_epoch_window_compares_milliseconds(spark):
    lo, hi = 1707955200000, 1708041600000
    rows = [(1, lo - 1), (2, lo), (3, hi - 1), (4, hi), (5, None)]
    df = spark.createDataFrame(rows, "id int, t bigint")
    got = sorted(r.id for r in epoch_window(df, "t", RunContext("update", "20240215")).collect())
    assert got == [2, 3]


def test_partition_window_modes(spark):
    df = spark.createDataFrame([(p,) for p in ["20240209", "20240210", "20240211", "20240220", "20240221"]],
                               "partition_date string")
    rng = RunContext("other", "20240220", start=datetime(2024, 2, 10), end=datetime(2024, 2, 20))
    assert sorted(r[0] for r in partition_window(df, rng).collect()) == ["20240211", "20240220"]
    assert [r[0] for r in partition_window(df, RunContext("update", "20240210")).collect()] == ["20240210"]
    assert len(partition_window(df, RunContext("all", "20240211")).collect()) == 3


ODD_KEYS = [None, "", "a", "ab", "AB", "0f", "F0", "zz", "a ", " a", "g1", "1g", "\t9", "é0", "00", "ff",
            "3f7f52dbc1d2afbd53061c0f26715787", "3F7F52DBC1D2AFBD53061C0F2671578A", "12345678901234567890123456789012 "]


def _hex(ch):
    return int(ch, 16) if ch is not None and re.fullmatch(r"[0-9A-Fa-f]", ch) else None


def test_hex_shard_matches_plain_rule(spark):
    df = spark.createDataFrame([(k,) for k in ODD_KEYS], "k string")
    db, tb = shard_ids(F.col("k"))
    got = {r.k: (r.db, r.tb) for r in df.select("k", db.alias("db"), tb.alias("tb")).collect()}
    for k in ODD_KEYS:
        want = (None, None) if k is None else (_hex(k[-2]) if len(k) >= 2 else None, _hex(k[-1]) if k else None)
        assert got[k] == want, k


def _problem(k):
    if k is None:
        return "null_key"
    if len(k) != 32:
        return "bad_length"
    if re.fullmatch(r"[0-9a-f]{32}", k):
        return None
    if re.fullmatch(r"[0-9A-Fa-f]{32}", k):
        return "upper_case"
    return "non_hex"


def test_key_problem_matches_plain_rule(spark):
    keys = ODD_KEYS + ["g" * 32, "A" * 32, "a" * 31 + "\n"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.p for r in df.select("k", key_problem(F.col("k")).alias("p")).collect()}
    for k in keys:
        assert got[k] == _problem(k), k


def _brute_latest(rows):
    best = {}
    for r in rows:
        rank = (r["v"] is not None, r["v"] or datetime.min, r["c"], r["s"])
        if r["k"] not in best or rank > best[r["k"]][0]:
            best[r["k"]] = (rank, r)
    return sorted((r["k"] or "", r["id"]) for _, r in best.values())


def test_latest_per_key_ties_nulls_and_order(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        k = rnd.choice(["a", "b", "B", "b ", None, "hot", "hot", "hot", "hot"])
        v = rnd.choice([None, D0, D0 + US, D1])
        rows.append({"id": i, "k": k, "v": v, "c": rnd.randint(1, 3) * 1000 + i, "s": D0})
    schema = "id int, k string, v timestamp_ntz, c bigint, s timestamp_ntz"
    df = spark.createDataFrame([(r["id"], r["k"], r["v"], r["c"], r["s"]) for r in rows], schema)
    order = (("v", "desc"), ("c", "desc"), ("s", "desc"))
    for shuffled in (df, df.repartition(7, "id"), df.orderBy(F.rand(3))):
        got = sorted((r.k or "", r.id) for r in latest_per_key(shuffled, "k", order).collect())
        assert got == _brute_latest(rows)


def test_conform_projections(spark):
    df = spark.createDataFrame([(1, "x", "y", 2.5)], "id int, md5_id string, firm_name string, reg double")
    swapped = rename_columns(df, {"id": "md5_id", "md5_id": "id", "firm_name": "ent_name", "nope": "z"})
    assert swapped.columns == ["md5_id", "id", "ent_name", "reg"]
    assert swapped.first().asDict() == {"md5_id": 1, "id": "x", "ent_name": "y", "reg": 2.5}
    assert exclude_columns(df, ["ID", "unknown", "REG"]).columns == ["md5_id", "firm_name"]
    picked = select_columns(df, ["md5_id", "upper(firm_name) as up", "reg * 2 AS twice"])
    assert picked.first().asDict() == {"md5_id": "x", "up": "Y", "twice": 5.0}
    odd = spark.createDataFrame([(1, 2)], "`A b` int, c int").toDF("`A b`", "C")
    assert normalize_names(odd).columns == ["a b", "c"]
    with pytest.raises(ValueError):
        normalize_names(spark.createDataFrame([(1, 2)], "a int, b int").toDF("Ab", "`ab`"))


def _first_count(text, marker):
    text = text.strip()
    i = text.find(marker)
    if i < 0:
        return 0
    m = re.match(r"[ \t]*[:：][ \t]*([0-9]+)", text[i + len(marker):])
    return int(m.group(1)) if m else 0


LOGS = [
    "读出记录总数:12\n读写失败总数:0",
    "  \n\n读出记录总数 ：\t 7 \n读写失败总数 : 3\nTraceback ...\n",
    "读出记录总数 - 5\n读出记录总数: 9",
    "读出记录总数:\n12",
    "no summary at all",
    "读出记录总数: 4 读出记录总数: 8 读写失败总数:2 读写失败总数:0",
    "您尝试读取的文件目录为空",
    "读取数据为空 读出记录总数:3",
    "",
]


def test_log_counts_match_plain_parser(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(LOGS)], "i int, t string")
    got = df.select("i", marker_count(F.trim(F.col("t")), ROWS_READ_MARKER).alias("r"),
                    marker_count(F.trim(F.col("t")), FAILED_ROWS_MARKER).alias("f")).collect()
    for row in got:
        assert row.r == _first_count(LOGS[row.i], ROWS_READ_MARKER), LOGS[row.i]
        assert row.f == _first_count(LOGS[row.i], FAILED_ROWS_MARKER), LOGS[row.i]


def test_classify_first_match_wins(spark):
    # made-up job logs for the test
    rows = [(1, 1, "spark", None, "读出记录总数:5"), (2, 1, "spark", 1, "读出记录总数:5"),
            (3, 1, "datax", 1, "读写失败总数:2"), (4, 1, "datax", 1, "您尝试读取的文件目录为空"),
            (5, 1, "datax", 0, "读出记录总数:5"), (6, 1, "datax", 2, "读出记录总数:5"),
            (7, 1, "spark", 0, "读取数据为空")]
    df = spark.createDataFrame(rows, "log_id long, run_id long, engine string, exit_code int, content string")
    got = {r.log_id: (r.outcome, r.numrows) for r in classify_runs(parse_job_logs(df)).collect()}
    assert got == {1: ("fail", 0), 2: ("fail", 0), 3: ("fail", 0), 4: ("success", 0), 5: ("success", 5),
                   6: ("fail", 0), 7: ("success", 0)}


def test_shard_listing_each_physical_table_once():
    grid = ShardRule("ent", "branch", db_split=True, db_start=0, db_end=2, db_other=True,
                     tb_split=True, tb_start=0, tb_end=7, tb_other=True)
    tables = physical_tables(grid)
    assert len(tables) == len(set(tables)) == 36
    custom = ShardRule("ent", "branch", tb_split=True, tb_start=0, tb_end=1, custom_tb_suffixes=("_x", "_1"))
    assert physical_tables(custom) == [("ent", "branch_0"), ("ent", "branch_1"), ("ent", "branch_x")]
    db_only = ShardRule("ent", "branch", db_split=True, db_start=1, db_end=2)
    assert physical_tables(db_only) == [("ent_1", "branch"), ("ent_2", "branch")]
    monthly = ShardRule("log", "t", time_suffix=True, time_format="%Y%m", time_start=date(2024, 1, 20),
                        time_end=date(2024, 3, 2))
    assert physical_tables(monthly, RunContext("all", "20240301")) == [("log", "t_202401"), ("log", "t_202402"),
                                                                      ("log", "t_202403")]
    daily = ShardRule("log", "t", time_suffix=True, time_frequency=1)
    assert physical_tables(daily, RunContext("update", "20240215")) == [("log", "t_20240215")]


def test_shard_counts_cover_every_shard(spark):
    keys = ["00", "0f", "ff", "ff", "f", "zz", None, "aF"]
    df = spark.createDataFrame([(k,) for k in keys], "md5_id string")
    rows = {(r.db_id, r.table_id): r.rows for r in shard_counts(df).collect()}
    assert len(rows) == 257 and sum(rows.values()) == len(keys)
    assert rows[(15, 15)] == 2 and rows[(10, 15)] == 1 and rows[(None, None)] == 3


def _brute_blocked(parent, done):
    out = {}
    for t in parent:
        if t in done:
            continue
        seen, cur, hops = {t}, parent.get(t), 1
        while cur is not None and cur not in seen:
            if cur not in done:
                out[t] = (cur, hops)
                break
            seen.add(cur)
            cur, hops = parent.get(cur), hops + 1
    return out


def test_blocked_loads_matches_walk(spark):
    # chains, a cycle through done tasks, a cycle back to the start, a missing upstream
    parent = {1: 2, 2: 3, 3: 4, 4: None, 5: 6, 6: 5, 7: 8, 8: 9, 9: 7, 10: 99, 11: 1, 12: None, 13: 12}
    done = {2, 3, 6, 8, 9, 12}
    tasks = spark.createDataFrame([(t, p) for t, p in parent.items()], "task_id long, depends_on_task_id long")
    runs = spark.createDataFrame([(t, "20240310", 1) for t in done],
                                 "task_id long, partition_date string, complit_state int")
    got = {r.task_id: (r.blocked_by, r.hops) for r in blocked_loads(tasks, runs, "20240310").collect()}
    assert got == _brute_blocked(parent, done)


def test_recent_runs_pages(spark):
    base = datetime(2024, 3, 1)
    rows = [(i, i % 5, base + timedelta(minutes=i // 3)) for i in range(1, 83)]
    df = spark.createDataFrame(rows, "run_id long, task_id long, created_at timestamp_ntz").withColumn(
        "partition_date", F.lit("20240301")).withColumn("execute_way", F.lit("update")).withColumn(
        "executed_state", F.lit("success"))
    ordered = sorted(rows, key=lambda r: (r[2], r[0]), reverse=True)
    got = [(r.position, r.run_id) for r in recent_runs(df, 3, 25).orderBy("position").collect()]
    assert got == [(51 + i, r[0]) for i, r in enumerate(ordered[50:75])]
    assert recent_runs(df, 5, 25).count() == 0


def test_export_progress_rounds_half_up(spark):
    deliveries = spark.createDataFrame(
        [(1, 10, 1, 1, 1), (2, 10, 1, 2, None), (3, 20, 1, 3, 1), (4, 30, 1, 4, 2), (5, 30, 1, 4, 5)],
        "exec_id long, batch_id long, customer_id long, file_id long, exec_rows long")
    batches = spark.createDataFrame([(10, 8), (20, 3), (30, 0)], "batch_id long, row_num long")
    got = {r.batch_id: (r.exec_rows, r.progress) for r in export_progress(deliveries, batches).collect()}
    assert got == {10: (1, 12.5), 20: (1, 33.33), 30: (5, None)}


def test_recent_deliveries_page(spark):
    from tidewater.plans.exports import recent_deliveries

    base = datetime(2024, 3, 1)
    rows = [(i, i % 3, i % 2, i, "sync_ready", base + timedelta(seconds=i // 2)) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "exec_id long, batch_id long, customer_id long, file_id long, status string, "
                                     "create_time timestamp_ntz")
    got = [r.exec_id for r in recent_deliveries(df, 2, 5, customer_id=1).orderBy("position").collect()]
    ordered = sorted((r for r in rows if r[2] == 1), key=lambda r: (r[5], r[0]), reverse=True)
    assert got == [r[0] for r in ordered[5:10]]


def test_colliding_names_are_reported_and_stay_aligned(spark):
    from tidewater.operators.inventory import align_inventory, name_collisions, normalized_inventory
    rows = [(1, "source", 1, "Id"), (1, "target", 1, "ID"), (1, "target", 2, "`id`"), (1, "target", 3, None),
            (2, "source", 1, "a"), (2, "target", 1, "A")]
    inventory = spark.createDataFrame(rows, "task_id long, side string, position int, name string")
    assert [tuple(r) for r in name_collisions(inventory).collect()] == [(1, "target", "id", ["ID", "`id`"])]
    aligned = {(r.task_id, r.position): r.source_name for r in align_inventory(inventory).collect()}
    assert aligned == {(1, 1): "id", (1, 2): "id", (2, 1): "a"}
    assert {r.task_id for r in normalized_inventory(inventory).collect()} == {2}
