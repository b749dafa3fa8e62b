"""Subscription feeds against a plain-Python delivery rule."""

from datetime import datetime

from pyspark.sql import Observation

from tidewater.plans.feeds import subscription_rows

SUBS_SCHEMA = ("sub_id long, customer_id long, full_partition string, start_partition_date string, "
               "is_full_syncing string, is_increment_syncing string, sync_config string, filter string, "
               "is_valid boolean")
TABLE_SCHEMA = "md5_id string, partition_date string, local_row_update_time timestamp_ntz, change_id long, " \
               "cdc_sync_date timestamp_ntz, province string"

SUBS = [
    (1, 10, "20240102", "20240103", "1", "1", "upsert", "province = 'A'", True),
    (2, 20, None, "20240102", "0", "1", "append", None, True),
    (3, 30, "20240101", None, "1", "0", "truncate", None, True),
    (4, 40, "20240101", "20240101", "1", "1", None, "province IN ('A', 'B')", True),
    (5, 50, "20240101", "20240101", "1", "1", "append", None, False),
    (6, None, "20240101", "20240101", "1", "1", "append", None, True),
    (7, 70, "20240109", "20240301", "1", "1", "append", None, True),
]
T = datetime(2024, 1, 1)
ROWS = [("k1", "20240101", T, 1, T, "A"), ("k1", "20240102", T, 2, T, "A"), ("k1", "20240103", None, 3, T, "A"),
        ("k2", "20240102", T, 4, T, "B"), ("k2", "20240103", T, 5, T, None), ("k3", "20240103", T, 6, T, "A"),
        (None, "20240102", T, 7, T, "A")]
FILTERS = {None: lambda r: True, "province = 'A'": lambda r: r[5] == "A",
           "province IN ('A', 'B')": lambda r: r[5] in ("A", "B")}


def _expected():
    out = []
    for sub_id, cust, full, start, f_on, i_on, mode, flt, valid in SUBS:
        if not valid or cust is None:
            continue
        mode = mode or "append"
        got = []
        for r in ROWS:
            p = r[1]
            if f_on == "1" and full == p:
                kind = "full"
            elif i_on == "1" and start is not None and p >= start:
                kind = "increment"
            else:
                continue
            if FILTERS[flt](r):
                got.append((kind, r))
        if mode == "upsert":
            best = {}
            for kind, r in got:
                if r[0] is None:
                    continue
                rank = (r[2] is not None, r[2] or datetime.min, r[3], r[4])
                if r[0] not in best or rank > best[r[0]][0]:
                    best[r[0]] = (rank, kind, r)
            got = [(kind, r) for _, kind, r in best.values()]
        out += [(sub_id, cust, mode, kind, r[0], r[1], r[3]) for kind, r in got]
    return sorted(out, key=str)


def test_feed_matches_delivery_rule(spark):
    subs = spark.createDataFrame(SUBS, SUBS_SCHEMA)
    table = spark.createDataFrame(ROWS, TABLE_SCHEMA)
    got = sorted(((r.sub_id, r.customer_id, r.sync_config, r.kind, r.md5_id, r.partition_date, r.change_id)
                  for r in subscription_rows(subs, table).collect()), key=str)
    assert got == _expected()


def test_each_subscription_has_its_own_filter(spark):
    """Many filters at once; those that don't fit the table or fail on a row spare the others."""
    texts = [f"change_id = {i % 7} AND {i} = {i}" for i in range(400)]
    texts += [" \n", "no_such_column = 1", "province = = 'A'", "1 / (change_id - 3) > 0", "CAST(province AS INT) = 1", "change_id"]
    subs = spark.createDataFrame([(i, 1, "20240102", None, "1", "0", "append", t, True) for i, t in enumerate(texts)]
                                 + [(999, 1, "20240102", None, "1", "0", "upsert", None, True)], SUBS_SCHEMA)
    table = spark.createDataFrame([(f"k{i}" if i else None, "20240102", T, i, T, "A") for i in range(7)], TABLE_SCHEMA)
    rejected = Observation()
    found = {}
    for r in subscription_rows(subs, table, rejected=rejected).collect():
        found.setdefault(r.sub_id, set()).add(r.change_id)
    assert found == {i: {i % 7} for i in range(400)} | {400: set(range(7)), 403: {4, 5, 6}, 999: set(range(1, 7))}
    assert rejected.get == {"rows": 1}


def test_apply_feed_by_mode(spark):
    import tempfile
    import uuid

    from tidewater.plans.feeds import apply_feed

    db = f"f_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tempfile.mkdtemp(prefix='tidewater-test-')}'")
    subs = spark.createDataFrame([s for s in SUBS if s[0] in (1, 2, 3)], SUBS_SCHEMA)
    table = spark.createDataFrame(ROWS, TABLE_SCHEMA)
    def name(sub_id, customer):
        return f"{db}.sub_{sub_id}"

    for _ in range(2):
        applied = apply_feed(subscription_rows(subs, table), name)
    assert {k: v[0] for k, v in applied.items()} == {1: "upsert", 2: "append", 3: "truncate"}
    sizes = {s: spark.table(f"{db}.sub_{s}").count() for s in (1, 2, 3)}
    # upsert subscribers reject rows without a key
    expected = {s: sum(1 for e in _expected() if e[0] == s and (s != 1 or e[4] is not None)) for s in (1, 2, 3)}
    assert sizes[1] == expected[1] and sizes[3] == expected[3] and sizes[2] == 2 * expected[2]
