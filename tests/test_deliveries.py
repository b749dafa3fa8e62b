"""Changes per subscription bring a copy to the present state. All rows are made up."""

import random
from datetime import datetime, timedelta

from tidewater.plans import deliveries

ROWS = ("row_id long, db string, tb string, partition_date string, md5_id string, firm_name string, province string, ope_status int, "
        "est_date date, reg_cap decimal(38,6), remark string, is_delete int, local_row_update_time timestamp_ntz")
SUBS = "sub_id long, db string, tb string, filter string"


def test_changes_lead_from_the_copy_to_the_present(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, "d", rng.choice("ab"), "20240101", rng.choice((None, *"klmnopqr")), rng.choice("xy"), None, rng.randrange(3), None, None,
             rng.choice(("1", "word", None)), rng.choice((0, 0, 1, None)), datetime(2024, 1, 1) + timedelta(hours=rng.randrange(9)))
            for i in range(90)]
    table = spark.createDataFrame(rows, ROWS)
    subs = spark.createDataFrame([(1, "d", "a", None), (2, "d", "a", " "), (3, "d", "b", "ope_status > 0"), (4, "d", "a", "no_such_column = 1"),
                                  (5, "d", "b", "cast(remark AS int) = 1"), (6, "d", "b", "broken ((")], SUBS)
    copy = deliveries.store_state(table.where("row_id < 45"), str(tmp_path / "copy"))
    present = deliveries.store_state(table, str(tmp_path / "present"))

    def view(least, tb, test):
        newest = {}
        for r in sorted(rows[:least], key=lambda r: (r[12], r[0])):
            if r[4] and r[2] == tb:
                newest[r[4]] = r
        return {k: r[5:11] for k, r in newest.items() if r[11] != 1 and test(r)}

    told = deliveries.changes(present, copy, subs).collect()
    assert told and {r.sub_id for r in told} <= {1, 2, 3, 5}
    for sub, tb, test in ((1, "a", lambda r: True), (2, "a", lambda r: True), (3, "b", lambda r: r[7] > 0), (5, "b", lambda r: r[10] == "1")):
        state = view(45, tb, test)
        for r in told:
            if r.sub_id == sub:
                assert (r.md5_id in state) == (r.change != "insert")
                state.pop(r.md5_id, None)
                if r.change != "delete":
                    state[r.md5_id] = tuple(r)[7:13]
        assert state == view(90, tb, test)
    assert deliveries.changes(present, present, subs).count() == 0
    assert deliveries.changed_ranges(present, present).count() == 0
