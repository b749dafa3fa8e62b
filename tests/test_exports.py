"""Text exports read back unchanged with any separator, and failed deliveries get new attempts."""

import tempfile
from datetime import datetime

import pytest

from tidewater.plans.exports import TABLE_PARTITION, export_tables, exported_batches, new_attempts, retry_deliveries
from tidewater.sources.tables import read_table
from tidewater.sources.warehouse import text_scan


@pytest.mark.parametrize("separator,compression", [("\t", None), (",", "gzip"), ("\u0001", None)])
def test_second_export_replaces_the_first(spark, odd_dir, separator, compression):
    rows = read_table(spark, odd_dir, "dwd_rows").where("partition_date < '20240104'").coalesce(1)
    path = tempfile.mkdtemp(prefix="tidewater-test-")
    for _ in range(2):
        export_tables(rows, path, separator, compression)
    back = text_scan(spark, path, rows.schema, partition_column=TABLE_PARTITION, separator=separator, escaped=True)
    assert sorted(map(str, back.select(*rows.columns).collect())) == sorted(map(str, rows.collect()))
    batches = exported_batches(spark, path, datetime(2024, 4, 1)).collect()
    assert sum(b.row_num for b in batches) == rows.count()
    with pytest.raises(ValueError):
        export_tables(rows, path, "n")


def test_new_attempts_follow_failed_ones(spark):
    # Made-up deliveries: one failed download, one failed execution, one that succeeded after failing.
    schema = "exec_id long, batch_id long, customer_id long, hdfs_url string, status string, message string, exec_rows long"
    deliveries = spark.createDataFrame([
        (1, 1, 7, "a", "sync_fail", "timeout", None), (2, 1, 7, "b", "sync_success", None, None),
        (3, 1, 7, "b", "exec_fail", None, 4), (4, 1, 7, "c", "exec_success", None, 9), (5, 1, 7, "c", "sync_fail", "late", None),
        (6, 2, 7, "d", "sync_fail", "invalid batch", None)], schema)
    batches = spark.createDataFrame([(1, True), (2, False)], "batch_id long, is_valid boolean")
    listed = retry_deliveries(deliveries, batches)
    assert sorted((r.hdfs_url, r.attempts, r.last_exec_id, r.restart_from) for r in listed.collect()) == [
        ("a", 1, 1, "download"), ("b", 2, 3, "execute")]
    fresh = new_attempts(listed, deliveries, datetime(2024, 4, 1))
    assert fresh.dtypes == deliveries.dtypes
    rows = fresh.collect()
    assert sorted((r.hdfs_url, r.status, r.message, r.exec_rows) for r in rows) == [
        ("a", "sync_ready", None, None), ("b", "sync_success", None, None)]
    assert len({r.exec_id for r in rows}) == 2 and min(r.exec_id for r in rows) > 6
