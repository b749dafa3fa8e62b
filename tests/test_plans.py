"""Physical plans: windows reach the scan, top-1 per key is cut before the
shuffle, and no row-at-a-time Python runs in the read-side jobs."""

import contextlib
import io

import pytest

from tidewater.plans import changelog, exports, extract, metadata, profile, reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def test_window_is_pushed_to_the_scan(spark, sf_small):
    plan = _plan(extract.run_daily_window(spark, sf_small))
    assert "PushedFilters: [IsNotNull(update_time), GreaterThanOrEqual(update_time" in plan


def test_shard_filter_is_pushed_to_the_scan(spark, sf_small):
    plan = _plan(extract.run_grid_shard_scan(spark, sf_small))
    assert "In(shard_db" in plan and "In(shard_table" in plan


def test_partition_window_prunes_by_pushed_filter(spark, sf_small):
    plan = _plan(changelog.run_partition_window(spark, sf_small))
    assert "GreaterThan(partition_date,20240210)" in plan


def test_latest_per_key_limits_before_the_shuffle(spark, sf_small):
    plan = _plan(changelog.run_latest_per_key(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_projection_reads_only_needed_columns(spark, sf_small):
    plan = _plan(changelog.run_hex_shard(spark, sf_small))
    assert "ReadSchema: struct<change_id:bigint,md5_id:string>" in plan


def test_profiles_read_each_column_by_itself(spark, sf_small):
    plan = _plan(profile.run_profile_partitions(spark, sf_small))
    assert "ReadSchema: struct<id:string,partition_date:string>" in plan and "Expand" not in plan


@pytest.mark.parametrize("job", [
    changelog.run_current_shards, changelog.run_load_audit, changelog.run_conform_to_target,
    reports.run_record_run_outcomes, reports.run_project_stats, reports.run_enrich_runs,
    exports.run_export_progress, metadata.run_cast_for_target, extract.run_document_scan,
])
def test_no_python_in_read_plans(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
