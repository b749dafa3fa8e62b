"""Every job that states its result in SQL matches that SQL, on the sample
tables and on the small tables with NULLs, repeated rows and repeated keys.
Top-1 jobs rank tied versions by their remaining columns, so they match
exactly even where tied versions are not identical rows."""

import pytest

from tidewater.plans import causes, changelog, deliveries, exports, extract, feeds, history, layout, metadata, profile, reports, schedule

from .sqlcheck import assert_same, connect

MODULES = [causes, changelog, deliveries, exports, extract, feeds, history, layout, metadata, profile, reports, schedule]


def _pairs():
    for module in MODULES:
        for name in dir(module):
            if not name.endswith("_SQL"):
                continue
            job = getattr(module, "run_" + name[:-4].lower(), None)
            if job is not None:
                yield pytest.param(job, getattr(module, name), id=name[:-4].lower())


@pytest.mark.parametrize("job,sql", list(_pairs()))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder, sf_small, odd_dir):
    path = sf_small if folder == "sf0.01" else odd_dir
    assert_same(job(spark, path), sql, connect(path))
