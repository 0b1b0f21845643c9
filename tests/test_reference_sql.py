import pytest

from marketlane.plans import bars, features, ingest, market, reference_sql, reference_sql_names, ticks
from tests.helpers import assert_frames_match, collect, duck

MODULES = [features, bars, ticks, ingest, market]


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, sf001, name):
    want = duck(sf001, reference_sql(name))
    got = collect(job(name)(spark, sf001))
    assert_frames_match(got, want, key=list(want.columns))
