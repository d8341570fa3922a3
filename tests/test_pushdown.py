"""Filters reach the Parquet scan before copies are removed."""

from __future__ import annotations

import pytest

from wayline.plans import bikes, tags


@pytest.mark.parametrize("job, pushed", [
    (bikes.long_bike_trips_job, "GreaterThan(duration,10800)"),
    (tags.posts_in_period_job, "GreaterThanOrEqual(creation_date,"),
    (tags.top_languages_per_year_job, "GreaterThanOrEqual(creation_date,"),
])
def test_filter_reaches_the_scan(spark, sf_small, job, pushed):
    plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert pushed in plan.partition("PushedFilters")[2]
