"""Plan shape: one parse per body, map-side top-k limits, pushed-down filters, no Python UDFs."""

from __future__ import annotations

from isobar.operators.flatten import rejected_rows
from isobar.plans import common, feed, reads, series
from isobar.schemas import HOURLY
from tests.conftest import folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def merged_hours(spark, path):
    return common.upserted(spark, path, HOURLY)


def rejects(spark, path):
    return rejected_rows(common.records(spark, path))


def test_each_body_parsed_once(spark):
    for job in (merged_hours, feed.current_rows, rejects, reads.hourly_earliest_per_location):
        plan = _plan(job(spark, folder("sf0.001")))
        assert plan.count("concat([,") == plan.count("Generate explode(array(from_json") == 1
        # The second reading, of bodies that lost an element, is behind a generator and a condition.
        rest = [line for line in plan.splitlines() if "from_json" in line and "concat([," not in line]
        assert len(rest) == 1 and "Generate explode(array(CASE WHEN" in rest[0]


def test_latest_and_top_k_limit_before_the_shuffle(spark):
    for job in (series.hourly_latest_by_key, reads.current_latest_per_location, reads.hourly_earliest_100):
        df = job(spark, folder("sf0.001"))
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "WindowGroupLimit" in plan


def test_no_python_in_core_jobs(spark):
    for job in (merged_hours, rejects, feed.rows_per_message, reads.hourly_since):
        plan = _plan(job(spark, folder("sf0.001")))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_read_filter_reaches_stored_scan(spark):
    plan = _plan(reads.hourly_since(spark, folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
