"""Physical plans keep the properties the design relies on at scale."""

from __future__ import annotations

from frostline.feeds import FEED_A
from frostline.plans import curation, enrichment
from frostline.sources.tables import read_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_published_plan_stays_in_the_jvm_and_broadcasts_the_curve(spark, sf001):
    plan = _plan(enrichment.published(spark, sf001))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") >= 4
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_family_maximum_is_a_hash_aggregate_over_one_column(spark, sf001):
    flagged = curation.flag_feed(read_feed(spark, sf001, FEED_A), FEED_A)
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    assert "ReadSchema: struct<registration_number:string>" in plan


def test_projection_and_landing_filter_reach_the_scan(spark, sf001):
    plan = _plan(curation.read_normalised(spark, sf001, FEED_A).select("zip_code"))
    assert "ReadSchema: struct<zip_code:string>" in plan
    plan = _plan(curation.current_rows_as_of(spark, sf001))
    assert "LessThanOrEqual(received_at," in plan
