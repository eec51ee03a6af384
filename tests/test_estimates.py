"""Estimates within their stated allowances, exact answers against expected-result SQL."""

from __future__ import annotations

import numpy as np
import pytest

from frostline.plans import estimates
from helpers import assert_same_bag, duck

EXACT = [
    (estimates.heavy_hitter_installers, estimates.HEAVY_HITTER_INSTALLERS_SQL),
    (estimates.approx_cross_feed_overlap, estimates.APPROX_CROSS_FEED_OVERLAP_SQL),
    (estimates.measured_temperature_fit, estimates.MEASURED_TEMPERATURE_FIT_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_expected_sql(spark, data_root, query, sql, scale):
    tables = f"{data_root}/{scale}"
    assert_same_bag(query(spark, tables), duck(sql, tables), digits=5)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_stems_within_allowance(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = estimates.approx_distinct_stems_by_agency(spark, tables).toPandas()
    exact = duck(estimates.EXACT_DISTINCT_STEMS_BY_AGENCY_SQL, tables)
    merged = got.merge(exact, on="agency", how="outer", suffixes=("", "_exact"))
    assert len(merged) == len(got) == len(exact)
    for est, true in zip(merged["est_stems"], merged["est_stems_exact"]):
        assert abs(est - true) <= (10 if true < 200 else 0.05 * true)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reading_quantiles_within_rank_allowance(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = estimates.approx_reading_quantiles(spark, tables).toPandas()
    values = duck(estimates.READING_VALUES_SQL, tables).dropna()
    for row in got.itertuples():
        xs = np.sort(values[(values.feed == row.feed) & (values.refrigerant == row.refrigerant)]["x"].to_numpy())
        n = len(xs)
        assert row.n_values == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.nonzero(xs == v)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1
