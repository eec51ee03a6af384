"""Curve queries and per-reading lookup audits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from frostline.operators.monotone import monotone_fit, pool
from frostline.plans import curve_audit, enrichment, repaired_curve
from frostline.plans.sql_fragments import KNOTS_CTE, published_ctes
from helpers import assert_same_bag, duck

CASES = [
    (curve_audit.curve_knots, curve_audit.CURVE_KNOTS_SQL),
    (curve_audit.curve_validation, curve_audit.CURVE_VALIDATION_SQL),
    (curve_audit.asof_floor_knots, curve_audit.ASOF_FLOOR_KNOTS_SQL),
    (curve_audit.asof_ceiling_knots, curve_audit.ASOF_CEILING_KNOTS_SQL),
    (curve_audit.bracket_rows, curve_audit.BRACKET_ROWS_SQL),
    (curve_audit.out_of_range_readings, curve_audit.OUT_OF_RANGE_READINGS_SQL),
    (curve_audit.curve_hit_profile, curve_audit.CURVE_HIT_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_expected_sql(spark, data_root, query, sql, scale):
    tables = f"{data_root}/{scale}"
    assert_same_bag(query(spark, tables), duck(sql, tables))


def test_bracket_mean_equals_enriched_temperature(spark, sf001):
    rows = curve_audit.bracket_rows(spark, sf001).groupBy("feed", "delivery_file", "line_no", "reading") \
        .avg("temp").toPandas()
    enriched = enrichment.published(spark, sf001)
    assert rows["avg(temp)"].notna().all()
    temps = enriched.select("condenser_desired_temperature", "evaporator_desired_temperature").toPandas()
    assert set(np.round(rows["avg(temp)"], 6)) <= set(np.round(pd.concat(
        [temps.iloc[:, 0], temps.iloc[:, 1]]).dropna(), 6))


def _isotonic_brute_force(means, weights):
    """fitted(i) = max over j <= i of min over k >= i of the weighted mean of j..k."""
    n = len(means)
    out = []
    for i in range(n):
        best = -np.inf
        for j in range(i + 1):
            worst = np.inf
            for k in range(i, n):
                w = weights[j:k + 1]
                worst = min(worst, float(np.dot(means[j:k + 1], w) / w.sum()))
            best = max(best, worst)
        out.append(best)
    return np.array(out)


def test_pooling_matches_brute_force():
    rng = np.random.default_rng(7)
    for _ in range(20):
        n = int(rng.integers(1, 12))
        x, weights, means = rng.permutation(n).astype(float), rng.integers(1, 4, n).astype(float), rng.normal(0, 3, n).round(1)
        blocks = pool(pd.DataFrame({"first": x, "last": x, "weight": weights, "mean": means, "range": 0}))
        order = np.argsort(x)
        fitted = [blocks.loc[(blocks["first"] <= v) & (v <= blocks["last"]), "mean"].item() for v in np.sort(x)]
        assert np.allclose(fitted, _isotonic_brute_force(means[order], weights[order]))


@pytest.mark.parametrize("shape", ["mixed", "falling", "rising"])
def test_fit_in_ranges_matches_brute_force(spark, shape):
    rng = np.random.default_rng(3)
    means = {"mixed": rng.normal(0, 3, 60) + np.arange(60) / 8, "falling": -np.arange(60.0), "rising": np.arange(60.0)}[shape]
    weights = rng.integers(1, 4, 60)
    rows = spark.createDataFrame([(float(i), float(m), int(w), "z") for i, (m, w) in enumerate(zip(means, weights))], "x double, y double, w long, mean string")
    got = monotone_fit(rows, "x", "y", "w", "fit", range_rows=7).orderBy("x").toPandas()
    assert list(got.columns) == ["x", "y", "w", "mean", "fit"] and len(got) == 60
    assert np.allclose(got["fit"], _isotonic_brute_force(means, weights.astype(float)))


def test_curve_monotone_fit_laws(spark, odd):
    fit = curve_audit.curve_monotone_fit(spark, odd).toPandas().sort_values("knot")
    knots = curve_audit.curve_knots(spark, odd).toPandas()
    assert len(fit) == len(knots)
    assert (np.diff(fit["fitted_temp"].to_numpy()) >= -1e-9).all()
    assert np.isclose((fit["fitted_temp"] * fit["n_rows"]).sum(), (fit["mean_temp"] * fit["n_rows"]).sum())


def test_inspections_that_a_repaired_curve_changes(spark, sf001):
    fit = curve_audit.curve_monotone_fit(spark, sf001).toPandas()
    fitted = ", ".join(f"({k!r}, {f * n!r}, {n})" for k, n, f in zip(fit["knot"], fit["n_rows"], fit["fitted_temp"]))
    repaired = f"knots AS (SELECT CAST(x AS DOUBLE) AS x, CAST(s AS DOUBLE) AS s, n FROM (VALUES {fitted}) v(x, s, n)), ends AS (SELECT min(x) AS lo, max(x) AS hi FROM knots)"
    columns = "data_source, delivery_file, line_no, registration_number, condenser_desired_temperature AS c, evaporator_desired_temperature AS e"
    select = f"SELECT {columns} FROM (SELECT {columns.replace(' AS c', '').replace(' AS e', '')} FROM enr_a UNION ALL SELECT {columns.replace(' AS c', '').replace(' AS e', '')} FROM enr_b) ORDER BY 1, 2, 3, 4"
    old, new = duck(f"WITH {published_ctes()} {select}", sf001), duck(f"WITH {published_ctes().replace(KNOTS_CTE, repaired)} {select}", sf001)
    changed = ((old["c"] - new["c"]).abs() > 1e-6) | ((old["e"] - new["e"]).abs() > 1e-6)
    expected = pd.DataFrame({**{c: old[c] for c in ("data_source", "delivery_file", "line_no", "registration_number")},
                             "old_condenser_temperature": old["c"], "new_condenser_temperature": new["c"],
                             "old_evaporator_temperature": old["e"], "new_evaporator_temperature": new["e"]})[changed]
    assert assert_same_bag(repaired_curve.republish_on_repaired_curve(spark, sf001), expected)
