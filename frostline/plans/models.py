"""Small statistical models over the four readings of current inspections.

Both models are fitted with Spark aggregates (counts, means, covariances per
refrigerant), which combine map-side over any number of rows. The fitted model
is a handful of numbers per refrigerant, at most a few hundred in all, so it is
brought to the driver and applied to every row as built-in column expressions:
scoring stays in the JVM and needs no join.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.feeds import READINGS, SUPPORTED_REFRIGERANTS
from frostline.functions.columns import adjusted_reading, parse_decimal
from frostline.operators.curve import build_curve_index, lookup_temperature
from frostline.plans.curation import TAGGED_COLUMNS, flagged_both
from frostline.sources.tables import read_curve

FEATURES = tuple(f"x_{r}" for r in READINGS)
# Upper 0.1% points of the chi-square distribution with 1 to 4 degrees of freedom:
# a squared Mahalanobis distance beyond them is flagged for review.
CHI_SQUARE_999 = {1: 10.828, 2: 13.816, 3: 16.266, 4: 18.467}
MIN_VARIANCE = 1e-9


def current_with_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = flagged_both(spark, tables_dir).where("is_current").select(*TAGGED_COLUMNS)
    return rows.withColumns({f: parse_decimal(r) for f, r in zip(FEATURES, READINGS)})


# ---------------------------------------------------------------------------
# Refrigerant imputation: Gaussian naive Bayes.
# ---------------------------------------------------------------------------

def fit_naive_bayes(train: DataFrame, label: str = "refrigerant") -> dict:
    """Per class: prior count, and mean and variance of each feature over its present values."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.var_pop(f).alias(f"{f}__var")]
    model = {}
    for row in train.groupBy(label).agg(*aggs).collect():
        model[row[label]] = {"n": row["n"], **{f: (row[f"{f}__mean"], max(row[f"{f}__var"] or 0.0, MIN_VARIANCE))
                                               for f in FEATURES if row[f"{f}__mean"] is not None}}
    return model


def _log_likelihood(model: dict, cls: str) -> Column:
    params = model[cls]
    total = sum(m["n"] for m in model.values())
    score = F.lit(math.log(params["n"] / total))
    for f in FEATURES:
        if f not in params:
            continue
        mean, var = params[f]
        term = -((F.col(f) - F.lit(mean)) ** 2) / F.lit(2 * var) - F.lit(0.5 * math.log(2 * math.pi * var))
        score = score + F.coalesce(term, F.lit(0.0))
    return score


def predict_naive_bayes(rows: DataFrame, model: dict) -> DataFrame:
    """Add predicted_refrigerant and its posterior probability."""
    classes = sorted(model)
    scores = {c: _log_likelihood(model, c) for c in classes}
    rows = rows.withColumns({f"__ll_{i}": scores[c] for i, c in enumerate(classes)})
    lls = [F.col(f"__ll_{i}") for i in range(len(classes))]
    best = F.greatest(*lls)
    evidence = sum((F.exp(ll - best) for ll in lls), F.lit(0.0))
    predicted = F.lit(classes[-1])
    for i in range(len(classes) - 2, -1, -1):
        predicted = F.when(lls[i] == best, F.lit(classes[i])).otherwise(predicted)
    return (rows.withColumns({"predicted_refrigerant": predicted, "probability": F.lit(1.0) / evidence})
            .drop(*[f"__ll_{i}" for i in range(len(classes))]))


def refrigerant_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For current rows with no refrigerant: the refrigerant their readings point to
    (R410A or R22) with its probability, and the expected temperatures that the
    prediction implies, so the rows can be reviewed and enriched."""
    rows = current_with_features(spark, tables_dir)
    model = fit_naive_bayes(rows.where(F.col("refrigerant").isin(*SUPPORTED_REFRIGERANTS)))
    missing = predict_naive_bayes(rows.where(F.col("refrigerant").isNull()), model)
    index = build_curve_index(read_curve(spark, tables_dir))
    missing = missing.withColumns({
        "__liquid": adjusted_reading("liquid_pressure", "predicted_refrigerant"),
        "__suction": adjusted_reading("suction_pressure", "predicted_refrigerant")})
    missing = lookup_temperature(missing, "__liquid", index, "condenser_desired_temperature")
    missing = lookup_temperature(missing, "__suction", index, "evaporator_desired_temperature")
    return missing.select("feed", "delivery_file", "line_no", "registration_number", "predicted_refrigerant",
                          "probability", "condenser_desired_temperature", "evaporator_desired_temperature")


# ---------------------------------------------------------------------------
# Reading anomaly scores: Mahalanobis distance per refrigerant.
# ---------------------------------------------------------------------------

def refrigerant_group(c: str = "refrigerant") -> Column:
    """R410A and R22 as themselves; every other or missing refrigerant as 'other'."""
    return F.when(F.col(c).isin(*SUPPORTED_REFRIGERANTS), F.col(c)).otherwise(F.lit("other"))


def fit_gaussian(rows: DataFrame, group: str = "group") -> dict:
    """Per group: means and the covariance matrix of the four readings.

    Means and variances use each feature's present values; covariances use the
    rows where both features are present."""
    aggs = [F.avg(f).alias(f"m_{i}") for i, f in enumerate(FEATURES)]
    for i, j in combinations(range(len(FEATURES)), 2):
        aggs.append(F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c_{i}_{j}"))
    aggs += [F.var_pop(f).alias(f"c_{i}_{i}") for i, f in enumerate(FEATURES)]
    model = {}
    for row in rows.groupBy(group).agg(*aggs).collect():
        k = len(FEATURES)
        mean = np.array([row[f"m_{i}"] if row[f"m_{i}"] is not None else 0.0 for i in range(k)])
        cov = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                v = row[f"c_{i}_{j}"]
                cov[i, j] = cov[j, i] = v if v is not None else 0.0
        cov += np.eye(k) * MIN_VARIANCE
        model[row[group]] = (mean, cov)
    return model


def _squared_distance(mean: np.ndarray, cov: np.ndarray) -> Column:
    """Squared Mahalanobis distance over the readings present in each row: the
    marginal covariance of the present readings, one inverse per pattern of presence."""
    k = len(FEATURES)
    present = [F.col(f).isNotNull() for f in FEATURES]
    pattern = sum((F.when(present[i], F.lit(1 << i)).otherwise(F.lit(0)) for i in range(k)), F.lit(0))
    expr = F.lit(None).cast("double")
    for mask in range(1, 1 << k):
        idx = [i for i in range(k) if mask >> i & 1]
        inverse = np.linalg.pinv(cov[np.ix_(idx, idx)])
        diffs = [F.col(FEATURES[i]) - F.lit(float(mean[i])) for i in idx]
        quad = sum((diffs[a] * diffs[b] * F.lit(float(inverse[a, b])) for a in range(len(idx))
                    for b in range(len(idx))), F.lit(0.0))
        expr = F.when(pattern == mask, quad).otherwise(expr)
    return expr


def reading_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each current inspection by how unusual its four readings are together:
    the Mahalanobis distance from its refrigerant group's centre, over the readings
    it has. Rows beyond the chi-square 99.9% point are marked suspicious."""
    rows = current_with_features(spark, tables_dir).withColumn("group", refrigerant_group())
    model = fit_gaussian(rows)
    d2 = None
    for group, (mean, cov) in model.items():
        d2 = (F.when(F.col("group") == group, _squared_distance(mean, cov)) if d2 is None
              else d2.when(F.col("group") == group, _squared_distance(mean, cov)))
    n = sum((F.col(f).isNotNull().cast("int") for f in FEATURES), F.lit(0))
    cut = F.element_at(F.create_map(*[x for k, v in CHI_SQUARE_999.items() for x in (F.lit(k), F.lit(v))]), n)
    scored = rows.withColumns({"n_readings": n, "__d2": F.when(n > 0, F.greatest(d2, F.lit(0.0)))})
    return scored.select(
        "feed", "delivery_file", "line_no", "registration_number", "refrigerant", "n_readings",
        F.sqrt("__d2").alias("anomaly_score"),
        F.coalesce(F.col("__d2") > cut, F.lit(False)).alias("suspicious"))
