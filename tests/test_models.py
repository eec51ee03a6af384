"""Refrigerant imputation by held-out accuracy; anomaly scores against NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from frostline.feeds import SUPPORTED_REFRIGERANTS
from frostline.plans import models


def test_imputation_held_out_accuracy(spark, sf01):
    rows = models.current_with_features(spark, sf01).where(F.col("refrigerant").isin(*SUPPORTED_REFRIGERANTS))
    fold = F.pmod(F.xxhash64("delivery_file", "line_no"), F.lit(5))
    model = models.fit_naive_bayes(rows.where(fold != 0))
    held_out = models.predict_naive_bayes(rows.where(fold == 0), model)
    stats = held_out.agg(F.avg((F.col("predicted_refrigerant") == F.col("refrigerant")).cast("double")),
                         F.count(F.lit(1))).first()
    majority = rows.groupBy("refrigerant").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert stats[1] > 100
    assert stats[0] >= 0.9 and stats[0] > majority


def test_imputation_output(spark, odd):
    out = models.refrigerant_imputation(spark, odd).toPandas()
    assert len(out) > 0
    assert set(out["predicted_refrigerant"]) <= set(SUPPORTED_REFRIGERANTS)
    assert ((out["probability"] >= 0.5) & (out["probability"] <= 1.0)).all()


def test_anomaly_scores_match_numpy(spark, odd):
    rows = models.current_with_features(spark, odd).withColumn("group", models.refrigerant_group())
    model = models.fit_gaussian(rows)
    scored = models.reading_anomaly_scores(spark, odd).toPandas()
    features = rows.select("feed", "delivery_file", "line_no", "group", *models.FEATURES).toPandas()
    merged = scored.merge(features.drop_duplicates(["feed", "delivery_file", "line_no"]),
                          on=["feed", "delivery_file", "line_no"])
    assert len(scored) == rows.count()
    for row in merged.head(400).itertuples(index=False):
        x = np.array([getattr(row, f) for f in models.FEATURES], dtype=float)
        present = ~np.isnan(x)
        mean, cov = model[row.group]
        if not present.any():
            assert row.anomaly_score != row.anomaly_score or row.anomaly_score is None
            continue
        d = x[present] - mean[present]
        expected = float(np.sqrt(max(d @ np.linalg.pinv(cov[np.ix_(present, present)]) @ d, 0.0)))
        assert np.isclose(row.anomaly_score, expected, rtol=1e-6, atol=1e-6)
    assert scored["suspicious"].mean() < 0.2
