"""A family holding a third of all rows is spread over many tasks, with unchanged results."""

from __future__ import annotations

from pyspark.sql import functions as F

from frostline.operators import late_arrivals, revisions
from frostline.plans import curation
from frostline.functions.columns import key_revision, key_stem
from helpers import rows_of


def _skewed(spark, n=30_000, hot_share=3):
    # Made-up keys: every third row belongs to one family, revisions A to H; the rest are singletons.
    ids = spark.range(n)
    key = F.when(F.col("id") % hot_share == 0,
                 F.concat(F.lit("HOT"), F.substring(F.lit("ABCDEFGH"), (F.col("id") % 8 + 1).cast("int"), 1))
                 ).otherwise(F.concat(F.lit("K"), F.col("id").cast("string"), F.lit("A")))
    return ids.select(key.alias("registration_number"), F.col("id").alias("line_no"))


def test_hot_family_is_spread_and_flags_are_unchanged(spark):
    rows = _skewed(spark)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        split = revisions.flag_current(rows, hot_rows=1_000)
        per_task = split.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        plain = revisions.flag_current(rows, hot_rows=10 ** 9)
        per_task_plain = plain.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        a, b = split.toPandas(), plain.toPandas()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert rows_of(a, a.columns) == rows_of(b, b.columns)
    assert a[a.is_current]["registration_number"].unique().tolist() == ["HOTH"] or \
        set(a[a.is_current]["registration_number"]) >= {"HOTH"}
    # Without splitting, one task holds the whole hot family (10,000 rows) plus its share of the rest.
    assert per_task_plain >= 10_000
    assert per_task < 0.6 * per_task_plain


def test_late_rows_do_not_depend_on_the_split(spark, odd):
    parts = []
    for spec in (curation.FEED_A, curation.FEED_B):
        rows = curation.read_normalised(spark, odd, spec).where(F.col("registration_number").isNotNull())
        parts.append(rows.select(F.lit(spec.name).alias("feed"), "delivery_file", "line_no", "registration_number",
                                 "received_at", key_stem("registration_number").alias("stem"),
                                 key_revision("registration_number").alias("revision")))
    keyed = parts[0].unionByName(parts[1])
    landings = late_arrivals.first_landings(keyed)
    a = late_arrivals.late_rows(keyed, landings).toPandas()
    b = late_arrivals.late_rows(keyed, landings, hot_rows=20).toPandas()
    assert len(a) > 0 and rows_of(a, a.columns) == rows_of(b, b.columns)
