import pytest

from pyspark.sql import functions as F

from frostline.plans import refrigerant_curves, submissions
from helpers import assert_same_bag, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivery_file_latency(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_bag(submissions.delivery_file_latency(spark, tables), duck(submissions.DELIVERY_FILE_LATENCY_SQL, tables))


def test_rater_workload(spark, sf01):
    assert_same_bag(submissions.rater_workload(spark, sf01), duck(submissions.RATER_WORKLOAD_SQL, sf01))


def test_revision_changes(spark, sf01):
    got = submissions.revision_changes(spark, sf01).withColumn("changed_columns", F.array_join("changed_columns", ","))
    assert_same_bag(got, duck(submissions.REVISION_CHANGES_SQL, sf01))


def test_curve_per_refrigerant(spark, sf001):
    assert_same_bag(refrigerant_curves.curve_per_refrigerant(spark, sf001), duck(refrigerant_curves.CURVE_PER_REFRIGERANT_SQL, sf001))
