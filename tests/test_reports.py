"""Reports against expected-result SQL, plus the laws of the random audit sample."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from frostline.plans import enrichment, reports
from helpers import assert_same_bag, duck, rows_of

CASES = [
    (reports.unparseable_readings, reports.UNPARSEABLE_READINGS_SQL),
    (reports.marker_profile, reports.MARKER_PROFILE_SQL),
    (reports.key_anomalies, reports.KEY_ANOMALIES_SQL),
    (reports.zip_code_anomalies, reports.ZIP_CODE_ANOMALIES_SQL),
    (reports.refrigerant_spelling_variants, reports.REFRIGERANT_SPELLING_VARIANTS_SQL),
    (reports.company_name_variants, reports.COMPANY_NAME_VARIANTS_SQL),
    (reports.family_conflicts, reports.FAMILY_CONFLICTS_SQL),
    (reports.repeated_landings, reports.REPEATED_LANDINGS_SQL),
    (reports.delivery_reconciliation, reports.DELIVERY_RECONCILIATION_SQL),
    (reports.run_reconciliation, reports.RUN_RECONCILIATION_SQL),
    (reports.rater_superseded_rate, reports.RATER_SUPERSEDED_RATE_SQL),
    (reports.unsupported_refrigerant_rows, reports.UNSUPPORTED_REFRIGERANT_ROWS_SQL),
    (reports.refrigerant_mix_by_agency, reports.REFRIGERANT_MIX_BY_AGENCY_SQL),
    (reports.agency_city_rollup, reports.AGENCY_CITY_ROLLUP_SQL),
    (reports.top_installers_per_agency, reports.TOP_INSTALLERS_PER_AGENCY_SQL),
    (reports.repeated_key_pressure_groups, reports.REPEATED_KEY_PRESSURE_GROUPS_SQL),
    (reports.temperature_deviation, reports.TEMPERATURE_DEVIATION_SQL),
    (reports.installer_deviation_summary, reports.INSTALLER_DEVIATION_SUMMARY_SQL),
    (reports.cross_feed_registrations, reports.CROSS_FEED_REGISTRATIONS_SQL),
    (reports.climate_zone_deviation, reports.CLIMATE_ZONE_DEVIATION_SQL),
    (reports.inspection_to_landing_lag, reports.INSPECTION_TO_LANDING_LAG_SQL),
    (reports.revision_latency, reports.REVISION_LATENCY_SQL),
    (reports.monthly_new_registrations, reports.MONTHLY_NEW_REGISTRATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_expected_sql(spark, data_root, query, sql, scale):
    tables = f"{data_root}/{scale}"
    assert_same_bag(query(spark, tables), duck(sql, tables))


def test_audit_sample_laws(spark, odd):
    sample = reports.audit_sample(spark, odd).toPandas()
    published = enrichment.published(spark, odd).toPandas()
    per_agency = Counter(published["agency"].where(published["agency"].notna(), None))
    got = Counter(sample["agency"].where(sample["agency"].notna(), None))
    assert got == {a: math.ceil(n / 100) for a, n in per_agency.items()}
    assert not rows_of(sample, sample.columns) - rows_of(published, published.columns)
    again = reports.audit_sample(spark, odd).toPandas()
    assert rows_of(again, again.columns) == rows_of(sample, sample.columns)
    other = reports.audit_sample(spark, odd, seed=99).toPandas()
    assert rows_of(other, other.columns) != rows_of(sample, sample.columns)
