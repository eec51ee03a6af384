"""Declarative description of each provider feed.

Inside the library every feed uses canonical column names. A ``FeedSpec`` says
which provider header maps to which canonical name, which missing-value markers
are blanked in which column, whether the installer falls back to the contractor,
and how the feed is tagged when published.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The two texts providers use for "no value". The empty text is treated as missing too.
NULL_TEXT = "NULL"
NOT_AVAILABLE = "Not Available"
BOTH_MARKERS = (NULL_TEXT, NOT_AVAILABLE, "")
NA_MARKERS = (NOT_AVAILABLE, "")

# The refrigerants the curve lookup supports, spelled exactly, and the amount
# subtracted from a reading before the lookup (one atmosphere in psi for R410A).
SUPPORTED_REFRIGERANTS = ("R410A", "R22")
REFRIGERANT_OFFSETS = {"R410A": 14.7, "R22": 0.0}

READINGS = ("liquid_pressure", "condenser_temp", "suction_pressure", "evaporator_temp")

# Landing columns that every feed table carries ahead of the provider's own columns.
LANDING_COLUMNS = ("delivery_file", "line_no", "received_at")

# Column order of the published table.
PUBLISHED_COLUMNS = (
    "registration_number", "agency", "city", "zip_code", "installer", "rater", "author", "refrigerant",
    "liquid_pressure", "condenser_temp", "suction_pressure", "evaporator_temp",
    "condenser_desired_temperature", "evaporator_desired_temperature", "data_source",
)


@dataclass(frozen=True)
class FeedSpec:
    name: str                      # 'A' or 'B'
    source_tag: str                # value of data_source in the published table
    headers: dict                  # provider header -> canonical name, in the provider's order
    both_markers: tuple            # columns where 'NULL', 'Not Available' and '' become null
    na_markers: tuple              # columns where only 'Not Available' and '' become null
    value_columns: tuple           # canonical columns of the curated table, in order
    fallback: tuple | None = None  # (column, fallback column) filled when the column is null
    extra_columns: tuple = field(default_factory=tuple)  # carried by the feed, dropped by curation

    @property
    def raw_columns(self) -> tuple:
        """Canonical provider columns as delivered, before curation drops any."""
        return tuple(self.headers.values())

    @property
    def curated_columns(self) -> tuple:
        return ("delivery_file", "line_no") + self.value_columns

    @property
    def enriched_columns(self) -> tuple:
        return self.curated_columns + ("condenser_desired_temperature", "evaporator_desired_temperature",
                                       "data_source")


# Provider A: headers in delivery order; the installer ('Builder') falls back to the contractor.
FEED_A = FeedSpec(
    name="A",
    source_tag="calCERT",
    headers={
        "Registration_full": "registration_number",
        "Buildin Department": "agency",
        "lot City": "city",
        "lot Zip": "zip_code",
        "Builder": "installer",
        "Contractor": "contractor",
        "Rater Company": "rater",
        "Docauthor Company": "author",
        "A07-Refrigerant type": "refrigerant",
        "F05-Liquid Line Pressure": "liquid_pressure",
        "F06-Condenser Saturation Temperature": "condenser_temp",
        "G02-Suction Line Pressure": "suction_pressure",
        "G03-Evaporator Saturation Temperature": "evaporator_temp",
    },
    both_markers=("registration_number", "agency", "city", "zip_code", "installer", "contractor", "rater",
                  "author", "refrigerant"),
    na_markers=READINGS,
    value_columns=("registration_number", "agency", "city", "zip_code", "installer", "rater", "author",
                   "refrigerant") + READINGS,
    fallback=("installer", "contractor"),
)

# Provider B: the text 'NULL' is a real value in its zip code and readings; no fallback.
FEED_B = FeedSpec(
    name="B",
    source_tag="CHEERS",
    headers={
        "RegistrationNumber": "registration_number",
        "EnforcementAgency": "agency",
        "City": "city",
        "ZipCode": "zip_code",
        "AuthorCompany": "author",
        "InstallerCompany": "installer",
        "RaterCompany": "rater",
        "A07": "refrigerant",
        "F05": "liquid_pressure",
        "F06": "condenser_temp",
        "G02": "suction_pressure",
        "G03": "evaporator_temp",
    },
    both_markers=("registration_number", "agency", "city", "author", "installer", "rater", "refrigerant"),
    na_markers=("zip_code",) + READINGS,
    value_columns=("registration_number", "agency", "city", "zip_code", "author", "installer", "rater",
                   "refrigerant") + READINGS,
    extra_columns=("climate_zone", "inspection_date"),
)

# Optional provider B headers that raw delivery files may carry.
FEED_B_OPTIONAL_HEADERS = {
    "ClimateZone": "climate_zone",
    "InspectionDate": "inspection_date",
    "SystemType": "system_type",
}

FEEDS = {"A": FEED_A, "B": FEED_B}
