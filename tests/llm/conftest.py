import pytest

from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, source) rows."""
    def build(rows, extra: dict | None = None) -> DataFrame:
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", None if r[1] is None else len(r[1])) for r in rows]
        frame = spark.createDataFrame(full, DOCUMENT_SCHEMA)
        for name, value in (extra or {}).items():
            frame = frame.selectExpr("*", f"{value} as `{name}`")
        return frame
    return build
