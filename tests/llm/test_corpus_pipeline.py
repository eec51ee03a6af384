import re
from collections import Counter

import pytest

import corpus_pipeline
from frostline.llm.corpus import written


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_stage_works_on_what_the_last_one_kept(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = rows.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = written(stage(spark, rows, tables), "test-stage")
        assert rows.columns == columns
        kept[name] = [tuple(r) for r in rows.collect()]
    body = lambda text: re.sub(r"[\x20\x09-\x0d]", "", text or "")
    tokens = corpus_pipeline.STAGES[-1][1](spark, rows, tables).collect()

    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    clean = [i for i, toxic in labels.items() if toxic == 0]
    left = {r[0] for r in kept["toxicity"]}
    assert len(left & set(clean)) >= 0.98 * len(clean)
    assert len(left & {i for i, toxic in labels.items() if toxic == 1}) < 0.5 * (len(labels) - len(clean))
    assert Counter(body(r[1]) for r in kept["exact dedup"]) == Counter({body(r[1]) for r in kept["toxicity"]})
    assert set(kept["near dedup"]) < set(kept["exact dedup"])
    assert set(kept["mixing"]) <= set(kept["near dedup"]) and max(Counter(kept["mixing"]).values()) <= 3
    assert Counter(t.doc_id for t in tokens) == Counter(r[0] for r in kept["mixing"])


def test_whole_run(spark, sf001):
    assert corpus_pipeline.run(spark, sf001).count() > 0
