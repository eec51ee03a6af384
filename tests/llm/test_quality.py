import random

import numpy as np
import pyarrow as pa

from frostline.llm.quality import STATISTICS, isotonic, quality_scores, scored_documents, text_statistics
from frostline.llm.word_arrays import word_slices


def statistics(texts):
    return np.vstack([text_statistics(words) for _, _, words in word_slices(pa.array(texts, pa.string()), 30)])


def test_statistics_describe_each_text_by_itself():
    texts = ["AB ab!! 12\nx. é", "", None, "a b a b a b", "same same same", "\n \n"]
    together = statistics(texts)
    assert np.array_equal(together, np.vstack([statistics([t]) for t in texts]))
    first = dict(zip(STATISTICS, together[0]))
    assert first["words"] == np.log1p(5) and first["bytes"] == np.log1p(16)
    assert first["upper case"] == 2 / 16 and first["signs after signs"] == 1 / 16 and first["sentence ends"] == 3 / 5
    assert dict(zip(STATISTICS, together[4]))["word equals last one"] == 2 / 3
    assert dict(zip(STATISTICS, together[3]))["different word pairs"] == 3 / 6
    assert np.isfinite(together).all()


def test_isotonic_pools_what_falls():
    x, y = isotonic(np.array([1.0, 2, 3, 4]), np.array([0.0, 1, 0, 1]), np.array([1.0, 1, 3, 1]))
    assert list(y) == [0, 0.25, 1] and list(x) == [1, 2.75, 4]


def test_held_out_accuracy_on_made_up_texts(spark, documents):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 9)))  # noise words, made up for the test
    good = [" ".join(word() for _ in range(rng.randint(5, 60))) + "." for _ in range(300)]
    bad = [(word() + " ") * rng.randint(5, 60) for _ in range(150)] + [word().upper() + "!!! " for _ in range(150)]
    rows = [(i, t) for i, t in enumerate(good + bad)] + [(900, None), (901, ""), (902, "x" * 300_000), (None, "no id")]
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(600) if i % 3] + [(902, None), (5000, 1)], "doc_id long, label int")
    got = {r.doc_id: r.score for r in quality_scores(documents(rows, {"label": "1", "fold": "2"}), labels).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= 0.5) == (i < 300) for i in range(0, 600, 3)]
    assert sum(right) >= 0.95 * len(right)


def test_without_labels_or_documents(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert [r.score for r in quality_scores(documents([(1, "a"), (2, None)]), labels).collect()] == [0.5, 0.5]
    assert quality_scores(documents([]), labels).count() == 0


def test_held_out_rows_of_the_table(spark, sf01):
    scores = scored_documents(spark, sf01)
    assert scores.count() == spark.read.parquet(f"{sf01}/documents.parquet").count()
    rows = scores.where("held_out").join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.9 * len(rows)
