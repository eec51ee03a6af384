"""The insults and the words around them are made up for the test."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from frostline.llm.toxicity import ChainField, ToxicityModel, _families, _word_sets, fit, scored_documents, toxicity
from frostline.llm.word_arrays import word_slices

INSULTS = ["zorgface", "blunkhead", "grotfink"]


def made_up(n, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("aeioulnst", k=rng.randint(2, 6))) for _ in range(rng.randint(5, 80))]
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "s", "!"]))
        rows.append((i, " ".join(words)))
    return rows


def test_marginals_equal_the_sum_over_all_taggings():
    texts = ["aa bb cc dd", "", "ee", "bb aa"]
    _, _, words = next(word_slices(pa.array(texts)))
    rng = np.random.default_rng(1)
    model = ChainField(rng.normal(0, 1, 1 << 18), 0.3, -0.4, np.array([[0.2, -0.5], [0.1, 0.9]]))
    from frostline.llm.toxicity import word_features
    scores = model.bias + model.weights[word_features(words)[1]].sum(1)
    want = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        total, toxic = 0, np.zeros(b - a)
        for tags in itertools.product((0, 1), repeat=b - a):
            weight = np.exp(sum(s for s, t in zip(scores[a:b], tags) if t) + (model.start if tags and tags[0] else 0)
                            + sum(model.moves[x, y] for x, y in itertools.pairwise(tags)))
            total, toxic = total + weight, toxic + weight * np.array(tags)
        want += list(toxic / total)
    assert np.allclose(model.marginals(words), want)


def test_long_texts_do_not_depend_on_how_they_are_cut():
    rng = np.random.default_rng(2)
    model = ChainField(rng.normal(0, 1, 1 << 18), 0.0, 0.0, np.array([[1.0, -1.0], [-1.0, 1.0]]))
    text = " ".join(f"w{i * i % 97}" for i in range(3000))
    _, _, alone = next(word_slices(pa.array([text])))
    _, _, behind = next(word_slices(pa.array(["x y z " * 31, text])))
    assert np.allclose(model.marginals(alone), model.marginals(behind)[93:], atol=1e-9)


def test_only_near_copies_are_left_out_of_the_sample():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("aeioulnst", k=7))
    texts = [" ".join(f"{word()} {word()} it is as it was" for _ in range(8)) for _ in range(300)]
    copies = [f"{text} {word()}" for text in texts[:20]]
    n = len(texts + copies)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(n)), "label": [0] * n, "text": texts + copies, "teaches": [False] * n})
    least = np.array([row for part in _word_sets([batch]) for row in part["least"].to_pylist()])
    assert _families(least).tolist() == list(range(300))


@pytest.fixture(scope="module")
def learned(spark):
    rows = made_up(600)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows if i % 3] + [(9999, 1), (1, None)], "doc_id long, label int")
    return rows, fit(frame, labels)


def test_held_out_documents_and_spans(documents, learned):
    rows, model = learned
    odd = [(1000, None), (1001, ""), (1002, "né ZorgFace, blunkhead zorgface"), (1003, "la " * 100_000), (None, "so")]
    got = {r.doc_id: r for r in toxicity(documents(rows + odd, {"score": "1", "spans": "2"}), model).collect()}
    assert len(got) == len(rows) + len(odd)
    held = [i for i, _ in rows if i % 3 == 0]
    assert sum((got[i].score >= 0.5) == (i % 4 == 0) for i in held) >= 0.95 * len(held)
    assert got[1002].score >= 0.5 and [(s.start, s.end) for s in got[1002].spans] == [(3, 31)]
    assert all(got[i].score < 0.5 and not got[i].spans for i in (1000, 1001, 1003, None))


def test_without_labels_or_documents(spark, documents, learned):
    none = spark.createDataFrame([], "doc_id long, label int")
    assert fit(documents([(1, "a")]), none) is None
    both = spark.createDataFrame([(8, 1), (9, 0)], "doc_id long, label int")
    assert fit(documents([]), both) is None and fit(documents([(1, "a")]), both) is None
    assert [(r.score, r.spans) for r in toxicity(documents([(1, "a")]), None).collect()] == [(0.0, [])]
    assert isinstance(learned[1], ToxicityModel) and toxicity(documents([]), learned[1]).count() == 0


def test_held_out_rows_of_the_table(spark, sf01):
    scores = scored_documents(spark, sf01)
    assert scores.count() == spark.read.parquet(f"{sf01}/documents.parquet").count()
    rows = scores.where("held_out").join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.9 * len(rows)
