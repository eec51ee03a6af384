import random
import re

import numpy as np
import pytest

from frostline.llm import near_dedup
from frostline.llm.near_dedup import drop_near_copies, grouped_documents, near_duplicate_groups


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < size:
        return {tuple(words)}
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, size):
    """Compares every pair of documents."""
    sets = [(i, shingles(t, size)) for i, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and min(len(x), len(y)) >= 0.8 * max(len(x), len(y)) and 100 * len(x & y) >= 80 * len(x | y):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    first = {}
    for g, (i, _) in zip(group, rows):
        first[g] = min(i, first.get(g, i))
    return sorted((i, len(s), first[g], i == first[g]) for g, (i, s) in zip(group, sets))


def made_up(seed=4):
    """Families of copies with more and more words changed, made up for the test."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    texts = []
    for family in range(25):
        text = [word() for _ in range(rng.randint(20, 120))]
        for copy in range(rng.randint(1, 9)):
            texts.append(" ".join(text))
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = word()
    texts += [None, "", " \n", "one", "One", "two words", "TWO  words", "x y " * 50_000, texts[0].upper(), texts[0]]
    rng.shuffle(texts)
    return [(i * 3 % 1009, t) for i, t in enumerate(texts)]


def result(frame):
    return sorted(tuple(r) for r in frame.collect())


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_brute_force(documents, size):
    rows = made_up()
    assert result(near_duplicate_groups(documents(rows, {"set_id": "1", "cluster": "2"}), size)) == brute_force(rows, size)


def test_large_nodes_and_clusters_are_cut_without_losing_links(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 7)
    monkeypatch.setattr(near_dedup.similar_sets, "__defaults__", (near_dedup.TREES, 10))
    monkeypatch.setattr(near_dedup, "FIRST_NODES", 3)
    rows = made_up(5)
    base = [f"w{i}" for i in range(60)]
    rows += [(2000 + i, " ".join(base[:i] + ["new"] + base[i + 1:])) for i in range(60)]
    assert result(near_duplicate_groups(documents(rows), 2)) == brute_force(rows, 2)


@pytest.mark.parametrize("hot_node", [64, 100_000])
def test_small_families_are_found_in_a_node_of_a_large_one(spark, monkeypatch, hot_node):
    """All sets have 38 of 64 positions in common, one less than similar sets have."""
    monkeypatch.setattr(near_dedup, "BLOCK", 7)
    monkeypatch.setattr(near_dedup, "FIRST_NODES", 8)
    monkeypatch.setattr(near_dedup, "HOT_NODE", hot_node)
    own = random.Random(10).sample(range(64), 26)
    signature = lambda family: bytes(family if i in own else 0 for i in range(64))
    families = [1] * 120 + [2 + i // 2 for i in range(40)]
    rows = [(f"{i:016}".encode(), signature(family)) for i, family in enumerate(families)]
    pairs = near_dedup.similar_sets(spark.createDataFrame(rows, "set_id binary, signature binary"), 1, 10).collect()
    assert all(families[int(p.u)] == families[int(p.v)] for p in pairs)
    lead = near_dedup.leaders(len(rows), np.array([int(p.u) for p in pairs]), np.array([int(p.v) for p in pairs]))
    assert [families.index(f) for f in families] == lead.tolist()


def test_one_of_each_group_stays(documents):
    rows = made_up(6)
    frame = documents(rows, {"kept": "1", "kept_id": "2", "k": "3"})
    kept = drop_near_copies(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == [r[0] for r in brute_force(rows, 5) if r[3]]


def test_empty_table(documents):
    assert near_duplicate_groups(documents([])).count() == 0


def test_whole_table(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert result(grouped_documents(spark, sf001)) == brute_force(rows, 2)
