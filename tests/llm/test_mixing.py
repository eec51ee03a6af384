import random
import re
from collections import Counter, defaultdict

from frostline.llm.mixing import mixed_copies, mixed_documents, mixture


def targets(sizes, weights=(5, 2, 1), repeats=3):
    """Water filling step by step: cap what is above its limit, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    capped, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        rest = total - sum(capped.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > repeats * sizes[s]]
        if not over:
            return capped | share
        capped |= {s: repeats * sizes[s] for s in over}


def check(rows, got):
    words = {i: len(re.findall(r"[^\x20\x09-\x0d]+", t or "")) for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    totals, taken, shortest = defaultdict(int), defaultdict(int), {}
    for i, _, s in rows:
        totals[s] += words[i]
        if words[i]:
            shortest.setdefault(s, []).append(words[i])
    want = targets(totals)
    assert sorted(r.doc_id for r in got) == sorted(i for i, _, _ in rows)
    for r in got:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (words[r.doc_id], totals[s])
        assert abs(r.target - want[s]) <= 1e-6 * max(1, want[s])
        assert 0 <= r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0)
        taken[s] += r.taken
    for s in totals:
        assert abs(taken[s] - want[s]) <= max(shortest.get(s, [0])), (s, taken[s], want[s])
    return taken, want


def made_up(n, seed=1):
    rng = random.Random(seed)
    return [(i, " ".join(["w"] * min(4000, int(rng.paretovariate(1) * 20))), rng.choice(["a", "a", "a", "b", "c", None, "é", "Z"]))
            for i in range(n)]


def test_sources_meet_their_targets_and_reruns_agree(documents):
    rows = made_up(600) + [(1000 + i, "x y z", "a") for i in range(400)] + [(2000, None, "b"), (2001, "", "empty"), (2002, "one", "tiny")]
    frame = documents(rows, {"size": "1", "target": "2", "part": "3"})
    got = mixture(frame).collect()
    taken, want = check(rows, got)
    assert all(abs(taken[s] - want[s]) <= 60 for s in ("a", "b", "c"))
    assert Counter(map(tuple, got)) == Counter(map(tuple, mixture(frame.repartition(7)).collect()))


def test_mix_repeats_whole_rows(documents):
    rows = made_up(200, 2)
    frame = documents(rows, {"copies": "1", "row": "2"})
    copies = Counter(r.doc_id for r in mixed_copies(frame).collect())
    words = {r.doc_id: r.taken for r in mixture(frame).collect()}
    sizes = {i: len(t.split()) for i, t, _ in rows}
    assert mixed_copies(frame).columns == frame.columns
    assert {i: copies[i] * sizes[i] for i in sizes} == words


def test_empty_table(documents):
    assert mixture(documents([])).count() == 0
    assert mixed_copies(documents([])).count() == 0


def test_whole_table(spark, sf001, odd):
    rows = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    check(rows, mixed_documents(spark, sf001).collect())
    assert mixed_documents(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
