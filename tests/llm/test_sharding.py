import zlib
from collections import Counter, defaultdict

import pytest

from frostline.llm.sharding import assign_shards, sharded_documents


def check(rows, got, shards):
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == sorted(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert set(slots) <= set(range(shards)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    text = dict(rows)
    spread = defaultdict(set)
    for r in got:
        spread[text[r.doc_id] or ""].add(r.shard)
    counts = Counter(t or "" for _, t in rows)
    # Each cut between shards parts at most one group.
    least = lambda n: -(-n // max(1, min(sizes)))
    assert sum(len(s) - 1 for s in spread.values()) <= shards - 1
    assert all(len(spread[t]) <= least(n) + 1 for t, n in counts.items())


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_shards_are_even_and_groups_stay_together(documents, shards):
    rows = [(i, f"text {i}") for i in range(150)] + [(200 + i, f"copy {i // 4}") for i in range(100)]
    rows += [(400 + i, "the same") for i in range(130)] + [(600, None), (601, ""), (602, "x" * 200_000), (603, "é")]
    check(rows, assign_shards(documents(rows, {"size": "1", "link": "2", "position": "3"}), shards).collect(), shards)


def test_few_and_no_documents(documents):
    check([(1, "a"), (2, None), (3, "a")], assign_shards(documents([(1, "a"), (2, None), (3, "a")]), 40).collect(), 40)
    assert assign_shards(documents([])).count() == 0


def test_whole_table_twice(spark, sf001, odd):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = sharded_documents(spark, sf001).collect()
    check(rows, got, 40)
    assert sorted(map(str, got)) == sorted(map(str, sharded_documents(spark, sf001).collect()))
    assert sharded_documents(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
