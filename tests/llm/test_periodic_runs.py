import hashlib
import random

from frostline.llm import periodic_runs


def plain_runs(words, min_words=24):
    """Every pair of word and period, extended to both sides."""
    runs = set()
    for period in range(1, len(words) // 3 + 1):
        i = period
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            length = i - start + period
            if length >= max(min_words, 3 * period):
                runs.add((start - period, length, period))
            i += 1
    smallest = {}
    for start, length, period in sorted(runs, key=lambda r: r[2]):
        if not any(s <= start and start + length <= s + n and period % q == 0 for (s, n), q in smallest.items()):
            smallest[start, length] = period
    return sorted((s, n, q) for (s, n), q in smallest.items())


def test_equals_plain_search_on_random_loops():
    draw = random.Random(5)
    found = 0
    for _ in range(400):
        words = []
        for _ in range(draw.randint(1, 5)):
            block = [draw.choice([b"a", b"b", b"c"][:draw.randint(1, 3)]) for _ in range(draw.randint(1, 12))]
            words += block * draw.randint(1, 8) + block[:draw.randint(0, len(block))]
        for smallest in (6, 24):
            expected = plain_runs(words, smallest)
            assert periodic_runs.find_runs(words, smallest) == expected, (words, smallest)
            found += len(expected)
    assert found > 500


def test_stretches_cover_every_run():
    words = [b"%d" % i for i in range(50)] + [b"x", b"y", b"z"] * 9 + [b"%d" % i for i in range(90, 200)]
    assert periodic_runs.find_runs(words) == [(50, 27, 3)]


def test_long_text_of_one_word():
    assert periodic_runs.find_runs([b"na"] * 30_000) == [(0, 30_000, 1)]


def test_documents(spark, documents):
    loop = "intro " + "one two three " * 10 + "end"
    rows = documents([(1, loop), (2, None), (3, ""), (4, " \t plain\n text "), (1, loop), (None, "a " * 24), (6, "é b c " * 12)],
                     extra={"runs": "7", "note": "'kept'"})
    got = {(r["doc_id"], r["text"]): r for r in periodic_runs.collapse_runs(rows).collect()}
    assert len(got) == 6 and {r["note"] for r in got.values()} == {"kept"}
    assert [tuple(x) for x in got[1, "intro one two three end"]["runs"]] == [(1, 30, 3)]
    assert got[2, ""]["runs"] == got[3, ""]["runs"] == got[4, "plain text"]["runs"] == []
    assert [tuple(x) for x in got[None, "a"]["runs"]] == [(0, 24, 1)]
    assert [tuple(x) for x in got[6, "é b c"]["runs"]] == [(0, 24, 2)]


def test_report(spark, documents):
    two = "a " * 24 + "x " + "b c " * 20 + "y " + "d " * 24
    rows = {r["doc_id"]: r for r in periodic_runs.run_report(documents([(1, two), (2, None)])).collect()}
    assert rows[1].asDict() == {
        "doc_id": 1, "n_runs": 3, "start": 0, "length": 24, "period": 1, "exponent_milli": 24000,
        "runs_sha256": hashlib.sha256(b"0,24,1\n25,40,2\n66,24,1\n").hexdigest(),
        "collapsed_sha256": hashlib.sha256(b"a x b c y d").hexdigest()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(rows[2]) == (2, 0, None, None, None, None, nothing, nothing)
    assert periodic_runs.run_report(documents([])).count() == 0
