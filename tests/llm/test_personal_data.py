"""All addresses, numbers and keys are made up for the test."""

import hashlib
import random
import re


from frostline.llm.personal_data import candidates, fit, pattern_spans, personal_data, searched_documents

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in double) % 10 == 0


def plain_spans(text):
    """The patterns as written, one after the other."""
    checks = {"email": lambda s, d: True, "ip": lambda s, d: all(int(p) <= 255 for p in s.split(".")),
              "card": lambda s, d: 12 <= len(d) <= 19 and luhn(d), "phone": lambda s, d: 9 <= len(d) <= 15}
    found = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text)
             if checks[k](m[0], re.sub(r"\D", "", m[0]))]
    return [(a, b, k) for a, _, b, k in sorted(found)]


def test_patterns_equal_their_plain_form_on_random_texts():
    rng = random.Random(8)
    pieces = ["@", "a", "b.c", ".", "-", " ", "1", "22", "255", "256", "4111111111111111", "+1 (017) 555-7713", "é", "%", "\n", "+", "(", "00"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "1." * 150_000, "a@" * 150_000, "+1" * 100_000):
        pattern_spans(text)


def made_up(n):
    rng = random.Random(2)
    number = lambda k: "".join(rng.choices("0123456789", k=k))
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("aeinost", k=rng.randint(2, 26))) for _ in range(30)]
        while not luhn(card := number(16)):
            pass
        words[5:5] = rng.choice([[card], ["key", "=", '"' + "".join(rng.choices("0123456789abcdef", k=40)) + '"'], [], ["chapter-12-of-the-long-book-about-ships"]])
        rows.append((i, " ".join(words)))
    return rows


def test_model_adds_what_patterns_miss(documents):
    rows = made_up(600)
    around = "seen to note that nine tea tins"
    keys = [hashlib.sha1(bytes([i])).hexdigest() for i in range(40)]
    odd = [(1000, None), (1001, ""), (1002, f"{around} 5927243074273352 9807915762804493 {around}"), *((2000 + i, f"{around} {key} {around}") for i, key in enumerate(keys)),
           (1004, "just a few words from 2024"), (1005, "9" * 100_000), (None, "x@y.zz")]
    frame = documents(rows + odd, {"patterns": "1", "spans": "2"})
    got = {r.doc_id: r for r in personal_data(frame, fit(frame)).collect()}
    assert len(got) == len(rows) + len(odd)
    assert [got[i].spans for i in (1000, 1001, 1004)] == ["", "", ""] and got[None].spans == "email:0:6"
    assert got[1002].patterns == "" and got[1002].spans == "number:32:48,number:49:65"
    assert sum(got[2000 + i].spans == "secret:32:72" for i in range(40)) >= 36
    assert all(set(filter(None, r.patterns.split(","))) <= set(r.spans.split(",")) for r in got.values())


def test_every_kind_is_learned_wherever_it_stands(documents):
    """Secrets come last, behind many numbers, in their text and in the table."""
    rows = made_up(300)
    keys = [hashlib.sha1(bytes([i])).hexdigest() for i in range(60)]
    many = " ".join(f"on {2_000_000_000 + 7 * i} it" for i in range(150))
    rows = [r for r in rows if "key" not in r[1]] + [(5000 + i, f'{many} key = "{key}"') for i, key in enumerate(keys)]
    model = fit(documents(rows).coalesce(1), 400, 50)
    assert set(model.thresholds) == {"number", "secret"}


def test_all_documents_are_learned_from(documents):
    """One of 30,000 documents has a key in quotes. Without it nothing is known to be personal."""
    key = hashlib.sha1(b"made up").hexdigest()
    rows = [(i, f"order 20240{i % 7}0{i % 10}1") for i in range(30_000)]
    rows[4] = (4, f'key = "{key}" and {key}')
    assert set(fit(documents(rows)).thresholds) == {"secret"}


def test_few_cells_still_hold_all_candidates(documents):
    """Fewer borders merge cells; each candidate still counts."""
    frame = documents(made_up(300))
    fine, coarse = fit(frame), fit(frame, 1)
    assert set(fine.thresholds) == set(coarse.thresholds) == {"number", "secret"}


def test_numbers_in_long_runs_are_candidates():
    numbers = ["555-123-4567", "(555) 987-6543", "555-222-3333", "555 444 1111"]
    text = "call " + " ".join(numbers)
    assert set(numbers) <= {text[a:b] for a, b, _ in candidates(text)}
    assert "555-123-4567" in {("555-123-4567-" * 5)[a:b] for a, b, _ in candidates("555-123-4567-" * 5)}


def test_length_of_a_run_decides_nothing():
    rng = random.Random(4)
    for _ in range(500):
        number = " ".join("".join(rng.choices("0123456789", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 10)))
        for around in ("12", " ".join(["4711"] * 30)):
            text = f"{around} {number} {around}"
            start = len(around) + 1
            assert ((start, start + len(number), "number") in candidates(text)) == ((0, len(number), "number") in candidates(number))
    assert "5 5 5 1 2 3 4 5 6 7" in {("x 1111 " * 9 + "5 5 5 1 2 3 4 5 6 7")[a:b] for a, b, _ in candidates("x 1111 " * 9 + "5 5 5 1 2 3 4 5 6 7")}


def test_added_spans_find_planted_numbers_and_keys(documents):
    """Phone numbers without a plus sign, single and in lists, and bare keys, all made up."""
    rng = random.Random(12)
    digits = lambda k: "".join(rng.choices("0123456789", k=k))
    planted, rows = {}, made_up(900)
    for i in range(200):
        value = [digits(16), hashlib.sha1(bytes([i])).hexdigest()][i % 2]
        others = " ".join(digits(16) for _ in range(i % 5)) if i % 2 == 0 else "tea"
        planted[10_000 + i] = value
        rows.append((10_000 + i, f"seen to note that {others} {value} ten tins of tea"))
    frame = documents(rows)
    found = {r.doc_id: r.spans for r in personal_data(frame, fit(frame)).collect()}
    texts = dict(rows)
    caught = sum(any(texts[i][int(s.split(":")[1]):int(s.split(":")[2])] == value for s in found[i].split(",") if s) for i, value in planted.items())
    assert caught >= 0.9 * len(planted)


def test_without_candidates_or_documents(documents):
    assert fit(documents([(1, "a b")])) is None
    assert [r.spans for r in personal_data(documents([(1, "x@y.zz")]), None).collect()] == ["email:0:6"]
    assert personal_data(documents([]), fit(documents([]))).count() == 0


def test_whole_table(spark, odd):
    got = searched_documents(spark, odd).collect()
    want = []
    for r in spark.read.parquet(f"{odd}/documents.parquet").collect():
        spans = plain_spans(r.text or "")
        counts = [sum(s[2] == k for s in spans) for k in PATTERNS]
        want.append((r.doc_id, *counts, hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, b, k in spans).encode()).hexdigest()))
    assert sorted(tuple(r)[:-1] for r in got) == sorted(want)
