"""Personal data in texts: fixed patterns, and a boosted model for what they miss.

Patterns with checks find e-mail addresses, IP addresses, payment cards and international
phone numbers. Their spans always count. They miss numbers that run into each other, lack a
plus sign or carry a typing error, and they don't know access keys. For those, generous
generators propose overlapping candidates: ``number`` (neighbouring groups of digits that have 7 to
19 together, wherever they stand, and each unbroken run of seven or more) and ``secret`` (long
runs of letters and digits). Boosted trees score a candidate by its format and surroundings.

Nobody labels candidates. Those that a check confirms (a number that is a card or phone number,
a secret that is assigned to a name in quotes) are known to be personal; the rest
is unknown. The trees see none of what the checks look at, so they rank unknown candidates by how
much they look like known ones. Per kind, the threshold is the score that ``RECALL`` of the
known candidates reach, measured on documents the trees have not seen. Of overlapping
candidates the best one counts, and never one that overlaps a pattern's span.

All candidates of all documents are learned from. The trees only ask whether a feature is above one of
``BINS - 1`` borders, so candidates with the same answers are alike to them: Spark counts those in each such
cell, and the trees are fitted on cells with their counts. Known and unknown candidates of a
kind weigh as much as ``WEIGHT`` at most, so that a frequent sort does not drown the others. If there
are more than ``CELLS`` cells, every second border is left out, which merges neighbouring cells.

Rules for odd input: a null text counts as empty and has no spans; repeated rows are searched
each for itself and alike; without known and unknown candidates only patterns are used; an empty table
gives an empty result. Offsets are in characters, with the end exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.corpus import read_documents, written

KINDS = ("email", "ip", "card", "phone", "number", "secret")
CELLS = 100_000  # with one border for each feature there are 4 * 2**14 at most
WEIGHT = 10_000
RECALL = 0.98
TREES, DEPTH, BINS, RATE = 20, 3, 16, 0.2

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can begin only where a run of digits begins; saying so keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<![0-9(])[0-9(][\x20().0-9-]{5,}+")
DIGITS = re.compile(r"[0-9]{7,}+")
GROUP = re.compile(r"[^\x20]++")
DIGIT_GROUP = re.compile(r"\(?[0-9]++")
LEAST_DIGITS, MOST_DIGITS = 7, 19  # of one number
SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+")
ASSIGNED = re.compile(r"\w\s{0,3}[=:]\s{0,3}[\"']$")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str):
    """Leftmost addresses, found from their @ sign."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all checked matches, by start and then in the order of KINDS."""
    found = [(a, b, "email") for a, b in emails(text)]
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    found += [(*m.span(), "card") for m in CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _pieces(run: str):
    """Spans of neighbouring groups that together have as many digits as one number. Groups stand
    between spaces; one that holds more than a number is cut at its other separators."""
    groups = [(*span, len(_digits(run[slice(*span)]))) for m in GROUP.finditer(run) for span in (
        [m.span()] if len(_digits(m[0])) <= MOST_DIGITS else [d.span() for d in DIGIT_GROUP.finditer(run, *m.span())])]
    groups = [g for g in groups if g[2]]
    for i, (start, _, _) in enumerate(groups):
        digits = 0
        for _, end, more in groups[i:i + MOST_DIGITS]:
            digits += more
            if digits > MOST_DIGITS:
                break
            if digits >= LEAST_DIGITS:
                piece = run[start:end].rstrip(" ().-")
                yield start + len(piece) - len(piece.lstrip(" ).-")), start + len(piece)


def candidates(text: str) -> list[tuple[int, int, str]]:
    """Everything that might be a number or secret of somebody; spans may overlap."""
    found = set()
    for m in NUMBER.finditer(text):
        found |= {(m.start() + a, m.start() + b, "number") for a, b in _pieces(m[0])}
        found |= {(m.start() + r.start(), m.start() + r.end(), "number") for r in DIGITS.finditer(m[0])}
    for m in SECRET.finditer(text):
        if any("0" <= c <= "9" for c in m[0]) and any(c.isalpha() for c in m[0]):
            found.add((*m.span(), "secret"))
    return sorted(found)


def features(text: str, start: int, end: int, kind: str) -> list[float]:
    span, before, after = text[start:end], text[max(0, start - 2):start], text[end:end + 2]
    counts = Counter(span)
    digits, letters, upper = (sum(map(test, span)) for test in (str.isdigit, str.isalpha, str.isupper))
    shares = np.array(list(counts.values())) / len(span)
    return [float(kind == "secret"), len(span), digits, digits / len(span), letters / len(span), upper / max(1, letters),
            len(span) - digits - letters, len(counts), float(-(shares * np.log(shares)).sum()), max(counts.values()) / len(span),
            float(before[-1:].isalpha()), float(after[:1].isalpha()), float(before[-1:] == "."), float(after[:1] == "-")]


def described(text: str, spans: list[tuple[int, int, str]]) -> np.ndarray:
    """Features of each span to two significant digits, so that each has few different values."""
    x = np.array([features(text, *s) for s in spans])
    digits = np.floor(np.log10(np.maximum(np.abs(x), 1e-3))) - 1
    return np.round(np.round(x / 10.0**digits) * 10.0**digits, 6)


def _known(text: str, span: tuple[int, int, str], checked: list[list[tuple[int, int, str]]]) -> bool:
    """``checked`` has the cards and the phone numbers of the text, each by start and without overlaps."""
    start, end, kind = span
    if kind == "secret":
        return bool(ASSIGNED.search(text, max(0, start - 12), start))
    before = [(spans, bisect_right(spans, start, key=lambda s: s[0])) for spans in checked]
    return any(i and end <= spans[i - 1][1] for spans, i in before)


@dataclass
class BoostedTrees:
    """Trees in which all nodes of a level ask the same question, so a leaf is a number
    made of the answers."""

    questions: np.ndarray  # trees x levels: feature
    borders: np.ndarray  # trees x levels: answer is yes above this value
    leaves: np.ndarray
    thresholds: dict[str, float]

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for question, border, leaf in zip(self.questions, self.borders, self.leaves):
            total += leaf[((x[:, question] > border) << np.arange(DEPTH)).sum(1)]
        return total


def fit_trees(bins: np.ndarray, known: np.ndarray, weight: np.ndarray, borders: np.ndarray) -> tuple[BoostedTrees, np.ndarray]:
    """Gradient boosting of the logistic loss with Newton leaf values, over weighted cells; also returns the
    cells' scores. ``bins`` says how many of a feature's ``borders`` (features x borders) a cell is above."""
    total, questions, values, leaves = np.zeros(len(known)), [], [], []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = weight * (known - p), weight * p * (1 - p)
        node, asked = np.zeros(len(known), int), []
        for level in range(DEPTH):
            best = (-1.0, 0, 0)
            for f in range(bins.shape[1]):
                place, size = node * BINS + bins[:, f], BINS << level
                below = [np.bincount(place, v, size).reshape(-1, BINS).cumsum(1) for v in (slope, curve)]
                above = [v[:, -1:] - v for v in below]
                gains = sum((s**2 / (c + 5)).sum(0) for s, c in (below, above))[:borders.shape[1]]
                best = max(best, (float(gains.max()), int(gains.argmax()), f))
            _, b, f = best
            node = node + ((bins[:, f] > b).astype(int) << level)
            asked.append((f, borders[f, b]))
        leaf = RATE * np.bincount(node, slope, 1 << DEPTH) / (np.bincount(node, curve, 1 << DEPTH) + 5)
        total += leaf[node]
        questions.append([f for f, _ in asked])
        values.append([v for _, v in asked])
        leaves.append(leaf)
    return BoostedTrees(np.array(questions), np.array(values), np.array(leaves), {}), total


def _candidate_rows(batches):
    """Every candidate with its features."""
    kind = pa.schema([("test", pa.bool_()), ("known", pa.bool_()), ("kind", pa.string()), ("x", pa.list_(pa.float64()))])
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            spans = candidates(text or "")
            patterns = pattern_spans(text) if spans else []
            checked = [[s for s in patterns if s[2] == k] for k in ("card", "phone")]
            for a in range(0, len(spans), 10_000):
                part = spans[a:a + 10_000]
                yield pa.RecordBatch.from_pydict({
                    "test": [(doc_id or 0) % 3 == 0] * len(part), "known": [_known(text, s, checked) for s in part],
                    "kind": [s[2] for s in part], "x": described(text, part).tolist()}, kind)


def _borders(values: list, group_weight: dict) -> np.ndarray:
    """Features x borders: the values that part the candidates of a feature into ``BINS`` groups of like weight."""
    borders = []
    for f in sorted({v.feature for v in values}):
        value, place = np.unique([v.value for v in values if v.feature == f], return_inverse=True)
        reached = np.bincount(place, [v.n * group_weight[v.kind, v.known] for v in values if v.feature == f]).cumsum()
        wanted = np.searchsorted(reached, np.linspace(0, reached[-1], BINS + 1)[1:-1])
        borders.append(value[np.minimum(wanted, max(0, len(value) - 2))])  # nothing is above the greatest value
    return np.array(borders)


def fit(documents: DataFrame, most_cells: int = CELLS, weight: float = WEIGHT) -> BoostedTrees | None:
    """Learns from all candidates in ``documents``, counted in about ``most_cells`` cells."""
    found = written(documents.select("doc_id", "text").mapInArrow(
        _candidate_rows, "test boolean, known boolean, kind string, x array<double>"), "candidates")
    groups = {(r.kind, r.known): min(1.0, weight / r.n) for r in found.groupBy("kind", "known").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len({known for _, known in groups}) < 2:
        return None
    values = found.select("kind", "known", F.posexplode("x").alias("feature", "value")).groupBy(
        "kind", "known", "feature", "value").agg(F.count(F.lit(1)).alias("n")).collect()
    borders = _borders(values, groups)
    shifts = 4 * np.arange(len(borders))  # a cell is a number with four bits for each feature

    def place(batches):
        for batch in batches:
            x = np.array(batch["x"].to_pylist()).reshape(-1, len(borders))
            bins = np.stack([np.searchsorted(b, column) for b, column in zip(borders, x.T)], 1)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("test", "known", "kind")), pa.array((bins << shifts).sum(1))],
                                             ["test", "known", "kind", "cell"])

    counted = lambda cells, n: cells.groupBy("test", "known", "kind", "cell").agg(F.sum(n).alias("n"))
    cells = written(counted(found.mapInArrow(place, "test boolean, known boolean, kind string, cell long"), F.lit(1)), "candidate-cells")
    while borders.shape[1] > 1 and cells.count() > most_cells:
        borders = borders[:, 1::2]
        halved = F.shiftright("cell", 1).bitwiseAND(F.lit(int((7 << shifts).sum())))
        cells = written(counted(cells.withColumn("cell", halved), F.col("n")), "candidate-cells")

    rows = sorted(cells.collect())
    test, known = (np.array([r[c] for r in rows]) for c in ("test", "known"))
    n, kind = np.array([r.n for r in rows], float), np.array([r.kind for r in rows])
    learn = ~test if len(set(known[~test])) == 2 else np.ones(len(rows), bool)
    bins = (np.array([r.cell for r in rows])[:, None] >> shifts) & 15
    model, scores = fit_trees(bins, known.astype(float), learn * n * [groups[r.kind, r.known] for r in rows], borders)
    for k in sorted(set(kind[known])):
        measured = known & (kind == k)
        measured = measured & test if (measured & test).any() else measured
        order = np.argsort(scores[measured])
        before = n[measured][order].cumsum() - n[measured][order]
        last = np.flatnonzero(before <= (1 - RECALL) * n[measured].sum())[-1]
        model.thresholds[str(k)] = float(scores[measured][order][last])
    return model


def all_spans(text: str, model: BoostedTrees | None) -> tuple[list, list]:
    """(pattern spans, all spans). Of equally good candidates the shorter one counts."""
    patterns = pattern_spans(text)
    taken = bytearray(len(text))
    for a, b, _ in patterns:
        taken[a:b] = b"\1" * (b - a)
    open_spans = [s for s in candidates(text) if s[2] in model.thresholds and taken.find(1, s[0], s[1]) < 0] if model else []
    added: list[tuple[int, int, str]] = []
    if open_spans:
        scores = model.scores(described(text, open_spans))
        for score, span in sorted(zip(scores, open_spans), key=lambda s: (-s[0], s[1][1] - s[1][0], s[1])):
            if score >= model.thresholds[span[2]] and taken.find(1, span[0], span[1]) < 0:
                taken[span[0]:span[1]] = b"\1" * (span[1] - span[0])
                added.append(span)
    return patterns, sorted(patterns + added, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def personal_data(documents: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """(doc_id, patterns, spans): texts like ``email:3:17,card:20:36``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    listed = lambda spans: ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)

    def search(batches):
        for batch in batches:
            found = [all_spans(text or "", shared.value) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array([listed(f[i]) for f in found], pa.string()) for i in (0, 1))],
                                             ["doc_id", "patterns", "spans"])

    return documents.select("doc_id", "text").mapInArrow(search, "doc_id long, patterns string, spans string")


def searched_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many spans each pattern finds, their digest, and all spans."""
    documents = read_documents(spark, tables_dir)
    count = lambda kind: F.regexp_count("patterns", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return personal_data(documents, fit(documents)).select(
        "doc_id", *map(count, KINDS[:4]), F.sha2("patterns", 256).alias("base_sha256"), "spans")
