"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags every word of a text as toxic or not. Its features are the word and
its beginnings, so inflected and compounded insults share what is learned; the chain lets
a word's neighbours count. Forward-backward marginals (each word's probability given the
whole text) are summed up per document and calibrated into a score; runs of words that are
more likely toxic than not are the offending spans.

Learning needs labelled words, but only documents are labelled. A word of a toxic
document counts as toxic when documents containing it are toxic far more often than
chance allows. Near copies would make any rare word look like that, so only one text of such
a family is used. Words are counted, and the field and its calibration fitted, on samples of at
most ``TOXIC_SAMPLE`` toxic and ``CLEAN_SAMPLE`` clean documents; every document is scored,
over its whole text.

Rules for odd input: a null or empty text has no words, no spans and the score of a text
without any evidence; unlabelled documents are scored only; repeated rows are scored each
for itself and alike; without a toxic and a clean label every score is 0; an empty table
gives an empty result.
"""

from __future__ import annotations

import pickle
import zlib
from dataclasses import dataclass, field
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.corpus import read_documents
from frostline.llm.quality import held_out
from frostline.llm.word_arrays import Words, core_spans, mix, word_slices
from frostline.sources.tables import read_table

# Most labelled documents whose different words are counted, and whose texts teach the field.
TOXIC_SAMPLE = (4_000, 1_200)
CLEAN_SAMPLE = (12_000, 2_000)
THRESHOLD = 0.5
WORD_RANGES = 16
SIGNATURE = 32  # least word-pair hashes by which near copies are told
TABLE_BITS = 18
BEGINNINGS = (4, 5, 6, 7, 8, 9)  # bytes
MOSTLY = 0.75  # share of toxic texts among those with a toxic word
DOUBT = 0.1
STEPS = 100
ROW, WARM_UP = 256, 64


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per word, the hash of its core (without signs around it) and its feature numbers."""
    starts, ends = core_spans(words)
    core = words.hash_spans(starts, ends)
    spans = [core] + [words.hash_spans(starts, np.minimum(starts + k, ends)) for k in BEGINNINGS]
    return core, np.stack([mix(h + np.uint64(k)) >> np.uint64(64 - TABLE_BITS) for k, h in enumerate(spans)], 1).astype(np.int32)


def _messages(evidence: np.ndarray, opens: np.ndarray, moves: np.ndarray, start: float) -> np.ndarray:
    """Odds of toxic to clean at each word given all words up to it in its text.

    All texts form one line, which is cut into rows that are worked on side by side.
    Each row starts WARM_UP words early; what came before no longer matters by then."""
    n = len(evidence)
    rows = -(-n // ROW)
    padded = np.concatenate([np.ones(WARM_UP), evidence, np.ones(rows * ROW - n)])
    reset = np.concatenate([np.ones(WARM_UP, bool), opens, np.ones(rows * ROW - n, bool)])
    view = lambda x: np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(x, WARM_UP + ROW)[::ROW].T)
    padded, reset = view(padded), view(reset)
    odds, out = np.ones(rows), np.empty((ROW, rows))
    for step in range(WARM_UP + ROW):
        came = (moves[0, 1] + moves[1, 1] * odds) / (moves[0, 0] + moves[1, 0] * odds)
        odds = padded[step] * np.where(reset[step], start, came)
        if step >= WARM_UP:
            out[step - WARM_UP] = odds
    return out.T.ravel()[:n]


@dataclass
class ChainField:
    """Log-odds weights per feature and the field's moves between clean (0) and toxic (1)."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << TABLE_BITS, np.float64))
    bias: float = -3.0
    start: float = 0.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def messages(self, scores: np.ndarray, opens: np.ndarray, closes: np.ndarray):
        evidence, moves = np.exp(np.clip(scores, -25, 25)), np.exp(self.moves)
        forward = _messages(evidence, opens, moves, np.exp(self.start))
        backward = _messages(evidence[::-1], closes[::-1], moves.T, 1.0)[::-1]
        odds = forward * backward / evidence
        return forward, backward, odds / (1 + odds)

    def marginals(self, words: Words) -> np.ndarray:
        """Each word's probability of being toxic."""
        return self.tagged(word_features(words)[1], words.first)

    def tagged(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        if not len(features):
            return np.zeros(0)
        return self.messages(self.bias + sum(self.weights[column] for column in features.T), *_borders(first))[2]


def _borders(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags for the first and the last word of each text."""
    opens = np.zeros(first[-1] + 1, bool)
    opens[first] = True
    return opens[:-1], opens[1:]


def fit_field(core: np.ndarray, features: np.ndarray, first: np.ndarray, toxic: np.ndarray, steps: int = STEPS) -> ChainField:
    """Maximum likelihood (with a small penalty) for words tagged ``toxic``, by Adam."""
    model = ChainField()
    _, example, word = np.unique(core, return_index=True, return_inverse=True)
    features, opens, closes = features[example], *_borders(first)
    flat, inner = features.ravel(), ~closes[:-1]
    tags = toxic.astype(int)
    seen = np.bincount(2 * tags[:-1][inner] + tags[1:][inner], minlength=4).reshape(2, 2)
    params = [model.weights, np.array([model.bias]), np.array([model.start]), model.moves]
    first_moment, second_moment = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        model.bias, model.start = float(params[1][0]), float(params[2][0])
        scores = (model.bias + model.weights[features].sum(1))[word]
        forward, backward, p = model.messages(scores, opens, closes)
        a, b, moves = forward[:-1][inner], backward[1:][inner], np.exp(model.moves)
        total = moves[0, 0] + moves[0, 1] * b + a * (moves[1, 0] + moves[1, 1] * b)
        expected = moves * [[(1 / total).sum(), (b / total).sum()], [(a / total).sum(), (a * b / total).sum()]]
        wrong = toxic - p
        slopes = [np.bincount(flat, np.repeat(np.bincount(word, wrong, len(example)), features.shape[1]), 1 << TABLE_BITS)
                  - 0.05 * model.weights, np.array([wrong.sum()]), np.array([wrong[opens].sum()]),
                  seen - expected - 0.05 * model.moves]
        for i, slope in enumerate(slopes):
            first_moment[i] += 0.1 * (slope - first_moment[i])
            second_moment[i] += 0.02 * (slope**2 - second_moment[i])
            params[i] += 0.1 * (first_moment[i] / (1 - 0.9**step)) / (np.sqrt(second_moment[i] / (1 - 0.98**step)) + 1e-3)
    model.bias, model.start = float(params[1][0]), float(params[2][0])
    return model


def toxic_words(words: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Words (hashes, ascending) that occur in toxic texts more often than chance would make of
    any of so many words (a Chernoff bound on the binomial tail). ``words`` has each text's
    different words, ``weight`` how many texts each text stands for."""
    chance, found, count = toxic[np.repeat(np.arange(len(words)), [len(w) for w in words])].mean(), [], 0
    # One range of hashes after the other, which takes a fraction of the memory. Each text's words ascend.
    borders = np.arange(1, WORD_RANGES, dtype=np.uint64) * np.uint64(2**64 // WORD_RANGES)
    cuts = np.array([[0, *np.searchsorted(w, borders), len(w)] for w in words])
    for part in range(WORD_RANGES):
        starts, ends = cuts[:, part], cuts[:, part + 1]
        known, word = np.unique(np.concatenate([w[a:b] for w, a, b in zip(words, starts, ends)]), return_inverse=True)
        text = np.repeat(np.arange(len(words)), ends - starts)
        texts, bad = np.bincount(word), np.bincount(word, toxic[text])
        share = bad / texts
        with np.errstate(divide="ignore", invalid="ignore"):
            surprise = texts * (np.where(share > 0, share * np.log(share / chance), 0) + np.where(
                share < 1, (1 - share) * np.log((1 - share) / (1 - chance)), 0))
        mostly = np.bincount(word, (weight * toxic)[text]) >= MOSTLY * np.bincount(word, weight[text])
        likely = mostly & (share > chance)
        found.append((known[likely], surprise[likely]))
        count += len(known)
    return np.concatenate([known[surprise > np.log(count)] for known, surprise in found])


def _evidence(p: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text: the expected number of toxic words, its logarithm, and the greatest marginal.
    Words that are hardly toxic don't count, or they would add up in long texts."""
    before = np.concatenate([[0], np.cumsum(np.where(p >= DOUBT, p, 0))])
    expected = np.maximum(before[first[1:]] - before[first[:-1]], 0)
    greatest = np.zeros(len(expected))
    filled = np.diff(first) > 0
    if filled.any():
        greatest[filled] = np.maximum.reduceat(p, first[:-1][filled])
    return np.column_stack([np.ones(len(expected)), np.log(expected + 0.01), greatest, np.minimum(expected, 3)])


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta))
        beta += np.linalg.solve(curve, x.T @ (weight * (y - p)) - 0.1 * beta)
    return beta


def _families(least: np.ndarray) -> np.ndarray:
    """Texts that are no near copy of an earlier one: a near copy shares most of the least
    word-pair hashes with one and the same text. Unrelated texts share a few, from common pairs."""
    columns, keep = np.ascontiguousarray(least.T.astype(np.uint32)), np.ones(len(least), bool)
    for a in range(0, len(least), 256):
        b = min(a + 256, len(least))
        same = np.zeros((b - a, b), np.uint8)
        for column in columns:
            same += column[a:b, None] == column[:b]
        keep[a:b] = ~np.tril(same > len(columns) // 2, a - 1).any(1)
    return np.flatnonzero(keep)


def _word_sets(batches):
    """Per text its different words, the least hashes of its word pairs, and the text
    itself where it is to teach the field."""
    for batch in batches:
        for start, stop, words in word_slices(batch["text"]):
            core, _ = word_features(words)
            filled = np.diff(words.first) > 0
            before = np.roll(words.hashes, 1)
            before[words.first[:-1][filled]] = 0
            pairs = mix(words.hashes + before * np.uint64(3))
            bounds = list(zip(words.first[:-1], words.first[1:]))
            least = np.zeros((stop - start, SIGNATURE), np.uint64)
            for k in range(SIGNATURE if filled.any() else 0):
                least[filled, k] = np.minimum.reduceat(mix(pairs + np.uint64(k)), words.first[:-1][filled])
            part = batch.slice(start, stop - start)
            texts = [text.as_py() if teaches else None for text, teaches in zip(part["text"], part["teaches"].to_pylist())]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], part["label"], pa.array([np.unique(core[a:b]).tobytes() for a, b in bounds], pa.binary()),
                pa.array(least.view(np.int64).tolist(), pa.list_(pa.int64())), pa.array(texts, pa.string())],
                ["doc_id", "label", "words", "least", "text"])


@dataclass
class ToxicityModel:
    chain: ChainField
    calibration: np.ndarray

    def scores(self, p: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_evidence(p, first) @ self.calibration, -30, 30)))


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fits on documents named in ``labels`` (doc_id, label); None unless both classes occur."""
    known = labels.where(F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    place = F.row_number().over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = [known.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(words).withColumn(
        "teaches", place <= texts) for y, (words, texts) in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))]
    # The sample has a fixed greatest size, so one task can learn from it.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").mapInArrow(
        _word_sets, "doc_id long, label int, words binary, least array<long>, text string")

    def learn(batches):
        rows = [SimpleNamespace(**row) for batch in batches for row in batch.to_pylist()]
        rows.sort(key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.doc_id))
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(_learned(rows, counts))], pa.binary())})

    row = sample.repartition(1).mapInArrow(learn, "model binary").first()
    return pickle.loads(row.model) if row else None


def _learned(rows: list, counts: dict[int, int]) -> ToxicityModel | None:
    """The model for sampled documents; ``counts`` has all labelled documents per class."""
    if len({r.label for r in rows}) < 2:
        return None
    rows = [rows[i] for i in _families(np.array([r.least for r in rows]))]
    toxic = np.array([r.label == 1 for r in rows])
    weight = np.where(toxic, counts[1] / max(1, toxic.sum()), counts[0] / max(1, (~toxic).sum()))
    insults = toxic_words([np.frombuffer(r.words, np.uint64) for r in rows], toxic, weight)

    rows = [r for r in rows if r.text is not None]
    toxic = np.array([r.label == 1 for r in rows], bool)
    parts = [(*word_features(words), np.diff(words.first)) for _, _, words in word_slices(
        pa.array([r.text for r in rows], pa.large_string()))]
    if not toxic.any() or toxic.all():
        return None
    core, features, sizes = (np.concatenate(part) for part in zip(*parts))
    del parts  # as large as what was made of them
    first = np.cumsum([0, *sizes])
    # Two thirds of the texts teach the field, the others calibrate it.
    cut = 2 * len(toxic) // 3
    end = first[cut]
    if not end:
        return None
    tags = np.isin(core[:end], insults) & np.repeat(toxic, sizes)[:end]
    chain = fit_field(core[:end], features[:end], first[:cut + 1], tags)
    p = chain.tagged(features, first)
    share = np.where(toxic, counts[1] / max(1, toxic.sum()), counts[0] / max(1, (~toxic).sum()))
    rest = slice(cut, None) if toxic[cut:].any() and not toxic[cut:].all() else slice(None)
    share = share[rest] / share[rest].mean()
    return ToxicityModel(chain, _fit_logistic(_evidence(p, first)[rest], toxic[rest], share))


def _spans(words: Words, text: int, toxic: np.ndarray) -> list[dict]:
    """Runs of toxic words of a text, in characters."""
    a, b = words.first[text], words.first[text + 1]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], toxic[a:b].astype(np.int8), [0]])))
    base = words.text_starts[text]
    chars = np.concatenate([[0], np.cumsum((words.data[base:words.text_starts[text + 1]] & 0xC0) != 0x80)])
    return [{"start": int(chars[words.starts[a + i] - base]), "end": int(chars[words.ends[a + j - 1] - base])}
            for i, j in zip(edges[::2], edges[1::2])]


def toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score, spans): probability that the text is toxic, and where (character
    offsets, end exclusive)."""
    schema = "doc_id long, score double, spans array<struct<start: int, end: int>>"
    if model is None:
        return documents.select("doc_id", F.lit(0.0).alias("score"),
                                F.array().cast("array<struct<start: int, end: int>>").alias("spans"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def tag(batches):
        for batch in batches:
            for start, stop, words in word_slices(batch["text"]):
                p = shared.value.chain.marginals(words)
                toxic = p >= 0.5
                hit = np.unique(np.searchsorted(words.first, np.flatnonzero(toxic), "right") - 1)
                spans: list[list[dict]] = [[] for _ in range(stop - start)]
                for text in hit:
                    spans[text] = _spans(words, text, toxic)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][start:stop], pa.array(shared.value.scores(p, words.first)), pa.array(spans, kind)],
                    ["doc_id", "score", "spans"])

    return documents.select("doc_id", "text").mapInArrow(tag, schema)


def drop_toxic(documents: DataFrame, model: ToxicityModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    if model is None:
        return documents
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch in batches:
            scores = [shared.value.scores(shared.value.chain.marginals(words), words.first) for _, _, words in word_slices(batch["text"])]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) < threshold))

    return documents.mapInArrow(keep, documents.schema)


def learned_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity labels of the documents that may be learned from."""
    return read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label")).where(~held_out())


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and spans of every document, and whether it was held out from learning."""
    documents = read_documents(spark, tables_dir)
    return toxicity(documents, fit(documents, learned_labels(spark, tables_dir))).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
