"""Text quality scores from document statistics.

Each text is described by a few statistics (lengths, shares of character classes,
repetition). Random Fourier features turn them into an approximation of a Gaussian
kernel, in which a linear (ridge) model separates good from bad texts along curved
borders. The normal equations of the ridge model are sums over documents: each task
sums its own part, and the driver adds up a fixed number of small matrices. They are kept per fold, so the
scores used for calibration come from models that did not see the document. Isotonic
regression on those scores then gives the probability that a text is good.

All labelled rows count; there is no sample. Labels, language, source and id are never
inputs of a score.

Rules for odd input: a null text counts as empty, and an empty text gets a score like
any other; documents without a label are scored but not learned from; without any
usable label every score is 0.5; repeated rows are scored each for itself and, having the
same text, alike; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.corpus import read_documents, written
from frostline.llm.word_arrays import Words, mix, word_slices
from frostline.sources.tables import read_table

FEATURES = 192
RIDGE = 0.3
FOLDS = 4
FIT_TASKS = 24
SCORE_STEPS = 2_000  # resolution of the calibration
THRESHOLD = 0.3
STATISTICS = ("words", "bytes", "word length", "longest word", "upper case", "digits", "ASCII signs", "other bytes", "white space",
              "signs after signs", "words per line", "sentence ends", "different words", "word equals last one",
              "different word pairs")


def _share(flags: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per text, the share of its elements that are flagged; 0 for texts without any."""
    before = np.concatenate([[0], np.cumsum(flags)])
    return (before[starts[1:]] - before[starts[:-1]]) / np.maximum(sizes, 1)


def _different(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.array([len(np.unique(values[a:b])) for a, b in zip(first[:-1], first[1:])], float)


def text_statistics(words: Words) -> np.ndarray:
    """One row of STATISTICS per text."""
    data, at, first = words.data, words.text_starts, words.first
    size, count = np.diff(at), np.diff(first)
    upper, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    sign = (data > 32) & (data < 127) & ~digit & ~upper & ~((data >= 97) & (data <= 122))
    twice = np.concatenate([sign[:1] & False, sign[1:] & sign[:-1]])
    twice[at[:-1][size > 0]] = False
    line = data == 10
    end = np.isin(data, [33, 46, 63])
    lengths = words.ends - words.starts
    longest = np.zeros(len(size))
    filled = count > 0
    if filled.any():
        longest[filled] = np.maximum.reduceat(lengths, first[:-1][filled])
    h = words.hashes
    last = np.roll(h, 1)
    last[first[:-1][filled]] = 0  # the first word of a text follows none
    repeats, pairs = h == last, mix(last * np.uint64(3) + h)
    n = np.maximum(count, 1)
    return np.column_stack([
        np.log1p(count), np.log1p(size), np.log1p(size / n), np.log1p(longest), _share(upper, at, size), _share(digit, at, size),
        _share(sign, at, size), _share(data >= 128, at, size), _share(data <= 32, at, size), _share(twice, at, size),
        np.log1p(count / (1 + _share(line, at, np.ones(len(size))))), _share(end, at, count),
        _different(h, first) / n, _share(repeats, first, count), _different(pairs, first) / n])


def described(documents: DataFrame) -> DataFrame:
    """(doc_id, statistics) for every document."""
    def describe(batches):
        for batch in batches:
            for start, stop, words in word_slices(batch["text"]):
                table = text_statistics(words)
                yield pa.RecordBatch.from_arrays([batch["doc_id"][start:stop], pa.array(list(table), pa.list_(pa.float64()))],
                                                 ["doc_id", "statistics"])

    return documents.select("doc_id", "text").mapInArrow(describe, "doc_id long, statistics array<double>")


@dataclass
class KernelRidge:
    """Fourier features of standardised statistics with one weight vector per fold (the
    model fitted without that fold) and a last one fitted on all rows."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        angles = ((statistics - self.mean) / self.scale) @ self.directions + self.phases
        return np.column_stack([np.ones(len(statistics)), np.cos(angles) * np.sqrt(2 / len(self.phases))])


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))


def fit_ridge(labelled: DataFrame, features: int = FEATURES, ridge: float = RIDGE) -> KernelRidge | None:
    """Fits on (statistics, label, fold) rows; None without rows."""
    moments = labelled.select(F.posexplode("statistics").alias("i", "x")).groupBy("i").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("scale")).orderBy("i").collect()
    if not moments:
        return None
    rng = np.random.default_rng(7)
    width = np.sqrt(len(STATISTICS))
    model = KernelRidge(np.array([m.mean for m in moments]), np.array([m.scale or 1.0 for m in moments]),
                        rng.normal(0, 1 / width, (len(STATISTICS), features)), rng.uniform(0, 2 * np.pi, features))

    def sums(batches):
        total = np.zeros((FOLDS, features + 1, features + 2))
        for batch in batches:
            z, y, fold = model.features(_rows(batch)), batch["label"].to_numpy(), batch["fold"].to_numpy()
            for k in range(FOLDS):
                own = z[fold == k]
                total[k] += own.T @ np.column_stack([own, y[fold == k]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = labelled.repartition(FIT_TASKS).mapInArrow(sums, "sums binary")
    total = np.zeros((FOLDS, features + 1, features + 2))
    for part in parts.toLocalIterator():  # FIT_TASKS matrices, however many rows there are
        total += np.frombuffer(part["sums"]).reshape(total.shape)
    fits = [total.sum(0) - total[k] for k in range(FOLDS)] + [total.sum(0)]
    penalty = ridge * np.diag([1e-6] + [1.0] * features)
    model.weights = np.array([np.linalg.solve(f[:, :-1] + penalty, f[:, -1]) for f in fits])
    return model


def ridge_scores(rows: DataFrame, model: KernelRidge) -> DataFrame:
    """Adds ``raw``, by the model of the row's ``fold`` or, where that is null, the full model."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            scores = shared.value.features(_rows(batch)) @ shared.value.weights.T
            fold = batch["fold"].fill_null(FOLDS).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores[np.arange(len(fold)), fold])],
                                             [*batch.schema.names, "raw"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(score, f"{schema}, raw double")


def isotonic(scores: np.ndarray, means: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares non-decreasing fit of ``means`` over ascending ``scores``: (score,
    value) points to interpolate between."""
    blocks: list[list[float]] = []
    for x, mean, n in zip(scores, means, counts):
        blocks.append([mean, n, x * n])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            mean, n, x = blocks.pop()
            last = blocks[-1]
            blocks[-1] = [(last[0] * last[1] + mean * n) / (last[1] + n), last[1] + n, last[2] + x]
    return np.array([b[2] / b[1] for b in blocks]), np.array([b[0] for b in blocks])


def _step() -> Column:
    return F.round(F.greatest(F.lit(-0.5), F.least(F.lit(1.5), F.col("raw"))) * SCORE_STEPS).cast("int")


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score): the probability that the text is good. ``labels`` has doc_id and
    label (0 or 1), only of rows to learn from."""
    statistics = written(described(documents), "quality-statistics")
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold")
    known = labels.where(F.col("label").isNotNull()).groupBy("doc_id").agg(F.avg("label").alias("label"))
    labelled = written(statistics.join(known, "doc_id").select("statistics", F.col("label").cast("double"), fold), "quality-labelled")
    model = fit_ridge(labelled)
    if model is None:
        return statistics.select("doc_id", F.lit(0.5).alias("score"))
    steps = ridge_scores(labelled, model).groupBy(_step().alias("step")).agg(
        F.avg("label").alias("mean"), F.count(F.lit(1)).alias("n")).orderBy("step").collect()
    x, y = isotonic(*(np.array([r[i] for r in steps], float) for i in range(3)))
    # Interpolated between the calibrated steps; at most 2 * SCORE_STEPS values.
    grid = np.arange(-SCORE_STEPS // 2, SCORE_STEPS * 3 // 2 + 1)
    values = F.lit(np.interp(grid, x, y).round(6).tolist())
    raw = ridge_scores(statistics.withColumn("fold", F.lit(None).cast("int")), model)
    return raw.select("doc_id", F.element_at(values, _step() + SCORE_STEPS // 2 + 1).alias("score"))


def held_out() -> Column:
    """A fifth of all documents, by id, is never learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from learning."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out())
    scores = quality_scores(read_documents(spark, tables_dir), labels)
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
