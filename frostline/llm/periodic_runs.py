"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a maximal stretch of consecutive words with smallest period q (words q apart are
identical) that holds at least three periods and ``min_words`` words. Looping generators,
stuck crawlers and pasted tables leave such stretches. Keeping the first period and dropping
the rest collapses a run to what it says once.

Most words of a corpus lie in no run. In a run, every word lies in a sequence of ``_seed_words``
words that occurs twice, so only stretches covered by repeated sequences are searched; hashes
find them, and equal hashes of different words merely add to what is searched. In a stretch,
a suffix automaton knows all sequences of words. Its tree of suffix links is visited
as in a link-cut tree: appending word i makes i the last occurrence of every sequence that
ends there, which recolours the path from the prefix's state to the root. A recoloured piece
whose last occurrence was j tells that its longest sequence also ended at j; where it is at least
twice as long as i - j, the words up to i repeat with period i - j. Each word of a run after its
third period reports the same start and period, and the last report gives its end.

The pieces of a path lie on one stack per heavy chain of the tree, so a visit touches
O(log n) pieces on average, also in a text that repeats a single word.

Rules for odd input: a null or empty text has no words and no runs and collapses to an empty
text; white space around and between words doesn't matter; runs may overlap, and each
is reported; repeated rows, null ids and further columns pass through, but a column named
``runs`` is replaced; an empty table gives an empty result. A text is searched in
one piece, with memory in proportion to its repeated words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostline.llm.corpus import text_or_empty

MIN_WORDS = 24
MIN_PERIODS = 3  # below three, a stretch can have a second, longer period
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))
BATCH_BYTES = 8_000_000


def _seed_words(min_words: int) -> int:
    """Length of a word sequence that every run repeats one period later."""
    shortest = min_words // MIN_PERIODS
    return min(min_words - shortest, (MIN_PERIODS - 1) * (shortest + 1))


def repeated_stretches(codes: np.ndarray, seed: int) -> list[tuple[int, int]]:
    """(from, to) of the stretches covered by sequences of ``seed`` words that occur twice."""
    if len(codes) <= seed:
        return []
    hashes, width = codes.astype(np.uint64) + np.uint64(1), 1
    while width < seed:  # doubles the width, with an overlap in the last step
        step = min(width, seed - width)
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + (hashes[step:] ^ (hashes[step:] >> np.uint64(29)))
        width += step
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return []
    change = np.zeros(len(codes) + 1, np.int64)
    repeated = np.zeros(len(hashes), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    starts = np.flatnonzero(repeated)
    change[starts] += 1
    change[starts + seed] -= 1
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest sequence of every state, and the state of every prefix."""
    follow, link, longest, prefixes, last = [{}], [-1], [0], [], 0
    for size, word in enumerate(words, 1):
        state = len(link)
        follow.append({})
        longest.append(size)
        link.append(0)
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at >= 0:
            target = follow[at][word]
            if longest[target] > longest[at] + 1:  # only its shorter sequences end here, too
                shorter = len(link)
                follow.append(follow[target].copy())
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = shorter
                while at >= 0 and follow[at].get(word) == target:
                    follow[at][word] = shorter
                    at = link[at]
                target = shorter
            link[state] = target
        prefixes.append(state)
        last = state
    return link, longest, prefixes


def _chain_tops(link: list[int], longest: list[int]) -> list[int]:
    """For every state, the uppermost one of its heavy chain."""
    downwards = np.argsort(longest, kind="stable").tolist()
    size, heavy = [1] * len(link), [0] * len(link)
    for state in reversed(downwards[1:]):
        size[link[state]] += size[state]
    for state in downwards[1:]:
        best = heavy[link[state]]
        if not best or size[state] > size[best]:
            heavy[link[state]] = state
    top = list(range(len(link)))
    for state in downwards[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def runs_in(words: list[int], min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start and period."""
    link, longest, prefixes = suffix_automaton(words)
    top = _chain_tops(link, longest)
    pieces: dict[int, list[tuple[int, int]]] = {}  # per chain: (longest sequence, last end), uppermost piece last
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        seen = -1  # last end of the chain's uppermost piece, which may go on in the next chain
        while state > 0:
            chain, reach = pieces.setdefault(top[state], []), longest[state]
            covered, below = 0, seen
            seen = chain[-1][1] if chain else -1
            while covered < reach and chain:
                length, before = chain[-1]
                covered, period = min(length, reach), end - before
                if before != below and covered >= (MIN_PERIODS - 1) * period and covered + period >= min_words:
                    ends[end - covered - period + 1, period] = end
                if length <= reach:
                    chain.pop()
            chain.append((reach, end))
            state = link[top[state]]
    return [(start, end - start + 1, period) for (start, period), end in sorted(ends.items())]


def find_runs(words: list[bytes], min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs among the words of one text."""
    seed = _seed_words(min_words)
    if len(words) < min_words:
        return []
    codes = pd.factorize(np.array(words, dtype=object))[0]
    return [(start + a, length, period) for a, b in repeated_stretches(codes, seed)
            for start, length, period in runs_in(codes[a:b].tolist(), min_words)]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def collapse_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with ``runs`` (start, length, period in words of the old text) and with a new
    ``text``: its words joined by single spaces, of every run the first period only."""
    rows = documents.drop("runs").withColumn("text", text_or_empty())
    names, runs_type = rows.columns, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, start = batch.column(names.index("text")), 0
            while start < len(batch):
                found, collapsed, size, stop = [], [], 0, start
                while stop < len(batch) and size < BATCH_BYTES:
                    words = texts[stop].as_py().encode().split()  # splits at the six ASCII white spaces
                    runs = find_runs(words, min_words)
                    found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                    collapsed.append(b" ".join(_collapsed(words, runs) if runs else words))
                    size += len(collapsed[-1])
                    stop += 1
                columns = dict(zip(names, batch.slice(start, stop - start).columns))
                columns |= {"text": pa.array(collapsed, pa.binary()).cast(pa.string()), "runs": pa.array(found, runs_type)}
                yield pa.RecordBatch.from_pydict(columns)
                start = stop

    return rows.mapInArrow(search, T.StructType([*rows.schema, T.StructField("runs", RUNS)]))


def strongest(runs: Column) -> Column:
    """The run that holds the most periods; of equals, the first. Null without runs."""
    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.reduce(runs, F.lit(None).cast(RUNS.elementType), better)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the strongest one, and digests of all runs and of the
    collapsed text."""
    found = collapse_runs(documents.select("doc_id", "text")).withColumn("best", strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
