"""Byte-level BPE encoding and decoding of whole documents.

Natural text repeats its words, so each distinct word is encoded once for the
whole corpus instead of once per occurrence:

1. Documents are split into words (pre-tokens) by the vocabulary's split pattern.
   Documents are taken in chunks; a chunk keeps its list of distinct words and, per
   document, the sequence of positions in that list.
2. The chunks' words are shuffled by their hash, which brings a word from all chunks
   together; the merges run once for it.
3. The token ids go back to the chunks by chunk number, and each document is
   reassembled by position.

Decoding looks every id up in the vocabulary's table of token bytes. That table is
as large as the vocabulary file and does not grow with the corpus, so it travels to
the tasks as a broadcast.

A word reaches the shuffle once per chunk, so even the commonest word gives one task
only as many rows as there are chunks. Memory follows ``CHUNK_CHARS`` or the longest
document, whichever is larger.

Rules for odd input: a null or empty text has no tokens (an empty list) and decodes
to no bytes; a null id stays null; repeated rows are encoded each for itself; text
that spells a special token is ordinary text; an id that is not in the vocabulary
stops decoding with an error.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
import zlib

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.arrays import gather, pack, unpack
from frostline.llm.corpus import read_documents

# The split pattern published with the rank files: contractions, letters, digits, other
# signs (each with one leading space), and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
CHUNK_CHARS = 6_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their rank, which is also their id, from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def default_ranks() -> dict[bytes, int]:
    """The ranks in the folder that the environment variable TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


class _WordEncoder:
    """Encodes single words from broadcast ranks; each worker builds the merges once."""

    built: dict[str, object] = {}

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        self.ranks, self.key = spark.sparkContext.broadcast(ranks), uuid.uuid4().hex

    def __call__(self, words: list[str]) -> list[list[int]]:
        import tiktoken

        if self.key not in self.built:
            self.built.clear()
            self.built[self.key] = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks.value,
                                                     special_tokens={})
        return list(map(self.built[self.key].encode_ordinary, words))


def _pack_words(words: list[str]) -> bytes:
    """Words in UTF-8, each followed by a byte that UTF-8 never uses."""
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(b"".join(word.encode() + b"\xff" for word in words))


def _unpack_words(packed: bytes) -> list[str]:
    import zstandard

    return [word.decode() for word in zstandard.ZstdDecompressor().decompress(packed).split(b"\xff")[:-1]]


CHUNKS = "chunk long, doc_ids array<long>, lengths array<int>, codes binary, words array<binary>"


def _split(batches, chunk_chars: int, parts: int):
    """Cuts documents into words; one row per chunk of documents. A chunk's distinct words
    are dealt to ``parts`` lists by their hash, and a word's code is its place in them."""
    import regex

    words_of = regex.compile(SPLIT_PATTERN).findall

    class Positions(dict):
        def __missing__(self, word):
            self[word] = position = len(self)
            return position

    def row(positions, ids, codes):
        words = list(positions)
        part = np.fromiter((zlib.crc32(word.encode()) % parts for word in words), np.int64, len(words))
        order = np.argsort(part, kind="stable")
        place = np.empty(len(words), np.uint32)
        place[order] = np.arange(len(words))
        borders = np.searchsorted(part[order], np.arange(parts + 1))
        lists = [_pack_words([words[i] for i in order[a:b]]) for a, b in zip(borders[:-1], borders[1:])]
        packed = pack(place[np.concatenate(codes)] if words else np.zeros(0, np.uint32))
        # Named by its content, so that a repeated task gives the same chunk the same name.
        name = hashlib.blake2b(packed + b"".join(lists), digest_size=8)
        return pa.RecordBatch.from_arrays([
            pa.array([int.from_bytes(name.digest(), "little", signed=True)], pa.int64()),
            pa.array([ids], pa.list_(pa.int64())), pa.array([[len(c) for c in codes]], pa.list_(pa.int32())),
            pa.array([packed], pa.binary()), pa.array([lists], pa.list_(pa.binary()))],
            ["chunk", "doc_ids", "lengths", "codes", "words"])

    positions, ids, codes, chars = Positions(), [], [], 0
    for batch in batches:
        for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = value.as_py()  # one at a time
            words = words_of(text or "")
            ids.append(doc_id)
            codes.append(np.fromiter(map(positions.__getitem__, words), np.uint32, len(words)))
            chars += len(text or "")
            if chars >= chunk_chars:
                yield row(positions, ids, codes)
                positions, ids, codes, chars = Positions(), [], [], 0
    if ids:
        yield row(positions, ids, codes)


def _word_lists(batches):
    """One row per chunk and part."""
    for batch in batches:
        for chunk, lists in zip(batch["chunk"].to_pylist(), batch["words"].to_pylist()):
            yield pa.RecordBatch.from_arrays([
                pa.array([chunk] * len(lists), pa.int64()), pa.array(range(len(lists)), pa.int32()),
                pa.array(lists, pa.binary())], ["chunk", "part", "words"])


def _encode_words(batches, encode: _WordEncoder):
    """Token ids of the words in each list. All lists of a part are in one task, which
    encodes a word when it meets it first."""
    known: dict[str, bytes] = {}  # ids of four bytes each; arrays would take several times as much
    for batch in batches:
        lengths, ids = [], []
        for packed in batch["words"].to_pylist():
            words = _unpack_words(packed)
            new = [word for word in words if word not in known]
            known.update(zip(new, (np.array(i, np.uint32).tobytes() for i in encode(new))))
            tokens = [known[word] for word in words]
            lengths.append(pack(np.array([len(t) // 4 for t in tokens], np.uint32)))
            ids.append(pack(np.frombuffer(b"".join(tokens), np.uint32)))
        yield pa.RecordBatch.from_arrays([batch["chunk"], batch["part"], pa.array(lengths, pa.binary()), pa.array(ids, pa.binary())],
                                         ["chunk", "part", "lengths", "ids"])


def _reassemble(chunks: pa.Table, words: pa.Table) -> pa.Table:
    """Documents of a chunk as token ids, from the ids of the chunk's words."""
    _, first = np.unique(words["part"].to_numpy(), return_index=True)
    if not len(chunks) or not len(first):
        raise RuntimeError("a chunk changed while it was encoded; store the documents as a table first")
    words = words.take(first)
    lengths = np.concatenate([unpack(x) for x in words["lengths"].to_pylist()]).astype(np.int64)
    values = np.concatenate([unpack(x) for x in words["ids"].to_pylist()]).astype(np.int32)
    starts = np.cumsum(lengths) - lengths
    tables = []
    for chunk in chunks.to_pylist():  # more than one only if all their texts are the same
        codes = unpack(chunk["codes"])
        tokens_before = np.concatenate([[0], np.cumsum(lengths[codes])])
        words_before = np.concatenate([[0], np.cumsum(chunk["lengths"], dtype=np.int64)])
        # Some words at a time: finding their ids takes several times as much memory as the ids.
        ids = [gather(values, starts[part], lengths[part]) for part in np.array_split(codes, len(codes) // 100_000 + 1)]
        tables.append(pa.table({
            "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
            "ids": pa.ListArray.from_arrays(pa.array(tokens_before[words_before], pa.int32()), pa.array(np.concatenate(ids)))}))
    return pa.concat_tables(tables)


def encode(documents: DataFrame, ranks: dict[bytes, int], chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """(doc_id, ids): every document's token ids, as an array."""
    spark = documents.sparkSession
    encoder, parts = _WordEncoder(spark, ranks), int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Both uses below read the same shuffle, so a document is cut into words once.
    chunks = documents.select("doc_id", "text").mapInArrow(lambda b: _split(b, chunk_chars, parts), CHUNKS).repartition("chunk")
    words = chunks.mapInArrow(_word_lists, "chunk long, part int, words binary").repartition("part").mapInArrow(
        lambda b: _encode_words(b, encoder), "chunk long, part int, lengths binary, ids binary")
    return chunks.groupBy("chunk").cogroup(words.groupBy("chunk")).applyInArrow(
        _reassemble, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that its ``ids`` stand for."""
    tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
    if sorted(ranks.values()) != list(range(len(tokens))):
        raise ValueError("token ids must run from 0 without gaps")
    table = encoded.sparkSession.sparkContext.broadcast((
        np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens], np.int64)))

    def look_up(batches):
        values, lengths = table.value
        starts = np.cumsum(lengths) - lengths
        for batch in batches:
            ids = batch["ids"]
            flat, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
            texts = [gather(values, starts[part], lengths[part]).tobytes()
                     for part in (flat[a:b] for a, b in zip(offsets[:-1], offsets[1:]))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(look_up, f"{schema}, decoded binary")


def with_digests(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids) with the number of tokens and digests of the ids and the decoded bytes."""
    return decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "ids")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the decoded bytes."""
    ranks = default_ranks()
    return with_digests(encode(read_documents(spark, tables_dir), ranks), ranks).drop("ids")
