"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Documents whose shingle sets have a Jaccard similarity of at least ``SIMILARITY`` are linked, and
linked documents form groups.

1. *Signatures.* Each text becomes its set of distinct shingles, a short MinHash
   signature and a 128-bit fingerprint. Equal sets are one set from here on, however
   many documents share it.
2. *Chosen paths* (Christiani, Pagh and Sivertsen). In each of several independent trees, a
   node picks one or two positions of the signature, and a set goes on to the child of
   the value it has there. Similar sets keep meeting; others part. Small nodes are compared
   exhaustively by signature. A large node that hardly shrinks when branched is compared with
   one of its sets, its centre. Sets that are unlike the centre are then compared with all sets
   of the node, in blocks of bounded size; if they are the larger part, the node branches on.
3. *Candidate clusters.* What the trees found similar is joined into clusters.
4. *Confirmation on full sets.* Every set of a cluster is compared with one centre. Two sets
   linked with the centre are in one group already, so only the others are compared with
   all sets of the cluster, in blocks of bounded size. No pair between different groups
   is left out, and no group is expanded into its pairs.

Signatures and trees can miss a link at the least similarity with a probability below one in a
thousand as long as nodes are no deeper than five levels; links that are reported are exact.

Rules for odd input: a text with fewer words than a shingle is one shingle; a null text or one
without words has no shingles and no links; repeated rows are equal sets; a document without
an id takes part in exact copies only; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.corpus import read_documents, written
from frostline.llm.word_arrays import Words, mix, word_slices
from frostline.operators.components import connected_components
from frostline.operators.skew import join_group_values

SHINGLE_WORDS = 5
SIMILARITY = 80  # per cent
TREES = 10
POSITIONS = 64  # signature length in bytes
ALIKE = 0.6  # share of equal positions: four standard deviations below the similarity
LEAF = 400
FIRST_NODES = 32  # sets of a large node from which its centre is chosen
HOT_NODE = 100_000  # rows of one node that a task takes
BLOCK = 1_000  # sets compared at a time
FACTORS = np.random.default_rng(9).integers(0, 2**63, (2, POSITIONS), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's begin."""
    h, sets = words.hashes, []
    joined = np.zeros(len(h), np.uint64)
    for k in range(size):
        joined[:len(h) - k] = mix(joined[:len(h) - k] * np.uint64(31) + h[k:])
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            own = np.sort(joined[a:b - size + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            whole = np.uint64(b - a)
            for word in h[a:b]:
                whole = mix(np.array([whole * np.uint64(31) ^ word]))[0]
            sets.append(np.array([whole]))
        else:
            sets.append(h[:0])
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def _fingerprints(shingles: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """16 bytes per set; ``filled`` are the starts of sets that are not empty."""
    return np.column_stack([np.add.reduceat(mix(shingles + np.uint64(1)), filled),
                            np.bitwise_xor.reduceat(mix(shingles * np.uint64(7)), filled)]).view("S16").ravel()


def _signatures(shingles: np.ndarray, filled: np.ndarray) -> np.ndarray:
    out = np.empty((len(filled), POSITIONS), np.uint8)
    for k in range(POSITIONS):
        least = np.minimum.reduceat(shingles * FACTORS[0, k] + FACTORS[1, k], filled)
        out[:, k] = mix(least) & np.uint64(255)
    return out


def _fixed(rows: np.ndarray) -> pa.Array:
    """Equally long byte rows as an Arrow column."""
    size = rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [
        None, pa.py_buffer(np.arange(0, (len(rows) + 1) * size, size, dtype=np.int32).tobytes()), pa.py_buffer(rows.tobytes())])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    if not len(column):
        return np.zeros((0, size), np.uint8)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].reshape(-1, size)


def described(documents: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, signature); the last two are null without shingles."""
    def describe(batches):
        for batch in batches:
            for start, stop, words in word_slices(batch["text"]):
                shingles, starts = shingle_sets(words, size)
                counts = np.diff(starts)
                full = np.flatnonzero(counts)
                place = np.full(len(counts), -1)
                place[full] = np.arange(len(full))
                place = pa.array(place, mask=place < 0)
                if len(full):
                    prints = _fingerprints(shingles, starts[full]).view(np.uint8).reshape(-1, 16)
                    columns = [_fixed(prints).take(place), _fixed(_signatures(shingles, starts[full])).take(place)]
                else:
                    columns = [pa.nulls(len(counts), pa.binary())] * 2
                yield pa.RecordBatch.from_arrays([batch["doc_id"][start:stop], pa.array(counts, pa.int64()), *columns],
                                                 ["doc_id", "n_shingles", "set_id", "signature"])

    return documents.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_id binary, signature binary")


def _children(nodes: np.ndarray, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, child) pairs: every node goes by one position, and one node in four by a second."""
    draws = mix(nodes)
    rows = np.arange(len(nodes))
    second = np.flatnonzero(draws >> np.uint64(62) == 0)
    rows = np.concatenate([rows, second])
    turn = np.concatenate([np.zeros(len(nodes), np.uint64), np.ones(len(second), np.uint64)])
    position = (draws[rows] + turn * np.uint64(1 + 2 * 11)) % np.uint64(POSITIONS)
    value = signatures[rows, position.astype(int)]
    return rows, mix(nodes[rows] * np.uint64(3) + (position << np.uint64(8)) + value)


def _branch(sets: DataFrame, trees: int) -> DataFrame:
    """Nodes one level further down; sets without a node start at the roots and go down two."""
    roots = "node" not in sets.columns

    def branch(batches):
        for batch in batches:
            signatures = _matrix(batch["signature"], POSITIONS)
            if roots:
                at = np.tile(np.arange(len(signatures)), trees)
                nodes = np.repeat(mix(np.arange(1, trees + 1, dtype=np.uint64)), len(signatures))
                rows, nodes = _children(nodes, signatures[at])
                at = at[rows]
                parent = pa.nulls(0, pa.int64())
            else:
                at, nodes = np.arange(len(signatures)), batch["node"].to_numpy().view(np.uint64)
            rows, nodes = _children(nodes, signatures[at])
            at = pa.array(at[rows])
            parent = batch["n"].take(at) if not roots else pa.nulls(len(at), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), parent, batch["set_id"].take(at),
                                              batch["signature"].take(at)], ["node", "parent_n", "set_id", "signature"])

    return sets.mapInArrow(branch, "node long, parent_n long, set_id binary, signature binary")


def leaders(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n items the smallest item that the pairs (a, b) connect it with."""
    lead = np.arange(n)
    while len(a):
        least = np.minimum(lead[a], lead[b])
        before = lead.copy()
        np.minimum.at(lead, a, least)
        np.minimum.at(lead, b, least)
        lead = lead[lead]
        if np.array_equal(lead, before):
            break
    return lead


FOUND = "u binary, v binary, node long, n long, dense boolean, set_id binary, signature binary"


def _connecting(u: pa.Array, v: pa.Array, left: list, right: list) -> pa.Table:
    """(u, v): each set with the first one that the given pairs of places in ``u`` and ``v`` connect it with."""
    lead = leaders(len(u) + len(v), np.concatenate([*left, [0]]).astype(int), len(u) + np.concatenate([*right, [-len(u)]]).astype(int))
    found = np.flatnonzero(lead != np.arange(len(lead)))
    both = pa.concat_arrays([u, v])
    return pa.table({"u": both.take(pa.array(found)), "v": both.take(pa.array(lead[found]))})


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a == b).sum(-1) >= ALIKE * POSITIONS


def _compare_nodes(batches):
    """Rows of a small node give (u, v): each set with the first set that similar sets
    connect it with. Rows of a large node pass through. Rows come node by node."""
    names = ["u", "v", "node", "n", "dense", "set_id", "signature"]

    def compare(rows: pa.Table):
        table = rows.combine_chunks()
        node = table["node"].to_numpy()
        signatures = _matrix(table["signature"].chunk(0), POSITIONS)
        left, right = [], []
        for step in range(1, len(node)):
            i = np.flatnonzero(node[:-step] == node[step:])
            if not len(i):
                break
            i = i[_alike(signatures[i], signatures[i + step])]
            left.append(i)
            right.append(i + step)
        lead = leaders(len(node), np.concatenate([*left, node[:0]]).astype(int), np.concatenate([*right, node[:0]]).astype(int))
        found = np.flatnonzero(lead != np.arange(len(node)))
        u, v = (table["set_id"].chunk(0).take(pa.array(i)) for i in (found, lead[found]))
        nothing = [pa.nulls(len(found), kind) for kind in (pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary())]
        return pa.RecordBatch.from_arrays([u, v, *nothing], names)

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        open_rows = rows.filter(rows["large"]).combine_chunks()
        if len(open_rows):
            nothing = pa.nulls(len(open_rows), pa.binary())
            yield from pa.Table.from_arrays([nothing, nothing, *(open_rows[c] for c in names[2:])], names).to_batches()
        rows = rows.filter(pc.invert(rows["large"]))
        rows = rows if held is None else pa.concat_tables([held, rows])
        if len(rows):
            node = rows["node"].to_numpy()
            last = int(np.flatnonzero(node != node[-1])[-1]) + 1 if (node != node[-1]).any() else 0
            if last:
                yield compare(rows.slice(0, last))
            held = rows.slice(last)
    if held is not None and len(held):
        yield compare(held)


def _centre(rows: pa.Table) -> pa.Table:
    """Of some sets of a node the one that most of them are like."""
    signatures = _matrix(rows["signature"].combine_chunks(), POSITIONS)
    best = int(_alike(signatures[:, None], signatures).sum(1).argmax())
    return rows.slice(best, 1).select(["node", "n", "set_id", "signature"]).rename_columns(["node", "n", "centre", "centre_signature"])


def _like_centre(batches):
    for batch in batches:
        linked = _alike(_matrix(batch["signature"], POSITIONS), _matrix(batch["centre_signature"], POSITIONS))
        columns = ["node", "n", "set_id", "signature", "centre"]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(linked)], [*columns, "linked"])


def _alike_across(rows: pa.Table, others: pa.Table) -> pa.Table:
    """Similar sets between a block of a node's sets and some that are unlike its centre."""
    u, v = rows["set_id"].combine_chunks(), others["other_id"].combine_chunks()
    signatures, left, right = _matrix(rows["signature"].combine_chunks(), POSITIONS), [], []
    for j, other in enumerate(_matrix(others["other_signature"].combine_chunks(), POSITIONS)):
        i = np.flatnonzero(_alike(signatures, other))
        left.append(i)
        right.append(np.full(len(i), j))
    return _connecting(u, v, left, right)


def _in_part(count: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col(count))


def _every_part(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def _compare_large(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For large nodes (node, n, set_id, signature) the pairs that connect all similar sets, and the
    rows of nodes that consist of different sets for the most part and have to branch on."""
    order = Window.partitionBy("node").orderBy(F.xxhash64("set_id", "node"))
    first = nodes.withColumn("place", F.row_number().over(order)).where(F.col("place") <= FIRST_NODES)
    centres = first.select("node", "n", "set_id", "signature").groupBy("node").applyInArrow(
        _centre, "node long, n long, centre binary, centre_signature binary")
    rows = join_group_values(nodes, centres, ["node"], ["centre", "centre_signature"], "n", HOT_NODE)
    rows = written(rows.mapInArrow(
        _like_centre, "node long, n long, set_id binary, signature binary, centre binary, linked boolean"), "like-centre")
    near = rows.where("linked and set_id <> centre").select(F.col("set_id").alias("u"), F.col("centre").alias("v"))

    sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.count_if(~F.col("linked")).alias("apart"))
    rows = join_group_values(rows, sizes.withColumn("sets", F.col("size")), ["node"], ["sets", "apart"], "size", HOT_NODE)
    rest = rows.where("apart > 0 and 2 * apart <= sets").withColumns({
        "blocks": F.expr(f"sets div {BLOCK} + 1"), "parts": F.expr(f"apart div {BLOCK} + 1")})
    blocks = rest.select("node", _in_part("blocks").alias("block"), _every_part("parts").alias("part"), "set_id", "signature")
    others = rest.where("not linked").select(
        F.col("node").alias("node_"), _every_part("blocks").alias("block_"), _in_part("parts").alias("part_"),
        F.col("set_id").alias("other_id"), F.col("signature").alias("other_signature"))
    across = blocks.groupBy("node", "block", "part").cogroup(others.groupBy("node_", "block_", "part_")).applyInArrow(
        _alike_across, "u binary, v binary")
    return near.union(across), rows.where("2 * apart > sets").select("node", "n", "set_id", "signature")


def similar_sets(sets: DataFrame, trees: int = TREES, leaf: int = LEAF) -> DataFrame:
    """(u, v): pairs that connect all sets (set_id, signature) whose signatures are alike."""
    found, level = [], sets
    while True:
        nodes = _branch(level, trees)
        # The rows of a node with a large part of all sets are spread over tasks. Such nodes are
        # never compared here, so it doesn't matter which rows meet. Every 64th set shows them.
        some = _branch(level.where(F.pmod(F.xxhash64("set_id"), F.lit(64)) == 0), trees)
        hot = some.groupBy("node").agg((64 * F.count(F.lit(1))).alias("about")).where(F.col("about") > HOT_NODE)
        salt = F.coalesce(F.pmod(F.xxhash64("set_id", "node"), F.ceil(F.col("about") / HOT_NODE)), F.lit(0))
        size = F.coalesce("about", F.count(F.lit(1)).over(Window.partitionBy("node", "salt")))
        nodes = nodes.join(F.broadcast(hot), "node", "left").withColumn("salt", salt).withColumn("n", size).where("n > 1")
        large = F.col("n") > leaf
        dense = large & (F.coalesce("parent_n", 3 * F.col("n")) <= 2 * F.col("n"))
        rows = nodes.select("node", "n", large.alias("large"), dense.alias("dense"), "set_id", "signature").sortWithinPartitions("node")
        out = written(rows.mapInArrow(_compare_nodes, FOUND), "similar-sets")
        found.append(out.where("v is not null").select("u", "v"))
        level = out.where("v is null and not dense").select("node", "n", "set_id", "signature")
        whole = out.where("dense").select("node", "n", "set_id", "signature")
        if not whole.isEmpty():
            pairs, mixed = _compare_large(whole)
            found.append(written(pairs, "similar-in-large-nodes"))
            level = written(level.union(mixed), "open-nodes")
        if level.isEmpty():
            return reduce(DataFrame.union, found).distinct()


def _linked(shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 100 * shared >= SIMILARITY * (a + b - shared)


def _sets_of(batches, size: int):
    """The full sets of texts, for rows whose set is the one looked for."""
    for batch in batches:
        for start, stop, words in word_slices(batch["text"]):
            shingles, starts = shingle_sets(words, size)
            full = np.flatnonzero(np.diff(starts))
            prints = _fingerprints(shingles, starts[full]).tolist() if len(full) else []
            wanted = batch["set_id"][start:stop].to_pylist()
            keep = [i for i, p in zip(full, prints) if p.ljust(16, b"\0") == wanted[i]]
            rows = batch.slice(start, stop - start).take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays([
                rows["cluster"], rows["set_id"], pa.array([shingles[starts[i]:starts[i + 1]].tobytes() for i in keep], pa.binary())],
                ["cluster", "set_id", "shingles"])


def _with_centre(batches):
    for batch in batches:
        linked = []
        for own, centre in zip(batch["shingles"], batch["centre_shingles"]):
            own, centre = (np.frombuffer(x.as_buffer(), np.uint64) for x in (own, centre))
            shared = len(own) + len(centre) - len(np.union1d(own, centre))
            linked.append(bool(_linked(shared, len(own), len(centre))))
        yield pa.RecordBatch.from_arrays([batch["cluster"], batch["set_id"], batch["centre"], pa.array(linked, pa.bool_())],
                                         ["cluster", "set_id", "centre", "linked"])


def _across(rows: pa.Table, others: pa.Table) -> pa.Table:
    """Links between a block of a cluster's sets and some that its centre doesn't reach."""
    u, v = rows["set_id"].combine_chunks(), others["other_id"].combine_chunks()
    left, right = [], []
    if len(u) and len(v):
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["shingles"].combine_chunks()]
        sizes = np.array([len(s) for s in sets])
        known, code = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        for j, other in enumerate(others["other_shingles"].combine_chunks()):
            other = np.frombuffer(other.as_buffer(), np.uint64)
            has = np.isin(known, other, assume_unique=True)
            i = np.flatnonzero(_linked(np.add.reduceat(has[code].astype(np.int64), starts), sizes, len(other)))
            left.append(i)
            right.append(np.full(len(i), j))
    return _connecting(u, v, left, right)


def _components(pairs: DataFrame) -> DataFrame:
    """(set_id, component) from pairs of set ids."""
    groups = connected_components(pairs.select(F.hex("u").alias("u"), F.hex("v").alias("v")))
    return groups.select(F.unhex("node").alias("set_id"), F.unhex("component").alias("component"))


def confirmed_links(documents: DataFrame, sets: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """(u, v): links on full sets that connect all linked sets among the clusters of ``pairs``."""
    clusters = _components(pairs).withColumnRenamed("component", "cluster")
    members = clusters.join(sets.select("set_id", "doc_id"), "set_id")
    full = documents.select("doc_id", "text").join(members, "doc_id").mapInArrow(
        lambda b: _sets_of(b, size), "cluster binary, set_id binary, shingles binary")
    full = written(full, "candidate-sets").dropDuplicates(["set_id"])
    centre = full.groupBy("cluster").agg(F.min("set_id").alias("centre"))
    centre = centre.join(full.select(F.col("set_id").alias("centre"), F.col("shingles").alias("centre_shingles")), "centre")
    stars = written(full.join(centre, "cluster").mapInArrow(
        _with_centre, "cluster binary, set_id binary, centre binary, linked boolean"), "linked-with-centre")

    # A pair of sets needs no centre if one of them was compared with it already.
    rest = stars.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("linked")).alias("m")).where("m > 0 and n > 2")
    rest = rest.select("cluster", F.expr(f"n div {BLOCK} + 1").alias("blocks"), F.expr(f"m div {BLOCK} + 1").alias("parts"))
    rows = full.join(rest, "cluster").select("cluster", _in_part("blocks").alias("block"), _every_part("parts").alias("part"), "set_id", "shingles")
    others = full.join(stars.where("not linked").select("set_id"), "set_id").join(rest, "cluster").select(
        F.col("cluster").alias("cluster_"), _every_part("blocks").alias("block_"), _in_part("parts").alias("part_"),
        F.col("set_id").alias("other_id"), F.col("shingles").alias("other_shingles"))
    across = rows.groupBy("cluster", "block", "part").cogroup(others.groupBy("cluster_", "block_", "part_")).applyInArrow(_across, "u binary, v binary")
    return stars.where("linked and set_id <> centre").select(F.col("set_id").alias("u"), F.col("centre").alias("v")).union(across)


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest id in its group)
    and kept (whether that is its own)."""
    described_rows = written(described(documents, shingle_words), "shingle-signatures")
    sets = written(described_rows.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "shingle-sets")
    pairs = similar_sets(sets.select("set_id", "signature"))
    links = _components(written(confirmed_links(documents, sets, written(pairs, "similar-pairs"), shingle_words), "confirmed-links"))
    grouped = described_rows.select("doc_id", "n_shingles", "set_id").join(links, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    first = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents that stay: of each group the one with the smallest id."""
    kept = near_duplicate_groups(documents, shingle_words).where("kept").select("doc_id").distinct()
    return documents.alias("d").join(kept.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")), "left_semi")


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_duplicate_groups(read_documents(spark, tables_dir), shingle_words=2)
