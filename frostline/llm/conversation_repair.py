"""Repair of conversations whose messages are missing, blank, repeated, cut off or out of turn.

A repaired conversation is empty, or one system message at most and then user and assistant in
turn, ending with the assistant. Every message is kept (free), given another role (2) or deleted
(3), and empty messages may be inserted (2); blank and repeated messages must go, and a
cut-off message that stays costs 1. The cheapest repair is a shortest path through a lattice
whose nodes are (messages read, last role written). Of equally cheap repairs the one with the least
audit is taken: the initials of its edits (Delete, Insert, Keep, Rerole) in order.

The path is found by Dijkstra's method from both ends. The two searches stop once their
next costs add up to more than the best crossing; by then every equally cheap path
crosses at a node that both have reached, and the least concatenated audit wins.

A conversation of any length is cut into blocks. A block's cheapest paths between all pairs of roles
are found on their own, then joined in pairs; only one letter per message and path is held.

Rules for odd input: messages are ordered by turn, null turns first, and within a turn by
a hash of role and text; null roles and texts are read as one space; a null conversation id
is a conversation of its own; roles count by their first letter, in lower case; an empty table
gives an empty result. Further columns are left out, since inserted messages have none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.corpus import WHITE_SPACE, written
from frostline.llm.sharding import positions

BLOCK = 256  # messages
START, SYSTEM, USER, ASSISTANT = "-", "s", "u", "a"  # last role written
STATES = START + SYSTEM + USER + ASSISTANT
DELETE, RENAME, INSERT, CUT_OFF = 3, 2, 2, 1
BLANK, REPEATED, TRUNCATED, SOUND = "b", "d", "t", "-"

LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

Paths = dict[tuple[str, str], tuple[int, str]]  # (role before, role after) -> cost, audit
PATHS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))


def _turn(state: str) -> str:
    """Who speaks next: the role of an inserted or renamed message."""
    return ASSISTANT if state == USER else USER


def _steps(state: str, initial: str, fault: str) -> list[tuple[str, str, int]]:
    """(edit, next role written, cost) of the ways past one message."""
    steps = [("D", state, DELETE)]
    if fault not in (BLANK, REPEATED):
        extra = CUT_OFF * (fault == TRUNCATED)
        steps.append(("R", _turn(state), RENAME + extra))
        if initial == _turn(state) or (initial == SYSTEM and state == START):
            steps.append(("K", initial, extra))
    return steps


def cheapest(initials: str, faults: str, before: str, after: str) -> tuple[int, str] | None:
    """Cost and least audit of the cheapest repair that starts after role ``before`` and ends with ``after``."""
    n = len(initials)
    goal = (n, after)
    forward, backward = {(0, before): (0, "")}, {goal: (0, "")}
    ahead, behind = [(0, 0, before)], [(0, -n, after)]  # free steps only lead to later messages, so ties go by place
    done_ahead, done_behind = set(), set()
    best = float("inf")

    def reach(labels, heap, other, node, cost, audit, place):
        nonlocal best
        if node not in labels or (cost, audit) < labels[node]:
            if node not in labels or cost < labels[node][0]:
                heappush(heap, (cost, place, node[1]))
            labels[node] = (cost, audit)
        if node in other:
            best = min(best, labels[node][0] + other[node][0])

    reach(forward, ahead, backward, (0, before), 0, "", 0)
    while ahead and behind and ahead[0][0] + behind[0][0] <= best:
        if ahead[0][0] <= behind[0][0]:
            cost, i, state = heappop(ahead)
            if (i, state) in done_ahead:
                continue
            done_ahead.add((i, state))
            audit = forward[i, state][1]
            reach(forward, ahead, backward, (i, _turn(state)), cost + INSERT, audit + "I", i)
            if i < n:
                for edit, role, price in _steps(state, initials[i], faults[i]):
                    reach(forward, ahead, backward, (i + 1, role), cost + price, audit + edit, i + 1)
        else:
            cost, place, state = heappop(behind)
            i = -place
            if (i, state) in done_behind:
                continue
            done_behind.add((i, state))
            audit = backward[i, state][1]
            for earlier in STATES:
                if _turn(earlier) == state:
                    reach(backward, behind, forward, (i, earlier), cost + INSERT, "I" + audit, place)
                if i:
                    for edit, role, price in _steps(earlier, initials[i - 1], faults[i - 1]):
                        if role == state:
                            reach(backward, behind, forward, (i - 1, earlier), cost + price, edit + audit, place + 1)
    crossings = [(cost + backward[node][0], audit + backward[node][1]) for node, (cost, audit) in forward.items() if node in backward]
    return min(crossings, default=None)


@lru_cache(100_000)
def block_paths(initials: str, faults: str) -> Paths:
    found = {(before, after): cheapest(initials, faults, before, after) for before in STATES for after in STATES}
    return {ends: path for ends, path in found.items() if path}


def joined(first: Paths, second: Paths) -> Paths:
    """Cheapest paths through two neighbouring blocks."""
    paths: Paths = {}
    for (before, middle), (cost, audit) in first.items():
        for (start, after), (more, rest) in second.items():
            if start == middle:
                paths[before, after] = min(paths.get((before, after), (float("inf"), "")), (cost + more, audit + rest))
    return paths


def repair(blocks: list[Paths]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation."""
    while len(blocks) > 1:
        blocks = [joined(*pair) if len(pair := blocks[i:i + 2]) == 2 else pair[0] for i in range(0, len(blocks), 2)]
    return min(blocks[0][START, end] for end in (START, ASSISTANT) if (START, end) in blocks[0])


def _keyed(conversations: DataFrame) -> DataFrame:
    """Messages with a hash of conversation, role and text as their ``key``."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    key = F.concat(F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")), F.lit(":"), F.length(role).cast("string"), F.lit(":"), role, text)
    return conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.unhex(F.md5(key.cast("binary"))).alias("key"))


def numbered_messages(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, key, initial, position, fault) per message; positions count over all
    conversations in order."""
    end, letter = F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), F.left("role", F.lit(1))
    fault = F.when(end == "", BLANK).when(~F.right(end, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    light = _keyed(conversations).select(
        "conv_id", "turn", "key", F.when(letter.isin(*STATES[1:]), letter).otherwise("x").alias("initial"), fault.alias("fault"))
    rows = written(positions(light, ["conv_id", "turn", "key"]), "numbered-messages")
    repeats = rows.groupBy("key").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    seen = (F.col("position") > F.col("first")) & (F.col("fault") != BLANK)
    return rows.join(repeats, "key", "left").withColumn("fault", F.when(seen, REPEATED).otherwise(F.col("fault"))).drop("first")


def audits(messages: DataFrame) -> DataFrame:
    """Per conversation of :func:`numbered_messages`: its first position, the initials and faults of
    its messages, how many neighbours are out of turn, and cost and audit of its repair."""
    letters = F.sort_array(F.collect_list(F.struct("position", "initial", "fault")))
    blocks = messages.groupBy("conv_id", F.expr(f"position div {BLOCK}").alias("block")).agg(letters.alias("m")).select(
        "conv_id", "block", F.col("m")[0]["position"].alias("first"), F.array_join("m.initial", "").alias("initials"), F.array_join("m.fault", "").alias("faults"))
    path = "struct<before: string, after: string, cost: long, audit: string>"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [[{"before": b, "after": a, "cost": cost, "audit": audit} for (b, a), (cost, audit) in block_paths(i, f).items()]
                     for i, f in zip(batch["initials"].to_pylist(), batch["faults"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, PATHS)], [*batch.schema.names, "paths"])

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [repair([{(p["before"], p["after"]): (p["cost"], p["audit"]) for p in block} for block in blocks])
                     for blocks in batch["paths"].to_pylist()]
            illegal = [sum(pair not in LEGAL for pair in zip(i, i[1:])) for i in batch["initials"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(illegal, pa.int64()), pa.array([cost for cost, _ in found], pa.int64()),
                 pa.array([audit for _, audit in found], pa.string())], [*batch.schema.names[:-1], "illegal", "cost", "audit"])

    kind = dict(messages.dtypes)["conv_id"]
    start = f"conv_id {kind}, first long, initials string, faults string"
    solved = blocks.mapInArrow(search, f"conv_id {kind}, block long, first long, initials string, faults string, paths array<{path}>")
    whole = solved.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "initials", "faults", "paths"))).alias("b")).select(
        "conv_id", F.col("b")[0]["first"].alias("first"), F.array_join("b.initials", "").alias("initials"),
        F.array_join("b.faults", "").alias("faults"), F.col("b.paths").alias("paths"))
    return whole.mapInArrow(connect, f"{start}, illegal long, cost long, audit string")


def written_roles(audit: str, initials: str) -> Iterator[tuple[int, str, int | None, str]]:
    """(step, edit, message number or None, role written) for every message of the repaired conversation."""
    state, message = START, 0
    for step, edit in enumerate(audit):
        if edit != "D":
            state = initials[message] if edit == "K" else _turn(state)
            yield step, edit, None if edit == "I" else message, state
        message += edit != "I"


def repaired_messages(conversations: DataFrame, messages: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, step, edit, role, text) of all repaired conversations; steps give the order."""
    kind = dict(messages.dtypes)["conv_id"]

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {USER: "user", ASSISTANT: "assistant"}
        for batch in batches:
            for conversation, first, initials, audit in zip(*(batch[c] for c in ("conv_id", "first", "initials", "audit"))):
                rows = list(written_roles(audit.as_py(), initials.as_py()))
                if rows:
                    steps, edits, numbers, states = zip(*rows)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([conversation.as_py()] * len(rows), conversation.type), pa.array(steps, pa.int64()), pa.array(edits, pa.string()),
                        pa.array([None if m is None else first.as_py() + m for m in numbers], pa.int64()),
                        pa.array([None if edit == "K" else names[state] for edit, state in zip(edits, states)], pa.string())],
                        ["conv_id", "step", "edit", "position", "new_role"])

    edits = repairs.select("conv_id", "first", "initials", "audit").mapInArrow(
        spell_out, f"conv_id {kind}, step long, edit string, position long, new_role string")
    inserted = edits.where("edit = 'I'").select("conv_id", "step", "edit", F.col("new_role").alias("role"), F.lit("").alias("text"))
    # Of a conversation's messages with equal role and text one at most stays.
    texts = _keyed(conversations).select("key", "role", "text").dropDuplicates(["key"])
    stayed = edits.where("edit <> 'I'").join(messages.select("position", "key"), "position").join(texts, "key").select(
        "conv_id", "step", "edit", F.coalesce("new_role", "role").alias("role"), "text")
    return stayed.unionByName(inserted)


def digests(repaired: DataFrame) -> DataFrame:
    """Per conversation the SHA-256 of its messages as ``role:text`` lines, read one message at a time."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, kind = None, None, None
        for batch in batches:
            ids, finished, kind = batch["conv_id"].to_pylist(), [], batch["conv_id"].type
            for conversation, role, text in zip(ids, batch["role"], batch["text"]):
                if digest is None or conversation != current:
                    if digest:
                        finished.append((current, digest.hexdigest()))
                    current, digest = conversation, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if finished:
                yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in finished], kind), pa.array([f[1] for f in finished])], ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    ordered = repaired.select("conv_id", "step", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return ordered.mapInArrow(read, f"conv_id {dict(repaired.dtypes)['conv_id']}, sha256 string")


def _attached(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.join(right.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")


def repair_report(conversations: DataFrame, conversation_ids: DataFrame) -> DataFrame:
    """Faults, repair costs, audit and digest of each conversation in ``conversation_ids``, also of
    those that have lost all their messages."""
    messages = written(numbered_messages(conversations), "faulty-messages")
    repairs = written(audits(messages), "conversation-repairs")
    turns = messages.where("turn is not null").groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count(F.lit(1))).alias("gaps"))
    rows = _attached(conversation_ids.select("conv_id").distinct(), repairs)
    rows = _attached(_attached(rows, turns), digests(repaired_messages(conversations, messages, repairs)))

    def count(fault):
        return F.coalesce(F.regexp_count("faults", F.lit(fault)), F.lit(0)).cast("long")

    return rows.select(
        "conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), count(BLANK).alias("blank"), count(REPEATED).alias("duplicate"),
        count(TRUNCATED).alias("truncated"), F.coalesce("illegal", F.lit(0)).cast("long").alias("illegal"),
        F.coalesce("cost", F.lit(0)).cast("long").alias("cost"), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
