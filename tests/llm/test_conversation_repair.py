import hashlib
import itertools
import random
import re

import pytest

from frostline.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string"
PATTERN = re.compile("(s?(ua)+)?")


def plain_repair(initials, faults):
    """Every sequence of edits up to a bound on insertions: (cost, audit, roles)."""
    best = [(float("inf"), "", "")]

    def extend(i, cost, audit, roles, inserts):
        if (cost, audit) > best[0][:2] and cost > best[0][0]:
            return
        if i == len(initials) and PATTERN.fullmatch(roles):
            best[0] = min(best[0], (cost, audit, roles))
        if inserts:
            for role in "ua":
                extend(i, cost + 2, audit + "I", roles + role, inserts - 1)
        if i < len(initials):
            extend(i + 1, cost + 3, audit + "D", roles, inserts)
            if faults[i] not in "bd":
                cut = faults[i] == "t"
                extend(i + 1, cost + cut, audit + "K", roles + initials[i], inserts)
                for role in "ua":
                    extend(i + 1, cost + cut + 2, audit + "R", roles + role, inserts)

    extend(0, 0, "", "", len(initials) + 1)
    return best[0]


def test_equals_trying_every_edit():
    draw = random.Random(2)
    cases = list(itertools.product("suax", repeat=2)) + [draw.choices("suuuaaax", k=draw.randint(0, 4)) for _ in range(100)]
    for initials in map("".join, cases):
        faults = "".join(draw.choices("----tbd", k=len(initials)))
        cost, audit, roles = plain_repair(initials, faults)
        assert repair.repair([repair.block_paths(initials, faults)]) == (cost, audit), (initials, faults)
        assert "".join(role for *_, role in repair.written_roles(audit, initials)) == roles


def test_blocks_give_the_repair_of_the_whole():
    draw = random.Random(4)
    for _ in range(40):
        initials, faults = "".join(draw.choices("suuuaaax", k=30)), "".join(draw.choices("-----tbd", k=30))
        cuts = [0, *sorted(draw.sample(range(1, 30), draw.randint(1, 6))), 30]
        parts = [repair.block_paths(initials[a:b], faults[a:b]) for a, b in zip(cuts, cuts[1:])]
        assert repair.repair(parts) == repair.repair([repair.block_paths(initials, faults)])


def _plain_report(rows):
    """Of one conversation's rows in order."""
    seen, faults = set(), ""
    for _, _, role, text in rows:
        body = (text or "").rstrip(" \t\n\x0b\x0c\r")
        faults += "b" if not body else "d" if (role, text) in seen else "t" if body[-1] not in ".!?" else "-"
        seen.add((role, text))
    return faults


@pytest.mark.parametrize("block", [2, 256])
def test_report(spark, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    draw = random.Random(6)
    # Made-up messages.
    texts = ["Hi.", "Well?\n", "cut off", " \n", "", None, "Yes!", "No.", "So it is.", "Ça va?"]
    rows = [(c, t, draw.choice(["user", "assistant", "system", "tool", None]) if draw.random() < .3 else ["user", "assistant"][t % 2], draw.choice(texts))
            for c in range(40) for t in range(draw.randint(1, 4)) if draw.random() < .9]
    ids = spark.createDataFrame([(c,) for c in range(41)], "conv_id long")
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as key", "'x' as position")
    got = {r["conv_id"]: r for r in repair.repair_report(frame, ids).collect()}
    assert len(got) == 41
    for conversation in range(41):
        own = sorted(r for r in rows if r[0] == conversation)
        initials, faults = "".join((r[2] or " ")[0] for r in own).replace(" ", "x").replace("t", "x"), _plain_report(own)
        cost, audit, roles = plain_repair(initials, faults)
        kept, place, lines = iter(roles), 0, []
        for edit in audit:
            if edit != "D":
                role = {"s": "system", "u": "user", "a": "assistant"}[next(kept)]
                lines.append(f"{role}:{'' if edit == 'I' else own[place][3]}")
            place += edit != "I"
        turns = {r[1] for r in own}
        expected = (conversation, max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("b"), faults.count("d"), faults.count("t"),
                    sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
                    hashlib.sha256("\n".join(lines).encode()).hexdigest())
        assert tuple(got[conversation]) == expected


def test_odd_rows(spark):
    # Made-up messages: no conversation id, no turns, exact repeats.
    rows = [(None, None, "user", "Hm."), (None, None, "user", "Hm."), (None, 3, "assistant", "Ah."), (1, None, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {r["conv_id"]: r for r in repair.repair_report(frame, frame).collect()}
    assert tuple(got[None])[1:8] == (0, 0, 1, 0, 1, 3, "KDK")
    assert got[None]["repaired_sha256"] == hashlib.sha256(b"user:Hm.\nassistant:Ah.").hexdigest()
    assert tuple(got[1])[1:8] == (0, 1, 0, 0, 0, 3, "D")
    empty = spark.createDataFrame([], SCHEMA)
    assert repair.repair_report(empty, empty).count() == 0
