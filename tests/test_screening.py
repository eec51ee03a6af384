"""Similar names, drifting temperatures, copied readings and tight groups of companies."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from frostline.feeds import READINGS
from frostline.operators.cores import core_numbers
from frostline.operators.similar_names import similar_pairs
from frostline.plans import screening
from helpers import assert_same_bag, duck


@pytest.mark.parametrize("query,sql", [(screening.copied_readings, screening.COPIED_READINGS_SQL),
                                       (screening.installer_drift, screening.INSTALLER_DRIFT_SQL)], ids=["copied", "drift"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_expected_sql(spark, data_root, query, sql, scale):
    assert_same_bag(query(spark, f"{data_root}/{scale}"), duck(sql, f"{data_root}/{scale}"))


def test_drift_of_deviations_that_differ_in_the_last_digits(spark):
    # Each installer's two deviations are neighbouring numbers, as differences of rounded readings are.
    lows = [5.2, 7.3, 0.3, 12.1, 101.7, 33.3]
    rows = [(str(low), dt.date(2025, 1, 1 + day), low if day < 2 else math.nextafter(low, 1e9)) for low in lows for day in range(4)]
    got = screening.drift(spark.createDataFrame(rows, "installer string, date date, deviation double")).collect()
    assert {r.installer for r in got} == {str(low) for low in lows}
    for r in got:
        assert (r.change_date, r.n_before, r.n_after) == (dt.date(2025, 1, 3), 2, 2)
        assert r.explained == pytest.approx(1) and r.mean_before < r.mean_after


def test_readings_look_into_few_cells(spark):
    # Every cell a set of readings looks into is a row to shuffle.
    draw = random.Random(4)
    rows = [(str(i), *(Decimal(draw.randint(-3000, 3000)) / 10 for _ in READINGS)) for i in range(2000)]
    points = spark.createDataFrame(rows, "stem string, " + ", ".join(f"{c} decimal(38,10)" for c in READINGS))
    assert screening.surrounding_cells(points).count() < 12 * len(rows)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def made_up_names(draw: random.Random) -> list[str]:
    names = set()
    for _ in range(40):
        name = "".join(draw.choices("abé ", k=draw.randint(0, 26)))
        for _ in range(4):
            names.add(name)
            letters = list(name)
            for _ in range(draw.randint(1, 3)):
                at = draw.randint(0, len(letters))
                letters[at:at + draw.randint(0, 1)] = draw.choice(["", "a", "x"])
            name = "".join(letters)
    return sorted(names)


def test_similar_names_equal_comparing_all_pairs(spark):
    names = made_up_names(random.Random(9))
    got = {frozenset(r) for r in similar_pairs(spark.createDataFrame([(n,) for n in names], "name string")).collect()}
    expected = {frozenset((a, b)) for i, a in enumerate(names) for b in names[:i]
                if edits(a, b) <= min(2, max(len(a), len(b)) // 10)}
    assert got == expected and len(expected) > 20


def test_names_resolve_to_the_most_frequent_spelling(spark):
    rows = [("Harbour Heating", 3), ("HARBOUR  heating ", 9), ("Harbor Heating", 5), ("Harbor Heatinx", 5), ("Dune", 2), ("Dunes", 4), ("dune", 2)]
    got = {r.installer: r.resolved_installer for r in screening.resolved_names(spark.createDataFrame(rows, "installer string, n_rows long")).collect()}
    assert {got[n] for n, _ in rows[:4]} == {"HARBOUR  heating "}
    assert got["Dunes"] == "Dunes" and got["Dune"] == got["dune"] == "Dune"


def test_resolution_laws(spark, odd):
    rows = screening.installer_name_resolution(spark, odd).collect()
    resolved = {r.installer: r.resolved_installer for r in rows}
    assert len(resolved) == len(rows) and all(resolved[name] == name for name in resolved.values())


def plain_cores(links) -> dict:
    weights = defaultdict(dict)
    for u, v, weight in links:
        weights[u][v] = weights[v][u] = weight
    cores, k = {}, 0
    while weights:
        weak = [n for n, near in weights.items() if sum(near.values()) < k + 1]
        if not weak:
            k += 1
        for node in weak:
            cores[node] = k
            for other in weights.pop(node):
                if other in weights:
                    del weights[other][node]
    return cores


def test_cores_equal_taking_weak_nodes_out_one_by_one(spark):
    draw = random.Random(1)
    links = [(f"i{a}", f"r{b}", draw.randint(1, 4)) for a in range(25) for b in range(12) if draw.random() < .15 + .4 * (a < 6 and b < 6)]
    got = {r.node: (r.total_weight, r.core) for r in core_numbers(spark.createDataFrame(links, "u string, v string, weight long")).collect()}
    assert {n: core for n, (_, core) in got.items()} == plain_cores(links)
    assert all(1 <= core <= total for total, core in got.values())


def test_crowded_cells_are_split_without_loss(spark):
    draw = random.Random(3)
    points = [(f"s{draw.randint(0, 60)}", *(Decimal(draw.randint(-12, 12)) / 10 for _ in READINGS)) for _ in range(300)]
    frame = spark.createDataFrame(points, "stem string, " + ", ".join(f"{c} decimal(38,10)" for c in READINGS))
    expected = {p[1:]: len({o[0] for o in points if all(abs(a - b) <= Decimal("0.5") for a, b in zip(p[1:], o[1:]))}) for p in points}
    for size in (5, 20_000):
        assert {tuple(r[:4]): r.stems for r in screening.near_registrations(frame, size).collect()} == expected
