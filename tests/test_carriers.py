"""Carriers behind airline texts. All names are made up for the test."""

from __future__ import annotations

import builders as B
from farelens.operators.carriers import carrier_names


def _named(spark, counts):
    rows = []
    for name, n in counts.items():
        flights = [B.flight("$1", name=name) for _ in range(n)]
        rows.append(B.request(len(rows), [None, B.attempt("local", flights), B.attempt("fallback", None, error="timeout")]))
    return B.responses(spark, [*rows, rows[0], B.request(999, None)])


def test_misspellings_join_their_carrier_and_others_do_not(spark):
    counts = {
        "Kitewings": 8500, " KITEWINGS ": 20, "Kitewing": 20, "Kitewinks": 400, "Kitwinks": 20, "Kitewimks": 19,
        "Air  Moss": 40, "air moss": 41, "Air Mosss": 2, "Air Mozz": 2, "Jets": 900, "Jett": 1, "Jetss": 1,
        "": 5, " \t ": 5, None: 5, "Ärowind": 60, "Arowind": 3,
    }
    found = {r.name: (r.n_flights, r.carrier) for r in carrier_names(_named(spark, counts)).collect()}
    assert {name: n for name, (n, _) in found.items()} == {name: n for name, n in counts.items() if name and name.strip()}
    carriers = {name: carrier for name, (_, carrier) in found.items()}
    # Kitwinks misspells Kitewinks, which itself misspells Kitewings.
    assert {name for name, carrier in carriers.items() if carrier == "Kitewings"} == {
        "Kitewings", " KITEWINGS ", "Kitewing", "Kitewinks", "Kitwinks", "Kitewimks"}
    assert {name for name, carrier in carriers.items() if carrier == "air moss"} == {"Air  Moss", "air moss", "Air Mosss"}
    assert all(carriers[name] == name for name in ("Air Mozz", "Jets", "Jett", "Jetss", "Ärowind"))
    assert carriers["Arowind"] == "Ärowind"


def test_no_searches(spark):
    assert carrier_names(B.responses(spark, [])).count() == 0
