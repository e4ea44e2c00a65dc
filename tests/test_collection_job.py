"""The collection job against the step-by-step statements, and the audit
against a plain-Python reading of every stored JSON copy."""

from __future__ import annotations

import json
import math

import pytest
from farelens.operators import quality
from farelens.plans import collection
from farelens.sources.tables import read_table


def _python_audit(row):
    if row.raw_offer is None:
        return ["missing"]
    try:
        doc = json.loads(row.raw_offer)
    except ValueError:
        return ["invalid"]
    if not isinstance(doc, dict):
        return ["invalid"]
    issues = []
    price = doc.get("price_usd")
    finite = isinstance(price, (int, float)) and not isinstance(price, bool) and math.isfinite(price)
    total = row.price_total
    if (finite and (total is None or price != total)) or (not finite and total is not None):
        issues.append("price_mismatch")
    name = doc.get("name")
    if not isinstance(name, str) or name != (row.airline if row.airline is not None else ""):
        issues.append("name_mismatch")
    return issues


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_raw_offer_audit_matches_python(spark, mid_dir, odd_dir, which):
    folder = mid_dir if which == "mid" else odd_dir
    fares = read_table(spark, folder, "fares")
    expected = sorted((r.id, issue) for r in fares.collect() for issue in _python_audit(r))
    got = sorted((r.id, r.issue) for r in quality.raw_offer_audit(fares).collect())
    assert got == expected
