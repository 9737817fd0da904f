"""Late and implausible returns against plain evaluations, on facts made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from statistics import median

import pytest

from formulary.operators import returns
from formulary.operators.evaluate import CatalogEvaluation
from formulary.schema import DIMENSIONS, POSITIONS_SCHEMA
from tests.test_comparisons import BOXES, D, FACTS, MEMBERS, TERM, covers, latest, ok, tables, value


@pytest.mark.parametrize("days, reach", [(10, 92), (10, 20), (400, 92), (-25, 92)])
def test_flash_estimates(tables, days, reach):
    known_at = D + dt.timedelta(days=days)
    known = [f for f in {f[0]: f for f in FACTS}.values() if f[2] and D - dt.timedelta(days=reach) <= f[2] <= D and f[2] + dt.timedelta(days=f[6]) <= known_at]
    reported = [f for f in known if f[2] == D]
    last = {b: max(f[2] for f in known if f[1] == b) for b in {f[1] for f in known} - {f[1] for f in reported} - {None}}
    extra = [(*f[:2], D, *f[3:]) for f in known if last.get(f[1]) == f[2]]
    moment = dt.datetime.combine(known_at, dt.time(), dt.timezone.utc)
    got = {r.aggregate_name: r for r in returns.flash_estimates(CatalogEvaluation(*tables, [D]), D, moment, reach).collect()}
    assert set(got) == {n for n, e in latest().items() if ok(e)}
    for name, r in got.items():
        equation = latest()[name]
        for result, facts in ((r.reported_result, reported), (r.estimated_result, reported + extra)):
            want = value(equation, facts=facts)
            assert result == (None if want is None else pytest.approx(float(want))), name
        terms = [(m[1], m[2]) for m in TERM.finditer(equation)]
        absent = {f[1] for f in extra for g, b in terms if (g is None or (g, f[1]) in MEMBERS) and any(covers(row, f[3], f[4]) for row in BOXES[b])}
        assert r.missing_banks == len(absent), name


def test_implausible_returns(spark, tables):
    rng, days = random.Random(5), [dt.date(2024, m, 1) for m in range(1, 11)]
    rows = []
    for bank in ("K1", "K2", "K3", None):
        for day in days:
            for met, bas in (("m1", "a"), ("m1", "b"), ("m2", "a")):
                if rng.random() < 0.8:
                    amount = Decimal(rng.randint(90, 110)) + (500 if day == days[-1] and rng.random() < 0.5 else 0)
                    rows.append((len(rows), bank, day, met, bas, None if rng.random() < 0.05 else amount))
    rows.append(rows[0])
    values = defaultdict(dict)
    for _, bank, day, met, bas, amount in rows[:-1]:
        for box, wanted in BOXES.items():
            if bank and amount is not None and any(covers(row, met, bas) for row in wanted):
                values[bank, box][day] = values[bank, box].get(day, 0) + amount
    want = {}
    for key, own in values.items():
        history, now = [own[d] for d in days[3:-1] if d in own], own.get(days[-1], 0)
        if len(history) >= 4:
            usual = median(history)
            spread = median(abs(v - usual) for v in history)
            if abs(now - usual) > 3 * spread:
                want[key] = (days[-1], now, float(usual), float(spread), len(history))
    received = dt.datetime(2024, 12, 1)
    facts = [(i, b, d, *[{"met": m, "bas": a}.get(c) for c in DIMENSIONS], v, received) for i, b, d, m, a, v in rows]
    got = returns.implausible_returns(spark.createDataFrame(facts, POSITIONS_SCHEMA), tables[1], days[-1], 6, 4, 3).collect()
    assert {(r.bank, r.box_code): tuple(r)[2:] for r in got} == want and 0 < len(want) < len(values)
