"""Cancelling ledger entries against taking all possible pairs in order.  Entries built here are made up."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from citycams.operators.reversals import cancelling_pairs
from citycams.plans.ledger import financial_load, ledger_reversals


def plain_pairs(entries):
    """All possible pairs of (account, entry, date, amount) rows, sorted, each entry used once."""
    groups = {}
    for account, entry, date, amount in entries:
        groups.setdefault((account, abs(amount)), ([], []))[amount < 0].append((date, entry))
    found = []
    for (account, size), (plus, minus) in groups.items():
        possible = sorted((abs((p[0] - n[0]).days), p[0], n[0], p[1], n[1]) for p in plus for n in minus if size)
        used = set()
        for _, plus_day, minus_day, p, n in possible:
            if (1, p) not in used and (-1, n) not in used:
                used |= {(1, p), (-1, n)}
                found.append((account, size, p, plus_day, n, minus_day))
    return sorted(found)


def test_pairs_equal_a_plain_loop(spark):
    choose = random.Random(8)
    rows = []
    for n in range(1500):
        amount = Decimal(choose.choice([5, 5, 5, 7, 0])) * choose.choice([1, 1, -1])
        day = dt.date(2023, 3, 1) + dt.timedelta(days=choose.choice([choose.randint(0, 400), choose.randint(0, 9)]))
        rows.append((choose.choice("AB"), f"JE{choose.randint(0, 9)}{n}", day, amount))
    frame = spark.createDataFrame(rows, "account_no string, entry string, date date, amount decimal(12,2)")
    found = sorted(map(tuple, cancelling_pairs(frame).collect()))
    assert found == plain_pairs(rows) and len(found) > 300
    assert cancelling_pairs(frame.limit(0)).collect() == []


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reversals_of_the_ledger(spark, request, which):
    root = request.getfixturevalue(which)
    rows = financial_load(spark, root, complete=True).rows
    entries = [(r.account_no, r.journal_entry_no, r.ledger_posting_date, r.amount) for r in rows.collect()]
    assert sorted(map(tuple, ledger_reversals(spark, root).collect())) == plain_pairs(entries)
