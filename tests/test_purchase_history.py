"""Refunds, baskets, overlapping extracts and offer outcomes against plain Python versions and SQL."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from basketflow.operators import baskets, refunds
from basketflow.sources import ingest, tables

LINE = tables.INVOICE_LINES_SCHEMA


def line(invoice, code, quantity, when, customer, price="1.00"):
    return (invoice, code, None, quantity, when, Decimal(price), customer, "UK")


def minutes(n):
    return dt.datetime(2025, 1, 1) + dt.timedelta(minutes=n)


def made_up_lines(n=1500):
    """Random purchases and refunds of few customers and products, so that refunds pile up, with odd rows."""
    rng = random.Random(9)
    rows = []
    for i in range(n):
        refund = rng.random() < 0.4
        quantity = rng.randint(1, 9) * (-1 if refund else 1)
        rows.append(line(f"{'C' * refund}{i // 3}", rng.choice(["12345", "12345A", "POST"]), quantity, minutes(rng.randint(0, 60)), rng.choice(["1", "2", "3", None])))
    return rows + rows[:20] + [line("C9", "99999", -4, minutes(3), "1"), line("9", "99999", 4, None, "1"), line("8", "99999", 0, minutes(1), "1"), line("C8", "99999", 5, minutes(1), "1")]


def test_refunds_equal_a_stack_of_purchases(spark):
    rows, moves = made_up_lines(), Counter()
    for invoice, code, _, quantity, when, _, customer, _ in rows:
        if when and customer and invoice.startswith("C") and quantity < 0:
            moves[customer, code, when, True] -= quantity
        elif when and customer and not invoice.startswith("C") and quantity > 0 and code != "POST":
            moves[customer, code, when, False] += quantity
    stacks, refunded, uncovered = {}, Counter(), Counter()
    for (customer, code, when, refund), units in sorted(moves.items()):
        stack = stacks.setdefault((customer, code), [])
        if not refund:
            stack.append([when, units])
            continue
        while units and stack:
            taken = min(units, stack[-1][1])
            refunded[customer, code, stack[-1][0]] += taken
            units, stack[-1][1] = units - taken, stack[-1][1] - taken
            if not stack[-1][1]:
                stack.pop()
        if units:
            uncovered[customer, code, when] = units
    matched = refunds.match_refunds(spark.createDataFrame(rows, LINE).repartition(4)).cache()
    want = {(*key[:3], units, refunded[key[:3]], units - refunded[key[:3]]) for key, units in moves.items() if not key[3]}
    assert set(map(tuple, refunds.net_purchases(matched).collect())) == want
    assert {(r.CustomerID, r.StockCode, r.InvoiceDate): r.uncovered for r in refunds.uncovered_refunds(matched).collect()} == uncovered
    assert len(uncovered) > 5 and sum(refunded.values()) + sum(uncovered.values()) == sum(u for k, u in moves.items() if k[3])


def test_large_baskets_are_paired_in_parts(spark):
    rng = random.Random(2)
    codes = [f"{i:05d}" for i in range(60)]
    contents = {str(i): set(rng.sample(codes, rng.choice([1, 2, 5, 40]))) for i in range(50)}
    items = spark.createDataFrame([(b, c) for b, own in contents.items() for c in own], "InvoiceNo string, StockCode string")
    want = Counter((a, b) for own in contents.values() for a in own for b in own if a < b)
    for part_items in (7, 500):
        assert {(r.first, r.second): r.both_count for r in baskets.pair_counts(items, part_items).collect()} == want


def test_merging_keeps_the_larger_number_of_copies(spark):
    a, b, c = line("1", "A", 1, minutes(1), "1"), line("1", None, 1, None, None), line("1", "a", 1, minutes(1), "1")
    one, two = [a, a, b] + [c] * 9000, [a, b, b, b, c]
    want = Counter({a: 2, b: 3, c: 9000})
    merge = lambda x, y: Counter(map(tuple, ingest.merge_extracts(spark.createDataFrame([(*r, s) for s, rows in (("x", x), ("y", y)) for r in rows], LINE + ", source string")).collect()))
    assert merge(one, two) == merge(two, one) == want
    assert merge(one, one) == Counter(one)
