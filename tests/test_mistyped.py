"""Numbers one typing error apart against a comparison of every pair; all numbers are made up for the test."""

from __future__ import annotations

import random

from ledgermatch.operators.mistyped import mistyped_shipment_links


def one_error_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        at = [k for k in range(len(a)) if a[k] != b[k]]
        return len(at) == 1 or (len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]])
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_equals_a_comparison_of_every_pair(spark):
    draw = random.Random(4)
    numbers = lambda n: ["".join(draw.choices("ab界", k=draw.choice([0, 1, 2, 3, 4, 5]))) for _ in range(n)]
    listed, ledger = numbers(60), [*numbers(60), None]
    rows = [(f"w{k % 7}" if k % 5 else None, f"{e},{e}") for k, e in enumerate(listed)] + [("w1", None)]
    bills = spark.createDataFrame([*rows, *rows[:5]], "waybill_no string, shipment_nos string")
    got = mistyped_shipment_links(spark.createDataFrame([(x, 1) for x in ledger], "shipment_no string, n int"), bills)
    pairs = {(a, b) for a in set(listed) - set(ledger) - {""} for b in set(ledger) - set(listed) - {"", None}
             if one_error_apart(a, b)}
    want = sorted((a, b, sorted({w for w, e in rows if w and e and e.split(",")[0] == a}), sum(p[0] == a for p in pairs))
                  for a, b in pairs)
    assert want and sorted(map(tuple, got.collect())) == want
