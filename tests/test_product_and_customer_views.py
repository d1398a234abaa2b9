"""Best sellers, price periods, similar names and active customers on hand-computed rows."""

from __future__ import annotations

import datetime as dt
import random
import re

from tillroll.operators.names import renamed_products
from tillroll.operators.retention import active_customers_by_period, purchase_gaps


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_equal_a_comparison_of_all(spark):
    draw = random.Random(3)
    names = {"", " ", "a", "AB", "É", "é"}
    for length in (3, 8, 30, *range(46, 54), 200):
        for _ in range(12):
            name = "".join(draw.choices("AB cé", k=length))
            names.add(name)
            for _ in range(3):  # made-up slips
                at = draw.randrange(len(name))
                name = name[:at] + draw.choice(["", "x", name[at].swapcase(), name[at] + "y"]) + name[at + 1 :]
                names.add(name)
    lines = [(n, str(len(n) % 7)) for n in names] * 2 + [("a", None), ("AB", "1")]
    found = {(r.description, r.other_description): (r.distance, r.same_code) for r in renamed_products(spark.createDataFrame(lines, "description string, stock_code string")).collect()}
    plain = {n: n.strip(" ").translate({i: i + 32 for i in range(65, 91)}) for n in names}
    codes = {n: {c for m, c in lines if m == n and c} for n in names}
    expected = {
        (a, b): (d, bool(codes[a] & codes[b]))
        for a in names
        for b in names
        if a.encode() < b.encode() and abs(len(plain[a]) - len(plain[b])) < 3 and (d := edit_distance(plain[a], plain[b])) <= 2
    }
    assert found == expected and len(found) > 100


def test_index_of_similar_names_is_never_sent_whole_to_every_task(spark):
    # Made-up names; the index is hundreds of times as large as they are.
    lines = spark.range(200).selectExpr("concat('PLAIN WOODEN TEA TRAY ', id * 7919) AS description", "'1' AS stock_code")
    found = renamed_products(lines)
    found.collect()
    assert not re.search(r"Broadcast\w*Join \[key#", found._jdf.queryExecution().executedPlan().toString())


def test_customers_in_any_span_of_months(spark):
    bought = {"x": (1, 2, 6), "y": (2,), "z": (1, 6), "w": (4,)}
    lines = [(c, dt.datetime(2024, m, 15)) for c, months in bought.items() for m in months] * 2 + [("v", None)]
    gaps = purchase_gaps(spark.createDataFrame(lines, "customer_id string, invoice_ts timestamp"))
    found = {(r.first_month.month, r.last_month.month): r.customers for r in active_customers_by_period(gaps).collect()}
    months = (1, 2, 4, 6)
    assert found == {(a, b): sum(any(a <= m <= b for m in own) for own in bought.values()) for a in months for b in months if a <= b}
    assert active_customers_by_period(gaps.limit(0)).count() == 0
