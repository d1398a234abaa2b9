"""Products offered to customers: against a plain loop, and whether they come true."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from tillroll.operators.cleaning import clean_sales
from tillroll.operators.recommendations import EVERYWHERE, _first_unbought, _gap_ends, product_recommendations
from tillroll.sources.parquet import read_table

LINE = "customer_id string, stock_code string, country string, invoice_ts timestamp"


def plain_offers(lines: list[tuple], offers: int, prior: float) -> dict[str, list[str]]:
    """Every product not bought, by score, for every customer."""
    countries: dict[str, Counter] = {}
    bought: dict[str, set] = {}
    for customer, product, country, _ in lines:
        countries.setdefault(customer, Counter())[country or ""] += 1
        bought.setdefault(customer, set()).add(product)
    home = {c: max((n, country) for country, n in counts.items())[1] for c, counts in countries.items()}
    everywhere = Counter(p for products in bought.values() for p in products)
    near = Counter((home[c], p) for c, products in bought.items() for p in products)
    score = lambda c, p: near[home[c], p] + prior * everywhere[p] / everywhere.total()
    return {c: sorted(everywhere.keys() - bought[c], key=lambda p: (-score(c, p), p))[:offers] for c in bought}


def test_offers_match_a_plain_loop(spark):
    draw, start = random.Random(4), dt.datetime(2024, 1, 1, 12)
    lines = [
        (f"c{draw.randrange(40)}", f"p{int(draw.triangular(0, 30, 0)):02d}", draw.choice(["Spain", "Malta", None]), start + dt.timedelta(days=draw.randrange(90)))
        for _ in range(500)
    ]
    lines += [("all", f"p{i:02d}", "Malta", start) for i in range(30)] + [("late", "p00", "Peru", start + dt.timedelta(days=89))]
    odd = [(None, "p01", "Spain", start), ("c1", None, "Spain", start), ("c1", "p29", "Spain", None)]
    table = spark.createDataFrame(lines + odd, LINE)
    found: dict[str, dict[str, list[str]]] = {"all": {}, "held_out": {}}
    for r in product_recommendations(table, offers=7, prior=20.0).orderBy("basis", "customer_id", "position").collect():
        offered = found[r.basis].setdefault(r.customer_id, [])
        offered.append(r.stock_code)
        assert r.position == len(offered)
    early = [x for x in lines if x[3] < start + dt.timedelta(days=60)]  # the last 30 days are 60 to 89
    for basis, known in (("all", lines), ("held_out", early)):
        assert found[basis] == {c: p for c, p in plain_offers(known, 7, 20.0).items() if p}
    assert "all" not in found["all"] and "late" not in found["held_out"]
    assert product_recommendations(table.limit(0)).count() == 0


def test_offers_come_true_as_often_as_those_of_best_sellers(spark, data_dir):
    clean = clean_sales(read_table(spark, os.path.join(data_dir, "sf0.01"), "invoice_lines")).filter("stock_code IS NOT NULL AND invoice_ts IS NOT NULL")
    lines = clean.select("customer_id", "stock_code", "country", F.to_date("invoice_ts").alias("day")).toPandas()
    late = lines.day > lines.day.max() - dt.timedelta(days=30)
    bought_late = set(zip(lines.customer_id[late], lines.stock_code[late]))
    early = [tuple(x) for x in lines[~late].itertuples(index=False)]
    best_sellers = {(c, p) for c, products in plain_offers([(c, p, "", d) for c, p, _, d in early], 10, 1.0).items() for p in products}
    offered = {(r.customer_id, r.stock_code) for r in product_recommendations(clean).where("basis = 'held_out'").collect()}
    assert len(offered) == len(best_sellers)
    assert len(offered & bought_late) >= 0.75 * len(best_sellers & bought_late)


def test_products_bought_far_down_the_list_are_not_sorted(spark):
    """They can't change the offers, and frequent buyers have thousands of them."""
    schema = "basis string, market string, stock_code string, position int, score double"
    ranked = spark.createDataFrame([("all", EVERYWHERE, f"P{p}", p, 1.0 / p) for p in range(1, 101)], schema)
    customers = spark.createDataFrame([("all", "7", 3, EVERYWHERE)], "basis string, customer_id string, at_most long, market string")
    bought = customers.select("*", F.explode(F.array(*map(F.lit, ("P1", "P3", "P90")))).alias("stock_code"))
    assert sorted(r.position for r in _gap_ends(bought, customers, ranked, 2).collect()) == [1, 3, 6]
    assert sorted(r.stock_code for r in _first_unbought(bought, customers, ranked, 2).collect()) == ["P2", "P4"]
