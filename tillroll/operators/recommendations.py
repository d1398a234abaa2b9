"""Products to offer each customer: those most likely to be their next first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.functions.calendar import utc_date

#: The market that all customers belong to, besides that of their country.
EVERYWHERE = "everywhere"


def _bases(clean: DataFrame, held_out_days: int) -> DataFrame:
    """Lines per ``basis``, customer, country and product."""
    lines = clean.filter("customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_ts IS NOT NULL").withColumn("day", utc_date("invoice_ts"))
    last = lines.agg(F.max("day")).first()[0]
    early = F.when(F.col("day") <= F.date_sub(F.lit(last).cast("date"), held_out_days), "held_out")
    based = lines.withColumn("basis", F.explode(F.array_compact(F.array(F.lit("all"), early))))
    return based.groupBy("basis", "customer_id", F.coalesce("country", F.lit("")).alias("country"), "stock_code").agg(F.count("*").alias("lines"))


def _gap_ends(bought: DataFrame, customers: DataFrame, ranked: DataFrame, offers: int) -> DataFrame:
    """The positions at which each customer's gaps between products bought end, in each market.

    Someone who has bought n products finds the offers among the first n + ``offers``
    positions, so only products bought there count.  ``at_most`` is n or more.
    """
    market, customer = ["basis", "market"], ["basis", "market", "customer_id"]
    near = F.col("position") <= F.col("at_most") + offers
    taken = bought.join(ranked, [*market, "stock_code"]).where(near).select(*customer, "position")
    # The end of the list, or of its part that counts, closes the last gap.
    ends = ranked.groupBy(*market).agg((F.max("position") + 1).alias("end"))
    last = F.least("end", F.col("at_most") + offers + 1).alias("position")
    return taken.union(customers.join(F.broadcast(ends), market).select(*customer, last))


def _first_unbought(bought: DataFrame, customers: DataFrame, ranked: DataFrame, offers: int) -> DataFrame:
    """For each customer and market, the best ``offers`` products that the customer hasn't bought.

    Between the positions of two products bought lie only products not bought,
    so these are read off the gaps and no customer meets the whole catalogue.
    """
    market, customer = ["basis", "market"], ["basis", "market", "customer_id"]
    in_order = Window.partitionBy(*customer).orderBy("position")
    ends = _gap_ends(bought, customers, ranked, offers)
    gaps = ends.withColumns({"after": F.lag("position", 1, 0).over(in_order), "bought": F.row_number().over(in_order) - 1})
    wanted = F.least(F.col("position") - 1, F.col("bought") + offers)
    free = gaps.where(wanted > F.col("after")).select(*customer, F.explode(F.sequence(F.col("after") + 1, wanted)).alias("position"))
    return free.join(ranked, [*market, "position"]).select(*customer, "stock_code", "score")


def product_recommendations(clean: DataFrame, offers: int = 10, held_out_days: int = 30, prior: float = 1000.0) -> DataFrame:
    """The ``offers`` products that each customer is most likely to buy for the first time, best first.

    A product scores by its buyers in the customer's country, the one with most
    of their lines, on top of its share of buyers everywhere; that share weighs
    as much as ``prior`` purchases, so small countries follow the whole market.

    ``basis`` is 'all' for suggestions from all lines, and 'held_out' for those
    from lines before the last ``held_out_days`` days, which tell how many
    suggestions come true.  A customer who has bought nearly everything gets
    fewer.  Equal scores go by stock code.
    """
    checkpoint_root(clean.sparkSession)
    customer = ["basis", "customer_id"]
    lines = _bases(clean, held_out_days).checkpoint()
    countries = lines.groupBy(*customer, "country").agg(F.sum("lines").alias("lines"), F.count("*").alias("products"))
    most_lines = F.max_by("country", F.struct("lines", "country")).alias("country")
    home = countries.groupBy(*customer).agg(most_lines, F.sum("products").alias("at_most")).checkpoint()
    markets = F.explode(F.array(F.lit(EVERYWHERE), F.concat(F.lit("in "), "country"))).alias("market")
    bought = lines.select(*customer, "stock_code").distinct().join(home, customer).select(*customer, "stock_code", "at_most", markets)

    buyers = bought.groupBy("basis", "market", "stock_code").agg(F.count("*").alias("buyers")).checkpoint()
    wide = buyers.where(F.col("market") == EVERYWHERE)
    total = wide.groupBy("basis").agg(F.sum("buyers").alias("total"))
    share = wide.join(F.broadcast(total), "basis").select("basis", "stock_code", (prior * F.col("buyers") / F.col("total")).alias("share"))
    near = F.when(F.col("market") == EVERYWHERE, 0).otherwise(F.col("buyers"))
    scored = buyers.join(share, ["basis", "stock_code"]).select("basis", "market", "stock_code", (near + F.col("share")).alias("score"))
    best = Window.partitionBy("basis", "market").orderBy(F.desc("score"), "stock_code")
    ranked = scored.withColumn("position", F.row_number().over(best)).checkpoint()

    # A product's score in the country is the higher one, so the best of both lists are the best of all.
    found = _first_unbought(bought, home.select(*customer, "at_most", markets), ranked, offers).groupBy(*customer, "stock_code").agg(F.max("score").alias("score"))
    chosen = Window.partitionBy(*customer).orderBy(F.desc("score"), "stock_code")
    return found.withColumn("position", F.row_number().over(chosen)).where(F.col("position") <= offers).select(*customer, "position", "stock_code")
