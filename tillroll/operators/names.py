"""Product names that are the same but for case or a slip of spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.operators.cleaning import CLEAN_SALES_SQL

#: Pairs of descriptions at most two characters apart, by comparing all.
RENAMED_PRODUCTS_SQL = f"""
WITH names AS (
  SELECT description, list(DISTINCT stock_code) FILTER (stock_code IS NOT NULL) AS codes,
         translate(trim(description, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
  FROM ({CLEAN_SALES_SQL}) GROUP BY description)
SELECT a.description, b.description AS other_description,
       (CASE WHEN a.plain = b.plain THEN 0 ELSE levenshtein(a.plain, b.plain) END)::INTEGER AS distance,
       coalesce(list_has_any(a.codes, b.codes), false) AS same_code
FROM names a JOIN names b ON a.description < b.description AND abs(length(a.plain) - length(b.plain)) <= 2
WHERE a.plain = b.plain OR (a.plain <> '' AND b.plain <> '' AND levenshtein(a.plain, b.plain) <= 2) OR length(a.plain || b.plain) <= 2
"""

#: Names up to here meet by what is left of them without a few characters, longer ones by their parts.
DELETION_LENGTH = 48

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def plain_name(description: Column) -> Column:
    """The name without outer blanks and with A to Z in lower case."""
    return F.translate(F.trim(description), _UPPER, _UPPER.lower())


def _deletions(name: Column, distance: int) -> Column:
    """Hashes of the name without up to ``distance`` of its characters."""
    found = F.array(name)
    for _ in range(distance):
        fewer = F.flatten(
            F.transform(
                found,
                lambda n: F.transform(
                    F.sequence(F.lit(1), F.greatest(F.char_length(n), F.lit(1))), lambda i: F.concat(F.substring(n, F.lit(1), i - 1), F.substring(n, i + 1, F.char_length(n)))
                ),
            )
        )
        found = F.concat(found, fewer)
    return F.array_distinct(F.transform(found, lambda n: F.xxhash64(n)))


def _parts(name: Column, length: Column, distance: int, shifts: range) -> Column:
    """Hashes of ``distance + 1`` equal parts of names of a length, read that many characters off their places."""
    size = F.floor(length / (distance + 1)).cast("int")
    return F.array(*(F.xxhash64(length, F.lit(k), F.substring(name, size * k + 1 + shift, size)) for k in range(distance + 1) for shift in shifts))


def renamed_products(lines: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs of descriptions that are at most ``distance`` characters apart, and how many.

    Outer blanks and the case of A to Z don't count.  ``same_code`` tells
    whether some product code occurs with both.  Repeated lines don't matter.

    Names are not compared with all others.  Two short names so close are equal once
    each lacks the right few characters, so they meet in an index of such
    remainders.  Two long names so close have an equal part among ``distance + 1``,
    at most ``distance`` characters off its place.  The pairs that meet are then compared exactly.

    The index has hundreds of entries for each name, so an entry is only two hashes,
    and its tasks are as many as the session's shuffle partitions, however few names there are.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    names = lines.where("description IS NOT NULL").groupBy("description").agg(F.collect_set("stock_code").alias("codes"))
    names = names.withColumn("plain", plain_name(F.col("description"))).withColumn("name", F.xxhash64("plain")).checkpoint()
    plain = names.select("name", "plain").distinct().repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "name")
    plain = plain.withColumn("length", F.char_length("plain"))
    longest = DELETION_LENGTH + distance  # pairs across the limit meet as short ones
    short = plain.where(F.col("length") <= longest).select("name", F.explode(_deletions(F.col("plain"), distance)).alias("key"))
    long = plain.where(F.col("length") > DELETION_LENGTH)
    by_part = long.select("name", F.explode(_parts(F.col("plain"), F.col("length"), distance, range(1))).alias("key"))
    shifted = long.select("name", "plain", F.explode(F.sequence(F.col("length") - distance, F.col("length") + distance)).alias("other_length"))
    shifted = shifted.select("name", F.explode(F.array_distinct(_parts(F.col("plain"), F.col("other_length"), distance, range(-distance, distance + 1)))).alias("key"))

    def met(left: DataFrame, right: DataFrame) -> DataFrame:
        # Spark takes an exploded table to be as small as its source and would send it to every task.
        found = left.join(right.select("key", F.col("name").alias("other_name")).hint("merge"), "key")
        return found.where("name <> other_name").select(F.least("name", "other_name").alias("name"), F.greatest("name", "other_name").alias("other_name"))

    same = names.select("name", F.col("name").alias("other_name"))
    pairs = met(short, short).unionByName(met(by_part, shifted)).unionByName(same).distinct()
    other = names.select(*(F.col(c).alias(f"other_{c}") for c in names.columns))
    close = F.levenshtein("plain", "other_plain", distance)
    found = pairs.join(names, "name").join(other, "other_name").where("description <> other_description").withColumn("distance", close).where("distance >= 0")
    # Names that differ by case or outer blanks only meet in both orders, others in one.
    found = found.where("name <> other_name OR description < other_description")
    return found.select(
        F.least("description", "other_description").alias("description"),
        F.greatest("description", "other_description").alias("other_description"),
        "distance",
        F.arrays_overlap("codes", "other_codes").alias("same_code"),
    )
