"""URL filtering: explicit rules first, then an empirical-Bayes reputation of the host.

Some pages have a known outcome, good or bad.  A host with few of them says
little on its own, so its rate of bad pages is shrunk towards that of its
registered domain, the domain's towards its suffix, the suffix's towards all
pages.  Each level's prior is a beta distribution around the level above; how
strongly it pulls is estimated from how much the groups of that level differ
beyond chance (beta-binomial moments).  A host is blocked when even the lower
bound of its posterior rate is above the limit: by default the rate of bad
pages overall, so that what is blocked is worse than the average page beyond
doubt, and nothing is blocked where hosts don't differ.

Only counts per host are combined, which are small beside the pages; the
pages meet the verdicts in one join by host, whose hot hosts Spark can split.

* A null url, or one without ``://``, has an empty host and path.
* A host without outcomes has its domain's reputation; without any outcome
  at all, pages are allowed.
* Repeated pages are judged alike; repeated outcomes count each time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host with its subdomains below a path."""

    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path


#: Sections of sites with a standing decision.
DEFAULT_RULES = (
    UrlRule("org", "/", True),
    UrlRule("example.org", "/es/", False),
    UrlRule("example.org", "/en/1", False),
    UrlRule("com", "/fr/", True),
    UrlRule("com", "/de/", False),
)

#: Second-level names under which a country's registry sells domains, as in ``example.co.uk``.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1), upper, upper.lower())


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def _last_labels(host: Column, n: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -n)


def host_suffix(host: Column) -> Column:
    """The part that a registry manages: the last label, or two as in ``co.uk``."""
    labels = F.split(host, r"\.")
    two = (F.char_length(F.substring_index(host, ".", -1)) == 2) & F.element_at(F.reverse(labels), 2).isin(*REGISTRY_LABELS)
    return _last_labels(host, F.when((F.size(labels) > 2) & two, 2).otherwise(1))


def registered_domain(host: Column) -> Column:
    """The suffix and the label before it."""
    return _last_labels(host, F.size(F.split(host_suffix(host), r"\.")) + 1)


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The text and decision of the longest rule that fits, else null.

    Rules become part of the plan: meant for a policy of up to a few hundred.
    """
    found = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def _shrunk(groups: DataFrame, key: str) -> DataFrame:
    """The posterior mean and weight of each group, given its counts and ``prior``, the mean of the level above.

    With correlation r within a group, the squared deviation of its count is
    1 + (pages - 1) r times the binomial one on average, which gives r.
    """
    deviation = F.pow(F.col("bad") - F.col("pages") * F.col("prior"), 2) / (F.col("pages") * F.col("prior") * (1 - F.col("prior")))
    x, n, pages = groups.where("pages > 0").agg(F.sum(deviation), F.count("*"), F.sum("pages")).first()
    r = min(max((x - n) / (pages - n), 0.001), 0.5) if n and pages > n else 0.1
    weight = 1 / r - 1
    return groups.select(key, "pages", "bad", "prior", F.lit(weight).alias("weight")).withColumn(
        "mean", (F.col("bad") + weight * F.col("prior")) / (F.col("pages") + weight)
    )


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Per host of ``outcomes`` (host, bad, null if unknown): pages with an outcome, posterior ``mean``, ``low`` and ``high``, and the rate ``overall``."""
    checkpoint_root(outcomes.sparkSession)
    known = F.col("bad").isNotNull().cast("long")
    hosts = (
        outcomes.groupBy("host")
        .agg(F.sum(known).alias("pages"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"))
        .withColumns({"domain": registered_domain(F.col("host")), "suffix": host_suffix(F.col("host"))})
        .checkpoint()
    )
    counts = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    pages, bad = hosts.agg(*counts).first()
    overall = ((bad or 0) + 0.5) / ((pages or 0) + 1)
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*counts).withColumn("prior", F.lit(overall)), "suffix")
    above = suffixes.select("suffix", F.col("mean").alias("prior"))
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*counts).join(above, "suffix"), "domain")
    above = domains.select("domain", F.col("mean").alias("prior"))
    shrunk = _shrunk(hosts.join(above, "domain"), "host")
    spread = z * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("pages") + F.col("weight") + 1))
    return shrunk.select("host", "pages", "mean", (F.col("mean") - spread).alias("low"), (F.col("mean") + spread).alias("high"), F.lit(overall).alias("overall"))


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: tuple[UrlRule, ...] = DEFAULT_RULES, max_bad_rate: float | None = None, url: str = "url"
) -> DataFrame:
    """The pages' columns with ``host``, ``path``, ``rule``, ``verdict`` and ``bad_rate_low``, the bound that decides without a rule."""
    made = {"host", "path", "rule", "verdict", "bad_rate_low"}
    parsed = pages.select(
        *(f"`{c}`" for c in pages.columns if c.lower() not in made), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")
    )
    bounds = host_reputation(outcomes).select("host", F.col("low").alias("bad_rate_low"), F.coalesce(F.lit(max_bad_rate), "overall").alias("max_bad_rate"))
    found = parsed.join(bounds, "host", "left").withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    allow = F.coalesce("found.allow", F.col("bad_rate_low") <= F.col("max_bad_rate"), F.lit(True))
    return found.select(
        *(f"`{c}`" for c in parsed.columns), F.col("found.rule").alias("rule"), F.when(allow, "allow").otherwise("block").alias("verdict"), "bad_rate_low"
    )


def labelled_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """The host of every page and whether it is bad: its document, whose number the path names, is labelled low quality or toxic."""
    number = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\D|$)", 1)
    numbered = pages.select(url_host(F.col("url")).alias("host"), number.try_cast("long").alias("doc_id"))
    known = labels.groupBy("doc_id").agg(F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return numbered.join(known, "doc_id", "left").select("host", "bad")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge_urls(pages, labelled_outcomes(pages, labels)).select("page_id", "host", "path", "rule", "verdict", "bad_rate_low")
