"""Filter web addresses by rules, and by character language models where no rule decides.

Rules name a host (with its subdomains) and the start of a path; the longest that fits
decides. The addresses that rules allow and block train one character model each: a
Markov model of variable order with Witten-Bell smoothing. Any other address is judged
by the difference of its mean log-likelihoods under the two models, against a threshold
halfway between the means of the allowed and the blocked addresses.

The models read host and path over a small alphabet (a-z, 0 for any digit, `.`, `/`,
`-`, `~` for the rest), with contexts of up to two characters. So their table has at
most 31 + 31^2 + 31^3 = 30,783 rows, whatever the input, and is broadcast. The counts
in it come from every address that a rule decides.

An address without `://`, or null, has an empty host and path. If rules allow or block
no address at all, the other addresses get the verdict that is left (`allow` if none).
Repeated rows each get their verdict. Only Spark's own functions run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """`verdict` (allow or block) for `host` and its subdomains where the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def split_urls(pages: DataFrame) -> DataFrame:
    """Add host (A-Z in lower case) and path."""
    parts = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract("url", parts, 1), UPPER, LOWER)
    return pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(F.regexp_extract("url", parts, 2), F.lit(""))})


def apply_rules(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Add rule and ruled (its verdict); both null if no rule fits."""
    ranked = sorted(rules, key=lambda r: (-len(str(r)), str(r)))
    pick = lambda value: F.coalesce(F.lit(None).cast("string"), *[F.when(r.fits(), value(r)) for r in ranked])
    return pages.withColumns({"rule": pick(str), "ruled": pick(lambda r: r.verdict)})


def characters(urls: DataFrame) -> DataFrame:
    """One row for each character of host and path, with the two before it: `g3`; and its end mark."""
    text = F.translate(F.lower(F.concat("host", "path")), "123456789", "000000000")
    text = F.concat(F.lit("~~"), F.regexp_replace(text, r"[^a-z0./-]", "~"), F.lit("~"))
    at = F.explode(F.sequence(F.lit(1), F.length("text") - 2))
    return urls.withColumn("text", text).withColumn("at", at).withColumn("g3", F.substring("text", F.col("at"), F.lit(3))).drop("text", "at")


def train(urls: DataFrame) -> DataFrame:
    """The table of both models over addresses with a `ruled` verdict.

    For each string `gram`: `ratio`, the log-likelihood ratio (allow to block) of its last
    character after the others, and `backoff`, the log ratio of the weights that shorter
    contexts have after the whole string.
    """
    counts = characters(urls.select("host", "path", "ruled")).groupBy("g3").pivot("ruled", ["allow", "block"]).count().na.fill(0)
    levels = {3: counts.withColumnRenamed("g3", "gram")}
    for n in (2, 1):
        shorter = F.substring("gram", 2, n)
        levels[n] = levels[n + 1].groupBy(shorter.alias("gram")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    table, lower = None, None
    for n in (1, 2, 3):
        context = F.substring("gram", 1, n - 1)
        sums = [F.sum(side).alias(f"{side}_all") for side in ("allow", "block")]
        kinds = [F.sum(F.signum(side)).alias(f"{side}_kinds") for side in ("allow", "block")]
        totals = levels[n].groupBy(context.alias("context")).agg(*sums, *kinds)
        rows = levels[n].withColumn("context", context).join(totals, "context")
        if lower is None:
            rows = rows.withColumns({"allow_low": F.lit(1 / 31), "block_low": F.lit(1 / 31)})
        else:
            rows = rows.join(lower, F.substring("gram", 2, n - 1) == F.col("low_gram"))
        smooth = lambda side: (F.col(side) + F.col(f"{side}_kinds") * F.col(f"{side}_low")) / (F.col(f"{side}_all") + F.col(f"{side}_kinds"))
        chance = {side: F.when(F.col(f"{side}_all") > 0, smooth(side)).otherwise(F.col(f"{side}_low")) for side in ("allow", "block")}
        rows = rows.select("gram", chance["allow"].alias("p_allow"), chance["block"].alias("p_block"))
        lower = rows.withColumnsRenamed({"gram": "low_gram", "p_allow": "allow_low", "p_block": "block_low"})
        weight = lambda side: F.when(F.col(f"{side}_all") > 0, F.col(f"{side}_kinds") / (F.col(f"{side}_all") + F.col(f"{side}_kinds"))).otherwise(1.0)
        backoff = totals.select(F.col("context").alias("gram"), F.log(weight("allow") / weight("block")).alias("backoff"))
        ratios = rows.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))
        part = ratios.select("gram", "ratio", F.lit(None).cast("double").alias("backoff")).unionByName(
            backoff.select("gram", F.lit(None).cast("double").alias("ratio"), "backoff")
        )
        table = part if table is None else table.unionByName(part)
    return table.groupBy("gram").agg(F.max("ratio").alias("ratio"), F.max("backoff").alias("backoff"))


def score(urls: DataFrame, table: DataFrame, key: list[str]) -> DataFrame:
    """The mean log-likelihood ratio per character (`score`) for each value of `key`."""
    rows = characters(urls)
    grams = {"g3": F.col("g3"), "c2": F.substring("g3", 1, 2), "g2": F.substring("g3", 2, 2), "c1": F.substring("g3", 2, 1), "g1": F.substring("g3", 3, 1)}
    for name, gram in grams.items():
        value = "backoff" if name.startswith("c") else "ratio"
        side = table.select(F.col("gram").alias(f"{name}_gram"), F.col(value).alias(f"{name}_value"))
        rows = rows.join(F.broadcast(side), gram == F.col(f"{name}_gram"), "left")  # at most 30,783 rows
    zero = F.lit(0.0)
    one = F.coalesce("g1_value", zero)
    two = F.coalesce("g2_value", F.coalesce("c1_value", zero) + one)
    return rows.groupBy(*key).agg(F.avg(F.coalesce("g3_value", F.coalesce("c2_value", zero) + two)).alias("score"))


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add host, path, rule, verdict and score (null where a rule decides) to rows with a `url`."""
    spark = pages.sparkSession
    judged = apply_rules(split_urls(pages), rules)
    table = spark.createDataFrame(train(judged.where(F.col("ruled").isNotNull())).toPandas(), "gram string, ratio double, backoff double")
    known = judged.where(F.col("ruled").isNotNull()).groupBy("host", "path", "ruled").agg(F.count("*").alias("pages"))
    means = score(known, table, ["host", "path", "ruled", "pages"]).groupBy("ruled").agg(F.sum(F.col("score") * F.col("pages")) / F.sum("pages"))
    mean = {row[0]: row[1] for row in means.collect()}
    if len(mean) == 2:
        threshold = (mean["allow"] + mean["block"]) / 2
    else:
        threshold = float("inf") if "block" in mean else float("-inf")
    open_urls = judged.where(F.col("ruled").isNull()).select("host", "path").distinct()
    scores = score(open_urls, table, ["host", "path"]).withColumnsRenamed({"host": "of_host", "path": "of_path"})
    same = F.col("ruled").isNull() & (F.col("host") == F.col("of_host")) & (F.col("path") == F.col("of_path"))
    joined = judged.join(scores, same, "left").drop("of_host", "of_path")
    return joined.withColumn("verdict", F.coalesce("ruled", F.when(F.col("score") >= threshold, "allow").otherwise("block"))).drop("ruled")


def page_urls(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on the address of every page under `base`."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
