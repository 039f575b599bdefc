"""URL filtering with host and path rules and a character language-model ratio.

Where no rule fits, two smoothed variable-order Markov models decide: one of the
URLs the rules accept, one of those they reject. Each gives the probability of
every character after the characters before it, backing off to shorter contexts
the less a longer one was seen. The difference of log likelihoods per character
is compared with a threshold calibrated on the labelled URLs.

Everything is DataFrame functions: contexts are exploded, counted and joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.sources.store import materialize

_PART = 1000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z
    lower-cased; empty for a null url or one without `://`."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty as for the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does. A rule is
    a host, which stands for its subdomains too, followed by the path's start."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        name = F.when(fits, F.lit(rule)).otherwise(name)
        verdict = F.when(fits, F.lit(rules[rule])).otherwise(verdict)
    return name, verdict


def _grams(urls: DataFrame, order: int, *keep: str) -> DataFrame:
    """One row per character of each url: the character after its context of
    `order` characters, the beginning padded with line feeds."""
    text = F.concat(F.lit("\n" * order), F.col("url"))
    # To find its i-th character a string is read from the start, so long ones are cut first.
    parts = F.transform(F.sequence(F.lit(1), F.length("url"), F.lit(_PART)), lambda i: F.substring(text, i, _PART + order))
    grams = F.flatten(F.transform(parts, lambda part: F.transform(
        F.sequence(F.lit(1), F.length(part) - order), lambda i: F.substring(part, i, order + 1))))
    return urls.where(F.length("url") > 0).select(*keep, F.explode(grams).alias("gram"))


def log_ratios(labelled: DataFrame, wanted: DataFrame, order: int = 4) -> DataFrame:
    """For each distinct gram of `wanted`, the log of its last character's
    probability in the accepted urls over that in the rejected ones.

    `labelled` has url and accepted. With n characters seen after a context, d
    of them distinct, the context's own frequencies weigh n / (n + d) and the
    next shorter context the rest; below all contexts, characters are even."""
    seen = materialize(_grams(labelled, order, "accepted").groupBy("gram").agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")))
    result = wanted.select("gram", F.lit(1 / 256).alias("p_good"), F.lit(1 / 256).alias("p_bad"))
    for size in range(order + 1):
        tail = F.substring("gram", order + 1 - size, size + 1)
        counts = seen.groupBy(tail.alias("tail")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        contexts = counts.groupBy(F.substring("tail", 1, size).alias("context")).agg(
            F.sum("good").alias("n_good"), F.count_if(F.col("good") > 0).alias("d_good"),
            F.sum("bad").alias("n_bad"), F.count_if(F.col("bad") > 0).alias("d_bad"))
        joined = (result.withColumns({"tail": tail, "context": F.substring("gram", order + 1 - size, size)})
                  .join(counts, "tail", "left").join(contexts, "context", "left"))
        result = joined.select("gram", *[
            F.when(F.col(f"n_{k}") > 0, (F.coalesce(k, F.lit(0)) + F.col(f"d_{k}") * F.col(f"p_{k}"))
                   / (F.col(f"n_{k}") + F.col(f"d_{k}"))).otherwise(F.col(f"p_{k}")).alias(f"p_{k}")
            for k in ("good", "bad")])
    return result.select("gram", F.log(F.col("p_good") / F.col("p_bad")).alias("ratio"))


def judge(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
          order: int = 4) -> DataFrame:
    """Allow or block every url, by the longest rule that fits or else by the
    language models of the urls that rules allow and block.

    Returns one row per input row: page_id, host, path, rule, verdict and
    ratio, the log-likelihood difference per character (null for a null or empty
    url). The threshold lies as many standard deviations from the mean ratio of
    the allowed urls as from that of the blocked. A url at the threshold, one
    without characters, and all when no rule fits any url are allowed."""
    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    urls = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    urls = urls.withColumns({"rule": rule, "by_rule": verdict, "key": F.xxhash64("url")})
    # Equal urls are equally judged, so each is scored once.
    distinct = urls.where("url is not null").groupBy("key").agg(
        F.first("url").alias("url"), F.first("by_rule").alias("by_rule"))
    labelled = urls.where("by_rule is not null").select("url", (F.col("by_rule") == "allow").alias("accepted"))
    grams = materialize(_grams(distinct, order, "key", "by_rule"))
    ratios = log_ratios(labelled, grams.select("gram").distinct(), order)
    scored = materialize(grams.join(ratios, "gram").groupBy("key", "by_rule").agg(F.avg("ratio").alias("ratio")))
    spread = {r["by_rule"]: r for r in scored.where("by_rule is not null").groupBy("by_rule").agg(
        F.avg("ratio").alias("mean"), F.stddev_pop("ratio").alias("deviation")).collect()}  # two rows
    threshold = 0.0
    if len(spread) == 2:
        good, bad = spread["allow"], spread["block"]
        width = good["deviation"] + bad["deviation"]
        threshold = ((good["mean"] * bad["deviation"] + bad["mean"] * good["deviation"]) / width if width
                     else (good["mean"] + bad["mean"]) / 2)
    judged = F.when(F.col("ratio") < threshold, "block").otherwise("allow")
    return urls.join(scored.select("key", "ratio"), "key", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", judged).alias("verdict"), "ratio")


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on the url of every crawled page."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return judge(pages, {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
                         "com/fr/": "allow", "com/de/": "block"})
