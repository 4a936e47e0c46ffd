"""URL filters: host and path rules, and a character language model for the rest.

URLs that a rule decides are the examples.  Two variable-order Markov models, one
of the allowed and one of the blocked URLs, give each character a probability from
the three before it, backed off smoothly to shorter contexts.  A URL is blocked
when the mean log-ratio of the models over its characters lies on the blocked side
of a threshold calibrated on the examples.  All of it is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.session import materialize
from wharf.sources.tables import read_table

#: Host with path, and whether URLs below it are allowed.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Characters of a gram: one that is predicted, after those of its context.
ORDER = 4
#: Weight of the shorter context's probability, in observations.
SMOOTHING = 2.0


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it, and whose path starts the URL's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        cut = rule.index("/")
        fits = ((host == rule[:cut]) | host.endswith("." + rule[:cut])) & path.startswith(rule[cut:])
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _log_ratios(grams: DataFrame) -> DataFrame:
    """``gram`` and ``ratio``: log-probability of its last character when allowed, less that when blocked.

    ``grams`` holds each distinct gram with its counts in both kinds of URL.
    """
    shorter = None
    for size in range(1, ORDER + 1):
        own = (grams.groupBy(F.substring("gram", ORDER - size + 1, size).alias("gram"))
               .agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")))
        context = own.groupBy(F.substring("gram", 1, size - 1).alias("context")).agg(
            F.sum("allow").alias("all_allow"), F.sum("block").alias("all_block"))
        own = own.withColumn("context", F.substring("gram", 1, size - 1)).join(context, "context")
        if shorter is None:
            own = own.withColumns({f"low_{k}": F.lit(1 / 256) for k in ("allow", "block")})
        else:
            own = own.join(shorter, F.substring("gram", 2, size - 1) == F.col("suffix"))
        shorter = own.select(F.col("gram").alias("suffix"), *(
            ((F.col(k) + SMOOTHING * F.col(f"low_{k}")) / (F.col(f"all_{k}") + SMOOTHING)).alias(f"low_{k}") for k in ("allow", "block")))
    return shorter.select(F.col("suffix").alias("gram"), (F.log("low_allow") - F.log("low_block")).alias("ratio"))


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Judge every page's URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score``.

    A rule's verdict stands; ``score`` is the model's mean log-ratio less the
    threshold, and blocks URLs without a rule when negative.  Null URLs and URLs
    without ``://`` have an empty host and path, no rule and no score, and are
    allowed.  So are all URLs without a rule when the rules decide no URL or all
    alike.  Every row gets its verdict, also if it repeats another or has no id.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select(F.col("page_id").cast("bigint"), host.alias("host"), path.alias("path")).withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("row", F.monotonically_increasing_id())
    known = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        known = F.when(F.col("rule") == rule, verdict).otherwise(known)
    keys = ["row", "page_id", "host", "path", "rule", "known"]
    # Digits are alike; marks before and after stand for the ends.
    text = F.concat(F.lit("\n" * (ORDER - 1)), F.regexp_replace(F.concat("host", "path"), "[0-9]", "0"), F.lit("\n"))
    places = F.sequence(F.lit(1), F.length("text") - (ORDER - 1))
    grams = (judged.withColumn("known", known).where("host != '' or path != ''").withColumn("text", text)
             .select(*keys, F.explode(F.transform(places, lambda i: F.substring(F.col("text"), i, F.lit(ORDER)))).alias("gram")))
    counts = materialize(grams.groupBy("gram").agg(F.count_if(F.col("known") == "allow").alias("allow"),
                                                   F.count_if(F.col("known") == "block").alias("block")), "grams")
    ratios = materialize(_log_ratios(counts), "ratios")
    scored = materialize(grams.join(ratios, "gram").groupBy(*keys).agg(F.avg("ratio").alias("score")), "scores")
    # The threshold lies between both kinds' means, nearer to the kind that spreads less.
    by = {row["known"]: row for row in scored.where("known is not null").groupBy("known").agg(
        F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    if len(by) == 2:
        a, b = by["allow"], by["block"]
        middle = (a["mean"] * (b["spread"] + 1e-9) + b["mean"] * (a["spread"] + 1e-9)) / (a["spread"] + b["spread"] + 2e-9)
        score = F.col("score") - middle
    else:
        score = F.lit(None).cast("double")
    blank = judged.where("host = '' and path = ''").select("row", "page_id", "host", "path", "rule").withColumns(
        {"known": F.lit(None).cast("string"), "score": F.lit(None).cast("double")})
    model = F.when(F.coalesce(F.col("score") < 0, F.lit(False)), "block").otherwise("allow")
    return (scored.withColumn("score", score).unionByName(blank)
            .select("page_id", "host", "path", "rule", F.coalesce("known", model).alias("verdict"), "score"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return filter_urls(read_table(spark, sf_dir, "pages"))
