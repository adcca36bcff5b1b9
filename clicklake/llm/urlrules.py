"""Which pages to keep by their addresses: set rules first, mined combinations after.

Addresses of pages that were judged are taken apart into tokens, and frequent
pattern growth finds the combinations that unwanted pages share. A combination
becomes a rule when it is frequent enough and most of its pages are unwanted.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.tables import read_table, stored

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SUPPORT = 0.001  # of the judged pages that an unwanted combination must cover
LEAST_PAGES = 25  # that it must cover in any case
CONFIDENCE = 0.6  # share of a combination's pages that are unwanted
UNWANTED = " unwanted"  # an item that no token of an address can be


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A to Z in lower case; else empty."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def set_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest of ``rules`` (host and start of the path) that fits, or null. Rules cover subdomains."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        own = (host == name) | host.endswith(f".{name}")
        fits = F.when(own & path.startswith(f"/{start}"), F.lit(rule)).otherwise(fits)
    return fits


def tokens(host: Column, path: Column) -> Column:
    """The host and each domain above it, and the path's segments with their places; segments with digits tell single pages."""
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(F.lit("host "), F.array_join(F.slice(labels, i, F.size(labels)), "."))
    )
    segments = F.transform(F.split(path, "/"), lambda s, i: F.concat(F.lit("path "), i.cast("string"), F.lit(" "), s))
    return F.array_sort(F.array_distinct(F.concat(domains, F.filter(segments, lambda s: ~s.rlike(r"(?s)^path \d+ (.*\d.*)?$")))))


def mined_rules(judged: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``needs`` (tokens) and ``confidence`` of each rule mined from ``judged`` (tokens, unwanted).

    A rule that needs more tokens than another of at least its confidence is
    dropped. No judged pages give no rules.
    """
    judged = judged.where("unwanted is not null")
    items = stored(judged.select(F.when(F.col("unwanted"), F.array_append("tokens", UNWANTED)).otherwise(F.col("tokens")).alias("items")), "judged-pages")
    pages = items.count()
    if not pages:
        return items.select(F.col("items").alias("needs"), F.lit(0.0).alias("confidence"))
    share = min(1.0, max(support, LEAST_PAGES / pages))
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=confidence).fit(items)
    found = model.associationRules.where(F.col("consequent")[0] == UNWANTED).select(F.array_sort("antecedent").alias("needs"), "confidence")
    found = stored(found, "url-rules")
    # Each page holds few combinations and each needs its share of pages, so there are at most a few thousand rules.
    wider = found.select(F.col("needs").alias("fewer"), F.col("confidence").alias("as_sure"))
    narrower = (F.size("fewer") < F.size("needs")) & (F.size(F.array_except("fewer", "needs")) == 0) & (F.col("as_sure") >= F.col("confidence"))
    return found.join(wider, narrower & F.arrays_overlap("fewer", "needs"), "left_anti")


def matched(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``tokens`` of ``addresses`` that hold all that some rule needs.

    The index lists each rule under one of its tokens; the rule is checked
    where an address has that token.
    """
    index = rules.select(F.element_at("needs", -1).alias("token"), "needs")
    asked = addresses.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    return asked.join(index, "token").where(F.size(F.array_except("needs", "tokens")) == 0).select("tokens").distinct()


def judge_urls(pages: DataFrame, judged: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    ``rule`` is the set rule that fits, if any, and gives the verdict; without
    one, ``block`` where a rule mined from ``judged`` (url, unwanted) matches and
    ``allow`` where none does. An address that is null or has no ``://`` has an
    empty host and path, which no rule fits.
    """

    def parts(rows: DataFrame) -> DataFrame:
        rows = rows.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))}).drop("url")
        return rows.withColumn("tokens", tokens(F.col("host"), F.col("path")))

    rules = mined_rules(parts(judged.select("url", "unwanted")))
    addresses = parts(pages.select("page_id", "url")).withColumn("rule", set_rule(F.col("host"), F.col("path")))
    blocked = matched(addresses.where("rule is null"), rules).withColumn("mined", F.lit("block"))
    set_verdict = F.element_at(F.create_map(*[F.lit(x) for pair in RULES.items() for x in pair]), F.col("rule"))
    verdict = F.coalesce(set_verdict, "mined", F.lit("allow"))
    return addresses.join(blocked, "tokens", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def url_verdicts(spark: SparkSession, data_root: str) -> DataFrame:
    """A verdict on every page's address, learned from the labels of the documents that addresses number."""
    pages, labels = read_table(spark, data_root, "pages"), read_table(spark, data_root, "labels")
    number = F.regexp_extract(path(F.col("url")), r"/(\d{1,18})(?:\D|$)", 1).try_cast("long")
    unwanted = labels.groupBy("doc_id").agg(F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("unwanted"))
    judged = pages.select("url", number.alias("doc_id")).join(unwanted, "doc_id").select("url", "unwanted")
    return judge_urls(pages, judged)
