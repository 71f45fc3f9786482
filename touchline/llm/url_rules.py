"""Allow and block rules for URLs, matched by digests.

A rule names a host and the beginning of a path, and holds for the host and all
its subdomains. Each URL is expanded into the host suffixes and path prefixes
that a rule could name, the expansions meet the rules on a short prefix of
their digests, and full digests confirm the match. This is an equi-join however
many rules there are. The longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import saved
from touchline.session import read_table

#: Hexadecimal digits of a digest on which URLs and rules meet.
DIGEST_PREFIX = 8
#: (host, beginning of the path, verdict)
WEB_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, in lower case, and the path of a URL; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://((?s:.*))$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _expansions(host: Column, path: Column, labels: list[int], lengths: list[int]) -> Column:
    """What rules could say of a URL, for rules with these numbers of host labels and lengths of path."""
    parts = F.split(host, r"\.")
    hosts = [F.when(F.size(parts) >= n, F.array_join(F.slice(parts, F.greatest(F.size(parts) - n + 1, F.lit(1)), n), "."))
             for n in labels]
    paths = [F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]
    pairs = F.transform(F.array(*hosts), lambda h: F.transform(F.array(*paths), lambda p: F.concat(h, p)))
    return F.array_compact(F.flatten(pairs))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """Judge every URL by rules (host, path, verdict).

    Returns one row per input row: page_id, host, path, rule (the text of the
    deciding rule, null if none fits) and verdict (``otherwise`` if none fits).
    Of rules of one length, the one with the longer host decides, then block
    before allow. Rules with a null column are ignored. Ids may be null or
    repeat; other columns are not read.
    """
    rules = saved(rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL").select(
        F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_length"),
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("path_length"),
        F.sha2(F.concat("host", "path"), 256).alias("rule_digest")), "rules")
    # as many numbers as the longest host has labels and the longest path has characters
    labels = sorted(row[0] for row in rules.select("labels").distinct().collect())
    lengths = sorted(row[0] for row in rules.select("path_length").distinct().collect())

    host, path = host_and_path(pages[url_column])
    rows = pages.select(pages[id_column].alias("page_id"), host.alias("host"), path.alias("path"))
    if not labels:
        return rows.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    rules = rules.withColumn("short", F.left("rule_digest", F.lit(DIGEST_PREFIX)))
    order = F.struct(F.length("rule"), "host_length", F.col("verdict") == "block", "rule", "verdict")
    decided = (rows.select("host", "path").distinct()
               .select("host", "path", F.explode(_expansions(F.col("host"), F.col("path"), labels, lengths)).alias("part"))
               .select("host", "path", F.sha2("part", 256).alias("digest"))
               .withColumn("short", F.left("digest", F.lit(DIGEST_PREFIX))).join(rules, "short")
               # after the join, not in it: equal prefixes are candidates, equal digests are matches
               .groupBy("host", "path").agg(F.max(F.when(F.col("digest") == F.col("rule_digest"), order)).alias("best"))
               .select("host", "path", "best.rule", "best.verdict"))
    return (rows.join(saved(decided, "decided"), ["host", "path"], "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the web rules."""
    rules = spark.createDataFrame(WEB_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)
