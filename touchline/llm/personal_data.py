"""Personal data in texts: known formats, and identifiers found by their context.

E-mail and IP addresses, card and phone numbers are found by patterns. They
are also the seeds of a search for identifiers of other formats: the words
before a seed form a lexical pattern, and what else follows such words is a
candidate. Patterns and the values that follow them form a graph. In each turn
a pattern is as credible as the values it introduces, and a value as credible
as its patterns. Values without a known format that follow a credible pattern
are reported as ``context``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.spans import SPANS, find, joined, of_kind
from touchline.llm.tables import saved
from touchline.session import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "context")
#: Turns of scoring patterns by values and values by patterns.
TURNS = 3
#: Credibility from which on a pattern is trusted, and different values it must have introduced.
CREDIBLE, LEAST_VALUES = 0.6, 3

# A match can begin only where a run of its first characters does, or where the last match ended.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Strings of six characters or more with a digit or an at sign.
_IDENTIFIER = r"(?<![A-Za-z0-9._@-])(?=[A-Za-z._-]*+[0-9@])[A-Za-z0-9._@-]{6,}+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _base(text: Column) -> Column:
    ips = F.filter(find(text, _IP, "ip", text.rlike(_IP)), lambda span: F.forall(
        F.split(span["value"], r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3) & F.forall(
        F.split(span["value"], r"\."), lambda part: F.right(part, F.lit(3)).cast("int") <= 255))
    cards = F.filter(find(text, _CARD, "card", text.rlike(_CARD)),
                     lambda span: (F.length(_digits(span["value"])) <= 19) & F.call_function("luhn_check", _digits(span["value"])))
    phones = F.filter(find(text, _PHONE, "phone", text.contains("+")),
                      lambda span: F.length(_digits(span["value"])).between(9, 15))
    return F.concat(find(text, _EMAIL, "email", text.contains("@")), ips, cards, phones)


def _identifiers(text: Column) -> Column:
    return F.filter(find(text, _IDENTIFIER, "context", text.rlike("[0-9@]")),
                    lambda span: (F.length(_digits(span["value"])) >= 4) | span["value"].contains("@"))


def _pattern(before: Column) -> Column:
    """The words before a value in lower case; null if there are none."""
    words = F.filter(F.split(F.lower(before), r"\s+"), lambda word: word != "")
    return F.when(F.size(words) > 0, F.array_join(words, " "))


def credible_patterns(links: DataFrame) -> DataFrame:
    """Score the patterns of a table (pattern, value, seed) of distinct links; returns those to trust.

    Seeds are certain; other values start at 0 and then take the mean of their
    patterns. Sums are formed per task before any shuffle, so a pattern or value
    with very many links is spread.
    """
    scored = links.withColumn("belief", F.col("seed").cast("double"))
    for _ in range(TURNS):
        patterns = scored.groupBy("pattern").agg(F.avg("belief").alias("credibility"), F.count("*").alias("values"))
        values = (links.join(patterns, "pattern").groupBy("value")
                  .agg(F.greatest(F.avg("credibility"), F.max(F.col("seed").cast("double"))).alias("belief")))
        scored = saved(links.join(values, "value"), "scored")
    return (scored.groupBy("pattern").agg(F.avg("belief").alias("credibility"), F.count("*").alias("values"))
            .where((F.col("credibility") >= CREDIBLE) & (F.col("values") >= LEAST_VALUES)).select("pattern"))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find personal data in every text: (doc_id, spans), one row per input row.

    A span has kind, start, end, value and the words before it. Values found by
    context that overlap a known format are left out. A null text counts as
    empty; ids may be null or repeat; other columns are not read. Spans are
    gathered row by row, so copies of one text are spread over tasks.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    # The number of a row is written with it, so a lost executor does not change it.
    rows = saved(docs.select(docs[id_column].alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                             _base(text).alias("base"), _identifiers(text).alias("others")), "spans")

    def apart(span: Column) -> Column:
        return ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

    found = (rows.select("row", F.explode(F.concat("base", F.filter("others", apart))).alias("span"))
             .withColumn("pattern", _pattern(F.col("span.before"))).where("pattern IS NOT NULL"))
    links = (found.groupBy("pattern", F.xxhash64("span.value").alias("value"))
             .agg(F.max(F.col("span.kind") != "context").alias("seed")))
    trusted = credible_patterns(saved(links, "links"))
    more = (found.where("span.kind = 'context'").join(trusted, "pattern", "left_semi")
            .groupBy("row").agg(F.collect_list("span").alias("more")))
    return (rows.join(more, "row", "left")
            .select("doc_id", F.concat("base", F.coalesce("more", F.array().cast(SPANS))).alias("spans")))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in every document, with counts of those in known formats."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda span: span["kind"] != "context")
    return found.select("doc_id", *(of_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in BASE_KINDS),
                        F.sha2(joined(base, KINDS, kind_first=True), 256).alias("base_sha256"),
                        joined(F.col("spans"), KINDS, kind_first=True).alias("spans"))
