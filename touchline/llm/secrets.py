"""Secrets in texts: known formats, and strings that pass for random.

Known formats are found by patterns: values assigned to names like
``password``, access keys, and long hexadecimal strings. Other long strings
with letters and digits are put to a battery of tests against true randomness:
whether all symbols of the encoding they seem to use are equally frequent,
whether high and low symbols alternate as often as by chance, and whether
neighbours are uncorrelated. Over the whole corpus, and separately for each
class of lengths (short strings give weak evidence), the false-discovery rate
of calling a string structured is kept below ``FALSE_DISCOVERIES``. Strings
that no test gives away are reported as ``random``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.spans import find, joined, of_kind
from touchline.session import read_table

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
FALSE_DISCOVERIES = 0.05

_ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = r"AKIA[A-Z0-9]{14,}+"
_HEX = r"[0-9a-f]{16,}+"
_LONG = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+"
#: Symbols in order of value, by encoding; the first that has all symbols of a string is taken.
_ENCODINGS = (
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[A-Za-z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)


def _base(text: Column) -> Column:
    lower = F.lower(text)
    named = lower.contains("passw") | lower.contains("secret") | lower.contains("token") | lower.contains("api")
    assigned = F.filter(find(text, _ASSIGN, "assign", named),
                        lambda span: F.length(F.regexp_extract(span["value"], _ASSIGN, 2)) >= 12)
    return F.concat(assigned, find(text, _ACCESS, "access", text.contains("AKIA")),
                    find(text, _HEX, "hex", text.rlike(_HEX)))


def _candidates(text: Column) -> Column:
    """Long strings with both letters and digits."""
    return F.filter(find(text, _LONG, "random", text.rlike(_LONG)),
                    lambda span: span["value"].rlike("[0-9]") & span["value"].rlike("[A-Za-z]"))


def structure(value: Column) -> Column:
    """Evidence that a string is not random, -4 log2 of the battery's p-value, rounded down to a whole number.

    Each test's statistic is near a normal one for random strings. The smallest
    of the three p-values counts, three times as large for having been chosen.
    """
    alphabet = F.lit(_ENCODINGS[-1][1])
    for pattern, symbols in reversed(_ENCODINGS[:-1]):
        alphabet = F.when(value.rlike(pattern), F.lit(symbols)).otherwise(alphabet)
    plain = F.translate(value, "-_", "+/")
    item = F.struct(F.length(alphabet).cast("double").alias("a"), F.length(plain).cast("double").alias("n"),
                    F.transform(F.split(plain, ""), lambda c: F.instr(alphabet, c).cast("double")).alias("x"))

    def battery(s: Column) -> Column:
        a, n, x = s["a"], s["n"], s["x"]
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda done, v: done + v)
        squares = total(F.transform(F.array_distinct(x), lambda v: F.pow(F.size(F.filter(x, lambda w: w == v)), 2.0)))
        uniform = (squares * a / n - n - (a - 1)) / F.sqrt(2 * (a - 1) * (n - 1) / n)
        after = F.slice(x, 2, F.size(x) - 1)
        before = F.slice(x, 1, F.size(x) - 1)
        changes = total(F.zip_with(before, after, lambda v, w: ((v > a / 2) != (w > a / 2)).cast("double")))
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        middle, spread = (a + 1) / 2, (a * a - 1) / 12
        serial = total(F.zip_with(before, after, lambda v, w: (v - middle) * (w - middle))) / (spread * F.sqrt(n - 1))
        # the normal tail beyond z is close to exp(-0.717 z - 0.416 z^2) / 2
        tail = lambda z: F.exp(-0.717 * z - 0.416 * z * z)
        p = F.least(tail(F.greatest(uniform, F.lit(0.0))) / 2, tail(F.abs(runs)), tail(F.abs(serial)))
        return F.floor(-4 * F.log2(F.greatest(F.least(3 * p, F.lit(1.0)), F.lit(1e-30)))).cast("int")

    return F.element_at(F.transform(F.array(item), battery), 1)


def _length_class(value: Column) -> Column:
    """0 below 32 characters, 1 below 64, and so on, up to 5."""
    return F.least(F.floor(F.log2(F.length(value) / 16)), F.lit(5)).cast("int")


def structured_from(docs: DataFrame, text_column: str = "text") -> dict[int, int]:
    """For each class of lengths, the evidence from which on a string counts as structured.

    This is the step-up procedure for false discoveries on evidence counted in
    steps: a few hundred counts, whatever the size of the corpus.
    """
    strings = docs.select(F.explode(_candidates(docs[text_column])).alias("span")).select("span.value")
    counts = (strings.groupBy(_length_class(F.col("value")).alias("length"), structure(F.col("value")).alias("evidence"))
              .count().collect())
    out = {}
    for length in {row["length"] for row in counts}:
        own = {row["evidence"]: row["count"] for row in counts if row["length"] == length}
        every, above = sum(own.values()), 0
        for evidence in sorted(own, reverse=True):
            above += own[evidence]
            if 2 ** (-evidence / 4) <= FALSE_DISCOVERIES * above / every:
                out[length] = evidence
    return out


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find secrets in every text: (doc_id, spans), one row per input row.

    A span has kind, start, end, value and the words before it. Random strings
    that overlap a known format are left out. A null text counts as empty; ids
    may be null or repeat; other columns are not read.
    """
    limits = structured_from(docs, text_column)
    text = F.coalesce(docs[text_column], F.lit(""))
    rows = docs.select(docs[id_column].alias("doc_id"), _base(text).alias("base"), _candidates(text).alias("long"))

    def kept(span: Column) -> Column:
        most = F.lit(1000)
        for length, evidence in limits.items():
            most = F.when(_length_class(span["value"]) == length, F.lit(evidence)).otherwise(most)
        apart = ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return apart & (structure(span["value"]) < most)

    return rows.select("doc_id", F.concat("base", F.filter("long", kept)).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in every document, with counts of those in known formats."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda span: span["kind"] != "random")
    return found.select("doc_id", *(of_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in BASE_KINDS),
                        F.sha2(joined(base, KINDS, kind_first=False), 256).alias("base_sha256"),
                        joined(F.col("spans"), KINDS, kind_first=False).alias("spans"))
