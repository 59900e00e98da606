"""Quality rules for documents, and for the domains they come from.

Everything is a Spark SQL expression over one document's text; domains are
judged on how many of their documents fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import corpus_table, stored

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A domain goes when at least this share of its documents fails, after shrinkage.
MAX_DOMAIN_RATE = 0.8


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _after_first(items: Column) -> Column:
    return F.slice(items, F.lit(2), F.size(items))


def words(text: Column) -> Column:
    return F.filter(F.split(text, BLANK_RUN), lambda w: w != "")


def _covered(triples: Column) -> Column:
    """Words inside three-word windows that occur more than once.

    ``triples`` holds the windows' hashes in text order.  Sorting them with
    their positions puts equal windows side by side.
    """
    def repeats(placed: Column) -> Column:
        equal = F.zip_with(placed, _after_first(placed),
                           lambda a, b: F.when(a["t"] == b["t"], F.array(a["i"], b["i"])))
        return F.array_sort(F.array_distinct(F.flatten(F.filter(equal, lambda pair: pair.isNotNull()))))

    def span(starts: Column) -> Column:
        own = F.zip_with(starts, _after_first(starts), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    placed = F.sort_array(F.transform(triples, lambda t, i: F.struct(t.alias("t"), i.alias("i"))))
    return _let(_let(placed, repeats), span)


def repeated_words(found: Column) -> Column:
    """Words in three-word windows found at least twice in the word array ``found``."""
    def count(w: Column) -> Column:
        n = F.size(w)
        pairs = F.zip_with(w, _after_first(w), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        triples = F.slice(F.zip_with(pairs, F.slice(w, F.lit(3), n), lambda p, c: F.xxhash64(p["a"], p["b"], c)),
                          F.lit(1), n - 2)
        return F.when(n < 3, 0).otherwise(_let(triples, lambda t: F.when(
            F.size(F.array_distinct(t)) == F.size(t), 0).otherwise(_covered(t))))

    return _let(found, count)


def measured(docs: DataFrame) -> DataFrame:
    """Each document as struct ``row`` with its figures and whether it fails the base rules."""
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    figures = _let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                                   repeated_words(w).cast("long").alias("n_repeat_words")))
    out = docs.select(F.struct("*").alias("row")).select(
        "row", F.col("row.source").cast("string").alias("domain"), figures.alias("w"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    return out.select("row", "domain", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
                      ((F.col("w.n_words") < MIN_WORDS) | (100 * F.col("w.n_repeat_words")
                       > MAX_REPEAT_PERCENT * F.col("w.n_words"))).alias("base_failed"))


def domain_rates(judged: DataFrame) -> DataFrame:
    """Share of failing documents per ``domain``, shrunk towards what is usual.

    The prior is a beta distribution fitted to all domains' rates by their mean
    and variance, so a domain with few documents needs more than a few failures.
    """
    counts = stored(judged.filter("domain is not null").groupBy("domain").agg(
        F.count("*").alias("n"), F.count_if("base_failed").alias("failed")), "domains")
    rate = F.col("failed") / F.col("n")
    usual = counts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread")).first()
    mean, spread = usual["mean"] or 0.0, usual["spread"] or 0.0
    # equal rates everywhere say that domains hardly differ: a strong prior
    weight = max(mean * (1 - mean) / spread - 1, 1.0) if spread > 1e-6 else 1e6
    return counts.select("domain", ((F.col("failed") + mean * weight) / (F.col("n") + weight)).alias("domain_rate"))


def judged_documents(docs: DataFrame) -> DataFrame:
    """Every document with its figures, its domain's failure rate and a verdict.

    Returns struct ``row`` (all columns of ``docs``, whatever their names), the
    figures, ``base_failed``, ``domain_rate`` and ``kept``.  A NULL or empty text
    has no words and fails.  Repeated rows are judged alike.  A document without
    a ``source`` is judged on its own figures only.
    """
    rows = stored(measured(docs), "figures")  # they cost far more than the copy
    rates = domain_rates(rows).withColumnRenamed("domain", "of_domain")
    return rows.join(rates, F.col("domain") == F.col("of_domain"), "left").drop("of_domain").withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("domain_rate", F.lit(0.0)) < MAX_DOMAIN_RATE))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of every document."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return judged_documents(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "domain_rate")
