"""Which pages to crawl or keep, by url rules and by trust that flows over links.

Hosts with pages that the rules allow are trusted, hosts with blocked pages are
distrusted.  Trust follows links; distrust runs against them, to the hosts that
link to distrusted ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import corpus_table, stored

#: Verdict, host and path: a rule covers the host and its subdomains below that path.
RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/")]
#: Share of a host's score that moves on over its links.
DAMPING = 0.85
#: A host is blocked when at least this share of what is known of it is distrust.
MAX_DISTRUST = 0.8
#: Scores are settled when none changes by more than this share of itself, nor by this many pages.
TOLERANCE = 1e-3

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?is)<a\s[^>]*?href\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


def url_part(url: Column, part: int) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, part), F.lit(""))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_rules(hosts: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Per ``host``, the ``rules`` for it or a parent domain, longest first."""
    table = hosts.sparkSession.createDataFrame(rules, "verdict string, domain string, path string")
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.struct((-F.length(F.concat("domain", "path"))).alias("order"),
                    F.concat("domain", "path").alias("rule"), "path", "verdict")
    return (hosts.select("host", F.explode(parents).alias("domain")).join(table, "domain")
            .groupBy("host").agg(F.sort_array(F.collect_list(rule)).alias("rules")))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``host``, ``to_host`` and their number."""
    target = lower_ascii(F.regexp_extract("link", r"//([^/?#]*)", 1))
    return (pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("link"))
            .select("host", target.alias("to_host")).filter("to_host not in ('', host)")
            .groupBy("host", "to_host").agg(F.count("*").alias("links")))


def propagate(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Personalised PageRank of ``trust`` along links and of ``distrust`` against them.

    ``seeds`` holds each host's own ``trust`` and ``distrust``.  Returns the same
    columns for every host that has or receives a score, however small: verdicts
    rest on the ratio of the two.
    """
    def shares(own: str, other: str) -> DataFrame:
        total = links.groupBy(own).agg(F.sum("links").alias("total"))
        return links.join(total, own).select(F.col(own).alias("host"), F.col(other).alias("target"),
                                             (DAMPING * F.col("links") / F.col("total")).alias("share"))

    flows = stored(shares("host", "to_host").withColumn("kind", F.lit("trust"))
                   .union(shares("to_host", "host").withColumn("kind", F.lit("distrust"))), "flows")
    own = seeds.select("host", *((F.col(k) * (1 - DAMPING)).alias(k) for k in ("trust", "distrust")))
    scores = own = stored(own, "seeds")
    moved = not flows.isEmpty()
    while moved:
        passed = flows.join(scores, "host").select(
            F.col("target").alias("host"),
            *(F.when(F.col("kind") == k, F.col(k) * F.col("share")).otherwise(0.0).alias(k)
              for k in ("trust", "distrust")))
        new = stored(own.union(passed).groupBy("host").agg(F.sum("trust").alias("trust"),
                                                            F.sum("distrust").alias("distrust")), "scores")
        old = scores.toDF("host", "old_trust", "old_distrust")
        trust, distrust = (F.abs(F.col(k) - F.coalesce(f"old_{k}", F.lit(0.0))) > TOLERANCE * F.least(k, F.lit(1.0))
                           for k in ("trust", "distrust"))
        moved = not new.join(old, "host", "left").filter(trust | distrust).isEmpty()
        scores = new
    return scores


def judged_pages(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``, ``html``).

    The longest rule that fits decides.  Other pages follow their host: blocked
    when ``distrust`` is at least ``MAX_DISTRUST`` of its trust and distrust,
    allowed otherwise, also when nothing is known of it.  A url that is NULL or
    has no ``://`` has an empty host and path; NULL html has no links; repeated
    rows count as often as they occur and get the same verdict.
    """
    placed = pages.select("page_id", lower_ascii(url_part(F.col("url"), 1)).alias("host"),
                          url_part(F.col("url"), 2).alias("path"))
    counted = stored(placed.groupBy("host").agg(F.count("*").alias("pages")), "hosts")
    table = host_rules(counted.select("host"), RULES if rules is None else rules)
    fits = F.element_at(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), 1)
    # stored, so that the counts per host below do not tie a large host's pages to one task of the join
    ruled = stored(placed.join(table, "host", "left").select("page_id", "host", "path", F.when(
        F.exists("rules", lambda r: F.startswith(F.col("path"), r["path"])), fits).alias("fit")), "ruled")
    seeds = ruled.groupBy("host").agg(
        *(F.count_if(F.col("fit.verdict") == v).cast("double").alias(k)
          for k, v in (("trust", "allow"), ("distrust", "block"))))
    linked = pages.select(lower_ascii(url_part(F.col("url"), 1)).alias("host"), "html")
    scores = propagate(seeds, host_links(linked))
    known = F.coalesce(F.col("trust") + F.col("distrust"), F.lit(0.0))
    blocked = (known > 0) & (F.col("distrust") >= MAX_DISTRUST * known)
    return ruled.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        "trust", "distrust")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the library's url rules and its host's standing."""
    return judged_pages(corpus_table(spark, data_dir, "pages"))
