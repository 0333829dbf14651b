"""URL filtering by listed hosts and paths."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teleflow.llm.bloom import passes_filter

#: Verdict on a URL that no rule fits.
DEFAULT_VERDICT = "allow"


def lower_ascii(value: Column) -> Column:
    return F.translate(value, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def filter_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """The longest rule that fits each URL, and its verdict.

    ``rules`` has columns ``rule`` (a host and the start of a path, like
    ``example.com/en/``) and ``verdict``. A rule fits its host and all its
    subdomains if the path starts with the rule's; of two rules of one length
    the longer host wins, and of repeated rules the smallest verdict. Rules
    that are null or have no slash fit nothing.

    A URL could only be listed under a suffix of its host and a start of its
    path as long as some listed one. These candidates pass a blocked Bloom
    filter of the list; an exact join then settles the few that remain. A null
    URL, or one without ``://``, has an empty host and path and no rule.
    Repeated rows of ``pages`` are all returned.
    """
    slash = F.locate("/", F.col("rule"))
    listed = (rules.where(slash > 0)
              .select(F.concat(lower_ascii(F.expr("substring(rule, 1, locate('/', rule) - 1)")),
                               F.expr("substring(rule, locate('/', rule))")).alias("listed"), slash.alias("host_size"), "rule", "verdict")
              .groupBy("listed").agg(F.min(F.struct("verdict", "rule", "host_size")).alias("found"))
              .select("listed", "found.*"))
    # The number of different path lengths is bounded by the length of a URL.
    lengths = [row[0] for row in listed.select(F.length("listed") - F.col("host_size") + 1).distinct().collect()]
    # A longer suffix of a host than any listed one cannot fit.
    most_labels = listed.agg(F.max(F.size(F.split(F.expr("substring(listed, 1, host_size - 1)"), r"\.")))).first()[0] or 1
    host, path = host_and_path(F.col("url"))
    parsed = pages.select(F.col(key).alias("key"), F.col(url).alias("url")).withColumns({"host": host, "path": path})
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.greatest(F.size(labels) - most_labels + 1, F.lit(1)), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    sizes = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    starts = F.transform(sizes, lambda n: F.substring(F.col("path"), F.lit(1), n))
    candidates = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    passes = passes_filter(listed, "listed")
    best = (parsed.where("url is not null").select("key", "url", F.explode(candidates).alias("listed"))
            .where(passes(F.col("listed"))).join(listed, "listed")
            .groupBy("key", "url").agg(F.max(F.struct(F.length("listed").alias("size"), "host_size", "rule", "verdict")).alias("best")))
    pages_side, best_side = parsed.alias("p"), best.alias("b")
    same = F.col("p.key").eqNullSafe(F.col("b.key")) & (F.col("p.url") == F.col("b.url"))
    return pages_side.join(best_side, same, "left").select(
        F.col("p.key").alias(key), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))
