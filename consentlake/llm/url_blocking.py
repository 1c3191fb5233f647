"""Blocks pages by host and path rules, and the other addresses of blocked pages with them.

Addresses that lead to the same page through redirects or canonical links form
one group.  If a rule blocks one of them, those without a rule of their own are
blocked too; a rule that allows an address always stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm.components import connected_components
from consentlake.llm.staging import stored
from consentlake.sources.tables import table_path

#: (host, start of the path, verdict); a rule covers the host and all its subdomains.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\bcontent\s*=\s*["'][^"'>]*?\burl\s*=\s*([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """Lower-cased host; empty for NULL or an address without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def address_key(url: Column) -> Column:
    """What addresses share that servers redirect to each other as a matter of course.

    Leaves out the scheme, a leading ``www.``, the fragment and a final slash.
    NULL without a host.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    key = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/+$", ""), query)
    return F.when(host_of(url) != "", key)


def link_target(url: Column, html: Column, pattern: str) -> Column:
    """Absolute address that a page names, NULL if there is none; a path counts on the page's own host."""
    target = F.regexp_extract(html, pattern, 1)
    here = F.concat(F.lit("http://"), host_of(url), target)
    return F.when(target.contains("://"), target).when(target.startswith("/"), here)


def rule_of(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each page: page_id, rule, verdict, for pages that have one.

    Each host is looked up with all of its parent domains, so the rules can be
    a list of any length.  Of two equal rules a blocking one wins.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    candidates = pages.where("host <> ''").select("page_id", "path", F.explode(parents).alias("rule_host"))
    fits = candidates.join(rules, "rule_host").where(F.startswith("path", "rule_path"))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("length"), (F.col("verdict") == "block").alias("blocks"), rule.alias("rule"), "verdict"))
    return fits.groupBy("page_id").agg(best.alias("best")).select("page_id", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Per page: host, path, the rule that fits, the verdict, and whether it came from another address.

    ``pages`` needs page_id (unique), url and html; ``rules`` has rule_host,
    rule_path and verdict; ``redirects`` may add observed redirects as
    from_url and to_url.  A page without host has no rule and no aliases and is
    allowed.
    """
    url, html = F.col("url"), F.col("html")
    links = F.array(*[address_key(link_target(url, html, pattern)) for pattern in (CANONICAL, REFRESH)])
    known = stored(
        pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address_key(url).alias("key"), links.alias("links")),
        "addresses",
    )
    edges = known.select(F.col("key").alias("a"), F.explode("links").alias("b"))
    if redirects is not None:
        edges = edges.union(redirects.select(address_key(F.col("from_url")), address_key(F.col("to_url"))))
    groups = connected_components(edges).toDF("key", "group")
    ruled = known.join(rule_of(known, rules), "page_id", "left").join(groups, "key", "left")
    ruled = stored(ruled.withColumn("group", F.coalesce("group", "key")), "ruled_pages")
    blocked = ruled.where("verdict = 'block'").select("group").distinct().withColumn("by_alias", F.lit(True))
    inherited = F.col("verdict").isNull() & F.coalesce("by_alias", F.lit(False))
    verdict = F.when(inherited, "block").otherwise(F.coalesce("verdict", F.lit("allow")))
    return ruled.join(blocked, "group", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), inherited.alias("by_alias"))


def page_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: whether its address is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(RULES, "rule_host string, rule_path string, verdict string")
    return judge_pages(spark.read.parquet(table_path(tables_dir, "pages")), rules)
