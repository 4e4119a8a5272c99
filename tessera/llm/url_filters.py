"""Allow and block decisions for web addresses, carried over to their aliases.

Method: redirect equivalence. Addresses are nodes; redirects and canonical links are edges.
Each connected component is one resource. A rule that blocks one address of a component
blocks the others, unless the component also has an address that a rule explicitly allows.
An address with a rule of its own always follows that rule.

A null address, or one without ``://``, has an empty host and path and is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table, written
from tessera.llm.components import connected_components

#: (host, path, verdict). A rule holds for its host, all subdomains, and paths that start with its own.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def with_host_and_path(df: DataFrame) -> DataFrame:
    """Add ``host`` (lower case) and ``path`` of the column ``url``."""
    url = F.coalesce("url", F.lit(""))
    return df.withColumns({
        "host": F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _CAPITALS, _CAPITALS.lower()),
        "path": F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)})


def page_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``target`` of each canonical link and refresh redirect in ``html``."""
    absolute = (F.when(F.col("to").contains("://"), F.col("to"))
                .when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to"))
                .when(F.col("to").startswith("/"), F.concat(F.regexp_extract("url", "^.*?://[^/?#]*", 0), "to")))
    found = F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1))
    return (pages.where("url is not null and html is not null").select("url", F.explode(found).alias("to"))
            .where("to != ''").select("url", absolute.alias("target")).where("target is not null"))


def _matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``addresses`` (with ``host`` and ``path``) with the longest fitting ``rule`` and its ``verdict``."""
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    by_host = (
        addresses.select("host").distinct().select("host", F.explode(suffixes).alias("rule_host"))
        .join(rules.withColumnsRenamed({"host": "rule_host", "path": "rule_path", "verdict": "rule_verdict"}), "rule_host")
        .groupBy("host").agg(F.collect_set(F.struct(
            F.length(F.concat("rule_host", "rule_path")).alias("length"), (F.col("rule_verdict") == "allow").alias("allow"),
            F.concat("rule_host", "rule_path").alias("rule"), "rule_path", "rule_verdict")).alias("fits")))
    best = F.array_max(F.filter("fits", lambda x: F.col("path").startswith(x["rule_path"])))
    return (addresses.join(by_host, "host", "left").withColumn("best", best)
            .withColumns({"rule": F.col("best.rule"), "verdict": F.col("best.rule_verdict")}).drop("fits", "best"))


def judged_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``; ``links`` has ``url`` and ``target`` of
    redirects and canonical links. Equal rules with both verdicts allow.
    """
    # scheme, "www.", a closing slash, query and fragment do not make another resource
    node = F.when(F.col("host") != "", F.xxhash64(
        F.regexp_replace("host", r"^www\.", ""), F.regexp_replace("path", "/+$", "")))
    links = written(links.select("url", "target"), "links")
    ends = with_host_and_path(links.select(F.explode(F.array("url", "target")).alias("url")).distinct()).withColumn("node", node)
    judged = written(_matching_rules(with_host_and_path(pages.select("page_id", "url")).withColumn("node", node), rules), "judged")
    ruled = (judged.select("node", "verdict").unionByName(_matching_rules(ends, rules).select("node", "verdict"))
             .where("verdict is not null").distinct())
    edges = (links.join(ends.select("url", F.col("node").alias("a")), "url")
             .join(ends.select(F.col("url").alias("target"), F.col("node").alias("b")), "target").select("a", "b"))
    groups = written(connected_components(edges), "groups")
    resource = F.coalesce("component", "node")
    decided = (ruled.join(groups, "node", "left").groupBy(resource.alias("resource"))
               .agg(F.min("verdict").alias("shared")))  # "allow" comes before "block"
    return (judged.join(groups, "node", "left").withColumn("resource", resource).join(decided, "resource", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "shared", F.lit("allow")).alias("verdict")))


def url_verdicts(spark: SparkSession, tables_dir: str, rules: Sequence[tuple[str, str, str]] = tuple(RULES)) -> DataFrame:
    """Allow or block every page by its address and those of its aliases."""
    pages = read_table(spark, tables_dir, "pages")
    return judged_urls(pages, spark.createDataFrame(list(rules), "host string, path string, verdict string"), page_links(pages))
