"""Allow and block lists for addresses, extended over redirects and canonical links.

A rule decides the addresses under its host and path. An address without a rule
takes the decision of its aliases: the connected component it forms with others
over redirect and canonical-link edges. One explicit allow in a component outweighs
its blocks; a component without any rule is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.llm.components import connected_components
from relata.llm.text import ascii_lower
from relata.sources.workdir import cut


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def declared_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Edges (url, target) that pages declare: a canonical link or an immediate refresh to a full address."""
    html = F.col(f"`{html_col}`")
    quoted = r"""\s*=\s*["']?\s*"""
    target = r"""(https?://[^"'\s>]+)"""
    patterns = (
        rf"(?i)<link\b(?=[^>]*\brel{quoted}canonical\b)[^>]*\bhref{quoted}{target}",
        rf"(?i)<meta\b(?=[^>]*\bhttp-equiv{quoted}refresh\b)[^>]*\burl\s*=\s*{target}",
    )
    found = F.array(*[F.regexp_extract(html, p, 1) for p in patterns])
    return pages.select(F.col(f"`{url_col}`").alias("url"), F.explode(found).alias("target")).where("target != ''")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct ``url`` that a rule fits: url, rule, verdict, by the longest fitting rule.

    ``rules`` has host, path and verdict (allow or block). A rule fits its host and all
    subdomains where the address's path starts with the rule's. Of two equally long
    fitting rules, allow wins.
    """
    labels = F.split(url_host(F.col("url")), r"\.")
    size = F.size(labels)
    suffixes = F.transform(
        F.sequence(F.lit(1), size), lambda k: F.array_join(F.slice(labels, k, size), ".")
    )
    listed = rules.select(F.col("host").alias("_host"), F.col("path").alias("_path"), F.col("verdict").alias("_verdict"))
    rule = F.concat("_host", "_path")
    return (
        urls.where("url is not null")
        .distinct()
        .select("url", url_path(F.col("url")).alias("path"), F.explode(suffixes).alias("_host"))
        .join(listed, "_host")
        .where(F.startswith("path", "_path"))
        .groupBy("url")
        .agg(F.max(F.struct(F.length(rule), F.col("_verdict") == "allow", rule.alias("rule"), "_verdict")).alias("m"))
        .select("url", "m.rule", F.col("m._verdict").alias("verdict"))
    )


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Every row as struct ``row`` with struct ``found``: host, path, rule, verdict.

    ``links`` has two columns of addresses that lead to each other. ``rule`` is null
    where only aliases decided. A null address and one without ``://`` have an empty
    host and path and are allowed unless linked to a blocked one.
    """
    a, b = links.columns
    own = pages.select(F.col(f"`{url_col}`").alias("url"))
    ends = links.select(F.col(a).alias("url")).union(links.select(F.col(b).alias("url")))
    ruled = cut(match_rules(own.union(ends), rules))
    parts = connected_components(links)
    decisions = (
        parts.join(ruled, parts.node == ruled.url)
        .groupBy("component")
        .agg(F.min("verdict").alias("_aliases"))  # allow sorts before block
    )
    aliases = parts.join(decisions, "component").select(F.col("node").alias("_node"), "_aliases")
    address = F.col("row").getField(url_col)
    ruled = ruled.withColumnRenamed("url", "_url")
    return (
        pages.select(F.struct("*").alias("row"))
        .join(ruled, address == F.col("_url"), "left")
        .join(aliases, address == F.col("_node"), "left")
        .select(
            "row",
            F.struct(
                url_host(address).alias("host"),
                url_path(address).alias("path"),
                "rule",
                F.coalesce("verdict", "_aliases", F.lit("allow")).alias("verdict"),
            ).alias("found"),
        )
    )
