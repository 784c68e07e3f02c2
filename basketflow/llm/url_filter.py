"""Allow and block rules for page addresses, spread over addresses that redirect to each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.graph import connected_components
from basketflow.llm.tables import stored

#: (verdict, host, path prefix)
Rule = tuple[str, str, str]
LINK = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def with_host_and_path(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null address or one without ://."""
    address = F.coalesce(F.col(url), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return df.withColumns({
        "host": F.translate(F.regexp_extract(address, r"(?s)^.*?://([^/?#]*)", 1), upper, lower),
        "path": F.regexp_extract(address, r"(?s)^.*?://[^/?#]*([^?#]*)", 1),
    })


def without_dots(path: Column) -> Column:
    """The path, which begins with a slash, with its . and .. parts resolved."""
    parts = F.slice(F.split(path, "/"), 2, 1 << 30)
    last = F.element_at(parts, -1)
    kept = F.aggregate(
        parts, F.array().cast("array<string>"),
        lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(part == ".", done).otherwise(F.concat(done, F.array(part))),
    )
    return F.concat(F.lit("/"), F.array_join(F.when(last.isin(".", ".."), F.concat(kept, F.array(F.lit("")))).otherwise(kept), "/"))


def full_address(target: Column, page: Column) -> Column:
    """``target`` as seen from the address ``page``; null if it names no other page or ``page`` is no full address."""
    scheme, site, path = (F.regexp_extract(page, r"(?s)^([a-zA-Z][a-zA-Z0-9+.-]*:)(//[^/?#]*)([^?#]*)", k) for k in (1, 2, 3))
    own, rest = (F.regexp_extract(target, r"(?s)^([^?#]*)(.*)$", k) for k in (1, 2))
    folder = F.concat(F.lit("/"), F.regexp_extract(path, r"(?s)^/(.*/)", 1))
    return (
        F.when(target.rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*://"), target)
        .when((target == "") | target.startswith("#") | target.rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*:") | (scheme == ""), None)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(target.startswith("?"), F.concat(scheme, site, path, target))
        .when(target.startswith("/"), F.concat(scheme, site, without_dots(own), rest))
        .otherwise(F.concat(scheme, site, without_dots(F.concat(folder, own)), rest))
    )


def redirect_edges(pages: DataFrame) -> DataFrame:
    """Edges ``source``, ``target`` from each page to the canonical or refresh address that its html names.

    Relative addresses are resolved against the page's own; character references for & are decoded.
    """
    html = F.col("html")
    link = F.regexp_extract(F.regexp_extract(html, LINK, 0), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(F.regexp_extract(html, REFRESH, 0), r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    marked = F.lower(html).contains("canonical") | F.lower(html).contains("refresh")
    return (
        pages.where(marked)
        .select(F.col("url").alias("source"), F.explode(F.array(link, refresh)).alias("target"))
        .select("source", F.replace("target", F.lit("&amp;"), F.lit("&")).alias("target"))
        .select("source", full_address(F.col("target"), F.col("source")).alias("target"))
        .where("source is not null and target is not null")
    )


def rule_of_address(addresses: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rule`` (host and path of the longest fitting rule, else null) and ``ruled``, its verdict.

    A rule fits its host and that host's subdomains if the path starts with the rule's. Of rules of one
    length and text, an allowing one wins.
    """
    table = addresses.sparkSession.createDataFrame(
        [(v, h, p) for v, h, p in rules], "verdict string, rule_host string, rule_path string"
    )
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )
    fitting = (
        addresses.select("url", "path", F.explode(suffixes).alias("rule_host"))
        .join(table, "rule_host")
        .where(F.expr("startswith(path, rule_path)"))
        .select("url", F.concat("rule_host", "rule_path").alias("rule"), "verdict")
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("size"), F.col("rule"), (F.col("verdict") == "allow").alias("allow"))).alias("best"))
        .select("url", "best.rule", F.when(F.col("best.allow"), "allow").otherwise("block").alias("ruled"))
    )
    return addresses.join(fitting, "url", "left")


def judge_pages(pages: DataFrame, rules: Sequence[Rule], edges: DataFrame | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to each page.

    A page under a rule has the rule's verdict, so an explicit allow holds whatever its aliases are.
    Any other page is blocked if an address that it reaches over redirect or canonical links, in either
    direction, is blocked by a rule; else it is allowed. ``edges`` (source, target addresses) defaults
    to the links in the pages' own html. Repeated addresses share their verdict; pages without an
    address are allowed. Columns of ``pages`` named like the results are replaced.
    """
    kept = pages.drop("host", "path", "rule", "verdict")
    edges = stored(redirect_edges(kept) if edges is None else edges.select("source", "target"), "redirects")
    known = kept.select("url").unionByName(edges.select(F.col("source").alias("url"))).unionByName(edges.select(F.col("target").alias("url")))
    ruled = stored(rule_of_address(with_host_and_path(known.where("url is not null").distinct()), rules), "addresses")
    groups = connected_components(edges, "source", "target").withColumnRenamed("node", "url")
    blocked = ruled.where("ruled = 'block'").join(groups, "url").select("component").distinct()
    aliases = groups.join(blocked, "component").select("url", F.lit("block").alias("inherited"))
    verdicts = ruled.join(aliases, "url", "left").select("url", "rule", F.coalesce("ruled", "inherited", F.lit("allow")).alias("verdict"))
    return with_host_and_path(kept.join(verdicts, "url", "left").fillna("allow", ["verdict"]))
