"""Judge page addresses by host and path rules, and carry blocks over to aliases.

A page can be reached under several addresses: it may name a canonical one,
refresh to another, or differ only in scheme, ``www.``, fragment or closing slash.
Addresses joined by such links are equivalent, and a block of one of them also
holds for those that no rule judges, whether or not the blocked one is a page
of the table.  An address that a rule allows stays allowed, and passes no block on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.joins import broadcast_if_small
from ratehouse.llm.components import connected_components
from ratehouse.llm.frames import column, staged, without

RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A tag ends before the next one begins, so unclosed tags are read once.
_TAG = r"""(?is)<{tag}\b(?=[^<>]*\b{name}\s*+=\s*+["']?{value}\b)[^<>]*\b{link}\s*+=\s*+["']?{before}([^"'\s<>]+)"""
CANONICAL = _TAG.format(tag="link", name="rel", value="canonical", link="href", before="")
REFRESH = _TAG.format(tag="meta", name="http-equiv", value="refresh", link="content", before=r"\s*+[0-9.]*+\s*+;\s*+url\s*+=\s*+'?")


def host_of(url: Column) -> Column:
    """The host after the first ``://`` in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path after the host up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_by_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct host and path: host, path, rule, ruling.

    ``rules`` has verdict, host and path.  A rule fits its host and all
    subdomains, for paths that start with the rule's.  Of equally long rules,
    ``allow`` wins.  Places that no rule fits are left out.
    """
    known = places.select("host", "path").distinct()
    parts = F.split("host", r"\.")
    hosts = known.withColumn("__on", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))))
    named = rules.select(F.col("verdict").alias("ruling"), F.col("host").alias("__on"), F.col("path").alias("__starts"))
    fits = hosts.join(broadcast_if_small(named), "__on").where(F.startswith("path", "__starts"))
    rule = F.concat("__on", "__starts")
    best = F.max(F.struct(F.length(rule).alias("n"), (F.col("ruling") == "allow").alias("allows"),
                          rule.alias("rule"), F.col("ruling").alias("ruling")))
    return fits.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.ruling")


def _plain(path: Column) -> Column:
    """A path without ``.`` and ``..`` steps."""
    steps = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step)))))
    return F.when(F.contains(path, F.lit("/.")), F.array_join(walked, "/")).otherwise(path)


def _address(url: Column) -> Column:
    """An address without scheme, ``www.``, fragment and the path's closing slash."""
    return F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(_plain(path_of(url)), "/+$", ""),
                    F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]+)", 1), F.lit("")))


def _resolved(target: Column, url: Column) -> Column:
    """The full address of a link on the page ``url``; null for an empty one or another kind, such as ``mailto:``."""
    site = F.concat(F.lit("http://"), host_of(url))
    return (F.when(target == "", F.lit(None))
            .when(F.startswith(target, F.lit("//")), F.concat(F.lit("http:"), target))
            .when(F.startswith(target, F.lit("/")), F.concat(site, target))
            .when(F.regexp_like(target, F.lit("^[A-Za-z][A-Za-z0-9+.-]*://")), target)
            .when(F.regexp_like(target, F.lit("^[A-Za-z][A-Za-z0-9+.-]*:")), F.lit(None))
            .when(F.regexp_like(target, F.lit("^[?#]")), F.concat(site, path_of(url), target))
            .otherwise(F.concat(site, F.lit("/"), F.regexp_replace(path_of(url), "^/|[^/]*$", ""), target)))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] | DataFrame = RULES,
                url: str = "url", html: str = "html") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (or null) and ``verdict`` (allow or block) to every page.

    A page that no rule fits is blocked if one of its aliases is blocked by a
    rule, else allowed.  Links are read from canonical and refresh tags anywhere
    in the page, one of each; relative ones start at the page's own address.  A null address, or
    one without ``://``, has an empty host and path, fits no rule, has no alias
    and is allowed.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "verdict string, host string, path string")
    tags = F.array(*[F.coalesce(F.regexp_extract(column(html), tag, 1), F.lit("")) for tag in (CANONICAL, REFRESH)])
    seen = staged(pages.select(column(url).alias("url"), tags.alias("tags")).where(F.contains("url", F.lit("://")))
                  .select("url", F.array_compact(F.transform("tags", lambda t: _resolved(t, F.col("url")))).alias("targets")),
                  "page-links")
    at = staged(seen.select("url").distinct().withColumns(
        {"host": host_of(F.col("url")), "path": path_of(F.col("url")), "address": _address(F.col("url"))}), "page-addresses")
    named = seen.select(_address(F.col("url")).alias("address"), F.explode("targets").alias("url"))
    linked = named.select("url").distinct()
    linked = linked.select(host_of(F.col("url")).alias("host"), _plain(path_of(F.col("url"))).alias("path"), _address(F.col("url")).alias("address"))
    places = at.select("host", "path", "address").unionByName(linked)
    rulings = staged(judge_by_rules(places, rules), "page-rulings")
    ruled = at.join(rulings, ["host", "path"], "left")
    known = staged(places.join(rulings, ["host", "path"]).groupBy("address").agg(
        F.max(F.col("ruling") == "block").alias("blocked")), "ruled-addresses")
    # Allowed addresses stand apart, so no block passes through them.
    allowed = known.where("not blocked").select("address")
    links = (named.select("address", _address(F.col("url")).alias("target")).distinct().join(allowed, "address", "leftanti")
             .join(allowed.withColumnRenamed("address", "target"), "target", "leftanti"))
    parts = staged(connected_components(links, "address", "target").withColumnRenamed("node", "address"), "page-aliases")
    alias = F.coalesce("component", "address").alias("alias")
    blocked = known.where("blocked").join(parts, "address", "left").select(alias).distinct().withColumn("passed", F.lit(True))
    verdicts = (ruled.join(parts, "address", "left").select("url", "host", "path", "rule", "ruling", alias)
                .join(blocked, "alias", "left")
                .select(F.col("url").alias("__url"), "host", "path", "rule", F.coalesce(
                    "ruling", F.when(F.col("passed"), "block"), F.lit("allow")).alias("verdict")))
    rest = without(pages, ["host", "path", "rule", "verdict"])
    judged = rest.join(verdicts, column(url) == F.col("__url"), "left").drop("__url")
    return judged.withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit("")),
                               "verdict": F.coalesce("verdict", F.lit("allow"))})
