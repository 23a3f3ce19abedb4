"""URL filtering with block and allow rules that also hold for a page's other addresses.

Redirects and canonical links say that two addresses lead to the same page. The connected
components over these edges are the pages' aliases. An address that a rule fits gets the
rule's verdict. The others are blocked if a rule blocks one of their aliases and none allows
one: an explicit allow goes before a propagated block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import dimension
from lotwise.llm.components import components
from lotwise.llm.urls import host_of, path_of
from lotwise.session import materialize

_CANONICAL = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
_HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
_TARGET = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""


def _without_dots(path: Column) -> Column:
    """`path`, which starts with '/', with its steps '.' and '..' taken."""
    steps = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/", -1)
    up = lambda taken: F.slice(taken, 1, F.greatest(F.size(taken) - 1, F.lit(1)))
    take = lambda taken, x: F.when(x == ".", taken).when(x == "..", up(taken)).otherwise(F.concat(taken, F.array(x)))
    return F.array_join(F.aggregate(steps, F.array().cast("array<string>"), take), "/")


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) for each canonical link and page redirect in `pages` (url, html).

    Relative targets are resolved against the page's address.
    """
    every = lambda tag, to: F.transform(F.regexp_extract_all("html", F.lit(tag), F.lit(0)), lambda x: F.regexp_extract(x, to, 1))
    found = every(_CANONICAL, _HREF), every(_REFRESH, _TARGET)
    links = pages.where("contains(url, '://') and html is not null").select("url", F.explode(F.concat(*found)).alias("to")).where("to != ''")
    scheme, path = F.substring_index("url", "://", 1), path_of(F.col("url"))
    site = F.concat(scheme, F.lit("://"), host_of(F.col("url")))
    own, rest = F.regexp_extract("to", r"^[^?#]*", 0), F.regexp_extract("to", r"[?#].*", 0)
    folder = F.concat(F.lit("/"), F.regexp_extract(path, r"^/(.*/)?", 1))
    target = (
        F.when(F.col("to").rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(F.col("to").contains("://"), F.col("to")))
        .when(F.col("to").startswith("//"), F.concat(scheme, F.lit(":"), "to"))
        .when(own == "", F.concat(site, path, rest))
        .otherwise(F.concat(site, _without_dots(F.when(own.startswith("/"), own).otherwise(F.concat(folder, own))), rest))
    )
    return links.select("url", target.alias("target")).where("target is not null").distinct()


def _node(url: Column) -> Column:
    """An address without its scheme and fragment, as a number."""
    query = F.regexp_extract(url, r"\?[^#]*", 0)
    return F.xxhash64(host_of(url), F.rtrim(path_of(url), F.lit("/")), query)


def _fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """`urls` (host, path, ...) with the longest fitting rule as `rule` and `action`, else nulls.

    Rules are looked up by every suffix of each distinct host, so their number may be large.
    """
    hosts = urls.select("host").distinct()
    labels = F.split("host", r"\.")
    suffix = F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    named = rules.select(F.col("host").alias("suffix"), F.struct(F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "path", "action").alias("r"))
    own = hosts.where("host != ''").withColumn("suffix", suffix).join(dimension(named), "suffix").groupBy("host").agg(F.collect_set("r").alias("rules"))
    best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])))
    fitted = urls.join(own, "host", "left").withColumn("best", best)
    return fitted.withColumns({"rule": F.col("best.rule"), "action": F.col("best.action")}).drop("rules", "best")


def judge_urls(urls: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """`urls` (url, ...) with host, path, rule and verdict ('allow' or 'block').

    rules (host, path, action): a rule fits its host and all subdomains if the URL's path
    starts with the rule's; the longest wins. links (url, target) are the alias edges. Null
    URLs and ones without a `://` have an empty host and path, fit no rule and are allowed.
    Repeated rows are each judged. `urls` may not have columns of the names added.
    """
    urls = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    edges = materialize(links.select("url", "target", _node(F.col("url")).alias("u"), _node(F.col("target")).alias("v")))
    groups = materialize(components(edges))
    ends = edges.select("url").unionByName(edges.select(F.col("target").alias("url"))).distinct()
    ends = _fitting_rules(ends.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), _node(F.col("url")).alias("node")), rules)
    verdicts = ends.join(groups, "node").groupBy("component").agg(
        F.bool_or(F.col("action") == "block").alias("blocks"), F.bool_or(F.col("action") == "allow").alias("allows")
    )
    blocked = groups.join(verdicts.where("blocks and not coalesce(allows, false)"), "component").select("node", F.lit("block").alias("alias"))
    judged = _fitting_rules(urls, rules).withColumn("node", _node(F.col("url"))).join(blocked, "node", "left")
    return judged.withColumn("verdict", F.coalesce("action", "alias", F.lit("allow"))).drop("node", "alias", "action")
