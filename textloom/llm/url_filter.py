"""Allow and block decisions for urls that spread to their aliases.

Rules name a host and the start of a path, and also hold for subdomains.  The
longest that fits decides.  A url that no rule fits shares the fate of its
aliases: the urls that redirects and canonical links join it to, over any
number of steps, found as connected components.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.common import lower_ascii, stored
from textloom.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    action: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judged(urls: DataFrame, rules: list[Rule], url_col: str = "url") -> DataFrame:
    """``urls`` with host, path, and the fitting rule and its action or null."""
    found = urls.withColumn("host", host_of(F.col(url_col))).withColumn("path", path_of(F.col(url_col)))
    # Of rules of equal length, allow comes first.
    ranked = sorted(rules, key=lambda r: (-len(r.host + r.path), r.action))
    rule, action = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in reversed(ranked):
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        rule, action = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.action).otherwise(action)
    return found.withColumn("rule", rule).withColumn("action", action)


def url_key(url: Column) -> Column:
    """One number for all spellings of an address: the scheme, the case of the
    host and what follows # make no difference."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.xxhash64(host_of(url), F.when(rest == "", "/").otherwise(rest))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(source, target) urls of the canonical links and immediate redirects
    that pages declare.  Relative targets are resolved against the page."""
    html, url = F.col(html_col), F.col(url_col)
    canonical = F.regexp_extract(html, r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract(html, r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    targets = F.array(
        F.regexp_extract(canonical, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1), F.regexp_extract(refresh, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    )
    origin = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(?:[^?#]*/)?", 0)
    t = F.replace("target", F.lit("&amp;"), F.lit("&"))
    whole = (
        F.when(t.contains("://"), t)
        .when(t.startswith("//"), F.concat(F.lit("http:"), t))
        .when(t.startswith("/"), F.concat("origin", t))
        .otherwise(F.concat(F.when(F.endswith("folder", F.lit("/")), F.col("folder")).otherwise(F.concat("folder", F.lit("/"))), t))
    )
    named = pages.select(url.alias("source"), origin.alias("origin"), folder.alias("folder"), F.explode(targets).alias("target"))
    return named.filter("target != '' and origin != ''").select("source", whole.alias("target"))


def filter_urls(pages: DataFrame, rules: list[Rule], links: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``links`` holds (source, target) urls of redirects and canonical links.
    A fitting rule decides.  Without one, a url is allowed if a rule allows
    one of its aliases, else blocked if a rule blocks one, else allowed.  A
    null url, or one without a host, has empty parts and is allowed.
    """
    ends = stored(links.select("source", "target").dropna().distinct(), "url-links")
    groups = connected_components(ends.select(url_key(F.col("source")).alias("u"), url_key(F.col("target")).alias("v")))
    known = pages.select(F.col(url_col).alias("url")).union(ends.select("target")).union(ends.select("source"))
    decided = judged(known, rules).filter("action is not null").select(url_key(F.col("url")).alias("node"), "action")
    # Both sides fall to one row per group or node before they meet.
    fate = (
        groups.join(decided.distinct(), "node")
        .groupBy("component")
        .agg(F.min("action").alias("fate"))  # "allow" comes before "block"
    )
    aliases = groups.join(fate, "component").select("node", "fate")
    own = judged(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")), rules).withColumn("node", url_key(F.col("url")))
    verdict = F.coalesce("action", "fate", F.lit(ALLOW)).alias("verdict")
    return own.join(aliases, "node", "left").select("page_id", "host", "path", "rule", verdict)
