"""Block and allow rules for page addresses, carried over to aliases of the same page.

A rule names a host and a path prefix, and covers that host and its
subdomains. The longest rule that covers an address decides it. An address that no rule covers takes the
verdict of its aliases: addresses joined to it by redirects or canonical
links, directly or over others. If any of them is allowed by a rule, so is it;
else if any is blocked, it is blocked; else it is allowed.

Addresses are judged once each, however many pages repeat them. A null address,
or one without ``://``, has an empty host and path, is covered by no rule and is allowed
unless an alias says otherwise.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.operators.components import connected_components
from skillgrid.sources.storage import materialized

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Query parameters that name the visitor's way to a page, not the page.
TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|gclid|fbclid)=[^&#]*&?"
CANONICAL_LINK = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """The host, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(url, ADDRESS, 1), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(url, ADDRESS, 2)


def plain_address(url: Column) -> Column:
    """One form for the usual variants of an address: scheme, ``www.`` or ``m.``, tracking parameters, fragment, last slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"(\?[^#]*)", 1), TRACKING, "")
    bare = F.concat(F.regexp_replace(host_of(url), r"^(?:www|m)\.", ""), F.regexp_replace(path_of(url), "/$", ""))
    return F.concat(F.lit("https://"), bare, F.regexp_replace(query, "[?&]$", ""))


def absolute_address(target: Column, page: Column) -> Column:
    """Where a link target leads from a page, without its fragment; null for an empty target or one that is no web address."""
    link = F.regexp_extract(F.replace(target, F.lit("&amp;"), F.lit("&")), r"(?s)^([^#]*)", 1)
    origin, place, query = (F.regexp_extract(x, p, 1) for x, p in (
        (page, r"(?s)^(.*?://[^/?#]*)"), (link, r"(?s)^([^?]*)"), (link, r"(?s)^[^?]*(\?.*)")))
    folder = F.when(place.startswith("/"), "").when(place == "", path_of(page)).otherwise(F.regexp_extract(path_of(page), "(?s)^(.*/)", 1))
    segments = F.split(F.regexp_replace(F.concat(folder, place), "^/", ""), "/")
    # The last segment of a path that ends in a dot segment is empty: a/b/.. is a/
    whole = F.when(F.element_at(segments, -1).isin(".", ".."), F.concat(segments, F.array(F.lit("")))).otherwise(segments)
    kept = F.aggregate(
        whole, F.array().cast("array<string>"),
        lambda done, s: F.when(s == ".", done).when(s == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .otherwise(F.concat(done, F.array(s))),
    )
    return (
        F.when(link == "", None)
        .when(link.startswith("//"), F.concat(F.regexp_extract(page, "^([^:]*:)", 1), link))
        .when(link.rlike("(?i)^[a-z][a-z0-9+.-]*:"), F.when(link.contains("://"), link))
        .otherwise(F.concat(origin, F.lit("/"), F.array_join(kept, "/"), query))
    )


def page_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Links ``a``, ``b`` between addresses of the same page: canonical links, refresh redirects, and the usual variants of all these."""
    url = F.col(url_column)
    targets = [absolute_address(F.regexp_extract(html_column, p, 1), url) for p in (CANONICAL_LINK, REFRESH)]
    addressed = pages.where(url.contains("://")).select(url.alias("a"), F.array_compact(F.array(*targets)).alias("targets"))
    own = addressed.select("a", F.explode(F.concat("targets", F.array(plain_address(F.col("a"))))).alias("b"))
    variants = addressed.select(F.explode("targets").alias("a")).select("a", plain_address(F.col("a")).alias("b"))
    return own.unionAll(variants).where("b != a")


def _covering_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Per address in ``url`` that a rule covers: the deciding ``rule`` and its ``action``."""
    named = rules.select("host", "path", "action", F.concat("host", "path").alias("rule"))
    most_labels = named.agg(F.max(F.size(F.split("host", r"\."))).alias("n")).first().n or 0
    labels = F.split(host_of(F.col("url")), r"\.")
    last = F.least(F.size(labels), F.lit(most_labels))
    suffixes = F.transform(
        F.filter(F.sequence(F.lit(0), last), lambda n: n > 0), lambda n: F.array_join(F.slice(labels, -n, n), ".")
    )
    candidates = addresses.select("url", path_of(F.col("url")).alias("own_path"), F.explode(suffixes).alias("host"))
    covering = candidates.join(named, "host").where(F.col("own_path").startswith(F.col("path")))
    longest = F.max_by(F.struct("rule", "action"), F.struct(F.length("rule"), F.col("action") == "allow", "rule"))
    return covering.groupBy("url").agg(longest.alias("best")).select("url", "best.rule", "best.action")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the deciding ``rule`` or null, and ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``action`` (``allow`` or ``block``); of equally long rules that
    cover an address, an allowing one wins. ``links`` has columns ``a`` and ``b`` with addresses of the same page.
    """
    own = pages.select(F.col(id_column).alias("id"), F.coalesce(url_column, F.lit("")).alias("url"))
    links = materialized(links.select("a", "b").where("a is not null and b is not null").distinct(), "urls")
    addresses = own.select("url").unionAll(links.select("a")).unionAll(links.select("b")).distinct()
    ruled = materialized(_covering_rules(addresses, rules), "urls")
    components = connected_components(links)
    stated = (
        components.join(ruled, components["node"] == ruled["url"])
        .groupBy("component").agg(F.min("action").alias("stated"))  # "allow" sorts before "block"
    )
    inherited = components.join(stated, "component").select(F.col("node").alias("url"), "stated")
    return own.join(ruled, "url", "left").join(inherited, "url", "left").select(
        F.col("id").alias(id_column), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("action", "stated", F.lit("allow")).alias("verdict"),
    )
