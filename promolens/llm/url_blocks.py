"""URL block lists that also reach the other addresses of a page.

A page answers under several addresses: redirects, canonical links and other
spellings lead from one to the next. Addresses connected by such links form one
group. A page takes the verdict of its own longest rule; without one, it takes the
group's: allowed if a rule explicitly allows any address of the group, else blocked
if a rule blocks any, else allowed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.graph import connected_components
from promolens.sources.files import Workspace

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """After the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """After the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def standard_spelling(url: Column) -> Column:
    """The address that sites redirect other spellings of ``url`` to: https, no
    ``www.`` or ``m.``, no fragment, no tracking parameters, no final slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    told = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_\w+|fbclid|gclid)(=|$)"))
    return F.concat(
        F.lit("https://"),
        F.regexp_replace(host(url), r"^(www|m)\.", ""),
        F.regexp_replace(path(url), r"/$", ""),
        F.when(F.size(told) > 0, F.concat(F.lit("?"), F.array_join(told, "&"))).otherwise(""),
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``alias`` for the other addresses that pages name themselves:
    canonical links, refresh redirects and the standard spelling."""
    html, url = pages["html"], pages["url"]
    canonical = F.regexp_extract(html, r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    canonical = F.regexp_extract(canonical, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(html, r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    refresh = F.regexp_extract(refresh, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)

    def absolute(link: Column) -> Column:
        scheme = F.regexp_extract(url, r"^(.*?:)//", 1)
        return (
            F.when(link.contains("://"), link)
            .when(link.startswith("//"), F.concat(scheme, link))
            .when(link.startswith("/"), F.concat(scheme, F.lit("//"), host(url), link))
        )

    named = F.array_compact(F.array(absolute(canonical), absolute(refresh), standard_spelling(url)))
    links = pages.filter(url.contains("://")).select(url.alias("url"), F.explode(named).alias("alias"))
    return links.filter("url != alias")


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``rule`` and ``verdict`` of the longest rule that fits, for distinct urls.

    ``rules`` holds ``rule`` (host and path prefix, such as ``example.com/en/``)
    and ``verdict`` (``allow`` or ``block``). A rule fits its host and all
    subdomains. Each url meets the rules of its own domains only.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    split = rules.select(
        "rule",
        "verdict",
        F.regexp_extract("rule", "^[^/]*", 0).alias("domain"),
        F.regexp_extract("rule", "(?s)/.*$", 0).alias("prefix"),
    )
    parts = urls.select("url", host(urls["url"]).alias("host"), path(urls["url"]).alias("path"))
    fits = parts.select("url", "path", F.explode(domains).alias("domain")).join(split, "domain")
    fits = fits.filter(F.col("path").startswith(F.col("prefix")))
    longest = F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule"))
    return fits.groupBy("url").agg(longest.alias("best")).select("url", "best.*")


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, own ``rule`` (or null) and ``verdict`` of every page.

    ``redirects`` (``url``, ``alias``) adds links known from crawling. A null url,
    or one without ``://``, has an empty host and path, no rule and no aliases, and
    is allowed. Pages that repeat a url get the same verdict.
    """
    work = Workspace(pages.sparkSession, "url_blocks")
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "alias"))
    groups = connected_components(links, "url", "alias").withColumnRenamed("node", "url")
    known = pages.select("url").union(groups.select("url")).filter("url is not null").distinct()
    ruled = work.keep(matching_rules(known, rules))
    verdicts = groups.join(ruled, "url").groupBy("component").agg(F.min("verdict").alias("group_verdict"))
    grouped = groups.join(verdicts, "component").select("url", "group_verdict")
    decided = work.finish(
        known.join(ruled, "url", "left")
        .join(grouped, "url", "left")
        # "allow" sorts before "block", so the smallest verdict of a group gives allow rules precedence.
        .select(F.col("url").alias("known"), "rule", F.coalesce("verdict", "group_verdict").alias("decision"))
    )
    rows = pages.select("page_id", "url").join(decided, F.col("url") == F.col("known"), "left")
    verdict = F.coalesce("decision", F.lit("allow")).alias("verdict")
    return rows.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "rule", verdict)
