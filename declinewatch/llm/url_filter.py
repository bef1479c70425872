"""Blocking and allowing web pages by URL rules that reach the aliases of a page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from declinewatch.operators.components import connected_components
from declinewatch.session import staged

# (verdict, host, path): a rule holds for the host, its subdomains, and paths that start alike.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Canonical links and refresh redirects.
LINKS = (
    r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)""",
    r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)""",
)


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, ASCII letters in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url, html).

    The longest fitting rule decides.  A page that no rule fits follows its
    aliases: pages joined to it by canonical links or refresh redirects, or
    whose addresses differ only in scheme, www., query, fragment, closing slash
    or .html.  Rules hold for aliases that are no pages of the table, too.  The page
    is blocked when an alias is blocked and none is allowed by a rule, and allowed
    otherwise.  Null addresses and those without :// have an
    empty host and path, no aliases, and are allowed; repeated rows come back as
    often.
    """
    url = F.col("url")
    targets = F.flatten(F.array(*[F.coalesce(F.regexp_extract_all("html", F.lit(p), F.lit(1)), F.array()) for p in LINKS]))
    places = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), targets.alias("targets"))
    judged = staged(_with_rules(places, rules), "page-places")
    links = (
        judged.where("address is not null")
        .select("host", "path", F.col("address").alias("a"), F.explode("targets").alias("link"))
        .select("a", _absolute(F.col("link"), F.col("host"), F.col("path")).alias("link"))
        .select("a", host_of(F.col("link")).alias("host"), path_of(F.col("link")).alias("path"))
    )
    linked = staged(_with_rules(links, rules).where("address is not null"), "page-links")
    components = connected_components(linked.select("a", F.col("address").alias("b")))
    by_rule = judged.select("address", "by_rule").union(linked.select("address", "by_rule"))
    ruled = by_rule.where("by_rule is not null and address is not null").distinct()
    site = lambda df: df.join(components.withColumnRenamed("node", "address"), "address", "left").withColumn(
        "site", F.coalesce("component", "address")
    )
    blocked = (
        site(ruled)
        .groupBy("site")
        .agg(F.bool_or(F.col("by_rule") == "block").alias("blocks"), F.bool_or(F.col("by_rule") == "allow").alias("allows"))
        .where("blocks and not allows")
        .select("site", "blocks")
    )
    return (
        site(judged)
        .join(blocked, "site", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce("by_rule", F.when(F.col("blocks"), "block").otherwise("allow")).alias("verdict"),
        )
    )


def _with_rules(places: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``places`` (host, path) with the longest fitting rule, its verdict as by_rule, and the common address."""
    fitting, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        fitting = F.when(fits, F.lit(host + path)).otherwise(fitting)
        verdict = F.when(fits, F.lit(kind)).otherwise(verdict)
    return places.withColumns(
        {"rule": fitting, "by_rule": verdict, "address": _address(F.col("host"), F.col("path"))}
    )


def _absolute(link: Column, host: Column, path: Column) -> Column:
    """The full address of a link on the page at ``host`` and ``path``; ``..`` stays as it is."""
    site = F.concat(F.lit("http://"), host)
    folder = F.coalesce(F.nullif(F.regexp_extract(path, r"^(?s:(.*/))", 1), F.lit("")), F.lit("/"))
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.rlike("^[?#]"), F.concat(site, path, link))
        .otherwise(F.concat(site, folder, link))
    )


def _address(host: Column, path: Column) -> Column:
    """The common form of addresses that servers redirect to each other; null without a host."""
    plain = F.regexp_replace(path, r"(\.html?|/)$", "")
    return F.when(host != "", F.concat(F.regexp_replace(host, r"^www\.", ""), plain))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page under the default rules."""
    return judge_pages(spark.read.parquet(f"{folder}/pages.parquet"))
