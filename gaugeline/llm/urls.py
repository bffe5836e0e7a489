"""URL block and allow rules that propagate to a page's aliases.

A blocked page is often served under other URLs too, which redirect to it or declare it as canonical.
Each connected component of these edges is an *alias class*, and verdicts propagate within a class.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.components import connected_components
from gaugeline.llm.expressions import ascii_lower, extract_matches, null_to_empty
from gaugeline.llm.scaling import broadcast_if_small, skew_safe_join, stored

URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
TRACKING_PARAMETER = r"^(utm_[a-z]+|gclid|fbclid)=|^$"
INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style|textarea)\b.*?(?:</\1|\z)"
ALIAS_TAG = r"(?i)<(?:link|meta)\s(?=[^<>]*?(?:canonical|refresh))[^<>]*+>"
ATTRIBUTE = re.compile(
    r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))"""
)
REFRESH_TARGET = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)
RULE_ROW_BYTES = 64


def build_rule_table(
    spark: SparkSession, block: Iterable[str] = (), allow: Iterable[str] = ()
) -> DataFrame:
    """Parse rules like ``example.com/de/`` into a DataFrame of ``host, path, verdict``."""
    rules = [
        (*rule.partition("/"), verdict)
        for verdict, entries in (("block", block), ("allow", allow))
        for rule in entries
    ]
    rows = [
        {"host": host, "path": slash + path, "verdict": verdict}
        for host, slash, path, verdict in rules
    ]
    schema = pa.schema([(name, pa.string()) for name in ("host", "path", "verdict")])
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, alias_class, inherited_rule`` for each row of ``pages``.

    ``pages`` has ``page_id, url, html``; its canonical links and meta refreshes are edges, and so are the rows of
    ``redirects`` (``url, target``). ``rules`` has ``host, path, verdict``. Other columns are ignored.

    * A rule matches URLs on its host and all subdomains by path prefix. The longest matching rule applies,
      and allow takes precedence on ties.
    * An unmatched URL inherits from its alias class, which includes URLs that were never crawled. It is
      blocked if an alias is, unless another is explicitly allowed. With no rule to inherit it is allowed.

    A null URL, or one without ``://``, has an empty host and path, no class, and is allowed. Null or invalid links and
    rules without a host or verdict are ignored; a null rule path is treated as empty. Duplicate rows are preserved.
    """
    active_html = F.regexp_replace("html", INERT_MARKUP, "")
    tags = F.when(
        F.col("html").rlike(ALIAS_TAG), extract_matches(active_html, ALIAS_TAG)
    )
    links = stored(
        pages.select(
            "page_id", "url", _extract_alias_urls(F.col("url"), tags).alias("targets")
        ),
        "page-links",
    )
    edges = links.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        edges = edges.union(redirects.select("url", "target"))
    components = connected_components(
        edges.select(normalize_url(F.col("url")), normalize_url(F.col("target")))
    )

    def with_alias_class(urls: DataFrame) -> DataFrame:
        joined = skew_safe_join(
            urls.withColumn("node", normalize_url(F.col("url"))), components, "node"
        )
        return joined.withColumn("alias_class", F.coalesce("component", "node"))

    urls = links.select("url").union(edges.select(F.explode(F.array("url", "target"))))
    matched = stored(_match_rules(urls, rules), "url-rules")
    top_rule = F.max(F.struct("own.allows", "own.length", "own.rule"))
    class_rules = (
        with_alias_class(matched)
        .groupBy("alias_class")
        .agg(top_rule.alias("inherited"))
    )
    is_allowed = F.coalesce("own.allows", "inherited.allows", F.lit(True))
    return skew_safe_join(
        with_alias_class(skew_safe_join(links, matched, "url")),
        class_rules,
        "alias_class",
    ).select(
        "page_id",
        host(F.col("url")).alias("host"),
        path(F.col("url")).alias("path"),
        "own.rule",
        F.when(is_allowed, "allow").otherwise("block").alias("verdict"),
        "alias_class",
        F.when(F.col("own").isNull(), F.col("inherited.rule")).alias("inherited_rule"),
    )


def host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(null_to_empty(url), URL_PARTS, 1))


def path(url: Column) -> Column:
    return F.regexp_extract(null_to_empty(url), URL_PARTS, 2)


def normalize_url(url: Column) -> Column:
    """Strip the parts that do not identify a page: scheme, default port, tracking parameters and fragment."""
    parameters = F.split(F.regexp_extract(url, URL_PARTS, 3), "&")
    query = F.array_join(
        F.filter(parameters, lambda parameter: ~parameter.rlike(TRACKING_PARAMETER)),
        "&",
    )
    location = F.concat(
        F.regexp_replace(host(url), ":(80|443)$", ""),
        F.regexp_replace(path(url), "^$", "/"),
    )
    return F.when(
        host(url) != "", F.concat_ws("?", location, F.nullif(query, F.lit("")))
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched ``url`` with its longest rule as ``own``, joining on its host and every parent domain."""
    rules = rules.where(
        (F.col("host") != "") & F.col("verdict").isin("allow", "block")
    ).select(
        ascii_lower(F.col("host")).alias("domain"),
        null_to_empty("path").alias("prefix"),
        (F.col("verdict") == "allow").alias("allows"),
    )
    rule = F.concat("domain", "prefix")
    size_bytes, max_depth = rules.agg(
        F.sum(F.octet_length(rule) + RULE_ROW_BYTES),
        F.max(_label_count(F.col("domain"))),
    ).first()
    depths = F.sequence(
        F.lit(1), F.least(_label_count(F.col("host")), F.lit(max_depth or 1))
    )
    domains = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    return (
        urls.select(
            "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")
        )
        .withColumn("domain", F.explode(domains))
        .join(broadcast_if_small(rules, size_bytes or 0), "domain")
        .where(F.col("path").startswith(F.col("prefix")))
        .groupBy("url")
        .agg(
            F.max(
                F.struct(F.length(rule).alias("length"), "allows", rule.alias("rule"))
            ).alias("own")
        )
    )


def _label_count(domain: Column) -> Column:
    return F.size(F.split(domain, r"\."))


def _extract_alias_urls(url: Column, tags: Column) -> Column:
    """Resolve a page's alias tags to absolute URLs. Only the tags are sent to Python, not the full HTML."""

    @F.arrow_udf("array<string>")
    def resolve(urls: pa.Array, tag_lists: pa.Array) -> pa.Array:
        pages = zip(urls.to_pylist(), tag_lists.to_pylist())
        targets = [
            [
                target
                for tag in page_tags or ()
                if (target := _resolve_alias_url(base or "", tag))
            ]
            for base, page_tags in pages
        ]
        return pa.array(targets, pa.list_(pa.string()))

    return resolve(url, tags)


def _resolve_alias_url(base: str, tag: str) -> str | None:
    attributes = {
        name.lower(): html.unescape("".join(value))
        for name, *value in ATTRIBUTE.findall(tag)
    }
    if "canonical" in attributes.get("rel", "").lower().split():
        link = attributes.get("href")
    elif attributes.get("http-equiv", "").lower() == "refresh":
        refresh = REFRESH_TARGET.match(attributes.get("content", ""))
        link = refresh and refresh[1]
    else:
        link = None
    try:
        return link and urljoin(base, link.strip())
    except ValueError:
        return None
