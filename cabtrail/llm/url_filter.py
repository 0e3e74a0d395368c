"""URL filtering that propagates blocks to a page's aliases.

URLs connected by redirects or canonical links serve the same content. They form the connected
components of a link graph, and blocking one URL blocks its whole component. A URL that a rule
explicitly allows stays allowed, so a blocked page cannot get it blocked by linking to it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.columns import (
    ascii_lower,
    wrap_input_columns,
    let,
    null_to_empty,
    restore_input_columns,
)
from cabtrail.llm.components import connected_components
from cabtrail.plans.joins import join_lookup
from cabtrail.plans.scratch import stage

# Maximum number of labels in a domain name.
_MAX_DOMAIN_LABELS = 127
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER = r"^(?:utm_\w+|ref|fbclid|gclid|msclkid)(?:=|$)"
# Also match comments and scripts so that tags inside them are skipped.
_HEAD_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_TARGET = (
    r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?([^"'\s]+)"""
)
_REFRESH_TARGET = (
    r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh).*?url\s*=\s*["']?([^"'\s]+)"""
)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def normalize_url(url: Column) -> Column:
    """Normalize a URL for comparison, or return null if it has no host.

    Removes the scheme, ``www.``, default ports, empty and dot segments, tracking parameters and the
    fragment, and sorts the remaining query parameters.
    """

    def apply_segment(segments: Column, segment: Column) -> Column:
        parent = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(
            F.array_append(segments, segment)
        )

    def resolve_dot_segments(segments: Column) -> Column:
        resolved = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
        return F.when(F.array_contains(segments, ".."), resolved).otherwise(segments)

    host = F.regexp_replace(extract_host(url), r"^www\.|:(?:80|443)$", "")
    raw_segments = F.filter(
        F.split(extract_path(url), "/"), lambda segment: ~segment.isin("", ".")
    )
    segments = let(raw_segments, resolve_dot_segments)
    parameters = F.filter(
        F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&"),
        lambda parameter: ~parameter.rlike(_TRACKING_PARAMETER),
    )
    query = F.nullif(F.concat_ws("&", F.sort_array(parameters)), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat_ws("/", host, segments), query))


def _resolve_link(link: Column, base_url: Column) -> Column:
    def prepend_base(prefix_pattern: str) -> Column:
        return F.concat(F.regexp_extract(base_url, prefix_pattern, 0), link)

    base_dir = F.regexp_extract(extract_path(base_url), "^.*/", 0)
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), prepend_base("^[^:]*:"))
        .when(link.startswith("/"), prepend_base("^.*?://[^/?#]*"))
        .when(link.startswith("?"), prepend_base("^[^?#]*"))
        .when(link.startswith("#"), base_url)
        .otherwise(
            F.concat(
                F.regexp_extract(base_url, "^.*?://[^/?#]*", 0),
                base_dir,
                F.lit("/"),
                link,
            )
        )
    )


def extract_url_aliases(pages: DataFrame) -> DataFrame:
    """Extract ``source`` and ``target`` URLs from canonical links and meta refresh redirects."""

    def extract_link(tag: Column) -> Column:
        targets = (
            F.regexp_extract(tag, pattern, 1)
            for pattern in (_CANONICAL_TARGET, _REFRESH_TARGET)
        )
        return F.replace(F.concat(*targets), F.lit("&amp;"), F.lit("&"))

    links = F.transform(F.regexp_extract_all("html", F.lit(_HEAD_TAG), 1), extract_link)
    page_links = pages.select("url", F.explode(F.array_remove(links, "")).alias("link"))
    return page_links.select("url", _resolve_link(F.col("link"), F.col("url"))).toDF(
        "source", "target"
    )


def _url_node_id(url: Column) -> Column:
    return let(
        normalize_url(url),
        lambda normalized: F.when(normalized.isNotNull(), F.xxhash64(normalized)),
    )


def _domain_suffixes(host: Column) -> Column:
    """Return the host and all its parent domains."""

    def build_suffixes(labels: Column) -> Column:
        return F.transform(
            labels,
            lambda _, i: F.concat_ws(".", F.slice(labels, i + 1, _MAX_DOMAIN_LABELS)),
        )

    return let(
        F.split(F.substring_index(host, ".", -_MAX_DOMAIN_LABELS), r"\."),
        build_suffixes,
    )


def _match_longest_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with its longest matching ``rule`` and its ``allows`` flag."""
    verdict_error = F.raise_error(
        F.concat(F.lit("a rule must allow or block, not "), F.col("verdict"))
    )
    valid_rules = rules.filter("host <> '' AND verdict IS NOT NULL").select(
        ascii_lower(F.col("host")).alias("domain"),
        null_to_empty("path"),
        F.when(F.col("verdict").isin("allow", "block"), F.col("verdict") == "allow")
        .otherwise(verdict_error)
        .alias("allows"),
    )
    url = F.col("url")
    url_domains = urls.withColumn(
        "domain", F.explode(_domain_suffixes(extract_host(url)))
    )
    rule = F.concat("domain", "path")
    path_matches = extract_path(url).startswith(F.col("path"))
    matching_rule = F.when(
        path_matches, F.struct(F.length(rule), "allows", rule.alias("rule"))
    )
    candidates = join_lookup(url_domains, valid_rules.distinct(), ["domain"], ["url"])
    best_matches = candidates.groupBy("url").agg(F.max(matching_rule).alias("best"))
    return best_matches.select("url", "best.rule", "best.allows")


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` to each page.

    ``pages`` has ``url`` and ``html`` columns. ``redirects`` optionally supplies more ``source``
    and ``target`` URL pairs, e.g. from a crawl log. ``rules`` has ``host``, ``path`` and
    ``verdict`` (``allow`` or ``block``) columns. A rule matches its host and all subdomains by path
    prefix. The longest matching rule takes precedence, and ties resolve to allow.

    A page with no matching rule is blocked if a rule blocks any of its aliases, crawled or not; the
    lexicographically first of those is its ``blocked_alias``. Otherwise it is allowed.

    A URL that is null or lacks ``://`` has an empty host and path, has no alias and is allowed.
    Null HTML yields no links, and HTML is scanned in full regardless of length. Links with a null
    source or target, and rules without a host or verdict, are ignored; a null rule path matches
    every path. Cycles and duplicate rows are supported, and empty input produces empty output.
    Other columns pass through, but output columns overwrite input columns of the same name.
    """
    links = extract_url_aliases(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    links = stage(links.dropna())
    components = connected_components(
        links.select(
            _url_node_id(F.col("source")).alias("one"),
            _url_node_id(F.col("target")).alias("other"),
        )
    )

    urls = pages.select(null_to_empty("url")).union(
        links.select(F.explode(F.array("source", "target")))
    )
    url_rules = stage(
        _match_longest_rule(urls, rules).withColumn("node", _url_node_id(F.col("url")))
    )
    url_components = join_lookup(
        url_rules.filter("node IS NOT NULL"), components, ["node"], ["url"]
    )
    url_components = stage(
        url_components.withColumn("component", F.coalesce("component", "node"))
    )
    blocked_components = (
        url_components.filter("NOT allows")
        .groupBy("component")
        .agg(F.min("url").alias("alias"))
    )
    decisions = join_lookup(url_components, blocked_components, ["component"], ["url"])
    decisions = decisions.filter("rule IS NOT NULL OR alias IS NOT NULL").drop(
        "node", "component"
    )

    url = F.col("url")
    wrapped_pages = wrap_input_columns(
        pages, null_to_empty("url"), F.xxhash64("html").alias("content")
    )
    return restore_input_columns(
        join_lookup(wrapped_pages, decisions, ["url"], ["content"]),
        host=extract_host(url),
        path=extract_path(url),
        rule=F.col("rule"),
        verdict=F.when(F.coalesce("allows", F.isnull("alias")), "allow").otherwise(
            "block"
        ),
        blocked_alias=F.when(F.isnull("rule"), F.col("alias")),
    )
