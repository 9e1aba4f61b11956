"""Allow and block rules for URLs, with blocks propagated to aliases through redirects and canonical links.

Everything here is built from DataFrame functions; no Python runs on the executors.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    inline,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from scorebook.distributed.graphs import connected_components
from scorebook.distributed.joins import join_skewed, join_salted
from scorebook.llm.common.columns import temp_column_name, with_struct_fields
from scorebook.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_INERT_HTML_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_TARGET_PATTERN = r"""\s*=\s*["']?([^"'\s<>]+)"""
_CANONICAL_LINK_PATTERN = (
    r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*?\shref"""
    + _TARGET_PATTERN
)
_META_REFRESH_PATTERN = (
    r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl"""
    + _TARGET_PATTERN
)


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``filter_urls`` from a small list of (action, host, path) tuples."""
    rows = array(*[struct(*map(lit, rule)) for rule in rules])
    return spark.range(1).select(
        inline(rows.cast("array<struct<action: string, host: string, path: string>>"))
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase its ASCII letters."""
    return _lower_ascii(regexp_extract(url, _URL_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, _URL_PATTERN, 2)


def _normalize_url(url: Column) -> Column:
    """Strip the scheme, fragment and ``utm_`` parameters. A URL without a host is returned unchanged."""
    query_params = F.filter(
        split(regexp_extract(url, _URL_PATTERN, 3), "&"),
        lambda param: ~param.startswith("utm_"),
    )
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    normalized = concat(
        lit("://"), extract_host(url), path, lit("?"), array_join(query_params, "&")
    )
    return when(extract_host(url) != "", normalized).otherwise(url)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    normalized = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(path.contains("/."), normalized).otherwise(path)


def _resolve_relative_links(links: DataFrame) -> DataFrame:
    """Resolve each target to an absolute URL, dropping links whose source or target has no host."""
    source, target = col("source"), col("target")
    target_path, query_and_fragment = (
        regexp_extract(target, r"(?s)([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = regexp_extract(extract_path(source), r"(?s)\A(.*)/", 1)
    path = when(target_path == "", extract_path(source)).when(
        target_path.startswith("/"), target_path
    )
    with_path = links.filter(target.isNotNull()).withColumn(
        "path", path.otherwise(concat(base_dir, lit("/"), target_path))
    )
    absolute_url = (
        when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), concat(lit("https:"), target))
        .when((target == "") | target.startswith("#"), source)
        .otherwise(
            concat(
                lit("https://"),
                extract_host(source),
                _remove_dot_segments(col("path")),
                query_and_fragment,
            )
        )
    )
    return with_path.select(source, absolute_url.alias("target")).filter(
        (extract_host(source) != "") & (extract_host(target) != "")
    )


def extract_alias_links(
    pages: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return (source, target) URLs from redirects and, if ``html`` is present, canonical and meta refresh tags."""
    html = col("html") if "html" in pages.columns else lit("")
    markup = pages.select(
        col("url").alias("source"),
        regexp_replace(html, _INERT_HTML_PATTERN, "").alias("html"),
    )
    targets = array(
        *[
            regexp_extract("html", pattern, 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        ]
    )
    links = markup.select("source", explode(array_remove(targets, "")).alias("target"))
    links = links.withColumn("target", replace("target", lit("&amp;"), lit("&")))
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    return _resolve_relative_links(links).distinct()


def _with_longest_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``rule`` and ``action`` of the longest matching rule, if any, to a DataFrame of distinct URLs."""
    valid_rules = rules.filter(
        col("action").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        "action",
        _lower_ascii(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
    )
    # Host suffixes with more labels than the deepest rule can never match, so they are not generated.
    max_depth = valid_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    host_suffixes = array_distinct(
        array(
            *[substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)]
        )
    )
    parsed_urls = urls.select(
        "url",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    candidates = join_skewed(
        parsed_urls.select("url", "path", explode(host_suffixes).alias("domain")),
        valid_rules,
        "domain",
    )
    rule = concat("domain", "prefix")
    priority = struct(
        length(rule), col("action") == ALLOW, rule.alias("rule"), "action"
    )
    best_matches = (
        candidates.filter(col("path").startswith(col("prefix")))
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
    )
    return urls.join(best_matches, "url", "left").select(
        "url", "best.rule", "best.action"
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Apply the rules to each page's ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias``.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path``, and may be of any size. A rule matches its host
    and all subdomains by path prefix. The longest matching rule takes precedence, and allow wins ties.

    URLs are aliases if they normalize to the same value or are transitively connected by ``extract_alias_links``. A URL
    with no matching rule is blocked if a rule blocks any of its aliases, crawled or not; ``blocked_alias`` is the first
    of those in sort order. An explicitly allowed URL stays allowed, but does not stop blocks from propagating to its
    aliases. All other URLs are allowed.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null or empty HTML has no links.
    Rules without a host or a known action are ignored, and a null path matches every path. Duplicate pages are
    preserved, empty input gives empty output, and output columns overwrite input columns of the same name.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    links = materialize(extract_alias_links(pages, redirects))
    urls = (
        pages.select(url.alias("url"))
        .union(links.select(explode(array("source", "target"))))
        .distinct()
    )
    urls_with_rules = materialize(
        _with_longest_matching_rule(urls, rules).withColumn(
            "resource", _normalize_url(col("url"))
        )
    )

    edges = links.select(
        *[
            _normalize_url(col(endpoint)).alias(endpoint)
            for endpoint in ("source", "target")
        ]
    )
    components = connected_components(urls_with_rules, "resource", edges)
    blocked = (
        components.filter(col("action") == BLOCK)
        .groupBy("component")
        .agg(F.min("url").alias("blocked_alias"))
    )
    unmatched = components.filter(col("action").isNull())
    blocked_by_alias = join_salted(unmatched, blocked, "component", col("url")).filter(
        col("blocked_alias").isNotNull()
    )
    classified = urls_with_rules.filter(col("action").isNotNull()).unionByName(
        blocked_by_alias, allowMissingColumns=True
    )

    key_col = temp_column_name()
    decision_col = temp_column_name()
    decision = struct(
        "rule", coalesce("action", lit(BLOCK)).alias("verdict"), "blocked_alias"
    )
    salt_key = col("page_id") if "page_id" in pages.columns else url
    decisions = classified.select(
        col("url").alias(key_col), decision.alias(decision_col)
    )
    output_fields = struct(
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        col(decision_col)["rule"].alias("rule"),
        coalesce(col(decision_col)["verdict"], lit(ALLOW)).alias("verdict"),
        col(decision_col)["blocked_alias"].alias("blocked_alias"),
    )
    return with_struct_fields(
        join_salted(pages.withColumn(key_col, url), decisions, key_col, salt_key),
        output_fields,
    ).drop(key_col, decision_col)
