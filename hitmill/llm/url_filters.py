"""Classify URLs using explicit rules and a per-host tree of learned path templates.

1. Replace variable segments with wildcards: numbers and IDs by pattern, others by low frequency.
2. Merge sibling branches whose labelled URLs have similar unwanted rates.
3. Block a template if its smoothed unwanted rate reaches the threshold.

All steps are DataFrame expressions. To limit skew, URLs are pre-aggregated by path pattern: even a
host with a third of the rows reduces to one row per pattern, and no step collects an entire host.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.text import ascii_lower
from hitmill.sources.scratch import lookup_table, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_HEX_ID_PATTERN = (
    r"(?<![^/])(?=[a-fA-F-]*+[0-9])(?=[0-9-]*+[a-fA-F])[0-9a-fA-F-]{12,}+(?![^/.])"
)
_NUMBER_PATTERN = r"[0-9]++"
_BRANCH_KEYS = ["host", "parent", "segment"]
_SIBLING_GROUP_KEYS = ["host", "parent", "leans_unwanted"]


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching `path` as a prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning and classifying path templates.

    A segment is variable if fewer than `min_support` of the host's URLs have it at that depth.
    Branches with at least `min_labelled` labels are merged unless their chi-squared statistic
    against their siblings exceeds `max_chi_squared`. A template's purity (unwanted rate) is
    smoothed towards its host's rate with `smoothing` pseudo-counts, and the host's rate is smoothed
    towards `prior` in the same way. A template is blocked if its purity reaches `min_purity` and it
    has at least `min_labelled` labels of its own.
    """

    min_support: int = 3
    min_labelled: int = 3
    max_chi_squared: float = 3.84
    smoothing: float = 2.0
    prior: float = 0.1
    min_purity: float = 0.8


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text between the first `://` and `/`, `?` or `#`, or ""."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path up to `?` or `#`, or an empty string if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the `host` and `path` of `url`, plus the longest matching `rule` and its `verdict`.

    Ties go to the first rule. If no rule matches, `rule` and `verdict` are null. Existing columns
    with these names are overwritten.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    parsed_df = pages.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    return parsed_df.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def filter_urls(
    pages: DataFrame,
    is_unwanted: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, template, purity) for each (page_id, url) row.

    `is_unwanted` is true or false for labelled pages and null for the rest, which take their label
    from a matching rule, if any. A rule's verdict takes precedence over the template's.

    Null and malformed URLs get an empty host and path and are classified as one group. Paths may
    have any depth. Duplicate rows are all counted and returned; IDs are only passed through.
    """
    with_rules_df = apply_url_rules(
        pages.select("page_id", "url", is_unwanted.alias("is_unwanted")), rules
    )
    labelled_df = with_rules_df.withColumn(
        "is_unwanted", F.coalesce("is_unwanted", F.col("verdict") == BLOCK)
    )
    templates = learn_templates(labelled_df, settings).drop(
        "host", "urls", "labelled", "unwanted"
    )
    template_verdict = F.when(F.col("blocked"), BLOCK).otherwise(ALLOW)
    return (
        with_rules_df.withColumn(
            "shape_id", _path_pattern_id(_normalize_path(F.col("path")))
        )
        .join(lookup_table(templates), "shape_id", "left")
        .withColumn("verdict", F.coalesce("verdict", template_verdict))
        .select("page_id", "host", "path", "rule", "verdict", "template", "purity")
    )


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Map each path pattern in (host, path, is_unwanted) rows to a template and its statistics.

    In a template, `{n}` stands for digits, `{id}` for a hexadecimal ID, `*` for any rare segment
    and `{de+2}` for the branch `de` merged with two others.
    """
    pattern_counts = urls.groupBy(
        "host", _normalize_path(F.col("path")).alias("shape")
    ).agg(
        F.count("*").alias("urls"),
        F.count("is_unwanted").alias("labelled"),
        F.count_if("is_unwanted").alias("unwanted"),
    )
    segments = materialize(
        pattern_counts.withColumn("shape_id", _path_pattern_id(F.col("shape")))
        .select("*", F.posexplode(F.split("shape", "/")).alias("depth", "segment"))
        .drop("shape")
    )
    segments = _merge_branches(
        materialize(_wildcard_rare_segments(segments, settings.min_support)), settings
    )
    ordered_segments = F.sort_array(F.collect_list(F.struct("depth", "segment")))[
        "segment"
    ]
    leaves = materialize(
        segments.groupBy("shape_id", "host", "urls", "labelled", "unwanted").agg(
            F.array_join(ordered_segments, "/").alias("template")
        )
    )
    classified_df = lookup_table(_classify_templates(leaves, settings))
    return leaves.select("shape_id", "host", "template").join(
        classified_df, ["host", "template"]
    )


def _wildcard_rare_segments(segments: DataFrame, min_support: int) -> DataFrame:
    """Replace rare segments with `*` and add `parent`, a hash of the preceding segments."""
    segment_keys = ["host", "depth", "segment"]
    frequent_df = _sum_url_counts(segments, segment_keys).filter(
        F.col("urls") >= min_support
    )
    frequent_df = lookup_table(
        frequent_df.select(*segment_keys, F.lit(True).alias("is_common"))
    )
    flagged_df = segments.join(frequent_df, segment_keys, "left")
    keep_segment = F.col("is_common") | F.col("segment").isin("", "{n}", "{id}")
    prefix_window = (
        Window.partitionBy("shape_id")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    parent_hash = F.coalesce(
        F.bit_xor(F.xxhash64("depth", "segment")).over(prefix_window), F.lit(0)
    )
    return (
        flagged_df.withColumn(
            "segment", F.when(keep_segment, F.col("segment")).otherwise("*")
        )
        .withColumn("parent", parent_hash)
        .drop("is_common")
    )


def _merge_branches(segments: DataFrame, settings: TreeSettings) -> DataFrame:
    """Merge siblings that share a majority label and are consistent with their pooled rate."""
    branches = materialize(
        _sum_url_counts(segments, _BRANCH_KEYS)
        .filter(
            (F.col("labelled") >= max(settings.min_labelled, 1))
            & (F.col("segment") != "*")
        )
        .withColumn("leans_unwanted", 2 * F.col("unwanted") > F.col("labelled"))
    )
    pooled_rates = branches.groupBy(*_SIBLING_GROUP_KEYS).agg(
        (F.sum("unwanted") / F.sum("labelled")).alias("rate")
    )
    expected = F.col("labelled") * F.col("rate")
    tolerance = settings.max_chi_squared * expected * (1 - F.col("rate"))
    similar_branches = branches.join(
        lookup_table(pooled_rates), _SIBLING_GROUP_KEYS
    ).filter((F.col("unwanted") - expected) ** 2 <= tolerance)
    groups = similar_branches.groupBy(*_SIBLING_GROUP_KEYS).agg(
        F.min("segment").alias("first"), F.count("*").alias("size")
    )
    merged_name = F.format_string("{%s+%d}", "first", F.col("size") - 1).alias("merged")
    name_mapping = similar_branches.join(
        lookup_table(groups.filter("size > 1")), _SIBLING_GROUP_KEYS
    ).select(*_BRANCH_KEYS, merged_name)
    joined_df = segments.join(lookup_table(name_mapping), _BRANCH_KEYS, "left")
    return joined_df.withColumn("segment", F.coalesce("merged", "segment"))


def _classify_templates(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    def smoothed_rate(prior: Column) -> Column:
        pseudo_count = settings.smoothing
        return F.try_divide(
            F.col("unwanted") + pseudo_count * prior, F.col("labelled") + pseudo_count
        )

    host_rates = _sum_url_counts(leaves, ["host"]).select(
        "host", smoothed_rate(F.lit(settings.prior)).alias("rate")
    )
    meets_min_purity = F.col("purity") >= settings.min_purity
    return (
        _sum_url_counts(leaves, ["host", "template"])
        .join(lookup_table(host_rates), "host")
        .withColumn("purity", smoothed_rate(F.col("rate")))
        .withColumn(
            "blocked", meets_min_purity & (F.col("labelled") >= settings.min_labelled)
        )
        .drop("rate")
    )


def _sum_url_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("urls", "labelled", "unwanted")]
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))


def _normalize_path(path: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(path, _HEX_ID_PATTERN, "{id}"), _NUMBER_PATTERN, "{n}"
    )


def _path_pattern_id(path_pattern: Column) -> Column:
    """Hash the host and pattern into a short key to avoid repeating a long path per segment."""
    return F.unhex(F.md5(F.concat("host", path_pattern)))
