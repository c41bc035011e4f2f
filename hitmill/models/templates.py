"""Infer endpoint templates from observed routes.

Segments are *siblings* if their routes have the same depth and the same preceding segments. When
siblings have many distinct values, the position is treated as a variable and they are replaced with
`{name}`, keeping any file extension. This creates new siblings later in the path, so the process
repeats until it converges.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions import http
from hitmill.operators.selection import known
from hitmill.operators.skew import with_group_totals
from hitmill.sources.scratch import lookup_table, materialize, materialize_counted

PLACEHOLDER = "{name}"

# A segment with this many times the routes of its average sibling stays literal as a folder.
_FOLDER_FACTOR = 10
# A first segment above this share of its siblings' 2xx/3xx requests stays literal as a site section.
_SECTION_SHARE = 0.005


@dataclass(frozen=True)
class TemplateModel:
    """Learned route templates.

    `summary` has one row per `template` with its route, request and `served` (2xx or 3xx) counts
    and an example route. `folds` holds the segment positions (`places`) replaced in each pass.
    """

    summary: DataFrame
    folds: list[DataFrame]

    def label(self, requests: DataFrame) -> DataFrame:
        """Add each request's `template`. In unseen routes, only IDs and tokens are replaced."""
        initial_df = requests.withColumn("template", http.route_template("route"))
        templated_df = reduce(
            _apply_placeholders, map(lookup_table, self.folds), initial_df
        )
        return templated_df.select(*requests.columns, "template")


def learn_templates(requests: DataFrame, min_variants: int = 8) -> TemplateModel:
    """Learn templates by replacing positions where siblings have at least `min_variants` values.

    Segments with mostly 2xx or 3xx responses are evaluated separately from the rest, so that
    scanner probes cannot turn a real sibling endpoint into a variable.
    """
    is_success = http.is_success_or_redirect("http_status")
    routes = (
        known(requests, "route")
        .groupBy(F.col("route").alias("example"))
        .agg(F.count("*").alias("requests"), F.count_if(is_success).alias("served"))
        .withColumns({"template": http.route_template("example"), "routes": F.lit(1)})
    )
    templates = materialize(_merge_duplicate_templates(routes))
    replacements = []
    while True:
        segments = _explode_segments(templates)
        variable_segments, variable_count = materialize_counted(
            _find_variable_segments(segments, min_variants)
        )
        if not variable_count:
            return TemplateModel(templates, replacements)
        segments_to_replace = segments.join(
            variable_segments, ["siblings", "segment"], "left_semi"
        )
        replacements.append(
            segments_to_replace.groupBy("template").agg(
                F.collect_list("place").alias("places")
            )
        )
        templates = materialize(
            _merge_duplicate_templates(_apply_placeholders(templates, replacements[-1]))
        )


def _merge_duplicate_templates(templates: DataFrame) -> DataFrame:
    return templates.groupBy("template").agg(
        *_counts(), F.min("example").alias("example")
    )


def _counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("routes", "requests", "served")]


def _explode_segments(templates: DataFrame) -> DataFrame:
    """Return one row per non-empty template segment, with a hash identifying its sibling group."""
    parts = F.col("parts")
    prefix = F.array_join(F.slice(parts, 1, F.col("place")), "/")
    return (
        templates.withColumn("parts", F.split("template", "/"))
        .select("*", F.posexplode(parts).alias("place", "segment"))
        .filter(F.col("segment") != "")
        .withColumn("siblings", F.xxhash64(F.size(parts), "place", prefix))
    )


def _find_variable_segments(segments: DataFrame, min_variants: int) -> DataFrame:
    """Return the (siblings, segment) pairs that are literal but should become placeholders."""
    segment = F.col("segment")
    route_count = F.col("routes")
    is_mostly_successful = 2 * F.col("served") >= F.col("requests")
    is_placeholder = segment.startswith(PLACEHOLDER)
    # An existing placeholder represents many values, so it meets the threshold on its own.
    variants = F.when(is_placeholder, min_variants).otherwise(1)
    aggregations = {
        "all_variants": (F.sum, variants),
        "served_variants": (F.sum, F.when(is_mostly_successful, variants)),
        "all_served": (F.sum, "served"),
        "served_routes": (F.sum, F.when(is_mostly_successful, route_count)),
        "unserved_routes": (F.sum, F.when(~is_mostly_successful, route_count)),
        "unserved_variants": (F.sum, F.when(~is_mostly_successful, variants)),
    }
    segment_counts = segments.groupBy("siblings", "place", "segment").agg(*_counts())
    sibling_variants = F.when(is_mostly_successful, F.col("served_variants")).otherwise(
        F.col("all_variants")
    )
    avg_route_count = F.when(
        is_mostly_successful, F.col("served_routes") / F.col("served_variants")
    ).otherwise(F.col("unserved_routes") / F.col("unserved_variants"))
    is_folder = route_count >= _FOLDER_FACTOR * avg_route_count
    is_section = (F.col("place") == 1) & (
        F.col("served") > _SECTION_SHARE * F.col("all_served")
    )
    is_literal = ~is_placeholder & ~segment.isin("{id}", "{token}")
    return (
        with_group_totals(segment_counts, ["siblings"], "segment", aggregations)
        .filter(
            is_literal & (sibling_variants >= min_variants) & ~is_folder & ~is_section
        )
        .select("siblings", "segment")
    )


def _apply_placeholders(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Replace each `template`'s segments at the positions in `places` with the placeholder."""

    def replace_segment(segment: Column, position: Column) -> Column:
        extension = F.nullif(http.file_type(segment), F.lit(http.NO_FILE_TYPE))
        replacement = F.concat_ws(
            ".", F.lit(PLACEHOLDER), F.when(extension.rlike("^[a-z]"), extension)
        )
        return F.when(F.array_contains("places", position), replacement).otherwise(
            segment
        )

    template = F.array_join(F.transform(F.split("template", "/"), replace_segment), "/")
    return rows.join(places, "template", "left").withColumn("template", template)
