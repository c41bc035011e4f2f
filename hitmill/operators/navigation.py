"""Clickstream analysis of how visitors navigate the site."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.operators import graphs
from hitmill.operators.pagerank import page_rank
from hitmill.operators.ranking import top_k
from hitmill.operators.sessions import (
    SESSION_GAP_SECONDS,
    slot,
    assign_slot_sessions,
    span_bounds,
    with_session,
)
from hitmill.operators.skew import with_group_totals
from hitmill.operators.visits import (
    VIEW_ORDER,
    find_not_found_transitions,
    pair_nearby_views,
    filter_page_views,
)
from hitmill.sources.scratch import materialize


def count_page_transitions(
    requests: DataFrame, max_pause: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count direct transitions (`moves`) between each pair of distinct pages within a session."""
    pairs = pair_nearby_views(requests, 1, max_pause)
    return pairs.groupBy("from_route", "to_route").agg(F.count("*").alias("moves"))


def transitions(requests: DataFrame, max_pause: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return page transition counts with each transition's `probability` given its source page."""
    transition_counts = materialize(count_page_transitions(requests, max_pause))
    return (
        with_group_totals(
            transition_counts, ["from_route"], "to_route", {"leaving": (F.sum, "moves")}
        )
        .withColumn("probability", F.col("moves") / F.col("leaving"))
        .drop("leaving")
    )


def related(
    requests: DataFrame,
    reach: int = 3,
    min_clients: int = 2,
    k: int = 5,
    max_pause: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Return each page's top `k` co-viewed pages within `reach` views, by distinct client count."""
    route_cols = ("from_route", "to_route")
    pairs = (
        pair_nearby_views(requests, reach, max_pause)
        .groupBy(
            F.least(*route_cols).alias("low"), F.greatest(*route_cols).alias("high")
        )
        .agg(F.count_distinct("client_ip").alias("clients"))
        .filter(F.col("clients") >= min_clients)
    )
    symmetric_pairs = F.stack(F.lit(2), "low", "high", "high", "low").alias(
        "route", "related_route"
    )
    return top_k(
        pairs.select(symmetric_pairs, "clients"),
        k,
        "clients",
        "related_route",
        per=["route"],
    )


def dead_links(requests: DataFrame, max_pause: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Count direct transitions and distinct clients from each page to each missing route.

    The log has no referrer, so this is the best available heuristic for locating dead links. A
    transition made by many clients is more likely a real link than a scanner probe.
    """
    return (
        find_not_found_transitions(requests, max_pause)
        .groupBy("from_route", "missing_route")
        .agg(
            F.count("*").alias("misses"), F.count_distinct("client_ip").alias("clients")
        )
    )


def count_entries_and_exits(
    requests: DataFrame, max_pause: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count each page's views, entries, exits and bounces (sessions that view no other page)."""
    views = filter_page_views(requests)
    spans = views.groupBy("client_ip", slot(max_pause)).agg(
        *span_bounds(),
        F.min(F.struct(*VIEW_ORDER)).alias("entry"),
        F.max(F.struct(*VIEW_ORDER)).alias("exit"),
        F.min("route").alias("least"),
        F.max("route").alias("greatest"),
    )
    sessions = (
        with_session(spans, max_pause)
        .groupBy("client_ip", "session")
        .agg(
            F.min("entry")["route"].alias("entries"),
            F.max("exit")["route"].alias("exits"),
            F.when(F.min("least") == F.max("greatest"), F.min("least")).alias(
                "bounces"
            ),
        )
    )
    roles = ["entries", "exits", "bounces"]
    route_roles = sessions.unpivot([], roles, "role", "route").filter(
        F.col("route").isNotNull()
    )
    return (
        route_roles.union(views.select(F.lit("views"), "route"))
        .groupBy("route")
        .agg(
            *[
                F.count_if(F.col("role") == role).alias(role)
                for role in ["views", *roles]
            ]
        )
    )


def compute_funnel(
    requests: DataFrame, steps: Sequence[str], max_pause: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count the sessions and distinct clients that reach each route in `steps`, in order.

    A session reaches a step at its earliest view of that route after reaching the previous
    step. This takes one join and one min aggregation per step, without sorting any session.
    """
    if not steps:
        raise ValueError("a funnel needs at least one step")
    views = filter_page_views(requests)
    session_keys = ["client_ip", "session"]
    view_position = F.struct(*VIEW_ORDER).alias("place")
    step_views = materialize(views.filter(F.col("route").isin(list(steps))).distinct())
    step_views = materialize(
        step_views.select("client_ip", slot(max_pause), "route", view_position).join(
            assign_slot_sessions(views, max_pause), ["client_ip", "slot"]
        )
    )
    step_results: list[DataFrame] = []
    for step_number, route in enumerate(steps, start=1):
        candidates = step_views.filter(F.col("route") == route)
        if step_results:
            candidates = candidates.join(step_results[-1], session_keys).filter(
                "place > reached_at"
            )
        first_view = F.min("place").alias("reached_at")
        step_sessions = candidates.groupBy(*session_keys).agg(
            first_view, F.lit(step_number).alias("step")
        )
        step_results.append(
            materialize(step_sessions) if step_number < len(steps) else step_sessions
        )

    counts = (
        reduce(DataFrame.union, step_results)
        .groupBy("step")
        .agg(
            F.count("*").alias("visits"), F.count_distinct("client_ip").alias("clients")
        )
    )
    step_numbers = requests.sparkSession.range(1, len(steps) + 1, numPartitions=1)
    step = F.col("id").cast("int")
    all_steps = step_numbers.select(
        step.alias("step"), F.element_at(F.lit(list(steps)), step).alias("route")
    )
    return all_steps.join(counts, "step", "left").fillna(0)


def importance(
    requests: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each page's PageRank in the transition graph, within a relative `tolerance`."""
    edges = count_page_transitions(requests).toDF("source", "target", "weight")
    return page_rank(edges, damping, tolerance).toDF("route", "importance")


def compute_click_depths(requests: DataFrame, home: str = "/") -> DataFrame:
    """Return the fewest observed clicks from `home` to each viewed page, or null if unreachable."""
    edges = count_page_transitions(requests).drop("moves").toDF("source", "target")
    pages = filter_page_views(requests).select("route").distinct()
    return pages.join(
        graphs.hops_from(edges, home).toDF("route", "depth"), "route", "left"
    )
