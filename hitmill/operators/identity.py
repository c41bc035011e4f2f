"""Identity resolution: group client IP addresses into visitors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.operators import graphs
from hitmill.operators.selection import known
from hitmill.operators.skew import with_group_totals

ANONYMOUS_USERS = ("", "-")


def resolve_visitor_groups(
    raw: DataFrame, client_col: str = "c0", user_col: str = "c2"
) -> DataFrame:
    """Group clients linked by shared usernames, returning each client's group ID and group size.

    The group ID is the smallest IP in the group. A user's IPs are each linked to that user's
    smallest IP rather than pairwise, so a shared account adds only one edge per IP.
    """
    client_users = known(raw, client_col).select(
        F.col(client_col).alias("client_ip"), F.col(user_col).alias("user")
    )
    sign_ins = client_users.filter(~F.col("user").isin(*ANONYMOUS_USERS)).distinct()
    edges = with_group_totals(
        sign_ins, ["user"], "client_ip", {"target": (F.min, "client_ip")}
    )
    components = graphs.connected_components(
        edges.select(F.col("client_ip").alias("source"), "target")
    )
    aggregations = {"group_id": (F.min, "node"), "group_size": (F.sum, F.lit(1))}
    visitor_groups = with_group_totals(components, ["component"], "node", aggregations)
    clients = client_users.select("client_ip").distinct()
    return clients.join(
        visitor_groups, F.col("client_ip") == F.col("node"), "left"
    ).select(
        "client_ip",
        F.coalesce("group_id", "client_ip").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
