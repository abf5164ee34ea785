"""Cluster regions with similar unit economics into peer groups for benchmarking."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from weekbook.functions import safe_ratio
from weekbook.operators.aggregates import grouped_mean, grouped_sum
from weekbook.operators.clustering import k_means
from weekbook.plans.measures import gross_profit
from weekbook.sources.workspace import materialize

NUM_PEER_GROUPS = 4
FEATURES = ["gpm_pct", "opex_pct", "cost_per_order", "avg_order_value"]


def cluster_regions(
    ops: DataFrame, region_params: DataFrame, num_clusters: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Run k-means on the regions in ``region_params`` and return their ``FEATURES`` and ``peer_group``."""
    cost_cols = ["cogs", "opex", "fulfillment_cost"]
    valid_df = ops.filter((col("revenue") > 0) & (col("orders") > 0)).dropna(
        subset=cost_cols
    )
    features_df = (
        grouped_sum(valid_df, ["region"], ["revenue", "orders", *cost_cols])
        .join(region_params, "region", "left_semi")
        .select(
            "region",
            safe_ratio(gross_profit(), "revenue", 100).alias("gpm_pct"),
            safe_ratio("opex", "revenue", 100).alias("opex_pct"),
            safe_ratio("fulfillment_cost", "orders").alias("cost_per_order"),
            safe_ratio("revenue", "orders").alias("avg_order_value"),
        )
    )
    return k_means(
        materialize(features_df), "region", FEATURES, num_clusters, "peer_group"
    )


def peer_group_gaps(clustered_df: DataFrame) -> DataFrame:
    """Return each region's difference from its peer group mean for each of the four features."""
    # Small enough to broadcast: one row per peer group.
    peer_means = broadcast(grouped_mean(clustered_df, ["peer_group"], FEATURES)).alias(
        "peers"
    )
    gap_cols = [
        (col(f"own.{name}") - col(f"peers.{name}")).alias(f"{name}_gap")
        for name in FEATURES
    ]
    return (
        clustered_df.alias("own")
        .join(peer_means, "peer_group")
        .select("region", "peer_group", *gap_cols)
    )
