"""Connected components by iterative graph contraction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from straphanger.functions.arrays import fingerprint
from straphanger.scratch import materialise, scratch_space


def _select_representatives(
    groups: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Map each ``node`` to the member with the lowest hash across all of its groups.

    Ordering by hash instead of by name keeps a long chain of sorted names from shrinking by just
    one node per iteration.
    """
    hashed_members = F.transform(
        "members", lambda node: F.struct(F.xxhash64(node), node.alias("node"))
    )
    return (
        groups.withColumn("lowest", F.array_min(hashed_members))
        .select(*partition_cols, "lowest", F.explode("members").alias("node"))
        .groupBy(*partition_cols, "node")
        .agg(F.min("lowest")["node"].alias("root"))
    )


def _contract_groups(
    groups: DataFrame, roots: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Replace members with their roots, and drop groups that collapse to a single node."""
    return (
        groups.withColumn("group", fingerprint(F.col("members")))
        .select(*partition_cols, "group", F.explode("members").alias("node"))
        .join(roots, [*partition_cols, "node"])
        .groupBy(*partition_cols, "group")
        .agg(F.sort_array(F.collect_set("root")).alias("members"))
        .filter(F.size("members") > 1)
        .select(*partition_cols, "members")
        .distinct()
    )


def connected_components(
    groups: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Label every ``node`` with a ``root`` that identifies its connected component.

    Each row of ``groups`` is a hyperedge connecting all nodes in its short ``members`` array, which
    avoids enumerating pairwise edges. Each value of ``partition_cols`` is a separate graph.
    """
    members = F.sort_array(F.array_distinct(F.array_compact("members"))).alias(
        "members"
    )
    with scratch_space(groups.sparkSession) as scratch:
        groups = scratch.save(groups.select(*partition_cols, members).distinct())
        root_mappings = []
        while not root_mappings or not groups.isEmpty():
            root_mappings.append(
                scratch.save(_select_representatives(groups, partition_cols))
            )
            groups = scratch.save(
                _contract_groups(groups, root_mappings[-1], partition_cols)
            )

        # Resolve the mappings in reverse order, so that only the final join is full size.
        roots = root_mappings.pop()
        for mapping in reversed(root_mappings):
            final_roots = roots.select(
                *partition_cols,
                F.col("node").alias("root"),
                F.col("root").alias("final")
            )
            resolved = mapping.join(final_roots, [*partition_cols, "root"], "left")
            roots = resolved.select(
                *partition_cols, "node", F.coalesce("final", "root").alias("root")
            )
        return materialise(roots)


def find_network_components(trips: DataFrame, bus_trips: DataFrame) -> DataFrame:
    """Find each day's connected components of stops, for buses and for all other modes combined.

    A component is labelled with its minimum stop.
    """

    def to_stop_groups(df: DataFrame, network: str) -> DataFrame:
        members = F.col("stops.stop").alias("members")
        return df.select(F.lit(network).alias("network"), "service_date", members)

    partition_cols = ["network", "service_date"]
    roots = connected_components(
        to_stop_groups(trips, "rail_family").union(to_stop_groups(bus_trips, "bus")),
        partition_cols,
    )
    components = roots.groupBy(*partition_cols, "root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return roots.join(components, [*partition_cols, "root"]).select(
        *partition_cols, F.col("node").alias("stop"), "component", "component_size"
    )
