"""Graph analysis of senders and beneficiaries, used to identify households and fraud rings."""

from pyspark.sql import DataFrame

from girolake.functions import columns
from girolake.lake.scratch import checkpoint_to_parquet
from girolake.operators.components import connected_components
from girolake.operators.joins import lookup_join


def sender_clusters(
    stg_receipts: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Assign each sender to a cluster of senders connected through shared beneficiaries.

    Each sender of a shared beneficiary is linked to its anchor, the sender with the lowest id. This
    gives the same connected components as linking all pairs, with only one edge per sender.
    """
    sender_beneficiaries = (
        stg_receipts.select("user_id", "beneficiary_id").dropna().distinct()
    )
    anchors = (
        sender_beneficiaries.groupBy("beneficiary_id")
        .agg(*columns(anchor="if(count(*) > 1, min(user_id), NULL)"))
        .filter("anchor IS NOT NULL")
    )
    edges = checkpoint_to_parquet(
        lookup_join(
            sender_beneficiaries,
            anchors,
            key="beneficiary_id",
            row_id="user_id",
            sized_by=sized_by,
        )
        .groupBy("user_id", "anchor")
        .agg(*columns(beneficiaries="count(*)"))
    )
    components = connected_components(edges.select(*columns(a="user_id", b="anchor")))

    senders = checkpoint_to_parquet(
        edges.groupBy("user_id")
        .agg(
            *columns(
                own_beneficiaries="sum(beneficiaries)",
                shared_beneficiaries="sum(if(anchor IS NULL, 0, beneficiaries))",
                # Count a shared beneficiary only for its anchor, so clusters do not double count.
                counted="sum(if(anchor != user_id, 0, beneficiaries))",
            )
        )
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
    )
    clusters = (
        senders.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(
            *columns(first_sender="min(user_id)", size="count(*)", reach="sum(counted)")
        )
    )
    return lookup_join(senders, clusters, key="component", row_id="user_id").select(
        *columns(
            "user_id",
            cluster_id="coalesce(first_sender, user_id)",
            cluster_senders="coalesce(size, 1)",
            cluster_beneficiaries="coalesce(reach, counted)",
        ),
        *columns("own_beneficiaries", "shared_beneficiaries"),
    )
