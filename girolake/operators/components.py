"""Connected components of a large graph, by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
In each iteration, every node is merged into its leader: the node with the lowest hash among itself
and its neighbours. This removes a constant fraction of the nodes regardless of graph shape, so a
path of a million edges takes a few dozen progressively cheaper iterations rather than a million.

No join here reads directly from an aggregate, so adaptive query execution (AQE) can split the
skewed partitions of high-degree nodes.
"""

from pyspark.sql import DataFrame

from girolake.functions import columns
from girolake.lake.scratch import checkpoint_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``a``-``b`` to a representative node of its ``component``.

    The graph is contracted until no edges remain, and each iteration is checkpointed.
    """
    edges = edges.filter("a != b")
    leader_maps: list[DataFrame] = []
    while not leader_maps or not edges.isEmpty():
        leader_maps.append(
            checkpoint_to_parquet(_select_leaders(edges, seed=len(leader_maps)))
        )
        edges = checkpoint_to_parquet(_contract_edges(edges, leader_maps[-1]))

    labels = leader_maps.pop().toDF("node", "component")
    for leaders in reversed(leader_maps):
        joined_df = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = joined_df.select(
            *columns("node", component="coalesce(component, leader)")
        )
    return checkpoint_to_parquet(labels) if leader_maps else labels


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader with an aggregate, so high-degree nodes cause no skew.

    The first iteration ranks by id, which immediately resolves star-shaped components centred on
    their lowest id.
    """
    ranks = {
        endpoint: f"xxhash64({endpoint}, {seed})" if seed else "0" for endpoint in "ab"
    }
    a, b = (
        f"struct({rank} AS rank, {endpoint} AS id)" for endpoint, rank in ranks.items()
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({a}, {b}) AS offer"
    )
    return candidates.groupBy("node").agg(*columns(leader="min(offer).id"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in "ab":
        edges = edges.join(leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint)
    pairs = edges.select(
        *columns(a="least(leader_a, leader_b)", b="greatest(leader_a, leader_b)")
    )
    return pairs.filter("a != b").distinct()
