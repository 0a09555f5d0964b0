"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.skew import look_up
from martwright.storage.scratch import Materializer, materialize


def connected_components(
    edges: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge to another node.

    ``edges`` has the columns ``a`` and ``b``. Each component is labeled with one of its node IDs.

    Each step assigns every node to the group of its lowest-hash neighbor, and the next step runs on
    the contracted graph. The graph shrinks by a constant factor regardless of its shape, so a chain
    of n nodes takes about log n steps. Neighbors are aggregated rather than collected into lists,
    and the edges of a high-degree node are spread over many tasks. ``materializer`` stores the
    result of each step.
    """
    edges = materializer(_normalize_edges(edges))
    groups_by_step = []
    while not edges.isEmpty():
        groups = materializer(_choose_groups(edges, step=len(groups_by_step)))
        edges = materializer(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", groups), "b", groups)
            )
        )
        groups_by_step.append(groups)

    # Compose the mappings in reverse order to keep all but the final join small.
    components = (
        groups_by_step.pop() if groups_by_step else _choose_groups(edges, step=0)
    )
    for groups in reversed(groups_by_step):
        components = materializer(_relabel_nodes(groups, "component", components))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter("a != b").select(*endpoints).distinct()


def _choose_groups(edges: DataFrame, step: int) -> DataFrame:
    """Choose each node's group label from its neighbors or, in some steps, the node itself.

    The first step ranks by node ID, which fully contracts stars centered on their smallest node.
    Later steps alternate between merging all neighbors of a hub and contracting single edges.
    """

    def rank_sql(column: str) -> str:
        return f"xxhash64({column}, {step})" if step else column

    if step and step % 2 == 0:
        candidates = edges.selectExpr("stack(2, a, b, b, a) AS (node, candidate)")
    else:
        min_endpoint = f"if({rank_sql('a')} <= {rank_sql('b')}, a, b)"
        candidates = edges.selectExpr(
            "explode(array(a, b)) AS node", f"{min_endpoint} AS candidate"
        )
    min_candidate = F.min_by("candidate", F.expr(rank_sql("candidate")))
    return candidates.groupBy("node").agg(min_candidate.alias("component"))


def _relabel_nodes(rows: DataFrame, column: str, groups: DataFrame) -> DataFrame:
    """Replace the node IDs in a column with their group labels, leaving unmatched IDs unchanged."""
    labels = groups.select(
        F.col("node").alias(column), F.col("component").alias("_name")
    )
    labeled = look_up(rows, labels, column, spread_by=F.hash(*rows.columns))
    return labeled.withColumn(column, F.coalesce("_name", column)).select(*rows.columns)
