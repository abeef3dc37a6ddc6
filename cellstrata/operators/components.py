"""Connected components by randomised contraction.

In each iteration every node is merged into its neighbour with the smallest hash, and the edges between
the resulting groups form the next, smaller graph. The expected number of iterations is logarithmic in the
number of nodes, even for a path graph (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata.operators.joins import lookup_join
from cellstrata.operators.staging import StagedFrame, stage


def connected_components(edges_df: DataFrame) -> StagedFrame:
    """Return each ``node`` of the undirected edges ``a``, ``b`` with its component ``label``.

    The label is one of the component's nodes. Nodes that have only self-loops are excluded.
    """
    graph = _normalise_edges(edges_df)
    contractions: list[StagedFrame] = []
    while graph.size or not contractions:
        contractions.append(_elect_leaders(graph.rows, seed=len(contractions)))
        graph = _normalise_edges(
            relabel(relabel(graph.rows, "a", contractions[-1]), "b", contractions[-1])
        )

    # Propagate labels in reverse order, so each join is only as large as the graph at that iteration.
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = contraction._replace(rows=relabel(contraction.rows, "label", labels))
    return stage(labels.rows)


def relabel(df: DataFrame, column: str, labels: StagedFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    mapping_df = labels.rows.select(
        F.col("node").alias(column), F.col("label").alias("_label")
    )
    labelled_df = lookup_join(df, mapping_df, [column], labels.size, "left")
    return labelled_df.withColumn(column, F.coalesce("_label", column)).select(
        *df.columns
    )


def _normalise_edges(edges_df: DataFrame) -> StagedFrame:
    return stage(
        edges_df.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _elect_leaders(edges_df: DataFrame, seed: int) -> StagedFrame:
    min_hash_endpoint = f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b)"
    endpoints_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS leader"
    )
    return stage(
        endpoints_df.groupBy("node").agg(
            F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS label")
        )
    )
