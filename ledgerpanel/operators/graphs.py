"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to truncate lineage, so losing an executor only recomputes one iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpanel.operators.joins import join_lookup
from ledgerpanel.workspace import MaterializedFrame, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list.

    Returns ``node`` and ``component``, the id of a representative node, for every node with an edge to another. Each
    iteration contracts neighbourhoods into single nodes, so the graph shrinks geometrically: a star takes one
    iteration, and a chain takes O(log n).
    """
    graph = _simplify_graph(edges.toDF("a", "b"))
    merges: list[MaterializedFrame] = []
    while graph.n_rows:
        labels = _merge_neighbourhoods(graph.rows, seed=len(merges))
        graph = _simplify_graph(
            _relabel(_relabel(graph.rows, "a", labels), "b", labels)
        )
        merges.append(labels)

    # Compose the label mappings in reverse order, smallest first, so each is joined only once.
    components = (merges.pop() if merges else graph).rows
    for labels in reversed(merges):
        components = _relabel(labels.rows, "label", materialize(components))
    return components.toDF("node", "component")


def resolve_chain_ends(links: DataFrame, node: str, successor: str) -> DataFrame:
    """Add ``end``, the terminal node of each successor chain, and ``hops``, the distance to it.

    ``links`` must have one row per node, including successors. Pointer jumping doubles the distance each iteration.
    """

    def materialize_state(df: DataFrame) -> MaterializedFrame:
        return materialize(df, as_table=True, under_way=F.count_if(~F.col("_arrived")))

    is_terminal = F.isnull(successor)
    initial_cols = {
        "end": F.coalesce(successor, node),
        "hops": (~is_terminal).cast("long"),
        "_arrived": is_terminal,
    }
    state = materialize_state(links.withColumns(initial_cols))
    for _ in range(state.n_rows.bit_length() + 1):
        if not state.metrics["under_way"]:
            return state.rows.drop("_arrived")
        next_hops = state.select(node, *initial_cols).renamed(
            "end", "_next_end", "_more_hops", "_arrived"
        )
        joined = join_lookup(state.rows.drop("_arrived"), next_hops, ["end"])
        updated = joined.withColumns(
            {"end": F.col("_next_end"), "hops": F.col("hops") + F.col("_more_hops")}
        )
        state = materialize_state(updated.select(*state.rows.columns))
    raise ValueError(f"the {successor} links contain a cycle")


def _simplify_graph(edges: DataFrame) -> MaterializedFrame:
    """Drop self-loops and deduplicate undirected edges."""
    canonical_edges = edges.where(F.col("a") != F.col("b")).select(
        F.least("a", "b"), F.greatest("a", "b")
    )
    return materialize(canonical_edges.toDF("a", "b").distinct(), as_table=True)


def _merge_neighbourhoods(edges: DataFrame, seed: int) -> MaterializedFrame:
    """Map each node to its lowest-hash neighbour or that neighbour's lowest-hash neighbour, whichever hashes lower.

    Ordering by hash avoids slow convergence when ids increase monotonically along a chain.
    """

    def sort_key(node: str) -> Column:
        return F.struct(
            F.xxhash64(node, F.lit(seed)).alias("hash"), F.col(node).alias("id")
        )

    symmetric_edges = edges.union(edges.select("b", "a"))
    min_neighbour = materialize(
        symmetric_edges.groupBy("a").agg(F.min(sort_key("b"))["id"].alias("b"))
    )
    two_hop = _relabel(
        min_neighbour.rows.withColumn("c", F.col("b")), "c", min_neighbour
    )
    return materialize(
        two_hop.select("a", F.least(sort_key("b"), sort_key("c"))["id"].alias("label"))
    )


def _relabel(df: DataFrame, column: str, mapping: MaterializedFrame) -> DataFrame:
    """Replace the values of a column using a two-column mapping. Unmatched values are left unchanged."""
    joined = join_lookup(df, mapping.renamed(column, "_new"), [column], "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)
