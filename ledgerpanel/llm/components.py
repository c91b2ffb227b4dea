"""Connected components of a similarity graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpanel.llm.blocks import map_blocks
from ledgerpanel.operators.graphs import connected_components
from ledgerpanel.operators.joins import join_lookup
from ledgerpanel.workspace import materialize, stage


def label_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column integer edge list with its ``component``, the id of one member node.

    Edges generated together are stored together, so most components fit in one block of rows and are labelled
    locally. A node that appears in several blocks creates cross-block edges between its local roots. Only those edges
    go through distributed graph contraction.
    """
    block_labels = stage(
        map_blocks(
            stage(links.toDF("a", "b")),
            _label_block_components,
            "node long, block_root long",
        )
    )
    per_node = block_labels.groupBy("node").agg(
        F.min("block_root").alias("root"), F.count("*").alias("n_blocks")
    )
    roots = materialize(per_node, as_table=True)
    cross_block_edges = join_lookup(
        block_labels, roots.where(F.col("n_blocks") > 1), ["node"], counts="n_blocks"
    )
    root_components = connected_components(
        cross_block_edges.select("root", "block_root")
    ).toDF("root", "component")
    labelled = join_lookup(roots.rows, root_components, ["root"], "left")
    return labelled.select("node", F.coalesce("component", "root").alias("component"))


def _label_block_components(links: pa.RecordBatch) -> list[np.ndarray]:
    """Run union-find on a block: attach each root to its smallest adjacent root and compress paths until converged."""
    nodes, endpoints = np.unique(
        np.stack([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints.reshape(2, -1)])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return [nodes, nodes[parent]]
