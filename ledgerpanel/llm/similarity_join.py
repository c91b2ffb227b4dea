"""Cluster similar texts by their shared keys, without enumerating all pairs within a group.

1. Deduplicate texts with identical shingle sets into one node.
2. Build an inverted index and apply prefix filtering: keep each node's rarest keys, and drop nodes that share too few.
3. Assign each remaining node to a home group, identified by its hub: the best-connected node on its longest posting
   list. In a dense group, members are first compared with the hub only. Those that match form the group's core and
   are never compared with each other.
4. Split the groups into blocks of bounded size. Route a node to a tile (its own block paired with another) only if it
   has enough key collisions with that block. Tasks count collisions per tile and verify candidates on the full sets.

Candidates are not capped, so every candidate pair either ends up in the same component or fails verification.
Duplicates and near-duplicates of one text take linear work. The tile count is quadratic in the number of blocks only
for dense groups of texts that collide without matching.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpanel.llm.blocks import map_groups
from ledgerpanel.llm.components import label_components
from ledgerpanel.llm.posting_lists import SimilarityScheme, find_spanning_edges
from ledgerpanel.llm.ragged import run_offsets
from ledgerpanel.llm.shingle_sets import ShingleSets
from ledgerpanel.operators.joins import join_lookup, salted_join
from ledgerpanel.settings import MIB, ConfigLimit, get_shuffle_partitions
from ledgerpanel.workspace import materialize, stage

# Maximum nodes in a home group that is compared in a single tile. Larger groups are treated as dense.
DENSE_GROUP_NODES = ConfigLimit("spark.ledgerpanel.llm.crowdNodes", 128)
# Target maximum number of shingles per block. A task holds two blocks at a time.
BLOCK_SHINGLES = ConfigLimit("spark.ledgerpanel.llm.blockShingles", MIB // 2)

SKETCH_COLUMNS = "n_shingles long, digest binary, keys array<long>"

# Prefixes are extended so that a matching pair must share this many prefix keys, which rarely happens by chance.
_PREFIX_COLLISIONS = 8
_NO_CORE = -1


def compute_sketches(sets: ShingleSets, scheme: SimilarityScheme) -> list:
    """Compute the ``SKETCH_COLUMNS`` for a batch of shingle sets."""
    keys = pa.ListArray.from_arrays(
        scheme.n_keys * np.arange(len(sets.sizes) + 1), scheme.keys(sets).ravel()
    )
    return [sets.sizes, sets.digests(), keys]


def cluster(
    sketches: DataFrame,
    with_text: Callable[[DataFrame], DataFrame],
    scheme: SimilarityScheme,
) -> DataFrame:
    """Cluster the sketches and return one row per ``digest`` that has a duplicate or a similar set.

    Each row has the digest's ``n_rows`` and the ``first_doc`` and ``last_doc`` of its connected component.
    ``sketches`` is a materialized table of ``doc_id``, ``place`` and the ``SKETCH_COLUMNS``, without empty sets.
    ``with_text`` adds ``text`` to rows of ``node`` and ``place``, and is applied only to nodes that need verification.
    """
    distinct_sets = sketches.groupBy("digest").agg(
        F.count("*").alias("n_rows"),
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        *[F.first(name).alias(name) for name in ("place", "n_shingles", "keys")],
    )
    nodes = stage(distinct_sets.withColumn("node", F.monotonically_increasing_id()))

    prefixes = stage(
        _shared_prefixes(nodes, scheme).join(
            nodes.select("node", "place", "n_shingles"), "node"
        )
    )
    texts = stage(
        with_text(prefixes.select("node", "place"))
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    components = label_components(
        _find_similarity_edges(_assign_home_groups(prefixes), texts, scheme)
    )

    labelled = nodes.join(components, "node", "left").where(
        F.isnotnull("component") | (F.col("n_rows") > 1)
    )
    component = F.coalesce("component", "node").alias("component")
    members = stage(
        labelled.select(component, "digest", "n_rows", "first_doc", "last_doc")
    )
    component_stats = members.groupBy("component").agg(
        F.min("first_doc").alias("first_doc"),
        F.max("last_doc").alias("last_doc"),
        F.count("*").alias("n_nodes"),
    )
    joined = join_lookup(
        members.drop("first_doc", "last_doc"),
        component_stats,
        ["component"],
        counts="n_nodes",
    )
    return joined.select("digest", "n_rows", "first_doc", "last_doc")


def _collisions_needed(scheme: SimilarityScheme) -> int:
    return min(_PREFIX_COLLISIONS, scheme.min_matches)


def _shared_prefixes(nodes: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    """Return each ``node`` with the shared keys in its ``prefix`` and its ``weight`` (total posting list length).

    All nodes use the same key order, rarest first. If two nodes share ``min_matches`` keys, the first c of those are
    among the first ``n_keys - min_matches + c`` keys of both. Keys unique to one node sort first and are dropped.
    """
    postings = nodes.select("node", F.explode("keys").alias("key"))
    key_counts = (
        postings.groupBy("key")
        .agg(F.count("*").alias("length"))
        .where(F.col("length") > 1)
    )
    shared_postings = salted_join(postings, stage(key_counts), ["key"], counts="length")
    sorted_keys = F.sort_array(F.collect_list(F.struct("length", "key")))["key"]
    per_node = shared_postings.groupBy("node").agg(
        sorted_keys.alias("shared"), F.sum("length").alias("weight")
    )
    n_extra_keys = F.size("shared") - scheme.min_matches
    prefix = F.slice("shared", 1, n_extra_keys + _collisions_needed(scheme))
    return per_node.where(n_extra_keys >= 0).select(
        "node", prefix.alias("prefix"), "weight"
    )


def _assign_home_groups(prefixes: DataFrame) -> DataFrame:
    """Assign each node to a home group and drop the keys that occur in only one prefix.

    Returns ``node``, ``n_shingles``, ``home`` and ``prefix``.
    """
    postings = prefixes.select(
        "node", "n_shingles", "weight", F.explode("prefix").alias("key")
    )
    hub = F.max(F.struct("weight", "node"))["node"].alias("hub")
    key_stats = postings.groupBy("key").agg(F.count("*").alias("length"), hub)
    shared_postings = join_lookup(
        postings,
        materialize(key_stats.where(F.col("length") > 1), as_table=True),
        ["key"],
        counts="length",
    )
    home = F.max(F.struct("length", "hub"))["hub"].alias("home")
    return stage(
        shared_postings.groupBy("node", "n_shingles").agg(
            home, F.collect_list("key").alias("prefix")
        )
    )


def _find_similarity_edges(
    nodes: DataFrame, texts: DataFrame, scheme: SimilarityScheme
) -> DataFrame:
    spark = nodes.sparkSession
    # Blocks must fit in memory. Dense groups are split further for parallelism, up to about two tiles per task.
    min_blocks = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES.of(spark))
    target_blocks = F.lit(math.isqrt(4 * get_shuffle_partitions(spark)))
    n_blocks = F.greatest(
        min_blocks,
        F.least(F.ceil(F.count("*") / DENSE_GROUP_NODES.of(spark)), target_blocks),
    )
    group_sizes = nodes.groupBy("home").agg(
        n_blocks.alias("n_blocks"), F.count("*").alias("n_nodes")
    )
    dense_groups = materialize(group_sizes.where(F.col("n_blocks") > 1), as_table=True)
    bucket = F.pmod(F.xxhash64("node"), F.col("n_blocks"))
    members = join_lookup(
        nodes, dense_groups, ["home"], "left", counts="n_nodes"
    ).withColumn("part", bucket)

    is_dense = F.isnotnull("part")
    is_hub = F.col("node") == F.col("home")
    hub_edges = spark.createDataFrame([], "core long, node long").limit(0)
    if dense_groups.n_rows:
        all_buckets = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias(
            "part"
        )
        hubs = dense_groups.rows.select(
            F.col("home").alias("node"), "home", all_buckets
        )
        non_hubs = members.where(is_dense & ~is_hub).select("node", "home", "part")
        routes = hubs.union(non_hubs).select(
            "node", F.xxhash64("home", "part"), is_hub, ~is_hub
        )
        hub_edges = stage(_compare_in_tiles(routes, texts, scheme).toDF("core", "node"))

    core = F.coalesce("core", F.when(is_dense & is_hub, F.col("home")), F.lit(_NO_CORE))
    with_cores = members.join(hub_edges, "node", "left").withColumn("core", core)
    node_blocks = stage(
        with_cores.select(
            "node", "prefix", "core", F.xxhash64("home", "core", "part").alias("block")
        )
    )
    return _compare_in_tiles(
        _route_to_tiles(node_blocks, _collisions_needed(scheme)), texts, scheme
    ).union(hub_edges)


def _route_to_tiles(node_blocks: DataFrame, min_collisions: int) -> DataFrame:
    """Route each node to one tile per block, including its own, whose other nodes share enough of its prefix keys."""
    postings = node_blocks.select(
        "node", "core", "block", F.explode("prefix").alias("key")
    )
    per_block = postings.groupBy("key", "core", "block").agg(F.count("*").alias("n"))
    per_key = per_block.groupBy("key").agg(
        F.collect_list(F.struct("core", "block", "n")).alias("entries"),
        F.collect_set("core").alias("cores"),
        F.sum("n").alias("length"),
    )
    outside_core = F.filter(
        "entries",
        lambda entry: (entry["core"] == _NO_CORE) | (entry["core"] != F.col("core")),
    )
    block_lookup = per_key.withColumn("core", F.explode("cores")).select(
        "key",
        "core",
        "length",
        F.filter(outside_core, lambda entry: entry["n"] > 1)["block"].alias(
            "with_several"
        ),
        F.filter(outside_core, lambda entry: entry["n"] == 1)["block"].alias(
            "with_one"
        ),
    )
    collisions = F.concat("with_several", F.array_remove("with_one", F.col("block")))
    joined = join_lookup(
        postings,
        materialize(block_lookup, as_table=True),
        ["key", "core"],
        counts="length",
    )
    per_node = joined.groupBy("node", "block").agg(
        F.sort_array(F.flatten(F.collect_list(collisions))).alias("met")
    )

    def starts_qualifying_run(block: Column, i: Column) -> Column:
        return ~F.get("met", i - 1).eqNullSafe(block) & (
            F.get("met", i + min_collisions - 1) == block
        )

    src, dst = F.col("block"), F.col("other")
    routes = per_node.select(
        "node", src, F.explode(F.filter("met", starts_qualifying_run)).alias("other")
    )
    return routes.select(
        "node",
        F.xxhash64(F.least(src, dst), F.greatest(src, dst)),
        src <= dst,
        src >= dst,
    )


def _compare_in_tiles(
    routes: DataFrame, texts: DataFrame, scheme: SimilarityScheme
) -> DataFrame:
    """Compare the nodes within each tile and return similarity edges as (probe node, indexed node).

    The columns of ``routes`` are, in order: node, tile, whether the node is a probe, and whether it is indexed.
    """

    def compare_batch(batch: pa.RecordBatch) -> np.ndarray:
        sets = ShingleSets.of_texts(batch["text"], scheme.shingle_words)
        keys = scheme.keys(sets)
        role_masks = [
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("probes", "is_posted")
        ]
        edges = []
        for start, end in pairwise(run_offsets(batch["tile"].to_numpy()).tolist()):
            probes, indexed = (
                start + np.flatnonzero(mask[start:end]) for mask in role_masks
            )
            edges += find_spanning_edges(sets, keys, probes, indexed, scheme)
        return batch["node"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2).T]

    routes_with_text = routes.toDF("node", "tile", "probes", "is_posted").join(
        texts, "node"
    )
    return map_groups(routes_with_text, "tile", compare_batch, "a long, b long")
