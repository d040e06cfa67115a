"""Near-duplicate detection: MinHash LSH candidates, odd sketch filtering and exact Jaccard verification.

1. Identical texts are deduplicated into one *node*, so each exact duplicate costs only one edge.
2. Nodes that share a band form a bucket, and each is compared only with the bucket's first node.
   This takes linear time, and with dozens of bands it connects large groups of near duplicates.
3. Buckets whose nodes are still not all connected are compared exhaustively. Each is split into
   tiles of bounded size, in which only nodes from different components are compared. A tile returns
   only the edges needed to connect its nodes; its pairs are never materialized as rows.

Bucket sizes are not capped, and only texts that pass the sketch filter are shuffled. Connected components
are computed with joins, so no single machine holds all edges or sketches. To avoid losing edges, step 3
is quadratic in the size of any group of texts whose similarity is just below the threshold.
"""

from __future__ import annotations

from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.frames import (
    bloom_filter_rows,
    row_key,
    split_by_bloom_filter,
    unique_column_name,
    sanitize_text,
)
from closebook.llm.odd_sketch import (
    SKETCH_SCHEMA,
    SKETCH_WORDS,
    Similarity,
    band_number,
)
from closebook.llm.tasks import Columns, add_computed_columns, map_slices
from closebook.operators.components import connected_components
from closebook.operators.joins import lookup
from closebook.sources.scratch import materialize, staged

TILE_SHINGLES = 1 << 17
"""Approximate number of shingles on each side of a tile."""

NODE_SHINGLES = 64
"""Fixed overhead added to each node's shingle count, so that tiles of very short texts are also bounded."""

SKETCH_SLICE_BYTES = 1 << 18
"""Sketching scans a slice's shingles once per permutation, so its arrays should fit in the CPU cache."""

_TILE_KEY = ["bucket", "row", "column"]


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``document`` (the ``row_key``), ``n_shingles``, ``component_id`` and ``kept`` for each row, materialized.

    ``component_id`` is the lowest id in a connected component of similar texts, and the row with that id
    is ``kept``. The similarity threshold is inclusive. Texts are not truncated.

    A text that is null or has no words never matches. Nor does a row with a null id; it is kept and has
    a null component. Rows that share an id are treated as one document, matched through any of its texts.
    Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        def fetch_texts(target_nodes: DataFrame) -> DataFrame:
            fetched = bloom_filter_rows(
                texts, F.xxhash64("id"), target_nodes.select(F.xxhash64("node.id"))
            )
            return stage(
                fetched.select(_node_key(row_key("id", "text")), "text")
            ).dropDuplicates(["node"])

        keyed = texts.select(row_key("id", "text").alias("document"), "text")
        sketches = stage(
            add_computed_columns(
                keyed,
                F.col("text"),
                similarity.sketch,
                SKETCH_SCHEMA,
                SKETCH_SLICE_BYTES,
            ).drop("text")
        )
        valid_sketches = sketches.filter("document.id IS NOT NULL AND n_shingles > 0")
        nodes = stage(_build_nodes(valid_sketches))
        members = stage(_find_bucket_collisions(nodes))

        pairs = stage(_pairs_with_first(members, nodes, similarity))
        edges = _link_pairs(
            pairs,
            fetch_texts(pairs.selectExpr("explode(array(one, other)) AS node")),
            similarity,
        )
        components = connected_components(
            _link_exact_duplicates(valid_sketches, nodes).unionByName(edges)
        )

        tiles = stage(
            _filter_candidate_nodes(
                _build_tiles(members, nodes, components, tile_shingles), similarity
            )
        )
        if not tiles.isEmpty():
            edges = _link_tiles(tiles, fetch_texts(tiles), similarity)
            components = connected_components(
                components.toDF("one", "other").unionByName(edges)
            )

        labelled = sketches.join(
            components, F.col("document.id") == F.col("node"), "left"
        )
        component = F.coalesce("component", "document.id").alias("component_id")
        return materialize(
            labelled.select(
                "document", "n_shingles", component, F.isnull("component").alias("kept")
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, unchanged and deduplicated by id and text.

    A Bloom filter lets rows that definitely need no deduplication skip the shuffle.
    """
    key_column = unique_column_name(docs, "document")
    groups = near_duplicate_groups(
        docs, similarity, id_column=id_column, text_column=text_column
    )
    duplicates = materialize(
        groups.groupBy("document", "kept").count().filter("NOT kept OR count > 1")
    )
    candidates, unique_docs = split_by_bloom_filter(
        docs, F.xxhash64(id_column), duplicates.select(F.xxhash64("document.id"))
    )
    keys_to_drop = duplicates.filter("NOT kept").select(
        F.col("document").alias(key_column)
    )
    deduplicated = candidates.withColumn(
        key_column, row_key(id_column, text_column)
    ).dropDuplicates([key_column])
    return unique_docs.union(
        deduplicated.join(keys_to_drop, key_column, "left_anti").drop(key_column)
    )


def _node_key(document: Column) -> Column:
    """Build a node key from the id and a short hash that distinguishes texts with the same id."""
    return F.struct(
        document["id"].alias("id"), F.hash(document["digest"]).alias("tag")
    ).alias("node")


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct text, keyed by its lowest id."""
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    ]
    by_text = sketches.groupBy("document.digest")
    distinct_texts = by_text.agg(
        F.min("document.id").alias("id"), F.count("*").alias("copies"), *sketch_aggs
    )
    summary = F.struct("n_shingles", "sketch").alias("summary")
    return distinct_texts.select(
        _node_key(F.struct("id", "digest")), "digest", "copies", "bands", summary
    )


def _link_exact_duplicates(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    canonical_ids = nodes.filter("copies > 1").selectExpr("node.id AS other", "digest")
    return (
        sketches.selectExpr("document.id AS one", "document.digest")
        .join(canonical_ids, "digest")
        .drop("digest")
    )


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return every ``node`` in each ``bucket`` except the ``first``, with the bucket's ``size``."""
    postings = nodes.select("node", F.explode("bands").alias("bucket"))
    first = F.struct(
        F.min("node.id").alias("id"), F.min_by("node.tag", "node.id").alias("tag")
    )
    buckets = postings.groupBy("bucket").agg(
        first.alias("first"), F.count("*").alias("size")
    )
    return lookup(postings, buckets.filter("size > 1"), "bucket").filter(
        "node <> first"
    )


def _pairs_with_first(
    members: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    return (
        members.selectExpr("first AS one", "node AS other")
        .distinct()
        .join(nodes.selectExpr("node AS other", "summary AS of_other"), "other")
        .join(nodes.selectExpr("node AS one", "summary AS of_one"), "one")
        .filter(similarity.plausible(F.col("of_one"), F.col("of_other")))
        .select("one", "other")
    )


def _link_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges between the ids of node pairs whose exact Jaccard similarity meets the threshold.

    ``one`` may be heavily skewed. Its text is joined last, when Spark knows the actual size of the pairs
    and can split skewed partitions, and the result feeds the comparison without another shuffle.
    """

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        encoded = pa.concat_arrays(
            [batch["one_text"], batch["other_text"]]
        ).dictionary_encode()
        is_similar = similarity.confirm(
            encoded.dictionary, *encoded.indices.to_numpy().reshape(2, -1)
        )
        return {side: batch[side].filter(is_similar) for side in ("one", "other")}

    for side in ("other", "one"):
        pairs = lookup(pairs, texts.toDF(side, f"{side}_text"), side)
    text_pairs = pairs.selectExpr(
        "one.id AS one", "other.id AS other", "one_text", "other_text"
    )
    return map_slices(text_pairs, verify_batch, _link_schema(texts))


def _build_tiles(
    members: DataFrame, nodes: DataFrame, components: DataFrame, tile_shingles: int
) -> DataFrame:
    """Split each bucket that spans multiple components, excluding its first node, into a grid of tiles.

    Every unconnected pair has a node outside the bucket's largest component. Grid rows therefore hold
    only those nodes, and an already connected group needs no comparisons regardless of its size.
    """
    weight = F.col("summary.n_shingles") + NODE_SHINGLES
    labelled = nodes.join(
        components.toDF("id", "component"), F.col("node.id") == F.col("id"), "left"
    ).select(
        "node",
        F.coalesce("component", "node.id").alias("component"),
        weight.alias("weight"),
    )
    bucket_nodes = (
        members.filter("size > 2").select("bucket", "node").join(labelled, "node")
    )
    grids = (
        bucket_nodes.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("weight", "component")).alias("main"),
            F.sum("weight").alias("total"),
        )
        .filter("total > main.weight")
    )

    n_rows, n_columns = (
        F.ceil(F.expr(weight_expr) / tile_shingles)
        for weight_expr in ("total - main.weight", "total")
    )
    in_main = F.col("component") == F.col("main.component")
    is_row = F.col("is_row")
    replica_index = F.col("across")
    return (
        lookup(bucket_nodes, grids, "bucket")
        .filter("total IS NOT NULL")
        .join(nodes.select("node", "bands", "summary"), "node")
        .withColumn(
            "is_row",
            F.explode(F.when(in_main, F.lit([False])).otherwise(F.lit([False, True]))),
        )
        .withColumn(
            "across",
            F.explode(
                F.sequence(F.lit(0), F.when(is_row, n_columns).otherwise(n_rows) - 1)
            ),
        )
        .select(
            "bucket",
            F.when(is_row, F.pmod(F.xxhash64("node"), n_rows))
            .otherwise(replica_index)
            .alias("row"),
            F.when(is_row, replica_index)
            .otherwise(F.pmod(F.xxhash64("node"), n_columns))
            .alias("column"),
            *("is_row", "node", "component", "summary"),
            in_main.alias("in_main"),
            F.slice("bands", 1, band_number(F.col("bucket"))).alias("earlier_bands"),
        )
    )


def _filter_candidate_nodes(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep the nodes with a candidate match in their tile. Each pair is considered only in its first shared band.

    Summaries are flattened for the join. As structs, they would be unpacked for every sketch word of every pair.
    """
    sketch_words = {
        f"word_{i}": F.col("summary.sketch")[i] for i in range(SKETCH_WORDS)
    }

    def build_summary(prefix: str = "") -> Column:
        sketch = F.array(*(f"{prefix}{word}" for word in sketch_words))
        return F.struct(
            F.col(f"{prefix}n_shingles").alias("n_shingles"), sketch.alias("sketch")
        )

    left = tiles.withColumns(
        {"n_shingles": F.col("summary.n_shingles"), **sketch_words}
    ).drop("summary")
    right = left.selectExpr(
        *(f"{name} AS their_{name}" for name in left.columns), "NOT is_row AS is_column"
    )
    join_condition = (
        F.expr(
            "bucket = their_bucket AND row = their_row AND column = their_column AND is_row = is_column"
        )
        & (F.col("component") != F.col("their_component"))
        & similarity.plausible(build_summary(), build_summary("their_"))
        & ~F.arrays_overlap("earlier_bands", "their_earlier_bands")
    )
    candidates = left.join(right.hint("merge"), join_condition, "left_semi")
    return candidates.withColumn("summary", build_summary()).select(*tiles.columns)


def _link_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        return _link_tile(similarity, tile)

    return (
        lookup(tiles, texts, "node")
        .groupBy(*_TILE_KEY)
        .applyInArrow(find_edges, _link_schema(texts))
    )


def _link_tile(similarity: Similarity, tile: pa.Table) -> pa.Table:
    """Return the edges needed to merge components that have similar texts in one tile."""
    nodes = tile.flatten().combine_chunks().to_batches()[0]
    is_row, in_main = (
        nodes[name].to_numpy(zero_copy_only=False) for name in ("is_row", "in_main")
    )
    sketches, earlier_bands = (
        nodes[name].flatten().to_numpy().reshape(len(nodes), -1)
        for name in ("summary.sketch", "earlier_bands")
    )
    components = nodes["component"].dictionary_encode()
    component_indices = components.indices.to_numpy()
    ranks = pc.rank(nodes["component"], tiebreaker="dense").to_numpy()

    rows = np.flatnonzero(is_row)
    columns = np.flatnonzero(~is_row)
    unique_pair_mask = in_main[columns] | (ranks[rows, None] < ranks[columns])
    row, column = np.nonzero(
        unique_pair_mask & similarity.plausible_grid(sketches[rows], sketches[columns])
    )
    left, right = rows[row], columns[column]
    for band in earlier_bands.T:
        band_differs = band[left] != band[right]
        left = left[band_differs]
        right = right[band_differs]

    is_similar = similarity.confirm(nodes["text"], left, right)
    roots = _find_component_roots(
        len(components.dictionary),
        component_indices[left[is_similar]],
        component_indices[right[is_similar]],
    )
    merged = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {
            "one": components.dictionary.take(merged),
            "other": components.dictionary.take(roots[merged]),
        }
    )


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each node's connected component, given the edges from ``left`` to ``right``."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any() or (roots[roots] != roots).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        roots = roots[roots]
    return roots


def _link_schema(texts: DataFrame) -> str:
    id_type = texts.schema["node"].dataType["id"].dataType.simpleString()
    return f"one {id_type}, other {id_type}"
