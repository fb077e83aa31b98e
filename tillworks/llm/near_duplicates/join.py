"""Spark implementation of the similarity join.

1. Compute a signature for each text, and deduplicate identical texts into a single node with a row count.
2. Group nodes that share a band into an LSH bucket. Large buckets are split into blocks, and each pair of blocks
   forms a tile of bounded size, which spreads the work on a skewed bucket across many tasks.
3. Prune each tile's candidate pairs using signatures only. Text is joined only to nodes with a remaining pair.
4. Verify those pairs exactly. For each node, a tile emits its link count and one edge that preserves connectivity.
   Pairs are stored as bitmaps within a tile and are never materialized as rows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    signum,
    struct,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.batches import (
    SLICE_BYTES,
    expand_ranges,
    map_groups,
    map_texts,
    find_key_runs,
    slices_by_weight,
)
from tillworks.llm.components import connected_components
from tillworks.llm.near_duplicates.minhash import JaccardTest
from tillworks.llm.tables import content_digest, materialize_to_storage, text_or_empty
from tillworks.operators.joins import lookup_join

# Target number of nodes per block. Blocks hold fewer if their texts would exceed BLOCK_BYTES.
BLOCK_NODES = 768
BLOCK_BYTES = 3 << 20

PAIR_BATCH_SIZE = 1 << 16


def near_duplicate_classes(
    docs: DataFrame, test: JaccardTest | None = None, block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for every row of ``docs``.

    ``n_links`` counts the other rows that match this one under ``test``, including identical texts and duplicate rows.
    A class is a connected component of these links, identified by its smallest non-null ``doc_id``. Null, empty and
    whitespace-only texts are treated as duplicates of each other.
    """
    classes = _find_duplicate_classes(docs, test or JaccardTest(), block_nodes)
    keyed_docs = docs.select("doc_id", content_digest(text_or_empty()).alias("digest"))
    return keyed_docs.join(classes, "digest").select("doc_id", "class_id", "n_links")


def keep_one_per_class(
    docs: DataFrame, test: JaccardTest | None = None, block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Deduplicate to exactly one row per class, choosing the smallest ``doc_id`` (nulls last) and keeping all columns."""
    representatives = _find_duplicate_classes(
        docs, test or JaccardTest(), block_nodes
    ).filter("leads")
    keyed_docs = docs.select(
        content_digest(text_or_empty()).alias("digest"), struct("*").alias("row")
    )
    unique_docs = keyed_docs.groupBy("digest").agg(
        min_by("row", _doc_id_sort_key(col("row.doc_id"))).alias("row")
    )
    return unique_docs.join(representatives, "digest", "left_semi").select("row.*")


def _find_duplicate_classes(
    docs: DataFrame, test: JaccardTest, block_nodes: int
) -> DataFrame:
    """Return ``digest``, ``class_id``, ``n_links`` and ``leads`` (true for the class representative) per distinct text."""
    nodes = materialize_to_storage(_build_nodes(docs, test), "signatures")
    tiles = _assign_tiles(nodes, test, block_nodes).withColumn("one", lit(1))
    pruned_schema = (
        "tile long, node long, digest binary, copies long, bytes int, partners binary"
    )
    pruned = materialize_to_storage(
        map_groups(
            tiles,
            "tile",
            "one",
            1 << 14,
            partial(_prune_candidates, test),
            pruned_schema,
        ),
        "candidates",
    )

    texts = docs.select(
        content_digest(text_or_empty()).alias("digest"), text_or_empty().alias("text")
    ).dropDuplicates(["digest"])
    verify = partial(_verify_candidates, test)
    verified_schema = "node long, root long, links long"
    verified = map_groups(
        pruned.join(texts, "digest"),
        "tile",
        "bytes",
        SLICE_BYTES,
        verify,
        verified_schema,
    )
    verified = materialize_to_storage(verified, "links")

    members = (
        nodes.drop("signature")
        .join(
            verified.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(verified.select("node", "root")), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    members = materialize_to_storage(members, "members")
    representative = F.min(
        _doc_id_sort_key(col("doc_id")).withField("digest", col("digest"))
    )
    classes = lookup_join(
        members, members.groupBy("root").agg(representative.alias("first")), ["root"]
    ).select(
        "digest",
        col("first.doc_id").alias("class_id"),
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        (col("digest") == col("first.digest")).alias("leads"),
    )
    return materialize_to_storage(classes, "classes")


def _doc_id_sort_key(doc_id: Column) -> Column:
    return struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"))


def _build_nodes(docs: DataFrame, test: JaccardTest) -> DataFrame:
    signature = map_texts(
        lambda texts: pa.array(map(np.ndarray.tobytes, test.signatures(texts))),
        "text",
        "binary",
    )
    keys = [
        content_digest(text_or_empty()).alias("digest"),
        octet_length(text_or_empty()).alias("bytes"),
        signature.alias("signature"),
    ]
    grouped = docs.select("doc_id", *keys).groupBy("digest", "bytes", "signature")
    nodes = grouped.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    # Sort first so that node ids are stable across task retries.
    return nodes.sortWithinPartitions("digest").withColumn(
        "node", monotonically_increasing_id()
    )


def _assign_tiles(nodes: DataFrame, test: JaccardTest, block_nodes: int) -> DataFrame:
    """Replicate each node to every tile it belongs to. Only ids are shuffled until single-node buckets are filtered out."""

    @arrow_udf("array<long>")
    def compute_buckets(signatures: pa.Array) -> pa.Array:
        keys = test.buckets(_unpack_signatures(test, signatures)).ravel()
        return pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, test.bands), keys)

    block_fraction = least(
        greatest(col("bytes") / BLOCK_BYTES, lit(1 / block_nodes)), lit(1)
    )
    entries = nodes.select(
        "node",
        block_fraction.alias("share"),
        posexplode_outer(compute_buckets("signature")).alias("band", "bucket"),
    )
    bucket_sizes = entries.groupBy("bucket").agg(
        count("*").alias("nodes"), ceil(F.sum("share")).alias("blocks")
    )
    shared_buckets = materialize_to_storage(
        bucket_sizes.filter(col("nodes") > 1).drop("nodes"), "buckets"
    )

    assignments = (
        entries.join(shared_buckets, "bucket")
        .select("node", "band", "bucket", "blocks")
        .join(nodes, "node")
    )
    assignments = assignments.withColumn("block", pmod(xxhash64("node"), "blocks"))
    assignments = assignments.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    tile = xxhash64(
        "band", "bucket", least("block", "other"), greatest("block", "other")
    )
    side = signum(col("block") - col("other")).cast("int")
    return assignments.select(
        tile.alias("tile"),
        side.alias("side"),
        "band",
        "node",
        "digest",
        "copies",
        "bytes",
        "signature",
    )


def _prune_candidates(test: JaccardTest, members: pa.RecordBatch) -> pa.RecordBatch:
    """Keep members with a candidate pair left after pruning. ``partners`` is a bitmap over the tile's retained nodes, in order."""
    members = members.sort_by([("tile", "ascending"), ("node", "ascending")])
    tiles, sides, bands = (
        members[name].to_numpy() for name in ("tile", "side", "band")
    )
    signatures = _unpack_signatures(test, members["signature"])
    row_indices = np.arange(len(members))
    pair_counts = np.searchsorted(tiles, tiles, side="right") - row_indices - 1
    tile_runs = find_key_runs(tiles)

    retained_indices, partner_bitmaps = [], []
    for chunk in slices_by_weight(
        np.add.reduceat(pair_counts, [run.start for run in tile_runs]), PAIR_BATCH_SIZE
    ):
        row_slice = slice(tile_runs[chunk.start].start, tile_runs[chunk.stop - 1].stop)
        pairs = np.stack(
            expand_ranges(
                row_indices[row_slice] - row_slice.start + 1, pair_counts[row_slice]
            )
        )
        # A block paired with itself has side 0; two different blocks have sides -1 and 1. Valid pairs sum to 0.
        pairs = pairs[:, np.flatnonzero(sides[row_slice][pairs].sum(axis=0) == 0)]
        candidates = (
            test.prune(signatures[row_slice], bands[row_slice], pairs) + row_slice.start
        )
        for run in find_key_runs(tiles[candidates[0]]):
            member_indices = np.unique(candidates[:, run])
            adjacency = np.zeros((len(member_indices), len(member_indices)), bool)
            adjacency[*np.searchsorted(member_indices, candidates[:, run])] = True
            retained_indices.extend(member_indices)
            partner_bitmaps.extend(
                map(np.ndarray.tobytes, np.packbits(adjacency, axis=1))
            )
    candidates = members.select(["tile", "node", "digest", "copies", "bytes"]).take(
        pa.array(retained_indices, pa.int64())
    )
    return candidates.append_column(
        "partners", pa.array(partner_bitmaps, members["digest"].type)
    )


def _verify_candidates(test: JaccardTest, members: pa.RecordBatch) -> pa.RecordBatch:
    """Verify pairs exactly, returning each linked member's smallest connected node and linked row count within its tile."""
    members = members.sort_by([("tile", "ascending"), ("node", "ascending")])
    nodes = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    partner_bitmaps = members["partners"].to_pylist()
    text_indices, shingle_ids = test.shingle_sets(members["text"])
    roots = np.empty_like(nodes)
    link_counts = np.empty_like(copies)
    for tile in find_key_runs(members["tile"].to_numpy()):
        size = tile.stop - tile.start
        shingles = slice(*np.searchsorted(text_indices, [tile.start, tile.stop]))
        bits = np.frombuffer(b"".join(partner_bitmaps[tile]), np.uint8).reshape(
            size, -1
        )
        adjacency = np.unpackbits(bits, axis=1, count=size).view(bool) & test.linked(
            text_indices[shingles] - tile.start, shingle_ids[shingles]
        )
        adjacency = adjacency | adjacency.T
        roots[tile], link_counts[tile] = (
            nodes[tile][_label_components(adjacency)],
            adjacency @ copies[tile],
        )
    return pa.record_batch({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _unpack_signatures(test: JaccardTest, signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(
        -1, test.bands, test.band_size
    )
