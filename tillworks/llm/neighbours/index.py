"""A sharded vector index stored as a table.

A small routing tree, fitted on a sample, partitions the vector space into cells. Each cell is salted across as many
shards as its actual row count requires, so even a heavily duplicated vector cannot produce an oversized shard. Each
shard is one row that holds its own tree. A query first searches a primary shard in its own cell, and the distance
found there is used to prune other cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    when,
    xxhash64,
)

from tillworks.llm.batches import counts_to_offsets, find_key_runs
from tillworks.llm.examples import prefilter_by_hash
from tillworks.llm.neighbours.trees import Shard, VantagePointTree
from tillworks.llm.tables import materialize_to_storage

QUERY_BATCH_SIZE = 2048

_SHARD_SCHEMA = "shard long, ids array<long>, points array<double>, vantages array<double>, radii array<double>"


@dataclass(frozen=True)
class VectorIndex:
    """A sharded nearest-neighbour index.

    ``router`` maps a vector to a cell, whose shard ids run from ``first_shards[cell]`` up to the next cell's first id.
    """

    shards: DataFrame
    router: VantagePointTree
    first_shards: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_rows: int = 16_384,
        leaf_rows: int = 64,
        sample_rows: int = 20_000,
    ) -> VectorIndex:
        """Index every valid row of a DataFrame of ``vec_id`` and ``embedding``, without deduplicating.

        A row is invalid if its id or vector is null, or if the vector is zero, has a null or non-finite component or
        is not of the most common length. Only the router is fitted on a sample, of at most ``sample_rows`` vectors.
        """
        valid_df = _filter_valid_vectors(vectors)
        length_counts_df = valid_df.groupBy(size("embedding").alias("length")).count()
        dimensions, row_count = length_counts_df.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        valid_df = valid_df.where(size("embedding") == dimensions)
        num_cells = math.ceil(2 * row_count / shard_rows)
        sample_hash = xxhash64("vec_id")
        limit = min(sample_rows, 64 * num_cells)
        sample = (
            prefilter_by_hash(valid_df, sample_hash, limit)
            .orderBy(sample_hash, "embedding")
            .limit(limit)
            .toArrow()
        )
        router = VantagePointTree.build(
            _to_matrix(sample["embedding"].combine_chunks(), dimensions), num_cells
        )[0]

        @arrow_udf("long")
        def assign_cells(embeddings: pa.Array) -> pa.Array:
            return pa.array(router.home_leaves(_to_matrix(embeddings, dimensions)))

        shard_counts = np.ones(len(router.radii) + 1, np.int64)
        for cell, cell_rows in (
            valid_df.groupBy(assign_cells("embedding")).count().collect()
        ):
            shard_counts[cell] = math.ceil(cell_rows / shard_rows)
        first_shards = counts_to_offsets(shard_counts)

        def add_shard_column(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "shard",
                    pa.array(_assign_primary_shards(router, first_shards, batch)),
                )

        assigned_df = materialize_to_storage(
            _with_surrogate_keys(valid_df).mapInArrow(
                add_shard_column,
                _with_surrogate_keys(valid_df).schema.toDDL() + ", shard long",
            ),
            "vectors",
        )
        shards_df = assigned_df.groupBy("shard").applyInArrow(
            lambda table: _build_shard_row(table, dimensions, leaf_rows), _SHARD_SCHEMA
        )
        return cls(materialize_to_storage(shards_df, "shards"), router, first_shards)

    def search(self, queries: DataFrame, k: int = 10, factor: float = 1.5) -> DataFrame:
        """Find the ``k`` nearest neighbours of each valid row of ``vec_id`` and ``embedding``, excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and a double-precision ``distance``; ties go to the
        smaller id. Duplicate queries each get their own results. With a ``factor`` of 1 the search is exact; a larger
        one prunes more, and each distance is then at most ``factor`` times the true distance at that rank.
        """
        if k < 1 or factor < 1:
            raise ValueError("k and the factor must be at least 1")
        valid_df = _filter_valid_vectors(queries).where(
            size("embedding") == self.router.vantages.shape[1]
        )
        keyed_df = materialize_to_storage(_with_surrogate_keys(valid_df), "queries")
        primary_hits_df = materialize_to_storage(
            self._visit(
                keyed_df.withColumn("reach", lit(math.inf)), k, factor, at_home=True
            ),
            "first-hits",
        )

        radii_df = primary_hits_df.groupBy("key").agg(
            when(count("*") == k, F.max("distance")).alias("reach")
        )
        bounded_df = keyed_df.join(radii_df, "key", "left").withColumn(
            "reach", coalesce("reach", lit(math.inf))
        )
        hits_df = primary_hits_df.union(
            self._visit(bounded_df, k, factor, at_home=False)
        )
        ranked_df = hits_df.withColumn(
            "rank",
            row_number().over(Window.partitionBy("key").orderBy("distance", "vec_id")),
        )
        return ranked_df.where(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "distance"
        )

    def _visit(
        self, queries: DataFrame, k: int, factor: float, at_home: bool
    ) -> DataFrame:
        """Search each query's primary shard if ``at_home``, otherwise the other shards within its search radius."""
        route = partial(_route_queries, self.router, self.first_shards, factor, at_home)
        routed_df = queries.mapInArrow(
            lambda batches: route(batches), queries.schema.toDDL() + ", shard long"
        )
        num_partitions = min(
            int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            int(self.first_shards[-1]),
        )
        combined_df = self.shards.unionByName(routed_df, allowMissingColumns=True)
        # A shard row has a null key, so it sorts before its queries.
        combined_df = combined_df.repartitionById(
            num_partitions, col("shard").cast("int")
        ).sortWithinPartitions("shard", "key")
        schema = "key long, query_id long, vec_id long, distance double"
        return combined_df.mapInArrow(
            lambda batches: _search_shards(batches, k, factor), schema
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors.where(is_valid).select(col("vec_id").cast("long"), "embedding")


def _with_surrogate_keys(df: DataFrame) -> DataFrame:
    """Add a unique ``key`` to each row. Keys depend on row order, so materialize them before shuffling by them."""
    return df.withColumn("key", monotonically_increasing_id())


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def _assign_primary_shards(
    router: VantagePointTree, first_shards: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    cells = router.home_leaves(_to_matrix(batch["embedding"], router.vantages.shape[1]))
    salts = (pd.util.hash_array(batch["key"].to_numpy()) >> np.uint64(1)).astype(
        np.int64
    )
    return first_shards[cells] + salts % np.diff(first_shards)[cells]


def _build_shard_row(table: pa.Table, dimensions: int, leaf_rows: int) -> pa.Table:
    table = table.sort_by([("vec_id", "ascending"), ("key", "ascending")])
    points = _to_matrix(table["embedding"].combine_chunks(), dimensions)
    tree, order = VantagePointTree.build(points, len(points) // leaf_rows)
    arrays = {
        "ids": table["vec_id"].to_numpy()[order],
        "points": points[order],
        "vantages": tree.vantages,
        "radii": tree.radii,
    }
    return pa.table(
        {
            "shard": table["shard"][:1],
            **{name: [values.ravel()] for name, values in arrays.items()},
        }
    )


def _route_queries(
    router: VantagePointTree,
    first_shards: np.ndarray,
    factor: float,
    at_home: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        primary_shards = _assign_primary_shards(router, first_shards, batch)
        if at_home:
            yield batch.append_column("shard", pa.array(primary_shards))
            continue
        queries = _to_matrix(batch["embedding"], router.vantages.shape[1])
        for cell, query_indices in router.leaves_within(
            queries, batch["reach"].to_numpy(), factor
        ):
            for shard_id in range(*first_shards[cell : cell + 2]):
                shard_queries = batch.take(
                    query_indices[primary_shards[query_indices] != shard_id]
                )
                yield shard_queries.append_column(
                    "shard", pa.array(np.full(len(shard_queries), shard_id))
                )


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int, factor: float
) -> Iterator[pa.RecordBatch]:
    shard_id = shard = None
    for batch in batches:
        for rows in (batch[run] for run in find_key_runs(batch["shard"].to_numpy())):
            if rows["ids"][0].is_valid:
                ids, points, vantages, radii = (
                    rows[name][0].values.to_numpy()
                    for name in ("ids", "points", "vantages", "radii")
                )
                points = points.reshape(len(ids), -1)
                shard = Shard(
                    VantagePointTree(vantages.reshape(-1, points.shape[1]), radii),
                    ids,
                    points,
                )
                shard_id, rows = rows["shard"][0], rows[1:]
            for query_batch in (
                rows[start : start + QUERY_BATCH_SIZE]
                for start in range(0, len(rows), QUERY_BATCH_SIZE)
            ):
                if query_batch["shard"][0] == shard_id:
                    keys, query_ids, search_radii = (
                        query_batch[name].to_numpy()
                        for name in ("key", "vec_id", "reach")
                    )
                    ids, distances = shard.search(
                        query_ids,
                        _to_matrix(query_batch["embedding"], shard.points.shape[1]),
                        search_radii,
                        k,
                        factor,
                    )
                    hits = np.nonzero(distances >= 0)
                    yield pa.record_batch(
                        {
                            "key": keys[hits[0]],
                            "query_id": query_ids[hits[0]],
                            "vec_id": ids[hits],
                            "distance": distances[hits],
                        }
                    )
