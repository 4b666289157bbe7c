"""Approximate nearest neighbour search by inner product, with one vantage-point tree per shard.

Vectors are hash-partitioned by id, so duplicate vectors are spread out and don't cause skew. The trees are stored
as a table. A search partitions its queries into blocks, and each task searches one tree for one block and emits
only the top k results per query. Nothing is broadcast, and memory use depends only on the shard and block sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_set,
    desc,
    expr,
    pmod,
    row_number,
    size,
    xxhash64,
)

from tideweir.llm.frames import column, repartition_for_parallelism, checkpoint_step
from tideweir.llm.vantage_tree import TreeSearch, VantagePointTree, build_tree

# Special pruning factors; larger values prune more of each tree.
BRUTE_FORCE_PRUNING = 0.0
EXACT_PRUNING = 1.0

# Query block size, in vector components plus result values. Each tree is shuffled once per block, and each block
# once per tree, so shuffle volume is lowest when the two are about the same size.
MAX_BLOCK_ELEMENTS = 1 << 22

# Number of queries per tree search batch within a block.
_QUERIES_AT_ONCE = 4096

_TREE_SCHEMA = "shard int, position int, id bigint, vector array<double>, copy_no int, vantage int, radius double"
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "pruning": pa.float64(),
        "query_id": pa.int64(),
        "id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vantage-point tree index over the valid vectors of a table with integer ids.

    Both indexed rows and queries are skipped if the id is null, or the vector is null, empty, all zeros,
    or has a null or non-finite component. Rows are deduplicated by id, keeping the smallest vector.
    Vectors of different lengths are zero-padded for comparison. Other columns are ignored, and an
    empty table or query set gives no results.
    """

    trees: DataFrame
    n_shards: int
    leaf_size: int
    id_col: str
    vector_col: str

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        shard_numbers: int = 1 << 21,
        leaf_size: int = 128,
    ) -> VectorIndex:
        """Index every valid row, in shards of about ``shard_numbers`` vector components."""
        if leaf_size < 1:
            raise ValueError("a leaf holds at least one vector")

        def build_shard(shard: pa.Table) -> pa.Table:
            tree = build_tree(
                shard["id"].to_numpy(),
                _to_matrix(shard, _get_max_dimension(shard)),
                leaf_size,
            )
            offsets = np.arange(
                0, tree.vectors.size + 1, tree.vectors.shape[1], dtype=np.int32
            )
            return pa.table(
                {
                    "shard": shard["shard"],
                    "position": np.arange(len(shard), dtype=np.int32),
                    "id": tree.ids,
                    "vector": pa.ListArray.from_arrays(offsets, tree.vectors.ravel()),
                    "copy_no": tree.copy_no,
                    "vantage": tree.vantage,
                    "radius": tree.radius,
                }
            )

        vectors, n_shards = _dealt(
            _select_valid_vectors(df, id_col, vector_col), "shard", shard_numbers
        )
        trees = (
            repartition_for_parallelism(vectors, "shard")
            .groupBy("shard")
            .applyInArrow(build_shard, _TREE_SCHEMA)
        )
        return cls(checkpoint_step(trees), n_shards, leaf_size, id_col, vector_col)

    def search(
        self,
        queries: DataFrame,
        k: int,
        pruning: float = EXACT_PRUNING,
        block_numbers: int = MAX_BLOCK_ELEMENTS,
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours: ``query_id``, 1-based ``rank``, id and inner product ``score``.

        A query's own id is excluded, ties are broken by the smaller id, and all candidates are returned if there
        are fewer than ``k``. The result is exact when ``pruning`` is 1.
        """
        valid_queries = _select_valid_vectors(queries, self.id_col, self.vector_col)
        neighbours = self._search(valid_queries, k, [pruning], block_numbers)
        return neighbours.select(
            "query_id", "rank", col("id").alias(self.id_col), "score"
        )

    def recall(
        self,
        queries: DataFrame,
        k: int,
        factors: Sequence[float],
        max_queries: int = 256,
    ) -> dict[float, float]:
        """Measure each pruning factor's recall against brute-force search on a sample of the queries."""
        sample = (
            _select_valid_vectors(queries, self.id_col, self.vector_col)
            .orderBy(xxhash64("id"), "id")
            .limit(max_queries)
        )
        neighbours = self._search(
            sample, k, sorted({BRUTE_FORCE_PRUNING, *factors}), MAX_BLOCK_ELEMENTS
        )
        factors_by_pair = neighbours.groupBy("query_id", "id").agg(
            collect_set("pruning").alias("factors")
        )
        recall_exprs = [
            avg(array_contains("factors", float(factor)).cast("double"))
            for factor in factors
        ]
        recalls = (
            factors_by_pair.where(array_contains("factors", BRUTE_FORCE_PRUNING))
            .agg(*recall_exprs)
            .first()
        )
        return {
            factor: 1.0 if recall is None else recall
            for factor, recall in zip(factors, recalls)
        }

    def pruning_for(
        self,
        queries: DataFrame,
        k: int,
        min_recall: float,
        factors: Sequence[float] = (1.5, 2, 3, 4, 6, 8, 12),
    ) -> float:
        """Return the largest of ``factors`` whose measured :meth:`recall` meets ``min_recall``, or ``EXACT_PRUNING``."""
        recalls = self.recall(queries, k, factors)
        return max(
            [
                EXACT_PRUNING,
                *(factor for factor, recall in recalls.items() if recall >= min_recall),
            ]
        )

    def _search(
        self, queries: DataFrame, k: int, factors: Sequence[float], block_numbers: int
    ) -> DataFrame:
        if k < 1 or min(factors) < 0:
            raise ValueError(
                "k must be positive, and a pruning factor can't be negative"
            )
        leaf_size = self.leaf_size

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not (len(shard) and len(block)):
                return _SEARCH_RESULT_SCHEMA.empty_table()
            shard, dim = shard.sort_by("position"), max(
                _get_max_dimension(shard), _get_max_dimension(block)
            )
            ids, *node_arrays = (
                shard[name].to_numpy()
                for name in ("id", "copy_no", "vantage", "radius")
            )
            tree = VantagePointTree(ids, _to_matrix(shard, dim), *node_arrays)
            query_vectors = _to_matrix(block, dim)
            query_ids, tables = block["id"].to_numpy(), []
            for factor, start in product(
                factors, range(0, len(block), _QUERIES_AT_ONCE)
            ):
                batch = slice(start, start + _QUERIES_AT_ONCE)
                results = TreeSearch(
                    tree, leaf_size, query_ids[batch], query_vectors[batch], k, factor
                ).run()
                tables.append(
                    pa.table(
                        [np.full(len(results[0]), float(factor)), *results],
                        schema=_SEARCH_RESULT_SCHEMA,
                    )
                )
            return pa.concat_tables(tables)

        blocks, n_blocks = _dealt(
            queries,
            "block",
            block_numbers,
            extra_per_row=len(factors) * k * len(_SEARCH_RESULT_SCHEMA),
        )
        sides = (
            self.trees.withColumn(
                "block", expr(f"explode(sequence(0, {n_blocks - 1}))")
            ),
            blocks.withColumn(
                "shard", expr(f"explode(sequence(0, {self.n_shards - 1}))")
            ),
        )
        shards, blocks = (
            repartition_for_parallelism(side, "shard", "block").groupBy(
                "shard", "block"
            )
            for side in sides
        )
        output_schema = "pruning double, query_id bigint, id bigint, score double"
        rank_window = Window.partitionBy("pruning", "query_id").orderBy(
            desc("score"), "id"
        )
        candidates = shards.cogroup(blocks).applyInArrow(search_shard, output_schema)
        return candidates.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= k
        )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        column(id_col).cast("bigint").alias("id"),
        column(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    valid_vectors = vectors.where(
        f"id IS NOT NULL AND exists(vector, x -> x != 0) AND {is_finite}"
    )
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _dealt(
    vectors: DataFrame,
    partition_col: str,
    elements_per_partition: int,
    extra_per_row: int = 0,
) -> tuple[DataFrame, int]:
    """Assign each vector a partition by hashing its id. Return the DataFrame and the number of partitions."""
    vectors = checkpoint_step(vectors)
    n_partitions = (
        vectors.agg(F.sum(size("vector") + extra_per_row)).first()[0] or 0
    ) // elements_per_partition + 1
    return (
        vectors.withColumn(
            partition_col, pmod(xxhash64("id"), n_partitions).cast("int")
        ),
        n_partitions,
    )


def _get_max_dimension(table: pa.Table) -> int:
    return pc.max(pc.list_value_length(table["vector"])).as_py()


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    matrix = np.zeros((len(table), dim))
    has_value = (
        np.arange(dim) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(table["vector"]).to_numpy()
    return matrix
