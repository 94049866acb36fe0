"""Nearest neighbours by a block join of vectors held as small integers.

Candidates and queries are cut into blocks; each pair of blocks is one tile. In
a tile all distances come from products of 8-bit codes. The rounding error of
every vector is known, so each distance has a lower and an upper bound, and
only candidates whose lower bound reaches a query's k-th smallest upper bound
are measured in double precision. Heaps of k merge the tiles' results.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Rows of a candidate block and of a query block.
CANDIDATE_BLOCK, QUERY_BLOCK = 8192, 1024
#: Codes of up to this many dimensions are multiplied exactly in single precision.
EXACT_DIMENSIONS = 1024
#: Pairs measured in double precision at once.
PAIRS_AT_ONCE = 50_000


def _codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, the scale of each vector's codes and its rounding error."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None])
    return codes.astype(np.int8), scale, np.linalg.norm(vectors - codes * scale[:, None], axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of 8-bit codes: partial sums stay below 2**24."""
    total = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], EXACT_DIMENSIONS):
        part = slice(at, at + EXACT_DIMENSIONS)
        total += a[:, part].astype(np.float32) @ b[:, part].astype(np.float32).T
    return total


def tile_neighbors(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                   k: int) -> list[tuple[int, int, float]]:
    """The k nearest vectors to each query in a tile, as (query id, vector id, distance)."""
    q_codes, q_scale, q_error = _codes(queries)
    codes, scale, error = _codes(vectors)
    squares = lambda c, s: (c.astype(np.int64) ** 2).sum(axis=1) * s ** 2
    about = (squares(q_codes, q_scale)[:, None] + squares(codes, scale)
             - 2 * q_scale[:, None] * scale * _products(q_codes, codes))
    about = np.sqrt(np.maximum(about, 0))
    # Besides rounding to codes, leave room for that of the arithmetic itself.
    slack = q_error[:, None] + error + 1e-6 * (np.linalg.norm(queries, axis=1)[:, None]
                                               + np.linalg.norm(vectors, axis=1))
    own = query_ids[:, None] == ids
    upper = np.where(own, np.inf, about + slack)
    limit = np.partition(upper, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(queries), np.inf)
    of, near = np.nonzero(~own & (about - slack <= limit[:, None]))
    distance = np.empty(len(of))
    for at in range(0, len(of), PAIRS_AT_ONCE):
        part = slice(at, at + PAIRS_AT_ONCE)
        distance[part] = np.sqrt(((queries[of[part]] - vectors[near[part]]) ** 2).sum(axis=1))
    order = np.lexsort((ids[near], distance, of))
    of, near, distance = of[order], near[order], distance[order]
    first = np.arange(len(of)) - np.searchsorted(of, of) < k
    return list(zip(query_ids[of[first]].tolist(), ids[near[first]].tolist(), distance[first].tolist()))


def _unpacked(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block; of rows that share an id, the smallest vector stays."""
    vectors = np.stack(frame["vector"].to_numpy()).astype(np.float64)
    ids = frame["vec_id"].to_numpy()
    order = np.lexsort((*vectors.T[::-1], ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    first = np.append(True, ids[1:] != ids[:-1])
    return ids[first], vectors[first]


def _tile_join(k: int):
    def join(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if queries.empty or candidates.empty:
            return pd.DataFrame({n: pd.Series(dtype=t) for n, t in zip(names, ("int64", "int64", "float64"))})
        return pd.DataFrame(tile_neighbors(*_unpacked(queries), *_unpacked(candidates), k), columns=names)
    return join


def _heap_merge(k: int):
    """Keep the k nearest of each query over a partition that holds all of its rows, in any order."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, vector, score in zip(*(batch.column(c).to_pylist() for c in ("query_id", "vec_id", "score"))):
                heap = heaps.setdefault(query, [])
                # The heap's top is the farthest kept: largest distance, then largest id.
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (-score, -vector))
        rows = [(query, rank, -v, -s) for query, heap in heaps.items()
                for rank, (s, v) in enumerate(sorted(heap, reverse=True), 1)]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
                ["query_id", "rank", "vec_id", "score"])
    return merge


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest rows of `vectors` to each row of `queries` by Euclidean distance.

    Both have vec_id and embedding; usable vectors of different lengths raise a
    ValueError. Returns query_id,
    rank (from 1), vec_id and score, the distance in double precision; nearest
    first, ties to the smaller vec_id. A query is not its own neighbour. With
    fewer than k candidates all are returned.

    Rows without vec_id, and vectors that are null, empty, all zero or hold a
    null or a value that is not finite, take no part. Rows that repeat a vec_id
    count once, with the smallest of their vectors. Other columns are ignored.
    """
    def usable(frame: DataFrame) -> DataFrame:
        number = F.col("embedding").cast("array<double>")
        return frame.select(F.col("vec_id").cast("bigint").alias("vec_id"), number.alias("vector")).where(
            F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0)
            & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))

    queries, vectors = usable(queries), usable(vectors)
    size = F.size("vector")
    sizes = [frame.agg(F.count("*"), F.min(size), F.max(size)).first() for frame in (queries, vectors)]
    if len({length for _, *lengths in sizes for length in lengths if length is not None}) > 1:
        raise ValueError("all vectors must have one length")
    across, down = (max(1, -(-count // rows)) for (count, *_), rows in zip(sizes, (QUERY_BLOCK, CANDIDATE_BLOCK)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", block(across).alias("across"), every(down).alias("down"))
    right = vectors.select("*", every(across).alias("across"), block(down).alias("down"))
    tiles = left.groupBy("across", "down").cogroup(right.groupBy("across", "down")).applyInPandas(
        _tile_join(k), "query_id bigint, vec_id bigint, score double")
    return tiles.repartition("query_id").mapInArrow(
        _heap_merge(k), "query_id bigint, rank int, vec_id bigint, score double")
