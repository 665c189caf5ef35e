"""Approximate nearest neighbours by largest inner product, on pruned neighbour graphs.

Vectors get one more component that makes their lengths equal, so the largest
inner product is the smallest distance. They are dealt to shards of bounded
size. In each shard a directed graph grows batch by batch: a greedy beam
search proposes neighbours for the new vectors, and pruning drops a proposal
that lies closer to a kept neighbour than, times ``ALPHA``, to the vector
itself, so that edges point in diverse directions. Queries search every
shard in blocks and their best finds are merged. Scores are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import shared_table

SHARD_VECTORS = 10_000
QUERY_BLOCK = 500
DEGREE, BEAM, ALPHA = 32, 64, 1.2


def _distances(x: np.ndarray, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances from each point to its row of ids; infinite where an id is -1."""
    near = x[ids]
    out = np.einsum("bkd,bkd->bk", near, near) - 2 * np.einsum("bkd,bd->bk", near, points) + np.einsum("bd,bd->b", points, points)[:, None]
    return np.where(ids < 0, np.inf, np.maximum(out, 0))


def beam_search(x: np.ndarray, graph: np.ndarray, entries: np.ndarray, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the closest vectors that a greedy search finds for each point, nearest first."""
    rows = np.arange(len(points))
    seen = np.zeros((len(points), len(x) + 1), dtype=bool)
    ids = np.full((len(points), beam), -1)
    ids[:, : len(entries)] = entries[:beam]
    seen[:, entries] = True
    far = _distances(x, ids, points)
    open_ = ids >= 0
    while open_.any():
        nearest = np.where(open_, far, np.inf).argmin(axis=1)
        active = open_[rows, nearest]
        open_[rows, nearest] = False
        new = np.where(active[:, None], graph[ids[rows, nearest]], -1)
        new = np.where(seen[rows[:, None], new], -1, new)
        seen[rows[:, None], new] = True
        ids, far = np.hstack([ids, new]), np.hstack([far, _distances(x, new, points)])
        open_ = np.hstack([open_, new >= 0])
        best = np.argsort(far, axis=1, kind="stable")[:, :beam]
        ids, far, open_ = (np.take_along_axis(v, best, axis=1) for v in (ids, far, open_))
    return ids, far


def robust_prune(x: np.ndarray, points: np.ndarray, ids: np.ndarray, far: np.ndarray, degree: int, alpha: float = ALPHA) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each point out of its candidates, -1 where there are fewer."""
    near = x[ids]
    norms = np.einsum("bkd,bkd->bk", near, near)
    between = norms[:, :, None] + norms[:, None, :] - 2 * near @ near.transpose(0, 2, 1)
    left, rows = np.where(ids < 0, np.inf, far), np.arange(len(ids))
    out = np.full((len(ids), degree), -1)
    for k in range(degree):
        pick = left.argmin(axis=1)
        some = np.isfinite(left[rows, pick])
        if not some.any():
            break
        out[some, k] = ids[rows, pick][some]
        left[rows, pick] = np.inf
        left = np.where(alpha * alpha * between[rows, pick] <= far, np.inf, left)
    return out


def build_graph(x: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Neighbour lists of all vectors, with a last row of -1, and the ids where searches start."""
    graph = np.full((len(x) + 1, degree), -1)
    order = np.random.default_rng(5).permutation(len(x))
    entries = order[:8]
    done = 0
    while done < len(order):
        size = min(max(8, done // 2), 256)
        batch = order[done : done + size]
        ids, far = beam_search(x, graph, entries, x[batch], beam)
        if done < 2 * beam:
            ids = np.tile(order[: done + size], (len(batch), 1))
            far = _distances(x, ids, x[batch])
        own = ids == batch[:, None]
        graph[batch] = robust_prune(x, x[batch], np.where(own, -1, ids), np.where(own, np.inf, far), degree)
        back = pd.DataFrame({"to": graph[batch].ravel(), "from": np.repeat(batch, degree)}).query("to >= 0")
        back["place"] = back.groupby("to").cumcount()
        targets, at = np.unique(back["to"].to_numpy(), return_inverse=True)
        if len(targets):
            added = np.full((len(targets), int(back.place.max()) + 1), -1)
            added[at, back.place] = back["from"]
            ids = np.hstack([graph[targets], added])
            graph[targets] = robust_prune(x, x[targets], ids, _distances(x, ids, x[targets]), degree)
        done += size
    return graph, entries


def valid_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, vector): one row per id, without null, zero or non-finite vectors.

    Of different vectors under one id, the smallest in order stays. Vectors
    whose length differs from the most common one are left out.
    """
    vector = F.col("embedding").cast("array<double>")
    good = ~F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    kept = (
        rows.select("vec_id", vector.alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & good & F.exists("vector", lambda v: v != 0))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    kept = shared_table(kept, "vectors")
    size = kept.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return kept.where(F.size("vector") == (size.size if size else 0))


def nearest_neighbours(rows: DataFrame, every: int, k: int = 20) -> DataFrame:
    """The ``k`` best found partners of each vector whose id is divisible by ``every``.

    Returns query_id, rank, vec_id and score, the inner product in double
    precision. Ties go to the smaller vec_id. Equal vectors are one node of
    the graph that keeps the smallest k + 1 of their ids, which is all that
    an answer can use.
    """
    vectors = valid_vectors(rows)
    alike = Window.partitionBy("vector").orderBy("vec_id")
    nodes = shared_table(
        vectors.withColumn("place", F.row_number().over(alike))
        .where(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids")),
        "distinct-vectors",
    )
    squares = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)
    count, longest = nodes.agg(F.count("*"), F.coalesce(F.max(squares), F.lit(0.0))).first()
    shards = max(1, math.ceil(count / SHARD_VECTORS))

    def index(shard: tuple, part: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(part.vector.to_numpy())
        lifted = np.hstack([x, np.sqrt(np.maximum(0, longest - (x * x).sum(axis=1)))[:, None]]).astype(np.float32)
        graph, entries = build_graph(lifted)
        sizes = part.ids.map(len).to_numpy(dtype=np.int64)
        arrays = x, lifted, graph.astype(np.int32), entries.astype(np.int32), sizes, np.concatenate(part.ids.to_numpy())
        return pd.DataFrame({"shard": [shard[0]], **{f"a{i}": [np.ascontiguousarray(a).tobytes()] for i, a in enumerate(arrays)}})

    names = ", ".join(f"a{i} binary" for i in range(6))
    graphs = shared_table(
        nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
        .groupBy("shard")
        .applyInPandas(index, f"shard int, {names}"),
        "neighbour-graphs",
    )
    queries = vectors.where(F.col("vec_id") % every == 0)
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    asked = (
        queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list("vec_id").alias("query_ids"), F.flatten(F.collect_list("vector")).alias("points"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            q = np.asarray(row.points, dtype=np.float64).reshape(len(row.query_ids), -1)
            x = np.frombuffer(row.a0).reshape(-1, q.shape[1])
            lifted = np.frombuffer(row.a1, dtype=np.float32).reshape(len(x), -1)
            graph = np.frombuffer(row.a2, dtype=np.int32).reshape(len(x) + 1, -1)
            sizes, ids = np.frombuffer(row.a4, dtype=np.int64), np.frombuffer(row.a5, dtype=np.int64)
            starts = np.cumsum(sizes) - sizes
            points = np.hstack([q, np.zeros((len(q), 1))]).astype(np.float32)
            found, _ = beam_search(lifted, graph, np.frombuffer(row.a3, dtype=np.int32), points, 2 * BEAM)
            for query_id, point, near in zip(row.query_ids, q, found):
                near = near[near >= 0]
                scores = (x[near] * point).sum(axis=1)
                out = pd.DataFrame({"query_id": query_id, "vec_id": np.concatenate([ids[starts[n] : starts[n] + sizes[n]] for n in near]), "score": np.repeat(scores, sizes[near])})
                yield out[out.vec_id != query_id].sort_values(["score", "vec_id"], ascending=[False, True]).head(k)

    answers = (
        asked.join(graphs, "shard")
        .repartition(shards * blocks, "shard", "block")
        .mapInPandas(search, "query_id bigint, vec_id bigint, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
