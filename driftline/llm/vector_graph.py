"""Approximate nearest neighbours by largest inner product, on pruned graphs.

Vectors are dealt by hash into shards of about SHARD_ROWS, so one that occurs very
often is spread over all of them. Each shard gets a directed graph: every vector is
linked to neighbours that a greedy search met on its way,
thinned by relaxed distance pruning, which drops a candidate that lies much closer
to a neighbour already taken. Queries run a beam search in every shard; the best
hits are scored again in double precision and merged.

Searches start at several points that lie far apart: from one start, a dense group
of nearly equal vectors could fill the whole beam and hide all others.

Inner products turn into Euclidean distances by one more coordinate that brings all
vectors of a shard to the same norm.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.scratch import Scratch

SHARD_ROWS = 4000
#: Queries that one task searches in one shard.
QUERY_ROWS = 5000
DEGREE = 32
BUILD_BEAM = 48
SEARCH_BEAM = 96
RELAXATION = 1.2
STARTS = 32


def _squares(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def beam_search(points: np.ndarray, links: np.ndarray, starts: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The beam nearest points found for each query, nearest first, with distances.

    links[i] holds the neighbours of point i, filled up with -1; places without a
    point are -1 at an infinite distance. All queries advance together.
    """
    n, norms = len(queries), _squares(points)
    rows = np.arange(n)
    ids = np.full((n, beam), -1, dtype=np.int64)
    far = np.full((n, beam), np.inf, dtype=np.float32)
    done = np.ones((n, beam), dtype=bool)
    first = slice(0, len(starts))
    ids[:, first], done[:, first] = starts, False
    far[:, first] = norms[starts] - 2 * queries @ points[starts].T
    seen = np.zeros((n, len(points)), dtype=bool)
    seen[:, starts] = True
    while len(active := np.flatnonzero(~done.all(axis=1))):
        at = np.argmin(np.where(done[active], np.inf, far[active]), axis=1)
        node = ids[active, at]
        done[active, at] = True
        near = links[node]
        fresh = (near >= 0) & ~seen[active[:, None], near]
        seen[active[:, None], near] |= near >= 0
        gap = norms[near] - 2 * np.einsum("ijk,ik->ij", points[near], queries[active])
        gap[~fresh] = np.inf
        all_far = np.concatenate([far[active], gap], axis=1)
        all_ids = np.concatenate([ids[active], np.where(fresh, near, -1)], axis=1)
        all_done = np.concatenate([done[active], ~fresh], axis=1)
        keep = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        far[active], ids[active], done[active] = (np.take_along_axis(x, keep, axis=1) for x in (all_far, all_ids, all_done))
    order = np.argsort(far, axis=1, kind="stable")
    return ids[rows[:, None], order], far[rows[:, None], order]


def robust_prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int, relaxation: float) -> np.ndarray:
    """Up to degree diverse neighbours for each node from its candidates (-1: none).

    The nearest candidate left is taken, and those go that are closer to it, by the
    factor relaxation, than to the node.
    """
    own = points[nodes]
    spots = points[candidates]
    gap = np.square(spots - own[:, None]).sum(axis=2)
    order = np.argsort(candidates, axis=1, kind="stable")
    ranked = np.take_along_axis(candidates, order, axis=1)
    again = np.zeros_like(candidates, dtype=bool)
    np.put_along_axis(again, order[:, 1:], ranked[:, 1:] == ranked[:, :-1], axis=1)
    gap[(candidates < 0) | (candidates == nodes[:, None]) | again] = np.inf
    left = gap.copy()
    out = np.full((len(nodes), degree), -1, dtype=np.int64)
    rows, norms = np.arange(len(nodes)), np.square(spots).sum(axis=2)
    for place in range(degree):
        best = np.argmin(left, axis=1)
        open_ = np.isfinite(left[rows, best])
        if not open_.any():
            break
        out[open_, place] = candidates[rows, best][open_]
        chosen = spots[rows, best]
        between = norms + norms[rows, best][:, None] - 2 * np.einsum("ijk,ik->ij", spots, chosen)
        left[relaxation**2 * between <= gap] = np.inf
        left[rows, best] = np.inf
    return out


def far_apart(points: np.ndarray, count: int) -> np.ndarray:
    """The point nearest the centre, then each time the one farthest from all chosen."""
    gap = np.square(points - points.mean(axis=0)).sum(axis=1)
    chosen = [int(np.argmin(gap))]
    gap = np.full(len(points), np.inf)
    while len(chosen) < min(count, len(points)):
        gap = np.minimum(gap, np.square(points - points[chosen[-1]]).sum(axis=1))
        gap[chosen[-1]] = -1
        chosen.append(int(np.argmax(gap)))
    return np.array(chosen)


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM, relaxation: float = RELAXATION) -> tuple[np.ndarray, np.ndarray]:
    """Links of every point and the points where searches start.

    Points are added in groups that double the graph, each searched in what stands so
    far; a second pass over all points then renews their links.
    """
    n = len(points)
    starts = far_apart(points, STARTS)
    links = np.full((n, degree), -1, dtype=np.int64)
    order = np.random.default_rng(n).permutation(n)
    order = np.concatenate([starts, order[~np.isin(order, starts)]])
    groups, at = [starts], len(starts)
    while at < n:
        groups.append(order[at : at + min(at, 500)])
        at += len(groups[-1])
    groups += [order[i : i + 500] for i in range(0, n, 500)]
    for group in groups:
        found, _ = beam_search(points, links, starts, points[group], beam)
        found = np.concatenate([found, np.broadcast_to(starts, (len(group), len(starts)))], axis=1)
        links[group] = robust_prune(points, group, np.concatenate([found, links[group]], axis=1), degree, relaxation)
        _link_back(points, links, group, degree, relaxation)
    return links, starts


def _link_back(points: np.ndarray, links: np.ndarray, group: np.ndarray, degree: int, relaxation: float) -> None:
    """Link the new neighbours of a group back to it, pruning those with too many links."""
    source, target = np.repeat(group, degree), links[group].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
    for at in range(0, len(nodes), 500):
        part = slice(at, at + 500)
        width = min(int(counts[part].max()), 4 * degree)
        place = first[part, None] + np.arange(width)
        back = np.where(np.arange(width) < counts[part, None], source[np.minimum(place, len(source) - 1)], -1)
        links[nodes[part]] = robust_prune(points, nodes[part], np.concatenate([links[nodes[part]], back], axis=1), degree, relaxation)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _graph_rows(table: pa.Table) -> pa.Table:
    """One row that holds a shard: distinct vectors, their ids and links."""
    vectors, inverse = np.unique(_matrix(table.column("vector")), axis=0, return_inverse=True)
    inverse = inverse.ravel()
    ids = table.column("vec_id").to_numpy()
    order = np.lexsort([ids, inverse])
    norms = np.square(vectors).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))]).astype(np.float32)
    links, starts = build_graph(points)
    parts = starts, points, links.astype(np.int32), vectors, ids[order], np.searchsorted(inverse[order], np.arange(len(vectors) + 1))
    columns = [table.column("shard").slice(0, 1), *(pa.array([x.tobytes()], pa.binary()) for x in parts)]
    return pa.table(columns, names=["shard", "starts", "points", "links", "vectors", "ids", "bounds"])


_GRAPH = "shard bigint, starts binary, points binary, links binary, vectors binary, ids binary, bounds binary"


def _search(k: int, beam: int):
    def search(queries: pa.Table, graphs: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not queries.num_rows or not graphs.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names=names)
        wanted, query_ids = _matrix(queries.column("vector")), queries.column("query_id").to_numpy()
        shard = {name: graphs.column(name)[0].as_py() for name in graphs.column_names}
        bounds, ids = np.frombuffer(shard["bounds"], np.int64), np.frombuffer(shard["ids"], np.int64)
        n, starts = len(bounds) - 1, np.frombuffer(shard["starts"], np.int64)
        vectors = np.frombuffer(shard["vectors"], np.float64).reshape(n, -1)
        points = np.frombuffer(shard["points"], np.float32).reshape(n, -1)
        links = np.frombuffer(shard["links"], np.int32).reshape(n, -1).astype(np.int64)
        out: list[list] = [[], [], []]
        for at in range(0, len(wanted), 500):
            part = wanted[at : at + 500]
            padded = np.column_stack([part, np.zeros(len(part))]).astype(np.float32)
            found, _ = beam_search(points, links, starts, padded, max(beam, k, len(starts)))
            for query, number, near in zip(part, query_ids[at : at + 500], found):
                near = near[near >= 0]
                scores = (vectors[near] * query).sum(axis=1)  # the same for equal vectors, unlike a matrix product
                # of equal vectors, the k + 1 smallest ids are enough, one being the query itself
                members = [ids[bounds[i] : min(bounds[i + 1], bounds[i] + k + 1)] for i in near]
                hits = np.concatenate(members)
                scores = np.repeat(scores, [len(m) for m in members])
                hits, scores = hits[hits != number], scores[hits != number]
                best = np.lexsort([hits, -scores])[:k]
                for column, values in zip(out, (np.full(len(best), number), hits[best], scores[best])):
                    column.append(values)
        return pa.table([pa.array(np.concatenate(c)) for c in out], names=names)

    return search


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding", beam: int = SEARCH_BEAM
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k largest inner products found.

    Both tables hold integer ids and arrays of numbers of one length. A query never finds
    its own id; ties go to the smaller id. Vectors that are null, zero or not finite take
    no part. Every shard is indexed whole and searched for every query.
    """

    def clean(df: DataFrame) -> DataFrame:
        vector = F.col(embedding).cast("array<double>")
        return df.select(F.col(vec_id).cast("long").alias("vec_id"), vector.alias("vector")).where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))

    scratch = Scratch(vectors.sparkSession, "vector-graph")
    points, wanted = clean(vectors), scratch.save(clean(queries))
    shards = max(1, round(points.count() / SHARD_ROWS))
    blocks = max(1, round(wanted.count() / QUERY_ROWS))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    graphs = scratch.save(points.withColumn("shard", shard).groupBy("shard").applyInArrow(_graph_rows, _GRAPH))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    asked = wanted.select(F.col("vec_id").alias("query_id"), "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), every(shards).alias("shard"))
    held = graphs.select("*", every(blocks).alias("block"))
    hits = (
        asked.groupBy("shard", "block")
        .cogroup(held.groupBy("shard", "block"))
        .applyInArrow(_search(k, beam), "query_id bigint, vec_id bigint, score double")
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
