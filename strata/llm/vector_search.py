"""Approximate nearest neighbours from balanced posting lists.

Vectors are kept in posting lists around centroids that a bounded sample is
split into evenly. A vector near the border between lists is stored in each of
them, so a search rarely needs a list only for its border. Centroids stay in
memory as a graph of near ones, which storing walks. A search reads every list
whose centroid is not much farther than the nearest. How much farther is
measured: the exact neighbours of some queries show how far their lists are.
The reach covers the neediest of these queries, because a share of all their
neighbours can be held while the few queries in sparse regions find almost none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.session import run_folder
from strata.sources.tables import read_source

# Vectors that the centroids are made from, at most, and how many of all vectors
# there should be to a list. There are never more lists than half the sample.
SAMPLE_VECTORS = 16_000
VECTORS_PER_LIST = 400
# Distance from a vector relative to its nearest centroid up to which it is
# stored in further lists (at most MOST_COPIES).
STORE_RATIO = 1.01
MOST_COPIES = 4
# Queries whose exact neighbours must all lie in the lists that a search reads.
MEASURED_QUERIES = 256
# Centroid graph: links of each centroid, and candidates that a walk keeps.
LINKS = 16
BEAM = 8 * MOST_COPIES
# Rows of one group of lists that meet in one task.
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 2_000
# Distances that a task computes at once.
DISTANCES_AT_ONCE = 2_000_000


def balanced_centroids(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Means of ``n_lists`` parts of nearly equal size, by splitting in two again and again."""
    random = np.random.default_rng(11)
    parts, centroids = [(np.arange(len(sample)), n_lists)], []
    while parts:
        rows, lists = parts.pop()
        points = sample[rows]
        if lists == 1 or len(rows) < 2:
            centroids.append(points.mean(0))
            continue
        left = lists // 2
        cut = min(max(1, len(rows) * left // lists), len(rows) - 1)
        first, second = points[random.choice(len(rows), 2, replace=False)]
        for _ in range(6):
            # Sorted by which of the two centres is nearer, and cut at the wanted size.
            order = np.argsort(points @ (second - first), kind="stable")
            first, second = points[order[:cut]].mean(0), points[order[cut:]].mean(0)
        parts += [(rows[order[:cut]], left), (rows[order[cut:]], lists - left)]
    return np.array(centroids, np.float32)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squares = ((points ** 2).sum(1)[:, None] + (centroids ** 2).sum(1)[None]
               - 2 * points @ centroids.T)
    return np.sqrt(np.maximum(squares, 0))


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids with links from each to its nearest, and a few to start from."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @staticmethod
    def build(centroids: np.ndarray) -> CentroidGraph:
        n = len(centroids)
        near = [np.argsort(_distances(centroids[i:i + 512], centroids), axis=1,
                           kind="stable")[:, 1:LINKS + 1] for i in range(0, n, 512)]
        links = np.concatenate(near) if n > 1 else np.zeros((1, 1), np.int64)
        # A link to a far centroid keeps every part of the graph within reach.
        links = np.hstack([links, ((np.arange(n) * 7919 + n // 2) % n)[:, None]])
        return CentroidGraph(centroids, links, np.unique(np.linspace(0, n - 1, 32).astype(int)))

    def nearest(self, points: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Centroids near each point, nearest first, and their distances (inf if none)."""
        rows = np.arange(len(points))[:, None]
        beam = min(beam, len(self.centroids))
        seen = np.zeros((len(points), len(self.centroids)), bool)
        seen[:, self.entries] = True
        found = np.repeat(self.entries[None], len(points), axis=0)
        distances = _distances(points, self.centroids[self.entries])
        walked = np.zeros(found.shape, bool)
        while True:
            order = np.argsort(distances, axis=1, kind="stable")[:, :beam]
            found, distances, walked = found[rows, order], distances[rows, order], walked[rows, order]
            waiting = ~walked & np.isfinite(distances)
            if not waiting.any():
                return found, distances
            # Every point walks on from its nearest candidates not yet left behind.
            step = np.argsort(~waiting, axis=1, kind="stable")[:, :4]
            walked[rows, step] = True
            reached = self.links[found[rows, step]].reshape(len(points), -1)
            reached.sort(axis=1)
            fresh = ~seen[rows, reached]
            fresh[:, 1:] &= reached[:, 1:] != reached[:, :-1]
            fresh &= waiting.any(axis=1)[:, None]
            gaps = np.full(reached.shape, np.inf)
            i, j = np.nonzero(fresh)
            gaps[i, j] = np.sqrt(((points[i] - self.centroids[reached[i, j]]) ** 2).sum(1))
            seen[i, reached[i, j]] = True
            found = np.hstack([found, reached])
            distances = np.hstack([distances, gaps])
            walked = np.hstack([walked, np.zeros(reached.shape, bool)])

    def lists_to_store(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) pairs: the nearest list and others just as near beyond a border."""
        found, distances = self.nearest(points)
        found, distances = found[:, :MOST_COPIES], distances[:, :MOST_COPIES]
        rows, at = np.nonzero(distances <= STORE_RATIO * distances[:, :1])
        return rows, found[rows, at]

    def detours(self, points: np.ndarray) -> np.ndarray:
        """How much farther than its nearest centroid each centroid is from each point."""
        distances = _distances(points, self.centroids.astype(np.float64))
        return distances - distances.min(axis=1, keepdims=True)

    @property
    def lists_together(self) -> int:
        """Neighbouring lists that are searched as a group. A query is copied once for
        each group, so its copies grow with the root of the number of lists."""
        return math.ceil(math.sqrt(len(self.centroids)) / 4)


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids and vectors, without null or zero vectors and those with null or non-finite parts."""
    vector = F.col("vector")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                           F.col(vector_column).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & vector.isNotNull() & ~bad
                   & F.exists(vector, lambda x: x != 0)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def build_graph(usable: DataFrame, sample_vectors: int = SAMPLE_VECTORS,
                vectors_per_list: int = VECTORS_PER_LIST) -> CentroidGraph | None:
    """Centroids of a sample of at most ``sample_vectors``, chosen by a hash of the
    ids; None without vectors."""
    sample = (usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_vectors)
              .select("vector").toArrow()["vector"].combine_chunks())
    if not len(sample):
        return None
    points = _matrix(sample).astype(np.float32)
    lists = min(-(-usable.count() // vectors_per_list), -(-len(points) // 2))
    return CentroidGraph.build(balanced_centroids(points, lists))


def _placed(graph: CentroidGraph):
    """Each vector once for every list it is stored in."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                part = batch.slice(start, 2_000)
                rows, lists = graph.lists_to_store(_matrix(part.column("vector")).astype(np.float32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((lists // graph.lists_together).astype(np.int32)),
                     pa.array(lists.astype(np.int32)), *part.take(pa.array(rows)).columns],
                    ["lists", "list", "vec_id", "vector"])
    return place


def _asked(graph: CentroidGraph, detour: float):
    """Each query once for every group of lists, with those of the group it reads."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows, lists = np.nonzero(graph.detours(_matrix(part.column("vector"))) <= detour)
                groups = lists // graph.lists_together
                starts = np.flatnonzero(np.append(True, (np.diff(rows) != 0) | (np.diff(groups) != 0)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(groups[starts].astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(np.append(starts, len(lists)), pa.int32()),
                                              pa.array(lists, pa.int32())),
                     *part.take(pa.array(rows[starts])).columns],
                    ["lists", "reads", "vec_id", "vector"])
    return ask


def detour_for_recall(graph: CentroidGraph, lists: DataFrame, queries: DataFrame, k: int) -> float:
    """How much farther than the nearest centroid a list may be for a search to read it.

    Compares at most ``MEASURED_QUERIES`` queries, chosen by a hash of their
    ids, with all stored vectors. Lists within the result hold all of the ``k``
    exact neighbours of each of these queries.
    """
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED_QUERIES).toArrow()
    if not sample.num_rows:
        return 0.0
    query_ids, points = sample["vec_id"].to_numpy(), _matrix(sample["vector"].combine_chunks())
    detours = graph.detours(points)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = np.full((len(points), 1), np.inf)
        for batch in batches:
            if not batch.num_rows:
                continue
            members = pa.Table.from_batches([batch]).sort_by("vec_id")
            ids, first, owner = np.unique(members["vec_id"].to_numpy(), return_index=True,
                                          return_inverse=True)
            distances = _distances(points, _matrix(members["vector"].combine_chunks()))
            nearest = np.minimum.reduceat(distances, first, axis=1)
            # Of the lists that hold an id's nearest row, the one that is read first.
            extra = np.where(distances <= nearest[:, owner], detours[:, members["list"].to_numpy()],
                             np.inf)
            extra = np.minimum.reduceat(extra, first, axis=1)
            nearest[query_ids[:, None] == ids] = np.inf
            at = np.argpartition(nearest, min(k, len(ids)) - 1, axis=1)[:, :k]
            found = np.take_along_axis(nearest, at, axis=1)
            if len(ids) >= k:
                limit = np.minimum(limit, found.max(axis=1, keepdims=True))
            rows, columns = np.nonzero((found <= limit) & np.isfinite(found))
            at = at[rows, columns]
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[rows]), pa.array(ids[at]), pa.array(found[rows, columns]),
                 pa.array(extra[rows, at])], ["query_id", "vec_id", "score", "detour"])

    order = Window.partitionBy("query_id").orderBy("best.score", "vec_id")
    needed = (lists.select("list", "vec_id", "vector")
              .mapInArrow(near, "query_id long, vec_id long, score double, detour double")
              .groupBy("query_id", "vec_id").agg(F.min(F.struct("score", "detour")).alias("best"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
              .select("best.detour").toArrow()["detour"].to_numpy())
    # Equal distances can differ by rounding.
    rounding = 1e-6 * float(np.abs(graph.centroids).max())
    return rounding + (float(needed.max()) if len(needed) else 0)


def _nearest_rows(point: np.ndarray, rows: np.ndarray, ids: np.ndarray, points: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact distances of the ``k`` nearest of ``rows``, which are sorted by id."""
    distances = np.sqrt(((points[rows] - point) ** 2).sum(1))
    # Rows that repeat an id count once, with the nearest of them.
    ids = ids[rows]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    ids, distances = ids[first], np.minimum.reduceat(distances, first)
    near = np.lexsort((ids, distances))[:k]
    return ids[near], distances[near]


def _nearest_in_block(k: int):
    def search(queries: pa.Table, members: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and members.num_rows:
            members = members.sort_by("vec_id")
            ids, points = members["vec_id"].to_numpy(), _matrix(members["vector"].combine_chunks())
            lists, list_of = np.unique(members["list"].to_numpy(), return_inverse=True)
            first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            squares = (points ** 2).sum(1)
            step = max(1, DISTANCES_AT_ONCE // len(ids))
            for start in range(0, queries.num_rows, step):
                part = queries.slice(start, step)
                query_ids, asked = part["vec_id"].to_numpy(), _matrix(part["vector"].combine_chunks())
                read = np.array([np.isin(lists, reads) for reads in part["reads"].to_pylist()])
                own = (asked ** 2).sum(1)[:, None]
                gaps = own + squares - 2 * asked @ points.T
                gaps[~read[:, list_of] | (query_ids[:, None] == ids)] = np.inf
                # These squares are rounded: all rows that may be among the nearest are measured exactly.
                last = min(k, len(first)) - 1
                limit = np.partition(np.minimum.reduceat(gaps, first, axis=1), last, axis=1)[:, last:last + 1]
                near = np.isfinite(gaps) & (gaps <= limit + 1e-12 * (own + squares.max()))
                for query_id, point, rows in zip(query_ids, asked, near):
                    rows = np.flatnonzero(rows)
                    if len(rows):
                        vec_ids, distances = _nearest_rows(point, rows, ids, points, k)
                        found["query_id"].append(np.full(len(vec_ids), query_id))
                        found["vec_id"].append(vec_ids)
                        found["score"].append(distances)
        return pa.table({name: pa.array(np.concatenate(parts) if parts else [],
                                        pa.float64() if name == "score" else pa.int64())
                         for name, parts in found.items()})
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``vectors`` that the index finds for each query:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance.

    Nearest first, ties by smaller id; a query never finds its own id. Vectors
    that are null, zero or have null or non-finite parts take no part, nor do
    rows without an id. All vectors must have one length. Rows that repeat an
    id count as one vector. Other columns are ignored.
    """
    folder = run_folder(vectors.sparkSession, "vector_search")
    usable = _usable(vectors, id_column, vector_column)
    graph = build_graph(usable)
    if graph is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    lists = stored(usable.mapInArrow(_placed(graph), "lists int, list int, vec_id long, "
                                     "vector array<double>"), folder, "lists")
    wanted = _usable(queries, id_column, vector_column).dropDuplicates(["vec_id"])
    detour = detour_for_recall(graph, lists, wanted, k)
    asked = stored(wanted.mapInArrow(_asked(graph, detour), "lists int, reads array<int>, "
                                     "vec_id long, vector array<double>"), folder, "queries")

    # A long group, or one that many queries read, is cut into blocks for several tasks.
    def blocks(rows: DataFrame, name: str, size: int) -> DataFrame:
        return rows.groupBy("lists").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    cuts = stored(blocks(lists, "v_blocks", BLOCK_VECTORS)
                  .join(blocks(asked, "q_blocks", BLOCK_QUERIES), "lists"), folder, "cuts")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        numbers = F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)
        return (rows.join(F.broadcast(cuts), "lists")      # at most SAMPLE_VECTORS / 2 rows
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), f"{own}_blocks").cast("int"))
                .withColumn(other, F.explode(numbers))
                .select("v", "q", *rows.columns))

    found = (dealt(asked, "q", "v").groupBy("lists", "v", "q")
             .cogroup(dealt(lists, "v", "q").groupBy("lists", "v", "q"))
             .applyInArrow(_nearest_in_block(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten near vectors for each embedding whose id is divisible by 100."""
    embeddings = read_source(spark, source_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"), k=10)
