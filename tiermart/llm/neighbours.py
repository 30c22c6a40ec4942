"""Nearest neighbours by cosine over balanced posting lists.

The index is fitted on a bounded sample: the sample is halved at medians until each part
holds about as many vectors as the others, and the parts' means are the centroids. A graph
links centroids that are near each other, and a walk through it finds the centroids near a
vector. Every vector is posted to its nearest list and, if it lies near a boundary, to the next
ones too. A query reads every list whose distance is within a ratio of its nearest one's: the
walk goes on from every such list. The few nearest lists are searched first, and the others
only return vectors that are at least as near as the best of those.

Equal vectors are posted once, with the few smallest ids that can appear in a result, and lists
are read in blocks of bounded size, so neither copies nor a crowded region fill a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiermart.llm.storage import checkpointed

#: Vectors that the centroids are fitted on, at most.
SAMPLE = 65_536
#: Vectors of a list on average, and the greatest number of lists.
LIST_SIZE, MOST_LISTS = 128, 4096
#: Lists that a vector is posted to at most, and how much farther than the nearest they may be.
COPIES, COPY_RATIO = 4, 1.15
#: How much farther than its nearest list the lists may be that a query reads. Of the five nearest
#: among random directions in 64 dimensions, the hardest case, this finds 98 % in 20,000
#: vectors, 96 % in 300,000 and 98 % in 600,000.
SEARCH_RATIO = 1.25
#: Links of a centroid, and centroids that a walk keeps in view.
LINKS, VIEW = 24, 96
#: Lists that a query searches before the others.
FIRST_LISTS = 16
BLOCK = 1024


class CentroidGraph(NamedTuple):
    """Unit centroids, and for each the places of its nearest ones."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> CentroidGraph:
        """Halve the sample (unit rows) until there are `lists` parts of nearly equal size."""
        draw, parts = np.random.Generator(np.random.PCG64(5)), [sample]
        while len(parts) < lists:
            halves = []
            for part in parts:
                side = part[draw.integers(len(part), size=2)]
                for _ in range(5):
                    near = part @ (side[0] - side[1]) > (side[0] @ side[0] - side[1] @ side[1]) / 2
                    if near.all() or not near.any():
                        break
                    side = np.stack([part[near].mean(axis=0), part[~near].mean(axis=0)])
                order = np.argsort(part @ (side[0] - side[1]), kind="stable")
                halves += [part[order[: len(order) // 2]], part[order[len(order) // 2 :]]]
            parts = halves
        means = np.stack([p.mean(axis=0) for p in parts])
        centroids = means / np.maximum(1e-12, np.linalg.norm(means, axis=1, keepdims=True))
        near = np.argsort(-(centroids @ centroids.T), axis=1, kind="stable")[:, 1 : LINKS + 1]
        # A few far links keep every part of the graph within reach.
        far = draw.integers(len(parts), size=(len(parts), 4))
        return cls(centroids, np.concatenate([near, far], axis=1))

    def walk(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Centroids near each unit vector, nearest first, and their distances.

        The walk always goes on from the nearest centroid in view that it has not left yet.
        """
        n, count = len(vectors), len(self.centroids)
        view = min(VIEW, count)
        rows = np.arange(n)
        seen = np.zeros((n, count), bool)
        entries = np.linspace(0, count - 1, min(8, count)).astype(int)
        places = np.full((n, view), -1)
        distances = np.full((n, view), np.inf)
        places[:, : len(entries)] = entries
        distances[:, : len(entries)] = self._distance(vectors, np.broadcast_to(entries, (n, len(entries))))
        seen[:, entries] = True
        left = places < 0
        while True:
            open_ = np.where(left, np.inf, distances)
            step = open_.argmin(axis=1)
            active = rows[np.isfinite(open_[rows, step])]
            if not len(active):
                break
            left[active, step[active]] = True
            links = self.links[places[active, step[active]]]
            links = np.sort(links, axis=1)
            new = ~seen[active[:, None], links]
            new[:, 1:] &= links[:, 1:] != links[:, :-1]
            seen[active[:, None], links] = True
            found = np.where(new, self._distance(vectors[active], links), np.inf)
            all_distances = np.concatenate([distances[active], found], axis=1)
            order = np.argsort(all_distances, axis=1, kind="stable")[:, :view]
            distances[active] = np.take_along_axis(all_distances, order, axis=1)
            places[active] = np.take_along_axis(np.concatenate([places[active], links], axis=1), order, axis=1)
            left[active] = np.take_along_axis(np.concatenate([left[active], ~new], axis=1), order, axis=1)
        order = np.argsort(distances, axis=1, kind="stable")
        return np.take_along_axis(places, order, axis=1), np.take_along_axis(distances, order, axis=1)

    def within(self, vectors: np.ndarray, ratio: float) -> np.ndarray:
        """Distances of each unit vector to the centroids within the ratio of its nearest one's; others are infinite.

        The search starts where a walk ends and goes on from every centroid within the ratio,
        along the links in both directions.
        """
        n, count = len(vectors), len(self.centroids)
        rows = np.arange(n)[:, None]
        ends = np.concatenate([np.stack([np.repeat(np.arange(count), self.links.shape[1]), self.links.ravel()], 1), np.stack([self.links.ravel(), np.repeat(np.arange(count), self.links.shape[1])], 1)])
        ends = np.unique(ends, axis=0)
        first = np.searchsorted(ends[:, 0], np.arange(count + 1))
        distances, left = np.full((n, count), np.inf), np.zeros((n, count), bool)
        places, found = self.walk(vectors)
        known = places >= 0
        distances[np.broadcast_to(rows, places.shape)[known], places[known]] = found[known]
        while True:
            reached = distances <= ratio * distances.min(axis=1, keepdims=True) + 1e-9
            row, place = np.nonzero(reached & ~left)
            if not len(row):
                return np.where(reached, distances, np.inf)
            left[row, place] = True
            links = first[place + 1] - first[place]
            of = np.repeat(np.arange(len(row)), links)
            to = ends[first[place][of] + np.arange(len(of)) - np.repeat(np.cumsum(links) - links, links), 1]
            new = np.zeros((n, count), bool)
            new[row[of], to] = True
            row, place = np.nonzero(new & np.isinf(distances))
            distances[row, place] = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("nd,nd->n", vectors[row], self.centroids[place])))

    def _distance(self, vectors: np.ndarray, places: np.ndarray) -> np.ndarray:
        cosine = np.einsum("nd,nkd->nk", vectors, self.centroids[places])
        return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _posting(graph, ratio: float, most: int):
    """Adds the lists of each vector: the nearest, and of the next ones up to `most` those within the ratio of its distance."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                places, distances = graph.value.walk(_unit(_matrix(batch.column("vector"))))
                near = distances[:, :most] <= ratio * distances.min(axis=1, keepdims=True) + 1e-9
                row, rank = np.nonzero(near & np.isfinite(distances[:, :most]))
                own = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(places[row, rank]), *own.columns], names=["list", *own.schema.names])

    return post


def _reading(graph, ratio: float):
    """Adds all lists that a query reads, and whether each is among its FIRST_LISTS nearest."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 50):
                batch = whole.slice(at, 50)
                distances = graph.value.within(_unit(_matrix(batch.column("vector"))), ratio)
                row, place = np.nonzero(np.isfinite(distances))
                rank = distances.argsort(axis=1, kind="stable").argsort(axis=1, kind="stable")[row, place]
                own = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(rank < FIRST_LISTS), *own.columns], names=["list", "first", *own.schema.names])

    return read


def _search(most: int):
    """The best vectors of one block of a list for one block of queries, none below a query's floor."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asked, held = (batch.column(c).slice(i, 1).flatten() for c in ("queries", "members"))
                queries, members = _matrix(asked.field("vector")), _matrix(held.field("vector"))
                floor, ids = asked.field("floor").to_numpy(), held.field("ids")
                least = pa.compute.list_element(ids, 0).to_numpy(zero_copy_only=False)
                rough = _unit(queries) @ _unit(members).T
                at = max(0, rough.shape[1] - most)
                enough = np.maximum(np.partition(rough, at, axis=1)[:, at], floor)
                # The exact score decides, and the smallest id between equals.
                row, member = np.nonzero(rough >= enough[:, None] - 1e-9)
                score = cosines(queries[row], members[member])
                order = np.lexsort((least[member], -score, row))
                row, member, score = row[order], member[order], score[order]
                best = (np.arange(len(row)) - np.searchsorted(row, row) < most) & (score >= floor[row])
                yield pa.RecordBatch.from_arrays(
                    [asked.field("query").take(pa.array(row[best])), ids.take(pa.array(member[best])), pa.array(score[best])],
                    names=["query", "ids", "score"],
                )

    return search


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows in double precision."""
    return (left * right).sum(axis=1) / (np.sqrt((left * left).sum(axis=1)) * np.sqrt((right * right).sum(axis=1)))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite part, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The `k` nearest other rows of `vectors` (vec_id, embedding) for the rows that `queries` selects.

    Columns: query_id, rank (from 1), vec_id and score, the cosine in double precision; of
    equal scores the smaller vec_id comes first. Vectors that are null, zero or hold a null or
    non-finite part take no part, and neither do those of another length than most have. A row
    finds its copies but not itself. With k or fewer other rows, all of them are found.
    Repeated ids are told apart only by their vectors. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", queries.alias("asked"), F.col("embedding").cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("vector") == (length["length"] if length else 0))
    # Adding 0.0 turns a negative zero into a positive one.
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + 0.0))
    rows = rows.withColumn("key", F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")))
    first = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    few = rows.withColumn("n", first).where(F.col("n") <= k + 1)
    distinct = checkpointed(few.groupBy("key").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("vec_id")).alias("ids")))
    total = distinct.count()
    lists = 1
    while lists < MOST_LISTS and lists * LIST_SIZE < total:
        lists *= 2
    sample = distinct.orderBy("key").limit(SAMPLE).select("vector").toArrow().column("vector").combine_chunks()
    if total == 0:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    graph = spark.sparkContext.broadcast(CentroidGraph.fit(_unit(_matrix(sample)), lists))

    own = F.pmod(F.xxhash64("key"), "blocks")
    posted = checkpointed(distinct.select("ids", "vector", "key").mapInArrow(_posting(graph, COPY_RATIO, COPIES), "list long, ids array<long>, vector array<double>, key struct<a: long, b: long>"))
    sizes = posted.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = posted.join(sizes, "list").groupBy("list", own.alias("block")).agg(F.collect_list(F.struct("ids", "vector")).alias("members"))

    asking = rows.where("asked").select("key", "vec_id")
    texts = distinct.join(asking.select("key").distinct(), "key").select(F.col("key").alias("query"), "vector")
    sent = texts.mapInArrow(_reading(graph, SEARCH_RATIO), "list long, first boolean, query struct<a: long, b: long>, vector array<double>")
    sent = checkpointed(sent)
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0])

    def found(asked: DataFrame) -> DataFrame:
        asked_sizes = asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        part = F.pmod(F.xxhash64("query"), "blocks").alias("part")
        dealt = asked.join(asked_sizes, "list").groupBy("list", part).agg(F.collect_list(F.struct("query", "vector", "floor")).alias("queries"))
        pairs = dealt.join(members, "list").select("queries", "members")
        return pairs.mapInArrow(_search(k + 1), "query struct<a: long, b: long>, ids array<long>, score double")

    def few_of(rows: DataFrame) -> DataFrame:
        # A vector in several lists is found several times.
        return rows.distinct().withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)

    near = checkpointed(few_of(found(sent.where("first").withColumn("floor", F.lit(-2.0)))))
    floors = near.where(F.col("n") == k + 1).select("query", F.col("score").alias("reached"))
    others = sent.where("not first").join(floors, "query", "left").withColumn("floor", F.coalesce("reached", F.lit(-2.0)))
    few = few_of(near.drop("n").union(found(others)))
    by_query = few.groupBy(F.col("query").alias("key")).agg(F.collect_list(F.struct("score", "ids")).alias("found"))
    pairs = asking.join(by_query, "key").select(F.col("vec_id").alias("query_id"), F.explode("found").alias("f"))
    pairs = pairs.select("query_id", F.col("f.score").alias("score"), F.explode("f.ids").alias("vec_id")).where(~F.col("vec_id").eqNullSafe(F.col("query_id")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
