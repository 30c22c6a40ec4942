"""The lists that a query reads."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tiermart.llm.neighbours import SEARCH_RATIO, VIEW, CentroidGraph, _reading, nearest


def test_a_query_reads_every_list_within_the_ratio():
    vectors = np.random.Generator(np.random.PCG64(4)).normal(size=(8192, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = CentroidGraph.fit(vectors, 512)
    batch = pa.RecordBatch.from_arrays([pa.array(range(60)), pa.array(vectors[:60].tolist())], names=["query", "vector"])
    posted = pa.Table.from_batches(_reading(SimpleNamespace(value=graph), SEARCH_RATIO)(iter([batch])))
    distances = np.linalg.norm(vectors[:60, None] - graph.centroids[None], axis=2)
    near = distances <= SEARCH_RATIO * distances.min(axis=1, keepdims=True)
    assert near.sum(axis=1).max() > VIEW
    assert set(zip(posted["query"].to_pylist(), posted["list"].to_pylist(), strict=True)) == set(zip(*(x.tolist() for x in np.nonzero(near)), strict=True))


def test_of_equally_near_vectors_the_smallest_ids_are_found(spark):
    # One direction at lengths that are powers of two, so all cosines are equal to the last bit.
    rows = [(i, [float(2 ** (i * 7 % 30)), 0.0, 0.0]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted((r.query_id, r.rank, r.vec_id) for r in nearest(table, F.col("vec_id") % 50 == 0).collect())
    assert found == [(q, n, v) for q, ids in ((0, [1, 2, 3, 4, 5]), (50, [0, 1, 2, 3, 4])) for n, v in enumerate(ids, 1)]
