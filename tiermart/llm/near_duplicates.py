"""Near-duplicate documents: MinHash signatures joined by coordinate.

Texts are lower-cased (A to Z) and cut into words; a document's set holds its distinct
runs of `SHINGLE` words. Documents with equal sets form one class, and only classes are
compared. Each class has a signature of `COORDINATES` minima and is posted under its
(coordinate, value) pairs:

- A pair of classes must share at least `MATCHES` coordinates. Values that no other class
  has are skipped, and of the rest only the rarest are posted: two classes that share
  `MATCHES` coordinates still meet in at least one of these lists.
- In each list the members are compared with one of them, the hub: the one whose values most
  other classes hold. Copies differ from their original less than from each other, and the
  original is the hub of their lists, so a group of n copies costs about n comparisons.
- Members of a list that are then still in different components are compared with each
  other in blocks, so no link is lost when the hub resembles only some of them. Here a long
  signature of a few bits for each coordinate rules out the texts that are merely related.

Every link is confirmed on the full sets. Two sets at similarity 0.75 share fewer than
`MATCHES` of the coordinates with a probability of about 3 in 100,000, and too few of the
long signature with about the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.llm.components import components
from tiermart.llm.storage import checkpointed
from tiermart.llm.text import BASE, LOWER, mix, sequence_names, slices, span_names, text_bytes, words

SHINGLE = 5
COORDINATES = 32
MATCHES = 14
#: Coordinates of the long signature, four bits each, and how many of them must agree.
LONG, LONG_MATCHES = 512, 353
#: A link needs 100 * shared >= PERCENT * union.
PERCENT = 75
#: Members of a posting list that one block compares with as many others.
BLOCK = 1024

_random = np.random.Generator(np.random.PCG64(11))
FLIPS = _random.integers(0, 2**64, LONG, dtype=np.uint64)
FACTORS = _random.integers(0, 2**64, LONG, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted names of each text's distinct shingles; a shorter text is one shingle."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    spans = words(data, offsets)
    names = span_names(data, spans.start, spans.end)
    runs = sequence_names(names, SHINGLE)
    first = np.searchsorted(spans.row, np.arange(len(column) + 1))
    return [
        np.unique(runs[a : b - SHINGLE + 1]) if b - a >= SHINGLE else sequence_names(names[a:b], b - a) if b > a else runs[:0]
        for a, b in zip(first[:-1], first[1:], strict=True)
    ]


def signatures(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The least values of the set under each order: in full for the first ones, and four bits of all."""
    least = np.full(LONG, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 512):
        part = shingles[at : at + 512, None]
        np.minimum(least, ((part ^ FLIPS) * FACTORS).min(axis=0), out=least)
    named = mix(least + np.arange(LONG, dtype=np.uint64) * BASE)
    bits = (named & np.uint64(15)).astype(np.uint8)
    return named[:COORDINATES].view(np.int64), (bits[::2] << 4 | bits[1::2]).tobytes()


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        signed = [signatures(s) if len(s) else (None, None) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([short for short, _ in signed], pa.list_(pa.int64())),
                pa.array([long for _, long in signed], pa.binary()),
            ],
            names=["doc_id", "text_key", "n_shingles", "class", "signature", "long"],
        )


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices([batch], "text_a", 1 << 20):
            left, right = shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b"))
            shared = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(left, right, strict=True)]
            linked = [100 * s >= PERCENT * (len(a) + len(b) - s) for s, a, b in zip(shared, left, right, strict=True)]
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _confirm(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose full sets are similar enough."""
    keys = classes.select("class", "text_key")
    needed = pairs.select(F.col("a").alias("class")).union(pairs.select(F.col("b").alias("class"))).distinct()
    # Copies are combined before the shuffle, so a text that very many rows repeat fills no task.
    single = texts.groupBy("text_key").agg(F.first("text").alias("text"))
    found = checkpointed(single.join(keys.join(needed, "class"), "text_key").select("class", "text"))
    return (
        pairs.join(found.select(F.col("class").alias("a"), F.col("text").alias("text_a")), "a")
        .join(found.select(F.col("class").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInArrow(_confirmed, "a binary, b binary")
    )


def _posted(classes: DataFrame) -> DataFrame:
    """(value, class, held_by): the posting lists that two similar classes cannot both miss.

    `held_by` counts the classes that hold one of the class's values, once for each value.
    """
    values = classes.select("class", F.explode("signature").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("held")).where("held > 1")
    by_class = values.join(shared, "value").groupBy("class").agg(F.sort_array(F.collect_list(F.struct("held", "value"))).alias("values"))
    rarest = F.slice("values", 1, F.size("values") - (MATCHES - 1))
    held_by = F.aggregate("values", F.lit(0).cast("long"), lambda total, value: total + value.held)
    return by_class.where(F.size("values") >= MATCHES).select("class", held_by.alias("held_by"), F.explode(rarest).alias("post")).select("post.value", "class", "held_by")


def _matches(a: str, b: str) -> F.Column:
    equal = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(equal, F.lit(0), lambda total, x: total + x)


def _across(lists: pa.Table) -> pa.Table:
    """Pairs of one block whose labels differ and whose signatures match often enough."""
    home = lists.filter(lists.column("home"))
    other = lists.filter(pa.compute.invert(lists.column("home")))
    found: list[tuple[bytes, bytes]] = []
    if len(home) and len(other):
        sides = [np.stack(t.column("signature").to_pylist()).astype(np.int64) for t in (home, other)]
        labels = [np.array(t.column("label").to_pylist(), object) for t in (home, other)]
        names = [t.column("class").to_pylist() for t in (home, other)]
        count = np.zeros((len(home), len(other)), np.int16)
        for i in range(COORDINATES):
            count += sides[0][:, i, None] == sides[1][None, :, i]
        bits = [np.frombuffer(b"".join(t.column("long").to_pylist()), np.uint8).reshape(len(t), -1) for t in (home, other)]
        met = [[set(values) for values in t.column("lists").to_pylist()] for t in (home, other)]
        value = lists.column("value")[0].as_py()
        for i, row in enumerate(count >= MATCHES):
            near = np.flatnonzero(row & (labels[1] != labels[0][i]))
            differing = bits[1][near] ^ bits[0][i]
            agreeing = ((differing & 15) == 0).sum(axis=1) + (differing < 16).sum(axis=1)
            # Two classes may meet in several lists; the first one names the pair.
            found += [(names[0][i], names[1][j]) for j in near[agreeing >= LONG_MATCHES] if min(met[0][i] & met[1][j]) == value]
    return pa.table({"a": pa.array([min(p) for p in found], pa.binary()), "b": pa.array([max(p) for p in found], pa.binary())})


def _left_over(posts: DataFrame, classes: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of classes that share a list but not yet a component, compared in blocks.

    In each list the members outside its largest component meet all others. Both sides are
    dealt into blocks of about `BLOCK` members, so no task holds a whole list.
    """
    named = posts.join(labels.withColumnRenamed("node", "class"), "class", "left").withColumn("label", F.coalesce("label", "class"))
    sizes = named.groupBy("value", "label").agg(F.count("*").alias("n"))
    lists = sizes.groupBy("value").agg(F.max(F.struct("n", "label")).alias("most"), F.sum("n").alias("all")).where("all > most.n")
    rest = F.col("all") - F.col("most.n")
    blocks, others = F.ceil(F.col("all") / BLOCK).cast("int"), F.ceil(rest / BLOCK).cast("int")
    placed = (
        named.join(lists, "value")
        .join(classes.select("class", "signature", "long"), "class")
        .join(posts.groupBy("class").agg(F.collect_list("value").alias("lists")), "class")
        .select("*", blocks.alias("blocks"), others.alias("others"), (F.col("label") != F.col("most.label")).alias("apart"))
    )
    own = F.pmod(F.xxhash64("class"), "blocks").cast("int")
    home = placed.select("value", "class", "label", "signature", "long", "lists", F.lit(True).alias("home"), own.alias("i"), F.explode(F.sequence(F.lit(0), F.col("others") - 1)).alias("j"))
    own = F.pmod(F.xxhash64("class"), "others").cast("int")
    apart = placed.where("apart").select("value", "class", "label", "signature", "long", "lists", F.lit(False).alias("home"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"), own.alias("j"))
    return home.union(apart).groupBy("value", "i", "j").applyInArrow(_across, "a binary, b binary").distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, n_shingles, component_id, kept and text_key.

    `component_id` is the smallest doc_id that a chain of links reaches, the row's own
    included; `kept` marks the rows with that id. Null, empty and blank texts have an
    empty set: they are linked with nothing and kept. Repeated rows and repeated ids stay
    rows of their own; a null id is a component of its own unless it is linked to another.
    `text_key` is the row's xxhash64(text). Other columns are not looked at.
    """
    return _labelled(documents).drop("label")


def _labelled(documents: DataFrame) -> DataFrame:
    """The columns of `near_duplicates`, and `label`: the component's own name, null without words."""
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = checkpointed(texts.mapInArrow(_signed, "doc_id long, text_key long, n_shingles long, class binary, signature array<long>, long binary"))
    classes = checkpointed(
        signed.where("class is not null")
        .groupBy("class")
        .agg(F.min("doc_id").alias("least"), F.min("text_key").alias("text_key"), F.first("signature").alias("signature"), F.first("long").alias("long"))
    )
    posts = checkpointed(_posted(classes))
    hubs = posts.groupBy("value").agg(F.max(F.struct("held_by", "class"))["class"].alias("b"))
    met = posts.join(hubs, "value").where("class != b").select(F.col("class").alias("a"), "b").distinct()
    sides = classes.select("class", "signature")
    counted = (
        met.join(sides.toDF("a", "signature_a"), "a")
        .join(sides.toDF("b", "signature_b"), "b")
        .where(_matches("signature_a", "signature_b") >= MATCHES)
        .select("a", "b")
    )
    links = checkpointed(_confirm(checkpointed(counted), classes, texts))
    labels = components(links)
    rest = checkpointed(_left_over(posts, classes, labels))
    if not rest.isEmpty():
        more = checkpointed(_confirm(rest, classes, texts))
        labels = components(links.union(more))
    named = classes.select("class", "least").join(labels.withColumnRenamed("node", "class"), "class", "left")
    label = F.coalesce("label", "class")
    smallest = named.groupBy(label.alias("label")).agg(F.min("least").alias("component_id"))
    component = named.select("class", label.alias("label")).join(smallest, "label").select("class", "label", "component_id")
    out = signed.select("doc_id", "n_shingles", "class", "text_key").join(component, "class", "left")
    out = out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key", "label")
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key", "label")


def one_of_each(documents: DataFrame) -> DataFrame:
    """The rows of `documents` (doc_id, text) that stand for their component, one for each.

    That is the row with the smallest id; one without an id only stands for a component
    that has none. Unrelated texts all stay, even if they share an id or have none. Rows without
    words are components of their own and stay, but a row that repeats another's id and text goes.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("row")
    wordless = F.when(F.col("label").isNull(), F.struct("doc_id", "text_key"))
    found = _labelled(documents).groupBy("label", wordless.alias("wordless")).agg(first)
    chosen = found.select(F.col("row.doc_id").alias("__kept_id"), F.col("row.text_key").alias("__kept_key"))
    keyed = documents.withColumn("__key", F.xxhash64("text"))
    joined = keyed.join(chosen, F.col("doc_id").eqNullSafe(F.col("__kept_id")) & (F.col("__key") == F.col("__kept_key")))
    return joined.dropDuplicates(["__kept_id", "__kept_key"]).select(*documents.columns)
