"""Documents whose word n-grams overlap: a similarity join with adaptive prefixes.

A document's set holds its distinct runs of five words. Sets are sorted by how many documents
hold each run, the rarest first. If two sets of sizes n and m are similar enough, they share
at least c runs, so the first n - c + k runs of the one and the first m - c + k of the other
share at least k, for every k. Each document picks the k that it expects to be cheapest: a
longer prefix costs more comparisons of runs, but fewer pairs share that many of them and have
to be verified. A pair is verified if it shares as many prefix runs as the smaller k asks for,
and if what follows the prefixes could still make the two similar enough.

- Texts are dealt into bundles. A bundle asks how many documents hold each of its runs, and
  is told of those that others hold too. Four bytes name a run within its block; runs that
  share a name are only sorted as if they were more frequent, which loses no pair.
- A document with too many runs of its own resembles no other. Of the rest, those with equal
  sets form one class, and classes meet in the posting lists of their shortest prefixes.
- In each list the members are compared with its hub, the one with the most common runs. So
  a group of n copies costs about n comparisons. Members that are then still in different
  components are compared with each other in blocks, so no link is lost.

Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.llm.components import components
from tiermart.llm.near_duplicates import shingle_sets
from tiermart.llm.storage import checkpointed
from tiermart.llm.text import slices
from tiermart.operators.skew import find_hot_keys, salted_join

#: A link needs 100 * shared >= PERCENT * union.
PERCENT = 80
#: Bytes of text in a bundle, and of the texts whose runs one block counts, on average.
BUNDLE, BLOCK = 8 << 20, 24 << 20
#: Comparing two full sets of this many runs costs as much as reading one posting.
VERIFIED = 16
#: Members of a posting list that one task compares with as many others.
MEMBERS = 1024

ASKED = "bundle long, block long, once binary, often binary, counts binary"
CLASSES = "class binary, n long, shortest long, common double, prefix binary, runs binary"


def _named(sets: list[np.ndarray], blocks: int) -> np.ndarray:
    """The block of every run in its high half and the run's short name in the low half."""
    runs = np.concatenate([np.zeros(0, np.uint64), *sets])
    return runs % np.uint64(blocks) << np.uint64(32) | runs >> np.uint64(32)


def _sets(bundle: pa.Table) -> list[np.ndarray]:
    return [s for part in slices(bundle.to_batches(), "text") for s in shingle_sets(part.column("text"))]


def _questions(blocks: int):
    """The distinct runs of a bundle for each block that has any: those of one document, and others with their counts."""

    def ask(bundle: pa.Table) -> pa.Table:
        names, counts = np.unique(_named(_sets(bundle), blocks), return_counts=True)
        block = (names >> np.uint64(32)).astype(np.int64)
        short, alone = names.astype(np.uint32), counts == 1
        kinds, first = np.unique(block, return_index=True)
        parts = [slice(a, b) for a, b in zip(first, [*first[1:], len(names)], strict=True)]
        return pa.table(
            {
                "bundle": pa.array([bundle.column("bundle")[0].as_py()] * len(kinds), pa.int64()),
                "block": pa.array(kinds),
                "once": pa.array([short[p][alone[p]].tobytes() for p in parts], pa.binary()),
                "often": pa.array([short[p][~alone[p]].tobytes() for p in parts], pa.binary()),
                "counts": pa.array([counts[p][~alone[p]].astype(np.uint32).tobytes() for p in parts], pa.binary()),
            }
        )

    return ask


def _shared(asked: pa.Table) -> pa.Table:
    """For each bundle, its runs in this block that at least two documents hold, and how many do."""
    once, often, counts = ([np.frombuffer(x, np.uint32) for x in asked.column(c).to_pylist()] for c in ("once", "often", "counts"))
    everything = np.concatenate([*once, *often])
    weights = np.concatenate([np.ones(sum(map(len, once)), np.uint32), *counts])
    kinds, place = np.unique(everything, return_inverse=True)
    total = np.bincount(place, weights, len(kinds)).astype(np.uint32)
    kinds, total = kinds[total > 1], total[total > 1]
    names, documents = [], []
    for pair in zip(once, often, strict=True):
        own = np.sort(np.concatenate(pair))
        known = np.searchsorted(kinds, own)
        known[known == len(kinds)] = 0
        held = kinds[known] == own if len(kinds) else np.zeros(len(own), bool)
        names.append(own[held].tobytes())
        documents.append(total[known[held]].tobytes())
    return pa.table([asked.column("bundle"), asked.column("block"), pa.array(names, pa.binary()), pa.array(documents, pa.binary())], names=["bundle", "block", "names", "documents"])


def least_shared(n: int) -> int:
    """The fewest runs that a set of `n` shares with a similar one."""
    return -(-PERCENT * n // 100)


def sort_keys(runs: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """A number for every run that sorts runs by how many documents hold them (in steps of 2 %), then by name."""
    steps = np.floor(32 * np.log2(np.maximum(documents, 1))).astype(np.uint64)
    return steps << np.uint64(54) | runs >> np.uint64(10)


def prefix_length(n: int, documents: np.ndarray) -> int:
    """How many shared runs a document should ask for, given how many documents hold each of its runs in order.

    With k runs asked for, the prefix meets S(k) other documents, and at most S(k) / k of them
    share k runs and have to be verified.
    """
    shortest = n - least_shared(n) + 1
    met = np.cumsum(documents - 1)[shortest - 1 :]
    k = np.arange(1, len(met) + 1)
    return int(k[np.argmin(met * (1 + n / VERIFIED / k))])


def _class_rows(runs: np.ndarray, documents: np.ndarray) -> dict | None:
    """What a set needs to meet others; None if too many of its runs are its own."""
    n = len(runs)
    if (documents > 1).sum() < least_shared(n) or not n:
        return None
    keys = sort_keys(runs, documents)
    order = np.argsort(keys)
    asked = prefix_length(n, documents[order].astype(np.int64))
    first = order[: n - least_shared(n) + asked]
    prefix = keys[first][documents[first] > 1]
    return {"n": n, "shortest": len(prefix) - asked + 1, "common": float(documents.mean()), "prefix": prefix.tobytes(), "runs": runs.tobytes()}


def _digested(blocks: int):
    """One row for every document: its set's size and name, and what it needs to meet others if it may resemble any."""

    def digest(bundle: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(bundle):
            return DIGESTED.empty_table()
        sets = _sets(bundle)
        answers = answers.sort_by("block")
        found = [np.frombuffer(x, np.uint32) for x in answers.column("names").to_pylist()]
        known = np.concatenate([np.zeros(0, np.uint64), *(f | np.uint64(b) << np.uint64(32) for f, b in zip(found, answers.column("block").to_pylist(), strict=True))])
        held = np.frombuffer(b"".join(answers.column("documents").to_pylist()), np.uint32)
        names = _named(sets, blocks)
        place = np.minimum(np.searchsorted(known, names), max(0, len(known) - 1))
        documents = np.where(known[place] == names, held[place], 1) if len(known) else np.ones(len(names), np.uint32)
        rows, at, met = [], 0, set()
        for doc_id, runs in zip((i for part in slices(bundle.to_batches(), "text") for i in part.column("doc_id").to_pylist()), sets, strict=True):
            name = blake2b(runs.tobytes(), digest_size=16).digest() if len(runs) else None
            row = {"doc_id": doc_id, "n_shingles": len(runs), "class": name}
            if name not in met:
                row |= _class_rows(runs, documents[at : at + len(runs)]) or {}
                met.add(name)
            rows.append(row)
            at += len(runs)
        return pa.Table.from_pylist(rows, DIGESTED)

    return digest


DIGESTED = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "class": pa.binary(),
        "n": pa.int64(),
        "shortest": pa.int64(),
        "common": pa.float64(),
        "prefix": pa.binary(),
        "runs": pa.binary(),
    }
)


def _as_runs(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in column.to_pylist()]


def _common(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def _asked(prefix: np.ndarray, shortest: int) -> int:
    return len(prefix) - shortest + 1


def _alone(n: int, prefix: np.ndarray, shortest: int) -> int:
    """The runs before the prefix, which no other document holds."""
    return n - least_shared(n) + _asked(prefix, shortest) - len(prefix)


def _may_link(shared, n, read, m, read_m):
    """Whether sets of n and m runs can still be similar, if `shared` of the first ones read of each are."""
    most = shared + np.minimum(n - read, m - read_m)
    return (100 + PERCENT) * most >= PERCENT * (n + m)


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that share as many prefix runs as the less demanding side asks for and may be similar."""
    for batch in batches:
        (n_a, short_a), (n_b, short_b) = (([batch.column(f"{c}_{s}").to_pylist() for c in ("n", "shortest")]) for s in "ab")
        keep = []
        for n, m, i, j, a, b in zip(n_a, n_b, short_a, short_b, _as_runs(batch.column("prefix_a")), _as_runs(batch.column("prefix_b")), strict=True):
            shared = _common(a, b)
            read, read_m = _alone(n, a, i) + np.searchsorted(a, b[-1], "right"), _alone(m, b, j) + np.searchsorted(b, a[-1], "right")
            keep.append(bool(shared >= min(_asked(a, i), _asked(b, j)) and _may_link(shared, n, read, m, read_m)))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(_as_runs(batch.column("runs_a")), _as_runs(batch.column("runs_b")), strict=True):
            shared = _common(a, b)
            keep.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _with_sides(pairs: DataFrame, classes: DataFrame, *columns: str) -> DataFrame:
    """The written pairs (a, b) with these columns of both classes; a class in very many pairs is spread over tasks."""
    joined = pairs
    for side in "ba":
        sides = classes.select(F.col("class").alias("of"), *(F.col(c).alias(f"{c}_{side}") for c in columns))
        joined = salted_join(joined, sides, [side], ["of"], "inner", find_hot_keys(pairs, [side]), salt_by=["a", "b"]).drop("of")
    return joined


def _verified(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    return checkpointed(_with_sides(pairs, classes, "runs").mapInArrow(_linked, "a binary, b binary"))


class _Members:
    """One side of a block: the members of a posting list with their prefixes."""

    def __init__(self, rows: pa.Table):
        self.names, self.labels, shortest, n = (rows.column(c).to_pylist() for c in ("class", "label", "shortest", "n"))
        self.prefixes, self.shortest, self.n = _as_runs(rows.column("prefix")), shortest, np.array(n)
        self.asked = np.array([_asked(p, s) for p, s in zip(self.prefixes, shortest, strict=True)])
        self.alone = np.array([_alone(m, p, s) for m, p, s in zip(n, self.prefixes, shortest, strict=True)])


def _across(members: pa.Table) -> pa.Table:
    """Pairs of one block whose components differ, that share enough prefix runs and may be similar."""
    home, other = (_Members(members.filter(pa.compute.equal(members.column("home"), side))) for side in (True, False))
    found: list[tuple[bytes, bytes]] = []
    if home.names and other.names:
        run, labels = members.column("run")[0].as_py(), np.array(home.labels, object)
        every, owner = np.concatenate(home.prefixes), np.repeat(np.arange(len(home.names)), list(map(len, home.prefixes)))
        order = np.argsort(every, kind="stable")
        every, owner = every[order], owner[order]
        last = np.array([p[-1] for p in home.prefixes])
        for i, prefix in enumerate(other.prefixes):
            within = np.searchsorted(every, prefix[-1], "right")
            read = home.alone + np.bincount(owner[:within], minlength=len(last))
            lo, hi = np.searchsorted(every, prefix), np.searchsorted(every, prefix, "right")
            shared = np.bincount(np.concatenate([owner[a:b] for a, b in zip(lo, hi, strict=True)]), minlength=len(last))
            near = (shared >= np.minimum(home.asked, other.asked[i])) & (labels != other.labels[i])
            near &= _may_link(shared, home.n, read, other.n[i], other.alone[i] + np.searchsorted(prefix, last, "right"))
            for j in np.flatnonzero(near):
                # Two classes may meet in several lists; the first one names the pair.
                both = np.intersect1d(prefix[: other.shortest[i]], home.prefixes[j][: home.shortest[j]], assume_unique=True)
                if both.view(np.int64).min() == run:
                    found.append((home.names[j], other.names[i]))
    return pa.table({"a": pa.array([min(p) for p in found], pa.binary()), "b": pa.array([max(p) for p in found], pa.binary())})


def _left_over(posts: DataFrame, classes: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of classes that share a list but not yet a component and may be similar.

    In each list the members outside its largest component meet all others, both dealt into
    groups of about `MEMBERS`, so no task holds a whole list.
    """
    named = posts.join(labels.withColumnRenamed("node", "class"), "class", "left").withColumn("label", F.coalesce("label", "class"))
    sizes = named.groupBy("run", "label").agg(F.count("*").alias("n"))
    lists = sizes.groupBy("run").agg(F.max(F.struct("n", "label")).alias("most"), F.sum("n").alias("all")).where("all > most.n")
    rows, columns = F.ceil(F.col("all") / MEMBERS).cast("int"), F.ceil((F.col("all") - F.col("most.n")) / MEMBERS).cast("int")
    placed = named.join(lists, "run").select("run", "class", "label", rows.alias("rows"), columns.alias("columns"), (F.col("label") != F.col("most.label")).alias("apart"))
    placed = checkpointed(placed.join(classes.select("class", "n", "shortest", "prefix"), "class"))
    kept = ["run", "class", "label", "n", "shortest", "prefix"]
    own = F.pmod(F.xxhash64("class"), "rows").cast("int")
    home = placed.select(*kept, F.lit(True).alias("home"), own.alias("i"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("j"))
    own = F.pmod(F.xxhash64("class"), "columns").cast("int")
    apart = placed.where("apart").select(*kept, F.lit(False).alias("home"), F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("i"), own.alias("j"))
    return home.union(apart).groupBy("run", "i", "j").applyInArrow(_across, "a binary, b binary").distinct()


def _links(classes: DataFrame) -> DataFrame:
    """(node, label) for the classes that resemble others; linked classes share their label."""
    posts = classes.select("class", "common", F.explode("lists").alias("run"))
    hubs = posts.groupBy("run").agg(F.max(F.struct("common", "class"))["class"].alias("b"), F.count("*").alias("members")).where("members > 1")
    met = checkpointed(posts.join(hubs, "run").select("run", "class", "b"))
    pairs = checkpointed(met.where("class != b").select(F.col("class").alias("a"), "b").distinct())
    promising = _with_sides(pairs, classes, "n", "shortest", "prefix").mapInArrow(_promising, "a binary, b binary")
    links = _verified(checkpointed(promising), classes)
    labels = components(links)
    rest = checkpointed(_left_over(met.select("run", "class"), classes, labels))
    return labels if rest.isEmpty() else components(links.union(_verified(rest, classes)))


def _with_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = [p[:s].view(np.int64) for p, s in zip(_as_runs(batch.column("prefix")), batch.column("shortest").to_pylist(), strict=True)]
        yield batch.append_column("lists", pa.array(lists, pa.list_(pa.int64())))


def overlapping_documents(documents: DataFrame) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, n_shingles and component_id.

    `component_id` is the smallest doc_id that a chain of links reaches, the row's own
    included. Null, empty and blank texts have an empty set and are linked with nothing.
    Repeated rows and repeated ids stay rows of their own; a null id is a component of its
    own unless it is linked to another. An empty table gives no rows. Other columns are not looked at.
    """
    # Rows that repeat each other are told apart by their partition, so no bundle gets them all.
    texts = documents.select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bundles, blocks = 1 + size // BUNDLE, 1 + size // BLOCK
    bundled = texts.withColumn("bundle", F.pmod(F.xxhash64("doc_id", "text", F.spark_partition_id()), F.lit(bundles)))
    asked = bundled.groupBy("bundle").applyInArrow(_questions(blocks), ASKED)
    answers = asked.groupBy("block").applyInArrow(_shared, "bundle long, block long, names binary, documents binary")
    digested = bundled.groupBy("bundle").cogroup(answers.groupBy("bundle")).applyInArrow(_digested(blocks), f"doc_id long, n_shingles long, {CLASSES}")
    digested = checkpointed(digested)
    classes = digested.where("prefix is not null").select("class", "n", "shortest", "common", "prefix", "runs").dropDuplicates(["class"])
    classes = checkpointed(classes.mapInArrow(_with_lists, f"{CLASSES}, lists array<long>"))
    labels = _links(classes).withColumnRenamed("node", "class")
    named = digested.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("least")).join(labels, "class", "left")
    label = F.coalesce("label", "class")
    smallest = named.groupBy(label.alias("label")).agg(F.min("least").alias("component_id"))
    component = named.select("class", label.alias("label")).join(smallest, "label").select("class", "component_id")
    joined = digested.select("doc_id", "n_shingles", "class").join(component, "class", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
