"""Exact removal of long repeated byte strings, found by distributed prefix doubling.

A string of `LENGTH` bytes counts as repeated when it starts at two positions of the
corpus. Positions are ranked by the strings that start there, at growing lengths:

1. Inside a task, a name for each position's string of 1, 2, 4 ... 128 bytes is made from
   the pair of names at the position and half that length later. Equal strings get equal
   names everywhere, so these rounds need no exchange.
2. Spark sorts positions by their 64-byte names. Sending every position would move many
   times the input, so each window of `LENGTH` bytes is represented by the least 64-byte
   name inside it. Equal windows have the same representative at the same place, and
   neighbouring windows mostly share one: about one position in 69 is sent, with the run
   of windows that it stands for. A representative that is unique ends here.
3. The rest is ranked by the pair of names that spans the whole run. A run that occurs
   twice is repeated throughout.
4. Where runs agree in part, at the edges of a repeated passage, pieces of a dozen windows
   are ranked in the same way, and only where these agree in part are single windows.

Groups are counted before they are shuffled, and strings or texts that hold a large share
of the rows are spread over several tasks where they are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.llm.storage import checkpointed
from tiermart.llm.text import BASE, BYTE_VALUES, mix, slices, span_names, text_bytes
from tiermart.operators.skew import skew_safe_join

#: Bytes that a repeated string has at least.
LENGTH = 200
#: Length of the names that represent a window.
SHORT = 64
#: A longer text is searched in pieces that overlap by LENGTH - 1 bytes.
PIECE = 1 << 21
#: Windows in a piece of a run that resembles others in part: first about a dozen, then each one.
WIDTHS = (12, 1)
RUNS = "text_key long, start int, windows int, place int, core long, name long"


def _joined(names: np.ndarray, step: int) -> np.ndarray:
    """From names of all strings of one length, the names of the pairs that start `step` apart."""
    return mix(names[:-step] * BASE + names[step:])


def _names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the SHORT-byte and LENGTH-byte strings at each position."""
    names, length = BYTE_VALUES[data], 1
    short = names
    while length * 2 <= LENGTH:
        names = _joined(names, length)
        length *= 2
        if length == SHORT:
            short = names
    return short, _joined(names, LENGTH - length)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` values in a row."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(bytes, offsets, first byte's place in its text): texts together, or a part of one long text."""
    data, offsets = text_bytes(column)
    if len(data) <= 2 * PIECE:
        yield data, offsets, 0
        return
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        for at in range(0, max(1, b - a - LENGTH + 1), PIECE):
            part = data[a + at : min(b, a + at + PIECE + LENGTH - 1)]
            yield part, np.array([0, len(part)]), at


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one representative: what is sent for each text."""
    places = np.uint64((1 << 23) - 1)
    for batch in slices(batches, "text", PIECE):
        keys = batch.column("text_key").to_numpy()
        for data, offsets, at in _pieces(batch.column("text")):
            if len(data) < LENGTH:
                continue
            short, full = _names(data)
            # The leftmost of the least names, compared by their upper bits.
            least = _least((short & ~places) | np.arange(len(short), dtype=np.uint64), LENGTH - SHORT + 1) & places
            row = np.searchsorted(offsets, np.arange(len(full)), "right") - 1
            inside = np.arange(LENGTH, LENGTH + len(full)) <= offsets[row + 1]
            new = np.ones(len(full), bool)
            new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
            start = np.flatnonzero(new & inside)
            if not len(start):
                continue
            # A text's last run ends with its last window.
            edges = np.flatnonzero(new | ~inside)
            following = np.append(edges, len(full))[np.searchsorted(edges, start, "right")]
            place = least[start].astype(np.int64)
            whole = mix(full[start] * BASE + full[following - 1]) + ((following - start) * 1024 + place - start).astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys[row[start]] if len(keys) == len(offsets) - 1 else np.full(len(start), keys[0])),
                    pa.array((start - offsets[row[start]] + at).astype(np.int32)),
                    pa.array((following - start).astype(np.int32)),
                    pa.array((place - start).astype(np.int32)),
                    pa.array(short[place].view(np.int64)),
                    pa.array(mix(whole).view(np.int64)),
                ],
                names=["text_key", "start", "windows", "place", "core", "name"],
            )


def _numbers(runs: pa.ListArray, names: Sequence[str]) -> list[np.ndarray]:
    return [runs.flatten().field(name).to_numpy(zero_copy_only=False) for name in names]


def _split(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The runs whose place in a text is given, in pieces of up to `width` windows.

    Pieces are cut at fixed distances from the representative, so equal windows lie in
    pieces of one number. `core` names what all windows of such a piece have in common.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, _ = text_bytes(batch.column("text").slice(i, 1))
                columns = _numbers(batch.column("runs").slice(i, 1), ["start", "windows", "place", "name", "held"])
                part = columns[0] // PIECE
                for p in np.unique(part):
                    start, windows, place, owner, held = (c[part == p] for c in columns)
                    start = start.astype(np.int64)
                    low = start.min()
                    section = data[low : start.max() + 2 * LENGTH]
                    last = place // width
                    count = last - (place - windows + 1) // width + 1
                    run = np.repeat(np.arange(len(start)), count)
                    number = last[run] - (np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count))
                    at = np.maximum(0, place[run] - (number + 1) * width + 1)
                    end = np.minimum(windows[run], place[run] - number * width + 1)
                    anchor = start[run] - low + place[run]
                    first = start[run] - low
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(run), batch.column("text_key")[i].as_py(), np.int64)),
                            pa.array((start[run] + at).astype(np.int32)),
                            pa.array((end - at).astype(np.int32)),
                            pa.array((place[run] - at).astype(np.int32)),
                            pa.array(span_names(section, anchor - number * width, anchor - (number + 1) * width + 1 + LENGTH).view(np.int64)),
                            pa.array(span_names(section, first + at, first + end - 1 + LENGTH).view(np.int64)),
                            pa.array(held[run].astype(np.int64)),
                            pa.array(owner[run]),
                            pa.array(at.astype(np.int32)),
                        ],
                        names=["text_key", "start", "windows", "place", "core", "name", "held", "owner", "at"],
                    )

    return split


def _spans(pieces: DataFrame, texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """`pieces` that hold repeated windows, with `spans`: where these are (at, windows) in the piece.

    A piece whose core is unique holds none, and one whose name occurs twice holds nothing
    else. The others are split to the next of `widths`; of equal ones one is enough.
    """
    cores = pieces.groupBy("core").agg(F.sum("held").alias("all"), F.min("name").alias("low"), F.max("name").alias("high")).where("all > 1")
    cores = cores.select(F.col("core").alias("of_core"), (F.col("low") != F.col("high")).alias("parts"))
    pieces = checkpointed(skew_safe_join(pieces, cores, ["core"], ["of_core"], "inner").drop("core", "of_core"))
    first = F.min(F.struct("text_key", "start", "windows", "place")).alias("first")
    ranked = pieces.groupBy("name", "parts").agg(F.least(F.sum("held"), F.lit(2)).alias("held"), first)
    if widths:
        ranked = checkpointed(ranked)
    whole = F.array(F.struct(F.lit(0).alias("at"), F.col("first.windows").alias("windows")))
    found = ranked.where("held > 1").select("name", whole.alias("spans"))
    if widths:
        asked = ranked.where("parts").select("first.*", "name", "held").groupBy("text_key").agg(F.collect_list(F.struct("start", "windows", "place", "name", "held")).alias("runs"))
        one = texts.groupBy("text_key").agg(F.first("text").alias("text")).join(asked, "text_key")
        smaller = checkpointed(one.mapInArrow(_split(widths[0]), f"{RUNS}, held long, owner long, at int"))
        # What is repeated as a whole was only sent for the others to meet.
        inner = _spans(smaller, texts, widths[1:]).where("held = 1")
        moved = F.transform("spans", lambda span: F.struct((span.at + F.col("at")).alias("at"), span.windows.alias("windows")))
        found = found.union(inner.groupBy(F.col("owner").alias("name")).agg(F.flatten(F.collect_list(moved)).alias("spans")))
    return pieces.join(found, "name")


def repeated_windows(texts: DataFrame) -> DataFrame:
    """(text_key, start, spans): the repeated windows of each text (text_key, text).

    `spans` holds (at, windows), counted from `start`. Equal texts have one key; their rows
    count one by one, and the same row may come twice.
    """
    runs = checkpointed(texts.where(F.octet_length("text") >= LENGTH).mapInArrow(_runs, RUNS))
    return _spans(runs.withColumn("held", F.lit(1).cast("long")), texts, WIDTHS).select("text_key", "start", "spans")


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices([batch], "text"):
            found = []
            for i, text in enumerate(part.column("text").cast(pa.binary()).to_pylist()):
                start, windows = _numbers(part.column("spans").slice(i, 1), ["start", "windows"])
                data = np.frombuffer(text or b"", np.uint8)
                edges = np.zeros(len(data) + 1, np.int32)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + windows - 1 + LENGTH, -1)
                removed = np.cumsum(edges)[:-1] > 0
                kept = data[~removed].tobytes()
                spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
                found.append((len(data), int(removed.sum()), spans, sha256(kept).hexdigest(), kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """Per row of `documents` (doc_id, text): what is left when repeated strings are removed.

    Every byte goes that lies in a string of `LENGTH` bytes which also starts anywhere else
    in the corpus, the first occurrence included; strings never cross texts. Columns:
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept (the
    bytes that stay, which may cut a character). A null text counts as empty, and nothing is
    removed from texts shorter than `LENGTH`. Repeated rows repeat each other's strings.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = repeated_windows(texts.select("text_key", "text"))
    spans = F.transform("spans", lambda span: F.struct((span.at + F.col("start")).alias("start"), span.windows.alias("windows")))
    by_text = found.dropDuplicates(["text_key", "start"]).groupBy("text_key").agg(F.flatten(F.collect_list(spans)).alias("spans"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    joined = skew_safe_join(texts, by_text.withColumnRenamed("text_key", "of_text"), ["text_key"], ["of_text"], "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(_cleaned, schema)
