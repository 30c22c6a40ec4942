"""Language-model scores of texts by context-tree weighting over bytes.

Each byte is eight binary decisions. A decision is predicted in the context of the 0 to
`DEPTH` bytes before it, at each depth by a Krichevsky-Trofimov estimate from the training
texts, and context-tree weighting mixes the depths by how well each has coded them. The sum of
the logarithms is the code length of the text.

Spark counts all byte strings of DEPTH + 1 bytes in the training texts, and every one takes
part. The tree is never gathered in one place: only its top, the contexts of up to `TOP`
bytes, is one table, whose size the number of possible contexts bounds. The branches below
lie in blocks. Each first reports its weight to the top, and later continues the
top's mixture down to its own contexts.

A plain word-frequency score is given beside it, from exact word counts. Texts are handled in
bundles: each bundle asks for its distinct words and byte strings once, and the questions are
dealt to the blocks by word and by context.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermart.llm.storage import checkpointed
from tiermart.llm.text import LOWER, per_row, slices, span_names, text_bytes, words

DEPTH = 5
#: Length of the contexts that form the top of the tree.
TOP = 2
#: Bytes of text in a bundle, about.
BUNDLE = 16_000_000
#: Bytes of text that a task turns into byte strings at a time; each takes some fifty bytes of memory.
SLICE = 1 << 20
#: Byte strings, about, whose part of the tree a task holds at a time; one branch is never cut.
PIECE = 1 << 15
#: Spreads neighbouring contexts over the blocks.
SPREAD = 0x9E3779B1
#: Before and after a text; no UTF-8 text holds these bytes.
BEGIN, END = 0xFE, 0xFF


def _mask(depth: int) -> np.uint64:
    return np.uint64((1 << 8 * (depth + 1)) - 1)


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts and each text's end: the byte with DEPTH before it, and its row.

    The byte is the lowest of the number, and the nearest byte before it the next.
    """
    n = len(offsets) - 1
    row = np.repeat(np.arange(n), np.diff(offsets))
    stream = np.full(len(data) + n * (DEPTH + 1), BEGIN, np.uint8)
    stream[np.arange(len(data)) + row * (DEPTH + 1) + DEPTH] = data
    stream[offsets[1:] + np.arange(1, n + 1) * (DEPTH + 1) - 1] = END
    strings = np.zeros(len(stream) - DEPTH, np.uint64)
    for i in range(DEPTH + 1):
        strings |= stream[DEPTH - i : len(stream) - i].astype(np.uint64) << np.uint64(8 * i)
    rows = np.repeat(np.arange(n), np.diff(offsets) + DEPTH + 1)[DEPTH:]
    # Positions that only hold the filling before a text are not predicted.
    real = (strings & np.uint64(255)) != BEGIN
    return strings[real], rows[real]


def _string_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        strings, counts = (np.concatenate(part) for part in zip(*held, strict=True))
        kinds, place = np.unique(strings, return_inverse=True)
        return kinds, np.bincount(place, counts).astype(np.int64)

    def rows() -> Iterator[pa.RecordBatch]:
        strings, counts = merged()
        for at in range(0, len(strings), 100_000):
            part = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(strings[part].view(np.int64)), pa.array(counts[part])], names=["string", "n"])

    for batch in slices(batches, "text", SLICE):
        data, offsets = text_bytes(batch.column("text"))
        held.append(np.unique(byte_strings(LOWER[data], offsets)[0], return_counts=True))
        if sum(len(s) for s, _ in held) > 2_000_000:
            held = [merged()]
            if len(held[0][0]) > 1_000_000:
                yield from rows()
                held = []
    if held:
        yield from rows()


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series from x + 8."""
    y = x + 8
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov log probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _decisions(strings: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The binary decisions that lead to the last bytes of sorted strings, and the zeros and ones seen at each."""
    symbol, context = strings & np.uint64(255), strings >> np.uint64(8) << np.uint64(8)
    nodes, counts = [], []
    for k in range(8):
        # Sorted strings give sorted decisions, so equal ones stand together.
        keys = context | np.uint64(1 << k) | (symbol >> np.uint64(8 - k))
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        one = (symbol >> np.uint64(7 - k) & np.uint64(1)).astype(np.int64)
        nodes.append(keys[first])
        counts.append(np.stack([np.add.reduceat(n * (1 - one), first), np.add.reduceat(n * one, first)]))
    found = np.concatenate(nodes)
    order = np.argsort(found)
    return found[order], np.concatenate(counts, axis=1)[:, order].astype(float)


def _weights(nodes: list[np.ndarray], counts: list[np.ndarray], first: int, below: np.ndarray | None) -> tuple[list[np.ndarray], np.ndarray]:
    """Each decision's own share in its mixture with what lies below it, and the log probabilities at depth `first`.

    `below` has the log probability below each of the deepest decisions, if anything is.
    """
    weights: list[np.ndarray] = []
    total = np.zeros(0)
    for i in reversed(range(len(nodes))):
        own = _estimate(*counts[i])
        total = own if below is None else np.logaddexp(own, below) - np.log(2)
        weights.insert(0, np.ones(len(own)) if below is None else np.exp(own - np.log(2) - total))
        if i:
            below = np.bincount(np.searchsorted(nodes[i - 1], nodes[i] & _mask(first + i - 1)), total, len(nodes[i - 1]))
    return weights, total


class ContextTree(NamedTuple):
    """For each depth the decisions seen there, and the probability of a one if no deeper context is known.

    `so_far` and `left` are what the mixture has given at the deepest decisions, and what is left of it.
    """

    nodes: list[np.ndarray]
    ones: list[np.ndarray]
    so_far: np.ndarray
    left: np.ndarray

    @classmethod
    def build(cls, tables: list[tuple[np.ndarray, np.ndarray]], top: ContextTree | None = None) -> ContextTree:
        """From sorted (strings, counts) for each depth, from the first one below `top` on."""
        nodes, counts = map(list, zip(*(_decisions(strings, n) for strings, n in tables), strict=True))
        return cls.mixed(nodes, counts, None, top)

    @classmethod
    def mixed(cls, nodes: list[np.ndarray], counts: list[np.ndarray], below: np.ndarray | None, top: ContextTree | None) -> ContextTree:
        """From the sorted decisions of each depth and their zeros and ones; see `_weights` for `below`."""
        all_nodes, ones = (list(top.nodes), list(top.ones)) if top else ([], [])
        so_far, left = (top.so_far, top.left) if top else (np.zeros(1), np.ones(1))
        weights, _ = _weights(nodes, counts, len(all_nodes), below)
        for found, (zero, one), weight in zip(nodes, counts, weights, strict=True):
            depth = len(all_nodes)
            parent = np.searchsorted(all_nodes[-1], found & _mask(depth - 1)) if depth else np.zeros(len(found), int)
            so_far = so_far[parent] + left[parent] * weight * (one + 0.5) / (zero + one + 1)
            left = left[parent] * (1 - weight)
            all_nodes.append(found)
            # Nothing was seen in a deeper context that is not known, so it makes both bits even.
            ones.append(so_far + left / 2)
        return cls(all_nodes, ones, so_far, left)

    def _decide(self, strings: np.ndarray) -> np.ndarray:
        """log10 probability of each string's last byte after the others, bit by bit."""
        symbol, context, total = strings & np.uint64(255), strings >> np.uint64(8) << np.uint64(8), np.zeros(len(strings))
        for k in range(8):
            keys = context | np.uint64(1 << k) | (symbol >> np.uint64(8 - k))
            one, open_ = np.full(len(strings), 0.5), np.arange(len(strings))
            for d in reversed(range(len(self.nodes))):
                if not len(open_) or not len(self.nodes[d]):
                    continue
                wanted = keys[open_] & _mask(d)
                place = np.minimum(np.searchsorted(self.nodes[d], wanted), len(self.nodes[d]) - 1)
                known = self.nodes[d][place] == wanted
                one[open_[known]] = self.ones[d][place[known]]
                open_ = open_[~known]
            bit = (symbol >> np.uint64(7 - k)) & np.uint64(1)
            total += np.log10(np.where(bit == 1, one, 1 - one))
        return total


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in order, and the sums of the values for each."""
    kinds, place = np.unique(keys, return_inverse=True)
    return kinds, *(np.bincount(place, v, len(kinds)) for v in values)


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; `values` itself gets sorted."""
    values.sort()
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def _dealt(block: np.ndarray, blocks: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The places of values ordered by their block, and the same cut into blocks."""
    order = np.argsort(block, kind="stable")
    return order, np.split(order, np.searchsorted(block[order], np.arange(1, blocks)))


def _branch(strings: np.ndarray) -> np.ndarray:
    """The TOP + 1 bytes before the last."""
    return (strings >> np.uint64(8)) & _mask(TOP)


def _pieces(strings: np.ndarray, *others: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Places in `strings` and in the others, some branches at a time, with about PIECE of `strings`."""
    branches, sizes = np.unique(_branch(strings), return_counts=True)
    piece = (np.cumsum(sizes) - sizes) // PIECE
    later = branches[1:][np.diff(piece) > 0]
    dealt = (_dealt(np.searchsorted(later, _branch(x), "right"), len(later) + 1)[1] for x in (strings, *others))
    return zip(*dealt, strict=True)


def _counted_strings(counted: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return counted.column("string").to_numpy().view(np.uint64), counted.column("n").to_numpy()


def _branch_tables(strings: np.ndarray, n: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted strings and their counts for each depth below the top."""
    tables = [_sums(strings & _mask(depth), n) for depth in range(TOP + 1, DEPTH + 1)]
    return [(kinds, total.astype(np.int64)) for kinds, total in tables]


def _branch_weights(counted: pa.Table) -> pa.Table:
    """For the top's deepest decisions, the zeros, ones and log probability in the branches of one block."""
    strings, n = _counted_strings(counted)
    reports = []
    for (at,) in _pieces(strings):
        nodes, counts = map(list, zip(*(_decisions(*table) for table in _branch_tables(strings[at], n[at])), strict=True))
        _, total = _weights(nodes, counts, TOP + 1, None)
        found, *sums = _sums(nodes[0] & _mask(TOP), *counts[0], total)
        reports.append(pa.table([pa.array(found.view(np.int64)), *map(pa.array, sums)], names=["node", "zeros", "ones", "below"]))
    return pa.concat_tables(reports)


def _block_of(strings: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each string's branch; `_block_column` is the same."""
    return ((_branch(strings) * np.uint64(SPREAD) >> np.uint64(16)) % np.uint64(blocks)).astype(np.int64)


def _block_column(blocks: int) -> Column:
    context = F.shiftright("string", 8).bitwiseAND(F.lit(int(_mask(TOP))))
    return F.shiftright(context * F.lit(SPREAD), 16) % F.lit(blocks).cast("long")


def string_counts(texts: DataFrame, blocks: int) -> DataFrame:
    """(string, n, block) for every byte string in the `text` of `texts`."""
    counted = texts.select("text").mapInArrow(_string_counts, "string long, n long").groupBy("string").agg(F.sum("n").alias("n"))
    return checkpointed(counted.withColumn("block", _block_column(blocks)))


def top_of_tree(counted: DataFrame) -> ContextTree:
    """The contexts of up to TOP bytes, weighed against all branches below; without any, every bit is even."""
    reported = counted.groupBy("block").applyInArrow(_branch_weights, "node long, zeros double, ones double, below double")
    table = reported.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).toArrow()
    deepest, *sums = (table.column(c).to_numpy() for c in ("node", "zeros", "ones", "below"))
    levels = [_sums(deepest.view(np.uint64) & _mask(depth), *sums) for depth in range(TOP + 1)]
    return ContextTree.mixed([level[0] for level in levels], [np.stack(level[1:3]) for level in levels], levels[-1][3], None)


def _token_names(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    data = LOWER[data]
    spans = words(data, offsets)
    return span_names(data, spans.start, spans.end), spans.row, data, offsets


def _word_block(kinds: np.ndarray, blocks: int) -> np.ndarray:
    return (kinds % np.uint64(blocks)).astype(np.int64)


def _vocabulary(bundle: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A bundle's distinct words, their number in its training texts, and its distinct byte strings."""
    counted, strings = [(np.zeros(0, np.uint64), np.zeros(0))], []
    for part in slices(bundle.to_batches(), "text", SLICE):
        names, row, data, offsets = _token_names(part.column("text"))
        counted.append(_sums(names, ~part.column("held_out").to_numpy(zero_copy_only=False)[row]))
        strings.append(_distinct(byte_strings(data, offsets)[0]))
    kinds, counts = _sums(*(np.concatenate(x) for x in zip(*counted, strict=True)))
    return kinds, counts.astype(np.int64), _distinct(np.concatenate(strings))


def _questions(bundles: int):
    """Each bundle's distinct words, their number in its training texts, and its distinct byte strings, dealt to blocks."""

    def ask(bundle: pa.Table) -> pa.Table:
        kinds, counts, strings = _vocabulary(bundle)
        _, by_word = _dealt(_word_block(kinds, bundles), bundles)
        _, by_context = _dealt(_block_of(strings, bundles), bundles)
        return pa.table(
            {
                "bundle": pa.array([bundle.column("bundle")[0].as_py()] * bundles, pa.int64()),
                "block": pa.array(range(bundles), pa.int64()),
                "names": pa.array([kinds[p].tobytes() for p in by_word], pa.binary()),
                "counts": pa.array([counts[p].tobytes() for p in by_word], pa.binary()),
                "strings": pa.array([strings[p].tobytes() for p in by_context], pa.binary()),
            }
        )

    return ask


def _answers(top):
    """For each bundle, in the order it asked: the corpus counts of its words and the log10 probabilities of its strings."""

    def answer(block: pa.Table, counted: pa.Table) -> pa.Table:
        names, strings = ([np.frombuffer(x.as_buffer(), np.uint64) for x in block.column(c)] for c in ("names", "strings"))
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in block.column("counts")])
        kinds, place = np.unique(np.concatenate(names), return_inverse=True)
        total = np.bincount(place, counts, len(kinds)).astype(np.int64)
        found = np.split(total[place], np.cumsum([len(x) for x in names])[:-1])
        asked, (seen, n) = _distinct(np.concatenate(strings)), _counted_strings(counted)
        logs = np.zeros(len(asked), np.float32)
        for known, wanted in _pieces(seen, asked):
            tree = ContextTree.build(_branch_tables(seen[known], n[known]), top.value)
            for at in range(0, len(wanted), PIECE):
                logs[wanted[at : at + PIECE]] = tree._decide(asked[wanted[at : at + PIECE]])
        first = np.arange(len(names)) == 0
        return pa.table(
            {
                "bundle": block.column("bundle"),
                "block": block.column("block"),
                "counts": pa.array([x.tobytes() for x in found], pa.binary()),
                "logs": pa.array([logs[np.searchsorted(asked, x)].tobytes() for x in strings], pa.binary()),
                "known": pa.array(first * int((total > 0).sum())),
                "tokens": pa.array(first * int(total.sum())),
            }
        )

    return answer


def _scores(bundles: int, tokens: int, known: int, ends: int):
    """The score of each text of a bundle, from the answers to what it asked.

    Training texts hold `tokens` tokens, `known` different words and `ends` ends.
    """
    unseen = 0.5 * (known + (ends > 0) + 1)

    def score(bundle: pa.Table, answered: pa.Table) -> pa.Table:
        # In the same order as they were asked for. The texts are read again below, since keeping all their strings takes much memory.
        kinds, _, strings = _vocabulary(bundle)
        answered = answered.sort_by("block")
        counts, string_logs = np.zeros(len(kinds), np.int64), np.zeros(len(strings))
        counts[_dealt(_word_block(kinds, bundles), bundles)[0]] = np.frombuffer(b"".join(answered.column("counts").to_pylist()), np.int64)
        string_logs[_dealt(_block_of(strings, bundles), bundles)[0]] = np.frombuffer(b"".join(answered.column("logs").to_pylist()), np.float32)
        logs = np.log10((counts + 0.5) / (tokens + unseen))
        out = []
        for part in slices(bundle.to_batches(), "text", SLICE):
            names, row, data, offsets = _token_names(part.column("text"))
            found, at = np.unique(byte_strings(data, offsets)[0], return_inverse=True)
            place, n = np.searchsorted(kinds, names), part.num_rows
            # Each text has a string for every byte and one for its end.
            total = np.bincount(np.repeat(np.arange(n), np.diff(offsets) + 1), string_logs[np.searchsorted(strings, found)][at], n)
            base = np.bincount(row, logs[place], n) + np.log10((ends + 0.5) / (tokens + unseen))
            columns = [per_row(np.ones(len(row)), row, n) + 1, per_row(counts[place] > 0, row, n) + (ends > 0), np.full(n, tokens), base, total]
            columns.append(-total / np.log10(2) / np.maximum(1, np.diff(offsets)))
            out.append(pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), *map(pa.array, columns)], names=SCORES))
        return pa.Table.from_batches(out)

    return score


def held_out(column: str = "doc_id") -> Column:
    """A fifth of the rows, by the check sum of their id; a row without id is trained on."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 5 == 1, F.lit(False))


def score_texts(documents: DataFrame) -> DataFrame:
    """Scores of every row of `documents` (doc_id, text), learnt from the rows not held out.

    Columns: doc_id, held_out, n_tokens (words and one end), n_known (tokens that training
    texts hold), train_tokens, base_score (log10 probability by smoothed word frequencies),
    score (log10 probability by the context tree) and bits_per_byte (its code length). Texts
    are scored in lower case (A to Z). A null text is an empty one, which still has an end.
    Repeated rows are scored, and trained on, one by one. An empty table gives no rows.
    """
    texts = documents.select("doc_id", "text", held_out().alias("held_out"))
    size = texts.agg(F.sum(F.octet_length("text")).alias("size"), F.sum((~F.col("held_out")).cast("long")).alias("ends")).first()
    bundles, ends = 1 + (size["size"] or 0) // BUNDLE, size["ends"] or 0
    counted = string_counts(texts.where("not held_out"), bundles)
    top = documents.sparkSession.sparkContext.broadcast(top_of_tree(counted))
    bundled = texts.withColumn("bundle", F.pmod(F.xxhash64("doc_id", "text"), F.lit(bundles)))
    asked = bundled.groupBy("bundle").applyInArrow(_questions(bundles), "bundle long, block long, names binary, counts binary, strings binary")
    answers = asked.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        _answers(top), "bundle long, block long, counts binary, logs binary, known long, tokens long"
    )
    answers = checkpointed(answers)
    totals = answers.agg(F.sum("known").alias("known"), F.sum("tokens").alias("tokens")).first()
    score = _scores(bundles, (totals["tokens"] or 0) + ends, totals["known"] or 0, ends)
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    return bundled.groupBy("bundle").cogroup(answers.select("bundle", "block", "counts", "logs").groupBy("bundle")).applyInArrow(score, schema)


SCORES = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
