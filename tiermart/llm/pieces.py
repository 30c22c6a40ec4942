"""SentencePiece encoding and decoding with forward states shared between words.

A text gets the leading space that the model expects and is cut before every run of
spaces. The distinct words of a slice are sorted, which is a depth-first walk of their trie:
a word keeps the forward states of the prefix that it shares with the word before it and
only extends the rest. A state also holds the longest ending of its prefix that begins some
piece, so that only pieces that do end there are tried. Spaces stand for the model's word marks, so a mark character that a
text itself holds is encoded by its bytes and comes back as it was.

The model's pieces come from byte-pair merges, whose segmentation is not the one with the
greatest score sum. The forward state of a prefix is therefore the last piece of its merged
segmentation: a piece may follow another exactly if merging the two joined leaves
both whole, so one piece fits, and the ids are those of the model's own encoder.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiermart.llm.text import slices

#: How a model file writes the space.
MARK = "▁"
WORD = re.compile(" *[^ ]+| +")
#: Words kept between slices; beyond this they are forgotten and encoded again when met.
KEPT_WORDS = 400_000
#: Pairs of pieces whose fit is kept between slices; beyond this they are judged again when met.
KEPT_PAIRS = 1_000_000


class PieceCoder:
    """Encodes and decodes with the pieces of one byte-pair model with byte fallback."""

    def __init__(self, pieces: dict[str, tuple[int, float]], first_byte: int, decoded: list[bytes]):
        self.pieces, self.first_byte, self.decoded = pieces, first_byte, decoded
        #: Each beginning of a piece, with the pieces that end where it ends, longest first.
        self.endings: dict[str, tuple[str, ...]] = {
            start: tuple(start[i:] for i in range(len(start)) if start[i:] in pieces)
            for start in {piece[:n] for piece in pieces for n in range(len(piece) + 1)}
        }
        self.follows: dict[tuple[str, str], bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}

    @classmethod
    def load(cls, path: str) -> PieceCoder:
        """Read a SentencePiece model file."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(len(model))]
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in range(len(names))]
        decoded = [
            name.replace(MARK, " ").encode() if ok else bytes([int(name[3:5], 16)]) if model.is_byte(i) else b""
            for i, (name, ok) in enumerate(zip(names, plain, strict=True))
        ]
        pieces = {n.replace(MARK, " "): (i, model.get_score(i)) for i, n in enumerate(names) if plain[i]}
        return cls(pieces, names.index("<0x00>"), decoded)

    def merged(self, text: str) -> list[str]:
        """Merge neighbours by the best score until none is left; the leftmost of equals first."""
        parts = list(text)
        while True:
            scored = [(-self.pieces[p][1], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.pieces]
            if not scored:
                return parts
            i = min(scored)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def fits(self, before: str, piece: str) -> bool:
        """Whether `piece` stays whole after `before` (nothing, at the start of a word)."""
        known = self.merged(before + piece) == ([before, piece] if before else [piece])
        self.follows[before, piece] = known
        return known

    def ids(self, piece: str) -> tuple[int, ...]:
        known = self.pieces.get(piece)
        return (known[0],) if known else tuple(self.first_byte + b for b in piece.encode("utf-8", "surrogatepass"))

    def encode_sorted(self, words: Iterable[str]) -> Iterator[tuple[int, ...]]:
        """Encode sorted words; each starts from the states of the prefix shared with the last."""
        endings, follows, fits = self.endings, self.follows, self.fits
        last, tails, previous = [""], [""], ""
        for word in words:
            shared, most = 0, min(len(word), len(previous))
            while shared < most and word[shared] == previous[shared]:
                shared += 1
            del last[shared + 1 :], tails[shared + 1 :]
            tail = tails[shared]
            for letter in word[shared:]:
                tail += letter
                while tail not in endings:
                    tail = tail[1:]
                tails.append(tail)
                for piece in endings[tail]:
                    before = last[-len(piece)]
                    known = follows.get((before, piece))
                    if known or known is None and fits(before, piece):
                        last.append(piece)
                        break
                else:
                    last.append(letter)
            at, found = len(word), []
            while at:
                found.append(last[at])
                at -= len(last[at])
            previous = word
            yield tuple(chain.from_iterable(map(self.ids, reversed(found))))

    @staticmethod
    def split(text: str) -> list[str]:
        """The words of a text, each with its spaces before it but for the first space."""
        if text[:1] == " " or "  " in text:
            return [word[1:] for word in WORD.findall(" " + text)]
        return text.split(" ") if text else []

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the offset of each text's; an empty or null text has none."""
        split = [self.split(t or "") for t in texts]
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        if len(self.follows) > KEPT_PAIRS:
            self.follows.clear()
        new = sorted(set().union(*split).difference(self.words))
        self.words.update(zip(new, self.encode_sorted([" " + word for word in new]), strict=True))
        found = [list(chain.from_iterable(map(self.words.__getitem__, words))) for words in split]
        offsets = np.cumsum([0, *map(len, found)])
        return np.fromiter(chain.from_iterable(found), np.int32, offsets[-1]), offsets

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids, without the leading mark; ids that are not valid UTF-8 give U+FFFD."""
        return b"".join(map(self.decoded.__getitem__, ids))[1:].decode("utf-8", "replace")


def encode_texts(rows: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add `token_ids`, `n_tokens` and `decoded`, the text read back from the ids.

    Every row stays, in the columns it came with; columns of these three names are
    replaced. A null text has null ids, no tokens and a null decoded text, and an empty
    text has empty ids. `model` is the path of a SentencePiece model file on the machine
    that plans the job; its pieces are sent to the executors.
    """
    coder = rows.sparkSession.sparkContext.broadcast(PieceCoder.load(model))
    kept = rows.drop("token_ids", "n_tokens", "decoded")
    schema = kept.limit(0).selectExpr("*", "array(0) token_ids", "0L n_tokens", "'' decoded").schema
    for field in schema.fields[-3:]:
        field.nullable = True

    names = kept.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            texts = batch.column(text).to_pylist()
            ids, offsets = coder.value.encode(texts)
            each = ids.tolist()
            decoded = [None if t is None else coder.value.decode(each[a:b]) for t, a, b in zip(texts, offsets, offsets[1:])]
            missing = pa.array([t is None for t in texts])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids), mask=missing)
            columns = [batch.column(c) for c in names] + [lists, pa.array(np.diff(offsets)), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "token_ids", "n_tokens", "decoded"])

    return kept.mapInArrow(encode, schema)
