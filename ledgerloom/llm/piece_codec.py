"""Encode texts with a SentencePiece BPE model, and decode them again.

Merge-type BPE is defined by merging pairs of pieces, best score first.  Here
the result is found from left to right instead.  An Aho-Corasick automaton
gives the longest piece at each place.  A piece may follow another one only if
merging the two together leaves just these two.  Where no piece fits, the place
is marked in a bitfield as failed, and the search steps back to a shorter piece
before it.  As neighbours that survive merging in pairs survive it in any text,
the first path to the end is the library's own result.

Words that are new in some texts are searched side by side, as arrays: each
step takes one piece, or one step back, in all of them.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import by_batches

_SPACE = "▁"  # stands for a blank in pieces
_CACHED = 80_000
_PAIRS = 1 << 18
_NONE = -1  # no shorter piece
_LONG = 64  # longer words are neither kept nor searched with others
_TOGETHER = 1 << 18  # characters of texts encoded at once


class PieceCodec(dict):
    """Encoder for one model; as a dict it maps what follows a blank in normalised text to the ids of both, as bytes."""

    def __init__(self, model: bytes):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(len(sp)) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.ids = {sp.id_to_piece(i): i for i in plain}
        self.scores = {piece: sp.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if sp.unk_id() in self.bytes:
            raise ValueError("the model must have byte pieces for unknown characters")
        # As no piece holds a blank after another character, words can be encoded one by one.
        if any(_SPACE in piece.lstrip(_SPACE) for piece in self.ids):
            raise ValueError("the model's pieces must not reach from one word into the next")
        # So a character without a piece never merges with its neighbours: for them, it is like the edge of a text.
        if not self.ids.keys() >= set("".join(self.ids)):
            raise ValueError("the model must have a piece for each character of its pieces")
        self.after_blanks = re.compile(f"{_SPACE}({_SPACE}*[^{_SPACE}]*)").findall
        # From here on pieces go by number; 0 is the edge of a text, or one character without a piece.
        self.names = ["", *self.ids]
        self.lengths = [1, *map(len, self.ids)]
        self.packed = [b"", *(_packed([i]) for i in self.ids.values())]
        numbers = {piece: k for k, piece in enumerate(self.names)}
        self.shorter = [next((numbers[p[:k]] for k in range(len(p) - 1, 0, -1) if p[:k] in numbers), _NONE) for p in self.names]
        # Single characters are looked up: with thousands of them, the automaton's root would be slow to leave.
        self.single = {piece: k for piece, k in numbers.items() if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self.automaton.add_word(piece, numbers[piece])
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}  # by one number for both pieces, which takes less memory than two
        self.columns = np.array(self.lengths), np.array(self.shorter), np.array([0, *self.ids.values()], "<u4")
        self.by_code = np.zeros(2 + max(map(ord, self.single)), np.int64)  # the last one is for all codes beyond
        self.by_code[[*map(ord, self.single)]] = [*self.single.values()]
        self.sorted_pairs, self.sorted_fits = np.array([-1]), np.array([False])  # as ``pairs``, for many at once

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` between those for begin and end, as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """``encode`` for many texts, some at a time."""
        done: list[bytes] = []
        while len(done) < len(texts):
            some, size = [], 0
            while len(done) + len(some) < len(texts) and size < _TOGETHER:
                some.append(self.split(texts[len(done) + len(some)]))
                size += len(texts[len(done) + len(some) - 1])
            self.learn(set().union(*(words for _, words in some)))
            begin, end = _packed([self.library.bos_id()]), _packed([self.library.eos_id()])
            done += [b"".join([begin, self.pack(head) if head else b"", *map(self.__getitem__, words), end]) for head, words in some]
        return done

    def split(self, text: str) -> tuple[str, list[str]]:
        """What is before the first blank of the normalised text, and what follows each blank."""
        text = self.library.normalize(text)
        head, blank, rest = text.partition(_SPACE)
        return head, self.after_blanks(text) if _SPACE * 2 in text else rest.split(_SPACE) if blank else []

    def learn(self, words: set[str]) -> None:
        """Keep the ids of ``words``, but for long ones."""
        if len(self) > _CACHED:  # words that come again are taken over from ``older``, so the usual ones stay known
            self.older = dict(self)
            self.clear()
        new = []
        for word in words - self.keys():
            if word in self.older:
                self[word] = self.older[word]
            elif len(word) <= _LONG:
                new.append(word)
        if new:
            new.sort()  # neighbours take the same ways through the automaton, which are then in the processor's cache
            self.update(zip(new, self.pack_all([_SPACE + word for word in new]), strict=True))

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())

    def __missing__(self, word: str) -> bytes:
        return self.pack(_SPACE + word)

    def pack_all(self, words: list[str]) -> list[bytes]:
        """``pack`` for many words side by side."""
        lengths, shorter, ids = self.columns
        text = " ".join(words)  # no piece holds a plain blank
        size = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(size + 1) - 1
        codes = np.frombuffer((text + " ").encode("utf-32-le"), "<u4")
        longest = self.by_code[np.minimum(codes, len(self.by_code) - 1)]
        chosen, back = np.zeros((2, len(text) + 1), np.int64)
        last, piece = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2).T
        longest[last - lengths[piece] + 1] = piece  # matches that end later come later, so the longest stays
        failed, taken = np.zeros((2, len(text) + 1), bool)
        at, end = ends - size, ends
        back[at] = len(text)  # nothing is ever chosen there
        before, piece = np.zeros(len(at), np.int64), longest[at]
        while len(at):
            none, after = piece == _NONE, at + lengths[piece]
            fits = ~none & ~failed[np.minimum(after, len(text))]
            fits[fits] = self.fit_all(before[fits] * len(self.names) + piece[fits])
            here, there = at[fits], after[fits]
            chosen[here], taken[here], back[there] = piece[fits], True, here
            failed[at[none]] = True
            at = np.where(fits, after, np.where(none, back[at], at))
            taken[at[none]] = False
            before = np.where(fits, piece, np.where(none, chosen[back[at]], before))
            piece = np.where(fits, longest[at], shorter[np.where(none, chosen[at], piece)])
            on = at < end
            at, end, before, piece = at[on], end[on], before[on], piece[on]
        places = np.flatnonzero(taken)
        found, count = chosen[places], np.ones(len(places) + 1, np.int64)
        unknown = [text[place].encode() for place in places[found == 0].tolist()]
        count[:-1][found == 0] = [*map(len, unknown)]
        packed = np.repeat(ids[found], count[:-1])
        packed[np.repeat(found == 0, count[:-1])] = np.array(self.bytes)[np.frombuffer(b"".join(unknown), np.uint8)]
        cuts = 4 * (np.cumsum(count) - count)[np.searchsorted(places, ends)]
        packed = packed.tobytes()
        return [packed[a:b] for a, b in pairwise([0, *cuts.tolist()])]

    def fit_all(self, pairs: np.ndarray) -> np.ndarray:
        """``fits`` for many pairs."""
        at = np.searchsorted(self.sorted_pairs[1:], pairs, "right")
        new = np.unique(pairs[self.sorted_pairs[at] != pairs])
        if len(new):
            if len(self.sorted_pairs) + len(new) > _PAIRS:
                self.sorted_pairs, self.sorted_fits, new = self.sorted_pairs[:1], self.sorted_fits[:1], np.unique(pairs)
            to = np.searchsorted(self.sorted_pairs, new)
            self.sorted_fits = np.insert(self.sorted_fits, to, [self._fits(pair) for pair in new.tolist()])
            self.sorted_pairs = np.insert(self.sorted_pairs, to, new)
            at = np.searchsorted(self.sorted_pairs, pairs)
        return self.sorted_fits[at]

    def pack(self, text: str) -> bytes:
        found, packed = self.pieces(text), self.packed
        if 0 not in found:
            return b"".join([packed[piece] for piece in found])
        ends = accumulate(self.lengths[piece] for piece in found)
        return b"".join([packed[piece] or _packed([self.bytes[b] for b in text[end - 1].encode()]) for piece, end in zip(found, ends, strict=True)])

    def pieces(self, text: str) -> list[int]:
        """``text`` cut into pieces, by number; a character without a piece stands alone."""
        lengths, shorter, known, count, end = self.lengths, self.shorter, self.pairs.get, len(self.names), len(text)
        longest = [self.single.get(c, 0) for c in text]
        for last, piece in self.automaton.iter(text):
            longest[last - lengths[piece] + 1] = piece
        failed = bytearray(end + 1)
        found: list[int] = []
        at, before, piece = 0, 0, longest[0]
        while True:
            while piece != _NONE:
                after = at + lengths[piece]
                if not failed[after]:
                    pair = before * count + piece
                    fits = known(pair)
                    if fits or fits is None and self.fits(pair):
                        break
                piece = shorter[piece]
            else:
                failed[at] = 1
                piece = found.pop()
                at -= lengths[piece]
                before, piece = found[-1] if found else 0, shorter[piece]
                continue
            found.append(piece)
            if after == end:
                return found
            at, before, piece = after, piece, longest[after]

    def fits(self, pair: int) -> bool:
        """``_fits``, kept in ``pairs``."""
        if len(self.pairs) >= _PAIRS:
            self.pairs.clear()
        found = self.pairs[pair] = self._fits(pair)
        return found

    def _fits(self, pair: int) -> bool:
        """Whether merging the characters of both pieces gives these two again."""
        left, right = (self.names[piece] for piece in divmod(pair, len(self.names)))
        return self._merged(left + right) == [p for p in (left, right) if p]

    def _merged(self, text: str) -> list[str]:
        """``text`` after all merges, best score first."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, -np.inf) for a, b in pairwise(parts)]
        while scores and (best := max(scores)) > -np.inf:
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del scores[k]
            if k:
                scores[k - 1] = score(parts[k - 1] + parts[k], -np.inf)
            if k < len(scores):
                scores[k] = score(parts[k] + parts[k + 1], -np.inf)
        return parts


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model_path: str, decode: bool = False) -> DataFrame:
    """One row per row of ``docs``: doc_id, ids, n_tokens and, if asked for, decoded.

    ``ids`` are all ids of the whole text with begin and end, as little-endian
    unsigned 32-bit integers in one binary value.  ``decoded`` is the text that
    the ids give back.  A null text counts as empty and has the two outer ids.
    The model file is read here and sent to the tasks.  Other columns of
    ``docs`` are ignored.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = _codec(model.value)
        ids = codec.encode_all([text or "" for text in batch.column("text").to_pylist()])
        columns = [batch.column("doc_id"), pa.array(ids, pa.binary())]
        if decode:
            columns.append(pa.array([codec.decode(i) for i in ids], pa.string()))
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    schema = "doc_id bigint, ids binary" + ", decoded string" * decode
    encoded = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(by_batches(make, rows=500), schema)
    return encoded.withColumn("n_tokens", F.expr("octet_length(ids) div 4"))
