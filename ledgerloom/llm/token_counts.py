"""Count the tokens of texts with a finite-state transducer compiled from a SentencePiece BPE model.

The transducer reads a text one character at a time.  Each transition says by
how much the number of tokens of the text read so far changes: by one for a new
token, by nothing or less where the character joins earlier tokens into one.
Counting so takes no merging of pairs and gives the library's own number.

Two facts make the states finite.  Neighbouring tokens that survive merging as a
pair survive it in any text, so the last token of a text is the one that fits
the last token of what is before it.  And a later token can only begin where the
characters since then begin some piece, so a state only remembers these places,
each with the last token before it.  States and transitions are compiled when a
text first needs them, and kept for all later texts of the process.

Texts are cut into chunks, and one step reads a character of every chunk.  Words
begin in the same state wherever they are.  A run of characters longer than a
chunk is cut where the state is unknown: its chunks get a map from each state
that may lead in to the state that leads out and the tokens between, and the maps
are composed by a parallel prefix scan.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import by_batches, slices

_BLANK = "▁"  # stands for a blank in pieces
_CHUNK = 64  # characters
_MOST_TRANSITIONS = 1 << 20  # kept from one slice of texts to the next
_MOST_RECENT = 1 << 15  # of these, not yet in the arrays
_CODE_POINTS = 0x110000

State = tuple[tuple[str, str, int], ...]
#: Nothing read that a later token could join.
_FRESH: State = (("", "", 0),)


class TokenCounter:
    """A transducer from texts to numbers of tokens; see the module's docstring."""

    def __init__(self, model: bytes):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(len(sp)) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.scores = {sp.id_to_piece(i): sp.get_score(i) for i in plain}
        if any(_BLANK in piece.lstrip(_BLANK) for piece in self.scores):
            raise ValueError("the model's pieces must not reach from one word into the next")
        if not any(sp.is_byte(i) for i in range(len(sp))):
            raise ValueError("the model must have byte pieces for unknown characters")
        self.begins = {piece[:k] for piece in self.scores for k in range(1, len(piece))}
        # Characters without a piece become one token per byte; only their length matters.
        self.letters = ["", "", "", "", *sorted({c for piece in self.scores for c in piece})]
        self.letter_of = np.repeat(np.arange(4, dtype=np.int16), np.diff([0, 0x80, 0x800, 0x10000, _CODE_POINTS]))
        self.letter_of[[ord(c) for c in self.letters[4:]]] = np.arange(4, len(self.letters))
        self.survives, self.merges = lru_cache(1 << 17)(self._survives), lru_cache(1 << 15)(self._merges)
        self._forget()

    def _forget(self) -> None:
        self.states, self.numbers = [_FRESH], {_FRESH: 0}
        # Transitions in order of state and letter; the last one is never met.
        self.keys = np.array([np.iinfo(np.int64).max])
        self.targets, self.emitted = np.zeros(1, np.int32), np.zeros(1, np.int32)
        self.recent: dict[int, tuple[int, int]] = {}  # not yet in the arrays

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text, as the library encodes it without begin and end."""
        self._take_over_recent()
        if len(self.keys) > _MOST_TRANSITIONS:
            self._forget()
        texts = self.library.normalize(texts)
        ends = np.cumsum([len(t) for t in texts])
        letters = self.letter_of[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        if not len(letters):
            return np.zeros(len(texts), np.int64)
        blank = letters == self.letter_of[ord(_BLANK)]
        fresh = blank.copy()
        fresh[1:] &= ~blank[:-1]
        fresh[0] = True
        fresh[ends[ends < len(letters)]] = True
        runs = np.flatnonzero(fresh)
        pieces = -(-np.diff(np.append(runs, len(letters))) // _CHUNK)
        first = np.cumsum(pieces) - pieces  # chunk at which each run begins
        inside = np.arange(pieces.sum()) - np.repeat(first, pieces)
        start = np.repeat(runs, pieces) + inside * _CHUNK
        tokens = self._composed(letters, start, np.diff(np.append(start, len(letters))), inside > 0)[first]
        return np.diff(np.append(0, np.append(0, np.cumsum(tokens))[np.searchsorted(runs, ends)]))

    def _composed(self, letters: np.ndarray, start: np.ndarray, size: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """Tokens from the beginning of each chunk to the end of its run, when nothing is before the chunk.

        ``inner`` marks chunks that continue the one before them.
        """
        follows = np.append(inner[1:], False)
        chunk, entry = np.arange(len(start)), np.zeros(len(start), np.int64)
        known = {}  # one entry of a chunk's map: its place in the lists below
        chunks, exits, tokens = [], [], []
        while len(chunk):
            out, n = self._read(letters, start[chunk], size[chunk], entry)
            base = sum(map(len, chunks))
            chunks.append(chunk), exits.append(out), tokens.append(n)
            mapped = np.flatnonzero(inner[chunk])
            known.update(zip(zip(chunk[mapped].tolist(), entry[mapped].tolist(), strict=True), (base + mapped).tolist(), strict=True))
            on = follows[chunk]
            wanted = set(zip((chunk[on] + 1).tolist(), out[on].tolist(), strict=True)) - known.keys()
            chunk, entry = np.array(sorted(wanted), np.int64).reshape(-1, 2).T
        chunks, exits, tokens = np.concatenate(chunks), np.concatenate(exits), np.append(np.concatenate(tokens), 0)
        after = np.full(len(tokens), len(chunks))  # the last place stands for the end of a run
        for at in np.flatnonzero(follows[chunks]).tolist():
            after[at] = known[int(chunks[at]) + 1, int(exits[at])]
        while (after < len(chunks)).any():
            tokens = tokens + tokens[after]
            after = after[after]
        return tokens[: len(start)]

    def _read(self, letters: np.ndarray, start: np.ndarray, size: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state after each chunk and the tokens that it adds."""
        order = np.argsort(-size, kind="stable")
        start, state, tokens = start[order], entry[order].astype(np.int64), np.zeros(len(order), np.int64)
        active = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), "left")
        for k, n in enumerate(active.tolist()):
            keys = state[:n] * len(self.letters) + letters[start[:n] + k]
            at = np.searchsorted(self.keys, keys)
            targets, emitted = self.targets[at], self.emitted[at]
            new = self.keys[at] != keys
            if new.any():
                targets[new], emitted[new] = self._look_up_recent(keys[new])
            state[:n] = targets
            tokens[:n] += emitted
        back = np.argsort(order)
        return state[back], tokens[back]

    def _look_up_recent(self, keys: np.ndarray) -> np.ndarray:
        """Targets and emitted tokens of transitions that are not in the arrays; new ones are compiled."""
        keys, place = np.unique(keys, return_inverse=True)
        found = np.array([self.recent.get(key) or self._compile(key) for key in keys.tolist()])[place]
        if len(self.recent) > _MOST_RECENT:
            self._take_over_recent()
        return found.T

    def _compile(self, key: int) -> tuple[int, int]:
        state, letter = divmod(key, len(self.letters))
        target, emitted = (_FRESH, letter + 1) if letter < 4 else self._follow(self.states[state], self.letters[letter])
        number = self.numbers.setdefault(target, len(self.states))
        if number == len(self.states):
            self.states.append(target)
        found = self.recent[key] = number, emitted
        return found

    def _take_over_recent(self) -> None:
        """Put recent transitions into the arrays, all at once, as each time copies the arrays."""
        if self.recent:
            keys = np.array(sorted(self.recent))
            at = np.searchsorted(self.keys, keys)
            targets, emitted = np.array([self.recent[key] for key in keys.tolist()]).T
            self.keys = np.insert(self.keys, at, keys)
            self.targets, self.emitted = np.insert(self.targets, at, targets), np.insert(self.emitted, at, emitted)
            self.recent = {}

    def _follow(self, state: State, letter: str) -> tuple[State, int]:
        """The state after ``letter`` and the change in the number of tokens.

        A state lists the places where a later token may begin: the characters
        since then, the last token before, and the tokens up to there less those
        up to now.
        """
        for since, before, tokens in state:
            token = since + letter
            if token in self.scores and self.survives(before, token):
                break
        change = tokens + 1
        still = [(since + letter, before, tokens - change) for since, before, tokens in state if since + letter in self.begins]
        return (*still, ("", token, 0)), change

    def _survives(self, left: str, right: str) -> bool:
        """Whether merging the characters of both, best pair first, ends in these two.

        Each side merges as it does alone, until a pair across the edge is the best.
        """
        if not left:
            return bool(self.merges(right))
        if not (self.merges(left) and self.merges(right)):
            return False
        ours, theirs = iter(self.merges(left)), iter(self.merges(right))
        (a, _, last), (b, first, _) = next(ours), next(theirs)
        while True:
            across = self.scores.get(last + first, -np.inf)
            if across > a and across >= b:  # of equal pairs, the first one is merged
                return False
            if a == b == -np.inf:
                return True
            if a >= b:
                a, _, last = next(ours)
            else:
                b, first, _ = next(theirs)

    def _merges(self, piece: str) -> list[tuple[float, str, str]]:
        """The score of each merge that makes ``piece`` of its characters, with the first and last part before it.

        At the end stands the whole piece, with nothing left to merge.  The list is
        empty if other pieces come out.
        """
        parts, steps = [*piece], []
        while True:
            pairs = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(pairs, default=-np.inf)
            steps.append((best, parts[0], parts[-1]))
            if best == -np.inf:
                return steps if len(parts) == 1 else []
            k = pairs.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]


@lru_cache(2)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_tokens and over_limit.

    ``n_tokens`` are the tokens of the whole text without begin and end, and
    ``over_limit`` says that they are more than ``limit``.  A null text counts as
    empty and has none.  Rows that share a doc_id or a text are counted each on
    its own.  The model file is read here and sent to the tasks.  Other columns
    of ``docs`` are ignored.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        counter, tokens = _counter(model.value), []
        for part in slices(batch.column("text")):
            texts = [part.data[a:b].tobytes().decode() for a, b in zip(part.starts[:-1], part.starts[1:], strict=True)]
            tokens.append(counter.count(texts))
        return pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.concatenate(tokens))], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    rows = docs.select(F.col("doc_id").cast("bigint"), size, "text")
    counted = rows.mapInArrow(by_batches(make), "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
