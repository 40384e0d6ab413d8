"""Cut passages that an earlier document, or an earlier place in the same one, has already.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier.
Comparing the strings at every place of the corpus would move it many times
over, so the work is narrowed down in steps, each of them exact:

* The smallest hash of the short strings inside a long one is the same wherever
  the long one occurs.  Neighbouring places with the same smallest hash form a
  stretch, and only stretches whose hash occurs again can hold a repeat.
* A stretch that is the same, byte for byte, as one of a smaller doc_id goes as
  a whole.  Most of a copied passage is settled here, by hashes alone.
* What is left are stretches that agree in part, at the ends of copied passages.
  The strings at each of their places are sorted together, and all but the first
  of equal ones go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.repeats import with_repeated_key
from ledgerloom.llm.words import TextSlice, by_batches, mix, running_hash, slices, span_hash
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.sources.storage import remove_scratch, scratch_table, scratch_tables

_PART = 48  # bytes of the short strings
_SENT_BYTES = 32 << 20  # places found in the corpus are sent to all tasks up to this size, else joined by a shuffle


def _string_hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray, kind: int = 0) -> np.ndarray:
    return mix(span_hash(sums, begin, end) ^ np.uint64(kind << 62))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, worst: int) -> np.ndarray:
    """``pick`` of each ``width`` neighbours, from the end of one block and the beginning of the next."""
    blocks = np.full(-(-len(values) // width) * width, worst, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    to_end = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = pick.accumulate(blocks, axis=1).ravel()
    n = len(values) - width + 1
    return pick(to_end[:n], from_start[width - 1 : width - 1 + n])


def _runs(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Ascending places joined to rows of text, start and number of places."""
    first = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(text) != 0))[: len(at)])
    return np.stack([text[first], at[first], np.diff(np.append(first, len(at)))])


def stretches(texts: TextSlice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of each text, their hashes, and places that repeat within a stretch.

    The first array has rows of text, start and places, the number of strings of
    ``length`` bytes that start in the stretch; the second has the smallest hash
    and the stretch's own.  The third is like the first.
    """
    data, none = texts.data, np.zeros((3, 0), np.int64)
    n, width = len(data) - length + 1, length - _PART + 1
    if n <= 0:
        return none, none[:2].astype(np.uint64), none
    sums = running_hash(data)
    at = np.arange(len(data) - _PART + 1)
    parts = _string_hashes(sums, at, at + _PART)
    least = _sliding(parts, width, np.minimum, np.iinfo(np.uint64).max)
    text = np.repeat(np.arange(len(texts)), np.diff(texts.starts))
    place = np.flatnonzero(np.arange(n) + length <= texts.starts[1:][text[:n]])
    if not len(place):
        return none, none[:2].astype(np.uint64), none
    owner, low = text[place], least[place]
    first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (low[1:] != low[:-1])))
    places, start = np.diff(np.append(first, len(place))), place[first]
    own = _string_hashes(sums, start, start + places + length - 1)
    found = np.stack([text[start], start - texts.starts[text[start]], places])

    # Text of short period has the same smallest hash twice in a row, and may repeat inside one stretch.
    around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    smallest = np.flatnonzero(parts == _sliding(around, width, np.maximum, 0))
    twice = smallest[1:][parts[smallest[1:]] == parts[smallest[:-1]]]
    here = place[np.isin(low, parts[twice])] if len(twice) else place[:0]
    hashes = _string_hashes(sums, here, here + length)
    order = np.lexsort((here, hashes, text[here]))
    later = np.zeros(len(order), bool)
    later[1:] = (hashes[order][1:] == hashes[order][:-1]) & (text[here[order]][1:] == text[here[order]][:-1])
    again = np.sort(here[order][later])
    inside = _runs(text[again], again) if len(again) else none
    inside[1] -= texts.starts[inside[0]]
    return found, np.stack([least[start], own]), inside


def _stretch_table(docs: DataFrame, length: int) -> DataFrame:
    """All stretches of the corpus; what a text repeats within itself has no hashes."""

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, tables = batch.column("doc_id"), []
        for texts in slices(batch.column("text")):
            found, hashes, inside = stretches(texts, length)
            key = np.stack([found[1], found[2], *hashes.view(np.int64), found[0]])
            order = np.lexsort(key)
            same = (key[1:, order][:, 1:] == key[1:, order][:, :-1]).all(0)
            known = np.zeros(len(order) + inside.shape[1], bool)
            known[order[1:]] = same
            known[len(order) :] = True
            text, start, places = np.concatenate([found, inside], 1)
            columns = [ids.take(pa.array(texts.first + text)), pa.array(start), pa.array(places)]
            both = np.concatenate([hashes.view(np.int64), np.zeros((2, inside.shape[1]), np.int64)], 1)
            tables.append(pa.RecordBatch.from_arrays([*columns, *(pa.array(h, mask=known) for h in both)], ["doc_id", "start", "places", "least", "own"]))
        return pa.Table.from_batches(tables).combine_chunks().to_batches()[0] if sum(map(len, tables)) else tables[0]

    rows = docs.filter("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(by_batches(make), "doc_id bigint, start bigint, places bigint, least bigint, own bigint")


def repeated_places(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, start, places: strings of ``length`` bytes that also start earlier, as runs of their places."""
    earlier = len(scratch_tables())
    table = scratch_table(_stretch_table(docs, length), "stretches")
    all_stretches = scratch_tables()[earlier:]
    within = scratch_table(table.filter("least is null").select("doc_id", "start", "places"), "within")
    found = scratch_table(with_repeated_key(table.filter("least is not null"), "least", ["own", "doc_id", "start"]), "repeated")
    remove_scratch(all_stretches)  # the largest table by far, and all that is needed of it is written
    kinds = scratch_table(found.groupBy("least", "own", "places").agg(F.min("doc_id").alias("first_doc")), "kinds")
    whole = found.join(kinds, ["least", "own", "places"]).filter("doc_id > first_doc").select("doc_id", "start", "places")

    unlike = kinds.groupBy("least").agg(F.count("*").alias("n")).filter("n > 1").select("least")
    partly = kinds.join(unlike, "least").withColumnRenamed("first_doc", "doc_id")
    partly = found.join(partly, ["least", "own", "places", "doc_id"])
    parts = partly.groupBy("doc_id").agg(F.collect_list(F.struct("start", "places")).alias("parts"))

    def strings(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, places, first, second = [], [], [], []
        for texts in slices(batch.column("text")):
            sums = running_hash(texts.data)
            for k in range(len(texts)):
                spans = batch.column("parts")[texts.first + k].as_py()
                at = np.unique(np.concatenate([np.arange(s["start"], s["start"] + s["places"]) for s in spans]))
                at = at[at + length <= texts.starts[k + 1] - texts.starts[k]]
                begin = at + texts.starts[k]
                ids.append(np.full(len(at), batch.column("doc_id")[texts.first + k].as_py()))
                places.append(at)
                first.append(_string_hashes(sums, begin, begin + length))
                second.append(_string_hashes(sums, begin, begin + length // 2, 1).astype(np.uint16))
        joined = [np.concatenate(ids), np.concatenate(places), np.concatenate(first).view(np.int64), np.concatenate(second).view(np.int16)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in joined], ["doc_id", "start", "string", "half"])

    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(broadcast_if_small(scratch_table(parts, "parts"), max_bytes=_SENT_BYTES), "doc_id")
    each = texts.mapInArrow(by_batches(strings), "doc_id bigint, start bigint, string bigint, half smallint")
    equal = scratch_table(with_repeated_key(each, "string", ["half", "doc_id", "start"]), "equal")
    place = F.struct("doc_id", "start")
    earliest = equal.groupBy("string", "half").agg(F.min(place).alias("earliest"))
    single = equal.join(earliest, ["string", "half"]).filter(place > F.col("earliest")).select("doc_id", "start", F.lit(1).cast("bigint").alias("places"))
    return within.union(whole).union(single)


def cut_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and kept, the bytes that stay.

    Texts are compared as UTF-8 bytes, so ``kept`` is binary: a cut may fall
    inside a character.  A null text is empty.  Earlier means a smaller doc_id,
    or an earlier place in the same text.  Rows without a doc_id stay whole and
    are earlier than nothing.  Rows that share a doc_id count as one document,
    and what repeats in one of them is cut at the same places of the others.
    Other columns of ``docs`` are ignored.
    """
    runs = repeated_places(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "places")).alias("runs"))
    runs = broadcast_if_small(scratch_table(runs, "runs"), max_bytes=_SENT_BYTES)
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        removed, spans, kept = [], [], []
        for text, found in zip(batch.column("text"), batch.column("runs"), strict=True):
            data = np.frombuffer(text.as_buffer() or b"", np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            if found.is_valid:
                start = found.values.field("start").to_numpy()
                end = start + found.values.field("places").to_numpy() + length - 1
                np.add.at(edges, np.minimum(start, len(data)), 1)
                np.add.at(edges, np.minimum(end, len(data)), -1)
            gone = np.cumsum(edges)[:-1] > 0
            removed.append(int(gone.sum()))
            spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum()))
            kept.append(data[~gone].tobytes())
        columns = [batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_removed", "n_spans", "kept"])

    schema = "doc_id bigint, n_removed bigint, n_spans bigint, kept binary"
    done = rows.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(by_batches(cut), schema)
    return done.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("bigint").alias("n_bytes"), "n_removed", "n_spans", "kept")
