"""Filter documents by limits that follow each language and source.

A fixed limit that suits prose rejects good tables of another source.  Here the
limits come from the data: quantile sketches of each measure are built per
language and source, and merged to one per language and one for everything.  A
document must stay within the usual range of its group.  Small groups use the
merged sketch of their language, small languages that of all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.ranking import group_key
from ledgerloom.llm.words import IS_SPACE, TextSlice, by_batches, mix, running_hash, slices, span_hash, window_hashes, words_of

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

#: For each measure, its expression and the share of a group at either end that doesn't shape its usual range.
#: Junk may fill a tenth of a group.  Documents that mostly repeat themselves are gone before, so the few that repeat
#: a little are usual, and only the last hundredth tells how much.
MEASURES = {
    "word_length": ("word_chars / n_words", 0.1),
    "symbols": ("n_symbols / n_words", 0.1),
    "dup_lines": ("n_dup_lines / n_words", 0.01),
    "repeats": ("n_repeat_words / n_words", 0.01),
}
_SKETCH_SIZE = 2000  # ranks are right to about 0.2 %, well within the smallest share above


def _count_of_repeats(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by text and hash, and whether each item in that order equals the one before it."""
    order = np.lexsort((hashes, text))
    same = np.zeros(len(order), bool)
    same[1:] = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    return order, same


def measure(texts: TextSlice, window: int = 8) -> np.ndarray:
    """The counts of a slice, one row for each name in ``_COUNTS``."""
    data, starts = texts.data, texts.starts

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[starts])

    words = words_of(texts)
    inside = ~IS_SPACE[data]
    sums = running_hash(data)
    begin = np.union1d(starts[:-1], np.flatnonzero(data == 10) + 1)
    begin = begin[begin < len(data)]
    end = np.minimum(np.append(begin[1:], len(data)), len(data))
    end = end - ((end > begin) & (data[end - 1] == 10))
    letters = np.concatenate([[0], np.cumsum(inside)])
    begin, end = (x[letters[end] > letters[begin]] for x in (begin, end))
    line_text = np.searchsorted(starts, begin, "right") - 1
    lines = mix(span_hash(sums, begin, end) ^ (end - begin).astype(np.uint64))
    order, same = _count_of_repeats(line_text, lines)
    dup_lines = np.bincount(line_text[order][same], minlength=len(texts))

    hashes, at = window_hashes(words, window)
    order, same = _count_of_repeats(words.text[at], hashes)
    again = same.copy()
    again[:-1] |= same[1:]
    cover = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(cover, at[order][again], 1)
    np.add.at(cover, at[order][again] + window, -1)
    repeated = np.bincount(words.text[np.cumsum(cover[:-1]) > 0], minlength=len(texts))
    return np.stack([words.count, per_text(inside & (data & 0xC0 != 0x80)), per_text(_SYMBOL[data]), dup_lines, repeated])


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of each row of ``docs``; a null text counts as empty."""

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.concatenate([measure(texts) for texts in slices(batch.column("text"))], 1)
        kept = [batch.column(c) for c in ("doc_id", "lang", "source")]
        return pa.RecordBatch.from_arrays([*kept, *(pa.array(c, pa.int64()) for c in counts)], ["doc_id", "lang", "source", *_COUNTS])

    schema = "doc_id bigint, lang string, source string, " + ", ".join(f"{c} bigint" for c in _COUNTS)
    return docs.select(F.col("doc_id").cast("bigint"), "lang", "source", "text").mapInArrow(by_batches(make), schema)


def group_limits(measured: DataFrame, small: int = 100, reach: float = 3.0) -> DataFrame:
    """Lowest and highest allowed value of each measure per group: group_lang, group_source, low_*, high_*.

    The usual range lies between the outer quantiles of a measure.  Each limit
    is beyond its end by ``reach`` times the distance of that end from the
    median.  Where the range is a single value, only that value is allowed.
    Groups of fewer than ``small`` documents take the limits of their language,
    or of all documents.
    """
    sketches = [F.kll_sketch_agg_double(m, _SKETCH_SIZE).alias(m) for m in MEASURES]
    merged = [F.kll_merge_agg_double(m, _SKETCH_SIZE).alias(m) for m in MEASURES]
    groups = measured.groupBy("group_lang", "group_source").agg(F.count("*").alias("n"), *sketches)
    languages = groups.groupBy("group_lang").agg(F.sum("n").alias("n"), *merged)
    everything = languages.agg(F.sum("n").alias("n"), *merged)  # one row

    def limits(sketched: DataFrame, keys: list[str], name: str) -> DataFrame:
        fields = []
        for m, (_, tail) in MEASURES.items():
            low, middle, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (tail, 0.5, 1 - tail))
            fields += [(low - reach * (middle - low)).alias(f"low_{m}"), (high + reach * (high - middle)).alias(f"high_{m}")]
        return sketched.select(*keys, F.when(F.col("n") >= small, F.struct(*fields)).alias(name))

    own = limits(groups, ["group_lang", "group_source"], "own")
    both = own.join(limits(languages, ["group_lang"], "wider"), "group_lang").crossJoin(
        F.broadcast(limits(everything.withColumn("n", F.lit(small)), [], "widest"))
    )
    return both.select("group_lang", "group_source", F.coalesce("own", "wider", "widest").alias("limits")).select("group_lang", "group_source", "limits.*")


def judge_documents(counts: DataFrame, min_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Add base_failed and kept to the rows of ``text_counts``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``most_repeated`` percent of them in repeated windows.  ``kept``: it isn't,
    and all measures lie within the limits of the document's group.  Only
    documents that pass the first test shape the limits.  Null languages and
    sources are groups of their own.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = counts.withColumn("base_failed", failed)
    rows = rows.withColumns({"group_lang": group_key(F.col("lang")), "group_source": group_key(F.col("source"))})
    rows = rows.withColumns({m: F.when(F.col("n_words") > 0, F.expr(e)).cast("double") for m, (e, _) in MEASURES.items()})
    within = F.lit(True)
    for m in MEASURES:
        within &= F.col(m).between(F.col(f"low_{m}"), F.col(f"high_{m}"))
    limits = group_limits(rows.filter("not base_failed"))
    judged = rows.join(limits, ["group_lang", "group_source"], "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True)))
    return judged.select(*counts.columns, "base_failed", "kept")
