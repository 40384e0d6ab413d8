"""Link documents whose sets of word n-grams are nearly the same, and group what is linked.

Two sets with Jaccard similarity t share at least one n-gram among the first
few of each, when both are sorted in one common order (prefix filtering).  The
order is rare-first, by exact counts at any size of the corpus: n-grams that
occur nowhere else come first and need not be kept, as they meet nothing.  If
they fill the prefix of a document, it has no near copy and drops out.  For most
documents a share of their n-grams, chosen by hash, is enough to see that.  Among
the documents left, n-grams are ranked by how many of these have them.

Pairs that meet must also pass bounds on the sizes of the sets (length filter),
on how much can still be shared after the positions where they meet (positional
filter) and on how much differs in the rest (suffix filter, on parities).  What
is left is checked once per pair on the whole sets.

A large family of near copies would still give a square number of pairs.  So
documents are first linked to one central document of each family, and after
that only pairs between different groups are looked at.  Every pair that could
join two groups is checked, so the groups are exact.

n-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.repeats import with_repeated_key
from ledgerloom.llm.words import TextSlice, by_batches, mix, slices, window_hashes, words_of
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.sources.storage import scratch_table

_PARITY_WORDS = 16  # one for each value of the first four bits of a hash
_FIRST_LOOK = 3  # eighths of all n-grams that are compared first


def ngram_sets(texts: TextSlice, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, in order of text and hash, and where each text begins.

    A text with fewer than ``n`` words has them all as one n-gram.
    """
    words = words_of(texts, lower=True)
    grams, at = window_hashes(words, n)
    text = words.text[at]
    short = np.flatnonzero((words.count > 0) & (words.count < n))
    if len(short):
        begin = np.concatenate([[0], np.cumsum(words.count)])[short]
        whole = np.zeros(len(short), np.uint64)
        for k in range(n - 1):
            there = words.count[short] > k
            whole[there] = mix(whole[there] + np.uint64(k + 1)) + words.hash[begin[there] + k]
        grams, text = np.concatenate([grams, mix(whole)]), np.concatenate([text, short])
    order = np.argsort(grams)
    # The smallest type that holds the numbers of the texts sorts several times faster.
    order = order[np.argsort(text[order].astype(np.min_scalar_type(len(texts))), kind="stable")]
    grams, text = grams[order], text[order]
    first = np.ones(len(grams), bool)
    first[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    grams, text = grams[first], text[first]
    return grams, np.searchsorted(text, np.arange(len(texts) + 1))


def _looked_at_first(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(8)) % np.uint64(8) < _FIRST_LOOK


def _postings(docs: DataFrame, n: int, first_look: bool = False) -> DataFrame:
    """One row per document and n-gram, or n-gram of the first look: doc_id, gram."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for texts in slices(batch.column("text")):
                grams, start = ngram_sets(texts, n)
                owner = np.repeat(ids[texts.first : texts.first + len(texts)], np.diff(start))
                if first_look:
                    some = _looked_at_first(grams)
                    grams, owner = grams[some], owner[some]
                yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(grams.view(np.int64))], ["doc_id", "gram"])

    return docs.mapInArrow(make, "doc_id bigint, gram bigint")


def _prefixes(docs: DataFrame, about: DataFrame, n: int, percent: int) -> DataFrame:
    """The n-grams in the prefix of each document that others have too: doc_id, gram and pos, its place in rare-first order.

    ``about`` lists the documents to compare.  Where several texts share a
    doc_id, ``pos`` is at most the place in any of them, and the longest prefix counts.
    """
    length = F.expr(f"max(n - ({percent} * n + 99) div 100 + 1)")
    sizes = about.groupBy("doc_id").agg(F.min("n").alias("n"), F.min("n_first").alias("n_first"), length.alias("length"))
    sizes = broadcast_if_small(scratch_table(sizes, "sizes"))
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")

    # A document whose prefix is filled by n-grams of its own is similar to none.
    looked = with_repeated_key(_postings(texts.join(sizes.select("doc_id"), "doc_id"), n, first_look=True), "gram", ["doc_id"])
    looked = scratch_table(looked.groupBy("doc_id").agg(F.count("*").alias("found")), "looked")
    sizes = sizes.join(looked, "doc_id", "left").filter("n_first - coalesce(found, 0) < length").select("doc_id", "n", "length")
    sizes = broadcast_if_small(scratch_table(sizes, "open"))
    shared = scratch_table(with_repeated_key(_postings(texts.join(sizes.select("doc_id"), "doc_id"), n), "gram", ["doc_id"]), "shared")
    able = shared.groupBy("doc_id").agg(F.count("*").alias("found")).join(sizes, "doc_id").filter("n - found < length")
    able = broadcast_if_small(scratch_table(able.drop("found"), "able"))
    left = scratch_table(shared.join(able.select("doc_id"), "doc_id"), "left")
    counted = left.join(left.groupBy("gram").agg(F.count("*").alias("frequency")), "gram")
    document = Window.partitionBy("doc_id")
    ranked = counted.withColumn("rank", F.dense_rank().over(document.orderBy("frequency", "gram")))
    placed = ranked.withColumn("ranks", F.max("rank").over(document)).join(able, "doc_id")
    return placed.withColumn("pos", F.expr("n - ranks + rank - 1")).filter("pos < length").select("doc_id", "gram", "pos")


def _signatures(docs: DataFrame, n: int) -> DataFrame:
    """Per document: size of its set and of what is looked at first, a 128-bit hash of the set and parities of its hashes."""

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        size, first_size, keys, parities = [], [], [], []
        for texts in slices(batch.column("text")):
            grams, start = ngram_sets(texts, n)
            count = np.diff(start)
            some = np.flatnonzero(count)
            sums = np.zeros((2, len(texts)), np.uint64)
            parity = np.zeros(len(texts) * _PARITY_WORDS, np.uint64)
            if len(some):
                at = start[:-1][some]
                sums[0, some] = np.add.reduceat(mix(grams), at)
                sums[1, some] = np.add.reduceat(mix(~grams), at)
                # n-grams are sorted, so those of one word of parities, named by their first bits, stand together.
                word = np.repeat(np.arange(len(texts)), count) * _PARITY_WORDS + (grams >> np.uint64(60)).astype(np.int64)
                first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
                parity[word[first]] = np.bitwise_xor.reduceat(np.uint64(1) << (grams & np.uint64(63)), first)
            size.append(count)
            first_size.append(np.diff(np.append(0, np.cumsum(_looked_at_first(grams)))[start]))
            keys.append(sums)
            parities.append(parity.reshape(-1, _PARITY_WORDS).T)
        key, parity = np.concatenate(keys, 1).view(np.int64), np.concatenate(parities, 1).view(np.int64)
        sizes = [pa.array(np.concatenate(x), pa.int64()) for x in (size, first_size)]
        columns = [batch.column("doc_id"), *sizes, pa.array(key[0]), pa.array(key[1]), *map(pa.array, parity)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "n_first", "key1", "key2", *_parity_names()])

    schema = f"doc_id bigint, n bigint, n_first bigint, key1 bigint, key2 bigint, {', '.join(f'{p} bigint' for p in _parity_names())}"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(by_batches(make, rows=1000), schema)


def _parity_names() -> list[str]:
    return [f"p{k}" for k in range(_PARITY_WORDS)]


def _may_match(x: str, y: str, percent: int) -> Column:
    """Whether the sets of two rows that meet at ``pos`` of each can be similar enough.

    Similar sets share at least percent / (100 + percent) of both sizes
    together.  What they can share is bounded by what follows in the smaller
    rest.  They differ in at least as many n-grams as they have unlike parities.
    """
    needed = f"{percent} * ({x}.n + {y}.n)"
    differing = " + ".join(f"bit_count({x}.{p} ^ {y}.{p})" for p in _parity_names())
    return F.expr(
        f"100 * {x}.n >= {percent} * {y}.n and 100 * {y}.n >= {percent} * {x}.n"
        f" and {100 + percent} * least({x}.n - {x}.pos, {y}.n - {y}.pos) >= {needed}"
        f" and {100 + percent} * ({x}.n + {y}.n - ({differing})) >= 2 * {needed}"
    )


def _verified(docs: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) of document ids whose whole sets are similar enough."""
    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, ends = [], [np.zeros(1, np.int64)]
        for texts in slices(batch.column("text")):
            grams, start = ngram_sets(texts, n)
            found.append(grams)
            ends.append(ends[-1][-1] + start[1:])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(found).view(np.int64)))
        return pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "grams"])

    def sets_of(side: str, name: str) -> DataFrame:
        """The sets of the documents on one side of the pairs; only these travel there."""
        ids = scratch_table(pairs.select(F.col(side).alias("id")).distinct(), "paired")
        texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").join(broadcast_if_small(ids), "id")
        return texts.mapInArrow(by_batches(sets, rows=1000), "id bigint, grams array<bigint>").toDF(side, name)

    both = pairs.join(sets_of("a", "x"), "a").join(sets_of("b", "y"), "b")
    # Sets are compared in the JVM, row by row, so that no batch of pairs with both of their sets is ever held.
    counted = both.select("a", "b", F.size("x").alias("n_x"), F.size("y").alias("n_y"), F.size(F.array_intersect("x", "y")).alias("shared"))
    return counted.filter(100 * F.col("shared") >= percent * (F.col("n_x") + F.col("n_y") - F.col("shared"))).select("a", "b")


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id.

    Documents are linked when their sets of ``n``-word n-grams have a Jaccard
    similarity of at least ``percent`` / 100; component_id is the smallest
    doc_id reachable by links.  Words are split at ASCII white space, with ASCII
    letters in lower case.  A null, empty or blank text has no n-grams and no
    links.  Rows that share a doc_id count as one document.  Rows without a
    doc_id get the group of documents with the same set, if any.  Other columns
    of ``docs`` are ignored.
    """
    signed = scratch_table(_signatures(docs, n), "signatures")

    # Documents with the same set are one class from here on, named by its smallest doc_id.
    same = signed.filter("n > 0").groupBy("key1", "key2", "n").agg(F.min("doc_id").alias("class"))
    classes = scratch_table(same, "classes")
    first = signed.select("doc_id", "n", "n_first", *_parity_names(), "key1", "key2").join(classes, ["key1", "key2", "n"]).filter("doc_id = class")
    about = scratch_table(first.drop("class", "key1", "key2").distinct(), "about")
    met = scratch_table(_prefixes(docs, about, n, percent), "met")

    # First to the document with the fewest n-grams of its own among those that share an n-gram.
    centre = met.groupBy("gram").agg(F.min(F.struct("pos", "doc_id")).alias("c"), F.max("doc_id").alias("most"), F.min("doc_id").alias("least"))
    centre = centre.filter("most <> least").select("gram", F.col("c.doc_id").alias("centre"))
    chosen = met.join(centre, "gram").filter("doc_id <> centre").groupBy("doc_id", "centre").agg(F.count("*").alias("shared"))
    blank = F.lit(0).alias("pos")
    stars = (
        chosen.join(about.select("*", blank).alias("x"), "doc_id")
        .join(about.withColumnRenamed("doc_id", "centre").select("*", blank).alias("y"), "centre")
        .filter(_may_match("x", "y", percent))
        .groupBy("doc_id")
        .agg(F.max(F.struct("shared", "centre")).alias("best"))
        .select(F.col("doc_id").alias("a"), F.col("best.centre").alias("b"))
    )
    links = scratch_table(_verified(docs, scratch_table(stars, "pairs"), n, percent), "verified")
    groups = connected_components(links)

    # Then every pair that meets and would join two groups.
    grouped = met.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    grouped = scratch_table(grouped, "grouped")
    open_grams = grouped.groupBy("gram").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo <> hi").select("gram")
    apart = grouped.join(open_grams, "gram").join(about, "doc_id")
    across = (
        apart.alias("x")
        .join(apart.alias("y"), F.expr("x.gram = y.gram and x.component < y.component") & _may_match("x", "y", percent))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .distinct()
    )
    more = _verified(docs, scratch_table(across, "pairs"), n, percent)
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    named = classes.join(groups.withColumnRenamed("node", "class"), "class", "left")
    named = named.select("key1", "key2", "n", F.coalesce("component", "class").alias("component"))
    return signed.join(named, ["key1", "key2", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
