"""Join documents whose sets of word shingles are similar, found by PartEnum signatures."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.common import components, corpus_table, pieces, stored

MIX = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 1 << 26


class WordIds(dict):
    """64-bit hash of each word, remembered; forgets all when it holds too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 100_000:
            self.clear()
        self[word] = value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str | None, ids: WordIds, longest: int = 64) -> np.ndarray:
    """64-bit hash of each word of a text, the same as ``words`` finds. All words are hashed
    together, eight bytes at a time; those of more than ``longest`` bytes one by one."""
    raw = (text or "").encode().lower() + bytes(8)
    chars = np.frombuffer(raw, np.uint8)[:-8]
    edge = np.ones(len(chars) + 2, bool)
    edge[1:-1] = (chars == 32) | ((chars >= 9) & (chars <= 13))
    edges = np.flatnonzero(edge[1:] != edge[:-1])
    start, size = edges[::2], edges[1::2] - edges[::2]
    eight = np.ndarray(len(chars) + 1, "<u8", raw, strides=(1,))  # the eight bytes from each place on
    found = scramble(size.astype(np.uint64))
    left = np.flatnonzero(size <= longest)
    for done in range(0, longest, 8):
        left = left[size[left] > done]
        if not len(left):
            break
        unused = np.maximum(8 - (size[left] - done), 0).astype(np.uint64) * np.uint64(8)
        part = eight[start[left] + done] << unused
        found[left] = scramble(scramble(found[left] ^ part))
    for at in np.flatnonzero(size > longest):
        found[at] = ids[raw[start[at]:start[at] + size[at]]]
    return found


@cache
def place_weights(width: int) -> np.ndarray:
    """An odd 64-bit factor for each place of a run. They are unrelated, so that runs of the same
    words in another order differ in their weighted sums."""
    return np.frombuffer(hashlib.shake_128(b"places").digest(8 * width), "<u8") | np.uint64(1)


def shingle_set(text: str | None, ids: WordIds, width: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct runs of ``width`` words. A shorter text is one
    run; null and texts without a word have none."""
    w = word_hashes(text, ids)
    runs = max(len(w) - width + 1, min(len(w), 1))
    total = np.full(runs, min(len(w), width), np.uint64)
    for k in range(min(len(w), width)):
        total += w[k:k + runs] * place_weights(width)[k]
    total = np.sort(scramble(total))
    return total[np.concatenate((total[:1] == total[:1], total[1:] != total[:-1]))]


def sketch(items: np.ndarray, bits: int) -> bytes:
    """Whether each of so many hash buckets holds an odd number of items. Sketches of two sets
    differ in at most as many bits as the sets differ in items."""
    odd = np.bincount((items % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def signatures(items: np.ndarray, threshold: float, common: np.ndarray) -> np.ndarray:
    """PartEnum signatures of a set: two sets with a Jaccard similarity of at least ``threshold``
    share one or more.

    Sets are banded by size, a new band at each power of two; a set also signs in the next band
    when a similar set can lie there. Within a band the domain of items is split into partitions
    by hash. Similar sets differ in at most ``apart`` items, so in at most as many partitions.
    The enumerated subsets are single partitions that hold an item: of those, the first
    ``apart + 1`` in an order that all sets share are enough. Partitions made up of ``common``
    items alone come last in that order, so that a passage which many documents quote rarely
    makes them meet. A set with too few filled partitions gets one more signature for such sets.
    """
    size = len(items)
    if not size:
        return np.zeros(0, np.int64)
    largest = int(size / threshold + 1e-9)
    apart = int((size + largest) * (1 - threshold) / (1 + threshold) + 1e-9)
    usual = np.ones(size, bool)
    if len(common):
        usual = common[np.minimum(np.searchsorted(common, items), len(common) - 1)] != items
    band, found, mixed = (size - 1).bit_length(), [], scramble(items)
    for band in range(band, (largest - 1).bit_length() + 1):
        parts = max(16, (1 << band) // 3)
        part = (mixed % np.uint64(parts)).astype(np.uint16 if parts <= 1 << 16 else np.uint64)
        order = np.argsort(part, kind="stable")  # much faster for 16-bit numbers
        filled = part[order]
        first = np.flatnonzero(np.concatenate(([True], filled[1:] != filled[:-1])))
        content = np.add.reduceat(scramble(items[order] + np.uint64(band)), first)
        rare = np.logical_or.reduceat(usual[order], first)
        found.append(content[np.lexsort((content, ~rare))[:apart + 1]])
        if len(content) <= apart:
            found.append(np.array([band], np.uint64))
    return np.concatenate(found).view(np.int64)


def common_shingles(docs: DataFrame, sample: int, least: int) -> np.ndarray:
    """Shingles found in ``least`` or more of a sample of about ``sample`` documents. They only
    order signatures, so the sample affects speed and never the result. At most the shingles of
    ``sample / least`` documents reach the driver."""
    total = docs.count()
    part = docs.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30))
                       < int(min(1.0, sample / max(total, 1)) * (1 << 30)))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = WordIds()
        for batch in batches:
            found = [shingle_set(t, ids) for t in batch["text"]]
            items, counts = np.unique(np.concatenate(found or [[]]).astype(np.uint64), return_counts=True)
            yield pd.DataFrame({"item": items.view(np.int64), "n": counts})

    found = (part.select("text").mapInPandas(sets, "item long, n long").groupBy("item")
             .agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("item").toPandas())
    return np.sort(found["item"].to_numpy(np.int64).view(np.uint64))


def may_be_similar(x: str, y: str, threshold: float) -> Column:
    """Whether the sizes and sketches of rows ``x`` and ``y`` allow a similarity of ``threshold``.

    Similar sets are so close in size that the longer sketch has at most twice the other's bits.
    """
    size, sketch = (lambda r: F.col(f"{r}.n_shingles")), (lambda r: F.col(f"{r}.wide"))
    close = F.least(size(x), size(y)) >= F.greatest(size(x), size(y)) * threshold - 1e-6
    longs = F.least(F.size(sketch(x)), F.size(sketch(y)))

    def word(r: str, at: Column) -> Column:
        return F.get(sketch(r), at).bitwiseXOR(F.coalesce(F.get(sketch(r), at + longs), F.lit(0)))

    apart = F.aggregate(F.sequence(F.lit(0), longs - 1), F.lit(0),
                        lambda n, at: n + F.bit_count(word(x, at).bitwiseXOR(word(y, at))))
    return close & (apart <= (size(x) + size(y)) * ((1 - threshold) / (1 + threshold)) + 1e-6)


def similar_pairs(pairs: DataFrame, docs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The candidate pairs (a, b) whose sets really are similar.

    Pairs that sketches rule out go first, as do equal sets, which are linked already. Only texts of
    the others are shuffled. They are told by a bitmap of their hashed ids, which is broadcast: it
    never has more than a million rows of 64 bits. Other texts it lets through meet no pair.
    """
    x, y = sets.alias("x"), sets.alias("y")
    pairs = stored(pairs.join(x, F.col("a") == F.col("x.id")).join(y, F.col("b") == F.col("y.id"))
                   .filter((F.col("x.print") != F.col("y.print")) & may_be_similar("x", "y", threshold))
                   .select("a", "b"), "pairs")
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    word, bit = F.shiftright(slot, 6), F.expr("shiftleft(1L, cast(slot % 64 as int))")
    wanted = (pairs.select(F.explode(F.array("a", "b")).alias("id")).withColumn("slot", slot)
              .groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")))
    texts = (docs.withColumn("slot", slot).withColumn("word", word).join(F.broadcast(wanted), "word")
             .filter(F.col("bits").bitwiseAND(bit) != 0))
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("x")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("y")), "b"))
    percent = round(100 * threshold)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, last, other = WordIds(), None, None
        for batch in batches:
            similar = []
            for b, x, y in zip(batch["b"], batch["x"], batch["y"]):
                if b != last:  # rows arrive sorted by b
                    last, other = b, shingle_set(y, ids)
                items = shingle_set(x, ids)
                shared = len(np.intersect1d(items, other, assume_unique=True))
                similar.append(100 * shared >= percent * (len(items) + len(other) - shared))
            yield batch.loc[similar, ["a", "b"]]

    return both.select("a", "b", "x", "y").mapInPandas(compare, pairs.select("a", "b").schema)


def candidate_pairs(met: DataFrame, sets: DataFrame, threshold: float, places: int = 8) -> DataFrame:
    """The pairs (a, b) of documents in different groups that share a signature and may be similar.

    ``met`` holds (sign, id, label, low), ``low.label`` being the smallest label of the signature.
    Near copies share most of their signatures. To meet in one of them only, every document picks
    its first signature in each of ``places`` random orders; where two documents pick the same one,
    that is where they are compared. Two that never do are compared wherever they meet, so such a
    pair may repeat.
    """
    picks = [f"pick{k}" for k in range(places)]
    picked = met.groupBy("id").agg(*(F.min_by("sign", F.xxhash64("sign", F.lit(k))).alias(name)
                                     for k, name in enumerate(picks)))
    met = met.join(picked.join(sets.select("id", "n_shingles", "wide"), "id"), "id")
    x, y = met.filter("label <> low.label").alias("x"), met.alias("y")
    here = F.coalesce(*(F.when(F.col(f"x.{p}") == F.col(f"y.{p}"), F.col(f"x.{p}")) for p in picks),
                      F.col("x.sign")) == F.col("x.sign")
    once = (F.col("y.label") == F.col("y.low.label")) | (F.col("x.id") < F.col("y.id"))
    apart = (F.col("x.sign") == F.col("y.sign")) & (F.col("x.label") != F.col("y.label"))
    return (x.join(y, apart & once & here & may_be_similar("x", "y", threshold))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = 0.8, sample: int = 10_000, least: int = 3) -> DataFrame:
    """Groups of documents connected by shingle sets with a Jaccard similarity of ``threshold``.

    One row per input row: the id, ``n_shingles`` and ``component_id``, the smallest id that links
    reach. Texts without a word are linked with nothing. Rows without an id are groups of their
    own; rows that repeat an id count as one document.

    Equal sets are linked first. Of the rest, each document is compared with one other: the first
    of those it shares most signatures with. That connects large groups of copies without
    comparing all their pairs. The pass is repeated among groups that still meet, each document with
    one of another group, until it links nothing new. Then only documents that share a signature
    and are still in different groups are compared with one another, so no link between groups is
    lost; sketches of at least a bit for every two shingles rule out most of these inside the join.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, sample, least))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = WordIds()
        for batch in pieces(batches):
            found = [shingle_set(t, ids) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "n_shingles": [len(s) for s in found],
                                "print": [hashlib.md5(s.tobytes()).digest() for s in found],
                                "wide": [np.frombuffer(sketch(s, max(512, (1 << len(s).bit_length()) >> 1)), np.int64)
                                         for s in found]})

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, seen = WordIds(), set()
        for batch in pieces(batches):
            found = []
            for text in batch["text"]:
                items = shingle_set(text, ids)
                known = hashlib.md5(items.tobytes()).digest()
                found.append([] if known in seen else signatures(items, threshold, common.value))
                seen.add(known)
            yield pd.DataFrame({"id": batch["id"], "signs": found})

    sets = stored(docs.mapInPandas(describe, f"id {id_type}, n_shingles long, "
                                           "print binary, wide array<long>"), "sets")
    filled = sets.filter("n_shingles > 0 AND id IS NOT NULL")
    first = filled.groupBy("print").agg(F.min("id").alias("b"), F.max("id").alias("last")).filter("b < last")
    equal = filled.join(first, "print").select(F.col("id").alias("a"), "b").filter("a <> b")

    signed = (docs.filter("id IS NOT NULL").mapInPandas(sign, f"id {id_type}, signs array<long>")
              .select("id", F.explode("signs").alias("sign")))
    met = Window.partitionBy("sign")
    shared = stored(signed.select("sign", "id", F.min("id").over(met).alias("first"),
                                  F.max("id").over(met).alias("last"))
                    .filter("first < last").drop("last"), "shared-signatures")

    def nearest(met: DataFrame) -> DataFrame:
        """For each id the other one that it meets in most signatures."""
        return (met.groupBy("id", "first").count().groupBy("id")
                .agg(F.max_by("first", F.struct("count", "first")).alias("b")).select(F.col("id").alias("a"), "b"))

    asked = nearest(shared.filter("id <> first").select("id", "first"))
    links = stored(equal.union(similar_pairs(asked, docs, sets, threshold)), "links")
    groups = components(links, "a", "b")

    while True:
        labelled = (shared.join(groups, "id", "left")
                    .select("sign", "id", F.coalesce("component_id", "id").alias("label")))
        mixed = (labelled.groupBy("sign").agg(F.min(F.struct("label", "id")).alias("low"), F.max("label").alias("high"))
                 .filter("low.label < high"))
        open_ = stored(labelled.join(mixed, "sign").select("sign", "id", "label", "low"), "open-signatures")
        asked = nearest(open_.filter("label <> low.label").select("id", F.col("low.id").alias("first")))
        more = stored(similar_pairs(asked, docs, sets, threshold), "links")
        if more.isEmpty():
            break
        links = links.union(more)
        groups = components(links, "a", "b")
        shared = open_  # groups only grow, so no other signature can join two of them

    rest = candidate_pairs(open_, sets, threshold).distinct()
    more = stored(similar_pairs(rest, docs, sets, threshold), "links")
    groups = components(links.union(more), "a", "b")
    return (sets.join(groups, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents left when one of each group of near copies stays, with all their columns.

    That is the one with the smallest id. Where ids repeat or are missing, rows are told apart by
    id and text instead, so that no text goes because another one has its id.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        dropped = near_duplicates(docs).filter("doc_id <> component_id").select("doc_id")
        return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    keyed = docs.withColumn("_row", F.concat_ws(" ", "doc_id", F.md5(F.coalesce("text", F.lit("")))))
    dropped = near_duplicates(keyed, id_col="_row").filter("_row <> component_id").select("_row")
    return keyed.join(dropped, "_row", "left_anti").select(*docs.columns)


def document_similarity(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity of 0.8 or more."""
    return near_duplicates(corpus_table(spark, path, "documents"))
