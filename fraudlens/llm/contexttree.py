"""Score texts with a language model: context-tree weighting over bytes, beside a word baseline."""

from __future__ import annotations

import math
import pickle
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import corpus_table, in_fold, pieces, stored, words

DEPTH = 6
#: Contexts up to this many bytes are weighed on the driver: at most 65,536 of them.
TOP = 2
END = b"\xff"
#: Bytes of text whose grams and words are counted, and later looked up, together.
BLOCK = 1 << 24
#: Bytes of training text for each bucket of grams and words.
BUCKET = 1 << 21
SLICE = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Mixes the last ``TOP + 1`` bytes of a context, and puts them back.
SPREAD = 0x9E3779
GATHER = pow(SPREAD, -1, 1 << 8 * (TOP + 1))


def grams(*texts: bytes) -> np.ndarray:
    """For every byte of some texts and their ends: the ``DEPTH`` bytes before it and itself, as a number."""
    data = END * 7 + (END * DEPTH).join(texts) + END
    keys = np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(np.uint64) & low(DEPTH + 1)
    ends = np.cumsum([len(t) + DEPTH for t in texts[:-1]], dtype=np.int64) - DEPTH
    return np.delete(keys, (ends[:, None] + np.arange(1, DEPTH)).ravel())


def body(text: str | None) -> bytes:
    """A text as the model reads it: words in lower case with one space between them."""
    return b" ".join(words(text))


def split(bodies: Iterable[bytes]) -> pa.Array:
    """The words of each body; null if it has none."""
    return pc.split_pattern(pa.array([b or None for b in bodies], pa.large_binary()), b" ")


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence of such counts."""
    def log_gamma(x):
        shift = x + 4
        return ((shift - 0.5) * np.log(shift) - shift + 0.5 * math.log(2 * math.pi)
                + 1 / (12 * shift) - np.log(x * (x + 1) * (x + 2) * (x + 3)))
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi)


def find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of values in a sorted table, and which of them are really there."""
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


def low(size: int) -> np.uint64:
    """Mask of the last ``size`` bytes of a number."""
    return np.uint64((1 << 8 * size) - 1)


def bit_nodes(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of distinct grams, sorted, and how often a zero and a one followed each.

    A node is a context and the bits already read of the next byte (after a leading one), as one
    number.
    """
    context, byte, parts = keys >> np.uint64(8) << np.uint64(8), keys & np.uint64(255), []
    for k in range(8):
        prefix = (np.uint64(1) << np.uint64(k)) | (byte >> np.uint64(8 - k))
        nodes, at = np.unique(context | prefix, return_inverse=True)
        one = np.bincount(at, n * ((byte >> np.uint64(7 - k)) & np.uint64(1)), len(nodes))
        parts.append((nodes, np.bincount(at, n, len(nodes)) - one, one))
    nodes, zero, one = map(np.concatenate, zip(*parts))
    order = np.argsort(nodes)
    return nodes[order], zero[order], one[order]


def weigh(nodes: np.ndarray, zero: np.ndarray, one: np.ndarray, split: np.ndarray | None,
          depth: int, until: int) -> tuple[list[tuple], tuple]:
    """Weigh nodes from ``depth`` up to the shorter contexts of ``until`` bytes.

    A node's weighted probability is half its own estimate and half the product of its children's,
    ``split`` (none for the deepest). Returns for every depth, deepest first, the nodes, their
    estimates, the weight of these and the places of their parents; and the parents of the last:
    nodes, zeros, ones and split.
    """
    levels = []
    for size in range(depth, until - 1, -1):
        own = log_kt(zero, one)
        both = own if split is None else np.logaddexp(own, split)
        weighted = own if split is None else both - math.log(2)
        parents, at = np.unique(nodes & low(size), return_inverse=True)
        levels.append((nodes, (one + 0.5) / (zero + one + 1), np.exp(own - both), at))
        nodes, (zero, one, split) = parents, (np.bincount(at, x, len(parents)) for x in (zero, one, weighted))
    return levels, (nodes, zero, one, split)


def mix(levels: list[tuple], given: np.ndarray, carry: np.ndarray) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """For every depth, shortest contexts first, the nodes and the mixed probability of a one.

    Each node's estimate is mixed with those above it by the weights. ``given`` is what the
    contexts above contribute, ``carry`` the weight they leave; both are returned for the deepest.
    """
    found = []
    for nodes, estimate, stay, at in reversed(levels):
        given, carry = given[at], carry[at]
        found.append((nodes, given + carry * estimate))
        given, carry = given + carry * stay * estimate, carry * (1 - stay)
    return found, given, carry


def log10_by_bits(levels: list[tuple], keys: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of grams, each bit from the deepest known node."""
    total = np.zeros(len(keys))
    context, byte = keys >> np.uint64(8) << np.uint64(8), keys & np.uint64(255)
    for k in range(8):
        node = context | (np.uint64(1) << np.uint64(k)) | (byte >> np.uint64(8 - k))
        one, left = np.full(len(keys), 0.5), np.arange(len(keys))
        for depth in range(len(levels) - 1, -1, -1):
            nodes, ones = levels[depth]
            at, hit = find(nodes, node[left] & low(depth + 1))
            one[left[hit]] = ones[at[hit]]
            left = left[~hit]
            if not len(left):
                break
        total += np.log10(np.where((byte >> np.uint64(7 - k)) & np.uint64(1) == 1, one, 1 - one))
    return total


def placed(keys: np.ndarray) -> np.ndarray:
    """Grams as numbers that sort by bucket: first the last ``TOP + 1`` bytes of the context, mixed,
    so that all longer contexts of these lie together, then the bytes before them and the last byte."""
    near = keys >> np.uint64(8)
    near &= low(TOP + 1)
    near *= np.uint64(SPREAD)
    near &= low(TOP + 1)
    near <<= np.uint64(8 * (DEPTH - TOP))
    near |= keys >> np.uint64(8 * (TOP + 2)) << np.uint64(8)
    near |= keys & np.uint64(255)
    return near


def restored(places: np.ndarray) -> np.ndarray:
    """The grams of such numbers."""
    near = (places >> np.uint64(8 * (DEPTH - TOP))) * np.uint64(GATHER) & low(TOP + 1)
    far = (places >> np.uint64(8)) & low(DEPTH - TOP - 1)
    return far << np.uint64(8 * (TOP + 2)) | near << np.uint64(8) | places & np.uint64(255)


def by_bucket(places: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of sorted numbers of ``placed``, and where each starts."""
    bucket = (places >> np.uint64(8 * (DEPTH - TOP))) * np.uint64(buckets) >> np.uint64(8 * (TOP + 1))
    starts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
    return bucket[starts].astype(np.int64), starts


def packed(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """Parts of an array, compressed with the first bytes of all numbers first, then the second."""
    return [zlib.compress(part.view(np.uint8).reshape(-1, part.itemsize).T.tobytes(), 1)
            for part in np.split(values, starts[1:])]


def unpacked(column: pd.Series, kind: type) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    return [np.ascontiguousarray(np.frombuffer(zlib.decompress(part), np.uint8).reshape(size, -1).T)
            .view(kind).ravel() for part in column]


def joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *unpacked(column, kind)])


def merged(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct numbers, sorted, with the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[starts], np.add.reduceat(n[order], starts, dtype=np.int64) if len(keys) else n


def slices(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Texts in lists of about ``SLICE`` bytes."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text) + 1
        if size >= SLICE:
            yield held
            held, size = [], 0
    if held:
        yield held


def counted(texts: list[bytes], buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every bucket of some texts its distinct grams and their counts.

    Grams are counted in slices of the texts, and the slices are merged some buckets at a time, so
    that only a small part of them is in memory twice.
    """
    parts = []
    for held in slices(texts):
        keys = placed(grams(*held))
        keys.sort()
        starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        parts.append((keys[starts], np.diff(starts, append=len(keys)).astype(np.int32)))
    # The first number of every 64th part of the buckets.
    firsts = [-(-(k * buckets // 64 << 8 * (TOP + 1)) // buckets) << 8 * (DEPTH - TOP) for k in range(65)]
    cuts = [np.searchsorted(keys, np.array(firsts, np.uint64)) for keys, _ in parts]
    for k in range(64):
        here = [(keys[at[k]:at[k + 1]], n[at[k]:at[k + 1]]) for (keys, n), at in zip(parts, cuts)]
        if any(len(keys) for keys, _ in here):
            keys, n = merged(*map(np.concatenate, zip(*here)))
            found, starts = by_bucket(keys, buckets)
            yield from zip(found.tolist(), np.split(restored(keys), starts[1:]), np.split(n, starts[1:]))


def listed(found: Iterable[bytes]) -> bytes:
    return zlib.compress(b" ".join(found), 1)


def unlisted(part: bytes) -> list[bytes]:
    return zlib.decompress(part).split()


def word_counts(texts: Iterable[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of some texts and their counts, a slice of the texts at a time."""
    parts = [split(held).flatten().value_counts() for held in slices(texts)]
    found = pa.table({name: pa.chunked_array([part.field(name) for part in parts]) for name in ("values", "counts")})
    found = found.group_by("values", use_threads=False).aggregate([("counts", "sum")])
    return found["values"].combine_chunks(), found["counts_sum"].to_numpy()


def by_parts(texts: list[bytes], found: pa.Array, times: np.ndarray, buckets: int) -> Iterator[tuple]:
    """(bucket, grams, their counts, words, their counts) for texts and the distinct words in them."""
    order = pc.sort_indices(found)
    found, times = found.take(order).to_numpy(zero_copy_only=False), times[order.to_numpy()]
    bucket = np.fromiter(map(zlib.crc32, found), np.int64, len(found)) % buckets
    order = np.argsort(bucket, kind="stable")
    names, starts = np.unique(bucket[order], return_index=True)
    spread = dict(zip(names.tolist(), zip(np.split(found[order], starts[1:]), np.split(times[order], starts[1:]))))
    none = found[:0], times[:0]
    for bucket, keys, n in counted(texts, buckets):
        yield bucket, keys, n, *spread.pop(bucket, none)
    for bucket, part in spread.items():
        yield bucket, np.zeros(0, np.uint64), np.zeros(0, np.int64), *part


@dataclass
class ContextTree:
    """A context tree that lies in the cluster: every gram and word of the training texts with its
    count, by bucket; and, on every executor, the short contexts and what they pass on to longer ones."""

    counts: DataFrame
    buckets: int
    texts: int
    top: Broadcast

    def values(self, asked: DataFrame) -> DataFrame:
        """(block, grams, found, words, times) for (block, bucket, grams, words): log10 probabilities
        of the last bytes of grams, and how often training has the words."""
        top = self.top

        def look_up(known: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            keys = unpacked(asked["grams"], np.uint64)
            if not keys:
                return pd.DataFrame({"block": [], "grams": [], "found": [], "words": [], "times": []})
            levels, given, carry = top.value
            grams, n = joined(known["grams"], np.uint64), joined(known["n"], np.int64)
            if len(grams):
                below, above = weigh(*bit_nodes(grams, n), None, DEPTH, TOP + 1)
                at = np.searchsorted(levels[-1][0], above[0])
                levels = levels + mix(below, given[at], carry[at])[0]
            distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
            found = log10_by_bits(levels, distinct).astype(np.float32)[at]
            starts = np.cumsum([0, *map(len, keys[:-1])])
            times = {w: t for part, n in zip(known["words"], unpacked(known["times"], np.int64))
                     for w, t in zip(unlisted(part), n.tolist())}
            return pd.DataFrame({
                "block": asked["block"], "grams": asked["grams"], "found": packed(found, starts),
                "words": asked["words"],
                "times": [packed(np.array([times.get(w, 0) for w in unlisted(part)], np.int64), [0])[0]
                          for part in asked["words"]]})

        return (self.counts.select("bucket", "grams", "n", "words", "times").groupBy("bucket")
                .cogroup(asked.groupBy("bucket"))
                .applyInPandas(look_up, "block long, grams binary, found binary, words binary, times binary"))

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of every gram after the bytes before it."""
        places = placed(keys)
        order = np.argsort(places)
        found, starts = by_bucket(places[order], self.buckets)
        rows = [(k, bucket, part, listed([]))
                for k, (bucket, part) in enumerate(zip(found.tolist(), packed(keys[order], starts)))]
        asked = self.counts.sparkSession.createDataFrame(rows, "block long, bucket long, grams binary, words binary")
        total = np.zeros(len(keys))
        total[order] = joined(self.values(asked).toPandas().sort_values("block")["found"], np.float32)
        return total

    def common_words(self, least: float) -> pd.DataFrame:
        """(word, n) for the words that training has at least ``least`` times."""
        def common(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in pieces(batches, 1):
                found = [w for part in batch["words"] for w in unlisted(part)]
                times = joined(batch["times"], np.int64)
                at = np.flatnonzero(times >= least)
                yield pd.DataFrame({"word": [found[k] for k in at], "n": times[at]})

        return self.counts.select("words", "times").mapInPandas(common, "word binary, n long").toPandas()


def train_tree(docs: DataFrame, text_col: str = "text") -> ContextTree:
    """Count the contexts and words of all ``docs`` and weigh the tree they make, both in the cluster.

    Every context is kept, however rare. Grams and words are counted before they are shuffled, so a
    common passage crowds no task; there are more buckets for more text. Only sums for contexts of
    ``TOP`` bytes reach the driver.
    """
    spark, docs = docs.sparkSession, docs.select(F.col(text_col).alias("text"))
    texts, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = max(64, size // BUCKET)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in blocks(batches):
            yield pd.DataFrame([(bucket, *packed(keys, [0]), *packed(n.astype(np.int64), [0]), listed(found),
                                 *packed(times, [0]))
                                for bucket, keys, n, found, times in by_parts(
                                    rows["body"], *word_counts(rows["body"]), buckets)],
                               columns=["bucket", "grams", "n", "words", "times"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        keys, n = merged(joined(parts["grams"], np.uint64), joined(parts["n"], np.int64))
        times: dict[bytes, int] = defaultdict(int)
        for part, more in zip(parts["words"], unpacked(parts["times"], np.int64)):
            for word, t in zip(unlisted(part), more.tolist()):
                times[word] += t
        found = sorted(times)
        return pd.DataFrame({
            "bucket": parts["bucket"].iloc[:1], "grams": packed(keys, [0]), "n": packed(n, [0]),
            "words": [listed(found)], "times": packed(np.array([times[w] for w in found], np.int64), [0]),
            "distinct": [len(found)], "total": [sum(times.values())]})

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in pieces(batches, 1):
            nodes = bit_nodes(joined(batch["grams"], np.uint64), joined(batch["n"], np.int64))
            node, zero, one, split = weigh(*nodes, None, DEPTH, TOP + 1)[1]
            yield pd.DataFrame({"node": node.astype(np.int64), "zero": zero, "one": one, "split": split})

    schema = "bucket long, grams binary, n binary, words binary, times binary"
    counts = stored(docs.mapInPandas(count, schema).groupBy("bucket")
                    .applyInPandas(merge, f"{schema}, distinct long, total long"), "grams")
    short = (counts.select("grams", "n").mapInPandas(sums, "node long, zero double, one double, split double")
             .groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zero", "one", "split")))
             .toPandas().sort_values("node"))
    if short.empty:
        short = pd.DataFrame({"node": [0], "zero": [0.0], "one": [0.0], "split": [0.0]})
    levels, _ = weigh(short["node"].to_numpy(np.uint64), *(short[c].to_numpy() for c in ("zero", "one", "split")),
                      TOP, 0)
    return ContextTree(counts, buckets, texts, spark.sparkContext.broadcast(mix(levels, np.zeros(1), np.ones(1))))


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of batches with ``body`` for ``text``, in blocks of about ``BLOCK`` bytes."""
    held, size = [], 0
    for batch in pieces(batches):
        held.append(batch.drop(columns="text").assign(body=[body(t) for t in batch["text"]]))
        size += sum(map(len, held[-1]["body"]))
        if size >= BLOCK:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


class Lookup:
    """Values of the grams of a block, in tables of hashed places: grams that lost their place to
    another are in the next, smaller table."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.tables = []
        while len(keys):
            shift = np.uint64(64 - len(keys).bit_length())
            at = (keys * MIX) >> shift
            # No gram has all bits set.
            known, found = np.full(1 << (64 - int(shift)), ~np.uint64(0)), np.zeros(1 << (64 - int(shift)), np.float32)
            known[at], found[at] = keys, values
            self.tables.append((shift, known, found))
            lost = known[at] != keys
            keys, values = keys[lost], values[lost]

    def log10(self, texts: Iterable[bytes]) -> np.ndarray:
        """Log10 probability of each text."""
        sums = [np.zeros(0)]
        for held in slices(texts):
            keys = grams(*held)
            total, left = np.zeros(len(keys)), slice(None)
            for shift, known, found in self.tables:
                at = (keys * MIX) >> shift
                total[left] = found[at]
                lost = np.flatnonzero(known[at] != keys)
                keys, left = keys[lost], lost if isinstance(left, slice) else left[lost]
            sums.append(np.add.reduceat(total, np.cumsum([0, *(len(t) + 1 for t in held[:-1])])))
        return np.concatenate(sums)


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                rarest: int = 1 << 20) -> DataFrame:
    """Score every text by the context tree and by single words, both learned from ``training``.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (words drawn by their counts plus one) and ``score``, the
    tree's log10 probability of the text; null texts count as empty. ``bits_per_byte`` is the code
    length per byte that the tree needs. Rows that repeat an id and text are scored alike.

    Words that make up at least one in ``rarest`` tokens are broadcast, so never more than that many; a
    block of texts asks for each rarer word once, as for its grams.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tree = train_tree(training, text_col)
    buckets, ends = tree.buckets, tree.texts
    distinct, total = tree.counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("distinct", "total"))).first()
    distinct, total = distinct + (ends > 0), total + ends
    top = tree.common_words(total / rarest)
    known = spark.sparkContext.broadcast(
        (pa.array(top["word"], pa.large_binary()), np.log10(top["n"].to_numpy() + 1.0)))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        for block, rows in enumerate(blocks(batches), first):
            for piece in pieces([rows]):
                yield pd.DataFrame({"block": [block], "texts": [zlib.compress(pickle.dumps(piece), 1)],
                                    "bucket": None, "grams": None, "words": None})
            seen, n = word_counts(rows["body"])
            rare = pc.invert(pc.is_in(seen, value_set=known.value[0]))
            asked = [(bucket, *packed(keys, [0]), listed(found)) for bucket, keys, _, found, _ in
                     by_parts(rows["body"], seen.filter(rare), n[rare.to_numpy(zero_copy_only=False)], buckets)]
            yield pd.DataFrame(asked, columns=["bucket", "grams", "words"]).assign(block=block, texts=None)

    def by_words(bodies: pd.Series, values: pd.DataFrame) -> dict[str, np.ndarray]:
        found, logs = known.value
        rare = pa.array([w for part in values["words"] for w in unlisted(part)], pa.large_binary())
        logs = np.concatenate([logs, np.log10(joined(values["times"], np.int64) + 1.0)])
        each = split(bodies)
        logs = logs[pc.index_in(each.flatten(), value_set=pa.concat_arrays([found, rare])).to_numpy()]
        n = pc.list_value_length(each).fill_null(0).to_numpy()
        text = np.repeat(np.arange(len(n)), n)
        # Only words that training lacks have a logarithm of zero.
        return {"n_tokens": n + 1, "n_known": np.bincount(text, logs > 0, len(n)).astype(np.int64) + (ends > 0),
                "base": np.bincount(text, logs, len(n)) + math.log10(ends + 1)}

    def score(texts: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        rows = pd.concat([pickle.loads(zlib.decompress(part)) for part in texts["texts"]], ignore_index=True)
        found = by_words(rows["body"], values)
        lookup = Lookup(joined(values["grams"], np.uint64), joined(values["found"], np.float32))
        return pd.DataFrame({"id": rows["id"], **found, "score": lookup.log10(rows["body"]),
                             "bytes": rows["body"].map(len) + 1})

    id_type = docs.schema["id"].dataType.simpleString()
    asked = stored(docs.mapInPandas(ask, "block long, texts binary, bucket long, grams binary, words binary"), "blocks")
    texts = asked.filter("bucket IS NULL").select("block", "texts")
    values = tree.values(asked.filter("bucket IS NOT NULL").select("block", "bucket", "grams", "words"))
    scored = texts.groupBy("block").cogroup(values.groupBy("block")).applyInPandas(
        score, f"id {id_type}, n_tokens long, n_known long, base double, score double, bytes long")
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        "score", (-F.col("score") * math.log2(10) / F.col("bytes")).alias("bits_per_byte"))


def document_likelihood(spark: SparkSession, path: str) -> DataFrame:
    """Score all documents with a model of six of their seven folds."""
    docs = corpus_table(spark, path, "documents")
    held_out = in_fold("doc_id", 7, 2)
    return score_texts(docs, docs.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        "score", "bits_per_byte")
