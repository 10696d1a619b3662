"""Audit sources against one another: how far their word distributions differ, and by which words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.common import corpus_table, stored

#: Lower-cases A-Z and turns every other ASCII character into a space.
LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)).lower()
SCALE = 1_000_000_000
#: Bytes of text whose words are counted together.
BLOCK_BYTES = 1 << 24
#: Postings whose meetings with others are worked out together.
BLOCK = 1 << 20


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) for parts of the documents: occurrences of each term and the
    documents holding it. Blank ends of a text count as an empty term.

    A block of texts is translated and cut into words as a whole; then each word is a number.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            starts = np.unique(np.cumsum(sizes) // BLOCK_BYTES, return_index=True)[1].tolist()
            for start, end in pairwise([*starts, len(batch)]):
                yield counted(batch.slice(start, end - start))

    def counted(rows: pa.RecordBatch) -> pa.RecordBatch:
        text = rows["text"]
        _, ends, data = text.buffers()
        plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(LETTERS))
        words = pc.ascii_split_whitespace(
            pa.Array.from_buffers(pa.string(), len(text), [None, ends, plain], offset=text.offset))
        coded = words.flatten().dictionary_encode()
        terms = len(coded.dictionary)
        lang, source = rows["lang"].dictionary_encode(), rows["source"].dictionary_encode()
        sources = len(source.dictionary)
        group = lang.indices.to_numpy().astype(np.int64) * sources + source.indices.to_numpy()
        doc = np.repeat(np.arange(len(text)), pc.list_value_length(words).to_numpy())
        used, n = np.unique(doc * terms + coded.indices.to_numpy(), return_counts=True)
        key = group[used // terms] * terms + used % terms
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        group, term = np.divmod(key[order][first], terms)
        return pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(group // sources)), source.dictionary.take(pa.array(group % sources)),
             coded.dictionary.take(pa.array(term)), pa.array(np.add.reduceat(n[order], first)),
             pa.array(np.diff(first, append=len(order)))], ["lang", "source", "term", "n", "docs"])

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def share(count: Column, total: Column, terms: Column) -> Column:
    """One more than the billionths, rounded down, that a term with one occurrence added has of all
    occurrences with one added for every term. Two steps of division keep it exact in 64 bits for
    up to 9e13 occurrences."""
    div = lambda a, b: F.call_function("div", a, b)
    part, whole = (count + 1) * F.lit(100_000).cast("long"), total + terms
    return 1 + div(part, whole) * 10_000 + div(part % whole * 10_000, whole)


def gap(p: Column, q: Column) -> Column:
    """(p - q)^2 / q, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def shared_terms(index: DataFrame) -> DataFrame:
    """(lang, source, item, value): what terms that two groups both have add to their divergence.

    ``index`` has a row for each term with ``postings``, the groups that have it. Each group visits
    its terms, and through them scatters into one row of sums with a place for every peer. A task
    sends one value for each two groups that meet in it, never the meetings themselves. Values are
    relative to those that both terms would add if each were absent from the other group.
    """
    def far(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    def rows_of(lang: str, terms: pd.DataFrame) -> Iterator[pd.DataFrame]:
        size = terms["p"].map(len).to_numpy()
        first = np.cumsum(size) - size
        source, p, absent = (np.concatenate(terms[c].to_list()) for c in ("source", "p", "absent"))
        peer, names = pd.factorize(source)
        term = np.repeat(np.arange(len(terms)), size)
        order = np.argsort(peer, kind="stable")
        for group, mine in enumerate(np.split(order, np.cumsum(np.bincount(peer))[:-1])):
            met = size[term[mine]]
            at = np.arange(met.sum()) + np.repeat(first[term[mine]] - np.cumsum(met) + met, met)
            mine = np.repeat(mine, met)
            sums = np.zeros(len(names), np.int64)
            np.add.at(sums, peer[at], far(p[mine], p[at]) - far(p[mine], absent[at])
                      - far(absent[mine], p[at]) + far(absent[mine], absent[at]))
            yield pd.DataFrame({"lang": lang, "source": names[group], "item": names, "value": sums})

    def scatter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, found = ["lang", "source", "item"], []
        for batch in batches:
            for lang, terms in batch.groupby("lang"):
                meetings = (terms["p"].map(len) ** 2).cumsum()
                for _, block in terms.groupby(meetings // BLOCK):
                    found += rows_of(lang, block)
            if found:
                found = [pd.concat(found).groupby(key, as_index=False)["value"].sum()]
            if found and len(found[0]) > BLOCK:
                yield found.pop()
        yield from found

    return index.select("lang", "postings.source", "postings.p", "postings.absent").mapInPandas(
        scatter, "lang string, source string, item string, value long")


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_docs: int = 3, top: int = 200) -> DataFrame:
    """How the sources of each language differ in their words.

    Terms are runs of letters and non-ASCII characters, A-Z lower-cased; each language keeps those
    in ``min_docs`` of its documents or more. A group is a language and a source; null counts as an
    empty name or text. A group gives every kept term a share p in billionths, with one occurrence
    added so that none is zero. Rows, ranked by falling value, equal ones by item:

    * part ``pair``: for each other source of the language, the sum over all kept terms of
      (p - q)^2 / q, q being the other source's share; 0 when the language keeps no term;
    * part ``term``: the ``top`` terms the group uses more than its language does, by the same
      measure against the language's share.

    Terms that a group lacks all have one share, its baseline. What they add is worked out from how
    often each share occurs, so only terms present in both groups need to meet. An empty table
    gives no rows.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in
                         ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    # One shuffle serves both sums: rows of a term lie together, whatever their source.
    counts = term_counts(rows).filter("term <> ''").repartition("lang", "term")
    index = stored(counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                   .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"),
                                                F.collect_list(F.struct("source", "n")).alias("postings"))
                   .filter(F.col("docs") >= min_docs), "term-index")
    langs = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    uses = index.select("lang", "term", F.col("n").alias("lang_n"), F.explode("postings").alias("use"))
    uses = uses.select("lang", "term", "lang_n", "use.source", "use.n")
    groups = (rows.select("lang", "source").distinct()
              .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("held")),
                    ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0))
    groups = stored(groups.withColumn("absent", F.when(
        F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))), "groups")
    uses = stored(uses.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "absent", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")), "shares")

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (uses.filter("p > q").select("lang", "source", F.col("term").alias("item"), gap(F.col("p"), F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top))

    met = shared_terms(uses.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "p", "absent")).alias("postings")))
    often = uses.groupBy("lang", "source", "p", "absent").agg(F.count("*").alias("times"))
    x, y = often.alias("x"), groups.filter("terms > 0").alias("y")
    other = (F.col("x.lang") == F.col("y.lang")) & (F.col("x.source") != F.col("y.source"))
    lone = x.join(y, other).select(
        "x.lang", F.col("x.source").alias("a"), F.col("y.source").alias("b"), "times",
        gap(F.col("x.p"), F.col("y.absent")).alias("here"), gap(F.col("y.absent"), F.col("x.p")).alias("there"))
    exact = lambda value: value.cast("decimal(38,0)")
    lone = (lone.groupBy("lang", "a", "b").agg(F.sum(exact(F.col("here")) * F.col("times")).alias("here"),
                                               F.sum(exact(F.col("there")) * F.col("times")).alias("there")))
    x = groups.alias("x")
    neither = F.col("x.terms") - F.col("x.held") - F.col("y.held")
    pairs = x.join(groups.alias("y"), other).select(
        "x.lang", "x.source", F.col("y.source").alias("item"),
        F.coalesce(exact(gap(F.col("x.absent"), F.col("y.absent"))) * neither, F.lit(0)).cast("decimal(38,0)").alias("value"))
    pairs = (pairs.union(lone.select("lang", "a", "b", exact(F.col("here"))))
             .union(lone.select("lang", "b", "a", exact(F.col("there"))))
             .union(met.filter("source <> item").select("lang", "source", "item", exact(F.col("value"))))
             .groupBy("lang", "source", "item").agg(F.sum("value").cast("long").alias("value"))
             .withColumn("rank", F.row_number().over(best)))
    columns = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return columns(pairs, "pair").union(columns(terms, "term"))


def document_divergence(spark: SparkSession, path: str) -> DataFrame:
    """How the sources of all documents differ in their words, language by language."""
    return source_divergence(corpus_table(spark, path, "documents"))
