"""Encode texts with a byte-level BPE vocabulary, reusing chunks that documents share."""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import corpus_table, pieces

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of which ``\s`` above stands for any; those beyond ASCII in the second part.
BLANKS = "\t\n\v\f\r " + "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_BLANK = re.compile(f"[{BLANKS}]{{1000,}}")
CHUNK_CHARS = 400
WINDOW = 8
CACHE_BYTES = 32 << 20
OTHER, BLANK, LETTER, MARK = range(4)


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_of_char() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for bytes: printable Latin-1
    characters stand for themselves, the other bytes for characters from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(rest)}


@cache
def character_kinds() -> np.ndarray:
    """Of every code point: blank, letter, punctuation beyond ASCII, or other. Letters and marks are
    those on which old and new versions of Unicode agree, as libraries follow different ones."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x30000):
        now, old = unicodedata.category(chr(code))[0], unicodedata.ucd_3_2_0.category(chr(code))[0]
        if now == old == "L":
            table[code] = LETTER
        elif now == old == "P" and code > 0x7F:
            table[code] = MARK
    table[[ord(c) for c in BLANKS]] = BLANK
    return table


class ChunkCoder:
    """Encodes whole texts chunk by chunk; each distinct chunk is encoded once while remembered."""

    def __init__(self, vocabulary: str):
        """``vocabulary``: the content of a byte-level BPE file in the tokenizers library's format,
        whose ids follow the order of merges."""
        data, chars = json.loads(vocabulary), byte_of_char()
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        ranks = {bytes(chars[c] for c in token): rank
                 for token, rank in data["model"]["vocab"].items() if token not in special}
        self.coder = tiktoken.Encoding("chunks", pat_str=SPLIT, mergeable_ranks=ranks,
                                       special_tokens=special)
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self.special = tuple(special)
        self.bytes = {rank: token for token, rank in ranks.items()} | {
            rank: token.encode() for token, rank in special.items()}
        self.known: dict[str, np.ndarray] = {}
        self.held = 0

    @staticmethod
    def chunks(text: str) -> list[str]:
        """Cut a text wherever a hash rolling over its last characters says so, and mend the joins.

        Shared passages are cut alike wherever they stand. A cut may fall inside a token, so what
        lies around it is taken out of both chunks, from the last fixed border before it to the
        first one after, and encoded as a piece of its own. Fixed borders are those where splitting
        before merging always ends a part, whatever surrounds them: both sides agree there. They
        lie between a character that is not blank and an ASCII blank, and between a letter and a
        mark beyond ASCII, as in texts without spaces. Without a border the piece goes on.
        """
        x = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if len(x) <= WINDOW:
            return [text]
        rolled = np.zeros(len(x) - WINDOW, np.uint32)
        for k in range(WINDOW):
            rolled *= np.uint32(0x01000193)
            rolled += x[k:k + len(rolled)]
        rolled *= np.uint32(0x9E3779B1)
        cuts = np.flatnonzero(rolled < (1 << 32) // CHUNK_CHARS) + WINDOW
        kinds = character_kinds()[x]
        left, right = kinds[:-1], kinds[1:]
        fixed = np.flatnonzero((left != BLANK) & (right == BLANK) & (x[1:] < 128) | (left == LETTER) & (right == MARK)) + 1
        fixed = np.concatenate(([0], fixed, [len(x)]))
        after = np.searchsorted(fixed, cuts)
        edges = np.unique(np.concatenate((fixed[[0, -1]], fixed[after - 1], fixed[after]))).tolist()
        return [text[a:b] for a, b in zip(edges, edges[1:])]

    def encode_piece(self, text: str) -> np.ndarray:
        """Token ids of a text between fixed borders. Very long blanks, on which the splitting pattern
        runs out of stack, are merged apart: all of one, but for its last character if text follows."""
        parts, start = [], 0
        for found in LONG_BLANK.finditer(text):
            end = found.end()
            if end < len(text) and not text.startswith(self.special, end):
                end -= 1
            parts += [self.coder.encode_to_numpy(text[start:found.start()], allowed_special="all"),
                      self.blanks.encode_to_numpy(text[found.start():end])]
            start = end
        parts.append(self.coder.encode_to_numpy(text[start:], allowed_special="all"))
        return np.concatenate(parts).astype(np.int32)

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; none for null. Very long texts are encoded like others."""
        ids = []
        for chunk in self.chunks(text or ""):
            found = self.known.get(chunk)
            if found is None:
                found = self.encode_piece(chunk)
                self.held += 4 * len(chunk) + 4 * len(found) + 250
                if self.held > CACHE_BYTES:
                    self.known, self.held = {}, 0
                self.known[chunk] = found
            ids.append(found)
        return np.concatenate(ids)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode(errors="replace")


@lru_cache(maxsize=1)
def coder_of(vocabulary: str) -> ChunkCoder:
    return ChunkCoder(vocabulary)


def shared_vocabulary(spark: SparkSession, path: str | None):
    """The vocabulary file's content, sent once to every executor (1.5 MB for 50,000 tokens)."""
    with open(path or vocabulary_file(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text",
                 keep: list[str] = ["doc_id"]) -> DataFrame:
    """The ``keep`` columns and ``ids``, the tokens of the whole text; an empty list for null."""
    content = shared_vocabulary(docs.sparkSession, vocabulary)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = coder_of(content.value)
        for texts in pieces(batches):
            yield pd.Series([coder.encode(t) for t in texts], dtype=object)

    return docs.select(*keep, encode(text_col).alias("ids"))


def document_tokens(spark: SparkSession, path: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    content = shared_vocabulary(spark, vocabulary)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = coder_of(content.value)
        decimal = {k: str(k) for k in coder.bytes}
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for texts in pieces(batches):
            rows = []
            for ids in (coder.encode(t).tolist() for t in texts):
                rows.append((len(ids), sha(",".join(map(decimal.__getitem__, ids))), sha(coder.decode(ids))))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    rows = corpus_table(spark, path, "documents").select("doc_id", digest("text").alias("found"))
    return rows.select("doc_id", "found.*")
