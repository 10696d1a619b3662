"""Filter URLs by wildcard rules, all matched at once by a bit-parallel automaton."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import corpus_table

#: (rule, verdict): a host with its subdomains, then the start of a path.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"),
         ("org/fr/", "allow"))

VERDICTS_SQL = """
WITH parts AS (
  SELECT page_id,
         CASE WHEN contains(url, '://') THEN regexp_extract(url, '^.*?://([^/?#]*)', 1, 's') ELSE '' END AS raw,
         CASE WHEN contains(url, '://')
              THEN regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's') ELSE '' END AS path
  FROM pages),
named AS (SELECT page_id, lower(raw) AS host, path FROM parts),
fits AS (
  SELECT page_id, host, path,
         CASE WHEN ('.' || host) LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
              WHEN ('.' || host) LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
              WHEN ('.' || host) LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
              WHEN ('.' || host) LIKE '%.net' AND path LIKE '/%' THEN 'net/' END AS rule
  FROM named)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block' ELSE 'allow' END AS verdict
FROM fits
"""


class GlobSet:
    """Glob patterns packed into one bit vector over as many 64-bit words as they need.

    ``*`` stands for any run of bytes without a slash, ``**`` for any run, ``?`` for one byte
    other than a slash. A pattern has a bit for its start and one for each fixed byte; a
    wildcard lets the bit before it stay set. Patterns match whole strings.
    """

    def __init__(self, patterns: list[str]):
        accept: list[np.ndarray] = []
        stay: list[np.ndarray] = []
        starts, ends = [], []
        not_slash = np.arange(256) != ord("/")
        for pattern in patterns:
            starts.append(len(accept))
            accept.append(np.zeros(256, bool))
            stay.append(np.zeros(256, bool))
            for at, byte in enumerate(data := pattern.encode()):
                if byte == ord("*"):
                    stay[-1] = stay[-1] | (not_slash if data[at - 1:at] != b"*" else True)
                    continue
                accept.append(not_slash if byte == ord("?") else np.arange(256) == byte)
                stay.append(np.zeros(256, bool))
            ends.append(len(accept) - 1)
        self.step, self.loop = self._pack(accept), self._pack(stay)
        self.start = self._mask(starts, len(accept))
        self.ends = [(bit // 64, np.uint64(1 << bit % 64)) for bit in ends]

    @staticmethod
    def _pack(bits: list[np.ndarray]) -> np.ndarray:
        table = np.zeros((256, (len(bits) + 63) // 64), np.uint64)
        for bit, accepted in enumerate(bits):
            table[accepted, bit // 64] |= np.uint64(1 << bit % 64)
        return table

    @staticmethod
    def _mask(bits: list[int], size: int) -> np.ndarray:
        mask = np.zeros((size + 63) // 64, np.uint64)
        for bit in bits:
            mask[bit // 64] |= np.uint64(1 << bit % 64)
        return mask

    def match(self, texts: list[str]) -> np.ndarray:
        """A row per text with a flag per pattern. All texts advance together, byte by byte;
        texts that have ended drop out, so a long one costs only its own length."""
        data = [t.encode() for t in texts]
        lengths = np.array([len(d) for d in data], np.int64)
        joined = np.frombuffer(b"".join(data), np.uint8)
        order = np.argsort(-lengths, kind="stable")
        first = (np.cumsum(lengths) - lengths)[order]
        state = np.repeat(self.start[None], len(data), axis=0)
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for at, n in enumerate(active):
            byte, now = joined[first[:n] + at], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.step[byte]) | (now & self.loop[byte])
        found = np.empty((len(data), len(self.ends)), bool)
        for k, (word, bit) in enumerate(self.ends):
            found[order, k] = (state[:, word] & bit) != 0
        return found


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, deciding rule and verdict of every URL.

    The host is what follows the first ``://`` up to a slash, question mark, hash or the end, with
    A-Z in lower case; the path follows up to a question mark, hash or the end. Both are empty
    for null and for URLs without ``://``. The longest fitting rule decides (the first by code
    point among equally long ones); where none fits, ``rule`` is null and ``default`` holds.
    """
    ranked = sorted(rules, key=lambda r: (-len(r[0]), r[0]))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        globs = GlobSet(["*." + rule + "**" for rule, _ in ranked])
        for batch in batches:
            fits = globs.match([f".{h}{p}" for h, p in zip(batch["host"], batch["path"])])
            first = np.where(fits.any(axis=1), fits.argmax(axis=1), -1) if ranked else [-1] * len(batch)
            batch["rule"] = [ranked[k][0] if k >= 0 else None for k in first]
            batch["verdict"] = [ranked[k][1] if k >= 0 else default for k in first]
            yield batch

    url = F.coalesce(F.col(url_col), F.lit(""))
    part = lambda k: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k)
    rows = pages.select(F.col(id_col), F.translate(
        part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        part(2).alias("path"))
    return rows.mapInPandas(judge, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, "
                                   "host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Judge the URL of every page by the standing rules; pages no rule covers are allowed."""
    return judge_urls(corpus_table(spark, path, "pages"))
