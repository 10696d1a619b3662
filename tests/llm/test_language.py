"""Rejection by distance, and texts read in pieces."""

import pytest
from pyspark.sql import functions as F

from fraudlens.llm import language
from fraudlens.llm.common import corpus_table


@pytest.mark.parametrize("unknown", ["en", "fr"])
def test_texts_in_a_language_never_learned_are_rejected(spark, sf001, unknown):
    docs = corpus_table(spark, sf001, "documents").where("lang IS NOT NULL")
    learned = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & (F.col("lang") != unknown)
    model = language.train_languages(docs.where(learned))
    kept = {r[0]: r[1] for r in docs.where(~learned).groupBy(F.col("lang") == unknown).agg(
        F.avg(language.language_of(model)["accepted"].cast("int"))).collect()}
    assert kept[True] < 0.5 and kept[False] > 0.98


def test_pieces_of_a_long_text_make_no_difference(monkeypatch):
    text = "  Ein Satz, der über viele Stücke geht -- 12 34   und weiter. " * 3
    whole = language.ngram_counts(text)
    for size in (1, 2, 3, 7, 50):
        monkeypatch.setattr(language, "PIECE", size)
        assert (language.ngram_counts(text) == whole).all()
        assert language.ngram_counts(" 12 - 34 ") is None
