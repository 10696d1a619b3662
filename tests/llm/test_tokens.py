"""Chunked encoding equals the tokenizers library, whatever stands at the joins."""

import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from fraudlens.llm import tokens


@pytest.fixture(scope="module")
def coders():
    library = Tokenizer.from_file(tokens.vocabulary_file())
    library.no_truncation()
    library.no_padding()
    return (tokens.ChunkCoder(Path(tokens.vocabulary_file()).read_text(encoding="utf-8")),
            lambda text: library.encode(text, add_special_tokens=False).ids)


def test_joins_between_any_characters_are_mended(coders, monkeypatch):
    coder, library = coders
    monkeypatch.setattr(tokens, "CHUNK_CHARS", 5)
    draw = random.Random(3)
    parts = ["a", "bc", "'", "'s", "'ll", "l", " ", "  ", "\n", "\t", "　", "\xa0", "1", "23", ".", "!?", "，", "。",
             "中文字", "тест", "é", "😀", "\x1c", "<|endoftext|>", "|", "́"]
    for _ in range(1500):
        text = "".join(draw.choices(parts, k=draw.randint(0, 60)))
        ids = coder.encode(text).tolist()
        assert ids == library(text) and coder.decode(ids) == text


@pytest.mark.parametrize("text", [" " * 1_000_000, "x" + " " * 1_000_000 + "y", "\n" * 1_000_000 + "<|endoftext|>",
                                  "中" * 200_000, "a" * 500_000], ids=["blanks", "between", "lines", "letters", "word"])
def test_very_long_runs(coders, text):
    coder, library = coders
    assert coder.encode(text).tolist() == library(text)


@pytest.mark.parametrize("letters,mark", [("这是一个共享的段落它在许多文件中重复出现", "，"),
                                          ("абвгдежзиклмнопрстуфхцчшщыэюя", " ")])
def test_texts_in_any_script_share_chunks(letters, mark):
    draw = random.Random(5)
    shared = mark.join("".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(3000))
    first, second = (set(tokens.ChunkCoder.chunks(start + shared)) for start in ("一。", "Another start, "))
    assert len(first & second) > 0.8 * len(first) > 8
