"""The corpus operators against brute-force versions on small rows made up for these tests."""

import itertools
import math
import os
import random
import tracemalloc
from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fraudlens.llm import contexttree, exact, language, mixing, sharding, shingles, tokens, toxicity, urls, vectors
from fraudlens.llm.common import components, words
from fraudlens.sources.storage import shared_dir
from tests.oracle import duckdb_rows

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, size int, label int"


def prose(draw, n, pool="abcdefghij"):
    return " ".join("".join(draw.choices(pool, k=draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, and odd texts: null, empty, blank, one word, no letters, long."""
    draw = random.Random(7)
    base = [prose(draw, n) for n in (3, 5, 6, 12, 40, 90, 300)]
    near = [" ".join(w for k, w in enumerate(t.split()) if k != len(t.split()) // 2) for t in base]
    odd = [None, "", " \n\t ", "one", "12 34 !!", "don't  stop now   <|endoftext|> x",
           "Ärger  über\r\nÖl", "a" * 3000, prose(draw, 20_000)]
    return base + base[:4] + [t.upper() for t in base] + near + odd + [None, ""]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, ["en", "de", None][k % 3], ["b", "a", None, "c"][k % 4], 0, "x", 1, 2)
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_exact_duplicates_also_when_fingerprints_collide(docs, texts):
    groups = Counter(t or "" for t in texts)
    last = {t or "": k for k, t in enumerate(texts)}
    for fingerprint in (F.md5, lambda body: F.md5(F.substring(body, 1, 1))):
        found = exact.exact_duplicates(docs, keep="largest", fingerprint=fingerprint).collect()
        assert len(found) == len(texts)
        for r in found:
            text = texts[r.doc_id] or ""
            assert (r.keep_id, r.group_size, r.kept) == (last[text], groups[text], last[text] == r.doc_id)


def test_shards_are_even_and_growth_moves_few_rows(spark):
    rows = spark.range(5000).select("id", F.lit(None).cast("string").alias("note"))
    found = sharding.shard_rows(rows, ["id", "note"], 7).toPandas()
    assert set(found.groupby("shard").size()) == {714, 715}
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    loose = [sharding.shard_rows(rows, ["id"], n, slack=0.3).toPandas().set_index("id")["shard"] for n in (7, 8)]
    assert (loose[0] != loose[1]).mean() < 0.3 and loose[0].value_counts().max() <= math.ceil(5000 / 7 * 1.3)


def test_mix_reaches_its_targets(spark):
    sizes = {"a": 1, "b": 40, "c": 3, None: 10}
    rows = [(k, "w " * (1 + k % 5), s) for s, n in sizes.items() for k in range(n * 20)]
    docs = spark.createDataFrame([(k, t, s) for k, (_, t, s) in enumerate(rows)], "doc_id long, text string, source string")
    found = mixing.plan_mix(docs, ["doc_id", "source"]).select("row.source", "*").toPandas()
    totals = found.groupby("source", dropna=False)["source_size"].first()
    weights, left, target = dict(zip(["a", "b", "c", None], [1, 2, 3, 1])), float(totals.sum()), {}
    size = {(None if s != s else s): float(v) for s, v in totals.items()}
    while True:  # share by weight, fix what is above its cap, share again
        level = left / sum(weights[s] for s in size if s not in target)
        full = [s for s in size if s not in target and level * weights[s] > 3 * size[s]]
        if not full:
            break
        for s in full:
            target[s] = 3 * size[s]
            left -= target[s]
    target |= {s: level * weights[s] for s in size if s not in target}
    for source, group in found.groupby("source", dropna=False):
        key = None if source != source else source
        assert group["target"].iloc[0] == pytest.approx(target[key])
        assert abs((group["copies"] * group["size"]).sum() - target[key]) <= 5
        assert group["copies"].max() <= 3
    assert mixing.curriculum(docs).count() == found["copies"].sum()


def test_training_order_outlasts_stored_files(spark, tmp_path):
    draw = random.Random(3)
    rows = [(k, prose(draw, draw.randint(5, 400)), "abc"[k % 3]) for k in range(300)]
    mixed = mixing.curriculum(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    want = [r.doc_id for r in mixed.collect()]
    # Files of unlike sizes: readers take the largest first, whatever their names.
    mixed.repartitionByRange(7, "doc_id").write.parquet(str(tmp_path / "mix"))
    found = corpus_pipeline.encode_documents(spark, spark.read.parquet(str(tmp_path / "mix")), "").collect()
    assert [r.doc_id for r in found] == want
    assert [r.training_position for r in found] == sorted(r.training_position for r in found)


def test_url_rules(spark, odd_dir):
    cols, want = duckdb_rows(odd_dir, "WITH pages AS (FROM '%s/pages.parquet') %s" % (
        odd_dir, urls.VERDICTS_SQL.strip().replace("WITH", ",", 1)))
    got = urls.page_verdicts(spark, odd_dir)
    assert sorted(map(str, map(tuple, got.select(*cols).collect()))) == sorted(map(str, want))
    tests = ["http://X.net/a", "http://a.org/x.net/y", "http://net", "no scheme.net/", None, "",
             "ftp://sub.example.net/en/1?x#y", "http://notexample.net/en/", "http://a.net?q=/en/"]
    found = urls.judge_urls(spark.createDataFrame(list(enumerate(tests)), "page_id int, url string")).collect()
    assert [r.rule for r in sorted(found)] == ["net/", None, None, None, None, None, "example.net/en/", "net/", None]


def test_globs_longer_than_a_machine_word():
    globs = urls.GlobSet(["a" * 70 + "*z", "?b/**", "**end"])
    found = globs.match(["a" * 70 + "qqz", "a" * 69 + "z", "xb/1/2", "/b/1", "the/end", ""])
    assert found.tolist() == [[True, False, False], [False] * 3, [False, True, False], [False] * 3,
                              [False, False, True], [False] * 3]


def test_languages(spark, docs):
    draw = random.Random(1)
    rows = [(k, prose(draw, 30, "abcde" if k % 2 else "vwxyz"), "ab" if k % 2 else "vz") for k in range(200)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_languages(data.filter("doc_id < 100"))
    found = data.filter("doc_id >= 100").select("lang", language.language_of(model)["lang"].alias("p")).collect()
    assert all(r.lang == r.p for r in found)
    odd = docs.select("text", language.language_of(model).alias("f")).collect()
    for r in odd:
        assert (r.f.lang == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.f.score <= 1


def test_texts_with_letters_stay_when_no_language_is_labelled(docs, texts):
    kept = language.keep_identified(docs.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {r.doc_id for r in kept} == {k for k, t in enumerate(texts) if any(map(str.isalpha, t or ""))}


def test_toxicity(spark, docs):
    draw = random.Random(2)
    rows = [(k, prose(draw, 40) + (" Nasty! " if k % 5 == 0 else " ") + prose(draw, 5), int(k % 5 == 0))
            for k in range(600)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.train_toxicity(data.filter("doc_id < 400"))
    found = toxicity.score_toxicity(data.filter("doc_id >= 400"), weights, keep=["toxic"]).collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in found)
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, weights).collect())


def test_sampled_labels_are_one_per_id_and_bounded(spark):
    rows = [(k, k % 2) for k in range(5000)] + [(7, 0)] * 5000 + [(8, None), (None, 1)]
    labels = spark.createDataFrame(rows, "doc_id long, toxic int")
    found = [r.doc_id for r in toxicity.sample_labels(labels, 1000).collect()]
    assert len(found) == len(set(found)) and 800 < len(found) < 1200
    assert {r.doc_id: r.toxic for r in toxicity.sample_labels(labels).collect()}[7] == 1


def test_tokens_equal_the_library_and_decode_to_the_text(docs, texts):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokens.vocabulary_file())
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        coder = tokens.ChunkCoder(file.read())
    for r in tokens.encode_texts(docs).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text, add_special_tokens=False).ids
        assert coder.decode(r.ids) == text


def sets_of(texts):
    found = []
    for text in texts:
        w = (text or "").encode().lower().split()
        found.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    return found


def groups_of(n, linked):
    root = list(range(n))
    for _ in range(n):
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_runs_of_few_words_in_any_order_are_told_apart():
    ids = shingles.WordIds()
    runs = [" ".join(run) for run in itertools.product("ab", repeat=5)]
    assert len({int(shingles.shingle_set(run, ids)[0]) for run in runs}) == 32
    draw = random.Random(5)
    for pool in ("01", "xyz"):
        found = draw.choices(pool, k=3000)
        assert len(shingles.shingle_set(" ".join(found), ids)) == len(set(zip(*(found[k:] for k in range(5)))))


def test_words_are_hashed_together_and_told_apart():
    ids, draw, known = shingles.WordIds(), random.Random(5), {}
    texts = ["".join(draw.choices(" \t\nabZ\0\x1f\x85é漢", k=draw.randrange(200))) for _ in range(500)]  # made up
    for text in [None, "", " ", "a" * 64, *texts]:
        found = words(text)
        hashes = shingles.word_hashes(text, ids)
        assert len(found) == len(hashes)
        assert all(known.setdefault(word, value) == value for word, value in zip(found, hashes.tolist()))
    assert len(set(known.values())) == len(known) > 1000
    shingles.shingle_set("only short words here", ids := shingles.WordIds())
    assert not ids
    shingles.shingle_set("a word of 65 bytes: " + "a" * 65, ids)
    assert list(ids) == [b"a" * 65]


def test_remembered_word_hashes_stay_few():
    ids = shingles.WordIds()
    for k in range(250_000):
        ids[b"%d" % k]
        assert len(ids) <= 100_000


def test_copies_that_share_many_signatures_meet_once(spark):
    ids, signs = range(12), range(40)
    met = spark.createDataFrame([(s, k, k, (0, 0)) for s in signs for k in ids],
                                "sign long, id long, label long, low struct<label:long,id:long>")
    sets = spark.createDataFrame([(k, 100, [0] * 8) for k in ids], "id long, n_shingles long, wide array<long>")
    found = [tuple(r) for r in shingles.candidate_pairs(met, sets, 0.8).collect()]
    assert sorted(found) == [(a, b) for a in ids for b in ids if a < b]


def test_near_duplicates_equal_all_pairs(spark, docs, texts):
    draw = random.Random(5)
    base = prose(draw, 60).split()
    copies = [" ".join(draw.choice(["x", "y"]) if draw.random() < 0.03 else w for w in base) for _ in range(60)]
    for data in (texts, copies):
        sets = sets_of(data)
        linked = [(a, b) for a in range(len(data)) for b in range(a)
                  if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        want, rows = groups_of(len(data), linked), spark.createDataFrame(list(enumerate(data)), "doc_id long, text string")
        for r in shingles.near_duplicates(rows).collect():
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), want[r.doc_id])


def test_near_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(20, 16))
    data = [(b + draw.normal(size=16) * 0.05).tolist() for b in base for _ in range(6)]
    data += [data[0], data[0], [0.0] * 16, None, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    label = [None if k % 11 == 0 else k % 2 for k in range(len(data))]
    usable = [k for k, v in enumerate(data) if v and label[k] is not None and None not in v and np.isfinite(v).all() and any(v)]
    unit = {k: np.array(data[k]) / np.linalg.norm(data[k]) for k in usable}
    linked = [(a, b) for a in usable for b in usable if a > b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    links, want = Counter(x for pair in linked for x in pair), groups_of(len(data), linked)
    rows = spark.createDataFrame(list(zip(range(len(data)), data, label)), "vec_id long, embedding array<double>, label int")
    found = vectors.near_vectors(rows).collect()
    assert len(found) == len(data) and linked
    for r in found:
        assert (r.n_links, r.component_id, r.kept) == (links[r.vec_id], want[r.vec_id], want[r.vec_id] == r.vec_id)


def test_likelihood_of_words_and_bytes(spark, docs, texts):
    training = [t for k, t in enumerate(texts) if k % 3]
    counts = Counter(w for t in training for w in [*(t or "").encode().lower().split(), b""])
    total = sum(counts.values())
    found = contexttree.score_texts(docs, docs.filter("doc_id % 3 <> 0"), rarest=100).collect()
    for r in found:
        w = [*(texts[r.doc_id] or "").encode().lower().split(), b""]
        base = sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(x in counts for x in w), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0
    # After any context the probabilities of all bytes add up to one.
    tree = contexttree.train_tree(docs)
    for context in (b"\xff" * 5, b"a b c", b"zzzzz"):
        keys = np.uint64(int.from_bytes(context, "big") << 8) + np.arange(256, dtype=np.uint64)
        assert (10 ** tree.log10(keys)).sum() == pytest.approx(1, abs=1e-4)


def test_grams_are_counted_by_bucket_in_little_memory():
    draw = np.random.default_rng(3)
    texts = [draw.integers(97, 123, 1 << 20, np.uint8).tobytes() for _ in range(8)]
    tracemalloc.start()
    seen = [(bucket, len(keys), int(n.sum())) for bucket, keys, n in contexttree.counted(texts, 64)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [bucket for bucket, _, _ in seen] == list(range(64))
    assert sum(n for _, _, n in seen) == sum(len(t) + 1 for t in texts)
    assert peak < 28 * sum(map(len, texts))
    keys, n = np.unique(np.concatenate([contexttree.grams(t) for t in texts[:3]]), return_counts=True)
    found = [dict(zip(k.tolist(), m.tolist())) for _, k, m in contexttree.counted(texts[:3], 64)]
    assert {k: m for part in found for k, m in part.items()} == dict(zip(keys.tolist(), n.tolist()))


def test_rare_contexts_are_learned_however_long_the_corpus(spark):
    draw = random.Random(11)
    rare = prose(draw, 40, "uvwxyz")
    rows = [(k, prose(draw, 30_000)) for k in range(6)] + [(6, rare), (7, rare)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    found = contexttree.score_texts(corpus.filter("doc_id = 6"), corpus).first()
    assert found.bits_per_byte < 1.5


def test_likelihood_stores_little_beside_the_texts(spark):
    draw = random.Random(5)
    vocabulary = prose(draw, 2000).split()
    texts = [" ".join(draw.choices(vocabulary, k=3000)) for _ in range(400)]
    corpus = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stored = lambda: sum(p.stat().st_size for p in Path(shared_dir(spark).removeprefix("file:")).rglob("*.parquet"))
    before = stored()
    assert contexttree.score_texts(corpus, corpus).count() == len(texts)
    assert stored() - before < 1.5 * sum(map(len, texts))


def test_components_of_chains_and_nulls(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 102), (102, 101), (None, 5), (7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert dict(found) == {k: 0 for k in range(41)} | {k: 100 for k in (100, 101, 102)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert exact.exact_duplicates(none).count() == 0 and shingles.near_duplicates(none).count() == 0
    assert mixing.curriculum(none).count() == 0 and tokens.encode_texts(none).count() == 0
    assert language.keep_identified(none).count() == 0
    assert toxicity.score_toxicity(none, toxicity.train_toxicity(none.withColumn("toxic", F.lit(1)))).count() == 0
    assert contexttree.score_texts(none, none).count() == 0
    assert urls.judge_urls(none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"))).count() == 0
    assert sharding.shard_rows(none, ["doc_id"], 4).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_vectors(empty).count() == 0


def test_extra_columns_keep_their_values(docs):
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and shingles.drop_near_duplicates(kept).columns == docs.columns
    assert {(r.id, r.size, r.label) for r in mixing.curriculum(docs).collect()} == {("x", 1, 2)}
