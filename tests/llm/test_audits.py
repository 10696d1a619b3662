"""Audits, whitening and the whole corpus pipeline, on rows made up for these tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from fraudlens.llm import divergence, exact, personal, shingles, whitening


# -------- whitening
def reference_components(vectors):
    x = np.array(sorted({tuple(np.floor(256 * np.asarray(v, float)).astype(int)) for v in vectors}))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:4]
    return x, values[order], axes[:, order], values.sum()


def test_whitened_components_equal_a_dense_solution(spark):
    draw = np.random.default_rng(3)
    rows = (draw.standard_normal((300, 8)) * [5, 3, 2, 1.5, 1, .5, .5, .5] + 40).tolist()
    odd = [None, [], [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], [1e300] * 8]
    data = rows + rows[:50] + odd
    df = spark.createDataFrame([(k, v, "x") for k, v in enumerate(data)], "vec_id long, embedding array<double>, n string")
    found = whitening.whiten(df).toPandas()
    x, values, axes, trace = reference_components(rows)
    assert set(found["vec_id"]) == set(range(350)) and len(found) == 1400 and set(found["n"]) == {len(x)}
    assert found["identity_error"].max() < 1e-9
    for k in range(4):
        mine = found[found["component"] == k + 1].set_index("vec_id").sort_index()
        assert np.allclose(mine["explained"], values[k] / trace)
        steps = np.floor(256 * np.array(data[:350]))
        wanted = (steps - x.mean(axis=0)) @ axes[:, k] / np.sqrt(values[k])
        sign = np.sign(wanted[0] * mine["whitened"].iloc[0])
        assert np.allclose(mine["whitened"], sign * wanted, atol=1e-8)
        exact = [sum((len(x) * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(axis=0))) for row in steps]
        assert mine["deviation"].tolist() == exact


def test_close_eigenvalues_give_orthogonal_components():
    draw = np.random.default_rng(5)
    basis = np.linalg.qr(draw.standard_normal((12, 12)))[0]
    matrix = basis @ np.diag([7, 7, 7 - 1e-12, 3, 1, 1, 0, 0, 0, 0, 0, 0]) @ basis.T
    diagonal, off, turned = whitening.tridiagonal((matrix + matrix.T) / 2)
    values = whitening.leading_values(diagonal, off, 4)
    axes = turned @ whitening.eigenvectors(diagonal, off, values)
    assert np.allclose(values, [7, 7, 7, 3]) and np.allclose(axes.T @ axes, np.eye(4), atol=1e-12)
    assert np.allclose(matrix @ axes, axes * values, atol=1e-11)


def test_vectors_without_variance_have_no_components(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(one).count() == 0
    assert whitening.whiten(one.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], "vec_id long, embedding array<double>")
    assert sorted(abs(r["whitened"]) for r in whitening.whiten(line).collect()) == pytest.approx([1, 1])


# -------- personal data
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    twice = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in twice) % 10 == 0


def contacts(text):
    """Spans of the four kinds of contact, found by scanning the text with plain patterns."""
    spans = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                spans.append((m.start(), rank, m.end(), kind))
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def test_personal_data_equals_plain_patterns(spark, tmp_path):
    draw = random.Random(11)
    # Made-up contacts: reserved domains, test card numbers and fictional phone numbers.
    bits = ["a.b@mail.example.com", "x@y", "a@b.c_d@e.f.", "@", ".", "1.2.3.4", "300.1.2.3", "1.2.3.4.5.6.7.8", "00255.0.0.1",
            "4111 1111 1111 1111", "4111-1111-1111-1112", "378282246310005", "+1 (323) 555-9830", "+12", "+49 30 (((",
            " ", " ", "ß", "中文", "𝒳", "word", "\n", "7", "-", "%+", "+1 5"]
    texts = ["".join(draw.choices(bits, k=draw.randint(1, 40))) for _ in range(400)]
    texts += [None, "", "a" * 300_000, "1" * 300_000, "a@b" + ".c" * 100_000, "me@example.org " * 3000, "+1" + " " * 300_000]
    df = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, found int")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    for r in personal.document_personal_data(spark, str(tmp_path)).collect():
        text = texts[r.doc_id]
        wanted = [] if text and len(set(text)) == 1 else contacts(text)  # plain patterns take hours for such runs
        assert r.base_sha256 == hashlib.sha256(",".join(wanted).encode()).hexdigest(), texts[r.doc_id][:200]
        assert [s for s in r.spans.split(",") if s and s.split(":")[0] in PATTERNS] == wanted
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(
            sum(s.startswith(k) for s in wanted) for k in PATTERNS)


def test_checksums_and_context_words_decide(spark):
    # Well-known sample account numbers and a made-up social security number.
    texts = ["pay to GB82 WEST 1234 5698 7654 32 now", "pay to GB82 WEST 1234 5698 7654 33 now", "DE89370400440532013000",
             "part 078-05-1120", "her SSN: 078-05-1120"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in personal.personal_data(df).collect()}
    assert found == {0: [("iban", 7, 34)], 1: [], 2: [("iban", 0, 22)], 3: [], 4: [("ssn", 9, 20)]}


# -------- source divergence
def divergences(rows, min_docs=3, top=200):
    groups, seen = {}, {}
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]
        groups.setdefault((lang or "", source or ""), Counter()).update(found)
        seen.setdefault(lang or "", Counter()).update(set(found))
    out = []
    for lang, docs in seen.items():
        kept = [t for t, n in docs.items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        mine = {s: c for (g, s), c in groups.items() if g == lang}
        p, whole = {s: shares(c) for s, c in mine.items()}, shares(sum(mine.values(), Counter()))
        far = lambda a, b: (a - b) ** 2 // b
        for s in mine:
            pairs = [(o, sum(far(p[s][t], p[o][t]) for t in kept)) for o in mine if o != s]
            terms = [(t, far(p[s][t], whole[t])) for t in kept if mine[s][t] and p[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                out += [(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(items[:most])]
    return sorted(out)


def test_divergence_equals_a_direct_count(spark, monkeypatch):
    draw = random.Random(2)
    pool = ["".join(draw.choices("abcdé中", k=draw.randint(1, 3))) for _ in range(300)]
    rows = [(" ".join(draw.choices(pool[k % 7 * 20:], k=draw.randint(0, 80))).title(), draw.choice(["en", "de", None, "fr"]),
             f"s{draw.randint(0, 9)}") for k in range(400)]
    rows += [(None, "en", None), ("", "xx", "a"), ("12 !", "xx", "b"), ("only once", "yy", "a"), ("a " * 50_000, "en", "s1")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int")
    wanted = divergences(rows, top=20)
    assert sorted(map(tuple, divergence.source_divergence(df.repartition(3), top=20).collect())) == wanted
    assert divergence.source_divergence(df.limit(0)).count() == 0


# -------- dropping copies, and the whole pipeline
def test_an_id_that_repeats_loses_no_text(spark):
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(0, "A"), (1, "A"), (1, "B"), (1, "B"), (None, "C"), (None, "C"), (2, None), (3, ""), (4, long), (5, long + " x"), (5, "D")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = exact.drop_exact_duplicates(docs)
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, [
        (0, "A"), (1, "B"), (None, "C"), (2, None), (4, long), (5, long + " x"), (5, "D")]))
    texts = sorted(str(r.text)[:4] for r in shingles.drop_near_duplicates(left).collect())
    assert texts == ["A", "B", "C", "D", "None", "w0 w"]


def test_pipeline_keeps_one_of_each_text_in_training_order(spark, tmp_path):
    draw = random.Random(8)
    plain = [" ".join(draw.choices("the cat sat on mat and dog ran far away home now".split(), k=60)) for _ in range(40)]
    texts = plain + plain[:10] + [t + " end" for t in plain[10:20]] + [None, "", "12 34"]
    rows = [(k, t, "en", "web", 0) for k, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == set(range(40)) and all(len(r.ids) for r in found)
    assert [r.training_position for r in found] == sorted(r.training_position for r in found)
