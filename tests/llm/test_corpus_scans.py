"""Operators that compare the whole corpus with itself, against brute-force versions.

All texts are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import collocations, repeated_spans, spelling

# The extra columns carry names that the operators use inside.
DOCS = "doc_id long, text string, lang string, n long, word string, runs long, start long, first string, edges int"
EXTRA = (7, "x", 1, 2, "y", 3)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def prose(seed, words, vocabulary=40):
    pick = random.Random(seed)
    known = [f"{a}{b}o" for a in ("mal", "ter", "siv", "Ond", "éra") for b in ("tan", "lim", "ruk", "fes", "vol", "dap", "zin", "kor")]
    return "".join(pick.choice(known[:vocabulary]) + pick.choice([" ", " ", " ", "  ", "\t", ", ", ". ", "\n", " "]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    shared = prose(1, 60)
    texts = [prose(10 + i, 150) for i in range(8)]
    texts += [prose(30, 20) + shared + prose(31, 30), shared, shared[: len(shared) // 2] + prose(32, 5) + shared[20:], texts[0], texts[0], texts[1][:-40] + "!"]
    texts += [None, "", " \n\t ", "abc", "a" * 700, "-" * 99, "-" * 100, "ab" * 200 + prose(33, 10), "x" * 5000 + " " + prose(34, 2000)]
    langs = ["en", "fr", None]
    return [(3 * i, t, langs[i % 3] if i % 4 else "en") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, *EXTRA) for r in rows], DOCS).repartition(5)


def expected_collocations(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i : i + k]) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {part for p, a in common.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * common[part]}
        ranked = []
        for p in common.keys() - held:
            score, _, left, right = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, words[lang], -score


@pytest.mark.parametrize("slice_bytes, group_bytes", [(32 << 20, 4 << 20), (2000, 3000)])
def test_collocations_equal_plain_counts(docs, rows, monkeypatch, slice_bytes, group_bytes):
    monkeypatch.setattr(collocations, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(collocations, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(collocations, "SPLITTER_SHARE", 1.0)
    monkeypatch.setattr(collocations, "SPLITTER_STEP", 7)
    got = collocations.collocations(docs, least=3, top=50).collect()
    assert sorted(map(tuple, got)) == sorted(expected_collocations(rows, 3, 50))
    assert len(got) > 50


def test_collocation_scores_are_exact(spark):
    big = 10**13
    row = spark.range(1).select(*(F.lit(v).alias(c) for c, v in (("a", big - 1), ("l", big), ("r", big + 7))))
    assert row.select(collocations._score("a", "l", "r")).first()[0] == 10**6 * (big - 1) ** 2 // (big * (big + 7))


def expected_repeats(rows):
    seen = set()
    for doc_id, text, _ in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        yield doc_id, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept


@pytest.mark.parametrize("bucket_rows, fold_rows, block", [(1 << 20, 1 << 20, 1 << 18), (64, 50, 500)])
def test_repeats_equal_a_set_of_all_spans(docs, rows, monkeypatch, bucket_rows, fold_rows, block):
    for name, value in (("BUCKET_ROWS", bucket_rows), ("FOLD_ROWS", fold_rows), ("BLOCK", block), ("SPLITTER_SHARE", 1.0), ("SPLITTER_STEP", 3)):
        monkeypatch.setattr(repeated_spans, name, value)
    got = sorted(tuple(r) for r in repeated_spans.without_repeats(docs).collect())
    assert got == sorted(expected_repeats(rows))


def test_repeats_with_null_and_repeated_ids(spark):
    text = prose(5, 40)
    docs = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text), (9, text)], "doc_id long, text string")
    got = {(r.doc_id, r.n_removed > 0) for r in repeated_spans.without_repeats(docs).collect()}
    assert got == {(None, False), (4, False), (9, True)}


def test_multikey_order_sorts_by_all_keys():
    draw = np.random.default_rng(3)
    keys = [draw.integers(0, 4, 5000).astype(np.uint64) for _ in range(3)]
    order = repeated_spans.multikey_order(*keys)
    assert [tuple(k[i] for k in keys) for i in order] == sorted(zip(*keys))


def expected_spellings(words, shortest, least, times):
    n = {w: c for w, c in Counter(words).items() if len(w) >= shortest and c >= least}
    letters = sorted({c for w in n for c in w})
    near = {}
    for w in n:
        cut = {w[:i] + w[i + 1 :] for i in range(len(w))}
        more = {w[:i] + c + w[i + k :] for i in range(len(w) + 1) for c in letters for k in (0, 1)}
        near[w] = sorted((cut | more - {w}) & n.keys() - {w}, key=lambda x: (-n[x], x))
    form = {w: found[0] for w, found in near.items() if found and n[found[0]] >= times * n[w]}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))


def test_spelling_variants_equal_all_edits(spark):
    pick = random.Random(4)
    words = []
    for w, n in (("address", 90), ("summmer", 60), ("élanvital", 50), ("ratting", 44)):
        words += [w] * n
        for i in range(12):
            k = pick.randrange(len(w))
            other = w[:k] + pick.choice(["", w[k] * 2, "q", "é"]) + w[k + 1 :]
            words += [other] * pick.randrange(1, 12) + [other + "s"] * pick.randrange(3)
    words += ["kitchen"] * 200 + ["kitchenn"] * 20 + ["kitchennx"] * 4 + ["batting", "catting"] * 8
    rows = [(i, w, "x", 1) for i, w in enumerate(words)] + [(None, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, word string, rotation string, n int")
    got = spelling.spelling_variants(table, shortest=5, least=3, times=5).collect()
    want = list(expected_spellings(words, 5, 3, 5))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert any(form and form != root for _, form, root, *_ in want)


def test_words_are_runs_of_latin_letters(docs, rows):
    got = Counter((r.doc_id, r.word) for r in spelling.words_of(docs).collect())
    assert got == Counter((i, lower(w)) for i, t, _ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    assert collocations.collocations(none).count() == 0
    assert repeated_spans.without_repeats(none).count() == 0
    assert spelling.spelling_variants(spelling.words_of(none)).count() == 0
