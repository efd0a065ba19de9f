"""Every operator against a brute-force version, an exact round trip or known answers.

All texts, pages and vectors here are made up for the tests.
"""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import fingerprints, language, mixing, near_duplicates, page_text, quality, sentence_pieces, token_files, toxicity, vector_search, word_tokens
from strata.llm.learning import Sample

DOCS = "doc_id long, text string, source string, doc_id_2 long"


def words(n, seed):
    pick = random.Random(seed)
    return [pick.choice("lorem ipsum dolor sit amet tempor magna aliqua erat sed diam".split()) + str(pick.randrange(50)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, and odd rows: null, empty, blank, short, long, repeated."""
    base = words(200, 1)
    rows = [(i, " ".join(base[:-i] + words(i, 100 + i)), "a") for i in range(1, 9)]
    rows += [(20 + i, " ".join(words(60 + i, i)), "b") for i in range(6)]
    rows += [(40, None, "a"), (41, "", None), (42, " \n\t ", "b"), (43, "Two words", "c"), (44, "two WORDS", "c")]
    rows += [(45, "x" * 50_000 + " " + " ".join(words(3000, 9)), None), (46, rows[8][1], "b"), (46, rows[8][1], "b")]
    return spark.createDataFrame([(*r, 7) for r in rows], DOCS)


def shingles(text):
    found = (text or "").lower().split()
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_components_equal_all_pairs(docs):
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sorted(sets), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicates(docs, 85).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in got} == {i: (root[i], len(sets[i])) for i in sets}
    assert len(got) == len(sets) and all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_mix_follows_targets(docs):
    spans, documents = mixing.taken_spans(mixing.one_row_per_id(docs), block_words=4)
    taken = {r.doc_id: r.n for r in spans.groupBy("doc_id").agg(F.sum("n_words").alias("n")).collect()}
    by_source = {}
    for r in documents.collect():
        assert taken.get(r.doc_id, 0) <= 3 * r["size"]
        by_source.setdefault(r.source_number, [r.target, 0])[1] += taken.get(r.doc_id, 0)
    for target, got in by_source.values():
        assert abs(got - target) <= 0.05 * target + 12


def test_mix_keeps_documents_without_an_id(spark, tmp_path):
    texts = [" ".join(words(64, i)) for i in range(6)]
    rows = spark.createDataFrame([(i if i > 2 else None, text, "a") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    assert sorted(r.text for r in mixing.mixed_texts(rows).collect()) == sorted(texts)
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    assert [r.taken for r in mixing.mix_summary(spark, str(tmp_path)).collect()] == [64] * 6


def test_fingerprint_likeness(docs):
    rows = fingerprints.with_hashes(docs.where("doc_id in (1, 2, 43, 44, 20)"), "text", "h")
    pairs = rows.alias("a").join(rows.alias("b"), F.col("a.doc_id") < F.col("b.doc_id"))
    near = {(r[0], r[1]): r[2] for r in pairs.select("a.doc_id", "b.doc_id", fingerprints.likeness("a.h", "b.h")).collect()}
    assert near[43, 44] == 1 and near[1, 2] > 0.8 and near[1, 20] < 0.1


def test_fingerprints_merge_and_tell_containment(spark):
    """Texts of all lengths, the shortest with no hash below the threshold."""
    texts = [" ".join(words(n, n)) for n in (1, 3, 5, 6, 7, 8, 12, 40, 3000)] + ["", None]
    held = fingerprints.with_hashes(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "h")
    every = {r.text: r.h for r in held.collect()}
    # A shingle's own fingerprint is its hash, so the smallest hashes of a whole text follow from those of its shingles.
    parts = sorted({" ".join(run) for t in texts for run in shingles(t)})
    alone = fingerprints.with_hashes(spark.createDataFrame([(p,) for p in parts], "text string"), "text", "h")
    hashes = {r.text: r.h[0] for r in alone.collect()}

    def expected(*several):
        found = {hashes[" ".join(run)] for t in several for run in shingles(t)}
        return sorted(h for h in found if h < fingerprints.THRESHOLD) or sorted(found)[:1]

    assert every == {t: expected(t) for t in texts}
    pairs = held.alias("a").crossJoin(held.alias("b")).select("a.text", "b.text", fingerprints.merged("a.h", "b.h"))
    assert all(got == expected(a, b) for a, b, got in pairs.collect())
    long = texts[8]
    inside = spark.createDataFrame([(" ".join(long.split()[:1000]), long)], "a string, b string")
    inside = fingerprints.with_hashes(fingerprints.with_hashes(inside, "a", "x"), "b", "y")
    part, whole = inside.select(fingerprints.containment("x", "y"), fingerprints.containment("y", "x")).first()
    assert part == 1 and abs(whole - 1 / 3) < 0.08


def test_next_row_keeps_columns_named_like_helpers(spark):
    rows = spark.createDataFrame([(1, "a", 5, 6), (2, "b", 7, 8), (None, "c", 9, 9), (None, "d", 9, 9)], "key long, row string, bucket long, guest long")
    got = sorted(map(tuple, fingerprints.with_next(rows, "key", ["row", "bucket"]).collect()), key=lambda r: r[1])
    assert got == [(1, "a", 5, 6, "b", 7), (2, "b", 7, 8, "a", 5), (None, "c", 9, 9, None, None), (None, "d", 9, 9, None, None)]


def test_texts_without_letters_have_no_language(spark):
    model = language.LanguageModel(["en"], np.zeros((1 << language.BUCKET_BITS, 1), np.float32), np.zeros(1), 1.0, 0.0)
    texts = [None, "", " \n", "12 ½ ² Ⅷ ٣ _-!", "x" * 3, "12 é", "7" * 9000 + " a", "漢"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    got = {r.n: r.lang_pred for r in language.predict(rows, model).collect()}
    assert got == dict(enumerate(["und"] * 4 + ["en"] * 4))


def test_long_texts_are_cut_between_words():
    data = np.frombuffer("ab cde é fghijklmnop q rs, tu".encode(), dtype=np.uint8)
    for size in range(1, 40):
        cut = list(language.pieces(data, size))
        assert np.concatenate(cut).tobytes() == data.tobytes()
        whole = np.concatenate([language.subwords(piece) for piece in cut])
        assert sorted(whole) == sorted(language.subwords(data))


def test_next_row_goes_round(spark):
    rows = spark.createDataFrame([(i * i, str(i)) for i in range(700)] + [(None, "none")], "id long, text string")
    got = {r.id: r.next_text for r in fingerprints.with_next(rows, "id", ["text"]).collect()}
    assert got == {i * i: str((i + 1) % 700) for i in range(700)} | {None: None}


def test_token_codes_give_any_range():
    ids = np.random.default_rng(3).integers(0, 2**20, 5000, dtype=np.uint32) >> np.random.default_rng(4).integers(0, 20, 5000, dtype=np.uint32)
    packed = token_files.pack(ids)
    for start, stop in [(0, 5000), (511, 513), (4999, 5000), (17, 2400), (9, 9)]:
        assert (token_files.tokens_between(*packed, start, stop) == ids[start:stop]).all()


def test_word_ids_equal_those_of_whole_texts():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs the tokenizer files")
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    whole = Tokenizer.from_str(definition)
    pick = random.Random(9)
    signs = "aZ'sdt019.,!-_ªº²¼ßÄéİŁǆɏ\u00ad\u00a0\u0085\x1c\x0b \n\t\r\u0301\u200bΣσж漢🙂"
    texts = ["", "It's DON'T we'LL x's's", "<|endoftext|> a<|startoftext|>b", "ΑΣ e\u0301 É", "x" * 5000 + " y"]
    texts += ["".join(pick.choices(signs, k=pick.randrange(60))) for _ in range(3000)] + [chr(c) + "a" + chr(c) for c in range(1, 0x600)]
    known = word_tokens.WordIds(definition)
    for text in texts:
        assert known.of_text(text).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_long_pieces_leave_short_ones_known():
    asked = []

    def lengths(pieces):
        asked.extend(pieces)
        return [[len(p)] for p in pieces]

    cache = word_tokens.PieceCache(lengths)
    for _ in range(2):
        assert [x.tolist() for x in cache.ids([["ab", "x" * 99, "ab"], []])] == [[2, 99, 2], []]
    assert sorted(asked) == ["ab", "x" * 99, "x" * 99]


def test_pieces_restore_texts(docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs the tokenizer files")
    got = sentence_pieces.encode_texts(docs, sentence_pieces.read_model()).collect()
    assert len(got) == docs.count() and all(r.agrees and r.restored for r in got)


def test_search_equals_brute_force(spark):
    x = np.random.default_rng(5).normal(0, 0.3, (300, 8))
    x[50:60] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8)]
    vectors = vector_search.scaled_vectors(spark.createDataFrame(rows, "i long, v array<double>"), "i", "v", 64.0)
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in vector_search.nearest_by_score(vectors, F.col("vec_id") % 20 == 0, 5).collect()}
    whole = np.floor(64 * x).astype(int)
    want = set()
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert got == want


def articles(spark, pages):
    """Texts of pages of one host, in their order."""
    rows = spark.createDataFrame([(i, f"https://a.example/{i}", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in page_text.extract_pages(rows).orderBy("page_id").collect()]


def test_page_text_keeps_only_the_article(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a>Home</a></nav>"
        '<div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>One<br>two <b>three<p>Four'
        '<div class="comments"><p>First!</p></div></article><aside>Side</aside><footer>Foot</footer>'
    )
    assert page_text.main_text(page) == "A & B\n\nOne two three\n\nFour"
    assert page_text.main_text(None) == "" and page_text.main_text("plain") == "plain"
    assert articles(spark, [page, None, "plain"]) == ["A & B\n\nOne two three\n\nFour", "", "plain"]


def test_page_text_keeps_titles_outside_the_text_element(spark):
    pages = [f'<main><h1>Title {i}</h1><div class="text"><p>{" ".join(words(150, i))}</p></div><table><tr><td>{i}</table></main>' for i in range(4)]
    assert articles(spark, pages) == [f"Title {i}\n\n{' '.join(words(150, i))}\n\n{i}" for i in range(4)]


def test_page_text_learns_template_text_after_many_blocks(spark):
    texts = [[f"Title {i}", *(" ".join(words(9, 100 * i + k)) for k in range(90 if i else 2))] for i in range(5)]
    pages = ["<body><p>" + "<p>".join(text) + "<div>All rights reserved</div></body>" for text in texts]
    assert articles(spark, pages) == ["\n\n".join(text) for text in texts]


def test_page_text_keeps_what_near_copies_share(spark):
    story = [" ".join(words(20, k)) + "." for k in range(6)]
    versions = [[*story[:2], f"Version {i} {story[2]}", *story[3:]] for i in range(9)]
    page = lambda text: "<body><p>" + "<p>".join(text) + "<div>All rights reserved</div></body>"
    legal = "\n\nAll rights reserved"
    assert articles(spark, map(page, versions)) == ["\n\n".join(text) + legal for text in versions]
    others = [[" ".join(words(30, 50 + i))] for i in range(3)]
    assert articles(spark, map(page, versions + others)) == ["\n\n".join(text) for text in versions + others]


def test_page_text_learns_from_all_pages(spark):
    # Even notes stand on 91 of 100 pages, odd ones on 89; a small draw of pages can't tell them apart.
    notes = [[k for k in range(20) if (i + 5 * k) % 100 < 91 - 2 * (k % 2)] for i in range(200)]
    texts = [" ".join(words(40, i)) for i in range(200)]
    pages = [f"<body><p>{text}</p>" + "".join(f"<div>N{k}</div>" for k in found) for text, found in zip(texts, notes)]
    assert articles(spark, pages) == ["\n\n".join([text, *(f"N{k}" for k in found if k % 2)]) for text, found in zip(texts, notes)]


def _sample(texts, labels, extract):
    found = [np.unique(extract(np.frombuffer(t.encode(), np.uint8)), return_counts=True) for t in texts]
    starts = np.concatenate(([0], np.cumsum([len(f) for f, _ in found])))
    totals = {k: labels.count(k) for k in set(labels)}
    return Sample(np.array(labels), np.concatenate([f for f, _ in found]), np.concatenate([n for _, n in found]).astype(np.float32), starts, totals)


def test_group_names_alone_are_not_toxic():
    texts = [" ".join(words(20, i)) + (" women vermin" if i % 4 == 0 else " tea") for i in range(400)]
    labels = [int(i % 4 == 0) for i in range(400)]
    sample = _sample(texts, labels, toxicity.word_parts)
    odds = lambda model, text: model.log_odds(toxicity.word_parts(np.frombuffer(text.encode(), np.uint8)))
    fair, plain = toxicity.train(sample), toxicity.train(sample, swap_penalty=0.0)
    assert odds(fair, "the women drink tea") < odds(plain, "the women drink tea")
    assert odds(fair, "you vermin") > 0 > odds(fair, "the women drink tea")


def test_quality_and_language_learn():
    texts = [" ".join(words(30, i)) if i % 3 else " | ".join(words(30, i)) + " |" for i in range(300)]
    model = quality.train(_sample(texts, [int(i % 3 > 0) for i in range(300)], quality.shape_runs))
    odds = lambda t: model.log_odds(quality.shape_runs(np.frombuffer(t.encode(), np.uint8)))
    assert odds("some plain words in a row") > 0 > odds("some | plain | words | in | a | row |")
    texts = ["the thing with them " * 3, "der die das und nicht " * 3] * 40
    found = language.train(_sample(texts, ["en", "de"] * 40, language.subwords))
    assert found.languages[int(found.scores(np.frombuffer(b"nicht der", np.uint8)).argmax())] == "de"


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert mixing.mixed_texts(none).count() == 0
    assert fingerprints.with_next(none, "doc_id", ["text"]).count() == 0
