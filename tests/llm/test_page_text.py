"""Tree matching and main text of web pages. All pages here are made up for the tests."""

import random

import pytest

from strata.llm import page_text
from strata.llm.page_text import Region, main_text


def best_matching(page, seed, a, b):
    """Greatest weight of a matching of two regions, by trying every ordered choice of partners."""
    if page[a].tag != seed[b].tag:
        return 0

    def best(left, right):
        if not left or not right:
            return 0
        skipped = best(left[1:], right)
        return max([skipped, *(best_matching(page, seed, left[0], d) + best(left[1:], right[k + 1 :]) for k, d in enumerate(right))])

    return own_weight(page[a], seed[b]) + best(page[a].inner, seed[b].inner)


def own_weight(a, b):
    return 1 + (a.label == b.label) + len(a.marks & b.marks)


def random_tree(draw, size):
    tree = [Region("", "", -1)]
    for i in range(1, size):
        parent, tag = draw.randrange(max(0, i - 4), i), draw.choice("ab")
        tree[parent].inner.append(i)
        tree.append(Region(tag, tag + draw.choice("xy"), parent, set(draw.sample(range(5), 2))))
    return tree


def test_alignment_equals_the_best_of_all_matchings():
    draw = random.Random(5)
    for _ in range(150):
        page, seed = random_tree(draw, draw.randrange(1, 10)), random_tree(draw, draw.randrange(1, 10))
        partner = page_text.align(page, seed)
        pairs = [(a, b) for a, b in enumerate(partner) if b >= 0]
        assert sum(own_weight(page[a], seed[b]) for a, b in pairs) == best_matching(page, seed, 0, 0)
        for a, b in pairs[1:]:
            assert page[a].tag == seed[b].tag and partner[page[a].parent] == seed[b].parent
        for region in page:
            found = [partner[c] for c in region.inner if partner[c] >= 0]
            assert found == sorted(set(found))


@pytest.mark.parametrize(
    "page, text",
    [
        ("<article><h1>Title</h1>Body text.</article>", "Title\n\nBody text."),
        ("<div>One<p>Two</p>three <b>four</b><hr>five</div>", "One\n\nTwo\n\nthree four\n\nfive"),
        ("<p>Push <button>OK</button> twice</p>", "Push twice"),
        ('<div class="layout sidebar-left"><article><p>Kept</p></article></div>', "Kept"),
        ('<div class="layout sidebar-left"><p>Kept</p><nav>Home</nav></div>', "Kept"),
        ('<div class="notice-of-change">Kept</div>', "Kept"),
        ('<form id="page"><div class="ad">Buy</div><article>Kept</article></form>', "Kept"),
        ('<article>Kept</article><div class="comments"><article>Nice</article></div>', "Kept"),
        ('<article>Kept<article class="comment">Nice</article></article>', "Kept"),
        ('<div class="ad">Buy</div><form>Name</form>', ""),
        ('<p class="x>Kept <i>too</i></p>', "Kept too"),
        ("<p>a < b</p><p", "a < b"),
        ("", ""),
    ],
)
def test_main_text_of_one_page(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "page, length",
    [
        ("<p <a " * 100_000, 0),
        ("<!" * 200_000, 0),
        ("<div>" * 50_000 + "x" + "</section></div>" * 50_000, 1),
        ("<tr><td>a<td>b" * 20_000, 40_000 + 2 * 39_999),
        ("<div><p>a</p></div><section><p>b</p></section>" * 5_000, 10_000 + 2 * 9_999),
    ],
)
def test_long_and_deep_pages_are_read_whole(page, length):
    assert len(main_text(page, frozenset(), page_text.seed_tree(page))) == length


def test_template_is_found_below_elements_of_varying_class(spark):
    """The legal note stands under a class of its own on each page, before or after a varying list."""
    pages, expected = [], []
    for i in range(12):
        story = " ".join(f"w{i}x{k}" for k in range(40))
        legal, links = f'<section class="skin{chr(97 + i)}"><div>All rights reserved</div></section>', f"<ol><li>{i}a<li>{i}b</ol>"
        pages.append((i, "https://a.example/", f"<body><p>{story}</p>{legal + links if i % 2 else links + legal}</body>"))
        expected.append(f"{story}\n\n{i}a\n\n{i}b")
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert [r.text for r in page_text.extract_pages(rows).orderBy("page_id").collect()] == expected


def test_empty_table_and_columns_of_like_names(spark):
    rows = spark.createDataFrame([(1, None, "<p>a", "x", 2), (None, None, None, None, None)], "page_id long, url string, html string, host string, seed int")
    assert page_text.extract_pages(rows.limit(0)).collect() == []
    found = page_text.extract_pages(rows).collect()
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in found) == [(0, "", 0), (1, "a", 1)]
