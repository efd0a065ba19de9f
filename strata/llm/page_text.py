"""Main text of web pages by wrapper induction.

Pages of one host share a template. The tree of each page is aligned with that of one page of
its host by simple tree matching, which gives like regions of all pages a common place. A text
that nearly all different pages carry at the same place belongs to the template; places whose
text varies are content. Pages that have most of their text in common are copies of one article;
together they count as one page, so what an article keeps from version to version is not taken
for the template. Template text and regions with another role (menus, footers, adverts, comments
and the like, told by element names and class words) go, and all other blocks stay, wherever
they stand.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterable, Set
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from strata.llm.storage import read_table, settle
from strata.operators.combine import maybe_broadcast

# Least number of different pages that tell a template, and the weight of one of them.
LEAST_PAGES = 3
ONE_PAGE = 1 << 20
# Stands for the page itself among the keys of its blocks.
PAGE_KEY = 0
# Low bits of a sentence key that hold the length of the sentence.
LENGTH_MASK = 0xFFF
# Pages up to this length are preferred as seed trees.
SEED_LENGTH = 1 << 16

# Elements that start a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is never text to read; the first group holds raw text.
RAW = frozenset("script style noscript template textarea title iframe xmp noembed noframes".split())
HIDDEN = frozenset("head nav footer aside form button select option svg canvas object audio video map menu dialog".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id or role that tell a region beside the article.
ROLES = frozenset(
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disqus footer form login masthead menu modal nav navbar navigation navigationlinks newsletter notice notices pager pagination "
    "popup promo promotion related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
KEEPS = frozenset("html body main article".split())
# Class words of article elements that hold a reader's remark.
REMARKS = frozenset("comment comments reply replies".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)|([^<]+|<)",
    re.DOTALL,
)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|(?<=[。！？])")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
# End tags that a start tag implies, if the innermost open element is one of them.
IMPLIED = {tag: frozenset(group.split()) for group in ("li", "td th", "tr", "dt dd", "option") for tag in group.split()}
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6".split())


@dataclass
class Node:
    """A block element, or text that follows a block inside its parent (no tag)."""

    tag: str
    label: str
    parent: int
    hidden: bool = False
    named: bool = False
    loose: bool = False
    aside: bool = False
    pieces: list[str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


def _element(tag: str, attributes: str, parent: int, inside_article: bool) -> Node:
    """An element and what its name and its class words say about its role."""
    named = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)) if attributes else ""
    words = {w.lower() for w in _WORDS.findall(named)}
    node = Node(tag, f"{tag}.{'-'.join(sorted(w for w in words if not w.isdigit()))}" if words else tag, parent)
    if words & {"has", "with", "no", "without"}:
        words = set()
    if tag in KEEPS:
        node.named = tag == "article" and bool(words & REMARKS)
    elif tag == "header":
        node.hidden = not inside_article
    else:
        node.hidden = tag in HIDDEN and tag != "form"
        node.named = tag == "form" or bool(words & ROLES) or ("header" in words and not inside_article)
        node.loose = tag != "form" and not words <= ROLES
    return node


def _set_aside(nodes: list[Node]) -> bool:
    """Mark all nodes inside regions beside the article; tell whether text is left."""
    left = False
    for node in nodes[1:]:
        node.aside = node.hidden or node.named or nodes[node.parent].aside
        left = left or not (node.aside or not node.pieces)
    return left or bool(nodes[0].pieces)


def _judge(nodes: list[Node]) -> None:
    """Set regions beside the article aside.

    Class words alone never take the article away: where all article elements stand in regions
    so named, those around the first one stay, and where no text would be left, regions stay
    whose names also hold other words.
    """
    left = _set_aside(nodes)
    articles = [n for n in nodes if n.tag == "article" and not n.named] or [n for n in nodes if n.tag == "main"]
    if articles and all(n.aside for n in articles):
        around = articles[0]
        while around.parent >= 0:
            around.named = False
            around = nodes[around.parent]
        left = _set_aside(nodes)
    if not left and any(n.named and n.loose for n in nodes):
        for node in nodes:
            node.named = node.named and not node.loose
        _set_aside(nodes)


def parse(page: str) -> list[Node]:
    """The blocks of a page in page order, parents first; the first is the root.

    End tags may be missing: a block ends a paragraph before it, and a list item, cell or
    row ends its neighbour. Text after an inner block is a block of its own. A tag whose quotes
    do not close ends at its first ``>``. Time and memory grow with the length of the page.
    """
    nodes = [Node("", "", -1)]
    stack = [["", 0, 0]]  # Tag, element, and the block that takes its next text (-1: a new one).
    opened: Counter[str] = Counter()
    position = 0

    def close_top() -> None:
        opened[stack.pop()[0]] -= 1

    def add(text: str) -> None:
        top = stack[-1]
        if top[2] < 0:
            if text.isspace():
                return
            top[2] = len(nodes)
            nodes.append(Node("", "", top[1]))
        pieces = nodes[top[2]].pieces
        if pieces or not text.isspace():
            pieces.append(text)

    while (match := _TOKEN.match(page, position)) is not None:
        position = match.end()
        close, tag, attributes, open_close, open_tag, rest, text = match.groups()
        if text is not None:
            add(html.unescape(text))
            continue
        if tag is None:
            close, tag, attributes = open_close, open_tag, rest
            if tag is None:
                continue
        tag = tag.lower()
        if close:
            while opened[tag] > 0:
                last = stack[-1][0] == tag
                close_top()
                if last:
                    break
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}[\s>]", re.IGNORECASE).search(page, position)
            position = page.find(">", end.start()) + 1 or len(page) if end else len(page)
            continue
        if tag in VOID and tag != "hr":
            add(" ")
            continue
        if tag not in BLOCKS and tag not in HIDDEN:
            continue
        if stack[-1][0] in PARAGRAPHS and tag in BLOCKS or stack[-1][0] in IMPLIED.get(tag, ()):
            close_top()
        if tag == "tr" and stack[-1][0] in ("td", "th"):
            close_top()
            if stack[-1][0] == "tr":
                close_top()
        if tag in BLOCKS:
            stack[-1][2] = -1
        if tag == "hr":
            continue
        nodes.append(_element(tag, attributes, stack[-1][1], opened["article"] + opened["main"] > 0))
        stack.append([tag, len(nodes) - 1, len(nodes) - 1])
        opened[tag] += 1
    _judge(nodes)
    return nodes


@dataclass
class Region:
    """An element that holds blocks, together with its siblings of like structure."""

    tag: str
    label: str
    parent: int
    marks: set[int] = field(default_factory=set)
    inner: list[int] = field(default_factory=list)


def regions_of(nodes: list[Node]) -> tuple[list[Region], list[tuple[int, str, str]]]:
    """The tree of a page's regions, and region, tag and text of each block in page order.

    Siblings of like structure, such as the rows of a table, are one region, so the tree
    stays small however often a record repeats. The marks of a region stand for the tags and
    texts of the blocks right inside it.
    """
    inner: list[list[int]] = [[] for _ in nodes]
    shapes = [0] * len(nodes)
    for i in range(len(nodes) - 1, -1, -1):
        if not nodes[i].aside:
            inner[i].reverse()
            shapes[i] = hash((nodes[i].tag, *dict.fromkeys(shapes[k] for k in inner[i])))
            if i:
                inner[nodes[i].parent].append(i)
    regions, place, waiting = [Region("", "", -1)], {0: 0}, [[0]]
    for region, members in enumerate(waiting):
        alike: dict[int, list[int]] = {}
        for member in members:
            for node in inner[member]:
                alike.setdefault(shapes[node], []).append(node)
        for group in alike.values():
            if any(inner[node] for node in group):
                place.update(dict.fromkeys(group, len(regions)))
                regions[region].inner.append(len(regions))
                regions.append(Region(nodes[group[0]].tag, nodes[group[0]].label, region))
                waiting.append(group)
    blocks = []
    for i, node in enumerate(nodes):
        if not node.aside and node.pieces and (text := node.text):
            region, tag = (place[i], "") if i in place else (place[node.parent], node.tag)
            regions[region].marks.update((_key(tag), _key(text)))
            blocks.append((region, tag, text))
    return regions, blocks


def _matching(left: list[int], right: list[int], weight: dict[tuple[int, int], int]) -> list[list[int]]:
    """Greatest weight of an ordered matching of the first i and first j regions."""
    table = [[0] * (len(right) + 1)]
    for a in left:
        above, row = table[-1], [0]
        for j, b in enumerate(right):
            row.append(max(above[j + 1], row[j], above[j] + weight.get((a, b), 0)))
        table.append(row)
    return table


def align(page: list[Region], seed: list[Region]) -> list[int]:
    """Simple tree matching: for each region of a page its partner in the seed tree, or -1.

    Two regions match only below matching parents, in order, and with equal tags. Of all such
    matchings the one with the most equal tags, class words and texts is taken.
    """
    pairs = [(0, 0)]
    for a, b in pairs:
        pairs.extend((c, d) for c in page[a].inner for d in seed[b].inner if page[c].tag == seed[d].tag)
    weight: dict[tuple[int, int], int] = {}
    for a, b in reversed(pairs):
        own = 1 + (page[a].label == seed[b].label) + len(page[a].marks & seed[b].marks)
        weight[a, b] = own + _matching(page[a].inner, seed[b].inner, weight)[-1][-1]
    partner = [-1] * len(page)
    chosen = [(0, 0)]
    for a, b in chosen:
        partner[a] = b
        left, right = page[a].inner, seed[b].inner
        table, i, j = _matching(left, right, weight), len(left), len(right)
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                chosen.append((left[i], right[j]))
    return partner


def seed_tree(page: str) -> str:
    """The regions of a page as text, to align other pages of its host with."""
    return json.dumps([[r.tag, r.label, r.parent, sorted(r.marks)] for r in regions_of(parse(page))[0]])


@lru_cache(maxsize=256)
def _read_seed(data: str) -> list[Region]:
    seed = [Region(tag, label, parent, set(marks)) for tag, label, parent, marks in json.loads(data)]
    for i, region in enumerate(seed[1:], 1):
        seed[region.parent].inner.append(i)
    return seed


def blocks_of(page: str, seed: str | None = None) -> list[tuple[int, str]]:
    """Key and text of every block that is not beside the article, in page order.

    A key stands for a text at its place: the partner that its region has in the seed tree,
    or, without a partner, the tags that lead there from the last region that has one.
    """
    regions, blocks = regions_of(parse(page))
    partner = align(regions, _read_seed(seed)) if seed else [0] + [-1] * (len(regions) - 1)
    places: list[str] = []
    for region, found in zip(regions, partner):
        places.append(str(found) if found >= 0 else f"{_key(places[region.parent])}/{region.tag}")
    return [(_key(f"{places[region]}>{tag}\n{text}"), text) for region, tag, text in blocks]


def _key(text: str) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(text.encode("utf-8", "surrogatepass")), "big", signed=True)


def main_text(page: str | None, fixed: Set[int] = frozenset(), seed: str | None = None) -> str:
    """The article of a page: its blocks in page order, two line breaks apart.

    ``fixed`` holds the block keys of the template that ``seed`` belongs to. A null page gives
    an empty text.
    """
    return "\n\n".join(text for key, text in blocks_of(page, seed) if key not in fixed) if page else ""


def _sentence_keys(texts: Iterable[str]) -> list[int]:
    """The different sentences of a page, with their lengths in the low bits; longer ones count in parts."""
    sentences = {part for text in texts for part in _SENTENCE_END.split(text) if part}
    parts = {s[i : i + LENGTH_MASK] for s in sentences for i in range(0, len(s), LENGTH_MASK)}
    return [_key(part) & ~LENGTH_MASK | len(part) for part in parts]


@F.arrow_udf(StructType([StructField("blocks", ArrayType(LongType())), StructField("sentences", ArrayType(LongType()))]))
def _page_keys(page: pa.Array, seed: pa.Array) -> pa.Array:
    """The different blocks of each page, the page itself among them, and its sentences."""
    blocks, sentences = [], []
    for x, tree in zip(page, seed):
        found = blocks_of(x.as_py(), tree.as_py())
        blocks.append([PAGE_KEY, *{key for key, _ in found}])
        sentences.append(_sentence_keys(text for _, text in found))
    return pa.StructArray.from_arrays([pa.array(blocks, pa.list_(pa.int64())), pa.array(sentences, pa.list_(pa.int64()))], ["blocks", "sentences"])


@F.arrow_udf(StringType())
def _seed_trees(page: pa.Array) -> pa.Array:
    return pa.array([seed_tree(x.as_py()) for x in page], pa.string())


def seed_trees(pages: DataFrame) -> DataFrame:
    """``host, seed``: the tree of one page of each host, the same in every run.

    Any page will do, since texts that its tree lacks still have a place; one of common length
    keeps the matching short.
    """
    rank = F.shiftrightunsigned(F.xxhash64("html"), 2) + F.when(F.length("html") > SEED_LENGTH, F.lit(1 << 62)).otherwise(F.lit(0))
    ranked = pages.where("html is not null").withColumn("rank", rank)
    first = ranked.groupBy("host").agg(F.min("rank").alias("rank"))
    chosen = ranked.join(maybe_broadcast(settle(first)), ["host", "rank"]).select("host", _seed_trees("html").alias("seed"))
    return settle(chosen.groupBy("host").agg(F.min("seed").alias("seed")))


def template_texts(pages: DataFrame) -> DataFrame:
    """``host, fixed``: the block keys of each host's template, from all rows of ``host, html, seed``.

    A page weighs one over the number of pages that share the sentence in the middle of its
    text, sentences ordered by that number; so a group of near copies weighs as much as one
    page. A text is fixed if the pages that carry it have nine tenths of the host's weight.
    Hosts that weigh less than three pages have no row. Where a template outweighs the
    articles, its pages look like near copies and keep it.
    """
    keys = pages.where("html is not null").select("host", _page_keys("html", "seed").alias("keys"))
    keys = settle(keys.select("host", "keys.*"))
    sentences = keys.select("host", F.explode("sentences").alias("sentence"))
    shared = settle(sentences.groupBy("host", "sentence").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    numbered = keys.withColumn("page", F.monotonically_increasing_id())
    parts = numbered.select("host", "page", "blocks", F.posexplode("sentences").alias("place", "sentence"))
    parts = parts.withColumn("blocks", F.when(F.col("place") == 0, F.col("blocks"))).join(maybe_broadcast(shared), ["host", "sentence"], "left")
    middle = F.percentile(F.coalesce("n", F.lit(1)), 0.5, F.col("sentence").bitwiseAND(F.lit(LENGTH_MASK)))
    weighed = parts.groupBy("host", "page").agg(F.max("blocks").alias("blocks"), F.floor(ONE_PAGE / middle).alias("weight"))
    carried = weighed.select("host", "weight", F.explode("blocks").alias("block")).groupBy("host", "block").agg(F.sum("weight").alias("weight"))
    carried = settle(carried.where(F.col("weight") * 10 >= 9 * LEAST_PAGES * ONE_PAGE))
    hosts = carried.where((F.col("block") == PAGE_KEY) & (F.col("weight") >= LEAST_PAGES * ONE_PAGE)).select("host", F.col("weight").alias("whole"))
    fixed = carried.where(F.col("block") != PAGE_KEY).join(hosts, "host").where(F.col("weight") * 10 >= F.col("whole") * 9)
    return fixed.groupBy("host").agg(F.collect_list("block").alias("fixed"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page, whole pages in and whole articles out.

    Templates are learned from all pages of each host. Pages without an address count as one
    host.
    """
    pages = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/]*//(?:[^/@]*@)?([^/:?#]*)", 1))
    placed = pages.withColumn("host", F.xxhash64(host))
    placed = placed.join(maybe_broadcast(seed_trees(placed)), "host", "left")
    templates = settle(template_texts(placed.select("host", "html", "seed")))

    @F.arrow_udf("string")
    def read(page: pa.Array, fixed: pa.Array, seed: pa.Array) -> pa.Array:
        rows = zip(page, fixed, seed)
        return pa.array([main_text(x.as_py(), frozenset(keys.as_py() or ()), tree.as_py()) for x, keys, tree in rows], pa.string())

    found = placed.join(maybe_broadcast(templates), "host", "left").withColumn("text", read("html", "fixed", "seed"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, tables_dir, "pages"))
