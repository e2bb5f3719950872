"""Main text of web pages, with a style tree per site.

The pages of one host share a template: menus, notices and teasers stand at the same
place with the same or similar content, the article's content differs from page
to page. Their whole DOMs are merged into one tree whose nodes are all elements that aren't
part of a line (named by tag, class and id) and the texts in them.

* For each element the pages' contents and presentations (the elements below it) are counted,
  and the entropies of both, relative to all pages differing, give its importance. A host
  with few pages says little, so its importance is drawn towards that of the same element over
  all hosts, and that towards 1: unknown elements stay. Elements of low importance go.
* A text goes if it stands in the same element on many of the host's pages, such as a line
  on subscriptions between the paragraphs of every article.
* What HTML or names declare to be something else (navigation, forms, adverts, comments ...),
  and what stands outside ``article`` or ``main`` on pages that have them, is doubtful. It
  varies between pages, too, so it stays only where it holds most of the text that varies
  on the host, as in a form around whole pages.

Copies of a page would look like a template, so pages of a host with the same or nearly the same
text outside doubtful parts count once: those whose least hash of three words in a row is equal.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.store import new_run_dir

LEAST_IMPORTANCE = 0.5
PRIOR_PAGES = 20
CONTENT_WEIGHT = 0.75  # of the content's entropy; the rest is the presentation's
REPEATED_PAGES, REPEATED_SHARE = 10, 0.2  # pages of a host from which on a text is its template's
DOUBTFUL_SHARE = 0.75  # of the host's varying text, from which on a doubtful part stays

# Elements without text of their own, and elements whose text isn't shown.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = "script style noscript template iframe object svg math canvas audio video title textarea select".split()
# Elements that flow within a line; all others end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rt rp s samp
    small span strike strong sub sup time tt u var wbr""".split())
# Elements and words in class, id or role that declare a part to be something else.
OTHER_TAGS = frozenset("nav footer aside form button dialog menu fieldset".split())
OTHER_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    nav navigation navbar menu breadcrumb breadcrumbs pagination pager toolbar sidebar sidebars aside complementary
    footer contentinfo masthead cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe
    subscription signup login search comment comments disqus reply replies respond reactions related recommended
    share sharing social widget hidden""".split())
MAIN_TAGS = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An opening tag ends these open elements, up to the nearest of the second group.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "option": ({"option"}, {"select"})}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(HIDDEN) + r")\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)>?|<[!?][^>]*>?", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PARTS = re.compile(r"[A-Za-z][a-z]*")


@lru_cache(1 << 16)
def _node_id(above: int, name: str) -> int:
    """Number of a node of the tree, by its name and the node around it."""
    return xxhash.xxh3_64_intdigest(name, above) >> 1


ROOT = _node_id(0, "")
OUTSIDE = _node_id(0, "outside")  # the doubtful part around article or main


class _Element:
    """An element of a page; ``around`` is the next one outwards, and ``gone`` says whether either is dropped."""

    __slots__ = ("tag", "node", "other", "main", "around", "depth", "gone", "first", "last")

    def __init__(self, tag: str, node: int, other: int, main: bool, around: _Element | None, dropped: frozenset[int]):
        self.tag, self.node, self.other, self.main, self.around = tag, node, other, main, around
        self.depth = around.depth + 1 if around else 0
        self.gone = node in dropped or around is not None and around.gone
        self.first, self.last = -1, -1  # of the page's blocks that it holds


class Block(NamedTuple):
    """A text, the element it stands in, and the doubtful part it belongs to or 0."""

    text: str
    element: _Element
    doubtful: int


def _declared_other(tag: str, names: list[str], main: bool) -> bool:
    if tag in OTHER_TAGS or tag == "header" and not main:
        return True
    if tag in MAIN_TAGS or tag in ("html", "body"):
        return False
    for name in names:
        parts = [p.lower() for p in _PARTS.findall(name)]
        if parts and parts[0] not in ("has", "with", "no") and (OTHER_NAMES.intersection(parts) or "header" in parts and not main):
            return True
    return False


def page_blocks(html: str | None, dropped: frozenset[int] = frozenset()) -> list[Block]:
    """All texts of a page, in order.

    Missing end tags are supplied as browsers do; a page may break off anywhere. The time
    grows with the page's length alone, however deep its elements are nested.
    """
    stack = [_Element("", ROOT, 0, False, None, dropped)]
    opened: Counter[str] = Counter()  # tags in the stack
    found: list[Block] = []
    line: list[str] = []
    apart: dict[int, list[str]] = {}  # texts of doubtful parts within the line
    at, html = 0, html or ""

    def add(text: str):
        (apart.setdefault(stack[-1].other, []) if stack[-1].tag == "span" and stack[-1].other else line).append(text)

    def innermost() -> _Element:
        return next(e for e in reversed(stack) if e.tag != "span")

    def flush():
        if line or apart:
            own = innermost()
            for other, parts in ((own.other, line), *apart.items()):
                text = " ".join(unescape("".join(parts)).split())
                if text:
                    found.append(Block(text, own if parts is line else _Element("span", other, other, own.main, own, dropped), other))
            line.clear()
            apart.clear()

    def push(element: _Element):
        stack.append(element)
        opened[element.tag] += 1

    def close(at: int):
        opened.subtract(e.tag for e in stack[at:])
        del stack[at:]

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            add(html[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        names = [n for m in _NAMES.findall(token["rest"]) for n in "".join(m).split()] if token["rest"] else []
        if tag in INLINE and not (tag == "span" and not token["end"] and _declared_other(tag, names, True)):
            if tag == "span" and token["end"] and stack[-1].tag == "span":
                close(-1)
            elif tag == "span" and not token["end"] and opened["span"]:
                push(_Element("span", stack[-1].node, stack[-1].other, stack[-1].main, innermost(), dropped))
            continue
        if tag in VOID:
            add(" ")
            continue
        if tag != "span":
            flush()
        if token["end"]:
            if opened[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        if tag != "span" and stack[-1].tag == "p":
            close(-1)
        if tag in _ENDS:
            ended, within = _ENDS[tag]
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in within or not any(opened[t] for t in ended):
                    break
                if stack[i].tag in ended:
                    close(i)
        above = stack[-1]
        node = _node_id(above.node, ".".join([tag, *sorted(re.sub(r"\d+", "#", n) for n in names)]))
        if not token["rest"].rstrip().endswith("/") or tag not in ("path", "g"):
            push(_Element(tag, node, node if _declared_other(tag, names, above.main) else above.other, above.main or tag in MAIN_TAGS,
                          innermost(), dropped))
    add(html[at:])
    flush()
    if any(block.element.main and not block.doubtful for block in found):
        return [block if block.element.main or block.doubtful else block._replace(doubtful=OUTSIDE) for block in found]
    return found


def _text_id(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text, 1) >> 1


def main_text(html: str | None, dropped: frozenset[int] = frozenset(), trusted: frozenset[int] = frozenset()) -> str:
    """The page's text without ``dropped`` elements and texts, and without doubtful parts that aren't ``trusted``.

    Articles of a site often share headings such as "Background". So a heading only goes with an element around it, or if
    no text that stays follows it there.
    """
    kept: list[Block] = []
    after: Block | None = None  # the next block, if it stays
    for block in reversed(page_blocks(html, dropped)):
        own, around = block.element, block.element.around
        if block.doubtful and block.doubtful not in trusted or around and around.gone:
            after = None
            continue
        if dropped and (own.node in dropped or own.node ^ _text_id(block.text) in dropped):
            if not (own.tag in HEADINGS and after and _stands_in(after.element, around)):
                after = None
                continue
        kept.append(block)
        after = block
    return " ".join(b.text for b in reversed(kept))


def _stands_in(element: _Element, around: _Element) -> bool:
    while element.depth > around.depth:
        element = element.around
    return element.node == around.node


def _host(url):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _page_key(blocks: list[Block]) -> int:
    """Equal for copies, and for two pages as likely as the share of their text that they have in common."""
    words = " ".join([b.text for b in blocks if not b.doubtful] or [b.text for b in blocks]).split()
    return min(map(xxhash.xxh3_64_intdigest, map(" ".join, zip(words, words[1:], words[2:]))), default=_text_id(" ".join(words))) >> 1


class _Sequences:
    """Hashes of any stretch of a sequence of numbers, and of stretches put together."""

    PRIME, BASE = (1 << 61) - 1, 0x1B873593CC9E2D51 % ((1 << 61) - 1)

    def __init__(self, numbers: list[int]):
        self.until, self.powers = [0], [1]
        for number in numbers:
            self.until.append((self.until[-1] * self.BASE + number + 1) % self.PRIME)
            self.powers.append(self.powers[-1] * self.BASE % self.PRIME)

    def extend(self, before: int, first: int, last: int) -> int:
        """The hash of a sequence with hash ``before`` followed by the numbers from ``first`` to ``last``."""
        return (self.until[last + 1] + (before - self.until[first]) * self.powers[last + 1 - first]) % self.PRIME


def _element_hashes(blocks: list[Block]) -> dict[int, tuple[int, int]]:
    """Per node of the page, hashes of the texts in it and of the nodes they stand in, both in order."""
    inside: dict[int, _Element] = {}
    for i, block in enumerate(blocks):
        element = block.element
        while element and element.first < 0:
            element.first = i
            inside[id(element)] = element
            element = element.around
        block.element.last = i
    by_depth = sorted(inside.values(), key=lambda e: -e.depth)
    for element in by_depth:
        if element.around:
            element.around.last = max(element.around.last, element.last)
    contents = _Sequences([_text_id(b.text) for b in blocks])
    styles = _Sequences([b.element.node for b in blocks])
    found: dict[int, tuple[int, int]] = {}
    for element in sorted(by_depth, key=lambda e: e.first):
        content, style = found.get(element.node, (0, 0))
        found[element.node] = contents.extend(content, element.first, element.last), styles.extend(style, element.first, element.last)
    return found


def _tree_rows(batches):
    """Per page: each element's content and presentation, each text (``text`` isn't 0), and the length of each part's texts."""
    names = ["host", "page", "node", "text", "content", "style", "part", "size"]
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            rows = []
            for host, html in zip(*(c.to_pylist() for c in whole.slice(start, 1000).columns)):
                blocks = page_blocks(html)
                page = _page_key(blocks)
                texts = {(b.element.node, b.element.node ^ _text_id(b.text)): (b.doubtful, len(b.text)) for b in blocks}
                rows += [(host, page, node, 0, content, style, 0, 0) for node, (content, style) in _element_hashes(blocks).items()]
                rows += [(host, page, node, text, 0, 0, part, size) for (node, text), (part, size) in texts.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * 8, [pa.string()] + [pa.int64()] * 6 + [pa.int32()])], names=names)


def _importance(elements: DataFrame, keys: list[str]) -> DataFrame:
    """Weighted relative entropy of contents and presentations over the pages of each element."""
    def entropy(feature: str) -> DataFrame:
        n = F.col("n")
        return (elements.groupBy(*keys, feature).agg(F.count("*").alias("n")).groupBy(*keys)
                .agg(F.sum("n").alias("pages"), F.sum(n * F.log(n)).alias("s"))
                .select(*keys, "pages", F.when(F.col("pages") > 1, 1 - F.col("s") / F.col("pages") / F.log("pages")).otherwise(1.0).alias(feature)))

    return entropy("content").join(entropy("style").drop("pages"), keys).select(
        *keys, "pages", (CONTENT_WEIGHT * F.col("content") + (1 - CONTENT_WEIGHT) * F.col("style")).alias("importance"))


def site_verdicts(pages: DataFrame) -> DataFrame:
    """``host, dropped, trusted``: elements and texts of low importance, and doubtful parts that stay, for hosts that have any."""
    rows = pages.mapInArrow(_tree_rows, "host string, page long, node long, text long, content long, style long, part long, size int")
    rows = rows.groupBy("host", "page", "node", "text").agg(*(F.min(c).alias(c) for c in ("content", "style", "part", "size")))
    path = new_run_dir(pages.sparkSession, "site-trees")
    rows.write.parquet(path)
    rows = pages.sparkSession.read.schema(rows.schema).parquet(path)
    elements, texts = rows.where("text = 0"), rows.where("text != 0")
    drawn = lambda n, value, prior: (n * value + PRIOR_PAGES * prior) / (n + PRIOR_PAGES)
    overall = _importance(elements, ["node"]).select("node", drawn(F.col("pages"), F.col("importance"), F.lit(1.0)).alias("prior"))
    own = _importance(elements, ["host", "node"])
    low = own.join(overall, "node").where(drawn(F.col("pages"), F.col("importance"), F.col("prior")) < LEAST_IMPORTANCE)
    # A text's uses, and its length if it varies between pages.
    used = texts.groupBy("host", "node", "text", "part").agg(F.count("*").alias("n"), F.max("size").alias("size"))
    repeated = (used.groupBy("host", "node", "text").agg(F.sum("n").alias("n")).where(F.col("n") >= REPEATED_PAGES)
                .join(own.select("host", "node", "pages"), ["host", "node"]).where(F.col("n") >= REPEATED_SHARE * F.col("pages")))
    sizes = used.groupBy("host", "part").agg(F.sum("size").alias("size"))
    totals = sizes.groupBy("host").agg(F.sum("size").alias("total")).join(
        own.where(F.col("node") == ROOT).select("host", "pages"), "host")
    trusted = sizes.where("part != 0").join(totals, "host").where(
        drawn(F.col("pages"), F.col("size") / F.col("total"), F.lit(0.0)) >= DOUBTFUL_SHARE)
    none = F.lit(None).cast("long")
    return (low.select("host", F.col("node").alias("dropped"), none.alias("trusted"))
            .unionByName(repeated.select("host", F.col("text").alias("dropped"), none.alias("trusted")))
            .unionByName(trusted.select("host", none.alias("dropped"), F.col("part").alias("trusted")))
            .groupBy("host").agg(F.collect_set("dropped").alias("dropped"), F.collect_set("trusted").alias("trusted")))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``page_id, url, text`` for every row; a null or empty page has an empty text.

    Pages without a usable url share the host ''. Equal rows give equal rows.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"),
                         _host(F.col(url_column)).alias("host"), F.col(html_column).cast("string").alias("html"))
    path = new_run_dir(spark, "site-verdicts")
    site_verdicts(pages.select("host", "html")).write.parquet(path)
    # Read from files, so that the planner knows its size and broadcasts it only if small.
    verdicts = spark.read.schema("host string, dropped array<long>, trusted array<long>").parquet(path)

    def run(batches):
        for batch in batches:
            texts = [main_text(html, frozenset(dropped or ()), frozenset(trusted or ()))
                     for html, dropped, trusted in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kind = dict(pages.dtypes)
    return pages.join(verdicts, "host", "left").select("page_id", "url", "html", "dropped", "trusted").mapInArrow(
        run, f"page_id {kind['page_id']}, url {kind['url']}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
