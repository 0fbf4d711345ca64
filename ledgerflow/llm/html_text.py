"""Main text of web pages by structure and by what pages of a host repeat.

Markup gives the blocks of a page, those inside its article, and those that are
plainly not text of the page (menus, footers, adverts, forms, scripts, comments).
What stands outside an article may still be boilerplate, and shows by being repeated.
Tasks join the words outside articles of many pages to one stream and sort its suffixes;
suffixes that begin with the same eight words then stand side by side. Each task names
such a beginning once, however many of its pages have it, and the beginnings of all tasks
meet by host. Words in runs that two or more pages have go, unique runs stay. An article
keeps what it shares with other pages, such as a copied passage, so its words needn't
travel. A page whose whole text another page of the host holds too is a copy and keeps it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import broadcast_if_small, written
from ledgerflow.llm.wordhash import mixed, text_blocks, word_hashes
from ledgerflow.sources.tables import read_table, spread

#: Words of a run, a power of two.
RUN_WORDS = 8
#: Pages whose suffixes are sorted together.
PAGES_AT_ONCE = 500
_PLACE = np.random.default_rng(11).integers(1, 2**63, RUN_WORDS, dtype=np.uint64) | np.uint64(1)

_RAW = frozenset(["script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"])
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i img kbd label mark q s samp small span strong sub "
                    "sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold the main text, and those that do not unless an article is inside.
_ASIDE = frozenset(["nav", "footer", "aside", "button", "select"])
_CONTROLS = frozenset(["form", "dialog", "menu"])
#: Class names, ids and roles of boilerplate; the second list only where the attribute holds no other word.
_BOILERPLATE = frozenset(
    "ads advert adverts advertisement advertising sponsored cookie-banner cookie-notice cookie-consent cookies consent popup "
    "newsletter newsletter-signup navbar nav-menu navigation breadcrumb breadcrumbs sidebar site-footer site-header masthead "
    "share-buttons social-links social-share related-posts related-articles search-form banner contentinfo".split())
_BOILERPLATE_ALONE = frozenset("ad nav menu header footer notice modal promo share social related widget search subscribe "
                               "complementary".split())
_COMMENTS = frozenset("comments comment comment-list comments-area replies disqus_thread".split())
#: For elements that may end without a tag: what else ends them, and what keeps an inner one apart from an outer.
_ENDS = {name: (frozenset(ended.split()), frozenset(within.split())) for names, ended, within in (
    ("li", "li", "ul ol menu"), ("dt dd", "dt dd", "dl"), ("td th", "td th", "tr table"), ("tr", "tr", "table"),
    ("tbody thead tfoot", "tbody thead tfoot", "table"), ("option", "option", "select"),
    ("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav "
     "ol p pre section table ul", "p", "td th table button object article main div section li")) for name in names.split()}

_ATTRIBUTE = re.compile(r"""[\s/]*([^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"'][^\s>]*)))?""")
_NAME = re.compile(r"[a-zA-Z][^\s/>]*")


class _Element:
    """An open element; ``hidden`` says whether its text is boilerplate, unless an article inside clears it."""

    __slots__ = ("name", "parent", "hidden", "fixed")

    def __init__(self, name: str, parent: _Element | None, hidden: bool, fixed: bool):
        self.name, self.parent, self.hidden, self.fixed = name, parent, hidden, fixed


def _tag_end(html: str, at: int) -> tuple[int, list[str]]:
    """(where the tag ends whose attributes begin at ``at``, its class names, ids and roles)."""
    names: list[str] = []
    while True:
        found = _ATTRIBUTE.match(html, at)
        if found[1].lower() in ("class", "id", "role"):
            names += [" ".join((found[2] or found[3] or found[4] or "").lower().split())]
        at = found.end()
        if at >= len(html) or html[at] == ">":
            return at + 1, names
        if found.end() == found.start():
            at += 1


def _hidden(name: str, names: list[str], in_article: bool) -> tuple[bool, bool]:
    """Whether an element is boilerplate, and whether it stays so with an article inside."""
    words = {word for value in names for word in value.split()}
    fixed = name in _ASIDE or bool(words & _COMMENTS)
    return (fixed or name in _CONTROLS or (name == "header" and not in_article) or bool(words & _BOILERPLATE)
            or any(value in _BOILERPLATE_ALONE for value in names)), fixed


def blocks(html: str) -> list[tuple[str, bool]]:
    """(text, whether inside an article) of a page's blocks in page order, boilerplate by markup left out.

    Reads every character once. Elements may lack their end tag, as HTML allows for paragraphs,
    list items and table cells. An element that looks like boilerplate but holds the article,
    such as a wrapper of the whole page, isn't.
    """
    found: list[tuple[str, bool, _Element | None]] = []
    parts: list[str] = []
    stack: list[_Element] = []
    open_names: Counter[str] = Counter()
    articles = at = 0
    met_article = False

    def close_block() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                found.append((text, articles > 0, stack[-1] if stack else None))
            parts.clear()

    def pop_to(depth: int) -> None:
        nonlocal articles
        for element in stack[depth:]:
            open_names[element.name] -= 1
            articles -= element.name in ("article", "main")
        del stack[depth:]

    while at < len(html):
        start = html.find("<", at)
        if start < 0:
            start = len(html)
        parts.append(html[at:start])
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(html)
            continue
        closing = html.startswith("/", start + 1)
        named = _NAME.match(html, start + 1 + closing)
        if not named:
            if html.startswith(("<!", "<?", "</"), start):
                end = html.find(">", start)
                at = end + 1 if end >= 0 else len(html)
            else:
                parts.append(html[start:start + 1])
                at = start + 1
            continue
        name = named[0].lower()
        at, names = _tag_end(html, named.end())
        if closing:
            if open_names[name]:
                depth = len(stack) - 1
                while stack[depth].name != name:
                    depth -= 1
                if name not in _INLINE or stack[depth].hidden:
                    close_block()
                pop_to(depth)
            elif name == "p":
                close_block()
            continue
        if name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name not in _INLINE:
            close_block()
        ended, within = _ENDS.get(name, (frozenset(), frozenset()))
        if any(open_names[e] for e in ended):
            depth = len(stack) - 1
            while depth >= 0 and stack[depth].name not in ended and stack[depth].name not in within:
                depth -= 1
            if depth >= 0 and stack[depth].name in ended:
                pop_to(depth)
        if name in _VOID:
            continue
        hidden, fixed = _hidden(name, names, articles > 0) if name not in ("html", "body", "article", "main") else (False, False)
        if name in ("article", "main"):
            # Later ones may be teasers of other pages, which don't clear what they stand in.
            for element in reversed(stack if not met_article else ()):
                if element.fixed:
                    break
                element.hidden = False
            met_article = True
            articles += 1
        elif hidden:
            close_block()
        stack.append(_Element(name, stack[-1] if stack else None, hidden, fixed))
        open_names[name] += 1
    close_block()

    shown: dict[_Element | None, bool] = {None: True}

    def visible(element: _Element | None) -> bool:
        path = []
        while element not in shown:
            path.append(element)
            element = element.parent
        for inner in reversed(path):
            shown[inner] = shown[inner.parent] and not inner.hidden
        return shown[path[0]] if path else shown[element]

    return [(text, inside) for text, inside, element in found if visible(element)]


def suffix_array(words: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs begin in a stream of joined pages, sorted by the words from there on, and each one's rank.

    ``pages`` has the page of every word. Suffixes are told apart by their first RUN_WORDS words; those
    with the same ones share a rank. Ranks by twice as many words come from pairs of ranks. A suffix
    with fewer words left on its page begins no run and is left out.
    """
    rank, width = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while width < RUN_WORDS:
        rank = np.unique(rank[:-width] * len(words) + rank[width:], return_inverse=True)[1]
        width *= 2
    starts = np.flatnonzero(pages[:len(rank)] == pages[RUN_WORDS - 1:])
    starts = starts[np.argsort(rank[starts], kind="stable")]
    return starts, rank[starts]


def repeated_words(starts: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in runs that begin at ``starts``."""
    covered = np.zeros(n + 1, np.int64)
    covered[starts] += 1
    covered[starts + RUN_WORDS] -= 1
    return covered[:-1].cumsum() > 0


def _unique_words(words: list[str], repeated: np.ndarray) -> str:
    """The block without its repeated words; a short stretch that a run only reaches into stays."""
    if repeated.all():
        return ""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated.astype(int), [0]])))
    for start, stop in zip(edges[::2], edges[1::2]):
        if stop - start < RUN_WORDS:
            repeated[start:stop] = False
    return " ".join(w for w, r in zip(words, repeated) if not r)


def main_text(page: list[tuple[str, bool]], repeated: np.ndarray) -> str:
    """The text of a page's blocks without the repeated words outside its article."""
    kept, word = [], 0
    for text, inside in page:
        words = text.split(" ")
        if not inside:
            text = _unique_words(words, repeated[word:word + len(words)].copy())
            word += len(words)
        kept.append(text)
    return "\n".join(filter(None, kept))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("text", pa.string()), ("inside", pa.bool_())]))
    for batch in batches:
        for start in range(0, len(batch), PAGES_AT_ONCE):
            part = batch.slice(start, PAGES_AT_ONCE)
            found = [[{"text": t, "inside": i} for t, i in blocks(h.as_py() or "")] for h in part.column("html")]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("page_id", "url", "host")),
                                              pa.array(found, kind)], ["page_id", "url", "host", "blocks"])


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every different run of words outside articles with the places where it begins, and every whole text at place -1."""
    for batch in batches:
        for first in range(0, len(batch), PAGES_AT_ONCE):
            part = batch.slice(first, PAGES_AT_ONCE)
            ids, hosts = np.asarray(part.column("page")), part.column("host").to_pylist()
            pages = part.column("blocks").to_pylist()
            wholes = np.array([_digest(f"{host}\n" + "\n".join(b["text"] for b in page))
                               for host, page in zip(hosts, pages)], np.uint64)
            outside = pa.array([" ".join(b["text"] for b in page if not b["inside"]) for page in pages], pa.large_string())
            words, counts = (np.concatenate(x) for x in zip(*(word_hashes(d, o) for _, d, o in text_blocks(outside))))
            salts = np.array([_digest(host) for host in hosts], np.uint64)
            words = mixed(words + np.repeat(salts, counts))
            page = np.repeat(np.arange(len(pages)), counts)
            starts, ranks = suffix_array(words, page)
            different = np.flatnonzero(np.diff(ranks, prepend=-1))
            keys = mixed(sum((words[starts[different] + i] * place for i, place in enumerate(_PLACE)),
                             np.zeros(len(different), np.uint64)))
            held = ids[np.concatenate([page[starts], np.arange(len(pages))])]
            at = np.concatenate([starts - (np.cumsum(counts) - counts)[page[starts]], np.full(len(pages), -1)])
            bounds = np.concatenate([different, np.arange(len(starts), len(held))])
            places = pa.ListArray.from_arrays(
                pa.array(np.append(bounds, len(held)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(held), pa.array(at, pa.int64())], ["page", "start"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([keys, wholes]).view(np.int64)), pa.array(np.minimum.reduceat(held, bounds)),
                 pa.array(np.maximum.reduceat(held, bounds)), places], ["key", "low", "high", "places"])


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), PAGES_AT_ONCE):
            part = batch.slice(first, PAGES_AT_ONCE)
            texts, counts = [], []
            for blocks_, starts in zip(part.column("blocks").to_pylist(), part.column("starts").to_pylist()):
                page = [(b["text"], b["inside"]) for b in blocks_]
                starts = np.array(starts or [], np.int64)
                repeated = repeated_words(starts[starts >= 0],
                                          sum(text.count(" ") + 1 for text, inside in page if not inside))
                counts.append(int(repeated.sum()))
                texts.append("\n".join(text for text, _ in page) if (starts < 0).any() else main_text(page, repeated))
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                ["page_id", "url", "text", "n_repeated"])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars, n_repeated) for every row of ``pages`` (page_id, url, html).

    Null html counts as empty. ``n_repeated`` counts the words outside an article in runs that
    other pages of the host repeat. Repeated rows are pages like any other.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", "://([^/?#]*)", 1), F.lit("")))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    parsed = written(spread(hosted).mapInArrow(
        _parsed, "page_id long, url string, host string, blocks array<struct<text: string, inside: boolean>>")
        .withColumn("page", F.monotonically_increasing_id()), "page-blocks")
    runs = parsed.select("page", "host", "blocks").mapInArrow(
        _beginnings, "key long, low long, high long, places array<struct<page: long, start: long>>")
    repeated = written(runs.groupBy("key").agg(F.min("low").alias("low"), F.max("high").alias("high"))
                       .where("low < high").select("key"), "repeated-runs")
    shared = written(runs.join(broadcast_if_small(repeated), "key", "left_semi").select(F.inline("places"))
                     .groupBy("page").agg(F.collect_list("start").alias("starts")), "pages-with-repeated-runs")
    texts = parsed.join(shared, "page", "left").select("page_id", "url", "blocks", "starts").mapInArrow(
        _cleaned, "page_id long, url string, text string, n_repeated long")
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_repeated")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_text(read_table(spark, folder, "pages"))
