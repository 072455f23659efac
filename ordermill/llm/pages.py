"""Main text of web pages.

Mark-up settles most of a page: menus, footers, adverts and the like are named
by their tags or classes, and an ``article`` or ``main`` element holds the main
text.  What it leaves in doubt is settled by repetition: all text of a page that
marks none, and inside of articles the elements of which only a part of the name
is telling, such as ``share-this-story``.  The suffixes of these texts are sorted, so that
what several pages of a host have in common comes together, and blocks made of
it are dropped.  An article's block must be in different articles, not in copies of one.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.passages import sliding_minima
from ordermill.llm.shingles import WordHashes, mix, windows
from ordermill.llm.workspace import Workspace

#: Elements that never hold main text; the first ones hold raw text up to their end tag.
RAW = ("script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp")
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg", "object"}
#: Names in a class, id or role that mark the same.  A name counts if its other
#: words only say what kind of box it is: ``share-buttons`` does, ``share-price`` doesn't.
ASIDE_WORD = re.compile(r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav\w*|newsletter"
                        r"|notice|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget", re.I)
BOX_WORD = re.compile(r"\d*|area|articles?|bar|block|body|bottom|box|btn|buttons?|col|column|container|content|form|global|icons?|inner|items?|js|left"
                      r"|links?|list|main|outer|page|panel|posts?|primary|right|row|secondary|section|signup|site|slot|text|top|unit|wrap|wrapper", re.I)
#: The article's own header holds its headline.
HEADING = re.compile("header", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a block; any other tag begins a new one.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
          "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that mark the main text.
MAIN = ("article", "main")
#: Elements whose end tag may be left out, and the start tags that end them.  A
#: paragraph also ends at any other block.
ENDED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option", "optgroup"}, "optgroup": {"optgroup"},
            "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "tr": {"tr", "tbody", "tfoot"},
            "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"}}

_TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>", re.DOTALL)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

#: Tokens that a repeated stretch has at least, pages of a host that must share
#: it, and share of a block that such stretches must cover.
STRETCH = 8
PAGES = 3
COVERED = 0.8
#: Bits that tell which stretches may be repeated, so that few others are looked up.
SLOTS = 1 << 24


def _set_aside(attributes: str, inside: bool) -> bool | None:
    """Whether an element's class, id or role says that it holds no main text; None if that is in doubt."""
    doubt = False
    for value in _NAMES.findall(attributes):
        for name in value.strip("\"'").split():
            words = re.split("[_-]+", name)
            telling = [w for w in words if ASIDE_WORD.fullmatch(w) and not (inside and HEADING.fullmatch(w))]
            if telling and all(w in telling or BOX_WORD.fullmatch(w) for w in words):
                return True
            doubt = doubt or bool(telling)
    return None if doubt else False


def _closed(names: list[str], end: bool, name: str) -> int:
    """How many of the open elements ``names`` stay open at a tag, given that some end tags may be left out."""
    if end:
        for k in range(len(names) - 1, -1, -1):
            if names[k] == name:
                return k
            if name in INLINE and names[k] not in INLINE or names[k] in MAIN and name not in (*MAIN, "body", "html"):
                break
        return len(names)
    if name in INLINE:
        return len(names)
    left = len(names)
    for k in range(len(names) - 1, -1, -1):
        if name in ENDED_BY.get(names[k], ()) or names[k] == "p":
            left = k
        elif names[k] not in INLINE and names[k] not in ENDED_BY:
            break
    return left


def _parsed(source: str, holders: tuple[str, ...], forms: bool) -> tuple[list[tuple[str, bool]], bool, set[str], set[str]]:
    """Blocks and mark as in :func:`parts`, and the marks seen outside and inside of skipped elements.

    A form, or an element skipped for its class, is entered after all when one
    of ``holders`` begins in it.  With ``forms`` forms are never skipped.
    """
    found: list[tuple[bool, str, bool]] = []
    text: list[str] = []
    names: list[str] = []
    firm: list[bool] = []  # elements that are skipped whatever they hold
    doubts: list[bool] = []  # elements that may hold no main text
    outside: set[str] = set()
    hidden: set[str] = set()
    at, position, skipping = 0, 0, None

    def close() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        if block:
            found.append((any(m in names for m in MAIN), block, any(doubts)))
        text.clear()

    while m := _TAG.search(source, position):
        if skipping is None:
            text.append(source[at: m.start()])
        position = at = m.end()
        if not m[2]:
            continue
        end, name = bool(m[1]), m[2].lower()
        if skipping is None:
            if name not in INLINE:
                close()
            elif name == "br":
                text.append(" ")
        left = _closed(names, end, name)
        del names[left:], firm[left:], doubts[left:]
        if skipping is not None and left <= skipping:
            skipping = None
        if end or name in VOID:
            continue
        if name in RAW:  # its text may look like tags
            stop = re.compile(rf"</{name}[^>]*>", re.I).search(source, position)
            position = at = stop.end() if stop else len(source)
            continue
        if name in MAIN:
            if skipping is not None and name in holders and not any(firm[skipping:]):
                skipping = None
            (outside if skipping is None else hidden).add(name)
        inside = any(m in names for m in MAIN)
        by_tag = name in ASIDE and not (forms and name == "form" or inside and name == "header")
        aside = skipping is None and name not in ("body", "html", *MAIN) and (by_tag or _set_aside(m[3], inside))
        if aside:
            skipping = len(names)
        doubts.append(aside is None and inside)
        names.append(name)
        firm.append(by_tag and name != "form")
    if skipping is None:
        text.append(source[at:])
        close()
    return [(b, doubt or not outside) for inside, b, doubt in found if inside or not outside], bool(outside), outside, hidden


def parts(source: str | None) -> tuple[list[tuple[str, bool]], bool]:
    """Text blocks outside menus and the like, each with whether it may be no main text; and whether the page marks that.

    If it does, only blocks inside the mark are returned.  A form or an element
    with a telling class isn't skipped if it holds the page's ``main`` element
    or its only articles, nor a form if there is no text outside of it.
    """
    source = source or ""
    found, marked, outside, hidden = _parsed(source, ("main",), False)
    if "article" in hidden - outside:
        found, marked, *_ = _parsed(source, MAIN, False)
    if not found and re.search("<form", source, re.I):
        found, marked, *_ = _parsed(source, MAIN, True)
    return found, marked


def blocks(source: str | None) -> tuple[list[str], bool]:
    """The blocks of :func:`parts` alone, and the mark."""
    found, marked = parts(source)
    return [b for b, _ in found], marked


def _doubtful(found: list[tuple[str, bool]]) -> str:
    return "\n".join(b for b, doubt in found if doubt)


def _tokens(hashes: WordHashes, host: int, text: str) -> np.ndarray:
    """A 32-bit number for each word; two hosts have different ones for the same word."""
    return mix(hashes.of(text) + np.uint64(host & 0xFFFFFFFFFFFFFFFF)) >> np.uint64(32)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffixes of pages' doubtful text, dealt by a key that their first tokens give.

    Suffixes that follow each other mostly have the same key and are sent as one run of
    tokens, in which all but the last ``STRETCH - 1`` begin one.  ``pages`` counts the
    pages with it.  A page gives each beginning once.
    """
    hashes = WordHashes()
    for batch in batches:
        runs: Counter[tuple[int, bytes]] = Counter()
        for host, source in zip(batch.column(0).to_pylist(), batch.column(1)):
            tokens = _tokens(hashes, host, _doubtful(parts(source.as_py())[0]))
            if len(tokens) < STRETCH:
                continue
            once = np.zeros(len(tokens) - STRETCH + 1, bool)
            once[np.unique(windows(tokens, STRETCH), return_index=True)[1]] = True
            # Runs of three words are rarer than words, so no key gathers much.
            keys = sliding_minima(windows(tokens, 3), STRETCH - 2)
            edges = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (once[1:] != once[:-1]), [True])))
            data = tokens.astype("<u4").tobytes()
            runs.update((int(keys[begin]), data[4 * begin: 4 * (end + STRETCH - 1)])
                        for begin, end in zip(edges.tolist(), edges[1:].tolist()) if once[begin])
        keys, tokens = zip(*runs) if runs else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(tokens, pa.binary()),
                                          pa.array(list(runs.values()), pa.int64())], names=["key", "tokens", "pages"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes and return the beginnings that ``PAGES`` pages have.  Rows arrive in the order of their keys."""
    keys, begins, counts = np.empty(0, np.int64), np.empty((0, STRETCH), np.uint32), np.empty(0, np.int64)

    def repeats(last: np.ndarray) -> pa.RecordBatch:
        stretches = windows(begins[last & (counts >= PAGES)].astype(np.uint64).ravel(), STRETCH)[::STRETCH]
        return pa.RecordBatch.from_arrays([pa.array(stretches.view(np.int64))], names=["stretch"])

    for batch in batches:
        if not len(batch):
            continue
        data = batch.column(1).to_pylist()
        tokens, ends = np.frombuffer(b"".join(data), "<u4"), np.cumsum([len(d) // 4 for d in data])
        whole = np.ones(len(tokens), bool)
        for k in range(1, STRETCH):
            whole[ends - k] = False
        at = np.flatnonzero(whole)
        row = np.searchsorted(ends, at, side="right")
        keys = np.concatenate([keys, batch.column(0).to_numpy()[row]])
        begins = np.concatenate([begins, np.lib.stride_tricks.sliding_window_view(tokens, STRETCH)[at]])
        counts = np.concatenate([counts, batch.column(2).to_numpy()[row]])
        order = np.lexsort((*begins.T[::-1], keys))
        keys, begins = keys[order], begins[order]
        # Neighbours in this order that begin with the same tokens are one repeat.
        first = np.flatnonzero(np.append(True, (begins[1:] != begins[:-1]).any(axis=1)))
        keys, begins, counts = keys[first], begins[first], np.add.reduceat(counts[order], first)
        waiting = keys == keys[-1]  # the next batch may have more of this key
        yield repeats(~waiting)
        keys, begins, counts = keys[waiting], begins[waiting], counts[waiting]
    if len(keys):
        yield repeats(np.ones(len(keys), bool))


def _holders(batches: Iterator[pa.RecordBatch], slots: Broadcast[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Stretches of pages' doubtful text that may be repeated.  ``article`` is null on pages that mark none, else
    the smallest stretch, which copies of an article mostly have in common even if some words differ."""
    hashes = WordHashes()
    for batch in batches:
        rows = []
        for page, host, source in zip(*(c.to_pylist() for c in batch.columns)):
            found, marked = parts(source)
            tokens = _tokens(hashes, host, _doubtful(found))
            if len(tokens) >= STRETCH:
                stretches = windows(tokens, STRETCH)
                slot = stretches % np.uint64(SLOTS)
                held = np.unique(stretches[slots.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 > 0]).view(np.int64)
                article = int(windows(_tokens(hashes, host, "\n".join(b for b, _ in found)), STRETCH).view(np.int64).min()) if marked else None
                rows += [(page, stretch, article) for stretch in held.tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 3)], names=["page", "stretch", "article"])


def _without_repeats(hashes: WordHashes, host: int, found: list[tuple[str, bool]], repeated: list[int]) -> list[tuple[str, bool]]:
    """Drop the doubtful blocks that are mostly covered by repeated stretches."""
    streams = [_tokens(hashes, host, b if doubt else "") for b, doubt in found]
    ends = np.cumsum([0, *map(len, streams)])
    begins = np.flatnonzero(np.isin(windows(np.concatenate(streams), STRETCH).view(np.int64), repeated))
    change = np.zeros(ends[-1] + 1, np.int64)
    np.add.at(change, begins, 1)
    np.add.at(change, begins + STRETCH, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(change)[:-1] > 0)))
    return [part for part, b, e in zip(found, ends, ends[1:]) if covered[e] - covered[b] < COVERED * max(e - b, 1)]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The main text of each page."""
    hashes = WordHashes()
    for batch in batches:
        texts = []
        for host, source, repeated in zip(batch.column(2).to_pylist(), batch.column(3), batch.column(4).to_pylist()):
            found, _ = parts(source.as_py())
            texts.append("\n".join(b for b, _ in (_without_repeats(hashes, host, found, repeated) if repeated else found)))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def _may_repeat(repeats: DataFrame) -> np.ndarray:
    """A bit for each of ``SLOTS``, set if a repeated stretch falls into it; of fixed size, whatever the input."""
    slot = F.pmod(F.col("stretch"), F.lit(SLOTS)) + 1
    rows = repeats.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bits = np.zeros((SLOTS >> 15, 1 << 12), np.uint8)
    for row in rows:
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for every row of ``page_id``, ``url``, ``html``.

    Text blocks are in page order, one per line, with character references
    decoded and white space made single.  ``text`` is empty if there is none,
    also for null ``html``.  A page without a URL is compared with the others
    that have none.  Rows repeated in full count as separate pages.  Pages aren't
    stored but parsed again for each step, the last time when the result is read.
    """
    page_id = pages.schema["page_id"].dataType.simpleString()
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]*)", 1))
    pages = pages.select("page_id", "url", F.xxhash64(host).alias("host"), "html", F.xxhash64("page_id", "url", "html").alias("page"))
    with Workspace(pages.sparkSession, "pages") as tables:
        repeats = tables.store(pages.select("host", "html").mapInArrow(_suffixes, "key long, tokens binary, pages long")
                               .repartition("key").sortWithinPartitions("key")
                               .mapInArrow(_repeated, "stretch long"), "repeats")
        slots = pages.sparkSession.sparkContext.broadcast(_may_repeat(repeats))
        held = tables.store(pages.select("page", "host", "html").mapInArrow(
            lambda b: _holders(b, slots), "page long, stretch long, article long").join(repeats, "stretch", "left_semi").select("page", "stretch", "article"), "held")
        # Copies of one article don't make its text boilerplate.
        spread = held.where("article is not null").groupBy("stretch").agg(F.count_distinct("article").alias("articles")).where(
            F.col("articles") >= PAGES).select("stretch")
        dropped = held.where("article is null").union(held.where("article is not null").join(spread, "stretch", "left_semi").select(held.columns))
        repeated = tables.keep(dropped.groupBy("page").agg(F.collect_set("stretch").alias("repeated")), "repeated")
    return pages.join(repeated, "page", "left").select("page_id", "url", "host", "html", "repeated").mapInArrow(
        _texts, f"page_id {page_id}, url string, text string")
