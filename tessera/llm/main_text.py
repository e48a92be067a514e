"""Main text of web pages: site templates are found by counting element subtrees per host."""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import skew_safe_join
from .words import saved, text_rows

# A subtree is part of a site's template if it recurs on this many distinct pages of the
# host and on this share of them.
MIN_PAGES = 5
MIN_SHARE = 0.3

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split()
)
# Elements whose content is never read as markup, and those that hold no article text.
_RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
_NEVER = frozenset(
    "script style textarea title iframe noembed noframes head nav footer aside menu button select option dialog "
    "template svg object canvas audio video noscript search annotation annotation-xml".split()
)
# An open element of the first kind ends where one of the second kind starts.
_CLOSED_BY = {
    "p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"},
}
# Inside an article only these can be part of the template. Headings, items and cells recur in articles too, so no
# element is part of a template for them alone; a first-level heading outside an article names the site.
_CONTAINERS = frozenset("div section center table ul ol dl fieldset details figure".split())
_PARTS = frozenset("h2 h3 h4 h5 h6 li dt dd td th".split())

# Words in class, id or role that mark page furniture; those of the second set only outside an article.
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion sidebar comment comments "
    "disqus cookie cookies consent gdpr notice notices alert newsletter subscribe popup modal menu nav navbar navigation "
    "breadcrumb breadcrumbs footer share sharing social related recommended pagination pager skip widget complementary contentinfo".split()
)
_OUTER_MARKS = frozenset("header masthead topbar hero login search".split())
# Furniture that often has articles of its own: comments and teasers.
_OTHER_ARTICLES = frozenset("comment comments disqus sidebar related recommended sponsored promo widget complementary".split())
# Words that may stand beside a mark in one name, as in site-footer; any other word (no-sidebar) changes what the name says.
_BESIDE_MARKS = frozenset(
    "site page main global top bottom left right inner outer wrapper wrap container content box bar block section area list item "
    "items link links icon icons button buttons form unit slot text title group module panel region primary secondary post posts "
    "article articles entry blog user reader".split()
)
_MARKUP = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)", re.S)
_TAG_END = re.compile(r">|=\s*([\"'])")
_ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_HOLDS_ARTICLE, _HOLDS_MAIN = 1, 2


class _Element:
    """An open or closed element; ``mark`` is the word that calls it furniture, ``holds`` the kind of article in it."""

    __slots__ = ("name", "parent", "never", "mark", "holds", "article", "part", "link", "first", "last", "loose", "hash", "hidden")

    def __init__(self, name: str, parent: _Element | None):
        self.name, self.parent, self.never, self.mark, self.holds = name, parent, False, "", 0
        self.article = parent is not None and parent.article
        self.part = name in _PARTS or name == "h1" and self.article or parent is not None and parent.part
        self.link = name == "a" or parent is not None and parent.link
        self.first = self.last = self.loose = 0
        self.hash, self.hidden = xxhash.xxh64(name), False


def _mark(attributes: dict[str, str], article: bool) -> str:
    """The word in class, id or role that marks page furniture, or nothing. Names count only as a whole."""
    for key in ("class", "id", "role"):
        for name in attributes.get(key, "").lower().split():
            words = re.split(r"[-_]+", name)
            marks = [w for w in words if w in _MARKS or not article and w in _OUTER_MARKS]
            if marks and all(w in marks or w in _BESIDE_MARKS or w.isdigit() for w in words if w):
                return marks[0]
    return ""


class Page:
    """A page's text pieces, in page order, and its elements.

    ``pieces`` are ``(block, text, element)``; pieces of one block belong together. An
    element's pieces are those from ``first`` to before ``last``. Reading takes time in
    proportion to the page, whatever its markup.
    """

    def __init__(self, page: str | None):
        self.pieces: list[tuple[int, str, _Element]] = []
        self.elements = [_Element("", None)]
        self._open = Counter()
        self._loose = self._block = 0
        self._read(page or "")
        self._hide(trust_marks=True)
        if not any(raw.strip() and not e.hidden for _, raw, e in self.pieces):
            self._hide(trust_marks=False)

    def _text(self, raw: str, top: _Element) -> None:
        if raw:
            top.hash.update(raw.strip().encode("utf-8", "replace"))
            self._loose += (top.link or not top.part) and not raw.isspace()
            self.pieces.append((self._block, html.unescape(raw), top))

    def _close(self, stack: list[_Element]) -> None:
        done = stack.pop()
        self._open[done.name] -= 1
        done.last, done.loose = len(self.pieces), self._loose - done.loose
        stack[-1].hash.update(done.hash.digest())

    def _read(self, page: str) -> None:
        stack, at = [self.elements[0]], 0
        last_quote = {q: page.rfind(q) for q in "\"'"}
        quoted = True

        def tag_end(at: int) -> int:
            """Where the tag ends: a > inside a quoted value is none, unless no other is left."""
            nonlocal quoted
            start = at
            while quoted and (found := _TAG_END.search(page, at)):
                at, quote = found.end(), found[1]
                if not quote:
                    return at
                if at <= last_quote[quote]:
                    at = page.index(quote, at) + 1
            quoted = False
            return page.find(">", start) + 1

        while tag := _MARKUP.search(page, at):
            self._text(page[at : tag.start()], stack[-1])
            at = tag.end()
            name = (tag[2] or "").lower()
            if not name:
                continue
            if not (end := tag_end(at)):
                at = len(page)
                break
            attributes, at = page[at : end - 1], end
            if name in _BLOCKS:
                self._block += 1
            if tag[1]:
                if self._open[name]:
                    while stack[-1].name != name:
                        self._close(stack)
                    self._close(stack)
                continue
            while stack[-1].name in _CLOSED_BY and name in _CLOSED_BY[stack[-1].name]:
                self._close(stack)
            if name in ("br", "td", "th"):
                self._text(" ", stack[-1])
            if name in _VOID:
                continue
            self._start(name, attributes, stack)
            if name in _RAW:
                end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page)
                self._close(stack)
        self._text(page[at:], stack[-1])
        while len(stack) > 1:
            self._close(stack)

    def _start(self, name: str, attributes: str, stack: list[_Element]) -> None:
        top = _Element(name, stack[-1])
        found = {}
        if attributes and not attributes.isspace():
            found = {key.lower(): "".join(values) for key, *values in reversed(_ATTRIBUTE.findall(attributes))}
        role = found.get("role", "").lower()
        top.never = name in _NEVER or "hidden" in found or found.get("aria-hidden", "").lower() == "true"
        top.mark = _mark(found, top.article) if found else ""
        if name == "form" or name == "header" and not top.article:
            top.mark = top.mark or name
        holds = _HOLDS_MAIN if name == "main" or role == "main" else _HOLDS_ARTICLE if name == "article" or role == "article" else 0
        if holds:
            top.article = True
            element = top
            while element and element.holds < holds:
                element.holds, element = holds, element.parent
        elif name in ("html", "body"):
            top.never, top.mark = False, ""
        top.first, top.loose = len(self.pieces), self._loose
        self._open[name] += 1
        stack.append(top)
        self.elements.append(top)

    def _hide(self, trust_marks: bool) -> None:
        """Settle which elements are furniture.

        A mark does not count on an element that holds the article, nor on one within a
        line of text, which would tear a sentence apart.
        """
        ends: dict[int, list[int]] = {}
        for i, (block, raw, _) in enumerate(self.pieces):
            if raw.strip():
                ends.setdefault(block, [i, i])[1] = i

        def within_line(e: _Element) -> bool:
            if e.name in _BLOCKS or e.first == e.last:
                return False
            around = [ends[self.pieces[i][0]] for i in (e.first, e.last - 1) if self.pieces[i][0] in ends]
            return any(a < e.first or b >= e.last for a, b in around)

        for e in self.elements[1:]:
            exempt = e.holds == _HOLDS_MAIN or e.holds and (not trust_marks or e.mark not in _OTHER_ARTICLES)
            e.hidden = e.parent.hidden or e.never or bool(e.mark and not exempt and not within_line(e))

    def subtrees(self) -> list[tuple[int, _Element]]:
        """Hashes of the elements that can belong to a site's template; equal subtrees have equal hashes."""
        return [
            (e.hash.intdigest() - (1 << 63), e) for e in self.elements[1:]
            if e.loose and not e.hidden and not e.holds and e.name in (_CONTAINERS if e.article else _BLOCKS)
        ]

    def text(self, template: set[int] = frozenset()) -> str:
        """Article text: its blocks, each with single spaces, joined by an empty line.

        Page furniture and subtrees whose hash is in ``template`` are left out. Where the
        page marks an article with text in it, only that counts; an article that consists of
        template alone keeps it.
        """
        shown = [(i, block, raw, e.article) for i, (block, raw, e) in enumerate(self.pieces) if not e.hidden]
        if any(article and raw.strip() for _, _, raw, article in shown):
            shown = [piece for piece in shown if piece[3]]
        if template:
            edges = Counter()
            for digest, e in self.subtrees():
                if digest in template:
                    edges[e.first] += 1
                    edges[e.last] -= 1
            depth = list(accumulate(edges[i] for i in range(len(self.pieces))))
            left = [piece for piece in shown if not depth[piece[0]]]
            if any(raw.strip() for _, _, raw, _ in left) or not any(piece[3] for piece in shown):
                shown = left
        blocks: dict[int, list[str]] = {}
        for _, block, raw, _ in shown:
            blocks.setdefault(block, []).append(raw)
        joined = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n\n".join(b for b in joined if b)


def main_text(page: str | None, template: set[int] = frozenset()) -> str:
    """Article text of one page, without the subtrees of its site's template."""
    return Page(page).text(template)


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """One row per page with its main text.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. Returns
    ``page_id``, ``url``, ``text`` (empty if there is none) and ``n_chars``, its code
    points. NULL html counts as empty; pages without a url share one host. Broken
    markup is read as browsers do: missing end tags are implied, stray ones ignored.
    An empty table gives no rows.

    Element subtrees are hashed and counted over the pages of their host; pages with one
    text count once, so repeated articles are no template. Subtrees over both limits
    are deleted from the host's pages. Headings, list items and table cells stay even if they
    recur, and so do paragraphs of an article, unless a recurring container holds them together
    with links or loose text, as menus and notices do. The number of deleted subtrees of a
    host is bounded by the subtrees of a page divided by ``min_share``. Pages of hosts
    with a large share of all pages are spread over several tasks.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))
    source = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def hashes(batches):
        for batch in batches:
            contents, found = [], []
            for (written,) in text_rows(batch, "html"):
                page = Page(written)
                contents.append(xxhash.xxh64_intdigest(page.text().encode("utf-8", "replace")) - (1 << 63))
                found.append(sorted({digest for digest, _ in page.subtrees()}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), pa.array(contents, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["host", "content", "subtrees"]
            )

    hashed = source.select("host", "html").mapInArrow(
        hashes, "host string, content long, subtrees array<long>"
    )
    distinct = saved(hashed.groupBy("host", "content").agg(F.any_value("subtrees").alias("subtrees")))
    sizes = distinct.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    template = (
        distinct.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_pages).join(sizes, "host").where(F.col("n") >= min_share * F.col("pages"))
        .groupBy("host").agg(F.collect_set("subtree").alias("template"))
    )
    kind = pages.schema["page_id"].dataType.simpleString()

    def extract(batches):
        for batch in batches:
            texts = [main_text(page, set(template or ())) for page, template in text_rows(batch, "html", "template")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    joined = skew_safe_join(source, template.withColumnRenamed("host", "site"), "host", "site", "left").select(
        "page_id", "url", "html", "template"
    )
    return joined.mapInArrow(extract, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
