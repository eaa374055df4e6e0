"""Main text of web pages, with site templates removed.

Page elements are hashed with all they hold, and Spark counts on how many different
pages of a host each hash occurs. Elements that recur on many pages belong to the site's
template and go, besides those whose tag, role or class says that they are no part of
the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from crewbrief.llm.batches import in_small_batches, text_slices

#: Comments, drawings closed at once, raw-text elements with their content, and tags (whose quoted values may hold '>').
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])[^>]*/>|<(script|style|noscript|template|textarea|iframe|svg|title)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|</?[a-zA-Z][^>]*>""", re.S | re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Flowing text: never a template by itself when inside an article.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li ol ul dl dt dd blockquote pre table tbody thead tr td th figure figcaption".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset({"article", "main"})
NEVER_TEMPLATES = INLINE | ARTICLE | HEADINGS | {"body"}
#: Parts of a whole page: a form that holds one was put around the page, as some publishing systems do.
PAGE_PARTS = ARTICLE | {"nav", "header", "footer"}
DROPPED_TAGS = frozenset("nav footer aside form button select head menu dialog".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu form".split())
#: Words in a class or id that mark menus, page heads and feet, side bars, notices, adverts and reader comments.
DROPPED_NAMES = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
footer header login masthead menu nav navbar navigation newsletter notice paywall popup promo promoted related respond share sharing
sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split())
#: Classes of reader comments, which HTML marks as articles too.
COMMENT_NAMES = frozenset({"comment", "comment-body"})
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
#: Elements that end an open one of the same kind, as their end tags may be left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Element:
    """An element of a page; ``parts`` holds text, elements, and None where a block begins or ends.

    ``dropped`` says what makes it no part of the article: "form", "kind" (another tag, role or hidden), "name" (class or
    id) or nothing; ``inside`` whether it is part of an article. ``hash`` stands for its tag and all it holds.
    """

    tag: str
    dropped: str = ""
    inside: bool = False
    hash: int = 0
    parts: list = field(default_factory=list)


def parse(page: str) -> Element:
    """The element tree of a page. Unclosed elements end with their parent; stray end tags are ignored."""
    root = Element("html")
    stack, at, marked = [root], 0, False
    for match in MARKUP.finditer(page):
        if match.start() > at:
            stack[-1].parts.append(page[at:match.start()])
        at = match.end()
        if match[1]:
            stack[-1].parts.append(None)
            continue
        if not match[3]:
            continue
        tag = match[3].lower()
        if tag not in INLINE:
            # Inline elements left open do not reach over the next block.
            while stack[-1].tag in INLINE:
                stack.pop()
            stack[-1].parts.append(None)
        if match[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            if tag not in INLINE:
                stack[-1].parts.append(None)
        elif tag not in VOID:
            if tag not in INLINE and stack[-1].tag == "p":
                stack.pop()
            if stack[-1].tag in CLOSES.get(tag, ()):
                stack.pop()
            inside = stack[-1].inside or stack[-1].tag in ARTICLE
            element = Element(tag, unwanted(tag, match[4], inside), inside)
            if tag in PAGE_PARTS:
                for e in stack:
                    e.dropped = e.dropped.replace("form", "")
            if tag in ARTICLE and not ((marked or any(e.dropped for e in stack)) and is_comment(match[4])):
                # Names tell nothing against an article and what holds it: "has-sidebar", "comments-open".
                marked = True
                for e in (*stack, element):
                    e.dropped = e.dropped.replace("name", "")
            stack[-1].parts.append(element)
            stack.append(element)
    stack[-1].parts.append(page[at:])
    return root


def attributes_of(tag_text: str | None) -> Iterator[tuple[str, str]]:
    """Names and values of a tag's attributes, in small letters."""
    for name, *values in ATTRIBUTE.findall(tag_text or ""):
        yield name.lower(), "".join(values).lower()


def unwanted(tag: str, attributes: str, inside: bool) -> str:
    """What says that an element is no part of the article (see Element.dropped), given whether it is ``inside`` one."""
    if tag in DROPPED_TAGS or tag == "header" and not inside:
        return "form" if tag == "form" else "kind"
    if not attributes or tag in ("html", "body"):
        return ""
    found = ""
    for name, value in attributes_of(attributes):
        if name == "hidden" or name == "role" and value in DROPPED_ROLES:
            return "kind"
        # Inside an article an id names a section to link to, so only one that is such a word alone counts.
        words = {value} - ({value} if tag in HEADINGS else set()) if inside and name == "id" else re.split(r"[^a-z]+", value)
        if name in ("class", "id") and not DROPPED_NAMES.isdisjoint(words):
            found = "name"
    return found


def is_comment(attributes: str) -> bool:
    """Whether an article's class or id is that of a reader comment; it is one when it follows an article or is in a dropped element."""
    return any(name in ("class", "id") and not COMMENT_NAMES.isdisjoint(value.split()) for name, value in attributes_of(attributes))


def content(element: Element, templates: frozenset[int], out: list[str]) -> None:
    """Collect the text pieces of an element without dropped elements and templates; blocks are set apart by a space."""
    rest = [element]
    while rest:
        part = rest.pop()
        if part is None:
            out.append(" ")
        elif isinstance(part, str):
            out.append(part)
        elif part is element or not part.dropped and part.hash not in templates:
            rest += reversed(part.parts)


def elements(root: Element) -> Iterator[Element]:
    """All elements below the root that are not dropped, in page order."""
    rest = [root]
    while rest:
        element = rest.pop()
        if element is not root:
            yield element
        rest += [part for part in reversed(element.parts) if isinstance(part, Element) and not part.dropped]


def hash_elements(root: Element) -> None:
    """Hash every element that is not dropped: its tag, its words and the hashes of the elements in it."""
    for element in reversed([root, *elements(root)]):
        held = [str(p.hash) if isinstance(p, Element) else " ".join(p.split()) for p in element.parts
                if isinstance(p, str) or isinstance(p, Element) and not p.dropped]
        element.hash = xxhash.xxh64_intdigest(" ".join([element.tag, *filter(None, held)])) - 2**63


def template_candidates(root: Element) -> set[int]:
    """Hashes of a page's elements that may be a site's template: blocks other than headings, and within an article only boxes around text."""
    return {e.hash for e in elements(root)
            if e.tag not in NEVER_TEMPLATES and not (e.inside and e.tag in PROSE)}


def main_text(page: str, templates: frozenset[int] = frozenset()) -> str:
    """The page's article: its article or main elements, or the whole body when it marks none."""
    root = parse(page)
    if templates:
        hash_elements(root)
    marked = [e for e in elements(root) if e.tag in ARTICLE and not e.inside]
    pieces: list[str] = []
    for element in marked or [root]:
        content(element, templates, pieces)
        pieces.append(" ")
    return " ".join(html.unescape("".join(pieces)).split())


def extract_text(pages: DataFrame, min_pages: int = 10, key: str = "page_id", url: str = "url",
                 page: str = "html") -> DataFrame:
    """One row per page: key, url, text (main text, '' if none), n_chars.

    An element is a template when it occurs on at least ``min_pages`` pages of its host,
    pages with the same text counted once, so that a page under many addresses keeps
    its text. Null or empty pages give ''. Pages without a host count as one site.
    Other columns are left out.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = in_small_batches(pages).select(pages[key].alias("key"), pages[url].alias("url"), F.xxhash64(host).alias("host"),
                                          F.xxhash64(host, page, key).alias("row"), pages[page].alias("text"))

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = []
            for host, row, text in zip(*(batch.column(c).to_pylist() for c in ("host", "row", "text"))):
                root = parse(text)
                hash_elements(root)
                found += [(host, row, root.hash, h) for h in template_candidates(root)]
            yield pa.RecordBatch.from_pydict({name: pa.array([f[i] for f in found], pa.int64())
                                              for i, name in enumerate(("host", "row", "whole", "element"))})

    held = rows.select("host", "row", "text").mapInArrow(candidates, "host long, row long, whole long, element long")
    templates = (held.groupBy("host", "element").agg(F.count_distinct("whole").alias("pages"))
                 .where(F.col("pages") >= min_pages).select("host", "element"))
    # Each page gets only the templates that it holds, however many its host has.
    own = held.join(templates, ["host", "element"]).groupBy("row").agg(F.collect_set("element").alias("templates"))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [main_text(t, frozenset(found or ())) for t, found in
                     zip(batch.column("text").to_pylist(), batch.column("templates").to_pylist())]
            yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                                              "n_chars": pa.array(map(len, texts), pa.int64())})

    kind = pages.schema[key].dataType.simpleString()
    return (rows.join(own, "row", "left").select("key", "url", "text", "templates")
            .mapInArrow(extract, f"key {kind}, url string, text string, n_chars long").withColumnsRenamed({"key": key, "url": url}))
