"""Main text of web pages, found with templates that pages of a host share.

A site builds its pages from a template: the same elements and words around
slots that change.  What belongs together in the template occurs together, so
its tokens form equivalence classes: they have the same occurrence vector, the
number of times that they occur on each page.  A token is an element or a word
of text, told apart by the elements around it, which nests the classes.

The text of an element is fixed if all its words are in the element's own
class or in that of the page.  Any other element holds a slot, and its text is
kept whole, so no sentence loses a word that pages share by chance.  The main
text is that of all slots, without elements that never hold an article's text
(menus, forms, notices, adverts, reader comments).  Hosts with few pages share
one template.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmart.llm.scratch import join_known, stored

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|([^<]+|<)",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

_CONTAINERS = {"article", "main", "section", "div", "td", "body"}
_STORIES = {"article", "main", "section"}
_HIDDEN = {"button", "select", "noscript", "iframe", "svg", "template", "head"}
_FURNITURE = {"nav", "footer", "aside", "form", "dialog", "menu"}
# A class, id or role names furniture if it is made of these words alone, the second ones only beside a first.
_FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement banner sponsored promo cookie cookies consent notice alert popup modal newsletter subscribe nav navbar navigation"
    " menu breadcrumb breadcrumbs sidebar footer comment comments replies disqus share sharing social related".split()
)
_NEUTRAL_WORDS = set("area bar block box buttons container header inner links list main section site page slot top bottom left right widget wrapper".split())
_FURNITURE_NAMES = {"site-header", "page-header"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())


# Elements whose end tag may be missing: what begins next to them ends them, up to the element that holds them.
_ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("tbody", "tfoot"), ({"thead", "tbody", "tfoot"}, {"table"})),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
_IN_HEAD = {"base", "link", "meta", "noscript", "template"}


def _names(attributes: str) -> str:
    return " ".join(filter(None, (m for found in _NAMED.findall(attributes) for m in found))) if "=" in attributes else ""


@dataclass(eq=False)
class _Element:
    tag: str
    names: str
    parent: _Element | None
    size: int = 0  # characters of text, with that of inner elements
    titled: bool = False  # whether it holds a main heading
    stories: int = 0  # articles and main parts in it, with itself
    in_story: bool = False
    dull: bool = False
    place: int = 0  # the containers around it and itself, as a hash


def _names_furniture(name: str) -> bool:
    words = set(re.split("[-_]+", name))
    return name in _FURNITURE_NAMES or bool(words & _FURNITURE_WORDS) and words <= _FURNITURE_WORDS | _NEUTRAL_WORDS


def _furniture(e: _Element, page: _Element) -> bool:
    """Whether an element never holds an article's text.

    One with most of the page's text does, whatever its name, unless an
    article stands outside it: an advert can be longer than a short article.
    """
    if e.tag in _HIDDEN:
        return True
    if e.tag in ("html", "body"):
        return False
    if e.tag == "header" and not e.in_story and not e.titled:
        return True
    named = e.tag in _FURNITURE or any(map(_names_furniture, e.names.lower().split()))
    return named and (2 * e.size <= page.size or e.stories < page.stories)


def _ended(top: _Element, tag: str) -> _Element:
    """The element that a new one goes into, once those are closed that it ends."""
    if top.tag == "head" and tag not in _IN_HEAD:
        return top.parent or top
    if tag not in _INLINE:  # a block ends an open paragraph
        e = top
        while e.parent and e.tag in _INLINE:
            e = e.parent
        top = e.parent if e.tag == "p" and e.parent else top
    ended, limits = _ENDED_BY.get(tag, ((), ()))
    e = top
    while ended and e.parent and e.tag not in limits:
        if e.tag in ended:
            return e.parent
        e = e.parent
    return top


def _closed(top: _Element, tag: str) -> _Element:
    """The element that goes on after an end tag; one without a beginning changes nothing."""
    e = top
    while e.parent and e.tag != tag:
        if tag in _INLINE and e.tag not in _INLINE:
            return top
        e = e.parent
    return e.parent or top


def _outline(page: str) -> tuple[list[_Element], list[tuple[_Element, str | None]]]:
    """The elements of a page, outer ones first, and its texts, with None where a block begins or ends."""
    top = _Element("", "", None)
    elements, pieces = [top], []
    for token in _TOKEN.finditer(page):
        _, closing, tag, attributes, text = token.groups()
        if text is not None:
            pieces.append((top, text))
            top.size += len(text)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            top = _closed(top, tag)
        else:
            top = _ended(top, tag)
        if not closing and tag not in _VOID:
            top = _Element(tag, _names(attributes), top, titled=tag == "h1", stories=int(tag in ("article", "main")))
            elements.append(top)
        if tag == "br":
            pieces.append((top, " "))
        elif tag not in _INLINE:
            pieces.append((top, None))
    for e in reversed(elements[1:]):
        e.parent.size += e.size
        e.parent.titled |= e.titled
        e.parent.stories += e.stories
    for e in elements[1:]:
        e.in_story = e.parent.in_story or e.tag in _STORIES
        e.dull = e.parent.dull or _furniture(e, elements[0])
        e.place = e.parent.place
        if e.tag in _CONTAINERS:
            name = f"{e.place} {e.tag} {e.names}".encode()
            e.place = zlib.crc32(name) << 31 | zlib.crc32(name[::-1]) >> 1
    return elements, pieces


def _places(page: str | None) -> dict[int, tuple[int, list[str]]]:
    """For each place outside furniture how often it occurs, and its own texts."""
    elements, pieces = _outline(page or "")
    number = Counter(e.place for e in elements if e.tag in _CONTAINERS and not e.dull)
    texts: dict[int, list[str]] = {place: [] for place in number}
    for e, text in pieces:
        if e.place in texts and not e.dull:
            texts[e.place].append(text or " ")
    return {place: (n, texts[place]) for place, n in number.items()}


def _words(text: str, elements: int) -> dict[str, int]:
    """How often each word occurs; one that each element holds k times is a token of its own, once in each."""
    found = Counter(text.split()).items()
    return dict((f"{word} {n // elements}", elements) if n % elements == 0 else (word, n) for word, n in found)


def main_text(page: str | None, fixed: str | None) -> str:
    """Text blocks outside furniture and ``fixed`` places, one a line; with those places where nothing else is left.

    Character references are decoded and white space in a block is one space.
    """
    _, pieces = _outline(page or "")
    for left_out in ({int(place) for place in (fixed or "").split()}, set()):
        blocks: list[list[str]] = [[]]
        for e, text in pieces:
            if text is None:
                blocks.append([])
            elif not e.dull and e.place not in left_out:
                blocks[-1].append(text)
        clean = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
        if found := "\n".join(filter(None, clean)):
            return found
    return ""


def _tokens(pages: DataFrame) -> DataFrame:
    """How often each token occurs on each page: ``word`` is null for the element itself.

    If two pages of a batch show different words in a place, it holds a slot.
    One token that only one page has then says so, instead of all words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words, changing = [], {}, set()
            for site, page_id, page in zip(batch["site"].to_pylist(), batch["page_id"].to_pylist(), batch["html"]):
                for place, (n, texts) in _places(page.as_py()).items():
                    rows.append((site, page_id, place, None, n))
                    if (site, place) in changing:
                        continue
                    own = _words("".join(texts), n)
                    known = words.setdefault((site, place), [(page_id, own)])
                    if known[0][1].keys() != own.keys():
                        changing.add((site, place))
                        rows.append((site, page_id, place, "", 1))
                        del words[site, place]
                    elif known[0][1] is not own:
                        known.append((page_id, own))
            rows += [(*key, page_id, word, n) for key, found in words.items() for page_id, own in found for word, n in own.items()]
            for first in range(0, len(rows), 10_000):
                columns = zip(*rows[first : first + 10_000])
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["site", "page_id", "place", "word", "n"])

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int32()]
    schema = "site bigint, page_id bigint, place bigint, word string, n int"
    return pages.select("site", F.col("page_id").cast("bigint"), "html").mapInArrow(count, schema)


def _fixed_places(pages: DataFrame, least_pages: int) -> DataFrame:
    """For each ``site`` the places whose text belongs to its template, as ``fixed``."""
    element = F.col("word").isNull()
    vector = F.bit_xor(F.xxhash64("page_id", "n"))
    tokens = _tokens(pages).groupBy("site", "place", "word").agg(
        vector.alias("vector"),
        F.bit_xor(F.when(element, F.xxhash64("page_id", F.lit(1)))).alias("once"),
        F.count(F.when(element, 1)).alias("n"),
    )
    # Tokens of a place with equal vectors are one class.
    classes = tokens.groupBy("site", "place", "vector").agg(
        F.max(F.when(element, F.col("once"))).alias("once"), F.max("n").alias("n"), F.max(element).alias("element")
    )
    own = F.max(F.when(F.col("element"), F.col("vector"))).alias("own")
    places = classes.groupBy("site", "place").agg(
        own, F.max("once").alias("once"), F.max("n").alias("n"), F.min("vector").alias("a"), F.max("vector").alias("b"), F.count("*").alias("classes")
    )
    nested = (F.col("classes") <= 2) & F.col("a").isin(F.col("own"), F.col("once")) & F.col("b").isin(F.col("own"), F.col("once"))
    sizes = pages.groupBy("site").agg(F.count("*").alias("pages"))
    common = places.where(nested & (F.col("n") >= least_pages)).join(sizes, "site").where(F.col("n") >= 0.95 * F.col("pages"))
    return common.groupBy("site").agg(F.concat_ws(" ", F.collect_list(F.col("place").cast("string"))).alias("fixed"))


def extract(pages: DataFrame, least_pages: int = 5) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page.

    ``pages`` needs ``page_id`` (unique), ``url`` and ``html``.  A null or empty
    page has an empty text; pages without a url are a host of their own.  Hosts
    with fewer than ``least_pages`` pages are taken together.
    """
    host = F.xxhash64(F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/]+://([^/?#]*)", 1)), F.lit("")))
    large = pages.groupBy(host.alias("site")).count().where(F.col("count") >= least_pages).select("site", F.lit(True).alias("large"))
    sited = join_known(pages.select("page_id", "url", "html", host.alias("site")), stored(large, "large-hosts"), "left", "site")
    sited = sited.withColumn("site", F.when(F.col("large"), F.col("site")).otherwise(F.lit(0))).drop("large")
    fixed = stored(_fixed_places(sited, least_pages), "fixed-places")

    @F.pandas_udf("string")
    def extracted(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, f) for p, f in zip(texts, places)], dtype=object)

    return join_known(sited, fixed, "left", "site").select("page_id", "url", extracted("html", "fixed").alias("text"))
