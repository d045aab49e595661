"""Product cards from saved listing pages.

Spark has no lenient HTML parser (``xpath`` rejects unclosed tags), so each page is parsed once
on the executors with the standard library's ``html.parser`` inside ``mapInArrow``: Arrow
batches in, one row per card container out. Everything after the parse (completeness filter,
price choice, counts per page) is ordinary DataFrame work.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never have children, so they never stay open.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr",
})

CONTAINER_MARK = "ProductCard"
TITLE_MARK = "ProductCard-title"
PRICE_MARK = "ProductCard-price"
PRICE_TESTID = "ProductPrice"

CONTAINER_SCHEMA = ("page_id long, card_pos int, class_attr string, title string, "
                    "span_price string, div_price string, has_title boolean, "
                    "has_span_price boolean, has_div_price boolean")


def _has_token(class_attr: str | None, mark: str) -> bool:
    return class_attr is not None and any(mark in t for t in class_attr.split())


class _Element:
    """An element and the part of the page's texts that lies in it; no end until it closes."""

    __slots__ = ("tag", "start", "end", "card")

    def __init__(self, tag: str, start: int):
        self.tag, self.start = tag, start
        self.end: int | None = None
        self.card: _Card | None = None


class _Card:
    __slots__ = ("pos", "class_attr", "title", "span_price", "div_price")

    def __init__(self, pos: int, class_attr: str):
        self.pos, self.class_attr = pos, class_attr
        self.title = self.span_price = self.div_price = None


class CardScanner(HTMLParser):
    """Finds card containers and, for each, its first title and price descendants.

    Unclosed elements end at the document end; an end tag closes the nearest open element of
    that name and is ignored when none is open. Text of an element is its text nodes, each
    stripped, joined with no separator; entities are decoded. The page's texts are listed once, and
    nothing is looked for among all open elements, so time grows with the page's size alone.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.pending: list[str] = []
        self.texts: list[str] = []
        self.stack: list[_Element] = []
        self.open_tags: Counter[str] = Counter()
        self.cards: list[_Card] = []
        # Open containers, outermost first, that lack the field so far.
        self.lacking: dict[str, list[_Card]] = {"title": [], "span_price": [], "div_price": []}

    def handle_starttag(self, tag, attrs):
        self._end_text()
        attrs = dict(attrs)
        cls = attrs.get("class")
        el = _Element(tag, len(self.texts))
        if tag == "div" and _has_token(cls, TITLE_MARK):
            self._found("title", el)
        if tag == "span" and attrs.get("data-testid") == PRICE_TESTID:
            self._found("span_price", el)
        if tag == "div" and _has_token(cls, PRICE_MARK):
            self._found("div_price", el)
        if tag in VOID_ELEMENTS:
            return
        if tag == "div" and _has_token(cls, CONTAINER_MARK):
            el.card = _Card(len(self.cards) + 1, cls)
            self.cards.append(el.card)
            for cards in self.lacking.values():
                cards.append(el.card)
        self.stack.append(el)
        self.open_tags[tag] += 1

    def _found(self, field: str, el: _Element):
        """Containers still open are the ancestors of this element."""
        for card in self.lacking[field]:
            setattr(card, field, el)
        self.lacking[field].clear()

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self._close(tag)

    def handle_endtag(self, tag):
        self._end_text()
        if self.open_tags[tag]:
            self._close(tag)

    def _close(self, tag: str):
        """Close elements from the innermost out, up to the first of this name."""
        closed = None
        while closed != tag:
            el = self.stack.pop()
            closed, el.end = el.tag, len(self.texts)
            self.open_tags[closed] -= 1
            if el.card:
                for cards in self.lacking.values():
                    if cards and cards[-1] is el.card:
                        cards.pop()

    def handle_data(self, data):
        # The parser can deliver one text in pieces, such as around a literal "<".
        self.pending.append(data)

    def handle_comment(self, data):
        self._end_text()

    def parse_marked_section(self, i, report=1):
        """Skip a declaration such as ``<![if x]>``, which the parser would fail on."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def _end_text(self):
        s = "".join(self.pending).strip()
        self.pending.clear()
        if s:
            self.texts.append(s)

    def text(self, el: _Element | None) -> str | None:
        """The text of a title or price element, null without one."""
        return None if el is None else "".join(self.texts[el.start : el.end])


def scan_page(html: str | None) -> list[tuple]:
    """Card containers of one page as ``(card_pos, class_attr, title, span_price, div_price,
    has_title, has_span_price, has_div_price)``."""
    if not html:
        return []
    scanner = CardScanner()
    scanner.feed(html)
    scanner.close()
    scanner._end_text()
    text = scanner.text
    return [(c.pos, c.class_attr, text(c.title), text(c.span_price), text(c.div_price),
             c.title is not None, c.span_price is not None, c.div_price is not None)
            for c in scanner.cards]


_ARROW_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("card_pos", pa.int32()), ("class_attr", pa.string()),
    ("title", pa.string()), ("span_price", pa.string()), ("div_price", pa.string()),
    ("has_title", pa.bool_()), ("has_span_price", pa.bool_()), ("has_div_price", pa.bool_()),
])


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("page_id").to_pylist()
        pages = batch.column("html").to_pylist()
        cols: list[list] = [[] for _ in _ARROW_SCHEMA.names]
        for page_id, html in zip(ids, pages):
            for row in scan_page(html):
                cols[0].append(page_id)
                for j, v in enumerate(row, start=1):
                    cols[j].append(v)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip(cols, _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)


# Ship this module's parser to the Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))


def find_cards(pages: DataFrame) -> DataFrame:
    """One row per ``div`` whose class has a token containing 'ProductCard' (wrappers and
    nested ones included), numbered ``card_pos`` in document order, with its first title and
    price elements. Only ``page_id`` and ``html`` enter the Python stage."""
    return pages.select("page_id", "html").mapInArrow(_scan_batches, CONTAINER_SCHEMA)


def card_fields(containers: DataFrame) -> DataFrame:
    """Title text and price text (a ``ProductPrice`` span wins over a price div)."""
    price = F.when(F.col("has_span_price"), F.col("span_price")).otherwise(F.col("div_price"))
    return containers.select(
        "page_id", "card_pos", "title", price.alias("price"),
        F.col("has_title"), (F.col("has_span_price") | F.col("has_div_price")).alias("has_price"),
        F.col("has_span_price").alias("priced_by_span"))


def complete_cards(cards: DataFrame) -> DataFrame:
    """Cards having both elements, even with empty text."""
    return cards.filter(F.col("has_title") & F.col("has_price"))


def extract_cards(pages: DataFrame) -> DataFrame:
    """``page_id, card_pos, title, price`` of every complete card; price stays text."""
    return complete_cards(card_fields(find_cards(pages))).select(
        "page_id", "card_pos", "title", "price")
