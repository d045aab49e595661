"""Extract the main text of web pages with wrappers learned from other pages of the same host.

Every page becomes a tree of elements in which neighbouring elements of one kind are merged. Simple
tree matching aligns the trees of a host, two at a time, into one template that remembers whether an
element's text is always the same (part of the template) or varies (a slot for content). The slots
that aren't menus, adverts and the like lead to the part of the template that holds the main text.
Pages are then aligned with their host's template, and the text in that part is kept, without
elements whose text never changes. Pages of a host with the same main text are copies of one article
and teach its template once, so that copies don't make content look like template.

Elements are told apart by their tag and their classes, ids and roles. Names that few articles of a
host have, such as post-123, are left out, so a template doesn't grow with the number of pages.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|noscript|iframe|template|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>?"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>?""", re.S | re.I)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_SPACE = re.compile(r"\s+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
# Elements that end when another one of the same group begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SIDE_TAGS = frozenset("nav header footer aside form button select head menu dialog".split())
SIDE_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie "
                       "cookies footer header masthead menu modal nav navbar navigation newsletter notice "
                       "pagination popup promo related share sidebar social sponsor sponsored subscribe "
                       "toolbar widget".split())
MAIN_TAGS = frozenset(["article", "main"])
BOXES = frozenset(["div", "section", "table", "tbody"])
SIDE = "aside"  # label of every menu, advert and the like in a template

TEMPLATE_PAGES = 10  # articles with the same text in an element before it counts as template
COMMON_LABELS = 256  # of a host's labels and names, the most frequent ones that its template tells apart
VARIES = -1
DEEPEST = 200  # elements nested deeper count as neighbours, as in browsers


class Element:
    __slots__ = ("tag", "label", "items", "parent", "depth")

    def __init__(self, tag: str, label: str, parent: Element | None):
        self.tag, self.label, self.parent = tag, label, parent
        self.items: list[Element | str] = []
        self.depth: int = parent.depth + 1 if parent else 0


def parse(page: str) -> Element:
    """The element tree of a page; unclosed elements end with the one around them."""
    root = at = Element("body", "body", None)
    end, doubtful = 0, False
    for token in _TOKEN.finditer(page):
        if token.start() > end:
            at.items.append(page[end : token.start()])
        end = token.end()
        closing, tag, attributes = token[2], (token[3] or "").lower(), token[4]
        if not tag or tag in ("html", "body"):
            continue
        if closing:
            found = at
            while found.parent and found.tag != tag:
                found = found.parent
            at = found.parent or at
            continue
        if tag not in INLINE:
            open_one = at
            ends = SIBLINGS.get(tag, {"p"})
            while open_one.parent and (open_one.tag in INLINE or open_one.tag in ends):
                if open_one.tag in ends:
                    at = open_one.parent
                open_one = open_one.parent
        names = " ".join(x for m in _CLASS.finditer(attributes) for x in m.groups() if x)
        element = Element(tag, f"{tag} {names.lower()}".strip(), at)
        at.items.append(element)
        doubtful = doubtful or is_doubtful(element.label)
        if tag not in VOID and not attributes.endswith("/") and at.depth < DEEPEST:
            at = element
    if end < len(page):
        at.items.append(page[end:])
    if doubtful:
        _clear_doubts(root)
    return root


@lru_cache(1 << 16)
def is_side(label: str) -> bool:
    """Whether an element is a menu, header, footer, advert, form or the like by its name."""
    tag, *names = re.split(r"[\s_-]+", label)
    return tag in SIDE_TAGS or not SIDE_WORDS.isdisjoint(names)


@lru_cache(1 << 16)
def is_doubtful(label: str) -> bool:
    """Whether only a part of a name speaks for a menu, advert and the like, as in has-sidebar."""
    tag, *names = label.split()
    return tag not in SIDE_TAGS and SIDE_WORDS.isdisjoint(names) and is_side(label)


def _clear_doubts(root: Element) -> None:
    """Take doubtful names from what holds an article or, without one, most of the page's text."""
    sizes: dict[int, tuple[int, bool]] = {}

    def measure(element: Element) -> tuple[int, bool]:
        size, article = 0, element.tag in MAIN_TAGS
        for item in element.items:
            if isinstance(item, str):
                size += len(item.strip())
            elif is_doubtful(item.label) or not is_side(item.label):
                inner = measure(item)
                size, article = size + inner[0], article or inner[1]
        sizes[id(element)] = size, article
        return size, article

    def clear(element: Element) -> None:
        for item in element.items:
            if isinstance(item, str) or (is_side(item.label) and not is_doubtful(item.label)):
                continue
            size, article = sizes[id(item)]
            if is_doubtful(item.label) and (article or (not any_article and 2 * size > total)):
                tag, *names = item.label.split()
                item.label = " ".join([tag, *(n for n in names if not is_side(f"{tag} {n}"))])
            clear(item)

    total, any_article = measure(root)
    clear(root)


def _in_text(item: Element) -> bool:
    """Whether an element belongs to the text around it: an inline one without blocks."""
    return item.tag in INLINE and not any(isinstance(x, Element) and x.tag not in INLINE
                                          for x in item.items)


def own_parts(element: Element) -> tuple[str, list[Element]]:
    """An element's own text, with that of inline elements, and the other elements in it."""
    texts, others = [], []

    def visit(inner: Element) -> None:
        for item in inner.items:
            if isinstance(item, str):
                texts.append(item)
            elif _in_text(item):
                visit(item)
            else:
                others.append(item)

    visit(element)
    return _SPACE.sub(" ", "".join(texts)).strip(), others


def checksum(text: str) -> int:
    return crc32(text.encode("utf-8", "replace"))


# A template node is [label, pages, text checksum or VARIES, characters, children, checksum of all text
# in it or VARIES].
def summary(element: Element) -> list:
    """Node of one page's element. What is in a menu, advert and the like is left out."""
    text, others = own_parts(element)
    children = [[SIDE, 1, VARIES, 0, [], 0] if x.tag not in INLINE and is_side(x.label) else summary(x)
                for x in others]
    own = checksum(text)
    return [element.label, 1, own, len(text), children,
            checksum(" ".join(map(str, [own, *(c[5] for c in children)])))]


def is_constant(node: list) -> bool:
    """Whether all text in a node is the same on every page, so that it belongs to the template."""
    return node[5] != VARIES and node[1] >= TEMPLATE_PAGES


def names_in(page: list) -> set[str]:
    """Labels in a page's tree, and their tags and names by themselves."""
    found = set()

    def visit(node: list) -> None:
        if node[0] not in found:
            tag, *names = node[0].split()
            found.update([node[0], tag, *("." + n for n in names)])
        for child in node[4]:
            visit(child)

    visit(page)
    return found


class Labels(dict):
    """From an element's label to the one in its host's template.

    A label that isn't common keeps the most frequent of its names, and a question mark stands for
    the others.
    """

    def __init__(self, common: list[str]):
        super().__init__((x, x) for x in [SIDE, *common] if x[0] != ".")
        self.ranks = {x: k for k, x in enumerate(common)}

    def __missing__(self, label: str) -> str:
        tag, *names = label.split()
        if tag not in self.ranks and tag not in MAIN_TAGS | BOXES:
            tag = "?"
        known = [n for n in names if "." + n in self.ranks]
        name = "ad" if is_side(label) else min(known, key=lambda n: self.ranks["." + n], default="")
        return f"{tag} {name} ?"


def folded(node: list, labels: Labels) -> list:
    """The node with its host's labels, and neighbouring children of one kind merged."""
    children: list[list] = []
    for child in (folded(x, labels) for x in node[4]):
        if children and children[-1][0] == child[0]:
            children[-1] = joined(children[-1], child, pages=1, repeated=True)
        else:
            children.append(child)
    return [labels[node[0]], *node[1:4], children, node[5]]


def article_key(page: list) -> int:
    """The same number for all pages with the same main text, whatever stands around it."""
    found = []

    def visit(node: list) -> None:
        if not is_side(node[0]):
            if node[3]:
                found.append(node[2])
            for child in node[4]:
                visit(child)

    visit(main_part(page))
    return int.from_bytes(blake2b(repr(found).encode(), digest_size=8).digest(), "big", signed=True)


def aligned(a: list, b: list) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two nodes' children: nodes matched, and the pairs in order."""
    if [x[0] for x in a] == [x[0] for x in b]:
        return len(a), [(k, k) for k in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    scores = {}
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            score = 1 + aligned(x[4], y[4])[0] if x[0] == y[0] else 0
            scores[i, j] = score
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + score)
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if scores[i, j] and best[i][j] == best[i - 1][j - 1] + scores[i, j]:
            pairs.append((i - 1, j - 1))
            i, j = i - 1, j - 1
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return best[-1][-1], pairs[::-1]


def joined(a: list, b: list, pages: int | None = None, repeated: bool = False) -> list:
    """One template node for two; children without a partner are kept at their place."""
    children, i, j = [], 0, 0
    for x, y in [*aligned(a[4], b[4])[1], (len(a[4]), len(b[4]))]:
        children += a[4][i:x] + b[4][j:y]
        if x < len(a[4]):
            children.append(joined(a[4][x], b[4][y], pages, repeated))
        i, j = x + 1, y + 1
    same = a[2] == b[2] and not repeated
    whole = a[5] == b[5] and not repeated
    return [a[0], pages or a[1] + b[1], a[2] if same else VARIES, a[3] + b[3], children,
            a[5] if whole else VARIES]


def _content(node: list) -> int:
    """Characters in slots that may hold content."""
    if is_side(node[0]) or is_constant(node):
        return 0
    return node[3] * (node[2] == VARIES or node[1] < TEMPLATE_PAGES) + sum(map(_content, node[4]))


def main_part(template: list) -> list:
    """The node that holds the main text: an article with most of it, or else the smallest with all."""
    total, node, fallback = _content(template), template, None
    while True:
        children = [(c, _content(c)) for c in node[4]]
        if not children:
            return fallback or node
        largest, size = max(children, key=lambda c: c[1])
        if size and largest[0].split()[0] in MAIN_TAGS and 2 * size >= total:
            node = fallback = largest
        elif size and size == total and largest[0].split()[0] in BOXES:
            node = largest
        else:
            return fallback or node


def extract(page: str | None, template: list, labels: Labels) -> str:
    """Main text of a page, a line for each block.

    A page that lacks its host's main part, since it is built in another way, is judged by itself.
    """
    if not page:
        return ""
    root = parse(page)
    return (_text_in_part(root, template, labels)
            or _text_in_part(root, folded(summary(root), labels), labels))


def _text_in_part(root: Element, template: list, labels: Labels) -> str:
    part = main_part(template)
    varied = _content(part) > 0
    blocks: list[list[str]] = [[]]

    def visit(element: Element, node: list | None, inside: bool, fixed: bool | None = None) -> None:
        inside = inside or node is part
        if fixed is None:  # several elements can have one label, so the text itself must be the template's
            fixed = (node is not None and varied and node[3] > 0 and node[2] != VARIES
                     and node[1] >= TEMPLATE_PAGES and node[2] == checksum(own_parts(element)[0]))
        children = {c[0]: c for c in reversed(node[4])} if node else {}
        for item in element.items:
            if isinstance(item, str):
                if inside and not fixed:
                    blocks[-1].append(item)
            elif item.tag == "br":
                blocks[-1].append(" ")
            elif _in_text(item):
                visit(item, node, inside, fixed)
            elif item.tag in INLINE:
                visit(item, children.get(labels[item.label], node), inside)
            elif not is_side(item.label):
                below = children.get(labels[item.label])
                if below and varied and is_constant(below) and summary(item)[5] == below[5]:
                    continue
                blocks.append([])
                visit(item, below, inside)
                blocks.append([])

    visit(root, template, False)
    texts = (_SPACE.sub(" ", html.unescape("".join(b))).strip() for b in blocks if b)
    return "\n".join(t for t in texts if t)


def _articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's tree, the names in it and the key of its article."""
    for batch in batches:
        rows = []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
            if text := page.as_py():
                node = summary(parse(text))
                rows.append((host, article_key(node), json.dumps(node, separators=(",", ":")),
                             sorted(names_in(node))))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], kind)
             for k, kind in enumerate((pa.string(), pa.int64(), pa.string(), pa.list_(pa.string())))],
            ["host", "article", "tree", "names"])


def _template_batch(found: dict[str, tuple[str, list]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(found), pa.string()), pa.array([x[0] for x in found.values()], pa.string()),
         pa.array([json.dumps(x[1]) for x in found.values()], pa.string())],
        ["host", "common", "template"])


def _templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's own template of each host, from trees of pages."""
    found: dict[str, tuple[str, list]] = {}
    labels: dict[str, Labels] = {}
    for batch in batches:
        for host, common, tree in zip(*(batch.column(c).to_pylist() for c in ("host", "common", "tree")),
                                      strict=True):
            if host not in labels:
                labels[host] = Labels(json.loads(common or "[]"))
            node = folded(json.loads(tree), labels[host])
            found[host] = common, joined(found[host][1], node) if host in found else node
    yield _template_batch(found)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One template of each host, from those of all tasks."""
    found: dict[str, tuple[str, list]] = {}
    for batch in batches:
        for host, common, template in zip(
                *(batch.column(c).to_pylist() for c in ("host", "common", "template")), strict=True):
            node = json.loads(template)
            found[host] = common, joined(found[host][1], node) if host in found else node
    yield _template_batch(found)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[tuple, tuple[list, Labels]] = {}
    for batch in batches:
        texts = []
        for common, template, page in zip(batch.column("common").to_pylist(),
                                          batch.column("template").to_pylist(), batch.column("html"),
                                          strict=True):
            key = common, template
            if key not in known:
                known = {key: (json.loads(template) if template else ["body", 0, VARIES, 0, [], VARIES],
                               Labels(json.loads(common or "[]")))}
            texts.append(extract(page.as_py(), *known[key]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
            ["page_id", "url", "text"])


def host_templates(pages: DataFrame) -> DataFrame:
    """``host``, its ``common`` labels and its ``template`` as JSON, from pages (``host``, ``html``)."""
    # Spark parses the pages once if both uses of the articles have the same plan. So they read the same
    # columns, and the join's key is no plain column, for which one side would get a null filter.
    articles = (pages.select("host", "html")
                .mapInArrow(_articles, "host string, article long, tree string, names array<string>")
                .groupBy("host", "article").agg(F.min(F.struct("tree", "names")).alias("page")))
    most = Window.partitionBy("host").orderBy(F.desc("articles"), "name")
    common = (articles.select("host", F.explode("page.names").alias("name"))
              .groupBy("host", "name").agg(F.count("*").alias("articles"))
              .filter(F.col("articles") >= TEMPLATE_PAGES)
              .withColumn("rank", F.row_number().over(most)).filter(F.col("rank") <= COMMON_LABELS)
              .groupBy("host").agg(F.sort_array(F.collect_list(F.struct("rank", "name"))).alias("names"))
              .select("host", F.to_json("names.name").alias("common"))
              .select(F.coalesce("host", F.lit("")).alias("named_host"), "common"))
    schema = "host string, common string, template string"
    return (articles.join(common, F.col("host") == F.col("named_host"), "left").select("host", "common", "page.tree")
            .mapInArrow(_templates, schema).repartition("host").mapInArrow(_merged, schema))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page (``page_id``, ``url``, ``html``).

    Pages without a host in their url share one template. A null or empty page has an empty text.
    Repeated rows stay repeated, other columns are ignored, an empty table gives an empty result.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//([^/?#:\s]+)", 1)),
                      F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    return (rows.join(host_templates(rows), "host", "left")
            .select("page_id", "url", "html", "common", "template")
            .mapInArrow(_extracted, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every saved page."""
    return extract_pages(spark.read.parquet(f"{source_dir}/pages.parquet"))
