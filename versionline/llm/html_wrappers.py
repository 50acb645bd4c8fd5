"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Their DOM trees are aligned by simple tree
matching (Yang, 1991) and merged into the host's wrapper, whose slots count on how
many pages each text stands there.  Texts that most pages share are template; what
varies is content, in the article where a page has one.

A wrapper stays small whatever the number of pages: neighbours that look alike and
share no text with the tree they are aligned with become one repeated slot, and
rare texts are forgotten by a rule that cannot lose one that most pages have.  Tasks
merge the pages they read into partial wrappers, which then merge by host in two
steps, so a host that has most of the pages is no single task's work.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionline.llm.common import read_table
from versionline.sources.sinks import materialize

#: A text counts as template if pages under so many different titles share it.
MIN_TITLES = 3
#: Elements nested deeper belong to the last one above; their text is kept.
MAX_DEPTH = 100
#: A wrapper keeps this many texts for each block of its longest page.  Counts then
#: fall short by at most an eighth of the pages, so a text on 5/8 of them is always
#: found to be on half.
KEPT_PER_BLOCK = 8
#: Two nodes with the same text are paired before so many without.
_SAME_TEXT = 5
_MERGE_BUCKETS = 512
#: Pages of one host are joined to its wrapper in so many parts.
_HOST_PARTS = 32

#: Elements that take no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others start a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold an article's text.
ASIDE = frozenset("aside button canvas dialog fieldset footer form head iframe menu nav noscript object script select style svg template textarea".split())
#: Words in a class, id or role that mark such parts.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer form login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo promoted related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Classes and ids of the header of a whole site.
HEADERS = frozenset("header page-header site-header top-bar topbar".split())
#: Names that tell how a page is laid out, such as "has-sidebar", mark no part.
_LAYOUT = re.compile(r"(?<![a-z-])(has|no|with|without)-[a-z-]+")
#: Elements that end an open paragraph, and the like.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


class Node:
    """An element with its texts and child elements in page order."""

    __slots__ = ("aside", "freed", "heads", "items", "named", "tag")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role")).lower()
        self.tag = tag
        self.aside = tag in ASIDE or "hidden" in attributes or tag == "header"
        self.heads = tag == "header" or not HEADERS.isdisjoint(names.split())
        marked = tag not in ("body", "html") and not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", _LAYOUT.sub("", names)))
        #: Only its names make it an aside.
        self.named = not self.aside and (marked or self.heads)
        self.aside = self.aside or self.named
        self.freed = False
        self.items: list[str | Node] = []


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack = [Node("", {})]

    def _close(self, tags: set[str], within: frozenset[str]) -> None:
        """Close the innermost open element of `tags`, unless one of `within`
        is nearer."""
        for depth in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[depth].tag
            if tag in tags:
                del self.stack[depth:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._close({"p"}, _SCOPES)
        if tag in _CLOSES:
            self._close(_CLOSES[tag], _LISTS)
        node = Node(tag, dict(attrs))
        # Within an article, a header holds its title.
        if node.heads and any(open_.tag in ("article", "main") for open_ in self.stack):
            node.aside = False
        # Names of an article tell its topic.  One within another is a comment or
        # the like, which its names may mark.
        if node.named and (tag == "main" or tag == "article" and not any(open_.tag == "article" for open_ in self.stack)):
            node.aside = False
        # What holds the main element is no aside, whatever it is called.
        if tag == "main":
            for open_ in self.stack:
                open_.aside = open_.aside and open_.tag in ASIDE
        self.stack[-1].items.append(node)
        if tag not in VOID and len(self.stack) < MAX_DEPTH:
            self.stack.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, _SCOPES - {tag} if tag in INLINE or tag == "p" else frozenset())

    def handle_data(self, data: str) -> None:
        self.stack[-1].items.append(data)


_LISTS = frozenset(("ul", "ol", "dl", "table", "select"))
_SCOPES = _LISTS | {"article", "aside", "body", "div", "footer", "form", "header", "main", "nav", "section", "td", "th"}


def parse(html: str | None) -> Node:
    """The DOM tree of a page.  Broken markup gives a tree as well."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    _free_articles(builder.stack[0])
    return builder.stack[0]


def _free_articles(tree: Node) -> None:
    """If all articles of a page are in asides, open those that only a form
    around the page or a name makes one.

    An article found by the second way may be a teaser, so it does not keep the
    rest of the page out of the text.
    """

    def free(node: Node, by_name: bool) -> bool:
        holds = [free(item, by_name) for item in node.items if isinstance(item, Node)]
        if any(holds) and node.aside and (node.named if by_name else node.tag == "form"):
            node.aside, node.freed = False, by_name
        return any(holds) or node.tag in ("article", "main")

    for by_name in (False, True):
        if not _articles(tree):
            free(tree, by_name)


def _own_text(node: Node) -> str:
    """The text of a node's own lines, without that of its blocks."""
    parts = [item if isinstance(item, str) else _own_text(item) for item in node.items if isinstance(item, str) or item.tag in INLINE and not item.aside]
    return " ".join("".join(parts).split())


@dataclass(slots=True)
class Slot:
    """A place in the pages of a host: by hash, the texts found there, each with its
    number of pages and up to MIN_TITLES hashes of their titles."""

    tag: str
    texts: dict[int, tuple[int, tuple[int, ...]]]
    children: list[Slot]
    #: The element, in the tree of a single page.
    node: Node | None = None

    def walk(self) -> Iterator[Slot]:
        yield self
        for child in self.children:
            yield from child.walk()

    def packed(self) -> list:
        return [self.tag, [[text, *seen] for text, seen in self.texts.items()], [child.packed() for child in self.children]]


def _unpacked(packed: list) -> Slot:
    tag, texts, children = packed
    return Slot(tag, {text: (pages, tuple(titles)) for text, pages, titles in texts}, [_unpacked(child) for child in children])


def _blocks(node: Node) -> Iterator[Node]:
    """The nearest block elements below a node."""
    for item in node.items:
        if isinstance(item, Node) and not item.aside:
            if item.tag in INLINE:
                yield from _blocks(item)
            else:
                yield item


def _slots(node: Node, title: int) -> Slot:
    text = _own_text(node)
    texts = {xxhash.xxh3_64_intdigest(text) >> 1: (1, (title,))} if text else {}
    return Slot(node.tag, texts, [_slots(block, title) for block in _blocks(node)], node)


def _fold(slot: Slot, apart: set[int]) -> bool:
    """Turn neighbours that have the same tag and none of the texts `apart` into one
    repeated slot, and tell whether the slot has any of these texts."""
    runs: list[tuple[bool, list[Slot]]] = []
    for child in slot.children:
        holds = _fold(child, apart)
        if runs and not holds and not runs[-1][0] and runs[-1][1][0].tag == child.tag:
            runs[-1][1].append(child)
        else:
            runs.append((holds, [child]))
    slot.children = [_repeated(run) for _, run in runs]
    return any(holds for holds, _ in runs) or not apart.isdisjoint(slot.texts)


def _repeated(run: list[Slot]) -> Slot:
    if len(run) == 1:
        return run[0]
    texts: dict[int, tuple[int, tuple[int, ...]]] = {}
    below: dict[str, list[Slot]] = {}
    for slot in run:
        for text, seen in slot.texts.items():
            texts[text] = max(seen, texts.get(text, seen))
        for child in slot.children:
            below.setdefault(child.tag, []).append(child)
    return Slot(run[0].tag, texts, [_repeated(alike) for alike in below.values()])


def _weight(a: Slot, b: Slot) -> int:
    """Simple tree matching: the most nodes of two trees that can be paired with
    order and parents kept."""
    if a.tag != b.tag:
        return 0
    return 1 + _SAME_TEXT * (not a.texts.keys().isdisjoint(b.texts)) + _alignment(a.children, b.children)[0]


def _alignment(left: list[Slot], right: list[Slot], repeat: bool = False) -> tuple[int, list[tuple[int, int]]]:
    """The best pairing of two lists of siblings in order, and its weight.  With
    `repeat`, one on the left may take several on the right."""
    pairs = []
    total = start = 0
    while not repeat and start < min(len(left), len(right)) and left[start].tag == right[start].tag and not left[start].texts.keys().isdisjoint(right[start].texts):
        total += _weight(left[start], right[start])
        pairs.append((start, start))
        start += 1
    weights = [[_weight(a, b) for b in right[start:]] for a in left[start:]]
    best = [[0] * (len(right) - start + 1) for _ in range(len(left) - start + 1)]
    step = 0 if repeat else 1
    for i in range(len(weights) - 1, -1, -1):
        for j in range(len(weights[i]) - 1, -1, -1):
            paired = weights[i][j] and weights[i][j] + best[i + step][j + 1]
            best[i][j] = max(best[i + 1][j], best[i][j + 1], paired)
    i = j = 0
    while i < len(weights) and j < len(weights[i]):
        if weights[i][j] and best[i][j] == weights[i][j] + best[i + step][j + 1]:
            pairs.append((start + i, start + j))
            i, j = i + step, j + 1
        elif best[i][j] == best[i + 1][j]:
            i += 1
        else:
            j += 1
    return total + best[0][0], pairs


def _join(into: Slot, other: Slot) -> None:
    """Add what another tree has to `into`, slot by slot."""
    for text, (pages, titles) in other.texts.items():
        known, known_titles = into.texts.get(text, (0, ()))
        into.texts[text] = (known + pages, tuple(sorted({*known_titles, *titles})[:MIN_TITLES]))
    mine, theirs = into.children, other.children
    into.children = []
    i = j = 0
    for a, b in _alignment(mine, theirs)[1]:
        into.children += [*mine[i:a], *theirs[j:b], mine[a]]
        _join(mine[a], theirs[b])
        i, j = a + 1, b + 1
    into.children += [*mine[i:], *theirs[j:]]


@dataclass(slots=True)
class Wrapper:
    """What the pages of a host have in common, as far as they have been merged."""

    root: Slot
    pages: int
    #: The most texts a single page has.
    width: int
    #: At most so many texts are kept at present.
    size: int

    @classmethod
    def of_page(cls, tree: Node) -> Wrapper:
        root = _slots(tree, _title(tree))
        size = sum(len(slot.texts) for slot in root.walk())
        return cls(root, 1, size, size)

    def merge(self, other: Wrapper) -> None:
        mine, theirs = ({text: pages for slot in side.root.walk() for text, (pages, _) in slot.texts.items()} for side in (self, other))
        apart = mine.keys() & theirs.keys()
        for side, texts in ((self, mine), (other, theirs)):
            apart |= {text for text, pages in texts.items() if pages > 1 and 2 * pages >= side.pages}
        _fold(self.root, apart)
        _fold(other.root, apart)
        _join(self.root, other.root)
        self.pages += other.pages
        self.width = max(self.width, other.width)
        self.size += other.size
        if self.size > 2 * KEPT_PER_BLOCK * self.width:
            self._forget()

    def _forget(self) -> None:
        """Drop the rarest texts and take their count off the others (the summary of
        Misra and Gries), then drop slots that have none left."""
        counts = sorted((pages for slot in self.root.walk() for pages, _ in slot.texts.values()), reverse=True)
        limit = KEPT_PER_BLOCK * self.width
        self._keep(counts[limit] if len(counts) > limit else 0)
        self.size = min(limit, len(counts))

    def _keep(self, above: int, titles: int = 0, loss: int | None = None) -> None:
        """Keep texts on more than `above` pages with so many titles."""
        loss = above if loss is None else loss

        def keep(slot: Slot) -> bool:
            slot.texts = {text: (seen[0] - loss, seen[1]) for text, seen in slot.texts.items() if seen[0] > above and len(seen[1]) >= titles}
            slot.children = [child for child in slot.children if keep(child)]
            return bool(slot.texts or slot.children)

        keep(self.root)

    def template(self) -> Slot:
        """The slots with a text that half of the pages share, under several titles."""
        self._keep((self.pages - 1) // 2, MIN_TITLES, 0)
        return self.root

    def packed(self) -> str:
        return json.dumps([self.root.packed(), self.pages, self.width, self.size])


def _title(tree: Node) -> int:
    """A hash of the page's title and first heading; of its text if it has neither."""
    found: dict[str, str] = {}
    for node in _walk(tree):
        if node.tag in ("title", "h1"):
            found.setdefault(node.tag, _own_text(node))
    return xxhash.xxh32_intdigest("\n".join(found.values() if any(found.values()) else map(_own_text, _walk(tree))))


def _walk(node: Node) -> Iterator[Node]:
    for item in node.items:
        if isinstance(item, Node):
            yield item
            yield from _walk(item)


def _articles(node: Node) -> list[Node]:
    """The outermost main or article elements, if any."""
    found = []
    for item in node.items:
        if isinstance(item, Node) and not item.aside and not item.freed:
            found += [item] if item.tag in ("article", "main") else _articles(item)
    return found


def _template_nodes(tree: Node, template: Slot) -> set[Node]:
    """The elements of a page that align with a slot of the template and have its text."""
    known = {text for slot in template.walk() for text in slot.texts}
    found: set[Node] = set()

    def shared(slot: Slot) -> bool:
        slot.children = [child for child in slot.children if shared(child)]
        return bool(slot.children) or not known.isdisjoint(slot.texts)

    def align(fixed: Slot, slot: Slot) -> None:
        if slot.tag not in _HEADINGS and not fixed.texts.keys().isdisjoint(slot.texts):
            found.add(slot.node)
        for i, j in _alignment(fixed.children, slot.children, repeat=True)[1]:
            align(fixed.children[i], slot.children[j])

    page = _slots(tree, 0)
    if known and shared(page):
        align(template, page)
    return found


def main_text(tree: Node, template: Slot | None = None) -> str:
    """The blocks of a page's article, one per line, without template text."""
    blocks: list[str] = []
    line: list[str] = []

    def end_line() -> None:
        text = " ".join("".join(line).split())
        if text:
            blocks.append(text)
        line.clear()

    def visit(node: Node, inside: bool, constant: bool) -> None:
        if node.aside:
            return
        block = node.tag not in INLINE
        if block:
            end_line()
            inside = inside or node in articles
            constant = node in fixed
        elif node.tag == "br":
            line.append(" ")
        for item in node.items:
            if isinstance(item, Node):
                visit(item, inside, constant)
            elif inside and not constant:
                line.append(item)
        if block:
            end_line()

    articles = _articles(tree)
    fixed = _template_nodes(tree, template) if template else set()
    visit(tree, not articles, False)
    return "\n".join(blocks)


def _merged(parts: Iterable[str]) -> Wrapper:
    """One wrapper of several; sorted, so that reruns agree."""
    whole = None
    for part in sorted(parts):
        root, *sizes = json.loads(part)
        wrapper = Wrapper(_unpacked(root), *sizes)
        if whole is None:
            whole = wrapper
        else:
            whole.merge(wrapper)
    return whole


def templates(pages: DataFrame) -> DataFrame:
    """(host, template) of pages (host, html), for hosts that have a template."""

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Wrapper] = {}
        for batch in batches:
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                page = Wrapper.of_page(parse(html.as_py()))
                if host in found:
                    found[host].merge(page)
                else:
                    found[host] = page
                if len(found) > 1000:
                    yield _rows(found)
                    found = {}
        yield _rows(found)

    def _rows(found: dict[str, Wrapper]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([wrapper.packed() for wrapper in found.values()], pa.string())], ["host", "wrapper"])

    def combine(table: pa.Table) -> pa.Table:
        return pa.table({"host": table["host"][:1], "wrapper": [_merged(table["wrapper"].to_pylist()).packed()]})

    def finish(table: pa.Table) -> pa.Table:
        template = _merged(table["wrapper"].to_pylist()).template()
        found = json.dumps(template.packed()) if template.texts or template.children else None
        return pa.table({"host": table["host"][:1], "template": pa.array([found], pa.string())})

    parts = pages.select("host", "html").mapInArrow(induce, "host string, wrapper string").withColumn("bucket", F.pmod(F.xxhash64("wrapper"), F.lit(_MERGE_BUCKETS)))
    some = parts.groupBy("host", "bucket").applyInArrow(combine, "host string, wrapper string")
    return some.groupBy("host").applyInArrow(finish, "host string, template string").where("template IS NOT NULL")


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of every page (page_id, url, html), as (page_id, url, text).

    Text is taken from the article or main element where a page has one, else from
    the whole page.  Left out are texts that at least half of the host's pages have
    in the same place, and menus, headers, footers, forms, notices, adverts and
    comments that the markup names as such.  NULL or empty html gives an empty text.
    A host with fewer than MIN_TITLES different pages has no template text to find.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    hosted = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    # A host may have a third of all pages, so each template is there once for each part of them.
    found = materialize(templates(hosted)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_HOST_PARTS - 1))))
    parted = hosted.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(_HOST_PARTS)).cast("int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=256)(lambda template: _unpacked(json.loads(template)) if template else None)
        for batch in batches:
            texts = [main_text(parse(html.as_py()), known(template.as_py())) for html, template in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return parted.join(found, ["host", "part"], "left").select("page_id", "url", "html", "template").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_articles(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
