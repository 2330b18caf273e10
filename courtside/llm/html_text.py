"""Main text of web pages by scoring the element tree.

Every paragraph-like block earns points for its length and commas and passes
them to its ancestors, half as much with each level. A container's points are
discounted by the share of its text inside links. The best container is the article, or
the main part of it. What lies beside it, level by level, is kept if it scores as well, if it is text of the same
level, if it holds the title, or if an article or main element holds both.
Navigation, adverts, forms, notices and reader comments are left out by element
and by class name, and so are groups of links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
SKIPPED = frozenset("head script style noscript template nav footer aside button select textarea iframe object svg math dialog menu".split())
#: Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html "
    "li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that can group links; a single linked heading, paragraph or list item is text.
GROUPS = frozenset("div dl ol section table ul".split())
#: Elements that are text in themselves, wherever they stand beside the article's main part.
TEXTS = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split())
#: A division without such a text of its own belongs to the article only with a paragraph of so many unlinked characters.
LEAST_PARAGRAPH = 80
#: Roles and words of class and id names that mark what surrounds an article.
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar".split())
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs "
    "header footer masthead sidebar widget related recommended share sharing social subscribe newsletter signup login search pagination pager "
    "cookie cookies consent gdpr notice alert popup modal overlay form".split()
)
COMMENT_NAMES = frozenset("comment comments disqus respond replies".split())
#: With these words a name says what a wrapper has or lacks ("has-sidebar"), not what it is.
ABOUT = frozenset("no not has have with without hide hidden show open closed enabled disabled".split())
#: A "header" of one of these holds a title.
ARTICLE_NAMES = frozenset("article content entry post story".split())
#: Share of the page's unlinked text from which a name is no mark of surroundings, as the article must be in there:
#: if all its words are SKIPPED_NAMES ("sidebar"), and if only some are ("elementor-widget"). Comments never are the article.
MOST_SKIPPED = {True: 0.8, False: 0.5}
_NAME = re.compile(r"[A-Za-z]+")
_CLOSES = {  # an opening element ends these open ones
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}


class Element:
    """An element with its children (elements and pieces of text) in page order."""

    __slots__ = ("chars", "children", "inside", "linked", "longest", "marks", "name", "parent", "points", "skipped", "titled")

    def __init__(self, name: str, parent: Element | None, skipped: bool) -> None:
        self.name, self.parent, self.skipped = name, parent, skipped
        self.children: list[Element | str] = []
        self.marks: dict[str, bool | None] = {}
        self.points = self.chars = self.linked = self.longest = 0.0
        self.titled = False
        self.inside: bool = name in ("article", "main") or parent is not None and parent.inside


class _Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("", None, False)
        self.marked = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close({"p"}, BLOCKS - {"p"})
        if tag in _CLOSES:
            self._close(_CLOSES[tag], {"ul", "ol", "dl", "table", "select"})
        child = Element(tag, self.at, _is_skipped(tag, attrs) or tag == "header" and not self.at.inside)
        child.marks = _marks(tag, attrs, self.at.inside)
        self.marked = self.marked or bool(child.marks)
        self.at.children.append(child)
        if tag not in VOID:
            self.at = child

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close({tag}, frozenset() if tag in BLOCKS or tag in SKIPPED else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)

    def _close(self, names: set[str], within: frozenset[str] | set[str]) -> None:
        """Close the innermost open element of these names, unless one of ``within`` holds it apart."""
        e = self.at
        while e.parent is not None and e.name not in names:
            if e.name in within:
                return
            e = e.parent
        if e.parent is not None:
            self.at = e.parent


def _is_skipped(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    if tag in SKIPPED:
        return True
    for name, value in attrs:
        if name == "hidden" or name == "role" and value in SKIPPED_ROLES or name == "aria-hidden" and value == "true":
            return True
    return False


def _marks(tag: str, attrs: list[tuple[str, str | None]], inside: bool) -> dict[str, bool | None]:
    """Names with words that mark surroundings: whether all their words do, or None for reader comments."""
    marks: dict[str, bool | None] = {"form": True} if tag == "form" else {}
    if tag not in ("html", "body", "article", "main"):
        for name in (n for attr, value in attrs if attr in ("class", "id") and value for n in value.lower().split()):
            words = set(_NAME.findall(name))
            if not ABOUT.isdisjoint(words):
                continue
            if not COMMENT_NAMES.isdisjoint(words):
                marks[name] = None
            elif found := words & SKIPPED_NAMES:
                if found != {"header"} or not inside and ARTICLE_NAMES.isdisjoint(words):
                    marks[name] = found == words
    return marks


def _walk(root: Element) -> Iterator[tuple[Element, bool]]:
    """Kept elements with False before and True after their children; deep trees need no recursion."""
    stack = [(root, False)]
    while stack:
        e, over = stack.pop()
        yield e, over
        if not over:
            stack.append((e, True))
            stack += [(c, False) for c in reversed(e.children) if isinstance(c, Element) and not c.skipped]


def _measure(e: Element) -> tuple[str, list[Element]]:
    """Count the element's text after that of its children; returns its own text and the kept children."""
    own = "".join(c for c in e.children if isinstance(c, str))
    inner = [c for c in e.children if isinstance(c, Element) and not c.skipped]
    e.chars = len(own.strip()) + sum(c.chars for c in inner)
    e.linked = e.chars if e.name == "a" else sum(c.linked for c in inner)
    e.titled = e.name in ("h1", "main") or any(c.titled for c in inner)
    return own, inner


def _skip_marked(root: Element) -> None:
    """Skip what class and id names mark as surroundings, but not the article or most of the page."""
    marked = []
    for e, over in _walk(root):
        if over:
            _measure(e)
            if e.marks:
                marked.append(e)
    for e in marked:  # a wrapper with the page's title or main part is not the comments that it is named for
        e.skipped = None in e.marks.values() and not e.titled

    articles = []
    for e, over in _walk(root):
        if over:
            _measure(e)
            if e.name in ("article", "main"):
                articles.append(e)
    unlinked = lambda e: e.chars - e.linked
    around = set()
    for e in [e for e in articles if e.name == "main"] + sorted((e for e in articles if e.name == "article"), key=unlinked)[-1:]:
        while e is not None and e not in around:
            around.add(e)
            e = e.parent

    # Blocks of the same name count together, nested ones once.
    text, within = Counter(), Counter()
    for e, over in _walk(root):
        for name in e.marks:
            if not over and not within[name]:
                text[name] += unlinked(e)
            within[name] += -1 if over else 1
    for e in marked:
        names = [(name, whole) for name, whole in e.marks.items() if whole is not None]
        e.skipped = e.skipped or e not in around and any(text[name] <= MOST_SKIPPED[whole] * unlinked(root) for name, whole in names)


def _score(root: Element) -> None:
    for e, over in _walk(root):
        if not over:
            continue
        own, inner = _measure(e)
        inline = [c for c in inner if c.name not in BLOCKS]
        e.longest = max((c.longest for c in inner), default=0)
        prose = own.strip() or any(c.chars for c in inline)
        if e.name in BLOCKS and prose:
            size = len(own.strip()) + sum(c.chars for c in inline)
            e.longest = max(e.longest, size - sum(c.linked for c in inline))
            points = (1 + min(size / 100, 30) + own.count(",")) * (1 - e.linked / max(e.chars, 1))
            up, share = e.parent, 1.0
            while up is not None and share > 0.01:
                up.points += points * share
                up, share = up.parent, share / 2


def _blocks(top: list[Element]) -> list[str]:
    """The text of the elements, one entry per block, white space made single."""
    out, piece = [], []

    def flush() -> None:
        if text := " ".join("".join(piece).split()):
            out.append(text)
        piece.clear()

    for element in top:
        stack: list[Element | str | None] = [element]
        while stack:
            e = stack.pop()
            if e is None:
                flush()
            elif isinstance(e, str):
                piece.append(e)
            elif e.name == "br":
                piece.append(" ")
            elif not e.skipped:
                if e.name in BLOCKS:
                    flush()
                    stack.append(None)
                stack += reversed(e.children)
        flush()
    return out


def _value(e: Element) -> float:
    return e.points * (1 - e.linked / max(e.chars, 1))


def _keep_article(best: Element) -> None:
    """Skip all that does not belong to the best container, and groups of links anywhere."""

    def belongs(e: Element | str, level: int) -> bool:
        """Whether what lies beside the article's main part, or ``level`` elements further out, is part of the article."""
        if isinstance(e, str):
            return level == 0 or len(e.strip()) >= LEAST_PARAGRAPH
        if e.skipped or e.linked > e.chars / 2:
            return False
        if _value(e) >= max(10, _value(best) / 5) or e.titled or e.name == "h2":
            return True
        return level == 0 and (e.name in TEXTS or e.name not in BLOCKS or e.longest >= LEAST_PARAGRAPH)

    # The body is no container of its own: what lies in it lies beside the article's text.
    outer, inner, level = (best, None, 0) if best.name in ("body", "html", "") else (best.parent, best, 0)
    above = {best}
    while outer is not None:
        above.add(outer)
        if not outer.inside:
            outer.children = [c for c in outer.children if c is inner or belongs(c, level)]
            level += 1
        outer, inner = outer.parent, outer
    todo = [inner]
    while todo:
        for e in todo.pop().children:
            if isinstance(e, Element) and not e.skipped:
                e.skipped = e.name in GROUPS and e.linked > e.chars / 2 and e not in above
                if not e.skipped:
                    todo.append(e)


def main_text(html: str) -> str:
    """The article of a page, one block per line; empty if there is none."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    if tree.marked:
        _skip_marked(tree.root)
    _score(tree.root)
    containers = [e for e, over in _walk(tree.root) if over and e.points > 0]
    if containers:
        _keep_article(max(containers, key=_value))
    return "\n".join(_blocks([tree.root]))


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(text=[main_text(h or "") for h in batch.pop("html")])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of ``pages(page_id, url, html)``.

    Other columns are dropped; repeated rows stay. A null or empty page has
    empty text. Character references are decoded.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(_extract, f"page_id {id_type}, url string, text string")


def page_texts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    return extract_text(spark.read.parquet(f"{raw_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
