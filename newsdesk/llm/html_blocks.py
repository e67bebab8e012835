"""Parse an HTML page into a tree of containers and their text blocks.

Containers are layout elements, such as ``div``, ``ul`` or ``article``, and other block elements
with a class, id or role. Plain paragraphs, headings and list items belong to their enclosing
container, and inline markup is flattened to text. Malformed markup never raises an error.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise, takewhile

from xxhash import xxh3_64_intdigest

# Tag names, grouped by how their text content is handled.
CONTAINERS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav"
    " ol section table td ul".split()
)
PARAGRAPHS = frozenset("address blockquote p pre".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
ITEMS = frozenset(
    "caption dd dt figcaption legend li summary tbody tfoot th thead tr".split()
)
CONTROLS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
LINE_BREAKS = frozenset(["br", "hr"])
STRUCTURAL = CONTAINERS | PARAGRAPHS | HEADINGS | ITEMS | CONTROLS

# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split()) | CONTROLS
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies reply share sidebar"
    " social sponsor sponsored subscribe".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)>?"
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S*)))?")
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE) for name in RAW_TEXT
}
# Classes such as "has-sidebar" or "tag-cookies" describe an element's state or topic, not its role.
_DESCRIPTIVE_NAME = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_HUGE_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Container:
    """A layout tree node. Nodes at the same position on different pages share a ``path`` hash."""

    path: int
    kind: str = ""
    parent: "Container | None" = None
    is_marked_furniture: bool = False
    in_article: bool = False
    is_furniture: bool = False
    layout: list[str] = field(default_factory=list)
    n_children: dict[str, int] = field(default_factory=dict)

    def lineage(self) -> Iterator["Container"]:
        """Yield this container and its ancestors, innermost first."""
        container = self
        while container:
            yield container
            container = container.parent


@dataclass(slots=True)
class Block:
    container: Container
    text: str
    link_chars: int
    is_headline: bool


def parse_blocks(page: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    for text, closing, tag, attributes in _iter_tags(page.removeprefix("\ufeff")):
        if text:
            parser.add_text(html.unescape(_HUGE_REFERENCE.sub("\ufffd", text)))
        if tag == "a":
            parser.in_link = not closing and "href" in attributes.lower()
        elif tag in LINE_BREAKS:
            parser.end_block()
        elif tag in STRUCTURAL and closing:
            parser.close(tag)
        elif tag in STRUCTURAL and not (tag in CONTROLS and attributes.endswith("/")):
            parser.open(tag, attributes)
    return parser.finish()


def select_main_subtree(blocks: Sequence[Block]) -> Sequence[Block]:
    """Return the blocks of the smallest subtree containing the headline and the longest content.

    This excludes comments and teasers that have no boilerplate markers. The subtree is expanded
    to an enclosing ``article`` element if there is one, or otherwise to its parent if it has
    siblings of the same kind, such as sections.
    """
    lengths: Counter[Container] = Counter()
    for block in blocks:
        lengths[block.container] += 0 if block.is_headline else len(block.text)
    headline = next((block for block in blocks if block.is_headline), None)
    if headline is None or len(lengths) == 1:
        return blocks
    headline_ancestors = set(headline.container.lineage())
    common_ancestors = [
        node
        for node in max(lengths, key=lengths.get).lineage()
        if node in headline_ancestors
    ]
    root = next(
        (node for node in common_ancestors if node.kind.startswith("article")), None
    )
    if root is None:
        has_similar_siblings = (
            len(common_ancestors) > 1
            and common_ancestors[1].n_children[common_ancestors[0].kind] > 1
        )
        root = common_ancestors[1] if has_similar_siblings else common_ancestors[0]

    in_subtree = {node: node is root for node in root.lineage()}
    for container in lengths:
        nearest = next(node for node in container.lineage() if node in in_subtree)
        in_subtree[container] = in_subtree[nearest]
    return [block for block in blocks if in_subtree[block.container]]


def _iter_tags(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield the preceding text, closing slash, name and attributes of each tag."""
    position = 0
    while markup := _MARKUP.search(page, position):
        closing, tag, attributes = markup.groups("")
        yield page[position : markup.start()], closing, (tag := tag.lower()), attributes
        position = markup.end()
        if tag in RAW_TEXT and not closing and not attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(page, position).start()
    yield page[position:], "", "", ""


def _parse_attribute_hints(attributes: str) -> tuple[list[str], bool]:
    """Return an element's class, id and role keywords (without digits) and whether it is hidden."""
    if not attributes:
        return [], False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    names = _DESCRIPTIVE_NAME.sub(
        "", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower()
    )
    words = re.findall(r"(?<![a-z0-9])([a-z]+)[0-9]*(?![a-z0-9])", names)
    is_hidden = "hidden" in values or bool(_INVISIBLE.search(values.get("style", "")))
    return sorted(set(words)), is_hidden


def _is_boilerplate(tag: str, words: list[str], parent: Container) -> bool:
    """Return whether an element's tag or keywords mark it as boilerplate.

    Headers are boilerplate unless they belong to an article. Headings are exempt from
    ``BOILERPLATE_WORDS``.
    """
    if tag == "header" or "header" in words:
        return not parent.in_article and ARTICLE_WORDS.isdisjoint(
            [*words, *parent.kind.split(".")]
        )
    return tag in BOILERPLATE_TAGS or not (
        tag in HEADINGS or BOILERPLATE_WORDS.isdisjoint(words)
    )


class _BlockParser:
    def __init__(self):
        self.in_link = False
        self._containers = [Container(0)]
        self._open = [("", self._containers[0])]
        self._n_open: Counter[str] = Counter()
        self._around_article: set[Container] = set()
        self._blocks: list[Block] = []
        self._texts: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if self._open[-1][0] not in CONTROLS:
            self._texts.append(text)
            if self.in_link and not self._n_open["h1"]:
                self._link_chars += sum(len(word) + 1 for word in text.split())

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            link_chars = min(self._link_chars, len(text))
            self._blocks.append(
                Block(self._open[-1][1], text, link_chars, self._n_open["h1"] > 0)
            )
        self._texts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag not in CONTROLS:
            self.end_block()
            while self._open[-1][0] == "p" or self._open[-1][0] in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.close(self._open[-1][0])
        container = self._open[-1][1]
        words, is_hidden = _parse_attribute_hints(attributes)
        is_boilerplate = is_hidden or _is_boilerplate(tag, words, container)
        is_data_cell = tag == "td" and container.in_article
        container.layout.append(kind := ".".join([tag, *words]))
        if (
            is_boilerplate
            or (tag in CONTAINERS and not is_data_cell)
            or (tag in PARAGRAPHS and words)
        ):
            container.n_children[kind] = sibling_index = (
                container.n_children.get(kind, 0) + 1
            )
            path = xxh3_64_intdigest(f"{kind}#{sibling_index}".encode(), container.path)
            in_article = container.in_article or tag in ("article", "main")
            container = Container(path, kind, container, is_boilerplate, in_article)
            self._containers.append(container)
        if tag == "main" or (tag == "h1" and self._n_open["article"]):
            self._note_article_in(container)
        self._open.append((tag, container))
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in CONTROLS:
            self.end_block()
            self.in_link = False
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            self._n_open[self._open.pop()[0]] -= 1

    def finish(self) -> list[Block]:
        """Finalize the boilerplate flags and return the blocks.

        Marked containers and their descendants are boilerplate. So is everything outside an
        ``article`` or ``main`` element, unless that element is only a teaser.
        """
        self.end_block()
        containers = [block.container for block in self._blocks]
        self._spread_marks()
        if all(container.is_furniture for container in containers):
            # A name such as "ad-free" caused a false positive. Fall back to treating a headline
            # followed by text as the article.
            for block, next_block in pairwise(self._blocks):
                if (
                    block.is_headline
                    and block.container in next_block.container.lineage()
                ):
                    self._note_article_in(block.container)
            self._spread_marks()
        content_blocks = [
            block for block in self._blocks if not block.container.is_furniture
        ]
        article_blocks = [
            block for block in content_blocks if block.container.in_article
        ]
        article_chars, content_chars = (
            sum(len(block.text) for block in blocks)
            for blocks in (article_blocks, content_blocks)
        )
        if 2 * article_chars > content_chars or any(
            block.is_headline for block in article_blocks
        ):
            for container in containers:
                container.is_furniture |= not container.in_article
        return self._blocks

    def _spread_marks(self) -> None:
        for container in self._containers[1:]:
            is_boilerplate = (
                container.is_marked_furniture and container not in self._around_article
            )
            container.is_furniture = is_boilerplate or container.parent.is_furniture

    def _note_article_in(self, container: Container) -> None:
        """Exempt article ancestors from boilerplate flags, even a form or ``div.sidebar-left``."""
        unvisited = takewhile(
            lambda node: node not in self._around_article, container.lineage()
        )
        self._around_article.update(
            node for node in unvisited if not node.kind.startswith("header")
        )
