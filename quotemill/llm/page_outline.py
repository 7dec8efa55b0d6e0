"""Lenient HTML parser that represents a page as nested containers and text blocks."""

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Matches one markup token: a comment, an element whose content is skipped, a tag or a declaration.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# HTML tags grouped by structural role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_REGION_TAGS = set("article body center div html main section td".split())
_GROUP_TAGS = set("blockquote details dl figure ol table ul".split())
_BOILERPLATE_TAGS = set("aside dialog fieldset footer form header menu nav".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = set("address caption dd dt figcaption li p pre summary th tr".split())
_NON_TEXT_TAGS = set("audio button canvas object select svg template video".split())
_BLOCK_TAGS = (
    _REGION_TAGS | _GROUP_TAGS | _BOILERPLATE_TAGS | _HEADING_TAGS | _PARAGRAPH_TAGS
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}}
_IMPLIED_END_TAGS |= dict.fromkeys(["dd", "dt"], {"dd", "dt"}) | dict.fromkeys(
    ["td", "th"], {"td", "th"}
)

# Keywords in a class, id or role attribute that indicate boilerplate or main content.
_BOILERPLATE_HINTS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer header masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo recommended related replies reply
    share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_CONTENT_HINTS = set("article body content entry main post story text".split())
# Modifier classes such as "has-sidebar" or "tag-social" describe the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_HINT_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MAX_PATH_DEPTH = 12
_DECAY = 0.5


@dataclass(slots=True, eq=False)
class Container:
    """An element that contains text blocks.

    ``path`` ends with the element's own tag and classes. ``furniture`` flags it as boilerplate.
    """

    parent: "Container | None"
    tag: str
    path: tuple[str, ...]
    furniture: bool = False
    content: bool = False
    titled: bool = False
    in_article: bool = False
    links: int = 0
    link_chars: int = 0
    plain_chars: int = 0
    score: float = 0.0

    @property
    def name(self) -> str:
        """The path as a slash-separated string."""
        return "/".join(self.path)


class _Element(NamedTuple):
    tag: str
    block_depth: int
    container: Container
    mute: bool
    linked: bool


class Outline:
    """A parsed page with scored ``regions`` for main text extraction."""

    def __init__(self, html: str):
        self._containers = [Container(None, "html", ())]
        self._open = [_Element("", 0, self._containers[0], False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._blocks: list[tuple[Container, str]] = []
        self._pieces: list[str] = []
        # Replace oversized numeric character references, which can exceed int()'s digit limit.
        parts = _MARKUP_PATTERN.split(re.sub(r"&#\d{99,};?", "�", html))
        self._text(parts[0])
        for closing, tag, attributes, text in zip(*(parts[i::5] for i in (2, 3, 4, 5))):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()
        self.regions = self._score()

    def best(self) -> Container | None:
        """Return the highest-scoring region, preferring the innermost or last on ties."""
        candidates = (region for region in reversed(self.regions) if region.score)
        return max(candidates, key=lambda region: region.score, default=None)

    def paths(self) -> list[str]:
        """Return the sorted, distinct paths of all non-boilerplate containers."""
        return sorted(
            {
                container.name
                for container in self._containers
                if not container.furniture
            }
        )

    def text(self, region: Container, excluded_paths: Collection[str] = ()) -> str:
        """Join a region's text blocks, skipping boilerplate and boxes in ``excluded_paths``."""
        return "\n".join(
            text
            for box, text in self._blocks_in(region)
            if not box or box.name not in excluded_paths
        )

    def boxes(self, region: Container) -> list[tuple[str, str]]:
        """Return ``(path, text)`` for each box in a region.

        Boxes are the outermost containers that hold less than half of the region's text.
        """
        texts_by_box = defaultdict(list)
        for box, text in self._blocks_in(region):
            texts_by_box[box].append(text)
        return [
            (box.name, "\n".join(texts)) for box, texts in texts_by_box.items() if box
        ]

    def _blocks_in(self, region: Container) -> list[tuple[Container | None, str]]:
        """Return ``(box, text)`` for each block in a region and its siblings with the same path."""
        merge_siblings = bool(region.path) and region.path[-1] not in (
            "div",
            "td",
            "article",
        )
        siblings = (
            r
            for r in self.regions
            if r.parent is region.parent and r.path == region.path
        )
        box_by_node = dict.fromkeys(siblings if merge_siblings else [region])
        for node in self._containers:
            if node.parent in box_by_node and not node.furniture:
                is_box = 2 * node.plain_chars < region.plain_chars
                box_by_node[node] = box_by_node[node.parent] or (
                    node if is_box else None
                )
        return [
            (box_by_node[node], text)
            for node, text in self._blocks
            if node in box_by_node
        ]

    def _text(self, text: str) -> None:
        current = self._open[-1]
        if not current.mute:
            self._pieces.append(unescape(text))
            if current.linked:
                current.container.link_chars += len(text.strip())
            else:
                current.container.plain_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._blocks.append((self._open[-1].container, text))
        self._pieces = []

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS or tag in _NON_TEXT_TAGS and attributes.endswith("/"):
            return
        while is_block and self._innermost_block() in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close_from(self._open[-1].block_depth)
        parent = self._open[-1]
        classes, hints, is_hidden = _parse_attributes(attributes)
        is_boilerplate = tag in _BOILERPLATE_TAGS or (
            not hints.isdisjoint(_BOILERPLATE_HINTS)
            and tag not in ("html", "body", "main", "h1")
        )
        container = (
            self._headline_holder(parent.container) if tag == "h1" else parent.container
        )
        if is_block and (is_boilerplate or tag in _REGION_TAGS or tag in _GROUP_TAGS):
            path = (*container.path[1 - _MAX_PATH_DEPTH :], tag + classes)
            is_content = tag == "main" or not hints.isdisjoint(_CONTENT_HINTS)
            container = Container(
                container, tag, path, is_boilerplate, is_content, tag == "article"
            )
            self._containers.append(container)
            if tag == "main":
                _unflag_content_wrappers(container)
        container.links += tag == "a"
        skip_text = (
            parent.mute
            or is_hidden
            or tag in _NON_TEXT_TAGS
            or is_boilerplate
            and not is_block
        )
        depth = len(self._open) if is_block else parent.block_depth
        self._depths[tag].append(len(self._open))
        self._open.append(
            _Element(tag, depth, container, skip_text, parent.linked or tag == "a")
        )

    def _end(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
        # A misnested inline end tag, such as </b> or </i>, must not close the enclosing block.
        min_depth = (
            0
            if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS or tag == "a"
            else self._open[-1].block_depth
        )
        if self._depths[tag][-1] > min_depth:
            self._close_from(self._depths[tag][-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _innermost_block(self) -> str:
        return self._open[self._open[-1].block_depth].tag

    @staticmethod
    def _headline_holder(container: Container) -> Container:
        """Mark and return a headline's container, resolving an article header to its article."""
        in_header = container.furniture and "header" in container.path[-1].lower()
        if in_header and (
            container.parent.tag == "article" or container.parent.content
        ):
            container = container.parent
        container.titled = container.tag not in ("html", "body")
        if container.tag == "article" and not container.furniture:
            _unflag_content_wrappers(container)
        return container

    def _score(self) -> list[Container]:
        """Score regions by non-link text length, decayed per nesting level outside articles."""
        root, *descendants = self._containers
        for container in descendants:
            container.furniture |= container.parent.furniture
            container.in_article = (
                container.parent.in_article or container.parent.titled
            )
        for container in self._containers:
            container.score = container.plain_chars
        for container in reversed(descendants):
            is_menu = (
                container.links > 1 and container.link_chars > 4 * container.plain_chars
            )
            container.furniture |= is_menu and not container.titled
            if not container.furniture:
                parent = container.parent
                skip_decay = container.in_article or container.tag in _GROUP_TAGS
                parent.score += container.score * (1 if skip_decay else _DECAY)
                parent.plain_chars += container.plain_chars
                parent.link_chars += container.link_chars
                parent.links += container.links
        regions = [
            root,
            *(c for c in descendants if c.tag in _REGION_TAGS and not c.furniture),
        ]
        for region in regions:
            region.score *= 3 if region.titled else 2 if region.content else 1
        return regions


def _unflag_content_wrappers(container: Container) -> None:
    """Clear the boilerplate flag on forms and divs (e.g. "sidebar-layout") around main content."""
    for _ in range(_MAX_PATH_DEPTH):
        if (container := container.parent) is None:
            return
        container.furniture &= container.tag not in ("div", "form")


def _parse_attributes(text: str) -> tuple[str, set[str], bool]:
    """Return an element's class suffix for its path, its hint keywords and whether it is hidden."""
    if not text:
        return "", set(), False
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(text)
    }
    style = attrs.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attrs or "display:none" in style or "visibility:hidden" in style
    )
    hint_text = " ".join(
        attrs[name] for name in ("class", "id", "role") if name in attrs
    )
    if not hint_text:
        return "", set(), is_hidden
    class_names = sorted(
        set(
            _MODIFIER_CLASS_PATTERN.sub(
                "", attrs.get("class") or attrs.get("id", "")
            ).split()
        )
    )
    classes = re.sub(r"\d{3,}", "#", "".join(f".{name}" for name in class_names))
    return (
        classes,
        set(
            map(
                str.lower,
                _HINT_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", hint_text)),
            )
        ),
        is_hidden,
    )
