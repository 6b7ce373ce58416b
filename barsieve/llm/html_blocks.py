"""Split an HTML page into visible text blocks annotated with markup features."""

import re
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser

from barsieve.llm.page_hints import HEADINGS, Region, resolve_region, propagate_hints

# Groups of HTML elements.
PROSE_TAGS = HEADINGS | frozenset("p pre blockquote".split())
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr html legend li main menu nav ol section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)

# Open elements that each start tag implicitly closes when they are the innermost block.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True)
class Block:
    """The part of a line that belongs to one region. Most lines consist of a single block."""

    line: int
    # Raw text fragments, each with its position in the line.
    pieces: list[tuple[int, str]]
    text: str
    tag: str
    region: Region
    link_share: float
    # The id of the parent element, and the tree distance from the previous block.
    parent: int
    distance: int


@dataclass
class _Element:
    """An open element and the state its text inherits, including the nearest enclosing block."""

    region: Region
    tag: str = ""
    in_main: bool = False
    in_code: bool = False
    unseen: bool = False
    linked: bool = False
    block_tag: str = "body"
    block_number: int = 0
    block_parent: int = 0
    block_depth: int = 0


def extract_text_blocks(html: str) -> tuple[list[Block], bool]:
    """Return the blocks in document order and whether the markup identifies the main content.

    Character references are decoded.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks, propagate_hints(parser.regions)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.regions = [Region()]
        self._open = [_Element(self.regions[0])]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, _Element]] = []
        self._n_elements = self._last_depth = self._least_depth = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            while self._open[-1].block_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if (
                    self._open[-1].unseen
                    and self._open[-1].tag != self._open[-1].block_tag
                ):
                    break
                self.handle_endtag(self._open[-1].block_tag)
            self.end_block()
        if tag in VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        element = replace(parent, tag=tag)
        # Inside code blocks, class names such as `comment` are only for syntax highlighting.
        if not parent.in_code:
            element.region = resolve_region(
                tag, attributes, parent.region, parent.in_main
            )
        if element.region is not parent.region:
            self.regions.append(element.region)
        element.in_main |= element.region.is_main
        element.in_code |= tag in ("pre", "code")
        element.unseen |= tag in IGNORED_TAGS or _is_hidden(attributes)
        element.linked |= tag == "a" and "href" in attributes
        if tag in BLOCK_TAGS:
            self._n_elements += 1
            element.block_tag, element.block_number = tag, self._n_elements
            element.block_parent, element.block_depth = (
                parent.block_number,
                parent.block_depth + 1,
            )
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._open[-1].tag in BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            self._least_depth = min(self._least_depth, self._open[-1].block_depth)
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...` as a comment like browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        parts_by_region, line = {}, len(self.blocks)
        for pos, (data, element) in enumerate(self._pieces):
            parts_by_region.setdefault(id(element.region), []).append(
                (pos, data, element)
            )
        # Share whitespace across regions so words stay separated whichever regions are kept.
        spaces = [
            (pos, data) for pos, (data, _) in enumerate(self._pieces) if data.isspace()
        ]
        self._pieces = []
        for parts in parts_by_region.values():
            if text := " ".join("".join(data for _, data, _ in parts).split()):
                self._add_block(
                    line, text, [part for part in parts if part[1].strip()], spaces
                )

    def _add_block(
        self, line: int, text: str, parts: list[tuple], spaces: list[tuple]
    ) -> None:
        container = parts[0][2]
        pieces = [part[:2] for part in parts] + spaces
        n_link_chars = sum(
            len(data.strip()) for _, data, element in parts if element.linked
        )
        link_density = n_link_chars / sum(len(data.strip()) for _, data, _ in parts)
        container.region.prose += round(len(text) * (1 - link_density))
        distance = self._last_depth + container.block_depth - 2 * self._least_depth
        features = (
            container.block_tag,
            container.region,
            link_density,
            container.block_parent,
            distance,
        )
        self.blocks.append(Block(line, pieces, text, *features))
        self._last_depth = self._least_depth = container.block_depth


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
