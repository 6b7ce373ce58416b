"""Derive boilerplate hints from HTML tags, roles, classes and ids, weighted by subtree size.

Class names and ids are only heuristics: `sidebar` is meaningless on an element that wraps the whole
article, and `discussion` may be a comment thread or a chapter. Hints therefore have confidence
levels, and are cleared on the main content element and its ancestors.
"""

import re
from dataclasses import dataclass
from itertools import filterfalse

# Confidence that an element is boilerplate, from lowest to highest.
NO_HINT, DOUBTFUL_NAME, SURE_NAME, LANDMARK = range(4)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML elements and ARIA roles that indicate boilerplate.
LANDMARK_TAGS = frozenset("aside dialog footer form menu nav".split())
LANDMARK_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)

# Keywords in class names and ids: boilerplate terms, ambiguous terms that are also ordinary topics,
# neutral layout terms, and main content terms.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments cookie disqus "
    "footer gdpr masthead nav navbar newsletter pagination popup promo sidebar sponsored subscribe "
    "toolbar topbar".split()
)
AMBIGUOUS_WORDS = frozenset(
    "banner consent cookies copyright discussion foot menu modal navigation notice recommended "
    "related replies reply respond share sharing side social sponsor teaser widget".split()
)
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons col column container content icons inner item left "
    "links list main page panel posts right section site stories top wrap wrapper".split()
)
MAIN_WORDS = frozenset("article content entry main post story".split())

# Class names and ids that describe page state rather than an element's purpose.
STATE_NAME_PATTERN = re.compile(
    r"(category|has|is|no|tag|with)-|.*-(open|closed|enabled|disabled)$"
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Per-character weights for scoring main content candidates: one for regions marked as main content,
# and one for each hint level.
MARKED_WEIGHT = 10.0
HINT_WEIGHTS = (1.0, 0.3, 0.02, 0.02)


@dataclass
class Region:
    """An element with its own hint or main content marker. `prose` counts non-link characters."""

    outer: "Region | None" = None
    hint: int = NO_HINT
    is_main: bool = False
    may_wrap: bool = False
    prose: int = 0
    worth: float = 1.0


def resolve_region(
    tag: str, attributes: dict[str, str], parent: Region, in_main: bool
) -> Region:
    """Return a new region if the element has a hint or main content marker, otherwise `parent`."""
    role, classes, element_id = (
        attributes.get(key, "") for key in ("role", "class", "id")
    )
    hint, is_main = _classify_element(
        tag, role.lower(), classes, "" if tag in HEADINGS else element_id, in_main
    )
    may_wrap = is_main or tag == "form" or hint == DOUBTFUL_NAME
    return Region(parent, hint, is_main, may_wrap) if hint or is_main else parent


def propagate_hints(regions: list[Region]) -> bool:
    """Clear hints on the main region and its ancestors, then propagate hints and markers downwards.

    `regions` must be in document order, starting with the page root. Returns whether the main
    region is marked as main content.
    """
    root, *descendants = regions
    for region in reversed(descendants):
        region.outer.prose += region.prose * (region.hint <= DOUBTFUL_NAME)
    for region in descendants:
        region.worth = region.outer.worth * HINT_WEIGHTS[region.hint]
    candidates = [root, *(region for region in descendants if region.may_wrap)]
    main_region = node = max(
        candidates, key=lambda r: r.prose * r.worth * MARKED_WEIGHT**r.is_main
    )
    while node:
        node.hint, node = NO_HINT, node.outer
    for region in descendants:
        region.hint = max(region.hint, region.outer.hint)
        region.is_main |= region.outer.is_main
    return main_region.is_main


def _classify_element(
    tag: str, role: str, classes: str, element_id: str, in_main: bool
) -> tuple[int, bool]:
    if tag in ("html", "body"):
        return NO_HINT, False
    if (
        tag in LANDMARK_TAGS
        or role in LANDMARK_ROLES
        or (tag == "header" and not in_main)
    ):
        return LANDMARK, False
    hint = NO_HINT
    is_main = bool({tag, role} & {"article", "main"})
    for name in filterfalse(
        STATE_NAME_PATTERN.match, f"{element_id} {classes}".split()
    ):
        words = {word.lower() for word in NAME_WORD_PATTERN.findall(name)}
        # Ids are often generated from heading text, so they are a weaker signal than classes.
        is_generic_class = (
            name in classes.split() and words <= AMBIGUOUS_WORDS | LAYOUT_WORDS
        )
        if words & BOILERPLATE_WORDS or ("header" in words and not in_main):
            hint = SURE_NAME
        elif words & AMBIGUOUS_WORDS:
            hint = max(hint, SURE_NAME if is_generic_class else DOUBTFUL_NAME)
        elif words & MAIN_WORDS:
            is_main = True
    return hint, is_main
