"""Block features for the content extraction model: ancestry, text, and position on the page.

This module only extracts features. Their weights for or against main content are learned.
"""

import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

from ledgerline.llm.html_blocks import BLOCK_TAGS, Block, Element, Page

_CONTENT = "content"
# Keywords in tags, classes, ids and roles that indicate the purpose of an element.
_CUE_WORDS = {
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
    "advert": "ad ads adv advert adverts advertisement advertising sponsor sponsored promo",
    "notice": "cookie cookies consent gdpr notice notification alert dialog modal popup disclaimer",
    "form": "form button label select search newsletter subscribe signup login",
    "social": "share sharing social follow",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager skip",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular trending",
    "footer": "footer foot contentinfo colophon copyright legal",
    "byline": "byline meta tags",
    "header": "header masthead banner topbar logo",
    _CONTENT: "article main content post entry story prose",
}
_CUES = {word: cue for cue, words in _CUE_WORDS.items() for word in words.split()}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as `has-sidebar` or `tag-cookies` do not describe the element itself.
_MODIFIER = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S+")
_BOILERPLATE_PHRASE = re.compile(
    r"©|copyright|rights reserved|cookie|privacy|terms of|subscribe|newsletter|sign (?:up|in)"
    r"|log ?in|advertis|sponsor|comment|reply|share|related|read more|posted|powered by"
    r"|wrote:|says:"
)
# Longer blocks are prose, where these phrases do not indicate boilerplate.
_MAX_BOILERPLATE_LENGTH = 300
_CONTAINERS = ("div", "td", "section", "article", "main", "body", "center", "")


class _Ancestry(NamedTuple):
    """The block tags and cues on the path from the root to an element, and the nearest cue."""

    tags: frozenset[str] = frozenset()
    cues: frozenset[str] = frozenset()
    nearest: str = ""
    is_furniture: bool = False


def block_features(page: Page) -> list[tuple[str, ...]]:
    """Return the active feature names for each block of the page."""
    ancestries = _ancestries(page)
    candidates = [
        b for b in page.blocks if not ancestries[b.element.number].is_furniture
    ]
    has_content_cue = any(
        _CONTENT in ancestries[block.element.number].cues for block in candidates
    )
    headlines = [b.element.block for b in candidates if b.element.block.tag == "h1"][
        -1:
    ]
    core, core_style = _densest_container(page, candidates, headlines)
    distances = _distances_from(core, page)
    # The frame is the lowest common ancestor of the core (densest container) and the headline.
    frame_distance = distances[headlines[0].number] if headlines else None
    features, side = [], "before"
    for block in page.blocks:
        text = block.text
        block_element = block.element.block
        distance = distances[block_element.number]
        side = "after" if distance == 0 else side
        is_short = len(text) <= _MAX_BOILERPLATE_LENGTH
        structural_features = _structural_features(
            ancestries[block.element.number],
            block_element.tag,
            has_content_cue,
            min(distance, 3),
            None if frame_distance is None else distance <= frame_distance,
            "inside" if distance == 0 else side,
            _style_signature(block_element) == core_style,
            is_short and 2 * len(text) > len(page.title) and text in page.title,
        )
        text_features = _text_features(
            min(text.count(" ").bit_length(), 7),
            round(4 * block.link_share),
            text[-1] in '.!?…。"”',
            is_short and bool(_BOILERPLATE_PHRASE.search(text.lower())),
            distance == 0,
        )
        features.append(structural_features + text_features)
    return features


def _names(element: Element | None) -> str:
    if not element or not element.attributes:
        return ""
    return " ".join(
        element.attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )


def _style_signature(element: Element) -> tuple:
    """Return the tag and class of an element and its parent, to match paragraphs across sections."""
    parent = element.parent or element
    return (
        element.tag,
        element.attributes.get("class"),
        parent.tag,
        parent.attributes.get("class"),
    )


@lru_cache(maxsize=4096)
def _cue(tag: str, names: str) -> str:
    if tag in ("html", "body"):
        return ""
    words = (tag, *_NAME_WORD.findall(_MODIFIER.sub("", names)))
    matched_cues = {_CUES.get(word.lower()) for word in words}
    return next((cue for cue in _CUE_WORDS if cue in matched_cues), "")


@lru_cache(maxsize=4096)
def _extend_ancestry(above: _Ancestry, tag: str, cue: str) -> _Ancestry:
    tags = above.tags | ({tag} & BLOCK_TAGS)
    if not cue:
        return above._replace(tags=tags)
    return _Ancestry(
        tags, above.cues | {cue}, cue, above.is_furniture or cue != _CONTENT
    )


def _ancestries(page: Page) -> list[_Ancestry]:
    """Return each element's ancestry.

    A wrapper around all headlines and most of the text keeps only a content or header cue.
    """
    chars = [0.0] * len(page.elements)
    headlines = [0] * len(page.elements)
    for block in page.blocks:
        if block.element.block.tag == "h1":
            headlines[block.element.number] += 1
        else:
            chars[block.element.number] += _unlinked_chars(block)
    for element in reversed(page.elements[1:]):
        chars[element.parent.number] += chars[element.number]
        headlines[element.parent.number] += headlines[element.number]
    ancestries = [_Ancestry()]
    for element in page.elements[1:]:
        index = element.number
        cue = _cue(element.tag, _names(element))
        wraps_page = (
            0 < headlines[index] == headlines[0] and 2 * chars[index] > chars[0]
        )
        if wraps_page and cue not in (_CONTENT, "header"):
            cue = ""
        ancestries.append(
            _extend_ancestry(ancestries[element.parent.number], element.tag, cue)
        )
    return ancestries


def _unlinked_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _densest_container(
    page: Page, blocks: list[Block], headlines: list[Element]
) -> tuple[Element, tuple | None]:
    """Return the element with the most non-link text in same-style children, and that style.

    Text near a headline is weighted more heavily.
    """
    headline_parents = {headline.parent for headline in headlines}
    weights, members = Counter(), {}
    for block in blocks:
        block_element = block.element.block
        parent = block_element.parent or block_element
        group = (parent, _style_signature(block_element))
        boost = (
            8
            if parent in headline_parents
            else 3 if parent.parent in headline_parents else 1
        )
        weights[group] += boost * _unlinked_chars(block)
        members.setdefault(group, set()).add(block_element)
    if not weights:
        return page.elements[0], None
    parent, style = group = max(weights, key=weights.get)
    is_single_container = len(members[group]) == 1 and style[0] in _CONTAINERS
    return members[group].pop() if is_single_container else parent, style


def _distances_from(core: Element, page: Page) -> list[int]:
    """Return, for each element, the levels from `core` up to their lowest common ancestor."""
    levels, ancestor = {}, core
    while ancestor:
        levels[ancestor], ancestor = len(levels), ancestor.parent
    distances = []
    for element in page.elements:
        distances.append(
            levels[element] if element in levels else distances[element.parent.number]
        )
    return distances


@lru_cache(maxsize=4096)
def _structural_features(
    ancestry: _Ancestry,
    tag: str,
    page_is_marked: bool,
    distance: int,
    in_frame: bool | None,
    side: str,
    has_core_style: bool,
    is_title: bool,
) -> tuple[str, ...]:
    region = (
        "content"
        if _CONTENT in ancestry.cues
        else "outside" if page_is_marked else "unmarked"
    )
    context = f"{region},furniture={ancestry.is_furniture}"
    return (
        "bias",
        context,
        f"furniture={ancestry.is_furniture}",
        f"tag={tag}",
        f"tag={tag},{context}",
        f"tag={tag},nearest={ancestry.nearest},{region}",
        f"tag={tag},{side},distance={distance}",
        f"nearest={ancestry.nearest}",
        f"{side},distance={distance},{context}",
        f"{side},frame={in_frame},{context}",
        f"{side},frame={in_frame}",
        f"core_style={has_core_style},{context}",
        f"article={'article' in ancestry.tags},{context}",
        f"title={is_title},heading={tag in ('h1', 'h2')}",
        *(f"ancestor={name}" for name in sorted(ancestry.tags)),
        *(f"cue={cue}" for cue in sorted(ancestry.cues)),
    )


@lru_cache(maxsize=1024)
def _text_features(
    size: int, links: int, ends_sentence: bool, is_stock: bool, in_core: bool
) -> tuple[str, ...]:
    features = (
        f"size={size}",
        f"links={links}",
        f"sentence={ends_sentence}",
        f"stock={is_stock}",
    )
    return tuple(f"{feature},core={in_core}" for feature in features)
