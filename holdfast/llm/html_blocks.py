"""Parse possibly malformed HTML into leaf blocks of visible text, each with its tag path."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

# Tags with a dedicated bit in the path bitmask. Other names are hashed into shared buckets.
PATH_TAGS = (
    """article main section div p h1 h2 h3 h4 ul ol li dl table td blockquote pre figure
    nav header footer aside form label button address""".split()
)

# Keywords in a tag's name, class, id or role that indicate the element's purpose.
CUES = {
    "content": "article articlebody body content entry main post story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags toolbar",
    "header": "banner header masthead topbar",
    "footer": "colophon contentinfo copyright footer legal",
    "sidebar": "aside complementary popular recommended related share side sidebar social widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice popup",
    "advert": "ad ads advert advertisement promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comment": "comment comments discussion replies reply respond responses",
}
NAME_HASH_BUCKETS = 16
PATH_WIDTH = len(PATH_TAGS) + len(CUES) + NAME_HASH_BUCKETS

# Inline elements, void elements, and elements whose content is not rendered as text.
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q
    rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio canvas datalist iframe noscript object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
    "body": ["head"],
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (script|style|textarea|title)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\b[^>]*(?:>|\Z)|\Z))
           | (/?)([a-z][^\s/>]*+)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{30,};?")
_WORD_TO_CUE = {word: cue for cue, words in CUES.items() for word in words.split()}


def tag_bit(tag: str) -> int:
    """Return the path bit for a tag in ``PATH_TAGS``."""
    return 1 << PATH_TAGS.index(tag)


def cue_bit(cue: str) -> int:
    """Return the path bit for a cue in ``CUES``."""
    return 1 << len(PATH_TAGS) + list(CUES).index(cue)


ALL_CUES_MASK = sum(map(cue_bit, CUES))


@dataclass(slots=True, eq=False)
class Element:
    """A parsed HTML element.

    ``path`` combines its own bits with those of all its ancestors. ``cues`` holds its own cue bits
    or, if it has none, those of the nearest ancestor that does.
    """

    tag: str
    parent: Element | None = None
    path: int = 0
    cues: int = 0
    depth: int = 0
    hidden: bool = False


@dataclass(slots=True)
class Block:
    """Text between block-level tags, with HTML entities decoded and whitespace collapsed."""

    text: str
    link_share: float
    element: Element


def extract_leaf_blocks(page_html: str) -> list[Block]:
    """Return visible blocks in document order, excluding scripts, styles, comments and the title.

    An end tag closes all elements opened after its start tag. Unmatched end tags are ignored.
    """
    current, open_tags = Element(""), Counter()
    blocks = []
    text_parts = []
    link_chars = 0
    in_link = False
    tokens = _MARKUP_PATTERN.split(
        _OVERSIZED_CHARREF_PATTERN.sub("\ufffd", page_html.removeprefix("\ufeff"))
    )
    tokens += [None, "/", "html", ""]
    for text, is_end_tag, tag, attributes in zip(
        tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if text and not current.hidden:
            text_parts.append(html.unescape(text))
            link_chars += len(text_parts[-1].strip()) * in_link
        if tag is None:
            continue
        tag = tag.lower()
        bits, hidden = (0, False) if is_end_tag else _parse_start_tag(tag, attributes)
        if tag == "br":
            text_parts.append(" " * (not current.hidden))
            continue
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        if tag in _INLINE_TAGS:
            # Track inline elements only when their content is hidden.
            if is_end_tag and current.hidden and current.tag == tag:
                current = _close_element(current, tag, open_tags)
            elif (
                not is_end_tag and tag not in _VOID_TAGS and (hidden or current.hidden)
            ):
                current = _open_element(current, tag, bits, hidden, open_tags)
            continue

        if text_parts:
            if normalized_text := " ".join("".join(text_parts).split()):
                blocks.append(
                    Block(
                        normalized_text,
                        min(link_chars / len(normalized_text), 1),
                        current,
                    )
                )
            text_parts, link_chars = [], 0
        if is_end_tag:
            in_link = False
            current = _close_element(current, tag, open_tags)
        elif tag not in _VOID_TAGS and not (hidden and attributes.endswith("/")):
            while (
                current.tag == "p" and not hidden
            ) or current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                current = _close_element(current, current.tag, open_tags)
            current = _open_element(current, tag, bits, hidden, open_tags)
    return blocks


def _open_element(
    parent: Element, tag: str, bits: int, hidden: bool, open_tags: Counter
) -> Element:
    open_tags[tag] += 1
    cues = bits & ALL_CUES_MASK or parent.cues
    return Element(
        tag, parent, parent.path | bits, cues, parent.depth + 1, hidden or parent.hidden
    )


def _close_element(current: Element, tag: str, open_tags: Counter) -> Element:
    target_count = open_tags[tag] - 1
    while open_tags[tag] > target_count >= 0:
        open_tags[current.tag] -= 1
        current = current.parent
    return current


@lru_cache(maxsize=1024)
def _parse_start_tag(tag: str, attributes: str) -> tuple[int, bool]:
    """Return a start tag's path bits and whether it hides its content."""
    attr_values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Classes on <html> and <body> describe the whole page, which may be hidden until it loads.
    if tag in ("html", "body"):
        return 0, False
    bits = tag_bit(tag) if tag in PATH_TAGS else 0
    names = " ".join(
        [
            tag,
            *(
                attr_values.get(name, "")
                for name in ("class", "id", "role", "itemprop")
            ),
        ]
    )
    for word in map(str.lower, _NAME_PART_PATTERN.findall(names)):
        if word in _WORD_TO_CUE:
            bits |= cue_bit(_WORD_TO_CUE[word])
        elif not tag.startswith(word):
            bits |= 1 << PATH_WIDTH - 1 - zlib.crc32(word.encode()) % NAME_HASH_BUCKETS
    hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attr_values
        or _HIDDEN_STYLE_PATTERN.search(attr_values.get("style", ""))
    )
    return bits, bool(hidden)
