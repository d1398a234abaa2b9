"""The text blocks of an HTML page, in page order, each with its place in the page.

A block is the text between two tags that start a new line.  References such as
``&amp;`` are decoded and white space becomes one space.  Comments, scripts, styles
and the page's title are no text.  Unclosed and misplaced tags are put up with:
a tag closes what it can't lie in, and an end tag without a start is skipped.
"""

from __future__ import annotations

import functools
import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

#: Tags that don't begin a new line.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Tags without content.
VOID_TAGS = frozenset("area base col embed hr input link meta param source track".split())
#: The open tags that end when another begins; a paragraph ends with any.
CLOSED_BY = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr"), "option": ("option",),
}

_MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)
      | <(?P<hidden>script|style|title|textarea|iframe|xmp|noembed|noframes)(?![\w-])[^>]*+> (?:.*?</(?P=hidden)[^>]*+>|.*)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >
      | <[!?/][^>]*+>""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HREF = re.compile(r"(?:^|\s)href\s*=", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    #: Hashed tags and names (classes, ids and roles, word by word) of the elements around it.
    path: tuple[int, ...]
    #: The share of its characters inside links.
    linked: float


def hashed(name: str) -> int:
    """The number of a name, or of a tag with ``<`` before it, in a block's path."""
    return zlib.crc32(name.encode())


@functools.lru_cache(maxsize=100_000)
def _element(tag: str, attributes: str) -> tuple[int, ...]:
    words = {word.lower() for names in _NAMES.findall(attributes) for word in _NAME_WORDS.findall("".join(names))}
    return (hashed(f"<{tag}"), *sorted(hashed(word) for word in words))


def blocks(page: str | None) -> list[Block]:
    """All blocks of a page.

    >>> [b.text for b in blocks("<ul><li>a &lt;<li>b<br>c</ul>d <b>e</b><script>f</script>")]
    ['a <', 'b c', 'd e']
    """
    found: list[Block] = []
    # An element's features with those of the elements around it, each once.
    stack: list[tuple[str, tuple[int, ...]]] = [("", ())]
    is_open: Counter[str] = Counter()
    parts: list[str] = []
    linked, in_link = 0, False

    def close() -> None:
        is_open[stack.pop()[0]] -= 1

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            tag, path = stack[-1]
            found.append(Block(text, (*path, hashed(f"in <{tag}")), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(html.unescape(text) if "&" in text else text)
        linked += in_link and len(parts[-1].strip())

    # The added end closes a tag that is cut off, so that no tag is looked for to the end in vain.
    page, at = f"{page or ''}>", 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > at:
            add(page[at : markup.start()])
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in INLINE_TAGS:
            if tag == "a":
                in_link = not markup["end"] and bool(_HREF.search(markup["attributes"]))
            elif tag == "br":
                parts.append(" ")
        elif tag:
            flush()
            if markup["end"]:
                while is_open[tag]:
                    ended = stack[-1][0] == tag
                    close()
                    if ended:
                        break
            else:
                if stack[-1][0] == "p":
                    close()
                while stack[-1][0] in CLOSED_BY.get(tag, ()):
                    close()
                if tag not in VOID_TAGS:
                    around = stack[-1][1]
                    new = [f for f in _element(tag, markup["attributes"]) if f not in around]
                    stack.append((tag, (*around, *new) if new else around))
                    is_open[tag] += 1
    add(page[at:-1])
    flush()
    return found
