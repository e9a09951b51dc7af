"""Text blocks of an HTML page, each with the tags it stands in."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[a-z]+")

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN = set("script style noscript template svg iframe object head title textarea select".split())
#: Of these, the ones whose content is no markup; without a closing tag they reach to the end of the page.
RAW = set("script style iframe title textarea".split())
#: Opening one of these ends an open paragraph or an item of the same list.
ENDS_PARAGRAPH = set("p div ul ol li h1 h2 h3 h4 h5 h6 article section aside nav header footer main table form pre blockquote".split())


@dataclass
class Block:
    """One run of text without a block boundary inside."""

    tag: str
    ancestors: tuple[str, ...]
    text: str
    linked: int
    raw: int


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order, with references decoded and white space made single.

    Ancestors are tag names, and words of their classes, ids and roles with a
    leading dot. Unclosed and stray tags are tolerated: a closing tag closes
    everything opened inside it, and one that closes nothing is ignored. Of a
    hidden element that is never closed, only the tag is skipped, unless its
    content is no markup.
    """
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, last, links = 0, 0, 0
    unclosed: set[str] = set()

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                own = next((t for t, _ in reversed(stack) if t not in INLINE), "")
                marks = tuple(dict.fromkeys(m for _, marks in stack for m in marks))
                found.append(Block(own, marks, text, linked, sum(map(len, parts))))
            parts.clear()
        linked = 0

    at = 0
    while match := TOKEN.search(html, at):
        start, at = match.span()
        if start > last:
            parts.append(html[last:start])
            linked += (start - last) * bool(links)
        last = at
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag not in INLINE:
            flush()
        if match[1]:
            if any(t == tag for t, _ in stack):
                while True:
                    closed, _ = stack.pop()
                    links -= closed == "a"
                    if closed == tag:
                        break
        elif tag in unclosed:
            continue
        elif tag in HIDDEN:
            # Skipped as a whole, whatever it holds.
            end = re.compile(rf"</{re.escape(tag)}\s*>" + ("|<body[\\s>]" if tag == "head" else ""), re.I).search(html, at)
            if tag == "head" and end and end[0][1] != "/":
                at = last = end.start()
            elif end:
                at = last = end.end()
            elif tag in RAW:
                at = last = len(html)
            else:
                # What a head may hold is hidden or empty by itself, so its text begins where the head ends.
                unclosed.add(tag)
        elif tag not in VOID:
            while tag in ENDS_PARAGRAPH:
                # What ends are open paragraphs and items, with the inline elements in them; a link around blocks stays.
                depth = len(stack)
                while depth and stack[depth - 1][0] in INLINE:
                    depth -= 1
                if not depth or stack[depth - 1][0] != "p" and not tag == stack[depth - 1][0] == "li":
                    break
                links -= sum(t == "a" for t, _ in stack[depth - 1 :])
                del stack[depth - 1 :]
            names = " ".join(filter(None, (x for m in NAMES.findall(match[3]) for x in m))) if match[3] else ""
            stack.append((tag, (tag, *("." + w for w in WORD.findall(names.lower())))))
            links += tag == "a"
    if last < len(html):
        parts.append(html[last:])
    flush()
    return found
