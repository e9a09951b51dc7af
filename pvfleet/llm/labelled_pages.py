"""Labelled pages to train the block tagger: common layouts filled with placeholder words.

Each layout lists parts of a page in order. Parts of the article are main text;
menus, headers, footers, sidebars, notices, adverts, forms and comments are not.
"""

from __future__ import annotations

import random

from pvfleet.llm.blocks import Block, blocks

MARK = "\ue000"
#: Wrappers of main text, from the outside in; {} is the content.
ARTICLES = [
    "<article>{}</article>",
    "<main><article class='post'>{}</article></main>",
    "<main>{}</main>",
    "<div id='content'><div class='entry-content'>{}</div></div>",
    "<div class='article-body'>{}</div>",
    "<section class='story'>{}</section>",
    "<div class='wrap'><div class='text'>{}</div></div>",
]
#: Wrappers of everything else.
OTHERS = {
    "menu": ["<nav><ul>{}</ul></nav>", "<ul class='menu'>{}</ul>", "<div class='navbar nav'><ul>{}</ul></div>", "<div id='breadcrumb'><ul>{}</ul></div>"],
    "text": [
        "<header>{}</header>", "<div class='header'>{}</div>", "<footer>{}</footer>", "<div id='footer'><p>{}</p></div>",
        "<aside>{}</aside>", "<aside class='sidebar'><p>{}</p></aside>", "<div class='sidebar widget'><p>{}</p></div>",
        "<div class='ad'>{}</div>", "<div class='ads advert'><p>{}</p></div>", "<div class='banner promo'>{}</div>", "<div class='sponsored'><p>{}</p></div>",
        "<div class='cookie-notice'><p>{}</p></div>", "<div role='dialog' class='consent notice'>{}</div>", "<div class='newsletter subscribe'><p>{}</p></div>",
        "<form><label>{}</label><input><button>Send</button></form>", "<form class='search'>{}</form>", "<div class='related'><p>{}</p></div>",
        "<div class='share social'>{}</div>", "<div class='copyright legal'>{}</div>", "<button>{}</button>",
        "<section class='comments'><div class='comment'><p>{}</p></div></section>", "<div id='comments'><ul><li class='comment'><p>{}</p></li></ul></div>",
    ],
}


def labelled_pages(count: int = 200, seed: int = 11) -> list[tuple[list[Block], list[bool]]]:
    """Blocks of made pages, each with its labels."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        body = [_other(rng) for _ in range(rng.randrange(1, 5))]
        inside = [f"<h1>{MARK}{_words(rng, 2, 12)}</h1>"] * (rng.random() < 0.8)
        for _ in range(rng.choice((1, 2, 4, 9))):
            inside.append(_paragraph(rng))
            if rng.random() < 0.12:
                inside.append(_other(rng))
        body.append(rng.choice(ARTICLES).format("".join(inside)))
        body += [_other(rng) for _ in range(rng.randrange(1, 5))]
        page = blocks(f"<html><head><title>x</title></head><body>{''.join(body)}</body></html>")
        labels = [MARK in b.text for b in page]
        for block in page:
            block.text = block.text.replace(MARK, "") or "."
        pages.append((page, labels))
    return pages


def _words(rng: random.Random, least: int, most: int) -> str:
    return " ".join("word" + "s" * rng.randrange(3) for _ in range(rng.randint(least, most)))


def _paragraph(rng: random.Random) -> str:
    text = MARK + _words(rng, 1, rng.choice((6, 30, 150))) + rng.choice((".", ".", ""))
    kind = rng.choice(("<p>{}</p>",) * 6 + ("<p><b>{}<br>", "<p>{}", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<pre>{}</pre>", "<div>{}</div>", "<table><tr><td>{}</td></tr></table>", "<p><a href='x'>{}</a></p>"))
    return kind.format(text)


def _other(rng: random.Random) -> str:
    if rng.random() < 0.3:
        items = "".join(f"<li><a href='x'>{_words(rng, 1, 3)}</a></li>" for _ in range(rng.randrange(2, 7)))
        return rng.choice(OTHERS["menu"]).format(items)
    return rng.choice(OTHERS["text"]).format(_words(rng, 1, rng.choice((4, 40))) + rng.choice((".", "")))
