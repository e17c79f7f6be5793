"""Invented web pages in which the main text is marked, to learn its extraction from.

``data-main`` is ``1`` on elements of the main text and ``0`` on those beside it;
elements within take it over.
"""

from __future__ import annotations

import random

WORDS = "river stone window letter morning garden paper silver travel music evening bridge summer market story winter".split()

#: Elements that hold the main text.
SHELLS = [
    "<article data-main=1>{}</article>",
    "<main data-main=1>{}</main>",
    "<main><article data-main=1>{}</article></main>",
    "<article data-main=1><div>{}</div></article>",
    "<article data-main=1><section>{}</section></article>",
    "<div data-main=1>{}</div>",
    "<section data-main=1>{}</section>",
]
SHELL_NAMES = ["content", "article", "post", "entry", "story", "main", "body", "text", "page"]

#: Names of boxes beside the main text, as classes or ids.
BOX_NAMES = (
    "ad ads advert advertisement sponsored sponsor promo promotion banner cookie cookies consent notice notices alert popup modal "
    "newsletter subscribe signup sidebar widget menu nav navigation navbar breadcrumb breadcrumbs pagination pager related "
    "recommended share sharing social comments comment respond reply replies discussion disqus footer header masthead topbar "
    "toolbar login search copyright legal disclaimer tags"
).split()


def sentence(rng: random.Random, least: int = 6, most: int = 30) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randint(least, most))).capitalize() + "."


def paragraph(rng: random.Random) -> str:
    """One to five sentences; the last may break off."""
    text = " ".join(sentence(rng) for _ in range(rng.randint(1, 5)))
    return text if rng.random() < 0.7 else text.rstrip(".")


def links(rng: random.Random) -> str:
    return "<ul>" + "".join(f"<li><a href=/{word}>{word}</a></li>" for word in rng.choices(WORDS, k=rng.randint(3, 7))) + "</ul>"


def beside(rng: random.Random) -> str:
    """Something that is no main text."""
    name = rng.choice(BOX_NAMES)
    inner = rng.choice([sentence(rng), f"<p>{sentence(rng)}</p>", f"<p>{paragraph(rng)}</p>", f"<h3>{name}</h3><p>{paragraph(rng)}</p>", links(rng)])
    tag, mark = rng.choice(["div", "div", "section", "aside"]), rng.choice(["class", "id"])
    return rng.choice(
        [
            f"<{tag} {mark}={name} data-main=0>{inner}</{tag}>",
            f'<div class="{name}-{rng.choice(["box", "list", "area", "wrap"])}" data-main=0><div class="item">{inner}</div></div>',
            f"<nav data-main=0>{links(rng)}</nav>",
            f"<aside data-main=0><h2>{sentence(rng, 1, 4)}</h2><p>{paragraph(rng)}</p></aside>",
            f"<form data-main=0><p>{sentence(rng)}</p><label>{rng.choice(WORDS)}</label><input><button>Send</button></form>",
        ]
    )


def main_text(rng: random.Random, title_boxes: tuple[str, ...] = ("<header>{}</header>",)) -> list[str]:
    """The blocks of a text, beginning with its title, which may be in one of ``title_boxes``."""
    kinds = [
        lambda: f"<p>{paragraph(rng)}</p>",
        lambda: f"<p>{paragraph(rng)}</p>",
        lambda: f"<p>{sentence(rng, 1, 5)}</p>",
        lambda: f"<p>{sentence(rng)} <a href=/x>{sentence(rng, 2, 5)}</a> {sentence(rng)}</p>",
        lambda: f"<h2>{sentence(rng, 2, 6)}</h2>",
        lambda: f"<p>{sentence(rng, 1, 5).rstrip('.')}</p>",
        lambda: "<ul>" + "".join(f"<li>{sentence(rng, 2, 12)}</li>" for _ in range(3)) + "</ul>",
        lambda: "<ol>" + "".join(f"<li>{sentence(rng, 1, 12).rstrip('.')}</li>" for _ in range(3)) + "</ol>",
        lambda: "<ul>" + "".join(f"<li>{sentence(rng, 1, 12).rstrip('.')}</li>" for _ in range(3)) + "</ul>",
        lambda: f"<blockquote><p>{paragraph(rng)}</p></blockquote>",
        lambda: f"<pre>{sentence(rng)}</pre>",
        lambda: f"<figure><figcaption>{sentence(rng, 3, 8)}</figcaption></figure>",
        lambda: f"<table><tr><td>{sentence(rng, 1, 3)}</td><td>{sentence(rng, 1, 3)}</td></tr></table>",
    ]
    title = f"<h1>{rng.choice([sentence(rng, 2, 12), sentence(rng, 1, 12).rstrip('.')])}</h1>"
    return [rng.choice(["{}", "{}", *title_boxes]).format(title), *(rng.choice(kinds)() for _ in range(rng.randint(0, 9)))]


def labelled_pages(count: int = 400, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        blocks = main_text(rng)
        for _ in range(rng.choice([0, 0, 1, 2])):
            blocks.insert(rng.randint(1, len(blocks)), beside(rng))
        shell = rng.choice(SHELLS)
        if rng.random() < 0.5 or "<div data" in shell or "<section data" in shell:
            shell = shell.replace("data-main=1", f'{rng.choice(["class", "id"])}="{rng.choice(SHELL_NAMES)}" data-main=1', 1)
        top = f"<header data-main=0><h1>{sentence(rng, 1, 4)}</h1><p>{sentence(rng, 2, 8)}</p>{rng.choice(['', links(rng)])}</header>"
        end = f"<footer data-main=0>{rng.choice(['{}', '<p>{}</p>']).format(paragraph(rng))}</footer>"
        before = [x for x in (top, f"<nav data-main=0>{links(rng)}</nav>", beside(rng), beside(rng)) if rng.random() < 0.5]
        after = [x for x in (beside(rng), beside(rng), end) if rng.random() < 0.6]
        pages.append(f"<html><body>{''.join(before)}{shell.format(''.join(blocks))}{''.join(after)}</body></html>")
    for _ in range(count // 10):
        pages.append(f"<body data-main=1>{rng.choice([''.join(main_text(rng, ())), paragraph(rng), '<br>'.join(map(sentence, [rng] * 3))])}</body>")
    return pages
