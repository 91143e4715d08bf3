"""Labelled pages to learn from: invented pages in common layouts.

Every page is put together at random from parts that sites usually have. The
words mean nothing. An element with ``data-content`` tells whether it and all that
it holds belong to the article (1) or not (0).
"""

from __future__ import annotations

import random

SYLLABLES = "ka lo mi ter un ver sa den pro lu est an gri to ra".split()
ARTICLES = ["<article{}>", "<main{}>", '<div class="content"{}>', '<div class="post-body"{}>', '<div id="main-content"{}>',
            '<section class="article-text"{}>', '<div class="entry-content"{}>', '<article class="story"{}>']
# Some sites name their article in ways that tell nothing, or not at all.
MARK = ' data-content="1"'
PLAIN = ["<div{}>", '<div class="{name}"{}>', '<div id="{name}"{}>', '<section class="{name}"{}>', '<div class="text"{}>',
         '<table class="{name}"{}>']
AROUND = ['<body><form action="/page"><div>', "<body>", '<body><div class="wrapper">', '<body><div id="page"><div class="container">', '<body class="home">']


def labelled_pages(count: int = 600, seed: int = 17) -> list[str]:
    rng = random.Random(seed)

    def words(least: int, most: int) -> str:
        found = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
        return " ".join(found).capitalize() + rng.choice([".", ".", "", "!"])

    def links(least: int, most: int) -> str:
        items = "".join(f'<li><a href="/{k}">{words(1, 4)}</a></li>' for k in range(rng.randint(least, most)))
        return f"<ul>{items}</ul>"

    def outside(where: str) -> str:
        """A part that doesn't belong to the article."""
        text = words(3, 40)
        top = [f"<nav>{links(3, 9)}</nav>", f"<header><h2>{words(1, 4)}</h2>{links(2, 6)}</header>",
               f'<div class="menu">{links(3, 9)}</div>', f'<div class="cookie-notice"><p>{text}</p></div>',
               f'<div class="header"><p>{words(1, 6)}</p></div>', f'<div class="notice banner">{text}</div>',
               form()]
        middle = [f'<div class="{rng.choice(["ad", "ads", "advert", "advertisement", "sponsored", "promo"])}">{text}</div>',
                  f'<aside>{rng.choice([links(2, 6), f"<p>{text}</p>"])}</aside>',
                  f'<div class="sidebar"><h3>{words(1, 4)}</h3>{links(2, 7)}</div>',
                  f'<div class="{rng.choice(["share", "social", "related", "newsletter", "subscribe"])}"><p>{text}</p></div>']
        row = rng.choice(['<div class="comment">{}</div>', '<li class="comment">{}</li>', "<li>{}</li>", '<article class="comment">{}</article>',
                          '<div class="reply">{}</div>', '<div class="{name}">{}</div>'])
        row = row.replace("{name}", name())
        said = ["<p>{}</p>", f"<cite>{words(1, 2)}</cite><p>{{}}</p>", f'<a href="/u">{words(1, 1)}</a> <div>{{}}</div>', "{}"]
        said = rng.choice(said)
        comments = "".join(row.format(said.format(words(3, 60))) for _ in range(rng.randint(2, 6)))
        bottom = [f"<footer>&copy; {text}</footer>", f'<div class="footer"><p>{text}</p>{links(1, 4)}</div>',
                  f'<section id="comments"><h3>{words(1, 2)}</h3>{comments}</section>',
                  f'<div class="{rng.choice(["comments", "responses", "discussion", "replies", "comment-area"])}">{comments}</div>',
                  f'<{rng.choice(["ol", "ul"])} class="{rng.choice(["comments", "comment-list", "commentlist"])}">{comments}</ul>', f"<footer><p>{text}</p>{links(0, 4)}</footer>"]
        return rng.choice({"top": top + middle[:1] + [bar(), bar()], "middle": middle, "bottom": bottom + middle}[where])

    def name() -> str:
        return "".join(rng.choices(SYLLABLES, k=2))

    def form() -> str:
        ask = rng.choice([f"<label>{words(1, 3)}</label>", f"<p>{words(2, 12)}</p>", words(2, 8), f"<h3>{words(1, 5)}</h3>"])
        return f'<form action="/s">{ask}<input name="q">{rng.choice(["<button>", "<button type=submit>"])}{words(1, 1)}</button></form>'

    def bar() -> str:
        """Links side by side: a menu, share buttons or tags."""
        items = [f'<a href="/{k}">{words(1, 2)}</a>' for k in range(rng.randint(2, 7))]
        kind = rng.choice(["share", "tags", "menu", "breadcrumb", "social", name(), name()])
        return rng.choice([f'<div class="{kind}">{" ".join(items)}</div>', f'<ul class="{kind}"><li>{"</li><li>".join(items)}</li></ul>',
                           f"<p>{' | '.join(items)}</p>", f'<table><tr><td>{" ".join(items)}</td></tr></table>'])

    def marked(part: str) -> str:
        tag, rest = part[1:].split(">", 1)
        return f'<{tag} data-content="0">{rest}'

    def block() -> str:
        text = words(1, 120)
        return rng.choice([f"<p>{text}</p>"] * 8 + [
            f"<p>{text} <a href='/x'>{words(1, 3)}</a> {words(2, 30)}</p>", f"<h2>{words(1, 8)}</h2>", f"<h3>{words(1, 8)}</h3>",
            f"<blockquote><p>{text}</p></blockquote>", f"<ul><li>{words(2, 20)}</li><li>{words(2, 20)}</li></ul>",
            f"<pre>{text}</pre>", f"<div>{text}</div>", f"<p><b>{text}<br>", f"<ol><li>{words(2, 20)}</li></ol>",
            f"<figure><figcaption>{words(2, 12)}</figcaption></figure>", f"<section><p>{text}</p><p>{words(3, 60)}</p></section>",
            f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>"])

    pages = []
    for _ in range(count):
        title = f"<h1>{words(1, 30)}</h1>"
        blocks = [(rng.choice([title, title, f"<header>{title}</header>"]), 1)]
        for _ in range(rng.randint(0, 12)):
            blocks.append((block(), 1) if rng.random() < 0.93 else (rng.choice([outside("middle"), form(), bar()]), 0))
        inside = "".join(part if label else marked(part) for part, label in blocks)
        around = rng.choice(AROUND)
        if rng.random() < 0.12:  # the article has no element of its own
            article, around = inside, around[:-1] + MARK + ">"
        else:
            opening = rng.choice(rng.choice([ARTICLES, ARTICLES, PLAIN])).replace("{name}", name())
            article = f'{opening.format(MARK)}{inside}</{opening[1:].split()[0].split("{")[0]}>'
        parts = [*(marked(outside("top")) for _ in range(rng.randint(1, 3))),
                 *(marked(outside("middle")) for _ in range(rng.randint(0, 2))), article,
                 *(marked(outside("bottom")) for _ in range(rng.randint(0, 3)))]
        pages.append(f"<html><head><title>{words(1, 8)}</title></head>{around}{''.join(parts)}</body></html>")
    return pages
