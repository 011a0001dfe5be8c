"""Draws labelled page layouts to train the block labeller on.

The pages are made up: random words in the markup that sites commonly use for articles and
for what surrounds them. Article text carries ``MARK``, which the trainer reads and removes.
"""

from __future__ import annotations

from numpy.random import Generator

MARK = ""

# Start tags that commonly hold an article.
ARTICLES = [
    "<article>", "<article>", '<article class="post">', "<main>", '<main id="content">', '<div class="content">', '<div id="content">',
    '<div class="post">', '<div class="entry-content">', '<div class="article-body">', '<section class="story">',
    '<div class="main">', '<div itemprop="articleBody" class="text">', "<div>", "<section>", "",
]

# Start tags that commonly hold what is not the article, and words that stand there.
AROUND = {
    "menu": (["<nav>", '<div class="menu">', '<div id="navigation">', '<ul class="nav">', '<div class="breadcrumbs">', '<div role="navigation">'], "home about contact news login search shop help"),
    "header": (["<header>", '<div class="header">', '<div id="header">', '<div class="masthead">', '<div class="site-header">', '<div class="topbar">'], "welcome site search login subscribe"),
    "footer": (["<footer>", '<div class="footer">', '<div id="footer">', '<div class="site-footer">', '<div class="copyright">'], "© copyright all rights reserved privacy terms ·"),
    "sidebar": (["<aside>", '<div class="sidebar">', '<div id="sidebar">', '<div class="widget">', '<div class="related">', '<section class="recommended">', '<div class="popular">'], "related popular more read latest tags archive"),
    "notice": (['<div class="cookie-notice">', '<div class="cookie-banner">', '<div id="consent">', '<div class="notice">', '<div class="alert">', '<div class="modal">', '<div class="popup">', '<div role="dialog">', "<dialog>", '<div role="alert">'], "we use cookies accept privacy policy agree settings"),
    "advert": (['<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">', '<div class="sponsored">', '<div class="promo">', '<div id="banner">', '<section class="ad">', '<p class="ad">'], "sponsored advertisement buy now sale offer free"),
    "form": (["<form>", '<form class="newsletter">', '<div class="subscribe">', '<div class="newsletter">', '<form id="search">'], "email name subscribe submit sign up your"),
    "comments": (['<section class="comments">', '<div id="comments">', '<div class="comment">', '<ol class="comment-list">', '<div class="respond">', '<section id="comments">', '<div class="replies">'], "reply says comment posted ago thanks great"),
    "share": (['<div class="share">', '<div class="social">', '<ul class="share-buttons">', '<div class="hidden" hidden>'], "share tweet follow like print"),
}
BEFORE = ["menu", "header", "notice", "advert", "form", "share", "sidebar"]
AFTER = ["footer", "sidebar", "comments", "notice", "advert", "form", "share", "menu"]
INSIDE = ["advert", "share", "form", "sidebar", "notice", "comments"]
LETTERS = "aaabcdeeeefghiiijklmnnoooprrsssttuvwyzéüñ"


def _words(random: Generator, most: int, common: str = "") -> str:
    known = common.split()
    found = []
    if random.random() < 0.15:  # tables, symbols and repeats turn up anywhere
        known = [known, ["|"], ["***", "%%%", "&&&", "###"], ["again"]][random.integers(4)]
    for _ in range(int(random.integers(1, most + 1))):
        if known and random.random() < 0.3:
            found.append(known[random.integers(len(known))])
        else:
            found.append("".join(LETTERS[n] for n in random.integers(0, len(LETTERS), random.integers(1, 10))))
    return " ".join(found)


def _end(start: str) -> str:
    return f"</{start[1:-1].split()[0]}>" if start else ""


def _around(random: Generator, kind: str) -> str:
    starts, common = AROUND[kind]
    start = starts[random.integers(len(starts))]
    shape = random.integers(5) if kind not in ("menu", "share") else random.integers(2)
    count = int(random.integers(1, 7))
    if shape == 0:
        inner = "<ul>" + "".join(f'<li><a href="/x">{_words(random, 3, common)}</a></li>' for _ in range(count)) + "</ul>"
    elif shape == 1:
        inner = "".join(f'<a href="/x">{_words(random, 3, common)}</a> ' for _ in range(count))
    elif shape == 2:
        inner = "".join(f"<p>{_words(random, 30, common)}</p>" for _ in range(count))
    elif shape == 3:
        inner = f"<h3>{_words(random, 4, common)}</h3><div>{_words(random, 30, common)}</div>"
    else:
        inner = _words(random, 25, common)
    if kind == "form":
        inner = f"<label>{_words(random, 3, common)}</label><input><button>{_words(random, 2, common)}</button>" + inner
    return start + inner + _end(start)


def _article(random: Generator) -> str:
    start = ARTICLES[random.integers(len(ARTICLES))]
    title = f"<h1>{MARK}{_words(random, 10)}</h1>"
    parts = [f"<header>{title}</header>" if random.random() < 0.15 else title] if random.random() < 0.9 else []
    for _ in range(int(random.integers(1, 16))):
        text = MARK + _words(random, int(random.choice([2, 8, 40])))
        shape = random.random()
        if shape < 0.62:
            parts.append(f"<p>{text}</p>")
        elif shape < 0.72:
            parts.append(f"<p><b>{text}<br>")  # left open, as pages often do
        elif shape < 0.78:
            parts.append(f"<h{random.integers(2, 5)}>{text}</h2>")
        elif shape < 0.84:
            parts.append(f"<ul><li>{text}</li><li>{MARK}{_words(random, 12)}</li></ul>")
        elif shape < 0.88:
            parts.append(f"<blockquote>{text}</blockquote>")
        elif shape < 0.91:
            parts.append(f'<p><a href="/x">{text}</a></p>')
        elif shape < 0.94:
            parts.append(f"<table><tr><td>{text}</td><td>{MARK}{_words(random, 3)}</td></tr></table>")
        elif shape < 0.96:
            parts.append(f"<div>{text}</div>")
        elif shape < 0.97:
            parts.append(f"<pre>{text}</pre>")
        else:
            parts.append(_around(random, INSIDE[random.integers(len(INSIDE))]))
    return start + "".join(parts) + _end(start)


def draw_page(random: Generator) -> str:
    """One page: an article with up to four other parts before and after it."""
    before = [_around(random, BEFORE[random.integers(len(BEFORE))]) for _ in range(random.integers(0, 5))]
    after = [_around(random, AFTER[random.integers(len(AFTER))]) for _ in range(random.integers(0, 5))]
    body = "".join([*before, _article(random), *after])
    if random.random() < 0.3:
        body = f'<div class="{["wrapper", "page", "container"][random.integers(3)]}">{body}</div>'
    return f"<html><head><title>{_words(random, 5)}</title></head><body>{body}</body></html>"
