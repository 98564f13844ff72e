"""Labelled pages from which the extraction model learns.

The pages are made up: common layouts of articles, menus, notices and comments are put together
at random around invented words.  Every part says whether it belongs to the main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

# Elements that hold the main text, from explicit to bare.
HOLDERS = [
    "<article>", "<article>", "<article>", '<article class="post">', "<main>", '<main id="content"><article>', '<div class="content">',
    '<div id="content"><div class="post-body">', '<div class="entry-content">', '<section class="article-text">',
    '<div id="main"><div class="story">', '<div class="article-body">', '<table><tr><td class="text">', "<div>",
]
# Parts of the main text: S is a sentence, P a paragraph, W a word.
MAIN = [
    "<p>P</p>", "<p>P</p>", "<p>P</p>", "<p>P</p>", "<p>S</p>", "<p>S", "<p>W.</p>", "<p>W</p>", "<p><b>S<br><p>P</p>",
    "<h2>S</h2><p>P</p>", "<h3>W W</h3><p>P</p>", "<ul><li>S</li><li>S</li></ul>", "<ol><li>W W<li>W W W</ol>",
    "<blockquote><p>P</p></blockquote>", "<pre>W = W\nW</pre>", "<div>P</div>", "<p>S <a href='/W'>W W</a> S</p>",
    "<figure><img src=W.png><figcaption>S</figcaption></figure>", "<table><tr><th>W<th>W<tr><td>W<td>W</table>",
]
TITLES = ["<h1>W W W W</h1>", "<h1>S</h1>", "<h1>S</h1>", "<header><h1>W W W</h1></header>", '<h1 class="title">S</h1>', ""]
# Parts that are no main text, by where they stand.
ABOVE = [
    "<nav><ul><li><a href='/W'>W</a></li><li><a href='/W'>W</a></li><li><a href='/W'>W W</a></li></ul></nav>",
    "<nav><a href='/W'>W</a> <a href='/W'>W</a></nav>", "<header><a href='/'>W W</a><p>S</p></header>", "<header><h2>W W</h2></header>",
    '<div class="header"><div class="logo">W W</div></div>', '<div id="menu"><a href="/W">W</a> | <a href="/W">W</a></div>',
    '<ul class="menu"><li><a href="/W">W</a><li><a href="/W">W</a></ul>', '<div class="breadcrumb"><a href="/W">W</a> &gt; W</div>',
    '<div class="ad">S</div>', '<div class="ad">S</div>', '<div class="advert">P</div>', '<div class="banner">S</div>',
    '<div class="cookie-notice"><p>S S</p><button>W</button></div>', '<div id="cookie-consent">P</div>', '<div class="notice">S</div>',
    '<div role="alert" class="alert">S</div>', '<div class="popup modal">S</div>', '<form action="/search"><label>W</label><input name=q></form>',
]
WITHIN = [
    '<div class="ad">S</div>', '<div class="advertisement">S</div>', '<div class="sponsored">P</div>', "<aside><p>P</p></aside>",
    '<div class="share social"><a href="#">W</a> <a href="#">W</a></div>', '<form class="newsletter"><p>S</p><input type=email></form>',
    '<div class="related"><h3>W W</h3><ul><li><a href="/W">S</a><li><a href="/W">S</a></ul></div>', "<nav><a href='#W'>W W</a></nav>",
    '<div class="promo">S</div>', '<section class="comments"><p>P</p><p>S</p></section>',
]
BELOW = [
    '<section id="comments"><h2>W W</h2><div class="comment"><p>P</p></div><div class="comment"><p>S</p></div></section>',
    '<div class="comments"><ul><li>P<li>P</ul></div>', '<ol class="comment-list"><li class="comment"><p>P</p></li></ol>',
    '<div class="comment-section"><article class="comment"><p>P</p></article></div>', '<div id="disqus"><p>P</p></div>',
    "<aside><h3>W W</h3><p>P</p></aside>", "<aside><ul><li><a href='/W'>S</a></ul></aside>", '<div class="sidebar"><h3>W</h3><p>P</p></div>',
    '<div id="sidebar"><ul><li><a href="/W">S</a><li><a href="/W">W W</a></ul></div>', '<div class="widget"><p>S</p></div>',
    '<form action="/subscribe"><p>S</p><label>W W</label><button>W</button></form>', '<div class="newsletter signup"><p>P</p></div>',
    '<div class="related-posts"><a href="/W">S</a> <a href="/W">S</a></div>', '<div class="ad">S</div>', '<div class="ads">P</div>',
]
LAST = [
    "<footer>&copy; W.example &middot; S</footer>", "<footer>&copy; W.example &middot; S\nS</footer>", "<footer><p>P</p></footer>",
    '<div id="footer"><a href="/W">W</a> <a href="/W">W</a> &copy; 2020 W</div>', '<div class="footer"><p>S</p></div>', "",
]
_HOLE = re.compile(r"\b[WSP]\b")


def labelled_pages(count: int = 400, seed: int = 0) -> Iterator[list[tuple[bool, str]]]:
    """Pages as lists of (is main text, markup); joined, the markup is the whole page."""
    rng = np.random.default_rng(seed)
    letters = np.array(list("aaeeiiounrstlmdchgé"))

    def word() -> str:
        return "".join(rng.choice(letters, rng.integers(2, 9)))

    def sentence(most: int) -> str:
        return " ".join(word() for _ in range(rng.integers(2, most))).capitalize() + "."

    def fill(match: re.Match) -> str:
        if match[0] == "W":
            return word()
        return sentence(14) if match[0] == "S" else " ".join(sentence(20) for _ in range(rng.integers(1, 6)))

    def pick(parts: list[str], least: int, most: int) -> list[str]:
        return [parts[k] for k in rng.integers(0, len(parts), rng.integers(least, most + 1))]

    for _ in range(count):
        holder = HOLDERS[rng.integers(len(HOLDERS))]
        inside = [(True, part) for part in pick(TITLES, 1, 1) + pick(MAIN, 1, 9)]
        for part in pick(WITHIN, 0, 2):
            inside.insert(int(rng.integers(1, len(inside) + 1)), (False, part))
        ends = "".join(f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", holder)))
        page = [(False, "<html><head><title>x</title></head><body>"), *((False, part) for part in pick(ABOVE, 0, 4)), (False, holder)]
        page += [*inside, (False, ends), *((False, part) for part in pick(BELOW, 0, 3) + pick(LAST, 1, 1))]
        yield [(main, _HOLE.sub(fill, part)) for main, part in page]
