"""Small labelled pages to train text extraction on.

``data-main`` marks an element that belongs to the article, ``data-other`` one
that does not though it lies inside.  ``{p}`` stands for a paragraph, ``{s}`` for
a few words and ``{a}`` for a link; a class such as ``menu|nav|tabs`` takes one of
the names.  Headlines vary in level, and paragraphs in length.
"""

from __future__ import annotations

import random
import re

LAYOUTS = (
    """<nav><ul><li>{a}</li><li>{a}</li><li>{a}</li></ul></nav><div class="ad|advert|banner|sponsor">{p}</div>
    <article data-main><h1>{s}</h1><p>{p}</p><p>{p}</p><p>{s}</p></article><footer>{s} {a}</footer>""",
    """<header class="site-header|masthead|top"><div>{s}</div><div class="menu|nav|tabs">{a} {a} {a}</div></header>
    <main><div class="content|post|entry|story" data-main><h1>{s}</h1><p>{p}</p><h2>{s}</h2><p>{p}</p><ul><li>{s}</li>
    <li>{p}</li></ul></div><aside class="sidebar|related|widget"><h3>{s}</h3><p>{p}</p><ul><li>{a}</li><li>{a}</li></ul>
    </aside></main><footer><p>{s}</p><p>{a}</p></footer>""",
    """<div id="cookie-notice|consent|notice"><p>{p}</p><button>{s}</button></div><div id="header|top"><h2>{s}</h2></div>
    <div id="main|page|wrap"><div data-main class="article|text|body"><h1>{s}</h1><p>{p}</p><blockquote><p>{p}</p></blockquote>
    <p>{p}</p><div data-other class="ad|promo|sponsored"><p>{p}</p></div><p>{p}</p></div>
    <div id="comments|replies|discussion"><h3>{s}</h3><div class="comment|reply"><p>{p}</p></div>
    <div class="comment|reply"><p>{p}</p></div></div></div><div id="footer|bottom">{s} {a} {a}</div>""",
    """<div class="navbar|menu">{a} {a}</div><article data-main><header data-other class="byline|meta"><p>{s}</p></header>
    <h1>{s}</h1><p>{p}</p><table><tr><td>{s}</td><td>{s}</td></tr></table><p>{p} {a} {p}</p>
    <section class="comments|responses" data-other><p>{p}</p><p>{p}</p></section></article>
    <form><p>{s}</p><label>{s}</label></form><footer>{s}</footer>""",
    """<div><div>{a} {a} {a} {a}</div><div data-main><h1>{s}</h1><div>{p}</div><div>{p}</div><div>{p}</div></div>
    <div class="newsletter|subscribe|signup"><p>{p}</p></div><div>{a} {a} {a}</div><div class="copyright|legal">{s}</div></div>""",
    """<div class="top|nav"><a href="/">{s}</a> {a}</div><div class="post|content|article" data-main><h1>{s}</h1><p>{p}</p><p>{p}</p></div>
    <div class="comments|replies"><p>{p}</p><p>{s}</p></div>""",
    """<section role="banner"><p>{s}</p></section><section role="main"><div data-main><h1>{s}</h1><p>{p}</p><pre>{p}</pre>
    <p>{p}</p><p>{s}</p></div><div class="share|social|tags" data-other>{a} {a}</div></section>
    <section role="complementary"><p>{p}</p></section><section class="popup|modal|alert"><p>{p}</p></section>""",
)


def labelled_pages(copies: int = 12, seed: int = 3) -> list[str]:
    """Pages from every layout, with random words, lengths and class names."""
    rng = random.Random(seed)

    def words(least: int, most: int) -> str:
        found = ["".join(rng.choices("abdegilmnorstu", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most))]
        return " ".join(w + ("," if rng.random() < 0.08 else "") for w in found).capitalize()

    fill = {"{p}": lambda: words(6, rng.choice([15, 40, 90])) + ".", "{s}": lambda: words(1, 9), "{a}": lambda: f'<a href="/">{words(1, 3)}</a>'}
    pages = []
    for layout in LAYOUTS * copies:
        named = re.sub(r'"([\w-]+(?:\|[\w-]+)+)"', lambda m: f'"{rng.choice(m[1].split("|"))}"', layout)
        named = re.sub(r"(</?)h1", rf"\1{rng.choice(['h1', 'h1', 'h2', 'h3'])}", named)
        pages.append("<body>" + re.sub(r"\{[psa]\}", lambda m: fill[m[0]](), named) + "</body>")
    return pages
