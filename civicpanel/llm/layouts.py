"""Page layouts with known main text, to learn from.

Each page puts an article into a frame of menus, notices, adverts, forms and
comments. Elements of the article carry ``data-keep``, which only the labels
use. Texts are runs of letters: the classifier looks at lengths, links and
names, not at words.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator

FRAME_ABOVE = (
    "<nav><ul>{links}</ul></nav>", "<header class='site-header'><a href='/'>{short}</a><p>{short}</p></header>",
    "<div id='menu'>{links}</div>", "<div>{links}</div>", "<div class='ad'>{middle}</div>",
    "<div class='cookie-notice'><p>{middle}</p><button>ok</button></div>", "<div class='breadcrumbs'>{links}</div>",
    "<form class='search'><label>{short}</label><input name='q'></form>", "<div class='banner'><p>{middle}</p></div>",
    "<aside class='sidebar'><h3>{short}</h3><ul>{links}</ul><p>{middle}</p></aside>",
    "<div class='col-side'><h4>{short}</h4><ul>{links}</ul></div>")
FRAME_BELOW = (
    "<footer>{middle}</footer>", "<div id='footer'><p>{short}</p>{links}</div>", "<footer><p>{long}</p></footer>",
    "<div class='comments'><h3>{short}</h3><div class='comment'><b>{short}</b><p>{long}</p></div>"
    "<div class='comment'><p>{middle}</p></div></div>",
    "<section id='comments'><article class='comment'><p>{long}</p></article><form><textarea></textarea></form></section>",
    "<ol class='comment-list'><li><p>{long}</p></li><li><p>{long}</p></li></ol>",
    "<div class='related'><h4>{short}</h4><ul>{links}</ul></div>", "<aside><h3>{short}</h3><p>{long}</p></aside>",
    "<div class='newsletter'><p>{middle}</p><form><input><button>go</button></form></div>")
INSIDE = ("<div class='ad'>{middle}</div>", "<div class='share'>{links}</div>", "<aside><p>{middle}</p></aside>",
          "<div class='related-links'><ul>{links}</ul></div>", "<div class='promo'><p>{middle}</p></div>")
ARTICLES = (
    ("<article>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>"),
    ("<div class='content'>", "</div>"), ("<div id='main'><div class='post'>", "</div></div>"),
    ("<div class='entry-content'>", "</div>"), ("<section class='story-body'>", "</section>"), ("<div>", "</div>"),
    ("<table><tr><td>", "</td></tr></table>"), ("<div class='wrap'><div class='col'>", "</div></div>"))
BLOCKS = (
    "<p data-keep>{long}</p>", "<p data-keep>{long}</p>", "<p data-keep>{long} <a href='/x'>{short}</a> {middle}</p>",
    "<p data-keep>{middle}</p>", "<h2 data-keep>{short}</h2>", "<blockquote data-keep><p>{long}</p></blockquote>",
    "<ul data-keep><li>{middle}</li><li>{middle}</li><li>{short}</li></ul>", "<pre data-keep>{middle}</pre>",
    "<div data-keep>{long}<br>{long}</div>", "<p data-keep><b>{long}</b><br></p>", "<p data-keep>{short}</p>",
    "<table data-keep><tr><th>{short}</th><td>{short}</td></tr><tr><th>{short}</th><td>{middle}</td></tr></table>")
TITLES = ("<h1 data-keep>{short}</h1>", "<header data-keep><h1>{short}</h1></header>", "")


def labelled_pages(count: int, seed: int = 3) -> Iterator[str]:
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        found = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(1, 10))) for _ in range(rng.randint(low, high))]
        for at in range(rng.randint(4, 12), len(found), rng.randint(5, 14)):
            found[at] += rng.choice((".", ",", "."))
        return " ".join(found) + rng.choice((".", ".", ""))

    fills: dict[str, Callable[[], str]] = {
        "{short}": lambda: words(1, 8), "{middle}": lambda: words(3, 25), "{long}": lambda: words(15, 160),
        "{links}": lambda: "".join(rng.choice(("<li><a href='/{0}'>{0}</a></li>", "<a href='/{0}'>{0}</a> "))
                                   .format(words(1, 3)) for _ in range(rng.randint(2, 9)))}

    def filled(parts: list[str]) -> str:
        page = "".join(parts)
        for name, make in fills.items():
            while name in page:
                page = page.replace(name, make(), 1)
        return page

    for _ in range(count):
        above, below = rng.sample(FRAME_ABOVE, rng.randint(0, 4)), rng.sample(FRAME_BELOW, rng.randint(0, 3))
        blocks = rng.choices(BLOCKS, k=rng.choice((1, 2, 4, 8, 15)))
        if rng.random() < 0.4:
            blocks.insert(rng.randint(0, len(blocks)), rng.choice(INSIDE))
        start, end = rng.choice(ARTICLES)
        yield filled(["<html><body>", *above, start, rng.choice(TITLES), *blocks, end, *below, "</body></html>"])
