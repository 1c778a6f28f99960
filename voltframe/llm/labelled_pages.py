"""Labelled pages for learning: layouts of articles with what sites put around and into them.

The words are random, so that only structure and the shape of the text can be learned.
"""

from __future__ import annotations

import random

#: Attribute that marks elements of the article; it is no input of any feature.
LABEL = "data-main"

#: Wrappers of an article.
BODIES = (
    "<article>{}</article>",
    "<main><article class='post'>{}</article></main>",
    "<main id='main'>{}</main>",
    "<div class='content'>{}</div>",
    "<div id='content'><div class='entry-content'>{}</div></div>",
    "<section class='story body text'>{}</section>",
    "<div class='wrapper'><div class='article-body'>{}</div></div>",
    "<table><tr><td>{}</td></tr></table>",
    "<div>{}</div>",
    "{}",
)
#: Blocks that stand outside an article or within it and never belong to it. W is a few words, S a sentence.
AROUND = (
    "<nav><ul><li><a href='/'>W</a></li><li><a href='/'>W</a></li><li><a href='/'>W</a></li></ul></nav>",
    "<div class='menu'><a href='/'>W</a> <a href='/'>W</a></div>",
    "<ul class='nav navbar'><li><a href='/'>W</a><li><a href='/'>W</a></ul>",
    "<ol class='breadcrumb breadcrumbs'><li><a href='/'>W</a></li><li>W</li></ol>",
    "<header><h1>W</h1><p>S</p></header>",
    "<header class='site-header'><a href='/'>W</a></header>",
    "<div id='header'><h2>W</h2>S</div>",
    "<footer>&copy; W &middot; S</footer>",
    "<footer><p>S</p><p>S S</p><a href='/'>W</a></footer>",
    "<div class='footer copyright'><p>&copy; S</p></div>",
    "<aside><h3>W</h3><p>S S</p></aside>",
    "<aside class='sidebar widget'><ul><li><a href='/'>W</a></li><li>W</li></ul></aside>",
    "<div id='sidebar' class='side rail'><h3>W</h3><p>S S S</p></div>",
    "<div class='ad'>S</div>",
    "<div class='ad'>S S S</div>",
    "<div class='ads advert advertisement'><p>S S</p></div>",
    "<div class='banner sponsor sponsored promo promotion'>S</div>",
    "<div class='cookie consent'><p>S S</p><button>W</button></div>",
    "<div id='cookie-notice' class='notice gdpr privacy'>S S</div>",
    "<div class='alert message popup modal overlay' role='dialog'><p>S</p></div>",
    "<form action='/'><label>W</label><input name='q'><button>W</button><p>S</p></form>",
    "<form class='newsletter subscribe signup'><p>S</p><select><option>W<option>W</select></form>",
    "<div class='search login'><p>W</p></div>",
    "<div class='share social buttons'><a href='/'>W</a><a href='/'>W</a></div>",
    "<div class='related recommended more'><h3>W</h3><ul><li><a href='/'>S</a></li><li><a href='/'>S</a></li></ul></div>",
    "<section id='comments'><h2>W</h2><div class='comment'><p>S S</p></div><div class='comment'><p>S S S</p></div></section>",
    "<ol class='comments commentlist'><li class='comment'><p>S S</p><li class='comment reply'>S</ol>",
    "<div class='discussion responses disqus'><p>S S S</p><p>S S</p></div>",
    "<div class='comment'><p>S S</p></div>",
    "<div class='comment'><p>S</p></div><div class='comment'><p>S S</p></div>",
    "<div class='comments'><p>S S S</p></div>",
    "<section class='comments'><h3>W</h3><article><p>S S</p></article></section>",
    "<div class='sidebar'><p>S S</p></div>",
    "<div class='notice'><p>S</p></div>",
    "<div class='advert'>S</div>",
    "<div class='tags meta byline'><a href='/'>W</a> W</div>",
)
#: Blocks of an article.
WITHIN = (
    "<p M>S S S</p>",
    "<p M>S S S S S S</p>",
    "<p M>S",
    "<p M>W</p>",
    "<p M><b>S S<br></b></p>",
    "<p M>S <a href='/'>W</a> S</p>",
    "<h2 M>W</h2>",
    "<ul><li M>W</li><li M>S</li></ul>",
    "<ol><li M>S<li M>S S</ol>",
    "<blockquote><p M>S S</p></blockquote>",
    "<div M>S S S</div>",
    "<pre M>W W</pre>",
    "<table><tr><td M>W</td><td M>W</td></tr></table>",
    "<figure><figcaption M>S</figcaption></figure>",
)


def labelled_pages(count: int = 900, seed: int = 4) -> list[str]:
    """Pages in which ``data-main`` marks the elements of the article."""
    draw = random.Random(seed)

    def word() -> str:
        return "".join(draw.choices("aeiounrstlmdéüñ", k=draw.randint(2, 9)))

    def filled(part: str) -> str:
        out = []
        for piece in part.split(" M>"):
            for mark, least, most, end in (("S", 4, 28, "."), ("W", 1, 4, "")):
                bits = piece.split(mark)
                words = [" ".join(word() for _ in range(draw.randint(least, most))).capitalize() + end for _ in bits[1:]]
                piece = bits[0] + "".join(w + b for w, b in zip(words, bits[1:]))
            out.append(piece)
        return f" {LABEL}>".join(out)

    pages = []
    for _ in range(count):
        inner = [draw.choice(("<h1 M>W</h1>", "<h1 M>S</h1>", ""))]
        inner += draw.choices(WITHIN, weights=[6, 6, 2, 2, 2, 2, 2, 1, 1, 1, 1, 1, 1, 1], k=draw.randint(1, 9))
        for _ in range(draw.choice((0, 0, 1, 2, 3))):
            inner.insert(draw.randint(1, len(inner)), draw.choice(AROUND))
        parts = draw.choices(AROUND, k=draw.randint(0, 4)), draw.choices(AROUND, k=draw.randint(0, 4))
        body = draw.choice(BODIES).format("".join(map(filled, inner)))
        around = ["".join(map(filled, p)) for p in parts]
        pages.append(f"<html><head><title>{filled('W')}</title></head><body>{around[0]}{body}{around[1]}</body></html>")
    return pages
