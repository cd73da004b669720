"""Main text extraction: the cut against all cuts, and pages of several layouts, written for the tests."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from kiln.llm import main_text

FIRST = "The harbour was rebuilt after the storm, and ships have used it since the spring of that year."
SECOND = "Most of the stone came from the quarry behind the town, where forty people worked for two winters."
ARTICLE = f"<h1>The harbour</h1><p>{FIRST}</p><p>Not all.</p><p>{SECOND}</p>"
WANTED = f"The harbour\n\n{FIRST}\n\nNot all.\n\n{SECOND}"
REMARK = "<p>I have been to this harbour myself, and it is a lovely place to spend an afternoon with friends.</p>"
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li><li><a href='/about'>About us</a></li></ul>"

LAYOUTS = {
    "plain elements": f"<body><header><p>The Daily Town</p>{MENU}</header><main>{ARTICLE}</main><footer>&copy; Daily Town</footer></body>",
    "named divisions": f"<body class='has-sidebar'><div id=top-nav>{MENU}</div><div class='post-content'>{ARTICLE}</div>"
                       f"<div class='sidebar'>{REMARK}</div><div id='footer'>All rights reserved by the Daily Town and its owners.</div></body>",
    "layout named after its sidebar": f"<div class='sidebar layout'><article>{ARTICLE}</article><aside>{REMARK}</aside></div>",
    "comments inside the article": f"<article>{ARTICLE}<section id='comments'><h2>2 comments</h2><article class='c'>{REMARK}</article>"
                                   f"<article>{REMARK}</article><form><label>Name</label><textarea>Say something</textarea></form></section></article>",
    "adverts and notices between paragraphs": f"<article>{ARTICLE.replace('<p>Not all.', f'<div class=ad>{REMARK}</div><p>Not all.')}</article>"
                                              f"<div class='cookie-notice'>{REMARK}</div>",
    "own header": f"<article><header>{ARTICLE[:20]}</header>{ARTICLE[20:]}</article><dialog open>{REMARK}</dialog>",
    "open ends": f"<article>{ARTICLE.replace('</p>', '')}</article><nav>{MENU.replace('</li>', '')}",
    "scripts with markup": f"<script>var a = '</p><p>text';</script><style>p > a {{}}</style><article>{ARTICLE}<!-- <p>gone</p> --></article>"
                           "<noscript><p>Please turn scripts on to read this page in full.</p></noscript>",
    "no names at all": f"<body><p><a href='/'>Home</a></p><p><a href='/n'>News</a></p>{ARTICLE}<p><a href='/x'>Imprint</a></p></body>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_the_article_is_found(layout):
    assert main_text.main_text(LAYOUTS[layout]) == WANTED


def test_text_inside_blocks():
    page = "<article><p>a &lt;b&gt; &amp;amp; caf&eacute;<br>new\n\t line<b>s</b> 1 < 2 &#8364;</p><ul><li>one<li>two</ul><table><tr><td>x<td>y</table></article>"
    assert main_text.main_text(page) == "a <b> &amp; café new lines 1 < 2 €\n\none\n\ntwo\n\nx y"


def test_the_cut_is_minimal():
    draw = random.Random(1)
    for _ in range(300):
        n = draw.randint(1, 9)
        odds = [draw.randint(-40, 40) / 8 + draw.random() / 100 for _ in range(n)]
        tied = [{} for _ in range(n)]
        for a, b in itertools.combinations(range(n), 2):
            if draw.random() < 0.5:
                tied[a][b] = tied[b][a] = draw.randint(1, 24) / 8

        def cost(sides):
            return (sum(abs(o) for o, s in zip(odds, sides) if (o > 0) != s)
                    + sum(c for a in range(n) for b, c in tied[a].items() if a < b and sides[a] != sides[b]))
        assert cost(main_text.minimum_cut(odds, tied)) == pytest.approx(min(map(cost, itertools.product([True, False], repeat=n))))


def test_odd_rows(spark):
    long = "<p>" * 20_000 + "<div>" * 3_000 + "word " * 50_000
    rows = [(1, None), (1, ""), (None, "<"), (2, "<p>" + FIRST), (2, "<p>" + FIRST), (3, "<!-- open"), (4, long), (5, "<a b='"), (6, "\x00 \U0001F600")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumns({c: F.lit(c) for c in ("text", "url", "element")})
    got = main_text.extract(pages)
    assert got.columns == ["page_id", "url", "element", "text"]
    texts = sorted((repr(r.page_id), r.text[:20]) for r in got.collect())
    assert len(texts) == len(rows) and texts[:4] == [("1", ""), ("1", ""), ("2", FIRST[:20]), ("2", FIRST[:20])]
    assert main_text.extract(pages.limit(0)).collect() == []
