"""Main texts of made-up page forms, with and without an article element."""

from __future__ import annotations

import random

import pytest

from orderlens.llm import web_pages

NAV = "<ul class='menu'><li>Home<li>News<li>Sport</ul>"
FORMS = {
    "sidebar wrapper": "<div class='content-sidebar-wrap'>{}</div>",
    "wrapper beside a sidebar": "<div class='has-sidebar'>{}</div><div class='sidebar'>Read {more} too</div>",
    "offset below the header": "<div class='page-header-offset no-banner'>{}</div>",
    "form around the page": "<div id='all'>{}</div><div>Subscribe to our letters</div>",
}


def article(words) -> tuple[str, str]:
    """A long text, a marked heading, a shorter table and a marked paragraph, and their plain text."""
    title, long, cell, note = (" ".join(words() for _ in range(n)) for n in (3, 120, 12, 6))
    page = (f"<h2 class='header'>{title}</h2><div>{long}</div><table><tr><td>{cell}<td>end {title}</table>"
            f"<p class='related'>See <i>{note}</i>.</p>")
    return page, f"{title} {long} {cell} end {title} See {note}."


@pytest.mark.parametrize("element", ["article", "main", "div"])
@pytest.mark.parametrize("form", FORMS)
def test_articles_stay_whole(form, element):
    pick = random.Random(form)
    words = lambda: "".join(pick.choice("abcdefgh") for _ in range(6))
    pages, texts = [], []
    for _ in range(4):
        inner, text = article(words)
        body = FORMS[form].replace("{more}", words()).format(f"<{element}>{inner}</{element}>")
        pages.append(f"<body>{NAV}{body}<p>All rights reserved</p><div class=comments>{words()}</div></body>")
        texts.append(text)
    trees = [web_pages.parse(p) for p in pages]
    for i in range(4):
        for others in ([0, 1], [2, 3], [1, 3]):
            found = web_pages.main_text(web_pages.parse(pages[i]), [trees[j] for j in others if j != i])
            assert found == texts[i]


def test_near_copies_of_a_page_are_no_template():
    text = "word " * 300
    page = "<body><div><p>" + text + "</p><p>{}</p></div></body>"
    others = [web_pages.parse(page.format(i)) for i in (1, 2)]
    assert web_pages.main_text(web_pages.parse(page.format(3)), others) == f"{text}3"


def test_matches_are_as_many_as_possible():
    pick = random.Random(2)
    for size in (0, 1, 3, 9, 40, 90):
        a, b = ([pick.choice("pqrs") for _ in range(pick.randrange(size + 1))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = sorted(web_pages.matches(a, b))
        assert len(found) == best[-1][-1]
        assert all(a[i] == b[j] for i, j in found)
        assert all(i < k and j < m for (i, j), (k, m) in zip(found, found[1:]))
