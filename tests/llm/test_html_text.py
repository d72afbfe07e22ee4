"""Main text of made-up pages whose unwanted parts carry no telling tag or class."""

import pytest

from saleslake.llm import html_text
from saleslake.llm.html_text import main_text

LONG = "A sentence of some length, with commas, as articles have them. " * 6
PROSE = f"<p>{LONG}</p>"
FOOTER = "<div>Copyright 2026 Example Ltd</div>"
SIDEBAR = "<div><p>We also sell hats.</p></div>"
CARD = "<article class='card'><h3><a href='/x'>Another story</a></h3><p>Its first words.</p></article>"

PAGES = {
    "teaser cards in main": (f"<main><article><h1>T</h1>{PROSE}{PROSE}</article>{CARD}{CARD}</main>", f"T {LONG}{LONG}"),
    "a teaser card in the article": (f"<article><h1>T</h1>{PROSE}{CARD}{PROSE}</article>", f"T {LONG}{LONG}"),
    "footer and sidebar beside a wrapper": (f"<body><div><h1>T</h1>{PROSE}</div>{SIDEBAR}{FOOTER}</body>", f"T {LONG}"),
    "headline outside the container": (f"<body><h1>T</h1><div>{PROSE}{PROSE}</div>{SIDEBAR}{FOOTER}</body>", f"T {LONG}{LONG}"),
    "paragraphs directly in the body": (f"<body><h1>T</h1>{PROSE}{PROSE}<p>The end.</p>{SIDEBAR}{FOOTER}</body>", f"T {LONG}{LONG}The end."),
    "several sections": (f"<body><h1>T</h1><section>{PROSE}</section><section>{PROSE}</section><section><p>The end.</p></section>"
                         f"{SIDEBAR}{FOOTER}</body>", f"T {LONG}{LONG}The end."),
    "several articles": (f"<article>{PROSE}</article><article>{PROSE}</article>{SIDEBAR}", f"{LONG}{LONG}"),
    "a notice within an article": (f"<article>{PROSE}<p>Copyright law is old.</p></article>{FOOTER}", f"{LONG}Copyright law is old."),
    "no paragraphs at all": ("<body>Bare words<br>and more</body>", "Bare words and more"),
}


@pytest.mark.parametrize("name", PAGES)
def test_only_the_article_is_kept(name):
    page, text = PAGES[name]
    assert main_text(page).split() == text.split()


def test_scores_decide(monkeypatch):
    """With the page's root in place of the best container, unmarked parts come back."""
    scored = html_text._best
    monkeypatch.setattr(html_text, "_best", lambda root: (root, scored(root)[1]))
    page, text = PAGES["footer and sidebar beside a wrapper"]
    assert main_text(page).split() != text.split()
