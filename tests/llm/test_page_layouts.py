"""Common page layouts. All pages are made up for the tests."""

import pytest

from tidemark.llm.page_text import main_text

TEXT = "A sentence of the article, with a comma. " * 6
BODY = f"<h1>Title</h1><p>{TEXT}</p><p>{TEXT}</p>"
WANT = "\n\n".join(["Title", TEXT.strip(), TEXT.strip()])
AROUND = "<div class='sidebar'><p>Most read, today.</p></div><div class='related-posts'><article><p>Another story.</p></article></div><footer>About</footer>"


@pytest.mark.parametrize("page", [
    f'<div class="content-sidebar-wrap"><article>{BODY}</article>{AROUND}</div>',
    f'<div class="layout has-sidebar"><article>{BODY}</article>{AROUND}</div>',
    f'<div class="layout has-sidebar"><div class="text">{BODY}</div>{AROUND}</div>',
    f'<div class="page-side"><main>{BODY}</main>{AROUND}</div>',
    f'<article><header class="entry-header"><h1>Title</h1></header><p>{TEXT}</p><p>{TEXT}</p></article>{AROUND}',
    f'<article><div class="post-header"><h1>Title</h1></div><p>{TEXT}</p><p>{TEXT}</p></article>{AROUND}',
    f'<article class="x"">{BODY}</article>{AROUND}',
    f"<a href=/it's>Home</a><article>{BODY}</article>{AROUND}",
    f'<article data-x="a > b">{BODY}</article>{AROUND}',
])
def test_article_is_found_whole(page):
    assert main_text(f"<html><body><nav>Home</nav>{page}</body></html>") == WANT


def test_attributes_without_end_take_linear_time():
    assert main_text("<p>a</p><div " + 'a="b" ' * 20_000) == "a"


def test_teasers_marked_as_articles_dont_hide_the_text():
    teasers = "<div>" + "<article><h3>Another story</h3></article>" * 4 + "</div>"
    page = f"<html><body><div class='page'><div class='text'>{BODY}</div></div>{teasers}</body></html>"
    assert main_text(page) == WANT


def test_short_article_stays_beside_longer_text():
    page = f"<html><body><article><h1>Title</h1><p>Only a line.</p></article><div><p>{'Unmarked words around it. ' * 6}</p></div></body></html>"
    assert main_text(page) == "Title\n\nOnly a line."


def test_many_open_elements():
    deep = 20_000
    assert main_text("<div>" * deep + f"<p>{TEXT}") == TEXT.strip()
    assert main_text("<div>Some text, here. " * deep).count("\n\n") == deep - 1
