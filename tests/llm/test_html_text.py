"""Main text of small made-up pages."""

import pytest

from cdmforge.llm.html_text import extract_main_text, page_lines

ARTICLE = "<article><p>The text</p></article>"


@pytest.mark.parametrize("page, lines", [
    (f'<body><div class="site has-sidebar"><p>Menu</p>{ARTICLE}</div>', ["The text"]),
    (f'<body><div class="sidebar"><div><p>Menu</p></div>{ARTICLE}<p>More menu</p></div><p>End</p>', ["The text"]),
    (f'<body><form id="search"><p>Menu</p>{ARTICLE}</form>', ["The text"]),
    ('<article><p>One</p><section id="related-work"><p>Two</p></section><p class="notice">Three</p></article>', ["One", "Two", "Three"]),
    (f'<body>{ARTICLE}<div class="related"><article><p>Teaser</p></article></div>', ["The text"]),
    ('<main><p>One</p><article class="promo"><p>Buy</p></article><p>Two</p></main>', ["One", "Two"]),
    (f'<main>{ARTICLE}<div id="comments"><article>Me too</article><p>Reply</p></div></main>', ["The text"]),
])
def test_frame_names_do_not_remove_the_text(page, lines):
    assert page_lines(page) == (lines, True)


def test_pages_that_differ_by_query_string_lose_their_common_menu(spark):
    pages = [(i, f"https://shop.example/view.php?id={i}", f"<body><div>Home</div><div>Contact</div><div>Item {i}</div></body>")
             for i in range(4)]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    assert {row.page_id: row.text for row in found.collect()} == {i: f"Item {i}" for i in range(4)}


def test_copies_under_several_query_strings_keep_their_text(spark):
    pages = [(i, f"https://shop.example/?from={i}", "<body><div>One text</div></body>") for i in range(3)]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert [row.text for row in found.collect()] == ["One text"] * 3
