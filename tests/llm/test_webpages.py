"""Wrappers inferred from pages, and the texts they pick. All pages are made up for these tests."""

from __future__ import annotations

import time

from reelhouse.llm import webpages

PROSE = "Page {k} tells at some length how harbour number {k} was built, by whom and why. " * 4
#: Nothing but its place and its text tells the article from the rest.
UNNAMED = (
    "<body><div><a href=/>Home</a> <a href=/a>All harbours</a></div>{extra}"
    "<div><h1>Harbour {k}</h1><p>{prose}</p><p>{prose}</p></div><div>Harbour Society, founded 1907</div></body>"
)


def page(k: int, extra: str = "") -> str:
    return UNNAMED.format(k=k, extra=extra, prose=PROSE.format(k=k))


def article(k: int) -> str:
    return "\n".join([f"Harbour {k}", PROSE.format(k=k).strip(), PROSE.format(k=k).strip()])


def test_sections_without_names_are_told_apart_by_what_pages_share():
    wrapper = webpages.to_json(webpages.infer_wrapper([page(k) for k in range(4)]))
    assert [webpages.main_text(page(k), wrapper) for k in range(9)] == [article(k) for k in range(9)]


def test_a_short_page_needs_the_wrapper():
    """On its own, this page's article is no longer than what surrounds it."""
    short = "<body><div>Harbour Society, founded 1907, with 200 members</div><div><p>Closed {k}.</p></div><div>Write to us any time</div></body>"
    learnt = webpages.infer_wrapper([short.format(k=k) for k in range(4)])
    assert webpages.main_text(short.format(k=7), webpages.to_json(learnt)) == "Closed 7."
    assert webpages.main_text(short.format(k=7), webpages.to_json(webpages.Wrapper())) != "Closed 7."


def test_mismatches_become_optional_or_repeated():
    card = "<section class=card><p>{}</p></section>"
    pages = ["<div>one</div>" + card.format("a"), "<div>two</div><ul><li>x</ul>" + card.format("b") + card.format("c")]
    assert webpages.infer_wrapper(pages).expression() == "<div>#</div>(<ul>#</ul>)?(<section card>#</section>)+"


def test_labels_are_paired_in_order():
    assert webpages.pair_up("abc", "abc") == [0, 1, 2]
    assert webpages.pair_up("abc", "ac") == [0, 2]
    assert webpages.pair_up("abc", "axbc") == [0, None, 1, 2]
    assert webpages.pair_up("ab", "ababb") == [0, 1, 0, 1, 1]
    assert webpages.pair_up("", "ab") == [None, None]


def test_long_and_deep_pages_take_linear_time():
    took = []
    for size in (1, 8):
        rows = "".join(f"<ul><li>item {k}</ul><table><tr><td>{k}</table>" for k in range(2500 * size))
        long = f"<article><p>start</p>{rows}{'<div>' * 1000 * size}deep{'</b></form>' * 1000 * size}</article>"
        started = time.perf_counter()
        wrapper = webpages.to_json(webpages.infer_wrapper([long, long.replace("item", "thing")]))
        text = webpages.main_text(long, wrapper)
        took.append(time.perf_counter() - started)
        assert text.startswith("start\nitem 0\n0\nitem 1") and text.endswith("deep")
    assert took[1] < 40 * took[0]
