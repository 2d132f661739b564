"""Main text of pages of many kinds, all made up for these tests."""

import random

import pytest

from ledgerspan.llm import main_text

STORY = ["A title here", "First part of a story that goes on for quite a while", "The end of it comes in a second part"]
INNER = "<h1>{}</h1><p>{}</p><p>{}</p>".format(*STORY)
MENU = "<nav><ul><li><a href=/>Home page</a></li></ul></nav>"


def _text(page):
    return "\n".join(block.text for block in main_text.main_blocks(main_text.page_blocks(page), {}))


@pytest.mark.parametrize("wrapper", ["class='legal-page'", "class=social-page", "class='menu-page x'", "id=legal", "class=comments", "class='page siteMenu'"])
def test_a_name_around_the_whole_page_removes_nothing(wrapper):
    assert _text(f"<body><div {wrapper}>{MENU}<div>{INNER}</div></div><footer>us</footer>").split("\n") == STORY


@pytest.mark.parametrize("name", ["social-science", "dialog", "share-price", "ad-hoc", "has-sidebar"])
@pytest.mark.parametrize("outer", ["article", "div"])
def test_names_that_only_begin_like_an_advert_keep_their_text(name, outer):
    part = f"<p class='{name}'>{STORY[1]}</p>"
    assert _text(f"<body>{MENU}<{outer}><h1>{STORY[0]}</h1>{part}<p>{STORY[2]}</p></{outer}>").split("\n") == STORY


@pytest.mark.parametrize("name", ["share-bar", "cookieNotice", "ad ad-box-2", "site-footer", "comments"])
def test_names_of_page_furniture_drop_theirs(name):
    assert _text(f"<body><div>{INNER}</div><div class='{name}'>{'words that nobody came for ' * 9}</div>").split("\n") == STORY


def test_headers_of_the_page_and_of_the_story():
    site = "<header><div>The daily paper of our town</div></header>"
    story = f"<section><header><h1>{STORY[0]}</h1></header><p>{STORY[1]}</p><p>{STORY[2]}</p></section>"
    assert _text(f"<body><div id=all>{site}{story}</div>").split("\n") == STORY


def test_scan_finds_the_best_of_all_regions():
    draw = random.Random(2)
    for _ in range(60):
        parts = [
            f"<{tag}{' class=promo' * draw.randint(0, 1)}>{'<a>' * draw.randint(0, 1)}{'word ' * draw.randint(1, 40)}</a></{tag}>"
            for tag in draw.choices(["div", "p", "li", "section", "aside", "td"], k=draw.randint(1, 12))
        ]
        blocks = main_text.page_blocks("<body>" + "".join(parts))
        worst = main_text._block_penalties(blocks, {})
        score = [max(-main_text._MOST, b.words * (1 - 2 * max(w, 0.5 * b.links / b.words))) for b, w in zip(blocks, worst)]
        total = lambda i, j: sum(score[i:j]) - main_text._TAG * sum(b.passed for b in blocks[i + 1 : j])
        best = max([0.0] + [total(i, j) for i in range(len(blocks)) for j in range(i + 1, len(blocks) + 1)])
        found = main_text.best_region(blocks, {}, worst)
        assert (total(*found) if found[1] else 0.0) == pytest.approx(best)


def test_null_and_empty_pages(spark):
    pages = spark.createDataFrame([(1, None, None, 5), (None, "u", "", 5), (3, "u", "just text", 5)], "page_id long, url string, html string, n_chars int")
    for table, want in ((pages, ["", "", "just text"]), (pages.limit(0), [])):
        found = main_text.extract_main_text(table, main_text.learn_penalties(table)).collect()
        assert sorted(r["text"] for r in found) == want
