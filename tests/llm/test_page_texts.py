"""Main text of made-up pages of many kinds, all paragraphs of it."""

from __future__ import annotations

import random

import pytest

from textloom.llm import html_extract


def words(rng, n):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "un"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def page(rng, kind, size):
    """A page without an ``article`` element, and the text that it should give."""
    menu = "".join(f'<li><a href="/{k}">{words(rng, rng.randint(1, 2))}</a></li>' for k in range(rng.randint(3, 8)))
    texts = [words(rng, rng.randint(2, 9))] + [words(rng, max(1, size + rng.randint(-size // 4, size // 4))) for _ in range(rng.randint(3, 12))]
    tag = "div" if kind == "divs" else "p"
    body = f"<h1>{texts[0]}</h1>" + "".join(f"<{tag}>{t}</{tag}>\n" for t in texts[1:])
    search = '<form action="/find"><label>Find it</label><input name="q"></form>'
    whole = f"<nav><ul>{menu}</ul></nav>{'' if kind == 'form' else search}{body}<footer>&copy; 2020 {words(rng, 3)}</footer>"
    if kind == "form":  # some frameworks wrap the whole page in one form
        whole = f'<form method="post"><input type="hidden" name="state">{whole}</form>'
    return f"<html><head><title>x</title></head><body>{whole}</body></html>", "\n\n".join(texts)


@pytest.mark.parametrize("kind", ["plain", "divs", "form"])
def test_all_paragraphs_stay_without_an_article_element(spark, kind):
    rng = random.Random(kind)
    made = [page(rng, kind, size) for size in (1, 3, 8, 15, 25, 40, 60, 90, 200) for _ in range(40)]
    rows = [(i, f"http://a.b/{i}", html, "clash") for i, (html, _) in enumerate(made)]
    pages = spark.createDataFrame([*rows, rows[0], (None, None, None, None)], "page_id bigint, url string, html string, text string")
    found = html_extract.extract_main_text(pages).collect()
    assert len(found) == len(made) + 2
    for r in found:
        assert (r.text, r.n_chars) == ((made[r.page_id][1], len(made[r.page_id][1])) if r.page_id is not None else ("", 0))


def test_no_pages(spark):
    assert html_extract.extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
