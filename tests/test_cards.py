"""Card extraction on invented listing markup, including wrappers and truncated pages."""

from __future__ import annotations

import time

from feedbackflow import schemas
from feedbackflow.operators import cards

# Invented listing markup.
HTML = """<div class="ProductCard"><div class="ProductCard-title"> Oak <b>Sofa</b> </div>
  <div class="ProductCard-price">$9</div><span data-testid="ProductPrice">$499.99</span></div>
<div class="x browse-ProductCard"><div class="ProductCard-title">Bed &amp; Base</div>
  <div class="ProductCard-price"> $1,200 </div></div>
<div class="ProductCard"><div class="ProductCard-title">No price</div></div>"""


def _pages(spark, *htmls):
    return spark.createDataFrame([(i, f"https://x/{i}", h) for i, h in enumerate(htmls)],
                                 schemas.LISTING_HTML)


def test_containers_and_cards(spark):
    pages = _pages(spark, HTML)
    assert cards.find_cards(pages).count() == 8
    got = [(r.title, r.price) for r in cards.extract_cards(pages).orderBy("card_pos").collect()]
    assert got == [("OakSofa", "$499.99"), ("Bed & Base", "$1,200")]


def test_wrapper_repeats_first_card(spark):
    pages = _pages(spark, f'<div class="ProductCardGrid">{HTML}</div>')
    got = [(r.title, r.price) for r in cards.extract_cards(pages).orderBy("card_pos").collect()]
    assert got == [("OakSofa", "$499.99"), ("OakSofa", "$499.99"), ("Bed & Base", "$1,200")]


def test_truncated_and_empty_pages(spark):
    pages = _pages(spark, '<div class="ProductCard"><div class="ProductCard-title">A</div>'
                          '<span data-testid="ProductPrice">$5', "<html></html>", "")
    got = [(r.page_id, r.title, r.price) for r in cards.extract_cards(pages).collect()]
    assert got == [(0, "A", "$5")]


def test_time_grows_with_the_page_alone():
    # Made-up pages whose elements never close.
    start = time.perf_counter()
    for unit in ("<p>a</b>", '<div class="ProductCard">a'):
        cards.scan_page(unit * 100_000)
    assert time.perf_counter() - start < 30
