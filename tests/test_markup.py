"""HTML extraction on made-up pages with the awkward parts real pages have."""

from tessera.operators.markup import Selector, page_fields, page_links
from tessera.plans.products import DETAIL_FIELDS, PRODUCT_LINK

CLS = "a-link-normal s-underline-text s-underline-link-text s-link-style a-text-normal"

# Made-up shop pages for the test.
DETAIL = """<html><head><script>var t = '<span id="productTitle">Fake</span>';</script></head><body>
<ul><li>unclosed item<li>another
<span id="productTitle">  Best <b>Keyboard</b> &amp; Mouse&nbsp;</span>
<span class="a-price"><span class="a-offscreen">£39.99</span></span><span class="a-offscreen">£41.00</span>
<span class="a-size-medium a-color-base">4.6 out of 5</span></body></html>"""

LISTING = f"""<div><a class="{CLS}" href="/x/dp/1">one</a><a class="{CLS}">no href</a>
<a class="other" href="/y">skip</a><a class="{CLS}" href="/x/dp/1">again</a>
<script>document.write('<a class="{CLS}" href="/fake">')</script><a class="{CLS}" href="/z/dp/2">two</a></div>"""


def test_fields_take_nested_text_entities_and_first_price():
    title, price, rating = page_fields(DETAIL, [s for _, s in DETAIL_FIELDS])
    assert title == "Best Keyboard & Mouse"
    assert price == "£39.99"
    assert rating == "4.6 out of 5"


def test_missing_fields_are_empty():
    assert page_fields("<html><body><span>x</span></body></html>", [s for _, s in DETAIL_FIELDS]) == ["", "", ""]
    assert page_fields(None, [Selector("span", id="x")]) == [""]


def test_links_in_order_with_repeats_and_no_script_markup():
    assert page_links(LISTING, PRODUCT_LINK) == ["/x/dp/1", "/x/dp/1", "/z/dp/2"]


def test_class_token_and_exact_class_differ():
    html = '<span class="a-size-medium a-color-base extra">no</span><span class="a-size-medium a-color-base">yes</span>'
    assert page_fields(html, [Selector("span", class_exact="a-size-medium a-color-base")]) == ["yes"]
    assert page_fields(html, [Selector("span", class_token="extra")]) == ["no"]
