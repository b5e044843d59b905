"""Product pipelines against a plain pandas computation over the same stored pages."""

import datetime as dt
import os

import pandas as pd

from tessera.operators.markup import page_fields, page_links
from tessera.plans import products
from tessera.sources.tables import read_table


def _tables(data_root):
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.01")


def _brute(pages: pd.DataFrame):
    links = []
    for url, fetched, html in zip(pages.url, pages.fetched_at, pages.html):
        if "/s?" in url:
            for i, href in enumerate(page_links(html, products.PRODUCT_LINK), start=1):
                links.append((url, fetched, i, href))
    links = pd.DataFrame(links, columns=["listing_url", "listing_fetched", "position", "href"])
    links["detail_url"] = products.SITE_ORIGIN + links["href"]
    detail = pages.rename(columns={"url": "detail_url"})
    pairs = links.merge(detail, on="detail_url")
    fields = [page_fields(h, [s for _, s in products.DETAIL_FIELDS]) for h in pairs.html]
    pairs[["title", "price", "rating"]] = pd.DataFrame(fields, index=pairs.index)
    return links, pairs


def test_pairs_and_table_match_pandas(spark, data_root):
    df = read_table(spark, _tables(data_root), "product_pages")
    links, pairs = _brute(df.toPandas())
    got_links = products.listing_links(df).toPandas()
    assert len(got_links) == len(links)
    got_pairs = products.listing_detail_pairs(df).toPandas()
    exp_pairs = pairs[["listing_url", "position", "detail_url", "fetched_at"]]
    key = lambda f: sorted(map(tuple, f.astype(str).values.tolist()))
    assert key(got_pairs[list(exp_pairs.columns)]) == key(exp_pairs)
    got_table = products.product_table(df).toPandas()
    exp_table = pairs[pairs.title != ""][["title", "price", "rating"]]
    assert key(got_table) == key(exp_table)


def test_latest_fetch_per_url(spark, data_root):
    df = read_table(spark, _tables(data_root), "product_pages")
    pdf = df.toPandas()
    newest = pdf.groupby("url")["fetched_at"].max()
    got = products.latest_page_fetch(df).toPandas().set_index("url")
    assert len(got) == len(newest)
    assert (got.loc[newest.index, "fetched_at"].values == newest.values).all()


def test_price_changes_follow_a_product_over_its_urls(spark):
    # Pages made up for this test.
    page = '<span id="productTitle">K</span><span class="a-offscreen">{}</span>'
    fetches = [("https://s/a/dp/P1/ref=1", 1, "£1,299.00"), ("https://s/dp/P1?x", 2, "£1299"), ("https://s/dp/P1#y", 3, "£12,99"),
               ("https://s/dp/P1", 4, "£9.50"), ("https://s/dp/P1", 5, "£1299.00"), ("https://s/dp/P2", 6, "£3.00"), ("https://s/dp/P2", 7, "")]
    pages = spark.createDataFrame([(u, dt.datetime(2021, 1, day), page.format(price)) for u, day, price in fetches],
                                  "url string, fetched_at timestamp, html string")
    got = sorted((r.product_id, r.fetched_at.day, float(r.previous_price), float(r.price)) for r in products.product_price_changes(pages).collect())
    assert got == [("P1", 4, 1299.0, 9.5), ("P1", 5, 9.5, 1299.0)]
