"""Shop crawl: stored listing and detail pages to a product table of title, price and
rating text.

Listing pages yield product links; each link pairs with every stored fetch of its
detail page; detail pages yield their fields.  HTML is parsed once per page inside
tasks; filtering, pairing and exporting are Spark joins and writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keys import latest_per_key, neighbours
from tessera.operators.markup import Selector, extract_fields, extract_links, follow_links
from tessera.session import configure, work_dir, write_stage
from tessera.sources.files import csv_reader
from tessera.sources.sinks import write_csv
from tessera.sources.tables import read_table

SITE_ORIGIN = "https://www.shop.example"
LISTING_MARK = "/s?"
DETAIL_MARK = "/dp/"
# Product anchors on listing pages carry exactly this class attribute.
PRODUCT_LINK = Selector("a", class_exact="a-link-normal s-underline-text s-underline-link-text s-link-style a-text-normal")
# Detail-page fields: the product title span, the first price span, the rating span.
DETAIL_FIELDS = [
    ("title", Selector("span", id="productTitle")),
    ("price", Selector("span", class_token="a-offscreen")),
    ("rating", Selector("span", class_exact="a-size-medium a-color-base")),
]

PRODUCT_ID = DETAIL_MARK + "([^/?#]*)"
PRICE = r"^£((?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)(?:\.[0-9]{2})?)\z"


def listing_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("url").contains(LISTING_MARK))


def detail_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("url").contains(DETAIL_MARK))


def listing_links(pages: DataFrame) -> DataFrame:
    """Every product link of every listing page: url, fetched_at, position, href."""
    return extract_links(listing_pages(pages), PRODUCT_LINK, ["url", "fetched_at"])


def product_fields(pages: DataFrame) -> DataFrame:
    """Title, price and rating text of every detail page fetch (``''`` when absent)."""
    return extract_fields(detail_pages(pages), DETAIL_FIELDS, ["url", "fetched_at"])


def listing_detail_pairs(pages: DataFrame) -> DataFrame:
    """Each listing link with every stored fetch of the page it points to."""
    links = listing_links(pages).select(F.col("url").alias("listing_url"), "position", "href")
    detail = pages.select(F.col("url").alias("detail_url"), "fetched_at", "html")
    paired = follow_links(links, detail, SITE_ORIGIN, url="detail_url")
    return paired.select("listing_url", "position", "detail_url", "fetched_at")


def product_table(pages: DataFrame) -> DataFrame:
    """Title, price and rating per (link, detail fetch) pair; pages without a title dropped.

    The links are extracted once and stored.  Only pages they point to are parsed, once per fetch,
    however often a page is linked.
    """
    links = write_stage(listing_links(pages).select("position", "href", F.col("url").alias("listing_url")), "product_links")
    targets = links.select(F.concat(F.lit(SITE_ORIGIN), F.col("href")).alias("url")).distinct()
    linked = pages.join(targets, "url", "left_semi")
    fields = extract_fields(linked, DETAIL_FIELDS, ["url"])
    paired = follow_links(links, fields, SITE_ORIGIN)
    return paired.where(F.col("title") != "").select("title", "price", "rating")


def latest_page_fetch(pages: DataFrame) -> DataFrame:
    """The newest stored fetch of each url."""
    return latest_per_key(pages.select("url", "fetched_at", "html"), ["url"], ["fetched_at"])


def product_price_changes(pages: DataFrame) -> DataFrame:
    """Every fetch of a product whose price differs from that of the fetch before it.

    A product is known by the id in its url, so its pages may have several urls.  Fetches without a
    plain price in pounds are passed over.
    """
    amount = F.translate(F.regexp_extract("price", PRICE, 1), ",", "").try_cast("decimal(18,2)")
    prices = (product_fields(pages).select(F.regexp_extract("url", PRODUCT_ID, 1).alias("product_id"), "url", "fetched_at", amount.alias("price"))
              .where(F.col("price").isNotNull()))
    changed = neighbours(prices, ["product_id"], ["fetched_at", "url", "price"]).where("row.price != before.price")
    return changed.select("row.product_id", "row.url", "row.fetched_at", F.col("before.price").alias("previous_price"), "row.price")


# Jobs -------------------------------------------------------------------------------

def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "product_pages")


def listing_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_links(_pages(spark, tables_dir))


def product_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_fields(_pages(spark, tables_dir))


def listing_detail_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_detail_pairs(_pages(spark, tables_dir))


def product_price_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_price_changes(_pages(spark, tables_dir))


def latest_page_fetch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_page_fetch(_pages(spark, tables_dir))


def product_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the product table, export it as header CSV and return the exported rows.

    Empty prices and ratings are written as quoted empty strings and read back as
    ``''``, so the export round-trips.
    """
    out = work_dir(spark, "product_table")
    table = product_table(_pages(spark, tables_dir))
    write_csv(table, out)
    return csv_reader(spark, table.schema).csv(out)
