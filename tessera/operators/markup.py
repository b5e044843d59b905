"""Extraction from stored HTML pages.

Spark has no HTML parser, so each page is parsed once inside a task by the standard
library's ``html.parser`` over Arrow batches (``pandas_udf``); everything before and
after (filters, joins, explodes) stays in Spark.  Text inside ``script`` and ``style``
is raw text, not markup, so a tag written inside a script never counts as an element.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import ColumnOrName, _col


@dataclass(frozen=True)
class Selector:
    """The first ``tag`` element matching an id, an exact class attribute, or a class token."""

    tag: str
    id: str | None = None
    class_exact: str | None = None
    class_token: str | None = None

    def matches(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag != self.tag:
            return False
        if self.id is not None and attrs.get("id") != self.id:
            return False
        cls = attrs.get("class")
        if self.class_exact is not None and cls != self.class_exact:
            return False
        if self.class_token is not None and self.class_token not in (cls or "").split():
            return False
        return True


_RAW_TEXT = {"script", "style"}


class _FieldParser(HTMLParser):
    """Collects the descendant text of the first element matching each selector."""

    def __init__(self, selectors: Sequence[Selector]):
        super().__init__(convert_charrefs=True)
        self.selectors = list(selectors)
        self.found: list[list[str] | None] = [None] * len(self.selectors)
        self.open: dict[int, int] = {}  # selector index -> depth of same-name tags
        self.raw = 0

    def handle_starttag(self, tag, attrs):
        if tag in _RAW_TEXT:
            self.raw += 1
            return
        for i in list(self.open):
            if tag == self.selectors[i].tag:
                self.open[i] += 1
        amap = dict(attrs)
        for i, sel in enumerate(self.selectors):
            if self.found[i] is None and sel.matches(tag, amap):
                self.found[i] = []
                self.open[i] = 1

    def handle_startendtag(self, tag, attrs):
        amap = dict(attrs)
        for i, sel in enumerate(self.selectors):
            if self.found[i] is None and sel.matches(tag, amap):
                self.found[i] = []

    def handle_endtag(self, tag):
        if tag in _RAW_TEXT:
            self.raw = max(0, self.raw - 1)
            return
        for i in list(self.open):
            if tag == self.selectors[i].tag:
                self.open[i] -= 1
                if self.open[i] == 0:
                    del self.open[i]

    def handle_data(self, data):
        if self.raw:
            return
        for i in self.open:
            self.found[i].append(data)


class _LinkParser(HTMLParser):
    """Collects the ``href`` of every matching anchor in document order."""

    def __init__(self, selector: Selector):
        super().__init__(convert_charrefs=True)
        self.selector = selector
        self.links: list[str] = []

    def handle_starttag(self, tag, attrs):
        amap = dict(attrs)
        if self.selector.matches(tag, amap) and amap.get("href") is not None:
            self.links.append(amap["href"])

    handle_startendtag = handle_starttag


def page_fields(html: str | None, selectors: Sequence[Selector]) -> list[str]:
    """Stripped text of the first element per selector, ``''`` when absent."""
    if html is None:
        return ["" for _ in selectors]
    parser = _FieldParser(selectors)
    parser.feed(html)
    parser.close()
    return ["".join(f).strip() if f is not None else "" for f in parser.found]


def page_links(html: str | None, selector: Selector) -> list[str]:
    """``href`` values of matching anchors, in order, repeats kept."""
    if html is None:
        return []
    parser = _LinkParser(selector)
    parser.feed(html)
    parser.close()
    return parser.links


def links_column(html: ColumnOrName, selector: Selector) -> Column:
    """Array of matching ``href`` values per page."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def _links(pages: pd.Series) -> pd.Series:
        return pages.map(lambda h: page_links(h, selector))

    return _links(_col(html))


def fields_column(html: ColumnOrName, selectors: Sequence[tuple[str, Selector]]) -> Column:
    """Struct of named text fields per page, one parse per page for all fields.

    Declared nondeterministic, so that Spark neither moves a filter on the fields below a join
    nor parses a page again for it.
    """
    names = [n for n, _ in selectors]
    sels = [s for _, s in selectors]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])

    @F.pandas_udf(schema)
    def _fields(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([page_fields(h, sels) for h in pages], columns=names, index=pages.index)

    return _fields.asNondeterministic()(_col(html))


def extract_links(pages: DataFrame, selector: Selector, keep: Sequence[str], html: str = "html") -> DataFrame:
    """One row per matching link: the ``keep`` columns, a 1-based position and ``href``."""
    exploded = pages.select(*keep, F.posexplode(links_column(html, selector)).alias("position", "href"))
    return exploded.select(*keep, (F.col("position") + 1).cast("int").alias("position"), "href")


def extract_fields(pages: DataFrame, selectors: Sequence[tuple[str, Selector]], keep: Sequence[str],
                   html: str = "html") -> DataFrame:
    """The ``keep`` columns plus one text column per named selector."""
    return pages.select(*keep, fields_column(html, selectors).alias("__f")).select(
        *keep, *[F.col(f"__f.{n}").alias(n) for n, _ in selectors])


def follow_links(links: DataFrame, pages: DataFrame, origin: str, href: str = "href",
                 url: str = "url") -> DataFrame:
    """Pair each link with every stored page at ``origin + href``; unfetched links drop out."""
    target = links.withColumn("__target", F.concat(F.lit(origin), F.col(href)))
    return target.join(pages, target["__target"] == pages[url], "inner").drop("__target")
