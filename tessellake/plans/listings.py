"""Records held in the markup of stored listing pages: quotes and data tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellake.functions.html_tree import Element, parse_page
from tessellake.operators.records import top_k
from tessellake.session import ship_package
from tessellake.sources.lake import Lake
from tessellake.sources.tables import read_table


def quotes_of(page: Element) -> Iterator[tuple]:
    """(number, text, author, tags, author link) of each quote block."""
    blocks = [e for e, _ in page.inside() if e.name == "div" and e.has_class("quote")]
    for number, block in enumerate(blocks, 1):
        inside = list(block.inside())
        text = next((e.text() for e, _ in inside if e.has_class("text")), None)
        author, around = next(((e, p) for e, p in inside if e.has_class("author")), (None, None))
        link = None
        if author is not None:
            siblings = around.elements()
            after = siblings[siblings.index(author) + 1:][:1]
            link = after[0].attrs.get("href") if after and after[0].name == "a" else None
        yield (number, text, author.text() if author is not None else None,
               [e.text() for e, _ in inside if e.has_class("tag")], link)


def cells_of(page: Element) -> Iterator[tuple]:
    """(table, row, column, column name, value) of each body cell of the data tables."""
    tables = [e for e, _ in page.inside() if e.name == "table" and e.has_class("data")]
    for table_no, table in enumerate(tables, 1):
        names = [e.text() for head in table.elements("thead") for e, _ in head.inside() if e.name == "th"]
        rows = [row for body in table.elements("tbody") for row in body.elements("tr")]
        for row_no, row in enumerate(rows, 1):
            for column, cell in enumerate(row.elements("td")):
                yield table_no, row_no, column + 1, names[column] if column < len(names) else None, cell.text()


def _records(spark: SparkSession, root: str, read: Callable[[Element], Iterator[tuple]], schema: str) -> DataFrame:
    """``read`` applied to every page; each page is parsed alone, so no rows are shuffled."""
    ship_package(spark)
    names = ["page_id", *(field.split()[0] for field in schema.split(", "))]

    def extract(batches):
        for pages in batches:
            rows = [(page, *record) for page, html in zip(pages["page_id"], pages["html"]) for record in read(parse_page(html))]
            yield pd.DataFrame(rows, columns=names, dtype=object)

    return read_table(spark, root, "listing_pages", ["page_id", "html"]).filter("html IS NOT NULL") \
        .mapInPandas(extract, "page_id long, " + schema)


def page_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Every quote of the stored pages with its author, tags and author link.

    Reports go to ``reports/quote_authors`` (the 5 most quoted), ``reports/quote_tags``
    (the 10 most used) and ``reports/quote_length`` (mean characters of a quote).
    """
    lake = Lake(spark)
    quotes = lake.publish_and_read(
        _records(spark, root, quotes_of, "quote_no int, text string, author string, tags array<string>, author_url string"), "pages/quotes")
    authors = quotes.filter("author IS NOT NULL").groupBy("author").agg(F.count(F.lit(1)).alias("quotes"))
    tags = quotes.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("uses"))
    lake.publish(top_k(authors, [F.desc("quotes"), F.asc("author")], 5), "reports/quote_authors")
    lake.publish(top_k(tags, [F.desc("uses"), F.asc("tag")], 10), "reports/quote_tags")
    lake.publish(quotes.agg(F.avg(F.char_length("text")).alias("mean_chars")), "reports/quote_length")
    return quotes


def page_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every body cell of the pages' data tables, named by the header at its position."""
    return _records(spark, root, cells_of, "table_no int, row_no int, column_no int, column_name string, value string")
