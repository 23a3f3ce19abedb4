"""Line de-duplication by site: drop the lines that a large share of a host's pages contain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.page_text import extract_pages, page_blocks
from lotwise.llm.urls import host_of
from lotwise.session import materialize


def all_lines(html: str | None) -> str:
    """Every block of visible text of a page, one per line."""
    return "\n".join(b.text for b in page_blocks(html or ""))


def drop_site_lines(pages: DataFrame, ratio: float = 0.3) -> DataFrame:
    """`pages` (page_id, url, text) without the lines found on more than `ratio` of a host's pages.

    Returns (page_id, url, host, text, n_lines, n_dropped). A line counts once for each page that
    has it, wherever it stands, and pages of a host with equal texts count as one. So copies of a
    page don't take each other's lines away, and a line on a single page
    is kept, however few pages the host has. URLs without a host
    form a site of their own. Null and empty texts have no lines; other columns are ignored.

    Counting shuffles hashes of lines, pre-aggregated, never a host's pages. The dropped lines
    come back to each page by a join of those hashes, and the page's text itself stays in place
    until the last join by row.
    """
    rows = materialize(pages.select("page_id", "url", "text", host_of(F.col("url")).alias("host")).withColumn("row", F.monotonically_increasing_id()))
    split = F.filter(F.split(F.coalesce("text", F.lit("")), "\n", -1), lambda x: x != "")
    lines = rows.select("row", "host", F.explode(F.array_distinct(F.transform(split, lambda x: F.xxhash64(x)))).alias("line"))
    texts = rows.groupBy("host", F.xxhash64("text").alias("hash")).agg(F.min("row").alias("row"))
    totals = texts.groupBy("host").agg(F.count("*").alias("pages"))
    # Each row is there once at most. A semi join would be moved before the split and shuffle whole texts.
    counts = lines.join(texts.select("row"), "row").groupBy("host", "line").agg(F.count("*").alias("n")).where("n > 1")
    common = counts.join(totals, "host").where(F.col("n") > ratio * F.col("pages")).select("host", "line")
    dropped = lines.join(common, ["host", "line"]).groupBy("row").agg(F.collect_set("line").alias("dropped"))
    keep = F.filter(split, lambda x: ~F.coalesce(F.array_contains("dropped", F.xxhash64(x)), F.lit(False)))
    return rows.join(dropped, "row", "left").withColumns({"all": split, "keep": keep}).select(
        "page_id", "url", "host", F.array_join("keep", "\n").alias("text"), F.size("all").cast("bigint").alias("n_lines"),
        (F.size("all") - F.size("keep")).cast("bigint").alias("n_dropped"),
    )


def site_lines_of_pages(pages: DataFrame, **options) -> DataFrame:
    """`drop_site_lines` over the visible text of `pages` (page_id, url, html)."""
    return drop_site_lines(extract_pages(pages, all_lines), **options)
