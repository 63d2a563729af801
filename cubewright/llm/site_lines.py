"""Remove lines that recur over the pages of one site: menus, footers and notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.llm.storage import stored

MAX_SHARE = 0.08
MIN_PAGES = 5


def _hash(line: F.Column) -> F.Column:
    return F.xxhash64(F.trim(line))


def frequent_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text", max_share: float = MAX_SHARE,
                   min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site, the hashes of lines on more than `max_share` of its pages, and on `min_pages` at least.

    Pages with the same text count once, so that copies of a page don't turn
    its text into boilerplate. A site's list has at most (mean lines per
    page) / `max_share` entries, however many pages it has.
    """
    pages = (docs.where(F.trim(text_col) != "")
             .groupBy(F.col(site_col).alias("site"), F.xxhash64(text_col).alias("text_hash"))
             .agg(F.first(F.array_distinct(F.transform(F.filter(F.split(text_col, "\n"), lambda x: F.trim(x) != ""),
                                                       _hash))).alias("lines")))
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    counts = pages.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("n"))
    return (counts.where(F.col("n") >= min_pages).alias("c")
            .join(totals.alias("t"), F.expr("c.site <=> t.site"))
            .where(F.col("n") > F.col("pages") * max_share)
            .groupBy("c.site").agg(F.collect_list("line").alias("frequent")))


def drop_frequent_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text", max_share: float = MAX_SHARE,
                        min_pages: int = MIN_PAGES, count_col: str | None = None) -> DataFrame:
    """Remove from every text the lines that are frequent on its site; returns all rows with all columns.

    Lines compare without blanks around them; blank lines stay. A text made up
    of frequent lines alone is a copied page rather than boilerplate around
    content, and stays whole. Rows without a site form a site of their own.
    Null and empty texts stay as they are. `count_col` receives the number of
    removed lines, if named.
    """
    frequent = stored(frequent_lines(docs, site_col, text_col, max_share, min_pages))
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(frequent.alias("f"), F.col("row")[site_col].eqNullSafe(F.col("f.site")), "left")
    text = F.col("row")[text_col]
    lines = F.split(text, "\n")
    left = F.filter(lines, lambda x: ~F.array_contains("f.frequent", _hash(x)))
    joined = joined.withColumn("left", F.when(F.col("f.frequent").isNotNull() & text.isNotNull(), left))
    cleaned = F.exists("left", lambda x: F.trim(x) != "")
    removed = F.when(cleaned, F.size(lines) - F.size("left")).otherwise(0)
    new = F.when(cleaned, F.array_join("left", "\n")).otherwise(text)
    columns = [(new if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns]
    return joined.select(*columns, *([removed.cast("long").alias(count_col)] if count_col else []))
