"""Boilerplate lines by their frequency within a site.

A line counts as boilerplate of a host if it stands on more than ``max_ratio`` of
the host's different pages (menus, footers, licence notes). Such lines are dropped from
every page of the host. Copies of a page count as one, so that a page isn't emptied for
being copied often. All steps are built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import checkpoint

# Licence notes stand on about 0.8% of a site's pages. Lines of a word or two repeat by chance on up to 5%.
MAX_RATIO = 0.005
MAX_RATIO_SHORT = 0.1
MIN_PAGES = 5
# Boilerplate lines of all hosts together that may be broadcast, 8 bytes each.
BROADCAST_LINES = 1_000_000


def _key(line: Column) -> Column:
    """Hash of a line without the white space around it. It is odd for lines of one or two words."""
    line = F.trim(line)
    short = (F.substring_index(line, " ", 2) == line).cast("long")
    return F.shiftleft(F.xxhash64(line), 1).bitwiseOR(short)


def boilerplate(pages: DataFrame, host_col: str, text_col: str, max_ratio: float = MAX_RATIO,
                min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, lines): hashes of each host's boilerplate lines; hosts without any are absent.

    A line of one or two words needs a share of ``MAX_RATIO_SHORT``, if that is more. Pages of a host with
    the same lines count once. Only 64-bit hashes are shuffled. Copies and
    counts are merged within each task first, so a host with a third of all pages, or a
    line on all of them, stays cheap.
    """
    text = F.split(F.col(text_col), "\n")
    lines = F.array_distinct(F.transform(F.filter(text, lambda x: F.trim(x) != ""), _key))
    rows = (pages.select(F.col(host_col).alias("host"), F.coalesce(lines, F.array().cast("array<bigint>")).alias("lines"))
            .groupBy("host", F.xxhash64("lines").alias("page")).agg(F.first("lines").alias("lines")))
    counts = (rows.select("host", F.explode("lines").alias("line")).groupBy("host", "line")
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages))
    totals = rows.groupBy(F.col("host").alias("of")).agg(F.count(F.lit(1)).alias("pages"))
    return (counts.join(totals, F.col("host").eqNullSafe(F.col("of")))
            .where(F.col("n") > F.col("pages") * F.when(F.col("line") % 2 != 0, max(max_ratio, MAX_RATIO_SHORT)).otherwise(max_ratio))
            .groupBy("host").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(pages: DataFrame, host_col: str, text_col: str = "text", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES, dropped_col: str | None = None) -> DataFrame:
    """``pages`` with the boilerplate lines of each host taken out of ``text_col``.

    A line is compared without the white space around it, and counts once per page
    however often it stands there, and once for all copies of a page; all its occurrences go. Blank lines stay. A line
    needs ``min_pages`` pages as well, so that small sites aren't emptied, and short ones a larger share (see ``boilerplate``). Rows with a
    NULL host form one host. NULL texts stay NULL and count as one empty page. Rows, their
    order of columns and all other columns are kept. ``dropped_col`` adds the number
    of lines taken out.
    """
    known = checkpoint(boilerplate(pages, host_col, text_col, max_ratio, min_pages).select(
        F.col("host").alias("_boilerplate_host"), F.col("lines").alias("_boilerplate_lines")))
    if known.agg(F.coalesce(F.sum(F.size("_boilerplate_lines")), F.lit(0))).first()[0] <= BROADCAST_LINES:
        known = F.broadcast(known)
    text = F.split(F.col(text_col), "\n")
    # By hash, the few boilerplate lines that the page itself has; only those are searched for each line.
    found = F.array_intersect(F.transform(text, _key), F.col("_boilerplate_lines"))
    kept = F.filter(text, lambda line: ~F.array_contains(F.col("_boilerplate_found"), _key(line)))
    some = F.size("_boilerplate_found") > 0
    columns = [F.when(some, F.array_join(kept, "\n")).otherwise(F.col(text_col)).alias(c)
               if c == text_col else F.col(f"`{c}`") for c in pages.columns]
    if dropped_col:
        columns.append(F.when(some & F.col(text_col).isNotNull(), F.size(text) - F.size(kept))
                       .otherwise(F.lit(0)).alias(dropped_col))
    joined = pages.join(known, F.col(host_col).eqNullSafe(F.col("_boilerplate_host")), "left")
    return joined.withColumn("_boilerplate_found", found).select(*columns)
