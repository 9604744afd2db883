"""Removal of lines that repeat across the pages of one site.

A line's frequency is taken relative to its site: the number of the site's
pages that hold the line, divided by the number of its pages. Lines above a
boilerplate ratio are cut from every page of that site. Short sentences recur by
chance, long passages hardly ever do, so the ratio falls with a line's length.
Licence and rights notices are short and rare, but stand at the end of nearly
every page that has them, on any site; much fewer pages are enough for those.

Copies and near copies count as one page, so an article that was copied often
is not mistaken for boilerplate. A sketch of a few runs of words stands for each
page. Pages belong to one family if most of their sketch is shared; pages that
have just a menu or a notice in common don't.

Only DataFrame functions are used. Lines travel as 64-bit hashes; the texts
themselves are not shuffled as long as the table of boilerplate lines is small
enough for Spark to broadcast it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.session import checkpointed, read_table

#: Lines of up to ``SHORT_LINE`` characters on more than this share of a site's pages are boilerplate.
MAX_SHARE = 0.2
SHORT_LINE = 80
#: With every so many characters beyond that, the share halves.
HALVING = 30
#: On fewer pages than this, a line is never boilerplate, however small the site.
MIN_PAGES = 5
#: Share and number of a site's pages for lines that end a page wherever they occur.
MAX_ENDING_SHARE = 0.003
MIN_ENDING_PAGES = 2
#: Such a line is the last one on this share of all pages that hold it, and these are so many over all sites.
ENDING_RATE = 0.95
ENDING_PAGES = 20
#: Runs of words that stand for a page, and the words in each.
SKETCH_RUNS = 32
RUN_WORDS = 6
#: Pages are of one family if they share this part of their runs.
FAMILY_PART = 0.6


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _sketch(text: Column) -> Column:
    """The smallest hashes of all runs of words; of the whole text if it is short."""
    starts = lambda words: F.sequence(F.lit(0), F.greatest(F.size(words) - RUN_WORDS, F.lit(0)))
    runs = lambda words: F.transform(starts(words), lambda at: F.xxhash64(*[F.get(words, at + i) for i in range(RUN_WORDS)]))
    split_once = F.transform(F.array(F.split(F.trim(text), r"\s+")), runs)  # as a lambda's variable, the list isn't split anew for each run
    return F.slice(F.sort_array(F.array_distinct(split_once[0])), 1, SKETCH_RUNS)


def _page_lines(pages: DataFrame, site: str, text: str) -> DataFrame:
    """``(site, page, lines, sketch)`` of every distinct text, with each line's hash, length and whether it is the last."""
    hashed = lambda line, last: F.struct(F.xxhash64(line).alias("line"), F.length(line).alias("size"), last.alias("last"))
    lines = F.filter(F.transform(_lines(F.col(text)), F.trim), lambda line: line != "")
    return (
        pages.where(F.col(site).isNotNull() & F.col(text).isNotNull())
        .select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), lines.alias("texts"), _sketch(F.col(text)).alias("sketch"))
        .select(
            "site",
            "page",
            F.transform(F.array_distinct("texts"), lambda line: hashed(line, line == F.element_at("texts", -1))).alias("lines"),
            "sketch",
        )
        .dropDuplicates(["site", "page"])
    )


def _families(page_lines: DataFrame) -> DataFrame:
    """``(site, page, family)`` of the pages that have most of their runs in common with others.

    A page's runs are put in order of how many of the site's pages have them.
    The one at ``FAMILY_PART`` of the list is common only if most of the page
    is. The family's name is the commonest run that isn't much commoner than
    this one, as a menu's would be.
    """
    runs = page_lines.select("site", "page", F.explode("sketch").alias("run"))
    common = runs.groupBy("site", "run").count()
    ordered = F.sort_array(F.collect_list(F.struct("count", "run")), asc=False)
    typical = F.get("runs", F.floor(F.size("runs") * FAMILY_PART).cast("int"))["count"]
    return (
        runs.join(common, ["site", "run"])
        .groupBy("site", "page")
        .agg(ordered.alias("runs"))
        .withColumn("typical", typical)
        .where("typical > 1")
        .select("site", "page", F.get(F.filter("runs", lambda r: r["count"] <= 2 * F.col("typical")), F.lit(0))["run"].alias("family"))
    )


def boilerplate_lines(
    pages: DataFrame,
    site: str,
    text: str,
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    max_ending_share: float = MAX_ENDING_SHARE,
    ending_pages: int = ENDING_PAGES,
) -> DataFrame:
    """``(site, boilerplate)``: the hashes of each site's boilerplate lines.

    Blank lines and pages without a site or text don't count.
    """
    page_lines = checkpointed(pages.sparkSession, _page_lines(pages, site, text))
    grouped = checkpointed(
        pages.sparkSession, page_lines.drop("sketch").join(_families(page_lines), ["site", "page"], "left").withColumn("family", F.coalesce("family", "page"))
    )
    totals = grouped.select("site", "family").distinct().groupBy("site").agg(F.count("*").alias("n_pages"))
    several = F.size("lines") > 1
    counts = (
        grouped.select("site", "family", several.alias("several"), F.explode("lines").alias("line"))
        .groupBy("site", "family", "line.line", "line.size")
        .agg(F.max(F.col("several").cast("int")).alias("several"), F.max((F.col("several") & F.col("line.last")).cast("int")).alias("last"))
        .groupBy("site", "line", "size")
        .agg(F.count("*").alias("n"), F.sum("several").alias("several"), F.sum("last").alias("last"))
    )
    recurring = checkpointed(pages.sparkSession, counts)
    endings = (
        recurring.groupBy("line")
        .agg(F.sum("several").alias("several"), F.sum("last").alias("last"))
        .where((F.col("several") >= ending_pages) & (F.col("last") >= ENDING_RATE * F.col("several")))
        .select("line", F.lit(True).alias("ends"))
    )
    ends = F.coalesce("ends", F.lit(False))
    allowed = max_share * F.pow(F.lit(0.5), F.greatest(F.col("size") - SHORT_LINE, F.lit(0)) / HALVING)
    return (
        recurring.where(F.col("n") >= min(min_pages, MIN_ENDING_PAGES))
        .join(endings, "line", "left")
        .join(totals, "site")
        .where(
            ((F.col("n") >= min_pages) & (F.col("n") > allowed * F.col("n_pages")))
            | (ends & (F.col("n") >= MIN_ENDING_PAGES) & (F.col("n") > max_ending_share * F.col("n_pages")))
        )
        .groupBy("site")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate_lines(pages: DataFrame, site: str = "source", text: str = "text", **limits: float) -> DataFrame:
    """Cut every site's boilerplate lines from its pages; add ``n_lines_dropped``.

    ``limits`` are those of ``boilerplate_lines``. All rows and other columns
    stay, repeated rows too. Pages without a site, without a text or without
    such lines keep their text as it is; a page of nothing but boilerplate keeps
    an empty text.
    """
    found = checkpointed(pages.sparkSession, boilerplate_lines(pages, site, text, **limits))
    rest = [c for c in pages.columns if c.lower() != "n_lines_dropped"]
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"))
    own_text = F.col("row").getField(text)
    kept = F.filter(_lines(own_text), lambda line: ~F.array_contains("boilerplate", _line_hash(line)))
    cut = F.col("boilerplate").isNotNull() & own_text.isNotNull()
    as_before = lambda c: F.col("row").getField(c)
    return (
        rows.join(found, F.col("row").getField(site) == F.col("site"), "left")
        .withColumn("kept", F.when(cut, kept))
        .select(
            *[(F.when(cut, F.array_join("kept", "\n")).otherwise(own_text) if c == text else as_before(c)).alias(c) for c in rest],
            F.when(cut, F.size(_lines(own_text)) - F.size("kept")).otherwise(0).alias("n_lines_dropped"),
        )
    )


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document without the boilerplate lines of its source.

    Columns: doc_id, source, text and n_lines_dropped.
    """
    return drop_boilerplate_lines(read_table(spark, root, "documents").select("doc_id", "source", "text"))


def clean_lines(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents with their boilerplate lines removed, in their own columns; ``n_chars`` follows the text."""
    cleaned = drop_boilerplate_lines(documents)
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(*documents.columns)
