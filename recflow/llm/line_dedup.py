"""Removal of repeated lines: menus, footers and notices of a site, and passages that its pages share.

A short line is a template if more than a given part of the site's pages has it. A
passage, a long line, is no coincidence on two pages already. One page of the
site keeps each repeated line, so a document does not vanish with its copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recflow.llm.common import WHITE_SPACE, let, parted_by_ids, stored

#: A line of more characters is a passage. Lines of over 50 words nearly always are.
PASSAGE_LENGTH = 200


def _key(line: Column) -> Column:
    """A hash, odd for a passage; null for a blank line. White space at the ends of a line does not count."""
    return let(F.trim(line, F.lit(WHITE_SPACE)), lambda x: F.when(
        x != "", F.xxhash64(x).bitwiseAND(F.lit(-2)) + (F.char_length(x) > PASSAGE_LENGTH).cast("long")))


def _page() -> Column:
    """The id; a page without one goes by its text, below all ids."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text").bitwiseOR(F.lit(-1 << 63)))


def _is_passage() -> Column:
    return F.col("key").bitwiseAND(F.lit(1)) == 1


def repeated_lines(pages: DataFrame, host: str = "source", max_ratio: float = 0.01, least_pages: int = 5) -> tuple[DataFrame, DataFrame]:
    """What each site repeats, as two tables.

    The first has ``host`` and ``templates``: ``key`` and ``keeper``, the page that keeps
    it, of lines on more than ``max_ratio`` of the site's pages and on ``least_pages`` at
    least. A site has at most (lines a page / ``max_ratio``) of them, so a list is short.
    The second has ``on_host``, ``on_page`` and ``passages``: the keys of other passages
    that the page must leave to their keepers.
    """
    pages = pages.where(F.col(host).isNotNull())
    totals = pages.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("total"))
    keys = F.array_distinct(F.filter(F.transform(F.split("text", "\n"), _key), lambda k: k.isNotNull()))
    lines = pages.select(F.col(host).alias("host"), _page().alias("page"), F.explode(keys).alias("key"))
    counts = lines.groupBy("host", "key").agg(F.count("*").alias("n"), F.max("page").alias("keeper"))
    common = (F.col("n") >= least_pages) & (F.col("n") > max_ratio * F.col("total"))
    repeated = counts.where((F.col("n") >= least_pages) | _is_passage() & (F.col("n") > 1)).join(totals, "host")
    repeated = stored(repeated.select("host", "key", "keeper", common.alias("common")).where(F.col("common") | _is_passage()), "repeated-lines")
    templates = repeated.where("common").groupBy("host").agg(F.collect_list(F.struct("key", "keeper")).alias("templates"))
    passages = lines.where(_is_passage()).join(repeated.where("not common"), ["host", "key"]).where("page != keeper")
    passages = passages.groupBy(F.col("host").alias("on_host"), F.col("page").alias("on_page")).agg(F.collect_set("key").alias("passages"))
    return templates, passages


def drop_template_lines(pages: DataFrame, host: str = "source", max_ratio: float = 0.01, least_pages: int = 5) -> DataFrame:
    """Column ``doc`` (all of the row), ``text`` without repeated lines, ``n_lines`` and ``n_dropped``.

    Of the pages with a repeated line, the one with the greatest ``doc_id`` keeps it. Every
    page comes back, also one that had nothing but repeated lines: its text is then
    empty. Pages without a host belong to no site and stay as they are, null texts stay
    null, and repeated rows count as pages each, though all of them keep what one keeps.
    An empty table gives no rows. Other columns may have any name.
    """
    templates, passages = (stored(found, "template-lines") for found in repeated_lines(pages, host, max_ratio, least_pages))
    rows = pages.select(F.struct("*").alias("doc"), _page().alias("page"))
    some, others = parted_by_ids(rows, "page", passages.select(F.col("on_page").alias("page")))  # most texts have no such passage and stay where they are
    some = some.join(passages, (F.col(f"doc.{host}") == F.col("on_host")) & (F.col("page") == F.col("on_page")), "left")
    rows = some.select("doc", "page", "passages").unionByName(others.withColumn("passages", F.lit(None).cast("array<long>")))
    rows = rows.withColumn("lines", F.split("doc.text", "\n")).join(templates, F.col(f"doc.{host}") == F.col("host"), "left")
    others = F.transform(F.filter("templates", lambda t: t["keeper"] != F.col("page")), lambda t: t["key"])
    none = F.array().cast("array<long>")
    gone = F.concat(F.coalesce(others, none), F.coalesce("passages", none))
    rest = F.when(F.col("templates").isNull() & F.col("passages").isNull(), F.col("lines")).otherwise(
        let(gone, lambda keys: F.filter("lines", lambda x: ~F.coalesce(F.array_contains(keys, _key(x)), F.lit(False)))))
    return (rows.select("doc", F.size("lines").alias("all"), rest.alias("rest"))
            .select("doc", F.array_join("rest", "\n").alias("text"), F.greatest("all", F.lit(0)).alias("n_lines"), F.greatest(F.col("all") - F.size("rest"), F.lit(0)).alias("n_dropped")))
