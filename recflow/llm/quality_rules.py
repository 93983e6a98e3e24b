"""Quality rules whose cutoffs follow the data.

Signals are counted for each whole text with Spark functions. A mergeable
quantile sketch of each signal is kept for every language and source; small
groups borrow the merged sketch of their language, and that of all documents
if the language is small too. A document goes if a signal lies far above the
upper quartile of its group, counted in spreads between the quartiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recflow.llm.common import WHITE_SPACE, WORD, count_chars, let, stored

SYMBOLS = "#*$%&|<>"
#: Ratios that are cut when they lie too high, with the least spread that counts as one.
RATIOS = {"symbols": 0.05, "capitals": 0.05, "shouts": 0.05, "same_lines": 0.15, "same_words": 0.1, "word_length": 0.5}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(words: Column) -> Column:
    """How many words stand in three-word windows that the text has twice or more."""
    windows = lambda ws: F.slice(F.transform(ws, lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2))), 1, F.size(ws) - 2)
    again = lambda s: F.filter(F.transform(s, lambda x, i: F.when((x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]), x["i"])), lambda i: i.isNotNull())
    covered = lambda hs: let(F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
                             lambda s: F.size(F.array_distinct(F.flatten(F.transform(again(s), lambda i: F.array(i, i + 1, i + 2))))))
    count = lambda ws: let(windows(ws), lambda hs: F.when(F.size(F.array_distinct(hs)) < F.size(hs), covered(hs)).otherwise(0))
    return let(words, lambda ws: F.when(F.size(ws) > 3, count(ws)).otherwise(0))


def with_signals(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Columns ``doc`` (all of the row), ``COUNTS``, ``base_failed`` and ``RATIOS`` (null without words)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, WHITE_SPACE, "") != "")
    counted = docs.select(
        F.struct(*(docs[c] for c in docs.columns if keep_text or c != "text")).alias("doc"),
        let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda ws: F.struct(F.size(ws).alias("n"), _repeated_words(ws).alias("again"))).alias("words"),
        F.char_length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        count_chars(text, SYMBOLS).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))).alias("lines"),
        count_chars(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"), count_chars(text, "!?").alias("n_shouts"),
    )
    n = F.col("words.n")
    return counted.select(
        "doc", n.cast("long").alias("n_words"), "word_chars", "n_symbols", F.col("lines.again").cast("long").alias("n_dup_lines"), F.col("words.again").cast("long").alias("n_repeat_words"),
        ((n < 50) | (100 * F.col("words.again") > 50 * n)).alias("base_failed"),
        *(F.when(n > 0, of / over).alias(name) for name, of, over in (
            ("symbols", F.col("n_symbols"), n), ("capitals", F.col("n_capitals"), F.col("word_chars")), ("shouts", F.col("n_shouts"), n),
            ("same_lines", F.col("lines.again"), F.col("lines.n")), ("same_words", F.col("words.again"), n), ("word_length", F.col("word_chars"), n))),
    )


def thresholds(signals: DataFrame, spreads: float = 4.0, least_rows: int = 200) -> DataFrame:
    """The highest value each ratio may have, by ``lang`` and ``source``."""
    sketches = stored(signals.where("n_words > 0").groupBy(F.col("doc.lang").alias("lang"), F.col("doc.source").alias("source"))
                      .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATIOS)), "quality-sketches")

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*(F.col(k).alias(f"of_{k}") for k in keys)).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(r).alias(r) for r in RATIOS))

    def cut(ratio: str, least: float) -> Column:
        sketch = F.when(F.col("own.n") >= least_rows, F.col(f"own.{ratio}")).when(F.col("tongue.n") >= least_rows, F.col(f"tongue.{ratio}")).otherwise(F.col(f"every.{ratio}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + spreads * F.greatest(high - low, F.lit(least))).alias(f"max_{ratio}")

    return (sketches.alias("own").join(merged("lang").alias("tongue"), F.col("own.lang").eqNullSafe(F.col("tongue.of_lang")))
            .join(F.broadcast(merged().alias("every")), F.lit(True))  # one row
            .select("own.lang", "own.source", *(cut(r, least) for r, least in RATIOS.items())))


def judge(docs: DataFrame, spreads: float = 4.0, least_rows: int = 200, keep_text: bool = False) -> DataFrame:
    """The signals of each row of ``docs`` and ``kept``, false for rejected documents.

    ``docs`` needs ``text``, ``lang`` and ``source``; other columns may have any
    name and come back inside ``doc``, the text only if ``keep_text``. A null text has no words and fails, like
    any text of under 50 words. Null languages and sources form groups of their
    own. Repeated rows are judged alike, and an empty table gives no rows.
    """
    signals = stored(with_signals(docs, keep_text), "quality-signals")
    limits = stored(thresholds(signals, spreads, least_rows), "quality-limits")
    low_enough = [F.col(r) <= F.col(f"max_{r}") for r in RATIOS]
    kept = ~F.col("base_failed")
    for ok in low_enough:
        kept = kept & F.coalesce(ok, F.lit(False))
    joined = signals.join(limits, F.col("doc.lang").eqNullSafe(limits.lang) & F.col("doc.source").eqNullSafe(limits.source), "left")
    return joined.select("doc", *COUNTS, "base_failed", *RATIOS, kept.alias("kept"))


def keep_good(docs: DataFrame, spreads: float = 4.0, least_rows: int = 200) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their own columns only."""
    return judge(docs, spreads, least_rows, keep_text=True).where("kept").select("doc.*")
