"""A data folder with a few documents made up for the tests."""

import numpy as np

WORDS = ["alpha", "beta", "gamma", "delta", "eps", "zeta", "eta", "theta", "iota", "kappa", "Λόγος", "naïve", "数据"]


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + "."


def odd_texts():
    """Null, empty and blank texts, copies that differ in white space, marks, other scripts and 1.5 MB in one text."""
    return [None, "", " \n\t", "\n", "a\n\nb", "a \n b", "a\t\x0bb", "no end", "ends\n", "<P> is taken", "x<", "P>\n<\nS>", prose(1, 200).replace(" eps", "\n"),
            prose(1, 200).replace(" eps", "\n"), "\r\n".join(prose(i, 9) for i in range(30)), prose(3, 250_000).replace(" iota", "\n"), "é\n" * 40, "🙂\n🙂"]


def write_documents(spark, path, texts):
    rows = [(7 * i + 1, t, "en", "site", "x", "y", i % 3) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, form string, digest string, n int").write.mode("overwrite").parquet(f"{path}/documents.parquet")
    return {r[0]: r[1] or "" for r in rows}
