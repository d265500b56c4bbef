"""Benchmark passages in training documents, found by winnowing.

Documents and benchmark items become sequences of word hashes. Of every ``SPAN`` consecutive
words, both sides keep the smallest hash among their ``GRAM``-word pieces, so any shared span of
that length shares a kept hash (Schleimer, Wilkerson and Aiken, *Winnowing*, 2003). Only about a
fifth of the pieces is joined. Documents with a match are then read again, and each of their
spans is compared in full, which extends the matches to exact hits.

Everything runs on DataFrame functions.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordkit.llm.common import materialise, read_table

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z have been lower-cased.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN = 13
GRAM = 4


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does that for pure ASCII; other texts go letter by letter."""
    other = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(text.rlike(r"[^\x00-\x7F]"), other).otherwise(F.lower(text))


def word_hashes(lowered: Column) -> Column:
    """Array with a 64-bit hash for each word of a lower-cased text; empty for null."""
    words = F.array_remove(F.split(lowered, BETWEEN_WORDS), "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def _spans(words: str, length: int) -> Column:
    """Hash of the ``length`` words from each position on; positions near the end have fewer words."""
    w = F.col(words)
    return F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, length)]))


def _fingerprints(df: DataFrame, words: str, span: int, gram: int) -> DataFrame:
    """Add ``_prints``: the distinct smallest piece hashes over all spans of ``span`` words."""
    df, width, reach = df.withColumn("_least", _spans(words, gram)), span - gram + 1, 1
    while reach < width:  # smallest of 1, 2, 4, .. pieces, then of ``width``
        shift, least = min(reach, width - reach), F.col("_least")
        df = df.withColumn("_least", F.transform(least, lambda x, i: F.least(x, F.get(least, i + shift))))
        reach += shift
    return df.withColumn("_prints", F.array_distinct("_least")).drop("_least")


def _covered(hits: Column) -> Column:
    """Words covered by spans, given as a sorted array of (start, length)."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(done, hit):
        end = hit["start"] + hit["length"]
        new = F.greatest(F.lit(0), end - F.greatest(done["end"], hit["start"]))
        return F.struct(F.greatest(done["end"], end).alias("end"), (done["n"] + new).alias("n"))

    return F.aggregate(hits, start, add, lambda done: done["n"])


def find_contamination(docs: DataFrame, items: DataFrame, span: int = SPAN, one_in: int = 20) -> DataFrame:
    """Add to every row of ``docs`` how much of it repeats benchmark ``items``.

    A window is ``span`` consecutive words of an item; an item with fewer words is one window.
    ``n_words`` counts a document's words, ``n_hit`` those inside any occurrence of a window, and
    ``items`` lists the ids of the items found, as sorted strings. ``contaminated`` is true if
    at least one word in ``one_in`` is hit.

    ``docs`` needs ``doc_id`` and ``text``; ``items`` needs ``item_id`` and ``text``. Null and empty
    texts have no words and no hits. Rows with equal id and text get equal results. Columns of
    ``docs`` named like the added ones are replaced. An item shorter than ``span`` lowers the span that
    the fingerprints guarantee to its length, which keeps more of them.
    """
    docs = docs.drop("n_words", "n_hit", "items", "contaminated")
    item_words = items.select("item_id", word_hashes(fold_ascii(F.col("text"))).alias("_w"))
    item_words = materialise(item_words.withColumn("_length", F.least(F.size("_w"), F.lit(span))).where(F.col("_length") > 0))
    lengths = sorted(r[0] for r in item_words.select("_length").distinct().collect())  # at most ``span`` numbers
    #: Rows with equal id and text are one; hashes also match where the id or the text is null.
    keys = {"_id": F.xxhash64("doc_id"), "_text": F.xxhash64("text")}
    on = list(keys)
    empty = F.array().cast("array<string>")
    if not lengths:
        counted = docs.withColumn("n_words", F.size(word_hashes(fold_ascii(F.col("text")))).cast("long"))
        return counted.withColumns({"n_hit": F.lit(0).cast("long"), "items": empty, "contaminated": F.lit(False)})

    sure, gram = lengths[0], min(GRAM, lengths[0])
    # Fingerprints ignore case beyond ASCII too, which is cheaper and only adds suspects.
    sketch = docs.withColumns(keys).select(*on, word_hashes(F.lower("text")).alias("_w"))
    sketch = _fingerprints(sketch, "_w", sure, gram)
    sketch = materialise(sketch.select(*on, F.size("_w").cast("long").alias("n_words"), "_prints").dropDuplicates(on))
    item_prints = _fingerprints(items.select(word_hashes(F.lower("text")).alias("_w")), "_w", sure, gram).select(F.explode_outer("_prints").alias("_print")).distinct()
    suspects = (
        sketch.select(*on, F.explode("_prints").alias("_print"))
        .join(item_prints, "_print", "left_semi").select(*on).distinct()
    )

    def windows(df: DataFrame, n: int, *keep: str) -> DataFrame:
        """A row for each span of ``n`` words. An outer generator, as Spark would repeat the work of an inner one in a filter."""
        whole = df.withColumn("_all", _spans("_w", n)).withColumn("_all", F.slice("_all", F.lit(1), F.greatest(F.size("_w") - n + 1, F.lit(0))))
        return whole.select(*keep, F.lit(n).alias("_length"), F.posexplode_outer("_all")).toDF(*keep, "_length", "_start", "_span")

    # One row per window, so that a passage shared by many items doesn't multiply a document's rows.
    item_windows = (
        reduce(DataFrame.unionByName, [windows(item_words.where(F.col("_length") == n), n, "item_id") for n in lengths])
        .groupBy("_span", "_length").agg(F.collect_set(F.col("item_id").cast("string")).alias("_items"))
    )
    suspect_words = (
        docs.withColumns(keys).select(*on, "text").join(suspects, on, "left_semi")
        .dropDuplicates(on).select(*on, word_hashes(fold_ascii(F.col("text"))).alias("_w"))
    )
    doc_spans = reduce(DataFrame.unionByName, [windows(suspect_words, n, *on) for n in lengths])
    hits = (
        doc_spans.join(item_windows, ["_span", "_length"]).groupBy(*on)
        .agg(
            F.sort_array(F.collect_list(F.struct(F.col("_start").alias("start"), F.col("_length").alias("length")))).alias("_hits"),
            F.collect_set("_items").alias("_found"),
        )
        .select(*on, _covered(F.col("_hits")).cast("long").alias("n_hit"),
                F.sort_array(F.array_distinct(F.flatten("_found"))).alias("items"))
    )
    per_text = sketch.drop("_prints").join(hits, on, "left").withColumns(
        {"n_hit": F.coalesce("n_hit", F.lit(0)), "items": F.coalesce("items", empty)}
    )
    enough = (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
    return docs.withColumns(keys).join(per_text, on, "left").drop(*on).withColumn("contaminated", enough)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the words that repeat benchmark passages and a digest of the items found."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
