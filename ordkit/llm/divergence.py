"""How far the word use of each source lies from that of the others in its language.

Each task folds whole documents into hash stripes: for every term, its documents and occurrences by source. A
task that holds ``HELD_BYTES`` passes its stripes on and starts anew (Lin and Dyer, *Data-Intensive Text
Processing with MapReduce*, 2010, call this in-mapper combining). Spark merges the stripes by term. The merged
stripes, dealt in blocks of bounded size, give the divergences directly: the triangular discrimination
``(p - q)**2 / (p + q)`` of smoothed shares, in whole billionths.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordkit.llm.common import broadcast_if_small, materialise, read_table

#: Terms are runs of ASCII letters and of all characters beyond ASCII, here as UTF-8 bytes.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
BETWEEN = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")
#: Text that is cut into terms at once; a longer document is read in several pieces.
PIECE_BYTES = 1 << 22
#: Rough memory of the stripes that a task holds before it passes them on.
HELD_BYTES = 128 << 20
#: Counts (terms times sources) that one task compares at once.
BLOCK_CELLS = 1 << 18

ENTRIES = "array<struct<source: string, n: bigint, docs: bigint>>"


def term_lists(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, A-Z lower-cased, in lists of bounded size."""
    start = 0
    while start < len(text):
        gap = BETWEEN.search(text, start + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        yield TERM.findall(text[start:end].lower())  # ``lower`` changes only A-Z in bytes
        start = end


def _stripes(lang: str, sources: dict[str, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    """A row for each term of a language with its entries by source."""
    terms = list(dict.fromkeys(chain.from_iterable(words for words, _ in sources.values())))
    place = dict(zip(terms, range(len(terms))))
    at = np.concatenate([np.fromiter(map(place.__getitem__, words), np.int64, len(words)) for words, _ in sources.values()])
    order = np.argsort(at, kind="stable")
    names = pa.array(list(sources), pa.string())
    owner = np.repeat(np.arange(len(sources)), [len(words) for words, _ in sources.values()])[order]
    n = np.concatenate([np.fromiter(words.values(), np.int64, len(words)) for words, _ in sources.values()])[order]
    docs = np.concatenate([np.fromiter(map(docs.__getitem__, words), np.int64, len(words)) for words, docs in sources.values()])[order]
    entries = pa.StructArray.from_arrays([names.take(pa.array(owner)), pa.array(n), pa.array(docs)], ["source", "n", "docs"])
    ends = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(terms)))])
    rows = pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(terms), pa.string()), pa.array(terms, pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)],
        ["lang", "term", "entries"],
    )
    for start in range(0, len(terms), 20_000):
        yield rows.slice(start, 20_000)


def fold_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold documents (``lang``, ``source``, ``text`` as bytes) into stripes."""
    held, folded = 0, defaultdict(dict)
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            if not text:
                continue
            words, docs = folded[lang].setdefault(source, (Counter(), Counter()))
            seen: set[bytes] = set()
            for terms in term_lists(text):
                before = len(words)
                words.update(terms)
                seen.update(terms)
                held += (len(words) - before) * (200 + sum(map(len, terms)) // (len(terms) or 1))
            docs.update(seen)
            if held > HELD_BYTES:
                for key, sources in folded.items():
                    yield from _stripes(key, sources)
                held, folded = 0, defaultdict(dict)
    for key, sources in folded.items():
        yield from _stripes(key, sources)


def share(count: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10**9 * count / size)`` for ``count <= size``, by long division, so that no product exceeds 64 bits."""
    rest, found = count, 0
    for _ in range(3):
        rest = rest * 1000
        found, rest = found * 1000 + rest // size, rest % size
    return found + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(top: int):
    """Divergences that one block of terms adds to its language's sources."""

    def compare(cells: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values("source", ignore_index=True)
        names, size, lang = groups["source"].to_numpy(), groups["size"].to_numpy(), groups["lang"][0]
        smooth = 2 * int(groups["n_terms"][0])
        row, terms = pd.factorize(cells["term"], sort=True)
        counts = np.zeros((len(terms), len(names)), np.int64)
        counts[row, pd.Index(names).get_indexer(cells["source"])] = cells["n"]
        out = []
        if len(terms):
            shares, whole = share(counts + 2, size + smooth), share(counts.sum(1) + 2, int(groups["total"][0]) + smooth)
        for s, name in enumerate(names):
            others = np.arange(s + 1, len(names))
            value = gap(shares[:, [s]], shares[:, others]).sum(0) if len(terms) else np.zeros(len(others), np.int64)
            out += [(lang, a, "pair", b, v) for o, v in zip(others, value) for a, b in ((name, names[o]), (names[o], name))]
            if len(terms):
                high = np.flatnonzero((counts[:, s] > 0) & (shares[:, s] > whole))
                value = gap(shares[high, s], whole[high])
                out += [(lang, name, "term", terms[high[i]], value[i]) for i in np.argsort(-value, kind="stable")[:top]]
        return pd.DataFrame(out, columns=["lang", "source", "part", "item", "value"])

    return compare


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language by the terms that at least ``min_docs`` of its documents hold.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls count as empty strings, repeated rows as documents of
    their own. For every (``lang``, ``source``), rows with ``part`` = ``pair`` give the divergence from each other source
    of the language, and rows with ``part`` = ``term`` the ``top`` terms that it uses more than the language as a
    whole. ``rank`` starts at 1 for the largest ``value``; ties go to the smaller ``item``. A language without such
    terms has pairs of value 0. An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], F.col("text").cast("binary").alias("text"))
    groups = docs.select("lang", "source").distinct()
    stripes = docs.mapInArrow(fold_documents, f"lang string, term binary, entries {ENTRIES}").repartition("lang", "term")
    merged = (
        stripes.select("lang", "term", F.inline("entries")).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("entries"))
    )
    merged = materialise(merged.where(F.col("docs") >= min_docs).select("lang", F.col("term").cast("string").alias("term"), "entries"))

    sizes = merged.select("lang", F.inline("entries")).groupBy("lang", "source").agg(F.sum("n").alias("size"))
    n_terms = merged.groupBy("lang").agg(F.count("*").alias("n_terms"))
    zero, whole = F.lit(0).cast("long"), Window.partitionBy("lang")
    groups = groups.join(sizes, ["lang", "source"], "left").join(n_terms, "lang", "left").withColumns(
        {"size": F.coalesce("size", zero), "n_terms": F.coalesce("n_terms", zero)})
    groups = materialise(groups.withColumns({
        "total": F.sum("size").over(whole),
        "blocks": (F.col("n_terms") * F.count("*").over(whole) / BLOCK_CELLS).cast("int") + 1,
    }))
    blocks = broadcast_if_small(materialise(groups.select("lang", "blocks").distinct()))
    cells = merged.join(blocks, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "term", F.inline("entries"))
    headers = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keys = ["lang", "block"]
    found = cells.groupBy(*keys).cogroup(headers.groupBy(*keys)).applyInPandas(
        _compare(top), "lang string, source string, part string, item string, value long")
    value = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = value.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top)).select("lang", "source", "part", "item", "value", "rank")


def divergent_sources(spark: SparkSession, root: str) -> DataFrame:
    """Divergence between the sources of each language, and the terms that mark each source."""
    return source_divergence(read_table(spark, root, "documents"))
