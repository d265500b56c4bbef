"""Source divergence, line removal and hard negatives on small made-up rows against brute-force answers."""

import random
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordkit.llm import divergence, hardnegatives
from ordkit.llm.divergence import source_divergence
from ordkit.llm.hardnegatives import hard_negatives, scaled
from ordkit.llm.linededup import CuckooFilter, LineIndex

DOCS = "doc_id long, text string, lang string, source string, n_lines long"
WORDS = ["Haus", "haus", "straße", "Über", "river", "RIVER", "don't", "x1y", "水", "a", "b", "c", "d", "e"]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def made_up_docs():
    """Texts drawn from few words, and null, empty and repeated rows."""
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(WORDS, [rng.random() for _ in WORDS], k=rng.randint(0, 30))), rng.choice(["en", "de"]), rng.choice("pqr"), 1) for i in range(150)]
    return [*rows, (900, None, None, None, None), (901, "", "en", "empty", 0), (902, "river", "fr", "p", 1), (902, "river", "fr", "q", 1), rows[0]]


def brute_divergence(rows, min_docs, top):
    docs, counts, groups = Counter(), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text or ""))
        docs.update((lang, t) for t in set(terms))
        counts[lang, source].update(terms)
        groups[lang].add(source)
    found = []
    for lang, sources in groups.items():
        kept = [t for (own, t), n in docs.items() if own == lang and n >= min_docs]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            size = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // size for t in kept}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(sum(gap(p[s][t], p[o][t]) for t in kept), o) for o in sources - {s}]
            terms = [(gap(p[s][t], q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, values, n in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:n]
                found += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ordered)]
    return sorted(found)


@pytest.mark.parametrize("small", [False, True])
def test_divergence_equals_brute_force(spark, monkeypatch, small):
    if small:  # texts cut into pieces, stripes passed on after each document, and terms dealt over blocks
        monkeypatch.setattr(divergence, "BLOCK_CELLS", 6)
        monkeypatch.setattr(divergence, "PIECE_BYTES", 7)
        monkeypatch.setattr(divergence, "HELD_BYTES", 0)
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, DOCS)
    assert sorted(map(tuple, source_divergence(docs, 4, 3).collect())) == brute_divergence(rows, 4, 3)
    assert source_divergence(docs.limit(0)).count() == 0


def test_pieces_of_a_text_hold_all_terms_once(monkeypatch):
    monkeypatch.setattr(divergence, "PIECE_BYTES", 5)
    text = "Ein sehr langes Wortungetüm, und-noch 1eins".encode()
    assert [t for terms in divergence.term_lists(text) for t in terms] == divergence.TERM.findall(text.lower())


def test_shares_are_exact_beyond_64_bits():
    count, size = np.array([10**14 + 7, 3]), np.array([10**15 + 1, 7])
    assert divergence.share(count, size).tolist() == [1 + 10**9 * int(c) // int(s) for c, s in zip(count, size)]


def line_rows():
    """Documents of a few lines that many repeat, with odd white space and case, and null, empty and repeated rows."""
    rng = random.Random(8)
    lines = [f"Line number {i} of the footer" for i in range(12)] + ["short", "", "ÄÖÜ" * 6 + "x", "ÄÖÜ" * 7]
    rows = []
    for i in range(80):
        chosen = [rng.choice([str, str.upper, lambda s: f"  {s}\r"])(rng.choice(lines)) for _ in range(rng.randint(1, 8))]
        rows.append((i, "\n".join([*chosen, f"only document {i} has this line"]), "en", "s", 1))
    return [*rows, (900, None, None, None, None), (901, "", "en", "s", 0), rows[3], (None, rows[5][1], "en", "s", 2)]


def brute_lines(rows, held):
    def keys(text):
        return [lowered(line.strip(" \t\n\v\f\r")) for line in (text or "").split("\n")]

    holders = defaultdict(set)
    for doc_id, text, *_ in held:
        for key in keys(text):
            if doc_id is not None and len(key) >= 20:
                holders[key].add(doc_id)
    found = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys(text)) if doc_id is None or len(holders[key]) < 3 or doc_id == max(holders[key])]
        found.append((str(doc_id), "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found)


def cleaned(index, docs):
    return sorted((str(r["doc_id"]), r["text"], r["n_lines"], r["n_dropped"]) for r in index.without_repeats(docs).collect())


@pytest.mark.parametrize("hot", [2, 10_000])
def test_repeated_lines_equal_brute_force_through_inserts_and_deletions(spark, tmp_path, monkeypatch, hot):
    monkeypatch.setattr("ordkit.llm.linededup.HOT", hot)
    monkeypatch.setattr("ordkit.llm.linededup.SHARD_LINES", 20)
    rows = line_rows()
    docs = spark.createDataFrame(rows, DOCS)
    index = LineIndex(spark, str(tmp_path / "lines"))
    first = docs.where("doc_id < 30 or doc_id = 900")
    index.insert(first)
    before = sorted(map(tuple, index.counts().collect()))
    assert cleaned(index, docs) == brute_lines(rows, [r for r in rows if r[0] is not None and (r[0] < 30 or r[0] == 900)])
    later = docs.where("not (doc_id < 30 or doc_id = 900)")
    index.insert(later)
    assert cleaned(index, docs) == brute_lines(rows, rows)
    index.delete(later)
    assert sorted(map(tuple, index.counts().collect())) == before
    index.insert(later)
    index.delete(docs.where("doc_id in (79, 78, 901)"))
    assert cleaned(index, docs) == brute_lines(rows, [r for r in rows if r[0] not in (79, 78, 901)])


def test_no_documents_hold_no_lines(spark, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    index = LineIndex(spark, str(tmp_path / "lines"))
    index.insert(docs)
    index.delete(docs)
    assert index.without_repeats(docs).count() == 0 and index.counts().count() == 0


def test_cuckoo_filter_forgets_only_what_was_removed(monkeypatch):
    monkeypatch.setattr(CuckooFilter, "BUCKETS", 1 << 8)
    hashes = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64))
    known = CuckooFilter()
    for part in np.array_split(hashes, 7):
        known.add(part)
    assert len(known.tables) > 1 and known.has(hashes).all()
    known = CuckooFilter(known.slots())
    known.remove(hashes[::2])
    assert known.has(hashes[1::2]).all() and known.has(hashes[::2]).mean() < 0.05
    known.remove(hashes[1::2])
    assert not any(t.any() for t in known.tables)


def vector_rows():
    """Vectors in loose groups of several lengths, with ties, repeated, null, not finite and other odd ones."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = [(int(i), int(rng.integers(0, 4)), ((centres[i % 6] + rng.normal(size=8) * 0.3) * rng.choice([0.2, 1, 3])).tolist()) for i in range(600)]
    rows += [(600 + i, i % 4, rows[i][2]) for i in range(30)]
    rows += [(700, None, rows[0][2]), (710, 1, None), (720, 1, [float("nan")] * 8), (730, 1, [None] * 8), (740, 2, [0.0] * 8), (750, 1, [1.0]), (760, 9, rows[0][2]), rows[10]]
    return rows


def brute_negatives(rows, k, percent):
    usable = {i: (label, np.floor(256 * np.array(x)).astype(int)) for i, label, x in rows
              if label is not None and x is not None and len(x) == 8 and None not in x and np.isfinite(x).all()}
    found = []
    for a, (label, x) in usable.items():
        if a % 10:
            continue
        scores = sorted((-int(x @ y), i, other) for i, (other, y) in usable.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2] == label][:k]:
            fits = [(-n, i) for n, i, other in scores if other != label and percent * -p <= 100 * -n <= 100 * -p][:k]
            found += [(a, positive, rank, i, -p, n) for rank, (n, i) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [8192, 100])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    for name in ("BLOCK_ROWS", "BLOCK_ANCHORS"):
        monkeypatch.setattr(hardnegatives, name, block)
    monkeypatch.setattr(hardnegatives, "FIRST", min(block // 4, 128))
    rows = vector_rows()
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("rank", F.lit(uuid.uuid4().hex))
    is_anchor = F.col("vec_id") % 10 == 0
    got = hard_negatives(scaled(vectors), is_anchor, 3, 3, 80)
    assert sorted(map(tuple, got.collect())) == brute_negatives(rows, 3, 80)
    assert hard_negatives(scaled(vectors.limit(0)), is_anchor).count() == 0


def test_only_few_rows_are_scored():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 16))[np.arange(4000) % 40] ** 3 + 0.2 * rng.normal(size=(4000, 16))
    codes = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(int)
    block = hardnegatives.Block(pd.DataFrame({"vec_id": range(4000), "label": 0, "codes": list(codes)}))
    for anchor in codes[:40]:
        least = 0.8 * anchor @ anchor
        found = block.candidates(anchor, least)
        assert set(np.flatnonzero(block.codes @ anchor >= least)) <= set(found) and len(found) < 1000
