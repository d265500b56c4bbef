"""Every pipeline stage on small made-up tables with null, empty, repeated and id-less rows, and on an empty table."""

import random

import pytest

import corpus_pipeline

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("l", "n", "r", "st")]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def text(rng, n, words=WORDS):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Clean documents, junk with label 0, toxic ones with an invented insult, copies, and one that repeats the benchmark."""
    rng, folder = random.Random(2), tmp_path_factory.mktemp("tables")
    passage = text(rng, 40)
    clean = [text(rng, 60) for _ in range(120)]
    junk = [text(rng, 60, ["zzx", "qqv", "1x1", "$$"]) for _ in range(60)]
    toxic = [text(rng, 50) + " vrakko vrakko" for _ in range(60)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate([*clean, *junk, *toxic])]
    labels = [(i, int(not 120 <= i < 180), int(i >= 180)) for i in range(240)]
    copy = clean[0]
    rows += [(500, copy, "en", "s0", 1), (None, copy, "en", "s1", 1), (None, copy, "en", "s1", 1), rows[1],
             (None, clean[2] + " " + clean[3], None, None, None), (None, clean[2] + " " + clean[3], "de", "s9", None),
             (501, passage, "en", "s2", 1), (502, None, None, None, None), (503, "", "en", "s0", 0)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_take_odd_rows_and_empty_tables(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns + (["copy"] if name == "mix" else [])
        assert stage(spark, docs, root).columns == columns
        assert stage(spark, docs.limit(0), root).count() == 0, name


def ids(df):
    return [r["doc_id"] for r in df.collect()]


def test_filters_drop_what_they_are_for(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    good = ids(corpus_pipeline.keep_good_quality(spark, docs, root))
    assert not set(range(120, 180)) & set(good) and len(set(range(120)) & set(good)) > 115
    mild = ids(corpus_pipeline.drop_toxic(spark, docs, root))
    assert len(set(range(180, 240)) & set(mild)) < 3 and len(set(range(120)) & set(mild)) > 115
    unseen = ids(corpus_pipeline.drop_contaminated(spark, docs, root))
    assert len(unseen) == docs.count() - 1 and 501 not in unseen


def test_one_document_of_each_group_stays(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, root).collect()
    first = next(r["text"] for r in kept if r["doc_id"] == 0)
    assert [r["doc_id"] for r in kept if r["text"] == first] == [0]
    assert sum(r["doc_id"] == 1 for r in kept) == 1
    assert sum(r["doc_id"] is None for r in kept) == 1
    assert {502, 503} <= {r["doc_id"] for r in kept}


def test_all_stages_in_a_row(spark, root):
    mixed = corpus_pipeline.run(spark, root)
    assert mixed.count() and mixed.where("copy > 3 or copy < 1").count() == 0
    assert not set(range(120, 240)) & set(ids(mixed)) - set(range(180, 183)) and 501 not in ids(mixed)
