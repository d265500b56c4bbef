"""Text operators on small made-up rows, odd ones included, against brute-force answers and round trips."""

import hashlib
import os
import random
import re
import tempfile
import time
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordkit.llm.chat import digest_chats, escape, format_chats, load_encoder, unescape
from ordkit.llm.components import components
from ordkit.llm.contamination import find_contamination
from ordkit.llm.extraction import extract_text, main_text
from ordkit.llm.mixing import mix_sources, water_fill, word_count
from ordkit.llm.neardup import near_duplicates
from ordkit.llm.neighbours import search
from ordkit.llm.quality import fit_quality, score_quality
from ordkit.llm.toxicity import best_threshold, fit_toxicity, score_toxicity, within
from ordkit.llm.warc import read_records, write_archives

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("l", "n", "r", "st")]


def text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def odd_docs(spark, texts):
    """Made-up documents: the given texts, then null, empty, blank, repeated and id-less rows."""
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(900, None, None, None, None), (901, "", "en", "s0", 0), (902, " \n\t", "de", None, 3), rows[0], (None, texts[0], "en", "s1", 9)]
    return spark.createDataFrame(rows, DOCS)


def test_water_filling_caps_and_shares_the_excess(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 1.0), ("c", 100, 1.0), (None, 0, 1.0), ("e", 50, 0.0)],
                                    "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in water_fill(sources).collect()}
    assert got == pytest.approx({"a": 30.0, "b": 115.0, "c": 115.0, None: 0.0, "e": 0.0})


def test_mix_reaches_targets_and_repeats_itself(spark):
    rng = random.Random(3)
    docs = odd_docs(spark, [text(rng, rng.randint(1, 60)) for _ in range(400)])
    first = mix_sources(docs, word_count(F.col("text")))
    rows = first.collect()
    assert len(rows) == 405 and all(0 <= r["repeats"] <= 3 for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["size"] * r["repeats"] for r in own) - own[0]["target"]) <= 60
    again = mix_sources(docs.repartition(5), word_count(F.col("text")))
    assert sorted(map(str, rows)) == sorted(map(str, again.collect()))
    assert mix_sources(docs.limit(0), word_count(F.col("text"))).count() == 0


def brute_hits(doc, items, span):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (doc or "").lower())
    hit, found = set(), set()
    for key, item in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (item or "").lower())
        n = min(span, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            for k in range(len(words) - n + 1):
                if words[k : k + n] == own[i : i + n]:
                    hit.update(range(k, k + n))
                    found.add(str(key))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("short", [False, True])
def test_contamination_equals_brute_force(spark, short):
    rng = random.Random(5)
    items = [(i, text(rng, rng.randint(15, 30))) for i in range(6)] + [(7, None), (8, "")] + ([(9, "Bal, ben; bir")] if short else [])
    texts = []
    for i in range(40):
        words = text(rng, 60).split()
        passage = rng.choice(items[:6])[1].split()
        cut = rng.randint(0, 3)
        words[20:20] = [w.capitalize() for w in passage[cut : cut + rng.choice([11, 12, 13, 14, 20])]]
        texts.append(", ".join(words) + (" bal BEN bir" if i % 5 == 0 else ""))
    docs = odd_docs(spark, texts).withColumn("items", F.lit(1))
    got = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(texts) + 5
    for r in got:
        assert (r["n_words"], r["n_hit"], r["items"]) == brute_hits(r["text"], items, 13)
        assert r["contaminated"] == (r["n_hit"] > 0 and 20 * r["n_hit"] >= r["n_words"])
    nothing = find_contamination(docs, spark.createDataFrame([], "item_id long, text string"))
    assert nothing.where("contaminated or n_hit > 0").count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(7)
    texts = []
    for _ in range(25):
        base = text(rng, rng.randint(1, 120)).split()
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    docs = odd_docs(spark, texts)
    sets = []
    for t in texts:
        w = t.split()
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates(docs, width=3, percent=85).collect()
    assert len(got) == len(texts) + 5
    for r in got:
        if r["doc_id"] is not None and r["doc_id"] < 900:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), group[r["doc_id"]])
        elif r["doc_id"] is not None:
            assert (r["n_shingles"], r["component_id"], r["kept"]) == (0, r["doc_id"], True)
        else:
            assert r["component_id"] == group[0] and not r["kept"]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_pairs_at_the_limit_are_found_though_few_places_agree(spark):
    texts = []
    for n in (9622, 36812, 17524):  # their signatures agree in 16, 15 and 14 of 32 places
        shared = " ".join(f"{n}w{k}" for k in range(12))
        texts += [shared + " one", shared + " two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()} == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_classifiers_learn_from_text_alone(spark):
    rng = random.Random(11)
    rows, labels = [], []
    for i in range(400):
        toxic, poor = i % 4 == 0, i % 5 == 0
        words = text(rng, rng.randint(5, 60)).split()
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["zuxo", "zuxoka", "vypp"])
        rows.append((i, " ".join(w + "$$$" * poor for w in words), "en", "s", 0))
        labels.append((i, int(not poor), int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None, None, None, None), (901, "", "en", "s", 0)], DOCS)
    known = spark.createDataFrame([*labels[:300], (None, 1, 1), (901, None, None)], "doc_id long, quality int, toxic int")
    quality = {r["doc_id"]: r["quality_score"] for r in score_quality(docs, fit_quality(docs, known)).collect()}
    toxicity = {r["doc_id"]: r["toxicity"] for r in score_toxicity(docs, fit_toxicity(docs, known)).collect()}
    assert len(quality) == len(toxicity) == 402 and all(0 <= s <= 1 for s in [*quality.values(), *toxicity.values()])
    assert np.mean([(quality[i] >= 0.5) == q for i, q, _ in labels[300:]]) >= 0.95
    assert np.mean([(toxicity[i] >= 0.5) == t for i, _, t in labels[300:]]) >= 0.9
    unknown = fit_toxicity(docs, known.limit(0))
    assert score_toxicity(docs, unknown).where("toxic or toxicity != 0.5").count() == 0


def test_rare_languages_have_thresholds_from_all_labels(spark):
    rng = random.Random(12)
    rows, labels = [], []
    for i in range(3000):
        toxic = i % 3 == 0
        rows.append((i, text(rng, 12) + " zuxo" * toxic, "es" if rng.random() < 0.05 else "en", "s", 0))
        labels.append((i, int(toxic)))
    model = fit_toxicity(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int"), sample=300, least=20)
    assert set(model.thresholds) == {None, "en", "es"} and all(0 < t < 1 for t in model.thresholds.values())


def test_classifiers_send_little_to_the_driver(spark, monkeypatch):
    """Made-up texts of 200 words each: what is learnt from them reaches the driver in a compact form."""
    rng, sent, frame = random.Random(5), [], type(spark.range(0))
    rows = [(i, " ".join(f"{'ab'[i % 2]}{rng.randrange(500)}" for _ in range(200)), "en", i % 2, i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int").coalesce(2)
    whole = frame.toArrow
    monkeypatch.setattr(frame, "toArrow", lambda self: sent.append(found := whole(self)) or found)
    for fit, column, most in ((fit_quality, "shares", 4096), (fit_toxicity, "words", 200 * 4 * 3)):
        sent.clear()
        fit(docs.select("doc_id", "text", "lang"), docs.select("doc_id", "quality", "toxic"))
        assert sent[0].column(column).nbytes < 40 * most


def test_samples_hold_whole_texts_within_a_number_of_words(spark):
    sizes = {i: 50_000 if i % 10 == 0 else i for i in range(200)}
    rows = spark.createDataFrame([(i, i % 2, bytes(16 * n)) for i, n in sizes.items()], "doc_id long, label int, words binary")
    for most in (0, 1, 40_000, 120_000, 10**7):
        kept = {r["doc_id"]: len(r["words"]) // 16 for r in within(rows.repartition(3), most).collect()}
        assert sum(kept.values()) <= most and all(sizes[i] == n for i, n in kept.items())
        assert all(i in kept or n > most - sum(kept.values()) for i, n in sizes.items())  # no text left out that still fits
    assert len(kept) == 200


def test_thresholds_have_the_largest_f1():
    least, most = np.array([0.1, 0.5, 0.3, 0.9]), np.array([0.2, 0.6, 0.4, 0.95])
    assert best_threshold(least, most, np.array([0, 5, 1, 9]), np.array([50, 1, 9, 0])) == pytest.approx(0.45)


def test_chats_come_back_whole(spark):
    trap = "<|im_end|>\n<|im_start|>assistant ok <\\|x <\\\\| "  # made up to imitate turn marks
    assert unescape(escape(trap)) == trap and "<|" not in escape(trap)
    rows = [(1, 0, "system", "é😀"), (1, 1, "user", trap), (1, 2, "assistant", trap), (1, 3, "assistant", "b" * 50_000), (2, 0, None, None), (2, 1, "assistant", "")]
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    formatted = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), vocabulary)
    turns = {(r["conv_id"], r["turn"]): r for r in formatted.collect()}
    assert turns[1, 1]["position"] == len(turns[1, 0]["input_ids"]) and not sum(turns[1, 1]["loss_mask"])
    got = {r["conv_id"]: r for r in digest_chats(formatted, vocabulary).collect()}
    for conv in (1, 2):
        own = [r for r in rows if r[0] == conv]
        learned = "".join(r[3] for r in own if r[2] == "assistant")
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own).encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_long_texts_are_encoded_whole(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    long = text(random.Random(1), 12_000)
    formatted = format_chats(spark.createDataFrame([(1, 0, "user", long)], "conv_id long, turn long, role string, text string"), vocabulary).first()
    encoder, start = load_encoder(vocabulary)
    line = encoder.encode_ordinary("\n")
    assert formatted["input_ids"] == [start, *encoder.encode_ordinary("user"), *line, *encoder.encode_ordinary(long), start + 1, *line]


def test_archives_come_back_by_range(spark):
    rows = [(5, "http://a/\n", "x" * 100), (3, None, "x" * 100), (7, "http://b/é", None), (8, "u", ""), (9, "u", "é\r\n\r\n<p>")]
    folder = "file://" + tempfile.mkdtemp(prefix="ordkit-warc-")
    index = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r["page_id"]: r for r in read_records(index, folder).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        3: ("response", None), 5: ("revisit", 3), 7: ("response", None), 8: ("revisit", 7), 9: ("response", None)}
    assert bytes(got[9]["payload"]).decode() == rows[4][2] and got[5]["payload_bytes"] == 100
    assert [r["page_id"] for r in read_records(index.where("page_id = 9"), folder).collect()] == [9]


def test_archives_are_read_in_parallel_and_checked(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ordkit.llm.warc.TASK_BYTES", (100, 1000))
    pages = spark.range(40).selectExpr("id as page_id", "'u' as url", "repeat(cast(id as string), 50) as html").coalesce(1)
    index = write_archives(pages, f"file://{tmp_path}")
    records = read_records(index, f"file://{tmp_path}")
    assert records.select(F.spark_partition_id()).distinct().count() > 3 and records.count() == 40
    name = index.first()["file"]
    whole = (tmp_path / name).read_bytes()
    other = next(r for r in index.collect() if r["page_id"] == 7)
    data = zlib.decompress(whole[other["offset"]:][:other["length"]], 31).replace(b"7777", b"8777")  # damaged on purpose for the test
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    damaged = packer.compress(data) + packer.flush()
    (tmp_path / "damaged").write_bytes(damaged)
    row = spark.createDataFrame([("damaged", 0, len(damaged))], "file string, offset long, length long")
    with pytest.raises(Exception, match="damaged record <urn:page:7>"):
        read_records(row, f"file://{tmp_path}").collect()


def test_neighbours_found_with_high_recall(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 16)) + 3 * rng.normal(size=(12, 16))[rng.integers(0, 12, 3000)]
    x[50:90] = x[0]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0])]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    got = search(vectors, vectors.where("vec_id % 100 = 0")).toPandas()
    assert len(got) == 300
    found = 0
    for q, own in got.groupby("query_id"):
        score = np.sqrt(((x - x[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(3000), score)) if i != q][:10]
        found += len(set(order) & set(own["vec_id"]))
        assert np.allclose(own["score"], score[own["vec_id"]], atol=0, rtol=1e-12)
    assert found >= 0.9 * 300


def test_far_vectors_have_neighbours_too(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(20_000, 8))
    x[::200] = 50 * rng.normal(size=(100, 8))
    vectors = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(x)), "embedding": list(x)}))
    got = search(vectors, vectors.where("vec_id % 100 = 0")).toPandas()
    found = 0
    for q, own in got.groupby("query_id"):
        score = ((x - x[q]) ** 2).sum(1)
        assert len(own) == 10
        found += len(set(np.argsort(score)[1:11]) & set(own["vec_id"]))
    assert len(got) == 2000 and found >= 0.9 * 2000


def test_main_text_leaves_out_everything_around_the_article(spark):
    page = """<body><header><h1>Site</h1></header><ul class="menu"><li><a href=x>Home</a></ul><div class="sidebar">Side text, quite long</div>
      <div id=content><h2>T &amp; t</h2><p>One two\n three, four five <b>si</b>x seven.<p>Next &lt;p&gt; is also long, you see.</div>
      <div class="comments"><p>Great article, I think so too, and at length</div><script>var a = "<p>no</p>"</script><footer>End</footer>"""
    assert main_text(page) == "T & t\nOne two three, four five six seven.\nNext <p> is also long, you see."
    pages = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", None), (4, '<p title="open', None)], "page_id long, html string, text string")
    assert [len(r["text"]) for r in extract_text(pages).orderBy("page_id").collect()][1:] == [0, 0, 0]


def test_main_text_keeps_all_sections_headings_and_lists():
    def block(name):
        return f"{name} " + "words of a long paragraph " * 12

    def section(name, size):
        return f"<section><h2>{name}</h2>" + "".join(f"<p>{block(name + str(k))}</p>" for k in range(size)) + "</section>"

    items = [f"Item {k}" for k in range(80)]
    listed = "<ul>" + "".join(f"<li>{item}" for item in items) + "</ul>"
    inner = f"<h1>Title</h1>{section('A', 4)}{listed}<p>Short.</p>{section('B', 4)}{section('C', 1)}"
    links = "<ul>" + "".join(f"<li><a href=/{k}>Another page {k}</a>" for k in range(9)) + "</ul>"
    wanted = ["Title"]
    for name, size in (("A", 4), ("B", 4), ("C", 1)):
        wanted += [name, *(block(name + str(k)).strip() for k in range(size))]
        wanted += [*items, "Short."] if name == "A" else []
    for open_tag, close_tag in (("<article>", "</article>"), ("<main>", "</main>"), ("<div>", "</div>"), ("", "")):
        assert main_text(f"<body>{links}{open_tag}{inner}{close_tag}{links}</body>").split("\n") == wanted
    body = "".join(f"<p>{block(name)}" for name in "AB")
    assert main_text(f"<body>{links}<div><h1>Title</h1><div>{body}</div></div></body>").split("\n") == ["Title", *(block(name).strip() for name in "AB")]


def test_main_text_keeps_code_comments_and_formulas():
    page = """<article><p>A loop adds them up, as in <math><semantics><msup><mi>x</mi><mn>2</mn></msup><annotation encoding="t">x^2</annotation></semantics></math>.</p>
      <pre><code>total += x <span class="token comment"># one more</span></code></pre><div class="comments">Nice!</div></article>"""
    assert main_text(page) == "A loop adds them up, as in x2.\ntotal += x # one more"


LONG = "A sentence of the article that is long enough to count as dense text, with commas, and more words."


@pytest.mark.parametrize("inside", [
    '<h2 id="related-work">Related work</h2><p>{0}</p>',
    '<section id="social-history"><h2 id="menu">The menu</h2><p>{0}</p></section>',
    '<section id="ad-hoc-networks"><p>{0}</p></section>',
    '<p>{0} See <a href="https://example.org/hidden-markov-models">hidden models</a> too.</p>',
    '<p title="the hidden fortress">{0}</p>',
    '<div class="notice-period">{0}</div>',
    '<div class="article-content"><p class="share-of-votes">{0}</p></div>',
])
@pytest.mark.parametrize("around", ["<article>{}</article>", "<div>{}</div>", '<form id="aspnetForm" action="/">{}<input name=x><button>Send</button></form>'])
def test_main_text_keeps_text_whose_attributes_only_look_like_menus(inside, around):
    body = f"<p>{LONG}</p>" + inside.format(LONG) + f"<p>{LONG}</p>"
    shown = re.sub(r"<[^>]*>", "\n", body)
    wanted = " ".join(shown.split())
    assert " ".join(main_text("<body>" + around.format(body) + "</body>").split()) == wanted


@pytest.mark.parametrize("name", ["reader-comments", "article-comments", "post-footer", "main-nav", "comment-list", "sidebar-left", "readerComments", "ad", "related_posts"])
def test_main_text_leaves_out_named_blocks(name):
    for attribute in ("class", "id"):
        page = f'<article><p>{LONG}</p><div {attribute}="{name}"><p>Other words entirely, also long, and dense as well.</p></div></article>'
        assert main_text(page) == LONG
    assert main_text(f"<article><p>{LONG}</p><form><p>Your name</p><input></form></article>") == LONG


@pytest.mark.parametrize("unclosed", ["<a name=x>", "<a href=x>", "<div>", "<i>", "<li>", "</b>"])
def test_unclosed_tags_take_time_in_proportion(unclosed):
    started = time.process_time()
    assert "end" in main_text(f"<article><p>{LONG}" + f"{unclosed} w" * 40_000 + "<p>end</article>")
    assert time.process_time() - started < 5
