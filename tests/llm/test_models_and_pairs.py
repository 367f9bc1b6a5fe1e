"""Classifiers by held-out accuracy; searches, packing and extraction against brute force and round trips."""

import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from autoscope.llm import decontamination, language, main_text, near_duplicates, packing, samples, toxicity
from autoscope.llm.components import connected_components
from autoscope.llm.hashing import hash_words, text_bytes

ODD = [None, "", "  ", "1234 !!", "A", "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    from tests.conftest import data_root

    return spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet").cache()


def test_words_are_hashed_alike_wherever_they_stand():
    texts = ["Ab cd\tAB", "", None, "cd", "x" * 3_000_000 + " ab"]
    words = hash_words(text_bytes(pa.array(texts)))
    assert list(np.diff(words.first)) == [3, 0, 0, 1, 2]
    h = words.hashes
    assert h[0] == h[2] == h[5] and h[1] == h[3] and len(set(h.tolist())) == 3


def test_words_are_hashed_in_little_memory():
    texts = text_bytes(pa.array(["many words " * 50, "and more"] * 1800))
    tracemalloc.start()
    words = hash_words(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(words.hashes) == 1800 * 102 and len(set(words.hashes.tolist())) == 4
    assert peak < 16 << 20


def test_language_on_held_out_documents(spark, docs):
    found = language.identify(docs, language.learn_languages(docs)).where("crc32(cast(doc_id as string)) % 5 = 0").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    odd = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in language.identify(odd, language.learn_languages(docs)).collect()}
    assert [got[i].lang_pred for i in range(4)] == ["und"] * 4 and got[4].lang_pred != "und"
    assert language.identify(odd, None).where("lang_rejected").count() == len(ODD)


def test_toxicity_ignores_which_group_is_named():
    # Made-up sentences: insults are toxic, and they name one group more often than the others.
    rng = random.Random(3)
    plain = "we met some people at the market and talked about the weather with them today".split()
    texts, labels = [], []
    for i in range(400):
        words = rng.sample(plain, 9)
        toxic = i % 2
        if toxic:
            words += ["idiots", "scum"]
        if rng.random() < (0.8 if toxic else 0.1):
            words.append("muslims")
        elif not toxic:
            words.append("christians")
        texts.append(" ".join(words))
        labels.append(toxic)
    neutral = text_bytes(pa.array(["we met some muslims today", "we met some christians today", "those idiots are scum", "", None]))
    fair = toxicity.fit(iter(texts), labels).scores(neutral)
    free = toxicity.fit(iter(texts), labels, fairness=0.0).scores(neutral)
    assert abs(fair[0] - fair[1]) < abs(free[0] - free[1])
    assert fair[0] < 0.5 and fair[1] < 0.5 < fair[2] and fair[3] < 0.5 and fair[3] == fair[4]


@pytest.mark.parametrize("named,other", [("men", "women"), ("gay", "lesbian"), ("jews", "buddhists"), ("woman", "man")])
def test_toxicity_penalty_narrows_the_gap_between_terms(named, other):
    # Made-up sentences: insults are toxic, and they name one group more often than the other.
    rng = random.Random(8)
    texts, labels = [], []
    for i in range(600):
        words = [f"w{rng.randrange(300)}" for _ in range(12)] + ["idiots"] * (i % 2 and rng.random() < 0.8)
        words.append(named if rng.random() < (0.7 if i % 2 else 0.1) else other if rng.random() < 0.5 else "people")
        rng.shuffle(words)
        texts.append(" ".join(words))
        labels.append(i % 2)
    said = text_bytes(pa.array([f"the {named} live here", f"the {other} live here"]))
    fair, free = (np.ptp(toxicity.fit(iter(texts), labels, fairness=f).scores(said)) for f in (2.0, 0.0))
    assert fair < free / 2


def test_toxicity_of_odd_rows(spark, docs):
    from tests.conftest import data_root

    labels = spark.read.parquet(f"{data_root()}/sf0.01/labels.parquet")
    model = toxicity.learn_toxicity(docs, labels)
    odd = spark.createDataFrame([(i % 4, t, "x") for i, t in enumerate(ODD + ODD)], "doc_id long, text string, score string")
    found = toxicity.score_toxicity(odd, model).collect()
    assert len(found) == 2 * len(ODD) and all(0 <= r.score <= 1 for r in found)
    assert toxicity.score_toxicity(odd.limit(0), model).count() == 0
    assert toxicity.learn_toxicity(docs.limit(0), labels) is None


def test_samples_are_bounded_if_ids_repeat(spark):
    rows = [(1, f"text {i}") for i in range(3000)] + [(i, f"own {i}") for i in range(2, 40)] + [(None, "none"), (50, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.lit("a").alias("kind"))
    found = samples.labelled_sample(docs, labels, "kind", 20).collect()
    # The document without a text may be among the chosen ones.
    assert 19 <= len(found) <= 20 and len({r.text for r in found}) == len(found)
    everything = {r.text for r in samples.labelled_sample(docs, labels, "kind", 100).collect()}
    assert "text 0" in everything and not everything & {"text 1", "none"}


def test_components(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(30)] + [(100, 100)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    want = {v: v for e in edges for v in e}
    for _ in want:
        for a, b in edges:
            want[a] = want[b] = min(want[a], want[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.id: r.component for r in got} == want


def test_components_compute_their_edges_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    edges = spark.range(1, 50).selectExpr("id as a", "id div 2 as b").mapInArrow(count, "a long, b long")
    assert {r.component for r in connected_components(edges, "a", "b").collect()} == {0}
    assert read.value == 49


def brute_copies(texts, size, percent):
    sets = {}
    for i, t in texts:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set()
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in range(20):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label, {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("block", [1024, 12])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block)
    rng = random.Random(block)
    texts = list(ODD) + ODD[-2:]
    for length in (2, 6, 8, 40, 120):
        base = [f"w{rng.randrange(5000)}" for _ in range(length)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, length // 20))):
                copy[rng.randrange(length)] = f"v{rng.randrange(5000)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = near_duplicates.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string, digest string"), shingle=3, similarity=0.85
    ).collect()
    label, sizes = brute_copies([r[:2] for r in rows], 3, 85)
    assert {r.doc_id: r.component_id for r in got} == label and {r.doc_id: r.n_shingles for r in got} == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_pages_of_one_template_are_not_all_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 50)
    met = []
    meetings = near_duplicates._meetings
    monkeypatch.setattr(near_duplicates, "_meetings", lambda rare: met.append(meetings(rare)) or met[-1])
    for pages in (300, 900):
        rng = random.Random(pages)
        say = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
        frame = say(145)
        texts = [f"{frame} {say(55)}" for _ in range(pages)]
        texts += [f"{t} end" for t in texts[:40]]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = near_duplicates.near_duplicates(docs, shingle=3, similarity=0.85).collect()
        assert {r.doc_id: r.component_id for r in found} == {i: i % pages for i in range(pages + 40)}
        # Only copies that two cuts into blocks kept apart meet again, each pair once or twice.
        assert met.pop().count() <= 4 * 40


def test_benchmark_items_are_found(spark):
    rng = random.Random(4)
    say = lambda n: [f"é{rng.randrange(3000)}ß" for _ in range(n)]
    items = [say(n) for n in (3, 5, 20, 50, 50, 59)]
    hold = lambda item: " ".join(say(30) + item + say(30))
    changed = items[5][:25] + ["other"] + items[5][26:]
    texts = [hold(items[2]).upper(), ", ".join(items[3]), hold(changed), hold(items[4][:25]), hold([]), None, "", hold(items[0])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None)], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.start_word) for r in found} == {(0, 2, 30), (1, 3, 0), (2, 5, 30)}
    assert sorted(r.doc_id for r in decontamination.decontaminate(docs, bench).collect()) == [3, 4, 5, 6, 7]
    assert decontamination.benchmark_matches(docs, bench.limit(0)).count() == 0


def test_documents_without_an_id_of_their_own(spark):
    rng = random.Random(6)
    say = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    texts = [say(60) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (2, texts[4]), (3, texts[4] + " end"), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert kept and len(kept) == 6 and {r.text.removesuffix(" end") for r in kept} == {*texts[:5], ""}
    assert sorted((r.doc_id or 0) for r in kept if r.text in texts[:4]) == [0, 0, 1, 1]
    bench = spark.createDataFrame([(0, texts[0]), (1, texts[2])], "item_id long, text string")
    left = decontamination.decontaminate(docs, bench)
    assert left.columns == docs.columns and sorted(r.text for r in left.collect()) == sorted(t for _, t in rows if t not in (texts[0], texts[2]))


def test_benchmark_item_is_found_in_a_shorter_text(spark):
    item = [f"w{i}" for i in range(50)]
    texts = [item[1:], item[:-1], item[3:-3], item[10:-10], item[:3]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.similarity, r.start_word, r.n_words) for r in decontamination.benchmark_matches(docs, bench).collect()}
    assert found == {0: (45 / 46, 0, 49), 1: (45 / 46, 0, 49), 2: (40 / 46, 0, 44)}


def test_fingerprint_index_finds_all_within_the_radius():
    prints = np.random.default_rng(1).integers(0, 1 << 63, 500, dtype=np.uint64)
    index = decontamination.FingerprintIndex(prints)
    for f in prints[:20] ^ np.uint64(0b1011001):
        assert list(index.near(f)) == [i for i, p in enumerate(prints) if (int(p) ^ int(f)).bit_count() <= decontamination.RADIUS]


def test_packing_is_an_exact_round_trip(spark, docs):
    odd = spark.createDataFrame([(10**6 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    given = docs.select("doc_id", "text").unionByName(odd)
    pieces = packing.pack_documents(given, packing.word_tokenizer()).collect()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.word_tokenizer())
    by_doc, by_sequence = {}, {}
    for p in pieces:
        assert zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32 and len(p.ids) == p.length
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for row in given.collect():
        own = sorted(by_doc.pop(row.doc_id), key=lambda p: p.start)
        ids = [i for p in own for i in p.ids]
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        assert all(p.doc_tokens == len(ids) for p in own)
    assert not by_doc
    padding = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == list(np.cumsum([0] + [p.length for p in own[:-1]]))
        total = sum(p.length for p in own)
        assert total <= 4096
        padding += 0 if total & (total - 1) == 0 else 4096 - total
    assert padding < 0.01 * 4096 * len(by_sequence)


PAGE = """<!doctype html><html><head><title>T</title><script>if (a<b) x("</p>")</script></head><body>
<header><a href=/>Site</a></header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for you.</div>
<article><header><h1>A &amp; B</h1></header><p>First   para<b>graph</b>.<p>Second&nbsp;one.<div class="ad">Buy this now.</div><p>x</article>
<div id="comments"><p>This is what a reader wrote below the article, at some length.</p></div>
<form>Name <input name=q></form><aside>Related things to read.</aside><footer>&copy; Someone</footer>"""


def test_main_text(spark):
    assert main_text.main_text(PAGE) == "A & B\nFirst paragraph.\nSecond one.\nx"
    pages = spark.createDataFrame([(0, PAGE, 1), (1, None, 2), (2, "", 3), (3, "<<p", 4)], "page_id long, html string, text int")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()}
    assert got[0][1] == len(got[0][0]) and got[1] == got[2] == ("", 0)


@pytest.mark.parametrize("attributes,kept", [
    ('class="post category-search has-sidebar"', True), ('class="research"', True), ('title="The hidden menu"', True),
    ('id=content-sidebar-wrap', True), ('style="justify-content: center"', True), ("class='commentary'", True),
    ('class="leftMenu"', False), ('id="comments"', False), ("hidden", False), ('style="display: none"', False), ("class=siteNav", False),
])
def test_main_text_by_names_of_elements(attributes, kept):
    text = "A sentence of some length that might stand in any part of a page, whatever it is about."
    page = f'<body class="has-sidebar menu-open"><div {attributes}><p>{text}</p></div></body>'
    assert main_text.main_text(page) == (text if kept else "")


PROSE = "".join(f"<p>Paragraph {i} tells at some length what happened on that day, and why nobody who was there has forgotten it since.</p>" for i in range(12))
MENU = "<ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul>"


@pytest.mark.parametrize("before,content,after", [
    ("<div>", "<h1>A title</h1>" + PROSE[:480] + "</p><ul>" + "<li>short item" * 10 + "</ul>", "</div>"),
    ("<div>", "".join(f"<p>- Did {i} come?</p><p>- Not yet</p>" for i in range(15)), "</div>"),
    (f"<form action=/page.aspx><nav>{MENU}</nav><div>", PROSE, "</div><footer>Some firm</footer></form>"),
    (f"<form action=/page.aspx><nav>{MENU}</nav><article>", PROSE[:260], "</article><footer>Some firm</footer></form>"),
    (f"<nav>{MENU}<div>", PROSE, "</div><footer>Some firm</footer>"),
    (f"<nav>{MENU}<article>", PROSE, "</article><footer>Some firm</footer>"),
    ("<article>", PROSE[:260], f"</article><div id=comments>{PROSE}</div>"),
    ("<main>", PROSE[:260], f"</main><aside><article>{PROSE[:130]}</article></aside>"),
])
def test_main_text_of_pages_of_many_shapes(before, content, after):
    wanted = [" ".join(x.split()) for x in re.split("<[^>]*>", content) if x.strip()]
    assert main_text.main_text(f"<body>{before}{content}{after}</body>").split("\n") == wanted


def test_cut_is_minimal():
    rng = random.Random(5)
    for _ in range(60):
        n = 7
        costs = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(rng.randrange(n), rng.randrange(n), rng.uniform(0, 2)) for _ in range(9)]
        cut = main_text.Cut()
        nodes = [cut.node(c) for c in costs]
        for a, b, w in edges:
            cut.join(nodes[a], nodes[b], w, w)
        price = lambda side: sum(abs(c) for c, s in zip(costs, side) if (c > 0) != s) + sum(w for a, b, w in edges if side[a] != side[b])
        side = cut.content()
        best = min(price([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert price([side[k] for k in nodes]) == pytest.approx(best)
