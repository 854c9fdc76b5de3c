"""Corpus operators on small rows made up for the tests, against brute force or exact laws."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dimforge.llm import (decontamination, languages, line_dedup, near_duplicates, packing, page_text, ship, token_counts,
                          toxicity, url_lists, vector_search)
from dimforge.llm.words import hash_words

VOCABULARY = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st", "l")]


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship(spark)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    out = [rng.choice(VOCABULARY) for _ in range(words)]
    return " ".join(w + "." if k % 9 == 8 else w for k, w in enumerate(out))


def odd_texts() -> list[str | None]:
    return [None, "", " \n\t", "It's we'RE ''s don't 'stop", "a<|endoftext|>b", "ΟΔΟΣ İ ﬁ ½ 12a³ é", "日本語 🎉🎉", "a\x1cb",
            "<|endoftext|>" * 10_000, "a <|endoftext|> " * 10_000, "<|endoftext|<|endoftext|>",
            prose(1, 3000), prose(1, 3000), "x" * 70_000]


def documents(spark, texts):
    rows = [(k, text, 7) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n long")


def test_token_counts_equal_the_library(spark, tokenizer_file):
    texts = odd_texts()
    library = Tokenizer.from_file(tokenizer_file)
    counted = token_counts.count_tokens(documents(spark, texts), tokenizer_file)
    got = {r.doc_id: r.n_tokens for r in counted.collect()}
    assert got == {k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}


def test_packing_gives_every_token_back_once(spark, tokenizer_file):
    texts = odd_texts()
    library = Tokenizer.from_file(tokenizer_file)
    rows = packing.pack(documents(spark, texts).coalesce(1), tokenizer_file, end_id=2, size=256).collect()
    for doc, text in enumerate(texts):
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc)
        ids = np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    padding = 0
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
        padding += 0 if at & (at - 1) == 0 else 256 - at
    assert padding < 0.05 * sum(r.length for r in rows)


def test_window_cuts_are_the_cheapest():
    rng = random.Random(4)
    for _ in range(50):
        points = np.cumsum([rng.randint(1, 6) for _ in range(12)])
        costs = np.array([rng.choice([0, 2, 5]) for _ in points])
        best = {0: 0}
        for point, cost in zip(points.tolist(), costs.tolist()):
            best[point] = min(v + 10 - (point - p) + cost for p, v in best.items() if point - p <= 10)
        cuts = packing.window_cuts(points, costs, 10)
        known = dict(zip(points.tolist(), costs.tolist()))
        assert sum(10 - (b - a) + known[b] for a, b in zip([0, *cuts], cuts)) == best[points[-1]]


def near_copies() -> list[str | None]:
    texts: list[str | None] = [None, "", "two words", "TWO words", "two  words\n", prose(1, 90), prose(2, 90)]
    for seed in range(40):  # many copies of one text, each with a few words changed
        words = prose(1, 90).split()
        words[seed * 2] = "changed"
        texts.append(" ".join(words))
    return texts + [prose(9, 40) + " " + prose(k, 12) for k in range(20, 32)] + [prose(2, 90)]


def test_near_duplicates_equal_all_pairs(spark):
    texts = near_copies()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert got == {k: (len(sets[k]), component[k]) for k in range(len(texts))}


@pytest.mark.parametrize("percent", [30, 75])
def test_near_duplicates_of_different_sizes_equal_all_pairs(spark, percent):
    rng = random.Random(percent)
    texts = [prose(seed, 400)[: rng.randint(60, 2000)] for seed in range(4) for _ in range(12)]
    texts += [prose(5, n) for n in (19, 24, 49, 64, 84, 111)] + [prose(6, 30) + " " + prose(k, 30) for k in range(7, 15)]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = [new if c == old else c for c in component]
    got = near_duplicates.near_duplicates(documents(spark, texts), percent=percent).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(component))


def test_only_sets_that_may_be_similar_are_compared(spark, monkeypatch):
    words = prose(1, 3000).split()
    words[70] = "changed"
    docs = documents(spark, [prose(1, 3000), " ".join(words), prose(2, 3000)]).select(F.col("doc_id").alias("id"), "text")
    compared, stage = [], near_duplicates.stage

    def recorded(rows, label):
        stored, path = stage(rows, label)
        if "elements" in rows.columns:
            compared.extend(r.id for r in stored.select("id").collect())
        return stored, path

    monkeypatch.setattr(near_duplicates, "stage", recorded)
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "a long, b long")
    links = near_duplicates.verified(pairs, docs, near_duplicates.set_rows(docs, "id", "text", 5), 5, 75).collect()
    assert [tuple(r) for r in links] == [(0, 1)]
    assert sorted(compared) == [0, 1]


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(documents(spark, ["x"]).where("false")).count() == 0


def test_repeated_passages_go_and_own_text_stays(spark):
    passage = "\n".join(prose(k, 18) for k in (50, 51, 52))
    own = [prose(k, 30) for k in range(60, 66)]
    texts = [own[0] + "\n" + passage + "\n" + own[1], passage + "\n" + own[2], own[3], None, "", own[4] + "\n" + passage]
    rows = line_dedup.remove_repeated_passages(documents(spark, texts)).collect()
    got = {r.doc_id: r.text for r in rows}
    assert got[0] == texts[0] and got[1] == own[2] and got[2] == own[3] and got[3] is None and got[4] == ""
    assert got[5].strip() == own[4]
    assert all(r.n == 7 and r.removed_chars == len(texts[r.doc_id] or "") - len(r.text or "") for r in rows)


def test_lines_that_only_share_a_hash_stay(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_mark", lambda bare: F.least(F.length(bare) + 1, F.lit(60)).cast("bigint"))
    texts = ["a" * 40 + "\n" + "b" * 40, "c" * 40 + "\n" + "b" * 40]
    got = [r.text for r in line_dedup.remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == [texts[0], "c" * 40 + "\n"]


def test_repeated_passages_with_clashing_columns_and_odd_rows(spark):
    passage = prose(90, 40)
    rows = [(1, passage, "x", 1), (2, passage, None, 2), (2, passage, "y", 3), (None, passage, "z", 4), (5, None, "v", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, _print int")
    got = {r._print: (r.text, r._id) for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert got == {1: (passage, "x"), 2: ("", None), 3: ("", "y"), 4: ("", "z"), 5: (None, "v")}
    assert line_dedup.remove_repeated_passages(docs.where("false")).count() == 0


def test_lines_are_cut_alike_with_and_without_the_cut_mark(spark):
    texts = ["One. Two!  Three?\nFour", "a\x01b. c\n\x01", "\n\n. ", "", "e.g. \n"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", line_dedup.lines("text").alias("lines")).collect()
    assert {r.text: r.lines for r in rows} == {t: re.split(r"(?<=\n)|(?<=[.!?] )", t) for t in texts}


def test_short_lines_of_repeated_passages_go(spark):
    listed = "\n".join(["Salt", "Two eggs", prose(70, 20), "Oil", "A pan", "Rice", "Tea", "Milk", "Honey", "Bread", "Figs", "Plums", "Wine"])
    chance = "Tea\nMilk\n"  # too short to count alone
    own = [prose(k, 30) for k in range(71, 75)]
    texts = [own[0] + "\n" + listed + "\n" + own[1], own[2] + "\n" + listed, chance + own[3], "No.\n" * 40]
    got = [r.text for r in line_dedup.remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == [texts[0], own[2] + "\n", texts[2], "No.\n" * 15]


def test_leaks_and_paraphrases_are_found(spark):
    items = [prose(k, 30) for k in range(100, 106)]
    changed = items[1].split()
    changed[3] = changed[11] = changed[17] = "other"
    texts = [prose(1, 200) + " " + items[0] + " " + prose(2, 200), prose(3, 60) + " " + " ".join(changed), prose(4, 400), None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (None, "x"), (9, None)], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark)
    got = {r.doc_id: [leak.item_id for leak in r.leaks] for r in found.collect()}
    assert got == {0: [0], 1: [1], 2: [], 3: [], 4: []}
    clean = decontamination.find_leaks(documents(spark, texts), benchmark.where("false"))
    assert all(r.leaks == [] for r in clean.collect())


def test_copies_of_a_large_benchmark_are_found(spark):
    rng = random.Random(8)
    names = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(9000)]
    items = [" ".join(rng.choices(names, k=30)) for _ in range(3000)]
    copied = range(0, 3000, 25)
    docs = documents(spark, [prose(k, 40) + " " + items[k] + " " + prose(k + 1, 40) for k in copied])
    found = decontamination.find_leaks(docs, spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert [[leak.item_id for leak in r.leaks] for r in found.orderBy("doc_id").collect()] == [[k] for k in copied]


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(5)
    texts, toxic = [], []
    for k in range(600):
        words = prose(1000 + k, 60).split()
        toxic.append(int(k % 4 == 0))
        if toxic[-1]:  # a made-up insult with changing endings
            for _ in range(3):
                words[rng.randrange(60)] = "zwock" + rng.choice(VOCABULARY)
        texts.append(" ".join(words))
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(k, t) for k, t in enumerate(toxic) if k < 400] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    right = sum((scores[k] >= 0.3) == bool(toxic[k]) for k in range(400, 600))
    assert right >= 190 and scores[600] == scores[601] and 0 <= scores[600] <= 1
    nothing = toxicity.score(docs, toxicity.fit(docs, labels.where("false")))
    assert {r.score for r in nothing.collect()} == {0.5}


def test_training_examples_leave_their_column_one_at_a_time():
    lists = pa.array([[k, k + 1, *range(1000, 3000)] for k in range(300)], pa.list_(pa.int32()))
    table = pa.table({"toxic": pa.array([k % 2 for k in range(300)], pa.int32()), "at": lists}).slice(100)
    tracemalloc.start()
    seen = [(label, *at[:3], len(at)) for label, at in toxicity._examples(table, np.arange(200)[::-1])]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert seen == [(k % 2, 0, k, k + 1, 2003) for k in range(299, 99, -1)]
    assert most < lists.nbytes / 4


def test_toxic_words_are_learned_however_few_documents_are_read_at_once(spark):
    texts = [prose(2000 + k, 40) + (" zwockel" if k % 3 == 0 else "") for k in range(150)]  # a made-up insult
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(150)], "doc_id long, toxic int")
    word = next(hash_words(pa.array(["zwockel"]))).hashes[0]
    records = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(records)
    spark.conf.set(records, "1")
    try:
        model = toxicity.fit(docs, labels)
    finally:
        spark.conf.set(records, usual)
    assert model.weights[model.features == word] > 0


@pytest.mark.parametrize("labels", [[], [(900, 1), (901, 0), (None, 1)], [(0, 0), (1, None)]])
def test_all_documents_stay_without_usable_labels(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = documents(spark, [prose(1, 50), prose(2, 50), None, ""])
    assert sorted(corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()) == sorted(docs.collect())


def test_main_text_of_pages():
    body = "The cat and the dog sat on the mat with a hat, and it was the best of the days that they had in the sun."
    page = (f"<html><head><title>T</title><script>var a='</p><p>no';</script></head><body><nav><a href=/>Home</a></nav>"
            f"<div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1><p>{body}<br><p>Short &lt;one&gt;."
            f"<aside>Beside</aside><div id=comments><p>{body}</div></article><footer>{body}</footer>")
    assert page_text.main_text(page) == f"A & B {body} Short <one>."
    plain = f"<body><div><a href=/>Menu one</a></div><p>Intro</p><p>{body}</p><p>End</p></body>"
    assert page_text.main_text(plain) == f"Intro {body} End"
    assert page_text.main_text("") == "" and page_text.main_text("<a <b <!-- x") in ("", "<a <b")


def test_article_elements_may_be_teasers():
    body = "The cat and the dog sat on the mat with a hat, and it was the best of the days that they had in the sun."
    teasers = "".join(f"<article><h2><a href=/{k}>A story with a long name</a></h2><p>In short</article>" for k in range(3))
    assert page_text.main_text(f"<body><div><h1>Title</h1><p>{body}<p>{body}</div>{teasers}") == f"Title {body} {body}"


BODY = "The cat and the dog sat on the mat with a hat, and it was the best of the days that they had in the sun."


@pytest.mark.parametrize("page, text", [
    (f"<body><form action=/><div><h1>Title</h1><p>{BODY}</p></div></form></body>", f"Title {BODY}"),
    (f"<body><div class='has-sidebar wide'><h1>Title</h1><p>{BODY}</p></div></body>", f"Title {BODY}"),
    (f"<div class=elementor-widget><h1>Title</h1></div><div class=elementor-widget><p>{BODY}</p></div>", f"Title {BODY}"),
    (f"<body><a name=top><h1>Title</h1><p>{BODY}</p><p>{BODY}</p></body>", f"Title {BODY} {BODY}"),
    (f"<div><p><a href=/x>An open link</p><p>{BODY}</p><p>{BODY}</p></div>", f"{BODY} {BODY}"),
    (f"<article class='post comments-open'><header><h1>Title</h1></header><p>{BODY}</p><ul><li><a href=/>One</a><li>Two</ul>"
     f"<figure><img><figcaption>A caption</figcaption></figure><p><a href=/y>See the rest</a></p></article>",
     f"Title {BODY} One Two A caption See the rest"),
    (f"<article><p>{BODY}</p></article><form>Your name <input></form><div class=sidebar>More</div><div id=site-footer>End</div>", BODY),
    (f"<p>{BODY}</p><div class='cookie-notice'>{BODY}{BODY}</div><section class=comments><p>{BODY}</p><p>{BODY}</p></section>", BODY),
    (f"<p>{BODY}</p><div class=top-ad>{BODY}{BODY}</div><ul class=menu><li><a href=/>Home</a></ul>", BODY),
])
def test_ordinary_layouts_keep_their_article(page, text):
    assert page_text.main_text(page) == text


def test_every_page_gives_a_row(spark):
    pages = [(1, None, "old"), (2, "", None), (3, f"<p>{BODY}</p>", "old"), (3, f"<p>{BODY}</p>", "old"), (None, "<br>", "")]
    found = page_text.extract_text(spark.createDataFrame(pages, "page_id long, html string, text string")).collect()
    assert [(r.page_id, r.text) for r in found] == [(1, ""), (2, ""), (3, BODY), (3, BODY), (None, "")]
    assert page_text.extract_text(spark.createDataFrame([], "html string")).collect() == []


def test_languages_without_stop_words_keep_their_text():
    body = "Kissa ja koira istuivat matolla hattu päässä, ja se oli paras päivä, jonka he olivat viettäneet auringossa."
    assert page_text.main_text(f"<body><div><a href=/>Koti</a></div><p>{body}</p><p>{body}</p>") == f"{body} {body}"


def test_nearest_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((300, 8)).astype(np.float32)
    matrix[50:90] = matrix[0]  # many equal vectors, so ties
    rows = [(k, v.tolist()) for k, v in enumerate(matrix)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (904, [1.0])]
    found = vector_search.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), "vec_id % 50 = 0")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    wide = matrix.astype(float)
    for q in range(0, 300, 50):
        distance = np.sqrt(((wide - wide[q]) ** 2).sum(1))
        order = [int(k) for k in np.lexsort((np.arange(300), distance)) if k != q][:10]
        assert [got[q, k + 1] for k in range(10)] == [(k, distance[k]) for k in order]


def test_lists_hold_as_of_the_fetch_time(spark):
    events = spark.createDataFrame(
        [("bad.example", "block", "add", 10), ("bad.example", "block", "remove", 20), ("good.bad.example", "allow", "add", 5),
         ("site.example/ads", "block", "add", 0), (None, "block", "add", 0)], "pattern string, action string, change string, changed_at int")
    pages = [(1, "http://www.bad.example/x", 9), (2, "http://www.bad.example/x", 10), (3, "https://bad.example", 20),
             (4, "http://good.bad.example:80/", 12), (5, "http://site.example/ads/1?q", 1), (6, "http://site.example/adsense", 1), (7, None, 1)]
    captures = spark.createDataFrame(pages, "page_id long, url string, fetched_at int")
    got = {r.page_id: r.blocked for r in url_lists.check_captures(captures, events).collect()}
    assert got == {1: False, 2: True, 3: False, 4: False, 5: True, 6: False, 7: False}


def test_lists_reach_any_depth_of_a_path(spark):
    deep = "news.example/2024/01/02/section/title"
    events = spark.createDataFrame([(deep, "block", "add", 0), (deep + "/a/b/c", "allow", "add", 0)],
                                   "pattern string, action string, change string, changed_at int")
    pages = [(1, f"http://{deep}", 1), (2, f"http://{deep}/a/b", 1), (3, f"http://{deep}/a/b/c/d?q", 1), (4, "http://news.example/2024/01/02/section", 1)]
    captures = spark.createDataFrame(pages, "page_id long, url string, fetched_at int")
    got = {r.page_id: r.blocked for r in url_lists.check_captures(captures, events).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False}


def test_languages_fuse_evidence(spark):
    docs = spark.createDataFrame([("the quick brown fox and the dog " * 5, "en"), ("der schnelle braune fuchs und der hund " * 5, "de")],
                                 "text string, lang string")
    names, table = languages.learn_languages(docs)
    pages = [(1, "http://a.example/en/1", "<html lang=en>", "the brown dog and the fox"), (2, "http://b.example/1", "<html>", "der hund und der fuchs"),
             (3, "http://a.example/en/2", "<html lang='en'>", ""), (4, None, None, None),
             (5, None, "<!--" + " " * 5000 + "--><html lang=de>", None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    rows = languages.identify_languages(frame, names, table).collect()
    got = {r.page_id: r.lang for r in rows}
    assert (got[1], got[2], got[3], len(got)) == ("en", "de", "en", 5)
    assert {r.page_id: r.declared for r in rows}[5] == "de"


def test_whole_pipeline(spark, tmp_path, tokenizer_file):
    """Rows made up for the test: one of each kind that a stage must drop, repeated rows and rows without an id."""
    passage = "\n".join(prose(k, 18) for k in (50, 51, 52))
    item = prose(300, 30)
    line = prose(200, 90).replace(".", "")
    texts = {0: line, 1: line + " more", 2: prose(201, 60) + "\n" + passage, 3: passage + "\n" + prose(202, 60),
             4: prose(203, 60) + " " + item + " " + prose(204, 60), 5: None, 6: "", 7: prose(205, 40), None: prose(206, 40)}
    rows = [(k, t, "en", "web", len(t or "")) for k, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows + [rows[7]], schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    library = Tokenizer.from_file(tokenizer_file)
    texts[3] = prose(202, 60)  # the passage stays in document 2
    expected = {k: [*library.encode(texts[k] or "", add_special_tokens=False).ids, 2] for k in (0, 2, 3, 5, 6, 7, None)}
    got: dict[int | None, list[int]] = {}
    for piece in sorted(packed, key=lambda p: p.start):
        got.setdefault(piece.doc_id, []).extend(np.frombuffer(bytes(piece.ids), "<u4").tolist())
    assert got == expected
