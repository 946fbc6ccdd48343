"""Corpus operators against brute force, exact round trips and small hand-worked cases."""

import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cairn.llm import (fingerprints, html_text, language_id, mixing, near_duplicates, packing, quality, token_counts, toxicity,
                       url_filter)


def test_quality_measures_of_a_text():
    words, chars, symbols, repeated_lines, repeated_words, lines = quality.measure_text("a b c\na b c\n\n# d")
    assert (words, chars, symbols, repeated_lines, repeated_words, lines) == (8, 8, 1, 1, 6, 3)
    assert quality.measure_text(None) == (0, 0, 0, 0, 0, 0)


def test_quality_keeps_prose_and_drops_symbols_and_short_texts(spark, corpus_dir):
    got = {r["doc_id"]: r for r in quality.document_quality(spark, corpus_dir).collect()}
    assert got[1]["kept"] and got[3]["kept"]
    assert not got[9]["kept"] and got[6]["base_failed"] and got[4]["n_words"] == 0


def test_quality_limits_follow_what_is_common_in_a_source(spark):
    plain, marked, junk = (" ".join(f"{'#' * (signs if i % 3 == 0 else 0)}word{i}" for i in range(60)) for signs in (0, 1, 9))
    docs = [(plain, "code")] * 180 + [(marked, "code")] * 110 + [(junk, "code")] * 10 + [(plain, "news")] * 290 + [(marked, "news")] * 10
    kept = quality.filter_quality(spark.createDataFrame(docs, "text string, source string").withColumn("lang", F.lit("en")))
    assert {(r["source"], r["text"].count("#")): r["count"] for r in kept.groupBy("source", "text").count().collect()} == {
        ("code", 0): 180, ("code", 20): 110, ("news", 0): 290}


def test_quality_limits_change_smoothly_with_the_size_of_a_source(spark):
    # Made-up words; the small source has signs of its own, the large one none.
    plain, marked = (" ".join(f"{'#' * signs}word{i}" for i in range(60)) for signs in (0, 1))
    limits = {}
    for size in (199, 201):
        docs = [(plain, "news")] * 1000 + [(plain, "code")] * (size * 2 // 3) + [(marked, "code")] * (size // 3)
        df = spark.createDataFrame(docs, "text string, source string").withColumn("lang", F.lit("en"))
        rows = quality.group_limits(df.select("lang", "source", quality._measured("text").alias("measured"))).collect()
        limits[size] = {r["limit_source"]: r["limits"]["symbols_per_word"] for r in rows}
    assert limits[199]["code"] == pytest.approx(limits[201]["code"], rel=0.05) and limits[201]["code"] > 2 * limits[201]["news"]


def test_filters_return_their_input_columns(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    empty = docs.limit(0)
    for step in (quality.filter_quality, near_duplicates.drop_near_duplicates, mixing.mix_documents,
                 lambda d: toxicity.filter_toxic(d, labels)):
        assert step(docs).columns == docs.columns
        assert step(empty).count() == 0


def brute_components(texts):
    sets = {}
    for key, text in texts.items():
        words = text.lower().split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", 4)          # so that hubs and blocks are used as well
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 5)
    rng = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for key in range(60):
        words = list(base) if key < 40 else [f"u{rng.randrange(400)}" for _ in range(60)] + base[:30]
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(1000)}"
        texts[key] = " ".join(words)
    texts |= {60: "", 61: "Two Words", 62: "two words", 63: "two  words more"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["component"] for r in near_duplicates.group_duplicates(docs).collect()}
    assert got == brute_components(texts)


def test_links_of_a_block_connect_what_is_similar():
    rng = np.random.default_rng(7)
    for density in (0.0, 0.02, 0.05, 0.3, 1.0):
        similar = rng.random((40, 30)) < density
        rows, columns = near_duplicates.spanning_links(similar)
        assert similar[rows, columns].all() and len(rows) <= max(0, similar.any(axis=1).sum() + similar.any(axis=0).sum() - 1)

        def groups(cells):
            label = list(range(70))
            for a, b in cells:
                old, new = label[a], label[40 + b]
                label = [new if x == old else x for x in label]
            return {frozenset(i for i, x in enumerate(label) if x == group) for group in label}
        assert groups(zip(rows, columns, strict=True)) == groups(zip(*np.nonzero(similar), strict=True))


def test_one_row_of_each_group_stays(spark, corpus_dir):
    kept = near_duplicates.drop_near_duplicates(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 9]


def test_fingerprints_tell_equal_edited_and_other_texts_apart(spark, corpus_dir):
    text = "First sentence here. Second one follows.\nA new paragraph. It has an end."
    edited = text.replace("end", "edge")
    mark = fingerprints.fingerprint
    assert mark(text) == mark(str(text)) and mark(text) != mark(text + " ")
    assert 0.6 < fingerprints.likeness(mark(text), mark(edited)) < 1
    assert fingerprints.likeness(mark(text), mark("Nothing in common")) == 0
    rows = fingerprints.document_fingerprints(spark, corpus_dir).collect()
    assert len(rows) == 10
    assert {r["near_next"] for r in rows if r["doc_id"] == 2} == {1.0}        # followed by its copy


def test_packing_round_trip(spark, corpus_dir, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    rows = packing.pack_documents(spark.read.parquet(f"{corpus_dir}/documents.parquet"), tokenizer_dir).collect()
    for text in spark.read.parquet(f"{corpus_dir}/documents.parquet").filter("doc_id in (1, 4, 9)").collect():
        ids = np.array([*tokenizer.encode(text["text"] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        pieces = [r for r in rows if r["doc_id"] == text["doc_id"]]
        assert sum(r["length"] for r in pieces) == len(ids)
        assert all(zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"] for r in pieces)


def test_packing_takes_texts_that_the_fast_encoder_gives_up_on(spark, tokenizer_dir):
    docs = spark.createDataFrame([(1, " " * 1_000_000), (2, "a<|endoftext|>b"), (3, None)], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    rows = packing.pack_documents(docs, tokenizer_dir).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in rows} == {d["doc_id"]: len(tokenizer.encode(d["text"] or "").ids) + 1 for d in docs.collect()}


@pytest.mark.parametrize("low, high, slack", [(1, 1023, 0.01), (300, 600, 0.07), (1, 60, 0.001)])
def test_packed_sequences_are_full(low, high, slack):
    rng = random.Random(1)
    lengths = [rng.randint(low, high) for _ in range(3000)]
    packed = packing.pack_lengths(lengths)
    assert sorted(i for s in packed for i in s) == list(range(3000))
    assert max(sum(lengths[i] for i in s) for s in packed) <= 1024
    fewest = max(sum(lengths) / 1024, sum(n > 512 for n in lengths))       # no two of these fit together
    assert len(packed) <= fewest * (1 + slack) + 1


def test_token_counts_equal_the_tokenizer(spark, tokenizer_dir):
    rng = random.Random(2)
    parts = ["  ", " ", "a", "the", "▁", "\n", "é", "漢", "<s>", "7", "word", " "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(300)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, path).collect()}
    assert got == {i: len(model.encode(t or "")) for i, t in enumerate(texts)}


def test_toxicity_learns_terms_and_spares_clean_texts(spark):
    rng = random.Random(3)                                         # made-up insults among made-up words
    rows = []
    for key in range(400):
        words = [f"{rng.choice('abcdefgh')}{rng.choice('klmnop')}o{rng.randrange(40)}x".replace("0", "q") for _ in range(20)]
        toxic = key % 5 == 0
        insult = ["grumble" + rng.choice(["fink", "s", "head", "wit", "ton"])] if toxic else []
        rows.append((key, " ".join(words + insult), int(toxic)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(data, data)
    assert model.score("you grumbleface") > 0.5 > model.score("hello there") and model.score(None) < 0.5


def test_languages_of_known_and_unknown_words(spark):
    rows = [("en", "the house and the garden with the flowers")] * 5 + [("de", "das haus und der garten mit den blumen")] * 5
    model = language_id.learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert model.predict("the garden")[0] == "en" and model.predict("gartenhaus")[0] == "de"
    assert {model.predict(text)[0] for text in ("12 !", None, "", "½ ² ① 3_4")} == {"und"}
    assert model.predict("the ½")[0] == "en"


def test_page_text_leaves_out_everything_around_the_article():
    page = ("<title>T</title><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies on this site</div><main><header>"
            "<h1>Head</h1></header><p>a &lt;b&gt;\n c<p>d<script>var x = '</p>';</script></main><div id=comments><p>Nice!</p></div>")
    assert html_text.main_text(page) == "Head\na <b> c\nd"
    assert html_text.main_text(None) == html_text.main_text("<nav>x") == ""


def test_page_text_leaves_out_link_lists_inside_the_article():
    items = "".join(f"<li><a href=/{name}>{name} page</a></li>" for name in ("Home", "News", "Contact"))
    menu = "<div><a href=/a>Home</a> <a href=/b>News</a> <a href=/c>Contact</a></div>"
    story = "<h1><a href=/s>Head</a></h1><div><a href=/j>Jo Doe</a></div><p>It rained all day.</p>"
    link = "<p><a href=/m>See the map</a></p><p>Then the sun came out.</p>"
    for listed in (f"<ul>{items}</ul>", f"<div>{items.replace('li>', 'div>')}</div>", menu):
        page = f"<nav><a href=/>Start</a></nav><main>{story}{listed}<p>More rain <a href=/t>came</a> at night.</p>{link}</main>"
        assert html_text.main_text(page) == ("Head\nJo Doe\nIt rained all day.\nMore rain came at night.\nSee the map\n"
                                             "Then the sun came out.")


STORY = "It rained all day in the valley, and the river rose above the old bridge before the night, so nobody could cross."
MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/c>Contact</a></ul>"


@pytest.mark.parametrize("name", ["has-sidebar", "no-comments", "share-enabled", "sidebar-left", "postWithRelated", "comments"])
def test_names_of_elements_around_the_article_do_not_drop_it(name):
    reader = f"<div class=comments-area><article class=comment-body><p>{STORY}</p></article></div>"      # made-up comment
    article = f"<article><h1>Head</h1><p>{STORY}</p><div class=ad-box>{STORY}</div></article>"
    assert html_text.main_text(f"<body class={name}><div class={name}>{MENU}{article}{reader}</div>") == f"Head\n{STORY}"
    assert html_text.main_text(f"<form id=page>{MENU}<main><p>{STORY}</p></main></form><aside><p>{STORY}</p></aside>") == STORY


def test_words_and_links_decide_on_pages_without_an_article():
    for page in (f"{MENU}<h1>Head</h1><p>{STORY}</p>{MENU}", f"<h1>Head</h1><p>{STORY}</p>",
                 f"{MENU}<h1>Head</h1><p>{STORY}</p><div><a href=/x>More of the same</a></div>{MENU}<p>Acme 2024</p>{MENU}"):
        assert html_text.main_text(page) == f"Head\n{STORY}"


def test_longest_rule_wins_and_trust_follows_links(spark):
    pages = spark.createDataFrame([
        (1, "http://A.org/x", "<a href='http://b.net/'>b</a>"), (2, "http://b.net/x?y", ""), (3, "http://www.example.org/en/12", ""),
        (4, "http://bad.com/de/", ""), (5, "http://d.net/", "<a href='http://bad.com/de/'>b</a>"), (6, None, None), (7, "x.org/", "")],
        "page_id long, url string, html string")
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert got == {1: ("a.org", "org/", "allow"), 2: ("b.net", None, "allow"), 3: ("www.example.org", "example.org/en/1", "block"),
                   4: ("bad.com", "com/de/", "block"), 5: ("d.net", None, "block"), 6: ("", None, "allow"), 7: ("", None, "allow")}


def test_trust_follows_links_however_long_the_way(spark):
    hosts = ["start.org", *(f"h{i}.net" for i in range(34)), "far.net"]
    rows = [(f"http://{a}/", f"<a href='http://{b}/'>b</a>") for a, b in zip(hosts, hosts[1:], strict=False)] + [("http://far.net/", "")]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    assert url_filter.judge_urls(pages).filter("host = 'far.net' AND trust > 0").count() == 1


def test_unrelated_pages_do_not_change_the_verdict_of_a_host(spark):
    shop = [("http://shop.com/fr/", "")] * 3 + [("http://shop.com/de/", "")] * 2 + [("http://shop.com/", "")]
    spam = [("http://spam.com/fr/", "")] * 2 + [("http://spam.com/de/", "")] * 3 + [("http://spam.com/", "")]
    # Four links lead from allowed pages to far.net, which itself links to a blocked host.
    chain = ["start.org", "one.net", "two.net", "three.net", "far.net", "bad.com"]
    linked = [(f"http://{a}/", f"<a href='http://{b}/'>b</a>") for a, b in zip(chain, chain[1:], strict=False)] * 4 \
        + [("http://bad.com/de/", "")]
    others = [(f"http://other{i % 50}.org/", "") for i in range(5000)]
    for rows in (shop + spam + others, shop + spam + linked + others):
        pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
        unruled = url_filter.judge_urls(pages).filter("rule IS NULL").select("host", "verdict").distinct().collect()
        wanted = {"shop.com": "allow", "spam.com": "block"}
        assert dict(map(tuple, unruled)) == wanted | (dict.fromkeys(chain[1:5], "allow") if linked[0] in rows else {})


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.randint(1, 30)), "abc"[min(2, i % 7)] if i % 11 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing._mixed(mixing._with_sizes(docs))
    by_source = mixed.groupBy("source").agg(F.first("target").alias("target"), F.first("source_size").alias("size"),
                                            F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    assert abs(sum(r["target"] for r in by_source) - 1.5 * sum(r["size"] for r in by_source)) < 1e-3
    assert all(abs(r["taken"] - r["target"]) <= 15 and r["most"] <= 2 for r in by_source)
