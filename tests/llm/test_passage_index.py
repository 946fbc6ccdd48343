"""Passage look-up against a brute-force version that compares windows at every position of every text."""

import hashlib
import random
import re

from cairn.llm import passage_index
from cairn.llm.passage_index import build_index, document_contamination, find_passages


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def windows(text):
    found = words(text)
    return [found[i:i + 10] for i in range(max(1, len(found) - 9))] if found else []


def brute_force(docs, items):
    out = []
    for key, text in docs:
        found, hit, matching = words(text), set(), set()
        for item, passage in items:
            for window in windows(passage):
                for at in range(len(found) - len(window) + 1):
                    if found[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        matching.add(str(item))
        out.append((key, len(found), len(hit), len(matching), hashlib.sha256(",".join(sorted(matching)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def made_up_tables(seed):
    """Made-up texts over few words, with copied passages, repeated windows, short items and odd characters."""
    rng = random.Random(seed)
    vocabulary = ["the", "The", "of", "a", "naïve", "x1", "東京", "zwei", "drei", "_", "\x7f", "İ"] + [f"w{i}" for i in range(30)]
    text = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([10, 12, 25, 40]))) for i in range(12)]
    items += [(20, "the the the"), (21, "zwei"), (22, None), (23, "..."), (3, text(15)), (24, items[0][1]), (25, "the " * 14)]
    docs = []
    for key in range(70):
        body = text(rng.randrange(80))
        if rng.random() < 0.7:
            passage = (rng.choice(items)[1] or "").split(" ")
            cut = rng.randrange(0, 4)
            body += " " + " ".join(passage[cut:len(passage) - rng.randrange(0, 4)]).upper() + "! " + text(rng.randrange(9))
        docs.append((key, body))
    return docs + [(100, None), (101, ""), (102, "zwei"), (102, "zwei"), (None, items[5][1]), (103, "the " * 500)], items


def stored_tables(spark, tmp_path, docs, items):
    spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, word string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, item string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_contamination_equals_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(passage_index, "BLOCK_WORDS", 200)         # several blocks of passages
    monkeypatch.setattr(passage_index, "SEGMENT_BYTES", 500)       # several segments in a task
    monkeypatch.setattr(passage_index, "CANDIDATES", 50)
    docs, items = made_up_tables(2)
    got = document_contamination(spark, stored_tables(spark, tmp_path, docs, items)).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(docs, items)


def test_words_near_each_other(spark):
    docs = [(1, "x red y green z blue x"), (2, "red green " + "y " * 9 + "blue"), (3, "blue green red"), (4, "red green"), (5, "blue")]
    index = build_index(spark.createDataFrame(docs, "doc_id long, text string"))
    items = spark.createDataFrame([(7, "red green blue")], "item_id long, text string")
    near = {(r["doc_id"], r["item_id"]) for r in find_passages(index, items, reach=4).filter("NOT exact").collect()}
    assert near == {(1, "7"), (3, "7")}
    exact = find_passages(build_index(spark.createDataFrame([(9, "so Red, green. BLUE!")], "doc_id long, text string")), items).collect()
    assert [(r["doc_id"], r["first_word"], r["last_word"]) for r in exact] == [(9, 1, 3)]


def test_empty_tables(spark, tmp_path):
    folder = stored_tables(spark, tmp_path, [], [])
    assert document_contamination(spark, folder).count() == 0
    (tmp_path / "b").mkdir()
    got = document_contamination(spark, stored_tables(spark, tmp_path / "b", [(1, "some words")], [])).collect()
    assert [(r["doc_id"], r["n_words"], r["contaminated"]) for r in got] == [(1, 2, False)]
