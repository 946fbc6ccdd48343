"""The corpus pipeline on small made-up documents."""

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cairn.llm.packing import SEQUENCE_TOKENS


def test_stages_drop_toxic_poor_and_repeated_documents_and_pack_the_rest(spark, scratch, tokenizer_dir, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_dir)
    rng = random.Random(8)
    rows = []
    for key in range(240):
        words = [f"{rng.choice('abcdefgh')}{rng.choice('klmnop')}o{rng.choice('rstv')}{rng.choice('aeiou')}" for _ in range(80)]
        kind = ("clean", "toxic", "short")[min(key % 8, 2)] if key % 8 in (1, 2) else "clean"
        text = " ".join(words + ["grumblefink", "grumblehead"] * 3 if kind == "toxic" else words[:9] if kind == "short" else words)
        rows.append((key, text, "en", "ab"[key % 2], kind))
    clean = [r for r in rows if r[4] == "clean"]
    rows += [(1000 + r[0], r[1] + " end", *r[2:4], "copy") for r in clean[:40]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kind string").withColumn("n_chars", F.length("text"))
    docs.drop("kind").write.parquet(scratch + "/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), (F.col("kind") == "toxic").cast("int").alias("toxic")).write.parquet(scratch + "/labels.parquet")

    pieces = corpus_pipeline.run(spark, scratch).toPandas()
    ids = {r[0] for r in clean}
    assert set(pieces["doc_id"]) <= ids and len(set(pieces["doc_id"])) > 0.9 * len(ids)
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    for _, text, *_ in rows[:8]:
        tokens = len(tokenizer.encode(text).ids) + 1
        own = pieces[pieces["doc_id"] == next(r[0] for r in rows if r[1] == text)]
        assert own.empty or own["length"].sum() % tokens == 0
    filled = pieces.sort_values("offset").groupby("sequence_id")
    assert filled["length"].sum().max() <= SEQUENCE_TOKENS
    assert all(np.array_equal(g["offset"], np.cumsum(g["length"]) - g["length"]) for _, g in filled)
