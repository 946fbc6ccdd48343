import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus_dir(spark, tmp_path_factory):
    """Small made-up tables with nulls, repeated rows, one-word texts and columns whose names operators also use."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    prose = " ".join(f"word{i} and then" for i in range(40))
    docs = [(1, prose, "en", "a", "x"), (2, prose, "en", "a", "x"), (3, prose.replace("word7 ", "other "), "en", "b", None),
            (4, None, None, None, None), (5, "", "en", "a", "x"), (6, "one", "en", "b", "x"), (7, "der hund und die katze", "de", None, "x"),
            (7, "der hund und die katze", "de", None, "x"), (None, "no id here", "en", "a", "x"), (9, "spam ### " * 60, "en", "a", "x")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_words string") \
        .coalesce(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder
