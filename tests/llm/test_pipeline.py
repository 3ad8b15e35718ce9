"""Every stage of the corpus pipeline on odd documents, and the whole of it."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, token_ids string, n_tokens int, row long"
STAGES = dict(corpus_pipeline.STAGES)


def sentence(rng, words):
    return " ".join(rng.choice(words) for _ in range(rng.randint(20, 60)))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of made-up good and bad words, with copies, repeated lines and odd rows."""
    rng = random.Random(2)
    good, bad = ["river", "stone", "letter", "garden", "winter"], ["zzz", "qqq", "xxq"]
    texts = [sentence(rng, good if nth % 4 else bad) for nth in range(240)]
    notice = "\n".join(sentence(rng, good) for _ in range(3))
    texts += [f"{sentence(rng, good)}\n{notice}" for _ in range(6)] + [texts[1]] * 4 + [None, "", "word " * 9_000]
    rows = [(nth, text, [None, "a", "b"][nth % 3], "taken", -1, 7) for nth, text in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(nth, int(nth % 4 > 0), 0) for nth in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name", STAGES)
def test_stages_accept_empty_tables_and_keep_columns(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for part in (docs.limit(0), docs):
        out = STAGES[name](spark, part, folder)
        assert out.columns[: len(docs.columns)] == docs.columns
        assert (out.count() == 0) == part.isEmpty()


def test_documents_become_tokens(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert out.columns[-3:] == ["token_ids_", "n_tokens_", "decodes"]
    rows = out.collect()
    assert all(row.decodes and row.n_tokens_ == len(row.token_ids_) and row.n_tokens == -1 for row in rows)
    kept = {row.doc_id for row in rows}
    assert not kept & set(range(0, 240, 4)), "documents of bad words stay out"
    assert len(kept & {1, 246, 247, 248, 249}) <= 1, "one of five copies stays"
    assert len(kept) > 100
    notices = out.dropDuplicates(["doc_id"]).where((F.col("doc_id") >= 240) & (F.size(F.split("text", "\n")) > 3))
    assert notices.count() <= 1
