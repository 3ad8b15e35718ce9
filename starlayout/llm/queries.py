"""Corpus jobs over a folder of tables, each taking (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayout.llm import (
    line_dedup,
    minhash,
    mixing,
    nearest,
    pieces,
    quality,
    substring_dedup,
    warc,
)
from starlayout.llm.tables import keyed, named

#: Documents with more tokens do not fit a training sequence.
TOKEN_LIMIT = 4_096
MODEL_FILE = "piece_bpe_32k.model"


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return pieces.read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE))


def most_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors most similar to every 20th one, by exact whole-number products.

    Components are scaled to ``floor(64 * x)``. Vectors that are null or hold a
    null or non-finite component take no part.
    """
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    items = _read(spark, folder, "embeddings").where(usable).select(
        F.col("vec_id").alias("item"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"),
    )
    found = nearest.largest_products(items, F.col("item") % 20 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("item").alias("vec_id"), "score")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the three-line passages that occur earlier."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.cut_repeated_lines(docs)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids, and the text that these decode to."""
    model = tokenizer()
    docs = pieces.encode_texts(_read(spark, folder, "documents").select("doc_id", "text"), model)
    return docs.select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", pieces.decode_ids(model).alias("decoded")
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages of 100 bytes takes from each document, and a digest of the rest."""
    rows, key = keyed(_read(spark, folder, "documents").select("doc_id", "text"))
    size = F.length("kept") + F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["high"] - x["low"])
    cut = substring_dedup.cut_repeated_passages(rows, key).select(
        F.col(key).alias("doc_id"),
        size.cast("long").alias("n_bytes"),
        (size - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    return named(cut, rows, key, ["doc_id"])


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, and its source's target."""
    rows, key = keyed(_read(spark, folder, "documents").select("doc_id", "source", "text"))
    plan, _, _ = mixing.plan_mix(rows, key)
    taken = plan.select(
        F.col("row").alias("doc_id"), "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )
    return named(taken, rows, key, ["doc_id"])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its WARC record tells it, in the order of the archives' index."""
    rows, key = keyed(_read(spark, folder, "pages"), "page_id", "html")
    index = warc.index_archives(spark, warc.write_archives(rows, key))
    index = index.withColumnsRenamed({"page_key": "page_id", "refers_to_key": "refers_to"})
    return named(index, rows, key, ["page_id", "refers_to"], "page_id")


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents selected for training, with their expected grade and chance of the top one."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    model = quality.train_grades(docs, quality.ratings_from_labels(_read(spark, folder, "labels")))
    return docs.select("doc_id", quality.rate(model).alias("rating")).select("doc_id", "rating.*").where(
        F.col("top_probability") >= quality.LEAST_PROBABILITY
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training sequence."""
    counted = _read(spark, folder, "documents").select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        pieces.count_tokens(tokenizer()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the first document of its near-duplicate class."""
    rows, key = keyed(_read(spark, folder, "documents").select("doc_id", "text"))
    classes = minhash.near_duplicate_classes(rows, key).withColumnRenamed(key, "doc_id")
    return named(classes, rows, key, ["doc_id", "duplicate_of"])
