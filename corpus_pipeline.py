"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, folder), where the folder holds the tables, and
returns a table that is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayout.llm import line_dedup, minhash, mixing, pieces, quality
from starlayout.llm.queries import tokenizer
from starlayout.llm.tables import stored, unused


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are unlikely to earn the top grade from reviewers.

    Null and empty texts are graded by what reviewers said of such texts.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.train_grades(docs, quality.ratings_from_labels(labels))
    return docs.where(quality.rate(model)["top_probability"] >= quality.LEAST_PROBABILITY)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove three-line passages that occur earlier; every document stays, if need be empty."""
    return line_dedup.cut_repeated_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies; null and empty texts are one group."""
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents so that sources reach their shares; a null source is one too."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's token ids, their number and whether they decode to the text.

    The columns are ``token_ids``, ``n_tokens`` and ``decodes``, with an
    underscore after a name that the documents have already. Null texts count
    as empty and have no ids.
    """
    model = tokenizer()
    encoded = pieces.encode_texts(docs, model)
    ids = encoded.columns[-1]
    return encoded.withColumns({
        unused(docs, "n_tokens"): F.size(ids),
        unused(docs, "decodes"): pieces.decode_ids(model, ids) == F.coalesce("text", F.lit("")),
    })


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
