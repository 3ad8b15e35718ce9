"""Spelling variants: words one edit apart, each led to its most common form.

Two words one edit apart are found by asymmetric chunks. The shorter word gives
its two halves; the longer one gives every part of that length with its
position. One edit spoils only one half, so the other one reappears, moved by
one place at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayout.llm.tables import stored
from starlayout.operators.graph import flatten_forest

#: Everything that separates words: no Latin letter, accented ones included.
GAPS = "[^A-Za-z\\u00C0-\\u00FF]+"
LEAST_LETTERS = 6
LEAST_PLACES = 5
#: A form is so many times as common as its misspelling.
FORM_RATIO = 5
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_places(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (id, ``word``) per word of every text, with A to Z in lower case.

    Words are runs of Latin letters. Null texts have none.
    """
    word = F.col("word")
    plain = F.octet_length(word) == F.length(word)
    lowered = F.when(plain, F.lower(word)).otherwise(F.translate(word, _CAPITALS, _CAPITALS.lower()))
    runs = docs.select(id_column, F.explode(F.split(text, GAPS)).alias("word")).where("word != ''")
    return runs.withColumn("word", lowered)


def _near_pairs(words: DataFrame) -> DataFrame:
    """All pairs (word, near) of different words one edit apart, in both directions."""

    def part(start: Column, size: Column) -> Column:
        return F.substring(F.col("word"), start + 1, size)

    letters = F.length("word")
    half = F.floor(letters / 2).cast("int")
    chunks = words.select(
        "word", letters.alias("letters"),
        F.explode(F.array(*[F.struct(at.alias("chunk_at"), part(at, half).alias("part")) for at in (F.lit(0), half)])).alias("chunk"),
    ).select("word", "letters", "chunk.*")

    # Part of the key is the half that a gram can be: it lies there or, in a longer word, one place on.
    size = F.floor(F.col("letters") / 2).cast("int")
    shift = F.col("gram_at") - F.col("chunk_at")
    grams = (
        words.select("word", F.explode(F.array(letters - 1, letters)).alias("letters"))
        .select("word", "letters", F.explode(F.sequence(F.lit(0), F.length("word") - size)).alias("gram_at"))
        .select("*", F.explode(F.array(F.lit(0), size)).alias("chunk_at"))
        .where(shift.between(0, F.length("word") - F.col("letters")))
        .select(F.col("word").alias("near"), "letters", "chunk_at", part(F.col("gram_at"), size).alias("part"))
    )
    pairs = (
        chunks.join(grams, ["letters", "chunk_at", "part"])
        .where(F.levenshtein("word", "near", 1) == 1)
        .select("word", "near")
    )
    return pairs.union(pairs.select("near", "word")).distinct()


def spelling_variants(places: DataFrame) -> DataFrame:
    """Every frequent word with its more common form and the root this leads to.

    ``places`` has a row per use of a ``word``. Words of at least six letters
    and five uses take part. Returns ``word``; ``form``, the most common word
    one inserted, deleted or replaced letter away (the first in code-point
    order among equals), if it is used five times as often; ``root``, the end
    of the chain of forms; ``n``, the uses; ``n_near``, how many words are one
    edit away; ``form_n``. Words without a form are their own root. Null words
    don't count, and an empty table gives an empty result.
    """
    words = stored(
        places.where(F.length("word") >= LEAST_LETTERS)
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= LEAST_PLACES),
        "words",
    )
    uses = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("back"), "near")).alias("best")
    near = _near_pairs(words).join(uses, "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    common = -F.col("best.back") >= F.col("n") * FORM_RATIO
    formed = stored(
        words.join(near, "word", "left").select(
            "word", F.when(common, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, -F.col("best.back")).alias("form_n"),
        ),
        "forms",
    )
    roots = flatten_forest(formed.where("form IS NOT NULL").select(F.col("word").alias("root"), F.col("form").alias("parent")))
    roots = roots.select(F.col("root").alias("word"), F.col("parent").alias("top"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("top", "word").alias("root"), "n", "n_near", "form_n"
    )
