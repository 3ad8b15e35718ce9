"""Removal of line passages that occur earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayout.llm.tables import keyed, stored, unused

#: Lines with text, as their number in the document and a hash.
_CONTENT = """transform(
    filter(transform(split(text, '\\n'), (line, at) -> struct(at, btrim(line, ' \\t\\r') AS line)),
           x -> x.line != ''),
    x -> struct(x.at AS at, xxhash64(x.line) AS hash))"""
#: Every run of three such lines: the line numbers and a 128-bit hash.
_WINDOWS = """if(size(content) > 2, transform(sequence(2, size(content) - 1), i -> struct(
    array(content[i - 2].at, content[i - 1].at, content[i].at) AS lines,
    xxhash64(content[i - 2].hash, content[i - 1].hash, content[i].hash) AS a,
    xxhash64(1, content[i - 2].hash, content[i - 1].hash, content[i].hash) AS b)), array())"""


def cut_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove every run of three lines that occurs earlier, in this or another document.

    Documents are read in the order of doc_id. The first place a run occurs
    stays; lines that any later place covers go, overlaps merged. Lines are
    compared without the blanks at their ends; empty lines are skipped over
    and stay. Null texts and texts of one or two lines are unchanged, and a
    text that is wholly repeated becomes empty. Repeated rows count as copies.

    Returns the columns of ``docs`` (``n_chars``, if present, follows the new
    text) and ``lines_removed``. Only hashes are compared between documents;
    texts are moved once, to meet their line numbers.
    """
    rows, key = keyed(docs)
    runs = (
        rows.select(F.col(key).alias("row"), F.expr(_CONTENT).alias("content"))
        .select("row", F.explode(F.expr(_WINDOWS)).alias("run"))
        .select("row", "run.*")
    )
    # Stored first, so that the join below can split a passage that very many documents hold.
    first = stored(
        runs.groupBy("a", "b")
        .agg(F.min(F.struct("row", "lines")).alias("first"), F.count(F.lit(1)).alias("places"))
        .where("places > 1")
        .drop("places"),
        "repeated-lines",
    )
    covered, lines, removed = (unused(rows, name) for name in ("covered", "lines", "lines_removed"))
    later = (
        runs.join(first, ["a", "b"])
        .where(F.struct("row", "lines") > F.col("first"))
        .groupBy("row")
        .agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias(covered))
        .withColumnRenamed("row", key)
    )
    joined = rows.join(later.hint("shuffle_hash"), key, "left").withColumn(lines, F.split("text", "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
    text = F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")
    out = joined.withColumn("text", F.when(F.col(covered).isNull(), F.col("text")).otherwise(text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns, F.coalesce(F.size(covered), F.lit(0)).alias(removed))
