"""Quality grades, source mixing, fingerprints and web archives."""

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starlayout.llm import warc
from starlayout.llm.fingerprints import SAMPLES, fingerprint, likeness
from starlayout.llm.mixing import mix_sources, plan_mix, source_tilts
from starlayout.llm.quality import rate, ratings_from_labels, train_grades
from starlayout.llm.queries import archived_pages
from starlayout.llm.tables import keyed


def test_grades_of_documents_not_trained_on(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    ratings = ratings_from_labels(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"))
    held_out = F.col("doc_id") % 4 == 0
    model = train_grades(docs, ratings.where(~held_out))
    good = rate(model)["top_probability"] >= 0.5
    found = docs.join(ratings.where(held_out), "doc_id").groupBy("grade").agg(F.avg(good.cast("int")).alias("kept"))
    kept = {row.grade: row.kept for row in found.collect()}
    assert kept[0] < 0.1 and kept[1] < 0.1 and kept[2] > 0.98


def test_toxic_documents_of_a_small_language_are_left_out(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    ratings = ratings_from_labels(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"))
    held_out = F.col("doc_id") % 4 == 0
    model = train_grades(docs, ratings.where(~held_out))
    toxic = docs.where("lang = 'es'").join(ratings.where(held_out & (F.col("grade") == 0)), "doc_id")
    kept = toxic.select(F.avg((rate(model)["top_probability"] >= 0.5).cast("int"))).first()[0]
    assert kept < 0.5


def test_few_ratings_suffice_to_leave_out_toxic_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    ratings = ratings_from_labels(spark.read.parquet(f"{data_root}/sf0.001/labels.parquet"))
    good = rate(train_grades(docs, ratings))["top_probability"] >= 0.5
    found = docs.join(ratings, "doc_id").groupBy("grade").agg(F.avg(good.cast("int")).alias("kept"))
    kept = {row.grade: row.kept for row in found.collect()}
    assert kept[0] < 0.5 and kept[2] > 0.98


def test_grades_without_ratings_and_with_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "x y"), (2, "")], "doc_id long, text string")
    model = train_grades(docs, spark.createDataFrame([(1, None), (9, 2)], "doc_id long, grade int"))
    assert [row[0] for row in docs.select(rate(model)["top_probability"] > 0.99).collect()] == [True] * 4


def test_mix_reaches_targets(spark):
    rng = random.Random(6)
    rows = [(nth, rng.choice(["a", "b", "b", "b", "é", None]), "w " * rng.randint(1, 400)) for nth in range(400)]
    rows += [(400, "tiny", "one two"), (401, "a", None), (402, "empty", ""), (402, "empty", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("x"))
    keyed_rows, key = keyed(docs)
    plan = plan_mix(keyed_rows, key)[0].toPandas()
    totals = plan.groupby("source", dropna=False).agg(
        words=("size", "sum"), target=("target", "first"), size=("source_size", "first")
    )
    taken = (plan["copies"] * plan["size"]).groupby(plan["source"], dropna=False).sum()
    assert (totals["words"] == totals["size"]).all() and plan["copies"].between(0, 3).all()
    assert abs(totals["target"].sum() - totals["words"].sum()) < 1e-6
    assert (totals["target"] <= 3 * totals["words"] + 1e-9).all()
    assert (abs(taken - totals["target"]) <= np.maximum(0.01 * totals["target"], 1)).all()
    # By name: a, b, empty, tiny, é and null weigh 1, 2, 3, 1, 2 and 3; those below their limit share alike.
    level = totals["target"] / np.array([1, 2, 3, 1, 2, 3])
    free = totals["target"] < 3 * totals["words"] - 1e-6
    assert np.ptp(level[free]) < 1e-6 and (level[~free] <= level[free].max() + 1e-6).all()
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.source for r in mixed.collect()) == Counter(
        s if isinstance(s, str) else None for s, n in zip(plan["source"], plan["copies"], strict=True) for _ in range(n)
    )


def test_tilts_match_bisection(spark):
    rng = random.Random(7)
    rows = [(source, int(rng.lognormvariate(4, 1.5))) for source in "aabbbbbbcdddddddd" * 20] + [("c", 90_000), ("e", 0), (None, 7)]
    found = source_tilts(spark.createDataFrame(rows, "source string, size long")).collect()
    assert len(found) == 6
    for source, size, target, tilt in found:
        sizes = np.array([n for name, n in rows if name == source], float)
        assert sizes.sum() == size

        def words(tilt, sizes=sizes):
            return (sizes * np.exp(np.minimum(tilt * sizes, np.log(3)))).sum()

        low, high = -20.0, 20.0
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if words(middle) < target else (low, middle)
        assert abs(words(tilt) - target) <= 1e-5 * target
        assert target in (0, 3 * size) or abs(tilt - low) <= 1e-3 * abs(low)


def test_fingerprints_estimate_similarity(spark):
    rng = random.Random(8)
    words = [f"w{rng.randint(0, 300)}" for _ in range(600)]
    a, b = " ".join(words), " ".join([*words[:450], *(f"v{n}" for n in range(150))])
    bags = [Counter(zip(t.split(), t.split()[1:], strict=False)) for t in (a, b)]
    true = (bags[0] & bags[1]).total() / (bags[0] | bags[1]).total()
    rows = [(a, b), (a, a), ("", None), ("one", "one"), ("", "one")]
    df = spark.createDataFrame(rows, "a string, b string").select(fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    found = [row[0] for row in df.select(likeness("a", "b")).collect()]
    assert abs(found[0] - true) < 0.2 and found[1:] == [1, 1, 1, 0]
    assert all(len(row.a) == 4 * SAMPLES for row in df.collect())


def test_loser_tree_merges_sorted_runs():
    rng = random.Random(9)
    for n in range(9):
        runs = [sorted((rng.randint(0, 50),) for _ in range(rng.randint(0, 12))) for _ in range(n)]
        assert list(warc.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_archived_pages(spark, tmp_path):
    large = "é\r\n\r\nWARC/1.1\r\n" * 100
    html = [None, "", "small", "small", large, large, large, "x" * 1000, large + "y"]
    urls = [None, "http://a.example/b c?q=1", "http://[bad", *["https://www.example.org/x"] * 6]
    rows = list(zip([*range(8), 3_000_000_000_000], urls, html, strict=True))
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = archived_pages(spark, str(tmp_path)).toPandas().sort_values("page_id")
    payloads = [(text or "").encode() for text in html]
    assert found["payload_bytes"].tolist() == [len(payload) for payload in payloads]
    assert found["payload_digest"].tolist() == [hashlib.sha1(payload).hexdigest() for payload in payloads]
    assert found["refers_to"].fillna(-1).tolist() == [-1, -1, -1, -1, 6, 6, -1, -1, -1]
    assert (found["record_type"] == "revisit").tolist() == [False] * 4 + [True, True] + [False] * 3
    by_place = found.sort_values(["index_range", "index_place"])
    assert by_place["url_key"].tolist() == sorted(found["url_key"])


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).count() == 0
