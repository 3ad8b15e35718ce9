"""Near-duplicate documents by BagMinHash signatures, banding and verification.

A document is the bag of its five-word shingles. Each shingle drops points on a
time line, at a rate that grows with its count, and every point falls into one
of the signature's registers; a register keeps its earliest point. Two bags
agree in a register with a probability equal to their weighted Jaccard
similarity. Counts are cut into dyadic levels with a process each, so a shingle
found 1,000 times costs ten processes, and only points that can still be the
earliest are drawn.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from starlayout.llm.tables import keyed, slices, stored
from starlayout.llm.words import distinct_per_row, mix, shingles
from starlayout.operators.graph import link_components
from starlayout.operators.joins import fits_broadcast

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8, three pairs in a million share no band.
BANDS = 24
BAND_ROWS = 4
#: Text sketched at a time; a few dozen numbers per word are alive meanwhile.
SKETCH_BYTES = 512 << 10
#: Members of a bucket that are compared with as many others in one task.
BLOCK_ROWS = 512
_ODD = np.uint64(0x9E3779B97F4A7C15)


def signatures(keys: np.ndarray, rows: np.ndarray, counts: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """BagMinHash signatures of weighted bags, one row of ``size`` times each.

    ``keys`` holds each bag's distinct elements, ``rows`` their bag and
    ``counts`` their weight. Rows of empty bags stay infinite.
    """
    best = np.full(n_rows * size, np.inf)
    weight = np.bincount(rows, weights=counts, minlength=n_rows)
    horizon = size * (np.log(size) + 3) / np.maximum(weight, 1)
    open_rows = weight > 0
    while open_rows.any():
        chosen = open_rows[rows]
        _drop_points(keys[chosen], rows[chosen], counts[chosen], horizon, size, best)
        open_rows &= np.isinf(best.reshape(n_rows, size)).any(axis=1)
        horizon = horizon * 2
    return best.reshape(n_rows, size).astype(np.float32)


def _drop_points(keys, rows, counts, horizon, size, best) -> None:
    """Let every (element, level) process drop its points up to the bag's horizon."""
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(keys)), levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0)
    width = np.maximum(low, 1)
    row, count = rows[owner], counts[owner]
    state = mix(keys[owner] + level.astype(np.uint64) * _ODD)
    time = np.zeros(len(owner))
    while len(row):
        state = mix(state + _ODD)
        time = time - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / width
        alive = time <= horizon[row]
        row, count, low, width, state, time = (
            x[alive] for x in (row, count, low, width, state, time)
        )
        place = mix(state ^ _ODD)
        register = ((place >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        step = low + np.floor((place & np.uint64(0xFFFFFFFF)) * 2.0**-32 * width) + 1
        inside = step <= count
        np.minimum.at(best, row[inside] * size + register[inside].astype(np.int64), time[inside])


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document its band keys, and its bag as sorted 32-bit numbers."""
    for batch in slices(batches, "text", SKETCH_BYTES):
        hashes, first = shingles(batch.column("text"), SHINGLE_WORDS)
        keys, rows, counts = distinct_per_row(hashes, first)
        times = signatures(keys, rows, counts, len(batch), BANDS * BAND_ROWS).view(np.uint32)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(batch), 1))
        for nth in range(BAND_ROWS):
            bands = mix(bands * _ODD + times[:, nth::BAND_ROWS])
        full = np.bincount(rows, minlength=len(batch)) > 0
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(full * BANDS)]), pa.int32()),
            pa.array(bands[full].view(np.int64).ravel()),
        )
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        members = (mix(np.repeat(keys, counts) + nth.astype(np.uint64) * _ODD) >> np.uint64(32)).astype(np.uint64)
        members = np.sort((np.repeat(rows, counts).astype(np.uint64) << np.uint64(32)) | members).astype(np.uint32)
        bags = [part.tobytes() for part in np.split(members, first[1:-1])] if len(batch) else []
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"), batch.column("text_a"), batch.column("text_b"),
                lists, pa.array(bags, pa.binary()),
            ],
            names=["row", "text_a", "text_b", "bands", "bag"],
        )


def similarity(a: pa.Buffer | bytes, b: pa.Buffer | bytes) -> float:
    """Weighted Jaccard similarity of two stored bags."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    both = np.sort(np.concatenate([x, y]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared)


@F.arrow_udf(DoubleType())
def _similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array((similarity(x.as_buffer(), y.as_buffer()) for x, y in zip(a, b, strict=True)), pa.float64())


def _verified(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The (row, leader) pairs whose bags overlap enough."""
    wanted = stored(
        pairs.select(F.explode(F.array("row", "leader")).alias("row")).distinct(), "candidates"
    )
    wanted = F.broadcast(wanted) if fits_broadcast(wanted) else wanted
    bags = sketches.select("row", "bag").join(wanted, "row", "left_semi")
    return (
        pairs.join(bags, "row")
        .join(bags.select(F.col("row").alias("leader"), F.col("bag").alias("leader_bag")), "leader")
        .where(_similarity("bag", "leader_bag") >= SIMILARITY)
        .select("row", "leader")
    )


def near_duplicate_classes(rows: DataFrame, key: str) -> DataFrame:
    """Give every document the key of the first document of its near-duplicate class.

    ``rows`` and ``key`` come from ``keyed``. Returns (key, ``duplicate_of``).
    Equal texts are one class, null and empty ones included. Different texts
    are linked when their bags of five-word shingles have a weighted Jaccard
    similarity of 0.8 or more; classes are the connected groups. Texts without
    words are only equal or not.

    Copies are folded first. In a bucket of texts that share a band, all are
    compared with the one that shares most bands with others, which links most
    of a group of near copies at one comparison each. Only buckets that then
    still hold several classes are compared in full, class against class and
    in blocks, so no link is lost to a cap.
    """
    text = F.coalesce("text", F.lit(""))
    sketches = stored(
        rows.select(
            F.col(key).alias("row"), text.alias("text"),
            F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b"),
        ).mapInArrow(_sketch, "row long, text_a long, text_b long, bands array<long>, bag binary"),
        "sketches",
    )
    same_text = ["text_a", "text_b"]
    # Stored first, so that the join below can split a text with very many copies.
    repeated = stored(
        sketches.groupBy(*same_text)
        .agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("places"))
        .where("places > 1")
        .drop("places"),
        "repeated-texts",
    )
    copies = stored(
        sketches.select("row", *same_text)
        .join(repeated, same_text, "left")
        .select("row", F.coalesce("first", "row").alias("first")),
        "copies",
    )
    texts = copies.where("row = first").select("row")
    banded = sketches.select("row", "bands").join(texts, "row", "left_semi")
    banded = banded.select("row", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("row").alias("a"), F.max("row").alias("b")).where("a < b")
    buckets = stored(banded.join(shared.select("bucket"), "bucket"), "buckets")

    components = _linked(buckets, sketches)
    return copies.join(components.withColumnRenamed("node", "first"), "first", "left").select(
        F.col("row").alias(key), F.coalesce("component", "first").alias("duplicate_of")
    )


def _linked(buckets: DataFrame, sketches: DataFrame) -> DataFrame:
    """Connected groups among texts that share buckets, as (node, component)."""
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    company = buckets.join(sizes, "bucket").groupBy("row").agg(F.sum("size").alias("company"))
    best = F.max(F.struct("company", (-F.col("row")).alias("back")))["back"]
    leaders = buckets.join(company, "row").groupBy("bucket").agg((-best).alias("leader"))
    pairs = buckets.join(leaders, "bucket").where("row != leader").select("row", "leader").distinct()
    links = stored(_verified(stored(pairs, "pairs"), sketches), "links")

    classes = link_components(links, "row", "leader").withColumnRenamed("node", "row")
    members = buckets.join(classes, "row", "left").select(
        "bucket", "row", F.coalesce("component", "row").alias("class")
    )
    split = (
        members.groupBy("bucket")
        .agg(F.min("class").alias("a"), F.max("class").alias("b"), F.count(F.lit(1)).alias("size"))
        .where("a < b and size > 2")
        .select("bucket", F.ceil(F.col("size") / BLOCK_ROWS).alias("blocks"))
    )
    # Every two blocks of a bucket meet in one task, which returns links only.
    own, other = F.pmod(F.xxhash64("row"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    blocks = (
        members.join(split, "bucket")
        .select("bucket", "row", "class", own.alias("own"), other.alias("other"))
        .join(sketches.select("row", "bands", "bag"), "row")
        .groupBy("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    more = blocks.applyInPandas(_links_between_classes, "row long, leader long")
    return link_components(links.union(more), "row", "leader")


def _links_between_classes(key: tuple[int, int, int], block: pd.DataFrame) -> pd.DataFrame:
    """Links between members of different classes, each pair in the first bucket it shares."""
    bucket, low, high = key
    rows, classes, own = (block[name].to_numpy() for name in ("row", "class", "own"))
    bands, bags = np.stack(block["bands"].to_numpy()), block["bag"].to_numpy()
    size = np.array(list(map(len, bags)))
    found = []
    for at in range(len(rows)):
        rest = slice(at + 1, None)
        near = (classes[rest] != classes[at]) & (size[rest] >= SIMILARITY * size[at]) & (size[at] >= SIMILARITY * size[rest])
        if low != high:
            near &= own[rest] != own[at]
        partners = np.flatnonzero(near) + at + 1
        shared = bands[partners] == bands[at]
        first = np.where(shared, bands[at], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        found += [
            (rows[at], rows[partner])
            for partner in partners[first == bucket]
            if similarity(bags[at], bags[partner]) >= SIMILARITY
        ]
    return pd.DataFrame(found, columns=["row", "leader"], dtype="int64")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the first document of each near-duplicate class, unchanged."""
    rows, key = keyed(docs)
    kept = near_duplicate_classes(rows, key).where(F.col(key) == F.col("duplicate_of")).select(key)
    return rows.join(kept.hint("shuffle_hash"), key, "left_semi").select(*docs.columns)
