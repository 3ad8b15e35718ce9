"""Removal of byte passages that occur earlier in the corpus, by sorting suffixes.

Any two equal passages of 100 bytes have the same anchor (see ``anchors``), so
suffixes are compared only with those that share one. Most need no sorting: a
stretch equal to an earlier one as a whole is settled by its hash. The suffixes
at the edges of repeated passages are sorted from shallow to deep: multikey
passes over eight bytes at a time separate most of them at a small depth, and
blind tries order the groups that still agree.

An anchor that very many stretches share is crowded. Its stretches are dealt
out by their content, and those that differ are cut into their runs, which are
dealt out and settled by hash too. So no task gathers all places of a phrase.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayout.llm.anchors import COMMON_BITS, WINDOW, gram_hashes, run_hash, stretches
from starlayout.llm.tables import slices, stored
from starlayout.llm.words import mix, text_bytes
from starlayout.operators.joins import fits_broadcast

#: Bytes to which suffixes are sorted before the tries take over.
SHALLOW = 24
#: Documents read to learn which phrases are common. It steers where work is done, not results.
SAMPLE_ROWS = 2_000
#: Stretches with one anchor that are compared in one task. An anchor with more is crowded.
MOST_TOGETHER = 1_000
SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_STRETCH = "anchor long, content long, row long, start long, count long, again boolean"
#: ``spread`` is the number of groups over which a crowded anchor's equal stretches are dealt, else 0.
_SPREAD_OUT = _STRETCH + ", spread long"
_COMPARED = _SPREAD_OUT + ", repeated boolean"


class BlindTrie:
    """Strings in a tree that stores only where they part, not what they share."""

    def __init__(self, text: bytes) -> None:
        self.root: bytes | list = text

    def insert(self, text: bytes) -> int:
        """Add a string; return its longest common prefix with those before it."""
        node = self.root
        while isinstance(node, list):
            depth, branches = node
            node = branches.get(text[depth : depth + 1]) or next(iter(branches.values()))
        shared = common_prefix(node, text)
        if shared == len(text) == len(node):
            return shared
        parent, node = None, self.root
        while isinstance(node, list) and node[0] < shared:
            parent, node = node, node[1][text[node[0] : node[0] + 1]]
        if isinstance(node, list) and node[0] == shared:
            node[1][text[shared : shared + 1]] = text
            return shared
        below = node
        while isinstance(below, list):
            below = next(iter(below[1].values()))
        fork = [shared, {below[shared : shared + 1]: node, text[shared : shared + 1]: text}]
        if parent is None:
            self.root = fork
        else:
            parent[1][text[parent[0] : parent[0] + 1]] = fork
        return shared


def common_prefix(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def repeated_suffixes(texts: list[bytes], group: np.ndarray, count: np.ndarray) -> list[tuple[int, int, int]]:
    """Where texts repeat ``WINDOW`` bytes of an earlier text of their group.

    ``texts`` come in document order within each group; the first ``count``
    suffixes of each are looked at. Returns (text, start, length).
    """
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    begin = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
    owner = np.repeat(np.arange(len(texts)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    eights = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))

    # Multikey passes: only suffixes still tied are sorted by their next bytes.
    tied = np.arange(len(owner))
    rank = group[owner].astype(np.uint64)
    ties = np.full(len(owner), -1)
    for depth in range(0, SHALLOW, 8):
        key = mix(rank * _ODD + eights[begin[owner[tied]] + nth[tied] + depth].astype(np.uint64))
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.zeros(0, bool)
        number = np.cumsum(new) - 1
        several = np.bincount(number)[number] > 1 if len(key) else new
        tied, rank = tied[several], number[several].astype(np.uint64)
    ties[tied] = rank

    # A group whose members all stood together one byte earlier is settled there.
    before = np.full(len(owner), -1)
    inner = nth > 0
    before[inner] = ties[np.flatnonzero(inner) - 1]
    starts = np.flatnonzero(np.concatenate([[True], rank[1:] != rank[:-1]])) if len(rank) else np.zeros(0, int)
    found = []
    if not len(starts):
        return found
    low, high = (f.reduceat(before[tied], starts) for f in (np.minimum, np.maximum))
    ends = np.append(starts[1:], len(tied))
    for at in np.flatnonzero((low < 0) | (low != high)):
        trie = None
        for suffix in np.sort(tied[starts[at] : ends[at]]).tolist():
            text, start = int(owner[suffix]), int(nth[suffix])
            rest = texts[text][start:]
            if trie is None:
                trie = BlindTrie(rest)
                continue
            shared = trie.insert(rest)
            if shared >= WINDOW:
                found.append((text, start, shared))
    return found


def _common_grams(texts: DataFrame) -> np.ndarray:
    """Flags for grams that three or more of the sampled documents hold."""

    def grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, np.uint64)]
        for batch in slices(batches, "text", SLICE_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            ends = zip(offsets[:-1], offsets[1:], strict=True)
            found += [np.unique(gram_hashes(data[low:high])) for low, high in ends]
        known, seen = np.unique(np.concatenate(found), return_counts=True)
        slots = np.unique(known[seen > 2] >> np.uint64(63 - COMMON_BITS))
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64))], names=["slot"])

    flags = np.zeros(1 << COMMON_BITS, np.uint8)
    slots = texts.select("text").limit(SAMPLE_ROWS).coalesce(1).mapInArrow(grams, "slot long").toArrow()
    flags[slots["slot"].to_numpy()] = 1
    return flags


def _anchored(common: np.ndarray):
    def anchored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            found = stretches(data, offsets, common)
            at = np.searchsorted(offsets, found.start, "right") - 1
            rows = batch.column("row").to_numpy()[at]
            columns = [found.anchor.view(np.int64), found.content.view(np.int64), rows, found.start - offsets[at], found.count]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns), pa.array(found.again)],
                names=["anchor", "content", "row", "start", "count", "again"],
            )

    return anchored


def _compare_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark stretches equal to an earlier one; of the others keep those that may still share bytes.

    They may share them with another stretch or, if the anchor occurs again, with themselves.
    Those of a crowded anchor always stay, as others may be in another partition.
    """
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    columns = [column.to_numpy() for column in table.columns]
    order = np.lexsort((columns[3], columns[2], columns[1], columns[0]))
    anchor, content, row, start, count, again, spread = (column[order] for column in columns)
    new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    first = new_anchor | np.concatenate([[True], content[1:] != content[:-1]])
    number = np.cumsum(new_anchor) - 1
    open_ = first & ((np.bincount(number, first)[number] > 1) | (spread > 0) | again)
    keep = open_ | ~first
    out = [x[keep] for x in (anchor, content, row, start, count, again, spread, ~first)]
    yield pa.RecordBatch.from_arrays(
        list(map(pa.array, out)),
        names=["anchor", "content", "row", "start", "count", "again", "spread", "repeated"],
    )


def _settled(crowded: DataFrame) -> DataFrame:
    """Mark stretches of crowded anchors that equal an earlier one.

    Equal ones meet in groups first, which leave one entry each for the second round.
    """
    group = F.pmod(F.xxhash64("row"), F.col("spread"))
    dealt = crowded.repartition("anchor", "content", group)
    once = stored(dealt.mapInArrow(_compare_stretches, _COMPARED), "stretches")
    rest = once.where("not repeated").drop("repeated").repartition("anchor", "content")
    return once.where("repeated").unionByName(
        stored(rest.mapInArrow(_compare_stretches, _COMPARED), "stretches")
    )


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut stretches into their runs, each an entry with its own content."""
    for batch in slices(batches, "text", SLICE_BYTES):
        data, offsets = text_bytes(batch.column("text"))
        edges = batch.column("edges")
        flat = edges.flatten()
        anchor, start, count, spread = (
            flat.field(c).to_numpy(zero_copy_only=False) for c in ("anchor", "start", "count", "spread")
        )
        of_text = np.repeat(np.arange(len(batch)), pc.list_value_length(edges).to_numpy(zero_copy_only=False))
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        start, of_text = np.repeat(start, count) + nth, np.repeat(of_text, count)
        at, content = offsets[of_text] + start, np.zeros(len(start), np.uint64)
        for low in range(0, len(data), SLICE_BYTES):  # a single text may be long
            here = (at >= low) & (at < low + SLICE_BYTES)
            grams = gram_hashes(data[low : low + SLICE_BYTES + WINDOW - 1])
            content[here] = run_hash(grams, at[here] - low)
        row, one = batch.column("row").to_numpy()[of_text], np.ones(len(start), np.int64)
        columns = [np.repeat(anchor, count), content.view(np.int64), row, start, one, one == 0, np.repeat(spread, count)]
        yield pa.RecordBatch.from_arrays(
            list(map(pa.array, columns)), names=["anchor", "content", "row", "start", "count", "again", "spread"]
        )


def _edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the bytes of the stretches that must be compared out of their texts."""
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        edges = batch.column("edges")
        counts = pc.fill_null(pc.list_value_length(edges), 0).to_numpy(zero_copy_only=False)
        flat = edges.flatten()
        anchor, start, count = (flat.field(c).to_numpy(zero_copy_only=False) for c in ("anchor", "start", "count"))
        low = np.repeat(offsets[:-1], counts) + start
        cut_out = [data[a:b].tobytes() for a, b in zip(low, low + count + WINDOW - 1, strict=True)]
        rows = np.repeat(batch.column("row").to_numpy(), counts)
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, (anchor, rows, start, count)), pa.array(cut_out, pa.binary())],
            names=["anchor", "row", "start", "count", "bytes"],
        )


def _sort_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated passages among the edges of one partition, which holds whole anchors."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    anchor, row, start, count = (table[c].to_numpy() for c in ("anchor", "row", "start", "count"))
    order = np.lexsort((start, row, anchor))
    texts = table["bytes"].take(pa.array(order)).to_pylist()
    anchor, row, start, count = anchor[order], row[order], start[order], count[order]
    new = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    found = np.array(repeated_suffixes(texts, np.cumsum(new), count), np.int64).reshape(-1, 3)
    low = start[found[:, 0]] + found[:, 1]
    yield pa.RecordBatch.from_arrays(
        list(map(pa.array, (row[found[:, 0]], low, low + found[:, 2]))), names=["row", "low", "high"]
    )


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's repeated passages and remove them."""
    span = pa.struct([("low", pa.int64()), ("high", pa.int64())])
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        kept, removed = [], []
        for begin, end, found in zip(offsets[:-1], offsets[1:], batch.column("found").to_pylist(), strict=True):
            text, spans, at, parts = data[begin:end].tobytes(), [], 0, []
            for low, high in sorted((x["low"], x["high"]) for x in found or ()):
                if spans and low <= spans[-1]["high"]:
                    spans[-1]["high"] = max(high, spans[-1]["high"])
                else:
                    spans.append({"low": low, "high": high})
            for one in spans:
                parts.append(text[at : one["low"]])
                at = one["high"]
            kept.append(b"".join([*parts, text[at:]]))
            removed.append(spans)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(span))],
            names=["row", "kept", "removed"],
        )


def cut_repeated_passages(rows: DataFrame, key: str) -> DataFrame:
    """Remove every byte that a 100-byte string covers which also starts earlier.

    ``rows`` and ``key`` come from ``keyed``. Earlier means in a document
    before this one or further up in the same one, as the corpus stands, not as
    it is after removals; overlaps count, and no string crosses documents. Null
    texts are empty. Returns (key, ``kept`` as bytes, since a cut may fall
    inside a character, ``removed`` as spans from ``low`` up to ``high``).
    """
    texts = rows.select(F.col(key).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    found = stored(texts.mapInArrow(_anchored(_common_grams(texts)), _STRETCH), "stretches")
    crowds = found.groupBy("anchor").count().where(F.col("count") > MOST_TOGETHER)
    crowds = crowds.select("anchor", F.ceil(F.col("count") / MOST_TOGETHER).alias("spread"))
    crowds = stored(crowds, "crowds")
    crowds = F.broadcast(crowds) if fits_broadcast(crowds) else crowds
    found = found.join(crowds, "anchor", "left").select(
        *found.columns, F.coalesce("spread", F.lit(0)).cast("long").alias("spread")
    )
    together = found.where("spread = 0").repartition("anchor")
    compared = stored(together.mapInArrow(_compare_stretches, _COMPARED), "stretches")
    crowded = _settled(found.where("spread > 0"))

    def by_row(stretches: DataFrame) -> DataFrame:
        entry = F.struct("anchor", "start", "count", "spread")
        edges = stretches.where("not repeated").groupBy("row").agg(F.collect_list(entry).alias("edges"))
        return edges.hint("shuffle_hash")

    runs = _settled(texts.join(by_row(crowded), "row").select("row", "text", "edges").mapInArrow(_runs, _SPREAD_OUT))
    cut_out = texts.join(by_row(compared), "row", "left").mapInArrow(
        _edges, "anchor long, row long, start long, count long, bytes binary"
    )
    sorted_out = cut_out.repartition("anchor").mapInArrow(_sort_edges, "row long, low long, high long")
    whole = compared.unionByName(crowded).unionByName(runs).where("repeated").select(
        "row", F.col("start").alias("low"), (F.col("start") + F.col("count") + WINDOW - 1).alias("high")
    )
    passages = whole.union(sorted_out).groupBy("row").agg(
        F.collect_list(F.struct("low", "high")).alias("found")
    )
    return (
        texts.join(passages.hint("shuffle_hash"), "row", "left")
        .mapInArrow(_cut, "row long, kept binary, removed array<struct<low: long, high: long>>")
        .withColumnRenamed("row", key)
    )
