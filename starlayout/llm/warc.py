"""WARC archives of web pages, and one index over all their captures.

Pages are written as WARC 1.1 files: a page whose payload was archived already
becomes a revisit record. Each file is then read back and yields a run of index
entries in the order of URL key and capture time. Runs are cut at common keys,
and each range of keys is merged from its pieces with a loser tree, so the
index is in global order without sorting it as a whole.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayout.llm.tables import stored
from starlayout.session import new_run_folder

#: Equal payloads of at least so many bytes are archived once.
LEAST_REVISIT_BYTES = 1_000
RECORDS_PER_FILE = 20_000
ENTRIES_PER_RANGE = 50_000
MOST_RANGES = 20_000
_END = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY = (
    "url_key string, captured_at string, page_key long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to_key long, file string, offset long"
)
FIELDS = [field.split()[0] for field in ENTRY.split(", ")]


def write_archives(rows: DataFrame, key: str) -> str:
    """Write one record per page to gzipped WARC files; return their folder.

    ``rows`` holds (key, url, html), keyed by ``keyed``; null html is an empty
    payload. Of equal payloads of 1,000 bytes or more, the one with the largest
    key is the response and the others refer to it. Pages carry no capture
    time, so the key counts as seconds since 1970.
    """
    html = F.coalesce("html", F.lit(""))
    pages = rows.select(
        F.col(key).alias("page"), "url", html.alias("html"),
        F.octet_length(html).alias("size"), F.sha1(html).alias("digest"),
    )
    narrow = pages.select("page", "size", "digest").where(F.col("size") >= LEAST_REVISIT_BYTES)
    last = narrow.groupBy("digest").agg(F.max("page").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    revisits = (
        narrow.join(last.where("n > 1"), "digest").where("page < refers_to").select("page", "refers_to")
    )

    def header(name: str, value) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(_END))

    def urn(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK" + _END), header("Content-Type", "text/html; charset=utf-8"),
        header("Content-Length", F.col("size").cast("string")), F.lit(_END),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    time = F.date_format(F.timestamp_seconds(F.pmod("page", F.lit(1 << 32))), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20")
    record = F.concat(
        F.lit("WARC/1.1" + _END),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", urn("page")),
        header("WARC-Date", time),
        header("WARC-Target-URI", url),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(header("WARC-Refers-To", urn("refers_to")), header("WARC-Profile", _PROFILE)))
        .otherwise(""),
        header("Content-Type", "application/http; msgtype=response"),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(_END),
        block,
    )
    folder = new_run_folder(rows.sparkSession, "warc")
    # Two line ends close a record, so they serve as the writer's separator.
    (
        pages.join(revisits.hint("shuffle_hash"), "page", "left")
        .select(record.alias("value"))
        .write.option("lineSep", _END * 2)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(folder)
    )
    return folder


def url_key(url: str) -> str:
    """A URL with its host reversed, so that pages of one domain sort together."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _headers(file: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the empty one, names in lower case; the first line is under ''."""
    out = {"": file.readline().decode().strip()}
    while line := file.readline().strip():
        name, _, value = line.decode().partition(":")
        out[name.lower()] = value.strip()
    return out


def read_records(content: bytes) -> Iterator[tuple[int, dict[str, str], dict[str, str], bytes]]:
    """Each record's offset in the unpacked file, WARC headers, HTTP headers and payload."""
    file = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 20)
    while True:
        offset = file.tell()
        if not file.peek(1):
            return
        warc = _headers(file)
        block = io.BytesIO(file.read(int(warc["content-length"])))
        http = _headers(block)
        yield offset, warc, http, block.read()
        file.read(4)


def _page(urn: str) -> int:
    return int(urn.rpartition(":")[2].rstrip(">"))


def _entry(path: str, offset: int, warc: dict[str, str], http: dict[str, str], payload: bytes) -> tuple:
    """A record's place in the index, and its fields in the order of ``ENTRY``."""
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    size = int(http["content-length"])
    if warc["warc-type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged record at {offset} in {path}")
    page, time, url = _page(warc["warc-record-id"]), warc["warc-date"], url_key(warc["warc-target-uri"])
    refers_to = _page(warc["warc-refers-to"]) if "warc-refers-to" in warc else None
    return f"{url} {time} {page}", (url, time, page, size, digest, warc["warc-type"], refers_to, path, offset)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted lists with a loser tree: one comparison per level for each entry.

    Every inner node remembers the run that lost there; the winner is replaced
    by its successor, which plays only against the losers on its way up.
    """
    runs = [iter(run) for run in runs]
    size = len(runs)
    heads = [next(run, None) for run in runs]

    def first(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and heads[a] <= heads[b])

    losers = [0] * max(size, 1)
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if first(a, b) else (b, a)
    winner = winners[1] if size > 1 else 0
    while size and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + size) // 2
        while node:
            if not first(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The captures in a folder of WARC files, in global order of URL key and time.

    Returns the fields of ``ENTRY`` with ``index_range`` and ``index_place``,
    which together number the order. Every response's payload is checked
    against its digest. Revisits report the size and digest of the full payload.
    """

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                entries = sorted(_entry(path, *record) for record in read_records(content.as_py()))
                columns = [[place for place, _ in entries], [json.dumps(fields) for _, fields in entries]]
                yield pa.RecordBatch.from_arrays([pa.array([c], strings) for c in columns], names=["places", "entries"])

    strings = pa.list_(pa.string())
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    sorted_runs = stored(files.mapInArrow(runs, "places array<string>, entries array<string>"), "runs")

    total = sorted_runs.agg(F.sum(F.size("places"))).first()[0] or 0
    ranges = min(max(total // ENTRIES_PER_RANGE, 1), MOST_RANGES)
    sample = sorted_runs.select(F.explode("places").alias("place")).orderBy(F.xxhash64("place"), "place")
    bounds = sorted(row.place for row in sample.limit(20 * ranges).collect())[20::20]

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, entries in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                cuts = [0, *(bisect_left(places, bound) for bound in bounds), len(places)]
                parts = [
                    (nth, places[low:high], entries[low:high])
                    for nth, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
                    if low < high
                ]
                columns = zip(*parts, strict=True) if parts else [[]] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), t) for c, t in zip(columns, (pa.int32(), strings, strings), strict=True)],
                    names=["index_range", "places", "entries"],
                )

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        runs = [list(zip(*piece, strict=True)) for piece in zip(group["places"], group["entries"], strict=True)]
        out = pd.DataFrame([json.loads(entry) for _, entry in merge_runs(runs)], columns=FIELDS)
        out["refers_to_key"] = out["refers_to_key"].astype("Int64")
        return out.assign(index_range=group["index_range"].iloc[0], index_place=np.arange(len(out)))

    return (
        sorted_runs.mapInArrow(pieces, "index_range int, places array<string>, entries array<string>")
        .groupBy("index_range")
        .applyInPandas(merged, ENTRY + ", index_range int, index_place long")
    )
