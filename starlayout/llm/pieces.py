"""SentencePiece encoding, decoding and counting, with ids equal to the library's.

No piece of such a vocabulary reaches from a word into the space after it, so a
long text's pieces are those of its stretches between spaces, and the library is
never given much at once. Only the rare model for which that fails is given
whole texts.

Giant texts are cut into chunks that are encoded in parallel. A cut goes before
a space if the chunk has one. Where a word is longer than a chunk the cut falls
inside it, and the pieces around the cut are unknown until both sides are.
Such a chunk yields a transfer matrix: for every piece that may cross its left
cut and every piece that may cross its right one, the score of the best way
between them. In max-plus algebra (add along a way, take the best of several)
matrices combine associatively; their prefix products fix the pieces at all
cuts, and every chunk is then traced back on its own. Byte-pair encoding is the
one sequence in which all neighbours would also be encoded as themselves, so a
way scores zero if it is possible and minus infinity if not.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayout.llm.tables import keyed, slices, stored, unused

#: Characters that the library is given in one piece, if they hold a space, and bytes in one call.
STRETCH_CHARS = 16_384
CALL_BYTES = 512 << 10
#: Fragments of words remembered by a worker process; it starts afresh when they are more.
MOST_FRAGMENTS = 50_000
#: Texts of more characters are cut into chunks.
GIANT_CHARS = 32_768
CHUNK_CHARS = 8_192
#: A character without a piece of its own, behind which a fragment is encoded as in mid-text.
_GUARD = "\ue000"
_GAP = re.compile(r"(?<=[^ ]) ")

State = tuple[int, int]
"""A piece at a cut: its characters before the cut and after it."""
Transfer = dict[tuple[State, State], float]
CLEAN: State = (0, 0)


class Pieces:
    """A SentencePiece model that encodes long texts in stretches."""

    def __init__(self, proto: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        ids = range(self.model.get_piece_size())
        names = [self.model.id_to_piece(i) for i in ids]
        self.longest = max(map(len, names))
        one, two, both = self.model.encode(["a", "b", "a b"])
        self.by_word = one + two == both and not any("▁" in name.lstrip("▁") for name in names)
        self.bytes = pa.array([self._bytes_of(i, name) for i, name in zip(ids, names, strict=True)], pa.large_binary())
        self.guard = len(self.model.encode(_GUARD))
        self.fragments: dict[str, list[int]] = {}

    def _bytes_of(self, i: int, name: str) -> bytes:
        if self.model.is_byte(i):
            return bytes([int(name[3:5], 16)])
        if self.model.is_control(i):
            return b""
        return " ⁇ ".encode() if self.model.is_unknown(i) else name.replace("▁", " ").encode()

    def spaced(self, text: str) -> str:
        """The text with U+2581 as a space, since the model reads both alike."""
        return text.replace("▁", " ") if self.by_word else text

    def split(self, text: str, most: int = STRETCH_CHARS) -> list[str]:
        """Stretches of up to ``most`` characters whose encodings, in order, are the text's.

        They are divided by single spaces, which the library puts back; further
        spaces lead a stretch. A longer word is a stretch of its own.
        """
        end = len(text.rstrip(" "))
        out, low = [], 0
        while self.by_word and end - low > most:
            at = text.rfind(" ", low + 1, low + most + 1)
            while at > low and text[at - 1] == " ":
                at -= 1
            if at <= low:
                gap = _GAP.search(text, low + 1, end)
                if not gap:
                    break
                at = gap.start()
            out.append(text[low:at])
            low = at + 1
        return [*out, text[low:]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit numbers."""
        split = [self.split(self.spaced(text)) for text in texts]
        ids = iter(self.model.encode([stretch for stretches in split for stretch in stretches], num_threads=1))
        return [b"".join(array("i", next(ids)).tobytes() for _ in stretches) for stretches in split]

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids, without the space put before it; empty for null.

        Arrow lays the bytes of all ids end to end, so no Python object is made per id.
        """
        found = self.bytes.take(ids.flatten())
        starts = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1)
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        ends = starts[np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])].tolist()
        data = memoryview(found.buffers()[2] or b"")
        return [str(data[a:b], "utf-8", "replace").removeprefix(" ") for a, b in zip(ends, ends[1:])]

    def fragment(self, text: str) -> list[int]:
        """The ids of a short stretch of text encoded by itself, as in mid-text."""
        if text not in self.fragments:
            if len(self.fragments) > MOST_FRAGMENTS:
                self.fragments.clear()
            self.fragments[text] = self.model.encode(_GUARD + text)[self.guard :]
        return self.fragments[text]

    def gain(self, before: str, piece: str) -> float:
        """Zero if ``piece`` is one piece and can follow ``before``, else minus infinity."""
        alone = self.fragment(piece)
        if len(piece) > 1 and len(alone) > 1:
            return -np.inf
        return 0.0 if not before or self.fragment(before + piece) == self.fragment(before) + alone else -np.inf

    def ways(self, text: str, start: int, stop: int, before: str) -> dict[int, tuple[float, int]]:
        """The best way from ``start`` to each later position: its score and last piece's start."""
        best = {start: (0.0, start - len(before))}
        for end in range(start + 1, stop + 1):
            found = (-np.inf, 0)
            for begin in range(max(start, end - self.longest), end):
                if begin in best:
                    score, last = best[begin]
                    found = max(found, (score + self.gain(text[last:begin], text[begin:end]), begin))
            if found[0] > -np.inf:
                best[end] = found
        return best

    def states(self, text: str, cut: int) -> list[State]:
        """All pieces that may hold the character before a cut inside a word."""
        return [
            (cut - begin, end - cut)
            for begin in range(max(0, cut - self.longest), cut)
            for end in range(cut, min(len(text), begin + self.longest) + 1)
            if self.gain("", text[begin:end]) == 0
        ]

    def transfer(self, text: str, left: int, right: int, open_left: bool, open_right: bool) -> Transfer:
        """Scores between the pieces at the cuts ``left`` and ``right`` of a text."""
        out: Transfer = {}
        for entry in self.states(text, left) if open_left else [CLEAN]:
            start = left + entry[1]
            stop = min(len(text), right + self.longest) if open_right else right
            ways = self.ways(text, start, stop, text[left - entry[0] : start])
            for end, (score, begin) in ways.items():
                if not open_right and end == right:
                    out[entry, CLEAN] = score
                elif open_right and begin < right <= end:
                    out[entry, (right - begin, end - right)] = score
        return out

    def trace(self, text: str, left: int, right: int, entry: State, exit_: State) -> list[int]:
        """The ids of a chunk, from the end of its entry piece to the end of its exit piece."""
        start, end = left + entry[1], right + exit_[1]
        ways = self.ways(text, start, end, text[left - entry[0] : start])
        parts = []
        while end > start:
            begin = ways[end][1]
            parts.append(self.fragment(text[begin:end]))
            end = begin
        return [i for part in reversed(parts) for i in part]


def combine(first: Transfer, second: Transfer) -> Transfer:
    """The max-plus product of two transfer matrices."""
    out: Transfer = {}
    for (entry, middle), score in first.items():
        for (again, exit_), more in second.items():
            if again == middle and score + more > out.get((entry, exit_), -np.inf):
                out[entry, exit_] = score + more
    return out


def settle(transfers: list[Transfer]) -> list[tuple[State, State]]:
    """The pieces at the cuts around each chunk on the best way through all chunks."""
    prefixes = list(accumulate(transfers, combine))
    out, exit_ = [], CLEAN
    for nth in range(len(transfers) - 1, -1, -1):
        before = prefixes[nth - 1] if nth else {(CLEAN, CLEAN): 0.0}
        entry = max(
            (entry for entry, end in transfers[nth] if end == exit_ and (CLEAN, entry) in before),
            key=lambda entry: before[CLEAN, entry] + transfers[nth][entry, exit_],
        )
        out.append((entry, exit_))
        exit_ = entry
    return out[::-1]


def cuts(text: str, size: int) -> list[tuple[int, bool]]:
    """Where to cut a text into chunks of up to ``size`` characters, and if inside a word."""
    out = [(0, False)]
    while len(text) - out[-1][0] > size:
        low, high = out[-1][0], out[-1][0] + size
        at = text.rfind(" ", low + 1, high + 1)
        while at > low and text[at - 1] == " ":
            at -= 1
        out.append((at, False) if at > low else (high, True))
    return [*out, (len(text), False)]


@lru_cache(maxsize=2)
def load(proto: bytes) -> Pieces:
    """The model, loaded once per worker process."""
    return Pieces(proto)


def read_model(path: str) -> bytes:
    """A model file's content, which travels to the tasks with their code (about 0.5 MB)."""
    with open(path, "rb") as file:
        return file.read()


def _encoded(column: pa.Array, proto: bytes) -> Iterator[bytes]:
    for part in slices([pa.RecordBatch.from_arrays([column], names=["text"])], "text", CALL_BYTES):
        yield from load(proto).encode([text or "" for text in part.column(0).to_pylist()])


def count_tokens(proto: bytes, text: str = "text") -> Column:
    """The number of ids the model gives each whole text, without special tokens; none for null.

    Only the numbers return from the workers. Texts are taken in slices of
    even size, and long ones are divided at spaces.
    """

    @F.arrow_udf("long")
    def counted(column: pa.Array) -> pa.Array:
        return pa.array([len(ids) // 4 for ids in _encoded(column, proto)], pa.int64())

    return counted(F.col(text))


def _id_lists(parts: Iterable[bytes]) -> pa.Array:
    parts = list(parts)
    ends = np.concatenate([[0], np.cumsum([len(part) // 4 for part in parts])])
    return pa.ListArray.from_arrays(
        pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), np.int32))
    )


def encode_texts(docs: DataFrame, proto: bytes, giant: int = GIANT_CHARS, chunk: int = CHUNK_CHARS) -> DataFrame:
    """Add ``token_ids``, the ids of each whole text without special tokens.

    Null and empty texts have none. The ids are the library's own for the
    model. Returns the columns of ``docs`` and ``token_ids``.
    """
    ids = unused(docs, "token_ids")
    length = F.coalesce(F.length("text"), F.lit(0))

    @F.arrow_udf("array<int>")
    def encoded(column: pa.Array) -> pa.Array:
        return _id_lists(_encoded(column, proto))

    # Marked so that the optimizer does not encode again for every later use of the ids.
    encode_once = encoded.asNondeterministic()
    short = docs.where(length <= giant).withColumn(ids, encode_once("text"))
    rows, key = keyed(docs.where(length > giant))
    giants = _encode_giants(rows.select(F.col(key).alias("row"), "text"), proto, chunk)
    giants = giants.select(F.col("row").alias(key), F.col("ids").alias(ids))
    return short.unionByName(rows.join(giants, key).select(*docs.columns, ids))


def _encode_giants(texts: DataFrame, proto: bytes, chunk: int) -> DataFrame:
    """(row, ids) for texts cut into chunks that are encoded independently."""

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = load(proto).longest
        for batch in slices(batches, "text"):
            out = []
            for row, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                text = " " + load(proto).spaced(text)
                # A model that joins words has no clean cuts; such texts stay whole.
                ends = cuts(text, chunk) if load(proto).by_word else [(0, False), (len(text), False)]
                for nth, ((left, open_left), (right, open_right)) in enumerate(zip(ends, ends[1:])):
                    low = left - margin if open_left else left
                    high = right + margin if open_right else right
                    out.append((row, nth, text[low:high], left - low, right - low, open_left, open_right))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=names), schema=schema)

    names = ["row", "part", "text", "left_cut", "right_cut", "open_left", "open_right"]
    types = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.bool_()]
    schema = pa.schema(list(zip(names, types, strict=True)))
    columns = "row long, part int, text string, left_cut int, right_cut int, open_left boolean, open_right boolean"
    parts = texts.mapInArrow(chunks, columns)
    # A fixed number of tasks: chunks hold few bytes for the work they take.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = stored(parts.repartition(tasks, "row", "part"), "chunks")

    @F.arrow_udf("array<struct<entry: array<int>, exit: array<int>, score: double>>")
    def transfers(text, left, right, open_left, open_right):
        out = []
        for *args, opens, closes in zip(*(x.to_pylist() for x in (text, left, right, open_left, open_right))):
            matrix = {(CLEAN, CLEAN): 0.0}
            if opens or closes:
                matrix = load(proto).transfer(*args, opens, closes)
            out.append([{"entry": a, "exit": b, "score": score} for (a, b), score in matrix.items()])
        state = pa.list_(pa.int32())
        return pa.array(out, pa.list_(pa.struct([("entry", state), ("exit", state), ("score", pa.float64())])))

    def states(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        matrices = [
            {(tuple(x["entry"]), tuple(x["exit"])): x["score"] for x in matrix} for matrix in group["transfer"]
        ]
        found = settle(matrices)
        return pd.DataFrame({
            "row": group["row"].to_numpy(), "part": group["part"].to_numpy(),
            "entry": [list(entry) for entry, _ in found], "exit": [list(end) for _, end in found],
        })

    known = (
        parts.withColumn("transfer", transfers("text", "left_cut", "right_cut", "open_left", "open_right"))
        .select("row", "part", "transfer")
        .groupBy("row")
        .applyInPandas(states, "row long, part int, entry array<int>, exit array<int>")
    )

    @F.arrow_udf("array<int>")
    def traced(text, left, right, open_left, open_right, entry, exit_):
        out = []
        pieces = load(proto)
        for chunk_text, low, high, opens, closes, start, end in zip(
            *(x.to_pylist() for x in (text, left, right, open_left, open_right, entry, exit_))
        ):
            if opens or closes:
                found = pieces.trace(chunk_text, low, high, tuple(start), tuple(end))
                out.append(array("i", found).tobytes())
            elif chunk_text == " ":
                out.append(array("i", pieces.fragment(" ")).tobytes())
            else:  # the library puts the first space back
                out += pieces.encode([chunk_text[1:]])
        return _id_lists(out)

    ids = traced("text", "left_cut", "right_cut", "open_left", "open_right", "entry", "exit")
    return (
        parts.join(known, ["row", "part"])
        .select("row", F.struct("part", ids.alias("ids")).alias("piece"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
        .select("row", F.flatten(F.transform("pieces", lambda piece: piece["ids"])).alias("ids"))
    )


def decode_ids(proto: bytes, ids: str = "token_ids") -> Column:
    """The text of each array of ids; null for null."""

    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        return pa.array(load(proto).decode(column), pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))

    return decoded(F.col(ids))
