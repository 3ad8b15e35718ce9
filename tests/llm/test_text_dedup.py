"""Line, passage and near-duplicate removal against brute force on small made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from starlayout.llm import substring_dedup
from starlayout.llm.line_dedup import cut_repeated_lines
from starlayout.llm.minhash import drop_near_duplicates, near_duplicate_classes, signatures
from starlayout.llm.substring_dedup import BlindTrie, common_prefix, cut_repeated_passages
from starlayout.llm.tables import keyed

SCHEMA = "doc_id long, text string, source string, row string, bucket int"


def table(spark, texts, schema=SCHEMA):
    """Documents with further columns whose names the operators also use inside."""
    rows = [(nth if nth != 3 else None, text, None, "x", 1) for nth, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], schema)


def words(rng, n):
    return " ".join(rng.choice("abcdefgh") * rng.randint(1, 4) + rng.choice("xyzé") for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    shared, line = words(rng, 60), words(rng, 6)
    long = words(rng, 9000)
    out = [None, "", "short", words(rng, 40), "a" * 700, "b" + "a" * 400 + "c", long]
    out += [f"{words(rng, 30)} {shared[rng.randint(0, 60):]} {words(rng, 30)}" for _ in range(12)]
    out += [f"{words(rng, 20)}\n{line}\n{line}\n{line} \n\nx\n{words(rng, 20)}" for _ in range(6)]
    return [*out, long[:5000], out[-1], out[-1], "\n\n\n", "\n\n\n"]


def expected_passages(texts, window=100):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            part = data[start : start + window]
            if part in seen:
                gone[start : start + window] = True
            seen.add(part)
        out.append((bytes(np.frombuffer(data, np.uint8)[~gone]), int(np.diff(gone, prepend=False).sum() + gone[-1:].sum()) // 2))
    return out


def ordered(df):
    """Texts in the order in which the operators read documents: id, null last, as stored."""
    rows, key = keyed(df)
    return rows, key, [row.text for row in rows.orderBy(key).collect()]


def test_repeated_passages_equal_brute_force(spark, texts):
    rows, key, in_order = ordered(table(spark, texts))
    found = cut_repeated_passages(rows, key).orderBy(key).collect()
    assert [(bytes(row.kept), len(row.removed)) for row in found] == expected_passages(in_order)


def test_short_periodic_texts_equal_brute_force(spark):
    rng = random.Random(5)
    texts = ["ab" * 80, "hetiwh " * 20, "a" * (69 + 99), "c" * (3 * 69 + 99)]
    for length in range(101, 169):
        period = "".join(rng.choice("abcdefgh ") for _ in range(rng.randint(1, length - 100)))
        texts.append((period * length)[:length])
        texts.append(f"{words(rng, 30)}{(period[::-1] * length)[:length]}{words(rng, 30)}")
    rows, key, in_order = ordered(table(spark, texts))
    found = cut_repeated_passages(rows, key).orderBy(key).collect()
    assert [(bytes(row.kept), len(row.removed)) for row in found] == expected_passages(in_order)


def test_no_task_gathers_a_passage_of_very_many_documents(spark, monkeypatch):
    """A passage that only later documents hold, each time between other words."""
    rng = random.Random(9)
    passage = words(rng, 40)
    texts = [words(rng, 30) for _ in range(2100)]
    texts += [f"{words(rng, 12)}{passage[rng.randint(0, 9):]}{words(rng, 12)}" for _ in range(1500)]
    sort_edges = substring_dedup._sort_edges

    def few_edges(batches):
        batches = list(batches)
        anchors = Counter(anchor for batch in batches for anchor in batch.column("anchor").to_pylist())
        assert max(anchors.values(), default=0) <= 1000
        return sort_edges(batches)

    monkeypatch.setattr(substring_dedup, "_sort_edges", few_edges)
    rows, key, in_order = ordered(table(spark, texts))
    found = cut_repeated_passages(rows, key).orderBy(key).collect()
    assert [(bytes(row.kept), len(row.removed)) for row in found] == expected_passages(in_order)


def test_blind_trie_finds_longest_common_prefix():
    rng = random.Random(1)
    strings = ["".join(rng.choice("ab") for _ in range(rng.randint(8, 12))).encode() for _ in range(300)]
    trie = BlindTrie(strings[0])
    for nth, text in enumerate(strings[1:], 1):
        assert trie.insert(text) == max(common_prefix(text, other) for other in strings[:nth])


def expected_lines(texts):
    seen, out = set(), []
    for text in texts:
        if text is None:
            out.append(None)
            continue
        lines = text.split("\n")
        content = [at for at, line in enumerate(lines) if line.strip(" \t\r")]
        gone = set()
        for run in zip(content, content[1:], content[2:], strict=False):
            key = tuple(lines[at].strip(" \t\r") for at in run)
            if key in seen:
                gone.update(run)
            seen.add(key)
        out.append("\n".join(line for at, line in enumerate(lines) if at not in gone))
    return out


def test_repeated_lines_equal_brute_force(spark, texts):
    docs = table(spark, texts)
    rows, key, in_order = ordered(docs)
    found = cut_repeated_lines(docs)
    assert found.columns == [*docs.columns, "lines_removed"]
    assert Counter(row.text for row in found.collect()) == Counter(expected_lines(in_order))


def bag(text):
    parts = (text or "").split()
    return Counter(tuple(parts[i : i + 5]) for i in range(max(len(parts) - 4, min(len(parts), 1))))


def expected_classes(texts):
    bags, label = [bag(text) for text in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            joint = (bags[a] | bags[b]).total()
            if (texts[a] or "") == (texts[b] or "") or (joint and (bags[a] & bags[b]).total() >= 0.8 * joint):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return label


def test_near_duplicate_classes_equal_brute_force(spark, texts):
    rng = random.Random(7)
    chain = words(rng, 200).split()
    near = []
    for _ in range(12):  # each a near copy of the one before, the last far from the first
        chain = [*chain]
        chain[rng.randrange(200)] = "new"
        near.append(" ".join(chain))
    docs = table(spark, [*texts, *near])
    rows, key, in_order = ordered(docs)
    found = near_duplicate_classes(rows, key).orderBy(key).collect()
    keys = [row[key] for row in found]
    assert [keys.index(row.duplicate_of) for row in found] == expected_classes(in_order)
    assert drop_near_duplicates(docs).count() == len(set(expected_classes(in_order)))


def test_signatures_estimate_weighted_jaccard():
    keys = np.array([5, 6, 7, 5, 6, 8], np.uint64)
    rows, counts = np.array([0, 0, 0, 1, 1, 1]), np.array([1, 9, 300, 2, 3, 200])
    a, b = signatures(keys, rows, counts, 3, 4096)[:2]
    assert abs((a == b).mean() - 4 / 511) < 0.01
    counts = np.array([40, 9, 1, 30, 12, 1])
    a, b = signatures(keys, rows, counts, 2, 4096)
    assert abs((a == b).mean() - 39 / 54) < 0.03


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    rows, key = keyed(docs)
    assert cut_repeated_passages(rows, key).count() == 0
    assert cut_repeated_lines(docs).count() == 0
    assert drop_near_duplicates(docs).count() == 0
