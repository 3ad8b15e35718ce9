"""Manifests against a plain tree, and proofs of changed rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starlayout.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, node string, tree int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.fixture(params=[7, 1], ids=["one block a source", "many levels of blocks"])
def block_levels(request, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", request.param)
    monkeypatch.setattr(manifest, "BLOCK_NODES", 3**request.param)


def test_roots_and_proofs(spark, block_levels):
    sizes = {None: 1, "": 2, "a": 3, "z": 28, "é": 10}  # in the order of their bytes
    rows = [
        (100 * nth + at, source, None if at % 4 == 0 else "en", at, None if at == 2 else f"té\n{at}" * at, "x", 1)
        for nth, (source, size) in enumerate(sizes.items())
        for at in range(size)
    ]
    subroots = {source: root_of([leaf(row) for row in rows if row[1] == source]) for source in sizes}
    root = root_of(list(subroots.values()))
    docs = spark.createDataFrame(rows[::-1], SCHEMA).repartition(4)
    built = manifest.build_manifest(docs, keep=["doc_id", "source"])
    folded = built.withColumns({
        "same": manifest.fold_proof("leaf", "proof"),
        "other": manifest.fold_proof(F.sha2("leaf", 256), "proof"),
    }).orderBy("doc_id").collect()
    assert [(r.doc_id, r.leaf, r.subroot, r.root) for r in folded] == [
        (row[0], leaf(row), subroots[row[1]], root) for row in rows
    ]
    assert all(row.same == root != row.other for row in folded)


def test_repeated_rows_are_leaves_of_their_own(spark):
    row = (1, "a", "en", 1, "x", "x", 1)
    built = manifest.build_manifest(spark.createDataFrame([row, row], SCHEMA)).collect()
    assert len(built) == 2 and {r.root for r in built} == {digest(leaf(row), leaf(row))}


def test_an_empty_table_has_no_root(spark):
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
