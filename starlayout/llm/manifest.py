"""Merkle manifest of a document table: digests per row, per source and overall.

Rows are the leaves of one tree per source, whose roots form one more tree.
Every node digests up to three children, so a row can be proved to belong to
the published root with a handful of digests and without the other rows.

Trees are built in blocks of 3**7 nodes. Within a block, a node's place in base
three gives one column per digit; grouping by ever fewer digits nests children
into their parents. The finished block unfolds into the proofs of its nodes,
so digests never have to be joined back to them. Only the few proofs of whole
blocks are joined to the blocks below.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayout.llm.tables import keyed, stored
from starlayout.operators.joins import fits_broadcast

FANOUT = 3
#: Levels of a block; 3**7 rows of digests take about half a megabyte.
BLOCK_LEVELS = 7
BLOCK_NODES = FANOUT**BLOCK_LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: One level of a proof: the digests left and right of the proved node, each joined to one string.
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each as its UTF-8 length, a colon and its text; null is a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


def fold_proof(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's level up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _placed(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Add each row's ``place`` in its tree, from 0, and the tree's number of ``nodes``.

    Rows are sorted over all tasks, so a tree may span many of them; places
    follow from the number of rows that a tree has in earlier tasks.
    """
    by = [F.col(c).asc_nulls_first() for c in (tree, *order)]
    ranged = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    numbered = stored(
        ranged.withColumns({"task": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "ordered-nodes"
    )
    parts = numbered.groupBy(F.col(tree).alias("of"), F.col("task").alias("part")).agg(
        F.min("at").alias("start"), F.count(F.lit(1)).alias("rows")
    )
    earlier = Window.partitionBy("of").orderBy("part")
    parts = stored(
        parts.select(
            "of", "part", F.sum("rows").over(Window.partitionBy("of")).alias("nodes"),
            (F.sum("rows").over(earlier) - F.col("rows") - F.col("start")).alias("shift"),
        ),
        "tree-parts",
    )
    parts = F.broadcast(parts) if fits_broadcast(parts) else parts
    return (
        numbered.join(parts, F.col("of").eqNullSafe(F.col(tree)) & (F.col("part") == F.col("task")))
        .withColumn("place", F.col("at") + F.col("shift"))
        .drop("of", "part", "task", "at", "shift")
    )


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nest (tree, place, nodes, digest, item) into one row per block, with the block's digest.

    The first grouping moves the rows; later ones keep to their block's task.
    A tree that is down to one node is not digested further.
    """
    digits = [f"digit_{level}" for level in range(BLOCK_LEVELS)]
    rest = F.col("place") % BLOCK_NODES
    rows = nodes.select(
        "tree", F.floor(F.col("place") / BLOCK_NODES).alias("block"), "nodes",
        *[(F.floor(rest / FANOUT**level) % FANOUT).alias(digit) for level, digit in enumerate(digits)],
        F.struct("digest", "item").alias("node"),
    ).repartition("tree", "block")
    for level, digit in enumerate(digits):
        children = F.array_sort(F.collect_list(F.struct(F.col(digit).alias("nth"), F.col("node"))))
        rows = rows.groupBy("tree", "block", "nodes", *digits[level + 1 :]).agg(children.alias("children"))
        joined = F.array_join(F.col("children.node.digest"), "")
        alone = F.col("nodes") <= FANOUT**level
        digest = F.when(alone, joined).otherwise(F.sha2(joined, 256))
        rows = rows.withColumn("node", F.struct(digest.alias("digest"), "children")).drop("children")
    return rows.select("tree", "block", "nodes", "node.digest", "node.children")


def _unfolded(blocks: DataFrame) -> DataFrame:
    """The nodes in each block, with their proofs put before the block's own."""
    kept = ["tree", "nodes", "subroot", "root"]
    rows = blocks.select(*kept, F.col("block").alias("place"), "children", "proof")
    for level in reversed(range(BLOCK_LEVELS)):
        rows = rows.withColumn("child", F.explode("children"))
        step = F.struct(
            _joined(lambda other: other["nth"] < F.col("child.nth")).alias("before"),
            _joined(lambda other: other["nth"] > F.col("child.nth")).alias("after"),
        )
        alone = F.col("nodes") <= FANOUT**level
        node = F.col("child.node")
        rows = rows.select(
            *kept, (F.col("place") * FANOUT + F.col("child.nth")).alias("place"),
            F.when(alone, F.col("proof")).otherwise(F.concat(F.array(step), "proof")).alias("proof"),
            *([node["children"].alias("children")] if level else [node["digest"].alias("digest"), node["item"].alias("item")]),
        )
    return rows


def _joined(wanted: Callable[[Column], Column]) -> Column:
    """The digests of some of a node's children, as one string."""
    return F.array_join(F.transform(F.filter("children", wanted), lambda child: child["node"]["digest"]), "")


def _proved(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to nodes of (tree, place, nodes, digest, item).

    ``crown`` gives these three for the roots of all trees, by ``tree``.
    """
    blocks = stored(_blocks(nodes), "tree-blocks")
    if blocks.where(F.col("nodes") > BLOCK_NODES).isEmpty():
        above = crown(blocks.select("tree", "digest")).withColumn("place", F.lit(0))
    else:
        number = F.ceil(F.col("nodes") / BLOCK_NODES)
        above = _proved(
            blocks.select("tree", F.col("block").alias("place"), number.alias("nodes"), "digest", F.lit(0).alias("item")),
            crown,
        )
    above = stored(above.select(F.col("tree").alias("of"), F.col("place").alias("at"), "subroot", "root", "proof"), "block-proofs")
    above = F.broadcast(above) if fits_broadcast(above) else above
    return _unfolded(blocks.join(above, F.col("of").eqNullSafe(F.col("tree")) & (F.col("at") == F.col("block"))))


def _alone(roots: DataFrame) -> DataFrame:
    """The crown of a single tree: nothing above its root."""
    return roots.select(
        "tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof")
    )


def _under_one_root(roots: DataFrame) -> DataFrame:
    """The crown of many trees: their roots, in the order of the trees' names, form one more tree."""
    nodes = _placed(roots.select(F.lit("all").alias("tree"), F.col("tree").alias("item"), "digest"), "tree", ["item"])
    return _proved(nodes, _alone).select(F.col("item").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")


def build_manifest(
    docs: DataFrame, keep: Sequence[str] = (), columns: Sequence[str] = COLUMNS, group: str = "source", id_column: str = "doc_id"
) -> DataFrame:
    """The digests and the proof of every row: ``keep``, ``leaf``, ``subroot``, ``root``, ``proof``.

    ``leaf`` covers ``columns``, ``subroot`` the rows of the same ``group`` in
    the order of ``id_column``, and ``root`` the subroots of all groups, null
    first. A null group is a group of its own, apart from the empty string.
    Rows with equal or null ids are ordered as ``keyed`` numbers them, so
    repeated rows are leaves of their own. An empty table has no rows and no
    root. ``fold_proof`` checks a row against the root.
    """
    rows, key = keyed(docs, id_column, columns[-1])
    leaves = stored(
        rows.select(
            F.col(group).alias("tree"), F.col(key).alias("key"), row_digest(*columns).alias("digest"),
            F.struct(F.lit(0).alias("_"), *keep).alias("item"),
        ),
        "leaves",
    )
    proved = _proved(_placed(leaves, "tree", ["key"]), _under_one_root)
    return proved.select(*[F.col("item")[name].alias(name) for name in keep], F.col("digest").alias("leaf"), "subroot", "root", "proof")
