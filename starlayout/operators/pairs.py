"""Co-membership counts: how many groups each pair of members shares.

Pairs of members are the output here, so their number is inherent in the
answer, but no group's pairs are ever produced by one task. Members that
cannot reach the threshold on their own are dropped first. Each group is cut
into blocks of at most ``block_size`` members by a hash of the member, and
every pair of blocks of a group becomes its own join key, so a group of ``n``
members spreads its pairs over about ``(n / block_size)**2 / 2`` keys, each
with at most ``block_size**2`` pairs. Ordinary groups have one block and
take the plain self-join path. Counts are partially aggregated before the
shuffle on the pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Members per block of a group; bounds the pairs of one join key.
BLOCK_SIZE = 256


def shared_group_counts(
    incidence: DataFrame,
    member: str,
    group: str,
    min_shared: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Unordered member pairs sharing at least ``min_shared`` distinct groups.

    ``incidence`` holds (member, group) rows; NULL members are ignored and
    repeated rows count once. Returns (member_a, member_b, shared) with
    ``member_a < member_b``.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    links = (
        incidence.select(F.col(member).alias("m"), F.col(group).alias("g"))
        .where(F.col("m").isNotNull() & F.col("g").isNotNull())
    )
    if min_shared > 1:
        links = links.distinct()
        active = (
            links.groupBy("m")
            .agg(F.count(F.lit(1)).alias("groups"))
            .where(F.col("groups") >= min_shared)
            .select("m")
        )
        links = links.join(active, "m", "left_semi")
    # One shuffle by group serves all that follows for ordinary groups.
    links = links.repartition("g").distinct()
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("g")) / F.lit(block_size)).cast("int")
    sized = links.withColumn("blocks", blocks)
    small = sized.where("blocks = 1")
    plain = (
        small.select("g", F.col("m").alias("a"))
        .join(small.select("g", F.col("m").alias("b")).hint("merge"), "g")
        .where(F.col("a") < F.col("b"))
    )
    blocked = sized.where("blocks > 1").withColumn("block", F.pmod(F.xxhash64("m"), F.col("blocks")).cast("int"))
    # Left side: each member row visits every block at or after its own.
    left = blocked.select(
        "g",
        F.col("m").alias("a"),
        F.col("block").alias("bl"),
        F.explode(F.sequence(F.col("block"), F.col("blocks") - 1)).alias("br"),
    )
    # Right side: each member row visits every block at or before its own.
    right = blocked.select(
        "g",
        F.col("m").alias("b"),
        F.col("block").alias("br"),
        F.explode(F.sequence(F.lit(0), F.col("block"))).alias("bl"),
    )
    pairs = left.join(right, ["g", "bl", "br"]).where(
        (F.col("bl") < F.col("br")) | (F.col("a") < F.col("b"))
    )
    return (
        pairs.select("a", "b").union(plain.select("a", "b")).select(
            F.least("a", "b").alias("member_a"),
            F.greatest("a", "b").alias("member_b"),
        )
        .groupBy("member_a", "member_b")
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= min_shared)
    )
