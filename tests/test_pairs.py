"""Pair counts over groups, including groups cut into many blocks, against brute force."""

from __future__ import annotations

import contextlib
import io
import itertools
import random
import re
from collections import Counter

import pytest

from starlayout.operators.pairs import shared_group_counts


def brute_force(rows, min_shared):
    members = {}
    for member, group in rows:
        if member is None or group is None:
            continue
        members.setdefault(group, set()).add(member)
    counts = Counter()
    for group_members in members.values():
        for a, b in itertools.combinations(sorted(group_members), 2):
            counts[(a, b)] += 1
    return {pair: n for pair, n in counts.items() if n >= min_shared}


def made_up_incidence(seed: int):
    # Made-up memberships for the test: one huge group, many small ones,
    # repeated rows and NULLs.
    rng = random.Random(seed)
    people = [f"p{i:03d}" for i in range(60)]
    rows = [(p, "big") for p in people[:45]]
    for g in range(40):
        rows += [(p, f"g{g}") for p in rng.sample(people, rng.randint(1, 8))]
    rows += rows[:30]
    rows += [(None, "g1"), ("p001", None)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block_size", [1, 2, 7, 256])
@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_blocked_pairs_equal_brute_force(spark, block_size, min_shared):
    rows = made_up_incidence(block_size * 10 + min_shared)
    df = spark.createDataFrame(rows, "member string, grp string")
    got = {
        (r["member_a"], r["member_b"]): r["shared"]
        for r in shared_group_counts(df, "member", "grp", min_shared, block_size).collect()
    }
    assert got == brute_force(rows, min_shared)


def test_groups_are_shuffled_once_for_both_sides_of_a_pair(spark):
    df = spark.createDataFrame(made_up_incidence(1), "member string, grp string")
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        shared_group_counts(df, "member", "grp", 1).explain()
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text.getvalue())
    assert {re.sub(r"#\d+L?", "", keys).rsplit(",", 1)[0] for keys in shuffles} == {"g", "g, bl, br", "member_a, member_b"}
