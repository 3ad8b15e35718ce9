"""Spelling variants against brute force on made-up words."""

import random
from collections import Counter

from starlayout.llm.spelling import spelling_variants, word_places


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) and len(b) == len(a) + 1


def expected(uses):
    words = {word: n for word, n in Counter(uses).items() if word and len(word) >= 6 and n >= 5}
    near = {a: [b for b in words if one_edit_apart(a, b)] for a in words}
    best = {a: min(near[a], key=lambda b: (-words[b], b)) for a in words if near[a]}
    forms = {a: b for a, b in best.items() if words[b] >= 5 * words[a]}
    out = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        out.add((word, form, root, n, len(near[word]), words.get(form)))
    return out


def test_variants_equal_brute_force(spark):
    rng = random.Random(5)
    uses = [None, "", "short"] * 6
    for length in range(6, 12):
        for _ in range(4):
            word, n = [rng.choice("abé") for _ in range(length)], 700
            while n >= 5:
                uses += ["".join(word)] * n
                at, n = rng.randrange(len(word)), n // rng.randint(2, 7)
                word[at : at + rng.randint(0, 1)] = rng.choice([[], [rng.choice("abé")]])
    places = spark.createDataFrame([(word, 1) for word in uses], "word string, n int")
    assert {tuple(row) for row in spelling_variants(places).collect()} == expected(uses)


def test_no_words_have_no_variants(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 -")], "doc_id long, text string")
    assert spelling_variants(word_places(docs)).collect() == []


def test_only_plain_capitals_are_lowered(spark):
    docs = spark.createDataFrame([(1, "The ÉCOLE's xİy, naïve2go")], "doc_id long, text string")
    assert [row.word for row in word_places(docs).collect()] == ["the", "École", "s", "x", "y", "naïve", "go"]
