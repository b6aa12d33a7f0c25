"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

from tidemark.llm.spelling import neighbours, spelling_variants, word_counts

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def one_edit_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected_counts(rows, letters, least, slip_every):
    counts = Counter()
    for doc_id, text in rows:
        for word in LETTERS.findall(text or ""):
            word = word.translate(LOWER)
            h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if slip_every and h % slip_every == 0:
                at = h % len(word)
                word = word[:at] + word[at + 1:]
            counts[word] += 1
    return {w: n for w, n in counts.items() if len(w) >= letters and n >= least}


def made_up_words(rng, n):
    stems = ["".join(rng.choices("abcé", k=rng.randint(6, 19))) for _ in range(n)]
    out = set(stems) | {"ab" * 40, "ab" * 40 + "a", "ab" * 20 + "c" + "ab" * 20, "b" * 130, "b" * 131}
    for stem in stems:
        for _ in range(4):
            at = rng.randrange(len(stem) + 1)
            out.add(stem[:at] + rng.choice(["", *"abcé"]) + stem[at + rng.randint(0, 1):])
    return sorted(out)


def test_neighbours_equal_a_comparison_of_all_pairs(spark):
    words = made_up_words(random.Random(1), 120)
    got = neighbours(spark.createDataFrame([(w, 1) for w in words], "word string, n long"))
    assert sorted(map(tuple, got.collect())) == [(a, b) for a in words for b in words if a != b and one_edit_apart(a, b)]


def test_counts_of_letters_in_odd_texts(spark):
    rng = random.Random(2)
    words = ["Straße", "STRASSE", "ÉCOLE", "école", "naïveté", "x×y÷zz", "short", "Łódźabcdef", "a" * 200, "don't", "日本語abcdef"]
    rows = [(i if i % 9 else None, " ".join(rng.choices(words, k=rng.randint(0, 30)))) for i in range(200)]
    rows += [(500, None), (501, ""), (502, "abcdef" * 30_000), (502, "abcdef" * 30_000), (503, "ééÿÀàÀ" * 3)]
    docs = spark.createDataFrame([(*r, 1, "w") for r in rows], "doc_id long, text string, n int, word string")
    for slip_every in (3, 199, 0):
        got = {r.word: r.n for r in word_counts(docs, least_count=2, slip_every=slip_every).collect()}
        assert got == expected_counts(rows, 6, 2, slip_every)
    assert word_counts(docs.limit(0)).count() == 0


def test_forms_and_roots(spark):
    rng = random.Random(3)
    words = {w: rng.choice([5, 5, 6, 25, 30, 150, 800, 4000]) for w in made_up_words(rng, 60)}
    words |= {"lonely" * 3: 7} | {"x" * (6 - i) + "y" * i: 5 ** (i + 1) for i in range(7)}
    form, near = {}, {}
    for word, n in words.items():
        near[word] = [b for b in words if b != word and one_edit_apart(word, b)]
        best = min(near[word], key=lambda b: (-words[b], b), default=None)
        form[word] = best if best is not None and words[best] >= 5 * n else None

    def root(word):
        return word if form[word] is None else root(form[word])

    got = spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    want = [(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == sorted(want)
    assert root("xxxxxx") == "yyyyyy"


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
