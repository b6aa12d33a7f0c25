"""Groups of near copies, of which few are linked, against a comparison of all pairs."""

from __future__ import annotations

import random

import pyarrow as pa

from tidemark.llm import similar
from tidemark.llm.similar import similar_groups


def expected_groups(texts, percent, size):
    sets = [{tuple(w[i:i + size]) for i in range(len(w) - size + 1)} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if 100 * both >= percent * (len(a) + len(sets[j]) - both):
                x, y = sorted((top(i), top(j)))
                group[y] = x
    return [top(i) for i in range(len(texts))]


def near_copies(rng, n, words, changes):
    """Made-up copies of one text, each with a few words replaced."""
    text = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(words)]
    out = []
    for _ in range(n):
        copy = list(text)
        for _ in range(rng.randint(*changes)):
            copy[rng.randrange(words)] = "".join(rng.choices("xyz", k=6))
        out.append(" ".join(copy))
    return out


def test_a_large_group_of_near_copies_with_few_links(spark, monkeypatch):
    rng = random.Random(8)
    texts = near_copies(rng, 900, 200, (2, 6)) + near_copies(rng, 40, 90, (1, 4)) + near_copies(rng, 3, 50, (0, 2))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = expected_groups(texts, 85, 4)
    assert 100 < len(set(want)) < 800
    pairs = []
    links = similar._links
    monkeypatch.setattr(similar, "_links", lambda p, *rest: (pairs.append(p.count()), links(p, *rest))[1])
    for block, dense in ((similar.BLOCK, similar.DENSE), (128, 10)):
        monkeypatch.setattr(similar, "BLOCK", block)
        monkeypatch.setattr(similar, "DENSE", dense)
        got = {r.doc_id: r.component_id for r in similar_groups(docs).collect()}
        assert [got[i] for i in range(len(texts))] == want
    assert max(pairs) < 40_000


def test_only_pairs_that_may_link_are_compared_in_full(spark, monkeypatch):
    rng = random.Random(9)
    texts = near_copies(rng, 80, 200, (6, 7)) + near_copies(rng, 2, 60, (0, 1))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    compared = []
    stored = similar.stored

    def counted(df, label):
        table = stored(df, label)
        if label == "candidate-pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(similar, "stored", counted)
    got = {r.doc_id: r.component_id for r in similar_groups(docs, percent=80, size=5).collect()}
    assert [got[i] for i in range(len(texts))] == expected_groups(texts, 80, 5)
    assert sum(compared) < 20


def test_documents_that_share_a_passage_are_grouped_once(spark, monkeypatch):
    rng = random.Random(12)

    def words(n):
        return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]

    # Made-up texts: each two or three have most words in common, but too few to link; the last text links with the first.
    texts = []
    for i in range(20):
        passage = words(350)
        texts += [" ".join(passage + words(50)) for _ in range(2 + i % 2)]
    texts.append(" ".join(texts[0].split()[:-20]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {}
    stored = similar.stored

    def counted(df, label):
        table = stored(df, label)
        rows[label] = table.count()
        return table

    monkeypatch.setattr(similar, "stored", counted)
    got = {r.doc_id: r.component_id for r in similar_groups(docs).collect()}
    assert [got[i] for i in range(len(texts))] == expected_groups(texts, 85, 4)
    assert got[len(texts) - 1] == 0
    assert len(texts) <= rows["open-groups"] + 1 < 6 * len(texts)


def test_long_documents_that_share_some_passages_are_no_candidates():
    rng = random.Random(10)
    # Made-up passages, each of which two documents have in common.
    passages = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(100)) for _ in range(600)] * 2
    rng.shuffle(passages)
    texts = [" ".join(passages[i:i + 30]) for i in range(0, len(passages), 30)]
    texts.append(" ".join(texts[7].split()[:-300]))  # a near copy, with a shorter sketch than longer texts have
    texts.append(" ".join(passages[:55]))
    grams, first = similar._sets(pa.array(texts), 5)
    own = list(range(len(texts)))
    rows = pa.table({"gram": [1] * len(own), "node": own, "n": first[1:] - first[:-1], "shared": [4] * len(own),
                     "component": own, "sketch": [bytes(s) for s in similar._sketches(grams, first)]})
    found = similar._group_pairs(rows, 80)
    assert list(zip(found["a"].to_pylist(), found["b"].to_pylist())) == [(7, 40)]


def test_unrelated_documents_of_common_length_are_no_candidates():
    rng = random.Random(11)
    # Made-up texts that have no word sequence in common, and one near copy.
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(1000)) for _ in range(400)]
    texts.append(" ".join(texts[7].split()[:-50]))
    grams, first = similar._sets(pa.array(texts), 5)
    own = list(range(len(texts)))
    rows = pa.table({"gram": [1] * len(own), "node": own, "n": first[1:] - first[:-1], "shared": [4] * len(own),
                     "component": own, "sketch": [bytes(s) for s in similar._sketches(grams, first)]})
    found = similar._group_pairs(rows, 80)
    assert list(zip(found["a"].to_pylist(), found["b"].to_pylist())) == [(7, 400)]
