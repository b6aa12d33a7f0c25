"""Distances between sources against a plain calculation over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from tidemark.llm import divergence
from tidemark.llm.divergence import joint_counts, source_divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"


def expected(rows, least_docs, top):
    count, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = Counter(t.translate(LOWER) for t in TERM.findall(text or ""))
        groups.add((lang, source))
        count[lang, source].update(terms)
        docs[lang].update(terms.keys())
    out = []
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        whole = Counter()
        for g in groups:
            if g[0] == lang:
                whole.update(count[g])

        def rates(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10 ** 9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def apart(p, q):
            return (p - q) * (p - q) // (p + q)

        own, average = rates(count[lang, source]), rates(whole)
        pairs = [(-sum(apart(own[t], rates(count[g])[t]) for t in kept), g[1]) for g in groups
                 if g[0] == lang and g[1] != source]
        terms = [(-apart(own[t], average[t]), t) for t in kept if count[lang, source][t] and own[t] > average[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
            out += [(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(out)


def made_up_documents(rng):
    words = ["The", "the", "Über", "naïve", "日本", "a1b", "x_y", "é", "ZETA"] + ["w" + c + d for c in "abcdefgh" for d in "ijkl"]
    rows = []
    for _ in range(300):
        source = rng.choice(["s1", "s1", "s1", "s2", "s3", "", None])
        text = " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randint(0, 60)))
        rows.append((text if rng.random() < 0.95 else None, rng.choice(["en", "en", "de", None]), source))
    return rows + [("few words here", "xx", "s1"), (None, "xx", "s2"), ("the " * 50_000, "en", "long"), ("", "en", "none")]


def test_report_equals_a_plain_calculation(spark):
    rows = made_up_documents(random.Random(6))
    docs = spark.createDataFrame([(None, *r, "extra", 7) for r in rows], SCHEMA).repartition(5)
    assert sorted(map(tuple, source_divergence(docs, 10, 4).collect())) == expected(rows, 10, 4)
    assert sorted(map(tuple, source_divergence(docs, 3, 4).collect())) == expected(rows, 3, 4)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_joint_counts_in_column_blocks(monkeypatch):
    rng = random.Random(7)
    count = {(f"t{t}", f"s{s}"): rng.randint(1, 9) for t in range(40) for s in range(5) if rng.random() < 0.6}
    rows = [("en", s, t, n) for (t, s), n in count.items()] + [("en", f"s{s}", None, 0) for s in range(6)]
    group = pa.table(dict(zip(("lang", "source", "term", "n"), map(list, zip(*rows)))))
    terms = {t for t, _ in count}
    want = Counter((f"s{a}", count.get((t, f"s{a}"), 0), f"s{b}", count.get((t, f"s{b}"), 0))
                   for t in terms for a in range(6) for b in range(a + 1, 6))
    for columns in (1024, 7):
        monkeypatch.setattr(divergence, "COLUMNS", columns)
        got = joint_counts(group).to_pylist()
        assert {(r["a"], r["i"], r["b"], r["j"]): r["terms"] for r in got} == want and len(got) == len(want)
