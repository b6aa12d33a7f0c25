"""Feed and topic jobs against plain pandas loops over the same rows."""

from collections import Counter

import pandas as pd
import pytest

from tidemark.plans import feed, weblogs

SIZE = 5_000_000


@pytest.fixture(scope="module")
def records(data_root):
    df = pd.read_parquet(f"{data_root}/sf0.01/feed_records.parquet")
    df["k"] = df["key"].map(lambda b: None if b is None else b.decode("utf-8", "replace"))
    df["v"] = df["value"].map(lambda b: None if b is None else b.decode("utf-8", "replace"))
    df["us"] = (df["timestamp"] - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1)
    df["w"] = df["us"] - df["us"] % SIZE
    return df.sort_values(["us", "partition", "offset"])


def utf16(s):
    return len(s.encode("utf-16-le")) // 2


def window_key(ts):
    return int(pd.Timestamp(ts).value // 1000)


def test_record_digest(spark, data_root, records):
    want = {}
    for w, g in records[records["v"].notna()].groupby("w", sort=False):
        k = g["k"].iloc[0]
        want[w] = ("null" if k is None else k) + ":" + "".join(g["v"])
    got = {window_key(r.window_start): r.line for r in feed.record_digest(spark, f"{data_root}/sf0.01").collect()}
    assert got == want


def test_keyed_digest_and_signature(spark, data_root, records):
    kept = records[records["v"].notna() & records["k"].notna()]
    want = {(w, k): "".join(g["v"]) for (w, k), g in kept.groupby(["w", "k"], sort=False)}
    got = {(window_key(r.window_start), r.key): r.value
           for r in feed.keyed_record_digest(spark, f"{data_root}/sf0.01").collect()}
    assert got == want
    nonempty = kept[kept["v"] != ""]
    want_sig = {(w, k): "".join(str(utf16(v)) for v in g["v"]) for (w, k), g in nonempty.groupby(["w", "k"], sort=False)}
    got_sig = {(window_key(r.window_start), r.key): r.signature
               for r in feed.length_signature(spark, f"{data_root}/sf0.01").collect()}
    assert got_sig == want_sig


def test_signature_relay_applies_lateness(spark, data_root, records):
    rows = records[records["k"].notna()].sort_values(["partition", "offset"])
    keep = set()
    for p, g in rows.groupby("partition"):
        m = None
        for off, us in zip(g["offset"], g["us"]):
            e = us - us % SIZE + SIZE
            if m is None or m < e + 500_000:
                keep.add((p, off))
            m = us if m is None else max(m, us)
    kept = records[[(p, o) in keep for p, o in zip(records["partition"], records["offset"])]]
    kept = kept[kept["v"].notna() & (kept["v"] != "")]
    want = {(w, k): "".join(str(utf16(v)) for v in g["v"]) for (w, k), g in kept.groupby(["w", "k"], sort=False)}
    got = {(window_key(r.window_start), r.key): r.signature
           for r in feed.signature_relay(spark, f"{data_root}/sf0.01").collect()}
    assert got == want


def test_sequence_audit(spark, data_root, records):
    import re
    want = {}
    for k, g in records[records["k"].notna()].groupby("k"):
        ns = [int(v[1:-1]) for v in g["v"] if v is not None and re.fullmatch(r"\[[0-9]+\]", v)]
        other = len(g) - len(ns)
        d = len(set(ns))
        first, last = (min(ns), max(ns)) if ns else (None, None)
        want[k] = (len(ns), d, len(ns) - d, first, last, None if not ns else last - first + 1 - d, other)
    got = {r.key: (r.records, r.distinct_n, r.repeated, r.first_n, r.last_n, r.missing, r.other_values)
           for r in feed.feed_sequence_audit(spark, f"{data_root}/sf0.01").collect()}
    assert got == want


def test_redelivery_dedupe(spark, data_root):
    df = pd.read_parquet(f"{data_root}/sf0.01/log_messages.parquet").sort_values(["partition", "offset"])
    first, copies = {}, Counter()
    for p, o, v in zip(df["partition"], df["offset"], df["value"]):
        first.setdefault(v, (p, o))
        copies[v] += 1
    got = {(r.partition, r.offset): r.copies for r in weblogs.redelivery_dedupe(spark, f"{data_root}/sf0.01").collect()}
    assert got == {first[v]: n for v, n in copies.items()}


def test_topic_start_position(spark, data_root):
    df = pd.read_parquet(f"{data_root}/sf0.01/log_messages.parquet")
    cut = pd.Timestamp("2025-03-03 03:00:00", tz="UTC")
    want = set()
    for p, g in df.groupby("partition"):
        before = g[g["timestamp"] < cut]["offset"]
        start = before.max() if len(before) else None
        want |= {(p, o) for o in g["offset"] if start is None or o > start}
    got = {(r.partition, r.offset) for r in weblogs.topic_start_position(spark, f"{data_root}/sf0.01").collect()}
    assert got == want


def test_topic_scans(spark, data_root):
    d = f"{data_root}/sf0.01"
    raw = pd.read_parquet(f"{d}/feed_records.parquet")
    want = {}
    for k, v, t, p, o in zip(raw["key"], raw["value"], raw["timestamp"], raw["partition"], raw["offset"]):
        us = (t - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1)
        want[(p, o)] = (None if k is None else k.decode("utf-8", "replace"),
                        None if v is None else v.decode("utf-8", "replace"), us // 1000)
    got = {(r.partition, r.offset): (r.key, r.value, r.timestamp) for r in feed.topic_record_scan(spark, d).collect()}
    assert got == want
    msgs = pd.read_parquet(f"{d}/log_messages.parquet")
    want_values = {(p, o): None if v is None else v.decode("utf-8", "replace")
                   for p, o, v in zip(msgs["partition"], msgs["offset"], msgs["value"])}
    got_values = {(r.partition, r.offset): r.value for r in weblogs.topic_value_scan(spark, d).collect()}
    assert got_values == want_values
