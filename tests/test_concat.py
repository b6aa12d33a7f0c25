"""Ordered concatenation, digests and length signatures."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.functions import utf16_length
from tidemark.operators.concat import ordered_concat
from tidemark.plans.feed import (
    keyed_record_digest_of, length_signature_of, record_digest_of, value_relay_of, decoded,
)
from tidemark.schemas import TOPIC

BASE = dt.datetime(2024, 1, 1)


def topic(spark, rows):
    """rows: (ms offset from BASE, key, value, partition, offset)."""
    data = [(None if k is None else bytearray(k.encode()), None if v is None else bytearray(v.encode()), "t", p, o,
             BASE + dt.timedelta(milliseconds=ms), 0) for ms, k, v, p, o in rows]
    return spark.createDataFrame(data, TOPIC)


GOLDEN = [(0, "a", "[8]", 0, 0), (1000, "b", "[9]", 0, 1), (4999, "a", "[10]", 0, 2), (5000, "b", "[11]", 0, 3)]


def test_golden_digest_relay_signature(spark):
    t = topic(spark, GOLDEN)
    digest = {r.window_start: r.line for r in record_digest_of(t).collect()}
    assert digest == {BASE: "a:[8][9][10]", BASE + dt.timedelta(seconds=5): "b:[11]"}
    relay = {r.window_start: (r.key, r.value) for r in value_relay_of(t).collect()}
    assert relay == {BASE: ("myKey", "[8][9][10]"), BASE + dt.timedelta(seconds=5): ("myKey", "[11]")}
    sig = {(r.window_start, r.key): r.signature for r in length_signature_of(decoded(t)).collect()}
    assert sig == {(BASE, "a"): "34", (BASE, "b"): "3", (BASE + dt.timedelta(seconds=5), "b"): "4"}


def test_nulls_and_empty_values(spark):
    # A null value is left out before the first key is chosen; a null first key prints as 'null'.
    rows = [(0, "a", None, 0, 0), (10, None, "[1]", 0, 1), (20, "b", "", 0, 2), (30, "b", " ", 0, 3)]
    t = topic(spark, rows)
    assert [r.line for r in record_digest_of(t).collect()] == ["null:[1] "]
    assert [(r.key, r.value) for r in keyed_record_digest_of(t).collect()] == [("b", " ")]
    assert [(r.key, r.signature) for r in length_signature_of(decoded(t)).collect()] == [("b", "1")]


def test_arrival_order_uses_partition_and_offset(spark):
    rows = [(100, "k", "B", 1, 5), (100, "k", "A", 0, 9), (100, "k", "C", 1, 6), (50, "k", "Z", 2, 1)]
    assert [r.value for r in value_relay_of(topic(spark, rows)).collect()] == ["ZABC"]


def test_two_phase_concat_matches_sort(spark):
    rng = random.Random(3)
    rows = [(BASE + dt.timedelta(microseconds=rng.randint(0, 9_000_000)), rng.randint(0, 3), i, rng.choice("xyz"),
             "v" + str(i)) for i in range(400)]
    df = spark.createDataFrame(rows, "ts timestamp, partition int, offset int, g string, value string")
    for split in (None, 1000, 250_000):
        got = {r.g: (r.value, r.first) for r in
               ordered_concat(df, ["g"], ["ts", "partition", "offset"], "value", split_us=split,
                              first="value", first_out="first").collect()}
        for g in "xyz":
            ordered = sorted((r for r in rows if r[3] == g), key=lambda r: (r[0], r[1], r[2]))
            assert got[g] == ("".join(r[4] for r in ordered), ordered[0][4])


def test_utf16_length_counts_surrogate_pairs(spark):
    # Made-up strings: ASCII, an accent, CJK and an emoji outside the BMP.
    df = spark.createDataFrame([("[8]",), ("é",), ("漢字",), ("a😀",), ("",)], "s string")
    assert [r.n for r in df.select(utf16_length(F.col("s")).alias("n")).collect()] == [3, 1, 2, 3, 0]
