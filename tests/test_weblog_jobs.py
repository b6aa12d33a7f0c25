"""Log-event jobs against a plain Python decoder and loop over the same messages."""

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pandas as pd
import pytest

from tidemark.plans import weblogs

MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
TIME = re.compile(r"(\d{1,2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\Z")
EPOCH = dt.datetime(1970, 1, 1)


def parse_time(text):
    m = TIME.match(text) if isinstance(text, str) else None
    if not m or m.group(2).title() not in MONTHS:
        return None
    try:
        sign = 1 if m.group(7) == "+" else -1
        off = dt.timedelta(hours=int(m.group(8)), minutes=int(m.group(9))) * sign
        local = dt.datetime(int(m.group(3)), MONTHS.index(m.group(2).title()) + 1, int(m.group(1)),
                            int(m.group(4)), int(m.group(5)), int(m.group(6)))
        return local - off
    except ValueError:
        return None


def decode(value):
    if value is None:
        return None, "null_value"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None, "bad_encoding"
    try:
        obj = json.loads(text)
    except ValueError:
        return None, "not_object"
    return (obj, "ok") if isinstance(obj, dict) else (None, "not_object")


def text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v) if not isinstance(v, bool) else ("true" if v else "false")


def number(v):
    try:
        x = float(v)
        return None if math.isnan(x) else x
    except (TypeError, ValueError):
        return None


@pytest.fixture(scope="module")
def events(data_root):
    df = pd.read_parquet(f"{data_root}/sf0.01/log_messages.parquet")
    out = []
    for p, o, v in zip(df["partition"], df["offset"], df["value"]):
        obj, status = decode(v)
        out.append((int(p), int(o), obj, status))
    return out


def test_rejects(spark, data_root, events):
    want = {(p, o): s for p, o, _, s in events if s != "ok"}
    got = {(r.partition, r.offset): r.reason for r in weblogs.log_event_rejects(spark, f"{data_root}/sf0.01").collect()}
    assert got == want


def test_http_metrics(spark, data_root, events):
    timed = []
    for p, o, obj, s in events:
        if s == "ok":
            ts = parse_time(obj.get("timestamp"))
            if ts is not None:
                timed.append((p, o, ts, text(obj.get("response"))))
    kept, seen = [], {}
    for p, o, ts, resp in sorted(timed):
        us = (ts - EPOCH) // dt.timedelta(microseconds=1)
        end = us - us % 30_000_000 + 30_000_000
        if p not in seen or seen[p] < end:
            kept.append((us - us % 30_000_000, resp))
        seen[p] = max(seen.get(p, us), us)
    counts = defaultdict(lambda: [0, 0, 0])
    for start, resp in kept:
        c = counts[start]
        c[0] += bool(resp and resp.startswith("4"))
        c[1] += bool(resp and resp.startswith("5"))
        c[2] += 1
    want, total = {}, 0
    for start in sorted(counts):
        total += counts[start][2]
        w = EPOCH + dt.timedelta(microseconds=start)
        want[(w, "client_errors")] = counts[start][0]
        want[(w, "server_errors")] = counts[start][1]
        want[(w, "total_requests")] = total
    got = {(r.window_start, r.metric_name): r.metric_value
           for r in weblogs.http_metrics(spark, f"{data_root}/sf0.01").collect()}
    assert got == want


def test_bad_clients(spark, data_root, events):
    want = {}
    for p, o, obj, s in events:
        if s != "ok":
            continue
        ip, resp = text(obj.get("clientip")), text(obj.get("response"))
        if resp and resp.startswith("4") and ip is not None and re.fullmatch(r"12.*", ip):
            geo = obj.get("geoip")
            loc = geo.get("location") if isinstance(geo, dict) else None
            location = None if not isinstance(loc, dict) else (number(loc.get("lon")), number(loc.get("lat")))
            want[(p, o)] = (ip, location, text(obj.get("timestamp")))
    got = {(r.partition, r.offset): (r.ip, None if r.location is None else (r.location.lon, r.location.lat),
                                     r.timestamp)
           for r in weblogs.bad_clients(spark, f"{data_root}/sf0.01").collect()}
    assert got == want
