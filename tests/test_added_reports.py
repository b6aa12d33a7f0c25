"""Sessions, continent traffic and the quarantine report."""

import datetime as dt
from collections import Counter, defaultdict

from tests.compare import assert_same, duck
from tidemark.plans import accesslogs, quality


def test_sessions_match_loop(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = accesslogs.timed(accesslogs.parsed(spark, d)).select("clientip", "event_ts", "response").collect()
    per_client = defaultdict(list)
    for r in rows:
        per_client[r.clientip].append((r.event_ts, r.response))
    want = {}
    for ip, events in per_client.items():
        events.sort()
        session, start, last, n, c4 = 0, None, None, 0, 0
        for ts, resp in events:
            if last is None or ts - last > dt.timedelta(minutes=30):
                if last is not None:
                    want[(ip, session)] = (start, last, n, c4)
                session, start, n, c4 = session + 1, ts, 0, 0
            last, n, c4 = ts, n + 1, c4 + resp.startswith("4")
        want[(ip, session)] = (start, last, n, c4)
    got = {(r.clientip, r.session): (r.session_start, r.session_end, r.requests, r.client_errors)
           for r in accesslogs.client_sessions(spark, d).collect()}
    assert got == want


def test_continent_traffic_equals_sql(spark, data_root):
    for which in ("sf0.001", "odd"):
        data_dir = f"{data_root}/{which}"
        result = duck(data_dir).sql(accesslogs.GEO_TRAFFIC_BY_CONTINENT_SQL)
        assert_same(accesslogs.geo_traffic_by_continent(spark, data_dir), result.fetchall(), result.columns)


def test_quarantine_report_counts(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {(r.source, r.reason): r.rows for r in quality.quarantine_report(spark, d).collect()}
    rejects = accesslogs.access_log_rejects(spark, d).count()
    assert got[("access_lines", "not_combined_format")] == rejects
    from tidemark.plans import weblogs
    reasons = Counter(r.reason for r in weblogs.log_event_rejects(spark, d).collect())
    for reason, n in reasons.items():
        assert got[("log_messages", reason)] == n
