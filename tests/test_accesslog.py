"""Splitting combined-format lines."""

from tidemark.operators.accesslog import access_log_rejects, parse_access_logs

# Made-up access-log lines covering a full line, a HEAD with escaped quotes, a '-' request and junk.
LINES = [
    '12.1.0.7 - ann [01/Jan/2024:00:00:05 +0000] "GET /a?x=1 HTTP/1.1" 404 512 "-" "curl/8.0"',
    '8.2.0.9 - - [01/Jan/2024:05:30:10 +0530] "HEAD / HTTP/1.0" 304 - "http://example.org/" "x \\"y\\""',
    '8.2.0.9 - - [01/Jan/2024:00:00:11 +0000] "-" 408 - "-" "-"',
    'not a log line',
    '',
    '9.9.9.9 - - [01/Jan/2024:00:00:11 +0000] "GET /x HTTP/1.1" 200 5 "-" "a" trailing text',
    '7.7.7.7 - - [01/Jan/2024:00:00:12 +0000] "GET /y HTTP/1.1" 200 6 "r\u0001s" "b\u0001\u0001c"',
]


def test_golden_lines(spark):
    df = spark.createDataFrame([(m, "/p", "h") for m in LINES], "message string, path string, host string")
    rows = {r.message: r for r in parse_access_logs(df).collect()}
    first = rows[LINES[0]]
    assert (first.clientip, first.ident, first.auth, first.timestamp, first.verb, first.request, first.httpversion,
            first.response, first.bytes, first.referrer, first.agent) == (
        "12.1.0.7", "-", "ann", "01/Jan/2024:00:00:05 +0000", "GET", "/a?x=1", "1.1", "404", "512", '"-"',
        '"curl/8.0"')
    head = rows[LINES[1]]
    assert head.bytes is None and head.agent == '"x \\"y\\""' and head.verb == "HEAD"
    dash = rows[LINES[2]]
    assert (dash.verb, dash.request, dash.httpversion, dash.bytes, dash.response) == (None, None, None, None, "408")
    assert rows[LINES[5]].agent == '"a"'
    control = rows[LINES[6]]
    assert (control.referrer, control.agent, control.bytes) == ('"r\u0001s"', '"b\u0001\u0001c"', "6")
    rejected = [r.message for r in access_log_rejects(df).collect()]
    assert sorted(rejected) == ["", "not a log line"]
    assert len(rows) + len(rejected) == len(LINES)


def test_long_quoted_texts_are_split(spark):
    # Made-up lines with a very long agent, plain and full of escaped quotes.
    line = '8.2.0.9 - - [01/Jan/2024:00:00:11 +0000] "GET /x HTTP/1.1" 200 5 "-" "{}"'
    agents = ["x" * 100_000, '\\"' * 50_000]
    df = spark.createDataFrame([(line.format(a),) for a in agents], "message string")
    assert sorted(r.agent for r in parse_access_logs(df).collect()) == sorted(f'"{a}"' for a in agents)
    assert access_log_rejects(df).isEmpty()


def test_the_pattern_runs_once_per_line(spark):
    df = spark.createDataFrame([(m,) for m in LINES], "message string")
    plan = parse_access_logs(df)._jdf.queryExecution().optimizedPlan().toString()
    matched_again = [step for step in plan.splitlines() if "RLIKE" in step]
    assert all("CASE WHEN StartsWith" in step for step in matched_again)  # only lines that begin with the separator
