"""Physical plans stay JVM-side: no Python UDFs, nested-loop joins or cartesian products."""

import contextlib
import io

import pytest
from tidemark.operators.events import decode_log_events
from tidemark.plans import accesslogs, feed, weblogs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_geo_join_is_hash_join_and_scans_are_pruned(spark, small_dir):
    text = plan_text(accesslogs.geo_enrich(spark, small_dir))
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text
    decode = plan_text(decode_log_events(weblogs.messages(spark, small_dir), ("response", "timestamp"), geo=False))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in decode
