"""Reports read from the landed events table equal the reports over raw lines."""

import pytest

from tidemark.plans import accesslogs as A
from tidemark.session import scratch_path


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    path = scratch_path(spark, "t-events")
    raw, geo = A.lines(spark, small_dir), A.ranges(spark, small_dir)
    A.land_access_events(raw, geo, path)
    table = A.land_access_events(raw, geo, path)
    return table


def test_landing_is_once_per_file(spark, small_dir, landed):
    assert landed.count() == A.parsed(spark, small_dir).count()


@pytest.mark.parametrize("name", ["status_code_histogram", "bytes_per_window", "response_bytes_quantiles",
                                  "approx_distinct_clients", "heavy_hitter_clients", "path_error_rates",
                                  "top_error_clients", "status_counts_by_country", "unmatched_client_report",
                                  "http_metrics_from_files", "client_sessions", "geo_traffic_by_continent",
                                  "host_status_counts"])
def test_report_from_landed_table(spark, small_dir, landed, name):
    from_raw = getattr(A, name)(spark, small_dir)
    from_table = getattr(A, f"{name}_of")(landed)
    cols = from_raw.columns
    assert from_table.columns == cols
    assert from_raw.exceptAll(from_table.select(*cols)).count() == 0
    assert from_table.select(*cols).exceptAll(from_raw).count() == 0


@pytest.fixture(scope="module")
def landed_events(spark, small_dir):
    from tidemark.operators import events as ev
    from tidemark.plans import weblogs as W
    decoded = ev.decode_log_events(W.messages(spark, small_dir), fields=("clientip", "response", "request",
                                                                        "timestamp"), geo=False)
    return W.land_log_events(decoded, scratch_path(spark, "t-log-events"))


@pytest.mark.parametrize("name", ["status_counts", "running_total", "ascending_watermark", "late_data_report",
                                  "client_request_counts", "http_metrics"])
def test_topic_report_from_landed_events(spark, small_dir, landed_events, name):
    from tidemark.plans import weblogs as W
    from_topic = getattr(W, name)(spark, small_dir)
    from_table = getattr(W, f"{name}_of")(landed_events)
    cols = from_topic.columns
    assert from_table.columns == cols
    assert from_topic.exceptAll(from_table.select(*cols)).count() == 0
    assert from_table.select(*cols).exceptAll(from_topic).count() == 0
