"""Work folders and stored intermediates."""

from tidemark.session import ensure_utc, materialize, scratch_path, work_root


def test_scratch_paths_are_fresh_and_under_the_work_root(spark):
    root = work_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_materialize_round_trip(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    stored = materialize(df, "t-round-trip")
    assert sorted(stored.collect()) == sorted(df.collect())


def test_session_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    ensure_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
