"""The command line lists and runs jobs."""

from tidemark.__main__ import jobs, main


def test_stream_command_runs_available_now(spark, data_root):
    from pyspark.sql import functions as F
    from tidemark.session import scratch_path
    topic, out, cp = scratch_path(spark, "c-topic"), scratch_path(spark, "c-out"), scratch_path(spark, "c-cp")
    spark.read.parquet(f"{data_root}/sf0.001/feed_records.parquet").write.parquet(topic)
    main(["stream", "signature_relay", "--topic", topic, "--out", out, "--checkpoint", cp, "--available-now"])
    assert spark.read.parquet(f"{out}/revisions").filter(F.col("signature").isNotNull()).count() > 0


def test_explain_prints_plan(spark, small_dir, capsys):
    main(["run", "status_code_histogram", "--data", small_dir, "--explain"])
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "ReadSchema: struct<message:string>" in out
