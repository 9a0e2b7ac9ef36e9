"""Job output and checkpoints go under the session's shared folder."""

from surgeplane.session import run_dir, table_path, work_dir


def test_runs_get_fresh_folders_under_the_shared_folder(spark):
    shared = work_dir(spark)
    expected = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert shared == expected.rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first.startswith(shared + "/surgeplane/job/") and first != second


def test_table_path():
    assert table_path("/data/tables/", "rate_feed") == "/data/tables/rate_feed.parquet"
