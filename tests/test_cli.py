"""The command line lists and runs jobs."""

import os

from shoplytics.__main__ import main


def test_run_writes_parquet(spark, small_dir, scratch):
    out = os.path.join(scratch, "hot")
    assert main(["run", "hot_items", "--data", small_dir, "--out", out]) == 0
    df = spark.read.parquet(out)
    assert df.columns == ["rank", "item_id", "score"] and df.count() > 0
