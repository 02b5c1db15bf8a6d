"""The command-line entry point runs any job on a data folder."""

import os

from marketlens.__main__ import job_names, main
from tests.helpers import data_dir


def test_cli_lists_and_runs_jobs(spark, scratch_dir):
    names = job_names()
    assert {"seller_economics", "order_training_table", "streaming_order_totals"} <= set(names)
    out = os.path.join(scratch_dir, "counts")
    assert main(["order_item_count", data_dir("sf0.001"), "--save", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(
        os.path.join(data_dir("sf0.001"), "order_items.parquet")).select("order_id").distinct().count()
