"""The command line lists the jobs and runs one."""

from __future__ import annotations

import os

from ledgerlake.__main__ import available_jobs, main
from tests.conftest import data_root


def test_lists_every_kind_of_job(capsys):
    main(["--list"])
    listed = set(capsys.readouterr().out.split())
    assert {"top_coins", "ingest_markets", "ingest_global", "daily_lakehouse_run",
            "stream_market_dedupe", "market_totals", "price_gap_asof"} <= listed
    assert set(available_jobs()) == listed


def test_runs_a_job_and_saves_it(spark, scratch_dir):
    out = os.path.join(scratch_dir, "kpis")
    main(["market_kpis", os.path.join(data_root(), "sf0.001"), "--save", out])
    assert spark.read.parquet(out).count() == 1
