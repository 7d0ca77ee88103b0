"""Jobs that write tables: every output is a committed version that reads back."""

from __future__ import annotations

import glob
import os

from panelcast.plans import jobs
from panelcast.sources import tables


def test_eda_report_writes_every_table(spark, sf0001, scratch_dir):
    written = jobs.eda_report_job(spark, sf0001, scratch_dir)
    names = {w.name for w in written}
    assert {"overview", "missing", "describe_demand", "correlation_matrix", "store_sku_matrix", "season_weekday"} <= names
    for w in written:
        df = tables.read_table(spark, f"{scratch_dir}/eda/{w.name}")
        assert df is not None and df.count() > 0


def test_leaderboard_csv_has_a_header_and_reads_back_typed(spark, sf0001, scratch_dir):
    jobs.evaluation_job(spark, sf0001, scratch_dir)
    csv_files = glob.glob(os.path.join(scratch_dir, "leaderboard_csv", "v=*", "*.csv"))
    assert len(csv_files) == 1
    with open(csv_files[0]) as fh:
        assert fh.readline().strip() == "rank_pos,model,rmse,mae,mape,n_rows,horizon_days"
    board = jobs.read_leaderboard_csv(spark, scratch_dir)
    assert board.schema == jobs.LEADERBOARD_SCHEMA
    assert sorted(r.rank_pos for r in board.collect()) == list(range(1, board.count() + 1))


def test_drift_job_writes_summary_and_bin_detail(spark, sf0001, scratch_dir):
    jobs.drift_job(spark, sf0001, scratch_dir)
    summary = tables.read_table(spark, f"{scratch_dir}/drift/summary").first()
    detail = tables.read_table(spark, f"{scratch_dir}/drift/psi_bins")
    assert detail.count() == 10
    assert abs(summary.psi - sum(r.psi_contrib for r in detail.collect())) < 1e-3
