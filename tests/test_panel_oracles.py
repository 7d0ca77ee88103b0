"""Ingestion and panel operators against their reference SQL on sf0.01."""

from __future__ import annotations

import pytest

from panelcast.operators import panel_sql as S
from panelcast.plans import workload as W
from tests.oracle import assert_same

CASES = [
    (W.current_panel_rows, S.INGESTED_ROWS_SQL, ["store_id", "sku_id", "sale_date"]),
    (W.quarantined_rows, S.QUARANTINED_ROWS_SQL, ["store_id", "sku_id", "sale_date"]),
    (W.sales_panel, S.DENSE_PANEL_SQL, ["store_id", "sku_id", "sale_date"]),
    (W.observed_rows, S.OBSERVED_ROWS_SQL, ["store_id", "sku_id", "sale_date"]),
    (W.series_health, S.SERIES_HEALTH_SQL, ["store_id", "sku_id"]),
    (W.late_arrival_profile, S.LATE_ARRIVAL_PROFILE_SQL, ["store_id", "lag_days"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, keys):
    assert_same(job(spark, sf001), S.PANEL_CTES + sql, sf001, keys)


def test_ingest_job_writes_sorted_versions_and_reruns_idempotently(spark, sf001):
    first = W.ingest_demand_feed(spark, sf001)
    again = W.ingest_demand_feed(spark, sf001)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    assert_same(first, S.PANEL_CTES + S.INGESTED_ROWS_SQL, sf001, ["store_id", "sku_id", "sale_date"])
    assert_same(W.quarantine_demand_rows(spark, sf001), S.PANEL_CTES + S.QUARANTINED_ROWS_SQL, sf001, ["store_id", "sku_id", "sale_date"])
    assert_same(W.build_sales_panel(spark, sf001), S.PANEL_CTES + S.DENSE_PANEL_SQL, sf001, ["store_id", "sku_id", "sale_date"])


def test_versioned_table_ignores_uncommitted_writes(spark, scratch_dir):
    import os

    from panelcast.sources import tables

    root = os.path.join(scratch_dir, "t")
    assert tables.read_table(spark, root) is None
    tables.write_table(spark.range(3), root)
    os.makedirs(os.path.join(root, "v=999999999999999-unfinished"))  # a write that never committed
    assert tables.read_table(spark, root).count() == 3
    tables.write_table(spark.range(5), root)
    assert tables.read_table(spark, root).count() == 5
