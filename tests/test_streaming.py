"""Streaming consumption of the change feed: batch boundaries and restarts
do not change the result, and daily counts count copies once.

The small change feed in the second test is invented for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from starforge.plans import changes
from starforge.sources.store import TableStore
from starforge.sources.tables import read_table
from starforge.streaming import changes as streams


def test_stream_equals_batch_merge_across_restarts(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    feed = read_table(spark, folder, "crm_sales_changes")
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    days = sorted(r[0] for r in feed.selectExpr("to_date(change_ts)").distinct().collect())
    cut = days[len(days) // 2]
    early = feed.where(f"to_date(change_ts) < DATE'{cut}'")
    late = feed.where(f"to_date(change_ts) >= DATE'{cut}'")
    early.coalesce(1).write.mode("append").parquet(landing)
    streams.stream_sales_changes(spark, landing, state, files_per_batch=1)
    late.coalesce(1).write.mode("append").parquet(landing)
    streams.stream_sales_changes(spark, landing, state, files_per_batch=1)
    streams.stream_sales_changes(spark, landing, state, files_per_batch=1)
    base = changes.sales_lines(read_table(spark, folder, "crm_sales_details"))
    got = sorted(map(tuple, streams.current_sales(base, TableStore(spark, state)).collect()), key=repr)
    want = sorted(map(tuple, changes.merge_sales_changes(base, feed).collect()), key=repr)
    assert got == want
    rejected = spark.read.parquet(f"{state}/rejected_changes").count()
    assert rejected == feed.where("op IS NULL OR upper(trim(op)) NOT IN ('I', 'U', 'D')").count()


def test_daily_counts_count_copies_once(spark, scratch):
    ts = dt.datetime(2025, 7, 1, 10)
    rows = [
        (1, ts, "I", "O1", "P1", 1, None, None, None, None, None, None),
        (1, ts, "I", "O1", "P1", 1, None, None, None, None, None, None),
        (2, ts, " u", "O1", "P1", 1, None, None, None, None, None, None),
        (3, ts + dt.timedelta(days=1), "X", "O1", "P1", 1, None, None, None, None, None, None),
        (4, ts + dt.timedelta(days=1), None, "O1", "P1", 1, None, None, None, None, None, None),
        (5, ts + dt.timedelta(days=2), "d", "O1", "P1", 1, None, None, None, None, None, None),
    ]
    from starforge.sources.schemas import SALES_CHANGES, struct

    landing, state = f"{scratch}/landing", f"{scratch}/state"
    for day in range(3):
        part = [r for r in rows if (r[1] - ts).days == day]
        spark.createDataFrame(part, struct(SALES_CHANGES)).coalesce(1).write.mode("append").parquet(landing)
    streams.monitor_daily_changes(spark, landing, state, files_per_batch=1)
    got = [tuple(r) for r in streams.daily_counts_table(spark, state).collect()]
    assert got == [
        (dt.date(2025, 7, 1), 1, 1, 0, 0),
        (dt.date(2025, 7, 2), 0, 0, 0, 2),
        (dt.date(2025, 7, 3), 0, 0, 1, 0),
    ]


def test_compacted_table_equals_maintained_view(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    read_table(spark, folder, "crm_sales_changes").coalesce(1).write.parquet(landing)
    streams.stream_sales_changes(spark, landing, state)
    base = changes.sales_lines(read_table(spark, folder, "crm_sales_details"))
    store = TableStore(spark, state)
    result = streams.compact(spark, base, state, "compact-1")
    assert result.status == "ok"
    stored = store.read(streams.LAYER, "crm_sales_details")
    view = streams.current_sales(base, store)
    assert stored.exceptAll(view).count() == 0 and view.exceptAll(stored).count() == 0
