"""A live pane reports early results before its final one."""

import time

from panefold.streaming import sinks
from panefold.streaming.interval_panes import interval_panes
from panefold.streaming.sources import folder_stream


def test_early_results_come_before_the_final_one(spark, tmp_path):
    schema = "name string, ts_ms long, money long"
    add = lambda *rows: spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    add(("a", 1_000, 3), ("a", 2_000, None), ("b", 9_000, 1))
    panes = interval_panes(folder_stream(spark, str(tmp_path / "in"), spark.createDataFrame([], schema).schema), every_ms=1_000)
    out = str(tmp_path / "out")

    def fired():
        rows = sinks.read_committed(spark, out, panes.schema).orderBy("batch_id").collect()
        return [(r.n_rows, r.money_sum, r.is_final) for r in rows if r.name == "a" and r.window_start == 0]

    query = (panes.writeStream.foreachBatch(lambda batch, i: sinks.write_batch_once(batch, i, out))
             .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(processingTime="1 second").start())
    try:
        until = time.time() + 90
        while (2, 3, False) not in fired() and query.isActive and time.time() < until:
            time.sleep(1)
        add(("a", 3_000, 4), ("c", 60_000, 0))  # the second one closes the window
        while not any(final for *_, final in fired()) and query.isActive and time.time() < until:
            time.sleep(1)
        add(("a", 4_000, 100), ("d", 61_000, 0))  # too late for a's window; d shows that the file was read
        while not any(r.name == "d" for r in sinks.read_committed(spark, out, panes.schema).collect()) and query.isActive and time.time() < until:
            time.sleep(1)
        found = fired()
    finally:
        query.stop()
    assert found[0] == (2, 3, False) and found[-1] == (3, 7, True) and sum(final for *_, final in found) == 1
