"""Hourly live order totals over several runs, on made-up events."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from larder.streaming import live_orders
from larder.streaming.landing import LANDED_LINE_SCHEMA, line_table, line_table_stream
from larder.workspace import Layout


def event(order_id, time, amount="10.5", city='"Quillon"', field="event_time"):
    return f'{{"order_id":"{order_id}","{field}":"{time}","total_amount":{amount},"city":{city}}}'


RUNS = [
    [
        event("a", "2024-01-01T10:59:59"), event("a", "2024-01-01T10:00:00.123"), event("b", "2024-01-01T11:00:00", "null"),
        event("c", "2024-01-01T10:30:00", city="null"), event("d", "2024-01-01T10:30:00", field="event_timestamp"),
        event("e", "soon"), event("f", "2024-02-30T10:00:00"), event("g", "2024-01-01T10:00:00")[:-3], "", "[]",
    ],
    # The first event again, a late one for an hour already written, and another city by case.
    [event("a", "2024-01-01T10:59:59"), event("h", "2024-01-01T10:20:00", '"7.25"'), event("i", "2024-01-01T10:20:00", "1", '"QUILLON"')],
    [],
    [event("a", "2024-01-01T10:59:59")] * 3 + [event("j", "2024-01-01T11:10:00", '"bad"')],
]
EXPECTED = {("Quillon", 10): (3, 28.25), ("Quillon", 11): (2, None), (None, 10): (1, 10.5), ("QUILLON", 10): (1, 1.0)}


def append(spark, folder, bodies, minute):
    at = dt.datetime(2024, 6, 1, 0, minute, tzinfo=dt.timezone.utc)
    rows = [(f"streaming/orders/{minute}.json", i, "orders", at, b) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, LANDED_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def totals(df):
    return {(r.city, r.hour_start.hour): (r.orders, r.order_value) for r in df.collect()}


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 0, 2)])
def test_runs_add_up_whatever_the_order_of_landing(spark, scratch, order):
    folder, layout = os.path.join(scratch, "lines"), Layout(os.path.join(scratch, "base"))
    for minute, run in enumerate(order):
        append(spark, folder, RUNS[run], minute)
        live_orders.stream_orders_by_hour(spark, layout, line_table_stream(spark, folder)).awaitTermination()
    assert totals(live_orders.read_orders_by_hour(spark, layout)) == EXPECTED
    batch = live_orders.orders_by_hour(live_orders.live_orders(line_table(spark, folder)))
    assert totals(batch.withColumn("order_value", batch.order_value.cast("double"))) == EXPECTED


def test_a_batch_that_failed_after_writing_is_not_counted_twice(spark, scratch, monkeypatch):
    folder, layout = os.path.join(scratch, "lines"), Layout(os.path.join(scratch, "base"))
    writes = defaultdict(int)
    append(spark, folder, RUNS[0] + RUNS[1], 0)
    stream = live_orders.stream_orders_by_hour

    class FailingWriter:
        """Writes the batch, then fails once."""

        def __init__(self, write):
            self.write = write

        def __call__(self, batch, batch_id):
            self.write(batch, batch_id)
            writes[batch_id] += 1
            if writes[batch_id] == 1:
                raise RuntimeError("lost after the write")

    from pyspark.sql.streaming import DataStreamWriter

    original = DataStreamWriter.foreachBatch
    monkeypatch.setattr(DataStreamWriter, "foreachBatch", lambda self, write: original(self, FailingWriter(write)))
    with pytest.raises(Exception, match="lost after the write"):
        stream(spark, layout, line_table_stream(spark, folder)).awaitTermination()
    stream(spark, layout, line_table_stream(spark, folder)).awaitTermination()
    assert set(writes.values()) == {2}
    assert totals(live_orders.read_orders_by_hour(spark, layout))[("Quillon", 10)] == (3, 28.25)
