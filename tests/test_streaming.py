"""Bronze, silver and live gold streams on small made-up landed files.

Every event below is made up for the test. Files get explicit modification
times, which the landing source reads as their landing time.
"""

from __future__ import annotations

import datetime as dt
import json
import os


from larder.streaming import refresh
from larder.streaming.bronze import read_bronze
from larder.streaming.gold import latest_snapshot, stream_city_revenue
from larder.streaming.refresh import JsonFolderSource, LineTableSource
from larder.streaming.landing import LANDED_LINE_SCHEMA
from larder.streaming.silver import read_silver
from larder.workspace import Layout

BASE_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp()


def order(order_id, amount="10.00", **extra):
    body = {
        "order_id": order_id, "customer_id": "C1", "order_date": "2024-01-01", "order_time": "10:00:00",
        "status": "DELIVERED", "total_amount": amount, "delivery_minutes": "12",
        "payment_method": "Card", "city": "Kestrel Bay", "event_timestamp": "2024-01-01T10:00:00.000000",
    }
    body.update(extra)
    return json.dumps(body, ensure_ascii=False)


def land(landing, feed, name, lines, minute):
    folder = os.path.join(landing, "streaming", feed, "2024", "01", "01", "00")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    stamp = BASE_TIME + 60 * minute
    os.utime(path, (stamp, stamp))


def test_bronze_keeps_text_skips_bad_lines_and_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    layout = Layout(os.path.join(scratch, "base"))
    source = JsonFolderSource(spark, landing)
    land(landing, "orders", "a.json", [
        order("O1"),
        order("O2", amount=""),
        '{"order_id":"O3","total_amount":159.87,"delivery_minutes":null,"ingest_date":"2023-01-01"}',
        '{"order_id":"O4","custo',
        "",
    ], minute=1)
    refresh.ingest(spark, source, layout, ["orders"], "run-1")
    rows = {r.order_id: r for r in read_bronze(spark, layout, "orders").collect()}
    assert set(rows) == {"O1", "O2", "O3"}
    assert rows["O2"].total_amount == ""
    assert rows["O3"].total_amount == "159.87" and rows["O3"].delivery_minutes is None
    assert rows["O1"]._file_name == "orders"
    assert rows["O1"]._file_path == "streaming/orders/2024/01/01/00/a.json"
    assert rows["O1"]._run_id == "run-1"
    assert rows["O3"].ingest_date != dt.date(2023, 1, 1)

    refresh.ingest(spark, source, layout, ["orders"], "run-2")
    assert read_bronze(spark, layout, "orders").count() == 3


def test_new_field_becomes_a_column_and_older_rows_read_null(spark, scratch):
    landing = os.path.join(scratch, "landing")
    layout = Layout(os.path.join(scratch, "base"))
    source = JsonFolderSource(spark, landing)
    land(landing, "orders", "a.json", [order("O1")], minute=1)
    refresh.ingest(spark, source, layout, ["orders"], "run-1")
    land(landing, "orders", "b.json", [order("O2", gift_wrap="yes")], minute=2)
    refresh.ingest(spark, source, layout, ["orders"], "run-2")
    rows = {r.order_id: r for r in read_bronze(spark, layout, "orders").collect()}
    assert rows["O1"].gift_wrap is None
    assert rows["O2"].gift_wrap == "yes"


def test_silver_keeps_first_landed_version_across_runs(spark, scratch):
    """Run 1: a=1. Run 2: a=9, b=3. Run 3: nothing. Silver keeps a=1 and b=3."""
    landing = os.path.join(scratch, "landing")
    layout = Layout(os.path.join(scratch, "base"))
    source = JsonFolderSource(spark, landing)

    def run(tag):
        refresh.ingest(spark, source, layout, ["orders"], tag)
        refresh.silver(spark, layout, ["orders"])
        return {r.order_id: r.total_amount for r in read_silver(spark, layout, "orders").collect()}

    land(landing, "orders", "1.json", [order("a", "1")], minute=1)
    assert run("r1") == {"a": 1.0}
    land(landing, "orders", "2.json", [order("a", "9"), order("b", "3")], minute=2)
    assert run("r2") == {"a": 1.0, "b": 3.0}
    assert run("r3") == {"a": 1.0, "b": 3.0}
    assert read_silver(spark, layout, "orders").count() == 2


def test_earliest_landing_wins_within_one_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    layout = Layout(os.path.join(scratch, "base"))
    source = JsonFolderSource(spark, landing)
    land(landing, "orders", "late.json", [order("a", "9")], minute=5)
    land(landing, "orders", "early.json", [order("a", "1"), order("x", "-4")], minute=1)
    refresh.ingest(spark, source, layout, ["orders"], "r1")
    refresh.silver(spark, layout, ["orders"])
    got = {r.order_id: r.total_amount for r in read_silver(spark, layout, "orders").collect()}
    assert got == {"a": 1.0}


def test_line_table_source_and_live_revenue_survive_restart(spark, scratch):
    folder = os.path.join(scratch, "lines")
    layout = Layout(os.path.join(scratch, "base"))
    source = LineTableSource(spark, folder)

    def append(lines, minute):
        at = dt.datetime(2024, 1, 1, 0, minute, tzinfo=dt.timezone.utc)
        rows = [(f"streaming/orders/x{minute}.json", i, "orders", at, b) for i, b in enumerate(lines)]
        spark.createDataFrame(rows, LANDED_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)

    def run():
        refresh.ingest(spark, source, layout, ["orders"], "r")
        refresh.silver(spark, layout, ["orders"])
        schema = read_silver(spark, layout, "orders").schema
        stream_city_revenue(spark, layout, schema).awaitTermination()
        return {r.city: (r.total_orders, r.total_revenue) for r in latest_snapshot(spark, layout.gold("live_city_revenue")).collect()}

    append([order("a", "10"), order("b", "5", city="Quillon")], 1)
    assert run() == {"Kestrel Bay": (1, 10.0), "Quillon": (1, 5.0)}
    append([order("c", "2.5"), order("a", "99")], 2)
    assert run() == {"Kestrel Bay": (2, 12.5), "Quillon": (1, 5.0)}
    assert run() == {"Kestrel Bay": (2, 12.5), "Quillon": (1, 5.0)}


def test_carried_schema_only_widens(spark, scratch):
    from larder.streaming.schema import SchemaStore, evolve_feed_schema

    store = SchemaStore(spark, os.path.join(scratch, "schema"))

    def lines(bodies, minute):
        at = dt.datetime(2024, 1, 1, 0, minute, tzinfo=dt.timezone.utc)
        rows = [("f.json", i, "orders", at, b) for i, b in enumerate(bodies)]
        return spark.createDataFrame(rows, LANDED_LINE_SCHEMA).select("event_file", "feed", "landed_at", "body")

    first = evolve_feed_schema(store, lines(['{"a": 1, "b": null}', "not json"], 1))
    assert [f.name for f in first] == ["a", "b"]
    second = evolve_feed_schema(store, lines(['{"a": 2}', '{"A": 3}'], 2))
    assert [f.name for f in second] == ["a", "b", "A"]
    assert [f.name for f in store.load()[0]] == ["a", "b", "A"]


def test_landed_files_stream_audit(spark, scratch):
    from larder.sources.notices import landing_file_stream_audit

    landing = os.path.join(scratch, "landing")
    land(landing, "orders", "a.json", [order("O1")], minute=1)
    land(landing, "customers", "b.json", ['{"customer_id": "C1"}'], minute=2)
    seen = []
    query = (
        landing_file_stream_audit(spark, landing)
        .writeStream.foreachBatch(lambda df, _: seen.extend(df.collect()))
        .option("checkpointLocation", os.path.join(scratch, "ck"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    got = sorted((r.file_name, r.size_bytes) for r in seen)
    assert [g[0] for g in got] == ["a.json", "b.json"]
    assert all(size > 0 for _, size in got)


def test_new_field_is_refused_without_evolution(spark, scratch):
    from larder.operators.maintenance import SchemaMismatch
    from larder.streaming.bronze import ingest_feed

    landing = os.path.join(scratch, "landing")
    layout = Layout(os.path.join(scratch, "base"))
    source = JsonFolderSource(spark, landing)
    land(landing, "orders", "a.json", [order("O1", loyalty_tier="gold")], minute=1)
    try:
        ingest_feed(spark, layout, "orders", lambda: source.batch("orders"), lambda: source.stream("orders"),
                    source="landing", run_id="r", evolve=False)
    except SchemaMismatch as exc:
        assert "loyalty_tier" in str(exc)
    else:
        raise AssertionError("a new field was accepted with evolution off")


def test_refresh_twice_with_empty_feeds(spark, scratch):
    """Only orders have landed: the other feeds give empty tables, and a rerun changes nothing."""
    folder = os.path.join(scratch, "lines")
    layout = Layout(os.path.join(scratch, "base"))
    at = dt.datetime(2024, 1, 1, 0, 1, tzinfo=dt.timezone.utc)
    rows = [("streaming/orders/a.json", i, "orders", at, b)
            for i, b in enumerate([order("a", "10"), order("b", None, city=None), "{broken"])]
    spark.createDataFrame(rows, LANDED_LINE_SCHEMA).write.parquet(folder)
    source = LineTableSource(spark, folder)

    def counts(run_id):
        out = refresh.refresh_layers(spark, source, layout, run_id)
        return {(r.layer, r.table_name): r.row_count for r in out.collect()}

    first = counts("r1")
    assert first[("bronze", "orders")] == 2 and first[("silver", "orders")] == 2
    assert first[("bronze", "customers")] == 0 and first[("silver", "deliveries")] == 0
    assert first[("gold", "city_revenue")] == 2 and first[("gold", "product_performance")] == 0
    assert counts("r2") == first


def test_hot_key_keeps_its_first_landed_version(spark, scratch):
    """One id carries most rows, spread over many landing times; the earliest wins."""
    folder = os.path.join(scratch, "lines")
    layout = Layout(os.path.join(scratch, "base"))
    rows = []
    for i in range(600):
        at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=600 - i)
        rows.append((f"streaming/orders/f{i}.json", 0, "orders", at, order("", str(i))))
    rows.append(("streaming/orders/other.json", 0, "orders", dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), order("z", "5")))
    spark.createDataFrame(rows, LANDED_LINE_SCHEMA).repartition(6).write.parquet(folder)
    source = LineTableSource(spark, folder)
    refresh.ingest(spark, source, layout, ["orders"], "r")
    refresh.silver(spark, layout, ["orders"])
    got = {r.order_id: r.total_amount for r in read_silver(spark, layout, "orders").collect()}
    assert got == {"": 599.0, "z": 5.0}


def test_values_and_names_stay_as_sent(spark, scratch):
    """Numbers keep their digits, and fields whose names differ only in case each reach silver."""
    landing, layout = os.path.join(scratch, "landing"), Layout(os.path.join(scratch, "base"))
    source = JsonFolderSource(spark, landing)
    number = "123456789012345678901234567890"
    land(landing, "orders", "a.json", [
        '{"order_id":"a","total_amount":100.10,"notes":"12.50 \\"x\\" 7","status":"DELIVERED"}',
        '{"order_id":"b","total_amount":1e3,"notes":{"n":[1,"2"]},"status":"one","Status":2.0,"_run_id":"mine"}',
        '{"order_id":"c","total_amount":' + number + ',"notes":"[1.0]","delivery_minutes":-0}',
    ], minute=1)
    refresh.ingest(spark, source, layout, ["orders"], "run")
    rows = {r.order_id: r for r in read_bronze(spark, layout, "orders").collect()}
    assert {k: r.total_amount for k, r in rows.items()} == {"a": "100.10", "b": "1e3", "c": number}
    assert {k: r.notes for k, r in rows.items()} == {"a": '12.50 "x" 7', "b": '{"n":[1,"2"]}', "c": "[1.0]"}
    assert rows["c"].delivery_minutes == "-0"
    assert (rows["b"].status, rows["b"].Status_2, rows["b"]._run_id, rows["b"]._run_id_2) == ("one", "2.0", "run", "mine")
    refresh.silver(spark, layout, ["orders"])
    silver = {r.order_id: r for r in read_silver(spark, layout, "orders").collect()}
    assert (silver["b"].status, silver["b"].Status_2, silver["a"].Status_2) == ("one", "2.0", None)
