"""Types found from the values of a CSV file, on made-up values."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from larder.sources.inference import column_types, csv_scan_inferred, read_csv_text, write_csv

COLUMNS = {
    "bigint": ["1", " -20 ", None, "", "   ", "9223372036854775807"],
    "double": ["1", "-12.50", ".5", "9223372036854775808", None, None],
    "boolean": ["True", "false", "TRUE", None, " false", ""],
    "date": ["2024-02-29", " 2023-01-01", None, None, "0001-01-01", "2024-12-31"],
    "timestamp": ["2024-02-29", "2024-02-29T23:59:59", "2024-02-29 00:00:00", None, None, ""],
}
STRINGS = {
    "one_bad": ["1", "2", "n/a", "4", "5", "6"],
    "empty": [None, "", "  ", None, None, None],
    "exponent": ["1e3", None, None, None, None, None],
    "no_day": ["2024-02-30", None, None, None, None, None],
    "time_only": ["10:00:00", "11:00:00", None, None, None, None],
    "late_hour": ["2024-01-01 24:00:00", None, None, None, None, None],
    "mixed": ["true", "1", None, None, None, None],
    "text, quoted": ['a "b", c', "line\nbreak\n5,6", '"', "ends with \\", "'", ",,\r\n"],
}


@pytest.mark.parametrize("partitions", [1, 6])
def test_types_come_from_all_values(spark, scratch, partitions):
    table = COLUMNS | STRINGS
    rows = spark.createDataFrame(list(zip(*table.values())), ", ".join(f"`{c}` string" for c in table)).repartition(partitions)
    path = os.path.join(scratch, "csv")
    write_csv(rows, path)
    text = read_csv_text(spark, path)
    assert text.count() == 6
    found = {r.column_name: r.inferred_type for r in column_types(text).collect()}
    assert found == {c: c for c in COLUMNS} | {c: "string" for c in STRINGS}
    loaded = csv_scan_inferred(spark, path)
    assert dict(loaded.dtypes) == found
    values = {c: {r[c] for r in loaded.select(f"`{c}`").collect()} for c in [*COLUMNS, "text, quoted"]}
    assert values["bigint"] == {1, -20, None, 9223372036854775807} and values["boolean"] == {True, False, None}
    assert {dt.date(2024, 2, 29), dt.date(1, 1, 1), None} < values["date"]
    assert values["timestamp"] == {dt.datetime(2024, 2, 29), dt.datetime(2024, 2, 29, 23, 59, 59), None}
    assert {'a "b", c', "line\nbreak\n5,6", '"', "ends with \\"} < values["text, quoted"]


def test_empty_table_is_all_text(spark, scratch):
    path = os.path.join(scratch, "csv")
    write_csv(spark.createDataFrame([], "a string, b string"), path)
    assert {tuple(r) for r in column_types(read_csv_text(spark, path)).collect()} == {("a", "string"), ("b", "string")}
