"""Data quality: missing values, repeated keys, profiles, validation and constraints.

Each check is one aggregate pass over its table: all per-column counts are
computed side by side in a single ``agg`` and then unpivoted into one row
per column, so a wide table is still scanned once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.entities import LINEAGE_COLUMNS
from larder.functions.text import is_missing_text
from larder.operators.aggregates import conditional_count


def _require_columns(df: DataFrame, cols: Sequence[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"key column(s) {missing} not in table columns {df.columns}")


def distinct_keys(key: str | Sequence[str]) -> Column:
    """Number of distinct key values, every NULL key counting as one value.

    Wrapping the key in a struct makes a NULL key a non-NULL value, which
    ``count(DISTINCT ...)`` would otherwise skip.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return F.count_distinct(F.struct(*[F.col(k) for k in keys]))


def duplicate_count(df: DataFrame, key: str | Sequence[str]) -> Column:
    """Occurrences after the first of each key value (NULL keys equal each other)."""
    _require_columns(df, [key] if isinstance(key, str) else key)
    return F.count(F.lit(1)) - distinct_keys(key)


def _unpivot_counts(wide: DataFrame, names: Sequence[str], prefix: str, value: str) -> DataFrame:
    """Turn one row of ``prefix + column`` counts into (column_name, value) rows."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(prefix + c).alias(value)) for c in names]
    )
    rest = [c for c in wide.columns if not c.startswith(prefix)]
    return wide.select(*rest, F.inline(pairs))


def null_check(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: values that are NULL or empty text, and whether there are none."""
    wide = df.agg(
        *[F.count_if(is_missing_text(F.col(c))).alias("m_" + c) for c in df.columns]
    )
    long = _unpivot_counts(wide, df.columns, "m_", "null_count")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "null_count",
        (F.col("null_count") == 0).alias("valid"),
    )


def profile_table(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Per column: type, SQL NULL count, and the table's rows, columns and repeated keys."""
    _require_columns(df, [key])
    types = {f.name: f.dataType.simpleString().lower() for f in df.schema.fields}
    wide = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        duplicate_count(df, key).alias("duplicate_count"),
        *[F.count_if(F.col(c).isNull()).alias("n_" + c) for c in df.columns],
    )
    long = _unpivot_counts(wide, df.columns, "n_", "null_count")
    type_map = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        type_map[F.col("column_name")].alias("data_type"),
        "null_count",
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        "duplicate_count",
    )


def duplicate_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per table: its key column and its count of repeated key values."""
    parts = [
        df.agg(duplicate_count(df, key).alias("duplicate_count")).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "duplicate_count"
        )
        for name, (df, key) in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def quality_summary(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """One line per table: rows, key column, missing keys (NULL or '') and repeated keys."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(is_missing_text(F.col(key))).alias("null_count"),
            duplicate_count(df, key).alias("duplicate_count"),
        ).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(key).alias("key_column"),
            "null_count",
            "duplicate_count",
        )
        for name, (df, key) in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


MAX_NULL_KEY_SHARE = 0.05


def validate_table(
    df: DataFrame,
    table_name: str,
    key: str,
    expected: Sequence[str],
    lineage: Sequence[str] = LINEAGE_COLUMNS,
) -> DataFrame:
    """Four pass/fail checks: rows present, NULL keys under 5%, expected and lineage columns.

    An empty table counts as 100% NULL keys. Column checks read the schema
    only; the two counts come from one aggregate.
    """
    missing_expected = [c for c in expected if c not in df.columns]
    missing_lineage = [c for c in lineage if c not in df.columns]
    key_col = F.col(key) if key in df.columns else F.lit(None)
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(key_col.isNull()).alias("null_keys")
    )
    share = F.when(F.col("rows") > 0, F.col("null_keys") / F.col("rows")).otherwise(F.lit(1.0))
    no_list = F.lit(None).cast("array<string>")

    def names(cols: Sequence[str]) -> Column:
        return F.array(*[F.lit(c) for c in cols]).cast("array<string>")

    no_count = F.lit(None).cast("bigint")

    def check(name: str, passed: Column, null_count: Column, missing: Column) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            passed.alias("passed"),
            null_count.alias("null_count"),
            missing.alias("missing_columns"),
        )

    checks = F.array(
        check("row_count", F.col("rows") > 0, no_count, no_list),
        check("null_check", share < MAX_NULL_KEY_SHARE, F.col("null_keys"), no_list),
        check("schema_check", F.lit(not missing_expected), no_count, names(missing_expected)),
        check("metadata_check", F.lit(not missing_lineage), no_count, names(missing_lineage)),
    )
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(checks))


def require_rows(results: DataFrame) -> DataFrame:
    """Fail the run when a validated table has no rows; return the results otherwise."""
    empty = results.filter((F.col("check_name") == "row_count") & ~F.col("passed"))
    bad = [r["table_name"] for r in empty.select("table_name").limit(100).collect()]
    if bad:
        raise AssertionError(f"tables with no rows: {bad}")
    return results


def check_constraints(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows breaking each rule; a rule that evaluates to NULL passes, as SQL CHECK does."""
    wide = df.agg(
        *[conditional_count(~rule).alias(f"v_{i}") for i, rule in enumerate(rules.values())]
    )
    pairs = F.array(
        *[F.struct(F.lit(name).alias("rule"), F.col(f"v_{i}").alias("violations"))
          for i, name in enumerate(rules)]
    )
    return wide.select(F.inline(pairs))


def reconcile_counts(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per entity: rows before and after a step and the rows it dropped."""
    parts = []
    for name, (before, after) in pairs.items():
        tagged = before.select(F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
            after.select(F.lit(0).alias("_b"), F.lit(1).alias("_a"))
        )
        parts.append(
            tagged.agg(
                F.sum("_b").cast("bigint").alias("rows_before"),
                F.sum("_a").cast("bigint").alias("rows_after"),
            ).select(
                F.lit(name).alias("entity"),
                F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
                F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
                (F.coalesce("rows_before", F.lit(0)) - F.coalesce("rows_after", F.lit(0))).alias("rows_dropped"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def foreign_key_check(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` is NULL or not found in ``parent``, in one row.

    Child rows are counted per key before the join, so a key that many rows carry
    reaches it once. Keys compare exactly; empty tables give zeros.
    """
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    known = parent.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn("known", F.lit(True))
    orphan = F.col(key).isNotNull() & F.col("known").isNull()
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0).cast("long"))
    return per_key.join(known, key, "left").agg(
        total(F.col("n")).alias("row_count"),
        total(F.when(F.col(key).isNull(), F.col("n"))).alias("null_rows"),
        total(F.when(orphan, F.col("n"))).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
    )


def delivery_status_conflicts(orders: DataFrame, updates: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders whose status contradicts their delivery records, one row per order and problem.

    An order in ``updates`` has the status given there, even a NULL one; any other has
    those of its rows in ``orders``. Exact copies of a delivery count once. Statuses
    compare without case and outer spaces.
    """
    columns = ["order_id", F.lower(F.trim("status")).alias("status")]
    corrected = updates.where("order_id IS NOT NULL").select(*columns)
    others = orders.where("order_id IS NOT NULL").select(*columns).join(corrected, "order_id", "left_anti")
    stated = corrected.unionByName(others).where(F.col("status").isin("cancelled", "pending", "delivered")).distinct()
    delivered = deliveries.where("order_id IS NOT NULL").distinct().groupBy("order_id").agg(F.count(F.lit(1)).alias("deliveries"))
    found = stated.join(delivered, "order_id", "left").withColumn("deliveries", F.coalesce("deliveries", F.lit(0).cast("long")))
    problem = (
        F.when((F.col("status") == "delivered") & (F.col("deliveries") == 0), "delivered_without_record")
        .when((F.col("status") != "delivered") & (F.col("deliveries") > 0), F.concat("status", F.lit("_but_delivered")))
    )
    return found.select("order_id", problem.alias("problem"), "deliveries").where("problem IS NOT NULL")
