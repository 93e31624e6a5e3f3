"""Audit the star schema against its declared constraints, before any rows are rejected on load."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.operators.stacking import union_all, union_with_label
from forecourt.plans.registries import Registries
from forecourt.schema import ForeignKey, Table

_MAX_KEY_COLUMNS = max(len(table.primary_key) for table in schema.WAREHOUSE_TABLES)


def faulty_keys(table: Table, rows: DataFrame) -> DataFrame:
    """Return primary keys that are duplicated or contain a null, as key_1, key_2, ..., with their row counts."""
    primary_key = table.primary_key
    padded_key = [
        *primary_key,
        *["string(NULL)"] * (_MAX_KEY_COLUMNS - len(primary_key)),
    ]
    return (
        rows.groupBy(*primary_key)
        .count()
        .selectExpr(
            *(
                f"{expr} AS key_{position}"
                for position, expr in enumerate(padded_key, 1)
            ),
            "count AS row_count",
            f"{' OR '.join(f'isnull({name})' for name in primary_key)} AS has_null",
        )
        .filter("row_count > 1 OR has_null")
    )


def count_orphans(
    foreign_key: ForeignKey, child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    """Return a single row counting child rows with a non-null key, orphan rows and distinct orphan keys.

    Both sides share one shuffle with partial aggregation, so hot keys and duplicate parent keys add no overhead.
    """
    child_keys = child_df.selectExpr(
        f"{foreign_key.column} AS value", "false AS in_parent"
    )
    parent_keys = parent_df.selectExpr(
        f"{foreign_key.parent_column} AS value", "true AS in_parent"
    )
    key_counts = (
        child_keys.union(parent_keys)
        .groupBy("value")
        .agg(
            F.expr("count(value) FILTER (WHERE NOT in_parent) AS uses"),
            F.expr("any(in_parent) AS known"),
        )
    )
    return key_counts.selectExpr(
        f"'{foreign_key.column}' AS child_column",
        f"{foreign_key.enforced} AS enforced",
        "coalesce(sum(uses), 0) AS checked_rows",
        "coalesce(sum(IF(known, 0, uses)), 0) AS orphan_rows",
        "count_if(uses > 0 AND NOT known) AS orphan_keys",
    )


def null_counts(table: Table, rows: DataFrame) -> DataFrame:
    """Return the total row count and null count for each required column."""
    required = [field.name for field in table.fields if field.required]
    counts_df = rows.selectExpr(
        "count(*) AS total_rows",
        *(f"count_if(isnull({name})) AS {name}" for name in required),
    )
    unpivoted_df = counts_df.unpivot("total_rows", required, "column_name", "null_rows")
    return unpivoted_df.select("column_name", "total_rows", "null_rows")


def oversized_values(table: Table, unrounded: DataFrame) -> DataFrame:
    """Return one row per column with strings that are too long ('length') or decimals that overflow ('precision')."""
    check_exprs = []
    for field in table.fields:
        if field.width:
            kind = "length"
            overflow_expr = f"length({field.name}) > {field.width}"
            max_length_expr = f"max(length({field.name}))"
        elif field.type.startswith("decimal"):
            overflow_expr = f"isnotnull({field.name}) AND isnull(try_cast({field.name} AS {field.type}))"
            kind, max_length_expr = "precision", "int(NULL)"
        else:
            continue
        check_exprs.append(
            f"struct('{field.name}' AS column_name, '{kind}' AS kind, "
            f"count_if({overflow_expr}) AS bad_rows, {max_length_expr} AS longest)"
        )
    results_df = unrounded.selectExpr(f"array({', '.join(check_exprs)}) AS findings")
    return results_df.selectExpr("inline(findings)").filter("bad_rows > 0")


def _audit_tables(
    audit_fn: Callable[[Table, DataFrame], DataFrame], tables: Mapping[Table, DataFrame]
) -> DataFrame:
    return union_with_label(
        {table.name: audit_fn(table, df) for table, df in tables.items()}, "table_name"
    )


def audit_pk(spark: SparkSession, folder: str) -> DataFrame:
    """Report primary keys in the star schema that are duplicated or contain a null."""
    return _audit_tables(faulty_keys, Registries(spark, folder).warehouse())


def audit_fk(spark: SparkSession, folder: str) -> DataFrame:
    """Report orphan counts for every foreign key in the star schema, enforced or not."""
    registries = Registries(spark, folder).pin(*schema.EXTRACTED_TABLES)
    tables = registries.pin(schema.DIM_STATIONS, schema.DIM_DISTRIBUTORS).warehouse()
    orphan_counts = {
        table.name: union_all(
            count_orphans(key, df, tables[key.parent]) for key in table.foreign_keys
        )
        for table, df in tables.items()
        if table.foreign_keys
    }
    return union_with_label(orphan_counts, "child_table")


def audit_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Report null counts for every required column in the star schema."""
    return _audit_tables(null_counts, Registries(spark, folder).warehouse())


def audit_width(spark: SparkSession, folder: str) -> DataFrame:
    """Report star schema columns with values that exceed their declared length or precision."""
    registries = Registries(spark, folder)
    return _audit_tables(
        oversized_values,
        {table: registries.unrounded(table) for table in schema.WAREHOUSE_TABLES},
    )
