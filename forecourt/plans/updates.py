"""Apply incremental updates to the station registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt import schema
from forecourt.operators.best_row import latest_per_key
from forecourt.operators.lookup import lookup
from forecourt.plans.intake import configured_extractions


def to_baseline_table(stations: DataFrame) -> DataFrame:
    """Build the initial upsert target from extracted stations, with a null received timestamp and outcome 'kept'."""
    return stations.selectExpr(
        "*", "cast(NULL AS timestamp_ntz) AS recebido_em", "'kept' AS outcome"
    )


def _valid_updates(raw_updates: DataFrame) -> DataFrame:
    extraction = configured_extractions(raw_updates.sparkSession)[schema.STATIONS]
    return extraction.valid(extraction.screen(raw_updates), "recebido_em")


def _select_latest_records(target_df: DataFrame, updates: DataFrame) -> DataFrame:
    return latest_per_key(
        target_df.drop("outcome").unionByName(updates),
        ["cnpj"],
        "data_publicacao",
        "recebido_em",
    )


def latest_station_records(target_df: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """Return the latest stored row or valid update per CNPJ, by publication date and then received timestamp."""
    return _select_latest_records(target_df, _valid_updates(raw_updates))


def upsert_stations(target_df: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """Upsert a batch of station updates. The merge is idempotent and independent of update order and batching.

    `outcome` is relative to the baseline table: 'inserted' for a new CNPJ, 'updated' if an update
    superseded the baseline row, otherwise 'kept'. Only rows whose key is in the batch are sorted, so a
    small batch avoids shuffling the rest of the table.
    """
    updates = _valid_updates(raw_updates)
    update_keys = updates.select("cnpj").distinct()
    matched_df = lookup(target_df, update_keys, ["cnpj"], "semi")
    baseline_keys = matched_df.filter("outcome != 'inserted'").selectExpr(
        "cnpj", "true AS original"
    )
    outcome = "CASE WHEN original IS NULL THEN 'inserted' WHEN recebido_em IS NULL THEN 'kept' ELSE 'updated' END"
    merged_df = lookup(
        _select_latest_records(matched_df, updates), baseline_keys, ["cnpj"]
    ).withColumn("outcome", F.expr(outcome))
    return lookup(target_df, update_keys, ["cnpj"], "anti").unionByName(
        merged_df.drop("original")
    )


def diff_station_fields(stations: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Return one row per baseline station and changed column, with the old and new values as strings."""
    compared_columns = [name for name in schema.STATIONS.columns if name != "cnpj"]
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string(new.{name})" for name in compared_columns
    )
    return (
        stations.alias("old")
        .join(merged_df.filter("outcome = 'updated'").alias("new"), "cnpj")
        .selectExpr(
            "cnpj",
            f"stack({len(compared_columns)}, {stack_args}) AS (field_name, old_value, new_value)",
            "recebido_em",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
