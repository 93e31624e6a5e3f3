"""Daily counts of incoming station records that are invalid, unregistered or rebranded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt import schema
from forecourt.functions.text import folded
from forecourt.operators.lookup import lookup
from forecourt.plans.intake import configured_extractions
from forecourt.plans.registries import Registries
from forecourt.sources.catalog import STATION_UPDATES
from forecourt.storage.scratch import materialize
from forecourt.storage.versioned import Draft, VersionedStore
from forecourt.streaming.runner import start_stream, replay_as_stream

DAILY_COUNTS = "daily_counts"
SEEN_ROWS = "seen_rows"
DAY = "received_on"
_SEEN_PARTITION_EXPR = "coalesce(date(recebido_em), DATE '1970-01-01')"

# The SQL predicate for each count column.
_COUNT_CONDITIONS = {
    "received": "true",
    "invalid": "reason IS NOT NULL",
    "unlisted": "reason IS NULL AND listed IS NULL",
    "rebranded": "reason IS NULL AND brand != listed.brand",
}


def registered_brands(stations: DataFrame) -> DataFrame:
    """Return each company ID (CNPJ) with its normalized registry brand in a `listed` struct."""
    return stations.select(
        "cnpj", F.struct(folded("bandeira").alias("brand")).alias("listed")
    )


def daily_counts(raw_updates: DataFrame, brand_lookup: DataFrame) -> DataFrame:
    """Count received, invalid, unlisted and rebranded rows by receipt date and state."""
    extraction = configured_extractions(raw_updates.sparkSession)[schema.STATIONS]
    cleaned_df = extraction.clean(
        extraction.with_reason(raw_updates), "reason", "recebido_em"
    )
    return (
        lookup(
            cleaned_df.withColumn("brand", folded("bandeira")), brand_lookup, ["cnpj"]
        )
        .groupBy(F.to_date("recebido_em").alias(DAY), "uf")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            )
        )
    )


def _update_seen_rows(draft: Draft, batch_df: DataFrame) -> DataFrame:
    """Merge a batch into the deduplicated rows stored for its receipt dates, and return all rows for those dates.

    A redelivered row keeps its receipt timestamp, so no other partitions need to be read. Unlike a streaming
    dropDuplicates, this deduplicates map-side before the shuffle.
    """
    deduplicated_df = (
        draft.read_parts_of(SEEN_ROWS, batch_df, _SEEN_PARTITION_EXPR)
        .unionByName(batch_df)
        .distinct()
    )
    return draft.replace_parts(SEEN_ROWS, deduplicated_df, _SEEN_PARTITION_EXPR)


def follow_station_updates(
    updates: DataFrame,
    stations: DataFrame,
    store: VersionedStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the daily counts in the store. Duplicate rows are counted once."""
    brand_lookup = materialize(registered_brands(stations))

    def update_counts(draft: Draft, batch_df: DataFrame) -> None:
        counts = materialize(
            daily_counts(_update_seen_rows(draft, batch_df), brand_lookup)
        )
        affected_days = counts.select(DAY).distinct()
        unchanged_df = lookup(
            draft.read(DAILY_COUNTS, like=counts),
            affected_days,
            [DAY],
            "anti",
            nulls_match=True,
        )
        draft.replace(DAILY_COUNTS, unchanged_df.unionByName(counts))

    return start_stream(updates, store, update_counts, trigger_interval)


def stream_station_updates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the station updates against the registry and return the counts per day and state."""
    store = VersionedStore.at(spark, output)
    stations = Registries(spark, folder)[schema.STATIONS]
    follow_station_updates(
        replay_as_stream(store, folder, STATION_UPDATES), stations, store
    ).awaitTermination()
    return store.current.read(DAILY_COUNTS)
