"""Maintain current tanks, monthly capacity and capacity alerts from a stream of snapshot rows.

Each job keeps the highest-ranked record per key, so results are independent of row order and
micro-batch boundaries. `options` are the `date_formats` and `verify_ids` of an Intake.
"""

from collections.abc import Callable, Collection, Mapping
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt import schema
from forecourt.functions.decimals import total
from forecourt.operators.best_row import upsert_by_key, latest_row_agg
from forecourt.operators.key_set import KeySet
from forecourt.operators.lookup import BROADCAST_ROWS, broadcast_if_small, lookup
from forecourt.plans import history
from forecourt.plans.cleaning import Extraction
from forecourt.plans.history import MONTH
from forecourt.plans.intake import configured_extractions
from forecourt.schema import TANK_KEY
from forecourt.sources.catalog import TANK_SNAPSHOTS
from forecourt.storage import files
from forecourt.storage.scratch import materialize
from forecourt.storage.versioned import Draft, VersionedStore, parts_of
from forecourt.streaming.runner import start_stream, replay_as_stream

CURRENT_TANKS = "current_tanks"
MONTHLY_RECORDS = "monthly_records"
MONTHLY_CAPACITY = "monthly_capacity"
ALERTS = "alerts"

# Raise an alert when capacity changes by more than this fraction of its previous value.
JUMP_THRESHOLD = Decimal("0.25")

# Alerts are partitioned by hash bucket of the tank key, and their underlying records by year and bucket.
BUCKETS = 8

# Above this many rows (incoming plus stored), use a bulk merge, which trades extra scans for far less shuffling.
BULK_ROWS = 1_000_000


def monthly_totals(facts: DataFrame) -> DataFrame:
    """Aggregate tank count and total capacity by month, state and segment."""
    capacity = total("tancagem_m3").cast("decimal(24, 2)").alias("capacity_m3")
    return facts.groupBy(MONTH, "uf", "segmento").agg(
        F.count("*").alias("tanks"), capacity
    )


def detect_capacity_jumps(facts: DataFrame) -> DataFrame:
    """Return the months in which a tank's relative capacity change exceeds JUMP_THRESHOLD.

    Each positive capacity is compared with the previous positive one; other values are ignored.
    """
    window = history.tank_history_window()
    lag_columns = {
        "previous_month": F.lag(MONTH).over(window),
        "previous_m3": F.lag("tancagem_m3").over(window),
    }
    return (
        facts.filter("tancagem_m3 > 0")
        .withColumns(lag_columns)
        .filter(f"abs(tancagem_m3 - previous_m3) > {JUMP_THRESHOLD} * previous_m3")
        .select(*TANK_KEY, MONTH, *lag_columns, "tancagem_m3")
    )


def _filter_jump_candidates(facts: DataFrame) -> DataFrame:
    """Keep all facts for tanks whose range of positive capacities allows a jump. May include false positives."""
    hashed_df = facts.withColumn("_tank", F.xxhash64(*TANK_KEY))
    min_max_aggs = F.min("tancagem_m3").alias("least"), F.max("tancagem_m3").alias(
        "most"
    )
    ranges = hashed_df.filter("tancagem_m3 > 0").groupBy("_tank").agg(*min_max_aggs)
    candidate_keys = KeySet(
        ranges.filter(f"most - least > {JUMP_THRESHOLD} * least").select("_tank")
    )
    return candidate_keys.candidates(hashed_df).drop("_tank")


def _latest_and_first_seen(records: DataFrame) -> DataFrame:
    aggs = latest_row_agg(schema.TANKS.columns, "data").alias("record"), F.min(
        "first_seen"
    ).alias("first_seen")
    return (
        records.groupBy(*schema.TANK_SORT_KEY)
        .agg(*aggs)
        .select("record.*", "first_seen")
    )


def _update_current_tanks(draft: Draft, raw: DataFrame, tanks: Extraction) -> None:
    incoming_df = tanks.valid(tanks.screen(raw), "first_seen")
    stored_df = draft.read(CURRENT_TANKS, like=incoming_df)
    draft.replace(
        CURRENT_TANKS,
        upsert_by_key(stored_df, incoming_df, TANK_KEY, _latest_and_first_seen),
    )


def _upsert_records(
    draft: Draft,
    snapshots: DataFrame,
    by: str,
    incoming_counts: Mapping[str, int],
    count_stored: Callable[[], int] | None = None,
) -> DataFrame:
    """Upsert snapshots into the affected partitions and return all records in those partitions.

    `incoming_counts` maps each affected partition to its incoming row count. Callers that can count the stored
    records in these partitions without scanning them can pass `count_stored`.
    """
    stored_df = draft.read(MONTHLY_RECORDS, incoming_counts, like=snapshots)
    max_stored_rows = BULK_ROWS - sum(incoming_counts.values())
    use_bulk = (
        max_stored_rows < 0 or (count_stored or stored_df.count)() > max_stored_rows
    )
    path = draft.new_folder(MONTHLY_RECORDS)
    stage_partitions = partial(draft.begin_parts, by=by, path=path)
    records = history.monthly_records(
        stored_df.unionByName(snapshots), use_bulk, stage_partitions
    )
    return draft.replace_parts(MONTHLY_RECORDS, records, by, bulk=use_bulk, path=path)


def _count_stored_records(draft: Draft, months: Collection[str]) -> int:
    """Count the stored records for `months` using the monthly totals, which count each record once."""
    stored_months = [month for month in months if month in draft.parts(MONTHLY_RECORDS)]
    if not stored_months:
        return 0
    return (
        draft.read(MONTHLY_CAPACITY)
        .filter(F.col(MONTH).cast("string").isin(stored_months))
        .agg(total("tanks"))
        .first()[0]
    )


def _upsert_months(draft: Draft, snapshots: DataFrame) -> DataFrame:
    """Upsert snapshots into the affected month partitions and return all records for those months."""
    # Finding the months takes a second, column-pruned scan, which is cheaper than materializing the cleaned batch.
    month_counts = parts_of(snapshots, MONTH)
    return _upsert_records(
        draft,
        snapshots,
        MONTH,
        month_counts,
        partial(_count_stored_records, draft, month_counts),
    )


def _update_monthly_capacity(draft: Draft, raw: DataFrame, tanks: Extraction) -> None:
    records = _upsert_months(draft, history.valid_snapshots(raw, tanks))
    totals = materialize(monthly_totals(history.to_monthly_facts(records)))
    unchanged_df = lookup(
        draft.read(MONTHLY_CAPACITY, like=totals),
        totals.select(MONTH).distinct(),
        [MONTH],
        "anti",
    )
    draft.replace(MONTHLY_CAPACITY, unchanged_df.unionByName(totals))


def _update_alerts(
    draft: Draft, raw: DataFrame, tanks: Extraction, buckets: int
) -> None:
    """Rewrite the partitions affected by a batch and recompute the alerts for its tanks.

    A large batch has too many tank keys to broadcast, so alerts are recomputed for all tanks in the affected buckets.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(TANK_KEY)}), {buckets})"
    partition_expr = f"year({MONTH}) || '-' || {bucket_expr}"
    snapshots = history.valid_snapshots(raw, tanks)
    incoming_counts = parts_of(snapshots, partition_expr)
    _upsert_records(draft, snapshots, partition_expr, incoming_counts)

    affected_buckets = {key.partition("-")[2] for key in incoming_counts}
    partitions = [
        key
        for key in draft.parts(MONTHLY_RECORDS)
        if key.partition("-")[2] in affected_buckets
    ]
    facts = history.to_monthly_facts(draft.read(MONTHLY_RECORDS, partitions))
    if sum(incoming_counts.values()) > BROADCAST_ROWS:
        alerts = detect_capacity_jumps(_filter_jump_candidates(facts))
    else:
        batch_keys = broadcast_if_small(
            materialize(snapshots.select(*TANK_KEY).distinct())
        )
        recomputed_df = detect_capacity_jumps(
            lookup(facts, batch_keys, TANK_KEY, "semi", nulls_match=True)
        )
        unchanged_df = lookup(
            draft.read(ALERTS, affected_buckets, like=recomputed_df),
            batch_keys,
            TANK_KEY,
            "anti",
            nulls_match=True,
        )
        alerts = unchanged_df.unionByName(recomputed_df)
    draft.replace_parts(ALERTS, alerts, bucket_expr, emptied=affected_buckets)


def _bind_tank_extraction(
    update: Callable[..., None], store: VersionedStore, **options
) -> Callable[..., None]:
    return partial(
        update, tanks=configured_extractions(store.spark, **options)[schema.TANKS]
    )


def stream_current_tanks(
    snapshots: DataFrame,
    store: VersionedStore,
    trigger_interval: str | None = None,
    **options,
) -> StreamingQuery:
    """Start a query that maintains each tank's latest record and first-seen date in the store.

    A snapshot contains nearly all tanks, so each batch rewrites the table; only the tanks in the batch are sorted.
    """
    return start_stream(
        snapshots,
        store,
        _bind_tank_extraction(_update_current_tanks, store, **options),
        trigger_interval,
    )


def follow_monthly_capacity(
    snapshots: DataFrame,
    store: VersionedStore,
    trigger_interval: str | None = None,
    **options,
) -> StreamingQuery:
    """Start a query that maintains capacity by month, state and segment. Each batch rewrites only affected months."""
    return start_stream(
        snapshots,
        store,
        _bind_tank_extraction(_update_monthly_capacity, store, **options),
        trigger_interval,
    )


def follow_capacity_alerts(
    snapshots: DataFrame,
    store: VersionedStore,
    trigger_interval: str | None = None,
    buckets: int = BUCKETS,
    **options,
) -> StreamingQuery:
    """Start a query that maintains the active alerts. Each batch raises or retracts alerts for its tanks.

    More `buckets` make small batches cheaper. The bucket count is fixed on a store's first run.
    """
    if not files.create_text_atomically(
        store.spark, store.root, "_buckets", str(buckets)
    ):
        buckets = int(files.read_text(store.spark, f"{store.root}/_buckets"))
    return start_stream(
        snapshots,
        store,
        _bind_tank_extraction(
            partial(_update_alerts, buckets=buckets), store, **options
        ),
        trigger_interval,
    )


def stream_latest_tanks(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Stream the snapshots and return the current state of every tank."""
    store = VersionedStore.at(spark, output)
    stream_current_tanks(
        replay_as_stream(store, folder, TANK_SNAPSHOTS), store, **options
    ).awaitTermination()
    return store.current.read(CURRENT_TANKS)


def stream_monthly_capacity(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Stream the snapshots and return the monthly capacity per state and segment, including corrections."""
    store = VersionedStore.at(spark, output)
    follow_monthly_capacity(
        replay_as_stream(store, folder, TANK_SNAPSHOTS), store, **options
    ).awaitTermination()
    return store.current.read(MONTHLY_CAPACITY)


def stream_capacity_alerts(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Stream the snapshots and return the capacity alerts that remain active after applying late-arriving rows."""
    store = VersionedStore.at(spark, output)
    follow_capacity_alerts(
        replay_as_stream(store, folder, TANK_SNAPSHOTS), store, **options
    ).awaitTermination()
    return store.current.read(ALERTS)
