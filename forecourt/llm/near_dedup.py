"""Detect near-duplicate documents with LSH banding of BagMinHash signatures and exact similarity verification.

1. Texts with the same bag of shingles are collapsed into one node, so exact duplicates add no further work.
2. Nodes that share a band form a bucket. Buckets with the same smallest member (the hub) form a
   neighbourhood, so each text is shuffled once per hub instead of once per band or per pair.
3. Each neighbourhood is split into blocks of bounded size, and each block is verified exactly and independently.
   This takes linear time and is enough to merge a large group of near duplicates into one connected component.
4. In neighbourhoods with multiple blocks, cross-block pairs are verified in tiles. Only pairs that cannot
   change the result are pruned: those within the largest component, and those involving a text with too many
   unique shingles to reach the threshold.

Texts are joined on a 64-bit `text_key`, but edges connect the 128-bit digests of verified bags, so a key
collision can only add a candidate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.bag_minhash import (
    bag_digest,
    compute_band_keys,
    count_shingles,
    compute_signatures,
    find_similar_pairs,
    hash_shingles,
)
from forecourt.llm.tiles import TILE_KEY, union_components, assign_tiles
from forecourt.llm.words import chunks, sanitize_utf8
from forecourt.operators.components import with_component
from forecourt.operators.key_set import KeySet
from forecourt.operators.lookup import broadcast_if_small, lookup, with_group_aggregates
from forecourt.storage.scratch import materialize

# Added to each text's shingle count when sizing blocks, to bound the number of short texts per block.
TEXT_OVERHEAD = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: bags of `width`-word shingles match if their weighted Jaccard is at least `threshold`.

    Text is lowercased and split on whitespace. A pair with similarity s is missed with probability
    (1 - s^band_rows)^bands: by default 3e-6 at 0.8 and 4e-13 at 0.9. `block_shingles` bounds per-task
    memory without affecting recall.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 32
    band_rows: int = 5
    block_shingles: int = 500_000
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.bands, self.band_rows, self.block_shingles) < 1
        ):
            raise ValueError(
                f"The threshold must lie in (0, 1] and all sizes must be positive: {self}"
            )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        offset = 0
        for texts in chunks(batch["text"]):
            yield batch.slice(offset, len(texts)).drop_columns("text"), hash_shingles(
                texts, width
            )
            offset += len(texts)


def _sketch_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, shingles in _shingle_batches(batches, similarity.width):
        signatures = compute_signatures(
            count_shingles(shingles),
            similarity.bands * similarity.band_rows,
            similarity.seed,
        )
        batch = batch.append_column("bag", pa.array(map(bag_digest, shingles)))
        batch = batch.append_column(
            "weight",
            pa.array([len(bag) + TEXT_OVERHEAD for bag in shingles], pa.int32()),
        )
        yield batch.append_column(
            "buckets", pa.array(list(compute_band_keys(signatures, similarity.bands)))
        )


def _compute_shingle_frequencies(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, shingles in _shingle_batches(batches, width):
        bags = count_shingles(shingles)
        frequencies = bags.weight / np.bincount(bags.owner, bags.weight)[bags.owner]
        columns = [
            batch["text_key"].take(bags.owner),
            bags.shingle.view(np.int64),
            frequencies,
        ]
        yield pa.record_batch(columns, ["text_key", "shingle", "share"])


def _find_duplicate_edges(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges spanning the near duplicates in each tile. All columns except `text_key` form the tile key."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        bags = {
            bag_digest(bag): bag
            for _, shingles in _shingle_batches(tile.to_batches(), similarity.width)
            for bag in shingles
        }
        digests = sorted(bags)
        indices = np.arange(len(digests))
        roots = union_components(
            indices.copy(),
            *find_similar_pairs(
                [bags[digest] for digest in digests], similarity.threshold
            ),
        )
        return pa.table({"a": pa.array(digests).take(roots), "b": digests}).filter(
            roots != indices
        )

    texts_by_tile = lookup(tiles, texts.hint("merge"), ["text_key"], "inner").groupBy(
        *tiles.drop("text_key").columns
    )
    return materialize(texts_by_tile.applyInArrow(verify_tile, "a binary, b binary"))


def _build_neighbourhoods(nodes: DataFrame, block_shingles: int) -> DataFrame:
    """Return one row per `hub` and member `text_key`, with the number of `blocks` the neighbourhood needs."""
    banded = nodes.select("text_key", "weight", F.explode("buckets").alias("bucket"))
    aggregates = F.min("text_key").alias("hub"), F.count("*").alias("size")
    shared_buckets = with_group_aggregates(
        banded, ["bucket"], *aggregates, spread_by=["text_key"], having="size > 1"
    )
    members = materialize(shared_buckets.select("hub", "text_key", "weight").distinct())
    block_count = F.ceil(F.sum("weight") / block_shingles).alias("blocks")
    return materialize(
        with_group_aggregates(members, ["hub"], block_count, spread_by=["text_key"])
    )


def _find_isolated_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the keys of texts that cannot reach the threshold because too many shingles occur in no other text."""
    frequencies = texts.mapInArrow(
        partial(_compute_shingle_frequencies, similarity.width),
        "text_key long, shingle long, share double",
    )
    shingle_stats = frequencies.groupBy("shingle").agg(
        F.count("*"), F.min("text_key"), F.min("share")
    )
    unique_shingles = shingle_stats.toDF(
        "shingle", "holders", "text_key", "share"
    ).filter("holders = 1")
    unique_fractions = unique_shingles.groupBy("text_key").agg(
        F.sum("share").alias("share")
    )
    return unique_fractions.filter(
        F.col("share") > 1 - similarity.threshold + 1e-9
    ).select("text_key")


def _find_cross_block_edges(
    multi_block_members: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    texts = materialize(KeySet(multi_block_members.select("text_key")).matching(texts))
    candidates = lookup(
        multi_block_members,
        _find_isolated_texts(texts, similarity),
        ["text_key"],
        "anti",
    )
    candidates = materialize(
        lookup(candidates, nodes.select("text_key", "component"), ["text_key"], "inner")
    )
    component_sizes = candidates.groupBy("hub", "component").count()
    largest_components = component_sizes.groupBy("hub").agg(
        F.expr("max(struct(count, component)).component AS largest")
    )
    flagged_candidates = lookup(
        candidates, broadcast_if_small(materialize(largest_components)), ["hub"]
    )
    flagged_candidates = flagged_candidates.selectExpr(
        "hub", "text_key", "weight", "component != largest AS host"
    )
    tiles = assign_tiles(
        flagged_candidates,
        ["hub"],
        "text_key",
        similarity.block_shingles // 2 + 1,
        "weight",
    )
    return _find_duplicate_edges(
        tiles.select("hub", *TILE_KEY, "text_key"), texts, similarity
    )


def _compute_dedup_decisions(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `doc_id`, `text_key`, `class_id`, `class_size` and `kept` for each input row."""
    keyed = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        sanitize_utf8("text").alias("text"),
    )
    schema = (
        keyed.drop("text").schema.toDDL()
        + ", bag binary, weight int, buckets array<long>"
    )
    sketches = materialize(
        keyed.mapInArrow(partial(_sketch_batches, similarity), schema)
    )
    representative = F.min_by(
        F.struct("text_key", "weight", "buckets"), "text_key"
    ).alias("example")
    nodes = materialize(
        sketches.groupBy("bag").agg(representative).select("bag", "example.*")
    )

    members = _build_neighbourhoods(nodes, similarity.block_shingles)
    candidate_keys = KeySet(members.select("text_key"))
    texts = materialize(candidate_keys.matching(keyed.drop("doc_id")).distinct())
    # Replicate the hub to every block of its neighbourhood so that its near duplicates connect across blocks.
    block_expr = "explode(IF(text_key = hub, sequence(0, blocks - 1), array(pmod(xxhash64(hub, text_key), blocks))))"
    edges = _find_duplicate_edges(
        members.selectExpr("hub", f"{block_expr} AS block", "text_key"),
        texts,
        similarity,
    )
    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.count():
        nodes = materialize(
            with_component(
                candidate_keys.matching(nodes.select("bag", "text_key")), "bag", edges
            )
        )
        component_edges = nodes.selectExpr("component AS a", "bag AS b")
        edges = component_edges.union(
            _find_cross_block_edges(multi_block_members, nodes, texts, similarity)
        )

    clustered = with_component(
        sketches.select("doc_id", "text_key", "bag"), "bag", edges
    )
    clustered = materialize(
        clustered.selectExpr(
            "component", "struct(doc_id IS NULL AS unnamed, doc_id, text_key) AS rank"
        )
    )
    aggregates = F.min("rank").alias("best"), F.count("*").alias("class_size")
    return with_group_aggregates(
        clustered, ["component"], *aggregates, spread_by=["rank"]
    ).selectExpr(
        "rank.doc_id",
        "rank.text_key",
        "best.doc_id AS class_id",
        "class_size",
        "rank <=> best AS kept",
    )


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `class_id`, `class_size` and `kept` for each input row.

    A cluster is a connected component of near-duplicate pairs. Its `class_id` is its smallest `doc_id`, whose row
    is kept; null ids sort last, and a hash of the text breaks ties. Reads only `doc_id` and `text`. Null, empty
    and blank texts form one cluster. A text shorter than one shingle matches only texts with the same words.
    Duplicate rows each count towards `class_size` and get the same result. Empty input produces empty output.
    """
    return _compute_dedup_decisions(documents, similarity).drop("text_key")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by `cluster_near_duplicates`.

    If several rows share the retained id and text, a hash of the full row breaks the tie.
    """
    key_columns = ["doc_id", "text_key"]
    decisions = (
        _compute_dedup_decisions(documents, similarity)
        .filter("class_size > 1")
        .groupBy(*key_columns, "kept")
        .count()
    )
    duplicate_keys = materialize(
        decisions.filter("NOT kept OR count > 1").drop("count")
    )
    rows = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.struct("*").alias("whole")
    )
    deduplicated = KeySet(duplicate_keys.select(*key_columns)).others(rows)
    if duplicate_keys.filter("kept").count():
        tied_rows = KeySet(duplicate_keys.filter("kept").select(*key_columns)).matching(
            rows
        )
        deduplicated = deduplicated.union(
            tied_rows.groupBy(*key_columns).agg(
                F.min_by("whole", F.xxhash64(F.to_json("whole")))
            )
        )
    return deduplicated.select("whole.*")
