"""Find 64-bit fingerprints within a small Hamming distance using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into a ring of ``m = d + 1`` segments. If two fingerprints differ in at most ``d`` bits, there is a start
segment from which every chain of ``k`` consecutive segments differs in at most ``k * d / m`` bits. That segment must
match exactly, and the next differs in at most one bit, so one of its halves matches too. Fingerprints are bucketed by
segment and half. A candidate pair is pruned as soon as its chain exceeds the bound; only the rest are compared in full.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, expr, inline

from sparkmart.llm.rows import group_start_mask, rebatch_by_key
from sparkmart.operators.components import find_spanning_edges
from sparkmart.operators.joins import skew_aware_join, union_all
from sparkmart.scratch import materialize_to_parquet

MAX_DISTANCE = 8

# The chain's start segment, the mask of bits shared by the bucket's members, and the values of those bits.
_BUCKET_KEY = ["start", "mask", "bits"]
_BATCH_ROWS = 4096

# The initial average bucket size is below the limit by this factor, so only real clusters need splitting.
_HEADROOM = 4


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = 512
) -> DataFrame:
    """Return (``left``, ``right``) edges spanning each near-duplicate component, without listing all pairs.

    ``fingerprints`` must be unique on ``fingerprint`` and is scanned several times. Buckets larger than ``max_bucket``
    are split on additional bits until they fit, which bounds the work per bucket without losing any edges.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or max_bucket < 2**max_distance:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, and max_bucket at least 2 to that power"
        )
    segments = np.array_split(np.arange(64), max_distance + 1)
    initial_buckets = (
        expr(f"struct({start} as start, {mask}L as mask)")
        for start, mask in _initial_masks(
            segments, buckets_wanted=_HEADROOM * fingerprints.count() / max_bucket
        )
    )
    members = fingerprints.select("fingerprint", inline(array(*initial_buckets)))

    @arrow_udf("array<bigint>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        return pa.array(
            [
                _refine_mask(mask, max_distance)
                for mask in encoded.dictionary.to_pylist()
            ]
        ).take(encoded.indices)

    small_buckets = []
    while True:
        members = members.withColumn("bits", expr("fingerprint & mask"))
        bucket_sizes = members.groupBy(*_BUCKET_KEY).count()
        oversized = materialize_to_parquet(
            bucket_sizes.filter(col("count") > max_bucket).drop("count"),
            "crowded-buckets",
        )
        if oversized.isEmpty():
            break
        small_buckets.append(
            skew_aware_join(members, oversized, _BUCKET_KEY, "left_anti")
        )
        members = skew_aware_join(members, oversized, _BUCKET_KEY, "left_semi")
        members = members.select(
            "fingerprint", "start", explode(refine_masks("mask")).alias("mask")
        )
        members = materialize_to_parquet(members.distinct(), "finer-buckets")
    buckets = (
        union_all([*small_buckets, members])
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions("bits", "mask", "start")
    )
    find_edges = partial(
        _find_bucket_edges, segments=[_mask(segment) for segment in segments]
    )
    return buckets.mapInArrow(find_edges, "left long, right long")


def _mask(bit_positions) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return int(
        np.uint64(sum(1 << int(bit) for bit in set(bit_positions))).view(np.int64)
    )


def _initial_masks(
    segments: list[np.ndarray], buckets_wanted: float
) -> list[tuple[int, int]]:
    """Return (start, mask) for each segment plus either half of the next, refined until there are enough buckets."""
    masks = [
        (start, _mask([*segment, *half]))
        for start, segment in enumerate(segments)
        for half in np.array_split(segments[(start + 1) % len(segments)], 2)
    ]
    while 2 ** min((mask % 2**64).bit_count() for _, mask in masks) < buckets_wanted:
        masks = [
            (start, refined)
            for start, mask in masks
            for refined in _refine_mask(mask, len(segments) - 1)
        ]
    return masks


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Extend the mask with each of ``max_distance + 1`` groups of unmasked bits. Near-duplicates must match on one."""
    unmasked_bits = [bit for bit in range(64) if not mask >> bit & 1]
    return [
        mask | _mask(unmasked_bits[group :: max_distance + 1])
        for group in range(max_distance + 1)
    ]


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], segments: list[int]
) -> Iterator[pa.RecordBatch]:
    n_segments = len(segments)
    max_distance = len(segments) - 1
    chain_masks = np.array(
        [
            list(accumulate(segments[start:] + segments[:start], int.__or__))
            for start in range(n_segments)
        ]
    )
    for batch in rebatch_by_key(batches, _BUCKET_KEY, _BATCH_ROWS):
        fingerprints = batch["fingerprint"].to_numpy()
        starts = batch["start"].to_numpy()
        bucket_ids = np.append(np.cumsum(group_start_mask(batch, _BUCKET_KEY)), 0)
        rows, offset, edges = np.arange(len(batch)), 1, []
        while len(rows := rows[bucket_ids[rows] == bucket_ids[rows + offset]]):
            candidates = rows
            diff_bits = fingerprints[rows] ^ fingerprints[rows + offset]
            for length in range(2, n_segments):
                within_bound = (
                    _popcount(diff_bits & chain_masks[starts[candidates], length - 1])
                    <= length * max_distance // n_segments
                )
                candidates = candidates[within_bound]
                diff_bits = diff_bits[within_bound]
            matches = candidates[_popcount(diff_bits) <= max_distance]
            edges.append([fingerprints[matches], fingerprints[matches + offset]])
            offset += 1
        if edges:
            yield pa.record_batch(
                list(find_spanning_edges(*np.concatenate(edges, axis=1))),
                ["left", "right"],
            )


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
