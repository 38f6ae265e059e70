"""Exact substring deduplication using suffix arrays over content-defined shards.

A corpus-wide suffix array does not fit in memory, and arbitrary sharding misses cross-shard duplicates. Instead,
windows of ``min_bytes`` are partitioned by their *anchor* (minimizer), the smallest hash among their fixed-length
substrings. Identical windows have the same anchor and always land in the same shard, so the result is exact.

1. Split texts into overlapping *segments*: runs of windows with the same anchor. Only their positions are shuffled.
2. Drop segments whose anchor occurs once, as they cannot hold duplicates. Fetch identical segments once, with a weight.
3. Build a suffix array and LCP array per shard. Adjacent suffixes that share ``min_bytes`` start with the same window,
   which is a duplicate if their weights sum to at least two.
4. If an anchor has too many segments for one shard, process those segments recursively with longer anchors, up to the
   length of the window itself.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from incident_atlas.functions.sql import exprs
from incident_atlas.llm.batches import (
    concat_ranges,
    find_run_starts,
    splitmix64,
    slice_batches,
    rebatch_by_group,
)
from incident_atlas.llm.rows import ROW_KEY
from incident_atlas.llm.skew import salted_join
from incident_atlas.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from incident_atlas.llm.texts import TEXT_BYTES
from incident_atlas.sources.scratch import ScratchTables, materialize_to_parquet

# An anchor with more distinct segments than this is a hot key and is split further instead of going to one shard.
CROWDED = 1024
# Small enough for the hash arrays to stay in the CPU cache.
_WINDOW_BATCH_SIZE = 12_000
_BYTE_HASHES = splitmix64(np.arange(256, dtype=np.uint64))
_SPANS_SQL_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def remove_duplicate_substrings(docs_df: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove duplicate substrings and return ``doc_id, n_bytes, spans, kept_bytes`` for every row.

    A byte is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs elsewhere in any text.
    All occurrences are removed, including overlapping ones. ``spans`` holds the maximal removed ranges, end-exclusive.
    ``kept_bytes`` holds the remainder, as binary because a span may end inside a multi-byte character.

    Texts may be of any length, and matches never cross text boundaries. Null text is treated as empty. Repeated rows
    count as duplicates; IDs (null or not) and other columns do not affect matching. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts_df = docs_df.select("doc_id", "text").selectExpr(
        "doc_id", f"{ROW_KEY} AS key", f"{TEXT_BYTES} AS data"
    )
    with ScratchTables(docs_df.sparkSession) as scratch:
        long_texts_df = texts_df.filter(f"length(data) >= {min_bytes}").selectExpr(
            "key", "1L AS weight", "data"
        )
        spans_df = materialize_to_parquet(
            _find_duplicate_spans(
                long_texts_df, min_bytes, max(1, min_bytes * 3 // 4), scratch
            )
        )
    schema = f"{docs_df.select('doc_id').schema.toDDL()}, n_bytes BIGINT, spans {_SPANS_SQL_TYPE}, kept_bytes BINARY"
    return (
        texts_df.join(spans_df, "key", "left")
        .select("doc_id", "data", "spans")
        .mapInArrow(_remove_spans, schema)
    )


def _find_duplicate_spans(
    texts_df: DataFrame, window: int, choices: int, scratch: ScratchTables
) -> DataFrame:
    """Given ``(key, weight, data)`` rows, return ``(key, weight, spans)`` for texts that contain a duplicate window.

    A window's anchor is chosen from ``choices`` substrings. Rows with equal keys must be identical.
    """
    segments_df = scratch.store(
        texts_df.mapInArrow(
            partial(_generate_segments, window=window, choices=choices),
            "key BINARY, weight BIGINT, start INT, length INT, anchor BIGINT, digest BIGINT, recurs BOOLEAN",
        )
    )
    shared_anchors_df = scratch.store(
        segments_df.groupBy("anchor")
        .agg(*exprs("count(*) AS size", "bool_or(recurs OR weight > 1) AS recurs"))
        .filter("size > 1 OR recurs")
        .drop("recurs")
    )
    candidates_df = scratch.store(
        salted_join(segments_df, shared_anchors_df, "anchor", spread_by="key, start")
        .withColumn(
            "segment",
            F.expr("unhex(lpad(hex(anchor), 16, '0') || lpad(hex(digest), 16, '0'))"),
        )
        .select("segment", "anchor", "key", "weight", "start", "length")
    )
    scratch.release(segments_df, shared_anchors_df)

    distinct_df = scratch.store(
        candidates_df.groupBy("anchor", "segment").agg(
            *exprs("sum(weight) AS weight", "min((key, start, length)) AS place")
        )
    )
    hot_anchors_df = scratch.store(
        distinct_df.groupBy("anchor")
        .agg(F.expr("count(*) AS size"))
        .filter(f"size > {CROWDED}")
    )
    flagged_df = salted_join(
        distinct_df, hot_anchors_df, "anchor", spread_by="segment", how="left"
    )
    segment_bytes_df = _attach_segment_bytes(flagged_df, texts_df)
    if hot_anchors_df.isEmpty():
        spans_df = scratch.store(_search_shards(segment_bytes_df, window))
    else:
        segment_bytes_df = scratch.store(segment_bytes_df)
        hot_segments_df = segment_bytes_df.filter("crowded").select(
            "key", "weight", "data"
        )
        hot_spans_df = _find_duplicate_spans(
            hot_segments_df, window, max(1, choices // 12), scratch
        )
        spans_df = scratch.store(
            _search_shards(segment_bytes_df.filter("NOT crowded"), window).unionByName(
                hot_spans_df
            )
        )

    return (
        salted_join(
            candidates_df,
            spans_df.toDF("segment", "size", "spans"),
            "segment",
            spread_by="key, start",
        )
        .selectExpr("key", "weight", "start", "explode(spans) AS span")
        .groupBy("key", "weight")
        .agg(
            F.expr(
                "collect_set(struct(start + span.start AS start, start + span.end AS end)) AS spans"
            )
        )
    )


def _attach_segment_bytes(segments_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Extract each segment's bytes from the text at its ``place``, returning ``anchor, key, weight, crowded, data``."""
    slice_expr = "struct(anchor, segment, weight, size IS NOT NULL AS crowded, place.start, place.length)"
    slices_df = segments_df.groupBy("place.key").agg(
        F.expr(f"collect_list({slice_expr}) AS cuts")
    )
    deduped_df = texts_df.selectExpr(
        "key", "data", "row_number() OVER (PARTITION BY key ORDER BY key) AS n"
    ).filter("n = 1")
    return (
        deduped_df.join(slices_df, "key")
        .selectExpr("data", "inline(cuts)")
        .selectExpr(
            "anchor",
            "segment AS key",
            "weight",
            "crowded",
            "substring(data, start + 1, length) AS data",
        )
    )


def _search_shards(pieces: DataFrame, window: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, _ in rebatch_by_group(batches, "anchor"):
            spans = _find_shard_duplicate_spans(
                shard["data"].to_pylist(), shard["weight"].to_numpy(), window
            )
            result = shard.select(["key", "weight"]).append_column("spans", spans)
            yield from result.filter(
                pc.greater(pc.list_value_length(spans), 0)
            ).to_batches()

    shards_df = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return shards_df.mapInArrow(
        search_partition, f"key BINARY, weight BIGINT, spans {_SPANS_SQL_TYPE}"
    )


def _find_shard_duplicate_spans(
    pieces: list[bytes], weights: np.ndarray, window: int
) -> pa.ListArray:
    """Return the spans covered by duplicate windows for each segment in a shard."""
    data = b"".join(pieces)
    lengths = np.fromiter(map(len, pieces), np.int64)
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    is_new_window = (compute_permuted_lcp(data, suffix_array) < window).take(
        suffix_array
    )

    # Assign zero weight to suffixes whose window would cross into the next segment.
    region_lengths = np.column_stack(
        [lengths - window + 1, np.full_like(lengths, window - 1)]
    )
    region_weights = np.column_stack(
        [np.minimum(weights, 2), np.zeros_like(weights)]
    ).astype(np.int8)
    suffix_weights = np.repeat(region_weights.ravel(), region_lengths.ravel()).take(
        suffix_array
    )
    valid_ranks = np.flatnonzero(suffix_weights > 0)
    window_ids = np.cumsum(is_new_window, dtype=np.int32).take(valid_ranks)
    is_duplicate = np.bincount(window_ids, suffix_weights.take(valid_ranks)) > 1
    duplicate_starts = np.sort(
        suffix_array.take(valid_ranks.compress(is_duplicate.take(window_ids)))
    )

    segment_starts = np.cumsum(lengths) - lengths
    segment_ids = np.searchsorted(segment_starts, duplicate_starts, "right") - 1
    run_starts = find_run_starts(
        duplicate_starts - np.arange(len(duplicate_starts)), segment_ids
    )
    starts = duplicate_starts[run_starts] - segment_starts[segment_ids[run_starts]]
    ends = starts + np.diff(run_starts, append=len(duplicate_starts)) + window - 1
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(segment_ids[run_starts], np.arange(len(pieces) + 1)).astype(
            np.int32
        ),
        spans,
    )


def _generate_segments(
    batches: Iterator[pa.RecordBatch], window: int, choices: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data, sizes = (
            b"".join(batch["data"].to_pylist()),
            pc.binary_length(batch["data"]).to_numpy(),
        )
        text_ends = np.cumsum(sizes)
        # Two offsets per text: its first window, and the first window that would cross into the next text.
        boundaries = np.column_stack(
            [text_ends - sizes, text_ends - window + 1]
        ).ravel()
        offsets = range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE)
        runs = [
            _split_anchored_runs(data, offset, boundaries, window, choices)
            for offset in offsets
        ]
        starts, lengths, anchors, anchor_repeats = map(np.concatenate, zip(*runs))
        row_indices, crosses_boundary = np.divmod(
            np.searchsorted(boundaries, starts, "right") - 1, 2
        )
        digests = b"".join(
            xxh3_64_digest(data[pos : pos + n])
            for pos, n in zip(starts.tolist(), lengths.tolist())
        )
        columns = {
            "key": batch["key"].take(row_indices),
            "weight": batch["weight"].take(row_indices),
            "start": (starts - boundaries[2 * row_indices]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "anchor": anchors.view(np.int64),
            "digest": np.frombuffer(digests, np.int64),
            "recurs": anchor_repeats,
        }
        yield pa.record_batch(columns).filter(crosses_boundary == 0)


def _split_anchored_runs(
    data: bytes, offset: int, boundaries: np.ndarray, window: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Split a batch of windows into same-anchor runs of at most ``choices`` windows that do not cross ``boundaries``.

    Returns each run's start offset, its length in bytes, its anchor, and whether the anchor repeats nearby.
    """
    chunk = np.frombuffer(data, np.uint8)[
        offset : offset + _WINDOW_BATCH_SIZE + window - 1
    ]
    hashes = _rolling_reduce(
        _BYTE_HASHES.take(chunk), window - choices + 1, _combine_hashes
    )
    anchors = _rolling_reduce(hashes, choices, np.minimum)

    local_boundaries = (
        boundaries[slice(*np.searchsorted(boundaries, [offset, offset + len(anchors)]))]
        - offset
    )
    split_points = np.union1d(find_run_starts(anchors), local_boundaries)
    run_counts = (np.diff(split_points, append=len(anchors)) - 1) // choices + 1
    starts = np.repeat(split_points, run_counts) + concat_ranges(run_counts) * choices

    lookahead = 2 * choices - 1
    nearby_hashes = sliding_window_view(
        np.concatenate([hashes, np.zeros(lookahead, np.uint64)]), lookahead
    )[starts]
    anchor_repeats = (
        np.bincount(np.flatnonzero(nearby_hashes == anchors[starts, None]) // lookahead)
        > 1
    )
    return (
        offset + starts,
        np.diff(starts, append=len(anchors)) + window - 1,
        anchors[starts],
        anchor_repeats,
    )


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = combine(values[:-shift], values[shift:])
        current_width += shift
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left >> 29
    combined ^= left
    combined *= np.uint64(0x9E3779B97F4A7C15)
    combined += right
    return combined


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        merged_spans = [
            _merge_spans(spans or []) for spans in batch["spans"].to_pylist()
        ]
        deduped_texts = []
        for data, spans in zip(batch["data"].to_pylist(), merged_spans):
            bounds = [0, *(bound for span in spans for bound in span), len(data)]
            deduped_texts.append(
                b"".join(
                    data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["data"]).cast(pa.int64()),
                "spans": pa.array(merged_spans, _SPANS_ARROW_TYPE),
                "kept_bytes": pa.array(deduped_texts, pa.binary()),
            }
        )


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    merged = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
