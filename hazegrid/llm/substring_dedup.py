"""Exact substring deduplication: use suffix arrays to remove passages that occur in an earlier document.

Comparing every pair of shards would take quadratic time, so text is partitioned by content. The *anchor* (minimizer)
of a byte window is the minimum hash of its shorter substrings: equal windows have equal anchors, and adjacent
windows usually share one. A *segment* is the text covered by consecutive windows with the same anchor.

1. Partition documents into blocks and find the anchors that occur in more than one document. Only windows with
   these shared anchors can be duplicates.
2. Shuffle segments with a shared anchor to that anchor's bucket, sending duplicate text once per block. Windows
   with a hot anchor are partitioned individually by their own hash, so that boilerplate does not skew a bucket.
3. Split each bucket into shards in document order. Find equal windows within a shard using its suffix array and
   longest common prefix (LCP) array, then merge it with the earlier shards by binary search.
4. Shuffle the positions of duplicate windows back to their blocks and remove them from the text.

Hashes are only used for routing; every removal is verified by byte comparison. Documents are shuffled once, and
records with the same source and destination are packed into one row of arrays.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from hazegrid.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    factorize,
    segment_sums,
    segment_positions,
    run_offsets,
    mix64,
    is_run_start,
    window_hashes,
)
from hazegrid.llm.suffix_array import MergedShards
from hazegrid.llm.texts import Texts, text_or_empty
from hazegrid.storage.scratch import materialize

_ANCHORS_SCHEMA = "bucket long, block long, tag array<int>, n_segments array<int>, is_shared array<boolean>"
_SHARED_ANCHORS_SCHEMA = (
    "block long, bucket long, tag array<int>, is_hot array<boolean>"
)
_SEGMENTS_SCHEMA = (
    "bucket long, block long, start array<long>, n_windows array<long>, owner array<long>, fate array<long>, "
    "text binary"
)
_STATUS_SCHEMA = (
    "block long, start array<long>, n_windows array<long>, fate array<long>"
)
_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)

# A segment's status ("fate") is one of these, or the offset of an equal segment in the same document to inherit from.
_REPEATED, _UNDECIDED = -1, -2
_MAX_SEGMENT_WINDOWS = 256
# Segments overlap, so a block shuffles about four times its size when all of its anchors are shared.
_BUCKETS_PER_BLOCK = 4
_HASH_CHUNK_SIZE = 32 * 1024
_MAX_OWNER_ID = 2**63 - 1
_ROW_BYTES = 64


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    whole_characters: bool = False,
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = 8 * 2**20,
    shard_bytes: int = 2**17,
    hot_segments: int = 20_000,
    max_tasks: int = 2**15,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Matches are evaluated on the original text and never cross documents. Returns the ``keep`` columns, ``n_bytes``,
    ``spans`` (the maximal removed ranges, as end-exclusive byte offsets) and ``kept`` (the remaining bytes). With
    ``whole_characters``, spans are expanded to character boundaries, so ``kept`` is valid UTF-8.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other; null ids sort last.
    The last four parameters control task sizing and never affect the result. A block holds whole documents of any
    length. Beyond ``max_tasks`` blocks, a task processes several sequentially, which caps the number of shuffle
    partitions. Other columns are ignored, and empty input produces an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    input_df = docs.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_OWNER_ID)).alias("owner"),
        text_or_empty().cast("binary").alias("text"),
        struct(*keep).alias("row"),
    )
    input_df, n_blocks = _assign_blocks(input_df, block_bytes)
    tasks = _DedupTasks(
        min_bytes,
        n_blocks * _BUCKETS_PER_BLOCK,
        shard_bytes,
        hot_segments,
        whole_characters,
    )
    n_tasks = min(n_blocks, max_tasks)

    def group_by_id(df: DataFrame, key: str):
        # Hash partitioning the ids would give some tasks five blocks and leave a third of the tasks empty.
        return (
            df.withColumn("group", col(key).cast("int"))
            .repartitionById(n_tasks, "group")
            .groupBy("group")
        )

    blocks = group_by_id(input_df, "block")
    anchors_df = blocks.applyInArrow(
        lambda block: tasks.count_anchors(block), _ANCHORS_SCHEMA
    )
    shared_df = group_by_id(anchors_df, "bucket").applyInArrow(
        lambda bucket: tasks.find_shared(bucket), _SHARED_ANCHORS_SCHEMA
    )
    segments_df = blocks.cogroup(group_by_id(shared_df, "block")).applyInArrow(
        lambda block, shared_anchors: tasks.send_segments(block, shared_anchors),
        _SEGMENTS_SCHEMA,
    )
    status_df = group_by_id(segments_df, "bucket").applyInArrow(
        lambda bucket: tasks.search(bucket), _STATUS_SCHEMA
    )
    deduplicated_df = blocks.cogroup(group_by_id(status_df, "block")).applyInArrow(
        lambda block, statuses: tasks.cut(block, statuses),
        StructType([input_df.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)]),
    )
    return deduplicated_df.select("row.*", "n_bytes", "spans", "kept")


def _assign_blocks(df: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return ``df`` with a ``block`` column that is stable across recomputation, and the number of blocks."""
    row_hash = xxhash64("owner", "text")
    row_size = octet_length("text") + _ROW_BYTES
    sizes_df = df.groupBy(row_hash).agg(
        F.count("*").alias("n"), F.sum(row_size).alias("size")
    )
    n_bytes, max_duplicate_bytes = sizes_df.agg(
        F.sum("size"), F.max(when(col("n") > 1, col("size")))
    ).first()
    if (max_duplicate_bytes or 0) > block_bytes:
        # Rows with the same id and text can only be distinguished by a materialized surrogate key.
        df = materialize(df.withColumn("block", monotonically_increasing_id()))
        row_hash = xxhash64("block")
    n_blocks = max(
        math.ceil((n_bytes or 0) / block_bytes),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.withColumn("block", pmod(row_hash, lit(n_blocks))), n_blocks


@dataclass(frozen=True)
class _DedupTasks:
    """Executor-side deduplication steps. Positions are byte offsets into a block sorted by ``_sort_block``."""

    width: int
    n_buckets: int
    shard_bytes: int
    hot_segments: int
    whole_characters: bool

    def count_anchors(self, block: pa.Table) -> pa.Table:
        """Count a block's segments per distinct anchor and flag anchors that occur in multiple documents."""
        texts = Texts.of(_sort_block(block)["text"])
        starts, _, addresses = self._segments(texts)
        order = np.argsort(addresses)
        addresses = addresses[order]
        rows = texts.row_at(starts)[order]
        group_offsets = run_offsets(addresses)
        group_starts = group_offsets[:-1]
        anchors = {
            "bucket": addresses[group_starts] >> 32,
            "block": np.full(len(group_starts), block["block"][0].as_py()),
            "tag": addresses[group_starts].astype(np.int32),
            "n_segments": np.diff(group_offsets).astype(np.int32),
            "is_shared": np.minimum.reduceat(rows, group_starts)
            < np.maximum.reduceat(rows, group_starts),
        }
        return _pack(pa.table(anchors), "bucket", "block")

    def find_shared(self, bucket: pa.Table) -> pa.Table:
        """Return each block's anchors that occur in more than one document, flagging hot keys."""
        anchors = _unpack(bucket, "tag")
        anchors = anchors.take(np.argsort(anchors["tag"].to_numpy()))
        group_offsets = run_offsets(anchors["tag"].to_numpy())
        n_blocks = np.diff(group_offsets)
        is_hot = (
            segment_sums(anchors["n_segments"].to_numpy(), group_offsets)
            > self.hot_segments
        )
        is_shared = np.repeat(n_blocks > 1, n_blocks) | anchors["is_shared"].to_numpy()
        flagged = anchors.select(["block", "bucket", "tag"]).append_column(
            "is_hot", [np.repeat(is_hot, n_blocks)]
        )
        return _pack(flagged.filter(is_shared).sort_by("block"), "block", "bucket")

    def send_segments(self, block: pa.Table, shared: pa.Table) -> pa.Table:
        """Pack the block's segments with a shared anchor by bucket. Only undecided segments include their text."""
        block = _sort_block(block)
        shared = _unpack(shared, "tag")
        texts = Texts.of(block["text"])
        owners = block["owner"].to_numpy()
        block_id = block["block"][0].as_py()
        starts, n_windows, addresses = self._segments(texts)
        shared_addresses = shared["bucket"].to_numpy() << 32 | shared[
            "tag"
        ].to_numpy().view(np.uint32)
        shared_idx = (
            pc.index_in(addresses, pa.array(shared_addresses)).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(shared_idx >= 0)

        segments = self._collapse(
            texts, owners, starts[matched], n_windows[matched], addresses[matched] >> 32
        )
        needs_split = shared["is_hot"].to_numpy()[shared_idx[matched]] & (
            segments["fate"].to_numpy() == _UNDECIDED
        )
        windows = self._single_windows(texts, owners, segments.filter(needs_split))
        return _pack_segments(
            pa.concat_tables([segments.filter(~needs_split), windows]), block_id
        )

    def search(self, bucket: pa.Table) -> pa.Table:
        """Resolve a bucket's segment statuses by finding runs of windows that also occur with a smaller owner id."""
        records = _unpack(bucket.drop_columns(["group", "bucket", "text"]), "start")
        undecided = records["fate"].to_numpy() == _UNDECIDED
        segments = records.filter(undecided)
        data = b"".join(
            map(zstandard.ZstdDecompressor().decompress, bucket["text"].to_pylist())
        )
        texts = Texts(
            np.frombuffer(data, np.uint8),
            lengths_to_offsets(segments["n_windows"].to_numpy() + self.width - 1),
        )
        segments = segments.append_column(
            "text", texts.to_arrow(pa.large_binary())
        ).sort_by("owner")

        owners = segments["owner"].to_numpy()
        is_duplicate = (
            owners
            > owners[_first_occurrence_indices(segments["text"].combine_chunks())]
        )
        duplicates = segments.filter(is_duplicate)
        statuses = [
            records.filter(~undecided).drop_columns("owner"),
            _build_repeated_segments(
                duplicates["block"], duplicates["start"], duplicates["n_windows"]
            ),
            *self._search_shards(segments.filter(~is_duplicate)),
        ]
        return _pack(pa.concat_tables(statuses).sort_by("block"), "block")

    def cut(self, block: pa.Table, statuses: pa.Table) -> pa.Table:
        """Remove the bytes covered by duplicate windows from the block's documents."""
        block = _sort_block(block)
        texts = Texts.of(block["text"])
        starts, ends = texts.runs(
            _repeated_window_mask(_unpack(statuses, "start"), len(texts.data))
        )
        ends += self.width - 1
        if self.whole_characters:
            starts, ends = _align_to_char_boundaries(texts, starts, ends)
        removal_mask = _interval_mask(starts, ends, len(texts.data))

        starts, ends = texts.runs(removal_mask)
        span_offsets = np.searchsorted(starts, texts.bounds)
        doc_starts = texts.bounds[texts.row_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        deduplicated = Texts(
            texts.data[~removal_mask],
            texts.bounds - lengths_to_offsets(ends - starts)[span_offsets],
        )
        return pa.table(
            {
                "row": block["row"],
                "n_bytes": np.diff(texts.bounds),
                "spans": to_list_array(spans, span_offsets),
                "kept": deduplicated.to_arrow(pa.large_binary()).cast(pa.binary()),
            }
        )

    def _address(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to a bucket (high 32 bits) and a tag (low 32 bits). Collisions only cause extra searches."""
        mixed = mix64(hashes)
        return (((mixed >> 32) % self.n_buckets) << 32 | (mixed & 0xFFFFFFFF)).view(
            np.int64
        )

    def _segments(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's start, window count and anchor address. Every window is in exactly one segment."""
        window_fits = texts.has_room(self.width)
        is_boundary = is_run_start(window_fits)
        is_boundary[texts.bounds[texts.bounds < len(is_boundary)]] = True
        anchors = [np.empty(0, np.uint64)]
        for offset in range(0, len(texts.data) - self.width + 1, _HASH_CHUNK_SIZE):
            chunk_anchors = _window_anchors(
                texts.data[offset : offset + _HASH_CHUNK_SIZE + self.width], self.width
            )
            chunk = slice(offset, offset + len(chunk_anchors))
            is_boundary[chunk][1:] |= chunk_anchors[1:] != chunk_anchors[:-1]
            anchors.append(
                chunk_anchors[
                    np.flatnonzero(
                        (is_boundary[chunk] & window_fits[chunk])[:_HASH_CHUNK_SIZE]
                    )
                ]
            )

        bounds = np.flatnonzero(is_boundary)
        starts = bounds[window_fits[bounds]]
        n_windows = np.diff(bounds, append=len(is_boundary))[window_fits[bounds]]
        # Cap the segment length, since periodic text can have the same anchor indefinitely.
        n_parts = -(-n_windows // _MAX_SEGMENT_WINDOWS)
        part_offsets = segment_positions(n_parts) * _MAX_SEGMENT_WINDOWS
        return (
            np.repeat(starts, n_parts) + part_offsets,
            np.minimum(
                np.repeat(n_windows, n_parts) - part_offsets, _MAX_SEGMENT_WINDOWS
            ),
            np.repeat(self._address(np.concatenate(anchors)), n_parts),
        )

    def _collapse(
        self,
        texts: Texts,
        owners: np.ndarray,
        starts: np.ndarray,
        n_windows: np.ndarray,
        buckets: np.ndarray,
    ) -> pa.Table:
        """Build segments from ascending ``starts``, leaving only the first occurrence of each text undecided."""
        data = texts.data.tobytes()
        ends = starts + n_windows + self.width - 1
        text = pa.array(
            (data[start:end] for start, end in zip(starts.tolist(), ends.tolist())),
            pa.large_binary(),
        )
        owner = owners[texts.row_at(starts)]
        first = _first_occurrence_indices(text)
        status = np.select(
            [starts == starts[first], owner > owner[first]],
            [_UNDECIDED, _REPEATED],
            starts[first],
        )
        return pa.table(
            {
                "bucket": buckets,
                "start": starts,
                "n_windows": n_windows,
                "owner": owner,
                "fate": status,
                "text": text,
            }
        )

    def _single_windows(
        self, texts: Texts, owners: np.ndarray, segments: pa.Table
    ) -> pa.Table:
        """Split ``segments`` into single-window segments, each bucketed by the hash of the full window."""
        n_windows = segments["n_windows"].to_numpy()
        segment_texts = Texts.of(segments["text"])
        starts = np.repeat(segments["start"].to_numpy(), n_windows) + segment_positions(
            n_windows
        )
        hashes = window_hashes(segment_texts.data, self.width)[
            np.flatnonzero(segment_texts.has_room(self.width))
        ]
        return self._collapse(
            texts, owners, starts, np.ones_like(starts), self._address(hashes) >> 32
        )

    def _search_shards(self, segments: pa.Table) -> list[pa.Table]:
        blocks, offsets, owners = (
            segments[name].to_numpy() for name in ("block", "start", "owner")
        )
        merged, duplicates = MergedShards(self.width), []
        for rows, shard in Texts.of(segments["text"]).chunks(self.shard_bytes):
            starts, ends = shard.runs(merged.add(shard, owners[rows]))
            row = shard.row_at(starts)
            duplicates.append(
                _build_repeated_segments(
                    blocks[rows][row],
                    offsets[rows][row] + starts - shard.bounds[row],
                    ends - starts,
                )
            )
        return duplicates


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that its byte offsets are the same in every pass, regardless of shuffle order."""
    return block.sort_by([("owner", "ascending"), ("text", "ascending")])


def _window_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimum hash over substrings of two fifths of the window width."""
    anchor_bytes = max(2 * width // 5, 1)
    min_hashes = window_hashes(data, anchor_bytes)
    n_covered = 1
    n_substrings = width - anchor_bytes + 1
    while n_covered < n_substrings:
        step = min(n_covered, n_substrings - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step
    return min_hashes


def _first_occurrence_indices(values: pa.Array) -> np.ndarray:
    """Return the index of each value's first occurrence."""
    codes = factorize(values)
    return np.flatnonzero(is_run_start(np.maximum.accumulate(codes)))[codes]


def _build_repeated_segments(blocks, starts, n_windows) -> pa.Table:
    return pa.table(
        {
            "block": blocks,
            "start": starts,
            "n_windows": n_windows,
            "fate": np.full(len(starts), _REPEATED),
        }
    )


def _interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the intervals. Both ``starts`` and ``ends`` must be ascending."""
    ends = np.minimum(ends, np.append(starts[1:], size))
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _repeated_window_mask(statuses: pa.Table, size: int) -> np.ndarray:
    """Return a mask of the block positions where a duplicate window starts."""
    statuses = statuses.sort_by("start")
    starts, n_windows, status = (
        statuses[name].to_numpy() for name in ("start", "n_windows", "fate")
    )
    is_duplicate = status == _REPEATED
    mask = _interval_mask(
        starts[is_duplicate], (starts + n_windows)[is_duplicate], size
    )
    for start, count, source_start in np.column_stack([starts, n_windows, status])[
        ~is_duplicate
    ].tolist():
        mask[start : start + count] = mask[source_start : source_start + count]
    return mask


def _align_to_char_boundaries(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_continuation = np.append((texts.data & 0xC0) == 0x80, False)
    is_continuation[texts.bounds] = False
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return starts, ends


def _pack(records: pa.Table, *key_cols: str) -> pa.Table:
    """Pack records into one row of lists per run of the first key column. The other keys must be constant."""
    bounds = run_offsets(records[key_cols[0]].to_numpy())
    values = records.drop_columns(key_cols)
    return pa.table(
        {name: records[name].take(bounds[:-1]) for name in key_cols}
        | {
            name: to_list_array(values[name].combine_chunks(), bounds)
            for name in values.column_names
        }
    )


def _unpack(packed: pa.Table, list_col: str) -> pa.Table:
    """Explode the output of ``_pack`` back into records. ``list_col`` can be any of its list columns."""
    row = np.repeat(
        np.arange(len(packed)), pc.list_value_length(packed[list_col]).to_numpy()
    )
    columns = [
        pc.list_flatten(column) if pa.types.is_list(column.type) else column.take(row)
        for column in packed
    ]
    return pa.table(columns, packed.column_names)


def _pack_segments(segments: pa.Table, block_id: int) -> pa.Table:
    """Pack segments by bucket, compressing their text. Decided segments omit it and use the block id as bucket."""
    undecided = segments["fate"].to_numpy() == _UNDECIDED
    buckets = np.where(undecided, segments["bucket"].to_numpy(), block_id)
    order = np.argsort(buckets)
    buckets = buckets[order]
    undecided = undecided[order]

    texts = Texts.of(segments["text"].take(order[undecided]))
    bounds = texts.bounds[lengths_to_offsets(undecided)[run_offsets(buckets)]].tolist()
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed = pa.array(
        [compress(texts.data[start:end]) for start, end in zip(bounds, bounds[1:])],
        pa.binary(),
    )

    records = segments.drop_columns(["bucket", "text"]).take(order)
    records = records.append_column("bucket", [buckets]).append_column(
        "block", [np.full(len(records), block_id)]
    )
    return _pack(records, "bucket", "block").append_column("text", compressed)
