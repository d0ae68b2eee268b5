"""Exact substring deduplication across documents, using a sharded suffix array.

A *window* is the `length`-byte substring at a given position. Its *anchor* is its minimizer: the substring of about
half that length with the smallest hash, so equal windows have the same anchor at the same offset. Adjacent windows
usually share an anchor and are shuffled together as one text *segment*. An anchor that occurs only once in the corpus
proves its windows unique; the remaining segments are sharded by anchor, and each shard sorts their suffixes.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from sensorlake.llm import arrays
from sensorlake.llm.blocks import (
    CorpusBlocks,
    RecordCodec,
    map_shards,
    assign_shards,
    unpack_key_totals,
)
from sensorlake.llm.corpus import select_texts, workspace
from sensorlake.llm.suffix_sort import sort_suffixes
from sensorlake.llm.tasks import chunk_ranges
from sensorlake.sources.scratch import materialize

_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start long, end long>>, kept binary"
_WINDOWS_PER_BATCH = 1 << 16

# Windows are identified by their address (byte offset) in the block's text. Repeats are always removed;
# backreferences are removed only if their source is.
_REPEAT_CODEC = RecordCodec("repeat", {"address": np.uint32, "windows": np.uint32})
_BACKREFERENCE_CODEC = RecordCodec(
    "echo", {"address": np.uint32, "windows": np.uint32, "source": np.uint32}
)


def remove_repeated_passages(
    documents: DataFrame,
    length: int = 50,
    crowd: int = 2048,
    block_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Return doc_id, n_bytes, n_removed, the removed `spans` and the `kept` bytes for each (doc_id, text) row.

    A UTF-8 byte is removed if it lies in a `length`-byte window that also occurs in a document with a smaller id.
    Spans are maximal and end-exclusive. They may split a multi-byte character, which is why `kept` is binary.

    To limit skew, a hot anchor (one with more than `crowd` occurrences) is never collected in a single shard. Each
    block first sorts and deduplicates such windows locally, then shards each first occurrence by the hash of the
    whole window. `crowd` and `block_bytes` bound task memory and do not affect the result.

    Null texts are treated as empty, and texts shorter than `length` are unchanged. Rows with the same id are not
    deduplicated against each other. Rows with a null id are unchanged and cause no removals elsewhere.
    """
    if not 2 <= length <= 500:
        raise ValueError("length must be from 2 to 500 bytes")
    blocks = CorpusBlocks(select_texts(documents), block_bytes)
    with workspace(documents.sparkSession, "anchors"):
        anchor_counts = materialize(
            blocks.count_keys(_compute_anchor_keys, length=length)
        )
    segments = blocks.answer(
        anchor_counts, _emit_segments, length=length, crowd=crowd, shards=blocks.count
    )
    return blocks.answer(
        map_shards(segments, _find_repeats, length=length),
        _remove_repeated_spans,
        _SCHEMA,
        length=length,
    )


def _anchor_size(length: int) -> int:
    return max(1, (length - 2) // 2)


def _segment_size(length: int) -> int:
    return 2 * length - _anchor_size(length)


def _build_segment_codec(length: int) -> RecordCodec:
    location_fields = {
        "doc_id": np.int64,
        "address": np.uint32,
        "windows": np.uint8,
        "offset": np.uint8,
    }
    return RecordCodec(
        "piece",
        {"key": np.uint32, **location_fields, "text": f"V{_segment_size(length)}"},
    )


def _pad_text(rows: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    data, doc_offsets = arrays.get_binary_buffers(rows["text"])
    return (
        np.concatenate([data, np.zeros(_segment_size(length) + 8, np.uint8)]),
        doc_offsets,
    )


def _hashes(
    text: np.ndarray,
    positions: np.ndarray | slice,
    size: int,
    mix: Callable = arrays.scramble,
) -> np.ndarray:
    """Compute a 64-bit hash of the `size` bytes at each position."""
    uint64_view = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    result = 0
    for offset, multiplier in zip(
        range(0, size, 8), arrays.generate_hash_multipliers(size)
    ):
        # Shifting the multiplier makes any bytes past `size` overflow out of the product.
        result = mix(
            result
            + uint64_view[offset:][positions]
            * (multiplier << 8 * max(0, offset + 8 - size))
        )
    return result


def _find_anchors(rows: pa.RecordBatch, length: int) -> dict[str, np.ndarray]:
    """Return a block's segment metadata, including each anchor's key and its offset in the segment's first window."""
    text, doc_offsets = _pad_text(rows, length)
    num_candidates = length - _anchor_size(length) + 1
    has_id = rows["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    counts = np.maximum(np.diff(doc_offsets) - length + 1, 0) * has_id
    is_window = np.repeat(
        np.tile([True, False], len(counts)),
        np.stack([counts, np.diff(doc_offsets) - counts], 1).ravel(),
    )
    position_mask = np.uint64(2 * _WINDOWS_PER_BATCH - 1)
    results = []
    for batch_start in range(0, len(is_window) + 1, _WINDOWS_PER_BATCH):
        valid = is_window[batch_start : batch_start + _WINDOWS_PER_BATCH]
        hashes = _hashes(
            text,
            slice(batch_start, batch_start + len(valid) + num_candidates - 1),
            _anchor_size(length),
            np.asarray,
        )
        # Pack the position into the low bits so a sliding minimum yields the leftmost smallest hash and its position.
        minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, num_candidates - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        runs = arrays.find_run_offsets(minimizers, valid)
        starts = runs[:-1][valid[runs[:-1]]]
        sizes = np.diff(runs)[valid[runs[:-1]]]
        anchors = (minimizers[starts] & position_mask).astype(np.int64)
        results.append(
            (
                _hashes(text, batch_start + anchors, _anchor_size(length)),
                batch_start + starts,
                sizes,
                anchors - starts,
            )
        )
    segments = dict(
        zip(("key", "address", "windows", "offset"), map(np.concatenate, zip(*results)))
    )
    segments_per_doc = np.diff(np.searchsorted(segments["address"], doc_offsets))
    return segments | {
        "doc_id": np.repeat(rows["doc_id"].fill_null(0).to_numpy(), segments_per_doc)
    }


def _compute_anchor_keys(rows: pa.RecordBatch, length: int) -> np.ndarray:
    return _find_anchors(rows, length)["key"]


def _take(records: dict[str, np.ndarray], indexer: np.ndarray) -> dict[str, np.ndarray]:
    return {name: values[indexer] for name, values in records.items()}


def _concat_records(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _run_length_encode(
    address: np.ndarray, **columns: np.ndarray
) -> dict[str, np.ndarray]:
    """Collapse each run of consecutive addresses with constant `columns` values into one record."""
    run_offsets = arrays.find_run_offsets(
        address - np.arange(len(address)), *columns.values()
    )
    return _take({"address": address, **columns}, run_offsets[:-1]) | {
        "windows": np.diff(run_offsets)
    }


def _find_first_occurrences(
    segments: dict[str, np.ndarray], length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each window's segment index, address, doc_id and first-occurrence index, in batches of anchors."""
    key_order = np.lexsort((segments["doc_id"], segments["key"]))
    key_offsets = arrays.find_run_offsets(segments["key"][key_order])
    sizes = segments["windows"][key_order].astype(np.int64)
    for low, high in chunk_ranges(
        arrays.reduce_segments(np.add, sizes, key_offsets), _WINDOWS_PER_BATCH
    ):
        selected = key_order[key_offsets[low] : key_offsets[high]]
        counts = sizes[key_offsets[low] : key_offsets[high]]
        local_idx = arrays.parent_indices(counts)
        shift = arrays.concat_ranges(0, counts)
        segment_idx = selected[local_idx]
        bucket = (
            arrays.parent_indices(np.diff(key_offsets[low : high + 1]))[local_idx]
            * length
            + segments["offset"][segment_idx]
            - shift
        )
        bucket_order = np.argsort(bucket, kind="stable")
        starts = (local_idx * _segment_size(length) + shift)[bucket_order]
        bucket_sizes = np.diff(arrays.find_run_offsets(bucket[bucket_order]))
        order, run_offsets = sort_suffixes(
            segments["text"][selected].view(np.uint8), starts, bucket_sizes, length
        )
        first_idx = np.empty_like(order)
        first_idx[bucket_order[order]] = np.repeat(
            bucket_order[order[run_offsets[:-1]]], np.diff(run_offsets)
        )
        yield segment_idx, segments["address"][segment_idx] + shift, segments["doc_id"][
            segment_idx
        ], first_idx


def _find_shared_segments(
    rows: pa.RecordBatch, parcels: pa.Table, length: int
) -> dict[str, np.ndarray]:
    """Return the block's segments whose anchor also occurs in another document, with its corpus-wide `total`."""
    segments = _find_anchors(rows, length)
    totals = unpack_key_totals(parcels)
    _, anchor_idx = arrays.distinct(segments["key"])
    anchor_doc_ids = np.zeros(len(totals), np.int64)
    anchor_doc_ids[anchor_idx] = segments["doc_id"]
    is_shared = totals > np.bincount(
        anchor_idx, segments["doc_id"] == anchor_doc_ids[anchor_idx], len(totals)
    )
    return _take(segments | {"total": totals[anchor_idx]}, is_shared[anchor_idx])


def _emit_segments(
    block: int,
    rows: pa.RecordBatch,
    parcels: pa.Table,
    length: int,
    crowd: int,
    shards: int,
) -> pa.Table:
    """Deduplicate segments and hot-anchor windows within a block, sharding only their first occurrences."""
    text, _ = _pad_text(rows, length)
    codec = _build_segment_codec(length)

    def with_text(segments: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        segment_bytes = sliding_window_view(text, _segment_size(length))[
            segments["address"]
        ]
        segment_bytes *= (
            np.arange(_segment_size(length))
            < (segments["windows"] + length - 1)[:, None]
        )
        return segments | {"text": segment_bytes.view(codec.fields["text"]).ravel()}

    segments = with_text(_find_shared_segments(rows, parcels, length))
    text_ids = (
        arrays.to_binary_array(segments["text"], np.arange(len(segments["text"]) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    originals = _take(segments, np.unique(text_ids, return_index=True)[1][text_ids])
    distance = segments["address"] - originals["address"]
    is_later = segments["doc_id"] > originals["doc_id"]
    is_duplicate = (distance > 0) & (segments["windows"] == originals["windows"])
    locations = {
        "address": segments["address"],
        "windows": segments["windows"],
        "distance": distance,
        "is_later": is_later,
    }
    duplicates = [_take(locations, is_duplicate)]

    is_hot = segments.pop("total") > crowd
    emitted = [_take(segments, ~is_duplicate & ~is_hot)]
    for _, address, doc_id, first_idx in _find_first_occurrences(
        _take(segments, ~is_duplicate & is_hot), length
    ):
        distance = address - address[first_idx]
        is_later = doc_id > doc_id[first_idx]
        is_first = distance == 0
        starts = address[distance == 0]
        single_windows = {
            "address": starts,
            "windows": np.ones_like(starts),
            "offset": np.zeros_like(starts),
            "doc_id": doc_id[is_first],
        }
        emitted.append(
            with_text(single_windows | {"key": _hashes(text, starts, length)})
        )
        duplicates.append(
            _run_length_encode(
                address[~is_first],
                distance=distance[~is_first],
                is_later=is_later[~is_first],
            )
        )

    emitted = _concat_records(emitted)
    duplicates = _concat_records(duplicates)
    repeats = _take(duplicates, duplicates["is_later"])
    backrefs = _take(duplicates, ~duplicates["is_later"])
    sources = backrefs["address"] - backrefs["distance"]
    return pa.concat_tables(
        [
            codec.pack(block, assign_shards(emitted["key"], shards), **emitted),
            _REPEAT_CODEC.pack(
                block, np.full(len(repeats["address"]), block), **repeats
            ),
            _BACKREFERENCE_CODEC.pack(
                block, np.full(len(sources), block), source=sources, **backrefs
            ),
        ]
    )


def _find_repeats(shard: int, parcels: pa.Table, length: int) -> pa.Table:
    """Find a shard's repeated windows. Records already resolved by the block with the same id pass through."""
    segments = _build_segment_codec(length).unpack(parcels)
    empty = np.zeros(0, np.int64)
    results = [_run_length_encode(empty, block=empty)]
    for segment_idx, address, doc_id, first_idx in _find_first_occurrences(
        segments, length
    ):
        is_later = doc_id > doc_id[first_idx]
        results.append(
            _run_length_encode(
                address[is_later], block=segments["origin"][segment_idx[is_later]]
            )
        )
    repeats = _concat_records(results)
    packed = _REPEAT_CODEC.pack(shard, repeats["block"], **repeats)
    return pa.concat_tables(
        [
            packed,
            parcels.filter(pc.not_equal(parcels["kind"], "piece")).cast(packed.schema),
        ]
    )


def _remove_repeated_spans(
    block: int, rows: pa.RecordBatch, parcels: pa.Table, length: int
) -> pa.Table:
    data, doc_offsets = arrays.get_binary_buffers(rows["text"])
    repeats = _REPEAT_CODEC.unpack(parcels)
    backrefs = _BACKREFERENCE_CODEC.unpack(parcels)
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[arrays.concat_ranges(repeats["address"], repeats["windows"])] = True
    targets, sources = (
        arrays.concat_ranges(backrefs[name], backrefs["windows"])
        for name in ("address", "source")
    )
    # Two passes are needed: a segment may reference one whose hot-anchor windows are themselves backreferences.
    for _ in range(2):
        is_repeat[targets] = is_repeat[sources]

    edges = np.flatnonzero(np.diff(is_repeat, prepend=False))
    starts = edges[0::2]
    ends = edges[1::2] + length - 1
    row_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    merge_offsets = arrays.find_run_offsets(
        row_idx, np.cumsum(starts > np.roll(ends, 1))
    )
    row_idx = row_idx[merge_offsets[:-1]]
    starts = starts[merge_offsets[:-1]]
    ends = ends[merge_offsets[1:] - 1]

    span_offsets = np.searchsorted(row_idx, np.arange(len(doc_offsets)))
    cumulative_removed = arrays.sizes_to_offsets(ends - starts)[span_offsets]
    run_lengths = np.diff(
        np.concatenate([[0], np.stack([starts, ends], 1).ravel(), [len(data)]])
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets[row_idx], ends - doc_offsets[row_idx]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": np.diff(doc_offsets),
            "n_removed": np.diff(cumulative_removed),
            "spans": arrays.to_list_array(spans, span_offsets),
            "kept": arrays.to_binary_array(
                data[keep_mask], doc_offsets - cumulative_removed
            ),
        }
    )
