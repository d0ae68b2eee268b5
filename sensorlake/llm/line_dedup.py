"""Remove near-duplicate lines across the corpus with an exact set-similarity join.

When token sets are sorted by ascending token frequency, any two similar sets share a token among their first few,
the *prefix* (Xiao et al., 2008). A *posting* is one prefix token of one line.

Nearly all postings belong to *rare* tokens. These are shuffled as packed messages and compared in size order, which
prunes most pairs. The postings of a frequent token might not fit in one task, so they go through a join that Spark
can split. Both paths produce the same pairs.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    inline,
    isnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sensorlake.llm import arrays, similarity
from sensorlake.llm.blocks import (
    MESSAGE_SCHEMA,
    CorpusBlocks,
    RecordCodec,
    unpack_key_totals,
)
from sensorlake.llm.corpus import select_texts, evaluate_once, split_words, workspace
from sensorlake.llm.tasks import ddl_to_arrow_schema, chunk_ranges, slice_batches
from sensorlake.llm.words import CASE_SENSITIVE_TABLE, word_hashes
from sensorlake.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    join_null_safe,
)
from sensorlake.sources.scratch import ScratchFolder, materialize

_LINE_KEYS = ["doc_id", "line_no"]
_OTHER_LINE_KEYS = ["other_doc_id", "other_line_no"]
_BITMAP_WORDS = 2
_BITMAP_COLUMNS = similarity.bitmap_columns(_BITMAP_WORDS)
_SIGNATURE_SCHEMA = "doc_id long, line_no int, size int, fingerprint long, bits_0 long, bits_1 long, skipped int, prefix array<int>"
# Spark stores and converts the rare tokens faster as packed 32-bit integers than as an array.
_SPLIT_SIGNATURE_SCHEMA = f"{_SIGNATURE_SCHEMA}, rare binary"
_POSTING_CODEC = RecordCodec(
    "posting",
    {
        "token": np.int32,
        "doc_id": np.int64,
        "line_no": np.int32,
        "size": np.int32,
        "remaining": np.int32,
    }
    | dict.fromkeys(_BITMAP_COLUMNS, np.int64),
)
_CANDIDATE_PAIR_SCHEMA = (
    "token int, doc_id long, line_no int, size int, remaining int, bits_0 long, bits_1 long, "
    "other_doc_id long, other_line_no int"
)
_SAMPLE_GROWTH_FACTOR = 32
# At this corpus frequency, a token's postings take at most a few megabytes.
_MAX_RARE_COUNT = 65_536
_RARE_BYTES_PER_BATCH = 1024 * 1024
# Small enough for a batch's arrays to fit in the CPU cache.
_PAIRS_PER_BATCH = 16_000


def find_repeated_lines(
    documents: DataFrame, min_percent: int = 80, block_bytes: int = 8 * 1024 * 1024
) -> DataFrame:
    """Return doc_id, line_no, other_doc_id, other_line_no and similarity for each line that matches an earlier line.

    Texts are split on `\\n` into zero-indexed lines, and lines on ASCII whitespace into tokens, which are not
    normalised. Two lines match if the Jaccard similarity of their token sets is at least `min_percent`. Lines are
    ordered by (doc_id, line_no), and an earlier line can be a match even if it is itself a duplicate. If there are
    several matches, one is chosen deterministically.

    Identical token sets are deduplicated first using a 192-bit fingerprint. The remaining pairs must share a prefix
    token and pass the length, positional and bitmap filters before being verified on the actual tokens. There are no
    false negatives, yet a large group of similar lines takes linear work because each line stops at its first match.

    Lines with no tokens never match, so null and empty texts produce no rows. Rows with a null id are ignored, and
    rows with the same id are treated as one document.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    texts = select_texts(documents).filter("doc_id IS NOT NULL")
    with workspace(documents.sparkSession, "lines") as scratch:
        blocks = CorpusBlocks(texts, block_bytes)
        token_counts = blocks.count_keys(_hash_tokens)
        lines = scratch.store(
            blocks.answer(
                token_counts,
                _compute_signatures,
                _SPLIT_SIGNATURE_SCHEMA,
                percent=min_percent,
            )
        )
        duplicates = scratch.store(_find_identical_token_sets(lines, scratch))
        rare_candidates = _find_candidates_by_shard(
            _exclude_duplicate_lines(lines, duplicates),
            blocks.count,
            scratch,
            min_percent,
        )
        frequent_candidates = _find_candidates_by_join(
            scratch.store(_postings(lines, duplicates)), scratch, min_percent
        )
        suspects, pairs = map(
            DataFrame.unionByName, rare_candidates, frequent_candidates
        )
        return materialize(
            reduce(
                DataFrame.union,
                _verify_candidates(suspects, pairs, texts, scratch, min_percent),
                duplicates,
            )
        )


def remove_repeated_lines(
    documents: DataFrame, min_percent: int = 80, carried: tuple[str, ...] = ()
) -> DataFrame:
    """Remove the lines reported by `find_repeated_lines` from each (doc_id, text) row.

    Returns one row per input row with doc_id, the pass-through columns in `carried`, text, n_lines, n_removed and
    removed. `removed` lists the dropped lines and their matches. A null text stays null and has zero lines; a text
    with every line removed becomes empty.
    """
    duplicates = find_repeated_lines(documents, min_percent)
    sorted_matches = sort_array(collect_list(struct(*duplicates.columns[1:])))
    removed_by_doc = duplicates.groupBy("doc_id").agg(sorted_matches.alias("removed"))
    joined = documents.select("doc_id", *carried, "text").join(
        broadcast(removed_by_doc) if fits_broadcast(duplicates) else removed_by_doc,
        "doc_id",
        "left",
    )
    removed = coalesce("removed", array())
    lines = split("text", "\n")

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), array_size(lines) - 1), col("removed.line_no")
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: get(lines, line_no)), "\n"
        )

    return joined.select(
        "doc_id",
        *carried,
        when(isnull("removed"), col("text"))
        .otherwise(evaluate_once(lines, rebuild_text))
        .alias("text"),
        coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
        size(removed).cast("long").alias("n_removed"),
        removed.alias("removed"),
    )


def _hash_tokens(rows: pa.RecordBatch) -> np.ndarray:
    return word_hashes(rows["text"], CASE_SENSITIVE_TABLE)[0]


def _compute_signatures(
    block: int, rows: pa.RecordBatch, parcels: pa.Table, percent: int
) -> pa.Table:
    """Compute each line's signature, splitting its prefix into rare tokens (`rare`) and frequent tokens (`prefix`).

    `skipped` is the number of prefix tokens before the frequent ones. Leading tokens that occur only once in the
    corpus cannot match and are omitted.
    """
    lines = pc.split_pattern(rows["text"], "\n")
    tokens, token_offsets = word_hashes(lines.flatten(), CASE_SENSITIVE_TABLE)
    (unique_tokens, inverse_indices), token_counts = arrays.distinct(
        tokens
    ), unpack_key_totals(parcels)
    frequency_order = np.argsort(token_counts, kind="stable")
    ranks = np.empty(len(unique_tokens), np.uint32)
    ranks[frequency_order] = np.arange(len(unique_tokens))
    sorted_ranks, offsets = arrays.sort_unique_segments(
        ranks[inverse_indices], token_offsets
    )
    hashes = unique_tokens[frequency_order][sorted_ranks]
    sizes = np.diff(offsets)

    prefix_lengths = np.minimum(sizes * (100 - percent) // 100 + 1, sizes)
    prefix_ranks = sorted_ranks[arrays.concat_ranges(offsets[:-1], prefix_lengths)]
    n_singletons, n_skipped = (
        arrays.reduce_segments(
            np.add,
            (prefix_ranks < np.count_nonzero(token_counts <= max_count)).astype(
                np.int32
            ),
            arrays.sizes_to_offsets(prefix_lengths),
        )
        for max_count in (1, _MAX_RARE_COUNT)
    )

    def slice_prefixes(
        starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sliced_hashes = hashes[
            arrays.concat_ranges(offsets[:-1] + starts, ends - starts)
        ]
        return sliced_hashes.astype(np.int32), arrays.sizes_to_offsets(ends - starts)

    lines_per_doc = lines.value_lengths().to_numpy()
    columns = {
        "doc_id": np.repeat(rows["doc_id"].to_numpy(), lines_per_doc),
        "line_no": arrays.concat_ranges(0, lines_per_doc),
        "size": sizes,
        "fingerprint": arrays.reduce_segments(np.add, hashes, offsets).view(np.int64),
        **similarity.build_parity_bitmaps(hashes, offsets, _BITMAP_WORDS),
        "skipped": n_skipped,
        "prefix": arrays.to_list_array(*slice_prefixes(n_skipped, prefix_lengths)),
        "rare": arrays.to_binary_array(*slice_prefixes(n_singletons, n_skipped)),
    }
    return pa.table(columns).filter(sizes > 0)


def _find_identical_token_sets(lines: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Pair each line that duplicates an earlier token set with the first occurrence of that set.

    Fingerprints are counted first to filter out unique lines, since counting needs no sort.
    """
    join_keys = ["fingerprint", *_BITMAP_COLUMNS]
    duplicate_fingerprints = scratch.store(
        lines.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    )
    candidates = lines.join(
        broadcast_if_small(duplicate_fingerprints), "fingerprint", "left_semi"
    ).select(*join_keys, *_LINE_KEYS)
    first_occurrences = candidates.groupBy(join_keys).agg(
        F.min(struct(*_LINE_KEYS)).alias("first")
    )
    duplicates = join_null_safe(candidates, first_occurrences, join_keys).filter(
        struct(*_LINE_KEYS) > col("first")
    )
    return duplicates.selectExpr(
        *_LINE_KEYS,
        *(f"first.{name} AS other_{name}" for name in _LINE_KEYS),
        "1D AS similarity",
    ).distinct()


def _exclude_duplicate_lines(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    return lines.join(
        broadcast_if_small(duplicates.select(_LINE_KEYS)), _LINE_KEYS, "left_anti"
    )


def _find_candidates_by_shard(
    lines: DataFrame, shards: int, scratch: ScratchFolder, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the suspect postings and suspect-leader line pairs for rare tokens (see `_verify_candidates`)."""
    arrow_schema = ddl_to_arrow_schema(_CANDIDATE_PAIR_SCHEMA)

    def emit_postings(batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _RARE_BYTES_PER_BATCH, by="rare"):
            yield from _pack_postings(batch, shards).to_batches()

    def probe_shard(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _PostingIndex(
            pa.Table.from_batches(parcels), percent
        ).meetings():
            yield pa.record_batch(columns, schema=arrow_schema)

    rare_token_lines = lines.filter("length(rare) > 0").select(
        *_LINE_KEYS, "size", *_BITMAP_COLUMNS, "skipped", "rare"
    )
    candidates = scratch.store(
        rare_token_lines.mapInArrow(emit_postings, MESSAGE_SCHEMA)
        .groupBy("target")
        .applyInArrow(probe_shard, _CANDIDATE_PAIR_SCHEMA)
    )
    is_unpaired = isnull("other_doc_id")
    return candidates.filter(is_unpaired).drop(*_OTHER_LINE_KEYS), candidates.filter(
        ~is_unpaired
    ).select(*_LINE_KEYS, *_OTHER_LINE_KEYS)


def _pack_postings(lines: pa.RecordBatch, shards: int) -> pa.Table:
    packed, offsets = arrays.get_binary_buffers(lines["rare"])
    tokens = packed.view(np.int32)
    counts = np.diff(offsets) // tokens.itemsize
    columns = {
        name: np.repeat(lines[name].to_numpy(), counts)
        for name in (*_LINE_KEYS, "size", *_BITMAP_COLUMNS)
    }
    remaining = columns["size"] - arrays.concat_ranges(
        lines["skipped"].to_numpy() - counts, counts
    )
    shard_ids = (tokens.view(np.uint32) % shards).astype(np.min_scalar_type(shards))
    return _POSTING_CODEC.pack(
        0, shard_ids, token=tokens, remaining=remaining, **columns
    )


class _PostingIndex:
    """Inverted index of a shard's postings, sorted by token and size so each posting's candidates are contiguous."""

    def __init__(self, parcels: pa.Table, percent: int):
        postings = _POSTING_CODEC.unpack(parcels)
        keys = (postings["token"].astype(np.int64) << 32) + postings["size"]
        order = np.argsort(keys)
        self._postings = {name: postings[name][order] for name in _POSTING_CODEC.fields}
        self._keys, self._sizes, self._percent = (
            keys[order],
            self._postings["size"].astype(np.int64),
            percent,
        )
        # Range of candidate sizes allowed by the length and positional filters.
        self._shortest = -(-self._sizes * percent // 100)
        max_size_sums = (
            self._postings["remaining"].astype(np.int64) * (100 + percent) // percent
        )
        self._longest = np.minimum(max_size_sums - self._sizes, np.iinfo(np.int32).max)

    def meetings(self) -> Iterator[list]:
        """Yield `_CANDIDATE_PAIR_SCHEMA` columns: one unpaired row per suspect, then one per suspect-leader pair."""
        all_indices = np.arange(len(self._keys))
        is_suspect = np.zeros(len(self._keys), bool)
        probes = all_indices
        sample_size = _SAMPLE_GROWTH_FACTOR
        while len(probes):
            window_starts, widths = self._windows(probes, all_indices)
            for probe_idx, _ in self._candidates(
                probes, all_indices, window_starts, widths, widths // sample_size + 1
            ):
                is_suspect[probe_idx] = True
            probes = probes[~is_suspect[probes] & (widths >= sample_size)]
            sample_size = sample_size * _SAMPLE_GROWTH_FACTOR
        suspects = all_indices[is_suspect]
        leaders = all_indices[~is_suspect]
        columns = self._postings.values()
        yield [column[suspects] for column in columns] + [
            pa.nulls(len(suspects))
        ] * len(_OTHER_LINE_KEYS)
        window_starts, widths = self._windows(suspects, leaders)
        for probe_idx, other_idx in self._candidates(
            suspects, leaders, window_starts, widths, np.ones_like(widths)
        ):
            yield [column[probe_idx] for column in columns] + [
                self._postings[name][other_idx] for name in _LINE_KEYS
            ]

    def _windows(
        self, probes: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each probe, return the start and width of the range of targets with its token and a compatible size."""
        keys = self._keys[targets]
        tokens = self._keys[probes] - self._sizes[probes]
        window_starts = np.searchsorted(keys, tokens + self._shortest[probes])
        return (
            window_starts,
            np.searchsorted(keys, tokens + self._longest[probes], "right")
            - window_starts,
        )

    def _candidates(
        self, probes, targets, window_starts, widths, steps
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs passing the `_is_candidate_pair` filters, scanning each probe's window at its step size."""
        doc_ids, line_nos, *bitmaps = (
            self._postings[name] for name in (*_LINE_KEYS, *_BITMAP_COLUMNS)
        )
        counts = -(-widths // steps)
        for start, end in chunk_ranges(counts, _PAIRS_PER_BATCH):
            idx = start + arrays.parent_indices(counts[start:end])
            probe_idx, other_idx = (
                probes[idx],
                targets[
                    window_starts[idx]
                    + steps[idx] * arrays.concat_ranges(0, counts[start:end])
                ],
            )
            size_sums = self._sizes[probe_idx] + self._sizes[other_idx]
            hamming_distances = (
                np.bitwise_count((bits[probe_idx] ^ bits[other_idx]).view(np.uint64))
                for bits in bitmaps
            )
            may_match = (reduce(np.subtract, hamming_distances, size_sums) >> 1) * (
                100 + self._percent
            ) >= self._percent * size_sums
            may_match &= probe_idx != other_idx
            probe_idx, other_idx = probe_idx[may_match], other_idx[may_match]
            same_document = doc_ids[other_idx] == doc_ids[probe_idx]
            is_earlier = np.where(
                same_document,
                line_nos[other_idx] < line_nos[probe_idx],
                doc_ids[other_idx] < doc_ids[probe_idx],
            )
            is_candidate = is_earlier & (
                self._sizes[probe_idx] <= self._longest[other_idx]
            )
            yield probe_idx[is_candidate], other_idx[is_candidate]


def _postings(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Explode `prefix` for non-duplicate lines. `remaining` counts the current token and those after it in the set."""
    exploded = _exclude_duplicate_lines(lines, duplicates).selectExpr(
        "*", "posexplode(prefix) AS (at, token)"
    )
    return exploded.selectExpr(
        "token",
        *_LINE_KEYS,
        "size",
        "size - skipped - at AS remaining",
        *_BITMAP_COLUMNS,
    )


def _find_candidates_by_join(
    postings: DataFrame, scratch: ScratchFolder, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Join-based equivalent of `_find_candidates_by_shard`, for tokens with an unbounded number of postings."""
    suspects = scratch.store(_suspects(postings, percent))
    bound_exprs = [
        "min(size) AS shortest",
        "max(remaining) AS reach",
        "max(doc_id) AS latest",
    ]
    token_bounds = scratch.store(suspects.groupBy("token").agg(*map(expr, bound_exprs)))
    predecessors = postings.join(
        broadcast_if_small(similarity.add_other_prefix(token_bounds)),
        _is_potential_predecessor(percent),
        "left_semi",
    )
    leaders = predecessors.join(
        broadcast_if_small(suspects.select("token", *_LINE_KEYS)),
        ["token", *_LINE_KEYS],
        "left_anti",
    )
    return suspects, _candidates(suspects, leaders, percent)


def _candidates(probes: DataFrame, targets: DataFrame, percent: int) -> DataFrame:
    return probes.join(
        similarity.add_other_prefix(targets), _is_candidate_pair(percent)
    ).select(*_LINE_KEYS, *_OTHER_LINE_KEYS)


def _suspects(postings: DataFrame, percent: int) -> DataFrame:
    """Return postings with a candidate match. Columns are not renamed, so both join sides reuse one shuffle."""
    return postings.alias("own").join(
        postings.alias("other"),
        _is_candidate_pair(percent, ("own.", "other.")),
        "left_semi",
    )


def _is_candidate_pair(
    percent: int, side_prefixes: tuple[str, str] = similarity.PAIR_PREFIXES
) -> Column:
    """Check whether the other line is earlier and could match, assuming this is the pair's first shared token."""
    (
        (token, other_token),
        (doc_id, other_doc_id),
        (line_no, other_line_no),
        remaining,
    ) = (
        similarity.pair_columns(name, side_prefixes)
        for name in ("token", *_LINE_KEYS, "remaining")
    )
    is_earlier = (other_doc_id < doc_id) | (other_doc_id == doc_id) & (
        other_line_no < line_no
    )
    positional_filter = similarity.meets_similarity_threshold(
        least(*remaining), percent, side_prefixes
    )
    bitmap_filter = similarity.bitmap_filter(percent, _BITMAP_WORDS, side_prefixes)
    # Apply the bitmap filter first because it prunes nearly every pair.
    filters = (
        bitmap_filter
        & similarity.length_filter(percent, side_prefixes)
        & positional_filter
    )
    return (token == other_token) & filters & is_earlier


def _is_potential_predecessor(percent: int) -> Column:
    """Check whether a posting could precede a suspect and pass the positional filter, using best-case token bounds."""
    max_overlap = least("remaining", "other_reach").cast("long")
    size_sum = expr("bigint(size) + other_shortest")
    return expr("token = other_token AND doc_id <= other_latest") & (
        max_overlap * (100 + percent) >= percent * size_sum
    )


def _verify_candidates(
    suspects: DataFrame,
    leader_pairs: DataFrame,
    texts: DataFrame,
    scratch: ScratchFolder,
    percent: int,
) -> list[DataFrame]:
    """Return DataFrames whose union contains one verified match for every line that has a match.

    *Suspects* (suspected duplicates) are postings with at least one candidate match; *leaders* are postings with none.
    A group of similar lines has few leaders, so suspect-leader pairs are verified first. Lines that remain unmatched
    are then compared against progressively larger samples of the other suspects.
    """
    group_sizes = scratch.store(
        suspects.groupBy("token").agg(count("*").alias("crowd"))
    )
    pairs = scratch.store(leader_pairs.distinct())
    required_lines = scratch.store(
        suspects.select(_LINE_KEYS).union(pairs.select(_OTHER_LINE_KEYS)).distinct()
    )
    lines = scratch.store(_fetch_line_texts(texts, required_lines))
    matches = [scratch.store(_verify(pairs, lines, percent))]
    unmatched = suspects
    sample_size = 0
    max_group_size = group_sizes.agg(F.max("crowd")).first()[0] or 0
    while sample_size < max_group_size:
        unmatched = scratch.store(unmatched.join(matches[-1], _LINE_KEYS, "left_anti"))
        if unmatched.isEmpty():
            break
        sample_size = max(sample_size, 1) * _SAMPLE_GROWTH_FACTOR
        targets = suspects.join(group_sizes, "token").filter(
            similarity.in_group_sample(xxhash64(*_LINE_KEYS), col("crowd"), sample_size)
        )
        matches.append(
            scratch.store(
                _verify(
                    _candidates(unmatched, targets, percent).distinct(), lines, percent
                )
            )
        )
    return matches


def _fetch_line_texts(texts: DataFrame, required_lines: DataFrame) -> DataFrame:
    line_nos_by_doc = required_lines.groupBy("doc_id").agg(
        collect_list("line_no").alias("numbers")
    )
    joined = texts.join(
        (
            broadcast(line_nos_by_doc)
            if fits_broadcast(required_lines)
            else line_nos_by_doc
        ),
        "doc_id",
    )
    line_texts = evaluate_once(
        split("text", "\n"),
        lambda lines: transform("numbers", lambda line_no: get(lines, line_no)),
    )
    return joined.select(
        "doc_id", inline(arrays_zip("numbers", line_texts)).alias("line_no", "line")
    )


def _verify(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Return each line's earliest candidate whose exact Jaccard similarity meets the threshold."""

    def compute_set_sizes(token_sets: Column) -> Column:
        sets_by_field = {
            "size": token_sets[0],
            "other_size": token_sets[1],
            "common": array_intersect(token_sets[0], token_sets[1]),
        }
        return struct(
            *(array_size(tokens).alias(name) for name, tokens in sets_by_field.items())
        )

    token_sets = array(
        *(array_distinct(split_words(col(side))) for side in ("line", "other_line"))
    )
    pairs_with_text = pairs.join(lines, _LINE_KEYS).join(
        similarity.add_other_prefix(lines), _OTHER_LINE_KEYS
    )
    pair_sizes = pairs_with_text.select(
        *_LINE_KEYS,
        *_OTHER_LINE_KEYS,
        inline(transform(array(token_sets), compute_set_sizes)),
    )
    match = struct(
        *_OTHER_LINE_KEYS, expr("common / (size + other_size - common) AS similarity")
    )
    verified_pairs = pair_sizes.filter(
        similarity.meets_similarity_threshold(col("common"), percent)
    )
    return (
        verified_pairs.groupBy(_LINE_KEYS)
        .agg(F.min(match).alias("match"))
        .select(*_LINE_KEYS, "match.*")
    )
