"""Near-duplicate document clustering with MinHash and tensored LSH banding.

Standard banding computes separate minhashes for every hash table. Here a small set of half-keys is computed once, and
each pair of them forms the key of one table (Andoni and Indyk, 2006). With the defaults, 153 tables of six minhashes
each need only 54 minhashes instead of 918.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    first,
    greatest,
    least,
    max_by,
    sha2,
    sort_array,
    unhex,
    when,
    xxhash64,
)

from sensorlake.llm import arrays, similarity
from sensorlake.llm.corpus import select_texts, workspace
from sensorlake.llm.tasks import map_batches, slice_batches
from sensorlake.llm.words import ASCII_LOWER_TABLE, word_hashes
from sensorlake.operators.graphs import connected_components
from sensorlake.operators.joins import broadcast_if_small, join_null_safe
from sensorlake.sources.scratch import ScratchFolder, materialize

_BITMAP_WORDS = 4
_SKETCH_COLUMNS = ["size", *similarity.bitmap_columns(_BITMAP_WORDS)]
_SIGNATURE_SCHEMA = ", ".join(
    [
        "doc_id long",
        "digest binary",
        *(f"{name} long" for name in _SKETCH_COLUMNS),
        "halves array<long>",
    ]
)
_VERIFIED_PAIR_SCHEMA = "doc_id long, other_doc_id long, linked boolean"
_SAMPLE_GROWTH_FACTOR = 64


def miss_probability(
    similarity_percent: int, half_keys: int = 18, half_size: int = 3
) -> float:
    """Return the probability that a pair with this similarity shares no LSH bucket (1e-6 at 85% with the defaults)."""
    p_mismatch = 1 - (similarity_percent / 100) ** half_size
    return p_mismatch**half_keys + half_keys * (1 - p_mismatch) * p_mismatch ** (
        half_keys - 1
    )


def find_near_duplicates(
    documents: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    half_size: int = 3,
    max_miss_probability: float = 2e-6,
) -> DataFrame:
    """Cluster near-duplicates, returning doc_id, n_shingles, component_id and kept for each (doc_id, text) row.

    Each text is represented by its distinct shingles of `shingle_words` words, with A-Z lowercased; a shorter text is
    a single shingle. Documents are linked if their Jaccard similarity, verified on the actual words, is at least
    `min_percent`. `component_id` is the minimum id in the connected component, and that document is marked `kept`.
    The number of half-keys, each of `half_size` minhashes, is chosen so that a pair exactly at the threshold is
    missed with probability at most `max_miss_probability`.

    Exact duplicates are collapsed first. Bucket members are then compared only with the bucket's first member, and
    later rounds compare only documents that are not yet connected, so a large cluster takes linear work.

    Null, empty and blank texts have no shingles and are never linked. Rows that share an id are treated as one
    document with the links of all their texts. A row with a null id is never linked, has a null component_id and is
    kept.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    half_keys = 2
    while miss_probability(min_percent, half_keys, half_size) > max_miss_probability:
        half_keys += 1
    texts = select_texts(documents).withColumn("digest", unhex(sha2("text", 256)))
    with workspace(documents.sparkSession, "near-duplicates") as scratch:
        settings = {
            "shingle_words": shingle_words,
            "half_keys": half_keys,
            "half_size": half_size,
        }
        signatures = scratch.store(
            map_batches(texts, _compute_signatures, _SIGNATURE_SCHEMA, **settings)
        )
        valid_signatures = signatures.filter("size > 0 AND doc_id IS NOT NULL")
        signature_aggs = (
            first(name).alias(name) for name in [*_SKETCH_COLUMNS, "halves"]
        )
        unique_signatures = scratch.store(
            valid_signatures.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), *signature_aggs
            )
        )

        members = scratch.store(_find_lsh_collisions(unique_signatures, scratch))
        candidate_ids = scratch.store(members.select("doc_id").distinct())
        candidate_texts = scratch.store(
            texts.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi").drop(
                "digest"
            )
        )
        roots = _find_connected_components(
            members, candidate_texts, scratch, min_percent, shingle_words
        )

        digest_roots = unique_signatures.join(roots, "doc_id", "left").selectExpr(
            "digest", "coalesce(root, doc_id) AS root"
        )
        component_id = when(col("doc_id").isNotNull(), coalesce("root", "doc_id"))
        clustered = signatures.join(digest_roots, "digest", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
        )
        return materialize(
            clustered.withColumn("kept", expr("doc_id <=> component_id"))
        )


def _build_shingle_sets(texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array, along with the offsets of each set."""
    words, offsets = word_hashes(texts, ASCII_LOWER_TABLE)
    lengths = np.diff(offsets)
    # Zero-pad each text so that short texts fill a whole shingle and no shingle spans two texts.
    padded_starts = offsets[:-1] + shingle_words * np.arange(len(lengths))
    padded = np.zeros(len(words) + shingle_words * len(lengths), np.uint64)
    padded[arrays.concat_ranges(padded_starts, lengths)] = words
    n_windows = len(padded) - shingle_words + 1
    window_sums = sum(
        padded[i : i + n_windows] * multiplier
        for i, multiplier in enumerate(arrays.generate_hash_multipliers(shingle_words))
    )
    shingles = arrays.scramble(window_sums)
    counts = np.where(lengths > 0, np.maximum(lengths - shingle_words + 1, 1), 0)
    sorted_shingles = np.concatenate(
        [
            np.sort(shingles[start : start + count])
            for start, count in zip(padded_starts, counts)
        ]
    )
    run_starts = arrays.find_run_offsets(
        sorted_shingles, arrays.parent_indices(counts)
    )[:-1]
    return sorted_shingles[run_starts], np.searchsorted(
        run_starts, arrays.sizes_to_offsets(counts)
    )


def _compute_signatures(
    batches, shingle_words: int, half_keys: int, half_size: int
) -> Iterator[dict]:
    permutations = arrays.generate_hash_multipliers(half_keys * half_size).reshape(
        half_keys, half_size
    )
    for batch in slice_batches(batches):
        shingles, offsets = _build_shingle_sets(batch["text"], shingle_words)
        half_key_matrix = np.tile(
            np.arange(half_keys, dtype=np.uint64), (len(batch), 1)
        )
        for half_key, multipliers in zip(half_key_matrix.T, permutations):
            for multiplier in multipliers:
                half_key[:] = arrays.scramble(
                    half_key
                    + arrays.reduce_segments(np.minimum, shingles * multiplier, offsets)
                )
        yield {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "size": np.diff(offsets),
            **similarity.build_parity_bitmaps(shingles, offsets, _BITMAP_WORDS),
            "halves": arrays.to_list_array(
                half_key_matrix.view(np.int64).ravel(),
                np.arange(len(batch) + 1) * half_keys,
            ),
        }


def _find_lsh_collisions(signatures: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return the members of every multi-document LSH bucket, with the bucket's size and `first` member.

    Two documents share a bucket key only if they share both half-keys, so half-keys unique to one document are
    dropped before pairing.
    """
    doc_half_keys = signatures.select("doc_id", explode("halves").alias("half"))
    shared_half_keys = (
        doc_half_keys.groupBy("half").count().filter("count > 1").select("half")
    )
    shared_by_doc = join_null_safe(
        doc_half_keys, shared_half_keys, ["half"], "left_semi"
    ).groupBy("doc_id")
    candidates = shared_by_doc.agg(
        sort_array(collect_set("half")).alias("halves")
    ).filter("size(halves) > 1")
    bucket_keys_sql = "flatten(transform(halves, (half, at) -> transform(slice(halves, 1, at), other -> xxhash64(other, half))))"
    with_sketches = scratch.store(
        candidates.join(signatures.drop("halves", "digest"), "doc_id")
    )
    members = with_sketches.selectExpr(
        f"explode({bucket_keys_sql}) AS bucket", "doc_id", *_SKETCH_COLUMNS
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("bucket_size"), F.min("doc_id").alias("first")
    )
    return join_null_safe(members, bucket_stats.filter("bucket_size > 1"), ["bucket"])


def _find_connected_components(
    members: DataFrame,
    texts: DataFrame,
    scratch: ScratchFolder,
    percent: int,
    shingle_words: int,
) -> DataFrame:
    """Map each linked document to its component's `root` (minimum id), omitting the roots themselves.

    The first round compares each bucket's members with its first member. Later rounds compare the members outside the
    bucket's largest component with a growing sample of the bucket. A bucket is finished once it is connected or a
    sample has covered all its members.
    """
    passes_prefilters = similarity.length_filter(percent) & similarity.bitmap_filter(
        percent, _BITMAP_WORDS
    )
    unconnected_in_bucket = expr("bucket = other_bucket AND root != other_root")
    members = members.withColumn("root", col("doc_id"))
    probes = members
    sampled_members = members.filter("doc_id = first")
    tested_pairs = None
    roots = None
    n_edges = 0
    sample_size = 0
    while True:
        collisions = probes.join(
            similarity.add_other_prefix(sampled_members),
            unconnected_in_bucket & passes_prefilters,
        )
        ordered_ids = greatest("doc_id", "other_doc_id"), least(
            "doc_id", "other_doc_id"
        )
        pairs = (
            collisions.select(*ordered_ids).toDF("doc_id", "other_doc_id").distinct()
        )
        new_pairs = (
            pairs
            if tested_pairs is None
            else pairs.join(tested_pairs, pairs.columns, "left_anti")
        )
        with_texts = new_pairs.join(texts, "doc_id").join(
            similarity.add_other_prefix(texts), "other_doc_id"
        )
        verified = scratch.store(
            map_batches(
                with_texts,
                _verify,
                _VERIFIED_PAIR_SCHEMA,
                percent=percent,
                shingle_words=shingle_words,
            )
        )
        tested_pairs = (
            verified if tested_pairs is None else tested_pairs.union(verified)
        )

        if (n_new_edges := verified.filter("linked").count()) or roots is None:
            n_edges += n_new_edges
            edges = tested_pairs.filter("linked").selectExpr(
                "doc_id AS node", "other_doc_id AS neighbour"
            )
            components = connected_components(
                edges.withColumn("locality", col("neighbour")), scratch, n_edges
            )
            roots = components.withColumnRenamed("node", "doc_id")
        pending_members = members.filter(col("bucket_size") > max(sample_size, 2)).drop(
            "root"
        )
        with_roots = pending_members.join(broadcast_if_small(roots), "doc_id", "left")
        members = scratch.store(
            _filter_multi_component_buckets(
                with_roots.withColumn("root", coalesce("root", "doc_id"))
            )
        )
        if members.isEmpty():
            return roots
        sample_size = max(sample_size, 1) * _SAMPLE_GROWTH_FACTOR
        probes = members.filter("root != largest")
        members = members.drop("largest")
        sampled_members = members.filter(
            similarity.in_group_sample(
                xxhash64("doc_id"), col("bucket_size"), sample_size
            )
        )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with the root of the bucket's `largest` one."""
    component_sizes = members.groupBy("bucket", "root").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.count("*").alias("parts"), max_by("root", "count").alias("largest")
    )
    return join_null_safe(
        members, bucket_stats.filter("parts > 1").drop("parts"), ["bucket"]
    )


def _verify(batches, percent: int, shingle_words: int) -> Iterator[dict]:
    @lru_cache(maxsize=4)
    def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[i:] for i in range(min(shingle_words, len(words))))))

    def meets_threshold(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= percent * (
            len(left) + len(right) - overlap
        )

    for batch in slice_batches(batches):
        text_pairs = zip(
            *(
                batch[column].cast("binary").to_pylist()
                for column in ("text", "other_text")
            )
        )
        is_linked = [
            meets_threshold(get_shingles(left), get_shingles(right))
            for left, right in text_pairs
        ]
        yield {
            "doc_id": batch["doc_id"],
            "other_doc_id": batch["other_doc_id"],
            "linked": is_linked,
        }
