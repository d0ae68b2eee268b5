"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval and exact verification."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from sensorlake.llm import arrays, latent_space
from sensorlake.llm.corpus import select_texts, workspace
from sensorlake.llm.latent_space import (
    STRIDE,
    Projection,
    compute_tfidf_norms,
    iter_passages,
    to_feature_indices,
)
from sensorlake.llm.tasks import map_batches, slice_batches
from sensorlake.llm.words import term_hashes
from sensorlake.sources.scratch import ScratchFolder, materialize

_LEAK_SCHEMA = "doc_id long, item_id long, start_word long, end_word long, cosine double, lcs_share double, answer_share double"
_WEIGHTED_PASSAGE_SCHEMA = "slots array<int>, weight double"
_QUERY_WORDS = 4 * STRIDE


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds that determine whether a text span leaks a benchmark item.

    A span is a candidate if its cosine similarity is at least `min_cosine`. Its longest common subsequence (LCS)
    with the item must then have at least `min_words` words and cover `copy_share` of the item. The required coverage
    is `paraphrase_share` instead if the span also contains `answer_share` of the answer's words, IDF-weighted and in
    any order. An item without a separate answer uses its own text as the answer, so its rare words drive that score.

    A verbatim n-gram match of `run_words` words always counts as a leak, regardless of similarity or item length.
    The n-gram may skip from the item's first line to its last, since line deduplication leaves only those in a copy.
    """

    min_cosine: float = 0.25
    min_words: int = 6
    copy_share: float = 0.8
    paraphrase_share: float = 0.5
    answer_share: float = 0.6
    run_words: int = 13

    def are_met(
        self, n_common_words: int, n_item_words: int, answer_coverage: float
    ) -> bool:
        min_share = (
            self.paraphrase_share
            if answer_coverage >= self.answer_share
            else self.copy_share
        )
        return n_common_words >= max(self.min_words, min_share * n_item_words)


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items.

    Holds the word hashes of each item's text, first and last lines, and answer, plus the items split into `queries`.
    """

    ids: list[int | None]
    words: list[np.ndarray]
    outer_lines: list[np.ndarray]
    answers: list[np.ndarray]
    queries: np.ndarray
    query_items: np.ndarray


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    rank: int = 128,
    block_chars: int = 100_000,
) -> DataFrame:
    """Return one row per document (doc_id, text) and benchmark item (item_id, text, optional answer) that it leaks.

    Texts are split into overlapping 32-word passages, ignoring case and punctuation, and weighted by TF-IDF with
    corpus-wide document frequencies. A latent space of `rank` dimensions over the benchmark vocabulary is fitted to
    all benchmark and corpus passages, with equal total weight for the two datasets.
    Each passage is then projected into that space and compared with the items in the task that reads it.
    Candidates are verified against `criteria`; the output holds the best span, as word offsets, and its metrics.
    Exact n-gram matches are also looked up at every word position. If no candidate passes, the longest match is used.

    The benchmark is processed in blocks of about `block_chars`, each with its own latent space and corpus scan, to
    bound the data sent to tasks. Null and empty texts never match, and null and empty items are ignored. Duplicate
    items count once. Rows are searched independently, so null or duplicate ids are safe.
    """
    spark = documents_df.sparkSession
    texts_df = select_texts(documents_df)
    answer_col = (
        col("answer").cast("string") if "answer" in benchmark_df.columns else lit("")
    )
    with workspace(spark, "leaks") as scratch:
        normalized_df = benchmark_df.select(
            col("item_id").cast("long"),
            "text",
            coalesce(answer_col, lit("")).alias("answer"),
        )
        items_df = scratch.store(
            normalized_df.filter(col("text").rlike(r"[\p{L}\p{N}]")).distinct()
        )
        n_blocks = -(
            -(
                items_df.agg(F.sum(F.length("text") + F.length("answer"))).first()[0]
                or 0
            )
            // block_chars
        )
        idf, n_words = latent_space.compute_idf(texts_df)
        leak_dfs = [spark.createDataFrame([], _LEAK_SCHEMA).filter("false")]
        for block_id in range(n_blocks):
            rows = items_df.filter(
                pmod(xxhash64("text"), lit(n_blocks)) == block_id
            ).toArrow()
            if len(rows):
                items = _build_benchmark_block(
                    rows.sort_by([(name, "ascending") for name in rows.column_names])
                )
                model_params = _fit_latent_space(
                    items, texts_df, n_words, idf, rank, scratch
                )
                leak_dfs.append(
                    scratch.store(
                        map_batches(
                            texts_df,
                            _search_for_leaks,
                            _LEAK_SCHEMA,
                            items=items,
                            criteria=criteria,
                            **model_params,
                        )
                    )
                )
        return materialize(reduce(DataFrame.union, leak_dfs))


def flag_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
) -> DataFrame:
    """Return doc_id, contaminated, n_items and the best-matching leak's metrics for each (doc_id, text) row.

    The best match has the highest `lcs_share`, with ties broken by the lowest item_id. Rows with the same doc_id,
    including null, get the same result. See `find_leaks` for details.
    """
    leaks_df = find_leaks(documents_df, benchmark_df, criteria)
    best_leak = F.min(struct(-col("lcs_share"), *leaks_df.columns[1:])).alias("best")
    summary_df = leaks_df.groupBy(col("doc_id").alias("leaking")).agg(
        count_distinct("item_id").alias("n_items"), best_leak
    )
    joined_df = documents_df.select("doc_id").join(
        summary_df, expr("doc_id <=> leaking"), "left"
    )
    leak_cols = (f"best.{name}" for name in leaks_df.columns[1:])
    return joined_df.selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        *leak_cols,
    )


def _build_weighted_passages(feature_indices: np.ndarray, n_passages: int) -> dict:
    offsets = np.arange(len(feature_indices) + 1) * feature_indices.shape[1]
    return {
        "slots": arrays.to_list_array(feature_indices.ravel(), offsets),
        "weight": np.full(len(feature_indices), n_passages**-0.5),
    }


def _hash_words_per_text(texts: pa.ChunkedArray) -> list[np.ndarray]:
    word_hashes, offsets = term_hashes(texts)
    return np.split(word_hashes, offsets[1:-1])


def _build_benchmark_block(rows: pa.Table) -> _BenchmarkBlock:
    word_hashes, offsets = term_hashes(rows["text"])
    outer_lines = _hash_words_per_text(
        pc.replace_substring_regex(
            pc.utf8_trim_whitespace(rows["text"]), r"(?s)\n.*\n", " "
        )
    )
    queries_per_item = -(-np.diff(offsets) // _QUERY_WORDS)
    query_items = arrays.parent_indices(queries_per_item)
    query_sizes = (
        np.diff(offsets)[query_items] + arrays.concat_ranges(0, queries_per_item)
    ) // queries_per_item[query_items]
    queries = latent_space.pad_rows(to_feature_indices(word_hashes), query_sizes)
    item_ids = rows["item_id"].to_pylist()
    return _BenchmarkBlock(
        item_ids,
        np.split(word_hashes, offsets[1:-1]),
        outer_lines,
        _hash_words_per_text(rows["answer"]),
        queries,
        query_items,
    )


def _fit_latent_space(
    items: _BenchmarkBlock,
    texts_df: DataFrame,
    n_words: int,
    idf: np.ndarray,
    rank: int,
    scratch: ScratchFolder,
) -> dict[str, np.ndarray]:
    """Fit a latent space to the benchmark and corpus passages, tokenizing the texts only once.

    Passages are weighted so that the squared norms in each of the two datasets sum to about 1.
    """
    spark = texts_df.sparkSession
    vocabulary = np.setdiff1d(items.queries, [latent_space.PADDING_INDEX])
    queries_df = spark.createDataFrame(
        pa.table(_build_weighted_passages(items.queries, len(items.queries))),
        _WEIGHTED_PASSAGE_SCHEMA,
    )
    with scratch.subfolder("matrix") as matrix_scratch:
        corpus_df = matrix_scratch.store(
            latent_space.build_passage_matrix(
                texts_df, vocabulary, idf, (n_words // STRIDE + 1) ** -0.5
            )
        )
        basis = latent_space.right_singular_vectors(
            queries_df.coalesce(1), vocabulary, idf, rank, corpus=corpus_df
        )
    return {"vocabulary": vocabulary, "idf": idf, "basis": basis}


def _search_for_leaks(
    batches, items: _BenchmarkBlock, criteria: LeakCriteria, vocabulary, idf, basis
) -> Iterator[dict]:
    project = Projection(vocabulary, idf, basis)
    query_vectors = project(items.queries)
    # Rescale so that a passage identical to a query has cosine 1, no matter how much the projection discards.
    query_vectors *= (
        compute_tfidf_norms(items.queries, idf)
        / np.maximum((query_vectors**2).sum(1), 1e-12)
    )[:, None]
    get_verifier = cache(
        lambda item_idx: _LeakVerifier(
            items.words[item_idx], items.answers[item_idx], idf, criteria
        )
    )
    ngram_index = _NgramIndex(items, criteria.run_words)

    def compute_cosines(passages: latent_space.Passages) -> np.ndarray:
        stride_vectors = project(passages.strides)
        passage_vectors = (
            stride_vectors[passages.first] + stride_vectors[passages.first + 1]
        )
        passage_vectors /= compute_tfidf_norms(passages.slots(), idf)[:, None]
        return passage_vectors @ query_vectors.T

    def score_exact_match(
        item_idx: int, doc_words: np.ndarray, start: int, end: int
    ) -> tuple:
        span_passages = iter_passages(doc_words[start:end], np.array([0, end - start]))
        cosine = max(
            compute_cosines(passages)[:, items.query_items == item_idx].max()
            for passages in span_passages
        )
        lcs_length, answer_coverage = get_verifier(item_idx).overlap(
            doc_words, start, end
        )
        return (
            start,
            end,
            round(min(float(cosine), 1.0), 3),
            lcs_length / len(items.words[item_idx]),
            answer_coverage,
        )

    for batch in slice_batches(batches):
        word_hashes, offsets = term_hashes(batch["text"])
        candidates = {}
        for passages in iter_passages(word_hashes, offsets):
            cosines = compute_cosines(passages)
            passage_indices, query_indices = np.divmod(
                np.flatnonzero(cosines >= criteria.min_cosine), len(query_vectors)
            )
            hit_columns = (
                passages.text[passage_indices],
                items.query_items[query_indices],
                passages.word[passage_indices],
                cosines[passage_indices, query_indices],
            )
            for row_idx, item_idx, *hit in zip(
                *(column.tolist() for column in hit_columns)
            ):
                candidates.setdefault((row_idx, item_idx), []).append(hit)
        best_leaks = {
            (row_idx, item_idx): metrics
            for (row_idx, item_idx), hits in candidates.items()
            if (
                metrics := get_verifier(item_idx).best_leak(
                    word_hashes[offsets[row_idx] : offsets[row_idx + 1]], hits
                )
            )
        }
        for (row_idx, item_idx), span in ngram_index.longest(
            word_hashes, offsets
        ).items():
            if (row_idx, item_idx) not in best_leaks:
                best_leaks[row_idx, item_idx] = score_exact_match(
                    item_idx,
                    word_hashes[offsets[row_idx] : offsets[row_idx + 1]],
                    *span,
                )
        leaks = [
            (batch["doc_id"][row_idx].as_py(), items.ids[item_idx], *metrics)
            for (row_idx, item_idx), metrics in best_leaks.items()
        ]
        if leaks:
            yield dict(
                zip(
                    (column.split()[0] for column in _LEAK_SCHEMA.split(", ")),
                    zip(*leaks),
                )
            )


def common_subsequence_length(left: np.ndarray, right: np.ndarray) -> int:
    """Compute the LCS length using the bit-parallel algorithm of Crochemore et al. (2001).

    `left` is processed in chunks to keep the bitmasks small.
    """
    length = 0
    carries = [0] * len(right)
    right = right.tolist()
    for start in range(0, len(left), 4096):
        chunk = left[start : start + 4096].tolist()
        position_masks = {}
        for pos, word in enumerate(chunk):
            position_masks[word] = position_masks.get(word, 0) | 1 << pos
        row_bits = full_mask = (1 << len(chunk)) - 1
        for step, word in enumerate(right):
            matches = row_bits & position_masks.get(word, 0)
            total = row_bits + matches + carries[step]
            row_bits, carries[step] = (
                total | row_bits - matches
            ) & full_mask, total >> len(chunk)
        length += len(chunk) - row_bits.bit_count()
    return length


class _NgramIndex:
    """64-bit hash index of all n-grams of `length` words in the items, both with and without their middle lines."""

    def __init__(self, items: _BenchmarkBlock, length: int):
        self._length = length
        self._of_item = [
            np.union1d(*map(self._hash_runs, variants))
            for variants in zip(items.words, items.outer_lines)
        ]
        self._hashes, self._items = np.concatenate(
            self._of_item
        ), arrays.parent_indices(list(map(len, self._of_item)))
        self._slot_is_used = np.zeros(latent_space.NUM_FEATURES, bool)
        self._slot_is_used[to_feature_indices(self._hashes)] = True

    def longest(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], tuple[int, int]]:
        """Return the longest (start, end) span of consecutive shared n-grams for each matching (text, item) pair."""
        hashes = self._hash_runs(word_hashes)
        longest_spans = {}
        positions = np.flatnonzero(self._slot_is_used[to_feature_indices(hashes)])
        row_indices = np.searchsorted(offsets, positions, "right") - 1
        is_match = (positions + self._length <= offsets[row_indices + 1]) & np.isin(
            hashes[positions], self._hashes
        )
        hashes = hashes[positions][is_match]
        starts = (positions - offsets[row_indices])[is_match]
        row_indices = row_indices[is_match]
        for item_idx in np.unique(self._items[np.isin(self._hashes, hashes)]).tolist():
            item_matches = np.flatnonzero(np.isin(hashes, self._of_item[item_idx]))
            run_offsets = arrays.find_run_offsets(
                row_indices[item_matches],
                starts[item_matches] - np.arange(len(item_matches)),
            )
            first_matches = item_matches[run_offsets[:-1]]
            sizes = np.diff(run_offsets) + self._length - 1
            spans = zip(
                row_indices[first_matches].tolist(),
                starts[first_matches].tolist(),
                sizes.tolist(),
            )
            for row_idx, start, size in sorted(spans, key=lambda span: -span[2]):
                longest_spans.setdefault((row_idx, item_idx), (start, start + size))
        return longest_spans

    def _hash_runs(self, word_hashes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(word_hashes) - self._length + 1, 0), np.uint64)
        for shift, multiplier in enumerate(
            arrays.generate_hash_multipliers(self._length)
        ):
            hashes += word_hashes[shift : shift + len(hashes)] * multiplier
        return hashes


class _LeakVerifier:
    """Verifies candidate leaks of one benchmark item using exact word overlap."""

    def __init__(
        self,
        item_words: np.ndarray,
        answer_words: np.ndarray,
        idf: np.ndarray,
        criteria: LeakCriteria,
    ):
        self._words = item_words
        self._counts = Counter(item_words.tolist())
        self._idf = idf
        self._criteria = criteria
        answer_terms = np.unique(answer_words if len(answer_words) else item_words)
        weights = idf[to_feature_indices(answer_terms)].astype(float)
        self._answer = dict(
            zip(answer_terms.tolist(), (weights / weights.sum()).tolist())
        )
        self._answer_reach = 2 * len(answer_words) + STRIDE if len(answer_words) else 0

    def best_leak(self, doc_words: np.ndarray, hits: list) -> tuple:
        """Return the best span near any (word offset, cosine) hit and its metrics, or () if none meets the criteria."""
        item_length = len(self._words)
        cosine_by_pos = {}
        leaks = []
        margin = item_length // 4 + 1
        for pos, cosine in hits:
            pos -= pos % max(item_length // 2, 1)
            cosine_by_pos[pos] = max(cosine_by_pos.get(pos, 0.0), min(cosine, 1.0))
        for pos, cosine in cosine_by_pos.items():
            region_start = max(0, pos - item_length)
            region_end = pos + 2 * (STRIDE + item_length)
            if not self._has_the_words(
                doc_words[
                    max(0, region_start - margin) : region_end
                    + margin
                    + self._answer_reach
                ]
            ):
                continue
            window_start = region_start + self._densest(
                doc_words[region_start:region_end]
            )
            start = max(0, window_start - margin)
            end = min(len(doc_words), window_start + item_length + margin)
            lcs_length, answer_coverage = self.overlap(doc_words, start, end)
            if self._criteria.are_met(lcs_length, item_length, answer_coverage):
                leaks.append(
                    (
                        start,
                        end,
                        round(cosine, 3),
                        lcs_length / item_length,
                        answer_coverage,
                    )
                )
        return max(leaks, key=lambda leak: (leak[3], leak[4], leak[2]), default=())

    def overlap(self, doc_words: np.ndarray, start: int, end: int) -> tuple[int, float]:
        """Return the LCS length of the span and the item, and the answer coverage in or just after the span."""
        lcs_length = common_subsequence_length(self._words, doc_words[start:end])
        return lcs_length, self._answered(
            set(doc_words[start : end + self._answer_reach].tolist())
        )

    def _answered(self, unique_words: set[int]) -> float:
        return round(
            sum(map(self._answer.get, unique_words.intersection(self._answer)), 0.0), 6
        )

    def _has_the_words(self, region: np.ndarray) -> bool:
        """Check whether the region meets the criteria ignoring word order and distance, as a cheap prefilter."""
        unique_words = set(region.tolist())
        n_common_words = sum(
            map(self._counts.get, unique_words.intersection(self._counts))
        )
        return self._criteria.are_met(
            n_common_words, len(self._words), self._answered(unique_words)
        )

    def _densest(self, region: np.ndarray) -> int:
        """Return the start offset of the item-length window with the highest IDF-weighted overlap with the item."""
        cumulative_weights = np.cumsum(
            np.append(
                0.0,
                np.isin(region, self._words) * self._idf[to_feature_indices(region)],
            )
        )
        window_size = min(len(self._words), len(region))
        return int(
            np.argmax(
                cumulative_weights[window_size:] - cumulative_weights[:-window_size]
            )
        )
