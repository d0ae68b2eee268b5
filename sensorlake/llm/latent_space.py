"""TF-IDF weighting and latent semantic analysis of passages, using a distributed randomised SVD.

Terms are hashed to a fixed number of feature indices (slots), so only the compute cost grows with the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from sensorlake.llm import arrays
from sensorlake.llm.tasks import map_batches, slice_batches, sum_over_partitions
from sensorlake.llm.words import term_hashes

NUM_FEATURES = 1 << 20
PADDING_INDEX = NUM_FEATURES
# Words per stride. A passage spans two strides, so consecutive passages overlap by half.
STRIDE = 16

_PASSAGES_PER_BATCH = 512
_PASSAGES_PER_BAND = 8192
# Eigenvalues below this fraction of the largest are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-6
# A band is a block of sparse matrix rows. For each stride it stores the vocabulary indices (`terms`), their count,
# and the squared scale of the passage starting at that stride, or 0 if none starts there.
_BAND_SCHEMA = "terms binary, sizes binary, scales binary"


def to_feature_indices(terms: np.ndarray) -> np.ndarray:
    return (terms & (NUM_FEATURES - 1)).astype(np.int32)


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the smoothed IDF of each feature over all texts (0 for `PADDING_INDEX`) and the total word count."""
    counts = sum_over_partitions(
        texts.select("text"), _count_document_frequencies, (NUM_FEATURES + 2,)
    )
    n_texts, n_words = counts[NUM_FEATURES:]
    return np.append(np.log((2 + n_texts) / (1 + counts[:NUM_FEATURES])), 0).astype(
        np.float32
    ), int(n_words)


def _count_document_frequencies(batches) -> np.ndarray:
    """Return the document frequency of each feature, followed by the text count and the word count."""
    counts = np.zeros(NUM_FEATURES + 2, np.int64)
    for batch in slice_batches(batches):
        terms, offsets = term_hashes(batch["text"])
        text_feature_keys = np.sort(
            arrays.parent_indices(np.diff(offsets)) * NUM_FEATURES
            + to_feature_indices(terms)
        )
        np.add.at(
            counts,
            text_feature_keys[arrays.find_run_offsets(text_feature_keys)[:-1]]
            & (NUM_FEATURES - 1),
            1,
        )
        counts[NUM_FEATURES:] += len(batch), len(terms)
    return counts


@dataclass(frozen=True)
class Passages:
    """A batch of overlapping passages.

    `strides` holds the feature indices of each stride. For each passage, `first` is the index of its first stride,
    `text` is the index of its source text, and `word` is the offset of its first word.
    """

    strides: np.ndarray
    first: np.ndarray
    text: np.ndarray
    word: np.ndarray

    def slots(self) -> np.ndarray:
        return np.hstack([self.strides[self.first], self.strides[self.first + 1]])


def iter_passages(
    terms: np.ndarray, offsets: np.ndarray, batch_size: int = _PASSAGES_PER_BATCH
) -> Iterator[Passages]:
    """Yield passages covering every word of the texts, in batches of at most `batch_size`."""
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum((lengths - 1) // STRIDE, 1), 0)
    stride_offsets = arrays.sizes_to_offsets(counts + (counts > 0))
    padded = np.full(stride_offsets[-1] * STRIDE, PADDING_INDEX, np.int32)
    padded[arrays.concat_ranges(stride_offsets[:-1] * STRIDE, lengths)] = (
        to_feature_indices(terms)
    )
    first_stride = arrays.concat_ranges(stride_offsets[:-1], counts)
    text_idx = arrays.parent_indices(counts)
    passage_idx = arrays.concat_ranges(0, counts)
    for start in range(0, len(first_stride), batch_size):
        batch = slice(start, start + batch_size)
        strides = padded.reshape(-1, STRIDE)[
            first_stride[start] : first_stride[batch][-1] + 2
        ]
        yield Passages(
            strides,
            first_stride[batch] - first_stride[start],
            text_idx[batch],
            passage_idx[batch] * STRIDE,
        )


def pad_rows(slots: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pad variable-length lists of feature indices into a matrix with one row per list."""
    rows = np.full((len(sizes), sizes.max()), PADDING_INDEX, np.int32)
    rows[np.arange(sizes.max()) < sizes[:, None]] = slots
    return rows


def compute_tfidf_norms(slots: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of the TF-IDF vector for each row of feature indices."""
    sorted_slots = np.sort(slots, axis=1).ravel()
    is_run_start = np.ones(len(sorted_slots) + 1, bool)
    is_run_start[1:-1] = sorted_slots[1:] != sorted_slots[:-1]
    is_run_start[:: slots.shape[1]] = True
    run_offsets = np.flatnonzero(is_run_start)
    weights = idf[sorted_slots[run_offsets[:-1]]] * np.diff(run_offsets).astype(
        np.float32
    )
    return np.sqrt(
        np.add.reduceat(
            weights**2,
            np.searchsorted(run_offsets, np.arange(len(slots)) * slots.shape[1]),
        )
    )


def _build_vocabulary_index(vocabulary: np.ndarray) -> np.ndarray:
    """Map each feature index to its vocabulary index, or to `len(vocabulary)` if it is out of vocabulary."""
    vocab_index = np.full(
        NUM_FEATURES + 1, len(vocabulary), np.min_scalar_type(len(vocabulary))
    )
    vocab_index[vocabulary] = np.arange(len(vocabulary))
    return vocab_index


class Projection:
    """Projects rows of feature indices, as TF-IDF vectors, onto `basis`, which has one row per `vocabulary` entry."""

    def __init__(self, vocabulary: np.ndarray, idf: np.ndarray, basis: np.ndarray):
        self._rows = _build_vocabulary_index(vocabulary)
        self._vectors = np.vstack(
            [basis * idf[vocabulary, None], np.zeros(basis.shape[1])]
        ).astype(np.float32)

    def __call__(self, slots: np.ndarray) -> np.ndarray:
        projected = np.zeros((len(slots), self._vectors.shape[1]), np.float32)
        for row_indices in self._rows[slots].T:
            projected += self._vectors.take(row_indices, axis=0)
        return projected


def build_passage_matrix(
    texts: DataFrame, vocabulary: np.ndarray, idf: np.ndarray, weight: float
) -> DataFrame:
    """Return the TF-IDF vectors of all passages, scaled to L2 norm `weight`, as bands of a sparse matrix."""

    def vectorise_passages(batches) -> Iterator[dict]:
        vocab_index = _build_vocabulary_index(vocabulary)
        for batch in slice_batches(batches):
            for passages in iter_passages(
                *term_hashes(batch["text"]), _PASSAGES_PER_BAND
            ):
                yield _serialise_band(
                    vocab_index,
                    passages.strides,
                    passages.first,
                    weight / compute_tfidf_norms(passages.slots(), idf),
                )

    return map_batches(texts.select("text"), vectorise_passages, _BAND_SCHEMA)


def _serialise_band(
    vocab_index: np.ndarray,
    strides: np.ndarray,
    first_stride: np.ndarray,
    scales: np.ndarray,
) -> dict:
    terms = vocab_index[strides]
    squared_scales = np.zeros(len(strides), np.float32)
    squared_scales[first_stride] = scales**2
    in_vocab = terms != vocab_index[PADDING_INDEX]
    columns = {
        "terms": terms[in_vocab],
        "sizes": in_vocab.sum(1, dtype=np.int32),
        "scales": squared_scales,
    }
    return {name: [values.tobytes()] for name, values in columns.items()}


def _build_bands(batches, vocabulary: np.ndarray, idf: np.ndarray) -> Iterator[dict]:
    """Build bands from non-overlapping passages, encoding each as one stride followed by an empty stride."""
    vocab_index = _build_vocabulary_index(vocabulary)
    for batch in batches:
        slots = pad_rows(
            batch["slots"].flatten().to_numpy(),
            batch["slots"].value_lengths().to_numpy(),
        )
        strides = np.hstack([slots, np.full_like(slots, PADDING_INDEX)]).reshape(
            -1, slots.shape[1]
        )
        yield _serialise_band(
            vocab_index,
            strides,
            2 * np.arange(len(slots)),
            batch["weight"].to_numpy() / compute_tfidf_norms(slots, idf),
        )


def right_singular_vectors(
    passages: DataFrame,
    vocabulary: np.ndarray,
    idf: np.ndarray,
    rank: int,
    power_steps: int = 2,
    corpus: DataFrame | None = None,
) -> np.ndarray:
    """Compute the leading right singular vectors of the passage-by-vocabulary matrix A.

    Each row of `passages` has its feature indices (`slots`) and a `weight`, the L2 norm its TF-IDF vector is scaled
    to. `corpus`, the output of `build_passage_matrix`, adds more rows to A. Following Halko, Martinsson and Tropp
    (2011), a random basis is orthonormalised and multiplied by A'A for `power_steps` iterations (at least one). The
    vectors are recovered from the final product with the Nyström method. Each multiplication is one Spark job that
    sums the per-task partial products.
    """
    bands = map_batches(
        passages, _build_bands, _BAND_SCHEMA, vocabulary=vocabulary, idf=idf
    )
    bands = bands if corpus is None else corpus.union(bands)
    product = np.random.default_rng(0).standard_normal(
        (len(vocabulary), min(rank + 8, len(vocabulary)))
    )
    for _ in range(max(power_steps, 1)):
        basis, _ = np.linalg.qr(product)
        product = _compute_gram_product(bands, vocabulary, idf, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    gram_factor = (
        product
        @ eigenvectors
        / np.sqrt(np.maximum(eigenvalues, _ROUNDING_TOLERANCE * eigenvalues[-1]))
    )
    return np.linalg.svd(gram_factor, full_matrices=False)[0][:, :rank]


def _compute_gram_product(
    bands: DataFrame, vocabulary: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    weights = idf[vocabulary, None]
    vectors = np.ascontiguousarray(basis * weights, np.float32)
    return weights * sum_over_partitions(
        bands, _compute_partial_gram_product, basis.shape, vectors=vectors
    )


def _compute_partial_gram_product(batches, vectors: np.ndarray) -> np.ndarray:
    partial_product = np.zeros_like(vectors)
    dtypes = (np.min_scalar_type(len(vectors)), np.int32, np.float32)
    for batch in batches:
        for band in zip(*batch.columns):
            terms, sizes, scales = (
                np.frombuffer(value.as_buffer(), dtype)
                for value, dtype in zip(band, dtypes)
            )
            stride_vectors = arrays.sum_rows(vectors, terms, sizes)
            passage_vectors = stride_vectors[:-1] + stride_vectors[1:]
            passage_vectors *= scales[:-1, None]
            # Multiply by the transpose: each stride gets the sum of the two passages that contain it.
            stride_vectors[0], stride_vectors[-1] = (
                passage_vectors[0],
                passage_vectors[-1],
            )
            np.add(passage_vectors[:-1], passage_vectors[1:], out=stride_vectors[1:-1])
            counts = np.bincount(terms)
            stride_indices = arrays.parent_indices(sizes)[
                np.argsort(terms, kind="stable")
            ]
            present_terms = np.flatnonzero(counts)
            partial_product[present_terms] += arrays.sum_rows(
                stride_vectors, stride_indices, counts[present_terms]
            )
    return partial_product
