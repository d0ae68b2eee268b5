"""Compression-based language identification: a text compresses best with a dictionary in its own language."""

from collections.abc import Iterator, Mapping

import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    substring,
    when,
    xxhash64,
)

from sensorlake.llm.corpus import select_texts
from sensorlake.llm.tasks import map_batches, slice_batches

UNDETERMINED = "und"

# Compress long texts in chunks; otherwise back-references would soon point to the text instead of the dictionary.
_PART_BYTES = 2048


def train_dictionaries(
    labelled_texts: DataFrame,
    max_examples: int = 256,
    excerpt_chars: int = 512,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content zstd dictionary for each language from (text, lang) rows.

    Each dictionary concatenates excerpts from the middle of up to `max_examples` texts. Texts are sampled by hash,
    so the result is independent of row order and partitioning. Duplicates count once, and rows with a null language
    or no letters are ignored. Raises ValueError if there are more than `max_languages` languages. Together, the
    three limits bound the model size.
    """
    excerpt_start = greatest(lit(1), ((length("text") - excerpt_chars) / 2).cast("int"))
    excerpts = labelled_texts.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        "lang",
        xxhash64("text").alias("draw"),
        substring("text", excerpt_start, excerpt_chars).alias("excerpt"),
    )
    # Keeping one row per hash bucket allows partial aggregation, even with skewed languages or many duplicates.
    bucket = pmod("draw", lit(max_examples))
    sample = excerpts.groupBy("lang", bucket).agg(
        min_by("excerpt", "draw").alias("excerpt")
    )
    concatenated_excerpts = array_join(array_sort(collect_list("excerpt")), " ")
    rows = sample.groupBy("lang").agg(concatenated_excerpts).take(max_languages + 1)
    if len(rows) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    return {
        lang: pc.utf8_lower(content).as_py().encode() for lang, content in sorted(rows)
    }


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    level: int = 5,
) -> DataFrame:
    """Identify the language of each (doc_id, text) row, returning doc_id, closest_lang, margin, rejected and lang.

    The full text is lowercased and compressed once per dictionary. `closest_lang` is the language with the smallest
    output, with ties broken by name. `margin` (0 to 1) is the fraction of bytes saved relative to the runner-up, or
    to compression without a dictionary if there is only one language. If it is below `min_margin`, `rejected` is
    true and `lang` is `und`. Null texts and texts with no letters get `und` in both language columns and margin 0,
    as do all texts if `dictionaries` is empty. Rows are classified independently, so null or duplicate ids are safe.
    """
    schema = "doc_id long, closest_lang string, margin double"
    ranked = map_batches(
        select_texts(documents),
        _rank_languages,
        schema,
        dictionaries=dict(dictionaries),
        level=level,
    )
    is_rejected = (col("margin") < min_margin) | (col("closest_lang") == UNDETERMINED)
    return ranked.withColumns(
        {
            "rejected": is_rejected,
            "lang": when(is_rejected, UNDETERMINED).otherwise(col("closest_lang")),
        }
    )


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=level)
    return zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_content_size=False
    )


def _rank_languages(
    batches, dictionaries: dict[str, bytes], level: int
) -> Iterator[dict]:
    compressors = {
        lang: _build_compressor(content, level)
        for lang, content in dictionaries.items()
    }
    baseline_compressor = zstandard.ZstdCompressor(
        level=level, write_content_size=False
    )

    def classify(text: bytes) -> tuple[str, float]:
        chunks = [
            text[offset : offset + _PART_BYTES]
            for offset in range(0, len(text), _PART_BYTES)
        ]

        def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(len(compressor.compress(chunk)) for chunk in chunks)

        (best_size, lang), *others = sorted(
            (compressed_size(compressor), lang)
            for lang, compressor in compressors.items()
        )
        runner_up_size = (
            others[0][0] if others else compressed_size(baseline_compressor)
        )
        return lang, max(0.0, 1 - best_size / runner_up_size)

    for batch in slice_batches(batches):
        has_letter = pc.match_substring_regex(batch["text"], r"\p{L}").to_pylist()
        texts = pc.utf8_lower(batch["text"]).cast("binary").to_pylist()
        langs, margins = zip(
            *(
                classify(text) if valid and compressors else (UNDETERMINED, 0.0)
                for text, valid in zip(texts, has_letter)
            )
        )
        yield {"doc_id": batch["doc_id"], "closest_lang": langs, "margin": margins}
