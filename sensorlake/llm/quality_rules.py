"""Quality filters for documents that are too short, too repetitive, or outliers for their language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    inline,
    isnull,
    least,
    length,
    lit,
    min_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from sensorlake.llm.corpus import select_texts, evaluate_once, split_words, workspace
from sensorlake.llm.robust_covariance import RobustCovariance, chi_square_quantile
from sensorlake.operators.joins import broadcast_if_small
from sensorlake.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

BASE_STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Per-document feature vector. Log and arcsine square root transforms make the features approximately normal; each
# divisor is the size of a negligible difference in that feature.
FEATURES = {
    "word_length": "ln(word_chars / n_words) / 0.04",
    "symbol_share": "asin(sqrt(n_symbols / word_chars)) / 0.03",
    "capital_share": "asin(sqrt(n_capitals / word_chars)) / 0.04",
    "non_letter_share": "asin(sqrt(n_non_letters / word_chars)) / 0.04",
    "stutter_share": "asin(sqrt(n_stutters / n_words)) / 0.04",
}
# Ratios are noisy for texts with fewer words than this, so their squared distance is scaled down proportionally.
STEADY_WORDS = 60


def _array_indices(array: Column, drop_last: int = 0) -> Column:
    count = size(array) - drop_last
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, once per position. Sorting makes duplicate n-grams adjacent."""

    def build_ngram(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start + 1, WINDOW_WORDS), " ").alias("words"),
            start.alias("at"),
        )

    def find_repeated_starts(ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(ngrams, i - 1)["words"], get(ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(ngrams, has_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    ngrams = sort_array(transform(_array_indices(words, WINDOW_WORDS - 1), build_ngram))
    return evaluate_once(
        evaluate_once(ngrams, find_repeated_starts), count_covered_words
    )


def _compute_word_statistics(words: Column) -> Column:
    def compute_from_hashes(hashes: Column) -> Column:
        starts = _array_indices(hashes, WINDOW_WORDS - 1)
        ngram_hashes = transform(
            starts, lambda start: xxhash64(F.slice(hashes, start + 1, WINDOW_WORDS))
        )
        # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
        all_distinct = size(array_distinct(ngram_hashes)) > size(hashes) - WINDOW_WORDS
        return struct(
            size(words).alias("n_words"),
            length(array_join(words, "")).alias("word_chars"),
            when(all_distinct, 0)
            .otherwise(_count_repeated_ngram_words(words))
            .alias("n_repeat_words"),
            size(
                F.filter(hashes, lambda word_hash, i: word_hash == get(hashes, i - 1))
            ).alias("n_stutters"),
        )

    return evaluate_once(
        transform(words, lambda word: xxhash64(word)), compute_from_hashes
    )


def compute_text_statistics(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute per-row text statistics and set `base_failed` for texts that are too short or too repetitive.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line, `n_repeat_words` counts words inside any
    eight-word window that occurs more than once, and `n_stutters` counts words equal to the preceding word.
    """
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count_exprs = {
        "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
        "n_dup_lines": evaluate_once(
            lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
    }
    counts = select_texts(documents, *passthrough_cols).select(
        "doc_id",
        *passthrough_cols,
        inline(transform(F.array(split_words(text)), _compute_word_statistics)),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    counts_as_long = counts.withColumns(
        {
            name: col(name).cast("long")
            for name in counts.columns[1 + len(passthrough_cols) :]
        }
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return counts_as_long.withColumn("base_failed", F.expr(base_failed_sql))


def _build_cohort_fallbacks(points: DataFrame, min_cohort_size: int) -> DataFrame:
    """Map each `own` cohort to itself (breadth 0), its language (1) and the corpus (2), dropping undersized levels."""
    sizes = points.groupBy("own", "language").count()
    fallbacks = sizes.selectExpr(
        "own", "count", "posexplode(array(own, language, 0L)) AS (breadth, cohort)"
    )
    eligible_cohorts = (
        fallbacks.groupBy("cohort")
        .agg(F.sum("count").alias("size"))
        .filter(col("size") >= min_cohort_size)
    )
    return fallbacks.join(eligible_cohorts, "cohort", "left_semi").drop("count")


def evaluate_quality(
    documents: DataFrame,
    support_fraction: float = 0.7,
    false_positive_rate: float = 1e-5,
    min_cohort_size: int = 50,
) -> DataFrame:
    """Apply the base quality rules and outlier detection to each (doc_id, text, lang, source) row.

    The result has one row per input row: doc_id, the `BASE_STATISTIC_COLUMNS`, base_failed, kept and distance.

    For each language and source, a robust centre and covariance of the `FEATURES` are estimated from all documents
    that pass the base rules, treating the most concentrated `support_fraction` of them as inliers. A document is kept
    if it passes those rules and its Mahalanobis `distance` is within the threshold that inliers exceed at
    `false_positive_rate`. A source with fewer than `min_cohort_size` documents in a language falls back to the whole
    language, and a language that small falls back to the corpus. If that is also too small, only the base rules apply.

    `distance` is null where no estimate was used. Null and empty texts have no words and fail. A null language or
    source is treated as a regular value. Every row is counted and evaluated, even if its id is null or duplicated.
    """
    estimator = RobustCovariance(list(FEATURES), support_fraction)
    max_squared_distance = chi_square_quantile(1 - false_positive_rate, len(FEATURES))
    with workspace(documents.sparkSession, "quality") as scratch:
        lang_source_key = xxhash64(isnull("lang"), "lang", isnull("source"), "source")
        cohort_keys = {"own": lang_source_key, "language": xxhash64("lang")}
        statistics = scratch.store(
            compute_text_statistics(documents, "lang", "source")
            .withColumns(cohort_keys)
            .drop("lang", "source")
        )
        feature_exprs = (
            f"if(base_failed, NULL, {sql}) AS {name}" for name, sql in FEATURES.items()
        )
        with_features = statistics.selectExpr("*", *feature_exprs)
        points = with_features.filter("NOT base_failed").select(
            "own", "language", *FEATURES
        )

        fallbacks = scratch.store(_build_cohort_fallbacks(points, min_cohort_size))
        scoring_cohorts = scratch.store(
            fallbacks.groupBy("own").agg(min_by("cohort", "breadth").alias("cohort"))
        )
        training_cohorts = fallbacks.join(
            scoring_cohorts.select("cohort").distinct(), "cohort"
        )
        training_points = scratch.store(
            points.join(broadcast_if_small(training_cohorts), "own").select(
                "cohort", *FEATURES
            )
        )
        models = estimator.fit(training_points, scratch)

        with_cohorts = with_features.join(
            broadcast_if_small(scoring_cohorts), "own", "left"
        )
        scored = estimator.with_distance(
            with_cohorts, broadcast_if_small(models), "left"
        )
        squared_distance = col("squared_distance") * least(
            lit(1.0), col("n_words") / STEADY_WORDS
        )
        is_kept = ~col("base_failed") & coalesce(
            squared_distance <= max_squared_distance, lit(True)
        )
        distance = F.round(sqrt(squared_distance), 6)
        return materialize(
            scored.select(
                "doc_id",
                *BASE_STATISTIC_COLUMNS,
                "base_failed",
                is_kept.alias("kept"),
                distance.alias("distance"),
            )
        )
