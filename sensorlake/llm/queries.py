"""Queries that run each text operator on the full tables in a data directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from sensorlake.llm import (
    bpe,
    decontamination,
    language_id,
    line_dedup,
    secret_scan,
    toxicity,
)
from sensorlake.llm.corpus import read_corpus, read_text_table
from sensorlake.llm.near_duplicates import find_near_duplicates
from sensorlake.llm.quality_rules import evaluate_quality
from sensorlake.llm.substring_dedup import remove_repeated_passages


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts and digest, plus the `spans` of all secrets, encoded or not."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    scanned = secret_scan.scan_secrets(read_corpus(spark, data_dir))
    plaintext_findings = F.filter(
        "findings", lambda finding: size(finding["encodings"]) == 0
    )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter(plaintext_findings, lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scanned.select(
        "doc_id",
        *map(count_findings, secret_scan.RULES),
        sha2(format_spans(plaintext_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        "n_layers",
        "is_bomb",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document is contaminated by a `benchmark` item, with metrics for its most complete match."""
    benchmark = read_text_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(read_corpus(spark, data_dir), benchmark)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, the digest of its token ids and the digest of the decoded text."""
    tokenizer = bpe.load_tokenizer()
    encoded = bpe.encode_documents(read_corpus(spark, data_dir), tokenizer)
    encoded = encoded.withColumn("ids_sha256", sha2("tokens", 256))
    decoded = bpe.decode_documents(encoded, tokenizer, "n_tokens", "ids_sha256")
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", sha2("text", 256).alias("decoded_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and its language/source outlier check."""
    return evaluate_quality(read_corpus(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum id in each document's connected component at 85% similarity, and whether it has that id."""
    return find_near_duplicates(read_corpus(spark, data_dir), min_percent=85)


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity on the `labels.toxic` scale and whether it exceeds the lowest grade."""
    documents = read_corpus(spark, data_dir)
    labels = read_text_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    scored = toxicity.score_severity(
        documents, toxicity.train_severity_model(documents, labels)
    )
    return scored.select(
        "doc_id", (col("grade") > 0).alias("toxic"), "expected_severity", "grade"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and margin. A third of the corpus is `held_out` from training."""
    documents = read_corpus(spark, data_dir)
    held_out = expr("crc32(cast(doc_id AS string)) % 3 <=> 1")
    predictions = language_id.identify_languages(
        documents, language_id.train_dictionaries(documents.filter(~held_out))
    )
    renamed = predictions.withColumnsRenamed(
        {"closest_lang": "lang_pred", "margin": "score"}
    )
    return renamed.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines at least 80% similar to an earlier line, returning each document's text and what was removed."""
    return line_dedup.remove_repeated_lines(
        read_text_table(spark, data_dir, "documents")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return per-document counts and a digest of the remainder."""
    deduplicated = remove_repeated_passages(
        read_text_table(spark, data_dir, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
