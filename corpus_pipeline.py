"""Preprocess raw documents into training tokens: quality filtering, line dedup, near-dedup, decontamination and BPE.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT

Every stage takes (spark, docs, data_dir) and processes the output of the previous stage. All but the last preserve
the input columns. Every stage accepts an empty table and nulls in lang, source or n_chars. Filter results are joined
on doc_id with null-safe equality, so rows with the same id, or a null id, are all dropped if any of them is rejected.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count, length, struct, when

from sensorlake.llm import bpe
from sensorlake.llm.corpus import read_corpus, read_text_table
from sensorlake.llm.decontamination import LeakCriteria, find_leaks
from sensorlake.llm.line_dedup import remove_repeated_lines
from sensorlake.llm.near_duplicates import find_near_duplicates
from sensorlake.llm.quality_rules import evaluate_quality
from sensorlake.operators.joins import broadcast_if_small
from sensorlake.session import session_scope
from sensorlake.sources.scratch import IterationState, materialize, scratch_scope


def _filter_by_doc_ids(docs: DataFrame, matches: DataFrame, how: str) -> DataFrame:
    ids = broadcast_if_small(materialize(matches.select("doc_id")))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or an outlier for its language and source."""
    return _filter_by_doc_ids(
        docs, evaluate_quality(docs).filter("NOT kept"), "left_anti"
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines that are 80% similar to an earlier line, update n_chars, and drop documents left without words.

    Texts that were already null or blank are unchanged.
    """
    cleaned = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row")), carried=("row",)
    )
    shortened = col("n_removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(shortened, length("text")).otherwise(col("row.n_chars"))
        )
    return (
        cleaned.filter(~shortened | col("text").rlike(r"[^\x20\x09-\x0D]"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate 80% similar documents, keeping one copy of the lowest doc_id. Blank texts are never grouped."""
    dedup_results = find_near_duplicates(docs).filter("doc_id IS NOT NULL")
    id_stats = dedup_results.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    unique_id_docs = _filter_by_doc_ids(
        docs, id_stats.filter("NOT kept OR rows > 1"), "left_anti"
    )
    duplicate_id_docs = _filter_by_doc_ids(
        docs, id_stats.filter("kept AND rows > 1"), "left_semi"
    )
    return unique_id_docs.union(duplicate_id_docs.dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table, a paraphrase, or 8 consecutive words of one.

    The n-gram is short because line dedup leaves only the start and end of an item. Null and empty texts are kept.
    """
    leaks = find_leaks(
        docs, read_text_table(spark, data_dir, "benchmark"), LeakCriteria(run_words=8)
    )
    return _filter_by_doc_ids(docs, leaks, "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return doc_id, n_tokens and the packed `tokens` for each row. Null and empty texts produce no tokens."""
    return bpe.encode_documents(docs, bpe.load_tokenizer())


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents` and return the tokens. Each stage is checkpointed to shared storage as Parquet."""
    docs = read_corpus(spark, data_dir)
    checkpoint = IterationState(spark, "corpus")
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpoint.store(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args()
    with session_scope() as spark, scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output, compression="zstd")


if __name__ == "__main__":
    main()
