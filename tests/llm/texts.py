"""Synthetic text generators and helpers for the text operator tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
SYLLABLES = "ba co di fu ge ha ji ko lu me na po qui ra se ti vo wa xe zu".split()

# The operators' output and intermediate column names, added to test inputs to expose name collisions.
CLASHING_COLUMNS = (
    "kept size block digest tokens words lines removed row root bucket count distance cohort own terms score grade "
    "n_words host path rule verdict listed findings leaf margin item_id"
).split()


def words(count: int, seed: int | str, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: int | str, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(count, seed, syllables))


def replace_random_words(text: str, count: int, seed: int | str) -> str:
    """Replace `count` randomly chosen words in `text` with random tokens."""
    tokens, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(tokens)), count):
        tokens[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(tokens)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows and append `CLASHING_COLUMNS`."""
    full_rows = [
        (*row, "en", "web")[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in full_rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS)
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}
