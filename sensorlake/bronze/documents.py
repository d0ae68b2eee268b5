"""Parse Bronze documents with explicit schemas, and select the latest document among a feed's reruns.

These functions operate on DataFrames with the bronze_files schema. A malformed body never fails a job:
anything that cannot be parsed becomes null.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    transform,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from sensorlake.functions.metrics import METRIC_NAMES
from sensorlake.operators.joins import broadcast_if_small
from sensorlake.operators.tasks import repartition_if_small_scan
from sensorlake.schemas import (
    POSITION_FIELDS,
    RAW_READING,
    READING_FIELDS,
    STRING,
    schema_of,
)

FEED_DAY_KEYS = ("feed_id", "run_date")

_SUPERSEDED_CONDITION = (
    "feed_id = rerun_feed AND run_date = rerun_date AND object_key < latest_key"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_SHALLOW_SCHEMA = schema_of(
    sensor_count=STRING,
    reading_count=STRING,
    interval_seconds=STRING,
    readings=ArrayType(STRING),
)
# The sentinel is random so that a body cannot forge it to close its JSON envelope early or open another.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(16)}"


def _parse_json_object(schema: StructType, body: Column | str = "body") -> Column:
    """Parse the body into a struct, or return null if it is not exactly one complete JSON object.

    Spark's parser ignores everything after the first value. To detect trailing text, wrap the body in an array with
    a sentinel as the second element: trailing text either breaks the syntax or displaces the sentinel.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['), body, lit(f',{{"{_SENTINEL_FIELD}":""}}]}}')
    )
    schema_with_sentinel = StructType(
        [*schema, *schema_of(**{_SENTINEL_FIELD: STRING})]
    )
    values = from_json(
        envelope,
        schema_of(**{_SENTINEL_FIELD: ArrayType(schema_with_sentinel)}),
        _STRICT_JSON_OPTIONS,
    )[_SENTINEL_FIELD]
    # Filtering a one-element array lets the sentinel check and the result share a single parse.
    validated = F.filter(
        array(values), lambda parsed: get(parsed, 1)[_SENTINEL_FIELD].isNotNull()
    )
    return get(get(validated, 0), 0)


def is_json_value_sequence(text: Column, count: Column) -> Column:
    """Check whether the text is exactly `count` complete JSON values, each followed by a comma."""
    envelope = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['), text, lit(f'"{_SENTINEL_FIELD}"]}}')
    )
    values = from_json(
        envelope,
        schema_of(**{_SENTINEL_FIELD: ArrayType(STRING)}),
        _STRICT_JSON_OPTIONS,
    )[_SENTINEL_FIELD]
    return get(values, count.cast("int")).eqNullSafe(_SENTINEL_FIELD)


def is_valid_document_prefix(text: Column) -> Column:
    """Check whether the text is a valid document prefix that ends with the opening bracket of the readings array."""
    parsed = _parse_json_object(
        _SHALLOW_SCHEMA, concat(text, lit(f'"{_SENTINEL_FIELD}"]}}'))
    )
    return parsed["readings"].eqNullSafe(array(lit(_SENTINEL_FIELD)))


def parse_document_shallow() -> Column:
    """Extract the header counts and each reading as raw strings, or return null for a malformed body."""
    return _parse_json_object(_SHALLOW_SCHEMA)


def parse_readings_array(element_type: DataType = RAW_READING) -> Column:
    """Parse the readings array, or return null if absent. Non-object elements keep their index but have no fields."""
    typed_array = _parse_json_object(schema_of(readings=ArrayType(element_type)))[
        "readings"
    ]
    # One mistyped element fails the typed parse of the whole array. Only those documents incur a second parse.
    per_element_fallback = transform(
        parse_document_shallow()["readings"],
        lambda text: from_json(text, element_type, _STRICT_JSON_OPTIONS),
    )
    return coalesce(typed_array, per_element_fallback)


def parse_readings_as_maps() -> Column:
    """Like `parse_readings_array`, but parse each object into a map of all its fields, preserving JSON types."""
    map_type = MapType(STRING, VariantType())
    # Variants accept mistyped elements without a round trip through strings, which would quote a bare NaN.
    # They reject objects with duplicate keys, so those documents still use the string fallback.
    variants = _parse_json_object(schema_of(readings=ArrayType(VariantType())))[
        "readings"
    ]
    return coalesce(
        transform(variants, lambda element: element.try_cast(map_type)),
        parse_readings_array(map_type),
    )


def extract_raw_fields(element_col: str) -> list[Column]:
    """Extract the twelve raw string fields from a column containing one element of `parse_readings_array()`."""

    def build_field_sql(name: str) -> str:
        field = f"{element_col}.{name}"
        if name not in METRIC_NAMES + POSITION_FIELDS:
            return field
        # Strip the quotes that the parser adds around a bare NaN or Infinity.
        return f"""if({field} IN ('"NaN"', '"Infinity"', '"-Infinity"'), btrim({field}, '"'), {field})"""

    return [expr(f"{build_field_sql(name)} AS {name}") for name in READING_FIELDS]


def find_superseded_keys(documents: DataFrame) -> DataFrame:
    """Return each object_key superseded by a greater key for the same feed and day, without reading any bodies."""
    return documents.join(
        _find_reruns(documents), expr(_SUPERSEDED_CONDITION), "left_semi"
    ).select("object_key")


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document per feed and day. Reruns are rare, so a broadcast usually avoids shuffling bodies."""
    latest = documents.join(
        broadcast_if_small(_find_reruns(documents)),
        expr(_SUPERSEDED_CONDITION),
        "left_anti",
    )
    return repartition_if_small_scan(latest, scan=documents)


def _find_reruns(documents: DataFrame) -> DataFrame:
    """Return each feed and day that has multiple documents, with its latest_key."""
    return (
        documents.groupBy(
            col("feed_id").alias("rerun_feed"), col("run_date").alias("rerun_date")
        )
        .agg(
            F.min("object_key").alias("first_key"),
            F.max("object_key").alias("latest_key"),
        )
        .filter("first_key < latest_key")
        .drop("first_key")
    )
