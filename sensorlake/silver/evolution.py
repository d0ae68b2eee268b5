"""Schema evolution: preserve new sensor fields in Silver so they can be queried without a code change.

A reading with extra fields keeps its raw JSON in the `source_json` column. The table schema therefore stays fixed
regardless of which names and types appear, and every value is accessible through Spark's JSON functions.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_zip,
    btrim,
    col,
    from_json,
    inline,
    inline_outer,
    json_object_keys,
    lit,
    map_entries,
    posexplode,
    regexp_replace,
    reverse,
    size,
    substr,
    transform,
    when,
)

from sensorlake.bronze.documents import parse_document_shallow
from sensorlake.schemas import (
    RAW_READING,
    READING_FIELDS,
    SILVER_COLUMNS,
    STRING,
    schema_of,
)
from sensorlake.silver.transform import (
    DayLosses,
    LossCounter,
    current_documents,
    document_readings,
)
from sensorlake.sources.lake import SILVER_FOLDER, Lake
from sensorlake.sources.partitioned import PartitionedTable
from sensorlake.sources.scratch import materialize

_ROW_KEY = ["run_date", "sensor_id", "timestamp"]
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
# Prepended to every JSON key and string value to distinguish "5" from 5, since the parser returns both as strings.
_STRING_PREFIX = "s"


def extended_silver_table(lake: Lake) -> PartitionedTable:
    """Return the Silver table with `source_json`. The quality gate and marts accept its folder as Silver input."""
    return lake.table(
        f"{SILVER_FOLDER}_extended", schema_of(**SILVER_COLUMNS, source_json=STRING)
    )


def transform_with_schema_evolution(
    lake: Lake, documents: DataFrame, days: Sequence[date]
) -> list[DayLosses]:
    """Overwrite the given days of `extended_silver_table` with the rows that `transform_days` would write."""

    def parse_reading(text: Column) -> Column:
        has_extra_fields = (
            size(array_except(json_object_keys(text), lit(list(READING_FIELDS)))) > 0
        )
        parsed = array(from_json(text, RAW_READING))
        return transform(
            parsed,
            lambda fields: fields.withField(
                "source_json", when(has_extra_fields, text)
            ),
        )[0]

    if not days:
        return []
    table = extended_silver_table(lake)
    losses = LossCounter(days)
    raw_readings = transform(parse_document_shallow()["readings"], parse_reading)
    table.replace(
        document_readings(
            current_documents(documents, days), losses, raw_readings, ["source_json"]
        ),
        days,
    )
    return losses.report(table)


def flatten_new_fields(silver: DataFrame) -> DataFrame:
    """Flatten the extra fields of `extended_silver_table` to one row per string, number or boolean, at any depth.

    `field_path` has the form `diag.codes[0]`, and one of text_value, number_value and boolean_value is set. If an
    object has duplicate keys, the last value is used. Each nesting level takes one pass over the values at that depth.
    """
    prefixed = regexp_replace("source_json", _JSON_STRING, f'"{_STRING_PREFIX}$1"')
    members = silver.filter("source_json IS NOT NULL").select(
        *_ROW_KEY, inline_outer(_deduplicated_members(prefixed))
    )
    level = members.filter(~col("name").isin(*READING_FIELDS)).withColumnRenamed(
        "name", "field_path"
    )
    value, levels = col("value"), []
    is_object = value.startswith("{")
    is_array = value.startswith("[")
    while not levels or not levels[-1].filter(is_object | is_array).isEmpty():
        levels.append(materialize(level.filter(value.isNotNull())))
        object_members = (
            levels[-1]
            .filter(is_object)
            .select(*_ROW_KEY, "field_path", inline(_deduplicated_members(value)))
        )
        exploded = posexplode(from_json(value, "array<string>"))
        array_elements = (
            levels[-1].filter(is_array).select(*_ROW_KEY, "field_path", exploded)
        )
        level = object_members.selectExpr(
            *_ROW_KEY, "field_path || '.' || name AS field_path", "value"
        ).union(
            array_elements.selectExpr(
                *_ROW_KEY, "field_path || '[' || pos || ']'", "col"
            )
        )
    is_text = value.startswith(_STRING_PREFIX)
    is_boolean = value.isin("true", "false")
    return (
        reduce(DataFrame.union, levels)
        .filter(~is_object & ~is_array)
        .select(
            *_ROW_KEY,
            "field_path",
            when(is_text, _strip_string_prefix(value)).alias("text_value"),
            when(
                ~is_text & ~is_boolean, btrim(value, lit('"')).try_cast("double")
            ).alias("number_value"),
            when(is_boolean, value == "true").alias("boolean_value"),
        )
    )


def _strip_string_prefix(text: Column) -> Column:
    return substr(text, lit(len(_STRING_PREFIX) + 1))


def _deduplicated_members(prefixed_json: Column) -> Column:
    """Return a JSON object's (name, value) pairs, keeping the last occurrence of each name."""

    def deduplicate_by_key(entries: Column) -> Column:
        unique = F.filter(
            entries,
            lambda entry, index: array_position(entries["key"], entry["key"])
            == index + 1,
        )
        return arrays_zip(
            transform(unique["key"], _strip_string_prefix).alias("name"),
            unique["value"].alias("value"),
        )

    reversed_entries = reverse(
        map_entries(from_json(prefixed_json, "map<string, string>"))
    )
    return transform(array(reversed_entries), deduplicate_by_key)[0]
