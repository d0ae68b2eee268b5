"""Partition a corpus into blocks of a few megabytes, for steps that emit millions of small records per gigabyte.

As individual Spark rows, these records would be several times larger than the text. They are shuffled as batched
messages (`parcels`) instead: one row holds all records that one group sends to another, in columnar form.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from sensorlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_binary_buffers,
    distinct,
    find_run_offsets,
)
from sensorlake.llm.tasks import ddl_to_arrow_schema

MESSAGE_SCHEMA = "kind string, origin int, target int, fields array<binary>"


@dataclass(frozen=True)
class RecordCodec:
    """Serializer for one record type. `fields` maps field names to fixed-width NumPy dtypes."""

    kind: str
    fields: dict

    def pack(self, origin: int, targets: np.ndarray, **values: np.ndarray) -> pa.Table:
        """Serialize records into one message per target, preserving their order within each message."""
        order = np.argsort(targets, kind="stable")
        offsets = find_run_offsets(targets[order])
        n_messages = len(offsets) - 1
        n_fields = len(self.fields)
        columns = [
            to_binary_array(values[name][order].astype(dtype), offsets)
            for name, dtype in self.fields.items()
        ]
        fields_by_message = pa.concat_arrays(columns).take(
            np.arange(n_fields * n_messages).reshape(n_fields, n_messages).T.ravel()
        )
        return pa.table(
            {
                "kind": pa.repeat(self.kind, n_messages),
                "origin": np.full(n_messages, origin, np.int32),
                "target": targets[order[offsets[:-1]]].astype(np.int32),
                "fields": to_list_array(
                    fields_by_message, np.arange(n_messages + 1) * n_fields
                ),
            }
        )

    def unpack(self, parcels: pa.Table) -> dict[str, np.ndarray]:
        """Deserialize records of this type into their fields plus `origin`, sorted by origin and then send order."""
        messages = parcels.filter(pc.equal(parcels["kind"], self.kind)).sort_by(
            "origin"
        )
        records = {}
        for field_idx, (name, dtype) in enumerate(self.fields.items()):
            data, offsets = get_binary_buffers(
                pc.list_element(messages["fields"], field_idx)
            )
            records[name] = np.frombuffer(data, dtype)
        return records | {
            "origin": np.repeat(
                messages["origin"].to_numpy(),
                np.diff(offsets) // np.dtype(dtype).itemsize,
            )
        }


# Within a shard, keys are identified by their low 32 bits. Rare collisions give the keys one combined, inflated total.
_COUNT_CODEC = RecordCodec("count", {"key": np.uint32, "count": np.uint32})
_TOTAL_CODEC = RecordCodec("total", {"total": np.uint32})


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width shards, so sorted keys map to sorted shard ids."""
    return ((keys >> 32) * n_shards >> 32).astype(np.int32)


def map_shards(
    parcels: DataFrame, shard_fn: Callable[..., pa.Table], **kwargs
) -> DataFrame:
    """Apply `shard_fn(shard, parcels, **kwargs)` to each shard's incoming messages and return the messages it emits."""

    def process_shard(messages: pa.Table) -> pa.Table:
        return shard_fn(messages["target"][0].as_py(), messages, **kwargs)

    return parcels.groupBy("target").applyInArrow(process_shard, MESSAGE_SCHEMA)


class CorpusBlocks:
    """(doc_id, text) rows hash-partitioned into blocks of about `block_bytes`, regardless of corpus size.

    Hashing spreads each source and each group of duplicate texts across blocks. Row order within a block is
    deterministic, so positions are stable across steps and task retries. Steps in the same query reuse a single
    shuffle of the text.
    """

    def __init__(self, texts_df: DataFrame, block_bytes: int):
        total_bytes = (
            texts_df.agg(F.sum(octet_length("text") + lit(16).cast("long"))).first()[0]
            or 0
        )
        self.count = max(
            texts_df.sparkSession.sparkContext.defaultParallelism,
            total_bytes // block_bytes + 1,
        )
        block_id = pmod(xxhash64("doc_id", "text"), lit(self.count)).cast("int")
        self._groups = texts_df.select(
            block_id.alias("block"), "doc_id", "text"
        ).groupBy("block")

    def answer(
        self,
        parcels: DataFrame,
        block_fn: Callable,
        schema: str = MESSAGE_SCHEMA,
        **kwargs
    ) -> DataFrame:
        """Cogroup each block with its incoming messages and apply `block_fn(block_id, rows, parcels, **kwargs)`."""
        arrow_schema = ddl_to_arrow_schema(schema)

        def process_block(rows: pa.Table, messages: pa.Table) -> pa.Table:
            return block_fn(*_unpack_block(rows), messages, **kwargs).cast(arrow_schema)

        return self._groups.cogroup(parcels.groupBy("target")).applyInArrow(
            process_block, schema
        )

    def count_keys(self, key_fn: Callable[..., np.ndarray], **kwargs) -> DataFrame:
        """Return messages that give each block the corpus-wide count of each hash from `key_fn(rows, **kwargs)`.

        Counts are pre-aggregated per block before the shuffle, so hot keys do not cause skew.
        """
        n_shards = self.count

        def count_block_keys(rows: pa.Table) -> pa.Table:
            block_id, sorted_rows = _unpack_block(rows)
            keys, counts = np.unique(key_fn(sorted_rows, **kwargs), return_counts=True)
            return _COUNT_CODEC.pack(
                block_id, assign_shards(keys, n_shards), key=keys, count=counts
            )

        return map_shards(
            self._groups.applyInArrow(count_block_keys, MESSAGE_SCHEMA), _sum_key_counts
        )


def unpack_key_totals(parcels: pa.Table) -> np.ndarray:
    """Unpack `count_keys` messages into the corpus-wide counts of a block's distinct keys, in key order."""
    return _TOTAL_CODEC.unpack(parcels)["total"]


def _unpack_block(rows: pa.Table) -> tuple[int, pa.RecordBatch]:
    (sorted_rows,) = (
        rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        .combine_chunks()
        .to_batches()
    )
    return rows["block"][0].as_py(), sorted_rows


def _sum_key_counts(shard: int, parcels: pa.Table) -> pa.Table:
    partial_counts = _COUNT_CODEC.unpack(parcels)
    _, inverse = distinct(partial_counts["key"])
    totals = np.minimum(
        np.bincount(inverse, partial_counts["count"]), np.iinfo(np.uint32).max
    )
    return _TOTAL_CODEC.pack(shard, partial_counts["origin"], total=totals[inverse])
