"""Partition-local connected components, computed on the executors to reduce the number of Spark iterations."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BATCHES_PER_CHUNK = 50


def collapse_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of (node, root) edges with edges from every node to the smallest node in its component."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("node", "root") for batch in chunk]
        )
        nodes = pc.unique(endpoints).sort()
        src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root[root] != root).any():
                root = root[root]
        stars = pa.record_batch({"node": nodes, "root": nodes.take(root)})
        yield stars.filter(root != np.arange(len(nodes)))
