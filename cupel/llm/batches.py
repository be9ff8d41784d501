"""Run NumPy code over a text column in evenly sized batches, so that task memory is independent of input size."""

import gc
import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from cupel.llm.ragged import lengths_to_offsets

BATCH_BYTES = 4 << 20

# By default Spark sends 64 MB Arrow batches to Python, and both the JVM and the worker hold several copies.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 7 << 20

# Per-row overhead added to the text size, so that batches of very short texts are also bounded.
_ROW_BYTES = 256

# Takes a batch of texts, plus any additional columns, and returns one value per row.
Kernel = Callable[..., pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python for the rest of the session, unless already configured."""
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, str(_TRANSFER_BYTES))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return make_valid_utf8(coalesce(text, lit("")))


def split_batches_by_bytes(
    texts: pa.Array, *extra_columns: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[list[pa.Array]]:
    """Split columns into consecutive batches of similar size. A batch's last text may take it over ``batch_bytes``."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    split_points = np.linspace(0, offsets[-1], math.ceil(offsets[-1] / batch_bytes) + 1)
    for start, end in pairwise(np.unique(np.searchsorted(offsets, split_points))):
        yield [column[start:end] for column in (texts, *extra_columns)]


def map_texts(
    kernel: Kernel,
    result_type: str,
    text: Column | str,
    *extra_columns: Column,
    batch_bytes: int = BATCH_BYTES
) -> Column:
    """Apply ``kernel`` to a text column. Each task gets a copy of the kernel, including any model it holds."""

    @arrow_udf(result_type)
    def apply_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        # Free the model from this worker's previous task, which reference cycles keep alive.
        gc.collect()
        for columns in batches:
            for batch in split_batches_by_bytes(
                *(columns if isinstance(columns, tuple) else [columns]),
                batch_bytes=batch_bytes
            ):
                yield kernel(*batch)
            _release_unused_memory()

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so that the optimizer does not re-evaluate it for each filter on its result.
    return apply_kernel.asNondeterministic()(sanitize_text(text), *extra_columns)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array for a kernel that returns multiple fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _release_unused_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks, so each pool would otherwise stay at its peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
