"""Time-to-live (TTL) deduplication: per key, accept a row unless another was accepted less than one TTL earlier.

Blocked rows do not extend the TTL, so whether a row is accepted depends on the entire chain of earlier accepted rows.
Neither ``lag`` nor ``dropDuplicatesWithinWatermark`` can express this: given rows at 0, 1800, 3599, 3600, 5000 and
7300 seconds, a one-hour TTL accepts 0, 3600 and 7300.

Rows are shuffled by key and sorted, and each task traverses the chains in its sorted batches with NumPy. A hot key is
first spread across many tasks, which prefilter it to a few candidate rows (see ``_acceptance_candidate_mask``). If a
long time range leaves many candidates, they are range-partitioned into time slices (see ``_accept_in_slices``).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    struct,
    unix_micros,
)
from pyspark.sql.types import StructField, StructType

from cupel.functions import clock
from cupel.operators.skew import (
    HotKeys,
    get_hot_key_threshold,
    lookup_join,
    slice_count,
    repartition_by_salted_range,
)
from cupel.sources.scratch import truncate_lineage

# Flags a state store entry, which is treated as an accepted row that sorts first within its key.
_STORED_FLAG_COLUMN = "_stored"

# Factor by which the task count shrinks with each pass over a hot key's remaining rows.
_FAN_IN = 16

# Maximum candidate rows across all hot keys to process without slicing, as a multiple of the hot key threshold.
_UNSLICED_KEYS = 10

# Maps (timestamps of sorted rows, key start mask, TTL) to a mask of the rows to keep.
_Marker = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class TtlRule:
    """A TTL deduplication rule, applied in (``time``, ``tie_break``) order. Drops rows with a null key or time."""

    key: str
    time: str
    tie_break: tuple[str, ...]
    ttl_micros: int = clock.HOUR

    def __post_init__(self) -> None:
        if self.ttl_micros <= 0:
            raise ValueError("the time to live must be positive")

    def accepted(self, rows: DataFrame, store: DataFrame | None = None) -> DataFrame:
        """Return the accepted rows, unchanged.

        ``store`` holds unique keys with ``expires_at``. Each entry blocks its key's rows before that timestamp.
        """
        input_df, hot_keys = self._offered(rows, store)
        if hot_keys:
            non_hot_df = self._keep(
                hot_keys.ordinary(input_df).repartition(self.key), _is_accepted
            )
            return _drop_state_rows(
                non_hot_df.unionByName(self._accept_hot(input_df, hot_keys))
            )
        return _drop_state_rows(
            self._keep(input_df.repartition(self.key), _is_accepted)
        )

    def with_holder(self, rows: DataFrame, store: DataFrame | None = None) -> DataFrame:
        """Add a ``holder`` struct to each row: the accepted row that blocks it, or the row itself if accepted.

        A holder that comes from ``store`` has only its timestamp set, to one TTL before the entry expires.
        """
        return self._with_holders(rows, store, [self.ttl_micros]).drop(
            "ttl_micros", "is_repeat"
        )

    def trials(self, rows: DataFrame, ttls: Sequence[int]) -> DataFrame:
        """Evaluate ``with_holder`` for each TTL in ``ttls``, shuffling non-hot keys only once.

        Also adds ``ttl_micros`` and ``is_repeat``, which is true if the key was accepted before the row's holder.
        """
        return self._with_holders(rows, None, ttls)

    def next_store(
        self, store: DataFrame, accepted_df: DataFrame, now_micros: int | None
    ) -> DataFrame:
        """Merge ``accepted_df`` into ``store`` and evict entries expired at ``now_micros``, the latest row's time.

        A key is accepted only after its entry has expired, so each key has at most one unexpired entry.
        """
        if now_micros is None:
            return store
        new_state_df = accepted_df.select(
            self.key, clock.add_micros(self.time, self.ttl_micros).alias("expires_at")
        )
        return store.unionByName(new_state_df).where(
            col("expires_at") > clock.from_micros(now_micros)
        )

    def _with_holders(
        self, rows: DataFrame, store: DataFrame | None, ttls: Sequence[int]
    ) -> DataFrame:
        input_df, hot_keys = self._offered(rows, store)
        fields = [name for name in rows.columns if name != self.key]
        result_df = self._scan_for_holders(
            hot_keys.ordinary(input_df).repartition(self.key), fields, ttls
        )
        for rule in (replace(self, ttl_micros=ttl) for ttl in ttls if hot_keys):
            accepted_df = rule._accept_hot(input_df, hot_keys)
            holders_df = truncate_lineage(
                accepted_df.select(self.key, struct(*fields).alias("holder"))
            )
            hot_result_df = rule._look_up_holders(hot_keys.hot(input_df), holders_df)
            result_df = result_df.unionByName(
                hot_result_df.withColumn("ttl_micros", lit(rule.ttl_micros))
            )
        return _drop_state_rows(result_df)

    def _offered(
        self, rows: DataFrame, store: DataFrame | None
    ) -> tuple[DataFrame, HotKeys]:
        """Return the union of valid rows and state store entries, along with the valid rows' hot keys."""
        is_valid = col(self.key).isNotNull() & col(self.time).isNotNull()
        input_df = rows.where(is_valid).withColumn(_STORED_FLAG_COLUMN, lit(False))
        hot_keys = HotKeys.find(input_df, [self.key])
        if store is not None:
            accepted_at = clock.add_micros("expires_at", -self.ttl_micros).alias(
                self.time
            )
            state_df = store.select(
                self.key, accepted_at, lit(True).alias(_STORED_FLAG_COLUMN)
            )
            input_df = input_df.unionByName(state_df, allowMissingColumns=True)
        return input_df, hot_keys

    def _in_order(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(
            self.key, desc(_STORED_FLAG_COLUMN), self.time, *self.tie_break
        )

    def _keep(self, rows: DataFrame, mask_fn: _Marker) -> DataFrame:
        """Sort each partition and keep the rows selected by ``mask_fn``."""
        key = self.key
        time = self.time
        ttl = self.ttl_micros

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _whole_keys(batches, key):
                yield batch.filter(mask_fn(*_extract_timeline(batch, key, time), ttl))

        return self._in_order(rows).mapInArrow(filter_batches, rows.schema)

    def _scan_for_holders(
        self, rows: DataFrame, fields: list[str], ttls: Sequence[int]
    ) -> DataFrame:
        """Attach the last accepted row's ``fields`` to each row. Each key must be in a single partition."""
        key, time = self.key, self.time

        def add_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _whole_keys(batches, key):
                times, starts_key = _extract_timeline(batch, key, time)
                for ttl in ttls:
                    holder_indices = _find_last_marked_indices(
                        _is_accepted(times, starts_key, ttl)
                    )
                    holder_batch = batch.append_column(
                        "holder",
                        batch.select(fields).take(holder_indices).to_struct_array(),
                    )
                    ttl_batch = holder_batch.append_column(
                        "ttl_micros", pa.repeat(ttl, len(batch))
                    )
                    yield ttl_batch.append_column(
                        "is_repeat", pa.array(~starts_key[holder_indices])
                    )

        holder_field = StructField(
            "holder", StructType([rows.schema[name] for name in fields])
        )
        schema = (
            StructType([*rows.schema, holder_field])
            .add("ttl_micros", "long")
            .add("is_repeat", "boolean")
        )
        return self._in_order(rows).mapInArrow(add_holders, schema)

    def _accept_hot(self, rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Return the accepted rows and state store entries for the hot keys."""
        spark = rows.sparkSession
        candidates_df = self._candidates(rows, hot_keys)
        max_rows_per_task = _UNSLICED_KEYS * get_hot_key_threshold(spark)
        if hot_keys.row_count > max_rows_per_task:
            candidates_df = truncate_lineage(candidates_df)
            if (count := candidates_df.count()) > max_rows_per_task:
                return self._accept_in_slices(candidates_df, slice_count(spark, count))
        return self._keep(candidates_df.repartition(self.key), _is_accepted)

    def _accept_in_slices(self, rows: DataFrame, num_slices: int) -> DataFrame:
        """Deduplicate long chains in parallel across consecutive time slices.

        Each slice first computes its transitions: the last accepted row for every possible entry point. These few rows
        are chained together per key, and each slice is then seeded with the last acceptance time before it.
        """
        key = self.key
        time = self.time
        ttl = self.ttl_micros
        state_df = rows.where(_STORED_FLAG_COLUMN).select(
            key, col(time).alias("_entered")
        )
        current_df = lookup_join(rows, state_df, [key], "left").where(
            col(time) >= coalesce("_entered", time)
        )
        partitioned_df = repartition_by_salted_range(
            current_df.drop("_entered"),
            num_slices,
            key,
            desc(_STORED_FLAG_COLUMN),
            time,
            *self.tie_break,
        )
        sliced_df = truncate_lineage(
            partitioned_df.withColumn("_slice", spark_partition_id())
        )

        def compute_transitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _whole_keys(batches, key):
                times, starts_key = _extract_timeline(batch, key, time)
                for start, end in pairwise([*np.flatnonzero(starts_key), len(batch)]):
                    entry_indices, exit_indices = (
                        start + offsets
                        for offsets in _compute_slice_transitions(times[start:end], ttl)
                    )
                    exit_times = batch[time].take(exit_indices)
                    yield batch.select([key, "_slice", time]).take(
                        entry_indices
                    ).append_column("_last", exit_times)

        slice_times_df = sliced_df.select(key, "_slice", time)
        transitions_df = self._in_order(sliced_df).mapInArrow(
            compute_transitions, slice_times_df.withColumn("_last", col(time)).schema
        )
        carry_df = transitions_df.groupBy(key).applyInArrow(
            lambda table: _propagate_slice_state(table, time, ttl),
            slice_times_df.schema,
        )
        carry_flags = {_STORED_FLAG_COLUMN: lit(True), "_is_carry": lit(True)}
        seeded_df = sliced_df.unionByName(
            carry_df.withColumns(carry_flags), allowMissingColumns=True
        )
        accepted_df = self._keep(
            seeded_df.repartitionById(num_slices, "_slice"), _is_accepted
        )
        return accepted_df.where(col("_is_carry").isNull()).drop("_slice", "_is_carry")

    def _candidates(self, rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Return the hot keys' rows, pruning provably blocked ones. Pruning does not change which rows are accepted."""
        window_offset = pmod(unix_micros(self.time), lit(self.ttl_micros))
        rows, num_bands = hot_keys.hot(rows), slice_count(
            rows.sparkSession, hot_keys.row_count
        )
        while num_bands > 1:
            partitioned_df = repartition_by_salted_range(
                rows, num_bands, self.key, window_offset, self.time, *self.tie_break
            )
            rows = self._keep(partitioned_df, _acceptance_candidate_mask)
            num_bands = num_bands // _FAN_IN
        return rows

    def _look_up_holders(self, rows: DataFrame, holders_df: DataFrame) -> DataFrame:
        """Join each row to its holder using tumbling windows of one TTL (``_lap``).

        A window has at most one holder per key, and that holder's TTL extends no further than the next window.
        """
        holder_micros = unix_micros(col("holder")[self.time])
        holder_window = clock.floor_div(holder_micros, self.ttl_micros)
        windowed_holders_df = holders_df.withColumn(
            "_lap", explode(array(holder_window, holder_window + 1))
        )
        # Clamp rows older than their key's state entry to the entry's timestamp.
        first_times_df = holders_df.groupBy(self.key).agg(
            F.min(holder_micros).alias("_first")
        )
        row_micros = greatest(unix_micros(self.time), "_first")
        windowed_df = lookup_join(rows, first_times_df, [self.key]).withColumn(
            "_lap", clock.floor_div(row_micros, self.ttl_micros)
        )
        joined_df = lookup_join(
            windowed_df, windowed_holders_df, [self.key, "_lap"]
        ).withColumn("is_repeat", holder_micros > col("_first"))
        return joined_df.where(
            (row_micros - holder_micros).between(0, self.ttl_micros - 1)
        ).drop("_lap", "_first")


def _drop_state_rows(rows: DataFrame) -> DataFrame:
    return rows.where(~col(_STORED_FLAG_COLUMN)).drop(_STORED_FLAG_COLUMN)


def _whole_keys(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk sorted batches so that no key spans more than one batch."""
    buffer = []
    for batch in batches:
        if last_key_start := np.flatnonzero(_is_key_start(batch[key]))[-1]:
            yield pa.concat_batches([*buffer, batch[:last_key_start]])
            buffer = []
        buffer.append(batch[last_key_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _is_key_start(keys: pa.Array) -> np.ndarray:
    return np.append(True, pc.not_equal(keys[1:], keys[:-1]))


def _extract_timeline(
    batch: pa.RecordBatch, key: str, time: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row timestamps and a mask of each key's first row.

    Rows older than their key's state entry are clamped to the entry's timestamp.
    """
    times = batch[time].cast(pa.int64()).to_numpy()
    starts_key = _is_key_start(batch[key])
    return np.maximum(times, times[_find_last_marked_indices(starts_key)]), starts_key


def _find_last_marked_indices(mask: np.ndarray) -> np.ndarray:
    """Return the index of the last true value at or before each position."""
    return np.flatnonzero(mask)[np.cumsum(mask) - 1]


def _is_accepted(
    times: np.ndarray,
    starts_key: np.ndarray,
    ttl: int,
    given: np.ndarray | bool = False,
) -> np.ndarray:
    """Return a mask of the rows reached by repeatedly jumping to the first row at least one TTL later.

    Traversal starts from each key's first row and from any rows flagged in ``given``.
    """
    # Treat long gaps and key boundaries as one TTL, so all keys share one monotonic timeline and one binary search.
    gaps = np.where(starts_key, ttl, np.minimum(np.diff(times, prepend=times[0]), ttl))
    elapsed = np.cumsum(gaps)
    next_indices = np.searchsorted(elapsed, elapsed + ttl)
    visited = np.append((gaps == ttl) | given, True)
    frontier = next_indices[visited[:-1]]
    while len(frontier := frontier[~visited[frontier]]):
        visited[frontier] = True
        frontier = next_indices[frontier]
    return visited[:-1]


def _compute_slice_transitions(
    times: np.ndarray, ttl: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the possible entry indices for one key's slice, and the index of the last accepted row for each.

    When adjacent entry points lead to the same last row, only the latest is returned.
    """
    next_indices = np.searchsorted(times, times + ttl)
    exit_indices = np.where(
        next_indices < len(times), next_indices, np.arange(len(times))
    )
    while not np.array_equal(
        jumped_indices := exit_indices[exit_indices], exit_indices
    ):
        exit_indices = jumped_indices
    entry_indices = np.flatnonzero(
        np.diff(exit_indices[: next_indices[0] + 1], append=-1)
    )
    return entry_indices, exit_indices[entry_indices]


def _propagate_slice_state(transitions: pa.Table, time: str, ttl: int) -> pa.Table:
    """Chain one key's transitions to find the last acceptance ``time`` before each slice except the first."""
    transitions = transitions.sort_by([("_slice", "ascending"), (time, "ascending")])
    slice_ids, entry_times, exit_times = (
        transitions[name].cast(pa.int64()).to_numpy()
        for name in ("_slice", time, "_last")
    )
    slice_starts = np.flatnonzero(np.diff(slice_ids)) + 1
    selected_indices = [0]
    for start, end in pairwise([*slice_starts, len(transitions)]):
        index = start + np.searchsorted(
            entry_times[start:end], exit_times[selected_indices[-1]] + ttl
        )
        selected_indices.append(index if index < end else selected_indices[-1])
    carry_times = (
        transitions["_last"]
        .take(np.array(selected_indices[:-1], np.int64))
        .cast(pa.timestamp("us", "UTC"))
    )
    return (
        transitions.drop_columns([time, "_last"])
        .take(slice_starts)
        .append_column(time, carry_times)
    )


def _acceptance_candidate_mask(
    times: np.ndarray, starts_key: np.ndarray, ttl: int
) -> np.ndarray:
    """Return a mask of the rows in one band that could be accepted, regardless of the other bands.

    Time is divided into tumbling windows of one TTL, and a band is a partition covering the same offset range of every
    window. If an accepted row is not the band's first in its window, the TTL that blocked the previous row expired
    between the two. That TTL started exactly one window earlier, and therefore within this band. Every accepted row is
    thus reachable from the first row of some window. The number of candidates depends on the time range, not on the
    row count.
    """
    starts_window = np.append(True, np.diff(times // ttl) != 0)
    return _is_accepted(times, starts_key, ttl, given=starts_window)
