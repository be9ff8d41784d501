"""Backfills: replay a stored table through a streaming job in chronological time slices."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros

from cupel.functions import clock
from cupel.sources import files
from cupel.sources.scratch import new_scratch_path, materialize_splits, temporary_folder
from cupel.sources.table import Table

DEFAULT_TIME_SLICES = 3


def backfill(
    job: Callable[..., DataFrame],
    *inputs: tuple[DataFrame, str],
    stretches: int = DEFAULT_TIME_SLICES,
) -> DataFrame:
    """Run ``job(*streams, folder)`` over ``(DataFrame, time column)`` inputs and return its final result.

    The job processes ``stretches`` time slices, one per batch, and restarts from its checkpoint between them.
    """
    spark = inputs[0][0].sparkSession
    folder = new_scratch_path(spark, "stream")
    with temporary_folder(spark, "landing") as landing:
        replays = [
            _replay_slices(df, time_col, stretches, f"{landing}/{index}")
            for index, (df, time_col) in enumerate(inputs)
        ]
        for streams in zip(*replays):
            result = job(*streams, folder)
    return result


def split_by_time(
    df: DataFrame, time_col: str, count: int = DEFAULT_TIME_SLICES
) -> list[DataFrame]:
    """Split ``df`` into ``count`` consecutive time slices of similar size. ``time_col`` must not contain nulls."""
    slice_index = _time_slice_index(df, time_col, count)
    return [df.where(slice_index == index) for index in range(count)]


def _time_slice_index(df: DataFrame, time_col: str, count: int) -> Column:
    quantiles = [step / count for step in range(1, count)]
    bounds = (
        df.agg(percentile_approx(unix_micros(time_col), quantiles, 100)).first()[0]
        if quantiles
        else []
    )
    return sum(
        (
            (col(time_col) >= clock.from_micros(bound)).cast("int")
            for bound in bounds or []
        ),
        lit(0),
    )


def _replay_slices(
    df: DataFrame, time_col: str, stretches: int, path: str
) -> Iterator[DataFrame]:
    """Stage all time slices in one pass, then move each into the source folder and yield a stream of that folder."""
    spark = df.sparkSession
    slice_names = list(map(str, range(stretches)))
    materialize_splits(
        df,
        _time_slice_index(df, time_col, stretches),
        f"{path}/waiting",
        **dict.fromkeys(slice_names, df.columns),
    )
    files.make_folder(spark, f"{path}/arrived")
    for name in slice_names:
        files.move(spark, f"{path}/waiting/table={name}", f"{path}/arrived/{name}")
        yield Table(f"{path}/arrived/*", df.schema).read_stream(spark)
