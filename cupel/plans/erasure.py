"""Erase customers from bronze, silver and gold, and verify with control totals that nothing else changed.

Each layer is rewritten without those customers and swapped in. Superseded versions are purged only after all
layers have been verified. Erasure is idempotent, so an interrupted run can safely be retried.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from cupel.bronze import ingest
from cupel.functions import avro_decode, wire
from cupel.gold import rebuild
from cupel.operators.skew import lookup_join
from cupel.plans.control_totals import ReconciliationError
from cupel.schemas.record import RecordSchema
from cupel.settings import Settings
from cupel.silver import refine
from cupel.silver.decoding import as_silver, silver_rows
from cupel.silver.evolution import with_writers
from cupel.sources.scratch import truncate_lineage, new_scratch_path
from cupel.sources.table import Table, load

_REPORT_SCHEMA = (
    "layer string, rows_before bigint, rows_after bigint, "
    "control_before bigint, control_erased bigint, control_after bigint"
)

# Maps each gold layer to its table name and transaction count column.
_GOLD_TABLES = {
    "gold_customer": (rebuild.CUSTOMER_TABLE_NAME, "transaction_count"),
    "gold_currency": (rebuild.CURRENCY_TABLE_NAME, "total_count"),
}


def erase_customers(
    spark: SparkSession, settings: Settings, requests: DataFrame, registry: DataFrame
) -> DataFrame:
    """Erase every ``customer_id`` in ``requests`` and return each layer's row count and control total before and after.

    A message is deleted if its customer id matches when decoded with either the transaction schema or its writer
    schema from ``registry``. Raises ``ReconciliationError`` if a retained row changed or the totals do not match.
    Bronze and silver must be plain Parquet with the lake's standard column names: a streaming sink's metadata log
    or Delta's history would still reference the old files.
    """
    bronze = ingest.table(settings)
    silver = refine.table(settings)
    if (
        settings.table_format != "parquet"
        or bronze.is_streamed(spark)
        or silver.is_streamed(spark)
    ):
        raise ValueError("erasure needs plain Parquet tables that no stream appends to")
    if ingest.resolve_value_column(spark, settings) != "msg_value":
        raise ValueError(f"{bronze.path} does not have the lake's own column names")

    customers = truncate_lineage(requests.select("customer_id").dropna().distinct())
    gold_before = _gold_totals(spark, settings)
    flagged_bronze_df = _flag_customer_messages(
        bronze.read(spark), customers, registry, settings.record_schema()
    )
    flagged_silver_df = _flag_customer_rows(
        silver.read(spark), col("customer_id"), customers, "erased"
    )
    report = {
        "bronze": _delete_flagged_rows(
            bronze, flagged_bronze_df, octet_length("msg_value")
        ),
        "silver": _delete_flagged_rows(
            silver, flagged_silver_df, col("transaction_id").isNotNull().cast("int")
        ),
    }
    rebuild.run(spark, settings)
    for layer, (rows_after, control_after) in _gold_totals(spark, settings).items():
        rows_before, control_before = gold_before[layer]
        report[layer] = (
            rows_before,
            rows_after,
            control_before,
            control_before - control_after,
            control_after,
        )
        if report[layer][2:] != report["silver"][2:]:
            raise ReconciliationError(
                f"{layer} and silver count different transactions: {report}"
            )
    for table in (
        bronze,
        silver,
        *(rebuild.table(settings, name) for name in rebuild.TABLE_NAMES),
    ):
        table.empty_spare(spark)
    return spark.createDataFrame(
        [(layer, *totals) for layer, totals in report.items()], _REPORT_SCHEMA
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake, apply the erasure requests, and return the control totals before and after."""
    settings = Settings.under(new_scratch_path(spark, "lake"))
    messages = load(spark, data_dir, "topic_messages")
    history = load(spark, data_dir, "silver_history")
    messages.write.parquet(settings.bronze_table)
    as_silver(history).unionByName(silver_rows(messages)).write.parquet(
        settings.silver_table
    )
    rebuild.run(spark, settings)
    return erase_customers(
        spark,
        settings,
        load(spark, data_dir, "erasure_requests"),
        load(spark, data_dir, "schema_versions"),
    )


def _flag_customer_rows(
    df: DataFrame, customer_id: Column, customers: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` that is true where ``customer_id`` is in ``customers``."""
    lookup_df = customers.select(
        col("customer_id").alias("named"), lit(True).alias(flag_col)
    )
    joined_df = lookup_join(
        df.withColumn("named", customer_id.cast("bigint")), lookup_df, ["named"], "left"
    )
    return joined_df.drop("named").fillna(False, flag_col)


def _flag_customer_messages(
    messages: DataFrame, customers: DataFrame, registry: DataFrame, schema: RecordSchema
) -> DataFrame:
    value = col("msg_value")
    fields = {"customer_id": "long"}
    frames_df, writer_decoded = with_writers(
        messages.withColumn("schema_id", wire.schema_id(value)), registry, fields
    )
    df = frames_df.withColumns(
        {
            "own": writer_decoded,
            "fixed": avro_decode.decode(wire.body(value), schema, fields),
        }
    )
    for decoded_col in ("own", "fixed"):
        df = _flag_customer_rows(
            df, col(decoded_col)["customer_id"], customers, f"{decoded_col}_erased"
        )
    return df.select(
        *messages.columns, (col("own_erased") | col("fixed_erased")).alias("erased")
    )


def _delete_flagged_rows(
    table: Table, flagged_df: DataFrame, control_value: Column
) -> tuple[int, int, int, int, int]:
    """Overwrite the table with the unflagged rows, verify it by reading it back, and return its report totals."""
    retained_df = flagged_df.where("NOT erased").drop("erased")
    row_hash = xxhash64(*retained_df.columns, *map(isnull, retained_df.columns)).cast(
        "decimal(20, 0)"
    )
    metrics = count("*"), zeroifnull(F.sum(control_value)), zeroifnull(F.sum(row_hash))
    totals_by_flag = {
        erased: tuple(totals)
        for erased, *totals in flagged_df.groupBy("erased").agg(*metrics).collect()
    }
    expected, (rows_erased, control_erased, _) = (
        totals_by_flag.get(erased, (0, 0, 0)) for erased in (False, True)
    )
    table.overwrite(retained_df)
    rows_after, control_after, _ = actual = tuple(
        table.read(flagged_df.sparkSession).agg(*metrics).first()
    )
    if actual != expected:
        raise ReconciliationError(
            f"{table.path} does not hold exactly the rows that were to stay"
        )
    return (
        expected[0] + rows_erased,
        rows_after,
        expected[1] + control_erased,
        control_erased,
        control_after,
    )


def _gold_totals(spark: SparkSession, settings: Settings) -> dict[str, tuple[int, int]]:
    return {
        layer: rebuild.table(settings, name)
        .read(spark)
        .agg(count("*"), zeroifnull(F.sum(count_col)))
        .first()
        for layer, (name, count_col) in _GOLD_TABLES.items()
    }
