"""Jobs that ingest source tables and raw landing records into the Silver layer."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import aggregate, literal
from holdfast.operators import landing
from holdfast.operators.cleaning import clean_source_table, with_month
from holdfast.operators.profiling import event_integrity
from holdfast.session import run_concurrently
from holdfast.sources.readers import read_silver, read_table, table_path
from holdfast.sources.schemas import LANDING, ORDERS, SOURCES, Source
from holdfast.sources.workspace import materialize, resolve_output_dir
from holdfast.sources.writers import write_partitioned, write_table


def silver_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the seven source tables, write them partitioned by month, and reconcile row counts with the sources.

    Nothing is written if any table is missing a column. ``out_dir`` can then be used as ``data_dir`` for
    downstream jobs.
    """
    run_dir = resolve_output_dir(spark, "silver_build", out_dir)
    raw_dfs = run_concurrently(
        spark,
        *(
            partial(read_table, spark, data_dir, source, verify=True)
            for source in SOURCES
        ),
    )

    def ingest_source(source: Source, raw_df: DataFrame) -> DataFrame:
        stored_df = write_partitioned(
            with_month(clean_source_table(raw_df, source), source),
            table_path(run_dir, source.name),
            "month",
        )
        table_name_expr = f"{literal(source.name)} AS table_name"
        source_df = with_month(raw_df, source).selectExpr(
            table_name_expr, "month", "bigint(NULL) AS customer_id", "false AS stored"
        )
        return source_df.union(
            stored_df.selectExpr(table_name_expr, "month", "customer_id", "true")
        )

    reconciliation_dfs = run_concurrently(
        spark,
        *(
            partial(ingest_source, source, raw_df)
            for source, raw_df in zip(SOURCES, raw_dfs, strict=True)
        ),
    )
    return aggregate(
        reduce(DataFrame.union, reconciliation_dfs),
        ["table_name", "month"],
        raw_rows="count_if(NOT stored)",
        stored_rows="count_if(stored)",
        repeats_removed="count_if(NOT stored) - count_if(stored)",
        customers="count(DISTINCT customer_id)",
    )


def landing_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw JSON landing records and report each record's ingestion outcome.

    The latest valid version of each row is cast to its source schema and written to ``accepted``, by source and
    month. Invalid records go to ``quarantine`` with their payload and rejection reason.
    """
    run_dir = resolve_output_dir(spark, "landing_ingest", out_dir)
    parsed_df = materialize(
        landing.parse_deliveries(read_table(spark, data_dir, LANDING))
    )
    records_df = write_table(
        landing.with_outcome(parsed_df).sortWithinPartitions("source_table"),
        f"{run_dir}/records",
    )

    def write_accepted_records(source: Source) -> None:
        accepted_df = landing.to_silver_rows(
            records_df.filter("outcome = 'accepted'"), source, keep=["record_key"]
        )
        write_partitioned(
            with_month(accepted_df, source),
            table_path(f"{run_dir}/accepted", source.name),
            "month",
        )

    run_concurrently(
        spark,
        partial(
            write_table,
            landing.get_quarantined_records(records_df),
            f"{run_dir}/quarantine",
        ),
        *(partial(write_accepted_records, source) for source in SOURCES),
    )
    null_if_invalid_exprs = (
        f"if(reason IS NULL, {name}, NULL) AS {name}"
        for name in ("record_key", "customer_id", "event_time")
    )
    return records_df.selectExpr(
        "landing_id", "source_table", "outcome", *null_if_invalid_exprs
    )


def orders_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected orders from the landing table into the Silver orders table and return the result.

    Only month partitions with added or removed rows are rewritten. Invalid records go to ``quarantine``.
    """
    run_dir = resolve_output_dir(spark, "orders_upsert", out_dir)
    table = landing.VersionedTable(
        read_table(spark, data_dir, ORDERS), ORDERS, table_path(run_dir, ORDERS.name)
    )
    invalid_df = table.merge(read_table(spark, data_dir, LANDING))
    write_table(invalid_df, f"{run_dir}/quarantine")
    return table.read().select(
        "order_id", "customer_id", "order_date", "amount", "status", "change"
    )


def source_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each event table for duplicates, unknown customers, events outside a customer's lifetime and late arrivals."""
    return event_integrity(read_silver(spark, data_dir))
