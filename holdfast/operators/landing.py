"""Parse raw JSON landing records into typed rows and upsert them into stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.parsing import (
    parse_as,
    parse_identifier,
    parse_json_object,
    parse_time,
)
from holdfast.functions.sql import (
    with_columns,
    case_when,
    is_in,
    literal,
    alias_expressions,
)
from holdfast.operators.cleaning import (
    clean_source_table,
    latest_versions,
    normalize_city_names,
    with_month,
)
from holdfast.sources.schemas import CUSTOMERS, LANDING, SOURCES, Source
from holdfast.sources.workspace import materialize
from holdfast.sources.writers import PartitionedTable

# Ordering columns for deduplication: the latest version of each record is kept.
VERSION_COLUMNS = ("received_at", "landing_id")


def parse_deliveries(
    landing_df: DataFrame, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Parse each payload once and validate it.

    Adds ``fields`` (the payload's values as strings), ``record_key``, ``customer_id``, ``event_time`` and
    ``reason`` (the first failed check, or null for a valid record). Only invalid records keep their payload.
    """

    def build_field_expr(get_column) -> str:
        branches = " ".join(
            f"WHEN {literal(source.name)} THEN fields.{get_column(source)}"
            for source in sources
        )
        return f"CASE source_table {branches} END"

    field_names = list(
        dict.fromkeys(name for source in sources for name in source.columns)
    )
    # Spark doesn't push predicates through a generator, so downstream filters can't cause a payload to be parsed twice.
    parsed_df = landing_df.selectExpr(
        "*", f"explode(array({parse_json_object('payload', field_names)})) AS fields"
    )
    extracted_df = with_columns(
        parsed_df,
        record_key=build_field_expr(lambda source: source.key),
        customer_id=parse_identifier("fields.customer_id"),
        event_time=build_field_expr(lambda source: source.time),
    )
    rejection_rules = {
        "unknown_source": f"({is_in('source_table', [source.name for source in sources])}) IS NOT TRUE",
        "bad_json": "fields IS NULL",
        "bad_key": "coalesce(record_key, '') = '' OR customer_id IS NULL",
        "bad_time": "event_time IS NULL",
    }
    validated_df = with_columns(
        with_columns(extracted_df, event_time=parse_time("event_time")),
        reason=case_when(rejection_rules),
    )
    return with_columns(validated_df, payload="if(reason IS NULL, NULL, payload)")


def with_outcome(parsed_df: DataFrame) -> DataFrame:
    """Add ``outcome``: the rejection reason if invalid, ``accepted`` for the latest version, else ``superseded``."""
    key_columns = ["source_table", "record_key"]
    latest_df = latest_versions(
        parsed_df.filter("reason IS NULL").select(*key_columns, *VERSION_COLUMNS),
        key_columns,
        VERSION_COLUMNS,
    )
    joined_df = parsed_df.join(
        latest_df.selectExpr("landing_id", "'accepted' AS outcome"),
        "landing_id",
        "left",
    )
    return with_columns(joined_df, outcome="coalesce(reason, outcome, 'superseded')")


def to_silver_rows(
    parsed_df: DataFrame, source: Source, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert one source's parsed records to its Silver schema, retaining the version and ``keep`` columns."""
    column_exprs = {
        name: parse_as(f"fields.{name}", sql_type)
        for name, sql_type in source.columns.items()
    }
    if "loaded_at" in column_exprs:
        column_exprs["loaded_at"] = "received_at"
    df = parsed_df.filter(f"source_table = {literal(source.name)}").selectExpr(
        *alias_expressions(column_exprs), *VERSION_COLUMNS, *keep
    )
    return normalize_city_names(df) if source == CUSTOMERS else df


def get_quarantined_records(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid records in their raw form, with the rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(*LANDING.columns, "reason")


def split_valid_and_invalid(
    landing_df: DataFrame, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Split one source's landing records into the latest valid version per key and the invalid records."""
    parsed_df = parse_deliveries(
        landing_df.filter(f"source_table = {literal(source.name)}"), [source]
    )
    if source.columns[source.key] == "bigint":
        has_invalid_key = (
            f"fields IS NOT NULL AND {parse_identifier('record_key')} IS NULL"
        )
        parsed_df = with_columns(
            parsed_df, reason=f"if({has_invalid_key}, 'bad_key', reason)"
        )
    parsed_df = materialize(parsed_df)
    valid_df = to_silver_rows(parsed_df.filter("reason IS NULL"), source)
    return latest_versions(
        valid_df, [source.key], VERSION_COLUMNS
    ), get_quarantined_records(parsed_df)


def with_null_version(rows: DataFrame, source: Source) -> DataFrame:
    """Clean a source table and add null version columns, so that any incoming version takes precedence."""
    return with_columns(
        clean_source_table(rows, source),
        **{name: f"cast(NULL AS {LANDING.columns[name]})" for name in VERSION_COLUMNS},
    )


class VersionedTable:
    """An event table, partitioned by month, that supports upserts from landing records.

    Each row stores its version and is replaced only by a newer one, so merges are idempotent and
    order-independent. ``change`` records whether a row was kept, replaced or inserted since
    the initial load.
    """

    def __init__(self, rows: DataFrame, source: Source, path: str):
        """Open the table at ``path``, seeding it with ``rows`` on first use."""
        self._source = source
        seed_df = with_month(
            with_columns(with_null_version(rows, source), change="'kept'"), source
        )
        self._table = PartitionedTable.seeded(seed_df, path, "month")

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._table.read()

    def merge(self, landing_df: DataFrame) -> DataFrame:
        """Upsert the valid landing records for this table and return the invalid ones."""
        source = self._source
        version = f"struct({', '.join(VERSION_COLUMNS)})"
        incoming_df, invalid_df = split_valid_and_invalid(landing_df, source)
        existing_df = self.read().selectExpr(source.key, f"{version} AS held", "change")
        newer_df = (
            incoming_df.join(existing_df, source.key, "left")
            .filter(f"held IS NULL OR {version} > held")
            .drop("held")
        )
        changes_df = with_columns(
            newer_df,
            change="if(change IN ('kept', 'replaced'), 'replaced', 'inserted')",
        )
        self._table.upsert(with_month(changes_df, source), [source.key])
        return invalid_df
