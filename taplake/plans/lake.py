"""Data lake table catalog: paths, schemas and file formats."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from taplake.functions.records import RAW_RECORD_TYPE
from taplake.schema import (
    ADDITIONAL_COLUMNS,
    ADDRESS_COLUMNS,
    FACT_SCHEMA,
    GOLD_SCHEMA,
    INPUT_TABLES,
    RECORD_SCHEMA,
    record_ddl,
)
from taplake.sources.scratch import scratch_dir
from taplake.sources.storage import VersionedTable

# Sentinel version for data with no run date. It sorts before all dated versions and is always overwritten on rerun.
UNDATED = date.min


class TableLayout(NamedTuple):
    """Relative path, schema and file format of a lake table."""

    folder: str
    schema: str
    file_format: str = "parquet"


_EXTRACT_KEY_DDL = "feed_id bigint, extract_id bigint"
_LANDED_KEY_DDL = f"{_EXTRACT_KEY_DDL}, page int, ordinal int"
_CHANGE_COUNTS_DDL = "inserted bigint, updated bigint, deleted bigint"
_GROUP_STRUCT_DDL = "struct<country string, brewery_type string>"

TABLES = {
    "extract_log": TableLayout(
        "logs/extracts", INPUT_TABLES["api_extracts"].replace("run_date date, ", "")
    ),
    "page_log": TableLayout("logs/pages", INPUT_TABLES["api_pages"]),
    # Three views of the same files: text lines, raw JSON for the quality gate, and typed records.
    "landing_lines": TableLayout("landing/records", "value string", "text"),
    "landing_raw": TableLayout(
        "landing/records", f"{_LANDED_KEY_DDL}, record variant", "json"
    ),
    "landing": TableLayout(
        "landing/records", f"{_LANDED_KEY_DDL}, record {RAW_RECORD_TYPE}", "json"
    ),
    "pulls": TableLayout(
        "landing/pulls",
        f"{_EXTRACT_KEY_DDL}, declared_total bigint, first_bad_page int, landed boolean, http_status int",
    ),
    # In bronze and silver, feed_id is null if the lake merges all feeds into one brewery directory.
    # When built incrementally from the previous day, bronze also stores each row's raw country and update count.
    "bronze": TableLayout(
        "bronze/breweries",
        f"feed_id bigint, {RECORD_SCHEMA}, status string, change_type string, served_country string, updated_count bigint",
    ),
    "tracked_bronze": TableLayout(
        "bronze/tracked",
        f"{RECORD_SCHEMA}, status string, last_change_date date, change_count bigint, served_country string",
    ),
    "fact": TableLayout("silver/fact", f"{FACT_SCHEMA}, feed_id bigint"),
    "type_dim": TableLayout("silver/type_dim", "type_id int, brewery_type string"),
    "address_dim": TableLayout(
        "silver/address_dim", f"{record_ddl(ADDRESS_COLUMNS)}, feed_id bigint"
    ),
    "additional_dim": TableLayout(
        "silver/additional_dim", f"{record_ddl(ADDITIONAL_COLUMNS)}, feed_id bigint"
    ),
    "gold": TableLayout("gold/counts", GOLD_SCHEMA),
    "gold_moves": TableLayout(
        "gold/moves",
        "country string, brewery_type string, entered bigint, departed bigint",
    ),
    "gold_movers": TableLayout(
        "gold/movers",
        f"id string, old {_GROUP_STRUCT_DDL}, new {_GROUP_STRUCT_DDL}, moved_on date",
    ),
    "verdicts": TableLayout(
        "reports/verdicts",
        f"{_EXTRACT_KEY_DDL}, cause string, failed_rules map<string, bigint>",
    ),
    "run_log": TableLayout(
        "reports/run_log",
        f"feed_id bigint, outcome string, cause string, {_CHANGE_COUNTS_DDL}, live_rows bigint, bronze_rows bigint, "
        "failed_page int, http_status int",
    ),
    "change_notices": TableLayout("reports/change_notices", _CHANGE_COUNTS_DDL),
    "dropped_rows": TableLayout(
        "reports/dropped_rows", "side string, row_id bigint, id string, reason string"
    ),
    "stopped_runs": TableLayout("reports/stopped_runs", "stage string, message string"),
    "stage_reports": TableLayout(
        "reports/stages",
        "stage string, outcome string, serving_date date, breweries bigint, message string",
    ),
    "id_sketches": TableLayout(
        "reports/id_sketches", "country string, records bigint, ids binary"
    ),
}


@dataclass(frozen=True)
class Lake:
    """A data lake root. Index by a name in ``TABLES``, e.g. ``lake["gold"]``, to get a table versioned by run date."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Return the lake at ``root``, or a new one in the shared scratch directory if no root is given."""
        return cls(spark, root or scratch_dir(spark, "lake"))

    def __getitem__(self, name: str) -> VersionedTable:
        folder, schema, file_format = TABLES[name]
        return VersionedTable(self.spark, self.path(folder), schema, file_format)

    def path(self, folder: str) -> str:
        """Return the path to ``folder`` under the lake root."""
        return f"{self.root}/{folder}"
