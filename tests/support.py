"""Test data builders and assertion helpers. All brewery records are synthetic."""

import inspect
import json
import pkgutil
import re
from collections import Counter
from datetime import date, datetime, time, timedelta, timezone
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from taplake import plans
from taplake.schema import BREWERY_TYPES, INPUT_TABLES, PAGE_SIZE, RECORD_FIELDS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(day_number):
    return date(2025, 1, 1) + timedelta(days=day_number - 1)


def make_timestamp(day_number, hours=23.0):
    return datetime.combine(day(day_number), time(), timezone.utc) + timedelta(
        hours=hours
    )


def record(key, **overrides):
    """Build a record whose defaults pass all row-level validation rules."""
    defaults = {
        "id": key,
        "name": f"Brewery {key}",
        "brewery_type": "micro",
        "address_1": "1 Test St",
        "city": "Alton",
        "state": "North",
        "country": "Aland",
    }
    return {**dict.fromkeys(RECORD_FIELDS), **defaults, **overrides}


def make_valid_records(count=len(BREWERY_TYPES), prefix="b"):
    """Build valid records, cycling through all known brewery types."""
    return [
        record(f"{prefix}{n}", brewery_type=BREWERY_TYPES[n % len(BREWERY_TYPES)])
        for n in range(count)
    ]


def landed(*snapshots, feed_id=1):
    """Build landing rows from one list of records per day, starting at day 1."""
    dated_rows = [
        (day_number, row)
        for day_number, records in enumerate(snapshots, 1)
        for row in records
    ]
    return [
        {
            "row_id": feed_id * 10_000 + n,
            "feed_id": feed_id,
            "snapshot_date": day(day_number),
            "landed_at": make_timestamp(day_number),
        }
        | row
        for n, (day_number, row) in enumerate(dated_rows)
    ]


def baseline(records, feed_id=1):
    return [
        {"row_id": feed_id * 10_000 + n, "feed_id": feed_id, **row}
        for n, row in enumerate(records)
    ]


def bronze(records):
    return [{"status": "ok", **row} for row in records]


def pull(extract_id, elements, feed_id=1, on=1, total=None):
    """Build the extract row and page rows for one API extract that returned ``elements``."""
    response = {"extract_id": extract_id, "http_status": 200}
    metadata = json.dumps({"total": len(elements) if total is None else total})
    extract = {
        **response,
        "feed_id": feed_id,
        "run_date": day(on),
        "requested_at": make_timestamp(on),
        "body": metadata,
    }
    pages = [
        {
            **response,
            "page": page,
            "fetched_at": make_timestamp(on, 23 + page / 60),
            "elapsed_ms": 10 * page,
        }
        | {"body": json.dumps(elements[start : start + PAGE_SIZE])}
        for page, start in enumerate(range(0, len(elements), PAGE_SIZE), 1)
    ]
    return extract, pages


def make_request_logs(*pulls):
    return {
        "api_extracts": [extract for extract, _ in pulls],
        "api_pages": [p for _, pages in pulls for p in pages],
    }


def arrow_table(rows, ddl):
    """Build an Arrow table from dict or tuple rows and a flat DDL schema string."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))]
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def make_df(spark, rows, ddl):
    return spark.createDataFrame(arrow_table(rows, INPUT_TABLES.get(ddl, ddl)))


def write_tables(data_dir, **tables):
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, ddl in INPUT_TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), ddl), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def discover_jobs():
    """Map each job in ``taplake.plans`` to its SQL or None, e.g. ``gold.top_cities`` to ``gold_sql.TOP_CITIES``."""
    modules = {
        name: import_module(name)
        for _, name, _ in pkgutil.iter_modules(plans.__path__, "taplake.plans.")
    }
    return {
        job: getattr(modules.get(f"{job.__module__}_sql"), name.upper(), None)
        for module in modules.values()
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(job).parameters
        and job.__module__ in modules
    }


def run_sql(sql, data_dir):
    """Run DuckDB SQL against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("set timezone = 'UTC'")
        for name in INPUT_TABLES:
            conn.execute(f"create table {name} as from '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def bag(table):
    """Return the rows of a DataFrame or Arrow table as a multiset in which NaN equals NaN and -0.0 equals 0.0."""
    columns = (table if isinstance(table, pa.Table) else table.toArrow()).columns
    return Counter(
        zip(
            *(
                ["NaN" if value != value else value for value in column.to_pylist()]
                for column in columns
            )
        )
    )


def assert_rows(table, expected):
    assert bag(table) == Counter(expected)


def assert_same_table(actual, expected):
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = bag(actual)
    expected_rows = bag(expected)
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def data_files(root_dir):
    """Map each data file under ``root_dir`` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(root_dir).rglob("part-*")}


def executed_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_executed_plans(spark, action):
    """Call ``action`` and return the formatted physical plans of all the queries and writes it runs."""

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).collect()
    previous_execution_id = list_executions().last().executionId()
    action()
    newest_first = list_executions().reverseIterator()
    plans = []
    while (execution := newest_first.next()).executionId() > previous_execution_id:
        plans.append(execution.physicalPlanDescription())
    return plans


def plan_nodes(plan, prefix):
    """Return the details of each executed operator in a formatted plan whose name starts with ``prefix``."""
    tree, *details = plan.split("\n\n")
    node_ids = set(
        re.findall(rf"[-*] {prefix}.*? \((\d+)\)", tree.split("== Initial Plan ==")[0])
    )
    return [
        node
        for node in details
        if (match := re.match(r"\s*\((\d+)\)", node)) and match[1] in node_ids
    ]
