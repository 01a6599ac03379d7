"""Helpers for building small test corpora. All texts, languages and sites are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taplake.llm.corpus import CORPUS_TABLES

SYLLABLES = {
    "north": "ka lo mi ne su ta vi ro pe du ha ju".split(),
    "south": "zé bra sch wyn öl gra fix qu ña dor ch ez".split(),
    "east": "да ни ко ра ше лу ви мо та не".split(),
}

# Column names that the operators use internally, plus one that looks like a nested field path.
CONFLICTING_COLUMNS = (
    "row key count start end spans bucket piece score cut lines site line_hash text_hash fingerprint component_id "
    "n_removed label turn bytes group ids length offset rank content payload passage item_id language known file "
    "row.text"
).split()


def generate_text(seed, num_words=60, language="north"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_texts(long_text_words=60_000):
    """Return (id, text) pairs covering null, empty, blank and long texts, null and reused ids, and a duplicate row."""
    duplicate_row = (904, generate_text(904, 90))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\n"),
        (903, generate_text(903, long_text_words)),
        duplicate_row,
        duplicate_row,
        (None, generate_text(905, 90)),
        (None, None),
        (906, generate_text(906)),
        (906, generate_text(907)),
        (-1, "Ünï \U0001f37a\x00 x"),
    ]


def to_arrow_table(rows, ddl):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, rows, ddl="doc_id bigint, text string"):
    """Create a DataFrame with up to three partitions, adding any ``CONFLICTING_COLUMNS`` not already present."""
    rows = spark.createDataFrame(
        to_arrow_table(rows, CORPUS_TABLES.get(ddl, ddl))
    ).coalesce(3)
    return rows.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMNS
            if name not in rows.columns
        }
    )


def write_corpus(data_dir, **tables):
    """Write every corpus table to a directory; omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, ddl in CORPUS_TABLES.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), ddl), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_stored_rows(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_corpus_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.execute(
                f"create view {name} as from '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
