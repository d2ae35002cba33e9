"""Builders for small test corpora. All words, addresses and credentials are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "É é",
    "a b c\x1cd\x85e",
    "nul\x00 \U0001f600",
    "\n\n.\n",
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "node digest bucket row row_key keep_id kept start key rule host token_ids component_id payload".split()

_SYLLABLES = "an en er in on or re ro ta te ti lo mi nu sha qua ble ing".split()


def generate_words(seed: object, n_words: int) -> list[str]:
    """Generate synthetic words with very few repeated 4-grams."""
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_prose(seed: object, n_words: int = 200) -> str:
    """Generate synthetic text with ten words per sentence and four sentences per line."""
    words = generate_words(seed, n_words)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def apply_random_edits(words: list[str], seed: object, n_edits: int) -> str:
    """Randomly replace, delete or insert words and return the resulting text."""
    rng = random.Random(repr(seed))
    edited_words = list(words)
    for i in range(n_edits):
        pos = rng.randrange(len(edited_words) + 1)
        edited_words[pos : pos + rng.choice([0, 1, 1])] = rng.choice(
            [[], [f"x{seed}y{i}"], [f"x{seed}y{i}"]]
        )
    return " ".join(edited_words)


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a documents table from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    full_rows = (
        (*row, "en", "web")[:4] + (row[1] and len(row[1]) or None,) for row in rows
    )
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in full_rows], DOCUMENTS_SCHEMA
    )


def make_pages_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a pages table from ``(page_id, url, html)`` tuples."""
    return pa.Table.from_pylist(
        [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
    )


def make_df(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Build a two-partition DataFrame with extra columns that collide with the operators' internal names."""
    return (
        spark.createDataFrame(table)
        .repartition(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame using ``make_df``."""
    return make_df(spark, make_documents_table(rows))


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, sorted by the first of those columns."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(columns[0])
    return list(zip(*(table[column].to_pylist() for column in columns)))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run DuckDB SQL over the documents and pages in ``data_dir`` and return rows sorted by the first column."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(f"SELECT * FROM ({sql}) ORDER BY 1").fetchall()
