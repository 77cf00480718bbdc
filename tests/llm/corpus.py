"""Small synthetic corpora for testing the corpus operators."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.helpers import physical_plan

# Edge cases for word tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ÉCOLE École école İ ß K",
    "no\u00a0break\u2003em\u2028line\x85next\x1cfile",
    "nul\0inside nul\0 \0",
    "😀 😀 😀 😀 𝒜 \ufeff",
    "w" * 70_000,
    "12 34 -- !!",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(docs_df: DataFrame, *names: str) -> DataFrame:
    """Add columns with the given names, plus one whose name requires quoting."""
    return docs_df.withColumns({name: F.lit("mine") for name in (*names, "odd.`name`")})


def by_id(df: DataFrame, id_col: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[id_col] is None, row[id_col] or 0))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def prose(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate text from random words that are very unlikely to repeat."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with new random words."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = prose(rng, 1)
    return " ".join(tokens)


def write_corpus_dataset(data_dir, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def run_reference_sql(docs_df: DataFrame, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against ``documents`` and return its column names and rows."""
    conn = duckdb.connect()
    conn.register("documents", docs_df.toArrow())
    result = conn.sql(query)
    return result.columns, result.fetchall()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", physical_plan(df)))
