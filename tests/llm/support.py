"""Test helpers for building small document tables from synthetic text."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from latemile.operators.combine import literal_frame

SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' output or intermediate columns.
CLASHING_NAMES = (
    "kept",
    "score",
    "words",
    "row",
    "count",
    "digest",
    "node",
    "bucket",
    "length",
    "path",
    "_slice",
)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) rows, padding short rows with nulls."""
    return literal_frame(spark, rows, SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


# Nulls in every column, empty and whitespace-only texts, a duplicate row, and a text larger than one chunk.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", None),
    (3, " \t\r\n", None, "a"),
    (4, random_text(4, 60), "en", "a"),
    (4, random_text(4, 60), "en", "a"),
    (None, random_text(5, 60), "en", "b"),
    (6, random_text(6, 400_000), "xx", "b"),
    (7, "one 📦", "en", "b"),
]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


def stored_rows(folder: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def documents_sql(df: DataFrame, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.register("documents", df.toArrow())
        return pa.table(conn.sql(sql))


def uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        operator in plan
        for operator in ("EvalPython", "InArrow", "InPandas", "ExistingRDD")
    )
