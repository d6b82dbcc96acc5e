"""Small test corpora. All words, toxic terms, chat turns and credentials are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ka ti mo ra ne lu so pe vi da ho mi".split(),
    "bb": "sch ung ein keit ber zu ö ach tz lich ü pf".split(),
    "cc": "ля по ры ско ен да жи ту мо ще".split(),
}
TOXIC_STEM = "grxz"

# Synthetic edge cases for tokenisation, case folding and offset handling.
EDGE_CASE_TEXTS = [
    *(None, "", " ", "\n", "\n\n \t\r\n", "?!", "12 345", "a", "a b", "\0", "x\0y \0"),
    *("É é İ ß ẞ K", "café ́", "\U0001f527 已检查　好", "no break here"),
    *("w" * 70_000, " " * 70_000, "echo " * 20_000, "the same long line\n" * 5_000),
]

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
    }
    | {"n_chars": "int64"},
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "conversations": {
        "conv_id": "int64",
        "turn": "int64",
        "role": "string",
        "text": "string",
    },
}


def words(rng: random.Random, n_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(words(rng, n_words, lang))


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_replacements):
        tokens[index] = f"new{rng.randrange(10**9)}"
    return " ".join(tokens)


def add_toxic_words(rng: random.Random, text: str) -> str:
    tokens = text.split(" ")
    for suffix in words(rng, 3):
        tokens.insert(rng.randrange(len(tokens)), TOXIC_STEM + suffix)
    return " ".join(tokens)


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) plus ``extra_schema``, in at most three partitions."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def save_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write the four corpus tables to Parquet. Omitted tables are empty; omitted values null."""
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns.items()))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
