"""Synthetic test documents: randomly generated text and edge-case rows."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.texts import TextBuffer
from holdfast.sources.readers import create_local_dataframe

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qi ro su ta ve wi xo zé".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key n size item slot score host part digest weight root node ids start holder copy carried _row doc others "
    "leaking words_cut listed kept"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (9004, "Ünï cödé \U0001f600 漢字 it's  <|endoftext|> ! \x00"),
    (9005, "the very same row"),
    (9005, "the very same row"),
    (None, "a row without an id"),
    (-9006, "x" * 70_000),
    (2**62, generate_text(9007, 200_000)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'clash' AS {name}" for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, with extra columns to test for name collisions."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string")
    )


def read_sample_rows(
    data_dir: str,
    table_name: str = "documents",
    columns: Sequence[str] = ("doc_id", "text"),
) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def make_texts(*texts: str) -> TextBuffer:
    return TextBuffer.of(pa.array(texts, pa.string()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
