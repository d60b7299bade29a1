"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    " Two  words\n",
    "no break space\x1cand\x85controls \x00 inside",
    "ÉCOLE İstanbul ſ K straße é 日本語のテキスト 😀👩‍👩‍👧 done",
    "line\nline\n\n \nline\r\nline\r\nline",
    "ha " * 200,
    "x" * 100_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "an be cor de el fa gi ho in ju ka lo mu ne or pa re sto ti ver".split()
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(n_words))


def enumerate_texts(
    texts: list[str | None], start: int = 0
) -> list[tuple[int, str | None]]:
    return list(enumerate(texts, start))


def make_text_df(
    spark: SparkSession, rows: list[tuple], id_column: str = "doc_id"
) -> DataFrame:
    return spark.createDataFrame(rows, f"{id_column} long, text string").coalesce(3)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*names, "count", "dotted.name")}
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def held_out_class_recalls(
    scored_df: DataFrame, labels: list[dict], label_column: str
) -> tuple[float, float]:
    """Return the recall for class 0 and class 1 on the held-out documents."""
    predictions = {
        row.doc_id: row.predicted for row in scored_df.filter("held_out").collect()
    }
    is_correct = {0: [], 1: []}
    for row in labels:
        if row["doc_id"] in predictions:
            is_correct[row[label_column]].append(
                predictions[row["doc_id"]] == row[label_column]
            )
    return sum(is_correct[0]) / len(is_correct[0]), sum(is_correct[1]) / len(
        is_correct[1]
    )
