from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

#: Texts made up for the tests: empty, blank, one word, repeats, marks, other scripts, long.
ODD_TEXTS = [
    None, "", "   \t\n", "word", "word", "a b", "a a a a a a", "x" * 5000, "\n\n", "café über 漢字 \U0001f642",
    "one two three four five six seven eight nine ten", "one two three four five six seven eight nine TEN",
    "line one here\nline one here\nother line", "# # # $$$ | <b> & * %", " nbsp stays inside words",
    " ".join(f"w{i}" for i in range(3000)), " ".join(f"w{i}" for i in range(3000)) + " end", "z " * 4000,
    "<|endoftext|> is only text", "tab\tseparated\x0bvertical\x0cfeed\rreturn",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, _row string"


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession):
    """Odd texts with null and repeated fields and columns whose names operators might use."""
    sources = ["b", "a", None, "é", "a"]
    rows = [(i, t, None, sources[i % 5], len(t or ""), "extra", "extra") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + [rows[10], (None, "no id at all", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def documents(spark: SparkSession, data_root: str):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
