"""Small test corpora. All texts are synthetic, and the edge cases are deliberately malformed."""

import random
import re
import string
import zlib
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_A_TO_Z = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators also use, for testing name collisions.
_CONFLICTING_COLUMNS = (
    "score predicted lang_pred verdict label term uses training license licenses ids words lines n_words kept sketch "
    "path digest class_id n_links document dropped text_hash key_high n_lines n_tokens item_id length piece bits"
).split()


def generate_text(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ren", "tu", "sha", "vo", "ne"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


LONG_TEXT = "\n".join(generate_text(line, 40) for line in range(4000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n",
    "x",
    "12 34 !?",
    "Twice the very same text.",
    "Twice the very same text.",
    "ÉCOLE École école No Break İstanbul ß \x00 nul \x1c",
    "漢字かな 😀😀 é it's they'LL  <|endoftext|>  \n\n end ",
    "a b c a b c a b c\nsame line here\nSAME line here \nsame line here",
    "w" * 70_000,
    LONG_TEXT,
]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    **extra_columns,
) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential IDs from 0 unless ``ids`` is given."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table(
            {"doc_id": doc_ids, "text": pa.array(texts, pa.string()), **extra_columns}
        )
    ).coalesce(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit("unrelated") for name in [*_CONFLICTING_COLUMNS, "with.dot"]}
    )


def write_corpus(directory: Path, **tables: dict) -> str:
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), directory / f"{name}.parquet")
    return str(directory)


def read_sample_table(sample_dir: str, name: str = "documents"):
    return pq.read_table(f"{sample_dir}/{name}.parquet").to_pandas().set_index("doc_id")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_A_TO_Z)


def fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds
