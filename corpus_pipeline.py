"""Pipeline that turns raw documents into packed training sequences. Part of ``weekbook.llm``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the schema of ``documents``. The first stage drops texts that are null or contain no letters, and an empty
input produces no rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from weekbook.llm.corpus import read_corpus
from weekbook.llm.decontamination import decontaminate
from weekbook.llm.language_id import filter_identified_languages, train_language_model
from weekbook.llm.line_dedup import dedup_lines
from weekbook.llm.near_duplicates import drop_near_duplicates
from weekbook.llm.packing import split_into_pieces, pack_pieces
from weekbook.sources import files
from weekbook.sources.tables import write_parquet
from weekbook.sources.workspace import resolve_output_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only documents confidently identified as one of the corpus's labelled languages."""
    return filter_identified_languages(
        docs, train_language_model(read_corpus(spark, sf_dir))
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each shared line only in the first document containing it, and drop documents left blank as a result."""
    deduplicated = dedup_lines(docs)
    is_emptied = (col("n_dropped") > 0) & ~col("document.text").rlike(r"\S")
    kept_docs = deduplicated.filter(~is_emptied).select("document.*")
    return (
        kept_docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else kept_docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the resulting pieces, with their token IDs, into 2048-token sequences."""
    return pack_pieces(split_into_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written as Parquet under ``output_dir`` and read back."""
    output_root = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), files.join(output_root, name))
    return docs
