"""Queries that run each operator on the full ``documents`` table of an input directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, equal_null, lit, log10, sha2

from weekbook.llm.context_tree import compute_code_lengths
from weekbook.llm.corpus import in_fold, read_corpus, sanitize_text
from weekbook.llm.decontamination import find_overlaps, flag_contaminated
from weekbook.llm.language_id import identify_language, train_language_model
from weekbook.llm.licenses import scan_licenses
from weekbook.llm.line_dedup import dedup_lines
from weekbook.llm.near_duplicates import jaccard_join
from weekbook.llm.packing import split_into_pieces, pack_pieces
from weekbook.llm.quality import evaluate_quality, learn_quality_rules
from weekbook.llm.token_counts import count_tokens
from weekbook.llm.toxicity import score_toxicity, train_toxicity_model
from weekbook.llm.unigram import compute_unigram_scores

TOKEN_LIMIT = 512


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of one of five folds from training."""
    docs = read_corpus(spark, data_dir)
    is_held_out = in_fold(5, 0)
    model = train_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_corpus(spark, data_dir)
    is_held_out = in_fold(4, 2)
    model = train_language_model(docs.filter(~is_held_out))
    return identify_language(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_corpus(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in 2048-token sequences, with a checksum replacing its token IDs."""
    pieces = split_into_pieces(read_corpus(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's context-tree weighting and unigram log10 probabilities, holding out one of seven folds."""
    docs = read_corpus(spark, data_dir)
    is_held_out = in_fold(7, 2)
    code_lengths = compute_code_lengths(docs, ~is_held_out).withColumnRenamed(
        "doc_id", "coded_id"
    )
    return (
        compute_unigram_scores(docs, ~is_held_out)
        .join(code_lengths, equal_null("doc_id", "coded_id"))
        .withColumns({"held_out": is_held_out, "score": -col("bits") * log10(lit(2.0))})
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        )
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return jaccard_join(read_corpus(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learned quality rules."""
    docs = read_corpus(spark, data_dir)
    quality_df = evaluate_quality(
        docs, learn_quality_rules(docs, read_corpus(spark, data_dir, "labels"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than 512 tokens."""
    return count_tokens(read_corpus(spark, data_dir)).withColumn(
        "over_limit", col("n_tokens") > TOKEN_LIMIT
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate lines removed from each document and a digest of its remaining text."""
    text_digest = sha2(sanitize_text("document.text"), 256).alias("kept_sha256")
    return dedup_lines(read_corpus(spark, data_dir)).select(
        "document.doc_id", "n_lines", "n_dropped", text_digest
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from the benchmark."""
    docs = read_corpus(spark, data_dir)
    return flag_contaminated(
        docs, find_overlaps(docs, read_corpus(spark, data_dir, "benchmark"))
    )
