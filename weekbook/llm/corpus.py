"""Read the input tables and draw size-bounded samples of labelled documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    create_map,
    equal_null,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from weekbook.sources.tables import table_path

MAX_CLASSES = 1024


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table))


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with the replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_text_columns(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and ``extra_columns``, dropping the rest to avoid name collisions."""
    return docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_columns
    )


def text_hash() -> Column:
    """Hash ``text`` to distinguish different texts that share an id."""
    return xxhash64("text").alias("text_hash")


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that Spark does not inline their expressions at every use."""
    return df.select(
        "*",
        inline(array(struct(*[expr.alias(name) for name, expr in columns.items()]))),
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids never match."""
    return equal_null(crc32(col("doc_id").cast("string")) % num_folds, lit(fold))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a stratified sample of at most ``max_rows`` documents and ``max_bytes`` of text.

    The columns are ``doc_id``, untruncated ``text`` and ``label``. Each class gets an equal quota of both limits and
    fills it in id hash order, so the sample does not depend on partitioning. Null ids, null labels and texts that
    exceed the class quota are skipped. Only the sampled texts are shuffled.
    """
    labelled_ids = labels.select(
        col("doc_id").cast("long"), col(label_col).alias("label")
    ).dropna()
    class_counts = (
        labelled_ids.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} different values")
    if not class_counts:
        return labelled_ids.select("doc_id", lit("").alias("text"), "label")
    rows_per_class = max_rows // len(class_counts)
    bytes_per_class = max_bytes // len(class_counts)

    # Downsample each class to just over its quota so the window partitions below stay small, even for large classes.
    class_size = create_map(*[lit(value) for row in class_counts for value in row])[
        col("label")
    ]
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 53)) / (1 << 53)
    rank_window = Window.partitionBy("label").orderBy(sample_key, "doc_id")
    candidates = labelled_ids.filter(
        sample_key * class_size < 2 * rows_per_class + 16
    ).distinct()
    sampled_ids = candidates.withColumn("turn", row_number().over(rank_window)).filter(
        col("turn") <= rows_per_class
    )

    running_window = (
        Window.partitionBy("label")
        .orderBy("turn", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_quota = (
        F.sum(octet_length("text")).over(running_window) <= bytes_per_class
    ) & (count("*").over(running_window) <= rows_per_class)
    sampled_docs = (
        select_text_columns(docs)
        .join(broadcast(sampled_ids), "doc_id")
        .filter(octet_length("text") <= bytes_per_class)
    )
    return (
        sampled_docs.withColumn("fits", within_quota)
        .filter("fits")
        .select("doc_id", "text", "label")
    )
