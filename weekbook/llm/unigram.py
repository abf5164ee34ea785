"""A word unigram model with add-one smoothing, used as a baseline for language models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, zeroifnull

from weekbook.llm.batches import (
    sizes_to_offsets,
    is_word_byte,
    offsets_to_parent_indices,
    find_runs,
    strings,
    to_utf8_bytes,
)
from weekbook.llm.vocabulary import BROADCAST_BYTES, count_terms, sum_by_document
from weekbook.sources.workspace import materialize


def compute_unigram_scores(
    docs: DataFrame, training_filter: Column, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 probability ``base_score``.

    Tokens are the ASCII-lowercased words followed by an end-of-text token; a null or blank text has only that token.
    If the documents matching ``training_filter`` contain N tokens, V of them distinct, a token seen there c times has
    probability (c + 1) / (N + V + 1). Rows that share a ``doc_id``, including null, are aggregated as one document.
    """
    counts = materialize(count_terms(docs, _tokenize, "string", training_filter))
    train_count = col("training_uses")
    total_tokens, vocab_size = counts.agg(
        zeroifnull(F.sum(train_count)), count_if(train_count > 0)
    ).first()
    vocabulary = counts.select(
        "term",
        "uses",
        (train_count > 0).cast("long").alias("n_known"),
        log10((train_count + 1) / (total_tokens + vocab_size + 1)).alias("base_score"),
    )
    return sum_by_document(docs, _tokenize, vocabulary, broadcast_bytes).select(
        "doc_id",
        col("n_terms").alias("n_tokens"),
        "n_known",
        lit(total_tokens).cast("long").alias("train_tokens"),
        "base_score",
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words followed by one end-of-text token per text, and the text index of each token.

    The end-of-text token is the empty string, which cannot collide with a word.
    """
    data, offsets = to_utf8_bytes(pc.ascii_lower(texts))
    word_mask = is_word_byte(data)
    starts, ends, word_offsets = find_runs(word_mask, offsets)
    sizes = np.append(ends - starts, np.zeros(len(texts), np.int64))
    return strings(data[word_mask], sizes_to_offsets(sizes)), np.append(
        offsets_to_parent_indices(word_offsets), np.arange(len(texts))
    )
