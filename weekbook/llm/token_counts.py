"""Count tokens without materialising token ids, by encoding each distinct pre-token in the corpus once."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from weekbook.llm.pretokens import BYTES_PER_ID, PreTokenizer
from weekbook.llm.vocabulary import BROADCAST_BYTES, count_terms, sum_by_document
from weekbook.sources.workspace import materialize


def count_pretokens(docs: DataFrame, tokenizer: PreTokenizer) -> DataFrame:
    """Return each distinct pre-token (``term``), its frequency (``uses``) and its encoded length (``n_tokens``)."""

    @arrow_udf("long")
    def token_count(pre_tokens: pa.Array) -> pa.Array:
        return pc.divide(pc.binary_length(tokenizer.encode(pre_tokens)), BYTES_PER_ID)

    return count_terms(docs, tokenizer.split, "string").select(
        "term", "uses", token_count("term").alias("n_tokens")
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, matching the tokenizer's full-text encoding.

    A null or empty text has no tokens, and an empty input returns no rows. Rows that share a ``doc_id``, including
    null, are aggregated as one document. ``broadcast_bytes`` affects only the query plan, not the result.
    """
    tokenizer = PreTokenizer(tokenizer_path)
    vocabulary = materialize(count_pretokens(docs, tokenizer))
    return sum_by_document(docs, tokenizer.split, vocabulary, broadcast_bytes).select(
        "doc_id", "n_bytes", "n_tokens"
    )
