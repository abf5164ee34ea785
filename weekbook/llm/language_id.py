"""Language identification by kernel ridge regression on a blended-spectrum presence kernel.

The similarity of two passages is the normalized overlap of their sets of character n-grams, of one to four
letters: k(x, y) = |G(x) ∩ G(y)| / sqrt(|G(x)| |G(y)|). A one-vs-rest regression for each language is
solved in the Nyström basis of a few hundred landmark passages.

Presence features become less informative as a text grows, so each text is split into passages of equal length
and their outputs are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from weekbook.llm.batches import (
    sizes_to_offsets,
    to_code_points,
    offsets_to_parent_indices,
    concat_ranges,
    iter_text_chunks,
    apply_text_udf,
)
from weekbook.llm.corpus import sample_labelled_docs, select_text_columns
from weekbook.llm.letters import letter_table, map_to_letters
from weekbook.llm.nystrom import nystrom_basis

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_SLOT_BITS = 15
_PASSAGE_LETTERS = 1500
_PHRASE_LETTERS = 30
_PASSAGES_PER_PRODUCT = 32
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier with one weight per language and n-gram hash slot.

    The weights are the landmarks' presence vectors multiplied by the regression coefficients, so a batch of
    passages is scored with a single matrix product.
    """

    languages: list[str]
    weights: np.ndarray
    letters: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct column of ``lang_pred`` and ``score``; see ``identify_language``."""
        return apply_text_udf(
            self.classify, text, "lang_pred string, score double", _SLICE_BYTES
        )

    def classify(self, texts: pa.Array) -> pa.Array:
        """Classify an Arrow batch of texts. This is the UDF behind ``predict``."""
        best_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            outputs = np.zeros((len(texts), len(self.languages)))
            for rows, presence in _iter_passage_features(
                texts, self.letters, _PASSAGE_LETTERS
            ):
                np.add.at(
                    outputs,
                    rows,
                    (presence @ self.weights) / _compute_row_norms(presence),
                )
            clipped_outputs = np.maximum(outputs, 1e-9)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            best_idx = np.where(has_letter, outputs.argmax(axis=1), best_idx)
            score = np.where(
                has_letter,
                clipped_outputs.max(axis=1) / clipped_outputs.sum(axis=1),
                score,
            )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(score.round(4))], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 6 << 20,
    n_landmarks: int = 320,
    ridge: float = 0.1,
) -> LanguageModel:
    """Train on the ``text`` of documents with a non-null ``lang``, splitting both sample limits evenly by language.

    If there are no such documents, the model has no languages and classifies every text as undetermined.
    """
    sample = sample_labelled_docs(
        docs, docs, "lang", max_documents, max_bytes
    ).toArrow()
    sample = sample.sort_by(
        [(name, "ascending") for name in ("label", "doc_id", "text")]
    )
    if not len(sample):
        return LanguageModel(
            [], np.zeros((1 << _SLOT_BITS, 0), np.float32), letter_table()
        )
    texts = sample["text"].combine_chunks()
    encoded_labels = sample["label"].combine_chunks().dictionary_encode()
    language_ids = encoded_labels.indices.to_numpy()
    n_languages = len(encoded_labels.dictionary)

    rank_in_language = np.arange(len(texts)) - np.searchsorted(
        language_ids, language_ids
    )
    landmark_rows = np.argsort(rank_in_language, kind="stable")[:n_landmarks]
    first_batches = (
        next(
            _iter_passage_features(
                texts[row : row + 1], letter_table(), _PASSAGE_LETTERS
            )
        )
        for row in landmark_rows
    )
    landmarks = np.stack([presence[0].copy() for _, presence in first_batches])
    landmarks /= _compute_row_norms(landmarks)
    basis = nystrom_basis(landmarks @ landmarks.T)

    # Also split some texts into short phrases so that the model handles inputs of only a few words.
    phrase_rows = np.flatnonzero(rank_in_language % 64 == 0)
    training_passes = [
        (np.arange(len(texts)), _PASSAGE_LETTERS),
        (phrase_rows, _PHRASE_LETTERS),
    ]
    gram = ridge * np.eye(basis.shape[1])
    moments = np.zeros((basis.shape[1], n_languages))
    for text_indices, passage_length in training_passes:
        for chunk in iter_text_chunks(texts.take(text_indices), _SLICE_BYTES):
            for rows, presence in _iter_passage_features(
                texts.take(text_indices[chunk]), letter_table(), passage_length
            ):
                features = (
                    presence @ landmarks.T / _compute_row_norms(presence)
                ) @ basis
                gram += features.T @ features
                moments += (
                    features.T
                    @ np.eye(n_languages)[language_ids[text_indices[chunk][rows]]]
                )
    coefficients = (basis @ np.linalg.solve(gram, moments)).astype(np.float32)
    return LanguageModel(
        encoded_labels.dictionary.to_pylist(),
        landmarks.T @ coefficients,
        letter_table(),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, including duplicates.

    The score is the predicted language's share of the positive outputs; ties are broken alphabetically.
    A text that is null or has no letters is classified as ``und`` with score 0.
    """
    return (
        select_text_columns(docs)
        .select("doc_id", model.predict("text").alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents identified as a known language with a score of at least ``min_score``, preserving all columns."""
    prediction = model.predict("text")
    return docs.filter(
        (prediction["lang_pred"] != lit(UNDETERMINED))
        & (prediction["score"] >= min_score)
    )


def _compute_row_norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt(presence @ np.ones((presence.shape[1], 1), np.float32))


def _iter_passage_features(
    texts: pa.Array, letters: np.ndarray, passage_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split the texts into passages and yield small batches of (source text indices, n-gram presence matrix)."""
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    )
    symbols = map_to_letters(code_points, letters)
    keep_mask = symbols > 0
    keep_mask[1:] |= symbols[:-1] > 0
    keep_mask[offsets[:-1]] = True
    symbols = symbols[keep_mask]
    text_sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)

    passage_counts = np.maximum(
        np.rint(text_sizes / passage_length).astype(np.int64), 1
    )
    rows = offsets_to_parent_indices(sizes_to_offsets(passage_counts))
    passage_offsets = (
        sizes_to_offsets(text_sizes)[rows]
        + concat_ranges(np.zeros_like(passage_counts), passage_counts)
        * text_sizes[rows]
        // passage_counts[rows]
    )
    passage_offsets = np.append(passage_offsets, len(symbols))
    for start in range(0, len(rows), _PASSAGES_PER_PRODUCT):
        batch_offsets = passage_offsets[start : start + _PASSAGES_PER_PRODUCT + 1]
        yield rows[start : start + _PASSAGES_PER_PRODUCT], _build_presence_matrix(
            symbols[batch_offsets[0] : batch_offsets[-1]],
            batch_offsets - batch_offsets[0],
        )


def _build_presence_matrix(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    presence = np.zeros((len(offsets) - 1, 1 << _SLOT_BITS), np.float32)
    row_starts = offsets_to_parent_indices(offsets) << _SLOT_BITS
    padded = np.append(symbols + np.uint32(1), np.zeros(_MAX_NGRAM_LENGTH, np.uint32))
    ngram_hashes = np.zeros(len(symbols), np.uint32)
    for lookahead in range(_MAX_NGRAM_LENGTH):
        ngram_hashes = (
            ngram_hashes + padded[lookahead : lookahead + len(symbols)]
        ) * np.uint32(0x9E3779B1)
        slots = ngram_hashes >> np.uint32(32 - _SLOT_BITS)
        # N-grams that would cross a passage boundary map to slot 0, so that slot is set for every passage.
        slots[np.maximum(offsets[1:, None] - np.arange(1, lookahead + 1), 0)] = 0
        presence.reshape(-1)[row_starts + slots] = 1
    return presence
