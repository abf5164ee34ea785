"""Split texts into normalised sentences and derive sentence labels from document-level labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weekbook.llm.batches import (
    sizes_to_offsets,
    to_code_points,
    hash_spans,
    offsets_to_parent_indices,
    concat_ranges,
    find_runs,
    iter_text_chunks,
)
from weekbook.llm.letters import map_to_letters
from weekbook.llm.subsequence_kernel import BARRIER

MAX_SENTENCE_WORDS = 24
_MIN_SPELLED_OUT_LETTERS = 4
_CUE_NGRAM_LENGTH = 6
_CUE_HASH_BITS = 22
_MAX_TOXIC_SENTENCES_PER_TEXT = 4


@dataclass(frozen=True)
class Sentences:
    """Normalised sentences stored as one flat code point array, with their offsets and source text indices.

    Each sentence is stored as ``BARRIER`` followed by its space-delimited words. A sentence ends at terminal
    punctuation, at a line break, or after ``MAX_SENTENCE_WORDS`` words. Words are reduced to their lowercase letters
    and deduplicated within a sentence, so that repeating a weak match to an insult cannot inflate the score. Four or
    more consecutive single letters are merged into one word.
    """

    points: np.ndarray
    bounds: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, letters: np.ndarray) -> "Sentences":
        """Split a batch of texts into sentences, using the ``letters`` mapping from ``letter_table``."""
        code_points, text_offsets = to_code_points(texts)
        symbols = map_to_letters(code_points, letters)
        starts, ends, sizes = _find_word_spans(code_points, text_offsets, symbols > 0)
        word_offsets = np.searchsorted(starts, text_offsets)
        is_start = np.zeros(len(starts) + 1, bool)
        is_start[1:] = np.isin(code_points[ends - 1], [ord(char) for char in ".!?"])
        is_start[word_offsets] = is_start[
            np.searchsorted(starts, np.flatnonzero(code_points == ord("\n")))
        ] = True
        word_indices = np.arange(len(starts))
        is_start = (
            word_indices - np.maximum.accumulate(word_indices * is_start[:-1])
        ) % MAX_SENTENCE_WORDS == 0

        symbols = symbols[symbols > 0]
        is_first = _is_first_occurrence_in_sentence(symbols, sizes, np.cumsum(is_start))
        symbols = symbols[np.repeat(is_first, sizes)]
        sizes = sizes * is_first

        prefix_sizes = is_start * (len(BARRIER) + 1)
        output_offsets = sizes_to_offsets(prefix_sizes + sizes + (sizes > 0))
        output = np.full(output_offsets[-1], ord(" "), np.uint32)
        output[concat_ranges(output_offsets[:-1] + prefix_sizes, sizes)] = symbols
        sentence_starts = output_offsets[:-1][is_start]
        output[sentence_starts[:, None] + np.arange(len(BARRIER))] = 0
        return cls(
            output,
            np.append(sentence_starts, output_offsets[-1]),
            offsets_to_parent_indices(word_offsets)[is_start],
        )

    def strings(self) -> list[str]:
        """Return the sentences as strings, without the ``BARRIER`` prefix."""
        return (
            self.points.astype("<u4").tobytes().decode("utf-32-le").split(BARRIER)[1:]
        )


def rank_within_texts(values: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return each sentence's zero-based rank within its text by descending value. Ties keep their original order."""
    ranks = np.empty(len(values), np.int64)
    ranks[np.lexsort((-values, text_indices))] = np.arange(
        len(values)
    ) - np.searchsorted(text_indices, text_indices)
    return ranks


def label_sentences(
    texts: pa.Array, is_toxic: np.ndarray, letters: np.ndarray
) -> pa.Table:
    """Return each ``sentence``, its ``toxic`` label and its highest-scoring ``word``, by descending score.

    Every sentence of a clean text is labelled clean. In a toxic text, only the sentence containing the word most
    associated with toxic texts is labelled toxic, plus a few more if they outscore nearly all clean sentences. The
    remaining sentences are dropped. A single-sentence text therefore keeps its label.
    """
    chunks = {
        rows.start: Sentences.of(texts[rows], letters)
        for rows in iter_text_chunks(texts)
    }
    sentences = pa.array(
        [sentence for chunk in chunks.values() for sentence in chunk.strings()],
        pa.string(),
    )
    text_indices = np.concatenate(
        [
            np.empty(0, np.int64),
            *(start + chunk.texts for start, chunk in chunks.items()),
        ]
    )
    has_words = pc.binary_length(sentences).to_numpy() > 1
    sentences = sentences.filter(has_words)
    text_indices = text_indices[has_words]
    in_toxic_text = is_toxic[text_indices]
    if in_toxic_text.all() or not in_toxic_text.any():
        return pa.table(
            {"sentence": sentences, "toxic": in_toxic_text, "word": sentences}
        )

    word_lists = pc.split_pattern(pc.ascii_trim_whitespace(sentences), " ")
    encoded = word_lists.flatten().dictionary_encode()
    offsets = word_lists.offsets.to_numpy()
    word_ids = encoded.indices.to_numpy()
    words = pc.binary_join_element_wise("", encoded.dictionary, "", " ")
    text_word_pairs = pc.unique(
        pa.array(text_indices[offsets_to_parent_indices(offsets)] << 32 | word_ids)
    ).to_numpy()
    toxic_counts, clean_counts = (
        np.bincount(
            text_word_pairs & 0xFFFFFFFF, is_toxic[text_word_pairs >> 32] == label
        )
        for label in (True, False)
    )
    clean_counts *= toxic_counts.sum() / clean_counts.sum()

    word_scores = _score_words_by_char_ngrams(
        words, toxic_counts, clean_counts
    ) + toxic_counts / (clean_counts + 1)
    is_neutral = (
        in_toxic_text[offsets_to_parent_indices(offsets)]
        & (toxic_counts <= 16 * clean_counts)[word_ids]
    )
    token_scores = np.where(is_neutral, 0, word_scores[word_ids])
    sentence_scores = np.maximum.reduceat(token_scores, offsets[:-1])
    max_positions = np.flatnonzero(
        token_scores == sentence_scores[offsets_to_parent_indices(offsets)]
    )
    top_words = words.take(
        word_ids[max_positions[np.searchsorted(max_positions, offsets[:-1])]]
    )

    rank = rank_within_texts(sentence_scores, text_indices)
    is_outlier = (rank < _MAX_TOXIC_SENTENCES_PER_TEXT) & (
        sentence_scores > np.quantile(sentence_scores[~in_toxic_text], 0.998)
    )
    selected = np.flatnonzero(~in_toxic_text | (rank == 0) | is_outlier)
    labelled = pa.table(
        {"sentence": sentences, "toxic": in_toxic_text, "word": top_words}
    )
    return labelled.take(
        selected[np.argsort(-sentence_scores[selected], kind="stable")]
    )


def _find_word_spans(
    code_points: np.ndarray, offsets: np.ndarray, is_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and letter count of each word, merging words that are spelled out letter by letter."""
    starts, ends, word_offsets = find_runs(code_points > 0x20, offsets)
    sizes = np.add.reduceat(is_letter, starts, dtype=np.int64)
    run_starts, run_ends, _ = find_runs(sizes == 1, word_offsets)
    is_spelled_out = run_ends - run_starts >= _MIN_SPELLED_OUT_LETTERS
    run_starts, n_letters = (
        run_starts[is_spelled_out],
        (run_ends - run_starts)[is_spelled_out],
    )
    sizes[run_starts] = n_letters
    merged_indices = concat_ranges(run_starts + 1, n_letters - 1)
    return (
        np.delete(starts, merged_indices),
        np.delete(ends, merged_indices - 1),
        np.delete(sizes, merged_indices),
    )


def _is_first_occurrence_in_sentence(
    symbols: np.ndarray, sizes: np.ndarray, sentence_ids: np.ndarray
) -> np.ndarray:
    byte_offsets = 2 * sizes_to_offsets(sizes)
    word_hashes = hash_spans(
        symbols.astype("<u2").view(np.uint8), byte_offsets[:-1], byte_offsets[1:]
    )
    is_first = np.zeros(len(sizes), bool)
    is_first[
        np.unique(word_hashes + sentence_ids.astype(np.uint64), return_index=True)[1]
    ] = True
    return is_first


def _score_words_by_char_ngrams(
    words: pa.Array, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Score each word by its highest toxic-to-clean character n-gram ratio, which pools spelling variants."""
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(words, "", BARRIER * 2)
    )
    ngram_hashes = np.zeros(len(code_points), np.uint32)
    for shift in range(_CUE_NGRAM_LENGTH):
        ngram_hashes = (ngram_hashes + np.roll(code_points, -shift)) * np.uint32(
            0x9E3779B1
        )
    buckets = ngram_hashes >> np.uint32(32 - _CUE_HASH_BITS)
    toxic_freq, clean_freq = (
        np.bincount(buckets, np.repeat(counts, np.diff(offsets)))[buckets]
        for counts in (toxic_counts, clean_counts)
    )
    return np.maximum.reduceat(
        toxic_freq / (clean_freq + 1) * (code_points > 0), offsets[:-1]
    )
