"""Toxicity scoring with a support vector machine (SVM) on a subsequence kernel with Nyström landmarks.

The SVM is trained on labelled sentences and scores each sentence independently. A text's score comes from its
highest-scoring sentences, so insults are not diluted by long clean passages. Case is ignored, as are digits and
punctuation inside a word; the kernel tolerates inserted letters and spaces.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from weekbook.llm.batches import to_code_points, iter_text_chunks, apply_text_udf
from weekbook.llm.corpus import sample_labelled_docs, select_text_columns
from weekbook.llm.letters import letter_table
from weekbook.llm.nystrom import nystrom_basis
from weekbook.llm.sentences import Sentences, label_sentences, rank_within_texts
from weekbook.llm.subsequence_kernel import BARRIER, SubsequenceKernel

_SLICE_BYTES = 1 << 18
_CLEAN_SENTENCES_PER_PASS = 2000
_LOGISTIC_SCALE = 4.0
# Longer texts are more prone to false positives, so average one more top margin for every this many sentences.
_SENTENCES_PER_TOP_K = 16
_MAX_TOP_K = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A trained SVM, stored as one weight per subsequence plus a bias."""

    kernel: SubsequenceKernel
    weights: np.ndarray
    bias: float
    letters: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return the toxicity score of a text column; see ``score_toxicity``."""
        return apply_text_udf(self.scores, text, "double", _SLICE_BYTES)

    def scores(self, texts: pa.Array) -> pa.Array:
        """Score an Arrow batch of texts. This is the UDF body of ``predict``."""
        sentences = Sentences.of(texts, self.letters)
        margins = self.margins(sentences.points, sentences.bounds)
        n_sentences = np.bincount(sentences.texts, minlength=len(texts))
        top_k = np.minimum(1 + n_sentences // _SENTENCES_PER_TOP_K, _MAX_TOP_K)
        is_top_k = rank_within_texts(margins, sentences.texts) < top_k[sentences.texts]
        mean_margins = (
            np.bincount(sentences.texts, margins * is_top_k, len(texts)) / top_k
        )
        return pa.array(
            (1 + np.tanh(_LOGISTIC_SCALE * mean_margins / 2)) / 2 * (n_sentences > 0)
        )

    def margins(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the SVM margin of each ``BARRIER``-separated sentence. A positive margin means toxic."""
        return (
            np.add.reduceat(
                self.kernel.contributions(code_points, self.weights),
                offsets[:-1],
                dtype=float,
            )
            + self.bias
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_bytes: int = 12 << 20,
    landmarks: int = 768,
    decay: float = 0.7,
    cost: float = 0.5,
    passes: int = 3,
) -> ToxicityModel:
    """Train a model on a sample of the texts that ``labels`` marks as ``toxic`` 1 or 0.

    The sample is capped by ``max_documents`` and ``max_bytes``. Texts may be single sentences; labels of longer texts
    are propagated to their sentences by ``label_sentences``. The landmarks are the highest-scoring words of toxic
    sentences and similar words from clean ones. Each additional pass adds hard negatives mined from the clean
    sentences. Null labels are ignored. Unless both classes are present, the model predicts nothing as toxic.
    """
    sample = sample_labelled_docs(
        docs, labels, "toxic", max_documents, max_bytes
    ).toArrow()
    texts, text_labels = (
        sample.group_by("text").aggregate([("label", "max")]).sort_by("text").columns
    )
    labelled = label_sentences(
        texts.combine_chunks(), text_labels.to_numpy().astype(bool), letter_table()
    )
    return _fit_model(labelled, landmarks, decay, cost, passes)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5) for every row, including duplicates.

    The score is the logistic function of the mean margin of the one to three highest-scoring sentences, regardless
    of their position in the text. A null or blank text scores 0.
    """
    scored = select_text_columns(docs).select(
        "doc_id", model.predict("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _fit_model(
    labelled: pa.Table, max_landmarks: int, decay: float, cost: float, passes: int
) -> ToxicityModel:
    toxic = labelled.filter(pc.field("toxic"))
    clean = labelled.filter(~pc.field("toxic"))
    toxic_words = [
        word
        for word, _ in Counter(toxic["word"].to_pylist()).most_common(
            max_landmarks // 2
        )
    ]
    clean_words = clean["word"][:_CLEAN_SENTENCES_PER_PASS].to_pylist()
    landmarks = [
        word
        for word in dict.fromkeys(toxic_words + clean_words)
        if len(word.strip()) > 1
    ][:max_landmarks]
    kernel = SubsequenceKernel(landmarks, decay)
    model = ToxicityModel(
        kernel, kernel.fold(np.zeros(len(landmarks))), -1.0, letter_table()
    )
    if not (toxic_words and clean_words and landmarks):
        return model
    gram_matrix = kernel.matrix(landmarks)
    basis = nystrom_basis(gram_matrix / np.diag(gram_matrix)[:, None]).astype(
        np.float32
    )

    # Augment the positives: a sentence's top word keeps the label on its own, and obfuscating that word does not
    # make the sentence clean.
    sentences = toxic["sentence"].to_pylist()
    top_words = toxic["word"].to_pylist()
    obfuscated = [
        sentences[i].replace(
            top_words[i], _insert_noise_character(top_words[i], i // 2)
        )
        for i in range(0, len(top_words), 2)
    ]
    positives = kernel.matrix([*sentences, *top_words[::4], *obfuscated]) @ basis

    # Augment the negatives with concatenated clean sentences, so that length alone does not predict toxicity.
    candidates = clean["sentence"].combine_chunks()
    clean_sample = candidates.take(
        np.linspace(0, len(candidates) - 1, len(clean_words), dtype=int)
    ).to_pylist()
    concatenated = [
        "".join(map(str.rstrip, clean_sample[i : i + 4])) + " "
        for i in range(0, len(clean_sample), 2)
    ]
    negatives = [kernel.matrix([*clean_words[::4], *concatenated]) @ basis]
    hard_indices = np.arange(len(clean_words))
    for passes_left in reversed(range(passes)):
        negatives.append(
            kernel.matrix(candidates.take(hard_indices).to_pylist()) @ basis
        )
        weights, bias = _train_linear_svm(positives, np.concatenate(negatives), cost)
        model = ToxicityModel(kernel, kernel.fold(basis @ weights), bias, model.letters)
        candidates = candidates.take(
            np.delete(np.arange(len(candidates)), hard_indices)
        )
        if not (passes_left and len(candidates)):
            break
        delimited = pc.binary_join_element_wise("", candidates, BARRIER)
        margins = np.concatenate(
            [
                model.margins(*to_code_points(delimited[rows]))
                for rows in iter_text_chunks(delimited)
            ]
        )
        hard_indices = np.argsort(-margins, kind="stable")[:_CLEAN_SENTENCES_PER_PASS]
    return model


def _insert_noise_character(word: str, offset: int) -> str:
    position = 2 + offset % max(len(word) - 3, 1)
    return f"{word[:position]}_{word[position:]}"


def _train_linear_svm(
    positives: np.ndarray, negatives: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights ``w`` and bias that minimise ``||w||^2 / 2`` plus ``cost`` times the squared hinge loss."""
    signed_features = np.concatenate(
        (np.insert(positives, 0, 1, axis=1), -np.insert(negatives, 0, 1, axis=1))
    )
    penalty = np.append(1e-6, np.ones(positives.shape[1])) / (2 * cost)
    step_sizes = 0.5 ** np.arange(8)[:, None]
    weights = np.zeros(len(penalty))
    margins = np.zeros(len(signed_features))
    objective = np.inf
    while True:
        # Take a Newton step on the current support vectors, with a line search over halved step sizes.
        support = signed_features[margins < 1]
        step = (
            np.linalg.solve(
                support.T @ support + np.diag(penalty), support.sum(axis=0, dtype=float)
            )
            - weights
        )
        trial_weights = weights + step_sizes * step
        trial_margins = margins + step_sizes * (
            signed_features @ step.astype(np.float32)
        )
        objectives = trial_weights**2 @ penalty + (
            np.maximum(1 - trial_margins, 0) ** 2
        ).sum(axis=1)
        best = objectives.argmin()
        if objectives[best] >= objective * 0.999:
            return trial_weights[best, 1:], float(trial_weights[best, 0])
        weights = trial_weights[best]
        margins = trial_margins[best]
        objective = objectives[best]
