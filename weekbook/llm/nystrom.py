"""Nystrom kernel approximation, which maps kernel values against a few landmarks to explicit features."""

import numpy as np


def nystrom_basis(landmark_kernel: np.ndarray) -> np.ndarray:
    """Return the matrix B such that inner products of ``k(x, landmarks) @ B`` approximate the kernel.

    Eigenvectors with near-zero eigenvalues, such as those caused by duplicate landmarks, are dropped.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(np.float64))
    is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
    return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
