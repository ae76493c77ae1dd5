"""Operators that look at a whole corpus at once, against brute force, and the pipeline. All texts and numbers are made up."""

import hashlib
import math
import random
import tracemalloc
import zlib

import numpy as np
import pytest

import corpus_pipeline
from viewrank.llm import  resampling, toxicity, whitening


def _without_repeats(rows):
    """doc_id -> number of removed words and the text left, with each window looked up in all that came before."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        out[i] = (sum(gone), b" ".join(w for w, g in zip(words, gone) if not g))
    return out


def test_draw_from_an_empty_table(spark, documents):
    assert resampling.resample(documents([]), spark.createDataFrame([], "text string")).count() == 0


def test_slicing_numbers_equal_eigenvalues():
    axes, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(12, 12)))
    values = np.array([5.0, 5, 5, 4, 3, 3] + [0] * 6)
    found, units = whitening.leading_eigenpairs((axes * values) @ axes.T, 16)
    assert np.allclose(found, values[:6]) and np.allclose(units @ units.T, np.eye(6), atol=1e-12)


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, rows):
    points = whitening.on_grid(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert whitening.whiten(points, whitening.fit_whitening(points)).count() == 0


def test_training_rows_need_bounded_memory():
    """400 texts of the largest size, as many characters as the sample of both classes may have."""
    rng = random.Random(1)
    texts = [" ".join(str(rng.random())[2:9] for _ in range(2500)).encode()[: toxicity.SAMPLE_CHARS] for _ in range(400)]
    tracemalloc.start()
    toxicity._training_rows(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6
