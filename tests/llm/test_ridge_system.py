"""Tests for the matrix inversion used to solve the quality classifier's normal equations."""

import subprocess
import sys
from pathlib import Path

import numpy as np

import waybill
from waybill.llm.quality import symmetric_inverse

POST_FORK_SCRIPT = """
import subprocess, sys
import numpy as np
from waybill.llm.quality import symmetric_inverse

subprocess.run([sys.executable, "-c", ""], preexec_fn=lambda: None)
symmetric_inverse(np.eye(513) + 0.1)
"""


def test_inverse_is_accurate_with_fewer_rows_than_features():
    features = np.random.default_rng(1).normal(size=(20, 60))
    matrix = features.T @ features + 1e-3 * np.eye(60)

    np.testing.assert_allclose(
        symmetric_inverse(matrix) @ matrix, np.eye(60), atol=1e-8
    )


def test_inverse_does_not_hang_after_simulated_spark_startup_fork():
    subprocess.run(
        [sys.executable, "-c", POST_FORK_SCRIPT],
        cwd=Path(waybill.__file__).parents[1],
        check=True,
        timeout=60,
    )
