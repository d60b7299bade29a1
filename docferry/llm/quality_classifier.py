"""Score document quality with kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007), so training reduces
to a fixed-size linear system whose terms Spark sums across partitions. Isotonic regression, fitted
on out-of-fold predictions, then calibrates the ridge scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.llm.frames import (
    LABEL,
    TEXT,
    annotate,
    sample_labelled_docs,
    settle,
    sum_arrays,
)
from docferry.llm.text_statistics import count_statistics
from docferry.workspace import scratch_scope

# Each group yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_GROUPS = (
    ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    ascii_uppercase.encode(),
    digits.encode(),
    b".,",
    b"!?",
    punctuation.encode().translate(None, b".,!?"),
)
N_STATISTICS = 5 + len(_BYTE_GROUPS)

_FOLDS = 4
# Calibration bins around the ridge targets of 0 and 1. Out-of-range scores go to the outer bins.
_SCORE_GRID = np.linspace(-0.5, 1.5, 1000)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, computed from that text alone."""
    counts = count_statistics(texts)
    n_words = np.maximum(counts["n_words"], 1)
    n_lines = np.maximum(counts["n_lines"], 1)
    n_bytes = np.maximum(counts["byte_counts"].sum(axis=1), 1)
    return np.column_stack(
        [
            np.log1p(counts["n_words"]),
            np.log1p(counts["word_chars"] / n_words),
            np.log1p(counts["n_words"] / n_lines),
            counts["n_repeat_words"] / n_words,
            counts["n_dup_lines"] / n_lines,
            *(
                counts["byte_counts"][:, list(group)].sum(axis=1) / n_bytes
                for group in _BYTE_GROUPS
            ),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random feature map whose inner products approximate `exp(-|(x - y) / scale| ** 2 / 2)`."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, scale: np.ndarray, n_features: int, seed: int) -> FourierFeatures:
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(scale), n_features)) / scale[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


def fit_isotonic_regression(
    counts: np.ndarray, score_sums: np.ndarray, label_sums: np.ndarray
) -> np.ndarray:
    """Run pool-adjacent-violators on the bins. Return mean scores and mean labels as two rows."""
    pools = []
    for pool in np.column_stack([counts, score_sums, label_sums])[counts > 0]:
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.array([pool[1:] / pool[0] for pool in pools] or [[0.5, 0.5]]).T


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    intercept: float
    weights: np.ndarray
    calibration: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (the probability of label 1) and `predicted` (1 if `score` >= 0.5, else 0).

        Preserves all rows, including duplicates, and all other columns. Null texts are treated as
        empty, long texts are not truncated, and existing output columns are overwritten.
        """

        def predict_proba(texts: pa.Array) -> dict:
            raw_scores = (
                self.intercept
                + self.features(extract_text_features(texts)) @ self.weights
            )
            return {"score": np.interp(raw_scores, *self.calibration).clip(0, 1)}

        scored = annotate(docs, predict_proba, "score double")
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, N_STATISTICS)
    return statistics, batch[LABEL].to_numpy(), batch["fold"].to_numpy()


def _normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, intercept: float
):
    """Compute the augmented matrix `[X.T @ X | X.T @ y]` per fold, where y is the centred label."""
    n_features = len(feature_map.phases)

    def compute_cross_products(batch: pa.RecordBatch) -> np.ndarray:
        statistics, labels, folds = _unpack(batch)
        augmented = np.column_stack([feature_map(statistics), labels - intercept])
        fold_matrices = (augmented[folds == fold] for fold in range(_FOLDS))
        return np.stack([matrix[:, :-1].T @ matrix for matrix in fold_matrices])

    return sum_arrays(
        examples, compute_cross_products, (_FOLDS, n_features, n_features + 1)
    )


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 1_000_000,
    n_features: int = 256,
    bandwidth: float = 3.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on the documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

    Uses at most `max_examples` labelled ids, selected by `sample_labelled_docs`. `bandwidth` is the
    kernel width in standard deviations of the statistics. With no training examples every score is
    0.5; if all examples have the same label, every score equals that label.
    """
    with scratch_scope(docs.sparkSession):
        featurized = annotate(
            sample_labelled_docs(docs, labels, max_examples),
            lambda texts: {"statistics": list(extract_text_features(texts))},
            "statistics array<double>",
        )
        # Assign folds by text hash so that duplicates cannot leak across folds.
        fold = F.pmod(F.xxhash64(TEXT), F.lit(_FOLDS)).alias("fold")
        examples = settle(featurized.select("statistics", LABEL, fold), "examples")

        stddevs = [F.stddev_pop(F.col("statistics")[i]) for i in range(N_STATISTICS)]
        intercept, *scale = examples.agg(
            F.coalesce(F.avg(LABEL), F.lit(0.5)), *stddevs
        ).first()
        scale = np.array([max(stddev or 0, 0.01) for stddev in scale])
        feature_map = FourierFeatures.draw(bandwidth * scale, n_features, seed)

        fold_equations = _normal_equations(examples, feature_map, intercept)
        equations = fold_equations.sum(axis=0)
        oof_weights = np.stack(
            [_solve_ridge(equations - held_out, penalty) for held_out in fold_equations]
        )

        def bin_scores(batch: pa.RecordBatch) -> np.ndarray:
            statistics, labels, folds = _unpack(batch)
            scores = intercept + (feature_map(statistics) * oof_weights[folds]).sum(
                axis=1
            )
            bins = np.searchsorted(_SCORE_GRID[:-1], scores)
            terms = (np.ones(len(scores)), scores, labels)
            return np.stack(
                [np.bincount(bins, term, len(_SCORE_GRID)) for term in terms]
            )

        calibration = fit_isotonic_regression(
            *sum_arrays(examples, bin_scores, (3, len(_SCORE_GRID)))
        )
    return QualityModel(
        feature_map, intercept, _solve_ridge(equations, penalty), calibration
    )
