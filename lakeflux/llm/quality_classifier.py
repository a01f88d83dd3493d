"""Quality scoring with regularised quadratic discriminant analysis (Friedman, 1989) on document statistics.

Each class is modelled as a Gaussian over transformed statistics. Low-quality text varies much more than good
text, so each class has its own covariance matrix. Fitting needs only per-class counts, sums and sums of
products, so Spark aggregates all labelled rows and only a few hundred values are collected to the driver.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflux.llm.arrays import slice_by_weight
from lakeflux.llm.batches import Batches
from lakeflux.llm.documents import doc_id, sanitized_text
from lakeflux.llm.labels import sample_labels, get_valid_labels
from lakeflux.llm.text_stats import BATCH_BYTES, measure

N_FEATURES = 11

# Smooth ratios with a pseudocount of two ordinary words, so very short texts do not get extreme values by chance.
_PRIOR_WORDS = 2
_PRIOR_CHARS = 10
_MIN_VARIANCE = 1e-4


def _counts_to_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Apply a log transform to sizes and an arcsine square root transform to ratios to make them roughly Gaussian."""
    n_words = counts["n_words"] + _PRIOR_WORDS
    n_chars = counts["word_chars"] + _PRIOR_CHARS
    ratios = [
        counts["n_symbols"] / n_chars,
        counts["n_capitals"] / n_chars,
        counts["n_exclamations"] / n_chars,
        counts["n_digits"] / n_chars,
        (counts["word_chars"] - counts["n_letters"]) / n_chars,
        counts["n_repeat_words"] / n_words,
        (counts["n_words"] - counts["n_distinct_words"]) / n_words,
        np.maximum(counts["top_word_count"] - 1, 0) / n_words,
        counts["n_dup_lines"] / (counts["n_lines"] + 1),
    ]
    return np.column_stack(
        [
            np.log1p(counts["n_words"]),
            np.log(n_chars / n_words),
            *np.arcsin(np.sqrt(ratios)),
        ]
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text."""
    batches = slice_by_weight(pc.binary_length(texts).to_numpy(), BATCH_BYTES)
    return np.concatenate(
        [
            np.zeros((0, N_FEATURES)),
            *(_counts_to_features(measure(texts[rows])) for rows in batches),
        ]
    )


def _extract_batch_features(docs: Batches) -> Batches:
    for batch in docs:
        features = pa.FixedSizeListArray.from_arrays(
            extract_text_features(batch["text"]).ravel(), N_FEATURES
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "features": features.cast(pa.list_(pa.float64())),
            }
        )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `features` for every row, including rows with null or duplicate ids.

    Features are computed from the full text, use no other column, and are always finite. Null text is treated
    as empty, and empty input returns an empty DataFrame.
    """
    return docs.select(doc_id(), sanitized_text()).mapInArrow(
        _extract_batch_features, "doc_id bigint, features array<double>"
    )


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. Its covariance is factored once, as `cholesky @ cholesky.T`, and never inverted."""

    log_prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log prior plus the log density, up to a constant shared by all classes."""
        whitened = features - self.mean
        for i, row in enumerate(self.cholesky):
            whitened[:, i] = (
                whitened[:, i] - (whitened[:, :i] * row[:i]).sum(axis=1)
            ) / row[i]
        squared_mahalanobis = np.square(whitened).sum(axis=1)
        return (
            self.log_prior
            - np.log(np.diag(self.cholesky)).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. A score is the probability, from 0 to 1, that a text is good."""

    bad: Gaussian
    good: Gaussian

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score_features(self) -> Column:
        """Return the score for the `features` column produced by `extract_document_features`."""

        def score(features: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(
                    features.flatten().to_numpy().reshape(-1, N_FEATURES)
                )
            )

        return F.arrow_udf(score, "double")("features")

    def score_text(self) -> Column:
        """Return the score for the `text` column. Null text is treated as empty."""

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(extract_text_features(texts)))

        return F.arrow_udf(score, "double")(sanitized_text())

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least `threshold`, preserving all columns.

        Rows are scored independently, so there is no shuffle and duplicates are either all kept or all dropped.
        """
        return docs.filter(self.score_text() >= threshold)


def _compute_class_moments(features: DataFrame, labels: DataFrame) -> np.ndarray:
    """Return the per-class sum of outer products of `(1, *features)`: the count, sums and second moments."""
    terms = [F.lit(1.0), *(F.col("features")[i] for i in range(N_FEATURES))]
    products = F.array(
        *(left * right for left, right in combinations_with_replacement(terms, 2))
    )
    labelled_df = features.join(get_valid_labels(labels), "doc_id")
    products_df = labelled_df.select(
        "label", F.posexplode(products).alias("cell", "product")
    )
    row_idx, col_idx = np.triu_indices(len(terms))
    moments = np.zeros((2, len(terms), len(terms)))
    for label, cell, total in (
        products_df.groupBy("label", "cell").sum("product").collect()
    ):
        moments[label, row_idx[cell], col_idx[cell]] = moments[
            label, col_idx[cell], row_idx[cell]
        ] = total
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    return averages[0, 1:], averages[1:, 1:] - np.outer(
        averages[0, 1:], averages[0, 1:]
    )


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.03,
) -> QualityModel:
    """Fit a model on all labelled rows of the `extract_document_features` output.

    If a class has no examples, both classes use the overall mean and covariance, so every text scores the
    smoothed fraction of good labels. With no labels at all the score is 0.5, which `keep_good` keeps by default.

    Args:
        labels: `doc_id` and `label`, 1 for good and 0 for bad. Rows with a null id or any other label are
            ignored, and duplicate rows count once.
        pooling: the weight of the pooled covariance when blended with each class's covariance.
        shrinkage: how much the blended covariance is then shrunk towards the diagonal of the overall variances.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1].")
    moments = _compute_class_moments(features, labels)
    counts = moments[:, 0, 0]
    total_moments = moments.sum(axis=0)
    class_stats = [
        _mean_and_covariance(class_moments if counts.all() else total_moments)
        for class_moments in moments
    ]
    pooled = sum(
        count * covariance for count, (_, covariance) in zip(counts, class_stats)
    ) / max(counts.sum(), 1)
    diagonal = np.diag(np.diag(_mean_and_covariance(total_moments)[1]) + _MIN_VARIANCE)
    gaussians = []
    for count, (mean, covariance) in zip(counts, class_stats):
        regularised = (1 - shrinkage) * (
            (1 - pooling) * covariance + pooling * pooled
        ) + shrinkage * diagonal
        gaussians.append(
            Gaussian(
                np.log((count + 1) / (counts.sum() + 2)),
                mean,
                np.linalg.cholesky(regularised),
            )
        )
    return QualityModel(*gaussians)


def fit_quality_model_from_documents(
    docs: DataFrame, labels: DataFrame, max_labels: int = 500_000
) -> QualityModel:
    """Run `fit_quality_model` without first extracting features for the whole corpus.

    Trains on at most `max_labels` labels, sampled deterministically by id hash. The limit allows a broadcast
    join, so features are extracted only for the sampled documents and no text is shuffled.
    """
    sampled_labels_df = sample_labels(labels, max_labels)
    labelled_df = docs.select(doc_id(), "text").join(
        F.broadcast(sampled_labels_df), "doc_id", "left_semi"
    )
    return fit_quality_model(extract_document_features(labelled_df), sampled_labels_df)
