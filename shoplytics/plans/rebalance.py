"""Rebalancing jobs over the labelled pair features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import profiling as P
from shoplytics.operators import rebalance as R
from shoplytics.plans.features import pair_feature_table
from shoplytics.schemas import FEATURES
from shoplytics.session import materialize


def labelled_features(spark: SparkSession, data_dir: str, filled: bool = True) -> DataFrame:
    """Forward-filled train features written once to the checkpoint folder.

    With ``filled`` the remaining leading gaps become 0 (counts) and -1 (codes), which
    distance computations and models need.
    """
    feats = materialize(pair_feature_table(spark, data_dir, "train_pairs", "ffill"), spark,
                        "train-features")
    return R.fill_for_distance(feats) if filled else feats


def undersample_train(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """All repeat-buyer rows plus as many other rows drawn with replacement."""
    return R.undersample(labelled_features(spark, data_dir, filled=False), seed=seed)


def minority_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k nearest other repeat-buyer pairs of every repeat-buyer pair."""
    return R.minority_neighbours(labelled_features(spark, data_dir), k)


def smote_oversample(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 17) -> DataFrame:
    """Classes balanced with SMOTE rows."""
    return R.smote(labelled_features(spark, data_dir), k, seed)


def borderline_smote_oversample(spark: SparkSession, data_dir: str, k: int = 5, m: int = 10,
                                seed: int = 17) -> DataFrame:
    """Classes balanced with Borderline-SMOTE-1 rows."""
    return R.borderline_smote(labelled_features(spark, data_dir), k, m, seed)


def svm_smote_oversample(spark: SparkSession, data_dir: str, k: int = 5, m: int = 10,
                         seed: int = 17) -> DataFrame:
    """Classes balanced with SVM-SMOTE rows."""
    return R.svm_smote(labelled_features(spark, data_dir), k, m, seed)


def feature_correlations_oversampled(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """Pearson correlations of the label and features over the SVM-SMOTE balanced table."""
    balanced = svm_smote_oversample(spark, data_dir, seed=seed)
    return P.correlation_matrix(balanced, ("label",) + FEATURES)
