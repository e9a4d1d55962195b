"""Statistics and baseline models for a record's valid jets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jetloom.models import observables, taggers
from jetloom.operators import (
    correlation,
    loader_diagnostics,
    profiles,
    ranking,
    sketches,
)
from jetloom.operators.record import (
    read_flattened_valid_rows,
    read_valid_rows,
    split_rows,
)
from jetloom.operators.scales import fit_ranges
from jetloom.operators.substructure import (
    compute_energy_correlations,
    compute_mean_images,
)
from jetloom.schema import SPLITS, TOP_QUARK
from jetloom.sources.tables import Tables, read_table
from jetloom.storage.workspace import resolve_output_folder


def _read_valid_jets(spark: SparkSession, tables: Tables, *splits: str) -> DataFrame:
    return read_valid_rows(read_table(spark, tables, "record_jets"), splits or SPLITS)


def _read_flat_valid_jets(
    spark: SparkSession, tables: Tables, *splits: str
) -> DataFrame:
    return read_flattened_valid_rows(
        read_table(spark, tables, "record_jets"), splits or SPLITS
    )


def truncation_loss(
    spark: SparkSession, tables: Tables, counts: Sequence[int] = (8, 16, 32, 64, 150)
) -> DataFrame:
    """Compare truncation loss and padding overhead by class for each constituent count."""
    return loader_diagnostics.truncation_loss(
        _read_valid_jets(spark, tables, "train"), counts
    )


def slot_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Profile each slot of the sorted constituent array by class."""
    return loader_diagnostics.slot_profile(_read_valid_jets(spark, tables, "train"))


def scale_setting_jets(spark: SparkSession, tables: Tables) -> DataFrame:
    """Trace the extremes that set the scales, since one outlier can compress a scaled feature."""
    return loader_diagnostics.extreme_constituents(
        _read_valid_jets(spark, tables, "train")
    )


def heldout_range_check(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure how far validation and test values fall outside the fitted training ranges."""
    train_ranges = fit_ranges(_read_valid_jets(spark, tables, "train"))
    return loader_diagnostics.range_check(
        _read_valid_jets(spark, tables, "validation", "test"), train_ranges
    )


def feature_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Profile every feature and observable by split and class."""
    return profiles.feature_profile(_read_flat_valid_jets(spark, tables))


def class_mass_spectrum(spark: SparkSession, tables: Tables) -> DataFrame:
    """Histogram jet mass by split and class; incorrect labels would smear the peaks."""
    return profiles.mass_spectrum(_read_flat_valid_jets(spark, tables))


def momentum_closure(spark: SparkSession, tables: Tables) -> DataFrame:
    """Check that the summed constituent momenta match each jet's pT and mass."""
    return profiles.momentum_closure(_read_valid_jets(spark, tables))


def class_mean_images(
    spark: SparkSession, tables: Tables, reach: float = 0.8
) -> DataFrame:
    """Compute each class's mean image from the constituents, since the record has no images."""
    return compute_mean_images(_read_valid_jets(spark, tables), reach=reach)


def jet_substructure(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the energy correlations that separate one-prong jets from boson and top decays."""
    return compute_energy_correlations(_read_valid_jets(spark, tables))


def approx_feature_quantiles(
    spark: SparkSession,
    tables: Tables,
    permilles: Sequence[int] = (1, 10, 250, 500, 750, 990, 999),
) -> DataFrame:
    """Estimate each feature's quantiles to show how far its tails extend."""
    return sketches.estimate_feature_quantiles(
        _read_valid_jets(spark, tables, "train"), permilles
    )


def approx_column_cardinality(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate each column's cardinality to find candidates for dictionary encoding."""
    return sketches.estimate_column_cardinality(
        split_rows(read_table(spark, tables, "record_jets"))
    )


def observable_correlations(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute pairwise correlations to find redundant observables."""
    return correlation.compute_pairwise_correlations(
        _read_flat_valid_jets(spark, tables, "train")
    )


def observable_principal_axes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the top five principal components of the observables."""
    return observables.compute_principal_components(
        _read_flat_valid_jets(spark, tables, "train")
    )


def observable_separation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each observable and class."""
    return ranking.compute_roc_auc(_read_flat_valid_jets(spark, tables, "train"))


def mass_cut_working_points(
    spark: SparkSession, tables: Tables, percentages: Sequence[int] = (30, 50, 80)
) -> DataFrame:
    """Fit mass cuts on train for the given top-quark efficiencies and evaluate them on test."""
    top_quark_jets = _read_flat_valid_jets(spark, tables, "train").filter(
        f"label = {TOP_QUARK}"
    )
    thresholds = ranking.efficiency_thresholds(top_quark_jets, "j_mass", percentages)
    return ranking.pass_rates(
        _read_flat_valid_jets(spark, tables, "test"), "j_mass", thresholds
    )


def top_logistic_fit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Fit an interpretable top-vs-rest logistic regression with one weight per observable."""
    return observables.fit_one_vs_rest(
        _read_flat_valid_jets(spark, tables, "train"), TOP_QUARK
    )


def cluster_jets(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster the training jets without using labels to see which classes are separable."""
    return observables.cluster(_read_flat_valid_jets(spark, tables, "train"))


def classify_by_observables(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Train and save a tagger on the observables, and score the test split with it."""
    model_dir = resolve_output_folder(spark, output, "tagger")
    taggers.train_on_observables(
        _read_flat_valid_jets(spark, tables, "train"), model_dir
    )
    return taggers.tag_jets(_read_flat_valid_jets(spark, tables, "test"), model_dir)


def classify_by_constituents(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Train and save a tagger on the leading constituents, and score the test split with it."""
    model_dir = resolve_output_folder(spark, output, "tagger")
    taggers.train_on_constituents(_read_valid_jets(spark, tables, "train"), model_dir)
    return taggers.tag_jets(_read_valid_jets(spark, tables, "test"), model_dir)


def accuracy_by_constituent_count(
    spark: SparkSession, tables: Tables, counts: Sequence[int] = (8, 16, 32)
) -> DataFrame:
    """Train a tagger per constituent count and return the validation confusion matrices."""
    return taggers.confusion_by_count(
        _read_valid_jets(spark, tables, "train"),
        _read_valid_jets(spark, tables, "validation"),
        counts,
    )
