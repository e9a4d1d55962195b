"""Build one feature cache for each loader configuration in a table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from jetloom.frames import Measure, collect_settings, create_local_df
from jetloom.functions import ragged, sql
from jetloom.operators.ordering import RowIndex
from jetloom.operators.record import ROW_LOCATION_COLUMNS, read_valid_rows
from jetloom.operators.scales import fit_scales_for_configs
from jetloom.plans.feature_cache import FeatureCache
from jetloom.schema import FEATURES, LoaderConfig
from jetloom.session import run_concurrently
from jetloom.storage.paths import SharedPath
from jetloom.storage.stamps import fingerprint_inputs
from jetloom.storage.versions import save_document

log = logging.getLogger(__name__)

REPORTS_DIR = "_reports"

_SUMMARY_SCHEMA = (
    "config_name string, split string, feature_idx int, feature string, cache_folder string,"
    " slots int, jets bigint, scale double, x_abs_sum double"
)


@dataclass(frozen=True)
class SweepResult:
    """The outcome of a sweep, by configuration name.

    Attributes:
        caches: the complete caches; each reports its excluded jet count as ``left_out``.
        built: the names of the caches built by this run.
        refused: the rejection reason for each configuration without a cache.
    """

    spark: SparkSession
    caches: dict[str, FeatureCache]
    built: list[str]
    refused: dict[str, str]

    def summary(self) -> DataFrame:
        """Return the jet count, scale and sum of ``|x|`` per configuration, split and feature."""
        summaries = (
            _summarise_cache(name, cache) for name, cache in self.caches.items()
        )
        return reduce(
            DataFrame.unionByName,
            summaries,
            create_local_df(self.spark, [], _SUMMARY_SCHEMA),
        )


def prepare_caches(record: DataFrame, configs: DataFrame, root: str) -> SweepResult:
    """Prepare ``<root>/<config_name>`` from the valid rows for each usable configuration.

    Up-to-date caches are skipped. A report of built caches, rejected configurations and excluded
    jet counts is saved under ``<root>/_reports``.
    """
    spark = record.sparkSession
    caches, rejected = {}, {}
    for row in sorted(collect_settings(configs), key=lambda row: row.config_name):
        try:
            folder = SharedPath(spark, root) / _encode_folder_name(row.config_name)
            caches[row.config_name] = FeatureCache(
                spark, str(folder), _parse_config(row)
            )
        except ValueError as error:
            rejected[row.config_name] = str(error)

    fingerprint = fingerprint_inputs(record)
    pending = {
        name: cache
        for name, cache in caches.items()
        if not cache.is_current(fingerprint)
    }
    if pending:
        rejected |= _build_caches(record, fingerprint, pending)
    caches = {name: cache for name, cache in caches.items() if name not in rejected}
    for name, reason in rejected.items():
        log.warning("configuration %s refused: %s", name, reason)
    built = [name for name in pending if name in caches]
    excluded_counts = {name: cache.left_out for name, cache in caches.items()}
    log.info("jets left out by configuration: %s", excluded_counts)
    report = {"built": built, "refused": rejected, "left_out": excluded_counts}
    save_document(SharedPath(spark, root) / REPORTS_DIR, report)
    return SweepResult(spark, caches, built, rejected)


def _parse_config(row: Row) -> LoaderConfig:
    unknown = [feature for feature in row.features if feature not in FEATURES]
    if unknown:
        raise ValueError(f"the record has no feature {unknown[0]!r}")
    return LoaderConfig(
        row.features, row.nconstituents, row.max_constituents, row.n_classes
    )


def _encode_folder_name(config_name: str) -> str:
    """Percent-encode any name as a single path component, keeping distinct names distinct."""
    return quote(config_name, safe="").replace(".", "%2E") or "%"


def _build_caches(
    record: DataFrame, fingerprint: str | None, caches: dict[str, FeatureCache]
) -> dict[str, str]:
    """Build the caches concurrently, and return the reason for each that could not be built.

    Scales for all configurations are fitted in one pass. Configurations with the same width and
    class count select the same jets, so they share a row index.
    """
    spark = record.sparkSession
    jets = read_valid_rows(record)
    scales = fit_scales_for_configs(
        read_valid_rows(record, ["train"]), [cache.config for cache in caches.values()]
    )
    fitted_caches = [cache for cache in caches.values() if cache.config in scales]

    def build_predicate(config: LoaderConfig) -> str:
        return f"{ragged.MULTIPLICITY} <= {config.max_constituents} AND label < {config.n_classes}"

    def build_index(predicate: str) -> RowIndex:
        return RowIndex(
            jets,
            ROW_LOCATION_COLUMNS,
            predicate,
            {"unsound": Measure("sum", f"int(NOT ({predicate}))")},
        )

    def write_cache(cache: FeatureCache) -> None:
        cache.write(
            indexes[build_predicate(cache.config)], scales[cache.config], fingerprint
        )

    predicates = sorted({build_predicate(cache.config) for cache in fitted_caches})
    indexes = dict(zip(predicates, run_concurrently(spark, build_index, predicates)))
    run_concurrently(spark, write_cache, fitted_caches)
    unfitted_names = (
        name for name, cache in caches.items() if cache.config not in scales
    )
    return dict.fromkeys(unfitted_names, "no usable jets in split train")


def _summarise_cache(name: str, cache: FeatureCache) -> DataFrame:
    config = cache.config
    scales = cache.applied_scales
    scale_values = sql.doubles(scales[feature].value for feature in config.features)
    return (
        cache.summary()
        .selectExpr(
            "split", "jets", "posexplode(x_abs_sums) AS (feature_idx, x_abs_sum)"
        )
        .withColumns(
            {
                "config_name": F.lit(name),
                "feature": F.expr(f"{sql.strings(config.features)}[feature_idx]"),
                "cache_folder": F.lit(f"{name}/{config.cache_name}"),
                "slots": F.lit(config.slots),
                "scale": F.expr(f"{scale_values}[feature_idx]"),
            }
        )
    )
