"""Spark jobs that convert padded collider-jet files into a published record and model input."""

from jetloom.errors import JetDataError, MissingDataError, QualityError
from jetloom.operators.source_files import infer_layout
from jetloom.plans.card import write_card
from jetloom.plans.end_to_end import export_and_prepare
from jetloom.plans.export import ExportSettings, export_record
from jetloom.plans.feature_cache import FeatureCache
from jetloom.schema import Layout, LoaderConfig
from jetloom.session import build_session
from jetloom.sources.block_files import read_source_folder, source_version
from jetloom.sources.shards import finish_publication, read_record
from jetloom.sources.tables import stream_record

__all__ = [
    "ExportSettings",
    "FeatureCache",
    "JetDataError",
    "Layout",
    "LoaderConfig",
    "MissingDataError",
    "QualityError",
    "build_session",
    "export_and_prepare",
    "export_record",
    "finish_publication",
    "infer_layout",
    "read_record",
    "read_source_folder",
    "source_version",
    "stream_record",
    "write_card",
]
