"""The command line: ``python -m jetloom <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jetloom.errors import JetDataError, QualityError
from jetloom.operators.record import stored_layout
from jetloom.operators.sharding import SHARD_BYTES
from jetloom.operators.source_files import describe_files, infer_layout
from jetloom.operators.splitting import SPLIT_STRATEGIES, SPLIT_SEED
from jetloom.plans.card import write_card
from jetloom.plans.export import ExportSettings, export_record, read_rejected_jets
from jetloom.plans.feature_cache import FeatureCache
from jetloom.plans.preflight import preflight, upload_list
from jetloom.plans.reshard import reshard
from jetloom.queries.catalog import QUERIES
from jetloom.schema import DEFAULT_CONFIG, N_CLASSES, SPLITS, WIDTH, LoaderConfig
from jetloom.session import build_session
from jetloom.sources import downloads
from jetloom.sources.block_files import read_source_folder, source_version
from jetloom.sources.shards import (
    finish_publication,
    read_record,
    build_shard_inventory,
)
from jetloom.sources.tables import SCHEMAS
from jetloom.storage.workspace import checkpoint
from jetloom.streaming.ingest import ingest_shards


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.command(build_session(), arguments)
    except (JetDataError, ValueError) as problem:
        print(f"error: {problem}", file=sys.stderr)
        return 1
    return 0


def _verify(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Check downloaded archive volumes against a list of MD5 sums."""
    digests = downloads.compute_file_digests(spark, arguments.downloads)
    checksums = downloads.read_checksum_list(spark, arguments.checksums)
    volumes = downloads.verify_volumes(digests, checksums, strict=True)
    statuses = dict(volumes.groupBy("status").count().collect())
    print(", ".join(f"{count} {status}" for status, count in sorted(statuses.items())))
    if "missing" in statuses:
        raise QualityError(
            f"{statuses['missing']} listed volumes have not been downloaded"
        )


def _sources(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the source files with their column names, jets and classes."""
    source = read_source_folder(spark, arguments.raw)
    _show_or_save(
        describe_files(*source, infer_layout(source.raw_files)), arguments.save
    )


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Export unpacked source files as a record with its card."""
    source = read_source_folder(spark, arguments.raw)
    settings = ExportSettings(
        layout=infer_layout(source.raw_files, arguments.width),
        splits=tuple(arguments.splits),
        draw=arguments.draw,
        seed=arguments.seed,
        shard_bytes=arguments.shard_bytes,
        strict=arguments.strict,
    )
    version = source_version(spark, arguments.raw)
    export_record(
        *source, arguments.record, settings, resume=True, input_version=version
    )
    for reason, jets in (
        read_rejected_jets(spark, arguments.record).groupBy("reason").count().collect()
    ):
        print(f"refused {jets:,} jets: {reason}")
    _card(spark, arguments)


def _card(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write a record's card anew from its shards."""
    table = write_card(read_record(spark, arguments.record), arguments.record)
    table.drop("file_pattern", "record_total", "card_line").show()


def _shards(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the files in a record's data folder with their jets."""
    _show_or_save(build_shard_inventory(spark, arguments.record), arguments.save)


def _preflight(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Check every file in a record's data folder before an upload."""
    report = checkpoint(preflight(spark, arguments.record))
    if arguments.upload_list:
        upload_list(report).write.json(arguments.upload_list)
    _show_or_save(report, arguments.save)


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Add the shards that have arrived in a record to the landing table record_jets."""
    ingest_shards(
        spark, arguments.record, arguments.tables, arguments.every
    ).awaitTermination()


def _reshard(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rewrite a record's sound rows for another shard size."""
    target = arguments.to or arguments.record
    finish_publication(spark, target)
    reshard(
        read_record(spark, arguments.record, SPLITS),
        target,
        arguments.shard_bytes,
        n_classes=arguments.n_classes,
        strict=arguments.strict,
    )
    write_card(read_record(spark, target), target)


def _prepare(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build the feature cache of a record, unless it is complete."""
    record = read_record(spark, arguments.record, SPLITS)
    layout = stored_layout(record.schema)
    config = LoaderConfig(
        arguments.features or layout.features,
        arguments.nconstituents,
        arguments.max_constituents or layout.width or WIDTH,
        arguments.n_classes,
    )
    cache = FeatureCache(spark, arguments.cache, config)
    cache.prepare(record, arguments.strict)
    print(cache.version.folder)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a ready-made query on the landing tables, or on a record's own folder."""
    query = QUERIES[arguments.name]
    options = {
        name: value
        for name in ("output", "strict")
        if (value := getattr(arguments, name))
    }
    if unknown := options.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(f"{arguments.name} does not take --{min(unknown)}")
    own = {"record_jets": arguments.record, "saved_scales": arguments.scales}
    tables = {name: own.get(name) or arguments.tables for name in SCHEMAS}
    _show_or_save(query(spark, tables, **options), arguments.save)


def _show_or_save(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="jetloom", description="Publish and load jet records."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(function, **folders: str) -> argparse.ArgumentParser:
        name = function.__name__.lstrip("_")
        summary = function.__doc__
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(command=function)
        for option, meaning in folders.items():
            options.add_argument(
                f"--{option}", required=True, metavar="PATH", help=meaning
            )
        return options

    raw = "the folder that holds train/ and val/"
    record = "the record's folder"
    shard_bytes = dict(
        type=int, default=SHARD_BYTES, help="uncompressed bytes per shard"
    )
    strict = dict(
        action="store_true", help="stop at bad data instead of setting it aside"
    )
    n_classes = dict(
        type=int, default=N_CLASSES, help="the number of classes (%(default)s)"
    )
    save = dict(
        metavar="PATH", help="write the result there as Parquet; else show its start"
    )

    command(
        _verify,
        downloads="the folder of *.tar.gz volumes",
        checksums="output of md5sum",
    )
    command(_sources, raw=raw).add_argument("--save", **save)

    export = command(_export, raw=raw, record=record)
    export.add_argument("--splits", nargs="+", choices=SPLITS, default=SPLITS)
    export.add_argument("--draw", choices=SPLIT_STRATEGIES, default="legacy")
    export.add_argument("--seed", type=int, default=SPLIT_SEED)
    export.add_argument(
        "--width", type=int, help="refuse blocks with another number of slots"
    )
    export.add_argument("--shard-bytes", **shard_bytes)
    export.add_argument("--strict", **strict)

    command(_card, record=record)
    command(_shards, record=record).add_argument("--save", **save)

    checking = command(_preflight, record=record)
    checking.add_argument(
        "--upload-list", metavar="PATH", help="list the files to upload there"
    )
    checking.add_argument("--save", **save)

    ingest = command(
        _ingest, record=record, tables="the folder for the table and its checkpoint"
    )
    ingest.add_argument(
        "--every", help='keep running, with a batch every so often, as "1 minute"'
    )

    resharding = command(_reshard, record=record)
    resharding.add_argument(
        "--to", metavar="PATH", help="another folder for the new record"
    )
    resharding.add_argument("--shard-bytes", **shard_bytes)
    resharding.add_argument("--n-classes", **n_classes)
    resharding.add_argument("--strict", **strict)

    prepare = command(_prepare, record=record, cache="the folder for caches")
    prepare.add_argument(
        "--features", nargs="+", help="by default, all of the record's"
    )
    prepare.add_argument(
        "--nconstituents",
        type=int,
        default=DEFAULT_CONFIG.nconstituents,
        help="leading constituents to keep; 0 keeps all (%(default)s)",
    )
    prepare.add_argument(
        "--max-constituents", type=int, help="by default, the record's width"
    )
    prepare.add_argument("--n-classes", **n_classes)
    prepare.add_argument("--strict", **strict)

    query = command(_query)
    query.add_argument(
        "--tables", metavar="PATH", help="the folder of the landing tables"
    )
    query.add_argument(
        "--record", metavar="PATH", help="a record to use as record_jets"
    )
    query.add_argument(
        "--scales", metavar="PATH", help="another folder with saved_scales"
    )
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    query.add_argument(
        "--output", metavar="PATH", help="the folder for the job's own files"
    )
    query.add_argument("--save", **save)
    query.add_argument("--strict", **strict)
    return parser
