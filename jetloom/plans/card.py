"""Generate the dataset card (``README.md``), with all statistics computed from the shards."""

from __future__ import annotations

import json
import textwrap
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Row

from jetloom.frames import create_local_df
from jetloom.operators.counts import build_class_count_table
from jetloom.operators.record import stored_layout
from jetloom.schema import CLASS_NAMES, SPLITS, Layout
from jetloom.sources.shards import SUPERSEDED_DIR
from jetloom.storage.paths import SharedPath, generate_unique_token

CARD_FILE = "README.md"

# Optional file in the dataset folder for fields that cannot be derived from the shards: "title",
# "description", and "metadata" for the card's YAML header, such as the licence and tags.
ABOUT_FILE = "about.json"


def write_card(record: DataFrame, record_dir: str) -> DataFrame:
    """Write the dataset card to ``record_dir`` and return the class count table.

    Only ``label`` is read, and no source files are needed. An outdated card is moved to the
    superseded folder.
    """
    class_counts = build_class_count_table(record)
    rows = sorted(class_counts.collect(), key=lambda row: SPLITS.index(row.split))
    folder = SharedPath(record.sparkSession, record_dir)
    dataset_info = (
        (folder / ABOUT_FILE).read_json() if (folder / ABOUT_FILE).exists() else {}
    )
    text = render_card(rows, stored_layout(record.schema), dataset_info)
    card_path = folder / CARD_FILE
    if card_path.exists() and card_path.read_text() != text:
        card_path.move_to(
            folder.beside(SUPERSEDED_DIR)
            / f"card-{generate_unique_token()}"
            / CARD_FILE
        )
    if not card_path.exists():
        card_path.write_text(text)
    return create_local_df(record.sparkSession, rows, class_counts.schema.toDDL())


def render_card(
    class_counts: Sequence[Row], layout: Layout, dataset_info: Mapping[str, Any]
) -> str:
    """Render the card as Markdown from the rows of ``build_class_count_table``.

    Dataset hubs use the YAML header to locate the data files.
    """
    metadata = [
        f"{key}: {json.dumps(value)}"
        for key, value in dataset_info.get("metadata", {}).items()
    ]
    header = ["---", *metadata, "configs:", "- config_name: default", "  data_files:"]
    for row in class_counts:
        header += [f"  - split: {row.split}", f"    path: {row.file_pattern}"]
    classes = ", ".join(f"{label} = {name}" for label, name in enumerate(CLASS_NAMES))
    sections = [
        "\n".join([*header, "---"]),
        f"# {dataset_info.get('title', 'Jet record')}",
        dataset_info.get("description"),
        f"{sum(row.jets for row in class_counts):,} jets, one per row.",
        "## Jets by split and class",
        "\n".join(
            [
                f"| split | jets | {' | '.join(CLASS_NAMES)} |",
                "| --- |" + " ---: |" * (1 + len(CLASS_NAMES)),
                *(row.card_line for row in class_counts),
            ]
        ),
        "## Columns",
        _format_name_list(
            "constituent features, as equally long lists without padding",
            layout.features,
        ),
        _format_name_list("observables, with one value per jet", layout.observables),
        f"`label` is the class: {classes}.",
        "`source_file` and `source_row` trace a jet to the file that it was exported from.",
    ]
    return "\n\n".join(filter(None, sections)) + "\n"


def _format_name_list(description: str, names: Sequence[str]) -> str:
    return textwrap.fill(
        f"{len(names)} {description}: {', '.join(f'`{name}`' for name in names)}.", 100
    )
