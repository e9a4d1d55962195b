"""Versioned outputs with atomic commits.

Each run writes to a new folder and commits by adding a manifest. Readers use the latest folder
with a manifest, so they never see partial output, and earlier versions stay intact. From version
1000 on, versions are grouped 1000 per folder, so finding the latest never requires a full listing.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Any

from jetloom.errors import MissingDataError
from jetloom.storage.paths import SharedPath, generate_unique_token

MANIFEST_FILE = "_manifest.json"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{9})-[0-9a-f]+")
_GROUP_NAME_PATTERN = re.compile(r"versions-from-\d{9}")
_GROUP_SIZE = 1000


@dataclass(frozen=True)
class Version:
    folder: SharedPath
    manifest: dict[str, Any]

    @property
    def number(self) -> int:
        return int(_VERSION_NAME_PATTERN.fullmatch(self.folder.name)[1])


def find_latest_version(root: SharedPath) -> Version | None:
    """Return the latest committed version under ``root``, or None if there is none."""
    names = root.names()[::-1]
    for name in filter(_GROUP_NAME_PATTERN.fullmatch, names):
        if version := find_latest_version(root / name):
            return version
    for name in filter(_VERSION_NAME_PATTERN.fullmatch, names):
        manifest_path = root / name / MANIFEST_FILE
        if manifest_path.exists():
            return Version(root / name, manifest_path.read_json())
    return None


def get_current_version(root: SharedPath) -> Version:
    """Return the latest committed version under ``root``, raising an error if there is none."""
    version = find_latest_version(root)
    if version is None:
        raise MissingDataError(f"nothing has been written completely under {root}")
    return version


def new_version_folder(root: SharedPath, previous: Version | None) -> SharedPath:
    """Return a folder path for the version after ``previous`` that is unique across runs."""
    number = previous.number + 1 if previous else 1
    return get_version_folder(root, f"v{number:09d}-{generate_unique_token()[:12]}")


def get_version_folder(root: SharedPath, name: str) -> SharedPath:
    """Return the path of the named version under ``root``."""
    group_start = (
        int(_VERSION_NAME_PATTERN.fullmatch(name)[1]) // _GROUP_SIZE * _GROUP_SIZE
    )
    return (
        root / f"versions-from-{group_start:09d}" / name if group_start else root / name
    )


def commit_version(folder: SharedPath, manifest: dict[str, Any]) -> Version:
    """Commit a fully written folder as the current version by writing its manifest."""
    (folder / MANIFEST_FILE).write_json(manifest)
    return Version(folder, manifest)


def save_document(root: SharedPath, document: dict[str, Any]) -> None:
    """Commit a document, such as a model or a report, as a manifest-only version."""
    commit_version(new_version_folder(root, find_latest_version(root)), document)


def load_document(root: SharedPath) -> dict[str, Any]:
    return get_current_version(root).manifest
