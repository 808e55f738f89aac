"""Track the source lineage of persisted artifacts to detect stale results.

Every cleaned table, feature table and model in an output folder has a lineage record of the source
versions it was built from. An artifact is current if those versions match the ones recorded for
all of its persisted upstream dependencies.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from rxforge.sources import filesystem
from rxforge.sources.folders import Folder

# Maps each artifact to its direct upstream tables. The last three keys are entire stages.
DEPENDENCIES = {
    "demand_features": ("pharma_sales",),
    "hcp_rfm_features": ("prescriptions", "hcp_master"),
    "rep_features": ("rep_activity", "prescriptions", "hcp_master"),
    "forecast": ("demand_features",),
    "segments": ("hcp_rfm_features",),
    "reps": ("rep_features",),
}


def read_source_versions(folder: Folder, name: str) -> dict[str, str]:
    """Return an artifact's source versions, or an empty dict if it has no lineage record."""
    if not folder.has(_lineage_path(name)):
        return {}
    return json.loads(
        filesystem.read_text(folder.spark, folder.path(_lineage_path(name))) or "{}"
    )


@contextmanager
def stamping(folder: Folder, name: str, versions: Mapping[str, str]) -> Iterator[None]:
    """Record source versions for the artifact written inside the `with` block.

    Unique placeholder versions invalidate the artifact until the block completes successfully.
    """
    path = folder.path(_lineage_path(name))
    placeholder_versions = dict.fromkeys(versions, f"unfinished {uuid.uuid4().hex}")
    filesystem.write_text(folder.spark, path, json.dumps(placeholder_versions))
    yield
    filesystem.write_text(folder.spark, path, json.dumps(versions))


def is_current(folder: Folder, name: str) -> bool:
    versions = read_source_versions(folder, name).items()
    return all(
        read_source_versions(folder, ancestor).items() <= versions
        for ancestor in _iter_ancestors(name)
    )


def _iter_ancestors(name: str) -> Iterator[str]:
    for parent in DEPENDENCIES.get(name, ()):
        yield parent
        yield from _iter_ancestors(parent)


def _lineage_path(name: str) -> str:
    return f"_built_from/{name}"
