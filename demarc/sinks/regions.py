"""Storage for ``Regions`` as two tables, ``<table>`` and ``<table>_shapes``, which are overwritten together.

Both table versions from a write share a tag, and the write becomes visible only once both are committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from demarc.operators.regions import Regions
from demarc.sinks.store import Store
from demarc.workspace import run_concurrently


def write_regions(
    store: Store,
    table: str,
    regions: Regions,
    partition_by: Sequence[str] = (),
    tag: str = "",
) -> Regions:
    """Overwrite both tables and return the written regions. A tag may only be reused for identical regions."""
    write = partial(
        store.write, partition_by=partition_by, tag=tag or uuid.uuid4().hex[:16]
    )
    writes = partial(write, table, regions.measures), partial(
        write, f"{table}_shapes", regions.shapes
    )
    return Regions(*run_concurrently(store.spark, *writes))


def read_regions(store: Store, table: str, tag: str = "") -> Regions | None:
    """Read the latest fully committed regions. Return None if there are none or a given ``tag`` does not match."""
    shape_paths = {
        _parse_version_tag(path): path for path in store.versions(f"{table}_shapes")
    }
    committed = [
        path
        for path in store.versions(table)
        if _parse_version_tag(path) in shape_paths
    ]
    if not committed or tag not in ("", _parse_version_tag(committed[-1])):
        return None
    return Regions(
        *map(
            store.spark.read.parquet,
            (committed[-1], shape_paths[_parse_version_tag(committed[-1])]),
        )
    )


def _parse_version_tag(version_path: str) -> str:
    return version_path.rpartition("/")[2].partition("-")[2]
