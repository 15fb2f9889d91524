"""Landed JSON Lines files on disk: batch and streaming readers agree with the lines table."""

from __future__ import annotations

import os
import tempfile
from playstar.schemas import STAGING_EVENTS
from playstar.sources import tables
from playstar.sources.json_staging import paths_from_mapping_file, paths_from_table


def test_mapping_file(spark, sf001):
    paths = paths_from_table(tables.json_paths(spark, sf001), STAGING_EVENTS)
    d = tempfile.mkdtemp(prefix="mapping-")
    p = os.path.join(d, "paths.json")
    import json

    with open(p, "w") as f:
        json.dump({"jsonpaths": paths}, f)
    assert paths_from_mapping_file(spark, p, STAGING_EVENTS) == paths
