"""Erased users leave every table, and nobody else does."""

from __future__ import annotations

import pytest

from playstar.jobs import erasure
from playstar.schemas import SONGPLAYS
from tests.helpers import as_bag, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fact_without_cancelled_users(spark, request, which):
    folder = request.getfixturevalue(which)
    got = erasure.run_erase_cancelled_users(spark, folder).collect()
    assert as_bag(got) == as_bag(duck(folder, erasure.ERASE_CANCELLED_USERS_SQL))
