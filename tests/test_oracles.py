"""Every folder job that has reference SQL beside it must return the same rows as that SQL."""

from __future__ import annotations

import os

import pytest

from gridcast.plans import features, reports, storage, verification
from tests.conftest import data_root
from tests.oracle import assert_same, connect

MODULES = [verification, reports, features, storage]


def _pairs():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                fn = getattr(mod, name, None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=name))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_reference_sql(spark, job, sql, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} not present")
    assert_same(job(spark, path), connect(path), sql)
