"""Each job with reference SQL beside it must equal DuckDB's answer on the same tables."""

import importlib
import os
import pkgutil

import pytest

import tidepool.plans
from tests.helpers import assert_same


def _pairs():
    out = []
    for mod in pkgutil.iter_modules(tidepool.plans.__path__):
        module = importlib.import_module(f"tidepool.plans.{mod.name}")
        for name in dir(module):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            fn = getattr(module, name)
            if callable(fn) and isinstance(sql, str) and name.islower():
                out.append(pytest.param(fn, sql, id=f"{mod.name}.{name}"))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_sql(spark, data_root, dataset, fn, sql):
    base = os.path.join(data_root, dataset)
    assert_same(fn(spark, base), base, sql)
