"""Every query that has a SQL statement of its result beside it must return
exactly that result, on the regular tables and on the dirty copy (nulls,
repeated rows, repeated keys)."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import eventide.plans
from helpers import assert_same, sf_dir


def _pairs():
    out = []
    for info in pkgutil.iter_modules(eventide.plans.__path__):
        mod = importlib.import_module(f"eventide.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and isinstance(getattr(mod, attr), str):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append((info.name, attr[:-4].lower()))
    return sorted(out)


PAIRS = _pairs()


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", PAIRS)
def test_query_matches_sql(spark, module, name, data):
    mod = importlib.import_module(f"eventide.plans.{module}")
    fn = getattr(mod, name)
    sql = getattr(mod, name.upper() + "_SQL")
    d = sf_dir(data)
    assert_same(fn(spark, d), sql, d)
