"""Side-workload queries agree with their expected-result SQL on the scale tables
and on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from lakekit.plans import api_feed, apps, exercises, feeds, names, people, rental, rooms, sales
from tests.oracle import assert_same

MODULES = [apps, rooms, names, people, rental, sales, exercises, api_feed, feeds]
SKIP = {"people_generate"}  # ten million rows: checked on a sample in test_people


def _cases():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(mod, name) and name not in SKIP:
                    out.append(pytest.param(mod, name, id=name))
    return out


@pytest.mark.parametrize("mod,name", _cases())
def test_matches_sql(spark, sf001, mod, name):
    assert_same(getattr(mod, name)(spark, sf001), sf001, getattr(mod, name.upper() + "_SQL"))


@pytest.mark.parametrize("mod,name", _cases())
def test_matches_sql_on_odd_rows(spark, odd, mod, name):
    assert_same(getattr(mod, name)(spark, odd), odd, getattr(mod, name.upper() + "_SQL"))
