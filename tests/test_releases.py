"""Releases that change over at once, and the refresh of monthly reports."""

import datetime as dt
import os
import tempfile

import pytest

from conftest import data_dir
from rentroll.plans import warehouse
from rentroll.plans.release import ReleaseBlocked
from rentroll.sources import releases


def new_root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture
def small_build(spark, monkeypatch):
    """A build of two tables whose only check finds as many violations as ``violations`` says."""
    state = {"violations": 0}
    monkeypatch.setattr(warehouse, "LAYERS", (("clean", ["clean_properties"]), ("conformed", ["dim_units"])))
    monkeypatch.setattr(warehouse, "release_checks", lambda p, problems: {"check_not_null": spark.range(state["violations"])})
    return state


def counts(spark, root):
    p = warehouse.published_portfolio(spark, root)
    return p.clean_properties.count(), p.dim_units.count()


def test_a_release_replaces_all_tables_or_none(spark, small_build, monkeypatch):
    root = new_root()
    first = warehouse.guarded_release(spark, data_dir("sf0.001"), root).collect()
    assert all(r.is_released for r in first)
    old = counts(spark, root)
    reader = warehouse.published_portfolio(spark, root)

    small_build["violations"] = 1
    with pytest.raises(ReleaseBlocked, match="check_not_null"):
        warehouse.guarded_release(spark, data_dir("sf0.1"), root, block=True)
    assert counts(spark, root) == old

    small_build["violations"] = 0
    build = warehouse.publish

    def stops_half_way(spark, df, path, *rest):
        if "dim_units" in path:
            raise OSError("stopped")
        return build(spark, df, path, *rest)

    with monkeypatch.context() as m:
        m.setattr(warehouse, "publish", stops_half_way)
        with pytest.raises(OSError, match="stopped"):
            warehouse.guarded_release(spark, data_dir("sf0.1"), root)
    assert counts(spark, root) == old

    warehouse.guarded_release(spark, data_dir("sf0.1"), root)
    assert all(new > before for new, before in zip(counts(spark, root), old))
    # Who had begun to read the old release can finish.
    assert (reader.clean_properties.count(), reader.dim_units.count()) == old


def test_a_missing_column_stops_the_release(spark, small_build):
    root, delivery = new_root(), new_root()
    for name in os.listdir(data_dir("sf0.001")):
        if name != "rental_units.parquet":
            os.symlink(os.path.join(data_dir("sf0.001"), name), os.path.join(delivery, name))
    units = spark.read.parquet(os.path.join(data_dir("sf0.001"), "rental_units.parquet"))
    units.drop("market_rent").write.parquet(os.path.join(delivery, "rental_units"))
    with pytest.raises(ValueError, match="rental_units.market_rent"):
        warehouse.guarded_release(spark, delivery, root)
    assert releases.published_entries(spark, root) == []
    with pytest.raises(KeyError):
        releases.published_table(spark, root, "conformed", "dim_units")


REPORT = "property_id string, performance_month date, amount double, note string"
JAN, FEB, MAR, APR = (dt.date(2026, m, 1) for m in range(1, 5))
