"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import importlib
import os

import pytest

from table_checks import assert_same_rows, data_dir, data_root, duck

MODULES = ("cleaning_jobs", "feature_jobs", "encoding_jobs", "evaluation_jobs", "pricing_jobs", "sampling_jobs",
           "io_jobs", "stream_jobs", "outcome_jobs")
# Jobs whose inputs carry the dirty rows (nulls, repeats, junk) worth a second run.
ODD_MODULES = ("cleaning_jobs", "feature_jobs", "evaluation_jobs", "stream_jobs", "outcome_jobs")


def _jobs(modules):
    out = []
    for m in modules:
        mod = importlib.import_module(f"pricelens.plans.{m}")
        for attr in dir(mod):
            job = getattr(mod, attr[:-4].lower(), None)
            # a stage that the module only imports is not a job of its own
            if attr.endswith("_SQL") and getattr(job, "__module__", None) == mod.__name__:
                out.append((m, attr[:-4].lower()))
    return sorted(set(out))


@pytest.fixture(scope="module")
def small():
    return duck(data_dir("sf0.001"))


@pytest.fixture(scope="module")
def odd():
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return duck(folder)


@pytest.mark.parametrize("module,name", _jobs(MODULES))
def test_matches_reference_sql(spark, small, module, name):
    mod = importlib.import_module(f"pricelens.plans.{module}")
    df = getattr(mod, name)(spark, data_dir("sf0.001"))
    assert_same_rows(df, small, getattr(mod, f"{name.upper()}_SQL"), rel=1e-7, abs_=1e-9)


@pytest.mark.parametrize("module,name", _jobs(ODD_MODULES))
def test_matches_reference_sql_on_odd_rows(spark, odd, module, name):
    mod = importlib.import_module(f"pricelens.plans.{module}")
    df = getattr(mod, name)(spark, os.path.join(data_root(), "odd"))
    assert_same_rows(df, odd, getattr(mod, f"{name.upper()}_SQL"), rel=1e-7, abs_=1e-9)
