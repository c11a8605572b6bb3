"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import shutil

import pandas as pd
import pytest

from compare import assert_same_rows, duckdb_result
from countlab import sql as reference_sql
from countlab.plans import queries

NAMES = [n for n in reference_sql.available() if hasattr(queries, n)]


@pytest.fixture(scope="session")
def odd_unique_sites(data_root, tmp_path_factory):
    """The odd tables (nulls, repeats) with repeated site ids removed from the site list."""
    src = f"{data_root}/odd"
    out = tmp_path_factory.mktemp("odd-unique")
    for name in ["counter_readings", "counter_directions", "weather_payloads", "whatif_requests"]:
        shutil.copy(f"{src}/{name}.parquet", out / f"{name}.parquet")
    sites = pd.read_parquet(f"{src}/counter_sites.parquet")
    sites = sites[~sites["site_id"].duplicated(keep=False)]
    sites["interval_min"] = sites["interval_min"].astype("Int32")
    sites.to_parquet(out / "counter_sites.parquet", index=False)
    return str(out)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_matches_reference_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    result = getattr(queries, name)(spark, data_dir).toPandas()
    expected = duckdb_result(data_dir, reference_sql.statement(name))
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql_on_odd_rows(spark, odd_unique_sites, name):
    result = getattr(queries, name)(spark, odd_unique_sites).toPandas()
    expected = duckdb_result(odd_unique_sites, reference_sql.statement(name))
    assert_same_rows(result, expected)
