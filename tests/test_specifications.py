"""Every query with a SQL specification returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.operators.joins import BROADCAST_LIMIT_CONF_KEY
from skyledger.queries.index import named_queries
from skyledger.queries.specifications import load_specification, list_specifications
from tests.comparison import assert_matches_sql, connect_duckdb

QUERIES = named_queries()
QUERIES_WITH_SPECS = [name for name in list_specifications() if name in QUERIES]

# Disable broadcast joins for the messy dataset to simulate inputs too large to broadcast.
SETTINGS_BY_DATASET = {
    "messy": {
        BROADCAST_LIMIT_CONF_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
}


@pytest.fixture(scope="module")
def folders(data_root, messy_folder, empty_folder) -> dict[str, str]:
    return {
        "sample": str(data_root / "sf0.001"),
        "messy": messy_folder,
        "empty": empty_folder,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected case, run concurrently because each mostly waits on Spark."""

    def run_query(dataset: str, name: str):
        session = spark.newSession()
        for key, value in SETTINGS_BY_DATASET.get(dataset, {}).items():
            session.conf.set(key, value)
        return QUERIES[name](session, folders[dataset]).toArrow()

    cases = [
        (item.callspec.params["world"], item.callspec.params["name"])
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
@pytest.mark.parametrize("world", ["sample", "messy", "empty"])
def test_query_matches_its_sql(results, folders, world, name):
    result = results[world, name].result()
    assert_matches_sql(result, connect_duckdb(folders[world]), load_specification(name))
    assert (
        result.num_rows > 0 or world != "messy"
    ), "agreement on no rows proves nothing"
