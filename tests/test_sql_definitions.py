"""Verify that each query matches its reference SQL definition.

All queries are compared on edge-case rows and empty tables; core jobs also use sample data.
Pass ``--all-datasets`` to compare all queries on sample data.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.plans import queries as core
from playmart.registry import all_queries, has_sql, load_sql
from tests.compare import assert_matches_sql
from tests.rows import write_dataset

QUERIES = all_queries()

# These queries return a surrogate key that SQL cannot reproduce, so their reference SQL omits it.
WITH_SURROGATE_KEY = {
    "fact_songplay": "play_fact",
    "stream_songplay": "play_fact",
    "append_new_plays": "plays_of_both_loads",
    "backfill_late_songs": "backfilled_plays",
    "compact_plays": "play_fact",
    "dedupe_plays": "distinct_plays_of_both_runs",
}


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        core_jobs = [
            name for name, query in QUERIES.items() if query.__module__ == core.__name__
        ]
        cases = {"awkward": QUERIES, "empty": QUERIES, "sample": core_jobs}
        if metafunc.config.getoption("all_datasets", default=False):
            cases["sample"] = QUERIES
        metafunc.parametrize(
            "dataset, name", [(d, name) for d in cases for name in cases[d]]
        )


def check_query(spark, name: str, data_dir: str) -> None:
    result = QUERIES[name](spark, data_dir)
    if name == "compact_plays":
        assert result.filter("files_before < 12 OR files_after != 1").isEmpty()
        result = result.drop("files_before", "files_after")
    if name in WITH_SURROGATE_KEY:
        ids = [row.songplay_id for row in result.select("songplay_id").collect()]
        assert len(set(ids)) == len(ids) and all(
            songplay_id >= 0 for songplay_id in ids
        )
        assert_matches_sql(
            result.drop("songplay_id"), data_dir, load_sql(WITH_SURROGATE_KEY[name])
        )
    elif has_sql(name):
        assert_matches_sql(result, data_dir, load_sql(name))
    else:
        # Smoke test only: sampling, approximation and model queries are tested separately.
        result.collect()


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, awkward_dir, tmp_path_factory):
    """Run the selected checks concurrently, since Spark overhead dominates on small datasets."""
    dataset_dirs = {
        "sample": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.originalname == test_query_matches_its_definition.__name__
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, dataset): pool.submit(check_query, spark, name, dataset_dirs[dataset])
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_query_matches_its_definition(outcomes, dataset, name):
    outcomes[name, dataset].result()


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in QUERIES.values())
