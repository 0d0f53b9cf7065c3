"""Check that every query with a DuckDB reference returns the same rows as that reference."""

from functools import partial
from importlib.resources import files
from inspect import signature

import pytest

from deskloom import catalog
from deskloom.session import run_concurrently
from deskloom.sql_text import sql_text
from tests.support import assert_same_rows, collect_as_dicts, run_sql

SQL_CASES = [
    pytest.param(module, name, id=name)
    for module in catalog.MODULES
    for name in catalog.discover_queries(module)
    if (files(module.__package__) / "sql" / f"{name}.sql").is_file()
]
# These queries report on the current run, so a rerun with the same output path returns different rows.
RUN_DEPENDENT_QUERIES = {
    "ticket_enrichment_trial",
    "ticket_enrichment_resume",
    "meeting_single_doc_run",
}
RUN_DEPENDENT_QUERIES |= {"notes_json_strict_append"}
IDEMPOTENT_CASES = [
    case
    for case in SQL_CASES
    if "output" in signature(catalog.QUERIES[case.id]).parameters
    and case.id not in RUN_DEPENDENT_QUERIES
]


@pytest.mark.parametrize(("module", "name"), SQL_CASES)
def test_query_matches_reference_sql(
    spark, small_dir, awkward_dir, empty_dir, module, name
):
    def assert_matches_sql(data_dir):
        expected = run_sql(sql_text(module, name), data_dir)
        assert expected or data_dir == empty_dir
        assert_same_rows(
            collect_as_dicts(catalog.QUERIES[name](spark, data_dir)), expected
        )

    run_concurrently(
        spark,
        *[
            partial(assert_matches_sql, path)
            for path in (small_dir, awkward_dir, empty_dir)
        ],
    )


@pytest.mark.parametrize(("module", "name"), IDEMPOTENT_CASES)
def test_rerun_with_same_output_path_is_idempotent(
    spark, tmp_path, small_dir, module, name
):
    for _ in range(2):
        result_df = catalog.QUERIES[name](spark, small_dir, output=str(tmp_path))
    assert_same_rows(
        collect_as_dicts(result_df), run_sql(sql_text(module, name), small_dir)
    )
