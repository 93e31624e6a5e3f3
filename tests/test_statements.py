"""Cross-check every entry point that has a DuckDB reference query on typical, edge-case and empty sources."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forecourt import crosscheck
from forecourt.entry_points import discover_entry_points
from tests.comparing import assert_matches_statement

CROSSCHECKED_ENTRY_POINTS = {
    name: function
    for name, function in discover_entry_points().items()
    if name in crosscheck.stated_results()
}
# Arguments matching the values hard-coded in the reference queries.
ARGUMENTS = {
    "map_points_filtered": {"state": "SP", "suppliers": ["VELTRÔNIA", "QUARAVEL"]}
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one alone leaves most cores idle."""

    def compare(folder: str, name: str) -> None:
        assert_matches_statement(
            CROSSCHECKED_ENTRY_POINTS[name](spark, folder, **ARGUMENTS.get(name, {})),
            folder,
            name,
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(
            compare, request.getfixturevalue(case["data"]), case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CROSSCHECKED_ENTRY_POINTS)
@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
def test_result_matches_reference_query(comparisons, data, name):
    comparisons[data, name].result()
