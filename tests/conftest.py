"""Shared fixtures. ``TEST_DATA_DIR`` is the directory with the tables for each scale factor."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from cabtrail.plans.ordered import MIN_SLICE_ROWS_SETTING
from cabtrail.session import build_session, overriding


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "cabtrail-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Far from both UTC and the fleet's zone, to expose reliance on the session time zone.
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def side_by_side(request):
    """Precompute a module's selected parametrized cases concurrently in a thread pool.

    A small query barely uses one core. The yielded function takes a test parameter name and a
    callable to apply to its values, and returns a future for each value.
    """
    pool = ThreadPoolExecutor(max_workers=6)

    def submit_cases(param_name, func):
        cases = (
            item for item in request.session.items if item.module is request.module
        )
        case_params = (
            case.callspec.params for case in cases if hasattr(case, "callspec")
        )
        values = dict.fromkeys(
            params[param_name] for params in case_params if param_name in params
        )
        return {value: pool.submit(func, value) for value in values}

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def small_slices(spark):
    """Lower the slice threshold so that even small groups are split into slices."""
    with overriding(spark, {MIN_SLICE_ROWS_SETTING: 1}):
        yield


@pytest.fixture(params=["whole", "sliced"])
def any_slicing(request):
    """Run a test once with plain windows and once with groups split into slices."""
    if request.param == "sliced":
        request.getfixturevalue("small_slices")
