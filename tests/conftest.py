import inspect
from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from threading import Lock

import pytest

from seedline.plans import favorites, winning_seeds
from seedline.session import get_shared_dir
from tests.awkward_tables import make_edge_case_tables
from tests.helpers import run_job, get_shared_data_dir, start_test_session, write_tables
from tests.planted_tables import make_synthetic_league_tables


@pytest.fixture(scope="session")
def spark():
    session = start_test_session()
    get_shared_dir(session)
    return session


class _DataDirs(dict):
    def __missing__(self, name):
        return get_shared_data_dir({"usual": "sf0.01"}[name])


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Input directories by dataset: realistic, edge cases, edge cases plus a learnable synthetic league, and empty."""
    return _DataDirs(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
        planted=write_tables(
            tmp_path_factory.mktemp("planted"), **make_synthetic_league_tables()
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )


def _memoize(func):
    locks, cache = {}, {}

    @wraps(func)
    def wrapper(*args, **kwargs):
        bound_args = inspect.signature(func).bind(*args, **kwargs)
        bound_args.apply_defaults()
        del bound_args.arguments["output_dir"]
        with locks.setdefault(key := repr(bound_args), Lock()):
            if key not in cache:
                cache[key] = func(*args, **kwargs)
            return cache[key]

    return wrapper


@pytest.fixture(scope="session")
def shared_fits():
    """Memoize model training. It is deterministic, so jobs with the same model and input tables can share a fit."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(favorites, "fit_network", _memoize(favorites.fit_network))
        monkeypatch.setattr(
            winning_seeds, "_fit_forest", _memoize(winning_seeds._fit_forest)
        )
        yield


@pytest.fixture(scope="session")
def job_runs(request, spark, data_dirs, shared_fits, tmp_path_factory):
    """Submit each (job, dataset) pair required by the selected tests once, and yield the futures.

    Small jobs spend most of their time in single-threaded query planning, so several run concurrently.
    """
    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    required_runs = dict.fromkeys(
        params["outcome"] for params in test_params if "outcome" in params
    )

    def run_on_dataset(job, dataset, output_dir):
        return run_job(spark, job, data_dirs[dataset], output_dir)

    pool = ThreadPoolExecutor(max_workers=8)
    yield {
        (job, dataset): pool.submit(
            run_on_dataset, job, dataset, tmp_path_factory.mktemp(job)
        )
        for job, dataset in required_runs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, job_runs):
    """Return the result of the job run selected with ``parametrize_jobs``."""
    return job_runs[request.param].result()
