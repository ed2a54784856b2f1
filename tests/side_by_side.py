"""Run tests marked ``side_by_side`` in a thread pool, since one small Spark job leaves cores idle.

When pytest reaches the first marked test, all selected marked tests are submitted; each then
waits for its own result. They may use session-scoped fixtures, ``tmp_path`` and ``store``.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from inspect import signature

import pytest

from skuloom import Store


class ConcurrentTestRunner:
    def __init__(self, threads):
        self.pool = ThreadPoolExecutor(threads)
        self.started = {}

    @pytest.hookimpl(tryfirst=True)
    def pytest_pyfunc_call(self, pyfuncitem):
        if not pyfuncitem.get_closest_marker("side_by_side"):
            return None
        if not self.started:
            for test in pyfuncitem.session.items:
                if test.get_closest_marker("side_by_side"):
                    # If a fixture skips, pytest reports it later during that test's own setup.
                    with suppress(pytest.skip.Exception):
                        arguments = _resolve_test_arguments(
                            test, pyfuncitem._request.getfixturevalue
                        )
                        self.started[test] = self.pool.submit(
                            test.function, **arguments
                        )
        self.started[pyfuncitem].result()
        return True

    def finish(self):
        self.pool.shutdown(cancel_futures=True)


def _resolve_test_arguments(test, get_fixture):
    names = signature(test.function).parameters
    test_args = dict(test.callspec.params) if hasattr(test, "callspec") else {}
    test_args["tmp_path"] = get_fixture("tmp_path_factory").mktemp("case")
    if "store" in names:
        test_args["store"] = Store(
            get_fixture("spark"), str(test_args["tmp_path"] / "store")
        )
    return {
        name: test_args[name] if name in test_args else get_fixture(name)
        for name in names
    }
