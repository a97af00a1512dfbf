"""Run slow parametrized test cases concurrently while pytest reports them individually."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def started_ahead(request, test, check):
    """Submit ``check`` for each selected case of ``test`` and yield futures keyed by node ID."""
    cases = [item for item in request.session.items if item.function is test]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            case.nodeid: pool.submit(check, **case.callspec.params) for case in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)
