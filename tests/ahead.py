"""Precompute slow test cases concurrently, since small Spark jobs leave cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

_MAX_WORKERS = 6


@contextmanager
def computed_ahead(
    request: pytest.FixtureRequest, compute: Callable[..., object]
) -> Iterator[dict[str, Future]]:
    """Call `compute` with the parameters of every selected test that uses the calling fixture.

    Yields a dict of futures keyed by test name.
    """
    dependent_tests = [
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(_MAX_WORKERS)
    try:
        yield {
            item.name: pool.submit(compute, **item.callspec.params)
            for item in dependent_tests
        }
    finally:
        pool.shutdown(cancel_futures=True)
