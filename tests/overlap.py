"""Run a class's test cases concurrently, since a single case leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_checks_concurrently(
    request: pytest.FixtureRequest, param_name: str, check: Callable[[object], None]
) -> Iterator[dict[object, Future]]:
    """Submit ``check`` for each selected value of ``param_name``. Use from a class-scoped fixture."""
    selected_items = [
        item for item in request.session.items if item.parent is request.node
    ]
    values = dict.fromkeys(item.callspec.params[param_name] for item in selected_items)
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {value: pool.submit(check, value) for value in values}
        pool.shutdown(cancel_futures=True)
