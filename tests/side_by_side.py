"""Run a module's independent Spark tests in threads, since a single test leaves most cores idle.

A test is independent if it uses no function-scoped fixture other than `tmp_path`. Tests that
change configuration or patch code use such a fixture, so they always run serially.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

N_THREADS = 4


def is_independent(item):
    exempt_names = {"tmp_path", *_get_parametrize_values(item)}
    fixtures = item._fixtureinfo.name2fixturedefs
    all_shared = all(
        defs[-1].scope != "function"
        for name, defs in fixtures.items()
        if name not in exempt_names
    )
    return all_shared and "spark" in fixtures and not hasattr(item.obj, "hypothesis")


def run_module_concurrently(first_item):
    """Run all independent tests in `first_item`'s module and return completed futures by item."""

    def resolve_arguments(item):
        params = _get_parametrize_values(item)
        for name in inspect.signature(item.obj).parameters:
            if name == "tmp_path":
                yield first_item._request.getfixturevalue("tmp_path_factory").mktemp(
                    "test"
                )
            else:
                yield (
                    params[name]
                    if name in params
                    else first_item._request.getfixturevalue(name)
                )

    items = [item for item in first_item.session.items if item.path == first_item.path]
    with ThreadPoolExecutor(N_THREADS) as pool:
        return {
            item: pool.submit(item.obj, *resolve_arguments(item))
            for item in filter(is_independent, items)
        }


def _get_parametrize_values(item):
    """Return the values from `parametrize` marks, excluding those of parametrized fixtures."""
    argnames = [mark.args[0] for mark in item.iter_markers("parametrize")]
    names = [
        name
        for entry in argnames
        for name in ([entry] if isinstance(entry, str) else entry)
    ]
    return {name: item.callspec.params[name] for name in names}
