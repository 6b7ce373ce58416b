"""Inject a failure partway through a job to simulate losing the cluster."""

from contextlib import contextmanager

import pytest

from barsieve.sources.tables import StoredTable

# Keyed by output directory so that concurrent jobs do not trigger each other's failures.
_writes_left = {}
_write = StoredTable._write


def _write_with_fault_injection(table, *arguments, **options):
    _write(table, *arguments, **options)
    for output_dir in filter(table.path.startswith, list(_writes_left)):
        _writes_left[output_dir] -= 1
        if _writes_left[output_dir] == 0:
            raise RuntimeError("stopped by the test")


@contextmanager
def stopped_after_writes(n, output):
    """Inject a failure after the `n`th table write under `output` and assert the block raises it."""
    StoredTable._write = _write_with_fault_injection
    _writes_left[f"{output}/"] = n
    try:
        with pytest.raises(Exception, match="stopped by the test"):
            yield
    finally:
        del _writes_left[f"{output}/"]
