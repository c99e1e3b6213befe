"""Fault injection helpers that fail a job after a write but before the job records it as complete."""

from pathlib import Path

import pytest

from linkwake.sources.files import publish

_writes_left: dict[Path, int] = {}


def publish_or_stop(spark, folder, write):
    path = publish(spark, folder, write)
    for out_dir in Path(folder).parents:
        if out_dir in _writes_left:
            _writes_left[out_dir] -= 1
            if _writes_left[out_dir] <= 0:
                raise RuntimeError("stopped by the test")
    return path


def run_with_injected_failure(run_job, out_dir, after_writes: int) -> None:
    """Call `run_job` and inject a failure once it has made `after_writes` writes under `out_dir`."""
    _writes_left[Path(out_dir)] = after_writes
    try:
        with pytest.raises(Exception, match="stopped by the test"):
            run_job()
    finally:
        del _writes_left[Path(out_dir)]
