"""Files that jobs read and write: CSV input by header name, and outputs that a second run replaces."""

from __future__ import annotations

import pytest

from votecast.plans import reports


@pytest.mark.parametrize("job", [reports.export_final_votes])
def test_second_run_replaces_the_first(spark, small_dir, job):
    first = job(spark, small_dir)
    files, rows = first.inputFiles(), sorted(map(str, first.collect()))
    second = job(spark, small_dir)
    assert sorted(map(str, second.collect())) == rows
    assert {f.rsplit("/", 1)[0] for f in second.inputFiles()} == {f.rsplit("/", 1)[0] for f in files}
    assert len(second.inputFiles()) == len(files)
