"""Fault injection helpers for streaming recovery tests."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException


def crash_after(target, method_name, start_job):
    """Start a job and fail it right after the named method of ``target`` returns, before the batch is committed."""
    original = getattr(target, method_name)

    def call_then_fail(*args):
        original(*args)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(target, method_name, call_then_fail)
        start_job()


def remove_last_commit(run):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(run.checkpoint, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
