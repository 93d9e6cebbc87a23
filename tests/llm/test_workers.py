"""Tests for Python worker cleanup after a task."""

import pyarrow as pa
import pytest

from trendlake.llm.workers import run_and_release_memory


def test_task_uses_system_allocator_and_restores_default_on_failure():
    def failing_task(batches):
        assert pa.default_memory_pool().backend_name == "system"
        yield from batches
        raise OSError("lost")

    original_backend = pa.default_memory_pool().backend_name
    batch = pa.record_batch({"row": [1, 2]})
    results = run_and_release_memory(failing_task, [batch])
    assert next(results) == batch
    with pytest.raises(OSError, match="lost"):
        next(results)
    assert pa.default_memory_pool().backend_name == original_backend
