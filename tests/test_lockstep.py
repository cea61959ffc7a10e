"""Test that workers release the memory used for their rows after a barrier stage."""

from forecourt.models import lockstep


def test_memory_is_released_after_task_completes(monkeypatch, tmp_path):
    events = []

    def task_fn(task, partition):
        yield task.rank + sum(partition)
        events.append("worked")

    release_memory = lockstep._return_memory
    monkeypatch.setattr(
        lockstep,
        "_return_memory",
        lambda: release_memory() or events.append("returned"),
    )
    assert lockstep._run_barrier_task(
        task_fn, lockstep.BarrierTask(1, 2, tmp_path, 1.0), [2, 3]
    ) == [6]
    assert events == ["worked", "returned"]
