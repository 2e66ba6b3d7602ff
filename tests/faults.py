"""Fault injection for simulating a job crash during a write."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from stayvalue.sources.stored import CommitDirectory


@contextmanager
def crash_while_writing(
    table: str, after: int = 0, finished: bool = False
) -> Iterator[None]:
    """Inject a crash into a commit to ``table`` once ``after`` commits have succeeded, and assert it is raised.

    The commit is left without its ``_SUCCESS`` marker. With ``finished``, it completes just before the crash.
    """
    original_commit = CommitDirectory.commit
    commit_paths = []

    def failing_commit(self: CommitDirectory, *args, **kwargs) -> str:
        commit_path = original_commit(self, *args, **kwargs)
        if Path(self.path).name == table:
            commit_paths.append(commit_path)
            if len(commit_paths) > after:
                if not finished:
                    (Path(commit_path) / "_SUCCESS").unlink()
                raise RuntimeError("simulated crash")
        return commit_path

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(CommitDirectory, "commit", failing_commit)
        yield
