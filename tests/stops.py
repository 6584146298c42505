"""Fault injection for testing recovery from interrupted commits."""

from contextlib import contextmanager
from itertools import count

from tickloom.sources.store import TableStore


def inject_commit_failure(
    store: TableStore, nth_commit: int, once_published: bool = False
) -> TableStore:
    """Patch the store so that its nth commit from now raises `InterruptedError`.

    The commit fails after writing its data but before publishing it, or after publishing if
    `once_published` is set.
    """
    original_commit = store.commit
    commit_counter = count(1)

    @contextmanager
    def failing_commit(**metadata):
        should_fail = next(commit_counter) == nth_commit
        with original_commit(**metadata) as changes:
            yield changes
            if should_fail and not once_published:
                raise InterruptedError
        if should_fail:
            raise InterruptedError

    store.commit = failing_commit
    return store
