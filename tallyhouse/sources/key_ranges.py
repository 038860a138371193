"""Parallel, paginated listing of an object store.

An object store has no directories, only sorted keys, and can return the page after any key. Each task lists a limited
number of pages in its key range, then splits any remainder into subranges for other tasks, estimating split points
from the keys listed so far. Regardless of the split points, every key belongs to exactly one range.
"""

import os.path
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

PAGE_SIZE = 1_000
PAGES_PER_RANGE = 32
MAX_CUTS = 128


class ListingEntry(NamedTuple):
    """A listed object or, if it has no size, a directory or key range (after ``object_key``) still to be listed."""

    object_key: str
    size_bytes: int | None = None
    until: str | None = None


class ListingPage(NamedTuple):
    """A page of (key, size) pairs in ascending key order, and whether more pages follow."""

    objects: Sequence[tuple[str, int]]
    is_truncated: bool


def _compute_split_keys(
    listed_keys: Sequence[str], prefix: str, end_key: str | None
) -> list[str]:
    """Build split keys beyond ``listed_keys`` by appending the characters that vary to each prefix of the last key."""
    common_length = len(os.path.commonprefix([listed_keys[0], listed_keys[-1]]))
    alphabet = {
        character
        for key in listed_keys
        for character in key[common_length : common_length + 3]
    }
    key_prefixes = (
        listed_keys[-1][:length] for length in range(len(prefix), common_length + 1)
    )
    split_keys = sorted(
        key_prefix + character for key_prefix in key_prefixes for character in alphabet
    )
    split_keys = [
        key
        for key in split_keys
        if key > listed_keys[-1] and (end_key is None or key < end_key)
    ]
    return split_keys[:: len(split_keys) // MAX_CUTS + 1]


def list_range(
    fetch_page: Callable[[str], ListingPage],
    prefix: str,
    start_after: str,
    end_key: str | None,
) -> Iterator[ListingEntry]:
    """Yield objects in ``(start_after, end_key]`` up to the page limit, then any remaining ranges for other tasks."""
    keys = []
    for _ in range(PAGES_PER_RANGE):
        page = fetch_page(keys[-1] if keys else start_after)
        for key, size in page.objects:
            if end_key is not None and key > end_key:
                return
            keys.append(key)
            yield ListingEntry(key, size)
        if not page.is_truncated:
            return
    bounds = (
        [keys[-1], *_compute_split_keys(keys, prefix, end_key), end_key]
        if keys
        else [start_after, end_key]
    )
    yield from (ListingEntry(start, None, end) for start, end in pairwise(bounds))
