"""Test paginated listings and the bucket inventory built from them, using a fake object store."""

import hashlib
from bisect import bisect_left, bisect_right
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from tallyhouse.operators.buckets import build_bucket_inventory
from tallyhouse.sources.key_ranges import ListingEntry
from tallyhouse.sources.objects import Listing, PaginatedBucket
from tests.support import assert_rows


def stand_in(keys, request_log_path=None):
    """Return a fake bucket that only supports paginated listing. Each object's size is the length of its key."""
    stored_keys = sorted(["before", "roots", *(f"root/{key}" for key in keys)])

    class FakeS3Client:
        def list_objects_v2(self, **request):
            if request_log_path:
                with request_log_path.open("a") as log:
                    log.write(f"{TaskContext.get().taskAttemptId()}\n")
            prefix = request["Prefix"]
            page_size = request["MaxKeys"]
            start = max(
                bisect_right(stored_keys, request["StartAfter"]),
                bisect_left(stored_keys, prefix),
            )
            matching_keys = [
                key
                for key in stored_keys[start : start + page_size + 1]
                if key.startswith(prefix)
            ]
            contents = [
                {"Key": key, "Size": len(key) - len("root/")}
                for key in matching_keys[:page_size]
            ]
            return {"IsTruncated": len(matching_keys) > page_size} | (
                {"Contents": contents} if contents else {}
            )

    return PaginatedBucket("s3a://bucket/root", connect=FakeS3Client)


@given(
    st.sets(st.text("ab/ ё📦", min_size=1, max_size=6), min_size=70),
    st.sampled_from(["", "a", "b/"]),
)
def test_every_key_is_listed_exactly_once_regardless_of_range_splits(keys, prefix):
    bucket = stand_in(keys)
    pending = [ListingEntry("")]
    listed = []
    while pending:
        for entry in bucket.list_part(pending.pop(), prefix, 1):
            (pending if entry.size_bytes is None else listed).append(entry)
    expected = [
        key for key in sorted(keys) if key.startswith(prefix) and not key.endswith("/")
    ]
    assert sorted(entry.object_key for entry in listed) == expected


def test_large_flat_prefix_listing_is_distributed_across_tasks(spark, tmp_path):
    keys = [
        f"flat/{hashlib.sha256(str(i).encode()).hexdigest()}" for i in range(20_000)
    ]
    listing = Listing(spark, stand_in(keys, tmp_path / "requests"), page_size=10)
    assert_rows(listing.files, [(key, len(key)) for key in keys])
    requests_per_task = Counter((tmp_path / "requests").read_text().split())
    assert (
        max(requests_per_task.values()) < 0.6 * 2_000
        and requests_per_task.total() < 1.5 * 2_000
    )


def test_inventory_rolls_up_objects_to_every_parent_folder(spark):
    bucket = stand_in(["top", "a/b/one", "a/b/two ё", "a//c", "a/marker/"])
    expected = [
        ("", 0, 4, 1, 23, 9),
        ("a/", 1, 3, 0, 20, 9),
        ("a/b/", 2, 2, 2, 16, 9),
        ("a//", 2, 1, 1, 4, 4),
    ]
    assert_rows(build_bucket_inventory(spark, bucket, page_size=2), expected)
    expected_for_prefix = [
        ("", 0, 1, 0, 7, 7),
        ("a/", 1, 1, 0, 7, 7),
        ("a/b/", 2, 1, 1, 7, 7),
    ]
    assert_rows(build_bucket_inventory(spark, bucket, "a/b/o"), expected_for_prefix)
    assert_rows(build_bucket_inventory(spark, bucket, "nothing"), [])
