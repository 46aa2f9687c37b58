"""Hash bucketing for large date partitions, so that accessing a key touches only one bucket.

A partition's bucket count is a power of two, and bucket ``i`` of ``n`` is labelled ``n + i``. The
label alone determines which keys a bucket can contain, so each write can choose a bucket count
to suit its data volume.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import pmod, xxhash64

BUCKET_COLUMN = "key_bucket"
# Enough distinct keys per bucket to avoid empty buckets.
MIN_BUCKET_ROWS = 200


def compute_bucket_count(row_count: int, rows_per_bucket: int) -> int:
    """Return the number of buckets for ``row_count`` rows, rounded up to a power of two."""
    return (
        1
        << (
            math.ceil(row_count / max(rows_per_bucket, MIN_BUCKET_ROWS)) - 1
        ).bit_length()
    )


def get_bucket_count_from_label(label: int) -> int:
    """Return the partition's bucket count at the time the labelled bucket was written."""
    return 1 << (label.bit_length() - 1)


def compute_bucket_label(key_column: str, bucket_count: Column) -> Column:
    """Hash ``key_column`` into one of ``bucket_count`` buckets and return the bucket label."""
    return (bucket_count + pmod(xxhash64(key_column), bucket_count)).cast("int")
