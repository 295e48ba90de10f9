"""The directory of an extendible hash index (Fagin, Nievergelt, Pippenger and Strong, 1979).

A key's leading bits select a directory slot, which points to the key's bucket. A bucket that exceeds
its capacity is split on the next bit, doubling the directory. Buckets that are not split are shared
by multiple slots. Identical keys cannot be separated, so a bucket that remains over capacity gets
overflow pages.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.shuffles import stored
from waybill.session import get_parallelism

# Cap the directory at about a million slots, since it is collected to the driver and broadcast.
MAX_DEPTH = 20


class Bucket(NamedTuple):
    """The range of keys whose first ``depth`` bits equal ``prefix``. ``load`` is its size in bytes."""

    prefix: int
    depth: int
    load: int


@dataclass(frozen=True)
class HashDirectory:
    """A slot-to-bucket mapping. ``capacity`` is the size of one bucket page in bytes."""

    slots: list[Bucket]
    capacity: int

    @property
    def depth(self) -> int:
        """The global depth: the number of key bits used to select a slot."""
        return len(self.slots).bit_length() - 1

    @property
    def pages(self) -> dict[Bucket, int]:
        """The page count of each bucket, in key order."""
        return {
            bucket: max(math.ceil(bucket.load / self.capacity), 1)
            for bucket in self.slots
        }

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``slot`` with its bucket's ``local_depth``, ``first_page`` and number of ``pages``."""
        page_counts = self.pages
        first_pages = dict(
            zip(page_counts, accumulate(page_counts.values(), initial=0))
        )
        entries_json = json.dumps(
            [
                (bucket.depth, first_pages[bucket], page_counts[bucket])
                for bucket in self.slots
            ]
        )
        exploded = F.posexplode(
            F.from_json(F.lit(entries_json), "array<array<int>>")
        ).alias("slot", "entry")
        fields = (
            "entry[0] AS local_depth",
            "entry[1] AS first_page",
            "entry[2] AS pages",
        )
        return (
            spark.range(1, numPartitions=1).select(exploded).selectExpr("slot", *fields)
        )


def leading_bits(key: Column, depth: int) -> Column:
    """Return the ``depth`` most significant bits of a 64-bit key as an integer."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0)


def plan_directory(
    df: DataFrame, key: Column, row_bytes: Column, page_bytes: int
) -> HashDirectory:
    """Build a directory from a histogram of bytes per key prefix, without collecting the keys.

    The page size is reduced below ``page_bytes`` if there would be too few pages for the cluster's parallelism.
    """
    histogram_df = stored(
        df.groupBy(leading_bits(key, MAX_DEPTH).alias("prefix")).agg(
            F.sum(row_bytes).alias("load")
        )
    )
    total_bytes = histogram_df.agg(F.sum("load")).first()[0] or 0
    capacity = min(page_bytes, total_bytes // get_parallelism(df.sparkSession) + 1)
    # Use three more bits than a uniform split needs, so that few other keys share a hot key's bucket.
    depth = min((total_bytes // capacity).bit_length() + 3, MAX_DEPTH)
    loads = dict(
        histogram_df.groupBy(F.shiftright("prefix", MAX_DEPTH - depth))
        .agg(F.sum("load"))
        .collect()
    )
    return grow_directory(
        [loads.get(prefix, 0) for prefix in range(1 << depth)], capacity
    )


def grow_directory(loads: Sequence[int], capacity: int) -> HashDirectory:
    """Double a single-bucket directory until all buckets fit within ``capacity`` or it has ``len(loads)`` slots."""
    cumulative_loads = list(accumulate(loads, initial=0))

    def make_bucket(prefix: int, depth: int) -> Bucket:
        width = len(loads) >> depth
        return Bucket(
            prefix,
            depth,
            cumulative_loads[(prefix + 1) * width] - cumulative_loads[prefix * width],
        )

    def split_if_needed(bucket: Bucket, bit: int) -> Bucket:
        return (
            make_bucket(2 * bucket.prefix + bit, bucket.depth + 1)
            if bucket.load > capacity
            else bucket
        )

    slots = [make_bucket(0, 0)]
    while len(slots) < len(loads) and any(bucket.load > capacity for bucket in slots):
        slots = [split_if_needed(bucket, bit) for bucket in slots for bit in (0, 1)]
    return HashDirectory(slots, capacity)
