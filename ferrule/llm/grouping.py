"""Comparing the members of buckets pair by pair without gathering a large bucket in one task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.llm.support import stored

#: Members of a bucket that one task compares with each other.
BLOCK = 1024


def comparison_blocks(members: DataFrame, keys: Sequence[str], member: str, block: int = BLOCK) -> DataFrame:
    """Deal the members of each bucket to groups of at most about two blocks.

    A bucket of more than ``block`` members is divided by a hash of ``member``;
    every pair of blocks becomes a group, so that each pair of members meets.
    Adds ``low``, ``high`` (the group's blocks) and ``own`` (the row's block),
    and returns the rows sorted by group within partitions.
    """
    large = stored(
        members.groupBy(*keys).agg(F.count(F.lit(1)).alias("_members")).filter(F.col("_members") > block), "buckets"
    )
    blocks = F.coalesce(F.ceil(F.col("_members") / block), F.lit(1)).cast("int")
    dealt = (
        members.join(large, list(keys), "left")
        .withColumn("_blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("low", F.least("own", "_other"))
        .withColumn("high", F.greatest("own", "_other"))
        .drop("_members", "_blocks", "_other")
    )
    group = [*keys, "low", "high"]
    return dealt.repartition(*group).sortWithinPartitions(*group)


def close_pairs(starts: np.ndarray, small: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs within each group of at most ``small`` rows, as two arrays of rows."""
    sizes = np.diff(starts)
    end = np.repeat(np.where(sizes <= small, starts[1:], 0), sizes)
    row = np.arange(len(end))
    left, right = [], []
    for apart in range(1, small):
        first = row[row + apart < end]
        if not len(first):
            break
        left.append(first)
        right.append(first + apart)
    if not left:
        return np.zeros(0, int), np.zeros(0, int)
    return np.concatenate(left), np.concatenate(right)


def spanning_links(size: int, linked_with) -> list[tuple[int, int]]:
    """Links that hold together what all links of a group hold together.

    ``linked_with(i, rows)`` tells which of ``rows`` are linked with row ``i``.
    Each row is taken once and compared only with rows not reached yet, so a
    group of near copies costs about one pass.
    """
    links, waiting = [], np.arange(size)
    while len(waiting):
        reached, waiting = [int(waiting[0])], waiting[1:]
        while reached and len(waiting):
            i = reached.pop()
            near = linked_with(i, waiting)
            found = waiting[near].tolist()
            links += [(i, j) for j in found]
            reached += found
            waiting = waiting[~near]
    return links
