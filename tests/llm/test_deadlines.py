"""Test partitioned earliest-deadline-first scheduling against a sequential queue simulation."""

import heapq
from itertools import accumulate
from random import Random

import pytest

from tickloom.llm.deadlines import compute_initial_backlogs, earliest_deadline_first


@pytest.mark.parametrize("task_bits", [4, 9])
def test_slots_match_sequential_queue_regardless_of_partitioning(spark, task_bits):
    random = Random(3)
    releases = [max(0, n - random.choice([0, 0, 0, 1, 5, 200])) for n in range(500)]
    jobs = [
        (n, release, release + random.randint(1, 60))
        for n, release in enumerate(releases)
    ]
    ready_queue, expected = [], {}
    for slot in range(len(jobs)):
        for job_id, release, deadline in jobs:
            if release == slot:
                heapq.heappush(ready_queue, (deadline, job_id))
        expected[heapq.heappop(ready_queue)[1]] = slot

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    jobs_df = session.createDataFrame(jobs, "name long, release long, deadline long")
    actual_df = earliest_deadline_first(jobs_df, len(jobs), "name", task_bits)
    assert sorted(map(tuple, actual_df.select("name", "slot").collect())) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("task_bits", [3, 9])
def test_backlogs_match_sequential_queue_regardless_of_level_count(spark, task_bits):
    random, segments, expected = Random(4), [], []
    for group in range(2):
        backlog = 0
        for segment in sorted(random.sample(range(512), 400 >> 3 * group)):
            deltas = random.choices([-1, 0, 1], k=6)
            segments.append((segment, group, sum(deltas), min(accumulate(deltas))))
            expected.append((segment, group, backlog))
            for delta in deltas:
                backlog = max(0, backlog + delta)

    segments_df = spark.createDataFrame(
        segments, "stretch long, group long, last long, lowest long"
    )
    assert sorted(
        compute_initial_backlogs(segments_df, 9, task_bits).collect()
    ) == sorted(expected)
