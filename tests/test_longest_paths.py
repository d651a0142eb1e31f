"""Test longest paths on synthetic networks that exceed the row limit of one Spark task.

Expected values come from simple in-memory edge relaxation.
"""

import math
import random
from itertools import pairwise, product

import pytest

from ganttry.operators import longest_paths as paths
from tests.support import make_df, rows


class RandomNetwork:
    """A network of tasks 0 to `size` - 1 with random durations, edge weights and partitions."""

    def __init__(self, size, edges, parts=4):
        rng = random.Random(size)
        self.tasks = [
            (n, float(rng.randint(0, 9)), rng.randrange(parts)) for n in range(size)
        ]
        self.gaps = [
            (source, target, float(rng.randint(-4, 9))) for source, target in edges
        ]

    def times(self):
        """Return each task's start and tail, assuming task IDs are in topological order."""
        starts = [0.0] * len(self.tasks)
        tails = [hours for _, hours, _ in self.tasks]
        for source, target, gap in sorted(self.gaps):
            starts[target] = max(starts[target], starts[source] + gap)
        for source, target, gap in sorted(self.gaps, reverse=True):
            tails[source] = max(tails[source], tails[target] + gap)
        return list(zip(starts, tails))


def compute_task_times(spark, networks, max_rows):
    tasks = [
        (file_id, *task)
        for file_id, network in enumerate(networks)
        for task in network.tasks
    ]
    edges = [
        (file_id, *edge)
        for file_id, network in enumerate(networks)
        for edge in network.gaps
    ]
    result = paths.longest_paths(
        make_df(spark, "file_id long, task_id long, hours double, part long", tasks),
        make_df(spark, "file_id long, source long, target long, gap double", edges),
        max_rows,
    )
    result = rows(result, "file_id", "task_id", "start", "tail")
    return [
        [row[2:] for row in result if row[0] == file_id]
        for file_id in range(len(networks))
    ]


@pytest.fixture
def passes(monkeypatch):
    """Count the graph contraction passes and the subsequent relaxation passes in each direction."""
    counts = {"contracting": 0, "settling": []}
    original_bypass = paths._bypass
    original_settled = paths._settled

    def count_contraction(edges, layer):
        counts["contracting"] += 1
        return original_bypass(edges, layer)

    def count_relaxation(tables):
        counts["settling"].append(len(tables))
        return original_settled(tables)

    monkeypatch.setattr(paths, "_bypass", count_contraction)
    monkeypatch.setattr(paths, "_settled", count_relaxation)
    return counts


def test_randomly_partitioned_chain_takes_logarithmic_passes(spark, passes):
    chain = RandomNetwork(10_000, pairwise(range(10_000)), parts=20)
    assert compute_task_times(spark, [chain], max_rows=1000) == [chain.times()]
    assert passes["contracting"] <= math.log(20_000 / 1000, 1.5) + 2
    assert passes["settling"] == [1, 1]


def test_matches_reference_on_dags_and_detects_cycles(spark):
    rng = random.Random(1)
    dags = [
        RandomNetwork(
            300, [edge for task in range(1, 299) for edge in [(0, task), (task, 299)]]
        ),
        RandomNetwork(100, [(rng.randrange(task), task) for task in range(1, 100)]),
        RandomNetwork(
            60, [sorted(rng.sample(range(60), 2)) for _ in range(90)] + [(1, 2)] * 2
        ),
        RandomNetwork(150, []),
    ]
    cyclic_networks = [
        RandomNetwork(90, pairwise([*range(90), 0])),
        RandomNetwork(90, pairwise([*range(90), 89])),
    ]
    *dag_times, cycle_times, self_loop_times = compute_task_times(
        spark, dags + cyclic_networks, max_rows=100
    )
    assert dag_times == [network.times() for network in dags]
    assert (
        len(cycle_times) == len(self_loop_times) == 90
        and (None, None) in cycle_times
        and (None, None) in self_loop_times
    )


def test_network_too_dense_to_contract_falls_back_to_per_partition_relaxation(
    spark, passes
):
    levels = [range(start, start + 9) for start in (0, 9, 18)]
    dense = RandomNetwork(
        27, [edge for pair in pairwise(levels) for edge in product(*pair)], parts=2
    )
    assert compute_task_times(spark, [dense], max_rows=100) == [dense.times()]
    assert passes == {"contracting": 0, "settling": [3, 3]}
