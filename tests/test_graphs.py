"""Tests for connected components, frequent pairs and absorbing Markov chains against in-memory references."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from orgpulse.operators.absorption import ConvergenceError, compute_success_probability
from orgpulse.operators.components import connected_components
from orgpulse.operators.cooccurrence import find_frequent_pairs
from orgpulse.reports.journeys import ai_path_probability
from tests.support.compare import collect_by_key, run_definition, collect_rows
from tests.support.rows import create_df

TRANSITIONS_SCHEMA = "state string, next_state string, succeeded boolean, times long"


def test_connected_components_handle_long_chains_hubs_cycles_and_self_loops(spark):
    rng = random.Random(3)
    edges = [(f"chain {n}", f"chain {n + 1}") for n in range(600)]
    edges += [("hub", f"spoke {n}") for n in range(300)]
    edges += [(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(160)]
    edges += [("loop", "loop"), ("", "é"), ("é", ""), ("", "é")]
    expected = {}
    for edge in edges:
        merged = frozenset().union(*(expected.get(node, {node}) for node in edge))
        expected |= dict.fromkeys(merged, merged)

    components_df = connected_components(create_df(spark, "a string, b string", edges))

    actual = defaultdict(set)
    for node, component in collect_by_key(components_df, "node", "component").items():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == set(expected.values())
    assert all(component in nodes for component, nodes in actual.items())


@pytest.mark.parametrize("least", [2, 5])
def test_pruning_and_tiling_preserve_all_frequent_pairs(spark, least):
    rng = random.Random(least)
    baskets = {f"broad {n}": rng.sample(range(420), 300) for n in range(6)}
    baskets |= {
        f"narrow {n}": rng.sample(range(25), rng.randint(1, 9)) for n in range(80)
    }
    owner_items = [(owner, item) for owner, items in baskets.items() for item in items]
    item_counts = Counter(item for _, item in owner_items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )

    pairs_df = find_frequent_pairs(
        create_df(spark, "owner string, item int", owner_items), least
    )

    assert sorted(collect_rows(pairs_df)) == sorted(
        (a, b, item_counts[a], item_counts[b], count)
        for (a, b), count in pair_counts.items()
        if count >= least
    )


def solve_success_probabilities(transitions):
    states = sorted({transition[0] for transition in transitions})
    coefficients = np.zeros((len(states), len(states)))
    successes = np.zeros(len(states))
    for state, next_state, succeeded, count in transitions:
        row = states.index(state)
        coefficients[row, row] += count
        if next_state is not None:
            coefficients[row, states.index(next_state)] -= count
        elif succeeded:
            successes[row] += count
    return dict(zip(states, np.linalg.solve(coefficients, successes)))


@pytest.mark.parametrize("rare_states", [12, 2500])
def test_success_probabilities_converge_within_iteration_limit_despite_slow_cycles(
    spark, rare_states
):
    rng = random.Random(7)
    frequent = [f"busy {n}" for n in range(4)]
    rare = [f"rare {n}" for n in range(rare_states)]
    transitions = [
        (a, b, False, rng.randint(1, 5000)) for a in frequent for b in frequent
    ]
    transitions += [
        (a, None, succeeded, rng.randint(400, 900))
        for a in frequent
        for succeeded in (True, False)
    ]
    for state in rare:
        transitions += [
            (rng.choice(frequent), state, False, 1),
            (state, rng.choice(frequent), False, 1),
        ]
    transitions += [(rare[0], rare[0], False, 10**9), (rare[0], rare[1], False, 1)]
    transitions += [
        (rare[1], "doomed", False, 1),
        ("doomed", "end", False, 1),
        ("end", None, False, 99),
    ]
    transitions += [
        ("ping", "pong", False, 20),
        ("pong", "ping", False, 19),
        ("pong", None, True, 1),
    ]
    for src, dst in ("xy", "yz", "zx"):
        transitions += [(src, dst, False, 500), (src, rng.choice(frequent), False, 1)]
    transitions += [
        (f"link {n}", f"link {n + 1}" if n < 99 else "x", False, 1) for n in range(100)
    ]

    probabilities_df = compute_success_probability(
        create_df(spark, TRANSITIONS_SCHEMA, transitions), most_passes=36
    )

    actual = collect_by_key(probabilities_df, "state", "success")
    assert actual == pytest.approx(solve_success_probabilities(transitions), abs=1e-9)
    assert actual["doomed"] == actual["end"] == 0


def test_too_few_iterations_raise_convergence_error(spark):
    transitions = [(str(n), str((n + 1) % 9), False, 5) for n in range(9)]
    transitions += [(str(n), None, n == 0, 1) for n in range(9)]
    with pytest.raises(ConvergenceError):
        compute_success_probability(
            create_df(spark, TRANSITIONS_SCHEMA, transitions), most_passes=3
        )


@pytest.mark.parametrize(
    "sources", ["empty_sources", "messy_sources", "sample_sources"]
)
def test_ai_path_probabilities_match_exact_solution(spark, request, sources):
    source_dir = request.getfixturevalue(sources)
    transitions = run_definition(source_dir, "session_steps").rows
    event_counts = Counter()
    direct_counts = Counter()
    exit_counts = Counter()
    for event, next_event, reaches_ai, frequency in transitions:
        event_counts[event] += frequency
        direct_counts[event] += frequency * bool(reaches_ai)
        exit_counts[event] += frequency * (next_event is None)
    probabilities = solve_success_probabilities(
        [(a, None if ai else b, ai, frequency) for a, b, ai, frequency in transitions]
    )

    paths_df = ai_path_probability(spark, source_dir)

    assert collect_by_key(paths_df, *paths_df.columns) == {
        event: pytest.approx(
            (
                count,
                direct_counts[event] / count,
                exit_counts[event] / count,
                probabilities[event],
            )
        )
        for event, count in event_counts.items()
    }
