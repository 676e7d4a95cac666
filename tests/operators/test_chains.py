import random

import pytest

from loadbay.operators.chains import follow_chains
from tests.helpers import assert_rows


def traverse_chain(chain_id, links):
    visited, node = set(), "start"
    while node in links and node not in visited:
        visited.add(node)
        node = links[node]
    status = "complete" if node is None else "loop" if node in visited else "gap"
    return chain_id, status, node, len(visited), len(links) - len(visited)


def make_linear_chain(length, last_target):
    nodes = ["start", *map(str, range(1, length))]
    return dict(zip(nodes, [*nodes[1:], last_target]))


@pytest.mark.parametrize(
    "short_chain_nodes", [0, 8, 1000], ids=["all long", "mixed", "all short"]
)
def test_traversal_matches_python_reference(frame, short_chain_nodes):
    chains = {
        f"{length} to {last_target}": make_linear_chain(length, last_target)
        for length in (1, 2, 3, 4, 15, 16, 17, 70)
        for last_target in (None, "", "start", "2")
    }
    chains["no start"] = {"a": "start", "": None}
    rng = random.Random(7)
    nodes = ["start", "Start", "", *"abcdefghi"]
    for index in range(100):
        sampled_nodes = rng.sample(nodes, rng.randint(6, 12))
        chains[f"random {index}"] = {
            node: rng.choice([*nodes, None]) for node in sampled_nodes
        }

    links_df = frame(
        "chain string, node string, next string",
        *((c, *link) for c in chains for link in chains[c].items()),
    )
    assert_rows(
        follow_chains(links_df, "start", short_chain_nodes),
        [traverse_chain(*chain) for chain in chains.items()],
    )
