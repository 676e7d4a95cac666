"""Traverse linked chains of any length from a start node."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.folders import ManagedDirectory, materialize
from loadbay.operators.joins import lookup

# Chains with at most this many nodes are collected into a single row and traversed there.
SHORT_CHAIN_NODES = 256


def follow_chains(
    edges: DataFrame, start_node: str, short_chain_nodes: int = SHORT_CHAIN_NODES
) -> DataFrame:
    """Traverse each chain from `start_node`. `edges` has one row per node, with columns `chain`, `node` and `next`.

    Returns one row per chain. `ending` is 'complete' for a null `next`, 'gap' for a missing node, and
    'loop' for a cycle; `stop_node` is the missing or revisited node. `reached` counts the visited nodes
    and `stray` counts the unreachable ones.
    """
    edges = materialize(edges.select("chain", "node", "next"))
    chain_sizes = edges.groupBy("chain").agg(F.count("*").alias("nodes"))
    long_chains = chain_sizes.filter(F.col("nodes") > short_chain_nodes)
    if long_chains.isEmpty():
        walks = _walk_short_chains(edges, start_node)
    else:
        short_walks = _walk_short_chains(
            lookup(edges, long_chains, ["chain"], "left_anti"), start_node
        )
        long_walks = _walk_by_pointer_doubling(
            lookup(edges, long_chains, ["chain"], "left_semi"), long_chains, start_node
        )
        walks = short_walks.unionByName(long_walks)
    ending = (
        F.when(F.col("stop_node").isNull(), "complete")
        .when(F.col("looped"), "loop")
        .otherwise("gap")
    )
    unreachable_count = F.col("nodes") - F.col("reached")
    return walks.select(
        "chain",
        ending.alias("ending"),
        "stop_node",
        "reached",
        unreachable_count.alias("stray"),
    )


def _walk_short_chains(edges: DataFrame, start_node: str) -> DataFrame:
    chains = edges.groupBy("chain").agg(
        F.count("*").alias("nodes"),
        F.map_from_entries(F.collect_list(F.struct("node", "next"))).alias("links"),
    )

    def make_state(current: Column, visited: Column) -> Column:
        return F.struct(current.alias("at"), visited.alias("visited"))

    def advance(state: Column, _: Column) -> Column:
        current, visited = state["at"], state["visited"]
        can_advance = F.map_contains_key("links", current) & ~F.array_contains(
            visited, current
        )
        return F.when(
            can_advance,
            make_state(F.col("links")[current], F.array_append(visited, current)),
        ).otherwise(state)

    initial = make_state(F.lit(start_node), F.array()).cast(
        "struct<at:string,visited:array<string>>"
    )
    walks = chains.select(
        "chain",
        "nodes",
        F.inline(F.array(F.aggregate(F.map_keys("links"), initial, advance))),
    )
    return walks.select(
        "chain",
        "nodes",
        F.col("at").alias("stop_node"),
        F.size("visited").cast("bigint").alias("reached"),
        F.array_contains("visited", F.col("at")).alias("looped"),
    )


def _walk_by_pointer_doubling(
    edges: DataFrame, chain_sizes: DataFrame, start_node: str
) -> DataFrame:
    """Traverse chains using only joins. Each pass doubles the jump distance, so n nodes take log2(n) passes."""
    node_keys = ["chain", "node"]
    initial_step = F.when(F.col("node") == start_node, F.lit(0).cast("bigint"))
    current_dir = ManagedDirectory.new(edges.sparkSession, "walk")
    nodes = current_dir.store(
        edges.withColumns({"jump": F.col("next"), "step": initial_step})
    )
    is_reached, stride = F.col("step").isNotNull(), 1
    # Invariant: all nodes fewer than `stride` steps from the start are reached. Stop when no chain has that many.
    while not nodes.filter(F.col("step") == stride - 1).isEmpty():
        jump_targets = (
            nodes.filter(is_reached)
            .groupBy("chain", F.col("jump").alias("node"))
            .agg((F.min("step") + stride).alias("arrival"))
        )
        double_jumps = nodes.select(
            "chain", F.col("node").alias("jump"), F.col("jump").alias("double_jump")
        )
        joined = lookup(
            lookup(nodes, jump_targets, node_keys), double_jumps, ["chain", "jump"]
        )
        step = F.coalesce("step", "arrival").alias("step")
        previous_dir = current_dir
        current_dir = ManagedDirectory.new(edges.sparkSession, "walk")
        nodes = current_dir.store(
            joined.select(*node_keys, "next", F.col("double_jump").alias("jump"), step)
        )
        previous_dir.remove()
        stride *= 2

    stop_node = F.when(F.count("step") == 0, start_node).otherwise(
        F.max_by("next", "step")
    )
    chain_ends = nodes.groupBy("chain").agg(
        stop_node.alias("node"), F.count("step").alias("reached")
    )
    chain_ends = lookup(
        chain_ends, nodes.select(*node_keys, F.lit(True).alias("looped")), node_keys
    )
    return lookup(
        chain_ends.withColumnRenamed("node", "stop_node"), chain_sizes, ["chain"]
    )
