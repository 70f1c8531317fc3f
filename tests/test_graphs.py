"""Test graph operators and network analytics against pure Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import pairwise

import pytest

from tests.support import (
    assert_same_rows,
    read_deduplicated_rows,
    get_executed_plan,
    table,
)
from watchweir.analytics.networks import transfer_rings
from watchweir.operators.graph import (
    connected_components,
    earliest_arrivals,
    pagerank,
    strong_components,
)
from watchweir.operators.graph.cycles import find_min_ancestors
from watchweir.plans import networks
from watchweir.schemas import LONG, STRING, TRANSACTIONS, build_schema
from watchweir.workspace import IterationState

EDGE_SCHEMA = build_schema(src=STRING, dst=STRING, at=LONG)


def create_edges_df(spark, edges):
    return table(
        spark, EDGE_SCHEMA, [dict(zip(EDGE_SCHEMA.names, edge)) for edge in edges]
    )


def create_start_nodes_df(spark, start_nodes):
    return table(
        spark,
        build_schema(node=STRING, at=LONG),
        [{"node": node, "at": ts} for node, ts in start_nodes],
    )


def find_reachable_nodes(neighbours: dict, start) -> set:
    visited, stack = {start}, [start]
    while stack:
        new_nodes = neighbours[stack.pop()] - visited
        visited |= new_nodes
        stack += new_nodes
    return visited


def reference_strong_components(edges) -> list[set]:
    """Return the strongly connected components as sets of nodes."""
    successors = defaultdict(set)
    predecessors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
        predecessors[dst].add(src)
    components = []
    unassigned_nodes = {*successors, *predecessors}
    while unassigned_nodes:
        node = unassigned_nodes.pop()
        components.append(
            find_reachable_nodes(successors, node)
            & find_reachable_nodes(predecessors, node)
        )
        unassigned_nodes -= components[-1]
    return components


def reference_cyclic_components(edges) -> list[set]:
    return [
        component
        for component in reference_strong_components(edges)
        if len(component) > 1
    ]


def reference_connected_components(edges) -> list[set]:
    return reference_strong_components([*edges, *[(dst, src) for src, dst in edges]])


def components_to_rows(components) -> list[tuple]:
    return [
        (node, component_id, len(nodes))
        for nodes in components
        for component_id in [min(nodes)]
        for node in nodes
    ]


def reference_pagerank(edges, iterations: int) -> dict:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contribs = dict.fromkeys(
            nodes,
            sum(score for node, score in scores.items() if not out_degree[node])
            / len(nodes),
        )
        for src, dst in edges:
            contribs[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contrib
            for node, contrib in contribs.items()
        }
    return scores


def reference_earliest_arrivals(edges, start_nodes) -> list[tuple]:
    start_times = dict(sorted(start_nodes, reverse=True))
    arrival_times = dict(start_times)
    while updates := [
        (dst, ts)
        for src, dst, ts in edges
        if src in arrival_times
        and arrival_times[src] <= ts
        and (dst not in arrival_times or ts < arrival_times[dst])
    ]:
        arrival_times.update(sorted(updates, reverse=True))
    return [(node, ts, start_times.get(node)) for node, ts in arrival_times.items()]


def make_path_edges(prefix: str, num_nodes: int) -> list[tuple]:
    return list(pairwise(f"{prefix}{i:05d}" for i in range(num_nodes)))


class TestAcrossManySmallBlocks:
    @pytest.fixture(autouse=True)
    def tiny_partitions(self, configure):
        configure(
            {
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            }
        )

    def test_connected_components_of_path_star_and_sparse_graphs(self, spark):
        rng = random.Random(1)
        random_edges = [
            (f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(150)
        ]
        edges = [
            *make_path_edges("c", 3000),
            *[("hub", f"leaf{n}") for n in range(1500)],
            *random_edges,
            ("self", "self"),
            ("🙂", "Ｘ"),
        ]
        components_df = connected_components(
            create_edges_df(spark, edges), block_edges=100
        )
        assert_same_rows(
            components_df, components_to_rows(reference_connected_components(edges))
        )

    def test_strong_components_of_long_cycle_and_chained_cycles(self, spark):
        long_cycle = [
            *make_path_edges("ring", 200),
            ("ring00199", "ring00000"),
            ("ring00007", "row00000"),
        ]
        chained_cycles = [
            *make_path_edges("row", 60),
            *[(f"row{n + 2:05d}", f"row{n:05d}") for n in range(0, 56, 4)],
        ]
        edges = [*long_cycle, *chained_cycles, ("self", "self")]
        assert_same_rows(
            strong_components(create_edges_df(spark, edges)),
            components_to_rows(reference_cyclic_components(edges)),
        )

    def test_strong_components_of_random_graph(self, spark):
        rng = random.Random(2)
        edges = [(f"r{rng.randrange(80)}", f"r{rng.randrange(80)}") for _ in range(120)]
        edges += [(dst, src) for src, dst in edges[:12]]
        assert_same_rows(
            strong_components(create_edges_df(spark, edges)),
            components_to_rows(reference_cyclic_components(edges)),
        )

    def test_earliest_arrivals_with_long_paths_and_tied_timestamps(self, spark):
        rng = random.Random(3)
        path_edges = [
            (src, dst, 100 + i // 3)
            for i, (src, dst) in enumerate(make_path_edges("c", 600))
        ]
        random_edges = [
            (f"r{rng.randrange(40)}", f"r{rng.randrange(40)}", rng.randrange(12))
            for _ in range(150)
        ]
        edges = [
            *path_edges,
            *random_edges,
            ("c00599", "too early", 0),
            ("c00010", "late start", 500),
        ]
        start_nodes = [
            ("c00000", 100),
            ("r1", 2),
            ("r1", 9),
            ("r2", 6),
            ("late start", 900),
            ("alone", 5),
        ]
        arrivals_df = earliest_arrivals(
            create_edges_df(spark, edges), create_start_nodes_df(spark, start_nodes)
        )
        assert_same_rows(arrivals_df, reference_earliest_arrivals(edges, start_nodes))

    @pytest.mark.parametrize("iterations", [0, 1, 6])
    def test_pagerank_with_cycles_self_loops_and_dangling_nodes(
        self, spark, iterations
    ):
        edges = [
            ("a", "b"),
            ("a", "b"),
            ("a", "c"),
            ("b", "a"),
            ("c", "c"),
            ("c", "end"),
            ("start", "a"),
        ]
        weighted_df = (
            create_edges_df(spark, edges)
            .groupBy("src", "dst")
            .count()
            .withColumnRenamed("count", "weight")
        )
        assert_same_rows(
            pagerank(weighted_df, iterations),
            reference_pagerank(edges, iterations).items(),
        )


class TestIterationsDoNotFollowHops:
    NAMES = [
        f"{node_id:08d}" for node_id in random.Random(4).sample(range(10**8), 6003)
    ]

    @pytest.fixture
    def steps(self, as_if_large, monkeypatch) -> list:
        save_calls = []
        original_save = IterationState.save
        monkeypatch.setattr(
            IterationState,
            "save",
            lambda state, rows: save_calls.append(state) or original_save(state, rows),
        )
        return save_calls

    def test_earliest_arrivals_converge_in_few_steps_on_2000_hop_paths(
        self, spark, steps
    ):
        tied_path = self.NAMES[:2001]
        increasing_path = self.NAMES[2001:4002]
        mid_entry_path = self.NAMES[4002:]
        edges = [(*edge, 5) for edge in pairwise(tied_path)] + [
            (*edge, ts) for ts, edge in enumerate(pairwise(increasing_path), 1)
        ]
        edges += [
            *[(*edge, 9) for edge in pairwise(mid_entry_path)],
            (tied_path[-1], mid_entry_path[1000], 9),
        ]
        arrivals_df = earliest_arrivals(
            create_edges_df(spark, edges),
            create_start_nodes_df(spark, [(tied_path[0], 5), (increasing_path[0], 0)]),
        )
        expected = dict.fromkeys(tied_path, 5) | dict.fromkeys(mid_entry_path[1000:], 9)
        expected |= {node: ts for ts, node in enumerate(increasing_path)}
        assert_same_rows(arrivals_df.select("node", "reached_at"), expected.items())
        assert len(steps) < 30

    def test_strong_components_converge_in_few_steps_on_2000_node_cycle(
        self, spark, steps
    ):
        cycle = self.NAMES[:2000]
        assert_same_rows(
            strong_components(create_edges_df(spark, pairwise([*cycle, cycle[0]]))),
            components_to_rows([cycle]),
        )
        assert len(steps) < 20

    def test_late_label_propagates_through_converged_cycle_in_few_steps(
        self, spark, steps
    ):
        cycle = self.NAMES[:2000]
        path = ["0", *self.NAMES[2000:4000]]
        labels_df = find_min_ancestors(
            create_edges_df(spark, pairwise([*path, *cycle, cycle[0]]))
        )
        assert_same_rows(labels_df, [(node, "0") for node in path + cycle])
        assert len(steps) < 40


def read_attack_events(tables_dir: str) -> list[dict]:
    events = read_deduplicated_rows(tables_dir, "eventos_seguridad")
    return [event for event in events if event["ip_origen"] and event["ip_destino"]]


def test_attack_components(spark, tables_dir):
    edges = [
        (event["ip_origen"], event["ip_destino"])
        for event in read_attack_events(tables_dir)
    ]
    assert_same_rows(
        networks.attack_graph_components(spark, tables_dir),
        components_to_rows(reference_connected_components(edges)),
    )


def test_address_pagerank(spark, tables_dir):
    edges = [
        (event["ip_origen"], event["ip_destino"])
        for event in read_attack_events(tables_dir)
    ]
    assert_same_rows(
        networks.address_pagerank(spark, tables_dir),
        reference_pagerank(edges, 20).items(),
    )


def test_exposure_times(spark, tables_dir):
    timed_events = [
        event for event in read_attack_events(tables_dir) if event["timestamp"]
    ]
    edges = [
        (event["ip_origen"], event["ip_destino"], event["timestamp"])
        for event in timed_events
    ]
    start_nodes = [
        (event["ip_destino"], event["timestamp"])
        for event in timed_events
        if event["severidad"] == "CRÍTICA"
    ]
    assert_same_rows(
        networks.lateral_exposure_times(spark, tables_dir),
        reference_earliest_arrivals(edges, start_nodes),
    )


def test_linked_registrations(spark, tables_dir):
    people = read_deduplicated_rows(tables_dir, "personas")
    edges = [(person["id_persona"], person["id_persona"]) for person in people] + [
        (person["id_persona"], (column, match_key))
        for person in people
        for column in ("email", "usuario")
        if (match_key := (person[column] or "").lower().strip(" "))
    ]
    identities = [
        {node for node in component if isinstance(node, str)}
        for component in reference_connected_components(edges)
    ]
    assert_same_rows(
        networks.link_repeat_registrations(spark, tables_dir),
        components_to_rows(identities),
    )


def test_transfer_rings(spark, tables_dir):
    transfers = [
        (row["cuenta_origen"], row["cuenta_destino"], row["monto"] or Decimal("0.00"))
        for row in read_deduplicated_rows(tables_dir, "transacciones")
        if row["aprobada"] and row["divisa"] == "Transferencia"
        if len({None, row["cuenta_origen"], row["cuenta_destino"]}) == 3
    ]
    expected = [
        (
            account,
            min(ring),
            len(ring),
            sum(
                amount
                for src, dst, amount in transfers
                if src == account and dst in ring
            ),
        )
        for ring in reference_cyclic_components(
            [transfer[:2] for transfer in transfers]
        )
        for account in ring
    ]
    assert expected
    assert_same_rows(networks.transfer_rings(spark, tables_dir), expected)


def test_transfer_rings_uses_no_broadcast_joins(spark, monkeypatch):
    plans, original_save = [], IterationState.save
    monkeypatch.setattr(
        IterationState,
        "save",
        lambda state, rows: plans.append(get_executed_plan(rows))
        or original_save(state, rows),
    )
    transfers = [
        {
            "id_trx": src + dst,
            "cuenta_origen": src,
            "cuenta_destino": dst,
            "aprobada": True,
            "divisa": "Transferencia",
        }
        for src, dst in ("ab", "ba", "bc")
    ]
    rings_df = transfer_rings(table(spark, TRANSACTIONS.schema, transfers))
    assert_same_rows(rings_df, [(account, "a", 2, Decimal("0.00")) for account in "ab"])
    assert plans and not any(
        "Broadcast" in plan for plan in [*plans, get_executed_plan(rings_df)]
    )
