"""Single-machine reference implementations, written for clarity rather than performance."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

Graph = dict[int, set[int]]


def ranked_candidates(rows: list[tuple], k: int) -> list[tuple]:
    counts, adjacency = Counter(), listed_ids(rows)
    for _, friends in rows:
        counts.update(
            itertools.permutations([f for f in friends or [] if f is not None], 2)
        )
    candidates = defaultdict(list)
    for (person, candidate), count in counts.items():
        if candidate != person and candidate not in adjacency[person]:
            candidates[person].append((-count, candidate))
    return sorted(
        (person, candidate, -count, rank)
        for person, scored in candidates.items()
        for rank, (count, candidate) in enumerate(sorted(scored)[:k], start=1)
    )


def read_adjacency_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/friend_lists.parquet")
    return list(zip(table["person"].to_pylist(), table["friends"].to_pylist()))


def listed_ids(rows: list[tuple]) -> Graph:
    adjacency = defaultdict(set)
    for person, friends in rows:
        adjacency[person] |= set(friends or []) - {None, person}
    return adjacency


def friendship_graph(rows: list[tuple]) -> Graph:
    """Build the undirected graph of reciprocated links, with a node for every list owner."""
    links = dict(listed_ids(rows))
    return {
        p: {f for f in friends if p in links.get(f, ())} for p, friends in links.items()
    }


def core_numbers(graph: Graph) -> dict[int, int]:
    remaining, cores, k = set(graph), {}, 0
    while remaining:
        low_degree = {
            person for person in remaining if len(graph[person] & remaining) <= k
        }
        cores |= dict.fromkeys(low_degree, k)
        remaining -= low_degree
        k += not low_degree
    return cores


def truss(graph: Graph, min_support: int) -> list[tuple]:
    while True:
        adj = {
            a: {b for b in graph[a] if len(graph[a] & graph[b]) >= min_support}
            for a in graph
        }
        if adj == graph:
            return sorted(
                (a, b, len(adj[a] & adj[b])) for a in adj for b in adj[a] if a < b
            )
        graph = adj


def greedy_matching(pairs: list[tuple]) -> list[tuple]:
    matched_nodes, matching = set(), []
    for a, b, count in sorted(pairs, key=lambda pair: (-pair[2], pair)):
        if not matched_nodes & {a, b}:
            matched_nodes |= {a, b}
            matching.append((a, b, count))
    return sorted(matching)


def betweenness_and_distances(graph: Graph) -> tuple[Counter, Counter]:
    """Return betweenness centrality (Brandes' algorithm) and ordered pair counts by distance."""
    betweenness, distances = Counter(), Counter()
    for source in graph:
        depth, paths, order = {source: 0}, Counter({source: 1}), [source]
        for person in order:
            for friend in graph[person]:
                if friend not in depth:
                    depth[friend] = depth[person] + 1
                    order.append(friend)
                if depth[friend] > depth[person]:
                    paths[friend] += paths[person]
        delta = {}
        for person in reversed(order[1:]):
            successors = (
                friend for friend in graph[person] if depth[friend] > depth[person]
            )
            delta[person] = sum(
                paths[person] / paths[f] * (1 + delta[f]) for f in successors
            )
            betweenness[person] += delta[person] / 2
            distances[depth[person]] += 1
    return betweenness, distances


def personalised_page_rank(graph: Graph, stop: float) -> pd.DataFrame:
    """Return the personalised PageRank matrix, with a row per source and a column per target."""
    people = [person for person in graph if graph[person]]
    transitions = np.array(
        [[(b in graph[a]) / len(graph[a]) for b in people] for a in people]
    )
    probabilities = stop * np.linalg.inv(np.eye(len(people)) - (1 - stop) * transitions)
    return pd.DataFrame(probabilities, index=people, columns=people)


def modularity(graph: Graph, community: dict[int, int]) -> float:
    total = sum(map(len, graph.values()))
    volumes = Counter()
    for person, friends in graph.items():
        volumes[community[person]] += len(friends)
    internal_edges = sum(community[a] == community[b] for a in graph for b in graph[a])
    return internal_edges / total - sum(
        (volume / total) ** 2 for volume in volumes.values()
    )


def louvain(graph: Graph) -> dict[int, int]:
    total = sum(map(len, graph.values()))
    node_of = {person: person for person in graph}
    while True:
        weights = defaultdict(Counter)
        for person, friends in graph.items():
            weights[node_of[person]].update(node_of[friend] for friend in friends)
        community = {node: node for node in weights}
        volumes = {node: edges.total() for node, edges in weights.items()}
        moved = True
        while moved:
            moved = False
            for node, edges in weights.items():
                volumes[community[node]] -= edges.total()
                links_to = Counter({community[node]: 1e-9})
                for neighbour, weight in edges.items():
                    links_to[community[neighbour]] += weight * (neighbour != node)
                best = max(
                    links_to,
                    key=lambda c: links_to[c] - edges.total() * volumes[c] / total,
                )
                moved |= best != community[node]
                community[node] = best
                volumes[best] += edges.total()
        if len(set(community.values())) == len(community):
            return node_of
        node_of = {person: community[node] for person, node in node_of.items()}


def roc_auc(labels, scores) -> float:
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def log_loss(labels, probabilities) -> float:
    return -np.mean(
        np.log(np.where(np.asarray(labels) == 1, probabilities, 1 - probabilities))
    )
