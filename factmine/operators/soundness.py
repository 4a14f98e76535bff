"""Soundness and safety of Petri nets, decided from the markings that each net can reach."""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Arcs = list[tuple[int, int]]


def drop_twins(start: dict[int, int], transitions: list[tuple[dict, dict]], end: int | None) -> bool:
    """Drop each place that starts and changes just as another one does, as both always hold equally many tokens."""
    uses: dict = {p: [n] for p, n in start.items()}
    for t, sides in enumerate(transitions):
        for side, tokens in enumerate(sides):
            for p, n in tokens.items():
                uses.setdefault(p, [0]).append((t, side, n))
    first: dict = {}
    twins = [p for p, use in uses.items() if p != end and first.setdefault(tuple(use), p) != p]
    for tokens in [start, *(side for sides in transitions for side in sides)] if twins else ():
        for p in twins:
            tokens.pop(p, None)
    return bool(twins)


def shrink(start: dict[int, int], transitions: list[tuple[dict, dict]], end: int | None) -> None:
    """Simplify a net in place without changing whether it is sound or safe, so that far fewer markings are left.

    A transition that alone empties a place, and needs nothing else, may as well fire at once: whatever fills
    the place then fills what lies behind it. A transition that changes nothing new is dropped when another
    one needs at least the same tokens, since it can then fire whenever that one can. Of places that always
    hold equally many tokens, as after a split into parallel branches, one is kept.
    """
    changed = True
    while changed:
        changed = drop_twins(start, transitions, end)
        for t in list(transitions):
            inputs, outputs = t
            if any(u is not t and (u[1] == outputs and u[0] == inputs or inputs == outputs and all(
                    u[0].get(p, 0) >= n for p, n in inputs.items())) for u in transitions):
                transitions[:] = [u for u in transitions if u is not t]
                changed = True
                continue
            if len(inputs) != 1 or not outputs or min(outputs.values()) < 1:
                continue
            (place, needed), = inputs.items()
            sources = [u for u in transitions if place in u[1]]
            if needed != 1 or place == end or place in outputs or not (sources or start.get(place)) or any(
                    place in u[0] for u in transitions if u is not t):
                continue
            for tokens in [start, *(u[1] for u in sources)]:
                passed = tokens.pop(place, 0)
                for p, n in outputs.items() if passed else ():
                    tokens[p] = tokens.get(p, 0) + passed * n
            transitions[:] = [u for u in transitions if u is not t]
            changed = True


def judge_net(start: tuple[int, ...], transitions: list[tuple[Arcs, Arcs]], end: int | None) -> tuple[bool, bool]:
    """(sound, safe) of one net: tokens per place, (place, weight) arcs in and out of each transition, the end place.

    A marking that exceeds one it was reached from can be exceeded without end. Such a net is not safe, and
    not sound either: what finishes the smaller marking leaves tokens over from the larger one.
    """
    number, markings, parent, before = {start: 0}, [start], [-1], [[]]
    safe, fired, waiting = max(start, default=0) <= 1, set(), deque([0])
    while waiting:
        at = waiting.popleft()
        marking = markings[at]
        for t, (inputs, outputs) in enumerate(transitions):
            if any(marking[p] < n for p, n in inputs):
                continue
            fired.add(t)
            after = list(marking)
            for p, n in inputs:
                after[p] -= n
            for p, n in outputs:
                after[p] += n
            after = tuple(after)
            if after not in number:
                if max(after) > 1:  # an endless path leaves the finitely many markings of single tokens
                    safe, up = False, at
                    while up >= 0:
                        if all(a <= b for a, b in zip(markings[up], after)):
                            return False, False
                        up = parent[up]
                number[after] = len(markings)
                waiting.append(len(markings))
                markings.append(after)
                parent.append(at)
                before.append([])
            before[number[after]].append(at)
    if end is None or len(fired) < len(transitions) or any(m[end] and sum(m) > 1 for m in markings):
        return False, safe
    final = number.get(tuple(int(p == end) for p in range(len(start))))
    if final is None:
        return False, safe
    finishing, open_ = {final}, [final]
    while open_:
        for m in before[open_.pop()]:
            if m not in finishing:
                finishing.add(m)
                open_.append(m)
    return len(finishing) == len(markings), safe


def judge(start: dict[int, int], transitions: list[tuple[dict, dict]], end: int | None) -> tuple[bool, bool]:
    """(sound, safe) of a net given by its tokens per place and the weights in and out of each transition."""
    shrink(start, transitions, end)
    used = {p for t in transitions for side in t for p in side} | {p for p, n in start.items() if n} | ({end} - {None})
    index = {p: i for i, p in enumerate(sorted(used))}
    moves = [tuple([(index[p], n) for p, n in side.items()] for side in t) for t in transitions]
    return judge_net(tuple(start.get(p, 0) for p in sorted(used)), moves, None if end is None else index[end])


def soundness(nodes: DataFrame, arcs: DataFrame) -> DataFrame:
    """(graph_id, sound, safe) of every net; each net is searched in one task, all nets side by side.

    `nodes` has graph_id, node_id, kind, name and tokens; `arcs` graph_id, src, dst and weight. Repeated nodes
    count once, repeated arcs once with the largest weight; arcs that do not join a place and a transition of
    the graph are ignored.
    """
    nodes = nodes.groupBy("graph_id", "node_id").agg(
        F.min("kind").alias("kind"), F.min("name").alias("name"), F.max(F.coalesce("tokens", F.lit(0))).alias("tokens"))
    arcs = arcs.groupBy("graph_id", "src", "dst").agg(F.max(F.coalesce("weight", F.lit(1))).alias("weight"))

    def judge_graph(own: pd.DataFrame, joined: pd.DataFrame) -> pd.DataFrame:
        if own.empty:
            return pd.DataFrame({"graph_id": [], "sound": [], "safe": []})
        places = own[own.kind == "place"]
        place = {node: i for i, node in enumerate(places.node_id)}
        moves: dict = {node: ({}, {}) for node in own.node_id[own.kind == "transition"]}
        for src, dst, weight in zip(joined.src, joined.dst, joined.weight):
            if src in place and dst in moves:
                moves[dst][0][place[src]] = int(weight)
            elif src in moves and dst in place:
                moves[src][1][place[dst]] = int(weight)
        ends = places.node_id[places.name == "end"].tolist()
        sound, safe = judge({i: int(n) for i, n in enumerate(places.tokens)}, list(moves.values()),
                            place[ends[0]] if len(ends) == 1 else None)
        return pd.DataFrame({"graph_id": own.graph_id[:1], "sound": [sound], "safe": [safe]})

    return nodes.groupBy("graph_id").cogroup(arcs.groupBy("graph_id")).applyInPandas(
        judge_graph, "graph_id long, sound boolean, safe boolean")
