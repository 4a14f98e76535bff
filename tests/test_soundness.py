"""Soundness of Petri nets against a plain search of all markings, on small random nets and known ones."""

import copy
import random

from factmine.operators.soundness import judge, judge_net, soundness


def plain(start, transitions, end, places):
    """The same search without simplifying the net first."""
    moves = [(list(i.items()), list(o.items())) for i, o in transitions]
    return judge_net(tuple(start.get(p, 0) for p in range(places)), moves, end)


def random_net(rng):
    """Grow a net from start to end by refining places, then perhaps break it with a stray arc."""
    transitions, places = [({0: 1}, {1: 1})], 2
    for _ in range(rng.randint(1, 6)):
        inputs, outputs = rng.choice(transitions)
        kind, new = rng.choice(["sequence", "choice", "parallel", "loop"]), places
        if kind == "choice":
            transitions.append((dict(inputs), dict(outputs)))
        elif kind == "parallel":
            for p in (new, new + 1):
                outputs_of_split = transitions[-1][1]
                outputs_of_split[p] = 1
            transitions.append(({new: 1, new + 1: 1}, {1: 1}) if rng.random() < 0.2 else ({new: 1, new + 1: 1}, {}))
            places += 2
        else:
            late = dict(outputs)
            outputs.clear()
            outputs[new] = 1
            transitions.append(({new: 1}, late))
            if kind == "loop":
                transitions.append(({new: 1}, dict(inputs)))
            places += 1
    if rng.random() < 0.5:
        rng.choice(transitions)[rng.randint(0, 1)][rng.randrange(places)] = rng.randint(1, 2)
    return {0: rng.choice([1, 1, 1, 2])}, transitions, places


def test_simplified_nets_get_the_same_answer():
    rng, seen = random.Random(5), set()
    for _ in range(3000):
        start, transitions, places = random_net(rng)
        want = plain(start, transitions, 1, places)
        seen.add(want)
        assert judge(dict(start), copy.deepcopy(transitions), 1) == want, (start, transitions)
    assert len(seen) >= 3


def test_parallel_branches_that_multiply_tokens():
    """Each split fills two branches with many tokens; searched one by one, their markings would never end."""
    for tokens, want in ((1, (True, True)), (16, (False, False))):
        pairs = [{2 * i + 1: 1, 2 * i + 2: 1} for i in range(12)]
        steps = [(dict(a), {p: tokens for p in b}) for a, b in zip(pairs, pairs[1:])]
        assert judge({0: 1}, [({0: 1}, dict(pairs[0])), *steps, (dict(pairs[-1]), {99: 1})], 99) == want


def test_known_nets(spark):
    # 1: a sequence; 2: two tokens reach the end; 3: a place grows without end; 4: no end; 5: a dead transition
    nodes, arcs = [], []
    for graph in (1, 2, 3, 4, 5):
        nodes += [(graph, 0, "place", "start", 1), (graph, 1, "transition", None, None),
                  (graph, 2, "place", None if graph == 4 else "end", None)]
        arcs += [(graph, 0, 1, None), (graph, 1, 2, 2 if graph == 2 else 1)]
    arcs += [(3, 1, 0, 1), (1, 0, 1, 1), (5, 3, 4, 1), (5, 4, 2, 1), (1, 0, 99, 1)]
    nodes += [(5, 3, "place", None, 0), (5, 4, "transition", None, None), (1, 0, "place", "start", 1)]
    found = soundness(spark.createDataFrame(nodes, "graph_id long, node_id long, kind string, name string, tokens int"),
                      spark.createDataFrame(arcs, "graph_id long, src long, dst long, weight int"))
    assert {tuple(r) for r in found.collect()} == {
        (1, True, True), (2, False, False), (3, False, False), (4, False, True), (5, False, True)}
