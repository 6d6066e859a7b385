"""Probabilistic automata inferred from example strings by merging states (ALERGIA; Carrasco and Oncina, 1994)."""

import math
from collections import Counter
from collections.abc import Iterable
from functools import cached_property, partial
from itertools import groupby
from typing import NamedTuple

# End-of-string symbol.
_END = ""

# Additive smoothing pseudocount, so that no symbol has zero probability.
_SMOOTHING = 0.05

_LOOK_AHEAD = 8


class State(NamedTuple):
    """Transitions from each observed symbol to (cost in bits, next state). Others self-loop at cost ``unseen_bits``."""

    moves: dict[str, tuple[float, int]]
    unseen_bits: float


class Automaton(NamedTuple):
    """A deterministic automaton that starts in state 0 and assigns a probability to every string."""

    states: list[State]

    def bits(self, text: str) -> float:
        """Return the negative log2 probability of ``text``."""
        total, state_id = 0.0, 0
        for symbol in (*text, _END):
            transitions, unseen_bits = self.states[state_id]
            cost, state_id = transitions.get(symbol) or (unseen_bits, state_id)
            total += cost
        return total


class _Node:
    """A mutable state used during inference, with transition counts and targets per symbol.

    It starts as the prefix tree node that ``examples`` reach after ``depth`` symbols. Its subtree is expanded
    lazily, so long examples add little memory overhead.
    """

    def __init__(self, examples: list[str], depth: int = 0):
        self._examples, self._depth = examples, depth
        self.visits = len(examples)
        self.counts = Counter(example[depth : depth + 1] for example in examples)

    @cached_property
    def targets(self) -> dict[str, "_Node"]:
        branches = groupby(
            self._examples, lambda example: example[self._depth : self._depth + 1]
        )
        return {
            symbol: _Node(list(group), self._depth + 1)
            for symbol, group in branches
            if symbol != _END
        }

    def upcoming(self) -> Counter:
        """Count the next ``_LOOK_AHEAD`` symbols of the first ``_LOOK_AHEAD`` examples."""
        return Counter(
            "".join(
                example[self._depth : self._depth + _LOOK_AHEAD]
                for example in self._examples[:_LOOK_AHEAD]
            )
        )


def infer_automaton(
    examples: Iterable[str], n_symbols: int, significance: float = 0.05
) -> Automaton:
    """Infer an automaton for the format shared by ``examples``, over an alphabet of size ``n_symbols``.

    Starting from the prefix tree, each candidate state is merged into a retained ("red") state that is compatible
    under a Hoeffding test, or else promoted to red. A lower ``significance`` merges more states. A rarely visited
    state is compatible with many, and is merged into the one that best predicts its next symbols. Fixed prefixes
    remain as chains of states, and random segments collapse into loops.
    """
    red_states = [_Node(sorted(examples))]
    # Correct for multiple testing: more examples mean more tests, and each false rejection adds a sparse, redundant state.
    alpha = significance / max(red_states[0].visits, 1)
    while frontier := _frontier(red_states):
        parent, symbol = max(frontier, key=lambda edge: edge[0].targets[edge[1]].visits)
        node = parent.targets[symbol]
        ranked_states = sorted(
            reversed(red_states), key=partial(_surprisal, node.upcoming(), n_symbols)
        )
        merge_target = next(
            (state for state in ranked_states if _are_compatible(state, node, alpha)),
            None,
        )
        if merge_target is None:
            red_states.append(node)
        else:
            parent.targets[symbol] = merge_target
            _merge_subtree(merge_target, node)
    state_ids = {node: state_id for state_id, node in enumerate(red_states)}
    return Automaton([_build_state(node, state_ids, n_symbols) for node in red_states])


def _frontier(red_states: list[_Node]) -> list[tuple[_Node, str]]:
    """Return the transitions from a red state to a state that has not yet been merged or promoted."""
    red_set = set(red_states)
    return [
        (state, symbol)
        for state in red_states
        for symbol, target in state.targets.items()
        if target not in red_set
    ]


def _surprisal(symbols: Counter, n_symbols: int, state: _Node) -> float:
    return sum(
        n * math.log2((state.visits + n_symbols) / (state.counts[symbol] + 1))
        for symbol, n in symbols.items()
    )


def _are_compatible(state: _Node, node: _Node, significance: float) -> bool:
    """Check that two states and their corresponding descendants have symbol frequencies within the Hoeffding bound."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    stack = [(state, node)]
    while stack:
        left, right = stack.pop()
        bound = scale * (left.visits**-0.5 + right.visits**-0.5)
        if bound >= 1:
            continue
        symbols = left.counts.keys() | right.counts.keys()
        if any(
            abs(left.counts[s] / left.visits - right.counts[s] / right.visits) > bound
            for s in symbols
        ):
            return False
        stack += [
            (left.targets[s], target)
            for s, target in right.targets.items()
            if s in left.targets
        ]
    return True


def _merge_subtree(state: _Node, node: _Node) -> None:
    """Merge the subtree rooted at ``node`` into ``state``, keeping the automaton deterministic."""
    stack = [(state, node)]
    while stack:
        dest, source = stack.pop()
        dest.visits += source.visits
        dest.counts.update(source.counts)
        for symbol, target in source.targets.items():
            if dest.targets.setdefault(symbol, target) is not target:
                stack.append((dest.targets[symbol], target))


def _build_state(node: _Node, state_ids: dict[_Node, int], n_symbols: int) -> State:
    def compute_bits(count: int) -> float:
        return math.log2(
            (node.visits + _SMOOTHING * (n_symbols + 1)) / (count + _SMOOTHING)
        )

    transitions = {
        symbol: (compute_bits(count), state_ids[node.targets.get(symbol, node)])
        for symbol, count in node.counts.items()
    }
    return State(transitions, compute_bits(0))
