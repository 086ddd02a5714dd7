"""A finite-state automaton of valid role sequences, and minimum-cost repair of conversations."""

from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

START, END = "<start>", "<end>"

# Allowed role transitions: an optional system turn, then alternating user and assistant turns.
STANDARD_ORDER = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", END),
}
# Common aliases for the standard roles.
STANDARD_ALIASES = {
    "developer": "system",
    "human": "user",
    "prompter": "user",
    "ai": "assistant",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
}


class Transition(NamedTuple):
    """A state transition for one turn, which may merge it or insert empty turns before it."""

    cost: float
    merges: bool = False
    inserted: tuple[str, ...] = ()


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions and repair costs. A state is the role of the latest turn."""

    order: Mapping[str, Sequence[str]] = field(default_factory=STANDARD_ORDER.copy)
    aliases: Mapping[str, str] = field(default_factory=STANDARD_ALIASES.copy)
    merge_cost: float = 1.0
    insert_cost: float = 2.0
    relabel_cost: float = 3.0

    @cached_property
    def states(self) -> list[str]:
        """`START`, the roles and `END`. A turn's label is its role's index, or 0 if unknown."""
        return [START, *(role for role in self.order if role != START), END]

    @cached_property
    def moves(self) -> list[list[Transition]]:
        return [
            [self._move(state, target) for target in self.states]
            for state in self.states
        ]

    @cached_property
    def costs(self) -> np.ndarray:
        """Turn costs, indexed by `[label, state, target]`. The last label ends the conversation."""
        relabel_costs = self.relabel_cost * (1 - np.eye(len(self.states)))
        relabel_costs[:-1, -1] = relabel_costs[-1, :-1] = np.inf
        return relabel_costs[:, None, :] + [
            [transition.cost for transition in row] for row in self.moves
        ]

    def _move(self, state: str, target: str) -> Transition:
        candidates = [Transition(np.inf)]
        if state == target and state not in (START, END):
            candidates.append(Transition(self.merge_cost, merges=True))
        queue, visited = deque([(state, ())]), {state}
        while queue:
            role, inserted = queue.popleft()
            successors = self.order.get(role, ())
            if target in successors:
                candidates.append(
                    Transition(self.insert_cost * len(inserted), inserted=inserted)
                )
            queue += [
                (next_role, (*inserted, next_role))
                for next_role in successors
                if next_role not in visited
            ]
            visited.update(successors)
        return min(candidates)


def min_plus_product(cost_matrices: np.ndarray) -> np.ndarray:
    """Return the min-plus product: the minimum total cost between every pair of states."""
    return reduce(
        lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), cost_matrices
    )


def min_cost_path(
    cost_matrices: np.ndarray, start_state: int, end_state: int
) -> list[int]:
    """Return the minimum-cost state sequence, including endpoints. Ties favor lower indices."""
    suffix_costs = [
        np.where(np.arange(cost_matrices.shape[1]) == end_state, 0.0, np.inf)
    ]
    for matrix in cost_matrices[::-1]:
        suffix_costs.append((matrix + suffix_costs[-1]).min(axis=1))
    if np.isinf(suffix_costs.pop()[start_state]):
        raise ValueError("the order of roles allows no complete conversation")
    path = [start_state]
    for matrix in cost_matrices:
        path.append(int((matrix[path[-1]] + suffix_costs.pop()).argmin()))
    return path
