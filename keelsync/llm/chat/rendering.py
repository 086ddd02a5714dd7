"""Render repaired turns with a chat template."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from keelsync.llm.chat.automaton import END, START, TurnRules, min_cost_path


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, ChatML by default. `separator` joins the text of merged turns."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    separator: str = "\n\n"
    markers: Sequence[str] = ("<|im_start|>", "<|im_end|>")
    trained_role: str = "assistant"

    def disarm(self, text: str) -> str:
        """Escape template markers in `text` by inserting a space, to prevent turn injection."""
        for marker in self.markers:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


@dataclass
class RenderedTurns:
    """Repaired and rendered turns. `roles` lists each turn opened here, including inserted ones."""

    n_turns: int
    cost: float = 0.0
    n_merged: int = 0
    n_relabelled: int = 0
    n_inserted: int = 0
    roles: list[str] = field(default_factory=list)
    text: str = ""
    trained_spans: list[tuple[int, int]] = field(default_factory=list)


RENDERED_SCHEMA = (
    "n_turns bigint, cost double, n_merged bigint, n_relabelled bigint, n_inserted bigint, "
    "roles array<string>, text string, trained_spans array<struct<start: bigint, end: bigint>>"
)


def repair_and_render(
    turns: list[tuple[int, str]],
    start_state: int,
    end_state: int,
    rules: TurnRules,
    template: ChatTemplate,
) -> RenderedTurns:
    """Render labelled turns along the minimum-cost repair path from `start_state` to `end_state`.

    A turn is closed only when the next one opens, so consecutive parts can be concatenated.
    """
    result = RenderedTurns(len(turns))
    if rules.states[end_state] == END:
        turns = [*turns, (end_state, "")]
    path = min_cost_path(
        rules.costs[[label for label, _ in turns]], start_state, end_state
    )
    fragments, offset = [], 0
    for (label, text), (state, target) in zip(turns, pairwise(path), strict=True):
        transition = rules.moves[state][target]
        prev_role = rules.states[state]
        role = rules.states[target]
        opened_roles = [] if transition.merges else [*transition.inserted, role]
        prefix = (
            template.separator
            if transition.merges
            else _render_transition(prev_role, opened_roles, template)
        )
        fragments += [prefix, body := template.disarm(text)]
        offset += len(prefix) + len(body)
        if body and role == template.trained_role:
            result.trained_spans.append((offset - len(body), offset))
        result.cost += rules.costs[label, state, target]
        result.n_merged += transition.merges
        result.n_relabelled += label != target
        result.n_inserted += len(transition.inserted)
        result.roles += [name for name in opened_roles if name != END]
    result.text = "".join(fragments)
    return result


def _render_transition(
    state: str, opened_roles: list[str], template: ChatTemplate
) -> str:
    return "".join(
        ("" if prev_role == START else template.closing)
        + ("" if role == END else template.opening.format(role=role))
        for prev_role, role in pairwise([state, *opened_roles])
    )
