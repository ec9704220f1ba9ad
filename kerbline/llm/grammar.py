"""A grammar for scoring abusive clauses: five weighted finite-state transducers composed into one transition table.

The input is a clause encoded as a sequence of word roles. Each transducer rewrites some symbols for the next one and
assigns weights, which multiply under composition. A clause's score for each of the ``OUTCOMES`` is the total weight of
the arcs on its path that emit that outcome.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import reduce

ROLES = (
    "word",
    "insult",
    "intensifier",
    "violence",
    "doom",
    "intent",
    "target",
    "negation",
    "report",
    "pause",
)
# A clause with none of these roles always scores zero.
TRIGGERS = ("insult", "violence", "doom")
# "attack" is abuse directed at the addressee; "slight" is an untargeted insult.
OUTCOMES = ("attack", "slight")

# Scope, in words, of an intent, target or negation, and the maximum distance from a violent verb to its object.
SCOPE_WORDS = 4
OBJECT_SCOPE_WORDS = 2

Arc = tuple[Hashable, str, float]
TransitionTable = list[list[tuple[int, str, float]]]


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer: ``arc`` maps a state and a symbol to the next state, output symbol and weight."""

    start: Hashable
    arc: Callable[[Hashable, str], Arc]

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, feeding this one's output into ``other``."""

        def composed_arc(states: tuple, symbol: str) -> Arc:
            first_state, intermediate_symbol, first_weight = self.arc(states[0], symbol)
            second_state, output, second_weight = other.arc(
                states[1], intermediate_symbol
            )
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, other.start), composed_arc)


def _update_scope(remaining_words: int, reset: bool) -> int:
    return SCOPE_WORDS if reset else max(remaining_words - 1, 0)


def _insult_arc(stressed: bool, symbol: str) -> Arc:
    """Emit ``slight`` for an insult ('idiot'), with a higher weight after an intensifier ('complete idiot')."""
    if symbol == "insult":
        return False, "slight", 1.5 if stressed else 1.0
    return symbol == "intensifier", symbol, 1.0


def _threat_arc(intent: int, symbol: str) -> Arc:
    """Emit ``vow`` ('will kill') or ``curse`` ('should die') within an intent's scope. Both need a target to score."""
    output = (
        {"violence": "vow", "doom": "curse"}.get(symbol, symbol) if intent else symbol
    )
    return _update_scope(intent, symbol == "intent"), output, 1.0


def _target_arc(state: tuple[int, str, int], symbol: str) -> Arc:
    """Emit ``attack`` when a target ('you') precedes a ``slight`` or ``curse``, or follows a violent verb."""
    target_scope, verb, object_scope = state
    output, weight = symbol, 1.0
    if target_scope and symbol in ("slight", "curse"):
        output = "attack"
        weight = 2.0 if symbol == "slight" else 4.0
    elif symbol == "target" and object_scope:
        output = "attack"
        weight = 4.0 if verb == "vow" else 2.0
        object_scope = 0
    verb, object_scope = (
        (symbol, OBJECT_SCOPE_WORDS)
        if symbol in ("violence", "vow")
        else (verb, max(object_scope - 1, 0))
    )
    return (
        (
            _update_scope(target_scope, symbol == "target"),
            verb if object_scope else "",
            object_scope,
        ),
        output,
        weight,
    )


def _negation_arc(negated: int, symbol: str) -> Arc:
    """Suppress negated outcomes ('you are not an idiot'). A comma ends the scope, so 'no, you idiot' still scores."""
    output = "denied" if negated and symbol in OUTCOMES else symbol
    return (
        0 if symbol == "pause" else _update_scope(negated, symbol == "negation"),
        output,
        1.0,
    )


def _reported_speech_arc(reported: bool, symbol: str) -> Arc:
    """Suppress outcomes that follow a reported-speech marker ('she said') in the same clause."""
    return (
        reported or symbol == "report",
        "quoted" if reported and symbol in OUTCOMES else symbol,
        1.0,
    )


def build_transition_table() -> TransitionTable:
    """Compile the grammar so ``table[state][role]`` is the next state, output and weight. The start state is 0."""
    cascade = [
        Transducer(False, _insult_arc),
        Transducer(0, _threat_arc),
        Transducer((0, "", 0), _target_arc),
        Transducer(0, _negation_arc),
        Transducer(False, _reported_speech_arc),
    ]
    grammar = reduce(Transducer.then, cascade)
    states = [grammar.start]
    state_ids = {grammar.start: 0}
    table = []
    while len(table) < len(states):
        arcs = [grammar.arc(states[len(table)], role) for role in ROLES]
        for state, _, _ in arcs:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
        table.append(
            [(state_ids[state], output, weight) for state, output, weight in arcs]
        )
    return table


def score_clause(table: TransitionTable, roles: list[int]) -> list[float]:
    """Return the clause's score for each of the ``OUTCOMES``."""
    state, scores = 0, dict.fromkeys(OUTCOMES, 0.0)
    for role in roles:
        state, output, weight = table[state][role]
        if output in scores:
            scores[output] += weight
    return list(scores.values())
