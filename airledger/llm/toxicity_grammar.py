"""A grammar for abusive language, implemented as a cascade of weighted finite-state transducers over token roles.

A transducer maps a state and an input role to the next state, an output role and a weight. Each starts a clause
in state 0. Composition feeds one transducer's output to the next and multiplies their weights, so the weight of
a match depends on clause context: who is addressed, and whether the match is negated or is reported speech.
"""

from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum


class TokenRole(IntEnum):
    """The role of a token in a clause. ``AIMED_INSULT`` and ``MATCH`` are only emitted by transducers."""

    OTHER = 0
    INSULT = 1
    THREAT = 2
    TARGET = 3
    NEGATION = 4
    REPORT = 5
    QUOTE = 6
    PAUSE = 7
    STOP = 8
    AIMED_INSULT = 9
    MATCH = 10


Arc = tuple[Hashable, TokenRole, float]
Transducer = Callable[[Hashable, TokenRole], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` to ``second`` and multiplies their weights."""

    def composed(state: Hashable, role: TokenRole) -> Arc:
        first_state, second_state = state or (0, 0)
        first_state, role, first_weight = first(first_state, role)
        second_state, role, second_weight = second(second_state, role)
        return (
            (first_state, second_state) if first_state or second_state else 0,
            role,
            first_weight * second_weight,
        )

    return composed


class TransitionTable:
    """A compiled transducer, with its reachable states indexed and all their arcs precomputed."""

    def __init__(self, transducer: Transducer):
        states, state_ids = [0], {0: 0}
        self.arcs: list[list[tuple[int, bool, float]]] = []
        for state in states:
            self.arcs.append([])
            for role in TokenRole:
                next_state, output_role, weight = transducer(state, role)
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
                self.arcs[-1].append(
                    (state_ids[next_state], output_role == TokenRole.MATCH, weight)
                )

    def matches(self, roles: Sequence[int]) -> Iterator[tuple[int, float]]:
        """For each match in a clause, yield the position of its insult or threat verb, and its weight."""
        state = verb_position = 0
        for position, role in enumerate(roles):
            state, matched, weight = self.arcs[state][role]
            if role == TokenRole.THREAT:
                verb_position = position
            if matched:
                yield position if role == TokenRole.INSULT else verb_position, weight


def _remaining_cue_scope(scope: int, role: TokenRole) -> int:
    """Return the number of tokens left in a cue's scope after this one. A comma ends the scope."""
    return 0 if role == TokenRole.PAUSE else max(scope - 1, 0)


@dataclass(frozen=True)
class Grammar:
    """Five transducers, configured by each pattern's weight multiplier and the cue scope in tokens (``reach``)."""

    reported: float = 0.2
    negated: float = 0.15
    aimed: float = 2.0
    piled_up: float = 1.25
    threatened: float = 2.5
    reach: int = 4

    def reported_speech(self, state: int, role: TokenRole) -> Arc:
        """Downweight tokens inside quotation marks, or between a reporting verb and the end of the clause."""
        if role == TokenRole.QUOTE:
            state = 0 if state == TokenRole.QUOTE else TokenRole.QUOTE
        elif role == TokenRole.REPORT:
            state = state or TokenRole.REPORT
        return state, role, self.reported if state else 1.0

    def negation(self, scope: int, role: TokenRole) -> Arc:
        """Downweight tokens in a negation's scope. An insult, threat or target within the scope extends it."""
        if role == TokenRole.NEGATION:
            return self.reach, role, 1.0
        extends_scope = scope and role in (
            TokenRole.INSULT,
            TokenRole.THREAT,
            TokenRole.TARGET,
        )
        return (
            self.reach if extends_scope else _remaining_cue_scope(scope, role),
            role,
            self.negated if scope else 1.0,
        )

    def target(self, scope: int, role: TokenRole) -> Arc:
        """Tag insults within the scope of a target word, such as "you", as ``AIMED_INSULT``."""
        output_role = (
            TokenRole.AIMED_INSULT if scope and role == TokenRole.INSULT else role
        )
        return (
            (
                self.reach
                if role == TokenRole.TARGET
                else _remaining_cue_scope(scope, role)
            ),
            output_role,
            1.0,
        )

    def insult(self, after_insult: int, role: TokenRole) -> Arc:
        """Match insults, upweighting those that are targeted or consecutive."""
        if role not in (TokenRole.INSULT, TokenRole.AIMED_INSULT):
            return 0, role, 1.0
        weight = self.aimed if role == TokenRole.AIMED_INSULT else 1.0
        return 1, TokenRole.MATCH, weight * (self.piled_up if after_insult else 1.0)

    def threat(self, scope: int, role: TokenRole) -> Arc:
        """Match a threat verb only when a target word follows within two tokens."""
        if scope and role == TokenRole.TARGET:
            return 0, TokenRole.MATCH, self.threatened
        return (
            2 if role == TokenRole.THREAT else _remaining_cue_scope(scope, role),
            role,
            1.0,
        )

    def compiled(self) -> TransitionTable:
        """Compile the five transducers into a single-pass state machine."""
        context = compose(compose(self.reported_speech, self.negation), self.target)
        return TransitionTable(compose(context, compose(self.insult, self.threat)))
