"""A weighted finite-state grammar for scoring abusive clauses.

Each of five small transducers reads a clause as a sequence of word classes, optionally rewrites a class
for the next transducer, and adds a weight. Their composition scores a clause in a single pass:

======================================  =====
what an idiot                           1
you are an idiot                        2
you are not an idiot                    0
she said you are an idiot               0.25
I will hurt you                         2
the frost will hurt the crop            0
======================================  =====
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from enum import IntEnum
from functools import cache, reduce
from typing import NamedTuple

Symbol = IntEnum(
    "Symbol",
    "WORD INSULT HARM INTENT PERSON NEGATION REPORT CONTRAST QUOTE ATTACK",
    start=0,
)

# English cue words by class. Tokenization splits on apostrophes, so "t" and "ll" match "isn't" and "I'll".
CUE_WORDS = {
    Symbol.INSULT: (
        "asshole bastard bitch cretin disgusting dumb dumbass idiot idiotic idiots imbecile jerk loser losers "
        "moron morons pathetic scum scumbag stupid worthless"
    ),
    Symbol.HARM: "destroy hurt kill murder punch shoot stab strangle torture",
    Symbol.INTENT: "going gonna ll must shall should wanna want will",
    Symbol.PERSON: "he her him she them they you your yourself yourselves",
    Symbol.NEGATION: "cannot hardly neither never no nobody nor not t",
    Symbol.REPORT: "according alleged called claimed claims quoted reported said says shouted told wrote",
    Symbol.CONTRAST: "although but however yet",
}

# Maximum number of non-cue words a cue's scope can span. Reported speech is exempt from this limit.
SCOPE_WORDS = 3


class Arc(NamedTuple):
    """A transducer transition: the next state, output symbol and weight."""

    state: Hashable
    output: Symbol
    weight: float = 0.0


class Transducer:
    """A deterministic weighted transducer whose weights are summed along a path.

    ``arcs[state][symbol]`` covers every state reachable via ``transition`` from ``start``, which becomes state 0.
    """

    def __init__(
        self, start: Hashable, transition: Callable[[Hashable, Symbol], Arc]
    ) -> None:
        states, state_ids = [start], {start: 0}
        self.arcs: list[list[Arc]] = []
        for state in states:
            outgoing_arcs = [transition(state, symbol) for symbol in Symbol]
            for arc in outgoing_arcs:
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            self.arcs.append(
                [arc._replace(state=state_ids[arc.state]) for arc in outgoing_arcs]
            )

    def compose(self, other: Transducer) -> Transducer:
        """Return the composed transducer that feeds this transducer's output into ``other``."""

        def transition(states: tuple[int, int], symbol: Symbol) -> Arc:
            first_arc = self.arcs[states[0]][symbol]
            second_arc = other.arcs[states[1]][first_arc.output]
            return Arc(
                (first_arc.state, second_arc.state),
                second_arc.output,
                first_arc.weight + second_arc.weight,
            )

        return Transducer((0, 0), transition)


def _advance_scope(
    left: int, symbol: Symbol, cue: Symbol, words: int = SCOPE_WORDS
) -> int:
    """Return a cue's remaining scope after a symbol. Non-cue words decrement it and a contrast clears it."""
    if symbol == cue:
        return words + 1
    return 0 if symbol == Symbol.CONTRAST else max(left - (symbol == Symbol.WORD), 0)


def _insult_transition(after_insult: bool, symbol: Symbol) -> Arc:
    """Rewrite an insult as an attack, with a higher weight if it directly follows another insult."""
    if symbol == Symbol.INSULT:
        return Arc(True, Symbol.ATTACK, 1.25 if after_insult else 1.0)
    return Arc(False, symbol)


def _threat_transition(scopes: tuple[int, int], symbol: Symbol) -> Arc:
    """Rewrite harm to a person as an attack, which scores higher if preceded by an intent cue."""
    intent_scope, harm_scope = scopes
    if symbol == Symbol.PERSON and harm_scope:
        return Arc((0, 0), Symbol.ATTACK, 1.0)
    if symbol == Symbol.HARM and intent_scope:
        # Emit PERSON so that a threat with stated intent counts as targeted, like an insult that names a person.
        return Arc((intent_scope, 2), Symbol.PERSON)
    return Arc(
        (
            _advance_scope(intent_scope, symbol, Symbol.INTENT),
            _advance_scope(harm_scope, symbol, Symbol.HARM, words=1),
        ),
        symbol,
    )


def _negation_transition(left: int, symbol: Symbol) -> Arc:
    """Cancel an attack within the scope of a negation. An immediate second negation clears the scope."""
    if symbol == Symbol.ATTACK and left:
        return Arc(left, Symbol.WORD, -1.0)
    if symbol == Symbol.NEGATION and left > SCOPE_WORDS:
        return Arc(0, symbol)
    return Arc(_advance_scope(left, symbol, Symbol.NEGATION), symbol)


def _reported_speech_transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Discount an attack in quotes or after a reporting verb to a quarter of the base weight, as it is only a mention."""
    is_reported, is_quoted = state
    if symbol == Symbol.ATTACK and (is_reported or is_quoted):
        return Arc(state, Symbol.WORD, -0.75)
    is_reported = symbol == Symbol.REPORT or (is_reported and symbol != Symbol.CONTRAST)
    return Arc((is_reported, is_quoted != (symbol == Symbol.QUOTE)), symbol)


def _target_transition(left: int, symbol: Symbol) -> Arc:
    """Double the base weight of any remaining attack that targets a person."""
    return Arc(
        _advance_scope(left, symbol, Symbol.PERSON),
        symbol,
        float(symbol == Symbol.ATTACK and left > 0),
    )


@cache
def grammar() -> Transducer:
    """Return the composition of all five transducers."""
    cascade = [
        Transducer(False, _insult_transition),
        Transducer((0, 0), _threat_transition),
        Transducer(0, _negation_transition),
        Transducer((False, False), _reported_speech_transition),
        Transducer(0, _target_transition),
    ]
    return reduce(Transducer.compose, cascade)
