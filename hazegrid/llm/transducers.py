"""The clause grammar for toxicity scoring: five small weighted transducers and their composition."""

from collections.abc import Callable, Hashable, Iterable
from enum import IntEnum
from functools import reduce
from typing import NamedTuple


class Symbol(IntEnum):
    """The role of a token in a clause."""

    OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, QUOTE, PAUSE = range(8)


ATTACKS = (Symbol.INSULT, Symbol.THREAT)


class Arc(NamedTuple):
    """A state transition: the next state, the output symbol and a weight multiplier."""

    state: Hashable
    output: Symbol
    weight: float = 1.0


class Transducer:
    """A deterministic weighted transducer, with a transition table for all states reachable from ``start``."""

    def __init__(self, start: Hashable, transition: Callable[[Hashable, Symbol], Arc]):
        states = [start]
        self.arcs: list[list[Arc]] = []
        while len(self.arcs) < len(states):
            outgoing_arcs = [
                transition(states[len(self.arcs)], symbol) for symbol in Symbol
            ]
            states += dict.fromkeys(
                arc.state for arc in outgoing_arcs if arc.state not in states
            )
            self.arcs.append(
                [arc._replace(state=states.index(arc.state)) for arc in outgoing_arcs]
            )

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which consumes this transducer's output. Their weights are multiplied."""

        def transition(states: tuple[int, int], symbol: Symbol) -> Arc:
            first_arc = self.arcs[states[0]][symbol]
            second_arc = other.arcs[states[1]][first_arc.output]
            return Arc(
                (first_arc.state, second_arc.state),
                second_arc.output,
                first_arc.weight * second_arc.weight,
            )

        return Transducer((0, 0), transition)

    def weigh(self, clause: Iterable[tuple[Symbol, float]]) -> float:
        """Return the total weight of the attack symbols emitted for a clause of (symbol, word weight) pairs."""
        state, total = 0, 0.0
        for symbol, word_weight in clause:
            state, output, arc_weight = self.arcs[state][symbol]
            if output in ATTACKS:
                total += word_weight * arc_weight
        return total


def build_insult_transducer(repeat_weight: float = 1.5) -> Transducer:
    """Upweight an insult that directly follows another, ignoring pauses between them."""

    def transition(after_insult: bool, symbol: Symbol) -> Arc:
        if symbol == Symbol.INSULT:
            return Arc(True, symbol, repeat_weight if after_insult else 1.0)
        return Arc(after_insult and symbol == Symbol.PAUSE, symbol)

    return Transducer(False, transition)


def build_threat_transducer(window_size: int = 2, weight: float = 4.0) -> Transducer:
    """Emit a threat only when a target follows a violent verb within ``window_size`` words and before any pause."""

    def transition(remaining: int, symbol: Symbol) -> Arc:
        if symbol == Symbol.THREAT:
            return Arc(window_size, Symbol.OTHER)
        if symbol == Symbol.TARGET and remaining:
            return Arc(0, Symbol.THREAT, weight)
        return Arc(0 if symbol == Symbol.PAUSE else max(remaining - 1, 0), symbol)

    return Transducer(0, transition)


def build_target_transducer(window_size: int = 4, weight: float = 3.0) -> Transducer:
    """Upweight an insult that closely follows a word referring to a person."""
    return _build_cue_transducer(
        Symbol.TARGET, window_size, (Symbol.INSULT,), weight, outlasts_pause=True
    )


def build_negation_transducer(window_size: int = 4, weight: float = 0.05) -> Transducer:
    """Downweight an attack that closely follows a negation, unless a pause separates them."""
    return _build_cue_transducer(
        Symbol.NEGATION, window_size, ATTACKS, weight, outlasts_pause=False
    )


def build_reported_speech_transducer(weight: float = 0.1) -> Transducer:
    """Downweight an attack inside quotation marks, or anywhere in the clause after a reporting verb."""

    def transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
        reported = state[0] or symbol == Symbol.REPORT
        quoted = state[1] != (symbol == Symbol.QUOTE)
        return Arc(
            (reported, quoted),
            symbol,
            weight if symbol in ATTACKS and (reported or quoted) else 1.0,
        )

    return Transducer((False, False), transition)


def clause_grammar() -> Transducer:
    """Compose all five transducers into a single transition table that needs one lookup per token."""
    return reduce(
        Transducer.then,
        [
            build_insult_transducer(),
            build_threat_transducer(),
            build_target_transducer(),
            build_negation_transducer(),
            build_reported_speech_transducer(),
        ],
    )


def _build_cue_transducer(
    cue: Symbol,
    window_size: int,
    affected: tuple[Symbol, ...],
    weight: float,
    *,
    outlasts_pause: bool
) -> Transducer:
    def transition(remaining: int, symbol: Symbol) -> Arc:
        if symbol == Symbol.PAUSE:
            return Arc(remaining if outlasts_pause else 0, symbol)
        return Arc(
            window_size if symbol == cue else max(remaining - 1, 0),
            symbol,
            weight if remaining and symbol in affected else 1.0,
        )

    return Transducer(0, transition)
