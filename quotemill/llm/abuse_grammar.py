"""A weighted finite-state grammar for detecting abusive clauses.

The input clause is a sequence of word classes. The insult and threat transducers select one word as
the head; the target, negation and reported-speech transducers then inspect its context. Arcs are
labeled with cue names instead of weights, so weights can be fitted without recompiling the grammar.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

OTHER, BREAK, QUOTE, TARGET, INTENT, NEGATION, REPORT = range(7)
# SLIGHT words also have benign uses. SUSPECT (weak evidence of abuse) and STEM (an insult prefix)
# are learned from labeled data.
HEAD_CLASSES = INSULT, SLIGHT, SUSPECT, STEM, VIOLENCE = range(7, 12)
HEAD = 12

# Each cue's contribution to the log-odds that a clause is abusive, before training.
PRIOR_WEIGHTS = {
    "insult": 0.5,
    "slight": -2.5,
    "suspect": -1.0,
    "stem": -1.0,
    "violence": -5.0,
    "threat": -2.0,
    "target": 3.0,
    "negated": -5.0,
    "reported": -5.0,
}
# Maximum distance in words between the head and a target, intent or negation word.
_CONTEXT_WINDOW = 4
_DONE = "done"

Arc = tuple[Hashable, int, tuple[str, ...]]


class Transducer(NamedTuple):
    """``arcs(state, symbol)`` yields the next state, the output symbol and the cues of each arc."""

    start: Hashable
    arcs: Callable[[Hashable, int], Iterable[Arc]]
    is_final: Callable[[Hashable], bool] = lambda state: True


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return the transducer that feeds the output of ``first`` to ``second``."""

    def composed_arcs(state: tuple, symbol: int) -> Iterator[Arc]:
        for first_state, intermediate, first_cues in first.arcs(state[0], symbol):
            for second_state, output, second_cues in second.arcs(
                state[1], intermediate
            ):
                yield (first_state, second_state), output, first_cues + second_cues

    def is_final(state: tuple) -> bool:
        return first.is_final(state[0]) and second.is_final(state[1])

    return Transducer((first.start, second.start), composed_arcs, is_final)


class Grammar:
    """The five transducers, composed and compiled into a transition table of reachable states."""

    def __init__(self):
        fst = reduce(
            compose,
            [
                Transducer(False, _insult_arcs),
                Transducer(0, _threat_arcs, lambda state: state == _DONE),
                Transducer((False, 0), _target_arcs),
                Transducer(0, _negation_arcs),
                Transducer((False, False), _reported_speech_arcs),
            ],
        )
        states = [fst.start]
        state_ids = {fst.start: 0}
        self._arcs = []
        for state in states:
            row = [list(fst.arcs(state, symbol)) for symbol in range(HEAD)]
            for next_state in (arc[0] for arcs in row for arc in arcs):
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            self._arcs.append(
                [[(state_ids[dest], cues) for dest, _, cues in arcs] for arcs in row]
            )
        self._final = [fst.is_final(state) for state in states]

    def best_reading(
        self, clause: Iterable[int], weights: Mapping[str, float]
    ) -> tuple[float, tuple[str, ...]] | None:
        """Return the score and cues of the highest-scoring path, or None if no path is accepted."""
        paths = {0: (0.0, ())}
        for symbol in clause:
            next_paths = {}
            for state, (score, cues) in paths.items():
                for next_state, arc_cues in self._arcs[state][symbol]:
                    path = (
                        score + sum(weights[cue] for cue in arc_cues),
                        cues + arc_cues,
                    )
                    next_paths[next_state] = max(next_paths.get(next_state, path), path)
            paths = next_paths
        return max(
            (path for state, path in paths.items() if self._final[state]), default=None
        )


def _insult_arcs(chosen: bool, symbol: int) -> Iterator[Arc]:
    yield chosen, symbol, ()
    cue = {INSULT: "insult", SLIGHT: "slight", SUSPECT: "suspect", STEM: "stem"}.get(
        symbol
    )
    if cue and not chosen:
        yield True, HEAD, (cue,)


def _threat_arcs(intended: int | str, symbol: int) -> Iterator[Arc]:
    """Tag violence after an intent word as a threat, and require exactly one head per path."""
    if intended == _DONE:
        if symbol != HEAD:
            yield _DONE, symbol, ()
    elif symbol == HEAD:
        yield _DONE, HEAD, ()
    else:
        yield _update_countdown(intended, symbol == INTENT), symbol, ()
        if symbol == VIOLENCE:
            yield _DONE, HEAD, ("threat" if intended else "violence",)


def _target_arcs(state: tuple[bool, int], symbol: int) -> Iterator[Arc]:
    """Emit the ``target`` cue when a person is addressed shortly before or after the head."""
    past_head, near = state
    if near and symbol == (TARGET if past_head else HEAD):
        yield (True, 0), symbol, ("target",)
    else:
        reset = not past_head and symbol in (TARGET, HEAD)
        yield (past_head or symbol == HEAD, _update_countdown(near, reset)), symbol, ()


def _negation_arcs(near: int, symbol: int) -> Iterator[Arc]:
    cues = ("negated",) if near and symbol == HEAD else ()
    yield _update_countdown(near, symbol == NEGATION), symbol, cues


def _reported_speech_arcs(state: tuple[bool, bool], symbol: int) -> Iterator[Arc]:
    """Emit the ``reported`` cue when the head follows a reporting verb or is inside quotes."""
    reported, quoted = state
    cues = ("reported",) if (reported or quoted) and symbol == HEAD else ()
    yield (reported or symbol == REPORT, quoted != (symbol == QUOTE)), symbol, cues


def _update_countdown(remaining: int, reset: bool) -> int:
    return _CONTEXT_WINDOW if reset else max(remaining - 1, 0)
