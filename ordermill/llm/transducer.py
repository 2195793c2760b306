"""A minimal acyclic finite-state transducer (FST) that maps terms to their ordinals in byte order.

It is built in one pass over the sorted terms (Daciuk, Mihov, Watson and Watson, "Incremental construction of minimal
acyclic finite-state automata", 2000). Each arc outputs the number of terms that it skips, so the outputs along a
term's path sum to its ordinal, and terms share suffixes as well as prefixes.
"""

from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from io import BytesIO
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from ordermill.llm.arrays import text_bytes

UNKNOWN = -1
# One vectorised step costs as much as this many scalar steps.
SMALL_BATCH_THRESHOLD = 16


@dataclass(frozen=True)
class Transducer:
    """An FST stored as flat arrays.

    `arcs` holds `256 * state + byte` in ascending order, aligned with `targets` and `outputs`. The last state is the
    start state.
    """

    arcs: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    is_final: np.ndarray

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> "Transducer":
        """Build a transducer from distinct terms sorted in ascending order."""
        # A state is encoded as its final flag, followed by the byte and the target of each arc.
        register: dict[tuple[int, ...], int] = {}
        path, previous = [[0]], b""

        def minimize_suffix(depth: int) -> None:
            """Merge the states deeper than `depth` with equivalent registered states. No later term can modify them."""
            while len(path) > depth + 1:
                state = register.setdefault(tuple(path.pop()), len(register))
                path[-1] += previous[len(path) - 1], state

        for ordinal, term in enumerate(terms):
            if ordinal and term <= previous:
                raise ValueError("terms must be different and in ascending order")
            prefix_len = len(commonprefix((previous, term)))
            minimize_suffix(prefix_len)
            path += ([0] for _ in range(len(term) - prefix_len))
            path[-1][0], previous = 1, term
        minimize_suffix(0)
        return cls._numbered([*register, tuple(path[0])])

    @classmethod
    def _numbered(cls, states: list[tuple[int, ...]]) -> "Transducer":
        """Compute the arc outputs and build the transducer. Every state must be listed after its targets."""
        arcs = []
        targets = []
        outputs = []
        term_counts = []
        for state_id, state in enumerate(states):
            term_count = state[0]
            for byte, target in zip(state[1::2], state[2::2]):
                arcs.append(256 * state_id + byte)
                targets.append(target)
                outputs.append(term_count)
                term_count += term_counts[target]
            term_counts.append(term_count)
        downcast = (
            np.array(values, np.min_scalar_type(max(values, default=0)))
            for values in (arcs, targets, outputs)
        )
        return cls(*downcast, np.array([state[0] for state in states], bool))

    @classmethod
    def from_bytes(cls, content: bytes) -> "Transducer":
        return cls(**np.load(BytesIO(content)))

    def to_bytes(self) -> bytes:
        buffer = BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def ordinals(self, terms: pa.Array) -> np.ndarray:
        """Return the ordinal of each term, or `UNKNOWN`. Each vectorised step advances all active terms by one byte."""
        data, offsets = text_bytes(terms)
        result, active, positions = (
            np.full(len(terms), UNKNOWN),
            np.arange(len(terms)),
            offsets[:-1],
        )
        states, totals = np.full(len(terms), len(self.is_final) - 1), np.zeros(
            len(terms), np.int64
        )
        while len(active) > SMALL_BATCH_THRESHOLD and len(self.arcs) and len(data):
            at_end = positions == offsets[active + 1]
            accepted = at_end & self.is_final[states]
            result[active[accepted]] = totals[accepted]
            arc_keys = (256 * states + data.take(positions, mode="clip")).astype(
                self.arcs.dtype
            )
            arc_idx = np.searchsorted(self.arcs, arc_keys)
            matched = np.flatnonzero(
                ~at_end & (self.arcs.take(arc_idx, mode="clip") == arc_keys)
            )
            active, positions, arc_idx = (
                active[matched],
                positions[matched] + 1,
                arc_idx[matched],
            )
            states, totals = (
                self.targets[arc_idx].astype(np.int64),
                totals[matched] + self.outputs[arc_idx],
            )
        for i, position, state, total in zip(
            *(values.tolist() for values in (active, positions, states, totals))
        ):
            result[i] = self._walk_on(
                state, total, data[position : offsets[i + 1]].tobytes()
            )
        return result

    def _walk_on(self, state: int, total: int, suffix: bytes) -> int:
        arcs = self.arcs.data
        targets = self.targets.data
        outputs = self.outputs.data
        for byte in suffix:
            arc_idx = bisect_left(arcs, 256 * state + byte)
            if arc_idx == len(arcs) or arcs[arc_idx] != 256 * state + byte:
                return UNKNOWN
            state = targets[arc_idx]
            total = total + outputs[arc_idx]
        return total if self.is_final[state] else UNKNOWN
