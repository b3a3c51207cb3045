"""State machines for byte-level BPE: a byte-to-token transducer and an incremental UTF-8 decoder."""

from collections.abc import Mapping
from itertools import pairwise
from math import inf

MAX_ARCS = 400_000


class MergeTransducer:
    """Encodes a piece of text in a single left-to-right pass, with the same result as rank-ordered BPE merging.

    A token sequence is the encoding of its bytes if and only if the same holds for every adjacent token pair.
    A nondeterministic transducer can therefore guess token boundaries and validate each token against the previous
    one. This class is its determinized form. A state represents the bytes on which the remaining candidate
    tokenizations disagree, and an arc emits their common prefix. The lookahead is bounded by the vocabulary,
    regardless of the input.

    States and arcs are built lazily. The cache is cleared between pieces once it exceeds ``max_arcs`` arcs.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = MAX_ARCS):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks, self._max_arcs = ranks, max_arcs
        self._unfinished = {
            token[:stop] for token in ranks for stop in range(len(token))
        }
        self._forget()

    def _forget(self) -> None:
        # A state holds its pending bytes and, for each of them, the length of the token that would end there.
        self._states: list[tuple[bytes, tuple[int, ...]]] = [(b"", ())]
        self._numbers = {b"": 0}
        self._arcs: dict[int, tuple[int, bytes]] = {}
        self._endings: dict[int, bytes] = {}
        self._neighbours: dict[tuple[bytes, bytes], bool] = {}

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any cached state."""
        return max(map(len, self._numbers))

    def encode(self, piece: bytes) -> bytes:
        """Encode a piece as token ids, packed as little-endian unsigned 32-bit integers."""
        if piece in self._ranks:
            return self._ranks[piece].to_bytes(4, "little")
        if len(self._arcs) > self._max_arcs:
            self._forget()
        arcs, state, emitted = self._arcs, 0, []
        for byte in piece:
            state, ids = arcs.get(state << 8 | byte) or self._add_arc(state, byte)
            emitted.append(ids)
        if state not in self._endings:
            pending, lengths = self._states[state]
            self._endings[state] = self._ids(pending, lengths, len(pending))
        return b"".join(emitted) + self._endings[state]

    def _add_arc(self, state: int, byte: int) -> tuple[int, bytes]:
        pending, lengths = self._states[state]
        pending += bytes((byte,))
        lengths += (self._last_length(pending, lengths),)
        # A candidate is viable while its partial token can be extended. Backtrack to the last boundary they all share.
        candidates = {
            start
            for start in range(len(pending) + 1)
            if pending[start:] in self._unfinished
        }
        while len(candidates) > 1:
            rightmost = max(candidates)
            candidates.remove(rightmost)
            candidates.add(rightmost - lengths[rightmost - 1])
        prefix_len = candidates.pop()
        next_state = self._numbers.setdefault(pending[prefix_len:], len(self._states))
        if next_state == len(self._states):
            self._states.append((pending[prefix_len:], lengths[prefix_len:]))
        self._arcs[state << 8 | byte] = arc = (
            next_state,
            self._ids(pending, lengths, prefix_len),
        )
        return arc

    def _last_length(self, pending: bytes, lengths: tuple[int, ...]) -> int:
        """Return the last token's length if the piece ended here. Exactly one candidate can follow its predecessor."""
        for start in range(len(pending) - 1):
            token = pending[start:]
            if token in self._ranks:
                prev_token = (
                    pending[start - lengths[start - 1] : start] if start else b""
                )
                if (prev_token, token) not in self._neighbours:
                    self._neighbours[prev_token, token] = (
                        self._merged(prev_token + token)[-1] == token
                    )
                if self._neighbours[prev_token, token]:
                    return len(token)
        return 1

    def _merged(self, data: bytes) -> list[bytes]:
        """Apply BPE merges to the bytes of a token pair, lowest rank first and leftmost on ties."""
        parts = [data[i : i + 1] for i in range(len(data))]
        get_rank = self._ranks.get
        while pair_ranks := [
            get_rank(left + right, inf) for left, right in pairwise(parts)
        ]:
            i = pair_ranks.index(min(pair_ranks))
            if pair_ranks[i] == inf:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _ids(self, pending: bytes, lengths: tuple[int, ...], stop: int) -> bytes:
        ids = b""
        while stop:
            start = stop - lengths[stop - 1]
            ids = self._ranks[pending[start:stop]].to_bytes(4, "little") + ids
            stop = start
        return ids


# A UTF-8 state is the number of continuation bytes still expected, and the valid range of the next byte.
_UTF8_COMPLETE_STATE = (0, 0x80, 0xBF)
_UTF8_STATE_BY_LEAD_BYTE = {
    **dict.fromkeys(range(0xC2, 0xE0), (1, 0x80, 0xBF)),
    **dict.fromkeys(range(0xE0, 0xF0), (2, 0x80, 0xBF)),
    **dict.fromkeys(range(0xF0, 0xF5), (3, 0x80, 0xBF)),
    # Narrower ranges rule out overlong encodings, surrogates and code points above U+10FFFF.
    0xE0: (2, 0xA0, 0xBF),
    0xED: (2, 0x80, 0x9F),
    0xF0: (3, 0x90, 0xBF),
    0xF4: (3, 0x80, 0x8F),
}


class IncrementalUtf8Decoder:
    """Decodes UTF-8 incrementally, buffering an incomplete character until a later token completes it.

    Invalid byte sequences decode to U+FFFD, regardless of how the input is chunked.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode the next bytes, buffering any incomplete trailing character."""
        data = self._held + data
        state, n_pending = _UTF8_COMPLETE_STATE, 0
        # UTF-8 is self-synchronizing, so the last three bytes determine the state.
        for byte in data[-3:]:
            n_remaining, low, high = state
            if n_remaining and low <= byte <= high:
                state = (n_remaining - 1, 0x80, 0xBF)
                n_pending = n_pending + 1
            else:
                state = _UTF8_STATE_BY_LEAD_BYTE.get(byte, _UTF8_COMPLETE_STATE)
                n_pending = 1
        n_consumed = (
            len(data) if state == _UTF8_COMPLETE_STATE else len(data) - n_pending
        )
        self._held = data[n_consumed:]
        return data[:n_consumed].decode(errors="replace")

    def finish(self) -> str:
        """Flush any incomplete character as U+FFFD and reset the decoder for reuse."""
        pending, self._held = self._held, b""
        return "�" if pending else ""
