"""Text to SentencePiece ids as a shortest path through a weighted transducer.

A model file is compiled into three transducers, which are composed with each
input:

* the normaliser writes spaces as U+2581 and adds the leading one;
* the lexicon reads characters and emits pieces; it is a trie whose arcs are
  looked up for many positions at once;
* byte fallback reads a character that no piece covers and emits its bytes.

In the tropical semiring a path costs the sum of its arcs and the cheapest
path wins. For a unigram model an arc costs the negative log probability of
its piece. For a BPE model the third factor is a bigram acceptor: an arc is
free when merging the texts of the previous and the next piece gives these two
pieces again, and infinitely dear otherwise. Exactly one path of finite cost
then remains, the one that the merges produce.

No piece crosses a seam between certain characters, so a text's path is the
chain of the paths of its chunks, and each distinct chunk is solved once.
"""

from __future__ import annotations

import functools
import re

import numpy as np

SPACE = "▁"
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)
#: Letters; raised digits count as word characters in patterns but aren't letters.
_LETTERS = r"[^\W\d_¹²³]"
#: Chunks whose ids a task remembers before it starts afresh.
REMEMBERED = 600_000


class _Lookup:
    """Numbers under 64-bit keys, read for whole arrays at a time."""

    def __init__(self, entries: dict[int, int]):
        self.keys = np.array(sorted(entries) or [-1], np.int64)
        self.values = np.array([entries.get(int(k), -1) for k in self.keys], np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == keys, self.values[at], -1)


class PieceTransducer(dict):
    """Encodes and decodes texts with one SentencePiece model.

    As a dictionary it holds the ids, as little-endian int32 bytes, of the
    chunks seen so far.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.bpe = proto.trainer_spec.model_type == _BPE
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models have a piece lattice")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces \
                or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that keep characters and spaces as they are are supported")
        if any(p.type == _USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined symbols are not supported")
        self.prefix = " " if rules.add_dummy_prefix else ""
        self.unknown = proto.trainer_spec.unk_id
        self.bytes = {int(p.piece[3:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.surfaces = [self._surface(p) for p in proto.pieces]
        pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.costs = -np.array([p.score for p in proto.pieces], np.float64)
        if self.bpe:
            pieces = self._compile_merges(pieces)
        self._compile_trie(pieces)
        # Ids of characters that no piece covers lie above those of the pieces.
        self.size = len(proto.pieces)
        self.unknown_cost = self.costs[list(pieces.values())].max(initial=0.0) + 10.0
        self.chunks = self._seams(pieces)

    @staticmethod
    def _surface(piece) -> bytes:
        if piece.type == _BYTE:
            return bytes([int(piece.piece[3:-1], 16)])
        if piece.type == _UNKNOWN:
            return " ⁇ ".encode()
        return b"" if piece.type == _CONTROL else piece.piece.replace(SPACE, " ").encode()

    @staticmethod
    def _seams(pieces: dict[str, int]) -> re.Pattern:
        """Chunks between places that no piece crosses: before a run of
        spaces, around line ends and, if the pieces allow it, between letters
        and other characters."""
        whole = rf" *(?:{_LETTERS}+|(?:(?!{_LETTERS})[^ \n])+)|\n| +"
        coarse = r" *[^ \n]+|\n| +"
        for pattern in (whole, coarse):
            chunk = re.compile(pattern)
            if all(chunk.fullmatch(p.replace(SPACE, " ")) for p in pieces):
                return chunk
        return re.compile(r"(?s).+")

    def _compile_trie(self, pieces: dict[str, int]) -> None:
        arcs: dict[int, int] = {}
        final = [-1]
        for piece, number in pieces.items():
            state = 0
            for char in piece:
                key = state << 21 | ord(char)
                state = arcs.get(key, 0)
                if not state:
                    arcs[key] = state = len(final)
                    final.append(-1)
            final[state] = number
        self.arcs, self.final = _Lookup(arcs), np.array(final, np.int64)
        self.longest = max(map(len, pieces), default=1)

    def _compile_merges(self, pieces: dict[str, int]) -> dict[str, int]:
        """Merge order, last merge of each piece and all merges of two pieces;
        returns the pieces that merging can reach."""
        order = sorted(pieces, key=lambda p: (self.costs[pieces[p]], pieces[p]))
        rank = {p: i for i, p in enumerate(order)}
        self.rank = np.full(len(self.costs), -1, np.int64)
        self.left, self.right = np.full((2, len(self.costs)), -1, np.int64)
        reached, merges = {}, {}
        for piece, number in pieces.items():
            self.rank[number] = rank[piece] if len(piece) > 1 else -1
            parts = list(piece)
            while len(parts) > 2:
                best = min(range(len(parts) - 1), key=lambda k: rank.get(parts[k] + parts[k + 1], len(rank)))
                if parts[best] + parts[best + 1] not in rank:
                    break
                parts[best:best + 2] = [parts[best] + parts[best + 1]]
            if len(parts) <= 2 and all(p in pieces for p in parts):
                reached[piece] = number
                if len(parts) == 2:
                    self.left[number], self.right[number] = pieces[parts[0]], pieces[parts[1]]
            for cut in range(1, len(piece)):
                if piece[:cut] in pieces and piece[cut:] in pieces:
                    merges[pieces[piece[:cut]] << 32 | pieces[piece[cut:]]] = rank[piece]
        self.merges = _Lookup(merges)
        return reached

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the joint text of pieces a and b gives a and b.

        Undoes the merges of both pieces from the last to the first. The pair
        falls if, at some moment, the two parts at the border could have
        merged before the part was made that is being undone.
        """
        apart = np.ones(len(a), bool)
        at = np.flatnonzero((a < self.size) & (b < self.size))
        a, b = a[at], b[at]
        limit = np.full(len(a), np.iinfo(np.int64).max)
        while len(at):
            merge = self.merges(a << 32 | b)
            falls = (merge >= 0) & (merge < limit)
            apart[at[falls]] = False
            going = ~falls & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            at, a, b = at[going], a[going], b[going]
            undo_a = self.rank[a] > self.rank[b]
            # On equal terms the left merge comes first, so a merge across the
            # border beats an equal one on its right but not one on its left.
            limit = np.where(undo_a, self.rank[a], self.rank[b] + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return apart

    def _solve(self, chunks: list[str]) -> None:
        """Find the best paths of new chunks, all side by side, and remember them."""
        chunks = sorted(chunks, key=len, reverse=True)
        text = np.frombuffer("".join(chunks).replace(" ", SPACE).encode("utf-32-le", "surrogatepass"), np.uint32)
        text = text.astype(np.int64)
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        ends = np.cumsum(lengths)
        starts = ends - lengths
        # Arcs of the lattice: piece[l - 1, p] spans l characters from p on.
        piece = np.full((self.longest, len(text)), -1, np.int32)
        at, state, stop = np.arange(len(text)), np.zeros(len(text), np.int64), np.repeat(ends, lengths)
        for length in range(self.longest):
            inside = at + length < stop[at]
            at, state = at[inside], state[inside]
            state = self.arcs(state << 21 | text[at + length])
            at, state = at[state >= 0], state[state >= 0]
            piece[length, at] = self.final[state]
        alone = np.flatnonzero(piece[0] < 0)
        piece[0, alone] = self.size + text[alone]
        # Shortest path: step over the positions of all chunks at once.
        last = np.full(len(text), -1, np.int64)
        cost = np.full(len(text), np.inf)
        size = np.ones(len(text), np.int64)
        for step in range(1, int(lengths.max(initial=0)) + 1):
            active = int(np.searchsorted(-lengths, -step, side="right"))
            here = starts[:active] + step - 1
            for length in range(1, min(step, self.longest) + 1):
                begin = here - length + 1
                number = piece[length - 1, begin].astype(np.int64)
                fits = number >= 0
                if length < step:
                    fits &= cost[begin - 1] < np.inf
                if not fits.any():
                    continue
                spot, begin, number = here[fits], begin[fits], number[fits]
                before = cost[begin - 1] if length < step else 0.0
                if self.bpe:
                    price = np.zeros(len(spot)) + before
                    if length < step:
                        price[~self._stay_apart(last[begin - 1], number)] = np.inf
                else:
                    price = before + np.where(number < self.size, self.costs[np.minimum(number, self.size - 1)],
                                              self.unknown_cost)
                better = price < cost[spot]
                spot = spot[better]
                cost[spot], last[spot], size[spot] = price[better], number[better], length
        # Read the paths backwards, again side by side.
        chosen, where = np.zeros(len(text), bool), ends[lengths > 0] - 1
        first = starts[lengths > 0]
        while len(where):
            chosen[where] = True
            where = where - size[where]
            where, first = where[where >= first], first[where >= first]
        ids = last[chosen]
        counts = np.add.reduceat(chosen, starts) if len(text) else []
        raw, begin = ids.astype(np.int32).tobytes(), 0
        covered = np.add.reduceat(ids >= self.size, np.cumsum(counts) - counts) if len(text) else []
        for chunk, count, foreign in zip(chunks, map(int, counts), covered):
            part = raw[4 * begin:4 * (begin + count)]
            self[chunk] = self._fall_back(part) if foreign else part
            begin += count

    def _fall_back(self, part: bytes) -> bytes:
        """Write characters that no piece covers as their bytes."""
        out: list[int] = []
        for number in np.frombuffer(part, np.int32).tolist():
            if number < self.size:
                out.append(number)
            elif self.bytes:
                out += [self.bytes[b] for b in chr(number - self.size).encode("utf-8", "surrogatepass")]
            else:
                out.append(self.unknown)
        return np.array(out, np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as int32 bytes; null and empty texts have none."""
        if len(self) > REMEMBERED:
            self.clear()
        # The model can't tell a space from the character that stands for it.
        split = [self.chunks.findall((self.prefix + t).replace(SPACE, " ")) if t else [] for t in texts]
        new = set().union(*split).difference(self)
        if new:
            self._solve(list(new))
        return [b"".join(map(self.__getitem__, s)) for s in split]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the leading space that encoding added."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


@functools.lru_cache(maxsize=2)
def transducer(model: bytes) -> PieceTransducer:
    """The compiled model, kept for the life of a Python worker."""
    return PieceTransducer(model)
