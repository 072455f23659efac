"""Token ids of texts under a merge-type SentencePiece model, and back.

The library merges the best-scored pair of neighbours again and again.  Here a
text is instead split from left to right: at each place the longest piece of
the vocabulary is tried first, then shorter ones.  A piece may follow another
only if merging the characters of both gives just these two again.  The split
whose neighbours all pass is the one that merging the whole text gives, so a
place from which none succeeds is marked, never tried again, and the piece
before it is shortened.

Texts fall into stretches that no piece can join, mostly words.  Stretches not
seen before are split together, each taking its next step in the same array
operations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from string import punctuation

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
LETTER = "[A-Za-zÀ-ÖØ-öø-ɏ]"  # Latin letters
#: Score of pairs that are not in the vocabulary.
NEVER = float("-inf")

#: Pairs of neighbours (a power of 2) and stretches that a Python worker
#: remembers, the longest such stretch, and characters of text encoded at once.
PAIRS = 1 << 20
STRETCHES = 400_000
STRETCH_CHARS = 64
TEXT_CHARS = 1_000_000
#: Flags that tell whether two characters are neighbours in any piece.
SLOTS = 1 << 20


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _slots(codes: np.ndarray) -> np.ndarray:
    """The flag for each character and the next one."""
    pairs = (codes[:-1].astype(np.uint64) << np.uint64(21)) + codes[1:]
    return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) & (SLOTS - 1)


class MergeEncoder:
    """Encodes like ``processor``, whose model must be of merge type with byte pieces.

    Pieces that a model lists as unused or user-defined have no special part.
    A piece's number is its id; a character outside the vocabulary has its
    code point behind all ids.
    """

    def __init__(self, processor: SentencePieceProcessor):
        self.processor = processor
        self.size = len(processor)
        known = range(self.size)
        ids = {processor.id_to_piece(i): i for i in known if not (
            processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))}
        self.names = {i: piece for piece, i in ids.items()}
        self.scores = {piece: processor.get_score(i) for piece, i in ids.items()}
        self.byte_ids = {int(processor.id_to_piece(i)[3:-1], 16): i for i in known if processor.is_byte(i)}
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte pieces")
        self.single = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        self.lengths = np.ones(len(self.single) + self.size, np.uint16)
        self.shorter = np.zeros(self.size, np.int32)
        self.matcher = ahocorasick.Automaton()
        for piece, i in sorted(ids.items(), key=lambda item: len(item[0])):
            if len(piece) == 1:
                self.single[ord(piece)] = i
                continue
            self.matcher.add_word(piece[::-1], i)
            self.lengths[i] = len(piece)
            self.shorter[i] = next((ids[piece[:n]] for n in range(len(piece) - 1, 1, -1) if piece[:n] in ids), self.single[ord(piece[0])])
        self.matcher.make_automaton()
        inside = "".join(ids)
        ends = np.cumsum([len(piece) for piece in ids])[:-1]
        self.inside = np.zeros(SLOTS, bool)  # neighbours inside a piece
        self.inside[np.delete(_slots(_code_points(inside)), ends - 1)] = True
        self.apart = next(c for c in map(chr, range(0x110000)) if c not in inside)
        self.stretch = self._stretches()
        self.histories: dict[int, tuple | None] = {}
        self.pairs, self.fits = np.full(PAIRS, -1, np.int64), np.zeros(PAIRS, bool)
        self.found: dict[str, bytes] = {}

    def _stretches(self) -> re.Pattern:
        """Stretches of text between which no piece of the vocabulary can lie."""
        pieces = self.names.values()
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            return re.compile(r"(?s).+")
        alone = "".join(c for c in "\n\r\t" if not any(c in piece for piece in pieces if len(piece) > 1))
        single = f"[{alone}]|" if alone else ""
        marks = f"[{re.escape(punctuation)}]"
        if any(re.search(LETTER + marks, piece) for piece in pieces):
            return re.compile(f"{single}{SPACE}*[^{SPACE}{alone}]*")
        # Letters before a mark end a stretch.
        return re.compile(f"{single}{SPACE}*(?:{LETTER}++(?!{marks})|(?!{LETTER})[^{SPACE}{alone}])*+{LETTER}*")

    def _history(self, number: int) -> tuple[list[tuple[float, str]], list[tuple[float, str]]] | None:
        """How the first and the last part of a piece grow while its characters are merged.

        The best pair of neighbours is merged, the first of equals, until none is
        in the vocabulary.  Each state holds the score of the merge that follows
        it and the part.  None if merging does not lead to the piece.
        """
        if number in self.histories:
            return self.histories[number]
        parts, first, last = list(self.names.get(number) or chr(number - self.size)), [], []
        while True:
            score, at = NEVER, 0
            for i in range(len(parts) - 1):
                one = self.scores.get(parts[i] + parts[i + 1], NEVER)
                if one > score:
                    score, at = one, i
            first.append((score, parts[0]))
            last.append((score, parts[-1]))
            if score == NEVER:
                break
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
        self.histories[number] = (first, last) if len(parts) == 1 else None
        return self.histories[number]

    def _follows(self, before: int, piece: int) -> bool:
        """Whether ``piece`` can come right after ``before``, or begin a text if that is negative.

        The merges of both are done again in the order of their scores, to see
        whether one across the border between them would come first.
        """
        after = self._history(piece)
        if before < 0 or not after:
            return bool(after)
        lefts, rights = iter(self._history(before)[1]), iter(after[0])
        (left, a), (right, b) = next(lefts), next(rights)
        while True:
            across = self.scores.get(a + b, NEVER)
            if across > left and across >= right:
                return False
            if left >= right:
                if left == NEVER:
                    return True
                left, a = next(lefts)
            else:
                right, b = next(rights)

    def follow(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """:meth:`_follows` for many pairs, most of which have been met before."""
        pairs = (before.astype(np.int64) << 32) + pieces
        slots = (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) & (len(self.pairs) - 1)
        fits, new = self.fits[slots], np.flatnonzero(self.pairs[slots] != pairs)
        if len(new):
            distinct, first, of = np.unique(pairs[new], return_index=True, return_inverse=True)
            found = np.array([self._follows(*pair) for pair in zip(before[new][first].tolist(), pieces[new][first].tolist())])
            fits[new] = found[of]
            slots = slots[new][first]
            self.pairs[slots], self.fits[slots] = distinct, found
        return fits

    def split(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all pieces of the stretches, and where each stretch ends among them."""
        text = self.apart + self.apart.join(stretches) + self.apart
        # The search runs backwards, so that of all pieces that begin at a character the longest comes first.
        matches = np.fromiter(chain.from_iterable(self.matcher.iter(text[::-1])), np.int64).reshape(-1, 2)
        begins = len(text) - 1 - matches[:, 0]
        first = np.flatnonzero(np.diff(begins, prepend=-1))
        codes = _code_points(text)
        longest = self.single[codes]
        longest[begins[first]] = matches[first, 1]

        # Characters that are neighbours in no piece are split from each other
        # for certain, so what lies between is split on its own.
        outside = np.cumsum([0, *(len(stretch) + 1 for stretch in stretches)])
        border = np.append(np.append(True, ~self.inside[_slots(codes)]), True)
        border[outside] = border[outside + 1] = True
        borders = np.flatnonzero(border)
        own = np.ones(len(text) + 1, bool)
        own[outside] = False
        own = own[borders[:-1]]
        start, stop = borders[:-1][own], borders[1:][own]

        ended = np.zeros(len(text) + 1, np.int32)  # the piece that ends before each character
        chosen = np.zeros(len(text) + 1, bool)  # whether it is part of the split as it stands
        failed = np.zeros(len(text) + 1, bool)
        at, piece = start, longest[start]
        while len(at):
            end = at + self.lengths[piece]
            fits = ~failed[end]
            before = np.where(at == start, -1, ended[at])
            fits[fits] = self.follow(before[fits], piece[fits])
            on = end[fits]
            ended[on], chosen[on] = piece[fits], True
            back = ~fits & (self.lengths[piece] == 1)  # no piece leads on from here: shorten the one before
            shorten = ~fits & ~back
            piece[shorten] = self.shorter[piece[shorten]]
            here = at[back]
            failed[here], chosen[here] = True, False
            piece[back] = ended[here]
            at = np.where(fits, end, at)
            at[back] -= self.lengths[piece[back]]
            going = at < stop
            at, start, stop, piece, fits = at[going], start[going], stop[going], piece[going], fits[going]
            piece[fits] = longest[at[fits]]
        return ended[chosen], np.cumsum(chosen)[outside[1:]]

    def _ids(self, stretches: list[str]) -> list[bytes]:
        numbers, ends = self.split(stretches)
        data, ends = numbers.tobytes(), (4 * ends).tolist()
        ids = [data[a: b] for a, b in zip([0, *ends], ends)]
        unknown = np.searchsorted(ends, 4 * np.flatnonzero(numbers >= self.size), side="right")
        for i in np.unique(unknown).tolist():  # characters outside the vocabulary become their bytes
            ids[i] = np.array([one for n in np.frombuffer(ids[i], "<i4").tolist() for one in (
                [n] if n < self.size else map(self.byte_ids.__getitem__, chr(n - self.size).encode()))], "<i4").tobytes()
        return ids

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text."""
        start = chars = 0
        for i, text in enumerate(texts, 1):
            chars += len(text)
            if chars >= TEXT_CHARS or i == len(texts):
                yield from self._encoded([self.stretch.findall(self.processor.normalize(text)) for text in texts[start: i]])
                start, chars = i, 0

    def _encoded(self, texts: list[list[str]]) -> list[bytes]:
        found = self.found
        new = list(set().union(*texts).difference(found))
        if new:
            found.update(zip(new, self._ids(new)))
        ids = [b"".join(map(found.__getitem__, text)) for text in texts]
        if len(found) > STRETCHES:
            found.clear()
        for stretch in new:
            if len(stretch) > STRETCH_CHARS:
                found.pop(stretch, None)
        return ids


@lru_cache(maxsize=2)  # what has been found stays for the worker's next tasks
def _encoder(model: bytes) -> MergeEncoder:
    return MergeEncoder(SentencePieceProcessor(model_proto=model))


def _model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def token_ids(text: Column, model_path: str) -> Column:
    """Ids of ``text`` (array of int) and the model's end id; a null text counts as empty.

    ``model_path`` is read where the plan is made.
    """
    model = _model(model_path)

    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        end = np.array([encoder.processor.eos_id()], "<i4").tobytes()
        ids = [part + end for part in encoder.encode(texts.fill_null("").to_pylist())]
        offsets = np.cumsum([0, *(len(i) // 4 for i in ids)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return F.arrow_udf(encode, "array<int>")(text)


def text_of(ids: Column, model_path: str) -> Column:
    """The text that the model's library decodes from ``ids``."""
    model = _model(model_path)

    def decode(ids: pa.Array) -> pa.Array:
        decoded, values = _encoder(model).processor.decode, ids.values.to_numpy(zero_copy_only=False)
        offsets = ids.offsets.to_pylist()
        return pa.array((decoded(values[a: b].tolist()) for a, b in zip(offsets, offsets[1:])), pa.string())

    return F.arrow_udf(decode, "string")(ids)
