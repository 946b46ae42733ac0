"""A byte-level BPE tokenizer compiled into two finite-state transducers that count its tokens.

The *splitter* reads character classes and marks where the tokenizer's split pattern
begins a new piece.  It has eight states, so the effect of a block of text is a map from
eight states to eight states; such maps compose, and a prefix scan over them gives every
block its start state without reading the text in order.

The *merger* reads the bytes of the pieces.  Byte-pair encoding has the property that the
encoding of a prefix is the encoding of a shorter prefix plus one token, and that two
tokens can stand side by side or not whatever surrounds them.  The last token behind each
of the latest few positions is therefore all that the future depends on: that is a state.
A transition carries the change in the number of tokens, so the transitions' sum over a
piece is its token count.  Transitions are compiled when a text first needs them.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import regex

LETTER, NUMBER, OTHER, SHORT_TAIL, LONG_TAIL, LAST_SPACE, LAST_BLANK, BLANK = range(8)
SYMBOLS = 8
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, AFTER_SPACE, TAIL_1, TAIL_2 = range(8)
BLOCK = 64          # characters whose joint effect is one state map
SETTLE = 4          # characters after which few blocks still depend on their start state
LANE = 256          # bytes that one lane of the merger reads, up to the end of its piece


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """The splitter's next state and begin flag by ``symbol * 8 + state``; symbols from 8 on
    are the same characters at the start of a text.

    It follows the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+|
    ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.  Looking ahead is part of the symbol: an
    apostrophe knows whether a contraction follows, a blank whether it is a run's last.
    """
    after, begins = np.zeros((2 * SYMBOLS, 8), np.uint8), np.ones((2 * SYMBOLS, 8), np.uint8)
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SHORT_TAIL: IN_OTHERS, LONG_TAIL: IN_OTHERS}
    alone = {SHORT_TAIL: TAIL_1, LONG_TAIL: TAIL_2, LAST_SPACE: AFTER_SPACE, LAST_BLANK: FRESH, BLANK: IN_BLANKS}
    for symbol in range(SYMBOLS):
        for state in range(8):
            if state in (TAIL_1, TAIL_2):
                step = (state - 1 if state == TAIL_2 else FRESH, 0)
            elif symbol in run and state in (run[symbol], AFTER_SPACE):
                step = (run[symbol], 0)
            elif symbol == BLANK and state == IN_BLANKS:
                step = (IN_BLANKS, 0)
            else:
                step = (alone.get(symbol, run.get(symbol)), 1)
            after[symbol, state], begins[symbol, state] = step
        after[symbol + SYMBOLS] = after[symbol, FRESH]
    return after.ravel(), begins.ravel()


def character_classes(pre_tokenizer) -> np.ndarray:
    """LETTER, NUMBER, OTHER or BLANK of every code point, as ``pre_tokenizer`` sees it.

    Where two versions of the Unicode tables at hand differ, the tokenizer itself is asked.
    """
    points = np.array([c for c in range(0x110000) if not 0xD800 <= c < 0xE000])
    text = "".join(map(chr, points))
    classes, older = np.full(0x110000, OTHER, np.uint8), np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
        for found in regex.finditer(pattern, text):
            classes[points[found.start():found.end()]] = kind
    older[points] = [{"L": LETTER, "N": NUMBER}.get(unicodedata.category(c)[0], OTHER) for c in text]
    older[classes == BLANK] = BLANK
    asked = np.flatnonzero(classes != older)
    probe = "".join(f"x{chr(c)}1\n" for c in asked)
    starts = np.zeros(len(probe) + 1, bool)
    starts[[span[0] for _, span in pre_tokenizer.pre_tokenize_str(probe)]] = True
    at = 4 * np.arange(len(asked))
    classes[asked] = np.where(~starts[at + 1], LETTER, np.where(~starts[at + 2], NUMBER, OTHER))
    return classes


class TokenCounter:
    """Counts the tokens of texts by running both transducers over many places at once."""

    def __init__(self, merges: list[tuple[bytes, bytes]], classes: np.ndarray, specials: list[str], max_transitions: int):
        self.classes, self.max_transitions = classes, max_transitions
        self.specials = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        self.after, self.begins = _splitter()
        self.ids = {bytes([b]): b for b in range(256)}  # a token's id is also its age: merges come in order
        self.left, self.right, self.joined = list(range(256)), list(range(256)), {}
        for a, b in merges:
            new = len(self.left)
            self.left.append(self.ids[a])
            self.right.append(self.ids[b])
            self.joined[self.ids[a], self.ids[b]] = new
            self.ids.setdefault(a + b, new)
        self.prefixes = {t[:i] for t in self.ids for i in range(len(t))}
        self.apart_known: dict[tuple[int, int], bool] = {}
        self._forget()

    # -- the merger, compiled on demand

    def _forget(self) -> None:
        """Start with the root state alone: nothing read yet."""
        self.states = [((-1, 0), b"")]
        self.numbers = {self.states[0]: 0}
        self.known, self.size = 0, 1 << 16
        self.keys, self.values = np.full(self.size, -1, np.int64), np.zeros(self.size, np.int64)

    def _apart(self, a: int, b: int, merging: bool = False) -> bool:
        """Whether tokens ``a`` and ``b`` stay two tokens when their texts are side by side
        (``merging``: whether they both come about before they merge).

        Undo the merges that made them, latest first; at no time may the symbols that
        meet at the boundary have a merge that was due before their own next one.
        """
        next_a = next_b = len(self.left)
        while True:
            due = None if merging else self.joined.get((a, b))
            if due is not None and due < next_a and due <= next_b:
                return False
            merging = False
            if max(a, b) < 256:
                return True
            if a > b:
                next_a, a = a, self.right[a]
            else:
                next_b, b = b, self.left[b]

    def _stands(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before`` (-1: the start) in an encoding."""
        key = (before, token)
        if key not in self.apart_known:
            if len(self.apart_known) > 2 * self.max_transitions:
                self.apart_known.clear()
            if before >= 0:
                self.apart_known[key] = self._apart(before, token)
            else:  # a token that its own text does not encode to never appears
                a, b = self.left[token], self.right[token]
                self.apart_known[key] = token < 256 or (self._stands(-1, a) and self._stands(-1, b) and self._apart(a, b, merging=True))
        return self.apart_known[key]

    def _compile(self, state: int, byte: int) -> int:
        """The transition from ``state`` over ``byte``: next state * 256 + 128 + change in tokens.

        A state holds, for each of the latest positions that a token could still start at,
        the last token before it and the token count there, relative to the count now.
        """
        *behind, seen = self.states[state]
        seen += bytes([byte])
        for start in range(len(seen)):
            token = self.ids.get(seen[start:])
            if token is None or not self._stands(-1, token):
                continue
            before, count = behind[len(seen) - start - 1]
            if before < 0 or self._stands(before, token):
                break
        change = count + 1
        behind = [(token, 0), *((x[0], x[1] - change) if x else None for x in behind)]
        start = next(i for i in range(len(seen) + 1) if seen[i:] in self.prefixes)
        seen = seen[start:]
        new = (*(behind[k] if seen[len(seen) - k:] in self.prefixes or not k else None for k in range(len(seen) + 1)), seen)
        number = self.numbers.setdefault(new, len(self.states))
        if number == len(self.states):
            self.states.append(new)
        return number * 256 + 128 + change

    def _insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Put new keys into the hash table, each in the first free slot from its own on."""
        slots = self._slot(keys)
        while keys.size:
            free = np.flatnonzero(self.keys[slots] < 0)
            _, first = np.unique(slots[free], return_index=True)
            taken = free[first]
            self.keys[slots[taken]], self.values[slots[taken]] = keys[taken], values[taken]
            keys, values, slots = (np.delete(x, taken) for x in (keys, values, slots))
            slots = (slots + 1) & (self.size - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * 0x9E3779B1 >> 7) & (self.size - 1)

    def _learn(self, keys: np.ndarray) -> None:
        """Compile the transitions of ``keys``, which the table lacks."""
        self.known += keys.size
        if self.known * 3 > self.size:
            old = self.keys >= 0
            keep = self.keys[old], self.values[old]
            while self.known * 3 > self.size:
                self.size *= 4
            self.keys, self.values = np.full(self.size, -1, np.int64), np.zeros(self.size, np.int64)
            self._insert(*keep)
        self._insert(keys, np.array([self._compile(k >> 8, k & 255) for k in keys.tolist()], np.int64))

    def _follow(self, keys: np.ndarray) -> np.ndarray:
        """The transitions of ``keys`` (state * 256 + byte)."""
        slots = self._slot(keys)
        lost = np.flatnonzero(self.keys.take(slots) != keys)
        while lost.size:
            found = self.keys[slots[lost]]
            if (found < 0).any():
                self._learn(np.unique(keys[lost[found < 0]]))
                return self._follow(keys)
            lost = lost[found != keys[lost]]
            slots[lost] = (slots[lost] + 1) & (self.size - 1)
        return self.values.take(slots)

    # -- running

    def _piece_starts(self, points: np.ndarray, heads: np.ndarray) -> np.ndarray:
        """Which characters begin a piece of the split pattern; ``heads`` begin a text."""
        n = len(points)
        kinds = self.classes[points]
        head = np.zeros(n + 2, bool)
        head[heads] = True
        head[n:] = True
        padded = np.append(points, [0, 0])
        blank = kinds == BLANK
        inner = blank & ~head[1:n + 1] & ~np.append(blank[1:], True)  # a blank with a word behind it
        kinds[inner] = np.where(points[inner] == 32, LAST_SPACE, LAST_BLANK)
        for i in np.flatnonzero((points == 39) & ~head[1:n + 1]).tolist():
            follow = chr(padded[i + 1]) + ("" if head[i + 2] else chr(padded[i + 2]))
            kinds[i] = SHORT_TAIL if follow[0] in "stmd" else LONG_TAIL if follow in ("re", "ve", "ll") else OTHER
        kinds[heads] += SYMBOLS
        symbols = np.append(kinds, np.zeros(-n % BLOCK, np.uint8)).reshape(-1, BLOCK).T.astype(np.intp) * 8
        maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], symbols.shape[1], axis=1)
        for row in symbols[:SETTLE]:
            maps = self.after.take(row + maps)
        # most maps are constant by now, and one state then stands for all eight
        apart = np.flatnonzero((maps != maps[0]).any(axis=0))
        rest, one = maps[:, apart], maps[0]
        for row in symbols[SETTLE:]:
            rest, one = self.after.take(row[apart] + rest), self.after.take(row + one)
        maps = np.repeat(one[None], 8, axis=0)
        maps[:, apart] = rest
        reach = 1
        while reach < maps.shape[1]:  # inclusive scan: after it, a map covers all blocks up to its own
            maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach].astype(np.intp), axis=0)
            reach *= 2
        state = np.append(np.uint8(FRESH), maps[FRESH, :-1])
        begins = np.empty(symbols.shape, np.uint8)
        for k, row in enumerate(symbols):
            at = row + state
            begins[k], state = self.begins.take(at), self.after.take(at)
        return begins.T.ravel()[:n].astype(bool)

    def _count(self, pieces: list[str]) -> np.ndarray:
        """Token counts of non-empty texts without special strings."""
        text = "".join(pieces)
        data = np.frombuffer(text.encode(), np.uint8)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        heads = np.cumsum([0, *map(len, pieces)])[:-1]
        places = np.flatnonzero((data & 0xC0) != 0x80)  # each character's first byte
        starts = places[self._piece_starts(points, heads)]
        codes = data.astype(np.int64) - 256  # without the state: -256 keeps it, 0 drops it
        codes[starts] += 256
        # a lane begins at a text's first piece and at the first piece of each LANE bytes
        block = starts // LANE
        opens = np.append(True, block[1:] != block[:-1])
        heads = places[heads]
        opens[np.searchsorted(starts, heads)] = True
        lanes = starts[opens]
        lengths = np.diff(np.append(lanes, len(data)))
        order = np.argsort(-lengths, kind="stable")
        at, ends = lanes[order], np.sort(lengths)
        state, total = np.zeros(len(lanes), np.int64), np.zeros(len(lanes), np.int64)
        for step in range(int(ends[-1])):
            live = len(ends) - np.searchsorted(ends, step, side="right")
            code = codes.take(at[:live] + step)
            moved = self._follow((state[:live] & (code >> 8)) + (code & 255))
            state[:live] = moved & -256
            total[:live] += moved & 255
        total -= 128 * lengths[order]
        by_lane = np.empty_like(total)
        by_lane[order] = total
        return np.add.reduceat(by_lane, np.searchsorted(lanes, heads))

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Token counts of ``texts``; a special token's string counts as that one token."""
        if self.known > self.max_transitions:
            self._forget()
        counts, pieces, owners = np.zeros(len(texts), np.int64), [], []
        for i, text in enumerate(texts):
            parts = self.specials.split(text) if text and self.specials else [text]
            counts[i] = len(parts) - 1
            pieces += filter(None, parts)
            owners += [i] * sum(map(bool, parts))
        if pieces:
            np.add.at(counts, owners, self._count(pieces))
        return counts


def load_tokenizer(path: str) -> tuple[list[tuple[bytes, bytes]], np.ndarray, list[str]]:
    """Merges, character classes and special strings of a byte-level BPE ``tokenizer.json``."""
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        stated = json.load(file)
    split, model = stated["pre_tokenizer"], stated["model"]
    if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or stated["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    # printable bytes stand for themselves, the others for the code points from 256 on
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    spell = lambda token: bytes(shown[c] for c in token)
    merges = [(spell(a), spell(b)) for a, b in (m.split(" ") if isinstance(m, str) else m for m in model["merges"])]
    return merges, character_classes(Tokenizer.from_file(path).pre_tokenizer), [t["content"] for t in stated["added_tokens"]]
