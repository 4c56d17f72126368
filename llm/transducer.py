"""Token counts and token ids by a finite-state machine compiled from a BPE vocabulary.

A word-level BPE splits text into pieces (words, single digits, punctuation runs) and merges
symbols inside each piece. Reading a piece from left to right, the last token of the
encoding of every prefix is decided by a bounded window: the longest suffix that can still
grow into a token, and the last tokens at the places where such a token could start. That
window is the state. A transition reads one symbol and is annotated with the change it
makes to the number of tokens. States and transitions are compiled when a text first needs
them and are then shared by everything the process reads.

Pieces are encoded independently of each other, and the tokens of short ones are remembered, so
the machine reads only those not met before. It reads them in parallel: their bytes are cut into
chunks of equal width which advance in lockstep. A piece boundary resets the machine, so the state map of a
chunk is constant from its first boundary on. Chunks without one map the states that they may
be entered with to those they leave; a prefix scan composes these maps.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterator

import numpy as np

from llm.memory import keep

SPACE, LETTER, NUMBER, OTHER = range(4)
WIDTH = 256
SHARE = 1 << 20
#: Beyond these a machine starts anew, which bounds its memory to some 150 MB.
MOST_TRANSITIONS = 1_000_000
#: Short pieces remembered with their tokens, the first that are met; frequent ones are among them.
MOST_PIECES = 150_000
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
MIX = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.uint64(2**64 - 1)


class Transitions:
    """Open-addressing table from (state, symbol) keys to the number of a transition."""

    def __init__(self, bits: int = 16) -> None:
        self.size, self.shift = 0, np.uint64(64 - bits)
        self.keys = np.full(1 << bits, NEVER, np.uint64)
        self.values = np.zeros(1 << bits, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 where there is none."""
        slots = ((keys * MIX) >> self.shift).astype(np.int64)
        there = self.keys[slots]
        found = self.values[slots]
        open_ = np.flatnonzero(there != keys)
        while open_.size:
            missing = there[open_] == NEVER
            found[open_[missing]] = -1
            open_ = open_[~missing]
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            there[open_] = self.keys[slots[open_]]
            found[open_] = self.values[slots[open_]]
            open_ = open_[there[open_] != keys[open_]]
        return found

    def add(self, key: int, value: int) -> None:
        if 2 * self.size >= len(self.keys):
            old = self.keys != NEVER
            keys, values = self.keys[old], self.values[old]
            self.__init__(int(len(self.keys)).bit_length())
            for k, v in zip(keys.tolist(), values.tolist(), strict=True):
                self.add(k, v)
        slot = (key * int(MIX) & (2**64 - 1)) >> int(self.shift)
        while self.keys[slot] != NEVER:
            slot = (slot + 1) & (len(self.keys) - 1)
        self.keys[slot], self.values[slot] = key, value
        self.size += 1


class Pieces:
    """The tokens of pieces: short ones stay, found again by their bytes, and long ones until `forget`."""

    SHORT = 15

    def __init__(self) -> None:
        self.table, self.kept = Transitions(), 0
        self.keys = np.zeros((2, 0), np.uint64)
        self.first, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.marks = np.zeros(0, np.uint32), np.zeros(0, bool)

    @staticmethod
    def _mixed(keys: np.ndarray) -> np.ndarray:
        return (keys[0] * MIX ^ keys[1]) * MIX >> np.uint64(1)

    def find(self, data: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry of each piece, -1 if there is none, and its key: up to 15 bytes and their number."""
        words = np.ndarray(len(data) + 8, "<u8", np.append(data, np.zeros(16, np.uint8)), 0, (1,))
        masks = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
        low = words[begin] & masks[np.minimum(sizes, 8)]
        high = words[np.minimum(begin + 8, len(data))] & masks[np.clip(sizes - 8, 0, 7)]
        keys = np.stack([low, high | np.minimum(sizes, 255).astype(np.uint64) << np.uint64(56)])
        entry = self.table.find(self._mixed(keys)).astype(np.int64)
        if self.kept:
            entry[(self.keys[:, entry] != keys).any(0) | (sizes > self.SHORT)] = -1
        return entry, keys

    def add(self, keys: np.ndarray, sizes: np.ndarray, found: tuple | None) -> np.ndarray:
        """Add pieces with their ids, counts and marks; equal short ones once. Returns their entries."""
        if found is None:
            return np.zeros(0, np.int64)
        ids, counts, marks = found
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(counts) - counts])
        self.counts, self.keys = np.concatenate([self.counts, counts]), np.hstack([self.keys, keys])
        self.ids, self.marks = np.concatenate([self.ids, ids]), np.concatenate([self.marks, marks])
        return np.arange(len(self.counts) - len(counts), len(self.counts))

    def forget(self) -> None:
        """Drop the entries of long pieces, and of repeated ones and those for which there is no room."""
        if self.kept == MOST_PIECES:
            kept = self.first[self.kept] if len(self.first) > self.kept else len(self.ids)
            self.keys, self.counts, self.first = self.keys[:, : self.kept], self.counts[: self.kept], self.first[: self.kept]
            self.ids, self.marks = self.ids[:kept], self.marks[:kept]
            return
        mixed = self._mixed(self.keys[:, self.kept :])
        _, new = np.unique(mixed, return_index=True)
        new = new[(self.keys[1, self.kept + new] >> np.uint64(56) <= self.SHORT) & (self.table.find(mixed[new]) < 0)] + self.kept
        new = new[: MOST_PIECES - self.kept]
        for k, key in enumerate(mixed[new - self.kept].tolist(), self.kept):
            self.table.add(key, k)
        stay = np.concatenate([np.arange(self.kept), new])
        taken = spread(self.first[stay], self.counts[stay])
        self.keys, self.counts, self.kept = self.keys[:, stay], self.counts[stay], len(stay)
        self.ids, self.marks, self.first = self.ids[taken], self.marks[taken], np.cumsum(self.counts) - self.counts


class Transducer:
    """The machine of one vocabulary file (byte symbols, word ends marked by a suffix)."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.special = [t["content"] for t in spec["added_tokens"]]
        end = model["end_of_word_suffix"]
        self.vocab = {self._symbols(t, end): i for t, i in model["vocab"].items() if t not in self.special}
        self.word = {i: s for s, i in self.vocab.items()}
        self.rank, self.split = {}, {}
        for place, (a, b) in enumerate((self._symbols(a, end), self._symbols(b, end)) for a, b in model["merges"]):
            self.rank[a, b] = place
            self.split[a + b] = a, b, place
        self.starts = {s[:k] for s in self.vocab for k in range(1, len(s))}
        self.edges = functools.lru_cache(1 << 14)(self._edge)
        self.agree = functools.lru_cache(1 << 16)(self._agree)
        self.classes, self.known = _classes(), Pieces()
        self.reset()

    def reset(self) -> None:
        """Forget all compiled states but the start."""
        self.table, self.numbers, self.windows = Transitions(), {}, []
        self.next = np.zeros(1 << 12, np.int32)
        self.emitted = np.zeros(1 << 12, np.int8)
        self.token = np.zeros(1 << 12, np.int32)
        self.length = np.ones(1 << 12, np.int32)
        self._number("", [(0, -1, 0)], -1, 1)

    @staticmethod
    def _symbols(token: str, end: str) -> str:
        """A token as one character per symbol: a byte, or 256 more for a byte at a word end."""
        last = token.endswith(end) and token != end
        data = [_byte_of()[c] for c in (token.removesuffix(end) if last else token)]
        return "".join(map(chr, data[:-1])) + chr(data[-1] + 256 * last)

    def _edge(self, token: int, right: bool) -> list[tuple[str, int]]:
        """The parts at one edge of a token, each with the place of the merge that consumes it."""
        edge, word, used = [], self.word[token], len(self.rank)
        while word:
            edge.append((word, used))
            a, b, used = self.split.get(word, ("", "", 0))
            word = b if right else a
        return edge

    def _agree(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart: no merge across their border comes before those inside."""
        for a, a_used in self.edges(left, True):
            for b, b_used in self.edges(right, False):
                across = self.rank.get((a, b))
                if across is not None and across < a_used and across <= b_used:
                    return False
        return True

    def _number(self, text: str, places: list[tuple[int, int, int]], token: int, length: int) -> int:
        """The number of the state with this window and last token; both are kept as one short string."""
        flat = "".join(chr(place) + chr(last + 1) + chr(count + 0x8000) for place, last, count in places)
        key = chr(len(text)) + text + flat + chr(token + 1)
        if key not in self.numbers:
            n = self.numbers[key] = len(self.windows)
            self.windows.append(key)
            if n == len(self.token):
                self.token, self.length = (np.concatenate([x, x]) for x in (self.token, self.length))
            self.token[n], self.length[n] = token, length
        return self.numbers[key]

    def _compile(self, key: int) -> None:
        """Add the transition that reads a symbol in a state.

        A window is its text and (place, last token before it, tokens up to it less those up to
        the end) for every place where a token that reaches beyond the end may start.
        """
        window = self.windows[key >> 9]
        size = ord(window[0]) + 1
        text, flat = window[1:size] + chr(key & 511), list(map(ord, window[size:-1]))
        places = [(place, last - 1, count - 0x8000) for place, last, count in zip(flat[::3], flat[1::3], flat[2::3], strict=True)]
        for place, last, count in places:
            token = self.vocab.get(text[place:])
            if token is not None and (last < 0 or self.agree(last, token)):
                step = count + 1
                break
        else:
            raise ValueError("the vocabulary lacks a symbol")
        kept = [(p, t, c - step) for p, t, c in places if text[p:] in self.starts]
        if key & 511 < 256:
            kept.append((len(text), token, 0))
        cut = kept[0][0] if kept else len(text)
        state = self._number(text[cut:], [(p - cut, t, c) for p, t, c in kept], token, len(self.word[token]))
        n = self.table.size
        if n == len(self.next):
            self.next, self.emitted = (np.concatenate([x, x]) for x in (self.next, self.emitted))
        self.next[n], self.emitted[n] = state, step
        self.table.add(key, n)

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The transitions that the symbols take."""
        keys = (states.astype(np.uint64) << np.uint64(9)) | symbols.astype(np.uint64)
        moves = self.table.find(keys)
        if (moves < 0).any():
            for key in np.unique(keys[moves < 0]).tolist():
                self._compile(key)
            moves = self.table.find(keys)
        return moves

    def _pieces(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of a normalised text, where pieces start, and which bytes are in pieces."""
        data = np.frombuffer(text.encode(), np.uint8)
        if len(data) == len(text):
            kind, first = self.classes[:128][data], np.ones(len(data), bool)
        else:
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            sizes = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
            kind, first = np.repeat(self.classes[points], sizes), (data & 0xC0) != 0x80
        start = np.ones(len(data), bool)
        start[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
        start &= first
        quotes = np.flatnonzero((data == ord("'")) & start)
        quotes = quotes[quotes + 1 < len(data)]
        quotes = quotes[kind[quotes + 1] == LETTER]
        for letters in CONTRACTIONS:
            at = quotes[quotes + len(letters) < len(data)]
            for k, letter in enumerate(letters, 1):
                at = at[data[at + k] == letter]
            start[at + 1] = False
            after = at + 1 + len(letters)
            start[after[after < len(data)]] = True
        return data, start, kind != SPACE

    def _run(self, rows: np.ndarray, entered: np.ndarray, chunks: np.ndarray) -> np.ndarray:
        """The states in which whole chunks are left."""
        for k in range(chunks.shape[1]):
            moves = self._advance(entered, chunks[rows, k])
            entered = self.next[moves]
        return entered

    def _entries(self, chunks: np.ndarray, whole: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The state in which each chunk is entered, given those without a boundary and how the others are left.

        The map of a chunk without a boundary holds every state that the map of the one before
        leads to. The states that occur follow from composing the maps by doubling.
        """
        entered = np.concatenate([[0], left[:-1]])
        rows = np.flatnonzero(whole)
        if not rows.size:
            return entered
        known = ~whole[rows - 1] | (rows == 0)
        new = np.unique((rows << 32) | np.where(known, entered[rows], 0))
        keys, leads = new[:0], new[:0]
        while new.size:
            at = new >> 32
            out = ((at + 1) << 32) | self._run(at, new & 0xFFFFFFFF, chunks)
            keys, leads = np.concatenate([keys, new]), np.concatenate([leads, out])
            following = out[(at + 1 < len(whole)) & whole[np.minimum(at + 1, len(whole) - 1)]]
            new = np.setdiff1d(following, keys)
        order = np.argsort(keys)
        keys, leads = keys[order], leads[order]
        jump = np.minimum(np.searchsorted(keys, leads), len(keys) - 1)
        jump = np.append(np.where(keys[jump] == leads, jump, len(keys)), len(keys))
        reached = np.zeros(len(jump), bool)
        reached[np.searchsorted(keys, (rows[known] << 32) | entered[rows[known]])] = True
        while (jump[:-1] < len(keys)).any():
            reached[jump[reached]] = True
            jump = jump[jump]
        taken = np.flatnonzero(reached[:-1])
        entered[keys[taken] >> 32] = keys[taken] & 0xFFFFFFFF
        after = leads[taken] >> 32
        entered[after[after < len(whole)]] = (leads[taken] & 0xFFFFFFFF)[after < len(whole)]
        return entered

    def read(self, data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read the bytes of pieces that follow each other: per byte the state after it and tokens emitted."""
        n = len(data)
        rows = -(-n // WIDTH)
        symbols, fresh = np.zeros(rows * WIDTH, np.uint16), np.ones(rows * WIDTH, bool)
        symbols[:n], fresh[:n] = data, start
        symbols[:n] += np.append(start[1:], True)[:n] * np.uint16(256)
        chunks, fresh = symbols.reshape(rows, WIDTH), fresh.reshape(rows, WIDTH)
        states, emitted = np.zeros((WIDTH, rows), np.int32), np.zeros((WIDTH, rows), np.int8)
        heads = np.where(fresh.any(1), fresh.argmax(1), WIDTH)
        live = np.arange(rows * WIDTH).reshape(rows, WIDTH) < n

        def advance(state: np.ndarray, on_of: np.ndarray) -> np.ndarray:
            for k in range(WIDTH):
                on = np.flatnonzero(on_of[k])
                state[by_column[1][k]] = 0
                if on.size:
                    moves = self._advance(state[on], by_column[0][k][on])
                    state[on] = states[k][on] = self.next[moves]
                    emitted[k][on] = self.emitted[moves]
            return state

        by_column = [np.ascontiguousarray(x.T) for x in (chunks, fresh)]
        place = np.arange(WIDTH)[:, None]
        left = advance(np.zeros(rows, np.int32), (place >= heads) & live.T)
        if heads.any():
            # the bytes before the first boundary, now that the state before them is known
            advance(self._entries(chunks, heads == WIDTH, left).astype(np.int32), (place < heads) & live.T)
        return states.T.ravel()[:n], emitted.T.ravel()[:n]

    def _join(self, texts: list[str]) -> tuple[str, np.ndarray, list[int]]:
        """Normalised texts in one string, the byte where each ends, and those left to the library."""
        odd = [i for i, t in enumerate(texts) if any(s in t for s in self.special)]
        skipped = set(odd)
        parts = ["" if i in skipped else normalised(t) for i, t in enumerate(texts)]
        ends = np.cumsum([(len(p) if p.isascii() else len(p.encode())) + 1 for p in parts])
        return "\n".join(parts) + "\n", ends, odd

    def counts(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        counts = np.zeros(len(texts), np.int64)
        for places, share in shares(texts):
            np.add.at(counts, places, np.diff(self._share_ids(share, False)[1], prepend=0))
            self._bound()
        return counts

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all texts in order, the tokens of each text, and which ids end a sentence."""
        counts, all_ids, all_marks = np.zeros(len(texts), np.int64), [np.zeros(0, np.uint32)], [np.zeros(0, bool)]
        for places, share in shares(texts):
            ids, stops, marks = self._share_ids(share)
            np.add.at(counts, places, np.diff(stops, prepend=0))
            all_ids.append(ids)
            all_marks.append(marks)
            self._bound()
        return np.concatenate(all_ids), counts, np.concatenate(all_marks)

    def _encode(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of pieces that follow each other, the number of each piece's, and which end in a full stop."""
        stops = np.cumsum(sizes)
        border = np.zeros(len(data), bool)
        border[stops - sizes] = True
        states, emitted = self.read(data, border)
        found = np.full(len(data), -1, np.int32)
        at = stops - 1
        while at.size:
            found[at] = self.token[states[at]]
            origin = at - self.length[states[at]] + 1
            at = origin[~border[origin]] - 1
        places = np.flatnonzero(found >= 0)
        return found[places].astype(np.uint32), np.diff(np.cumsum(emitted, dtype=np.int64)[stops - 1], prepend=0), np.isin(data[places], list(b".!?"))

    def _share_ids(self, texts: list[str], wanted: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids, the number of them up to the end of each text and sentence ends; ids only if wanted."""
        joined, text_ends, odd = self._join(texts)
        data, start, inside = self._pieces(joined)
        begin = np.flatnonzero(start)
        end = np.append(begin[1:], len(data))
        begin, end = begin[inside[begin]], end[inside[begin]]
        sizes = end - begin
        entry, keys = self.known.find(data, begin, sizes)
        new = np.flatnonzero(entry < 0)
        found = self._encode(data[spread(begin[new], sizes[new])], sizes[new]) if new.size else None
        entry[new] = self.known.add(keys[:, new], sizes[new], found)
        each = self.known.counts[entry]
        stops = np.append(0, np.cumsum(each))
        ids, marks, stops_of = np.zeros(0, np.uint32), np.zeros(0, bool), stops[np.searchsorted(begin, text_ends)]
        if wanted:
            taken = spread(self.known.first[entry], each)
            ids, marks = self.known.ids[taken], self.known.marks[taken]
            marks[stops[1:][data[end] == ord("\n")] - 1] = True
        self.known.forget()
        if odd:
            counts = np.diff(stops_of, prepend=0)
            known = [np.array(self.library.encode(texts[i], add_special_tokens=False).ids, np.uint32) for i in odd]
            if wanted:
                parts, part_marks = np.split(ids, stops_of[:-1]), np.split(marks, stops_of[:-1])
                for i, found in zip(odd, known, strict=True):
                    parts[i], part_marks[i] = found, np.zeros(len(found), bool)
                ids, marks = np.concatenate(parts), np.concatenate(part_marks)
            counts[odd] = [len(found) for found in known]
            stops_of = np.cumsum(counts)
        return ids, stops_of, marks

    def _bound(self) -> None:
        if self.table.size > MOST_TRANSITIONS:
            self.reset()


def shares(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """The texts, with their places, in shares of bounded size; a longer text is cut at a space."""
    places, share, size = [], [], 0
    for i, text in enumerate(texts):
        begin = 0
        while True:
            end = len(text) if len(text) - begin <= SHARE else text.rfind(" ", begin, begin + SHARE) + 1 or len(text)
            if share and size + end - begin > SHARE:
                yield places, share
                places, share, size = [], [], 0
            places.append(i)
            share.append(text[begin:end])
            size, begin = size + end - begin, end
            if begin == len(text):
                break
    if share:
        yield places, share


def spread(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all ranges, one after the other."""
    return np.arange(int(sizes.sum())) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)


def normalised(text: str) -> str:
    """Composed characters, each lower-cased by itself."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@functools.cache
def _classes() -> np.ndarray:
    """White space, letter, number or other for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    found = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)), np.uint8, 0x110000)
    found[[i for i in range(0x3001) if chr(i).isspace() and not 0x1C <= i <= 0x1F]] = SPACE
    return found


@functools.cache
def _byte_of() -> dict[str, int]:
    """The printable characters that stand for bytes in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def transducer(path: str) -> Transducer:
    """The machine of a vocabulary file, compiled once for all tasks that count or pack tokens in a row."""
    return keep(Transducer, path)
