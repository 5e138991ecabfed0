"""Encode texts as ids of a SentencePiece BPE model, and decode them.

Texts are read from left to right by a Viterbi search. A path may go on with
a piece only if merging would also leave that piece standing next to the one
before it, which makes the best path to every position unique and equal to
what merging the whole text gives.

No piece reaches into the next word, so the different words of many texts are
searched side by side, position by position. Long stretches without spaces are
searched alone. Only back pointers within the longest piece's reach can still
matter there; as soon as the paths from all of them meet in one position, the
ids up to there are final and leave the window.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.text import all_chunks, raw_bytes

MODEL = "piece_bpe_32k.model"
#: Bytes of text whose words are gathered at once, at about twenty times their size in memory.
TEXT_BYTES = 1 << 20
#: Signs of words that are searched side by side at once, about 150 bytes each.
BLOCK = 40_000
#: Longer words are searched alone.
LONG = 500
#: Pairs of neighbouring pieces that a worker remembers, about 100 bytes each.
PAIRS = 100_000
#: The same for words side by side, as a power of two, 8 bytes each.
PAIR_BITS = 19
SPACE = "▁"


class PieceTree:
    """Finds the pieces that begin at many places at once.

    A node is a slot of three arrays. Its child by a sign is the slot that
    lies the sign's number behind the node's base, if that names the node as
    its parent.
    """

    def __init__(self, pieces: dict[str, int]):
        signs = {sign: n for n, sign in enumerate(sorted(set("".join(pieces))), 1)}
        self.sign = np.zeros(0x110000, np.min_scalar_type(len(signs)))
        self.sign[[ord(sign) for sign in signs]] = list(signs.values())
        children = {"": ""}
        for piece in pieces:
            for end in range(len(piece), 0, -1):
                siblings = children.get(piece[: end - 1], "")
                if piece[end - 1] in siblings:
                    break
                children[piece[: end - 1]] = siblings + piece[end - 1]
        size = 4 * sum(map(len, children.values())) + 1
        self.base, self.parent, self.piece = (np.full(size + len(signs) + 1, -1, np.int32) for _ in range(3))
        # Slot 0 is the root. Nodes with many children choose first, while there is room for them.
        free, bases = bytearray(b"\1") * len(self.base), {}
        free[0], base = 0, 0
        for node in sorted(children, key=lambda node: (-len(children[node]), node)):
            steps = [signs[sign] for sign in children[node]]
            while not all(free[base + step] for step in steps):
                base = (base + 1) % size
            bases[node] = base
            for step in steps:
                free[base + step] = 0
        for node, base in bases.items():
            slot = bases[node[:-1]] + signs[node[-1]] if node else 0
            self.base[slot] = base
            self.parent[[base + signs[sign] for sign in children[node]]] = slot
        # Slots without children keep a base from where no sign leads to a child of theirs.
        self.base[self.base < 0] = 0
        for piece, i in pieces.items():
            self.piece[bases[piece[:-1]] + signs[piece[-1]]] = i

    def find(self, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last position and id of every piece within the signs, shorter ones first; 0 is in no piece."""
        at = np.flatnonzero(signs)
        last, slot, found = at, np.zeros(len(at), np.int32), []
        while len(at):
            child = self.base[slot] + signs[last]
            goes_on = self.parent[child] == slot
            goes_on &= signs[last] > 0
            at, last, slot = at[goes_on], last[goes_on], child[goes_on]
            piece = self.piece[slot]
            ends = piece >= 0
            found.append((at[ends], last[ends], piece[ends]))
            last = last + 1
        return tuple(map(np.concatenate, zip(*found))) if found else (at, at, slot)


class PieceCoder:
    """Encoder and decoder for a BPE model with byte fallback and a dummy prefix."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.score = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.id = {model.id_to_piece(i): i for i in plain}
        self.byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.value = {piece: b for b, piece in enumerate(self.byte)}
        self.text = ["" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ") for i in ids]
        self.reach = max(map(len, self.id))
        # Where no piece reaches over a change from other signs to a space mark, ids never do either.
        self._crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.id)
        # All pieces that merging their own text gives, found at once wherever they end in a text.
        self._ends = ahocorasick.Automaton()
        # The parts at both edges of each such piece, smallest first, with the score of the merge that takes each in.
        self._first: dict[int, list[tuple[str, float]]] = {}
        self._last: dict[int, list[tuple[str, float]]] = {}
        for piece in sorted(self.id, key=len):
            if self.merge(piece) == [piece]:
                i, score = self.id[piece], self.score[piece]
                self._ends.add_word(piece, (i, len(piece)))
                head, tail = [], []
                if len(piece) > 1:
                    left, right = self.merge(piece, 2)
                    head = [*self._first[self.id[left]][:-1], (left, score)]
                    tail = [*self._last[self.id[right]][:-1], (right, score)]
                self._first[i], self._last[i] = [*head, (piece, -np.inf)], [*tail, (piece, -np.inf)]
        self._ends.make_automaton()
        # Whether a piece stays apart from the one before it, by both ids.
        self._apart: dict[int, bool] = {}
        # The same for many pairs at once: each stands, with its answer as lowest bit, where its hash says.
        self._pairs = np.full(1 << PAIR_BITS, -1, np.int64)
        self._tree = PieceTree({piece: i for piece, i in self.id.items() if i in self._first})
        self._length = np.array([*map(len, self.text), 1], np.int32)
        self._bytes = pa.array([bytes([self.value[i]]) if i in self.value else self.text[i].encode() for i in ids], pa.large_binary())

    def merge(self, text: str, until: int = 1) -> list[str]:
        """Pieces of a short text by merging the best-scored neighbours, leftmost first, until so many are left."""
        parts = list(text)
        while len(parts) > until:
            best = max(range(len(parts) - 1), key=lambda i: self.score.get(parts[i] + parts[i + 1], -np.inf))
            if parts[best] + parts[best + 1] not in self.score:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def fits(self, before: int, piece: int) -> bool:
        """Would merging leave the piece standing next to the one before?

        The parts at their common edge grow in order of score, as a piece
        scores below its parts. The two merge into something else if at some
        moment the parts that meet there form a piece that scores higher than
        the next merge of either; of equal ones, the leftmost comes first.
        """
        left, right = iter(self._last[before]), iter(self._first[piece])
        (a, until_a), (b, until_b) = next(left), next(right)
        while (joined := self.score.get(a + b)) is None or joined <= until_a or joined < until_b:
            if until_a == until_b == -np.inf:
                return True
            if until_a >= until_b:
                a, until_a = next(left)
            else:
                b, until_b = next(right)
        return False

    def _fits(self, before: int, piece: int) -> bool:
        if len(self._apart) >= PAIRS:
            self._apart.clear()
        fits = self._apart[before << 32 | piece] = self.fits(before, piece)
        return fits

    def stream(self, text: str) -> Iterator[list[int]]:
        """Ids of the text, in lists that are final when they appear."""
        # For every end in the window, the piece that ends there; none where a sign has no piece.
        last: dict[int, tuple[int, int]] = {}
        done, apart, due = 0, self._apart, 4 * self.reach
        for at, found in self._ends.iter(text):
            if at >= due:
                # Later pieces begin at one of these ends, all of which are settled.
                ends = set(range(at + 1 - self.reach, at + 1))
                while len(ends) > 1:
                    furthest = max(ends)
                    ends.remove(furthest)
                    ends.add(furthest - (last[furthest][1] if furthest in last else 1))
                (meet,) = ends
                if meet > done:
                    yield self._path(text, last, done, meet)
                    last = {i: piece for i, piece in last.items() if i >= meet}
                    done = meet
                due = at + self.reach
            if at + 1 in last:
                continue
            before = last.get(at + 1 - found[1])
            if before is not None:
                fits = apart.get(before[0] << 32 | found[0])
                if not (self._fits(before[0], found[0]) if fits is None else fits):
                    continue
            last[at + 1] = found
        yield self._path(text, last, done, len(text))

    def _path(self, text: str, last: dict[int, tuple[int, int]], start: int, end: int) -> list[int]:
        """Ids between two positions that the best path visits."""
        out: list[int] = []
        while end > start:
            if end in last:
                piece, size = last[end]
                out.append(piece)
                end -= size
            else:
                out += [self.byte[b] for b in reversed(text[end - 1].encode())]
                end -= 1
        return out[::-1]

    def _stay_apart(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each piece stays apart from the one before it; it does where there is none (-1)."""
        pair = before.astype(np.int64) << 31 | piece
        place = (pair.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PAIR_BITS)
        held = self._pairs[place]
        apart = (held & 1).astype(bool) | (before < 0)
        new = np.flatnonzero((held >> 1 != pair) & (before >= 0))
        if len(new):
            pairs, first, which = np.unique(pair[new], return_index=True, return_inverse=True)
            answers = np.array([self.fits(p >> 31, p & 0x7FFFFFFF) for p in pairs.tolist()])
            self._pairs[place[new[first]]] = pairs << 1 | answers
            apart[new] = answers[which]
        return apart

    def _side_by_side(self, words: pa.Array, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, and how many each has."""
        code = np.frombuffer(raw_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32)
        # A free place before each word and behind the last one keeps pieces within words.
        ends = np.cumsum(sizes + 1)
        inside = np.ones(ends[-1] + 1, bool)
        inside[ends], inside[0] = False, False
        signs = np.zeros(len(inside), np.int32)
        signs[inside] = self._tree.sign[code]
        start, end, piece = self._tree.find(signs)
        offset = (np.arange(len(inside)) - np.repeat(np.append(0, ends), np.append(sizes + 1, 1))).astype(np.uint16)
        order = np.argsort(offset[end], kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        cuts = np.searchsorted(offset[end], np.arange(1, sizes.max() + 2))
        # For every position, the piece that ends there; none where a sign has no piece.
        last = np.full(len(inside), -1, np.int32)
        for a, b in zip(cuts, cuts[1:]):
            apart = self._stay_apart(last[start[a:b] - 1], piece[a:b])
            last[end[a:b][apart]] = piece[a:b][apart]

        visited = np.zeros(len(inside), bool)
        at = ends - 1
        while len(at):
            visited[at] = True
            at = at - self._length[last[at]]
            at = at[inside[at]]
        ids, size = last[visited], visited.astype(np.int64)
        lacking = ids < 0
        if lacking.any():
            signs = code[visited[inside]][lacking]
            size[np.flatnonzero(visited)[lacking]] += (signs >= 0x80) + 0 + (signs >= 0x800) + (signs >= 0x10000)
            ids, lacking = np.repeat(ids, size[visited]), np.repeat(lacking, size[visited])
            data = np.frombuffer(signs.tobytes().decode("utf-32-le").encode(), np.uint8)
            ids[lacking] = np.array(self.byte, np.int32)[data]
        return ids, np.add.reduceat(size, ends - sizes - 1)

    def _words(self, words: pa.Array) -> pa.Array:
        """Ids of every word."""
        sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
        order = np.argsort(sizes, kind="stable")
        words, sizes = words.take(pa.array(order)), sizes[order]
        short = int(np.searchsorted(sizes, LONG, "right"))
        cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes[:short]) // BLOCK)) + 1).tolist(), short]
        found = [self._side_by_side(words[a:b], sizes[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]
        for word in words[short:]:
            ids = np.fromiter(chain.from_iterable(self.stream(word.as_py())), np.int32)
            found.append((ids, np.array([len(ids)])))
        ids, counts = (np.concatenate(part) for part in zip(*found))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(ids))
        return lists.take(pa.array(np.argsort(order)))

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Ids of every text; null and empty texts have none."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), " ", SPACE)
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(SPACE, texts, ""))
        data, offsets = raw_bytes(texts)
        if not len(data):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        # A word takes the space marks before it.
        mark = np.zeros(len(data) + 3, bool)
        a, b, c = SPACE.encode()
        mark[3:-2] = (data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c)
        begins = mark[3:] & ~mark[:-3] & (not self._crossing)
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
        ids = self._words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(np.searchsorted(starts, offsets))), ids.values)

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit numbers."""
        return self.encode_all(pa.array([text])).values.to_numpy().tobytes()

    def decode_all(self, ids: pa.Array) -> pa.Array:
        """The text of every list of ids; null counts as empty."""
        counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        data, offsets = raw_bytes(self._bytes.take(ids.flatten()).view(pa.large_string()))
        offsets = offsets[np.append(0, np.cumsum(counts))]
        # The space mark before the first word is no part of the text.
        first = offsets[:-1][np.diff(offsets) > 0]
        kept = np.ones(len(data), bool)
        kept[first[data[first] == 32]] = False
        offsets = np.append(0, np.cumsum(kept))[offsets]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[kept])]
        try:
            return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers).cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:  # Some bytes form no valid text.
            return pa.array([self.decode(i or []) for i in ids.to_pylist()], pa.string())

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that form no valid text become replacement marks."""
        out, pending = [], bytearray()
        for i in ids:
            if i in self.value:
                pending.append(self.value[i])
                continue
            if pending:
                out.append(pending.decode(errors="replace"))
                pending.clear()
            out.append(self.text[i])
        return "".join([*out, pending.decode(errors="replace")]).removeprefix(" ")


@lru_cache(maxsize=1)
def _coder(path: str) -> PieceCoder:
    return PieceCoder(path)


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    coder = _coder(path)
    for batch in all_chunks(batches, size=TEXT_BYTES):
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), coder.encode_all(batch.column("text"))], names=["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    coder = _coder(path)
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            part = batch.slice(start, 200)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), coder.decode_all(part.column("ids"))], names=["doc_id", "text"])


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """doc_id and ids of every row, by the model file at a path all workers have.

    Null and empty texts have no ids. Repeated rows are each encoded; other
    columns are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(lambda batches: _encoded(batches, model), "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id and text of every row of ids.

    Gives back what was encoded, but for space marks (U+2581) in the text,
    which become spaces, and null, which becomes empty.
    """
    rows = encoded.select(F.col("doc_id").cast("long"), "ids")
    return rows.mapInArrow(lambda batches: _decoded(batches, model), "doc_id long, text string")


def _checked(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    coder = _coder(path)
    for batch in all_chunks(batches, size=TEXT_BYTES):
        ids = coder.encode_all(batch.column("text"))
        same = pc.equal(coder.decode_all(ids), pc.fill_null(batch.column("text"), ""))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, same], names=["doc_id", "ids", "restored"])


def round_trip(docs: DataFrame, model: str) -> DataFrame:
    """Like encode_pieces, with restored: does decoding the ids give back the text?"""
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(lambda batches: _checked(batches, model), "doc_id long, ids array<int>, restored boolean")


def model_path(model: str = MODEL) -> str:
    """Path of a model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], model)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every document, and whether decoding them gives back its text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return round_trip(docs, model_path())
