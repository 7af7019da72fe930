"""Sampled segmentations of texts into the pieces of a SentencePiece model.

A text is seen as units: a run of spaces with the characters up to the next one.
The text gets one more space in front, as the model's own encoder does. Over each
unit's lattice of pieces a forward pass sums up the probability of all ways to
reach each byte. Then pieces are drawn from the end backwards, each in
proportion to the ways that lead to it. Draws depend only on the row's key, the
unit's place and the seed, so every rerun gives the same segmentation.

A piece's probability falls with its rank in the vocabulary. A character that is
no piece can be written as single bytes, so each text can be encoded and comes
back byte for byte, including line breaks, runs of spaces and the character that the model's files
write for a space. Every piece of the vocabulary can be drawn, but for control
pieces.

A null text has null pieces and decodes to null; an empty one has none.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from logloom.llm.textbytes import mix, slices, span_hasher, span_hashes

TABLE_BITS = 20
SEED = 17
#: Bytes of text that share one lattice of distinct units.
SLICE_BYTES = 1 << 18
#: Rows whose pieces are held at a time.
BATCH_ROWS = 512
#: With so few units left that go on, they are followed byte by byte instead of together.
FEW_UNITS = 16
#: The log weight of single bytes for a character that is a piece: their probability is 0.
_NEVER = -1e4
_SPACE = 32
_BYTES = mix(np.arange(1001, 1257, dtype=np.uint64))


class Pieces(NamedTuple):
    """The vocabulary: bytes of each id, a hash table of drawable pieces, and their log probabilities.

    A piece whose slot is taken stands in the next free one, at most ``probes``
    slots on; ``longest`` is the most bytes of a piece.
    """

    texts: list[bytes]
    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    single: np.ndarray
    probes: int
    longest: int

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece of each hash, or -1."""
        slot = (hashes >> np.uint64(64 - TABLE_BITS)).view(np.int64)
        found = np.where(self.keys[slot] == hashes, self.ids[slot], -1)
        left = np.flatnonzero((found < 0) & (self.ids[slot] >= 0))
        for step in range(1, self.probes + 1):
            here = slot[left] + step
            same = self.keys[here] == hashes[left]
            found[left[same]] = self.ids[here[same]]
            left = left[~same & (self.ids[here] >= 0)]
        return found


def load_pieces(path: str) -> Pieces:
    """Read a ``.model`` file with byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts, drawable, single = [], [], np.full(256, -1, np.int32)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            texts.append(bytes([int(piece[3:5], 16)]))
            single[texts[-1][0]] = i
            continue
        special = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        texts.append(b"" if special else piece.replace("▁", " ").encode())
        if texts[-1]:
            drawable.append(i)
    if (single < 0).any():
        raise ValueError(f"{path} has no piece for some bytes, so texts might not come back whole")
    if any(b" " in texts[i].lstrip(b" ") for i in drawable):
        raise ValueError(f"{path} has pieces that go on after a space, which no unit of a text holds")
    data = np.frombuffer(b"".join(texts[i] for i in drawable), np.uint8)
    ends = np.cumsum([len(texts[i]) for i in drawable])
    hashes = span_hashes(data, ends - [len(texts[i]) for i in drawable], ends, _BYTES)
    # Pieces pushed on from the last slots have room behind them.
    size, probes = (1 << TABLE_BITS) + len(drawable) + 1, 0
    keys, ids = np.zeros(size, np.uint64), np.full(size, -1, np.int32)
    for piece, key in zip(drawable, hashes.tolist()):
        slot = first = key >> (64 - TABLE_BITS)
        while ids[slot] >= 0:
            slot += 1
        keys[slot], ids[slot], probes = key, piece, max(probes, slot - first)
    scores = -np.log(np.arange(len(texts)) + 10.0)
    return Pieces(texts, keys, ids, scores.astype(np.float32), single, probes, max(map(len, texts)))


class Lattice(NamedTuple):
    """The pieces that can end at each byte of the units, as edges sorted by that byte.

    ``chances`` runs on over all edges: those of byte ``i`` share the range from i to i + 1.
    """

    first: np.ndarray
    place: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray
    chances: np.ndarray


def _characters_known(data: np.ndarray, at: np.ndarray, size: int, known: np.ndarray) -> np.ndarray:
    """Which of the known pieces of ``size`` bytes that end at ``at`` are one character."""
    lead = data[at[known] + 1 - size]
    return known[(lead >= 0xC0) & (1 + (lead >= 0xC0).astype(int) + (lead >= 0xE0) + (lead >= 0xF0) == size)]


def _follow_one_by_one(first: np.ndarray, before: np.ndarray, begins: np.ndarray, ways: np.ndarray, reached: np.ndarray, start: int) -> None:
    """The forward pass from byte ``start`` on, for lattices that are long and thin."""
    low = first[start]
    sums, bounds = reached.tolist(), (first[start:] - low).tolist()
    own, back, new = ways[low:].tolist(), before[low:].tolist(), begins[low:].tolist()
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), start):
        for e in range(a, b):
            if not new[e]:
                own[e] += sums[back[e]]
        top = max(own[a:b])
        sums[i] = top + math.log(sum(math.exp(x - top) for x in own[a:b]))
    ways[low:], reached[start:] = own, sums[start:]


def _lattice(data: np.ndarray, hashes, starts: np.ndarray, length: np.ndarray, pieces: Pieces) -> Lattice:
    offset = np.cumsum(length) - length
    inside = np.arange(length.sum()) - np.repeat(offset, length)
    at = np.arange(length.sum()) + np.repeat(starts - offset, length)
    order = np.argsort(inside.astype(np.int16) if length.max(initial=0) < 1 << 15 else inside, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    ends, ids, sizes, here = [], [], [], np.arange(len(at))
    covered = np.zeros(len(at), bool)
    for size in range(1, min(pieces.longest, length.max(initial=0)) + 1):
        here = here[inside[here] >= size - 1]
        found = pieces.find(hashes(at[here] + 1 - size, at[here] + 1))
        known = found >= 0
        if size == 1:
            ids.append(np.where(known, found, pieces.single[data[at]]))
            ends.append(place[here])
        else:
            ids.append(found[known])
            ends.append(place[here[known]])
            if size <= 4:
                whole = _characters_known(data, at, size, here[known])
                for i in range(size):
                    covered[whole - i] = True
        sizes.append(np.full(len(ids[-1]), size))
    weights = [pieces.scores[i].astype(np.float64) for i in ids]
    if weights:
        weights[0][covered] = _NEVER
    inside = inside[order]
    levels = np.searchsorted(inside, np.arange(length.max(initial=0) + 1))
    ends, ids, sizes, ways = map(np.concatenate, (ends, ids, sizes, weights)) if ends else (*(np.zeros(0, np.int64),) * 3, np.zeros(0))
    by_end = np.argsort(ends, kind="stable")
    ends, ids, sizes, ways = ends[by_end], ids[by_end], sizes[by_end], ways[by_end]
    first = np.concatenate([[0], np.cumsum(np.bincount(ends, minlength=len(at)))])
    before = place[order[ends] - np.minimum(sizes, inside[ends])]
    reached = np.zeros(len(at))
    for low, high in zip(levels[:-1], levels[1:]):
        if high - low <= FEW_UNITS:
            _follow_one_by_one(first, before, sizes > inside[ends], ways, reached, low)
            break
        edges = slice(first[low], first[high])
        ways[edges] += np.where(sizes[edges] <= inside[low], reached[before[edges]], 0)
        top = np.maximum.reduceat(ways[edges], first[low:high] - first[low])
        sums = np.add.reduceat(np.exp(ways[edges] - np.repeat(top, np.diff(first[low:high + 1]))), first[low:high] - first[low])
        reached[low:high] = top + np.log(sums)
    return Lattice(first, place, ids, sizes, np.cumsum(np.exp(ways - reached[ends])))


def _draw_one_by_one(lattice: Lattice, begin: int, left: int, draw: int) -> tuple[list[int], list[int]]:
    """The pieces of the first ``left`` bytes of a unit, last one first, and where each begins."""
    place = lattice.place[begin:begin + left].tolist()
    drawn, bytes_left = [], []
    while left:
        draw = _mix_one(draw + 1 & _MASK)
        end = place[left - 1]
        edge, last = int(lattice.first[end]), int(lattice.first[end + 1]) - 1
        target = end + (draw >> 11) / 2.0**53
        while edge < last and lattice.chances[edge] <= target:
            edge += 1
        drawn.append(int(lattice.ids[edge]))
        left -= int(lattice.sizes[edge])
        bytes_left.append(left)
    return drawn, bytes_left


_MASK = (1 << 64) - 1


def _mix_one(x: int) -> int:
    """``mix`` for a single number."""
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 & _MASK
    x = (x ^ x >> 27) * 0x94D049BB133111EB & _MASK
    return x ^ x >> 31


def sample_pieces(texts: pa.Array, keys: np.ndarray, pieces: Pieces, seed: int = SEED) -> pa.Array:
    """The sampled piece ids of each text; ``keys`` are whole numbers that name the rows."""
    values, sizes = [np.zeros(0, np.int32)], []
    for part in slices(texts, SLICE_BYTES):
        n, width = part.last - part.first, np.diff(part.bounds)
        filled = width > 0
        extra = np.cumsum(filled)
        data = np.full(len(part.data) + extra[-1], _SPACE, np.uint8)
        data[np.arange(len(part.data)) + np.repeat(extra, width)] = part.data
        bounds = part.bounds + np.concatenate([[0], extra])
        begins = data == _SPACE
        begins[1:] &= ~begins[:-1]
        begins[bounds[:-1][filled]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        rows = np.searchsorted(starts, bounds)
        own = np.repeat(np.arange(n), np.diff(rows))
        hashes = span_hasher(data, _BYTES)
        _, first, unit = np.unique(hashes(starts, ends), return_index=True, return_inverse=True)
        length = (ends - starts)[first]
        lattice = _lattice(data, hashes, starts[first], length, pieces)
        begin = (np.cumsum(length) - length)[unit]
        left = ends - starts
        draw = mix(mix(keys[part.first:part.last].astype(np.uint64) + mix(np.full(1, seed, np.uint64)))[own] + (np.arange(len(own)) - rows[:-1][own]).astype(np.uint64))
        found, where, active = [], [], np.arange(len(starts))
        while len(active) > FEW_UNITS:
            draw = mix(draw + np.uint64(1))
            end = lattice.place[begin[active] + left[active] - 1]
            target = end + (draw >> np.uint64(11)) / 2.0**53
            edge, last, pending = lattice.first[end], lattice.first[end + 1] - 1, np.arange(len(end))
            while len(pending):
                pending = pending[(lattice.chances[edge[pending]] <= target[pending]) & (edge[pending] < last[pending])]
                edge[pending] += 1
            found.append(lattice.ids[edge])
            left[active] -= lattice.sizes[edge]
            where.append(starts[active] + left[active])
            keep = left[active] > 0
            active, draw = active[keep], draw[keep]
        for unit_at, state in zip(active.tolist(), draw.tolist()):
            drawn, bytes_left = _draw_one_by_one(lattice, int(begin[unit_at]), int(left[unit_at]), state)
            found.append(np.array(drawn, np.int32))
            where.append(starts[unit_at] + np.array(bytes_left, np.int64))
        where = np.concatenate([np.zeros(0, np.int64), *where])
        order = np.argsort(where)
        values.append(np.concatenate([np.zeros(0, np.int32), *found])[order])
        sizes.append(np.diff(np.searchsorted(where[order], bounds)))
    offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values)), mask=texts.is_null())


def decode_pieces(ids: pa.Array, texts: list[bytes]) -> pa.Array:
    """The texts that piece ids stand for."""
    table = pa.array(texts, pa.binary())
    flat = table.take(ids.flatten())
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)
    ends = np.frombuffer(flat.buffers()[1], np.int32, len(flat) + 1) if len(flat) else np.zeros(1, np.int32)
    counts = ids.value_lengths().fill_null(0).to_numpy()
    bounds = ends[np.concatenate([[0], np.cumsum(counts)])].astype(np.int64)
    keep = np.ones(bounds[-1], bool)
    keep[bounds[:-1][counts > 0]] = False
    offsets = bounds - np.concatenate([[0], np.cumsum(counts > 0)])
    known = np.packbits(ids.is_valid().to_numpy(zero_copy_only=False), bitorder="little")
    return pa.Array.from_buffers(pa.large_string(), len(ids), [pa.py_buffer(known), pa.py_buffer(offsets), pa.py_buffer(data[:bounds[-1]][keep])]).cast(pa.string())


def encode(docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text", name: str = "pieces", seed: int = SEED, check: str | None = None) -> DataFrame:
    """``docs`` with ``text`` replaced by ``name``, an array of sampled piece ids.

    ``doc_id`` is a whole number or null; rows with equal keys and texts are
    segmented alike. Another column called ``name`` is replaced. ``check`` names
    a further column that tells whether the pieces decode to the very same text.
    """
    docs = docs.drop(*(c for c in (name, check) if c and c != text))
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))
    key, body = docs.columns.index(doc_id), docs.columns.index(text)

    def run(batches):
        for batch in (whole.slice(i, BATCH_ROWS) for whole in batches for i in range(0, whole.num_rows, BATCH_ROWS)):
            keys = batch.column(key).cast(pa.int64()).fill_null(-1).to_numpy()
            columns = list(batch.columns)
            columns[body] = sample_pieces(batch.column(body), keys, shared.value, seed)
            names = [name if i == body else c for i, c in enumerate(batch.schema.names)]
            if check:
                before, after = batch.column(body), decode_pieces(columns[body], shared.value.texts)
                columns.append(pc.and_(pc.equal(before.fill_null(""), after.fill_null("")), pc.equal(before.is_null(), after.is_null())))
                names.append(check)
            yield pa.RecordBatch.from_arrays(columns, names)

    fields = [StructField(name, ArrayType(IntegerType())) if i == body else f for i, f in enumerate(docs.schema.fields)]
    fields += [StructField(check, BooleanType())] if check else []
    return docs.mapInArrow(run, StructType(fields))


def decode(encoded: DataFrame, model_path: str, name: str = "pieces", text: str = "text") -> DataFrame:
    """``encoded`` with a column ``text`` made from the piece ids in ``name``."""
    encoded = encoded.drop(text) if name != text else encoded
    shared = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_path).texts)
    place = encoded.columns.index(name)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, decode_pieces(batch.column(place), shared.value)], [*batch.schema.names, text])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField(text, StringType())]))
