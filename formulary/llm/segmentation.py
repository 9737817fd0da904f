"""Sample distinct SentencePiece segmentations of whole texts, without replacement.

All segmentations of a text form a lattice whose edges are pieces.  Adding Gumbel noise to
the log-probability of every segmentation and taking the k largest draws k of them without
replacement.  The lattice is never listed: the largest noisy value below any point of it can
be drawn from the total probability there, so a best-first (A-star) search, ordered by
these values, reaches the k best paths directly.  Every path it takes off the queue leaves
behind the alternatives at each of its steps, with values that may not exceed its own.

A piece never holds a space except at its start, so the lattice of a text is the chain of the
lattices of its words.  These are made once per distinct word and kept from one slice of
texts to the next, since common words return in all of them.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formulary.llm.words import mix

SPACE = "▁"
SAMPLES = 2
#: Characters of text that are worked on together.
SLICE_CHARS = 1 << 19
#: Nodes of kept lattices beyond which a process starts anew, so that they stay below some 30 MB.
KEPT_NODES = 1 << 19
#: The logarithm of the noise spans less than this, so a group of segmentations that is less likely by more cannot come first.
NOISE_SPAN = 42.0


class Pieces:
    """The pieces of a SentencePiece model, ready to find in many words at once.

    Files of the byte-pair kind score pieces by rank.  Their chance is then taken as
    proportional to 1 / rank, as Zipf's law has it.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        names = [model.id_to_piece(i) for i in range(len(model))]
        scores = [model.get_score(i) for i in range(len(model))]
        ranked = min(scores) < -1000
        self.bytes = np.zeros(256, dtype=np.int64)
        starts: dict[str, tuple[int, float]] = {}
        for i, (name, score) in enumerate(zip(names, scores)):
            if model.is_byte(i):
                self.bytes[int(name[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or SPACE in name[1:]):
                starts |= {name[:k]: starts.get(name[:k], (-1, 0.0)) for k in range(1, len(name))}
                starts[name] = (i, -math.log(1 - score) if ranked else score)
        self.longest = max(map(len, starts))
        hashes = np.zeros(len(starts), dtype=np.uint64)
        for k in range(self.longest):
            own = np.array([ord(p[k]) if k < len(p) else 0 for p in starts], dtype=np.uint64)
            hashes = np.where(own > 0, mix(hashes + own), hashes)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        # The hashes with the same leading bits lie between two neighbours of this table.
        self.slots = np.searchsorted(self.hashes >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64)).astype(np.int32)
        self.fullest = int(np.diff(self.slots).max())
        self.piece = np.array([v[0] for v in starts.values()], dtype=np.int64)[order]
        self.weight = np.array([v[1] for v in starts.values()])[order]
        self.raw = pa.array([bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(names)], pa.large_binary())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are those of a piece or its beginning, and the row of each that is."""
        slot = (hashes >> np.uint64(44)).astype(np.int32)
        row = self.slots[slot]
        at = np.flatnonzero(row < self.slots[slot + 1])
        row, wanted = row[at], hashes[at]
        for _ in range(self.fullest - 1):
            row += self.hashes[row] < wanted
            np.minimum(row, len(self.hashes) - 1, out=row)
        known = self.hashes[row] == wanted
        return at[known], row[known]


@dataclass
class Lattices:
    """Lattices of distinct words.  Every character is a node; edges are sorted by node.

    An edge leads to node ``to`` (-1: the word ends), stands for ``piece`` and has a chance among the
    edges of its node.  ``upto`` adds up the chances of all edges so far, one for each node.
    A negative piece is a character that is spelt in several bytes.
    """

    first: np.ndarray
    node_edge: np.ndarray
    to: np.ndarray
    piece: np.ndarray
    chance: np.ndarray
    upto: np.ndarray


def lattices_of(pieces: Pieces, words: list[str]) -> Lattices:
    """Find every piece in every word, and add up the probability of all ways to the word's end."""
    chars = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    end = np.repeat(np.cumsum(sizes), sizes)
    first = np.cumsum(sizes) - sizes
    inner = chars == ord(SPACE)  # the space sign may stand in a text itself
    inner[first] = False
    at = np.flatnonzero(~inner)
    hashes, found = np.zeros(len(at), dtype=np.uint64), []
    for size in range(1, pieces.longest + 1):
        inside = at + size <= end[at]
        at = at[inside]
        hashes = mix(hashes[inside] + chars[at + size - 1])
        known, row = pieces.find(hashes)
        at, hashes = at[known], hashes[known]
        whole = pieces.piece[row] >= 0
        found.append((at[whole], at[whole] + size, pieces.piece[row[whole]], pieces.weight[row[whole]]))
    node, to, piece, weight = (np.concatenate(c) for c in zip(*found[::-1]))  # the longest pieces first: they are the likeliest
    bare = np.ones(len(chars), dtype=bool)
    bare[node] = False
    bare = np.flatnonzero(bare)
    spelt = chars[bare].astype(np.int64)
    node, to, weight = np.append(node, bare), np.append(to, bare + 1), np.append(weight, np.zeros(len(bare)))
    piece = np.append(piece, np.where(spelt < 128, pieces.bytes[np.minimum(spelt, 127)], -spelt))
    order = np.argsort(node, kind="stable")
    node, to, piece, weight = node[order], to[order], piece[order], weight[order]
    left = end[node] - node
    to = np.where(to == end[node], -1, to)
    mass = np.zeros(len(chars) + 1)  # the last entry is for to == -1: nothing is left to spell
    by_left = np.argsort(left.astype(np.uint16) if left.max(initial=0) < 1 << 16 else left, kind="stable")
    cuts = np.flatnonzero(np.diff(left[by_left], prepend=0, append=-1))
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        own = by_left[lo:hi]
        heads = np.flatnonzero(np.diff(node[own], prepend=-1))
        mass[node[own[heads]]] = np.logaddexp.reduceat(weight[own] + mass[to[own]], heads)
    chance = np.exp(weight + mass[to] - mass[node])
    node_edge = np.searchsorted(node, np.arange(len(chars) + 1))
    total = np.concatenate(([0.0], np.cumsum(chance)))
    upto = node + (total[1:] - total[node_edge[node]])
    upto[node_edge[1:] - 1] = np.arange(1, len(chars) + 1)
    return Lattices(first, node_edge.astype(np.int32), to.astype(np.int32), piece.astype(np.int32), chance, upto)


class WordLattices:
    """The lattices of all words met so far, found by word."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.first, self.lattices = pieces, {}, None

    def starts(self, words: list[str]) -> np.ndarray:
        """The first node of each word; lattices that are missing are added."""
        if self.lattices is not None and len(self.lattices.node_edge) > KEPT_NODES:
            self.first, self.lattices = {}, None
        new = list(set(words).difference(self.first))
        if new or self.lattices is None:
            made = lattices_of(self.pieces, [SPACE + w for w in new])
            if self.lattices is not None:
                made = _joined(self.lattices, made)
            self.first.update(zip(new, made.first.tolist()))
            self.lattices = made
        return np.fromiter(map(self.first.__getitem__, words), dtype=np.int32, count=len(words))


def _joined(kept: Lattices, new: Lattices) -> Lattices:
    """Both sets of lattices in one, with ``first`` for the new words only."""
    nodes, edges = len(kept.node_edge) - 1, len(kept.to)
    return Lattices(
        new.first + nodes,
        np.concatenate((kept.node_edge[:-1], new.node_edge + edges), dtype=np.int32),
        np.concatenate((kept.to, np.where(new.to < 0, -1, new.to + nodes)), dtype=np.int32),
        np.concatenate((kept.piece, new.piece)),
        np.concatenate((kept.chance, new.chance)),
        np.concatenate((kept.upto, new.upto + nodes)),
    )


def _uniform(keys: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, neither included, that the keys fix."""
    return ((mix(keys) >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)


def _chosen(nodes: np.ndarray, noise: np.ndarray, lattices: Lattices) -> np.ndarray:
    """An edge of each node, by where its noise lies among the summed chances."""
    mark = np.minimum(nodes + noise, np.nextafter(nodes + 1.0, 0))  # rounding must not lead to the next node
    edge = lattices.node_edge[nodes]
    beyond = np.flatnonzero(lattices.upto[edge] <= mark)
    while len(beyond):
        edge[beyond] += 1
        beyond = beyond[lattices.upto[edge[beyond]] <= mark[beyond]]
    return edge


def _walk(nodes: np.ndarray, keys: np.ndarray, lattices: Lattices) -> tuple[np.ndarray, np.ndarray]:
    """Random edges from each node to the end of its word: edges in order, and how many each has."""
    order = np.argsort(nodes, kind="stable")  # equal words together read the same memory
    now, own, steps = nodes[order], order, []
    while True:
        going = now >= 0
        now, own = now[going], own[going]
        if not len(now):
            break
        edge = _chosen(now, _uniform(keys[own] + np.uint64(len(steps))), lattices)
        steps.append((own, edge))
        now = lattices.to[edge]
    count = np.zeros(len(nodes), dtype=np.int64)
    for own, _ in steps:
        count[own] += 1
    first, out = np.cumsum(count) - count, np.zeros(int(count.sum()), dtype=np.int64)
    for k, (own, edge) in enumerate(steps):
        out[first[own] + k] = edge
    return out, count


class _Search:
    """The queue of one text: groups of segmentations that share their first pieces.

    An entry holds the group's largest noisy value, the path and step where it leaves that
    path, and the edges already taken there.
    """

    def __init__(self, key: int):
        self.key, self.paths, self.queue, self.values = key, [], [], []

    def add_path(self, edges: np.ndarray, counts: np.ndarray, value: float, since: int, most: int, lattices: Lattices) -> None:
        """Take a path off the queue and queue what leaves it at step ``since`` or later."""
        number, size = len(self.paths), 64
        self.paths.append((edges, counts))
        self.values.append(value)
        while True:
            own = lattices.chance[edges[: since + size]]
            before = np.concatenate(([0.0], np.cumsum(np.log(own))))
            steps = since + np.flatnonzero(own[since:] < 1)
            mass = before[steps] + np.log1p(-own[steps])
            if since + size >= len(edges) or (len(mass) >= most and before[-1] < np.partition(mass, -most)[-most] - NOISE_SPAN):
                break
            size *= 4
        if len(steps):
            noise = _uniform(mix(np.array([self.key], dtype=np.uint64) + np.uint64(number + 1)) + steps.astype(np.uint64))
            values = _below(value, mass, noise)
            for i in np.argsort(-values)[:most].tolist():
                heapq.heappush(self.queue, (-float(values[i]), number, int(steps[i]), (int(edges[steps[i]]),), float(before[steps[i]])))

    def leave(self, lattices: Lattices) -> tuple[float, int, int, int]:
        """Take the best group; choose its edge.  Returns its value, path, step and the edge."""
        node_edge, chance = lattices.node_edge, lattices.chance
        value, number, step, taken, before = heapq.heappop(self.queue)
        node = int(np.searchsorted(node_edge, np.int32(taken[0]), side="right")) - 1
        free = [e for e in range(node_edge[node], node_edge[node + 1]) if e not in taken]
        sums = np.cumsum(chance[free])
        noise = _uniform(np.array([self.key, self.key + 1], dtype=np.uint64) + np.uint64((len(self.paths) << 32) + 7))
        edge = free[min(int(np.searchsorted(sums, noise[0] * sums[-1], side="right")), len(free) - 1)]
        if len(free) > 1:
            rest = sum(chance[e] for e in free if e != edge)
            heapq.heappush(self.queue, (-float(_below(-value, before + math.log(rest), noise[1])), number, step, (*taken, edge), before))
        return -value, number, step, edge


def _below(most: float, log_mass: np.ndarray | float, noise: np.ndarray | float) -> np.ndarray:
    """Largest noisy value of a group of total probability exp(log_mass), given that it is below ``most``."""
    return -np.logaddexp(-most, np.log(-np.log(noise)) - log_mass)


def sample_texts(known: WordLattices, texts: list[str], seeds: np.ndarray, samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``samples`` distinct segmentations: pieces, log-probability, log of the inclusion chance."""
    split = [t.split(" ") if t else [] for t in texts]
    nodes = np.split(known.starts(list(chain.from_iterable(split))), np.cumsum([len(w) for w in split])[:-1])
    lattices, model = known.lattices, known.pieces
    del split
    keys = mix(seeds.astype(np.uint64))
    searches = [_Search(k) for k in keys.tolist()]
    # The first path of each text starts at its first word; later ones where they leave another path.
    todo = [(i, -math.log(-math.log(u)), np.zeros(0, np.int64), np.zeros(0, np.int64), 0, nodes[i]) for i, u in enumerate(_uniform(keys).tolist())]
    for number in range(samples):
        if todo:
            sizes = np.array([len(t[5]) for t in todo])
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            round_keys = mix(keys[[t[0] for t in todo]] + np.uint64(number + 1000))
            edges, counts = _walk(np.concatenate([t[5] for t in todo]), mix(np.repeat(round_keys, sizes) + within.astype(np.uint64)), lattices)
            word, step = 0, 0
            for (i, value, head, head_counts, since, own), size in zip(todo, sizes.tolist()):
                new_counts = counts[word : word + size].copy()
                steps = int(new_counts.sum())
                path = np.concatenate((head, edges[step : step + steps]))
                word, step = word + size, step + steps
                if len(head):  # the word in which the path leaves its parent has pieces already
                    new_counts[0] += len(head) - int(head_counts.sum())
                searches[i].add_path(path, np.concatenate((head_counts, new_counts)), value, since, samples + 1, lattices)
        todo = []
        for i, search in enumerate(searches if number + 1 < samples else []):
            if search.queue:
                value, parent, at, edge = search.leave(lattices)
                path, path_counts = search.paths[parent]
                word_at = int(np.searchsorted(np.cumsum(path_counts), at, side="right"))
                rest = np.concatenate(([lattices.to[edge]], nodes[i][word_at + 1 :]))
                todo.append((i, value, np.append(path[:at], edge), path_counts[:word_at], at + 1, rest))
    out = []
    for search in searches:
        next_value = -search.queue[0][0] if search.queue else -math.inf
        found = []
        for path, _ in search.paths:
            log_chance = float(np.log(lattices.chance[path]).sum())
            over = log_chance - next_value
            inclusion = over if over < -30 else math.log(-math.expm1(-math.exp(min(over, 700.0))))
            found.append((_spelt(model, lattices.piece[path]), log_chance, inclusion))
        out.append(found)
    return out


def _spelt(model: Pieces, pieces: np.ndarray) -> np.ndarray:
    """Pieces with characters that have none replaced by their bytes."""
    if not len(pieces) or pieces.min() >= 0:
        return pieces
    parts = np.split(pieces, np.flatnonzero(pieces < 0))
    return np.concatenate([parts[0], *(np.append(model.bytes[list(chr(-p[0]).encode())], p[1:]) for p in parts[1:])])


def encode_samples(docs: DataFrame, model_file: str, samples: int = SAMPLES, seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``samples`` distinct segmentations per document, the likelier to be drawn the likelier they are.

    Columns: doc_id, sample (from 0), pieces, log_probability, log_inclusion (the logarithm of the
    chance to be among the samples, given the first value that is not) and restored (whether the
    pieces decode to the text).  The noise follows from ``seed`` and the id, so reruns and
    repeated rows get equal samples.  NULL and empty texts have one segmentation, without pieces;
    a text with fewer segmentations than asked for gets them all.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordLattices(Pieces(model_file))
        for batch in batches:
            lo = 0
            sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(1)])
            while lo < batch.num_rows:
                hi = max(lo + 1, int(np.searchsorted(sizes, (sizes[lo - 1] if lo else 0) + SLICE_CHARS, side="right")))
                texts = [t or "" for t in batch.column(1).slice(lo, hi - lo).to_pylist()]
                found = sample_texts(known, texts, batch.column(2).slice(lo, hi - lo).to_numpy(), samples)
                at, number, pieces, chances, inclusions = zip(*((i, k, *s) for i, own in enumerate(found) for k, s in enumerate(own)))
                restored = [t == texts[i] for i, t in zip(at, decoded(known.pieces.raw, pieces))]
                at = np.array(at) + lo
                ends = np.concatenate(([0], np.cumsum([len(p) for p in pieces]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), pa.array(number, pa.int32()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(pieces).astype(np.int32))),
                     pa.array(chances, pa.float64()), pa.array(inclusions, pa.float64()), pa.array(restored)],
                    names=["doc_id", "sample", "pieces", "log_probability", "log_inclusion", "restored"],
                )
                lo = hi

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(F.lit(seed), doc_id).alias("seed"))
    return rows.mapInArrow(encode, f"doc_id {kind}, sample int, pieces array<int>, log_probability double, log_inclusion double, restored boolean")


def decoded(raw: pa.Array, encoded: Sequence[np.ndarray]) -> Iterator[str]:
    """The text of each run of pieces, given the bytes of each piece; the first piece's leading space is not part of it."""
    for pieces in encoded:
        spelt = raw.take(pa.array(pieces))
        yield spelt.buffers()[2].to_pybytes()[1:].decode() if len(pieces) else ""
