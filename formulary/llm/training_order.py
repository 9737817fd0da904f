"""Write token sequences to disk in the order in which training will read them.

Documents are encoded and packed into sequences of one length.  A keyed Feistel
permutation gives each sequence its global slot: it maps the numbers below the next
power of four one to one, and numbers that land beyond the last sequence are mapped again
until they fall inside (cycle-walking).  So the order looks random, is known from
the key alone, and needs no sort by random numbers.  Slots are cut into
ranges; each range is one file in which every sequence takes the same number of
bytes.  A training run reads files from start to end and resumes at any slot by its offset.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formulary.llm.storage import stored
from formulary.llm.words import mix

SEQUENCE_TOKENS = 2048
SEQUENCES_PER_SHARD = 4096
ROUNDS = 6
#: Encoded words a task remembers at most.
REMEMBERED = 300_000
#: How text is split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slot of each index below ``size``; a one-to-one map that ``key`` chooses."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)) * np.uint64(ROUNDS + 1))
    out = np.asarray(index, dtype=np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


class WordEncoder(dict):
    """Byte-pair encoding of whole texts that remembers the tokens of words.

    A space before a word always starts a new piece of the split pattern, so
    texts can be encoded word by word.  Where white space follows white space that is
    not certain, and the text is encoded in one go.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = np.array([len(ranks)], dtype=np.uint16).tobytes()

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype=np.uint16).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = out = self.whole(" " + word)
        return out

    def tokens(self, text: str) -> bytes:
        if re.search(r"\s ", text):
            return self.whole(text)
        first, *words = text.split(" ")
        return self.whole(first) + b"".join([self[w] for w in words])


def packed_sequences(docs: DataFrame, ranks_file: str, doc_id: str = "doc_id", text: str = "text", length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of exactly ``length`` two-byte tokens, as a stored table.

    A task joins its documents, each followed by the end token, and cuts them evenly;
    end tokens fill its last sequence.  NULL and empty texts add only an end token.
    Columns: part and number (the place in the table), doc_ids, n_tokens and tokens.
    """
    kind = docs.schema[doc_id].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, size, number = WordEncoder(ranks_file), 2 * length, 0
        part = TaskContext.get().partitionId()
        open_, ids = bytearray(), []
        rows: list[tuple] = []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            part_, number_, ids_, n, tokens = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(part_, pa.int32()), pa.array(number_, pa.int64()), pa.array(ids_, pa.list_(id_type)), pa.array(n, pa.int32()), pa.array(tokens, pa.binary())],
                                              names=["part", "number", "doc_ids", "n_tokens", "tokens"])

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field(0).type
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                open_ += encoder.tokens(t.as_py() or "") + encoder.end
                ids.append(i)
                at = 0
                while len(open_) - at >= size:
                    rows.append((part, number, ids, length, bytes(open_[at : at + size])))
                    number, at = number + 1, at + size
                    ids = [i] if len(open_) > at else []
                del open_[:at]
                if len(rows) >= 1000:
                    yield batch_of(rows)
                    rows = []
        if open_:
            rows.append((part, number, ids, len(open_) // 2, bytes(open_) + encoder.end * (length - len(open_) // 2)))
        if rows:
            yield batch_of(rows)

    schema = f"part int, number long, doc_ids array<{kind.simpleString()}>, n_tokens int, tokens binary"
    return stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(pack, schema), "sequences")


def write_in_order(sequences: DataFrame, folder: str, key: int, per_shard: int = SEQUENCES_PER_SHARD) -> DataFrame:
    """Write sequences below ``folder`` by slot; returns where each one went.

    Shard k holds slots k * per_shard onwards.  A shard is written to a temporary name
    and renamed when whole, so a task that runs again replaces it by an equal one.
    """
    counts = sequences.groupBy("part").agg(F.count("*").alias("n")).orderBy("part").toPandas()
    total = int(counts["n"].sum())
    first = np.zeros(int(counts["part"].max() if total else 0) + 1, dtype=np.int64)
    first[counts["part"]] = np.cumsum(counts["n"]) - counts["n"]

    kind = sequences.schema["doc_ids"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor()
        for batch in batches:
            slot = permuted(first[batch.column(0).to_numpy()] + batch.column(1).to_numpy(), total, key)
            packed = pa.array([packer.compress(t.as_buffer()) for t in batch.column(4)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array((slot // per_shard).astype(np.int32)), pa.array(slot), batch.column(2), batch.column(3), packed], names=["shard", "slot", "doc_ids", "n_tokens", "packed"])

    # Tokens travel compressed: they are most of what the shuffle writes.
    placed = sequences.mapInArrow(place, f"shard int, slot long, doc_ids {kind}, n_tokens int, packed binary")
    placed = placed.repartition(total // per_shard + 1, "shard").sortWithinPartitions("slot")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pafs.FileSystem.from_uri(folder)
        files.create_dir(base)
        now, out, held, unpacker = None, None, "", zstandard.ZstdDecompressor()

        def close() -> None:
            if out is not None:
                out.close()
                files.move(held, shard_path(base, now))

        for batch in batches:
            for shard, tokens in zip(batch.column(0).to_pylist(), batch.column(4)):
                if shard != now:
                    close()
                    now, held = shard, f"{base}/{uuid.uuid4().hex}.tmp"
                    out = files.open_output_stream(held, compression=None)
                out.write(unpacker.decompress(tokens.as_buffer()))
            yield batch.select([0, 1, 2, 3])
        close()

    return stored(placed.mapInArrow(write, f"shard int, slot long, doc_ids {kind}, n_tokens int"), "slots")


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/tokens-{shard:06d}.bin"


def read_from(folder: str, slot: int, length: int = SEQUENCE_TOKENS, per_shard: int = SEQUENCES_PER_SHARD) -> Iterator[np.ndarray]:
    """Sequences in training order from ``slot`` on."""
    files, base = pafs.FileSystem.from_uri(folder)
    shard, skip = divmod(slot, per_shard)
    while files.get_file_info(shard_path(base, shard)).type == pafs.FileType.File:
        with files.open_input_file(shard_path(base, shard)) as data:
            data.seek(skip * 2 * length)
            while sequence := data.read(2 * length):
                yield np.frombuffer(sequence, dtype=np.uint16)
        shard, skip = shard + 1, 0


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
