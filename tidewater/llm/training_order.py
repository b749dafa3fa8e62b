"""Token sequences written in training order, for sequential and resumable reads.

Texts are tokenised and packed into sequences of equal length. A keyed Feistel
network permutes the numbers of all sequences: it shuffles a power of two, and
numbers beyond the last sequence walk along their cycle until they fall inside. So
every sequence has a global slot that needs no shuffled list, and slot ``s`` lies in
shard ``s // sequences_per_shard`` at a multiple of the fixed stride.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.llm.words import SPACE, mix, slices, text_bytes
from tidewater.session import new_scratch_dir
from tidewater.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROUNDS = 6
SHARDS_PER_TASK = 8


def permute(numbers: np.ndarray, count: int, key: int, back: bool = False) -> np.ndarray:
    """The slots of ``numbers`` in a keyed permutation of ``range(count)``, or with
    ``back`` the numbers of slots."""
    half = np.uint64(max(1, ((max(count, 2) - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys[::-1] if back else keys:
            if back:
                left, right = right ^ (mix(left ^ k) & mask), left
            else:
                left, right = right, left ^ (mix(right ^ k) & mask)
        return (left << half) | right

    out = once(numbers.astype(np.uint64))
    while (outside := out >= np.uint64(count)).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pa.fs.FileSystem.from_uri(path)


@functools.lru_cache(2)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding, and the size in bytes of each token."""
    table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    sizes = np.zeros(max(table.values(), default=0) + 1, np.int64)
    sizes[list(table.values())] = list(map(len, table))
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), sizes


def _encode_pieces(pieces: pa.Array, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all pieces, one piece after the other, and the number of each.

    Pieces from white space to a visible ASCII character are encoded as one text, as no
    token spans two of them; the few others are encoded one by one.
    """
    encoding, sizes = _encoding(ranks)
    data, at = text_bytes(pieces)
    joins = SPACE[data[at[:-1]]] & ~SPACE[data[at[1:] - 1]] & (data[at[1:] - 1] < 128)
    joined, ends = text_bytes(pieces.filter(pa.array(joins)))
    found = encoding.encode_to_numpy(joined.tobytes().decode()).astype(np.uint16)
    count = np.zeros(len(pieces), np.int64)
    count[joins] = np.diff(np.searchsorted(np.cumsum(sizes[found]), ends, "right"))
    others = [np.array(encoding.encode_ordinary(x.decode()), np.uint16) for x in pieces.filter(pa.array(~joins)).to_pylist()]
    count[~joins] = list(map(len, others))
    tokens = np.empty(count.sum(), np.uint16)
    own = np.repeat(joins, count)
    tokens[own] = found
    tokens[~own] = np.concatenate([np.zeros(0, np.uint16), *others])
    return tokens, count


def tokenize(texts: pa.Array, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, and where each text's tokens begin.

    Texts are cut before white space that follows a visible ASCII character. No token
    spans such a place, so every distinct piece is encoded once.
    """
    data, at = text_bytes(texts)
    space = SPACE[data]
    first = np.zeros(len(data), bool)
    first[1:] = space[1:] & ~space[:-1] & (data[:-1] < 128)
    first[at[:-1][at[:-1] < at[1:]]] = True
    cuts = np.flatnonzero(first)
    if not len(cuts):
        return np.zeros(0, np.uint16), np.zeros(len(at), np.int64)
    offsets = np.append(cuts, len(data)).astype(np.int32)
    coded = pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
    tokens, size = _encode_pieces(coded.dictionary, ranks)
    start = np.cumsum(size) - size
    codes = coded.indices.to_numpy()
    sizes = size[codes]
    ends = np.cumsum(sizes)
    source = np.arange(ends[-1]) + np.repeat(start[codes] - (ends - sizes), sizes)
    return tokens[source], np.append(0, ends)[np.searchsorted(cuts, at)]


def write_training_order(docs: DataFrame, folder: str, ranks_path: str, id_column: str = "doc_id", text_column: str = "text",
                         length: int = 1024, sequences_per_shard: int = 4096, key: int = 0, end_id: int = 50256) -> DataFrame:
    """Write ``shard-<n>.bin`` files below ``folder`` and return one row per sequence:
    ``(slot, shard, offset, n_tokens, <ids>)``.

    Each sequence is ``length`` little-endian 16-bit token ids at byte ``offset`` of its
    shard. Texts follow one another, each ended by ``end_id``; long ones run on into the
    next sequence. The last sequence of an input partition is filled up with ``end_id``,
    and ``n_tokens`` counts what is before the filling. The last column, named like the
    id column with an ``s``, lists the documents that begin in the sequence. NULL and
    empty texts are left out; repeated rows are written again; other columns are ignored.

    Sequences are staged before they are numbered, so a lost executor changes no number.
    Shards are written under a temporary name and then renamed; writing one again gives
    the same bytes.
    """
    spark = docs.sparkSession
    name = f"{id_column}s"
    files, path = file_system(ranks_path)
    with files.open_input_stream(path) as stream:
        ranks = spark.sparkContext.broadcast(stream.read())
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(F.length("text") > 0)
    kind = docs.schema["id"].dataType.simpleString()

    def pack(batches):
        part, number = TaskContext.get().partitionId(), 0
        left, waiting = np.zeros(0, np.uint16), []

        def rows(tokens, count, starts, size):
            nonlocal number
            lists = [[] for _ in range(count)]
            for at, one in starts:
                lists[at // length].append(one)
            data = tokens[:count * length].astype("<u2").tobytes()
            out = pa.RecordBatch.from_arrays(
                [pa.array(np.full(count, part, np.int32)), pa.array(np.arange(number, number + count)),
                 pa.array([data[i * length * 2:(i + 1) * length * 2] for i in range(count)], pa.binary()),
                 pa.array([min(length, size - i * length) for i in range(count)], pa.int32()), pa.array(lists, pa.list_(ids))],
                ["part", "number", "tokens", "n_tokens", "ids"])
            number += count
            return out

        for batch in batches:
            ids = batch["id"].type
            for start, stop in slices(batch["text"], 8 << 20):
                found, at = tokenize(batch["text"].slice(start, stop - start), ranks.value)
                found = np.insert(found, at[1:], end_id)
                begins = at[:-1] + np.arange(stop - start) + len(left)
                waiting += zip(begins.tolist(), batch["id"].slice(start, stop - start).to_pylist())
                left = np.concatenate([left, found])
                if full := len(left) // length:
                    yield rows(left, full, [x for x in waiting if x[0] < full * length], len(left))
                    waiting = [(x - full * length, one) for x, one in waiting if x >= full * length]
                    left = left[full * length:]
        if len(left):
            yield rows(np.append(left, np.full(length - len(left), end_id, np.uint16)), 1, waiting, len(left))

    packed = stage(docs.mapInArrow(pack, f"part int, number long, tokens binary, n_tokens int, ids array<{kind}>"), "sequences")
    counts = {r["part"]: r["n"] for r in packed.groupBy("part").agg(F.count("*").alias("n")).collect()}
    base, total = np.zeros(max(counts, default=0) + 1, np.int64), 0
    for part in sorted(counts):
        base[part] = total
        total += counts[part]

    def place(batches):
        """Sequences by shard: all that a batch holds of a shard is one compressed row."""
        codec = pa.Codec("zstd", 3)
        for batch in batches:
            slots = permute(base[batch["part"].to_numpy()] + batch["number"].to_numpy(), total, key)
            order = np.argsort(slots)
            batch, slots = batch.take(pa.array(order)), slots[order]
            shard = slots // sequences_per_shard
            cut = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(shard)).astype(np.int32)
            tokens = text_bytes(batch["tokens"].cast(pa.large_binary()))[0].reshape(len(slots), -1)
            lists = [pa.ListArray.from_arrays(cut, x) for x in (pa.array(slots), batch["n_tokens"], batch["ids"])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard[cut[:-1]]), pa.array([codec.compress(tokens[a:b].tobytes()).to_pybytes()
                                                      for a, b in zip(cut[:-1], cut[1:])], pa.binary()), *lists],
                ["shard", "tokens", "slots", "n_tokens", "ids"])

    placed = packed.mapInArrow(place, "shard long, tokens binary, slots array<long>, n_tokens array<int>, "
                                      f"ids array<array<{kind}>>")
    tasks = max(1, -(-total // (sequences_per_shard * SHARDS_PER_TASK)))
    dealt = placed.repartitionById(tasks, (F.col("shard") / SHARDS_PER_TASK).cast("int")).sortWithinPartitions("shard")

    def write(batches):
        files, path = file_system(folder)
        files.create_dir(path, recursive=True)
        attempt, codec = TaskContext.get().taskAttemptId(), pa.Codec("zstd")

        def finished(shard: int, rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows)
            slots, n_tokens, ids = (table[c].combine_chunks().flatten() for c in ("slots", "n_tokens", "ids"))
            sizes = [len(x) * length * 2 for x in table["slots"]]
            tokens = b"".join(codec.decompress(x.as_buffer(), size).to_pybytes() for x, size in zip(table["tokens"], sizes))
            order = np.argsort(slots.to_numpy())
            with files.open_output_stream(f"{path}/.shard-{shard:06d}-{attempt}") as out:
                out.write(np.frombuffer(tokens, np.uint8).reshape(len(order), -1)[order].tobytes())
            files.move(f"{path}/.shard-{shard:06d}-{attempt}", f"{path}/shard-{shard:06d}.bin")
            slots, n_tokens, ids = (x.take(pa.array(order)) for x in (slots, n_tokens, ids))
            return pa.RecordBatch.from_arrays(
                [slots, pa.array(np.full(len(order), shard)), pa.array(slots.to_numpy() % sequences_per_shard * length * 2),
                 n_tokens, ids], ["slot", "shard", "offset", "n_tokens", name])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            shard = batch["shard"].to_numpy()
            cut = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
            for a, b in zip(cut[:-1], cut[1:]):
                if a < b:
                    if held and held[0]["shard"][0].as_py() != shard[a]:
                        yield finished(held[0]["shard"][0].as_py(), held)
                        held = []
                    held.append(batch.slice(a, b - a))
        if held:
            yield finished(held[0]["shard"][0].as_py(), held)

    return stage(dealt.mapInArrow(write, f"slot long, shard long, offset long, n_tokens int, {name} array<{kind}>"), "slots")


def read_sequences(folder: str, slot: int = 0, length: int = 1024, sequences_per_shard: int = 4096) -> Iterator[np.ndarray]:
    """Token ids of the sequences from ``slot`` on, in training order, so that training can
    go on where it stopped. ``length`` and ``sequences_per_shard`` are those of the writer."""
    files, path = file_system(folder)
    for shard in itertools.count(slot // sequences_per_shard):
        name = f"{path}/shard-{shard:06d}.bin"
        if files.get_file_info(name).type == pa.fs.FileType.NotFound:
            return
        with files.open_input_file(name) as stream:
            stream.seek(max(0, slot - shard * sequences_per_shard) * length * 2)
            while data := stream.read(length * 2):
                yield np.frombuffer(data, "<u2")


def run_training_order(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as 1,024-token sequences in training order; one row per sequence."""
    return materialise(read_table(spark, tables, "documents"))


def materialise(docs: DataFrame) -> DataFrame:
    """Write ``docs`` to a new folder below the checkpoint folder, with the vocabulary
    in the folder that the environment variable TOKENIZER_DIR names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return write_training_order(docs, new_scratch_dir(docs.sparkSession, "training-order"), ranks)
