"""Pack documents into as few training sequences of fixed length as possible.

Documents are cut into pieces of at most one sequence and packed by best-fit
decreasing, a share of the pieces per task.  Dual-feasible functions give a
lower bound of the sequences that a share needs, whatever the packing.  A
share that meets its bound is certified and keeps its sequences, but for the
emptiest one; a share with a gap keeps only its full sequences.  The rest is
dealt out anew, so that shares exchange documents, and packed again, over
fewer and fewer tasks.  Only lengths and ids take part, never token ids.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from periodclose.llm.common import slices, text_or_empty
from periodclose.llm.tokens import word_tokenizer
from periodclose.sources.storage import materialize

CAPACITY = 2048
END = b"\0\0\0\0"  # id 0 ends each document
PIECES_PER_TASK = 250_000
LEAST_TASKS = 16
ROUNDS = 5
_PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"


def piece_column(text: Column, tokenizer_path: str, capacity: int = CAPACITY) -> Column:
    """Pieces of at most ``capacity`` token ids of a text and its end id."""
    @F.pandas_udf(_PIECES)
    def pieces(texts: pd.Series) -> pd.Series:
        tokenizer, out, texts = word_tokenizer(tokenizer_path), [], texts.tolist()
        for first, last in slices(texts):
            for ids in tokenizer.encode(texts[first:last]):
                ids += END
                cuts = range(0, len(ids), 4 * capacity)
                out.append([{"piece": i, "start": at // 4, "length": min(4 * capacity, len(ids) - at) // 4,
                             "ids_crc32": zlib.crc32(ids[at:at + 4 * capacity])} for i, at in enumerate(cuts)])
        return pd.Series(out, dtype=object)

    return pieces(text)


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per piece: the document's id, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length`` and ``ids_crc32``.  A null or empty text
    is one piece of length 1, its end id; repeated rows are separate documents."""
    return docs.select(F.col(id_col), F.inline(piece_column(text_or_empty(text_col), tokenizer_path, capacity)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces first, each into
    the fullest sequence that still holds it."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by free room
    rooms, made = 0, 0  # bit r of rooms: some sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = open_at[room].pop()
            if not open_at[room]:
                rooms ^= 1 << room
        else:
            room, chosen, made = capacity, made, made + 1
        sequence[i], offset[i] = chosen, capacity - room
        if left := room - length:
            open_at[left].append(chosen)
            rooms |= 1 << left
    return sequence, offset


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound of the sequences that any packing needs: the greatest over
    dual-feasible functions, which scale lengths so that no feasible sequence
    sums to more than its capacity."""
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    small = np.arange(1, capacity // 2 + 1)  # below small: nothing; above capacity - small: a whole sequence
    bounds = capacity * (number[-1] - number[capacity - small]) + total[capacity - small] - total[small - 1]
    best = max(int(total[-1]), int(bounds.max()))
    found = -(-best // capacity)
    for k in range(1, 33):  # steps of capacity / k, but for lengths that are exact parts
        exact = (k + 1) * sizes % capacity == 0
        scaled = np.where(exact, k * sizes, (k + 1) * sizes // capacity * capacity)
        found = max(found, -(-int((counts * scaled).sum()) // (k * capacity)))
    return found


def _kept(lengths: np.ndarray, sequence: np.ndarray, capacity: int) -> np.ndarray:
    """Pieces whose sequences stay when their share is packed."""
    filled = np.bincount(sequence, weights=lengths)
    if len(filled) > least_sequences(lengths, capacity):
        return (filled == capacity)[sequence]
    return (filled[sequence] == capacity) | (sequence != filled.argmin())


def pack(pieces: DataFrame, capacity: int = CAPACITY, pieces_per_task: int = PIECES_PER_TASK,
         rounds: int = ROUNDS) -> DataFrame:
    """``pieces`` with ``sequence_id`` (any numbers) and ``offset``, the place of
    the piece in its sequence, gapless from 0.  Needs ``length``, from 1 to
    ``capacity``; other columns are carried along.  A task holds at most about
    ``pieces_per_task`` pieces, without texts or ids."""
    fields = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
              T.StructField("kept", T.BooleanType())]
    schema = T.StructType(pieces.schema.fields + fields)
    done, left = [], materialize(pieces)
    for step in range(rounds):
        share = pieces_per_task if step else pieces_per_task // 4  # the first round is the largest
        tasks = max(1 if step else LEAST_TASKS, math.ceil(left.count() / share))
        last = tasks == 1 or step == rounds - 1

        def packed(batches, step=step, last=last):
            tables = [b for b in batches if b.num_rows]
            if not tables:
                return
            table = pa.Table.from_batches(tables)
            lengths = table.column("length").to_numpy().astype(np.int64)
            sequence, offset = best_fit_decreasing(lengths, capacity)
            kept = np.ones(len(lengths), bool) if last else _kept(lengths, sequence, capacity)
            ids = ((step << 24) + TaskContext.get().partitionId() << 32) + sequence
            for name, values in (("sequence_id", ids), ("offset", offset), ("kept", kept)):
                table = table.append_column(name, pa.array(values))
            yield from table.to_batches(max_chunksize=50_000)

        state = materialize(left.repartition(tasks).mapInArrow(packed, schema))
        done.append(state.where("kept").drop("kept"))
        if last:
            break
        left = state.where("NOT kept").drop("kept", "sequence_id", "offset")
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack(cut_documents(docs, tokenizer_path, capacity, id_col, text_col), capacity)
