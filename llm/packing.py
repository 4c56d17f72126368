"""Documents packed in their order into training sequences of a fixed size."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from llm.memory import give_back
from llm.transducer import transducer

SENTENCE_COST = 8
INNER_COST = 32
STRIDE = 64
BLOCK = 1 << 19


def choose_cuts(places: np.ndarray, costs: np.ndarray, window: int) -> list[int]:
    """Cuts that fill windows from token 0 on with the least padding and cutting costs.

    `places` are the allowed cuts in ascending order, at most `window` apart. The best
    predecessor of each is the least (cost - room) within the window behind it, which a
    queue of rising values keeps at its head. Ends in the last window of places, wherever
    the cost is least.
    """
    where, totals, before = [0, *places.tolist()], [0], [0]
    worth, queue = [0], deque([0])
    for j, cost in enumerate(costs.tolist(), 1):
        place = where[j]
        while place - where[queue[0]] > window:
            queue.popleft()
        best = queue[0]
        value = worth[best] + window + cost
        before.append(best)
        totals.append(value - place)
        worth.append(value)
        while queue and worth[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    j = min((k for k in range(len(where) - 1, 0, -1) if where[-1] - where[k] < window), key=totals.__getitem__)
    cuts = []
    while j:
        cuts.append(where[j])
        j = before[j]
    return cuts[::-1]


class Packer:
    """Packs a stream of tokenized documents; holds one block of tokens at a time."""

    def __init__(self, window: int, end_id: int, number: int) -> None:
        self.window, self.end_id, self.number = window, end_id, number
        self.ids, self.costs = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.docs: list = []
        self.tokens, self.begin = np.zeros(0, np.int64), 0  # of the documents that the buffer holds; tokens of the first already packed

    def add(self, docs: list, ids: np.ndarray, counts: np.ndarray, marks: np.ndarray) -> None:
        ends = np.cumsum(counts)
        self.docs += docs
        self.tokens = np.concatenate([self.tokens, counts + 1])
        self.ids = np.concatenate([self.ids, np.insert(ids, ends, self.end_id)])
        costs = np.where(marks, SENTENCE_COST, -1)
        self.costs = np.concatenate([self.costs, np.insert(costs, ends, 0)])

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces of the sequences that the buffer fills; at the end of the stream, of all tokens."""
        n = len(self.ids)
        if not n:
            return
        at = np.arange(n)
        natural = np.maximum.accumulate(np.where(self.costs >= 0, at, -1))
        costs = np.where((self.costs < 0) & ((at - natural) % STRIDE == 0), INNER_COST, self.costs)
        allowed = np.flatnonzero(costs >= 0)
        cuts = choose_cuts(allowed + 1, costs[allowed], self.window)
        if last:  # what is left fills sequences whose length is a power of two
            while cuts[-1] < n:
                cuts.append(cuts[-1] + (1 << (n - cuts[-1]).bit_length() - 1))
        ends = np.cumsum(self.tokens) - self.begin
        stops = np.union1d(cuts, ends[ends < cuts[-1]])
        starts = np.concatenate([[0], stops[:-1]])
        owner, sequence = np.searchsorted(ends, starts, "right"), np.searchsorted(cuts, starts, "right")
        offsets = starts - np.concatenate([[0], cuts])[sequence]
        inside = starts - (ends - self.tokens)[owner]
        for k, (start, stop) in enumerate(zip(starts.tolist(), stops.tolist(), strict=True)):
            doc = int(owner[k])
            yield (self.docs[doc], int(inside[k]), stop - start, self.ids[start:stop].astype("<u4").tobytes(), int(self.tokens[doc]), self.number + int(sequence[k]), int(offsets[k]))
        self.number += len(cuts)
        rest = int(np.searchsorted(ends, cuts[-1], "right"))
        self.begin = cuts[-1] - int((ends - self.tokens)[rest]) if rest < len(ends) else 0
        self.docs, self.tokens = self.docs[rest:], self.tokens[rest:]
        self.ids, self.costs = self.ids[cuts[-1] :], self.costs[cuts[-1] :]


def pack(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack every document's token ids, `end_id` after each, into sequences of at most `window`.

    Documents keep the order in which their partition holds them. Cuts fall at document ends
    where that costs little padding, else at sentence ends, and inside a sentence only where
    it runs long; the tokens left at the end of a partition fill sequences of a power of two.

    One row per piece of a document: doc_id, start (tokens of the document before it), length,
    ids (binary, little-endian 32-bit), doc_tokens, sequence_id (unique over all partitions)
    and offset within the sequence. A null or empty text is a document of `end_id` alone;
    repeated rows are packed each time; columns other than doc_id and text are not used.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(tokenizer)
        packer = Packer(window, end_id, TaskContext.get().partitionId() << 33)

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            if found := list(packer.pack(last)):
                columns = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                    names=schema.names,
                )

        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for k in range(0, batch.num_rows, 250):
                part = batch.slice(k, 250)
                packer.add(part.column(0).to_pylist(), *machine.ids([t or "" for t in part.column(1).to_pylist()]))
                if len(packer.ids) >= BLOCK:
                    yield from rows(False)
        yield from rows(True)
        give_back(kept=False)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
