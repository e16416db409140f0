"""Numbers of word pieces that greedy longest matching gives, without making the pieces.

The vocabulary is a trie.  Each of its nodes has a failure link: the node that
matching goes on from when no further character fits, after the longest pieces
at the front have been taken off; how many those are is counted beforehand.
So each character of a word is read once, and a word's count is a sum.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm.arrays import chunks
from tutorlake.llm.cluster import with_code
from tutorlake.llm.pieces import MARK, NORMAL, Memory, model_bytes

START, INSIDE = 0, 1
NONE = -1


class PieceCounter:
    """Counts of the longest pieces of a word, taken from its front one after another.

    ``first`` are pieces that may begin a word, ``later`` those that may follow.
    """

    def __init__(self, first: list[str], later: list[str]):
        self.next: dict[tuple[int, str], int] = {}
        ends, order, depth = [False, False], deque(), 2
        for root, pieces in ((START, first), (INSIDE, later)):
            for piece in pieces:
                node = root
                for char in piece:
                    if (node, char) not in self.next:
                        self.next[node, char] = depth
                        ends.append(False)
                        depth += 1
                    node = self.next[node, char]
                ends[node] |= node != root
        self.fail, self.popped = [NONE] * depth, [0] * depth
        below: dict[int, list[tuple[str, int]]] = {}
        for (node, char), child in self.next.items():
            below.setdefault(node, []).append((char, child))
        order.extend((START, INSIDE))
        while order:
            node = order.popleft()
            for char, child in below.get(node, ()):
                order.append(child)
                if ends[child]:
                    self.fail[child], self.popped[child] = INSIDE, 1
                    continue
                at, count = self.fail[node], self.popped[node]
                while at != NONE and (at, char) not in self.next:
                    count += self.popped[at]
                    at = self.fail[at]
                if at != NONE:
                    self.fail[child], self.popped[child] = self.next[at, char], count
        self.counts = Memory(lambda word: self.count(word.decode()))

    def count(self, word: str) -> int:
        """How many pieces the word has; -1 if it cannot be cut so."""
        node, total = START, 0
        for char in word:
            while (node, char) not in self.next:
                if self.fail[node] == NONE:
                    return -1
                total += self.popped[node]
                node = self.fail[node]
            node = self.next[node, char]
        while node != INSIDE:
            if self.fail[node] == NONE:
                return -1
            total += self.popped[node]
            node = self.fail[node]
        return total


def vocabulary(model: bytes) -> tuple[list[str], list[str]]:
    """The pieces of a SentencePiece model that begin a word, without their mark, and the others."""
    from sentencepiece import sentencepiece_model_pb2

    pieces = [p.piece for p in sentencepiece_model_pb2.ModelProto.FromString(model).pieces if p.type == NORMAL]
    return [p[1:] for p in pieces if p[0] == MARK and p[1:].strip(MARK)], [p for p in pieces if p[0] != MARK]


@lru_cache(1)
def piece_counter(model: bytes) -> PieceCounter:
    """The automaton, built once in each Python worker."""
    return PieceCounter(*vocabulary(model))


def token_counts(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """The other columns with ``n_words``, ``n_tokens`` and ``n_unknown`` (long) in place of the text.

    Words are runs of characters other than ASCII white space.  A word that
    the vocabulary cannot spell is one unknown token.  A null text has none.
    """
    with_code(docs.sparkSession)
    names = ["n_words", "n_tokens", "n_unknown"]
    docs = docs.select(*(c for c in docs.columns if c not in (text, *names)), text)
    schema = docs.drop(text).withColumns({c: F.lit(None).cast("long") for c in names}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = piece_counter(model).counts
        for batch in batches:
            found = []
            for _, data, at in chunks(batch[text]):
                for a, b in zip(at, at[1:]):
                    each = list(map(counts.__getitem__, data[a:b].tobytes().split()))
                    unknown = each.count(-1)
                    found.append((len(each), sum(each) + 2 * unknown, unknown))
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, columns)], schema.names)

    return docs.mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document, to plan how much text a token budget takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return token_counts(docs, model_bytes())
