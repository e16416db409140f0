"""SentencePiece encoding and decoding of whole texts with a merge-type (BPE) model.

Merging always joins the neighbours that form the best-scored piece, leftmost
first.  A cut of a text into pieces is the one that merging gives exactly when
merging leaves every two neighbouring pieces apart.  So a text is cut by
backtracking: an Aho-Corasick automaton gives the longest piece at each
position, a piece is taken if merging keeps it apart from the one before,
shorter ones are tried otherwise, and positions from which no cut reaches the
end are marked, so that none is tried twice.

No piece has the word mark behind another character, nor a line end, so texts
are cut word by word, and the ids of each word are remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm.arrays import chunks
from tutorlake.llm.cluster import with_code

MARK = "▁"
REMEMBERED_WORDS, REMEMBERED_PAIRS = 500_000, 400_000
NORMAL, UNKNOWN, BYTE = 1, 2, 6


class Memory(dict):
    """Values of a function, forgotten altogether when there are ``limit`` of them."""

    def __init__(self, function, limit: int = REMEMBERED_WORDS):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value


class PieceModel:
    """A merge-type SentencePiece model that leaves texts as they are but for the word mark."""

    def __init__(self, serialized: bytes):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        rules = model.normalizer_spec
        if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.add_dummy_prefix or not rules.escape_whitespaces):
            raise ValueError("only merge-type models with byte fallback and no normalisation are supported")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        self.bytes = [0] * 256
        self.decoded = [b""] * len(model.pieces)
        for i, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.bytes[int(p.piece[3:5], 16)] = i
                self.decoded[i] = bytes([int(p.piece[3:5], 16)])
            elif p.type == NORMAL:
                self.decoded[i] = p.piece.replace(MARK, " ").encode()
            elif p.type == UNKNOWN:
                self.decoded[i] = " ⁇ ".encode()
        if any(MARK in p.lstrip(MARK) or "\n" in p for p in self.ids):
            raise ValueError("the model has pieces that go beyond a word")
        whole = [p for p in self.ids if self.merged(p) == [p]]
        self.automaton = ahocorasick.Automaton()
        for piece in whole:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        known = set(whole)
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if n == 1 or p[:n] in known), None)
                        for p in whole}
        self.apart = Memory(lambda pair: self.merged(pair[0] + pair[1]) == list(pair), REMEMBERED_PAIRS)
        self.word_ids = Memory(self.encoded_word)

    def merged(self, text: str) -> list[str]:
        """The pieces that merging makes of a short text."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: self.scores.get(parts[i] + parts[i + 1], -np.inf))
            if parts[best] + parts[best + 1] not in self.scores:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def cut(self, text: str) -> list[str]:
        """The pieces that merging makes of a text of any length, by backtracking."""
        longest = list(text)
        for end, piece in self.automaton.iter(text):
            longest[end + 1 - len(piece)] = piece
        failed, parts, at, piece = bytearray(len(text) + 1), [], 0, longest[0]
        while True:
            end = at + len(piece)
            if not failed[end] and (not parts or self.apart[parts[-1], piece]):
                parts.append(piece)
                if end == len(text):
                    return parts
                at, piece = end, longest[end]
                continue
            piece = self.shorter.get(piece)
            while piece is None:
                failed[at] = 1
                last = parts.pop()
                at -= len(last)
                piece = self.shorter.get(last)

    def encoded_word(self, word: str) -> bytes:
        """The ids of a word's pieces, as int32; of pieces that the model lacks, those of their bytes."""
        ids: list[int] = []
        for piece in self.cut(word) if word else ():
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.bytes[b] for b in piece.encode())
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text, as sentencepiece gives them without begin and end."""
        if not text:
            return np.zeros(0, np.int32)
        if "  " in text or text[0] == " " or MARK in text:  # marks in a row are cut together
            words = re.findall(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n", MARK + text.replace(" ", MARK))
        else:
            words = (MARK + text).replace(" ", " " + MARK).replace("\n", " \n ").split(" ")
        return np.frombuffer(b"".join(map(self.word_ids.__getitem__, words)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the blank put before its first word."""
        text = b"".join(map(self.decoded.__getitem__, ids))
        return text.removeprefix(b" ").decode(errors="replace")


@lru_cache(1)
def piece_model(serialized: bytes) -> PieceModel:
    """The model, built once in each Python worker."""
    return PieceModel(serialized)


def encode(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Put the ids of each text beside the other columns, as ``ids`` (array of int).

    A null text is encoded like an empty one, to no ids.  ``ids`` replaces a
    column of that name.  ``model`` has the bytes of a .model file.
    """
    with_code(docs.sparkSession)
    docs = docs.drop(ids)
    schema = docs.withColumn(ids, F.lit(None).cast("array<int>")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            for lo, data, at in chunks(batch[text]):
                found = [pieces.encode(data[a:b].tobytes().decode()) for a, b in zip(at, at[1:])]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(found))
                yield pa.RecordBatch.from_arrays([*batch.slice(lo, len(found)).columns, lists], schema.names)

    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Put the text of each list of ids beside the other columns, as ``text``.

    A null list gives an empty text.  ``text`` replaces a column of that name.
    """
    with_code(docs.sparkSession)
    docs = docs.drop(text)
    schema = docs.withColumn(text, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch.slice(lo, 1000)
                texts = [pieces.decode(x.values.to_numpy(zero_copy_only=False).tolist()) if x.is_valid else ""
                         for x in part[ids]]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], schema.names)

    return docs.mapInArrow(run, schema)


def model_bytes(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file of the folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ids of every document, with digests of the ids and of the text decoded from them."""
    model = model_bytes()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(docs, model).drop("text"), model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
