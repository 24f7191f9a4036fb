"""Byte-level BPE encoding and decoding with an existing vocabulary of ranks."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.sources.tables import read_table

# The split pattern that the vocabulary was made with; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

# Distinct pieces and token pairs that a Python worker remembers.
CACHED_PIECES = 500_000
CACHED_PAIRS = 2_000_000


class BytePairEncoder:
    """Finds the token sequence that applying all merges in rank order would give.

    A sequence of tokens is that result exactly if each neighbouring pair is: merging the
    pair's joined bytes must give the pair back. So the encoder walks along a piece, takes
    the longest token that is compatible with the one before, and steps back when none is.
    Every position is entered at most once, which keeps the time linear in the piece.
    """

    def __init__(self, ranks: dict[bytes, int]):
        # Latin-1 maps each byte to one character, which is what the automaton works on.
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.text_of = {rank: token for token, rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT_PATTERN).findall

    def merge(self, text: str) -> list[str]:
        """The definition: join the neighbours of lowest rank, leftmost first, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks) + 1 << 8), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if parts[at] + parts[at + 1] not in self.ranks:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Do two neighbouring tokens stay as they are when their joined bytes are merged?"""
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= CACHED_PAIRS:
                self.compatible.clear()
            a, b = self.text_of[left], self.text_of[right]
            known = self.compatible[left, right] = self.merge(a + b) == [a, b]
        return known

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one match of the split pattern, given as Latin-1 text of its bytes."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        starting: list[list[int]] = [[] for _ in piece]
        for end, rank in self.automaton.iter(piece):
            starting[end + 1 - len(self.text_of[rank])].append(rank)
        tokens: list[int] = []
        at, dead = 0, bytearray(len(piece) + 1)
        while at < len(piece):
            options = starting[at]
            while options:
                token = options.pop()  # ends ascend, so the longest comes first
                after = at + len(self.text_of[token])
                if not dead[after] and (not tokens or self.fits(tokens[-1], token)):
                    tokens.append(token)
                    at = after
                    break
            else:
                dead[at] = 1
                at -= len(self.text_of[tokens.pop()])
        return tokens

    def _packed(self, piece: str) -> bytes:
        """A piece's ids as little-endian unsigned 32-bit integers, remembered."""
        ids = self.encode_piece(piece.encode().decode("latin-1"))
        if len(self.pieces) >= CACHED_PIECES:
            self.pieces.clear()
        packed = pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 64:
            self.pieces[piece] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """All ids of a text; special tokens are not recognised."""
        known = self.pieces.get
        return np.frombuffer(b"".join([known(p) or self._packed(p) for p in self.split(text)]), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _encoder(rank_lines: bytes) -> BytePairEncoder:
    return BytePairEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())})


def _broadcast_ranks(spark: SparkSession, rank_path: str):
    """The vocabulary file's bytes (under 2 MB), read once by the driver for all tasks."""
    with open(rank_path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """One row per document: its id, n_tokens and `ids`, the tokens of the whole text.

    `ids` is binary: unsigned 32-bit integers, little-endian. With `decode`, the column
    `decoded` has the bytes that the ids stand for. A NULL or empty text has no tokens.
    Repeated rows are encoded alike.
    """
    ranks = _broadcast_ranks(docs.sparkSession, rank_path)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            ids = [encoder.encode(text or "") for text in batch["text"]]
            made = pd.DataFrame({"id": batch["id"], "n_tokens": [len(i) for i in ids], "ids": [i.tobytes() for i in ids]})
            yield made.assign(decoded=[encoder.decode(i) for i in ids]) if decode else made

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, ids binary" + ", decoded binary" * decode
    return rows.mapInPandas(encode, schema).withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, rank_path: str, ids_col: str = "ids") -> DataFrame:
    """Add `text`, decoded from the column of packed ids; bytes that are not UTF-8 become U+FFFD."""
    ranks = _broadcast_ranks(encoded.sparkSession, rank_path)

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        encoder = _encoder(ranks.value)
        return packed.map(lambda ids: encoder.decode(np.frombuffer(ids or b"", dtype="<u4")).decode("utf-8", "replace"))

    return encoded.withColumn("text", decode(ids_col))


def corpus_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode the whole `documents` table, decode it again, and return digests of both."""
    rank_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = encode_documents(read_table(spark, root, "documents"), rank_path, decode=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
