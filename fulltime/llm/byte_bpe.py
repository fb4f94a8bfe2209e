"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

A rank file lists a vocabulary of byte strings in merge order. Every byte becomes one character
and every byte string one piece whose score is its negative rank, so sentencepiece, which joins
the pair with the highest score first, repeats the merges in rank order. The normalizer leaves
texts as they are.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from fulltime.llm.text import documents

RANK_FILE = "byte_bpe_50k.tiktoken"
# The pattern that the rank files' vocabularies were made with: each match is encoded alone.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A byte's character is this much above it: letters that no tokenizer treats as white space.
BYTE_OFFSET = 0x100
TO_CHARACTERS = {b: b + BYTE_OFFSET for b in range(256)}
TO_BYTES = {b + BYTE_OFFSET: b for b in range(256)}
# Characters split at once, and characters of pre-tokens whose ids are remembered.
PART_CHARS = 1 << 20
REMEMBERED_CHARS = 1 << 21

# No match of the pattern holds white space after another character, so a text may be cut there.
_CUT = regex.compile(r"\S(?=\s)")


def read_ranks(data: bytes) -> list[bytes]:
    """The byte strings of a rank file; a string's place in the list is its rank and id."""
    ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, data.splitlines())}
    return [ranked[i] for i in range(len(ranked))]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """The serialised model of a ranked vocabulary."""
    model = model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=token.decode("latin-1").translate(TO_CHARACTERS), score=-rank)
    model.pieces.add(piece="<unk>", type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, rank_file: bytes):
        tokens = read_ranks(rank_file)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.split = regex.compile(SPLIT_PATTERN)
        pieces = map(self.model.id_to_piece, range(len(tokens)))
        self.token_bytes = [p.translate(TO_BYTES).encode("latin-1") for p in pieces]
        # A pre-token that is a token itself is that token, even if merges don't lead to it.
        merged = self.model.encode([t.decode("latin-1").translate(TO_CHARACTERS) for t in tokens])
        self.whole = {t: [i] for i, (t, ids) in enumerate(zip(tokens, merged)) if ids != [i]}
        self.remembered: dict[str, bytes] = {}
        self.remembered_chars = 0

    def _learn(self, pre_tokens: list[str]) -> None:
        encoded = [p.encode() for p in pre_tokens]
        ids = self.model.encode([e.decode("latin-1").translate(TO_CHARACTERS) for e in encoded], num_threads=1)
        for pre_token, own, found in zip(pre_tokens, encoded, ids):
            self.remembered[pre_token] = array("i", self.whole.get(own, found)).tobytes()
            self.remembered_chars += len(pre_token)

    def _parts(self, text: str) -> Iterator[str]:
        at = 0
        while len(text) - at > PART_CHARS and (cut := _CUT.search(text, at + PART_CHARS)):
            yield text[at:cut.end()]
            at = cut.end()
        yield text[at:]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; text that looks like a special token is ordinary text."""
        out = []
        for part in self._parts(text):
            if self.remembered_chars > REMEMBERED_CHARS:
                self.remembered.clear()
                self.remembered_chars = 0
            pre_tokens = self.split.findall(part)
            if new := set(pre_tokens).difference(self.remembered):
                self._learn(list(new))
            out.append(b"".join(map(self.remembered.__getitem__, pre_tokens)))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def _id_lists(found: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, found)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))


def encode(text: Column, rank_path: str) -> Column:
    """Token ids of each text; a null text is an empty one. The rank file is read here, once,
    and travels with the job."""
    ranks = Path(rank_path).read_bytes()

    def ids(texts: pa.Array) -> pa.Array:
        return _id_lists([_codec(ranks).encode(t.as_py() or "") for t in texts])

    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: Column, rank_path: str) -> Column:
    """The bytes that token ids stand for; null ids give null."""
    ranks = Path(rank_path).read_bytes()

    def texts(lists: pa.Array) -> pa.Array:
        return pa.array([_codec(ranks).decode(x.values.to_numpy()) if x.is_valid else None for x in lists], pa.binary())

    return F.arrow_udf(texts, "binary")(ids)


def encode_and_decode(text: Column, rank_path: str) -> Column:
    """``ids`` of each text and the bytes ``decoded`` from them, in one pass over the texts and
    with one copy of the vocabulary in a task."""
    ranks = Path(rank_path).read_bytes()

    def both(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks)
        found = [codec.encode(t.as_py() or "") for t in texts]
        decoded = pa.array(map(codec.decode, found), pa.binary())
        return pa.StructArray.from_arrays([_id_lists(found), decoded], ["ids", "decoded"])

    return F.arrow_udf(both, "struct<ids:array<int>,decoded:binary>")(text)


def _rank_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the bytes decoded from
    them. The rank file lies in ``tokenizer_dir``, by default the folder in TOKENIZER_DIR."""
    both = encode_and_decode(F.col("text"), _rank_path(tokenizer_dir))
    decoded = documents(spark, root).select("doc_id", both.alias("_b")).select("doc_id", "_b.*")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenized_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents as training input: key, source, token ids, and whether decoding the ids
    gives the text back."""
    both = encode_and_decode(F.col("text"), _rank_path(tokenizer_dir))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", "source", "text", both.alias("_b")).select(
        "doc_id", "source", "_b.ids", F.size("_b.ids").alias("n_tokens"), (F.col("_b.decoded") == text).alias("round_trip"))
