"""Tokenize documents and split the token ids into pieces that fit the maximum sequence length."""

import json
import re
import struct
from collections.abc import Callable, Iterator
from functools import partial

from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.corpus import text_bytes
from tallyhouse.llm.tasks import flat_map
from tallyhouse.storage import files

ID_BYTES = 4

_WORD_CACHE_SIZE = 450_000

# Tokenizer pipeline that drops whitespace, lowercases text and splits letters from punctuation.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")

# Byte-level vocabularies map printable bytes to their Latin-1 characters and the rest to U+0100 onwards.
_UNPRINTABLE = [
    value for value in range(256) if not chr(value).isprintable() or chr(value) == " "
]
_BYTE_ALPHABET = {value: 256 + index for index, value in enumerate(_UNPRINTABLE)}


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset, its ``length``, and its ``ids``
    packed as little-endian uint32 values. ``tokenizer_file`` must be in the ``tokenizers`` library format and is read
    through Spark's file systems.

    A null or empty text produces only ``end_id``, and long texts are never truncated. Every row is processed, including
    duplicates and rows with a null id. An empty corpus returns an empty result. Other columns are not read.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    spark = documents.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": files.read_text(spark, tokenizer_file)}
    )
    texts = documents.select("doc_id", text_bytes().alias("data"))
    schema = "piece int, start bigint, length bigint, ids binary"
    return flat_map(
        texts,
        ["doc_id"],
        partial(_tokenize_and_split, tokenizer_broadcast, capacity, end_id),
        schema,
    )


def build_encoder(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 text as packed token ids, without adding special tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _WordCache(tokenizer).encode
        if _supports_wordwise_encoding(json.loads(tokenizer_json))
        else partial(_encode, tokenizer)
    )


def _tokenize_and_split(
    shared: Broadcast, capacity: int, end_id: int, data: bytes
) -> Iterator[tuple]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves it and its word cache.
    if "encode" not in (worker_state := shared.value):
        worker_state["encode"] = build_encoder(worker_state["definition"])
    ids = worker_state["encode"](data) + _pack_ids([end_id])
    for piece_index, start in enumerate(range(0, len(ids) // ID_BYTES, capacity)):
        piece = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
        yield piece_index, start, len(piece) // ID_BYTES, piece


class _WordCache(dict):
    """Cache of packed token ids by word. Most words recur, and a lookup is far cheaper than tokenizing.

    Plain words (Latin-1 letters with optional trailing punctuation) reuse the entry for their lowercase letters,
    which need no normalization or pre-tokenization and are passed directly to the tokenizer model.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize

    def encode(self, data: bytes) -> bytes:
        return b"".join(map(self.__getitem__, data.split()))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if not (match := _PLAIN_WORD.fullmatch(text)):
            ids = _encode(self._tokenizer, word)
        elif (letters := match[1].lower()) != text:
            ids = self[letters.encode()] + self[match[2].encode()]
        else:
            byte_level_text = (
                text
                if text.isascii()
                else word.decode("latin-1").translate(_BYTE_ALPHABET)
            )
            ids = _pack_ids([token.id for token in self._merge(byte_level_text)])
        if len(self) >= _WORD_CACHE_SIZE:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(_WORD_CACHE_SIZE // 4):
                self.popitem()
        self[word] = ids
        return ids


def _supports_wordwise_encoding(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+", token["content"]) for token in config["added_tokens"]
        )
    )


def _encode(tokenizer: Tokenizer, data: bytes) -> bytes:
    return _pack_ids(
        tokenizer.encode(data.decode(errors="replace"), add_special_tokens=False).ids
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
