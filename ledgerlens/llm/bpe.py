"""Byte-level BPE encoding and decoding of whole texts.

The distinct words of a batch are merged together.  An index maps each
adjacent pair of symbols that has a merge rank to all its positions in the
batch.  Active ranks are applied in ascending order, each at all its positions
at once, and every merge updates only the position lists of its neighbours.
For any single word this is the usual rule of merging its lowest rank first,
because the lowest rank of the batch that occurs in a word is that word's own
lowest rank.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How byte-level vocabularies cut a text into words before any merge.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Up to Cyrillic, every Unicode version agrees on what is a letter.
SETTLED = regex.compile(r"[\x00-ԯ]*")
# Words remembered by a task; beyond it the memory starts afresh.
REMEMBERED_WORDS = 400_000
# Characters of text that are cut and merged together.
BATCH_CHARS = 8_000_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Ids, merge ranks and special tokens of a ``tokenizers`` JSON file."""

    def __init__(self, text: str):
        from tokenizers import pre_tokenizers

        spec = json.loads(text)
        splitter = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space"):
            raise ValueError("only byte-level vocabularies without normalizer and prefix space are supported")
        ids = spec["model"]["vocab"]
        characters = byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        self.byte_ids = [ids[c] for c in characters]
        self.pairs, self.products, self.ranks = [], [], {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.pairs.append((ids[left], ids[right]))
            self.products.append(ids[left + right])
            self.ranks[ids[left], ids[right]] = rank
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in ids.items() if all(c in byte_of for c in token)}
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.bytes_of |= {i: token.encode() for token, i in added.items()}
        self.special = {token: i.to_bytes(4, "little") for token, i in added.items()}
        self.special_at = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        self.library_split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

    def split(self, text: str) -> list[str]:
        """The words of ``text``; joined they are the text again."""
        if text.isascii() or SETTLED.fullmatch(text):
            return SPLIT.findall(text)
        return [text[start:end] for start, end in dict.fromkeys(span for _, span in self.library_split(text))]

    def pieces(self, text: str) -> list[str]:
        """Words and special tokens of ``text`` in order."""
        found, at = [], 0
        for match in self.special_at.finditer(text):
            found += self.split(text[at : match.start()])
            found.append(match[0])
            at = match.end()
        return found + self.split(text[at:] if at else text)

    def merge(self, words: list[str]) -> list[bytes]:
        """Encode distinct words together; ids are packed as little-endian 32-bit integers."""
        ranks, pairs, products = self.ranks, self.pairs, self.products
        symbols: list[int] = [-1]  # -1 stands between words and occurs in no pair
        starts = []
        for word in words:
            starts.append(len(symbols))
            symbols.extend([self.byte_ids[b] for b in word.encode()])
            symbols.append(-1)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        places: dict[int, list[int]] = defaultdict(list)
        for at, pair in enumerate(zip(symbols, symbols[1:])):
            if (rank := ranks.get(pair)) is not None:
                places[rank].append(at)
        active = list(places)
        heapify(active)
        while active:
            rank = heappop(active)
            (first, second), product = pairs[rank], products[rank]
            for at in sorted(places.pop(rank)):
                right = after[at]
                if symbols[at] != first or symbols[right] != second:
                    continue  # an earlier merge took one of the two
                symbols[at], symbols[right] = product, -2
                left, beyond = before[at], after[right]
                after[at], before[beyond] = beyond, at
                for place, pair in ((left, (symbols[left], product)), (at, (product, symbols[beyond]))):
                    if (found := ranks.get(pair)) is not None:
                        if found not in places:
                            heappush(active, found)
                        places[found].append(place)
        packed = []
        for at in starts:
            ids = []
            while symbols[at] >= 0:
                ids.append(symbols[at].to_bytes(4, "little"))
                at = after[at]
            packed.append(b"".join(ids))
        return packed

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, memoryview(packed).cast("I"))).decode(errors="replace")


def _coder(spec: str) -> Callable:
    @F.pandas_udf("token_ids binary, decoded string")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(spec)
        known: dict[str, bytes] = dict(vocabulary.special)
        for texts in batches:
            ids: list[bytes] = []
            waiting: list[list[str]] = []
            chars = 0
            for number, text in enumerate(texts, 1):
                waiting.append(vocabulary.pieces(text))
                chars += len(text)
                if chars < BATCH_CHARS and number < len(texts):
                    continue
                if len(known) > REMEMBERED_WORDS:
                    known = dict(vocabulary.special)
                new = list({word for words in waiting for word in words if word not in known})
                known.update(zip(new, vocabulary.merge(new)))
                ids += [b"".join(map(known.__getitem__, words)) for words in waiting]
                waiting, chars = [], 0
            yield pd.DataFrame({"token_ids": ids, "decoded": [vocabulary.decode(x) for x in ids]})

    return code


def encode_texts(docs: DataFrame, tokenizer_file: str | None = None, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded`` to every row.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers,
    ``decoded`` is the text that they decode to.  ``tokenizer_file`` is a
    byte-level vocabulary in the JSON format of the ``tokenizers`` library; by
    default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    Special tokens written out in a text become their ids.

    A null text counts as empty and has no ids.  Repeated rows are encoded each
    on their own.  Columns already named ``token_ids`` or ``decoded`` are replaced.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        code = _coder(file.read())
    kept = [c for c in docs.columns if c.lower() not in ("token_ids", "decoded")]
    coded = docs.select(*[docs[c] for c in kept], code(F.coalesce(docs[text], F.lit(""))).alias("_coded"))
    return coded.select(*kept, "_coded.token_ids", "_coded.decoded")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    return digests(encode_texts(docs))


def digests(encoded: DataFrame) -> DataFrame:
    """``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` in place of the ids and texts."""
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
