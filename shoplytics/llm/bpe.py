"""Byte-pair encoding of words by dynamic programming over prefixes, and its reverse.

Byte-pair encoding is usually run by merging symbols pair by pair.  Here each
prefix of a word keeps one number: the last token of its encoding.  An automaton
of the vocabulary finds the tokens that end at each place.  Such a token is the
prefix's last one exactly if it may follow the last token of the prefix before it,
that is, if merging the two tokens' symbols would leave the border between them
alone.  Following the stored tokens back from the word's end gives the ids.

The tokenizer file is one of the ``tokenizers`` library whose words end in a
marker and whose white space is dropped; its own normalizer and word splitter run
first.  Words are cached per task process, so frequent ones are encoded once.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType
from tokenizers import Tokenizer

from shoplytics.sources.tables import read_table

# Words kept per generation of a task process's cache.
CACHED_WORDS = 200_000
# Texts encoded and decoded at a time.
ENCODED_TEXTS = 500
DECODED_TEXTS = 500
END = "\ue000"
# Python's white space that the tokenizer's \s does not match.
OTHER_CONTROLS = re.compile("[\x1c-\x1f]")
SPACES = re.compile("[\t-\r ]+")

# Words of Latin text (up to U+017F) are split here; all others by the tokenizer's own, slower rules.
_LATIN = [chr(c) for c in range(0x180) if not chr(c).isspace()]
_LETTERS = "".join(c for c in _LATIN if unicodedata.category(c)[0] == "L")
_NUMBERS = "".join(c for c in _LATIN if unicodedata.category(c)[0] == "N")
LATIN_TEXT = re.compile("[!-~\xa1-\u017f]*")
LATIN_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^\\s{_LETTERS}{_NUMBERS}]+")
LATIN_RULE = json.dumps("'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+")
# Byte-level vocabularies write bytes without a printable character as characters from U+0100 on.
_SHOWN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_NAMES = {b: 0x100 + k for k, b in enumerate(b for b in range(256) if b not in _SHOWN)}


class WordCache(dict):
    """Results of ``make`` by word.  When full, it starts anew and takes words still in use over from the last generation."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make, self.last = make, {}

    def __missing__(self, word: str) -> bytes:
        found = self.last.get(word)
        if found is None:
            found = self.make(word)
        if len(word) < 100:
            if len(self) >= CACHED_WORDS:
                self.last = self.copy()
                self.clear()
            self[word] = found
        return found


class WordEncoder:
    """Exact byte-pair encoding with the vocabulary, merges and special tokens of a tokenizer file's text."""

    def __init__(self, text: str):
        parsed = json.loads(text)
        model = parsed["model"]
        self.suffix = model["end_of_word_suffix"]
        # The normalizer and the word splitter alone; the vocabulary would be held twice.
        self.rules = Tokenizer.from_str(json.dumps(parsed | {"added_tokens": [], "post_processor": None, "model": {
            "type": "WordLevel", "vocab": {}, "unk_token": ""}}))
        # The short way holds for this word pattern only.
        self.latin = LATIN_RULE in json.dumps(parsed["pre_tokenizer"])
        vocab = model["vocab"]
        self.merge_rank, self.parts, self.rank = {}, {}, dict.fromkeys(vocab.values(), -1)
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            whole = vocab[left + right]
            self.merge_rank[vocab[left], vocab[right]] = rank
            self.parts[whole], self.rank[whole] = (vocab[left], vocab[right]), rank
        self.special = {x["content"]: x["id"] for x in parsed["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        # Whether a stretch of letters is always one word.
        self.plain = self.latin and not any(map(str.isalpha, self.special))
        self.follows: dict[int, bool] = {}
        self.chunks, self.words = WordCache(self._encode_chunk), WordCache(self._packed_word)
        self.lengths: dict[int, int] = {}
        self.automaton = ahocorasick.Automaton()
        for string, i in vocab.items():
            if self._reachable(i):
                ended = string.endswith(self.suffix) and len(string) > len(self.suffix)
                own = string[:-len(self.suffix)] + END if ended else string
                self.lengths[i] = len(own)
                self.automaton.add_word(own, (i, len(own)))
        self.automaton.make_automaton()

    def _border_holds(self, left: int, right: int, skip: bool = False) -> bool:
        """Whether no merge joins the symbols on both sides of a border between two tokens.

        The two symbols at the border are followed back in time, undoing the later
        merge first.  ``skip`` leaves out the two whole tokens' own merge.
        """
        left_until = right_until = float("inf")
        while True:
            rank = self.merge_rank.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until and not skip:
                return False
            skip = False
            if self.rank[left] > self.rank[right]:
                left_until, left = self.rank[left], self.parts[left][1]
            elif self.rank[right] >= 0:
                right_until, right = self.rank[right], self.parts[right][0]
            else:
                return True

    def _reachable(self, token: int) -> bool:
        """Whether merging a token's own symbols ends in that token."""
        if token not in self.parts:
            return True
        left, right = self.parts[token]
        return self._reachable(left) and self._reachable(right) and self._border_holds(left, right, skip=True)

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one split and byte-mapped word."""
        size = len(word) + 1
        last: list = [None] * (size + 1)
        for end, (token, length) in self.automaton.iter(word + END):
            end += 1
            if last[end] is None:
                before = end - length
                if before:
                    left = last[before]
                    if left is None:
                        continue
                    pair = left << 32 | token
                    fits = self.follows.get(pair)
                    if fits is None:
                        fits = self.follows[pair] = self._border_holds(left, token)
                    if not fits:
                        continue
                last[end] = token
        ids, at = [], size
        while at:
            ids.append(last[at])
            at -= self.lengths[last[at]]
        return ids[::-1]

    def _packed_word(self, word: str) -> bytes:
        ids = self.encode_word(word)
        return struct.pack(f"<{len(ids)}i", *ids)

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids, as 32-bit integers, of a stretch of text without spaces."""
        if self.plain and chunk.isascii() and chunk.isalpha():
            return self.words[chunk.lower()]
        found = []
        for part in self.specials.split(chunk) if self.specials else [chunk]:
            if part in self.special:
                found.append(struct.pack("<i", self.special[part]))
            elif part:
                found += map(self.words.__getitem__, self._split(part))
        return b"".join(found)

    def _split(self, part: str) -> list[str]:
        """The normalized words of a stretch without spaces, each byte named by one character."""
        if self.latin and part.isascii() and part.isprintable():
            return LATIN_WORDS.findall(part.lower())
        if self.latin and LATIN_TEXT.fullmatch(part):
            return [w.encode().decode("latin-1").translate(BYTE_NAMES) for w in LATIN_WORDS.findall(part.lower())]
        return [w for w, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(part))]

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian 32-bit integers; none for a null or blank text."""
        text = text or ""
        chunks = SPACES.split(text) if OTHER_CONTROLS.search(text) else text.split()
        if len(self.follows) > 2 * CACHED_WORDS:
            self.follows.clear()
        return b"".join(map(self.chunks.__getitem__, chunks))

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """A list of ids for each text."""
        found = [self.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    def encode_parts(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The lists of ``encode_all`` for a few texts at a time, as ids can take more room than the text."""
        for begin in range(0, len(texts), ENCODED_TEXTS):
            yield self.encode_all(texts.slice(begin, ENCODED_TEXTS))


class WordDecoder:
    """The strings of a tokenizer file's tokens, word-end markers included."""

    def __init__(self, text: str):
        parsed = json.loads(text)
        strings = {i: s for s, i in parsed["model"]["vocab"].items()} | {x["id"]: x["content"] for x in parsed["added_tokens"]}
        self.strings = pa.array([strings.get(i) for i in range(max(strings) + 1)], pa.string())

    def decode(self, lists: pa.Array) -> pa.Array:
        """Each list's strings, joined by spaces; null: empty."""
        found = [pa.array([], pa.string())]
        for begin in range(0, len(lists), DECODED_TEXTS):
            part = lists.slice(begin, DECODED_TEXTS)
            ends = np.cumsum([0, *pc.list_value_length(part).fill_null(0).to_numpy(zero_copy_only=False)])
            strings = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.strings.take(part.flatten()))
            found.append(pc.binary_join(strings, " "))
        return pa.concat_arrays(found)


def tokenizer_text(path: str | None = None) -> str:
    """Contents of a tokenizer file, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode(text: Column | str, tokenizer: Broadcast) -> Column:
    """Token ids of a text column.  ``tokenizer`` is a broadcast of the tokenizer file's text.

    A null, empty or blank text has no tokens.  Special tokens' names in a text
    become their ids, as the tokenizers library has it.
    """
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # The encoder and its words live as long as the task, as the worker goes on to others.
        encoder = WordEncoder(tokenizer.value)
        for texts in batches:
            yield from encoder.encode_parts(texts)

    return F.arrow_udf(ids, ArrayType(IntegerType()))(text)


def decode(ids: Column | str, tokenizer: Broadcast) -> Column:
    """The text that a column of token ids stands for, as the tokenizers library puts it together; null: empty."""
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = WordDecoder(tokenizer.value)
        for lists in batches:
            yield decoder.decode(lists)

    return F.arrow_udf(text, StringType())(ids)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with a column ``token_ids`` (an existing one is replaced)."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_text(path))
    return docs.withColumn("token_ids", encode("text", tokenizer))


def token_digests(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Encode and decode every document: number of tokens, and digests of the ids and the decoded text."""
    tokenizer = spark.sparkContext.broadcast(tokenizer_text(path))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = WordEncoder(tokenizer.value), WordDecoder(tokenizer.value)
        for batch in batches:
            for begin in range(0, len(batch), DECODED_TEXTS):
                part = batch.slice(begin, DECODED_TEXTS)
                ids = encoder.encode_all(part["text"])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "ids_sha256": [sha256(x.values.to_numpy().astype("<u4").tobytes()).hexdigest() for x in ids],
                    "decoded_sha256": [sha256(x.as_py().encode()).hexdigest() for x in decoder.decode(ids)]})

    # One pass: as separate columns, ids and decoded text would each encode the text again.
    return (read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"))
