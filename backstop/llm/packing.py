"""Packing tokenised documents into sequences of equal attention cost.

A training step costs time linear in a piece's tokens plus time quadratic in
them (attention within the document).  Pieces are taken from longest to
shortest, and each goes to the sequence of lowest cost so far that still has
room for it.  Only when no sequence has room is a piece cut.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from backstop.llm.staging import column, utf8

SEQUENCE_TOKENS = 2048
END_ID = 1
# Cost of a piece of n tokens: n + n * n / BALANCE_TOKENS.
BALANCE_TOKENS = 1024
# Tokens packed together.  A task packs its documents in blocks of this size,
# which bounds its memory and leaves at most one padded sequence per block.
BLOCK_TOKENS = 1 << 22
# Words whose ids a task remembers before it starts anew: some 50 MB.
MAX_WORDS = 200_000

MARKS = ".,;:!?*#$%&|"
# Below this character, letters have one normal form and one lower case each.
FIRST_COMBINING = "\u0300"


def byte_names() -> dict[str, int]:
    """The characters by which vocabulary files of byte-level tokenizers name
    the 256 bytes: printable ones stand for themselves, the others follow 255."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class LetterWords:
    """Token ids of lower-case words of letters, many at once.

    The vocabulary marks tokens that end a word.  Here a space behind the word
    stands for that mark, so one string holds any number of words.
    """

    def __init__(self, model: dict):
        import tiktoken

        suffix, names = model["end_of_word_suffix"], byte_names()
        ranks, self.ends = {}, np.zeros(max(model["vocab"].values()) + 1, bool)
        for token, i in model["vocab"].items():
            bare = token.removesuffix(suffix)
            self.ends[i] = bare != token
            ranks[bytes(map(names.__getitem__, bare)) + b" " * (bare != token)] = i
        self.encoding = tiktoken.Encoding("letter-words", pat_str=r"[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> Iterator[bytes]:
        ids = self.encoding.encode_to_numpy(" ".join([*words, ""])).astype("<u4")
        ends = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
        data = ids.tobytes()
        return (data[a:b] for a, b in zip([0, *ends], ends))


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit integers.

    For byte-level tokenizers that fold case, drop white space and never join
    words across it: each distinct word is encoded once and remembered.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.letters = LetterWords(json.loads(tokenizer_json)["model"])
        self.words: dict[str, bytes] = {}

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of words not met before."""
        words = self.words
        # A word and the marks behind it are separate to the tokenizer.
        bare = [w.rstrip(MARKS) for w in new]
        plain = [b.isalpha() and (b.isascii() or max(b) < FIRST_COMBINING) and b.lower().isalpha() for b in bare]
        letters = [b.lower() for b, p in zip(bare, plain) if p]
        marks = [w[len(b):] if p else w for w, b, p in zip(new, bare, plain)]
        unknown = [m for m in set(marks) if m not in words]
        for mark, found in zip(unknown, self.tokenizer.encode_batch_fast(unknown, add_special_tokens=False)):
            words[mark] = array("I", found.ids).tobytes()
        ids = self.letters.encode(letters)
        for word, mark, p in zip(new, marks, plain):
            if p:
                words[word] = next(ids) + words[mark]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            parts = text.replace("\n", " ").replace("\r", " ").replace("\t", " ").split(" ")
            if len(self.words) > MAX_WORDS:
                self.words.clear()
            ids = list(map(self.words.get, parts))
            if None in ids:
                self._learn(list(set(parts).difference(self.words)))
                ids = map(self.words.__getitem__, parts)
            yield b"".join(ids)


@lru_cache(maxsize=1)
def word_tokenizer(tokenizer_json: str) -> WordTokenizer:
    """The tokenizer of this process: tasks that follow one another share its words."""
    return WordTokenizer(tokenizer_json)


def plan_block(lengths: list[int], capacity: int = SEQUENCE_TOKENS, balance: int = BALANCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of the given lengths: ``(document, start, length, sequence, offset)``.

    Every token lies in exactly one piece, pieces fill their sequence from 0
    without gaps, and all sequences together have less than one sequence of
    free room.
    """
    pieces, rest, n_full = [], [], 0
    for doc, length in enumerate(lengths):
        start = 0
        while length - start >= capacity:
            pieces.append((doc, start, capacity, n_full, 0))
            start, n_full = start + capacity, n_full + 1
        if length > start:
            rest.append((length - start, doc, start))
    rest.sort(key=lambda x: (-x[0], x[1]))
    n = -(-sum(x[0] for x in rest) // capacity)
    room, cost = np.full(n, capacity), np.zeros(n)
    for length, doc, start in rest:
        while length:
            fits = np.flatnonzero(room >= length)
            best = int(fits[np.argmin(cost[fits])]) if len(fits) else int(np.argmax(room))
            taken = min(length, int(room[best]))
            pieces.append((doc, start, taken, n_full + best, capacity - int(room[best])))
            room[best] -= taken
            cost[best] += taken + taken * taken / balance
            start, length = start + taken, length - taken
    return pieces


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece: ``id_col, start, length, doc_tokens, sequence_id, offset, ids``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers; a document's ids end with ``end_id``, so null and empty texts are
    one token long.  ``sequence_id`` is unique over the result.  Rows with null
    or repeated ids are packed like any other; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField(id_col, id_type),
        *(T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")),
        T.StructField("ids", T.BinaryType()),
    ])
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shared.value)
        first = TaskContext.get().partitionId() << 36
        block: list[tuple[object, bytes]] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            plan = plan_block([len(ids) // 4 for _, ids in block], capacity)
            for at in range(0, len(plan), 4096):
                part = plan[at : at + 4096]
                doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*part))
                yield pa.RecordBatch.from_arrays([
                    pa.array([block[d][0] for d in doc], id_field),
                    pa.array(start), pa.array(length),
                    pa.array([len(block[d][1]) // 4 for d in doc], pa.int64()),
                    pa.array(first + sequence), pa.array(offset),
                    pa.array([block[d][1][4 * s : 4 * (s + n)] for d, s, n, _, _ in part], pa.binary()),
                ], names=schema.names)
            first += 1 + max((p[3] for p in plan), default=0)

        for batch in batches:
            id_field = batch.schema.field(id_col).type
            texts = [t.decode("utf-8", "replace") for t in utf8(batch, text_col)]
            for key, ids in zip(column(batch, id_col).to_pylist(), tokenizer.encode(texts)):
                block.append((key, ids + end))
                held += len(ids) // 4 + 1
                if held >= block_tokens:
                    yield from packed()
                    block, held = [], 0
        if block:
            yield from packed()

    return docs.select(id_col, text_col).mapInArrow(pack, schema)


def default_tokenizer() -> str:
    """The word-end tokenizer in the folder that TOKENIZER_DIR names, as JSON text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()
