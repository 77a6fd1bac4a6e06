"""Token counts under a unigram vocabulary, scored once per shared prefix.

A text's pre-tokens (white-space separated words behind a word mark) are split
into the vocabulary pieces whose log-probabilities add up highest.  The best
score of a prefix depends on the prefix alone, so distinct pre-tokens are
inserted in a trie and each trie node is scored once, from the nodes above it;
the node where a pre-token ends stores its token count.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from backstop.llm.staging import column, utf8

WORD_MARK = "▁"
# Trie size at which a task starts a new one: bounds its memory, not its counts.
MAX_NODES = 1_500_000
UNKNOWN_PENALTY = 20.0


def zipf_scores(model_path: str) -> dict[str, float]:
    """Pieces of a sentencepiece model with log-probabilities by Zipf's law.

    Pieces are stored from frequent to rare, so the r-th gets the probability
    1 / (r H), H being the harmonic sum.  Control and byte pieces are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    harmonic = math.log(sum(1 / (r + 1) for r in range(len(ids))))
    return {model.id_to_piece(i): -math.log(r + 1) - harmonic for r, i in enumerate(ids)}


class PrefixTrie:
    """Token counts of pre-tokens; nodes are numbered, node 0 is the empty prefix."""

    def __init__(self, scores: dict[str, float], max_nodes: int = MAX_NODES):
        self.scores = scores
        self.max_nodes = max_nodes
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        lengths: dict[str, set[int]] = {}
        for piece in scores:
            lengths.setdefault(piece[-1], set()).add(len(piece))
        self.lengths = {end: sorted(sizes) for end, sizes in lengths.items()}
        self._clear()

    def _clear(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.best = [0.0]
        self.tokens = [0]
        self.terminal: dict[str, int] = {}

    def count(self, pre_token: str) -> int:
        found = self.terminal.get(pre_token)
        if found is None:
            if len(self.best) > self.max_nodes:
                self._clear()
            found = self.terminal[pre_token] = self._insert(pre_token)
        return found

    def _insert(self, word: str) -> int:
        path, node = [0], 0
        children, best, tokens, scores = self.children, self.best, self.tokens, self.scores
        for end, char in enumerate(word, 1):
            following = children.get((node, char))
            if following is None:
                # A character outside the vocabulary is written as its UTF-8 bytes.
                top, n = best[node] + self.unknown, tokens[node] + len(char.encode("utf-8", "replace"))
                for size in self.lengths.get(char, ()):
                    if size > end:
                        break
                    score = scores.get(word[end - size : end])
                    if score is not None and (score := score + best[path[end - size]]) > top:
                        top, n = score, tokens[path[end - size]] + 1
                following = children[node, char] = len(best)
                best.append(top)
                tokens.append(n)
            path.append(node := following)
        return tokens[node]


def count_tokens(docs: DataFrame, scores: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col, n_bytes, n_pre_tokens, n_tokens``.

    Null, empty and blank texts have no tokens.  Of equally good splits the one
    whose last piece is shortest counts.  Rows with null or repeated ids are
    counted like any other; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_pre_tokens", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
    ])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PrefixTrie(shared.value)
        for batch in batches:
            sizes, pre_tokens, tokens = [], [], []
            for text in utf8(batch, text_col):
                found = text.decode("utf-8", "replace").split()
                sizes.append(len(text))
                pre_tokens.append(len(found))
                tokens.append(sum(trie.count(WORD_MARK + w) for w in found))
            yield pa.RecordBatch.from_arrays(
                [column(batch, id_col), *(pa.array(x, pa.int64()) for x in (sizes, pre_tokens, tokens))], names=schema.names
            )

    return docs.select(id_col, text_col).mapInArrow(count, schema)


def default_model() -> str:
    """The 32k piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
