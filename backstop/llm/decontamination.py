"""Benchmark decontamination by template canonicalisation.

Numbers, names and units are replaced by typed placeholders, so a question
copied with other figures or other people keeps its template.  Documents and
benchmark items are joined on hashes of template windows; where windows agree,
the slots behind the placeholders must be filled consistently (one value of the
item always becomes the same value in the document).  A word with a capital that
opens a sentence or a line may be a name or not, so both readings are joined.
Words added or left out cut a copy into parts, which are put together again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backstop.llm.staging import column, utf8, without
from backstop.llm.text_hashes import LOWER, PrefixHash, blocks, word_ranges

WINDOW_TOKENS = 8
# Share of an item's template that the parts of one passage must cover together.
MIN_COVERED = 0.5
# Words kept in a row that make a match whatever their share of the item.
MIN_RUN = 13
# Shortest part that counts beside a matching window, and how many words may
# have been added or left out between the two.
MIN_PART, MAX_SHIFT = 4, 16
# Words that must be left in a window when opening words are read as names.
MIN_WORDS = 3
# Items with fewer words are everyday text: only a document that is nothing else matches.
MIN_ITEM_WORDS = 5
# Tokens of documents looked up at once, windows hashed at once in all their
# readings, and cells compared at once.
BLOCK_TOKENS, BLOCK_WINDOWS, BLOCK_CELLS = 1 << 17, 1 << 13, 1 << 20
# Items matched in one pass over the documents; more take further passes.
BLOCK_ITEMS = 200_000

NUMBER, NAME, UNIT = 1, 2, 3
UNITS = (
    "% $ km m cm mm mi mile miles ft feet foot inch inches kg g mg lb lbs pound pounds oz ton tons l ml litre litres liter "
    "liters gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    "dollar dollars euro euros cent cents percent degrees mph kmh kwh w kw v hz gb mb kb"
)


def _set(chars: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(chars)] = True
    return found


_DIGIT, _UPPER, _STOP = _set(b"0123456789"), _set(bytes(range(65, 91))), _set(b".!?:")
_IN_NUMBER = _set(b"0123456789.,:/+-%$")
# Marks around words that a copy may add or lose.
_MARKS = _set(b".,;:!?\"'()[]{}<>*#&|")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Template:
    """Template tokens of one text, which of them open a sentence and may be
    names, and the byte range of the words behind each."""

    tokens: np.ndarray
    opening: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: bytes

    def slot(self, t: int) -> bytes:
        return self.text[self.starts[t] : self.ends[t]].strip(b".,;:!?\"'()[]{}<>*#&|")


def templates(texts: list[bytes]) -> Iterator[Template]:
    """The template of each text: words in lower case without the marks around
    them, with placeholders for numbers, for units after numbers, and for names
    (capitals that open neither a sentence nor a line; those that do are marked
    as ``opening``)."""
    at = 0
    for data, bounds in blocks(texts):
        starts, ends = word_ranges(data)
        bare = np.concatenate([[0], np.cumsum(~_MARKS[data])])
        count = lambda chars: (c := np.concatenate([[0], np.cumsum(chars[data], dtype=np.int32)]))[ends] - c[starts]
        digits, numeric, upper = count(_DIGIT), count(_IN_NUMBER), count(_UPPER)
        hashes = PrefixHash(LOWER[data[~_MARKS[data]]])
        token = hashes.ranges(bare[starts], bare[ends]) | np.uint64(4)  # never a placeholder
        full = bare[ends] > bare[starts]
        number = (digits > 0) & (numeric == ends - starts)
        opens = np.concatenate([[True], _STOP[data[ends[:-1] - 1]]]) if len(starts) else np.zeros(0, bool)
        breaks = np.concatenate([[0], np.cumsum(data == 10)])
        opens |= np.concatenate([[-1], breaks[starts[:-1]]]) != breaks[starts] if len(starts) else opens
        length = bare[ends] - bare[starts]
        capital = ~number & (upper > 0) & ((upper < length) | (length == 1)) & _UPPER[data[starts]]
        name = capital & ~opens
        after_number = np.concatenate([[False], number[:-1]]) if len(starts) else number
        unit = after_number & np.isin(token, _unit_tokens())
        token[number], token[name], token[unit] = NUMBER, NAME, UNIT
        # A name of several words is one slot; words of marks only don't count.
        follows = name & np.concatenate([[False], name[:-1]]) if len(starts) else name
        first = np.searchsorted(starts, bounds)
        for i, (a, b) in enumerate(zip(first, first[1:])):
            keep = np.flatnonzero(full[a:b] & ~(follows[a:b] & (np.arange(a, b) > a))) + a
            yield Template(token[keep], (capital & opens & ~unit)[keep], starts[keep] - bounds[i], ends[keep] - bounds[i], texts[at + i])
        at += len(bounds) - 1


@cache
def _unit_tokens() -> np.ndarray:
    data = np.frombuffer(UNITS.encode(), np.uint8)
    return PrefixHash(data).ranges(*word_ranges(data)) | np.uint64(4)


def window_hashes(tokens: np.ndarray, opening: np.ndarray, size: int = WINDOW_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``size`` tokens (of all tokens when there
    are fewer), once for each reading of its opening words as words or names."""
    size = min(size, len(tokens))
    starts, hashes = [np.zeros(0, int)], [np.zeros(0, np.uint64)]
    for begin in range(0, len(tokens) - size + 1 if size else 0, BLOCK_WINDOWS):
        at = np.arange(begin, min(begin + BLOCK_WINDOWS, len(tokens) - size + 1))
        words = np.concatenate([[0], np.cumsum(tokens[begin : at[-1] + size] > UNIT)])
        left = words[at - begin + size] - words[at - begin]
        found = np.zeros(len(at), np.uint64)
        for k in range(size):
            token = tokens[at + k]
            named = np.flatnonzero(opening[at + k] & (left > MIN_WORDS))
            if len(named):
                at, found = np.concatenate([at, at[named]]), np.concatenate([found, found[named]])
                left = np.concatenate([left, left[named] - 1])
                token = np.concatenate([token, np.full(len(named), NAME, np.uint64)])
            found = (found ^ token) * _FACTOR
            found ^= found >> np.uint64(29)
        starts.append(at)
        hashes.append(found)
    return np.concatenate(starts), np.concatenate(hashes)


# Tokens ``[item, item + size)`` of an item stand at ``[doc, doc + size)`` of a document.
Part = tuple[int, int, int]


def common_parts(item: Template, doc: Template, shifts: list[int]) -> list[Part]:
    """Runs of equal tokens at the given shifts between item and document and near them."""
    n = len(item.tokens)
    item_name, doc_name = (t.opening | (t.tokens == NAME) for t in (item, doc))
    near = np.unique(np.add.outer(np.array(shifts), np.arange(-MAX_SHIFT, MAX_SHIFT + 1)))
    parts = []
    for block in np.array_split(near, -(-len(near) * n // BLOCK_CELLS)):
        at = np.add.outer(block, np.arange(n))
        same = (at >= 0) & (at < len(doc.tokens))
        at = np.clip(at, 0, len(doc.tokens) - 1)
        same &= (item.tokens == doc.tokens[at]) | (item_name & doc_name[at])
        edges = np.diff(np.pad(same, ((0, 0), (1, 1))).astype(np.int8))
        (row, start), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        long = end - start >= min(MIN_PART, n)
        parts += zip(start[long].tolist(), (start + block[row])[long].tolist(), (end - start)[long].tolist())
    return parts


def longest_chain(parts: list[Part], reach: int) -> list[Part]:
    """The parts that cover most tokens in the order of both texts, at most
    ``reach`` tokens of the document apart; where two overlap, the later is cut."""
    parts = sorted(parts, key=lambda part: (part[1], part[0]))
    item, doc, size = np.array(parts).T
    covered, before = size.copy(), np.full(len(parts), -1)
    longest = int(size.max())
    for j in range(1, len(parts)):
        i = int(np.searchsorted(doc, doc[j] - reach - longest))
        over = np.maximum(0, np.maximum(item[i:j] + size[i:j] - item[j], doc[i:j] + size[i:j] - doc[j]))
        joined = covered[i:j] + size[j] - over
        joined[(over >= size[j]) | (item[i:j] >= item[j]) | (doc[i:j] + size[i:j] + reach < doc[j])] = 0
        if len(joined) and joined.max() > covered[j]:
            before[j] = i + int(joined.argmax())
            covered[j] = joined.max()
    chain, j = [], int(covered.argmax())
    while j >= 0:
        i = int(before[j])
        over = max(0, item[i] + size[i] - item[j], doc[i] + size[i] - doc[j]) if i >= 0 else 0
        chain.append((int(item[j] + over), int(doc[j] + over), int(size[j] - over)))
        j = i
    return chain[::-1]


def changed(item: Template, doc: Template, part: Part) -> list[int]:
    """Places in the part whose words differ between item and document."""
    a, p, size = part
    slots = (item.tokens[a : a + size] <= UNIT) | (item.tokens[a : a + size] != doc.tokens[p : p + size])
    return [k for k in np.flatnonzero(slots).tolist() if item.slot(a + k) != doc.slot(p + k)]


class Passage:
    """Parts of an item in one place of a document, with consistently filled slots."""

    def __init__(self, item: Template, doc: Template):
        self.item, self.doc = item, doc
        self.slots: dict[bytes, bytes] = {}
        self.covered, self.kept, self.differ, self.run, self.first = 0, 0, 0, 0, len(doc.tokens)

    def add(self, part: Part) -> bool:
        """Take the part in, unless its slots contradict those taken before.

        An opening word is no certain slot: where it contradicts, it only
        doesn't count as covered.
        """
        a, p, size = part
        slots, item, doc = dict(self.slots), self.item, self.doc
        certain = (item.tokens[a : a + size] <= UNIT) & (doc.tokens[p : p + size] <= UNIT)
        for k in np.flatnonzero(certain).tolist():
            value = doc.slot(p + k)
            if slots.setdefault(item.slot(a + k), value) != value:
                return False
        differ = changed(item, doc, part)
        names = [(item.slot(a + k), doc.slot(p + k)) for k in differ if not certain[k]]
        self.covered += size - sum(slots.setdefault(name, value) != value for name, value in names)
        self.slots = slots
        self.run = max(self.run, size - len(differ))
        self.first = min(self.first, p)
        self.kept += size - len(differ)
        self.differ += len(differ)
        return True

    def found(self) -> tuple[float, int, bool] | None:
        share = self.covered / len(self.item.tokens)
        if share < MIN_COVERED and self.run < MIN_RUN:
            return None
        if len(self.item.tokens) < MIN_ITEM_WORDS and len(self.doc.tokens) != len(self.item.tokens):
            return None
        # Rows of figures fit each other easily: there, different values must stay different.
        if self.kept < MIN_WORDS and len(set(self.slots.values())) < len(self.slots):
            return None
        return share, int(self.doc.starts[self.first]), not self.differ


def unchanged_runs(item: Template, doc: Template, part: Part) -> list[Part]:
    """The runs of at least ``MIN_RUN`` tokens within the part whose slots kept their values."""
    a, p, size = part
    cuts = changed(item, doc, part)
    return [(a + i + 1, p + i + 1, j - i - 1) for i, j in zip([-1, *cuts], [*cuts, size]) if j - i > MIN_RUN]


def best_passage(item: Template, doc: Template, shifts: list[int]) -> tuple[float, int, bool] | None:
    """``(covered share, first byte, verbatim)`` of the item in the document, if it is there."""
    parts = []
    for part in common_parts(item, doc, shifts):
        parts += [part] if Passage(item, doc).add(part) else unchanged_runs(item, doc, part)
    if not parts:
        return None
    found = []
    for chain in (longest_chain(parts, len(item.tokens)), [max(parts, key=lambda part: part[2])]):
        passage = Passage(item, doc)
        for part in sorted(chain, key=lambda part: -part[2]):
            passage.add(part)
        found.append(passage.found())
    return max((f for f in found if f), key=lambda f: f[0], default=None)


class ItemIndex:
    """Template windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[object, str]]):
        self.keys = [key for key, _ in items]
        self.items = list(templates([(text or "").encode() for _, text in items]))
        hashes, owner, at = [], [], []
        for i, item in enumerate(self.items):
            starts, found = window_hashes(item.tokens, item.opening)
            hashes.append(found)
            owner.append(np.full(len(found), i))
            at.append(starts)
        order = np.argsort(joined := np.concatenate([*hashes, np.zeros(0, np.uint64)]), kind="stable")
        self.hashes = joined[order]
        self.owner, self.at = (np.concatenate([*x, np.zeros(0, int)]).astype(int)[order] for x in (owner, at))
        self.sizes = sorted({min(WINDOW_TOKENS, len(t.tokens)) for t in self.items if len(t.tokens)})

    def matches(self, docs: list[Template]) -> list[tuple[int, object, float, int, bool]]:
        """``(document, item, covered share, first byte in the document, verbatim)`` of each item found."""
        # A token that no item has ends each document.
        tokens = np.concatenate([x for doc in docs for x in (doc.tokens, np.zeros(1, np.uint64))])
        opening = np.concatenate([x for doc in docs for x in (doc.opening, np.zeros(1, bool))])
        starts = np.cumsum([0, *(len(doc.tokens) + 1 for doc in docs)])
        shifts: dict[tuple[int, int], set[int]] = defaultdict(set)
        for size in self.sizes:
            if len(tokens) < size:
                continue
            at, found = window_hashes(tokens, opening, size)
            first = np.searchsorted(self.hashes, found)
            hit = np.flatnonzero(self.hashes[np.minimum(first, len(self.hashes) - 1)] == found)
            for h, p, d in zip(hit.tolist(), at[hit].tolist(), (np.searchsorted(starts, at[hit], "right") - 1).tolist()):
                k = int(first[h])
                while k < len(self.hashes) and self.hashes[k] == found[h]:
                    i = int(self.owner[k])
                    if min(WINDOW_TOKENS, len(self.items[i].tokens)) == size:
                        shifts[d, i].add(p - int(starts[d]) - int(self.at[k]))
                    k += 1
        found = [(d, i, best_passage(self.items[i], docs[d], list(near))) for (d, i), near in sorted(shifts.items())]
        return [(d, self.keys[i], *passage) for d, i, passage in found if passage]


def in_blocks(docs: Iterator[Template]) -> Iterator[list[Template]]:
    """The templates in lists of about ``BLOCK_TOKENS`` tokens."""
    block, held = [], 0
    for doc in docs:
        block.append(doc)
        held += len(doc.tokens) + 1
        if held >= BLOCK_TOKENS:
            yield block
            block, held = [], 0
    if block:
        yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", block_items: int = BLOCK_ITEMS) -> DataFrame:
    """One row per document and benchmark item found in it:
    ``id_col, item_col, covered, first_byte, verbatim``.

    ``covered`` is the share of the item's template found in one place, at least
    ``MIN_COVERED`` unless ``MIN_RUN`` words of it stand there in a row,
    ``first_byte`` where it starts (UTF-8 bytes from 0), ``verbatim`` whether all
    slots kept the item's values.  Items of fewer than ``MIN_ITEM_WORDS`` words
    match only documents that hold nothing else.  Null and blank texts on either side match
    nothing; a repeated document or item matches as often as it stands there.
    Other columns are ignored.
    """
    items = benchmark.select(item_col, item_text_col)
    n_blocks = max(1, -(-items.count() // block_items))
    id_field, item_field = docs.schema[id_col], benchmark.schema[item_col]
    schema = T.StructType([
        T.StructField(id_col, id_field.dataType), T.StructField(item_col, item_field.dataType),
        T.StructField("covered", T.DoubleType()), T.StructField("first_byte", T.LongType()), T.StructField("verbatim", T.BooleanType()),
    ])

    def against(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64(item_col, item_text_col), F.lit(n_blocks)) == block).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(list(zip(*(c.to_pylist() for c in part.columns))))
        item_type = part.schema.field(0).type

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value)
            for batch in batches:
                rows, at, done = [], [], 0
                for block in in_blocks(templates(utf8(batch, text_col))):
                    for d, *found in index.matches(block) if len(index.hashes) else []:
                        rows.append(found)
                        at.append(done + d)
                    done += len(block)
                yield pa.RecordBatch.from_arrays([
                    column(batch, id_col).take(pa.array(at, pa.int64())), pa.array([r[0] for r in rows], item_type),
                    pa.array([r[1] for r in rows], pa.float64()), pa.array([r[2] for r in rows], pa.int64()),
                    pa.array([r[3] for r in rows], pa.bool_()),
                ], names=schema.names)

        return docs.select(id_col, text_col).mapInArrow(find, schema)

    found = against(0)
    for block in range(1, n_blocks):
        found = found.unionByName(against(block))
    return found


def drop_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns unchanged."""
    return without(docs, benchmark_matches(docs, benchmark, id_col, text_col), id_col)
