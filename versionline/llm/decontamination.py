"""Find benchmark items in documents, verbatim or lightly edited.

If a text contains an item of `m` characters with at most `e` edits, the two
share at least m - q + 1 - q * e substrings of `q` characters (the q-gram
lemma), all on diagonals (position in the text less position in the item) that
lie within `e` of each other.  Shared q-grams are therefore counted in bands of
diagonals.  Bands overlap by half, so some band holds the whole match.  Only
regions that reach the bound are aligned, within the band.

The bound only holds for q up to m / (e + 1), so some short items take a smaller
q.  The shortest are words or phrases and must occur as such, without edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionline.llm.common import read_table

#: Edits allowed, as a share of an item's characters.
EDIT_RATE = 0.05
#: q for most items, and for those too short for their number of edits.
GRAM, SHORT_GRAM = 16, 8
#: Items are searched in blocks of about so many characters, each broadcast once.
BLOCK_CHARS = 1 << 22
_SLOT_BITS = 20
_FACTORS = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))


def normalise(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _grams(codes: np.ndarray, gram: int) -> np.ndarray:
    """A hash of every `gram` consecutive characters, built by doubling."""
    hashes, width = codes.astype(np.uint64), 1
    for factor in _FACTORS[: gram.bit_length() - 1]:
        if len(hashes) <= width:
            return np.empty(0, np.uint64)
        hashes = hashes[:-width] * factor + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    return hashes * _FACTORS[0]


def allowed_edits(size: int) -> int:
    """Edits allowed in an item of `size` characters."""
    return int(EDIT_RATE * size)


@dataclass
class Phrases:
    """Items shorter than GRAM characters, by their first word."""

    ids: list[int]
    texts: list[str]

    def __post_init__(self) -> None:
        self.starts: dict[str, list[int]] = {}
        for which, text in enumerate(self.texts):
            self.starts.setdefault(text.split(" ", 1)[0], []).append(which)

    def matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        found, place = {}, 0
        for word in text.split(" "):
            for which in self.starts.get(word, ()):
                end = place + len(self.texts[which])
                if which not in found and text.startswith(self.texts[which], place) and text[end : end + 1] in ("", " "):
                    found[which] = end
            place += len(word) + 1
        for which, end in found.items():
            yield which, 0, end


@dataclass
class Block:
    """Some items, indexed by their q-grams of `gram` characters."""

    ids: list[int]
    texts: list[str]
    gram: int = GRAM

    def __post_init__(self) -> None:
        sizes = np.array([len(text) for text in self.texts])
        self.edits = np.array([allowed_edits(len(text)) for text in self.texts])
        self.needed = sizes - self.gram + 1 - self.gram * self.edits
        self.step = 2 * self.edits + 1
        #: Diagonals start at minus an item's length; this keeps them positive.
        self.shift = int(sizes.max())
        grams = [_grams(_codes(text), self.gram) for text in self.texts]
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        at = np.concatenate([np.arange(len(g)) for g in grams])
        keys = np.concatenate(grams)
        order = np.argsort(keys, kind="stable")
        self.item, self.at = item[order], at[order]
        self.keys, self.first, self.count = np.unique(keys[order], return_index=True, return_counts=True)
        self.slots = np.zeros(1 << _SLOT_BITS, bool)
        self.slots[self.keys >> np.uint64(64 - _SLOT_BITS)] = True

    def regions(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, first diagonal) of the bands that reach the item's bound."""
        grams = _grams(codes, self.gram)
        where = np.flatnonzero(self.slots[grams >> np.uint64(64 - _SLOT_BITS)])
        key = np.minimum(np.searchsorted(self.keys, grams[where]), len(self.keys) - 1)
        hit = self.keys[key] == grams[where]
        where, key = where[hit], key[hit]
        if len(where) < self.needed.min():
            return
        counts = self.count[key]
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        posting = np.repeat(self.first[key], counts) + nth
        item = self.item[posting]
        band = (np.repeat(where, counts) - self.at[posting] + self.shift) // self.step[item]
        width = len(codes) + self.shift + 2
        bands, shared = np.unique(item * width + band, return_counts=True)
        # A band covers two steps of diagonals, its own and the one after.
        after = np.minimum(np.searchsorted(bands, bands + 1), len(bands) - 1)
        shared = shared + np.where(bands[after] == bands + 1, shared[after], 0)
        for found in bands[shared >= self.needed[bands // width]]:
            which = int(found // width)
            yield which, int(found % width) * int(self.step[which]) - self.shift


    def matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item number, edits, end) of each item found in a normalised text."""
        codes, best = _codes(text), {}
        for which, diagonal in self.regions(codes):
            item, edits, step = self.texts[which], int(self.edits[which]), int(self.step[which])
            if best.get(which, (1,))[0] == 0:
                continue
            exact = text.find(item, max(0, diagonal - edits), max(0, diagonal) + 2 * step + len(item) + edits)
            found = (0, exact + len(item)) if exact >= 0 else align(codes, _codes(item), diagonal - edits, 2 * (step + edits))
            if found[0] <= edits:
                best[which] = min(found, best.get(which, found))
        for which, (edits, end) in best.items():
            yield which, edits, end


def align(codes: np.ndarray, item: np.ndarray, diagonal: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn some part of a text into `item`, along `width`
    diagonals from `diagonal` on; and where in the text that part ends."""
    far = 1 << 20
    offsets = np.arange(width)
    place = diagonal + offsets
    row = np.where((place >= 0) & (place <= len(codes)), 0, far)
    for i, letter in enumerate(item):
        at = place + i
        inside = (at >= 0) & (at < len(codes))
        differs = np.where(inside, codes[np.clip(at, 0, len(codes) - 1)] != letter, far)
        row = np.minimum(row + differs, np.append(row[1:], far) + 1)
        row = np.minimum.accumulate(row - offsets) + offsets
        row[(at + 1 < 0) | (at + 1 > len(codes))] = far
    best = int(row.argmin())
    return int(row[best]), diagonal + best + len(item)


def _indexes(items: DataFrame) -> Iterator[list[Phrases | Block]]:
    """All items, in parts of about BLOCK_CHARS characters.  A part has an index
    for each kind of item in it."""
    kinds, size = {}, 0

    def built() -> list[Phrases | Block]:
        return [Block(*zip(*found, strict=True), gram) if gram else Phrases(*zip(*found, strict=True)) for gram, found in sorted(kinds.items())]

    for row in items.select("item_id", "text").toLocalIterator():
        if text := normalise(row["text"]):
            fits = len(text) >= GRAM * (allowed_edits(len(text)) + 1)
            gram = 0 if len(text) < GRAM else GRAM if fits else SHORT_GRAM
            kinds.setdefault(gram, []).append((row["item_id"], text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield built()
            kinds, size = {}, 0
    if kinds:
        yield built()


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Items (item_id, text) that documents (doc_id, text) contain.

    Returns (doc_id, item_id, edits, end): the fewest edits, at most EDIT_RATE of
    the item's characters, and where the match ends, in characters of the
    normalised text.  Items shorter than GRAM characters must occur unchanged
    and as whole words.  Blank items and NULL texts match nothing; ids can be
    NULL.  All documents are searched once per BLOCK_CHARS characters of items,
    so a benchmark should have millions of characters, not billions.
    """
    schema = "doc_id long, item_id long, edits int, end int"
    context = docs.sparkSession.sparkContext

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (doc.as_py(), index.ids[which], edits, end)
                    for doc, text in zip(batch.column(0), map(normalise, batch.column(1).to_pylist()), strict=True)
                    for index in shared.value
                    for which, edits, end in index.matches(text)
                ]
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)], ["doc_id", "item_id", "edits", "end"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)

    found = None
    for part in _indexes(items):
        rows = search(context.broadcast(part))
        found = rows if found is None else found.unionByName(rows)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs` (text and any other columns) whose text contains none
    of the items.  Each row is judged by its own text, whatever its id."""

    def keep(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = map(normalise, batch.column("text").to_pylist())
                clean = [all(next(index.matches(text), None) is None for index in shared.value) for text in texts]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return run

    for part in _indexes(items):
        docs = docs.mapInArrow(keep(docs.sparkSession.sparkContext.broadcast(part)), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
