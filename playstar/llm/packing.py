"""Packing of tokenised documents into training sequences of a fixed length.

Documents stay in the order in which they are read.  Their tokens form one long
run that is cut into windows of at most ``SEQUENCE_TOKENS``.  A window may end
after a document, after a sentence, or, where neither is in reach, anywhere.  The
cuts minimise the sum of padding and cut penalties.  With ``p[k]`` the position of
the k-th allowed cut and ``c[k]`` its penalty, the least cost of cutting there is

    cost[k] = c[k] + SEQUENCE_TOKENS - p[k] + min(cost[i] + p[i])

over the earlier cuts i in reach, whose minimum a monotone queue keeps at hand.

Every partition packs its own documents; nothing is shuffled.  What is left at a
partition's end is cut into power-of-two lengths, which need no padding.
"""

from __future__ import annotations

import string
import unicodedata
import zlib
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
#: Costs of a cut, in tokens of padding: inside a document after a sentence, and inside a sentence.
SENTENCE_CUT, HARD_CUT = 16, 512
#: Tokens that are cut at a time; the last window of a run starts the next one.
RUN_TOKENS = 1 << 20
#: A worker keeps the ids of between one and two times as many distinct words.
CACHED_WORDS = 500_000


def plain_word(word: str) -> str:
    """``word`` without closing punctuation and, if that leaves only a capitalised ASCII word, in lower case."""
    core = word.rstrip(string.punctuation)
    # the tokenizer's special tokens stay whole, and so do words whose last letter gets a mark in lower case, as it joins the punctuation
    if not core[-1:].isalpha() or len(core[-1].lower()) > 1 or "<|" in word:
        core = word
    return core.lower() if core.isascii() and core[:1].isupper() and core[1:].islower() else core


class WordIds(dict):
    """Token ids (little-endian 32-bit) of the words met lately.

    The tokenizer drops white space, ignores case and never joins a letter to the
    punctuation behind it, so a text's ids are those of its words in order, and
    ``Word,`` has the ids of ``word`` and ``,``.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenize = self.tokenizer.model.tokenize
        self.id_bytes = [np.uint32(i).astype("<u4").tobytes() for i in range(max(self.tokenizer.get_vocab().values(), default=0) + 1)]
        self.older: dict[str, bytes] = {}
        # byte-level vocabularies write a byte as its Latin-1 letter if that is visible, the others from U+0100 on
        hidden = [b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or b > 173)]
        self.byte_letters = {b: 256 + k for k, b in enumerate(hidden)}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            core = plain_word(word)
            if core == word:
                ids = self._encoded(word)
            elif len(core) == len(word):
                ids = self[core]
            else:
                ids = self[core] + self[word[len(core) :]]
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _encoded(self, text: str) -> bytes:
        # a word that normalising and splitting leave as it is can go to the vocabulary at once
        if text.isalpha() and text == text.lower():
            if text.isascii():
                return b"".join([self.id_bytes[t.id] for t in self.tokenize(text)])
            if unicodedata.is_normalized("NFC", text):
                letters = text.encode().decode("latin-1").translate(self.byte_letters)
                return b"".join([self.id_bytes[t.id] for t in self.tokenize(letters)])
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def of_text(self, text: str) -> bytes:
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # split() takes these for white space, the tokenizer does not
            return self._encoded(text)
        return b"".join(map(self.__getitem__, text.split()))

    def sentence_ends(self) -> np.ndarray:
        """For each token id, whether it is closing punctuation."""
        vocabulary = self.tokenizer.get_vocab()
        ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        ends[[i for t, i in vocabulary.items() if (mark := t.removesuffix("</w>")) and not mark.strip(".!?")]] = True
        return ends


def cut_points(positions: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """Indices of the cheapest cuts from the first position to the last; neighbours are at most ``size`` apart."""
    p, penalty = positions.tolist(), penalties.tolist()
    before, queue = [0] * len(p), deque([(0, 0)])  # (cost + position, index), the smallest first
    for k in range(1, len(p)):
        here = p[k]
        while p[queue[0][1]] < here - size:
            queue.popleft()
        best, before[k] = queue[0]
        value = penalty[k] + size + best
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, k))
    cuts = [len(p) - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return cuts[::-1]


def allowed_cuts(ids: np.ndarray, document_ends: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where ``ids`` may be cut, from 0 to its end, and their penalties."""
    after = np.flatnonzero(ends[np.minimum(ids, len(ends) - 1)]) + 1
    positions = np.unique(np.concatenate([[0, len(ids)], after, document_ends]))
    gaps = np.diff(positions)
    if (gaps > size).any():
        wide = np.flatnonzero(gaps > size)
        hard = np.concatenate([np.arange(positions[k] + size, positions[k + 1], size) for k in wide])
        positions = np.union1d(positions, hard)
    else:
        hard = np.empty(0, np.int64)
    penalties = np.full(len(positions), SENTENCE_CUT)
    penalties[np.searchsorted(positions, hard)] = HARD_CUT
    penalties[np.searchsorted(positions, document_ends)] = 0
    return positions, penalties


class Packer:
    """Takes documents one by one and gives back pieces (document, start, ids, tokens, sequence, offset)."""

    def __init__(self, ends: np.ndarray, size: int, first_sequence: int):
        self.ends, self.size, self.sequence = ends, size, first_sequence
        self.documents: list[tuple] = []  # (id, start in the document, ids from there on, tokens of the document)
        self.waiting = 0

    def add(self, doc_id, ids: np.ndarray) -> list[tuple]:
        self.documents.append((doc_id, 0, ids, len(ids)))
        self.waiting += len(ids)
        return self._cut(last=False) if self.waiting >= RUN_TOKENS else []

    def finish(self) -> list[tuple]:
        return self._cut(last=True) if self.documents else []

    def _cut(self, last: bool) -> list[tuple]:
        ids = np.concatenate([d[2] for d in self.documents])
        document_ends = np.cumsum([len(d[2]) for d in self.documents])
        positions, penalties = allowed_cuts(ids, document_ends, self.ends, self.size)
        cuts = positions[cut_points(positions, penalties, self.size)].tolist()
        if last:
            left = cuts[-1] - cuts[-2]
            end = cuts.pop()
            cuts += [end - (left & ((1 << b) - 1)) for b in range(left.bit_length()) if left >> b & 1][::-1]
        else:
            cuts.pop()
        out, k, start = [], 0, 0  # start: where document k begins
        for low, high in zip(cuts, cuts[1:]):
            offset = 0
            while low < high:
                doc_id, skipped, own, total = self.documents[k]
                piece = own[low - start : high - start]
                out.append((doc_id, skipped + low - start, piece, total, self.sequence, offset))
                offset += len(piece)
                low += len(piece)
                if low == start + len(own):
                    k, start = k + 1, low
            self.sequence += 1
        self.documents = self.documents[k:]
        if self.documents and cuts[-1] > start:
            doc_id, skipped, own, total = self.documents[0]
            self.documents[0] = doc_id, skipped + cuts[-1] - start, own[cuts[-1] - start :], total
        self.waiting = sum(len(d[2]) for d in self.documents)
        return out


_word_ids: dict[int, WordIds] = {}


def _pack(tokenizer, size: int, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
        columns = [list(c) for c in zip(*pieces)]
        columns[2:3] = [[len(x) for x in columns[2]], [x.tobytes() for x in columns[2]]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = tokenizer.value
        key = zlib.crc32(text.encode())
        if key not in _word_ids:  # a worker process serves many tasks
            _word_ids.clear()
            _word_ids[key] = WordIds(text)
        words = _word_ids[key]
        packer = Packer(words.sentence_ends(), size, TaskContext.get().partitionId() << 40)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                if pieces := packer.add(doc_id.as_py(), np.frombuffer(words.of_text(text.as_py() or "") + end, "<u4")):
                    yield batch_of(pieces)
        if pieces := packer.finish():
            yield batch_of(pieces)

    return run


def pack_documents(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents by sequence: (id, start, length, ids, doc_tokens, sequence_id, offset).

    ``ids`` are little-endian unsigned 32-bit token ids.  Each document ends with id 2,
    so NULL and empty texts are one token.  ``tokenizer_json`` is the content of a
    tokenizer file whose tokens never span white space.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    rows = docs.select(id_column, text)
    kind = rows.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    arrow = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    return rows.mapInArrow(_pack(tokenizer, size, arrow), schema)
