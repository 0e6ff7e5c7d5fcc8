"""Number of greedy word pieces of each document, without building the pieces.

A word's pieces are the longest vocabulary entries from left to right.  One
automaton counts them in a single pass over its bytes: a trie of the vocabulary
whose nodes have a failure link, which leads to the node for what is left after
the pieces that are then certain, and the number of those pieces.  The work is
linear in the word's length, however long its partial matches are.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.token_ids import byte_characters, read_vocabulary, vocabulary_path

REMEMBERED = 500_000


class PieceCounter(dict):
    """Pieces of words, by word; counts a word when it is first asked for.

    ``pieces`` are byte strings.  A byte that no piece starts with is a piece of
    its own.
    """

    def __init__(self, pieces: set[bytes]) -> None:
        super().__init__()
        self.next: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in sorted(pieces | {bytes([b]) for b in range(256)} - {b""}):
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][byte]
            whole[node] = True
        self.failure, self.popped = [0] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in self.next[parent].items():
                    below.append(node)
                    if whole[node]:
                        self.popped[node] = 1
                    else:
                        self.failure[node], self.popped[node] = self._step(self.failure[parent], self.popped[parent], byte)
            level = below

    def _step(self, node: int, count: int, byte: int) -> tuple[int, int]:
        """Follow ``byte`` from a node, first giving up pieces until some node has it."""
        while byte not in self.next[node]:
            count += self.popped[node]
            node = self.failure[node]
        return self.next[node][byte], count

    def __missing__(self, word: bytes) -> int:
        node = count = 0
        for byte in b" " + word:
            node, count = self._step(node, count, byte)
        while node:
            count += self.popped[node]
            node = self.failure[node]
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = count
        return count


def byte_level_pieces(vocabulary: str) -> set[bytes]:
    """The entries of a byte-level tokenizer file as byte strings; special tokens are left out."""
    content = json.loads(vocabulary)
    special = {t["content"] for t in content.get("added_tokens", ())}
    codes = {character: byte for byte, character in byte_characters().items()}
    return {bytes(codes[c] for c in piece) for piece in content["model"]["vocab"] if piece not in special}


def piece_counts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Words and greedy word pieces of each text of ``documents`` (doc_id, text).

    Words are runs between ASCII white space and are matched with one space
    before them.  Returns doc_id, n_words and n_pieces (both long); null and
    empty texts have none of either.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(byte_level_pieces(vocabulary))
        for batch in batches:
            words, pieces = [], []
            for text in batch.column(1):
                own = (text.as_py() or "").encode().split()
                words.append(len(own))
                pieces.append(sum(map(counter.__getitem__, own)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(pieces, pa.int64())], ["doc_id", "n_words", "n_pieces"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_words long, n_pieces long")


def document_piece_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Word and piece counts of every document of the corpus."""
    return piece_counts(tables.documents(spark, data_dir), read_vocabulary(vocabulary_path("byte_bpe_50k.json", tokenizer_dir)))
