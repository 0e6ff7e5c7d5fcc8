"""Byte-pair encoding of whole texts, with very long words encoded in parallel parts.

A tokenizer splits a text into words and merges characters within each.  A word
without any split, such as an encoded image, can be as long as the text.  It is
encoded as a tree: both halves by themselves, then the tokens on each side of
the join once more, in a window that grows until its first and last token are
those that the halves had there.  Neighbouring tokens that stand together in a
right encoding also do so in the whole word, so the result is exact.

Texts with a run of LONG_RUN letters or more are cut up and their parts dealt to
many tasks; shorter long words are joined the same way within their task.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.token_ids import ChunkEncoder, read_vocabulary, vocabulary_path

LEAF = 64
LONG_RUN = 1 << 16

PARTS = "doc_id long, text_key string, place int, letters string, closes boolean, ids binary"


class TreeEncoder(ChunkEncoder):
    """Encodes texts with a vocabulary whose words end in a suffix; words over LEAF letters as trees."""

    _own = None

    def __init__(self, vocabulary: str) -> None:
        super().__init__(vocabulary, keeps_space=False)
        self.content = json.loads(vocabulary)
        self.suffix = self.content["model"]["end_of_word_suffix"] or ""
        self.letters_of = {i: piece for piece, i in self.content["model"]["vocab"].items()}

    @classmethod
    def of_worker(cls, vocabulary: str) -> TreeEncoder:
        """The encoder of this worker process, which later tasks find with all that it remembers."""
        if cls._own is None or cls._own[0] != vocabulary:
            cls._own = vocabulary, cls(vocabulary)
        return cls._own[1]

    @cached_property
    def within(self):
        """Tokenizes letters from inside a word, which no word end follows."""
        from tokenizers import Tokenizer

        inner = {**self.content, "model": {**self.content["model"], "end_of_word_suffix": None}}
        self._inner = Tokenizer.from_str(json.dumps(inner))
        return self._inner.model.tokenize

    def words_of(self, text: str) -> list[str]:
        """The words of a text, in the letters that the vocabulary is written in."""
        return [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]

    def _chunk(self, chunk: str) -> bytes:
        if len(chunk) <= LEAF:
            return super()._chunk(chunk)
        return b"".join(array("I", self.word(w)).tobytes() for w in self.words_of(chunk))

    def word(self, letters: str, closes: bool = True) -> list[int]:
        """Ids of a word, or of a part of one that does not reach its end."""
        if len(letters) <= LEAF:
            return [t.id for t in (self.tokenize if closes else self.within)(letters)]
        half = len(letters) // 2
        return self.joined(self.word(letters[:half], False), self.word(letters[half:], closes), closes)

    def joined(self, left: list[int], right: list[int], closes: bool) -> list[int]:
        """Ids of a word from those of its two parts."""
        reach = 1
        while True:
            before, after = left[-reach:], right[:reach]
            whole_left, whole_right = len(before) == len(left), len(after) == len(right)
            letters = "".join(map(self.letters_of.__getitem__, before + after))
            if closes and whole_right:
                letters = letters.removesuffix(self.suffix)
            again = [t.id for t in (self.tokenize if closes and whole_right else self.within)(letters)]
            if (whole_left or again[0] == before[0]) and (whole_right or again[-1] == after[-1]):
                return left[: len(left) - len(before)] + again + right[len(after) :]
            reach *= 2

    def tree(self, parts: list[list[int]], closes: bool = True) -> list[int]:
        """Join the parts of a word two by two until one is left."""
        while len(parts) > 1:
            last = len(parts) - 2
            parts = [self.joined(*parts[i : i + 2], closes and i >= last) if i <= last else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]


def id_lists(encoded: Iterable[bytes]) -> pa.Array:
    """Ids given as bytes, as a column of lists."""
    encoded = list(encoded)
    offsets = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def _whole_texts(documents: DataFrame, vocabulary: str) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder.of_worker(vocabulary)
        for batch in tables.in_slices(batches):
            ids = id_lists(encoder.encode(t.as_py() for t in batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "token_ids"])

    return documents.mapInArrow(encode, "doc_id long, token_ids array<int>")


def _texts_in_parts(documents: DataFrame, vocabulary: str, part_letters: int) -> DataFrame:
    """Encode texts with very long words: cut, deal the parts out, encode them, and join them per text.

    Rows that repeat a text are counted rather than encoded again.
    """
    names = [f.split()[0] for f in PARTS.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder.of_worker(vocabulary)
        special = {t.content: i for i, t in encoder.tokenizer.get_added_tokens_decoder().items()}
        between = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else re.compile("(?!)")
        for batch in batches:
            for doc_id, text, key in zip(*(batch.column(i).to_pylist() for i in range(3))):
                rows, plain = [], []
                for stretch in between.split(text):
                    if stretch in special:
                        plain.append(special[stretch])
                        continue
                    for word in encoder.words_of(stretch):
                        if len(word) <= part_letters:
                            plain += encoder.word(word)
                            continue
                        rows.append((None, True, array("I", plain).tobytes()))
                        plain = []
                        rows += [(word[i : i + part_letters], i + part_letters >= len(word), None) for i in range(0, len(word), part_letters)]
                rows.append((None, True, array("I", plain).tobytes()))
                columns = [[doc_id] * len(rows), [key] * len(rows), range(len(rows)), *zip(*rows)]
                kinds = (pa.int64(), pa.string(), pa.int32(), pa.string(), pa.bool_(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder.of_worker(vocabulary)
        for batch in batches:
            found = [
                ids if letters is None else array("I", encoder.word(letters, closes)).tobytes()
                for letters, closes, ids in zip(*(batch.column(i).to_pylist() for i in (3, 4, 5)))
            ]
            inside = pc.is_valid(batch.column(3))
            columns = [*(batch.column(i) for i in (0, 1, 2)), inside, batch.column(4), pa.array(found, pa.binary()), batch.column(6)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "place", "inside", "closes", "ids", "copies"])

    def join(table: pa.Table) -> pa.Table:
        encoder, found, parts = TreeEncoder.of_worker(vocabulary), [], []
        table = table.sort_by("place")
        for inside, closes, ids in zip(*(table.column(c).to_pylist() for c in ("inside", "closes", "ids"))):
            if not inside:
                found.append(ids)
                continue
            parts.append(array("I", ids).tolist())
            if closes:
                found.append(array("I", encoder.tree(parts)).tobytes())
                parts = []
        copies = table.column("copies")[0].as_py()
        return pa.table({"doc_id": pa.array([table.column("doc_id")[0].as_py()] * copies, pa.int64()), "token_ids": id_lists([b"".join(found)] * copies)})

    keyed = documents.select("doc_id", "text", F.sha2("text", 256).alias("text_key"))
    dealt = keyed.mapInArrow(cut, PARTS).groupBy(*names).agg(F.count(F.lit(1)).alias("copies"))
    encoded = dealt.mapInArrow(encode, "doc_id long, text_key string, place int, inside boolean, closes boolean, ids binary, copies long")
    return encoded.groupBy("doc_id", "text_key").applyInArrow(join, "doc_id long, token_ids array<int>")


def encode_texts(documents: DataFrame, vocabulary: str, long_run: int = LONG_RUN) -> DataFrame:
    """doc_id and token_ids of each text of ``documents`` (doc_id, text), as the tokenizers library gives them.

    No special tokens are added; those spelled out in a text are recognised.
    Null and empty texts have no ids.  Repeated rows stay, each with its ids.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    long = F.coalesce((F.length("text") >= long_run) & F.col("text").rlike(rf"(?<!\S)\S{{{long_run}}}"), F.lit(False))
    return _whole_texts(documents.where(~long), vocabulary).unionByName(_texts_in_parts(documents.where(long), vocabulary, long_run))


def decoded_text(token_ids: F.Column, vocabulary: str) -> F.Column:
    """The text of a column of id lists, as the library decodes a vocabulary without a decoder: pieces with a space between."""
    content = json.loads(vocabulary)
    known = {**content["model"]["vocab"], **{t["content"]: t["id"] for t in content["added_tokens"]}}
    pieces = [""] * (max(known.values()) + 1)
    for piece, i in known.items():
        pieces[i] = piece

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        offsets = pa.array(np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())), pa.int32())
        spelled = pa.ListArray.from_arrays(offsets, pa.array(pieces, pa.large_string()).take(ids.flatten()))
        return pc.binary_join(spelled, pa.scalar(" ", pa.large_string())).cast(pa.string())

    return decode(token_ids)


def encoding_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and checksum of every document's ids, and a checksum of the text they decode to."""
    vocabulary = read_vocabulary(vocabulary_path("word_bpe_49k.json", tokenizer_dir))
    encoded = encode_texts(tables.documents(spark, data_dir), vocabulary)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decoded_text(F.col("token_ids"), vocabulary), 256).alias("decoded_sha256"),
    )
