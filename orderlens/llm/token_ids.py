"""Token ids of whole texts, exactly as the tokenizers library gives them, at scan speed.

Both kinds of vocabulary file used here split a text at white space before they
merge characters, so the ids of a text are those of its chunks one after the
other.  Corpora repeat their words: each distinct chunk goes through the
library once and the rest are dictionary look-ups.  Texts that spell out one of
the vocabulary's special tokens go through the library whole.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable

END_OF_DOCUMENT = 2
REMEMBERED = 800_000

_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PLAIN_WORD = re.compile("([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+)([!-&(-/:-@[-`{-~]*)").fullmatch


def byte_characters() -> dict[int, str]:
    """The character by which byte-level vocabularies write each byte: itself if it prints, else the next from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)}


class Remembered(dict):
    """Values by key, each made when it is first asked for."""

    def __init__(self, make: Callable[[str], bytes]) -> None:
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.make(key)
        return value


class ChunkEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers.

    ``keeps_space``: the vocabulary's tokens hold white space (byte-level);
    otherwise white space only separates words and letters are lower-cased.
    """

    def __init__(self, vocabulary: str, keeps_space: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.keeps_space = keeps_space
        self.runs = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+" if keeps_space else f"[^{_WHITE}]+").findall
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.characters = byte_characters()
        self.tokenize = self.tokenizer.model.tokenize
        self.known = Remembered(self._chunk)
        self.spaced = Remembered(self._spaced_chunk)
        self.line_feed = self._whole("\n")

    @classmethod
    def of_worker(cls, vocabulary: str, keeps_space: bool) -> ChunkEncoder:
        """The encoder of this worker process, which later tasks find with all that it remembers."""
        made = getattr(cls, "_made", None)
        if made is None or made[0] != (vocabulary, keeps_space):
            made = cls._made = (vocabulary, keeps_space), cls(vocabulary, keeps_space)
        return made[1]

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a run without inner white space, perhaps after a space."""
        if chunk.isalpha() and chunk.isascii():
            return self._letters(chunk if self.keeps_space else chunk.lower())
        plain = _PLAIN_WORD(chunk, int(chunk[:1] == " "))
        if plain is None:
            return self._whole(chunk)
        word, marks = plain.groups()
        if marks:
            return (self.spaced if chunk[0] == " " else self.known)[word] + self.known[marks]
        text = chunk if self.keeps_space else word.lower()
        return self._letters(text.encode().decode("latin-1").translate(self.characters))

    def _spaced_chunk(self, word: str) -> bytes:
        if word.isalpha() and word.isascii():
            return self._letters(self.characters[32] + word)
        return self._chunk(" " + word)

    def _letters(self, text: str) -> bytes:
        """Ids of letters, perhaps after a space, in the characters by which the vocabulary writes bytes."""
        return array("I", [t.id for t in self.tokenize(text)]).tobytes()

    def _lines(self, text: str) -> bytes:
        """Ids of a text whose words have one space or line feed between them; KeyError for any other."""
        found = []
        if "  " in text:
            raise KeyError
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            if not first or first[0].isspace() or line[-1].isspace():
                raise KeyError
            found.append(self.known[first] + b"".join(map(self.spaced.__getitem__, rest)))
        return self.line_feed.join(found)

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; a null text is empty and has none."""
        found = []
        for text in texts:
            text = text or ""
            if len(self.known) + len(self.spaced) > REMEMBERED:
                self.known.clear()
                self.spaced.clear()
            if any(s in text for s in self.special):
                found.append(self._whole(text))
            elif not self.keeps_space:
                odd = any(c in text for c in "\x1c\x1d\x1e\x1f")
                found.append(b"".join(map(self.known.__getitem__, self.runs(text) if odd else text.split())))
            else:
                try:
                    found.append(self._lines(text))
                except KeyError:
                    found.append(b"".join(map(self.known.__getitem__, self.runs(text))))
        return found


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file, read where the job starts and sent along with its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
