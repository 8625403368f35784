"""Working through whole texts by their distinct words.

Tokenizers that drop white space never build a token across it, so a text may be
cut at any run of ASCII white space: it gives the tokens of its words in order.
Most words of a corpus are ones seen before; a worker keeps what it has found for
them and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

#: Bytes of text worked through at a time.
BATCH_BYTES = 2 << 20


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def balanced_batches(texts: list[bytes | None], limit: int = BATCH_BYTES) -> Iterator[list[tuple[int, bytes]]]:
    """(number of its text, piece) in batches of about limit bytes.  Null is an
    empty text.  A text beyond the limit is cut before white space; a piece can
    only be longer where a single word is."""
    batch: list[tuple[int, bytes]] = []
    held = 0
    for i, text in enumerate(texts):
        for piece in _pieces(text or b"", limit):
            if held and held + len(piece) > limit:
                yield batch
                batch, held = [], 0
            batch.append((i, piece))
            held += len(piece)
    if batch:
        yield batch


def _pieces(text: bytes, limit: int) -> Iterator[bytes]:
    start = 0
    while len(text) - start > limit:
        cut = max(text.rfind(space, start + 1, start + limit) for space in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))
        if cut < 0:
            after = [at for space in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f") if (at := text.find(space, start + limit)) >= 0]
            if not after:
                break
            cut = min(after)
        yield text[start:cut]
        start = cut
    yield text[start:]


class WordCache(dict):
    """What is known of words.  When it has grown to `most` words it starts anew, and words of the
    time before are taken over as they are met again.  So common words stay known among any number of
    rare ones, and a worker holds at most twice `most` words."""

    def __init__(self, find: Callable[[list[bytes]], list], most: int = 250_000):
        super().__init__()
        self.find, self.most = find, most
        self.before: dict = {}

    def learn(self, texts_words: list[list[bytes]]) -> None:
        new = set().union(*texts_words)
        if len(self) + len(new) > self.most:
            self.before = dict(self)
            self.clear()
        missing = []
        for word in new.difference(self):
            if word in self.before:
                self[word] = self.before[word]
            else:
                missing.append(word)
        self.update(zip(missing, self.find(missing), strict=True))


def single_threaded() -> None:
    """Spark runs one Python worker per core, so the tokenizer gets one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
