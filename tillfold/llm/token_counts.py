"""Count the tokens of whole texts with a published piece vocabulary.

The library that belongs to the vocabulary encodes short texts as they are. A huge text is
encoded in overlapping chunks, so memory stays bounded. Two neighbouring chunks are joined
at a token boundary that both have and that is proven stable: no piece of the vocabulary
holds the characters on its two sides next to each other, so no merge can ever cross it,
whatever surrounds the chunk. Where an overlap has no such boundary, it is widened.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillfold.llm.texts import map_texts

MODEL_FILE = "piece_bpe_32k.model"
CHUNK = 32_768
OVERLAP = 256
SPACE = "▁"  # stands for a space inside pieces


def read_model(path: str | None = None) -> bytes:
    """A vocabulary file, given by its path or found in the folder that TOKENIZER_DIR names."""
    path = path or os.environ["TOKENIZER_DIR"]
    if os.path.isdir(path):
        path = os.path.join(path, MODEL_FILE)
    with open(path, "rb") as file:
        return file.read()


class TokenCounter:
    """Numbers of tokens of texts of any length."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.library = SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = map(self.library.id_to_piece, range(self.library.vocab_size()))
        self.joined = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}

    def counts(self, texts: list[str]) -> list[int]:
        whole = self.library.encode_as_numpy([text if len(text) <= self.chunk else "" for text in texts], num_threads=1)
        return [len(ids) if len(text) <= self.chunk else self.count_in_chunks(text) for text, ids in zip(texts, whole)]

    def token_starts(self, text: str, start: int, end: int) -> np.ndarray:
        """Where the tokens of a chunk start in the text; all tokens of a spelled-out character start at it."""
        offsets = self.library.encode_as_offset_mapping(text[start:end])["offsets"]
        return start + np.fromiter((first for first, _ in offsets), np.int64, len(offsets))

    def stable_boundary(self, text: str, left: np.ndarray, right: np.ndarray, after: int) -> int | None:
        """The first place past ``after`` where tokens of both chunks start and no merge can cross."""
        common = np.intersect1d(left, right)
        for at in common[common > after].tolist():
            if text[at - 1 : at + 1].replace(" ", SPACE) not in self.joined:
                return at
        return None

    def count_in_chunks(self, text: str) -> int:
        if self.library.normalize(text) != SPACE + text.replace(" ", SPACE):
            return len(self.library.encode_as_numpy(text))  # offsets in a rewritten text would not match
        total, start, begin = 0, 0, 0  # tokens before ``begin`` are counted
        size, overlap = self.chunk, self.overlap
        left = self.token_starts(text, 0, size)
        while start + size < len(text):
            following = start + size - overlap
            right = self.token_starts(text, following, following + self.chunk + overlap)
            at = self.stable_boundary(text, left, right, max(begin, following))
            if at is None:  # encode further, so that the chunks share more
                size, overlap = 2 * size, overlap + size
                left = self.token_starts(text, start, start + size)
                continue
            total += int(((left >= begin) & (left < at)).sum())
            start, begin, left = following, at, right
            size, overlap = self.chunk + overlap, self.overlap
        return total + int((left >= begin).sum())


def count_tokens(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, one row per row of ``docs``.

    Counts equal those of the vocabulary's own library without begin, end or other added
    tokens; text that looks like a special token is ordinary text. Null and empty texts have
    no tokens. Rows without an id and repeated rows each get their row; other columns are
    ignored. Row-wise; the only thing that every task receives is the vocabulary file.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def start():
        counter = TokenCounter(model.value)
        return lambda texts: {"n_bytes": [*map(len, texts)], "n_tokens": counter.counts([text.decode() for text in texts])}

    return map_texts(docs, "n_bytes long, n_tokens long", start, id_col, text_col)
