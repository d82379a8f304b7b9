"""SentencePiece encoding and decoding with a vocabulary file.

An Aho-Corasick automaton over the pieces reads a word once.  At each character it lists the
pieces that end there, longest first, and each is tried as the last piece of the best
segmentation so far.  New words are read in alphabetical order, so that each goes on from what it
has in common with the one before.  What "best" means depends on the vocabulary:

* ``unigram``: the highest sum of piece scores.
* ``bpe``: the segmentation that merging in score order gives.  Its pieces are those whose
  neighbours all withstand merging, so a piece fits if it can stand beside the last piece before it.

Characters without a piece become their UTF-8 bytes.  Decoding gives back the exact text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


SPACE = "▁"  # stands for a space within pieces
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
# A word with the spaces before it; no piece has a space after another character.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CACHED_WORDS, CACHED_PAIRS = 600_000, 400_000
# Bytes of text whose words are looked up together.
SLICE_BYTES = 4 << 20


class Pieces:
    """A vocabulary, ready to encode and decode.  ``model`` holds the bytes of a model file."""

    def __init__(self, model: bytes, kind: str = "bpe"):
        if kind not in ("bpe", "unigram"):
            raise ValueError(f"unknown kind of vocabulary: {kind}")
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.kind, self.scores, self.ids, self.bytes = kind, {}, {}, {}
        self.outputs = [b""] * source.get_piece_size()
        for i in range(source.get_piece_size()):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                value = int(BYTE_PIECE.fullmatch(piece)[1], 16)
                self.bytes[value], self.outputs[i] = i, bytes([value])
            elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
                self.scores[piece], self.ids[piece] = source.get_score(i), i
                self.outputs[i] = piece.replace(SPACE, " ").encode()
        if len(self.bytes) < 256:
            raise ValueError("the vocabulary has no pieces for single bytes, so some texts could not be decoded")
        # States of the automaton: every start of a piece.  Links are worked out when first followed.
        self.states = {piece[:i] for piece in self.scores for i in range(len(piece) + 1)}
        self.links: dict[tuple[str, str], str] = {}
        self.ending: dict[str, list[str]] = {}
        self.unknown = min(self.scores.values()) - 10
        self.made_of: dict[str, tuple[str, str] | None] = {}
        self.beside: dict[tuple[str, str], bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}

    def merged(self, text: str, down_to: int = 1) -> list[str]:
        """Join neighbours of ``text``, the best scored pair first and the leftmost of equals."""
        parts = list(text)
        while len(parts) > down_to:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge makes a piece; None if merging never makes it."""
        if piece not in self.made_of:
            parts = self.merged(piece, 2)
            self.made_of[piece] = tuple(parts) if len(parts) == 2 else None
        return self.made_of[piece]

    def fits(self, before: str, piece: str) -> bool:
        """Whether merging leaves these two as they are when they stand side by side.

        Goes back in time from the finished pair, taking apart whichever side was merged last.
        The pair fails if parts that met at the border would have merged with each other before
        either merged away from it.
        """
        if len(piece) > 1 and not self.halves(piece):
            return False
        scores = self.scores
        left_until = right_until = float("-inf")  # the score of the merge that ends each part
        while before:
            across = scores.get(before + piece)
            if across is not None and across > left_until and across >= right_until:
                return False
            left = scores[before] if len(before) > 1 else None
            right = scores[piece] if len(piece) > 1 else None
            if left is None and right is None:
                break
            if right is None or (left is not None and left < right):
                left_until, before = left, self.halves(before)[1]
            else:
                right_until, piece = right, self.halves(piece)[0]
        return True

    def follow(self, state: str, char: str) -> str:
        """The longest end of what was read, ``char`` included, that starts a piece."""
        end = state + char
        while end not in self.states:
            end = end[1:]
        self.links[state, char] = end
        if end not in self.ending:
            self.ending[end] = [end[i:] for i in range(len(end)) if end[i:] in self.scores]
        return end

    def segment(self, words: list[str]) -> Iterator[list[str]]:
        """The pieces of each of the sorted ``words``; a character without a piece stands for itself."""
        merging, beside, scores, links, ending = self.kind == "bpe", self.beside, self.scores, self.links, self.ending
        before, states, last, total = "", [""], [""], [0.0]
        for word in words:
            same, most = 0, min(len(word), len(before))
            while same < most and word[same] == before[same]:
                same += 1
            del states[same + 1:], last[same + 1:], total[same + 1:]
            before, state = word, states[same]
            for i in range(same, len(word)):
                char = word[i]
                step = (state, char)
                state = links[step] if step in links else self.follow(*step)
                states.append(state)
                best, top = char, total[i] + self.unknown
                for piece in ending[state]:
                    start = i + 1 - len(piece)
                    if merging:
                        pair = (last[start], piece)
                        fits = beside.get(pair)
                        if fits is None:
                            if len(beside) >= CACHED_PAIRS:
                                beside.clear()
                            fits = beside[pair] = self.fits(*pair)
                        if fits:
                            best = piece
                            break
                    elif total[start] + scores[piece] > top:
                        best, top = piece, total[start] + scores[piece]
                last.append(best)
                total.append(top)
            out, end = [], len(word)
            while end:
                out.append(last[end])
                end -= len(last[end])
            yield out[::-1]

    def learn_words(self, words: set[str]) -> None:
        """Work out the ids of the words that aren't known yet."""
        if len(self.words) >= CACHED_WORDS:
            self.words.clear()
        new = sorted(words.difference(self.words))
        for word, parts in zip(new, self.segment(new), strict=True):
            self.words[word] = tuple(chain.from_iterable(
                (self.ids[p],) if p in self.ids else [self.bytes[b] for b in p.encode()] for p in parts))

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """Piece ids of each text.  The character that stands for a space in pieces is spelled in bytes."""
        spelled = [self.bytes[b] for b in SPACE.encode()]
        parts = [[WORD.findall(part.replace(" ", SPACE)) for part in (" " + text).split(SPACE)] if text else [] for text in texts]
        self.learn_words(set(chain.from_iterable(chain.from_iterable(parts))))
        out = []
        for text in parts:
            ids: list[int] = []
            for i, part in enumerate(text):
                if i:
                    ids.extend(spelled)
                ids.extend(chain.from_iterable(map(self.words.__getitem__, part)))
            out.append(ids)
        return out

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0]

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` came from."""
        return b"".join(map(self.outputs.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_pieces(docs: DataFrame, model: bytes, kind: str = "bpe", decoded: str | None = None) -> DataFrame:
    """Add ``piece_ids`` (array of int) to documents, from their whole ``text``.

    With ``decoded``, the column of that name gets the text that the ids decode to.  A null text
    gives nulls, an empty one an empty array.  Columns with these names are replaced.
    """

    def both(pieces: Pieces, texts: list[str]) -> pa.Array:
        ids = pieces.encode_all(texts)
        back = [pieces.decode(i) for i in ids] if decoded else [None] * len(ids)
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(back, pa.string())], ["ids", "text"])

    new = _converter(docs, model, kind, both, "ids array<int>, text string")(F.col("text"))
    out = docs.withColumn("__new", new).withColumn("piece_ids", F.col("__new.ids"))
    return (out.withColumn(decoded, F.col("__new.text")) if decoded else out).drop("__new")


def decode_pieces(docs: DataFrame, model: bytes, kind: str = "bpe", into: str = "text") -> DataFrame:
    """Set column ``into`` to the text that ``piece_ids`` stands for; null stays null."""

    def back(pieces: Pieces, lists: list[list[int]]) -> pa.Array:
        return pa.array([pieces.decode(ids) for ids in lists], pa.string())

    return docs.withColumn(into, _converter(docs, model, kind, back, "string")(F.col("piece_ids")))


def _converter(docs: DataFrame, model: bytes, kind: str, convert, result: str):
    """A column function that converts a few rows at a time, so that few Python objects exist at once."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(result)
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces(shared.value, kind)
        for batch in batches:
            rows = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
            parts = []
            for at in range(0, max(1, len(batch)), rows):
                part = batch.slice(at, rows)
                done = convert(pieces, part.drop_null().to_pylist())
                places = pc.if_else(part.is_valid(), pa.array(np.cumsum(part.is_valid().to_numpy(zero_copy_only=False)) - 1), None)
                parts.append(done.take(places) if part.null_count else done)
            yield pa.concat_arrays(parts)

    return column
