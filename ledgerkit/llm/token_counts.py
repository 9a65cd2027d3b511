"""Number of tokens that a unigram tokenizer makes of each text, without making them."""

from __future__ import annotations

import math

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
MEMO_UNITS = 500_000
#: Names of the pieces that stand for one byte each.
BYTE_PIECES = frozenset(f"<0x{byte:02X}>" for byte in range(256))


def read_pieces(model_file: str, by_rank: bool = False) -> dict[str, float]:
    """Pieces and scores of a SentencePiece file, without its control and unknown pieces.

    The scores of a merge vocabulary only give its order. With `by_rank`, a piece gets the logarithm of
    its share under Zipf's law instead: minus the log of its place in the file. Byte pieces, if the file has
    them, score 0 and take no place, as they are never matched with text.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
    pieces = {model.id_to_piece(i): -math.log(place + 1) if by_rank else model.get_score(i) for place, i in enumerate(ids)}
    return pieces | {model.id_to_piece(i): 0.0 for i in range(model.get_piece_size()) if model.is_byte(i)}


class _Counter(dict):
    """Tokens in each unit of text, found when first asked for."""

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.spells_bytes = BYTE_PIECES <= pieces.keys()
        if self.spells_bytes:
            pieces = {piece: score for piece, score in pieces.items() if piece not in BYTE_PIECES}
        self.matcher = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.matcher.add_word(piece, (len(piece), score))
        self.matcher.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.single = {piece for piece in pieces if len(piece) == 1}

    def __missing__(self, unit: str) -> int:
        text = SPACE_MARK + unit
        best, count, unknown = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1), [False] * (len(text) + 1)
        done = 0

        def fill(upto: int) -> None:
            # A character that is no piece itself may be unknown, which is tried after all pieces that end there.
            for at in range(done, upto):
                if text[at] not in self.single and best[at] + self.unknown > best[at + 1]:
                    best[at + 1] = best[at] + self.unknown
                    count[at + 1] = count[at] + (len(text[at].encode()) if self.spells_bytes else not unknown[at])
                    unknown[at + 1] = True

        # Matches come by their last character, and the longest first. Only a higher score replaces one
        # already found, so of equal ways the one with the longest last piece stays.
        for last, (length, score) in self.matcher.iter(text):
            if last > done:
                fill(last)
                done = last
            start = last + 1 - length
            if best[start] + score > best[last + 1]:
                best[last + 1], count[last + 1], unknown[last + 1] = best[start] + score, count[start] + 1, False
        fill(len(text))
        if len(self) >= MEMO_UNITS:
            self.clear()
        self[unit] = count[-1]
        return count[-1]

    def tokens(self, text: str) -> int:
        if not text:
            return 0
        units = text.replace(SPACE_MARK, " ").split(" ")
        return sum(map(self.__getitem__, units if units[0] else units[1:]))


_counters: dict[int, _Counter] = {}


def token_count(text: Column | str, pieces: dict[str, float]) -> Column:
    """Tokens of each text under a unigram vocabulary of `pieces` and their scores; 0 for null or empty.

    The text gets a space in front unless it starts with one, and is cut before every space, which the
    pieces write as a low line. Each part is cut into the pieces with the highest sum of scores. A
    character that no piece covers costs ten more than the worst piece. If `pieces` has all 256 byte pieces, "<0x00>" to
    "<0xFF>", such a character is one token for each of its UTF-8 bytes; otherwise neighbours of this kind are one token.

    One automaton finds all pieces at every place of a part. Only the best score and its number of
    tokens are carried along. Parts that occur again in a task are not counted anew.
    """
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counters.get(key)
        if counter is None:
            counter = _counters[key] = _Counter(pieces)
        return pa.array([counter.tokens(t) if t else 0 for t in texts.to_pylist()], pa.int64())

    key = hash(tuple(pieces.items()))
    return count(text)
