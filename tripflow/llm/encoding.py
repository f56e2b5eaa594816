"""Fast exact token ids from a byte-pair vocabulary file of the tokenizers library.

Most of the time an encoder spends on prose goes into splitting and copying
strings, not into merging pairs.  :class:`WordEncoder` therefore cuts a text
where the vocabulary's own splitting rule always cuts, encodes each distinct
piece once and joins the remembered ids.  The ids equal those of encoding the
whole text at once.
"""

import json
import re
import struct

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# White space as the vocabularies' splitting rules define it (Unicode White_Space).
SPACE = "\t-\r \x85\xa0  -     　"
# Letters that lower-casing and composition leave as one letter each.
LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
# ASCII signs other than the apostrophe, which starts contractions.
SIGN = re.escape("!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")

ENCODERS: dict[int, "WordEncoder"] = {}


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids, remembering words."""

    def __init__(self, vocabulary: str, remembered: int = 600_000):
        """``vocabulary`` is the file's JSON text; at most ``remembered`` words are kept."""
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.lowers = bool(json.loads(vocabulary)["normalizer"])
        self.known: dict[str, bytes] = {}
        self.remembered = remembered
        self.letters = dict(enumerate(byte_letters()))
        word = f"[{LETTER}]+(?=[{SPACE}{SIGN}]|$)|[{SIGN}]+(?=[{SPACE}]|$)|[^{SPACE}]+"
        if self.lowers:
            self.pieces = re.compile(word)
        else:
            self.pieces = re.compile(f" ?(?:{word})|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
        self.plain = re.compile(f" ?[{LETTER}]+").fullmatch

    def _ids(self, piece: str) -> bytes:
        if self.plain(piece):
            text = piece.lower() if self.lowers else piece
            if text.isascii():
                spelled = text.replace(" ", self.letters[32])
            else:
                spelled = text.encode().decode("latin-1").translate(self.letters)
            ids = [token.id for token in self.tokenizer.model.tokenize(spelled)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text; a null text has none."""
        if not text:
            return b""
        known, pieces = self.known, self.pieces.findall(text)
        new = set(pieces).difference(known)
        if len(known) + len(new) > self.remembered:
            known.clear()
            new = set(pieces)
        for piece in new:
            known[piece] = self._ids(piece)
        return b"".join(map(known.__getitem__, pieces))


def shared_vocabulary(spark: SparkSession, path: str):
    """The vocabulary file's text, sent once to every executor (a few MB at most)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder_for(vocabulary) -> WordEncoder:
    """This worker process's encoder for a vocabulary shared by the driver."""
    key = hash(vocabulary.value)
    if key not in ENCODERS:
        ENCODERS.clear()
        ENCODERS[key] = WordEncoder(vocabulary.value)
    return ENCODERS[key]
