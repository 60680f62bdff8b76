"""Exact SentencePiece encoding and decoding for merge-type (BPE) models.

A merge-type model joins the best-scored pair of neighbours until none is left.
The same result is found without merging whole texts: a sequence of pieces is
the encoding exactly if every two neighbours, merged again from their
characters, give the same two pieces. So the encoder walks along the text with
the longest vocabulary match at each place, found by an Aho-Corasick automaton,
takes a shorter match when the neighbours are incompatible, and steps back when
no match is left, marking places from which no encoding follows.

Pieces never continue across the start of white space, nor across a character
that the vocabulary lacks, so texts are cut there and each distinct cut is
encoded once per worker.
"""

from __future__ import annotations

import hashlib
import re
from array import array

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.texts import map_texts

SPACE = "▁"
#: Distinct cuts kept per worker before older ones are dropped, so memory is bounded.
STORED_CUTS = 400_000


class PieceModel:
    """The vocabulary of a merge-type model with byte fallback, and its encoder and decoder."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.names = [model.id_to_piece(i) for i in range(size)]
        self.plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in range(size)]
        self.byte_ids = {int(self.names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.ids = {name: i for i, name in enumerate(self.names) if self.plain[i]}
        self.scores = {name: model.get_score(i) for name, i in self.ids.items()}
        self.matches = ahocorasick.Automaton()
        for name, i in self.ids.items():
            self.matches.add_word(name, (len(name), i))
        self.matches.make_automaton()
        if any(SPACE in name.lstrip(SPACE) for name in self.ids):
            raise ValueError("pieces that hold white space after other characters are not supported")
        self.characters = {name for name in self.ids if len(name) == 1}
        #: For each piece, the next shorter piece that it begins with, or -1.
        self.shorter = [-1] * size
        for name, i in self.ids.items():
            self.shorter[i] = next((self.ids[name[:n]] for n in range(len(name) - 1, 0, -1) if name[:n] in self.ids), -1)
        #: What each id adds to a decoded text.
        self.raw = [b""] * size
        for name, i in self.ids.items():
            self.raw[i] = name.replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            self.raw[i] = bytes([byte])
        self._compatible: dict[tuple[int, int], bool] = {}
        self._cuts: dict[str, bytes] = {}
        self._older_cuts: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best neighbours, leftmost first among equals."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: int, right: int) -> bool:
        """Whether two pieces stay as they are when their characters are merged again."""
        known = self._compatible.get((left, right))
        if known is None:
            pair = [self.names[left], self.names[right]]
            known = self._compatible[left, right] = self.merge("".join(pair)) == pair
        return known

    def _encode_known(self, text: str) -> list[int]:
        """Ids of a cut whose characters are all in the vocabulary."""
        n = len(text)
        longest = [0] * n
        for last, (size, piece) in self.matches.iter(text):
            longest[last + 1 - size] = piece  # of the matches from one place, the longest ends last
        names, shorter, compatible = self.names, self.shorter, self._compatible
        failed = bytearray(n + 1)
        out: list[int] = []
        pos, before, piece = 0, -1, longest[0]
        while True:
            while piece >= 0:
                if not failed[pos + len(names[piece])]:
                    if before < 0:
                        break
                    fits = compatible.get((before, piece))
                    if self.compatible(before, piece) if fits is None else fits:
                        break
                piece = shorter[piece]
            if piece >= 0:
                out.append(piece)
                pos += len(names[piece])
                if pos == n:
                    return out
                before, piece = piece, longest[pos]
            else:
                failed[pos] = 1
                pos -= len(names[before])
                piece = shorter[out.pop()]
                before = out[-1] if out else -1

    def encode_cut(self, cut: str) -> bytes:
        """Ids of one cut, packed as little-endian unsigned 32-bit integers."""
        ids: list[int] = []
        start = 0
        if not self.characters.issuperset(cut):
            for i, char in enumerate(cut):
                if char not in self.characters:
                    if i > start:
                        ids += self._encode_known(cut[start:i])
                    ids += [self.byte_ids[b] for b in char.encode()]
                    start = i + 1
        if start < len(cut):
            ids += self._encode_known(cut[start:])
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Packed ids of a text, begin and end ids excluded; an empty text has none."""
        if not text:
            return b""
        cuts, packed = self._cuts, []
        for cut in CUT.findall(SPACE + text.replace(" ", SPACE)):
            ids = cuts.get(cut)
            if ids is None:
                ids = self._older_cuts.get(cut) or self.encode_cut(cut)
                if len(cut) <= 64:
                    cuts[cut] = ids
            packed.append(ids)
        if len(cuts) > STORED_CUTS:
            self._older_cuts, self._cuts = cuts, {}
        return b"".join(packed)

    def decode(self, packed: bytes) -> str:
        """The text of packed ids: pieces and byte ids joined, the leading space dropped."""
        text = b"".join(map(self.raw.__getitem__, array("I", packed))).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


#: White space with what follows it, the rest of a line, or a line feed, which vocabularies leave to byte ids.
CUT = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns the id column, ``ids`` (little-endian unsigned 32-bit integers, with
    begin and end ids) and ``decoded``. A null text counts as empty: only begin
    and end ids, decoded to an empty text. No shuffle; repeated rows give
    repeated results, and other columns are ignored.
    """
    return _map_encoded(docs, model_file, id_col, text_col, "ids binary, decoded string", lambda ids, text: (ids, text))


def encoding_digests(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As ``encode_documents``, but with digests in place of ids and texts.

    Returns the id column, ``n_tokens``, and SHA-256 of the packed ids and of the decoded text.
    """

    def digest(ids: bytes, text: str) -> tuple:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    return _map_encoded(docs, model_file, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _map_encoded(docs, model_file, id_col, text_col, fields, finish) -> DataFrame:
    def make():
        model = PieceModel(model_file)
        begin, end = (array("I", [i]).tobytes() for i in (model.begin, model.end))

        def work(key, text):
            packed = model.encode(text or "")
            return (key, *finish(begin + packed + end, model.decode(packed)))

        return work

    return map_texts(docs, [F.col(id_col).cast("long"), F.col(text_col)], make, f"{id_col} long, {fields}")
