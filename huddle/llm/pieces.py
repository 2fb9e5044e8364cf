"""SentencePiece encoding that knows which bytes of the source text every piece stands for.

A text is normalised here: at each position the longest key of the model's
compiled character map is replaced, white space is treated as the model asks,
and the source byte behind every normalised byte is recorded. The sentencepiece
library then merges the normalised text into pieces, with its own normalisation
switched off. Piece lengths, laid over the recorded alignment, give source spans. Ids are
exactly those of the library on the raw text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from huddle.llm.columns import text_function

SPACE = "▁"  # how pieces write a space


def character_map(compiled: bytes) -> dict[bytes, bytes]:
    """The replacements in a compiled character map: a double-array trie, then the new strings it points to."""
    if not compiled:
        return {}
    size = int(np.frombuffer(compiled[:4], "<u4")[0])
    units = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64)
    strings = compiled[4 + size :]

    def below(unit: int) -> int:
        return (unit >> 10) << ((unit & 1 << 9) >> 6)

    found, labels = {}, np.arange(1, 256)
    todo = [(b"", int(below(int(units[0]))))]
    while todo:
        key, base = todo.pop()
        at = base ^ labels
        inside = at < len(units)
        children = labels[inside][(units[at[inside]] & 0x800000FF) == labels[inside]]
        for c in children.tolist():
            unit = int(units[base ^ c])
            child = (base ^ c) ^ below(unit)
            if unit >> 8 & 1:
                start = int(units[child]) & 0x7FFFFFFF
                found[key + bytes([c])] = strings[start : strings.index(b"\0", start)]
            todo.append((key + bytes([c]), child))
    return found


class PieceEncoder:
    """Encodes and decodes with one SentencePiece model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        spec = proto.ModelProto()
        spec.ParseFromString(model)
        if spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that write spaces at the end of words are not supported")
        self.rules = proto.NormalizerSpec()
        self.rules.CopyFrom(spec.normalizer_spec)
        replaced = character_map(self.rules.precompiled_charsmap)
        self.replaced = {k.decode("utf-8", "surrogatepass"): v.decode("utf-8", "surrogatepass") for k, v in replaced.items()}
        self.longest = max(map(len, self.replaced), default=0)
        self.starts = {k[0] for k in self.replaced}
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec.normalizer_spec.Clear()
        spec.normalizer_spec.name = "identity"
        spec.normalizer_spec.add_dummy_prefix = False
        spec.normalizer_spec.remove_extra_whitespaces = False
        spec.normalizer_spec.escape_whitespaces = False
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        kinds = {proto.ModelProto.SentencePiece.BYTE: 1, proto.ModelProto.SentencePiece.UNKNOWN: 0}
        self.lengths = np.array([kinds.get(p.type, len(p.piece.encode())) for p in spec.pieces], "<u4")

    def _replaced(self, text: str) -> tuple[list[str], list[int]]:
        """New strings and, for each, the length in characters of what it stands for."""
        new, taken, i = [], [], 0
        while i < len(text):
            size = 1
            string = text[i]
            if string in self.starts:
                for n in range(min(self.longest, len(text) - i), 0, -1):
                    if (key := text[i : i + n]) in self.replaced:
                        size, string = n, self.replaced[key]
                        break
            new.append(string)
            taken.append(size)
            i += size
        return new, taken

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the source byte where it begins."""
        rules = self.rules
        if self.starts.isdisjoint(text) and not rules.remove_extra_whitespaces:
            made = text.replace(" ", SPACE) if rules.escape_whitespaces else text
            if made is text or " " not in text:
                source = np.arange(len(text.encode("utf-8", "surrogatepass")) + 1)
            else:
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                wide = np.where(data == 0x20, 3, 1)
                source = np.append(np.repeat(np.arange(len(data)), wide), len(data))
        else:
            new, taken = self._replaced(text)
            starts = np.concatenate([[0], np.cumsum([len(c.encode("utf-8", "surrogatepass")) for c in text])])
            starts = starts[np.concatenate([[0], np.cumsum(taken)]).astype(int)]
            strings, source, space = [], [], True
            for string, at in zip(new, starts[:-1].tolist(), strict=True):
                kept = ""
                for c in string:
                    if c == " " and rules.remove_extra_whitespaces and space:
                        continue
                    space = c == " "
                    kept += SPACE if space and rules.escape_whitespaces else c
                strings.append(kept)
                source += [at] * len(kept.encode("utf-8", "surrogatepass"))
            made, end = "".join(strings), int(starts[-1])
            if rules.remove_extra_whitespaces:
                mark = SPACE if rules.escape_whitespaces else " "
                while made.endswith(mark):
                    made, end = made[:-1], source[-len(mark.encode())]
                    del source[-len(mark.encode()) :]
            source = np.array([*source, end])
        if rules.add_dummy_prefix and made:
            mark = SPACE if rules.escape_whitespaces else " "
            made, source = mark + made, np.concatenate([np.repeat(source[:1], len(mark.encode())), source])
        return made, source

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, without begin and end, and the first and last-but-one source byte of each piece's span.

        Spans follow each other and cover the text, but for white space that the model removes.
        A null text is an empty one.
        """
        made, source = self.normalise(text or "")
        ids = np.array(self.plain.encode(made, out_type=int), "<u4")
        lengths = self.lengths[ids]
        if not lengths.all():  # an unknown piece is as long as what it stands for
            lengths = np.array([len(p.encode("utf-8", "surrogatepass")) for p in self.plain.encode(made, out_type=str)])
        edges = source[np.concatenate([[0], np.cumsum(lengths)]).astype(int)]
        return ids, edges[:-1], edges[1:]

    def with_ends(self, ids: np.ndarray) -> np.ndarray:
        """Ids between the model's begin and end ids."""
        return np.concatenate([[self.library.bos_id()], ids, [self.library.eos_id()]]).astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=2)
def encoder_of(model: bytes) -> PieceEncoder:
    """One encoder a process; reading a character map takes a few seconds."""
    return PieceEncoder(model)


def piece_column(model: bytes, result: Callable[[PieceEncoder, str | None], tuple], fields: str) -> Callable[[Column], Column]:
    """A column function from a text to what ``result`` makes of it; the encoder is built once a process."""

    def build() -> Callable[[str | None], tuple]:
        encoder = encoder_of(model)
        return lambda text: result(encoder, text)

    return text_function(build, fields)


def pieces(model: bytes, text: Column | str = "text") -> Column:
    """``ids``, ``starts`` and ``ends`` of a text's pieces: arrays, with the source bytes each piece covers."""
    kind = "ids array<int>, starts array<int>, ends array<int>"
    return piece_column(model, lambda e, t: tuple(x.astype(np.int32) for x in e.encode(t)), kind)(F.col(text) if isinstance(text, str) else text)
