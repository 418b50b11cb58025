"""Token ids of whole texts with a vocabulary file of the ``tokenizers`` library.

Most of a corpus repeats words it has already used, so each distinct piece of
text is encoded once per worker and its ids are copied to every place where it
stands.  Pieces are cut only where the tokenizer's own splitting pattern always
cuts, so the ids equal those of encoding each text in one go.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.batches import by_text_size

CUT = "\x00"
#: A letter or digit before ASCII punctuation other than an apostrophe always ends a token.
WORD_THEN_MARK = r"([0-9A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{-~])"
#: White space after a space joins it, and a cut character in the text would be taken for a cut.
ENCODE_WHOLE = r" (\s|\x85|\xA0|\p{Z}|$)|\x00"
#: Vocabularies of bytes write each byte as a visible character: those that aren't visible, in order, from 256 on.
UNSEEN_BYTES = [*range(33), *range(127, 161), 173]
BYTE_NAMES = "".join(chr(256 + UNSEEN_BYTES.index(b) if b in UNSEEN_BYTES else b) for b in range(256))

ENCODED_BYTES = 1_000_000  # of text encoded at once; ids and their places take many times as much


class Encoder:
    """Encodes batches of texts; remembers up to ``memory`` distinct pieces between batches.

    Strings that look like special tokens are ordinary text.
    """

    def __init__(self, vocabulary: str, memory: int = 600_000):
        # A Spark task has one core, so threads of the tokenizer would only add work.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.memory = memory
        # A tokenizer that ignores case and white space meets fewer distinct pieces without them.
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.plain = ids(" \n A  B ") == ids("a b") and not ids(" \n")
        self.word = self._word_pattern(ids)
        self._forget()

    def _word_ids(self, words: list[str]) -> Iterator[list[int]]:
        """The ids of words, straight from the vocabulary: without normalising and splitting them."""
        tokenize = self.tokenizer.model.tokenize
        named, _ = codecs.charmap_decode("\n".join(words).encode(), "strict", BYTE_NAMES)
        for word in named.split(BYTE_NAMES[ord("\n")]) if words else []:
            yield [token.id for token in tokenize(word)]

    def _word_pattern(self, ids) -> re.Pattern | None:
        """Pieces that ``_word_ids`` encodes as the tokenizer does: runs of letters that it neither changes nor splits."""
        if any(not token.special for token in self.tokenizer.get_added_tokens_decoder().values()):
            return None
        letters = [c for c in map(chr, range(ord("A"), 0x250)) if c.isalpha()]
        kept = "".join(c for c, found in zip(letters, self._word_ids(letters)) if found and found == ids(c))
        space = "" if self.plain else " "
        if not kept or next(self._word_ids([space + kept])) != ids(space + kept):
            return None
        return re.compile(f"{space}[{kept}]+")

    def _encoded(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece."""
        is_word = [self.word is not None and self.word.fullmatch(piece) is not None for piece in pieces]
        words = self._word_ids([piece for piece, word in zip(pieces, is_word) if word])
        rest = [piece for piece, word in zip(pieces, is_word) if not word]
        others = iter(self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        return [next(words) if word else next(others).ids for word in is_word]

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Where the memory has each of these distinct pieces; those not seen before are encoded and appended to it."""
        at = np.fromiter(map(self.place.get, pieces, repeat(-1)), np.int64, len(pieces))
        unseen = np.flatnonzero(at < 0)
        if len(unseen):
            new = [pieces[i] for i in unseen.tolist()]
            found = self._encoded(new)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
            at[unseen] = np.arange(len(self.starts) - 1, len(self.starts) - 1 + len(new))
            self.place.update(zip(new, at[unseen].tolist()))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, flat])
        return at

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids): text i has ids[offsets[i]:offsets[i+1]], the end id last; a null text is empty."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring(texts, CUT) if self.plain else pc.match_substring_regex(texts, ENCODE_WHOLE)
        cut = pc.replace_substring_regex(pc.ascii_lower(texts) if self.plain else texts, WORD_THEN_MARK, "\\1\x00\\2")
        cut = pc.if_else(whole, "", pc.replace_substring(cut, " ", CUT if self.plain else "\x00 "))
        split = pc.split_pattern(cut, CUT)
        owner = pc.list_parent_indices(split).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.place) + len(distinct) > self.memory:
            self._forget()
        at = self._places(distinct)
        places = at[coded.indices.to_numpy(zero_copy_only=False)] if len(distinct) else np.empty(0, np.int64)
        starts, lengths = self.starts[places], self.starts[places + 1] - self.starts[places]

        # Texts that cannot be cut, and the end ids, follow as sources of their own.
        ids, base = [self.ids], len(self.ids)
        order = [owner]
        odd = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        for i in odd:
            own = np.array(self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
            ids.append(own)
            starts, lengths = np.append(starts, base), np.append(lengths, len(own))
            base += len(own)
        order.append(odd)
        if end_id is not None:
            ids.append(np.array([end_id], np.uint32))
            order.append(np.arange(len(texts)))
            starts = np.concatenate([starts, np.full(len(texts), base)])
            lengths = np.concatenate([lengths, np.ones(len(texts), np.int64)])
        owners = np.concatenate(order)
        by_text = np.argsort(owners, kind="stable")
        starts, lengths, owners = starts[by_text], lengths[by_text], owners[by_text]
        source = np.concatenate(ids) if len(ids) > 1 else ids[0]
        before = np.cumsum(lengths) - lengths
        flat = source[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]
        totals = np.bincount(owners, weights=lengths, minlength=len(texts)).astype(np.int64)
        return np.concatenate([[0], np.cumsum(totals)]), flat


_encoders: dict[str, Encoder] = {}


def encoder(vocabulary: str) -> Encoder:
    """This worker's encoder for a vocabulary file, kept between tasks."""
    if vocabulary not in _encoders:
        _encoders[vocabulary] = Encoder(vocabulary)
    return _encoders[vocabulary]


def id_lists(offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
    """Ids as one binary value per text: little-endian unsigned 32-bit integers."""
    data = pa.py_buffer(ids.astype("<u4", copy=False).tobytes())
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * 4).astype("<i8")), data])


def encode_batches(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int | None) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(batch, offsets, ids) for the rows of batches with a ``text`` column, cut to a bounded size."""
    for batch in by_text_size(batches, ENCODED_BYTES):
        offsets, ids = encoder(vocabulary).encode(batch.column("text"), end_id)
        yield batch, offsets, ids


def vocabulary_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
