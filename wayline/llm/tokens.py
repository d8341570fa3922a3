"""Token ids of texts by a public tokenizer that treats words one by one.

The tokenizer drops white space, never joins characters across it and ignores
case, so a text's ids are its lower-case words' ids in order. Distinct words
are encoded once and remembered in a cache of bounded size.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wayline.llm.words import split

#: Words whose ids a Python worker remembers.
CACHE_WORDS = 500_000
TOKENIZER_FILE = "word_bpe_49k.json"
#: Before a word in the cache: it holds a special token's string, in that case.
SPECIAL = "\0"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordTokenizer:
    """Encodes whole texts as the tokenizer itself does by default: the string
    of a special token is that token, but only in its own case."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.special = Tokenizer.from_file(path), Tokenizer.from_file(path)
        # a lower-case word may only look like a special token
        self.tokenizer.encode_special_tokens = True
        self.specials = [token.content for token in self.special.get_added_tokens_decoder().values() if token.special]
        self.model = self.tokenizer.model
        self._forget()

    def _forget(self) -> None:
        """Word ``i`` of the cache has the ids from ``ends[i]`` to ``ends[i + 1]``."""
        self.places: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _places(self, words: list[str]) -> np.ndarray:
        """Places of lower-case ``words`` in the cache, which new ones join."""
        if len(self.places) > CACHE_WORDS:
            self._forget()
        new = [w for w in dict.fromkeys(words) if w not in self.places]
        # a word of ASCII letters is one piece that no normalising step changes
        plain = [w for w in new if w.isascii() and w.isalpha()]
        others = [w for w in new if not (w.isascii() and w.isalpha())]
        found = [[t.id for t in self.model.tokenize(w)] for w in plain]
        marked = [w for w in others if w.startswith(SPECIAL)]
        others = [w for w in others if not w.startswith(SPECIAL)]
        found += [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        found += [self.special.encode(w[1:], add_special_tokens=False).ids for w in marked]
        others += marked
        self.places.update(zip(plain + others, range(len(self.places), len(self.places) + len(new))))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum())])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """``ids`` of all texts in a row and the ``offsets`` between texts.

        ``end`` is an id put after each text. A null text is empty.
        """
        if any(pc.any(pc.match_substring(texts, token)).as_py() for token in self.specials):
            words = split(texts)
            special = [any(token in w for token in self.specials) for w in words.vocabulary]
            vocabulary = [SPECIAL + w if own else w.encode().lower().decode() for w, own in zip(words.vocabulary, special)]
        else:
            words = split(texts, lower=True)
            vocabulary = words.vocabulary
        places = self._places(vocabulary)
        ids = np.append(self.ids, np.uint32(end or 0))
        starts = np.append(self.ends[places], len(self.ids))
        lengths = np.append(self.ends[places + 1] - self.ends[places], int(end is not None))
        # the end of a text is one more word
        codes = np.insert(words.codes.astype(np.int64), words.offsets[1:], len(places))
        ends = words.offsets + np.arange(len(words.offsets))
        counts = lengths[codes]
        after = np.concatenate([[0], np.cumsum(counts)])
        taken = np.repeat(starts[codes] - after[:-1], counts) + np.arange(after[-1])
        return ids[taken], after[ends]
