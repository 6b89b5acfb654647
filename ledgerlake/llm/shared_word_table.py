"""Token ids of many texts at once, with every distinct word of them encoded a single time.

For vocabularies that drop white space, fold case and start a new word at each change between
letters and signs. Letters and the signs after them are therefore looked up apart, and words of
letters alone share calls of the tokenizer.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A sign right after a letter or digit starts a new word. The apostrophe can belong to a contraction and
# the bar to a reserved mark, so they stay; so does a sign after other letters than these, as folding can
# turn some into a letter and a mark that joins the sign.
SIGN_AFTER_LETTER = r"([0-9A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{}~])"
END_OF_WORD = "</w>"
WORDS_A_CALL, CALLS = 256, 32


class SharedWordTable:
    """Encodes texts with a tokenizer given as the content of its file."""

    def __init__(self, vocabulary: str):
        # Spark runs a task on every core already; more threads would only hold more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pieces = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(pieces.values()) + 1, bool)
        self.ends_word[[i for piece, i in pieces.items() if piece.endswith(END_OF_WORD)]] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets of each text."""
        parted = pc.replace_substring_regex(texts.cast(pa.large_string()), SIGN_AFTER_LETTER, r"\1 \2")
        split = pc.ascii_split_whitespace(parted)
        words = split.flatten().dictionary_encode()
        spelled = words.dictionary
        folded = pc.if_else(pc.ascii_is_alpha(spelled), pc.ascii_lower(spelled), spelled).dictionary_encode()
        table, sizes = self._encode_words(folded.dictionary)
        at = folded.indices.to_numpy()[words.indices.to_numpy()]
        lengths = sizes[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        starts = (np.cumsum(sizes) - sizes)[at]
        ids = table[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)]
        return ids, ends[split.offsets.to_numpy() - split.offsets[0].as_py()]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and the number of ids of each."""
        letters = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        order = np.concatenate([np.flatnonzero(letters), np.flatnonzero(~letters)])
        listed, shared = words.take(pa.array(order)).to_pylist(), int(letters.sum())
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        step = WORDS_A_CALL * CALLS
        for start in range(0, shared, step):
            part = listed[start : min(start + step, shared)]
            groups = [part[k : k + WORDS_A_CALL] for k in range(0, len(part), WORDS_A_CALL)]
            encoded = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
            for group, encoding in zip(groups, encoded):
                found = np.array(encoding.ids, np.uint32)
                ends = np.flatnonzero(self.ends_word[found]) + 1
                if len(ends) == len(group) and ends[-1] == len(found):
                    ids.append(found)
                    sizes.append(np.diff(ends, prepend=0))
                else:  # a word that folding takes apart
                    self._one_by_one(group, ids, sizes)
        for start in range(shared, len(listed), step):
            self._one_by_one(listed[start : start + step], ids, sizes)
        counts = np.concatenate(sizes)
        flat, starts = np.concatenate(ids), np.cumsum(counts) - counts
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        counts_in_order = counts[place]
        ends = np.cumsum(counts_in_order)
        at = np.arange(len(flat)) + np.repeat(starts[place] - (ends - counts_in_order), counts_in_order)
        return flat[at], counts_in_order

    def _one_by_one(self, words: list[str], ids: list[np.ndarray], sizes: list[np.ndarray]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ids.append(np.array([i for word in found for i in word], np.uint32))
        sizes.append(np.array([len(word) for word in found], np.int64))
