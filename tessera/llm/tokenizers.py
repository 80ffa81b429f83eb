"""Word and byte-pair encoding of texts inside tasks, from public vocabulary files.

Vocabulary files are read where the job starts and travel with the tasks, so
executors need no copy of them.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np

#: How the byte-level vocabulary cuts a text before merging.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids one encoder remembers; it then starts afresh.
REMEMBERED_WORDS = 1_000_000


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """The vocabulary file ``name`` in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


#: White space in a row from which on it is encoded apart, as matching BYTE_PATTERN would exhaust the stack.
LONG_BLANK = 10_000


def byte_length_counter(ranks: bytes, long_blank: int = LONG_BLANK) -> Callable[[Sequence[str]], list[int]]:
    """A function from texts to their numbers of byte-level tokens, exact for texts of any kind."""
    import tiktoken

    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    whole = tiktoken.Encoding("byte-level", pat_str=BYTE_PATTERN, mergeable_ranks=merges, special_tokens={})
    blank = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=merges, special_tokens={})
    # The control characters 28 to 31 are white space to Python, but not to the vocabulary.
    space = r"[^\S\x1c-\x1f]"
    runs = re.compile(f"(?<!{space}){space}{{{long_blank},}}")

    def length(text: str) -> int:
        total, at = 0, 0
        if len(text) >= long_blank:
            for run in runs.finditer(text):
                # The last character of a run goes with the word after it.
                end = run.end() - (run.end() < len(text))
                total += len(whole.encode_ordinary(text[at : run.start()]))
                total += len(blank.encode_ordinary(text[run.start() : end]))
                at = end
        return total + len(whole.encode_ordinary(text[at:]))

    return lambda texts: [length(t) for t in texts]


#: Ends a word in the ranks below; words that hold it themselves take the slow way.
_END = "\x01"
#: Strings in a text that its tokenizer may not treat as plain words.
_UNUSUAL = re.compile("[\x01\t\r\v\f]|<\\|")


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has seen.

    For vocabularies that drop white space, merge within words only and mark the
    end of each (``</w>``): a text's ids are then its words' ids in a row.  New
    words are normalised by the tokenizer's own rules and merged by rank, which
    gives the same ids as the tokenizer itself, several times as fast.  Each task
    makes its own encoder, so a worker holds no words after it.
    """

    def __init__(self, vocabulary_json: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import regex
        import tiktoken
        from tokenizers import Tokenizer, pre_tokenizers

        content = json.loads(vocabulary_json)
        self._tokenizer = Tokenizer.from_str(vocabulary_json.decode("utf-8"))
        self._parts = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        shown = {b: level.pre_tokenize_str(chr(b))[0][0] for b in range(128)}
        rest = sorted(set(pre_tokenizers.ByteLevel.alphabet()) - set(shown.values()))
        # Bytes from 128 up: those that Latin-1 prints stand for themselves, the others follow in order.
        own = {b: chr(b) for b in (*range(161, 173), *range(174, 256))}
        rest = [c for c in rest if c not in own.values()]
        shown |= own | dict(zip([b for b in range(128, 256) if b not in own], rest, strict=True))
        byte = {c: bytes([b]) for b, c in shown.items()}
        special = {t["content"] for t in content["added_tokens"]}
        ranks = {}
        for token, number in content["model"]["vocab"].items():
            if token not in special:
                word = token.removesuffix("</w>")
                end = _END.encode() if word != token else b""
                ranks[b"".join(byte[c] for c in word) + end] = number
        self._space = ranks[b" "]
        self._merge = tiktoken.Encoding(
            "words", pat_str=f"[^{_END} ]*{_END}| ", mergeable_ranks=ranks, special_tokens={}
        )
        self._forget()

    def _forget(self) -> None:
        self._index = _Numbers({"": 0})
        self._ids = np.zeros(1 << 20, np.uint32)
        self._bounds = np.zeros(2, np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words`` in a row, and how many each has."""
        joined = " ".join(words)
        if not _UNUSUAL.search(joined):
            plain = self._tokenizer.normalizer.normalize_str(joined)
            ids = np.array(self._merge.encode_ordinary(self._parts.sub(rf"\g<0>{_END}", plain)), np.uint32)
            spaces = np.flatnonzero(ids == self._space)
            if len(spaces) == len(words) - 1:
                edges = np.concatenate([[-1], spaces, [len(ids)]])
                return np.delete(ids, spaces), np.diff(edges) - 1
        if len(words) > 1:
            halves = [self._encode_words(w) for w in (words[: len(words) // 2], words[len(words) // 2 :])]
            ids, counts = zip(*halves, strict=True)
            return np.concatenate(ids), np.concatenate(counts)
        ids = np.array(self._tokenizer.encode(joined, add_special_tokens=False).ids, np.uint32)
        return ids, np.array([len(ids)])

    def _learn(self, words: list[str]) -> None:
        ids, counts = self._encode_words(words)
        used = int(self._bounds[-1])
        while used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[used : used + len(ids)] = ids
        self._bounds = np.concatenate([self._bounds, used + np.cumsum(counts)])

    def encode_all(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """The ids of every text, without special tokens."""
        known = len(self._index)
        where = []
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            where.append(np.fromiter(map(self._index.__getitem__, words), np.int64, len(words)))
        if len(self._index) > known:
            self._learn(list(islice(reversed(self._index), len(self._index) - known))[::-1])
        for numbers in where:
            first = self._bounds[numbers]
            sizes = self._bounds[numbers + 1] - first
            ends = np.cumsum(sizes)
            yield self._ids[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1])]
        if len(self._index) > REMEMBERED_WORDS:
            self._forget()
