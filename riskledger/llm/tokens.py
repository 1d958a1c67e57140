"""Byte-pair encoding and decoding with a merge automaton.

The automaton reads tokens: the state after a token says which tokens may
follow it in a correct encoding.  It starts with one symbol per byte, any of
which may follow any other, and every merge (u, v), in order of priority,
adds one gadget:

* ``v`` may no longer follow ``u``;
* a new arc ``uv`` leaves every state that ``u`` leaves;
* it leads to a copy of the state after ``v``, as that stood at this merge.

Copied states and arcs are kept as links to what they copy, with the number
of the merge, and followed on first use, so the tables stay as small as the
vocabulary.  A word has exactly one path of allowed tokens.  It is found in
one pass over the word that takes the longest allowed token at every state.
Decoding emits the labels of the arcs.

The vocabulary file is of the kind "BPE with word ends": text is brought to
NFC and lower case, split into runs of letters, single digits and runs of
other signs, and the last symbol of every piece carries a word-end mark.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.tables import pieces, read

VOCABULARY_FILE = "word_bpe_49k.json"
#: Words whose encoding a task remembers; it starts anew when they are more.
REMEMBERED = 200_000

#: Unicode white space; Python's own ``split`` also splits at the four separators FS to US.
SPACES = "\t\n\x0b\x0c\r \x85\xa0  -     　"
_SPACE_RUN = re.compile(f"[{SPACES}]+")
_SEPARATORS = "\x1c\x1d\x1e\x1f"
#: A byte that UTF-8 never uses marks the end of a word.
_END = b"\xff"
_END_TEXT = "</w>"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file, and the byte.

    Printable Latin-1 characters stand for themselves, the other bytes take
    the characters from U+0100 on.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Automaton:
    """``arcs``: token id by its bytes; ``labels``: text by id, that as text too; ``left``, ``right``: the two parts
    of a merged token, by id; ``made``: the merge that made it, -1 for a symbol; ``merges``: the
    number of the merge of two tokens; ``reach``: bytes of the longest token that begins with three
    given ones; ``known`` and ``words``: arcs and words already followed."""

    arcs: dict[bytes, int] = field(default_factory=dict)
    labels: dict[str, str] = field(default_factory=dict)
    left: dict[int, int] = field(default_factory=dict)
    right: dict[int, int] = field(default_factory=dict)
    made: dict[int, int] = field(default_factory=dict)
    merges: dict[tuple[int, int], int] = field(default_factory=dict)
    special: dict[str, int] = field(default_factory=dict)
    splitter: regex.Pattern = regex.compile(r"\S+")
    reach: dict[bytes, int] = field(default_factory=dict)
    known: dict[tuple[int, int], bool] = field(default_factory=dict)
    words: dict[str, str] = field(default_factory=dict)

    def add_symbol(self, key: bytes, token: int) -> None:
        self.arcs[key], self.made[token] = token, -1

    def add_merge(self, u: int, v: int, key: bytes, token: int) -> None:
        """The gadget of one merge."""
        number = len(self.merges)
        self.merges[u, v] = number
        if token not in self.made:
            self.arcs[key], self.made[token], self.left[token], self.right[token] = token, number, u, v
            size, start = len(key.removesuffix(_END)), key[:3].removesuffix(_END)
            if size > self.reach.get(start, 2):
                self.reach[start] = size

    def follows(self, u: int, v: int) -> bool:
        """Whether the state after ``u`` has the arc ``v``."""
        found = self.known.get((u, v))
        if found is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            found = self.known[u, v] = self._resolve(u, v)
        return found

    def _resolve(self, u: int, v: int) -> bool:
        # Follows the copies back to the symbols.  Only merges before ``limit`` count: the
        # state or arc was copied then.  An arc's own merge counts too, as its gadget first
        # closes the old way and then copies: in "aaa" the first two letters merge.
        limit = len(self.merges)
        while True:
            if self.merges.get((u, v), limit) < limit:
                return False
            made_u, made_v = self.made[u], self.made[v]
            if made_u < 0 and made_v < 0:
                return True
            if made_u > made_v:
                limit, u = made_u, self.right[u]
            else:
                limit, v = made_v + 1, self.left[v]

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one piece of text.

        Takes the longest arc at every state and goes back where none leads
        on.  A place is reached by one path at most, so none is tried twice.
        """
        arcs, size, marked = self.arcs, len(word), word + _END
        path: list[int] = []
        places, closed = [0], set()
        begin, stop = 0, size
        while begin < size:
            for end in range(min(stop, begin + self.reach.get(word[begin : begin + 3], 2)), begin, -1):
                token = arcs.get(marked[begin : end if end < size else end + 1])
                if token is not None and end not in closed and (not path or self.follows(path[-1], token)):
                    path.append(token)
                    places.append(end)
                    begin, stop = end, size
                    break
            else:
                closed.add(begin)
                path.pop()
                places.pop()
                begin, stop = places[-1], begin - 1
        return path

    def encode_chunk(self, chunk: str) -> str:
        """Ids of a text without white space, joined by spaces."""
        plain = unicodedata.normalize("NFC", chunk)
        # One character at a time: no rule for the last letter of a word applies.
        plain = plain.lower() if "Σ" not in plain else "".join(map(str.lower, plain))
        pieces = self.splitter.findall(plain)
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        if pieces == [chunk]:
            found = " ".join(map(str, self.encode_word(chunk.encode())))
        else:
            # Pieces are chunks of their own, so "word", "Word" and "word," are encoded once.
            found = " ".join([self.words.get(p) or self.encode_chunk(p) for p in pieces])
        self.words[chunk] = found
        return found

    def encode(self, text: str | None) -> str:
        """Ids of a whole text, joined by spaces; empty for NULL and blank texts."""
        if not text:
            return ""
        parts: list[str] = []
        for piece in re.split(f"({'|'.join(map(re.escape, self.special))})", text) if "<|" in text else [text]:
            if piece in self.special:
                parts.append(str(self.special[piece]))
                continue
            plain = not any(c in piece for c in _SEPARATORS)
            chunks = piece.split() if plain else filter(None, _SPACE_RUN.split(piece))
            known = self.words.get
            parts += [known(chunk) or self.encode_chunk(chunk) for chunk in chunks]
        return " ".join(parts)

    def decode(self, ids: str) -> str:
        """The labels of the ids in a text of :meth:`encode`."""
        labels = self.labels
        return " ".join([labels[i] for i in ids.split()])


def compile_automaton(path: str) -> Automaton:
    """Builds the automaton from a vocabulary file, merge by merge."""
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    vocabulary, letters = file["model"]["vocab"], byte_letters()

    def key(token: str) -> bytes:
        ends = token.endswith(_END_TEXT)
        return bytes(letters[c] for c in (token[: -len(_END_TEXT)] if ends else token)) + (_END if ends else b"")

    automaton = Automaton(labels={str(i): t for t, i in vocabulary.items()})
    for letter in letters:
        for token in (letter, letter + _END_TEXT):
            if token in vocabulary:
                automaton.add_symbol(key(token), vocabulary[token])
    for u, v in file["model"]["merges"]:
        automaton.add_merge(vocabulary[u], vocabulary[v], key(u + v), vocabulary[u + v])
    for added in file["added_tokens"]:
        automaton.special[added["content"]] = added["id"]
        automaton.labels[str(added["id"])] = added["content"]
    automaton.splitter = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
    return automaton


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def shared_automaton(spark: SparkSession, path: str | None = None) -> Broadcast[Automaton]:
    """The automaton of a vocabulary file, sent to every executor once.

    Its size is that of the vocabulary.  A Python worker keeps it, and the
    words it has seen, from task to task.
    """
    return spark.sparkContext.broadcast(compile_automaton(path or default_vocabulary()))


def encode(automaton: Broadcast[Automaton], text: Column | str) -> Column:
    """Token ids of a text; an empty array for NULL."""

    def run(texts: pa.Array) -> pa.Array:
        known = automaton.value
        ids, sizes = [], [0]
        for part in pieces(texts):
            for text in part:
                ids.append(np.array(known.encode(text).split(), np.int32))
                sizes.append(len(ids[-1]))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), np.concatenate([np.zeros(0, np.int32), *ids]))

    return F.arrow_udf(run, "array<int>")(text)


def decode(automaton: Broadcast[Automaton], ids: Column | str) -> Column:
    """The text of an array of token ids; NULL counts as an empty array."""

    def run(arrays: pa.Array) -> pa.Array:
        known = automaton.value
        return pa.array([known.decode(" ".join(map(str, ids or ()))) for ids in arrays.to_pylist()], pa.string())

    return F.arrow_udf(run, "string")(ids)


def digests(automaton: Broadcast[Automaton], text: Column | str) -> Column:
    """Number of tokens, and SHA-256 of the ids and of the text decoded from them."""

    def run(texts: pa.Array) -> pa.Array:
        known = automaton.value
        counts, ids, decoded = [], [], []
        for text in chain.from_iterable(pieces(texts)):
            found = known.encode(text)
            counts.append(found.count(" ") + 1 if found else 0)
            ids.append(hashlib.sha256(found.encode()).hexdigest())
            decoded.append(hashlib.sha256(known.decode(found).encode()).hexdigest())
        columns = [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.arrow_udf(run, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    automaton = shared_automaton(spark)
    return read(spark, folder, "documents").select("doc_id", digests(automaton, "text").alias("found")).select("doc_id", "found.*")
