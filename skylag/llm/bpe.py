"""Streaming byte-pair encoding and decoding in constant memory.

A merge can change earlier tokens only through a chain of merges of rising rank. The
longest such chain gives the lookahead after which a token can no longer change: the
encoder emits tokens once they are that far behind, and forgets them. Decoding is a state
machine from token ids to text.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from skylag.llm import inputs, words

#: White space as the split patterns of tokenizer files understand it.
BLANK = "\t-\r \x85\xa0  -     　"
#: The split pattern of byte-level files that name none.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = float("inf")
#: Characters split into pieces at a time, symbols encoded at a time, and the longest piece
#: whose ids are remembered.
SLICE, PART, REMEMBERED = 1 << 14, 1024, 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class Merges:
    """A ranked merge list over symbols, with the tests that streaming needs.

    ``suffix`` marks the last symbol of a run. Each merge must join tokens that exist
    before it, as in every trained list.
    """

    def __init__(self, merges: list[tuple[str, str]], vocabulary: dict[str, int], suffix: str = "") -> None:
        self.vocabulary, self.suffix = vocabulary, suffix
        self.rank = {pair: rank for rank, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in merges}
        self.lookahead = self._lookahead(merges)
        self.longest = max([1, *(self._size(a + b) for a, b in merges)])
        self.known_fits: dict[tuple[str, str], bool] = {}
        self._edges: tuple[dict, dict] = {}, {}
        self._whole: dict[str, bool] = {}
        #: Tokens that the merges build, and the longest of them by their first three symbols.
        self.tokens = {token for token in vocabulary if self.whole(token)}
        self.upto: dict[str, int] = {}
        for token in self.tokens:
            size = self._size(token)
            if size > 2:
                self.upto[token[:3]] = max(size, self.upto.get(token[:3], 0))

    def _size(self, token: str) -> int:
        return len(token) - len(self.suffix) if self.suffix and token.endswith(self.suffix) else len(token)

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """Tokens at one edge of ``token`` while it is built, each with the rank that ends it."""
        known = self._edges[side].get(token)
        if known is None:
            found, at = [(token, NEVER)], token
            while at in self.parts:
                ends = self.rank[self.parts[at]]
                at = self.parts[at][side]
                found.append((at, ends))
            known = self._edges[side][token] = found[::-1]
        return known

    def _lookahead(self, merges: list[tuple[str, str]]) -> int:
        """Most symbols over which text to the right can change the tokens on its left.

        A change reaches over token ``a`` by a merge (a, b) that happens or not, where b
        begins with the token the change had reached before, by a merge of lower rank.
        """
        reach: dict[str, int] = {}
        for a, b in merges:
            before, token = reach.get(b, 0), b
            while token in self.parts:
                token = self.parts[token][0]
                before = max(before, reach.get(token, 0))
            reach[a] = max(reach.get(a, 0), before + self._size(a))
        return max(reach.values(), default=0)

    def fits(self, left: str, right: str) -> bool:
        """Whether no merge joins the two tokens while they are built side by side."""
        known = self.known_fits.get((left, right))
        if known is None:
            if len(self.known_fits) > 100_000:
                self.known_fits.clear()
            known = self.known_fits[left, right] = self._apart(left, right)
        return known

    def _apart(self, left: str, right: str) -> bool:
        ends, begins = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, until), (b, upto) = ends[i], begins[j]
            joined = self.rank.get((a, b), NEVER)
            if joined < until and joined <= upto and joined < NEVER:
                return False
            if until == upto == NEVER:
                return True
            if until <= upto:
                i += 1
            else:
                j += 1

    def whole(self, token: str) -> bool:
        """Whether the merges build ``token`` from its own symbols."""
        known = self._whole.get(token)
        if known is None:
            pair = self.parts.get(token)
            known = pair is None or self.whole(pair[0]) and self.whole(pair[1]) and self._joins(*pair)
            self._whole[token] = known
        return known

    def _joins(self, left: str, right: str) -> bool:
        """Whether the first merge across the border of the two tokens is their own."""
        ends, begins = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while i < len(ends) - 1 or j < len(begins) - 1:
            (a, until), (b, upto) = ends[i], begins[j]
            joined = self.rank.get((a, b), NEVER)
            if joined < until and joined <= upto and joined < NEVER:
                return False
            if until <= upto:
                i += 1
            else:
                j += 1
        return True


class Run:
    """Encodes one run of symbols that arrives in parts.

    Only one sequence of tokens covers a text so that all neighbours fit, so the longest
    fitting token is taken and given up if the search ends; a place given up once never fits
    again. What is taken so far is the encoding of the text up to there, so tokens that lie
    the lookahead or more behind are final: they are passed on and forgotten.
    """

    def __init__(self, merges: Merges) -> None:
        self.merges = merges
        self.text = ""
        #: The tokens taken: where each begins, the token before it, and its size.
        self.path: list[tuple[int, str, int]] = []
        self.dead: set[int] = set()
        self.at, self.before = 0, ""

    def add(self, symbols: str, end: bool = False) -> list[str]:
        """Tokens that no later symbol can change; with ``end``, all that remain."""
        merges, path, dead = self.merges, self.path, self.dead
        tokens, upto, known = merges.tokens, merges.upto.get, merges.known_fits.get
        text = self.text = self.text + symbols if self.text else symbols
        at, before, total = self.at, self.before, len(text)
        stop = total if end else total - merges.longest
        size = min(upto(text[at: at + 3], 2), total - at)
        while at < stop:
            while size:
                after = at + size
                token = text[at:after] if after < total or not end else text[at:] + merges.suffix
                if token in tokens and after not in dead:
                    fit = known((before, token)) if before else True
                    if fit or fit is None and merges.fits(before, token):
                        path.append((at, before, size))
                        at, before = after, token
                        size = min(upto(text[at: at + 3], 2), total - at)
                        break
                size -= 1
            else:
                dead.add(at)
                at, before, size = path.pop()
                size -= 1
        if end:
            return [token for _, token, _ in path[1:]] + [before] if path else []
        final = bisect_right(path, at - merges.lookahead, key=itemgetter(0)) - 1
        if final > 0:
            cut = path[final][0]
            found = [token for _, token, _ in path[1: final + 1]]
            self.path = [(start - cut, token, size) for start, token, size in path[final:]]
            self.dead = {place - cut for place in dead if place >= cut}
            self.text, at = text[cut:], at - cut
        self.at, self.before = at, before
        return found if final > 0 else []


class Codec:
    """Encoder and decoder as a tokenizer file describes them.

    Supports BPE files that split text by a pattern into byte-level symbols, with or
    without lower case, NFC, word-end suffixes and a byte-level decoder.
    """

    CACHE = 100_000

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        model, splitter = told["model"], told["pre_tokenizer"]
        steps = {step["type"] for step in (told["normalizer"] or {}).get("normalizers", [])}
        self.lower, self.compose = "Lowercase" in steps, "NFC" in steps
        patterns = [step["pattern"]["Regex"] for step in splitter.get("pretokenizers", []) if step["type"] == "Split"]
        blank, other = f"[{BLANK}]", f"[^{BLANK}]"
        pattern = (patterns or [BYTE_LEVEL])[0]
        self.split = regex.compile(pattern.replace(r"[^\s", other[:-1]).replace(r"\s", blank).replace(r"\S", other))
        #: A place where one piece ends and the next begins, whatever follows.
        self.edge = regex.compile(f"{other}(?={blank})")
        self.bytes = byte_symbols()
        self.shown = dict(enumerate(self.bytes))
        self.special = {token["content"]: token["id"] for token in told["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.vocabulary = model["vocab"]
        pairs = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
        self.merges = Merges(pairs, self.vocabulary, model.get("end_of_word_suffix") or "")
        self.byte_level = (told["decoder"] or {}).get("type") == "ByteLevel"
        self.pieces = [""] * (max([*self.vocabulary.values(), *self.special.values()]) + 1)
        for token, number in (*self.vocabulary.items(), *self.special.items()):
            self.pieces[number] = token
        #: Ids of recent pieces; the older half is dropped when the newer one is full.
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def _transduced(self, piece: str) -> Iterator[list[int]]:
        """Ids of one piece, each part as soon as nothing to its right can change it."""
        run = Run(self.merges)
        for at in range(0, len(piece), PART):
            symbols = piece[at: at + PART].encode().decode("latin-1").translate(self.shown)
            yield [self.vocabulary[token] for token in run.add(symbols, end=at + PART >= len(piece))]

    def _learn(self, piece: str) -> tuple[int, ...]:
        """Ids of a piece short enough to be remembered."""
        ids = self.older.get(piece) or tuple(chain.from_iterable(self._transduced(piece)))
        if len(self.known) >= self.CACHE:
            self.older, self.known = self.known, {}
        self.known[piece] = ids
        return ids

    def ids(self, text: str) -> Iterator[list[int]]:
        """Token ids of a text, some at a time; strings of special tokens give their ids."""
        for part in self.cut.split(text) if self.cut and self.cut.search(text) else [text]:
            if part in self.special:
                yield [self.special[part]]
                continue
            if self.compose and not part.isascii():
                part = unicodedata.normalize("NFC", part)
            if self.lower:
                part = part.replace("Σ", "σ").lower()
            at = 0
            while at < len(part):
                edge = self.edge.search(part, at + SLICE)
                end = edge.end() if edge else len(part)
                pieces, at = self.split.findall(part[at:end] if end - at < len(part) else part), end
                if max(map(len, pieces), default=0) <= REMEMBERED:
                    known = self.known.get
                    yield list(chain.from_iterable([known(x) or self._learn(x) for x in pieces]))
                    continue
                for piece in pieces:
                    if len(piece) <= REMEMBERED:
                        yield list(self.known.get(piece) or self._learn(piece))
                    else:
                        yield from self._transduced(piece)

    def encode(self, text: str) -> list[int]:
        """All token ids of a text."""
        return list(chain.from_iterable(self.ids(text)))

    def text(self, parts: Iterable[list[int]]) -> Iterator[str]:
        """Text of token ids that come some at a time.

        With a byte-level decoder the state is the unfinished character; without a decoder
        tokens keep their own spelling and stand one space apart.
        """
        pieces, space = self.pieces, ""
        if not self.byte_level:
            for ids in parts:
                if ids:
                    yield space + " ".join([pieces[i] for i in ids])
                    space = " "
            return
        number = {symbol: byte for byte, symbol in enumerate(self.bytes)}
        state = codecs.getincrementaldecoder("utf-8")("replace")
        names = {i: name for name, i in self.special.items()}
        for i in chain.from_iterable(parts):
            yield state.decode(names[i].encode() if i in names else bytes([number[x] for x in pieces[i]]))
        yield state.decode(b"", True)

    def decode(self, ids: list[int]) -> str:
        return "".join(self.text([ids]))


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def encoded(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with their ``text`` replaced by n_tokens and ids, its token ids by the tokenizer
    file ``path``; a null counts as empty. Columns of those names are replaced.

    Rows leave in small batches, so a task holds the ids of about a megabyte of text.
    """
    others = [name for name in docs.columns if name not in ("text", "n_tokens", "ids")]
    kept = docs.select("text", *others)

    def encode(batches):
        tool = codec(path)
        for batch in batches:
            for block in words.blocks(batch.column("text")):
                rows = batch.slice(block.first, block.rows)
                ids = [np.fromiter(chain.from_iterable(tool.ids(x.as_py() or "")), np.int32) for x in rows.column("text")]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[1:], pa.array(np.diff(ends)), pa.ListArray.from_arrays(ends, np.concatenate(ids))],
                    [*others, "n_tokens", "ids"])

    schema = StructType([kept.schema[name] for name in others]).add("n_tokens", IntegerType()).add("ids", ArrayType(IntegerType()))
    return kept.mapInArrow(encode, schema)


def decode(ids: Column, path: str) -> Column:
    """Text of each array of token ids; a null counts as empty."""

    @F.arrow_udf("string")
    def decoded(arrays: pa.Array) -> pa.Array:
        tool = codec(path)
        return pa.array([tool.decode(x.as_py() or ()) for x in arrays], pa.string())

    return decoded(ids)


def round_trip(text: Column, path: str, digest: Callable = hashlib.sha256) -> Column:
    """Number of tokens, digest of the ids as decimals one space apart, and digest of the
    text decoded from them. Ids pass on to both as they come and are not kept."""

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def checked(texts: pa.Array) -> pa.Array:
        tool = codec(path)
        decimals = [str(i) for i in range(len(tool.pieces))]
        sizes, first, second = [], [], []
        for x in texts:
            size, told, spelled = 0, digest(), digest()

            def passed(parts: Iterator[list[int]]) -> Iterator[list[int]]:
                nonlocal size
                for ids in parts:
                    if ids:
                        told.update((" " if size else "").encode() + " ".join([decimals[i] for i in ids]).encode())
                        size += len(ids)
                        yield ids

            for part in tool.text(passed(tool.ids(x.as_py() or ""))):
                spelled.update(part.encode())
            sizes.append(size)
            first.append(told.hexdigest())
            second.append(spelled.hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(first, pa.string()), pa.array(second, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    return checked(text)


def report(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded and decoded again: doc_id, n_tokens and both digests."""
    docs = inputs.read(spark, base, "documents")
    path = inputs.tokenizer_file("word_bpe_49k.json")
    return docs.select("doc_id", round_trip(F.col("text"), path).alias("found")).select("doc_id", "found.*")
