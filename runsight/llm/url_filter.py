"""Judge web addresses by rules and, where none fits, by the words in them.

Host names run words together. A unigram model of the corpus splits them: the
Viterbi algorithm finds the split whose words are most likely. A multinomial
naive Bayes model then scores the words of host and path. Its examples are the
addresses themselves: those with a word that names an unwanted trade are
unwanted, and other words gain weight by occurring with them.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsight.llm import textarrays as ta
from runsight.plans.workspace import written

#: Words that mark an address as unwanted: advertising, gambling, adult and drug sales, fraud.
UNWANTED = (
    "adult", "ads", "bet", "bets", "betting", "casino", "cheap", "escort", "gambling", "jackpot", "malware", "phishing",
    "pills", "poker", "porn", "sex", "slots", "spam", "tracker", "viagra", "warez", "xxx",
)
#: A dictionary word makes up at least this share of all words, so a dictionary has a million entries at most.
LEAST_SHARE = 1e-6
LONGEST_WORD = 24
#: Buckets that the words of addresses are hashed into.
TOKENS = 1 << 18
#: Distinct words a task counts before it passes them on.
_HELD = 1 << 20
_WORD = re.compile(r"[a-z]+|[0-9]+|[^\x00-\x7F]+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z as a-z; empty for null or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` that fits, or null. ``example.com/en/`` fits that host and its subdomains if the path starts with ``/en/``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, start = rule.split("/", 1)
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    counted = lambda: pa.RecordBatch.from_arrays([pa.array(held.view(np.int64)), pa.array(counts)], ["word", "n"])
    for batch in batches:
        data, offsets = ta.text_bytes(batch.column("text"))
        for first, last in ta.blocks(offsets):
            words, n = np.unique(ta.words(data, offsets[first : last + 1], ta.ALPHANUMERIC).hash, return_counts=True)
            held, place = np.unique(np.concatenate([held, words]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(held)).astype(np.int64)
            if len(held) > _HELD:
                yield counted()
                held, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    yield counted()


def _word_hash(words: Sequence[str]) -> np.ndarray:
    data, offsets = ta.text_bytes(pa.array(list(words), pa.large_string()))
    return ta.slice_hash(ta.prefix_hash(data, ta.FOLDED_CODES), offsets[:-1], offsets[1:])


class Dictionary:
    """Splits run-together words into the most likely ones."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, total: int):
        self.costs = dict(zip(hashes.tolist(), (-np.log(counts / total)).tolist()))
        self.unknown = float(np.log(total))

    def split(self, text: str) -> list[str]:
        """The split of ``text`` with the highest product of word frequencies; an unknown word is the rarer the longer it is."""
        data = text.encode("latin-1", "replace")
        sums = ta.prefix_hash(np.frombuffer(data, np.uint8), ta.FOLDED_CODES)
        best, cut = [0.0], [0]
        for end in range(1, len(text) + 1):
            starts = np.arange(max(0, end - LONGEST_WORD), end)
            hashes = ta.slice_hash(sums, starts, np.full(len(starts), end)).tolist()
            options = [
                (best[a] + self.costs.get(h, self.unknown + 2.3 * (end - a)), a) for a, h in zip(starts.tolist(), hashes)
            ]
            cost, start = min(options)
            best.append(cost)
            cut.append(start)
        words, end = [], len(text)
        while end:
            words.append(text[cut[end] : end])
            end = cut[end]
        return words[::-1]


def learn_dictionary(texts: DataFrame, known: Sequence[str] = ()) -> Dictionary:
    """The frequent words of ``texts``; ``known`` ones count at least as often as the rarest of them."""
    counts = texts.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = written(counts, "word-counts")
    total = max(1, counts.agg(F.sum("n")).first()[0] or 0)
    frequent = counts.filter(F.col("n") >= total * LEAST_SHARE).toArrow()
    words = dict(zip(frequent.column("word").to_numpy().view(np.uint64).tolist(), frequent.column("n").to_pylist()))
    for h in _word_hash(known).tolist():
        words[h] = max(words.get(h, 0), 1, int(total * LEAST_SHARE))
    return Dictionary(np.array(list(words), np.uint64), np.array(list(words.values()), np.int64), total + len(known))


def _address_words(batch: pa.RecordBatch, split: callable) -> Iterator[list[str]]:
    """The words of each address; runs of letters are split, and all numbers count as one word."""
    for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
        runs = _WORD.findall(f"{host}/{path}".lower())
        yield [w for run in runs for w in (split(run) if run[0].isascii() and run[0].isalpha() else ("0",) if run[0].isascii() else (run,))]


def _token(word: str) -> int:
    return zlib.crc32(word.encode()) % TOKENS


def _count_tokens(dictionary, unwanted: frozenset[str]) -> callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = functools.lru_cache(_HELD)(dictionary.value.split)
        # The last column counts addresses.
        counts = np.zeros((2, TOKENS + 1), np.int64)
        for batch in batches:
            for words in _address_words(batch, split):
                tally = counts[int(not unwanted.isdisjoint(words))]
                tally[TOKENS] += 1
                for w in words:
                    tally[_token(w)] += 1
        label, token = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(token), pa.array(counts[label, token])], ["label", "token", "n"])

    return count


def token_odds(counts: np.ndarray) -> np.ndarray:
    """How much each token speaks for an unwanted address, as a logarithm; the last entry is the odds of any address.

    ``counts`` has a row for wanted and one for unwanted addresses. One further
    occurrence of each token is shared out by the size of the two, so a token
    that neither holds speaks for none, and a rare one for little.
    """
    tokens, addresses = counts[:, :-1].astype(float), counts[:, -1]
    sizes = tokens.sum(axis=1, keepdims=True) + 1
    share = np.log(tokens + sizes / sizes.sum()) - np.log(sizes)
    odds = share[1] - share[0]
    return np.append(odds, np.log((addresses[1] + 1) / (addresses[0] + 1)))


def _score(dictionary, odds) -> callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = functools.lru_cache(_HELD)(dictionary.value.split)
        for batch in batches:
            logits = np.array([odds.value[TOKENS] + sum(odds.value[_token(w)] for w in words) for words in _address_words(batch, split)])
            scores = pa.array(1 / (1 + np.exp(-np.clip(logits, -500, 500))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    return score


def judge_addresses(
    pages: DataFrame, texts: DataFrame, allow: Sequence[str] = (), block: Sequence[str] = (), unwanted: Sequence[str] = UNWANTED
) -> DataFrame:
    """``allow`` or ``block`` every address of ``pages``: by the longest rule that fits, else by its words.

    ``texts`` is the corpus that the word frequencies come from. Columns:
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``
    and ``score``, the probability that the address is unwanted. A null address,
    or one without ``://``, has an empty host and path and no words; it gets the
    share of unwanted addresses as its score. Without texts, letters are only
    split at ``unwanted`` words. Rows that repeat an id are judged one by one,
    and no pages give no rows. Texts are read whole, block by block. Other
    columns are ignored.
    """
    spark = pages.sparkSession
    dictionary = spark.sparkContext.broadcast(learn_dictionary(texts, unwanted))
    addresses = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    counts = np.zeros((2, TOKENS + 1), np.int64)
    counting = addresses.select("host", "path").mapInArrow(_count_tokens(dictionary, frozenset(unwanted)), "label long, token long, n long")
    for r in counting.groupBy("label", "token").agg(F.sum("n").alias("n")).collect():
        counts[r["label"], r["token"]] = r["n"]
    odds = spark.sparkContext.broadcast(token_odds(counts))
    scored = addresses.mapInArrow(_score(dictionary, odds), f"{_fields(addresses)}, score double")
    rule = fitting_rule(F.col("host"), F.col("path"), [*allow, *block])
    by_words = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    verdict = F.when(F.col("rule").isin(*allow), "allow").when(F.col("rule").isNotNull(), "block").otherwise(by_words)
    return scored.withColumn("rule", rule).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def _fields(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)
