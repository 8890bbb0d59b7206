"""Quality rules over a corpus, kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so a policy (a named choice of rules) is one bitwise
AND, policies can be compared without reading a text again, and what each rule
costs is a count over the few distinct bit patterns.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.arrays import mix, prefix_hashes, slices, span_hashes, utf8_buffer, word_bounds
from mercato.llm.frames import document_texts, map_batches

WINDOW = 8  # words that must stand together twice to count as repeated

MEASURES = ("n_words", "word_chars", "n_symbols", "n_letters", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")

# When a document fails each rule, in the order of the rules' bits.  Only append: stored ledgers keep their meaning.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "few_letters": "2 * n_letters < word_chars",
    "capitals": "10 * n_capitals > 3 * n_letters",
}

# Versions of what is asked of a document.  Add a version instead of changing one.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}

_BYTES = np.arange(256)
_IN_WORD = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_IS_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_IS_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_IS_LETTER = _IS_CAPITAL | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 192)  # one byte of any non-ASCII character
_IS_POINT = (_BYTES & 0xC0) != 0x80  # one byte of any character


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of ``flags`` are set between consecutive ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _repeats(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value whether an equal one of the same owner exists, and whether one stands before it."""
    order = np.argsort(values ^ mix(owner.astype(np.uint64)), kind="stable")
    same = np.zeros(len(values) + 1, dtype=bool)
    ranked, owned = values[order], owner[order]
    same[1:-1] = (ranked[1:] == ranked[:-1]) & (owned[1:] == owned[:-1])
    any_equal, earlier = np.zeros(len(values), dtype=bool), np.zeros(len(values), dtype=bool)
    any_equal[order] = same[:-1] | same[1:]
    earlier[order] = same[:-1]
    return any_equal, earlier


def _measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The measurements of some texts, given as UTF-8 ``data`` cut at ``offsets``."""
    n, prefix = len(offsets) - 1, prefix_hashes(data)
    starts, ends, first = word_bounds(data, offsets, _IN_WORD)
    n_words = np.diff(first)

    # lines: from each text's start or line feed to the next, if a word stands in it
    feeds = np.flatnonzero(data == 10)
    opens = np.union1d(feeds + 1, offsets[:-1])
    opens = opens[opens < len(data)]
    closes = np.append(opens, len(data))[1:]
    closes = closes - (data[closes - 1] == 10)
    filled = np.searchsorted(starts, closes) > np.searchsorted(starts, opens)
    opens, closes = opens[filled], closes[filled]
    owner = np.searchsorted(offsets, opens, side="right") - 1
    _, copies = _repeats(span_hashes(prefix, opens, closes), owner)

    # words inside windows that the text holds twice
    repeated = np.zeros(len(starts) + 1, dtype=np.int64)
    at = np.arange(max(len(starts) - WINDOW + 1, 0))
    text = np.repeat(np.arange(n), n_words)
    at = at[text[at] == text[at + WINDOW - 1]]
    words, windows = span_hashes(prefix, starts, ends), np.zeros(len(at), dtype=np.uint64)
    for i in range(WINDOW):
        windows = mix(windows + words[at + i])
    again, _ = _repeats(windows, text[at])
    np.add.at(repeated, at[again], 1)
    np.add.at(repeated, at[again] + WINDOW, -1)

    return {
        "n_words": n_words,
        "word_chars": _per_text((_IN_WORD & _IS_POINT)[data], offsets),
        "n_symbols": _per_text(_IS_SYMBOL[data], offsets),
        "n_letters": _per_text(_IS_LETTER[data], offsets),
        "n_capitals": _per_text(_IS_CAPITAL[data], offsets),
        "n_lines": np.bincount(owner, minlength=n),
        "n_dup_lines": np.bincount(owner[copies], minlength=n),
        "n_repeat_words": _per_text(np.cumsum(repeated[:-1]) > 0, first),
    }


def rule_ledger(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the ``MEASURES`` and ``failures``, whose bit i is set if rule i fails.

    Words are separated by ASCII white space; lengths count code points.  Lines
    end at line feeds and count if they hold a word; ``n_dup_lines`` are those
    equal to an earlier line, ``n_repeat_words`` the words in eight-word windows
    that the text holds more than once.  A null text counts as empty and fails
    the rule on few words.  Repeated rows each get their row; other columns are
    ignored.
    """
    def measure(batch: pa.RecordBatch) -> dict:
        data, offsets = utf8_buffer(batch.column(1))
        parts = [_measure(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in slices(offsets)]
        return {"doc_id": batch.column(0)} | {
            name: np.concatenate([part[name] for part in parts] or [[]]).astype(np.int64) for name in MEASURES}

    measured = map_batches(document_texts(documents), measure,
                           "doc_id bigint, " + ", ".join(f"{name} bigint" for name in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", reduce(Column.bitwiseOR, bits))


def policy_bits(policy: str) -> int:
    """The bits of the rules that ``policy`` asks for."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def failed(policy: str) -> Column:
    """Whether a ledger's document breaks a rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy_bits(policy)).cast("bigint")) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of ``policy`` costs: ``rule, n_failed, n_only``.

    ``n_only`` documents fail this rule and no other of the policy, so they would
    be kept without it.  Documents are first counted per bit pattern, of which
    there are few however large the corpus is.
    """
    bits, names = policy_bits(policy), list(RULES)
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(bits).cast("bigint")).alias("pattern")).count()
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).cast("bigint").alias("bit"))
                      for rule in POLICIES[policy]))
    each = patterns.select("pattern", "count", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("pattern").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("pattern") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only"))
