import random
import re
from collections import Counter

from documents import by_id, documents
from mercato.llm import quality
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, repeated = Counter(runs), set()
    for i, run in enumerate(runs):
        if seen[run] > 1:
            repeated.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    letters = [c for c in text if c.isalpha()]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall("[#*$%&|<>]", text)),
            "n_letters": len(letters), "n_capitals": len(re.findall("[A-Z]", text)), "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}


def test_measurements_equal_brute_force(spark):
    rng = random.Random(13)
    marks = ["a", "Bé", "日本", " ", " ", "\n", "\r\n", "\t", "#", "|", "12", "\x0b"]
    texts = ["".join(rng.choice(marks) for _ in range(rng.randint(0, 200))) for _ in range(200)]
    texts += ["same line\n\nsame line\nsame line \n\n", "one two three four five six seven eight " * 2, "\n", " ", "x", None, "",
              "a b c d e f g h i " * 20_000, "y" * 100_000]
    got = by_id(quality.rule_ledger(documents(spark, texts)))
    for i, text in enumerate(texts):
        assert {name: got[i][name] for name in quality.MEASURES} == measured(text or ""), text


def test_bits_policies_and_ablation(spark):
    clean = " ".join(f"word{chr(97 + i)}" for i in range(25))
    texts = [clean, "too short", None, clean.upper(), "A# " * 30, clean, f"{clean} #####"]
    ledger = quality.rule_ledger(documents(spark, texts))
    names = list(quality.RULES)
    fails = {i: {n for bit, n in enumerate(names) if row["failures"] >> bit & 1} for i, row in by_id(ledger).items()}
    assert fails == {0: set(), 1: {"few_words"}, 2: {"few_words"}, 3: {"capitals"}, 5: set(), 6: {"symbols"},
                     4: {"repeated_words", "symbols", "capitals"}}
    kept = lambda policy: {r["doc_id"] for r in ledger.where(~quality.failed(policy)).collect()}
    assert kept("base") == {0, 3, 5, 6} and kept("v1") == {0, 5}

    rows = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality.ablation(ledger, "v1").collect()}
    assert set(rows) == set(quality.POLICIES["v1"])
    for rule in rows:
        assert rows[rule] == (sum(rule in f for f in fails.values()), sum(f == {rule} for f in fails.values()))


def test_repeated_rows_and_empty_tables(spark):
    ledger = quality.rule_ledger(documents(spark, ["a", "a", None], ids=[1, 1, None]))
    assert ledger.count() == 3
    none = quality.rule_ledger(documents(spark, []))
    assert none.agg(F.count("*")).first()[0] == 0
    assert quality.ablation(none, "base").collect() == []
