import random
import re

from documents import by_id, documents
from mercato.llm.privacy import luhn, pattern_spans, personal_data

# The personal data below is made up for the tests.
PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain(text):
    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return (True, all(int(p) <= 255 for p in found.split(".")) if kind == 1 else True,
                16 <= len(digits) <= 19 and luhn(digits), 8 <= len(digits) <= 15)[kind]

    return [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if holds(k, m[0])]


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(3)
    parts = ["a.b_c", "@", "x-y", ".", "com", "@@", " ", "é", "+", "1", "255", "0256", "4111 1111-1111 1111", "(", ")", "-",
             "192.168.0.1", "+1 (614) 555-8001", "_", "5500000000000004"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert pattern_spans(text) == plain(text), text
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_field_adds_mentions_without_country_code(spark):
    rng = random.Random(1)
    number = lambda: f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    texts = [f"Call +1 {number()} or write to u{i}@example.org, order {rng.randint(10000, 99999)}" for i in range(60)]
    texts += ["Call +1 (614) 555-8001. Once more: (614) 555-8001!", None, "", "no data", "1" * 50_000]
    got = by_id(personal_data(documents(spark, texts)))
    last = got[60]
    assert [(s["kind"], s["start"]) for s in last["pattern_spans"]] == [("phone", 5)]
    assert [(s["kind"], s["start"]) for s in last["spans"]] == [("phone", 5), ("phone", 35)]
    assert all(got[i]["spans"] == [] for i in (61, 62, 63, 64))
    assert all(len(got[i]["spans"]) == 2 for i in range(60))


def test_empty_table(spark):
    assert personal_data(documents(spark, ["x"]).limit(0)).count() == 0
