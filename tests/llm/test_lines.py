import random

import pytest
from documents import by_id, documents
from mercato.llm import lines
from mercato.llm.lines import MOST_COMPARED, drop_repeated_lines, repeated_lines


def shingles(line):
    return {line[i:i + 9] for i in range(max(1, len(line) - 8))}


def expected_removals(texts):
    """All lines compared with all others, and one of each group of similar ones kept."""
    places = [(i, n, line) for i, text in enumerate(texts) for n, line in enumerate((text or "").split("\n")) if line.strip(" ")]
    sets, root = [shingles(line) for *_, line in places], list(range(len(places)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    gone = {i: [] for i in range(len(texts))}
    for k, (i, n, _) in enumerate(places):
        if find(k) != k:
            gone[i].append(n)
    return gone


def test_equals_comparison_of_all_lines(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abdeilnorstué") for _ in range(rng.randint(2, 9)))
    line = lambda n: [word() for _ in range(n)]
    shared = [line(rng.randint(1, 60)) for _ in range(25)] + [["日本語" * 20 + word()]]
    texts = [None, "", "\n\n", "one", "one\none\n\none"]
    for _ in range(60):
        lines = []
        for _ in range(rng.randint(1, 8)):
            words = list(rng.choice(shared)) if rng.random() < 0.6 else line(rng.randint(1, 40))
            if rng.random() < 0.5:
                words[rng.randrange(len(words))] = word()
            lines.append(" ".join(words))
        texts.append("\n".join(lines))
    texts.append("\n".join(" ".join(line(5)) for _ in range(3_000)))
    rows, expected = by_id(repeated_lines(documents(spark, texts))), expected_removals(texts[:-1])
    assert len(rows) == len(texts)
    differing = [i for i in expected if rows[i]["removed"] != expected[i]]
    assert len(differing) <= 1, differing  # keys are found with a chance of 0.998
    left = by_id(drop_repeated_lines(documents(spark, texts)))
    for i, row in rows.items():
        lines = (texts[i] or "").split("\n")
        assert row["n_lines"] == len(lines)
        rest = "\n".join(x for n, x in enumerate(lines) if n not in set(row["removed"]))
        if row["removed"] and not rest.strip():
            assert i not in left
        else:
            assert (left[i]["text"] or "") == rest and left[i]["items"] == "clash"


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    frame = documents(spark, ["a line\nmore", "a line\nmore", "a line", "a line\nthird"], ids=[4, 4, None, None])
    assert sorted((r["doc_id"] or 0, r["removed"]) for r in repeated_lines(frame).collect()) == [(0, [0]), (0, [0]), (4, [])]
    assert sorted((r["doc_id"] or 0, r["text"]) for r in drop_repeated_lines(frame).collect()) == [
        (0, "third"), (4, "a line\nmore"), (4, "a line\nmore")]
    assert repeated_lines(documents(spark, [])).collect() == []
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_short_lines_that_differ_at_the_end(spark):
    texts = ["Contact information", "Contact information:", "東京都の天気予報と気温の一覧", "東京都の天気予報と気温の一覧表", "Contact us"]
    rows = by_id(repeated_lines(documents(spark, texts)))
    assert {i: r["removed"] for i, r in rows.items()} == {0: [], 1: [0], 2: [], 3: [0], 4: []}


@pytest.mark.parametrize("most", [MOST_COMPARED, 16])
def test_similar_lines_among_many_of_one_template(spark, monkeypatch, most):
    monkeypatch.setattr("mercato.llm.lines.MOST_COMPARED", most)
    rng = random.Random(3)
    name = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    template, texts = name(123), []
    for _ in range(120):
        notice = template + name(16)
        texts += [notice, notice[:-1] + "."]
    rows = by_id(repeated_lines(documents(spark, texts)))
    assert {i: r["removed"] for i, r in rows.items()} == expected_removals(texts)


def test_variants_of_one_template_are_not_all_compared(spark, monkeypatch):
    compared, verified = [], lines._verified

    def counted(pairs, *others):
        compared.append(pairs.count())
        return verified(pairs, *others)

    monkeypatch.setattr(lines, "_verified", counted)
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6))
    template, texts = [word() for _ in range(50)], []
    for _ in range(200):  # each with too many words of its own to be similar to another
        words = list(template)
        for i in rng.sample(range(50), 6):
            words[i] = word()
        texts.append(" ".join(words))
    texts += [text[:-1] + "." for text in texts[:20]]
    rows = by_id(repeated_lines(documents(spark, texts)))
    assert {i: r["removed"] for i, r in rows.items()} == expected_removals(texts)
    assert sum(compared) < 20 * len(texts), compared


def test_blank_lines_stay_with_any_line_end(spark):
    texts = ["one line\r\n\r\ntwo lines\r\n\r\nmore", "\t\r\n \x0b\r\nother text\r\n\t\r\nand more"]
    rows = by_id(repeated_lines(documents(spark, texts)))
    assert {i: r["removed"] for i, r in rows.items()} == {0: [], 1: []}
    assert {i: r["text"] for i, r in by_id(drop_repeated_lines(documents(spark, texts))).items()} == dict(enumerate(texts))
