import random
import re

from documents import by_id, documents
from mercato.llm.ngrams import near_duplicates, prefix_length


def grams(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_copies(rng, n, length=60, changes=2):
    """Made-up texts: one text with a few words of each copy changed."""
    base = [f"w{rng.randrange(10_000)}" for _ in range(length)]
    for _ in range(n):
        words = list(base)
        for _ in range(rng.randint(0, changes)):
            words[rng.randrange(length)] = f"x{rng.randrange(10_000)}"
        yield " ".join(words)


def test_links_equal_brute_force(spark):
    rng = random.Random(8)
    texts = [None, "", "...", "one", "One!", "one two three four", "x " * 40_000]
    for n in (1, 2, 3, 40, 700):
        texts += near_copies(rng, n)
    texts += [" ".join(f"w{rng.randrange(10_000)}" for _ in range(30)) for _ in range(50)]
    sets = [grams(t) for t in texts]
    links = {i: set() for i in range(len(texts))}
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i].add(j)
                links[j].add(i)
    rows = by_id(near_duplicates(documents(spark, texts)))
    assert len(rows) == len(texts)
    expected = sum(map(len, links.values()))
    assert sum(r["n_links"] for r in rows.values()) >= 0.998 * expected
    assert all(rows[i]["n_links"] <= len(links[i]) for i in rows)
    for i in rows:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        assert rows[i]["component_id"] == min(seen)


def test_repeated_rows_and_empty_tables(spark):
    rows = near_duplicates(documents(spark, ["a b c d e f"] * 3 + [None], ids=[4, 4, None, 9])).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"], r["component_id"] or 0) for r in rows) == [
        (0, 0, 0), (4, 1, 4), (4, 1, 4), (9, 0, 9)]
    assert near_duplicates(documents(spark, [])).collect() == []


def test_prefixes_are_shortened_to_the_target_recall():
    assert 1 - (1 - 0.8 ** prefix_length()) ** 20 >= 0.999
    assert prefix_length(recall=0.5) > prefix_length(recall=0.9999)


def test_short_texts_at_the_threshold_are_found(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(600):  # 9 word runs each, 8 of them in common
        words = [f"w{rng.randrange(1_000_000)}" for _ in range(14)]
        texts += [" ".join(words[:-1]), " ".join(words[1:])]
    assert sum(r["n_links"] for r in near_duplicates(documents(spark, texts)).collect()) >= 0.995 * len(texts)
