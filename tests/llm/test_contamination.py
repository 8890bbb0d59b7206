import random
import re

from documents import by_id, documents
from mercato.llm.contamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        own = split(passage)
        for i in range(max(1, len(own) - window + 1)) if own else ():
            run = own[i:i + window]
            for at in range(len(words) - len(run) + 1):
                if words[at:at + len(run)] == run:
                    hit.update(range(at, at + len(run)))
                    if item is not None:
                        found.add(str(item))
    return len(words), sorted(hit), sorted(found)


def test_equals_brute_force_on_odd_rows(spark):
    rng = random.Random(5)
    draw = lambda n: " ".join(rng.choice(["the", "Île", "a1", "of", "cat", "日本", "ran"]) for _ in range(n))
    items = [(i, draw(rng.randint(1, 25))) for i in range(12)] + [(2, draw(14)), (None, draw(13)), (77, None), (78, "?!")]
    texts = [draw(rng.randint(0, 60)) for _ in range(30)] + [None, "", "...", "x" * 100_000]
    texts += [f"{draw(5)}.\n{(p or '').upper()};{draw(5)}" for _, p in items] + [items[0][1]] * 3
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for part_bytes in (1 << 20, 300):
        got = by_id(contamination(documents(spark, texts), benchmark, window=6, part_bytes=part_bytes))
        for i, text in enumerate(texts):
            assert (got[i]["n_words"], list(got[i]["hit_words"]), list(got[i]["items"])) == brute_force(text, items, 6), text


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "item_id bigint, text string")
    assert by_id(contamination(documents(spark, ["some words"]), empty))[0]["hit_words"] == []
    assert contamination(documents(spark, ["x"]).limit(0), empty).count() == 0


def test_each_row_is_kept_when_the_benchmark_is_searched_in_parts(spark):
    benchmark = spark.createDataFrame([(i, f"some words of item {i}") for i in range(20)], "item_id bigint, text string")
    frame = documents(spark, ["some words of item 3", "else", "some words of item 4", "other"], ids=[1, 1, None, None])
    rows = contamination(frame, benchmark, part_bytes=100).collect()
    assert sorted((r["doc_id"] or 0, *r["items"]) for r in rows) == [(0,), (0, "4"), (1,), (1, "3")]
