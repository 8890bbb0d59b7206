import random
import time

import numpy as np
import pyarrow as pa
from documents import documents
from mercato.llm import suffixes
from mercato.llm.arrays import unpack
from mercato.llm.suffixes import previous_factors, remove_repeats


def brute_force(rows, length=50):
    first, out = {}, []
    keyed = [(float("inf") if i is None else i, (t or "").encode()) for i, t in rows]
    for i, data in keyed:
        for p in range(len(data) - length + 1):
            key = data[p:p + length]
            first[key] = min(first.get(key, i), i)
    for i, data in keyed:
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if first[data[p:p + length]] < i:
                gone[p:p + length] = b"\1" * length
        out.append((i, bytes(b for b, g in zip(data, gone, strict=True) if not g), sum(gone)))
    return sorted(out)


def test_equals_brute_force(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(30) for _ in range(6)]
    texts = [None, "", "short", "a" * 300, "a" * 49, "a" * 50, "b" + "a" * 120, "ab" * 100]
    for _ in range(150):
        text = prose(rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            cut = rng.choice(shared)[rng.randint(0, 60):]
            text = text[:rng.randint(0, len(text))] + cut[:rng.randint(30, 150)] + prose(3)
        texts.append(text)
    texts += texts[20:60] + [prose(40_000)]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    ids[-3] = None
    ids[-4], texts[-4] = ids[30], texts[30]
    found = remove_repeats(documents(spark, texts, ids)).collect()
    got = sorted((float("inf") if r["doc_id"] is None else r["doc_id"], bytes(r["kept"]),
                  sum(s["end"] - s["start"] for s in r["removed"])) for r in found)
    assert got == brute_force(list(zip(ids, texts, strict=True)))


def test_factors_equal_comparing_all_suffixes():
    rng = random.Random(3)
    data = np.frombuffer("".join(rng.choice("ab") if rng.random() < 0.1 else "a" for _ in range(500)).encode(), np.uint8)
    starts, docs = np.arange(460), np.array([rng.randrange(40) for _ in range(460)])
    cut = [data[s:s + 35].tobytes() for s in starts]
    expected = [any(docs[j] < docs[i] and cut[j] == cut[i] for j in range(460)) for i in range(460)]
    assert 50 < sum(expected) < 410
    assert (previous_factors(data, starts, docs, 35) == np.where(expected, 35, 0)).all()


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_a_passage_in_most_documents_is_spread_over_tasks(spark):
    rng = random.Random(2)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = prose(70)
    texts = [prose(30) + passage + prose(60) for _ in range(400)]
    table = pa.table({"doc_id": range(400), "text": texts, "block": [0] * 400})
    hashes = suffixes._anchor_hashes(50, 16, 40)((pa.scalar(0),), table)
    anchors = pa.concat_tables([suffixes._shared_anchors(hashes.slice(i, 1)) for i in range(len(hashes))])
    runs = suffixes._shared_runs(50, 16, 40)(table, anchors)
    sizes = [len(unpack(x, "int64")) for x in runs["doc"].to_pylist()]
    assert max(sizes) < 0.15 * sum(sizes)
    found = remove_repeats(documents(spark, texts)).collect()
    assert sorted((r["doc_id"], bytes(r["kept"]), sum(s["end"] - s["start"] for s in r["removed"])) for r in found) == brute_force(
        list(enumerate(texts)))


def test_work_on_anchors_grows_with_their_number_not_with_the_blocks():
    pack = suffixes._pack_sorted
    anchors = np.random.default_rng(4).integers(0, 1 << 40, 200_000, dtype=np.uint64)

    def seconds(blocks):
        table = pa.table({"block": range(blocks), "once": [pack(np.unique(x)) for x in np.array_split(anchors, blocks)],
                          "often": [pack(np.unique(anchors[i::blocks][:20])) for i in range(blocks)],
                          "frequent": [pack(anchors[:0])] * blocks})
        start = time.process_time()
        suffixes._shared_anchors(table)
        return time.process_time() - start

    assert min(seconds(1_000) for _ in range(3)) < 12 * min(seconds(20) for _ in range(3))
