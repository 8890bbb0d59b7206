import hashlib
import random
import re

import numpy as np
from documents import documents
from mercato.llm.infilling import SkipList, infill, restored

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def arranged(doc_id, text, seed, percent, suffix_first):
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    one, two, chance, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or chance % 100 >= percent:
        return len(tokens), "plain", None, None, text
    a, b = sorted((one % (len(tokens) + 1), two % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if order % 100 < suffix_first:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_brute_force_and_is_undone(spark):
    rng = random.Random(11)
    marks = ["word", " ", "\n", "\t ", "é", "日本", "🙂", " ", " ", "<", "P>", "<S", "\0", "\x0b"]
    texts = ["".join(rng.choice(marks) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " ", "\n \n", "x", "a <P> b", "<M>", "word é " * 30_000, texts[0], texts[0]]
    for settings in ((42, 50, 80), (7, 100, 30)):
        out = infill(documents(spark, texts), *settings)
        rows = out.withColumn("again", restored(out.output, out.form)).collect()
        assert len(rows) == len(texts)
        for row in rows:
            text = texts[row["doc_id"]] or ""
            assert tuple(row)[1:-1] == arranged(row["doc_id"], text, *settings)
            assert row["again"] == text


def test_skip_list_finds_every_rank():
    lengths = np.random.default_rng(1).integers(1, 9, 1000)
    tokens = SkipList.of(lengths)
    assert len(tokens.lanes) == 4
    assert [tokens.offset(rank) for rank in range(1001)] == [0, *np.cumsum(lengths).tolist()]


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = infill(documents(spark, ["a b c", "a b c", "a b c"], ids=[5, 5, None]), percent=100).collect()
    assert sorted(r["doc_id"] or 0 for r in rows) == [0, 5, 5]
    assert len({r["output"] for r in rows if r["doc_id"]}) == 1
    assert infill(documents(spark, [])).collect() == []
