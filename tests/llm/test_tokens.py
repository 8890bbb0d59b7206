import os
import random

import numpy as np
import pytest
import tiktoken
from documents import documents
from mercato.llm import tokens


@pytest.fixture(scope="module")
def ranks(spark):
    return tokens.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_equals_tiktoken_and_decodes_back(spark, ranks):
    rng = random.Random(3)
    marks = ["a", "It's", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\u00a0", "\u3000", "\u200b", "12", "é", "日本", "!?",
             "<|endoftext|>", "🙂", "'ll", "\0"]
    texts = ["".join(rng.choice(marks) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    texts += [None, "", " ", "\n\n ", "word " * 50_000, "x" * 20_000, texts[0], texts[0]]
    encoding = tiktoken.Encoding("whole", pat_str=tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = tokens.decode_ids(tokens.encode_texts(documents(spark, texts), ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_repeated_rows_and_empty_tables(spark, ranks):
    rows = tokens.encode_texts(documents(spark, ["one two", "one two", None], ids=[4, 4, None]), ranks).collect()
    assert sorted((r["doc_id"] or 0, len(r["ids"]) // 4) for r in rows) == [(0, 0), (4, 2), (4, 2)]
    assert tokens.decode_ids(tokens.encode_texts(documents(spark, []), ranks), ranks).collect() == []
