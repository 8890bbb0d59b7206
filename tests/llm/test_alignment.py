import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from documents import documents
from mercato.llm import alignment
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def vocabularies(spark, folder):
    return alignment.read_vocabularies(
        spark, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))


def spans(ids, names):
    end, out = 0, []
    for i in ids:
        out.append((end, end + len(names[i]), i))
        end += len(names[i])
    return out


@pytest.fixture(scope="module")
def tokenize(folder, vocabularies):
    """Both token sequences with byte ranges, from the vocabularies' other file format."""
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    names_a = {rank: token for token, rank in vocabularies.ranks.items()}
    names_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
               for p in map(second.id_to_piece, range(second.get_piece_size()))]

    def run(text):
        if not text:
            return [], []
        a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
        raw = f" {text}".encode()
        same = raw == b"".join(names_a[i] for i in a) == b"".join(names_b[i] for i in b)
        return (spans(a, names_a), spans(b, names_b)) if same else ([], [])
    return run


def test_equals_all_pairs_of_ranges(spark, vocabularies, tokenize):
    rng = random.Random(17)
    marks = ["word", "ing", " ", " ", "\n", "  ", "é", "日本", "🙂", "12", "don't", "<|endoftext|>", "▁", "\0", " ", "Xq"]
    texts = ["".join(rng.choice(marks) for _ in range(rng.randint(0, 40))) for _ in range(200)]
    texts += [None, "", " ", "a▁b", "<unk>", "<s> x </s>", "é ﬁ", "x" * 3000, texts[0], texts[0]]
    rows = alignment.score_links(alignment.align_tokens(documents(spark, texts), vocabularies)).collect()
    assert len(rows) == len(texts)

    sides = [tokenize(text) for text in texts]
    linked = [[(a, b) for s, e, a in first for t, f, b in second if s < f and t < e] for first, second in sides]
    counts = Counter(pair for pairs in linked for pair in pairs)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for row in rows:
        (first, second), pairs = sides[row["doc_id"]], linked[row["doc_id"]]
        assert (row["n_a"], row["n_b"], row["n_links"]) == (len(first), len(second), len(pairs))
        assert row["n_best"] == sum(counts[p] == most[p[1]] for p in pairs)
        assert row["count_sum"] == sum(counts[p] for p in pairs)
        start, groups = 0, []
        for end in sorted({e for _, e, _ in first} & {e for _, e, _ in second}):
            groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in (first, second)))
            start = end
        assert (row["groups"], row["n_groups"]) == (";".join(groups), len(groups))


def test_long_texts_are_cut_without_changing_their_ids(vocabularies, tokenize, monkeypatch):
    monkeypatch.setattr(alignment, "PIECE_CHARS", 50)
    rng = random.Random(19)
    text = "".join(rng.choice(["word", "ing", " ", " ", "\n", "  ", "é", "12", "th", "\x1c", "\u3000"]) for _ in range(3000))
    tokenizers = alignment._Tokenizers(vocabularies)
    assert sum(1 for _ in tokenizers._b_parts(text)) > 30
    a, b = tokenizers.ids(text)
    assert (a.tolist(), b.tolist()) == tuple([i for _, _, i in side] for side in tokenize(text))


def test_sparse_product_equals_dense():
    rng = np.random.default_rng(23)

    def draw(rows, columns):
        dense = rng.random((rows, columns)) < 0.3
        at = np.nonzero(dense)
        return dense, alignment.Matrix(np.searchsorted(at[0], np.arange(rows + 1)), at[1], columns)

    def full(matrix):
        out = np.zeros((len(matrix.starts) - 1, matrix.width), dtype=bool)
        out[matrix.row_ids(), matrix.columns] = True
        return out

    for shape in ((5, 7, 4), (1, 1, 1), (0, 3, 2), (6, 2, 9)):
        (left, a), (right, b) = draw(*shape[:2]), draw(*shape[1:])
        assert np.array_equal(full(a.times(b)), left @ right)
        assert np.array_equal(full(a.transpose()), left.T)


def test_missing_ids_repeated_rows_and_empty_tables(spark, vocabularies):
    frame = documents(spark, ["one two", "one two", None], ids=[3, 3, None])
    rows = alignment.score_links(alignment.align_tokens(frame, vocabularies)).collect()
    assert sorted((r["doc_id"] or 0, r["n_a"], r["count_sum"]) for r in rows) == [(0, 0, 0), (3, 2, 4), (3, 2, 4)]
    assert alignment.score_links(alignment.align_tokens(documents(spark, []), vocabularies)).count() == 0
