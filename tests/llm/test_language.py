import random

from documents import by_id, documents
from mercato.llm.language import identify_language, train_language_model

# Made-up texts from two sets of syllables.
SYLLABLES = {"aa": ["the", "ing", "and", "wh"], "bb": ["ção", "que", "lh", "os"]}


def text(rng, lang, n=40):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(2)
    langs = [rng.choice(["aa", "bb"]) for _ in range(300)]
    rows = [(i, text(rng, lang), lang if i % 10 else None) for i, lang in enumerate(langs)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert model.languages == ["aa", "bb"]
    assert (model.weights == 0).mean() > 0.9
    fresh = [text(rng, langs[i], 1 + i % 9) for i in range(100)]
    odd = [None, "", "123 ?!", "\U0001f600", (text(rng, "bb") + " ") * 2000]
    got = by_id(identify_language(documents(spark, fresh + odd), model))
    assert sum(got[i]["lang_pred"] == langs[i] for i in range(100)) >= 95
    assert [got[100 + i]["lang_pred"] for i in range(5)] == ["und", "und", "und", "und", "bb"]
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_nothing_to_learn_from(spark):
    model = train_language_model(documents(spark, ["no language given"]))
    assert by_id(identify_language(documents(spark, ["words"]), model))[0]["lang_pred"] == "und"
