from documents import by_id, documents
from mercato.llm.licenses import license_places
from test_contamination import split


def test_phrases_and_notices_are_found_at_their_words(spark):
    texts = ["Intro here.\nReleased under the MIT License.\nThe MIT-license, again", "Licensed under CC BY-NC 4.0.",
             "the mit", "license of the house", None, "", "mit license mit license",
             "This work is licensed under GNU General Public License, version 3."]
    got = by_id(license_places(documents(spark, texts)))
    assert [(p["label"], p["word"]) for p in got[0]["phrases"]] == [("mit", 5), ("mit", 8)]
    assert [(b["label"], b["word"], b["n_words"], b["share"]) for b in got[0]["blocks"]] == [("mit-notice", 2, 5, 1.0)]
    assert [b["label"] for b in got[1]["blocks"]] == ["cc-by-nc-4.0"]
    assert not any(got[i]["phrases"] or got[i]["blocks"] for i in (2, 3, 4, 5))
    assert [p["word"] for p in got[6]["phrases"]] == [0, 2]
    assert [b["label"] for b in got[7]["blocks"]] == ["gpl-3.0"] and got[7]["blocks"][0]["share"] < 1
    assert [got[i]["n_words"] for i in range(len(texts))] == [len(split(t)) for t in texts]


def test_every_line_over_the_threshold_is_found(spark):
    notices = {"alpha beta gamma delta epsilon": "greek", "one two three": "count"}
    words = "alpha beta gamma delta epsilon one two three of of of".split()
    lines = [" ".join(words[j] for j in range(11) if i >> j & 1) for i in range(0, 2048, 7)]
    got = by_id(license_places(documents(spark, lines), {}, notices, threshold=0.6))
    for i, line in enumerate(lines):
        held = [(len(set(line.split()) & set(n.split())), len(n.split())) for n in notices]
        assert bool(got[i]["blocks"]) == any(s >= 0.6 * n for s, n in held), line


def test_wrapped_and_neighbouring_notices(spark):
    scattered = "Redistribution of goods. " + "we go on and on " * 20 + "use in source and binary forms with or without modification are permitted"
    texts = ["Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided",
             "Released under the MIT License. Licensed under the Apache License, Version 2.0.", "Licensed under CC BY 4.0",
             scattered.replace("binary forms", "x " * 40)]
    got = by_id(license_places(documents(spark, texts)))
    assert [[b["label"] for b in got[i]["blocks"]] for i in range(4)] == [["bsd-grant"], ["mit-notice", "apache-2.0"], ["cc-by-4.0"], []]


def test_licences_are_told_from_their_neighbours(spark):
    expected = {
        "Released under the BSD License": ["bsd-notice"], "Released under the ISC License": [],
        "Licensed under the Eclipse Public License, Version 2.0": ["epl-2.0"],
        "Licensed under the Apache License, Version 2.0": ["apache-2.0"], "Licensed under CC BY-ND 4.0": ["cc-by-nd-4.0"],
        "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa-4.0"], "Licensed under CC BY-SA 4.0": ["cc-by-sa-4.0"],
        "This work is licensed under the GNU Affero General Public License version 3": ["agpl-3.0"],
        "This work is licensed under the GNU Lesser General Public License version 3": ["lgpl-3.0"],
        "This work is licensed under the GNU General Public License version 3": ["gpl-3.0"]}
    got = by_id(license_places(documents(spark, list(expected) * 2)))
    assert [[b["label"] for b in got[i]["blocks"]] for i in range(2 * len(expected))] == [*expected.values()] * 2


def test_very_long_text_and_empty_table(spark):
    got = license_places(documents(spark, ["released " * 200_000 + "under the MIT License"])).first()
    assert got["n_words"] == 200_004 and [b["label"] for b in got["blocks"]] == ["mit-notice"]
    assert license_places(documents(spark, [])).collect() == []
