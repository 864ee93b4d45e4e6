"""Language, toxicity, license and benchmark scans on made-up texts."""

import itertools
import random
from re import _parser

import numpy as np
import pyarrow as pa
import pytest

from dealclock.llm import decontaminate, language_id, license_scan, toxicity
from dealclock.llm.text_arrays import alphanumeric_words, words_of

WORDS = {"en": "the house and this with thing other which".split(), "de": "das und nicht eine schöne zeit über ich".split(),
         "ru": "это дом который очень хорошо время".split()}


def test_language(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=rng.randrange(3, 60))), lang)
            for i, lang in enumerate(list(WORDS) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_id.fit_profiles(docs.filter("doc_id < 90"))
    found = language_id.identify_language(docs.filter("doc_id >= 90"), profiles, keep=["lang"]).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 %")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language_id.identify_language(odd, profiles).collect()} == {("und", 0.0)}


def test_licenses(make_docs):
    docs = make_docs(["Released UNDER the\nMIT-license; see Apache License, Version 2.0 and 3.", "GPL v3", "cc-by-nc xcc by nc"])
    rows = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word) == (13, 2, 1, 6)
    assert rows[0].base_labels == "apache-2,mit" and {"apache-2", "mit"} <= set(rows[0].labels.split(","))
    assert (rows[1].n_base, rows[1].first_word, rows[1].labels) == (0, None, "gpl-3")
    assert (rows[2].n_base, rows[2].base_labels) == (1, "cc-by-nc")
    assert all((rows[i].n_words, rows[i].labels, rows[i].score) == (0, "", 0.0) for i in (3, 4, 5))


def test_inner_find_goes():
    finds = license_scan.find_licenses(b"gnu lesser general public license version 3", license_scan.compiled_rules())
    assert [r.label for *_, r in finds] == ["lgpl-3"]


def license_labels(text):
    words = b" ".join(text.encode().translate(license_scan.NORMAL).split())
    return {r.label for *_, r in license_scan.find_licenses(words, license_scan.compiled_rules())}


def test_general_notice_hides_no_license():
    families = {"GPL": "gpl", "LGPL": "lgpl", "AGPL": "agpl", "GFDL": "gfdl", "Apache": "apache", "MIT": "mit", "X11": "mit-x11",
                "ISC": "isc", "Expat": "expat", "zlib": "zlib", "libpng": "libpng", "WTFPL": "wtfpl", "Beerware": "beerware",
                "Unlicense": "unlicense", "Boost": "boost", "PostgreSQL": "postgresql", "curl": "curl", "Python": "python",
                "Ruby": "ruby", "Artistic": "artistic", "PHP": "php", "OpenSSL": "openssl", "Vim": "vim", "BSD": "bsd",
                "MPL": "mpl", "EPL": "epl", "CDDL": "cddl", "EUPL": "eupl", "CeCILL": "cecill", "Sleepycat": "sleepycat",
                "CC0": "cc-zero", "CC-BY": "cc-by", "OFL": "ofl", "OpenRAIL": "openrail"}
    for name, label in families.items():
        assert label in license_labels(f"Licensed under the {name} license"), name
    assert "cc-zero" in license_labels("sous licence CC0")
    assert license_labels("Copyright 2020 A. Writer, ISC license, all rights reserved") == {"isc", "all-rights-reserved"}
    assert license_labels("GPL v2 with classpath exception") == {"gpl-classpath"}


def examples(parsed):
    """Texts that a parsed expression matches: each alternative, and each optional part with and without."""
    parts = []
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                parts.append([chr(value)])
            case "ANY" | "NOT_LITERAL":
                parts.append(["x"])
            case "IN":
                parts.append(["x"] if str(value[0][0]) == "NEGATE" else
                             [chr(v if str(k) == "LITERAL" else v[0]) for k, v in value])
            case "SUBPATTERN":
                parts.append(examples(value[-1]))
            case "BRANCH":
                parts.append([e for branch in value[1] for e in examples(branch)])
            case "MAX_REPEAT" | "MIN_REPEAT":
                least, most, inner = value
                parts.append(["".join(x) for n in {least, min(most, least + 1)}
                              for x in itertools.product(examples(inner), repeat=n)])
            case other:
                raise ValueError(other)
    return ["".join(x) for x in itertools.product(*parts)]


def test_keywords_lose_no_license():
    gated = license_scan.compiled_rules()
    ungated = {b"": [r for rules in gated.values() for r in rules]}
    for line in license_scan.RULES.strip().splitlines():
        if line and not line.startswith("#"):
            _, _, keyword, pattern = (x.strip() for x in line.split("|", 3))
            texts = examples(_parser.parse(pattern))
            assert [t for t in texts if keyword not in t] == [], line
            for text in {min(texts, key=len), max(texts, key=len)}:
                assert license_scan.find_licenses(text.encode(), gated) == license_scan.find_licenses(text.encode(), ungated) != []
    assert license_labels("AGPLv3") == license_labels("AGPL v3") == {"agpl-3"}
    assert license_labels("PSF license") == {"python-2"} and license_labels("zero clause BSD") == {"bsd-0"}
    assert license_labels("Open RAIL") == {"openrail"} and license_labels("for academic use only") == {"research-only"}


def test_toxicity(spark):
    # made-up insults: "grobnik" and what begins with "schlomp"
    rng = random.Random(2)
    plain = [a + b for a in ("lan", "mer", "tol", "dri", "vus") for b in ("do", "ga", "si", "pe", "nu")]
    rows = []
    for i in range(400):
        words = rng.choices(plain, k=40)
        if i % 4 == 0:
            words[3], words[20] = "grobnik", "schlomp" + rng.choice("abcdef")
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), toxicity.character_model(docs))
    tests = ["lando merga GR0BNIK tolsi schlompxy", "g r o b n i k and schlooompa", "lando merga tolsi", None, ""]
    scored = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string"), model)
    assert [r.predicted for r in scored.orderBy("doc_id").collect()] == [1, 1, 0, 0, 0]
    # letters spaced apart are read as words, also behind other ones
    for text, words in {"a g r o b n i k": "a grobnik", "m e r g a g r o b n i k": "merga grobnik", "v u s": "vus"}.items():
        assert toxicity.restore(text, model.characters) == words
    found, = toxicity.tokens_by_text(pa.array(["what m e r g a g r o b n i k"]), lambda t: t, model.characters)
    assert {"what", "merga", "grobnik"} <= set(found)
    # look-alikes count at both ends of a word, where they may also be punctuation
    for token, word in {"+olsi": "tolsi", "tols!": "tolsi", "(tolsi!": "tolsi", "grobnik!": "grobnik", "driga$$i": "drigassi",
                        "$iga": "siga", "lando$$": "landoss"}.items():
        assert word + "|" in toxicity.word_features(token, model.characters), token


def test_benchmark_leaks(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [rng.choices(vocabulary, k=rng.randrange(13, 60)) for _ in range(200)]
    docs = []
    for item in items:
        edited = item[:]
        for _ in range(len(item) // 10):
            edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
        docs.append(" ".join(rng.choices(vocabulary, k=25) + edited).title() + ".")
    documents = spark.createDataFrame([*enumerate(docs), (900, None), (901, ""), (902, " ".join(rng.choices(vocabulary, k=3000)))],
                                      "doc_id long, text string")
    benchmark = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (950, None), (951, "")],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_contamination(documents, benchmark).collect()}
    assert all(a == b for a, b in found) and len(found) >= 198


def test_benchmark_items_of_every_length():
    rng = random.Random(4)
    for length in range(1, 41):
        items = [[f"w{rng.randrange(10 ** 6)}" for _ in range(length)] for _ in range(60)]
        known = decontaminate.Benchmark.of(list(range(60)), [" ".join(x) for x in items], 3, 0.2)
        most = length // 5 if length < decontaminate.LONG else length // 10
        for places in ([], range(most), rng.sample(range(length), most), [length * (i + 1) // (most + 1) for i in range(most)]):
            texts = ["before " + " ".join("other" if i in places else w for i, w in enumerate(x)) + " after" for x in items]
            words, = words_of(pa.array(texts), alphanumeric_words())
            found = known.search(words.codes, words.bounds, 0.2)
            assert {(i, i) for i in range(60)} <= found.keys(), (length, places)


@pytest.mark.parametrize("length", [3, 4, 6, 9, 12, 14, 15, 30])
def test_walks_alone_find_copies_of_any_length(length):
    rng = random.Random(length)
    items = [[f"w{rng.randrange(10 ** 6)}" for _ in range(length)] for _ in range(200)]
    known = decontaminate.Benchmark.of(list(range(200)), [" ".join(x) for x in items], 9, 0.2)
    known.tables = {k: v for k, v in known.tables.items() if k[0] == "walk"}
    edited = [x[:length // 2] + ["other"] + x[length // 2 + 1:] for x in items]
    for texts, least in ((items, 200), (edited, 190 if length > 8 else 0)):
        words, = words_of(pa.array(["before " + " ".join(x) + " after" for x in texts]), alphanumeric_words())
        found = known.search(words.codes, words.bounds, 0.2)
        assert len({(i, i) for i in range(200)} & found.keys()) >= least


def fewest_edits(item: list[str], text: list[str]) -> int:
    """Edits from `item` to the closest part of `text`, word by word."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j - 1] + (word != other), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


@pytest.mark.parametrize("pass_words", [10 ** 6, 60])
def test_contamination_equals_brute_force(spark, monkeypatch, pass_words):
    monkeypatch.setattr(decontaminate, "PASS_WORDS", pass_words)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    items = [rng.choices(words, k=length) for length in (1, 2, 3, 5, 6, 8, 11, 14, 15, 20, 33)]
    items += [items[4], items[9], items[9]]  # equal texts under ids of their own
    texts = []
    for i in range(60):
        part = list(rng.choice(items))
        for _ in range(len(part) // 10):
            at = rng.randrange(len(part))
            part[at:at + 1] = rng.choice([[], ["new"], [part[at], "more"]])
        texts.append(rng.choices(words, k=rng.randrange(30)) + part + rng.choices(words, k=rng.randrange(30)))
    docs = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(texts)), (60, ""), (61, None)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (50, ""), (51, None)],
                                      "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in decontaminate.find_contamination(docs, benchmark).collect()}
    edits = {(d, i): fewest_edits(x, t) for d, t in enumerate(texts) for i, x in enumerate(items)}
    assert got == {k: n for k, n in edits.items() if n <= len(items[k[1]]) * 0.2}


def test_edit_distance():
    item = np.arange(10)
    text = np.array([77, 0, 1, 2, 55, 3, 4, 6, 7, 8, 9, 88])  # one word more and one less
    assert decontaminate.edit_distance(item, text, 3) == 2
