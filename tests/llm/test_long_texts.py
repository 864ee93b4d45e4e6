"""Long and odd texts take time and memory in proportion to their length; all texts are made up."""

import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa

from dealclock.llm import text_arrays, toxicity
from dealclock.llm.license_scan import PHRASES, compiled_rules, find_licenses, phrase_places, word_numbers
from dealclock.llm.text_arrays import whitespace_words, words_of


def test_word_codes_do_not_depend_on_pieces(monkeypatch):
    texts = pa.array(["größe and   words " * 40, None, "x" * 300 + " y", "", " "])
    want = [w.codes.tolist() for w in words_of(texts, whitespace_words(), 1 << 20)]
    monkeypatch.setattr(text_arrays, "SLICE_BYTES", 50)
    assert [w.codes.tolist() for w in words_of(texts, whitespace_words(), 1 << 20)] == want


def test_words_of_a_long_text_take_little_memory():
    text = pa.array(["some words of a long text " * 800_000])  # 20 MB
    tracemalloc.start()
    n = sum(len(w.codes) for w in words_of(text, whitespace_words()))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 4_800_000 and peak < 15 * 20_800_000


def test_text_full_of_license_names_is_scanned_fast():
    text = b"under the mit license and apache license version 2 here " * 20_000
    began = time.process_time()
    places = phrase_places(text.rstrip(), PHRASES)
    finds = find_licenses(text.rstrip(), compiled_rules())
    numbers = word_numbers(text, [at for at, _ in places])
    assert time.process_time() - began < 10 and len(finds) >= 40_000 and len(places) == 40_000
    assert sorted(numbers)[:4] == [0, 5, 10, 15]


def test_rows_of_signs_are_read_fast():
    model = toxicity.CharacterModel(np.zeros(toxicity.A ** toxicity.CONTEXT, np.int32), np.full((1, toxicity.A), -3.0, np.float32))
    began = time.process_time()
    for row in ("#" * 10_000, "*#" * 5_000, "%" * 800 + "a"):
        assert len(toxicity.restore(row, model)) <= toxicity.HIDDEN + 1
    assert time.process_time() - began < 5
    assert re.fullmatch("b[aeiou]{5}d", toxicity.restore("b*****d", model))
