"""Words, packed ids and the FM-index against plain Python."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourglass.llm.fm_index import FMIndex
from hourglass.llm.packed_ids import pack, unpack
from hourglass.llm.words import split_words

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="ab é\n\t.", max_size=30)), max_size=8)


@given(TEXTS)
@settings(max_examples=60, deadline=None)
def test_words_and_runs(texts):
    words = split_words(pa.array(texts, pa.string()))
    expected = [(i, w) for i, text in enumerate(texts) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    content = words.data.tobytes()
    found = [(int(t), content[a:b].decode()) for t, a, b in zip(words.text, words.start, words.end)]
    assert found == expected
    # Equal runs have equal fingerprints, different ones do not.
    first, keys = words.runs(2)
    pairs = [(expected[i][1], expected[i + 1][1]) for i in first]
    assert len(set(keys.tolist())) == len(set(pairs))


@given(st.lists(st.integers(0, 2**32 - 1), max_size=400), st.integers(0, 400), st.integers(0, 400))
@settings(max_examples=60, deadline=None)
def test_packed_ids_round_trip(values, first, last):
    stream = pack(np.array(values, np.uint32))
    assert unpack(stream).tolist() == values
    assert unpack(stream, first, last).tolist() == values[first:last]


@pytest.mark.parametrize("seed", range(5))
def test_fm_index_finds_every_occurrence(seed):
    rng = np.random.default_rng(seed)
    sequence = rng.integers(1, 4, 200)
    phrases = np.array([[-1, 1, 2], [1, 2, 3], [3, 3, 3], [-1, -1, 2]])
    index = FMIndex(sequence, 5)
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        wanted = phrase[phrase >= 0].tolist()
        places = [i for i in range(200) if sequence[i : i + len(wanted)].tolist() == wanted]
        assert sorted(index.locate(np.arange(low, max(low, high))).tolist()) == places
