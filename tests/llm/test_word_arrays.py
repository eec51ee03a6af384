import re

import numpy as np
import pyarrow as pa

from frostline.llm.word_arrays import word_slices

TEXTS = ["The cat  the\tCAT", None, "", "  ", "é É\x0bx", "a" * 3000, "ab", "ba ab\n", "thecat"]


def test_words_are_those_of_each_text_and_equal_words_share_a_hash():
    for texts in (pa.array(TEXTS), pa.array(["skipped", *TEXTS]).slice(1), pa.array(TEXTS, pa.large_string())):
        for size in (1, 7, 10**6):
            seen, found = {}, []
            for start, stop, words in word_slices(texts, size):
                for t in range(stop - start):
                    own = slice(words.first[t], words.first[t + 1])
                    spelled = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts[own], words.ends[own])]
                    found.append(spelled)
                    for word, code in zip(spelled, words.hashes[own]):
                        word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
                        assert seen.setdefault(word, code) == code
            assert found == [re.findall(r"[^\x20\x09-\x0d]+", t or "") for t in TEXTS]
            assert len(set(map(int, seen.values()))) == len(seen)


def test_no_texts():
    assert list(word_slices(pa.array([], pa.string()))) == []
    assert [w.hashes.dtype for _, _, w in word_slices(pa.array([None], pa.string()))] == [np.uint64]
