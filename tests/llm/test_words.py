import random

import numpy as np
import pyarrow as pa

from storeline.llm.words import FOLDED, PLAIN, split_words
from tests.llm.texts import FOLD, WORD, odd_texts, prose


def test_words_and_codes_match_the_pattern():
    rng = random.Random(1)
    texts = odd_texts() + [prose(rng, rng.randrange(3000)) for _ in range(60)]
    for letters, fold in ((PLAIN, {}), (FOLDED, FOLD)):
        words = split_words(pa.array(texts), letters)
        expected = [WORD.findall((t or "").translate(fold)) for t in texts]
        assert np.diff(words.first).tolist() == [len(e) for e in expected]
        codes = {}
        for word, code in zip([w for e in expected for w in e], words.code.tolist()):
            assert codes.setdefault(word, code) == code
        assert len(set(codes.values())) == len(codes)


def test_sliced_columns_keep_their_own_texts():
    column = pa.array(["a b", "c", None, "d e f"])
    assert np.diff(split_words(column.slice(1, 3), PLAIN).first).tolist() == [1, 0, 3]
