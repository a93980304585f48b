import os
import random

from tokenizers import Tokenizer

from storeline.llm.tokens import count_tokens
from tests.llm.texts import odd_texts

PIECES = ["a", "the", " hello", " ", "  ", "\n", "\t", "'s", "'LL", "é", "漢", "🙂", "1", "²", "\x1c", "\x85", "　", "​", "<|endoftext|>", "<|", "!", "aaaa", "\0"]


def test_counts_equal_the_library(spark):
    rng = random.Random(2)
    texts = odd_texts() + ["".join(rng.choices(PIECES, k=rng.randrange(40))) for _ in range(2000)]
    texts += ["".join(rng.choices("abcdefgh", k=20_000)), "ab" * 5000, " " * 999]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(texts)], "doc_id int, text string, other string, N_TOKENS int")
    rows = count_tokens(docs).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == expected
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in texts]
    assert {r.other for r in rows} == {"kept"}
    assert count_tokens(docs.limit(0)).count() == 0
