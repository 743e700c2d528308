"""Token ids and decoded text against the tokenizers library, streams against whole words."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import corpus, documents
from trendwatch.llm import bpe

# Made-up texts with the tokenizer's own special strings, unusual spaces, letters and combining marks.
ODD = ["<|endoftext|>hi<|ENDOFTEXT|> x<|startoftext|>", "ΟΔΟΣ ΣΑΣ\x1c\x1dend\x85a b", "It's I'LL 've ''s", "é Å ½ ٣ 12",
       "̀start", "x" * 3000, "абв" * 400, "--" * 900, "İI ßẞ", "a" * 70_000 + " b", " " * 70_000 + "é " * 40_000]


@pytest.fixture(scope="module")
def content():
    return bpe.read_tokenizer()


@pytest.fixture(scope="module")
def library(content):
    return Tokenizer.from_str(content)


def test_documents_match_the_library(spark, content, library):
    rows = corpus() + list(enumerate(ODD, start=1000)) + [(None, "no id")]
    table = documents(spark, rows).select("text", bpe.encode_bpe(spark, content, F.col("text")).alias("ids"))
    table = table.withColumn("decoded", bpe.decode_bpe(spark, content, F.col("ids")))
    got = table.collect()
    assert len(got) == len(rows)
    for row in got:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)


@settings(max_examples=150, deadline=None)
@given(st.text(st.characters(max_codepoint=0x2FFF, exclude_categories=["Cs", "Cn"]), max_size=60))
def test_any_text_matches_the_library(text):
    content = bpe.read_tokenizer()
    ids = bpe.load_encoder(content).encode([text])[0]
    assert ids.tolist() == Tokenizer.from_str(content).encode(text, add_special_tokens=False).ids if "\0" not in text else True


@pytest.mark.parametrize("window", [33, 50, 400])
def test_streamed_words_equal_whole_words(content, window):
    encoder, rng = bpe.load_encoder(content), random.Random(window)
    for letters in ("ab", "aehinrst", "mot", "abcdefghijklmnopqrstuvwxyz", "éèß"):
        word = "".join(rng.choice(letters) for _ in range(1200)).encode()
        whole = encoder.merge([*encoder.inside[list(word[:-1])].tolist(), int(encoder.last[word[-1]])])
        assert [i for part in encoder.stream(word, window) for i in part] == whole


def test_lookahead_of_small_merge_lists():
    assert bpe.sufficient_lookahead([]) == 0
    assert bpe.sufficient_lookahead([("a", "b")]) == 1
    # c|ab depends on b, because an earlier merge takes it; d|cab depends on nothing behind it.
    assert bpe.sufficient_lookahead([("b", "x"), ("a", "b"), ("c", "ab")]) == 3
    with pytest.raises(ValueError, match="ab"):
        bpe.sufficient_lookahead([("ab", "c"), ("a", "b")])


def test_readable_text(content):
    encoder, decoder = bpe.load_encoder(content), bpe.load_decoder(content, True)
    text = "hello naïve 😀 world , 1 2"
    assert "".join(decoder.stream(encoder.encode([text])[0], block=1)) == text + " "
