"""Token ids against the best of all segmentations, exact round trips, and chunked against whole encoding."""

import pytest

from tests.llm.corpus import corpus, documents
from trendwatch.llm.tokens import (
    GROUP_CHARS,
    IMPOSSIBLE,
    SPACE,
    decode_tokens,
    edge_states,
    encode_documents,
    escape,
    load_vocabulary,
    read_model,
    transfer_matrix,
)


@pytest.fixture(scope="module")
def model():
    return read_model()


def total(vocabulary, ids):
    """Score of a segmentation; bytes count as unknown characters, by their first byte."""
    score = 0
    for i in ids:
        piece = vocabulary.library.id_to_piece(int(i))
        score += vocabulary.scores.get(piece, vocabulary.unknown if vocabulary.pieces[i][0] & 0xC0 != 0x80 else 0)
    return score


def best_total(vocabulary, escaped):
    """Highest score of any segmentation, tried piece by piece."""
    best = [0]
    for end in range(1, len(escaped) + 1):
        ways = [best[end - 1] + vocabulary.unknown]
        for start in range(max(end - vocabulary.longest, 0), end):
            score = vocabulary.scores.get(escaped[start:end], IMPOSSIBLE)
            if score > IMPOSSIBLE:
                ways.append(best[start] + score)
        best.append(max(ways))
    return best[-1]


def test_no_segmentation_is_better(model):
    vocabulary = load_vocabulary(model)
    for _, text in corpus():
        if text and len(text) < 5000:
            escaped = SPACE + escape(text)
            ids = vocabulary.encode(escaped)
            assert vocabulary.decode(ids) == text
            assert total(vocabulary, ids) == pytest.approx(best_total(vocabulary, escaped), rel=1e-7)


@pytest.mark.parametrize("size", [1, 3, 17, 40])
def test_chunks_reach_the_score_of_the_whole(model, size):
    vocabulary = load_vocabulary(model)
    for text in ("internationalisation" * 6, "a b  c    d\n\n   the end of the world", "ééé naïve 😀😀 ▁ x" * 4, "x" * 90):
        whole = SPACE + escape(text)
        starts = range(0, len(whole), size)
        matrices = [transfer_matrix(vocabulary, whole[a : a + size], whole[a + size : a + size + vocabulary.longest - 1])
                    for a in starts]
        edges = edge_states(matrices)
        assert edges[0] == edges[-1] == 0
        ids = [i for a, enter, leave in zip(starts, edges, edges[1:], strict=False)
               for i in vocabulary.encode(whole[a + enter : min(a + size, len(whole)) + leave])]
        assert vocabulary.decode(ids) == text
        assert total(vocabulary, ids) == total(vocabulary, vocabulary.encode(whole))


def test_documents_come_back(spark, model):
    rows = corpus() + [(500, "▁ literal ▁"), (500, "▁ literal ▁"), (None, "no id")]
    encoded = encode_documents(documents(spark, rows), model, chunk=200)
    result = encoded.withColumn("text", decode_tokens(spark, model, encoded["token_ids"])).collect()
    key = lambda pair: (pair[0] or -1, pair[1])
    assert sorted(((r.doc_id, r.text) for r in result), key=key) == sorted(((i, t or "") for i, t in rows), key=key)
    assert encoded.columns == ["doc_id", "lang", "source", "n_chars", "component", "size", "token_ids"]
    assert encode_documents(documents(spark, []), model).count() == 0


def test_new_words_of_many_texts_are_segmented_together(model):
    vocabulary = load_vocabulary(model)
    texts = [SPACE + escape(text) if text else "" for _, text in corpus()]
    one_by_one = [vocabulary.encode(text).tolist() for text in texts]
    vocabulary.known.clear()
    calls, library = [], vocabulary.library

    class Counted:
        def encode(self, words, **options):
            calls.append(len(words))
            return library.encode(words, **options)

    vocabulary.library = Counted()
    assert [ids.tolist() for ids in vocabulary.encode_all(texts)] == one_by_one
    assert len(calls) <= 1 + sum(map(len, texts)) // GROUP_CHARS < len(texts)
