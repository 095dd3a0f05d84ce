"""Very long white space and secrets, and toxic neighbours against a comparison with all examples."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from barhouse.llm import bpe_codec, surrogates, toxicity


@pytest.fixture(scope="module")
def encoding():
    return bpe_codec.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize("space", [" " * 60_000, "\n" * 60_000 + " ", "\t \n　" * 20_000, "\x1c" * 60_000])
def test_long_white_space_keeps_its_ids(encoding, space):
    for text in (space, f"a{space}", f"{space}b", f"{space}!{space}", f"x y {space}ab cd{space}\n"):
        assert bpe_codec.encode(encoding, text) == encoding.encode_ordinary(text)


def test_millions_of_blanks(encoding):
    text = "a" + " " * 2_000_000 + "b"
    assert encoding.decode_bytes(bpe_codec.encode(encoding, text)) == text.encode()


def test_long_secrets_and_names_are_replaced():
    # Made-up secrets and names.
    keyed = surrogates.Keyed(b"key")
    for text in ("token = " + "aB3" * 40_000, "Dr. K" + "e" * 9_000, "token = " + "ab12" * 5_000):
        made, found = surrogates.replace_entities(text, keyed)
        assert len(found) == 1 and len(made) == len(text) and made != text
    others = {surrogates.surrogate(keyed, "secret", "x" * 70 + end) for end in ("aaaaaaaa", "aaaaaaab", "baaaaaaa")}
    assert len(others) == 3


def test_session_key_is_secret_and_stable(spark):
    before = spark.conf.get("spark.barhouse.surrogateKey", None)
    spark.conf.unset("spark.barhouse.surrogateKey")
    keys = [surrogates.session_key(spark), surrogates.session_key(spark)]
    spark.conf.unset("spark.barhouse.surrogateKey")
    assert keys[0] == keys[1] != surrogates.session_key(spark) and len(keys[0]) == 64
    if before is not None:
        spark.conf.set("spark.barhouse.surrogateKey", before)


def test_neighbours_are_those_of_all_examples(spark):
    """Made-up texts in two vocabularies; "numpty" and its forms stand for insults."""
    rng = random.Random(4)
    words = [[f"{start}{int(rng.paretovariate(0.7))}" for _ in range(500)] for start in ("wort", "mot")]
    texts = [" ".join(rng.choices(words[i % 2], k=rng.randint(1, 80)) + ["numpties"] * (i % 5 == 0)) for i in range(900)]
    texts += [texts[0], "", "É é", "unheard"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(700)], "doc_id long, toxic int")
    model = toxicity.fit(documents, labels, neighbours=7)
    vectors = [list(toxicity._vectors(pa.array(t), model.terms, model.factors, model.unseen)) for t in (texts, [texts[i] for i in model.ids])]
    dense = [np.zeros((len(v), len(model.terms))) for v in vectors]
    for matrix, sparse in zip(dense, vectors):
        for row, (at, weights) in zip(matrix, sparse):
            row[at] = weights
    everything = dense[0] @ dense[1].T
    for row, near in zip(everything, toxicity.nearest_examples(model, vectors[0])):
        expected = np.sort(row[row > 1e-6])[::-1][:7]
        assert np.allclose([cosine for cosine, _ in near], expected, atol=2e-6)
        assert all(abs(row[place] - cosine) < 2e-6 for cosine, place in near)
    scores = {r.doc_id: r.score for r in toxicity.score_documents(documents, model).select("row.doc_id", "score").collect()}
    assert all((scores[i] > 0.5) == (i % 5 == 0) for i in range(700, 900)) and scores[901] < 0.5
    assert toxicity.score_documents(documents.limit(0), model).collect() == []
