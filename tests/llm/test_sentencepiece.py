import hashlib
import os

import pytest
import sentencepiece as library
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tracerlens.llm import sentencepiece

TEXTS = ["", " ", "plain text", "  two  spaces \n", "ﬁne ① Ｆｕｌｌ　width ½ é ㍿ end ", "▁ already", "한글 한",
         "emoji 😀‍😀", "　", "a\u0000b", "ﬁ", "x" * 300 + " ﬃ"]


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return sentencepiece.read_model()


def with_rule(model, rule, squeeze):
    """The model with another rule's compiled character map."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    other = sentencepiece_model_pb2.ModelProto.FromString(
        library.SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
    spec.normalizer_spec.precompiled_charsmap = other.normalizer_spec.precompiled_charsmap
    spec.normalizer_spec.remove_extra_whitespaces = squeeze
    return spec.SerializeToString()


@pytest.mark.parametrize("rule,squeeze", [(None, False), ("nfkc", False), ("nmt_nfkc", True), ("nfkc_cf", False)])
def test_alignment_equals_the_library(model, rule, squeeze):
    use = sentencepiece.Encoder(with_rule(model, rule, squeeze) if rule else model)
    for text in TEXTS:
        normal, _ = use.normalise(text)
        assert normal.decode() == use.library.normalize(text), text
        ids, spans = use.encode(text)
        assert ids == use.library.encode(text)
        assert (spans[:, 0] <= spans[:, 1]).all() and (spans[1:, 0] == spans[:-1, 1]).all()
        if not squeeze and ids:
            assert (spans[0, 0], spans[-1, 1]) == (0, len(text.encode()))


def test_plain_pieces_are_their_spans(model):
    text = "Größe 12, naïve 😀 words\nand more"
    ids, spans = sentencepiece.Encoder(model).encode(text)
    names = library.SentencePieceProcessor(model_proto=model)
    for i, (a, b) in list(zip(ids, spans))[1:]:
        piece = names.id_to_piece(i)
        source = text.encode()[a:b]
        assert source == (bytes([int(piece[3:5], 16)]) if names.is_byte(i) else piece.replace("▁", " ").encode())


def test_all_documents(spark, odd_docs, no_docs, model, sf001):
    use = library.SentencePieceProcessor(model_proto=model)
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for docs in (odd_docs, spark.read.parquet(f"{sf001}/documents.parquet")):
        got = docs.select("text", sentencepiece.round_trip(F.col("text"), model).alias("t")).select("text", "t.*").collect()
        for r in got:
            ids = use.encode(r.text or "")
            assert (r.n_tokens, r.ids_sha256) == (len(ids), digest(",".join(map(str, ids))))
            assert r.decoded_sha256 == digest(use.decode(ids)) and r.covered == len((r.text or "").encode())
    both = sentencepiece.encode(odd_docs, model, "text")
    for r in both.select("text", sentencepiece.decode(F.col("ids"), model).alias("back")).collect():
        assert r.back == (r.text or "")
    assert sentencepiece.encode(no_docs, model, "doc_id").count() == 0
