import hashlib
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from tracerlens.llm import alignment, queries
from tracerlens.llm.pair_index import PairIndex, build_block


@pytest.fixture(scope="module")
def models():
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def tokens_of(text, models):
    """(id, bytes) of all tokens of both, by the libraries' own tables."""
    value = alignment.byte_of_character()
    a = [(i, bytes(value[c] for c in models[0].id_to_token(i))) for i in models[0].encode(" " + text, add_special_tokens=False).ids]
    piece = lambda i: models[1].id_to_piece(i)
    b = [(i, bytes([int(piece(i)[3:5], 16)]) if models[1].is_byte(i) else piece(i).replace("▁", " ").encode()) for i in models[1].encode(text)]
    spelled = [b"".join(t for _, t in x) == (" " + text).encode() for x in (a, b)]
    return (a, b) if text and all(spelled) else ([], [])


def brute(rows, models):
    """Compare every two tokens whose bytes may overlap, text by text."""
    linked, groups = [], []
    for _, text in rows:
        a, b = tokens_of(text or "", models)
        places = [np.cumsum([0] + [len(t) for _, t in x]).tolist() for x in (a, b)]
        links, j = [], 0
        for i, (id_a, _) in enumerate(a):
            while places[1][j + 1] <= places[0][i]:
                j += 1
            k = j
            while k < len(b) and places[1][k] < places[0][i + 1]:
                links.append((id_a, b[k][0]))
                k += 1
        linked.append(links)
        cuts = sorted(set(places[0][1:]) & set(places[1][1:]))
        inside = lambda x, p, low, high: ",".join(str(i) for (i, _), at in zip(x, p) if low <= at < high)
        groups.append(";".join(f"{inside(a, places[0], low, high)}|{inside(b, places[1], low, high)}" for low, high in zip([0, *cuts], cuts))
                      if len(cuts) < 2000 else None)
    count = Counter(pair for links in linked for pair in set(links))
    best = Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return [(doc_id, len({*links}) and len(tokens_of(text, models)[0]), len(links), sum(count[x] == best[x[0]] for x in links),
             sum(count[x] for x in links), g) for (doc_id, text), links, g in zip(rows, linked, groups)]


def same(docs, models):
    want = brute([(r.doc_id, r.text) for r in docs.collect()], models)
    found = alignment.align(docs).collect()
    order = lambda rows: sorted(rows, key=str)
    assert order((r.doc_id, r.n_a, r.n_links, r.n_best, r.count_sum) for r in found) == order(w[:5] for w in want)
    short = {w[5] for w in want if w[5] is not None}
    assert short <= {r.groups for r in found}
    for r in found:
        parts = [g.split("|") for g in r.groups.split(";")] if r.groups else []
        assert r.n_groups == len(parts) and r.n_links == r.n_a + r.n_b - r.n_groups
        assert [sum(len(p[i].split(",")) for p in parts) for i in (0, 1)] == [r.n_a, r.n_b]


ODD = ["a", " ", "  two  gaps ", "é😀ǘ", "<|endoftext|> <s> </s> <unk>", "under▁line", "\n\n\ttab\x00\x7f", "don't we'll 123 4567 !!??", "ñandú naïve Größe", "한국어 عربى"]


def test_equals_comparing_all_tokens(spark, odd_docs, no_docs, models):
    same(odd_docs, models)
    same(spark.createDataFrame([(i % 7 or None, t) for i, t in enumerate(ODD * 3)], "doc_id long, text string").repartition(5), models)
    assert alignment.align(no_docs).count() == 0
    assert [tuple(r) for r in alignment.align(odd_docs.where("text = ''")).collect()] == [(4, 0, 0, 0, 0, 0, 0, "")]


def test_several_ranges_of_pairs(spark, odd_docs, models, monkeypatch):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", 300)
    monkeypatch.setattr(alignment, "PAIRS_PER_BLOCK", 40)
    monkeypatch.setattr(alignment, "TOKENS_AT_ONCE", 100)
    monkeypatch.setattr(alignment, "PIECE", 64)
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    same(odd_docs.where("doc_id < 8"), models)


def test_stored_ids_take_two_bytes_each(spark, monkeypatch):
    tables, store = {}, alignment.stored
    monkeypatch.setattr(alignment, "stored", lambda df, purpose: tables.setdefault(purpose, store(df, purpose)))
    found = alignment.align(spark.createDataFrame([(i, t) for i, t in enumerate([*ODD, None, ""])], "doc_id long, text string"))
    held = {r.doc_id: r for r in tables["aligned-tokens"].collect()}
    for r in found.collect():
        assert (len(held[r.doc_id].a), len(held[r.doc_id].b)) == (2 * r.n_a, 2 * r.n_b)


def test_query_on_all_documents(spark, sf001, models):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    found = {r.doc_id: r for r in queries.token_alignment(spark, sf001).collect()}
    assert len(found) == len(rows)
    for doc_id, n_a, n_links, n_best, count_sum, groups in brute(rows, models):
        r = found[doc_id]
        assert (r.n_a, r.n_links, r.n_best, r.count_sum) == (n_a, n_links, n_best, count_sum)
        assert groups is None or r.groups_sha256 == (groups and hashlib.sha256(groups.encode()).hexdigest())


def test_long_gaps(models):
    use = alignment.tokenizers(models[0].to_str(), models[1].serialized_model_proto())
    text = "a" + " " * 1_000_000 + "b"
    assert use.encode(text)[0].tolist() == models[0].encode(" " + text, add_special_tokens=False).ids


def test_merges_give_the_ids_of_the_library(models):
    """Made-up texts of pieces, any characters and gaps, encoded without the slower library."""
    use, pick = alignment.Tokenizers(models[0].to_str(), models[1].serialized_model_proto()), random.Random(1)
    use.b = None
    pieces = [models[1].id_to_piece(i).replace("▁", " ") for i in range(259, len(models[1]))]
    character = lambda: chr(pick.choice([pick.randrange(0x80), pick.randrange(0x800), pick.randrange(0x800, 0xD800), pick.randrange(0xE000, 0x110000)]))
    makers = [lambda: pick.choice(pieces), character, lambda: pick.choice("aeinrst  \n"), lambda: " " * pick.randrange(40) + pick.choice("a\t\xa0é")]
    texts = ["".join(makers[i % 4]() for _ in range(pick.randrange(1, 40))) for i in range(4000)]
    for text in [*ODD, *texts, "ab" * 3000, "日本語中文的" * 500, " " * 5000]:
        if "▁" not in text:
            assert use.encode(text)[1].tolist() == models[1].encode(text)


def test_models_that_merges_cannot_follow_use_the_library(models):
    def squeezes(spec):
        spec.normalizer_spec.remove_extra_whitespaces = True

    def has_own_symbol(spec):
        spec.pieces[5000].type = spec.pieces[5000].USER_DEFINED

    def has_equal_scores(spec):
        spec.pieces[5000].score = spec.pieces[5001].score

    def has_pieces_out_of_reach(spec):
        for piece in spec.pieces:
            piece.score = -piece.score

    for change in (squeezes, has_own_symbol, has_equal_scores, has_pieces_out_of_reach):
        spec = sentencepiece_model_pb2.ModelProto.FromString(models[1].serialized_model_proto())
        change(spec)
        use = alignment.Tokenizers(models[0].to_str(), spec.SerializeToString())
        text = "some plain words, nothing else"
        assert use.merged_b is None
        assert use.encode(text)[1].tolist() == SentencePieceProcessor(model_proto=spec.SerializeToString()).encode(text)


def test_index_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 20_000))
    block = keys % 3
    index = PairIndex.of(pd.concat([build_block(pd.DataFrame({"block": i, "key": keys[block == i]})) for i in (2, 0, 1)]))
    found = index.find(keys, block)
    assert sorted(found) == list(range(len(keys))) and (index.keys[found] == keys).all()
    others = np.setdiff1d(np.arange(50_000), keys)
    assert (index.find(others, others % 3) == -1).all()
