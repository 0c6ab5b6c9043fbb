"""The registered text queries, column by column, against plain Python over whole small tables."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from tracerlens.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def found(query, spark, folder, docs):
    rows = {r.doc_id: r for r in query(spark, folder).collect()}
    assert rows.keys() == docs.keys()
    return rows


def test_exact_duplicates(spark, folder, docs):
    normal = {i: re.sub("[A-Z]", lambda c: c[0].lower(), r.text or "") for i, r in docs.items()}
    groups = defaultdict(list)
    for i, text in normal.items():
        groups[text].append(i)
    for i, r in found(queries.exact_duplicates, spark, folder, docs).items():
        ids = groups[normal[i]]
        assert tuple(r) == (i, max(ids), len(ids), i == max(ids), sha(normal[i]))


def test_page_archives(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    last = {payload: i for i, payload in sorted(pages.items())}
    for r in queries.page_archives(spark, folder).collect():
        payload = pages.pop(r.page_id)
        again = len(payload) >= 1000 and last[payload] != r.page_id
        assert tuple(r)[1:] == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", last[payload] if again else None)
    assert not pages


def test_token_digests(spark, folder, docs):
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for i, r in found(queries.token_digests, spark, folder, docs).items():
        ids = model.encode(docs[i].text or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(model.decode(ids)))


def test_secret_spans(spark, folder, docs):
    rules = {"assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
             "access": (r"(AKIA[A-Z0-9]+)", 18), "hex": (r"([0-9a-f]+)", 16)}
    for i, r in found(queries.secret_spans, spark, folder, docs).items():
        spans = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, (pattern, least)) in enumerate(rules.items())
                 for m in re.finditer(pattern, docs[i].text or "") if len(m[1]) >= least]
        count = Counter(n for _, n, _ in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == (count[0], count[1], count[2])
        assert r.base_sha256 == sha(",".join(text for *_, text in sorted(spans)))


def test_repeated_passages(spark, folder, docs):
    seen, rows = set(), found(queries.repeated_passages, spark, folder, docs)
    for i in sorted(docs):
        words = WORD.findall(docs[i].text or "")
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen |= set(windows)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert tuple(rows[i]) == (i, len(words), len(gone), sha(kept))


def test_quality_counts(spark, folder, docs):
    for i, r in found(queries.quality_verdicts, spark, folder, docs).items():
        text = docs[i].text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r.kept)


def test_source_mix(spark, folder, docs):
    rows = found(queries.source_mix, spark, folder, docs)
    sizes, taken = Counter(), Counter()
    for i, r in rows.items():
        assert r.size == len(WORD.findall(docs[i].text or "")) and 0 <= r.taken <= 3 * r.size
        sizes[docs[i].source] += r.size
        taken[docs[i].source] += r.taken
    largest = max(r.size for r in rows.values())
    for i, r in rows.items():
        source = docs[i].source
        assert r.source_size == sizes[source] and r.target <= 3 * r.source_size + 1e-6 and abs(taken[source] - r.target) <= 3 * largest


@pytest.mark.parametrize("query,parts,held", [(queries.languages, 4, 2), (queries.toxic_documents, 3, 1)])
def test_learned_scores(spark, folder, docs, query, parts, held):
    for i, r in found(query, spark, folder, docs).items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % parts == held) and 0 <= r.score <= 1
        if "predicted" in r:
            assert r.predicted == (r.score >= 0.7)
        else:
            assert (r.lang_pred == "und") == (not any(c.isalpha() for c in docs[i].text or ""))
