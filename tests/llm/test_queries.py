"""The jobs over a folder of tables, with their production settings, equal plain Python versions of what they promise."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from deskpulse.llm import queries
from deskpulse.sources.tables import read_table
from tests.llm.test_contamination import words_of
from tests.llm.test_near_duplicates import groups_of, slow_simhash
from tests.llm.test_repeats import slow_repeats
from tests.llm.test_resampling import slow_resample

SPACES = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}


@pytest.fixture(scope="module")
def items(spark, folder) -> list[tuple]:
    return [(r.item_id, r.text or "") for r in read_table(spark, folder, "benchmark").collect()]


@pytest.fixture(scope="module")
def ids(texts) -> dict[int, list[int]]:
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {doc: library.encode(text, add_special_tokens=False).ids for doc, text in texts.items()}


def by_doc(found) -> dict[int, object]:
    rows = found.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def test_document_tokens(spark, folder, texts, ids):
    got = {d: tuple(r)[1:] for d, r in by_doc(queries.document_tokens(spark, folder)).items()}
    assert got == {d: (len(t.encode()), len(ids[d]), len(ids[d]) > 1024) for d, t in texts.items()}


def test_packed_sequences(spark, folder, ids):
    rows = queries.packed_sequences(spark, folder).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for doc, own in pieces.items():
        tokens, at = [*ids[doc], 0], 0
        for n, r in enumerate(sorted(own, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, at) and (r.length == 2048 or n == 0)
            assert r.ids_crc32 == crc32(np.array(tokens[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(tokens) and (len(own) == 1 or at > 2048)
    for place in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(place))]).tolist()
        assert [at for at, _ in sorted(place)] == ends[:-1] and ends[-1] <= 2048
    assert len(places) <= 1.05 * sum(r.length for r in rows) / 2048 + 1


def test_contaminated_documents(spark, folder, texts, items):
    windows = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(item)
    sizes = {len(w) for w in windows}
    got = by_doc(queries.contaminated_documents(spark, folder))
    for doc, text in texts.items():
        words, hit, found = words_of(text), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if held := windows.get(tuple(words[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= held
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert tuple(got[doc]) == (doc, len(words), len(hit), len(found), digest, bool(hit))


def test_near_duplicate_documents(spark, folder, texts):
    docs = sorted(texts)
    prints = [slow_simhash(texts[d]) for d in docs]
    want = {d: (f"{p:016x}", docs[g]) for d, p, g in zip(docs, prints, groups_of(prints))}
    assert {d: tuple(r)[1:] for d, r in by_doc(queries.near_duplicate_documents(spark, folder)).items()} == want


def test_documents_without_repeats(spark, folder, texts):
    want = {d: (n, n - len(kept.split(" ") if kept else []), hashlib.sha256(kept.encode()).hexdigest())
            for d, n, kept in slow_repeats(list(texts.items()), 20)}
    assert {d: tuple(r)[1:] for d, r in by_doc(queries.documents_without_repeats(spark, folder)).items()} == want


def test_resampled_documents(spark, folder, texts, items):
    got = [tuple(r) for r in queries.resampled_documents(spark, folder).collect()]
    assert sorted(got, key=lambda r: r[0]) == sorted(slow_resample(list(texts.items()), [t for _, t in items]), key=lambda r: r[0])


def test_rated_documents(spark, folder, texts):
    for doc, r in by_doc(queries.rated_documents(spark, folder)).items():
        words = re.findall(SPACES, texts[doc])
        lines = [line for line in texts[doc].split("\n") if re.search(SPACES, line)]
        triples = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[doc])), len(lines) - len(set(lines)), len(again), failed)
        assert not (failed and r.kept)


def test_sharded_documents(spark, folder, texts):
    shards = defaultdict(list)
    for doc, r in by_doc(queries.sharded_documents(spark, folder)).items():
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(texts[doc].encode()) + 1, crc32(texts[doc].encode()), "bytes", None)
        shards[r.shard].append(r)
    assert set(shards) <= set(range(16))
    for rows in shards.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))


def test_judged_and_archived_pages(spark, folder):
    pages = {r.page_id: r for r in read_table(spark, folder, "pages").collect()}
    rules = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow", ("net", "/es/"): "block",
             ("net", "/fr/"): "block"}
    for r in queries.judged_pages(spark, folder).collect():
        found = re.search(r"://([^/?#]*)([^?#]*)", pages[r.page_id].url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h), len(p), h + p, v) for (h, p), v in rules.items() if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (r.host, r.path) == (host, path)
        if fits:
            assert (r.rule, r.verdict) == max(fits)[2:]
        else:
            assert r.rule is None
    first: dict[bytes, int] = {}
    for page in sorted(pages):
        first.setdefault((pages[page].html or "").encode(), page)
    got = queries.archived_pages(spark, folder).collect()
    assert len(got) == len(pages)
    for r in got:
        body = (pages[r.page_id].html or "").encode()
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        earlier = None if first[body] == r.page_id else first[body]
        assert tuple(r)[1:5] == (len(body), digest, "revisit" if earlier is not None else "response", earlier)


def test_pipeline(spark, folder, texts):
    docs = read_table(spark, folder, "documents")
    rated = {r.doc_id for r in queries.rated_documents(spark, folder).collect() if r.kept}
    good = corpus_pipeline.keep_good(spark, docs, folder)
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} == rated
    single = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    groups = queries.near_duplicate_documents(spark, folder).collect()
    assert single.columns == docs.columns and sorted(r.doc_id for r in single.collect()) == sorted({r.component_id for r in groups})
    clean = corpus_pipeline.drop_contaminated(spark, docs, folder)
    hits = queries.contaminated_documents(spark, folder).collect()
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {r.doc_id for r in hits if not r.contaminated}
    private = corpus_pipeline.replace_personal_data(spark, docs, folder)
    assert private.columns == docs.columns
    assert {r.doc_id: r.text for r in private.collect()} == {r.doc_id: r.text for r in queries.pseudonymised_documents(spark, folder).collect()}
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed and packed <= rated & {r.doc_id for r in hits if not r.contaminated}


def test_licensed_documents(spark, folder, texts):
    assert by_doc(queries.licensed_documents(spark, folder)).keys() == texts.keys()
