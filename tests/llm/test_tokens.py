import os
import re
import struct
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from termweave.llm import chunked_bpe, packing, token_store, url_filter
from termweave.llm.tokenizing import text_encoder, tokenizer_file
from tests.llm.documents import odd_documents, prose

PASSAGE = prose(9, "es", 800)
TEXTS = ["", " ", "  a", "a  ", "a\n b\t\tc", "don't 's x   y", "é" * 3000, "x" * 5000, "日本語 text 12 34", PASSAGE, "Start: " + PASSAGE + "!", "a <|endoftext|> b"]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_encoders_agree_with_the_tokenizer(plain):
    encoder = text_encoder(tokenizer_file())
    chunks = chunked_bpe.ChunkEncoder(encoder)
    for text in TEXTS:
        ids = plain(text)
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids
        assert np.frombuffer(chunks.encode(text), "<u4").tolist() == ids
        assert encoder.decode(ids) == text
    # The shared passage was encoded once, but for the chunks at its ends.
    assert chunks.reused_bytes > len(PASSAGE.encode()) / 3


def test_encoded_documents(spark, plain):
    docs = odd_documents(spark)
    texts = sorted(map(plain, (r.text for r in docs.collect())))
    assert sorted(r.ids for r in chunked_bpe.encode_texts(docs, tokenizer_file()).collect()) == texts
    assert chunked_bpe.encode_texts(docs.where("false"), tokenizer_file()).isEmpty()


@pytest.mark.parametrize("n, step", [(1, 1), (5, 0), (700, 3), (3000, 900)])
def test_elias_fano_numbers(n, step):
    numbers = np.cumsum(np.random.default_rng(n).integers(0, step + 1, n))
    packed = token_store.EliasFano.of(numbers)
    places = np.random.default_rng(1).integers(0, max(n, 1), min(n, 40))
    assert packed.select(np.arange(n)).tolist() == numbers.tolist()
    assert packed.select(places).tolist() == [packed.select([i])[0] for i in places] == numbers[places].tolist()
    with pytest.raises(IndexError):
        packed.select([n])
    assert len(packed.low) + len(packed.high) <= n * (2 + np.log2(step + 1)) / 8 + 3


def test_token_store_keeps_order(spark, plain, scratch, monkeypatch):
    docs = odd_documents(spark)
    token_store.write_token_store(docs, f"{scratch}/store", tokenizer_file())
    rows = sorted(token_store.read_boundaries(spark, f"{scratch}/store").collect(), key=lambda r: r.start)
    assert len(rows) == docs.count()
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda d: (d is not None, d))
    texts, at = defaultdict(list), 0
    for r in docs.collect():
        texts[r.doc_id].append(checksum([*plain(r.text), 2]))
    for r in rows:
        assert r.start == at and r.ids_crc32 in texts[r.doc_id]
        at += r.n_tokens
    token_store.write_token_store(docs.where("false"), f"{scratch}/empty", tokenizer_file())
    assert token_store.read_boundaries(spark, f"{scratch}/empty").isEmpty()


def test_chosen_documents_come_from_the_store(spark, plain, scratch):
    docs = odd_documents(spark)
    token_store.write_token_store(docs, f"{scratch}/store", tokenizer_file())
    store = spark.read.parquet(f"{scratch}/store")
    wanted = spark.createDataFrame([(0,), (33,), (37,), (42,), (42,), (9999,), (None,)], "doc_id long")
    got = sorted((r.doc_id, r.ids) for r in token_store.read_documents(store, wanted).collect())
    assert got == sorted((r.doc_id, [*plain(r.text), 2]) for r in docs.where("doc_id in (0, 33, 37, 42)").collect())
    assert token_store.read_documents(store, wanted.where("false")).isEmpty()


def test_packed_pieces_cover_every_document(spark, plain):
    docs = odd_documents(spark).where("doc_id is null and text is null or doc_id <> 42").coalesce(1)
    rows = packing.pack_documents(docs, tokenizer_file()).collect()
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    for r in docs.collect():
        ids, at = [*plain(r.text), 1], 0
        for piece in sorted(pieces.pop(r.doc_id), key=lambda p: p.start):
            part = ids[at : at + piece.length]
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (at, len(ids), checksum(part))
            at += piece.length
        assert at == len(ids)
    assert not pieces
    open_windows = 0
    for members in windows.values():
        members.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in members]).tolist()
        assert [p.offset for p in members] == [0, *ends[:-1]] and len({(p.tier, p.step_id) for p in members}) == 1
        assert ends[-1] <= members[0].tier
        open_windows += ends[-1] < members[0].tier
    assert open_windows <= 1
    assert packing.pack_documents(docs.where("false"), tokenizer_file()).isEmpty()


def test_steps_share_the_attention_cost():
    windows = [packing.Window(1024, [(0, 0, 1024)] if i % 8 == 0 else [(0, 0, 8)] * 128) for i in range(256)]
    steps = packing.deal_to_steps(windows)
    costs = [sum(w.attention for w in step) for step in steps]
    assert [len(step) for step in steps] == [64] * 4 and max(costs) == min(costs)


def test_url_decisions(spark):
    urls = [None, "", "no-scheme.net/x", "http://a.net", "http://a.NET/x", "https://www.example.net/en/a?q=http://b.org/", "http://example.net/en",
            "http://xexample.net/en/", "http://m.example.com/de/1#t", "http://x.org/fr/", "http://free-bets.com/", "http://good.com?x", "http://good.com:80/", "://net/"]
    rows = [(i, url, "x", "y") for i, url in enumerate([*urls, *urls])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, verdict string")
    for r in url_filter.judge_urls(pages).collect():
        _, scheme, rest = (rows[r.page_id][1] or "").partition("://")
        host = re.match("[^/?#]*", rest)[0] if scheme else ""
        path = re.match("[^?#]*", rest[len(host) :])[0] if scheme else ""
        host = host.lower()
        fits = [(len(h + p), h + p, a) for a, h, p in url_filter.RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "block" if set(re.split("[^a-z0-9]+", host)) & {*url_filter.BLOCKED_WORDS} else "allow"))
        assert tuple(r) == (r.page_id, host, path, rule, verdict)
    assert url_filter.judge_urls(pages.where("false")).isEmpty()
    assert {r.verdict for r in url_filter.judge_urls(pages, rules=(), blocked_words=()).collect()} == {"allow"}


def test_filter_cascade_is_exact(spark):
    listed = spark.range(0, 3000, 7).selectExpr("concat('k', id) as key")
    asked = spark.range(3000).selectExpr("concat('k', id) as key", "id % 7 = 0 as want")
    is_listed = url_filter.filter_cascade(listed, asked.select("key"))
    assert asked.where(is_listed(asked["key"]) != asked["want"]).isEmpty()


def test_new_passages_take_the_place_of_old_ones(monkeypatch):
    monkeypatch.setattr(chunked_bpe, "REMEMBERED", 20)
    encoder = chunked_bpe.ChunkEncoder(text_encoder(tokenizer_file()))
    for i in range(40):
        encoder.encode(prose(i, n_words=600))
    assert len(encoder.known) == 20
    before, late = encoder.reused_bytes, prose(100, n_words=600)
    assert encoder.encode(late) == encoder.encode(late) == encoder.encoder.encode(late)
    assert encoder.reused_bytes > before + len(late) // 2
