"""Corpus operators against plain Python on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinicflow.llm.decontamination import benchmark_matches, without_benchmark
from clinicflow.llm.kd_sharding import kd_shards
from clinicflow.llm.language_id import fit_languages, identify_languages
from clinicflow.llm.line_dedup import line_dedup
from clinicflow.llm.packing import pack_documents
from clinicflow.llm.secret_scan import secret_scan
from clinicflow.llm.substring_dedup import _dealt_strings, _repeated_anchors, substring_dedup
from clinicflow.llm.token_counts import token_counts
from clinicflow.llm.tokenizer import tokenizer
from clinicflow.llm.topk_search import top_k

# "shared", "_kept" and "slot" clash with names that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shared string, _kept int, slot int"
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _words(chance: random.Random, n: int) -> str:
    return " ".join("".join(chance.choice("abcdefghij") for _ in range(chance.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented prose with copies, near copies, shared passages, and null, empty, blank and long texts."""
    chance = random.Random(5)
    out: list[str | None] = [_words(chance, chance.randint(1, 300)) for _ in range(60)]
    out += out[:8]
    for k in range(8, 16):
        words = (out[k] or "").split()
        words[len(words) // 2] = "changed"
        out.append(" ".join(words))
    passage = _words(chance, 60)
    out += [f"{_words(chance, 20)}\n{passage}\n{_words(chance, 30)}" for _ in range(5)]
    return out + [None, "", "  \n ", "é" * 500, "ab " * 4000, "Ab aB AB", "ab ab ab"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, ("en", "fr", None)[k % 3], "abc"[k % 3], len(t or ""), "x", 1, 2) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_chunked_encoding_equals_the_library():
    whole, chance = Tokenizer.from_file(PATH), random.Random(1)
    bits = [" ", "  ", "\n", "a", "don't", "<|endoftext|>", "é", "日本語", "12", "!!", "x" * 50, "<|endof", "\xa0"]
    for _ in range(300):
        text = "".join(chance.choice(bits) for _ in range(chance.randint(0, 200)))
        ids = whole.encode(text, add_special_tokens=False).ids
        assert tokenizer(PATH).encode(text, 20, 4).tolist() == tokenizer(PATH).encode(text).tolist() == ids


def test_token_counts(docs, empty, texts):
    whole = Tokenizer.from_file(PATH)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(docs, PATH).collect()}
    for k, text in enumerate(texts):
        n = len(whole.encode(text or "", add_special_tokens=False).ids)
        assert got[k] == (len((text or "").encode()), n, n > 512)
    assert token_counts(empty, PATH).count() == 0


def test_packing_is_an_exact_round_trip(docs, empty, texts):
    pieces = pack_documents(docs, PATH, window=64, shard_tokens=5000).collect()
    encode = Tokenizer.from_file(PATH).encode
    ids = {k: [*encode(t or "", add_special_tokens=False).ids, 1] for k, t in enumerate(texts)}
    placed, sequences = {k: 0 for k in ids}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == placed[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        part = ids[p.doc_id][p.start : p.start + p.length]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == p.ids_crc32
        placed[p.doc_id] += p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert placed == {k: len(v) for k, v in ids.items()}
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0
    assert pack_documents(empty, PATH).count() == 0


def test_shards_are_near_equal_and_slots_gapless(docs, empty, texts):
    total = sum(len((t or "").encode()) + 1 for t in texts)
    rows = kd_shards(docs, ["n_chars", "lang"], -(-total // 4)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    largest = max(len((t or "").encode()) + 1 for t in texts)
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 4) <= largest
    assert kd_shards(empty, ["n_chars"], 100).count() == 0


def _without_repeated_lines(texts: list[str | None]) -> dict[int, str | None]:
    """Each text without the lines of any run of 50 words or more that starts earlier too."""
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        lines, gone = (text or "").split("\n"), set()
        filled = [at for at, line in enumerate(lines) if line.strip(" ")]
        for a in range(len(filled)):
            for b in range(a, len(filled)):
                run = tuple(lines[at].strip(" ") for at in filled[a : b + 1])
                if sum(len(line.split()) for line in run) >= 50:
                    gone |= set(range(filled[a], filled[b] + 1)) if run in seen else set()
                    seen.add(run)
        expected[k] = text if text is None else "\n".join(x for at, x in enumerate(lines) if at not in gone)
    return expected


def test_line_dedup(docs, empty, texts):
    out = line_dedup(docs)
    assert {r.doc_id: r.text for r in out.collect()} == _without_repeated_lines(texts)
    assert out.columns == [*docs.columns, "removed_lines"]
    assert line_dedup(empty).count() == 0


def test_repeated_passages_go_up_to_their_last_line(spark):
    chance = random.Random(11)
    passages = [[_words(chance, n) for n in sizes] for sizes in ((30, 30, 10), (10, 30, 30), (5, 60, 5, 1), (20, 20, 9))]
    passages += [[_words(chance, chance.randint(1, 40)) for _ in range(12)] for _ in range(10)]
    texts = ["\n".join([_words(chance, 7), *p, "", _words(chance, 45)]) for p in passages for _ in range(2)]
    texts += ["\n".join(p[a : a + 6]) for p in passages for a in (0, 3)]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup(rows).collect()}
    assert got == _without_repeated_lines(texts)
    assert len(got[1].split()) == 7 + 45


def test_secrets_and_their_owners(spark):
    # Credentials made up for the test.
    key, copied = "0f" * 20, "AKIA" + "Q7" * 10
    texts = [f'Token = "{key}"', f"é {copied}", f"x {copied}", copied, "secret=token: abcdefgh", None, "", "apikey:short"]
    rows = spark.createDataFrame([(k, t, f"s{k}") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in secret_scan(rows, F.col("source"), F.col("source")).collect()}
    assert got[0].spans == "assign:0:49,hex:9:49" and (got[0].n_live, got[0].n_example) == (2, 0)
    assert got[1].spans == "access:2:26" and (got[1].n_live, got[1].n_example, got[1].max_owners) == (0, 1, 3)
    assert [got[k].spans for k in range(4, 8)] == [""] * 4
    assert secret_scan(rows.limit(0), F.col("source"), F.col("source")).count() == 0


def test_substring_dedup(docs, empty, texts):
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), dtype=bool)
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(raw[at : at + 100])
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[k] = (len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in substring_dedup(docs).collect()} == expected
    assert {r.doc_id: tuple(r)[1:] for r in substring_dedup(docs, common=3).collect()} == expected
    assert substring_dedup(empty).count() == 0


def test_strings_around_a_common_passage_are_spread_evenly(spark):
    chance = random.Random(17)
    passage = _words(chance, 12)
    rows = [(k, f"{_words(chance, 30)} {passage} {_words(chance, 30)}") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    dealt = _dealt_strings(docs, _repeated_anchors(docs, 100, 1000).select("doc_id", "places"), 100, 8).groupBy("bucket")
    sizes = [r.n for r in dealt.agg(F.sum(F.length("strings")).alias("n")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.5 * min(sizes)


def test_benchmark_passages(spark, docs, empty):
    chance = random.Random(9)
    items = [_words(chance, n) for n in (12, 30, 55)]
    near = items[1].split()
    near[-1] = "other"
    leaks = [f"{_words(chance, 40)} {items[0]} {_words(chance, 9)}", " ".join(near).upper(), items[2], "no leak " * 9]
    rows = spark.createDataFrame([(900 + k, t) for k, t in enumerate(leaks)], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (7, None), (8, "too short")], "item_id long, text string")
    found = benchmark_matches(rows, bench).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(900, 0, 40), (901, 1, 0), (902, 2, 0)}
    assert [r.doc_id for r in without_benchmark(rows, bench).collect()] == [903]
    assert without_benchmark(docs, bench).count() == docs.count() and benchmark_matches(empty, bench).count() == 0
    assert benchmark_matches(rows, bench.limit(0)).count() == 0


def test_languages(spark, docs, empty):
    chance = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "ei"], "cc": ["éa", "oux", "qu"]}
    rows = [
        (k, " ".join("".join(chance.choices(syllables[lang], k=3)) for _ in range(30)), lang)
        for k, lang in enumerate(list(syllables) * 60)
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(frame.where("doc_id < 120"))
    named = identify_languages(frame.where("doc_id >= 120"), model)
    assert named.where("lang = lang_pred AND score BETWEEN 0 AND 1").count() == 60
    odd = identify_languages(docs.where("text IS NULL OR trim(text) = '' "), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    assert fit_languages(empty) is None and identify_languages(docs, None).where("lang_pred <> 'und'").count() == 0


def test_top_k_with_ties_and_odd_vectors(spark):
    chance = random.Random(2)
    rows = [(k, [float(chance.randint(-3, 3)) for _ in range(4)]) for k in range(120)]
    odd = [(500, None), (501, [1.0, None, 1.0, 1.0]), (502, [float("nan")] * 4), (503, [1.0]), (504, [0.0] * 4)]
    frame = spark.createDataFrame(rows + odd, "id long, v array<double>")
    got = {}
    for r in top_k(frame.where("id % 10 = 4"), frame, "id", "v", k=7, block_rows=50).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    valid = dict(rows) | {504: [0.0] * 4}
    for q in [k for k in valid if k % 10 == 4]:
        scores = sorted((-int(np.dot(valid[q], v)), k) for k, v in valid.items() if k != q)[:7]
        assert sorted(got[q]) == [(n + 1, k, -s) for n, (s, k) in enumerate(scores)]
