"""The corpus pipeline's result on odd tables, and related texts that meet wherever they were stored.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import tempfile
from itertools import pairwise

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clinicflow.llm.line_dedup import line_dedup
from clinicflow.llm.packing import pack_documents
from clinicflow.llm.tokenizer import tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# "cut", "_kept" and "_leaked" are names that a stage might use itself.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, cut string, _kept int, _leaked int"


def _prose(chance: random.Random, lang: str, n: int) -> str:
    parts = {"en": ["the", "ing", "ow", "sh", "ea", "wh"], "fr": ["eau", "ille", "qu", "ez", "ux", "oi"]}[lang]
    return " ".join("".join(chance.choice(parts) for _ in range(chance.randint(1, 3))) for _ in range(n))


def _folder(spark, rows: list[tuple], items: list[tuple]) -> str:
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def result(spark):
    chance = random.Random(12)
    texts = {k: _prose(chance, ("en", "fr")[k % 2], 150) for k in range(80)}
    item = _prose(chance, "en", 60)
    rows = [(k, t, ("en", "fr")[k % 2]) for k, t in texts.items()]
    rows += [
        (80, None, "en"), (81, "123 456 !", "en"),  # no language
        (82, texts[4], "en"), (83, texts[6] + " ending", "en"),  # copies of earlier documents
        (84, f"{_prose(chance, 'en', 40)} {item} {_prose(chance, 'en', 40)}", "en"),  # a leaked benchmark item
        (85, _prose(chance, "en", 90), "en"), (85, _prose(chance, "fr", 90), "fr"),  # two texts with one id
        (None, _prose(chance, "en", 110), "en"),
    ]
    wanted = [(k, t) for k, t, _ in rows if k not in (80, 81, 82, 83, 84)]
    folder = _folder(spark, [(*r, "web", len(r[1] or ""), "x", 1, 2) for r in rows], [(1, item)])
    return wanted, corpus_pipeline.run(spark, folder).collect()


def test_clean_documents_are_packed_whole_and_others_are_gone(result):
    wanted, pieces = result
    encode = Tokenizer.from_file(PATH).encode
    sizes = sorted((str(k), len(encode(t, add_special_tokens=False).ids) + 1) for k, t in wanted)
    assert sorted((str(p.doc_id), p.doc_tokens) for p in pieces if p.start == 0) == sizes
    assert sum(p.length for p in pieces) == sum(n for _, n in sizes)


def test_an_empty_corpus_gives_no_sequences(spark):
    assert corpus_pipeline.run(spark, _folder(spark, [], [(1, "a b c d e f")])).count() == 0


def test_related_documents_meet_wherever_they_were_stored(spark):
    """40 subjects with words of their own, dealt over the table at random, in index shards of a few documents."""
    chance = random.Random(13)
    words = [["".join(chance.choice("bcdfglmnprstvz") + chance.choice("aeiou") for _ in range(4)) for _ in range(30)] for _ in range(41)]
    rows = [(k, " ".join(chance.choice(words[k % 40]) if chance.random() < 0.7 else chance.choice(words[40]) for _ in range(80))) for k in range(800)]
    chance.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    pieces = sorted(pack_documents(docs, PATH, shard_tokens=6000).collect(), key=lambda p: (p.sequence_id, p.offset))
    pairs = [(a.doc_id % 40, b.doc_id % 40) for a, b in pairwise(pieces) if a.sequence_id == b.sequence_id]
    assert sum(a == b for a, b in pairs) >= 0.8 * len(pairs)


def test_twice_the_text_takes_about_twice_the_time(spark):
    """Long texts without white space keep small pieces; two copies of a long log are cut in one go."""
    import time

    chance = random.Random(14)
    text, times = "".join(chance.choice("abcXYZ0189+/") for _ in range(1_600_000)), []
    tokenizer(PATH).encode(text[:1000])
    for size in (400_000, 1_600_000):
        start = time.perf_counter()
        tokenizer(PATH).encode(text[:size])
        times.append(time.perf_counter() - start)
    assert times[1] < 10 * times[0]  # with quadratic time it would be 16

    log = "\n".join(f"line {k} of a long log with some words" for k in range(30_000))
    copies = spark.createDataFrame([(1, log), (2, log)], "doc_id long, text string")
    assert {r.doc_id: r.removed_lines for r in line_dedup(copies).collect()} == {1: 0, 2: 30_000}
