"""Sketched near copies, centroid clusters and phrase mining against plain Python.

All texts and vectors are made up for the tests, odd rows included.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pytest

from clinicflow.llm.centroid_clusters import BLOCK_ROWS, candidates, centroid_clusters, hilbert_keys
from clinicflow.llm.collocations import collocations
from clinicflow.llm.set_sketches import likely_similar, sketched_near_copies, sketches
from clinicflow.llm.tables import stored

# "component", "leader", "shard" and "n" clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, component string, leader int, shard int, n int"


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _prose(chance: random.Random, n: int) -> list[str]:
    words = ["ab", "cd", "Ef", "gh", "ij", "kl", "mn", "op", "qr", "st", "uv", "wx"]
    return [chance.choice(words) + chance.choice(["", "", "a", "b"]) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    chance = random.Random(3)
    out: list[str | None] = [" ".join(_prose(chance, chance.randint(1, 120))) for _ in range(40)]
    out += out[:5]
    for size in (6, 8, 9, 10, 20, 60, 200):  # copies that lost, gained or changed a word or two
        words = _prose(chance, size)
        out += [" ".join(w) for w in (words, words[:-1], words[2:], [*words, "new"], [*words[: size // 2], "x", *words[size // 2 + 1:]])]
    return out + [None, "", " \n\t ", "one", "One", "one two", "é" * 400, "spam " * 3000, "a. b, a. b\na b\n" * 12]


def _rows(texts: list[str | None]) -> list[tuple]:
    return [(k, t, ("en", None, "de")[k % 3], "x", 1, 2, 3) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(_rows(texts), SCHEMA).repartition(3)


def _similar_groups(texts: list[str | None], words: int, percent: int) -> list[tuple]:
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and 100 * len(one & other) >= percent * len(one | other) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(k, len(s), group[k], group[k] == k) for k, s in enumerate(sets)]


def test_sketched_near_copies_equal_all_pairs(spark, docs, texts):
    got = sorted(tuple(r) for r in sketched_near_copies(docs).collect())
    assert got == _similar_groups(texts, 3, 85)
    odd = spark.createDataFrame([(None, "a b c", None), (7, "a b c", None), (7, "a b c", None), (9, None, None)], "doc_id long, text string, band int")
    assert sorted(tuple(r) for r in sketched_near_copies(odd).collect()) == [(7, 1, 7, True), (7, 1, 7, True), (9, 0, 9, True)]
    assert sketched_near_copies(docs.limit(0)).count() == 0


def test_chained_copies_form_one_group(spark):
    """Each text is like the next one only, so no single text stands for the group."""
    words = _prose(random.Random(8), 900)
    texts = [" ".join(words[k * 14 : k * 14 + 220]) for k in range(40)]
    chain = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in sketched_near_copies(chain).collect()} == {0}


def test_registers_merge_and_estimate():
    chance = np.random.default_rng(1)
    tokens = chance.integers(0, 1 << 63, 3000, dtype=np.uint64)
    left, right, both, far = sketches([tokens[:2000], tokens[200:2100], tokens[:2100], tokens[1500:]])
    assert (np.maximum(left, right) == both).all()
    sizes = np.array([1900, 1500])
    assert likely_similar(np.stack([right, far]), sizes, left, 2000, 0.75).tolist() == [True, False]


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = [k.tobytes() for k in hilbert_keys(cells, 3)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_boxes_leave_few_candidates_and_never_lose_the_nearest():
    chance = np.random.default_rng(2)
    centres = chance.integers(-1000, 1000, (16, 8)).astype(float)
    points = np.repeat(centres, BLOCK_ROWS, axis=0) + chance.integers(-40, 41, (16 * BLOCK_ROWS, 8))
    blocks = points.reshape(16, BLOCK_ROWS, 8)
    possible = candidates(blocks.min(axis=1), blocks.max(axis=1), centres)
    nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1).reshape(16, -1)
    assert possible.sum() < 32 and all(possible[k, n] for k, row in enumerate(nearest) for n in row)


def test_clusters_equal_plain_k_means(spark):
    chance = random.Random(4)
    rows = [(k, [chance.randint(-9, 9) for _ in range(4)], "x") for k in range(300)]
    rows += [(300 + k, [1, 1, 1, 1], "x") for k in range(100)]  # one very common vector
    odd = [(900, None, "x"), (901, [1, 2], "x"), (902, [1, None, 2, 3], "x"), (903, [1 << 40, 0, 0, 0], "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, cluster string").repartition(3)

    drawn = sorted(rows, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [r[1] for r in drawn[:5]]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(3):
        own = defaultdict(list)
        for _, v, _ in rows:
            own[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(own[k]) for x in zip(*own[k])] if k in own else c for k, c in enumerate(centroids)]
    found = [(i, *nearest(v)) for i, v, _ in rows]
    sums = Counter()
    for _, distance, cluster in found:
        sums[cluster] += distance
    want = [
        (i, k, d, sums[k], sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for i, d, k in found
    ]
    assert sorted(tuple(r) for r in centroid_clusters(vectors, 4, clusters=5).collect()) == sorted(want)
    few = centroid_clusters(vectors.where("vec_id < 3"), 4, clusters=5).collect()
    assert sorted((r.vec_id, r.distance) for r in few) == [(0, 0), (1, 0), (2, 0)]
    assert centroid_clusters(vectors.limit(0), 4).count() == 0


def _plain_collocations(rows: list[tuple], longest: int, least: int, best: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, known in counts.items():
        phrases = {p: a for p, a in known.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in phrases.items():
            text = " ".join(phrase)
            if any(len(q) > len(phrase) and f" {text} " in f" {' '.join(q)} " and 100 * b >= 50 * a for q, b in phrases.items()):
                continue
            score, cut = min((1000000 * a * a // (known[phrase[:k]] * known[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, text.encode(), text, known[phrase[:cut]], known[phrase[cut:]]))
        out += [(lang, k, t, -a, l, r, total[lang], -s) for k, (s, a, _, t, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize(("longest", "least", "best"), [(3, 10, 2000), (4, 4, 25)])
def test_phrases_equal_plain_counts(docs, texts, longest, least, best):
    got = sorted(tuple(r) for r in collocations(docs, longest, least, best).collect())
    assert got == _plain_collocations(_rows(texts), longest, least, best)
    assert any(lang == "und" for lang, *_ in got)


def test_no_phrases_in_an_empty_table(docs):
    assert collocations(docs.limit(0)).count() == 0


def test_counts_of_rare_phrases_take_little_room(spark, monkeypatch):
    rng = np.random.default_rng(5)
    lines = [" ".join(f"word{k}" for k in rng.integers(0, 400, 500)) for _ in range(400)]  # made up for this test
    room = defaultdict(list)

    def measured(table, label, **options):
        table = stored(table, label, **options)
        room[label].append(sum(Path(unquote(urlparse(file).path)).stat().st_size for file in table.inputFiles()))
        return table

    monkeypatch.setattr("clinicflow.llm.collocations.stored", measured)
    docs = spark.createDataFrame([(k, line, "en") for k, line in enumerate(lines)], "doc_id long, text string, lang string")
    assert collocations(docs.coalesce(2)).count() == len(_plain_collocations([(0, line, "en") for line in lines], 3, 10, 2000))
    assert 0 < 6 * max(room["phrase-counts"]) < sum(map(len, lines))
