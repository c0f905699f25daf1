"""Phrases whose words occur together more often than apart: dynamic itemset counting.

The corpus is dealt into shards, which are read in turn, round and round.  Reading
starts with single words.  As soon as both shorter phrases inside a longer one have
reached the least frequency, counting of the longer one begins with the next shard,
and ends when that shard's turn comes again.  So phrases of all lengths are counted
side by side, and each one that can be frequent is counted over the whole corpus.

Which phrases have got that far stands in a table of fixed size, by hash.  Two
phrases that share an entry may start the count of a few longer ones in vain; the
counts themselves stay exact.

Most phrases occur once or twice, so their words outweigh their counts.  Words are
therefore numbered first, frequent ones with small numbers, and phrases are moved
and merged in blocks that hold all first words, all second ones, and so on.  Words
too rare for any frequent phrase get no number and end a piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.tables import discard, stored
from clinicflow.llm.word_hashes import SHINGLE_BASE, mix, text_buffer, word_hashes, word_spans
from clinicflow.operators.keys import assign_keys

UNKNOWN = "und"
#: Entries of the table of phrases that longer ones may build on.
TABLE_BITS = 25
NEVER = 255
#: Bytes of text that are counted together before anything is sent on.
SLICE_BYTES = 16 << 20
#: A phrase is the numbers of its words, of so many bytes each.
WORD = 4
#: Words of the corpus for each part that the phrases of one language and length are dealt into.
PART_WORDS = 2 << 20
#: ``numbers`` holds the first words of all phrases in a block, their second ones and so on, then the turns
#: in which their counts started, then the counts.
BLOCKS = "lang string, size int, part int, phrases int, numbers array<binary>"
_BLOCK_TYPES = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.binary())]
BLOCK_SCHEMA = pa.schema(list(zip(["lang", "size", "part", "phrases", "numbers"], _BLOCK_TYPES)))

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


def _binaries(data: bytes, width: int) -> pa.Array:
    """``data`` cut into values of ``width`` bytes."""
    ends = np.arange(0, len(data) + 1, width, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """All words as places from 1 with a 0 before each piece; the hashes there, their uses, and how they are spelt."""
    raw, starts = text_buffer(texts)
    ends_piece = _ENDS_PIECE[raw]
    begins, ends, first = word_spans(np.where(ends_piece, np.uint8(32), raw), starts)
    hashes = word_hashes(raw, begins, ends)
    new = np.diff(np.cumsum(ends_piece)[begins], prepend=-1) != 0
    new[first[:-1][first[:-1] < len(begins)]] = True
    names, place, places, uses = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    data = raw.tobytes()
    spellings = [data[a:b].lower().decode() for a, b in zip(begins[place].tolist(), ends[place].tolist())]
    return np.insert(places.astype(np.uint32) + np.uint32(1), np.flatnonzero(new), 0), names, uses, spellings


def _slices(docs: DataFrame) -> DataFrame:
    """The words of all documents, those of many documents of one language in a row."""
    kind = "slice long, lang string, n_words long, words binary, names binary, uses binary, spellings array<string>"
    types = [pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.string())]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = 0
        for batch in batches:
            part = text_buffer(batch.column(0))[1][:-1] // SLICE_BYTES
            for number in np.unique(part):
                rows = batch.filter(pa.array(part == number))
                for lang in rows.column(1).unique().to_pylist():
                    words, names, uses, spellings = _words(rows.column(0).filter(pc.equal(rows.column(1), lang)))
                    at = (rows.column(2)[0].as_py() << 32) + sent
                    values = [at, lang, int(uses.sum()), words.tobytes(), names.tobytes(), uses.tobytes(), spellings]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v], t) for v, t in zip(values, types)], [f.split()[0] for f in kind.split(", ")]
                    )
                    sent += 1

    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN))
    rows = docs.select("text", lang.alias("lang"), F.spark_partition_id()).mapInArrow(gather, kind)
    return stored(rows, "word-slices", compression="zstd")


def _in_shards(docs: DataFrame, least: int, shards: int) -> DataFrame:
    """The words of all documents by number, 0 for those with fewer than ``least`` uses; each row's shard."""
    slices = _slices(docs)

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, lang, names, uses in zip(*(c.to_pylist() for c in batch.columns)):
                word, n = np.frombuffer(names, "<i8"), np.frombuffer(uses, "<i8")
                each = [pa.array(a) for a in (word, np.arange(len(n)), n)]
                each = [pa.repeat(at, len(n)), pa.repeat(lang, len(n)), *each]
                yield pa.RecordBatch.from_arrays(each, ["slice", "lang", "word", "place", "n"])

    used = slices.select("slice", "lang", "names", "uses")
    used = used.mapInArrow(unfold, "slice long, lang string, word long, place long, n long")
    known = used.groupBy("lang", "word").agg((-F.sum("n")).alias("order")).where(F.col("order") <= -least)
    known = assign_keys(stored(known, "frequent-words"), ["order", "lang", "word"], "number").drop("order")
    places = used.drop("n").join(known, ["lang", "word"]).groupBy("slice")
    places = places.agg(F.collect_list(F.shiftleft("place", 32) + F.col("number")).alias("places"))  # as many as the slice has

    kind = "shard int, lang string, n_words long, words binary, names binary, spellings array<string>"

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                found = np.array(row["places"].values if row["places"].is_valid else [], dtype=np.int64)
                place, numbers = found >> 32, (found & 0xFFFFFFFF).astype(np.uint32)
                new = np.zeros(len(row["spellings"]) + 1, dtype=np.uint32)
                new[place + 1] = numbers
                words = new[np.frombuffer(row["words"].as_py(), "<u4")]
                spellings = row["spellings"].values.take(pa.array(place)).to_pylist()
                same = [row[name].as_py() for name in ("shard", "lang", "n_words")]
                values = [*same, words.tobytes(), numbers.tobytes(), spellings]
                types = [pa.int32(), pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip(values, types)], [f.split()[0] for f in kind.split(", ")]
                )

    shard = (F.shiftright("slice", 32) + F.col("slice").bitwiseAND(0xFFFFFFFF)) % shards
    rows = slices.join(places, "slice", "left").withColumn("shard", shard.cast("int")).drop("names", "uses")
    rows = stored(rows.mapInArrow(number, kind), "word-shards", compression="zstd", partitionBy="shard")
    discard(slices)
    return rows


def _hashes(words: list[np.ndarray], lang: str) -> np.ndarray:
    """One hash for each phrase, given all first words, all second ones, and so on."""
    own = int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")
    hashes = mix(words[0].astype(np.uint64) ^ np.uint64(own))
    for word in words[1:]:
        hashes = mix(hashes * SHINGLE_BASE + word)
    return hashes


def _entries(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _block(lang: str, part: int, words: np.ndarray, start: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Many phrases, given by their first words, second ones and so on, in one row."""
    # Numbers lie byte by byte: high bytes are mostly equal, and those beyond the largest number are left out.
    numbers = []
    for a in (*words, start, n):
        width = (int(a.max()).bit_length() + 7) // 8
        numbers.append(a.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes())
    values = [lang, len(words), part, len(n), numbers]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _BLOCK_TYPES)], schema=BLOCK_SCHEMA)


def _opened(phrases: int, numbers: list[bytes]) -> np.ndarray:
    """The words, starts and counts of a block, a row for each."""
    out = np.zeros((len(numbers), phrases, 8), dtype=np.uint8)
    for row, data in zip(out, numbers):
        row[:, : len(data) // phrases] = np.frombuffer(data, np.uint8).reshape(-1, phrases).T
    return out.view("<i8")[:, :, 0]


def _phrases(
    words: np.ndarray, lang: str, begun: np.ndarray, turn: int, shards: int, longest: int, parts: int
) -> Iterator[pa.RecordBatch]:
    """Count the phrases of a row that are due in this turn."""
    start = np.zeros(len(words), dtype=np.int64)
    for length in range(1, min(longest, len(words)) + 1):
        each = [words[k : len(words) - length + 1 + k] for k in range(length)]
        hashes = _hashes(each, lang)
        within = np.logical_and.reduce([word != 0 for word in each])
        due = np.flatnonzero(within & (start <= turn) & (turn < start + shards))
        found, first, count = np.unique(hashes[due], return_index=True, return_counts=True)
        place = due[first]
        # Hashes are in order here, so each part is a range of them.
        part = (found >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        edges = np.flatnonzero(np.diff(part, prepend=np.uint64(parts), append=np.uint64(parts)))
        for a, b in zip(edges[:-1], edges[1:]):
            # Side by side, phrases with the same first word take less room on their way.
            order = a + np.argsort(words[place[a:b]])
            rows = np.stack([word[place[order]] for word in each])
            yield _block(lang, int(part[a]), rows, start[place[order]], count[order])
        # A longer phrase starts when both shorter ones inside it have got there.
        reached = begun[_entries(hashes)].astype(np.int64)
        start = np.maximum(reached[:-1], reached[1:])


def _merged(blocks: pa.Table, least: int, ends: int) -> pa.Table:
    """Add up the counts of equal phrases; of those that started by turn ``ends`` only the frequent ones stay."""
    opened = [_opened(*block) for block in zip(blocks["phrases"].to_pylist(), blocks["numbers"].to_pylist())]
    rows = np.concatenate(opened, axis=1)
    rows = rows[:, np.lexsort(rows[-3::-1])]
    new = np.flatnonzero(np.append(True, (rows[:-2, 1:] != rows[:-2, :-1]).any(axis=0)))
    start, n = np.minimum.reduceat(rows[-2], new), np.add.reduceat(rows[-1], new)
    kept = (n >= least) | (start > ends)
    if not kept.any():
        return BLOCK_SCHEMA.empty_table()
    lang, part = blocks["lang"][0].as_py(), blocks["part"][0].as_py()
    return pa.Table.from_batches([_block(lang, part, rows[:-2, new[kept]], start[kept], n[kept])])


def _frequent(rows: DataFrame, least: int, longest: int, shards: int) -> DataFrame:
    """``lang, phrase, n`` of every phrase that occurs ``least`` times or more."""
    context = rows.sparkSession.sparkContext
    parts = (rows.agg(F.sum("n_words")).first()[0] or 0) // PART_WORDS + 1
    begun = np.full(1 << TABLE_BITS, NEVER, dtype=np.uint8)
    counts, turn, last = None, 0, 0

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[np.ndarray], np.ndarray]]:
        for batch in batches:
            for lang, phrases, numbers in zip(*(batch.column(c).to_pylist() for c in ("lang", "phrases", "numbers"))):
                rows = _opened(phrases, numbers)
                rows = rows[:, rows[-1] >= least]
                yield lang, list(rows[:-2].astype(np.uint32)), rows[-1]

    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, _ in frequent(batches):  # table entries, counted from 1
            yield pa.RecordBatch.from_arrays([pa.array(_entries(_hashes(words, lang)) + 1)], ["entry"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, n in frequent(batches):
            phrases = _binaries(np.stack(words, axis=1).tobytes(), WORD * len(words))
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), phrases, pa.array(n)], ["lang", "phrase", "n"])

    def merging(ends: int) -> Callable[[pa.Table], pa.Table]:
        return lambda blocks: _merged(blocks, least, ends)

    while turn < last + shards:
        table = context.broadcast(begun)

        def count(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lang, words in zip(*(c.to_pylist() for c in batch.columns)):
                    yield from _phrases(np.frombuffer(words, "<u4"), lang, table.value, turn, shards, longest, parts)

        found = rows.where(F.col("shard") == turn % shards).select("lang", "words").mapInArrow(count, BLOCKS)
        found = found if counts is None else counts.unionByName(found)
        turn += 1
        # Of phrases that have had their full round only the frequent ones are kept.
        merged = found.groupBy("lang", "size", "part").applyInArrow(merging(turn - shards), BLOCKS)
        earlier, counts = counts, stored(merged, "phrase-counts")
        table.destroy()
        if earlier:
            discard(earlier)

        bits = counts.where(F.col("size") < longest).mapInArrow(reached, "entry long")
        bits = bits.groupBy(F.bitmap_bucket_number("entry").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("entry")).alias("bits")
        )
        begun = begun.copy()
        for row in bits.collect():  # one bit for each entry of the table at most
            part = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
            places = np.flatnonzero(part) + (row.part - 1) * len(part)
            places = places[begun[places] == NEVER]
            begun[places] = turn
            last = turn if len(places) else last
    known = stored(counts.mapInArrow(listed, "lang string, phrase binary, n long"), "frequent-phrases")
    discard(counts)
    return known


def _part(start: int | str, length: int | str) -> F.Column:
    """So many words of a phrase, from number ``start`` (0 is the first) on."""
    return F.expr(f"substring(phrase, {WORD} * ({start}) + 1, {WORD} * ({length}))")


def _spelt(phrases: DataFrame, rows: DataFrame) -> DataFrame:
    """``phrases`` with their words spelt out."""

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, spellings in zip(*batch.columns):
                yield pa.RecordBatch.from_arrays([_binaries(names.as_py(), WORD), spellings.values], ["word", "spelling"])

    single = phrases.select("lang", "phrase", F.explode(F.expr("sequence(0, words - 1)")).alias("at"))
    single = single.withColumn("word", _part("at", 1))
    known = rows.select("names", "spellings").mapInArrow(unfold, "word binary, spelling string")
    known = known.join(single.select("word").distinct(), "word", "left_semi").dropDuplicates(["word"])
    words = F.array_sort(F.collect_list(F.struct("at", "spelling")))  # as many as the phrase has
    texts = single.join(known, "word").groupBy("lang", "phrase").agg(F.array_join(words["spelling"], " ").alias("text"))
    return phrases.join(texts, ["lang", "phrase"]).withColumn("phrase", F.col("text"))


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, best: int = 2000, absorbed: int = 50, shards: int = 3
) -> DataFrame:
    """The phrases of 2 to ``longest`` words that stick together most, for each language.

    Texts are split at punctuation and line ends, then into words; A-Z count as
    lower case.  A phrase with ``a`` occurrences, ``least`` or more, is cut in two
    where that gives the lowest score 1000000 a a / (l r), rounded down; ``l`` and
    ``r`` are the occurrences of its two parts.  A phrase goes if one longer phrase
    occurs ``absorbed`` percent as often as it, or more, and holds it.

    Returns the ``best`` phrases of each ``lang`` by score, then occurrences, then
    spelling: ``lang, rank, phrase, a, l, r, n, score``; ``n`` counts the language's
    words.  Documents without a language form one of their own, ``und``; null texts
    are empty.  An empty table gives an empty result.

    With more ``shards`` longer phrases start earlier, but all counts so far are
    merged more often.
    """
    rows = _in_shards(docs, least, shards)
    known = _frequent(rows, least, longest, shards)
    words = F.expr(f"CAST(length(phrase) div {WORD} AS int)")
    phrases = known.withColumn("words", words).where("words > 1")

    inside = phrases.where("words > 2").withColumn("size", F.explode(F.expr("sequence(2, words - 1)")))
    inside = inside.withColumn("first", F.explode(F.expr("sequence(0, words - size)")))
    longer = inside.select("lang", _part("first", "size").alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    absorbs = F.coalesce(F.col("longer") * 100 >= F.col("n") * absorbed, F.lit(False))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(~absorbs)

    cuts = kept.withColumnRenamed("n", "a").withColumn("cut", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumn("left", _part(0, "cut")).withColumn("right", _part("cut", "words - cut"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")}
    scored = cuts.withColumns(exact).withColumn("score", F.expr("(1000000BD * a * a) div (l * r)"))
    lowest = scored.groupBy("lang", "phrase", "words").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("lowest"))
    lowest = lowest.select("lang", "phrase", "words", "lowest.*")

    # Spelling decides between equals, so all equals of the last one stay until then.
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = stored(lowest.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= best), "leading-phrases")
    rank = F.row_number().over(order.orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = _spelt(leading, rows).withColumn("rank", rank).where(F.col("rank") <= best)
    totals = rows.groupBy("lang").agg(F.sum("n_words").alias("n"))
    numbers = [F.col(c).cast("long").alias(c) for c in ("a", "l", "r", "n", "score")]
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", *numbers)
