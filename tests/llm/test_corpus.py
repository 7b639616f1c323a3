"""The corpus operators on small made-up tables, against brute-force versions and exact round trips."""

import dataclasses
import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sessionlens.llm import (
    exact_dedup,
    merge_dropout,
    near_dedup,
    neighbours,
    packing,
    repeated_passages,
    sequence_files,
    sharding,
    token_counts,
    toxicity,
)
from sessionlens.llm.components import connected_components

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, n_chars long, id string, start string, part string, bucket string"


def made_up_texts():
    """Invented prose with copies, near copies, shared passages, odd characters, empty and long texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 9))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    base, passage = prose(120), prose(40)
    near = base.split(" ")
    near[60] = "changed"
    return [base, prose(30) + "\n" + passage, None, "", base, " ".join(near), passage + ". " + prose(50), "one", "One",
            "two words", "漢字 <|endoftext|> # ! İ, ▁ x  y\t\n\nz.", prose(3000), "ab " * 300, None, passage, base.upper()]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as a table whose other columns have names that the operators use themselves."""
    rows = [(i, t, len(t or ""), "a", "b", "c", "d") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def repeated(spark, docs):
    """Repeated rows and rows without an id besides the usual ones."""
    return docs.unionAll(docs.where("doc_id IN (0, 3, 11)")).unionAll(docs.withColumn("doc_id", F.lit(None).cast("long")))


def library_ids(text, end):
    return [*Tokenizer.from_file(WORDS).encode(text or "", add_special_tokens=False).ids, *end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_places_every_token_once(docs, texts, repeated, empty):
    rows = packing.pack_documents(docs, WORDS, capacity=100).collect()
    for i, text in texts.items():
        ids = library_ids(text, [0])
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in pieces] == list(range(0, len(ids), 100))
        assert [r.ids_crc32 for r in pieces] == [crc(ids[r.start:r.start + r.length]) for r in pieces]
    for _, sequence in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for r in sequence:
            assert r.offset == end
            end += r.length
        assert end <= 100
    assert packing.pack_documents(empty, WORDS).count() == 0
    assert packing.pack_documents(repeated, WORDS).where("piece = 0").count() == repeated.count()


def test_bin_completion_beats_best_fit():
    counts = {600 + 7 * i: 40 for i in range(70)}
    fillings = packing.complete_bins(counts, 2048)
    assert all(sum(f) <= 2048 for _, f in fillings)
    assert {x: sum(n * f.count(x) for n, f in fillings) for x in counts} == counts
    assert sum(n for n, _ in fillings) <= sum(n for n, _ in packing.best_fit(counts, 2048))


def fewest_bins(pieces, capacity):
    """The least number of bins, by trying every piece in every bin."""
    def place(i, rooms, most):
        if len(rooms) >= most:
            return most
        if i == len(pieces):
            return len(rooms)
        for room in set(rooms):
            if room >= pieces[i]:
                others = list(rooms)
                others.remove(room)
                most = place(i + 1, [*others, room - pieces[i]], most)
        return place(i + 1, [*rooms, capacity - pieces[i]], most)
    return place(0, [], len(pieces) + 1)


def test_small_cases_are_packed_in_the_fewest_bins():
    rng = random.Random(11)
    gained = 0
    for _ in range(300):
        pieces = sorted((rng.randint(5, 60) for _ in range(rng.randint(1, 11))), reverse=True)
        counts = {x: pieces.count(x) for x in pieces}
        fillings = packing.complete_bins(counts, 100)
        assert {x: sum(n * f.count(x) for n, f in fillings) for x in counts} == counts
        assert all(sum(f) <= 100 for _, f in fillings)
        assert sum(n for n, _ in fillings) == fewest_bins(pieces, 100)
        gained += sum(n for n, _ in packing.best_fit(counts, 100)) > fewest_bins(pieces, 100)
    assert gained


def test_shards_are_even_and_keep_equal_texts_together(docs, texts, repeated, empty):
    rows = sharding.shard_documents(docs, 4).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len((t or "").encode()) + 1 for i, t in texts.items()}
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    shard_of = {r.doc_id: r.shard for r in rows}
    assert shard_of[0] == shard_of[4] and shard_of[2] == shard_of[3] == shard_of[13]
    assert sharding.shard_documents(empty).count() == 0
    assert sharding.shard_documents(repeated).count() == repeated.count()


def test_atoms_are_cut_at_the_smallest_capacity(spark):
    sizes = [50, 9, 8, 8, 7, 7, 6, 5, 5, 4, 3, 2]
    atoms = spark.createDataFrame(list(enumerate(sizes)), "atom int, size long")
    filled = {r.shard: r.n for r in sharding.partition_atoms(atoms, 4).join(atoms, "atom")
              .groupBy("shard").agg(F.sum("size").alias("n")).collect()}
    cuts = itertools.combinations(range(1, len(sizes) - 1), 2)
    best = min(max(sum(sizes[1:a + 1]), sum(sizes[a + 1:b + 1]), sum(sizes[b + 1:])) for a, b in cuts)
    assert filled[0] == 50 and max(filled[i] for i in (1, 2, 3)) == best


@pytest.mark.parametrize("border", [-1, 5, 99])
def test_equal_texts_are_found_in_and_beside_the_history(docs, texts, border):
    rows = exact_dedup.group_equal_texts(docs.where(F.col("doc_id") > border), docs.where(F.col("doc_id") <= border))
    found = {r.doc_id: r for r in rows.collect()}
    for i, text in texts.items():
        same = [j for j, other in texts.items() if (other or "") == (text or "")]
        r = found[i]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), i == max(same))
        assert r.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("rows, left", [
    ([(5, "A"), (9, "A"), (5, "B")], [(5, "B"), (9, "A")]),
    ([(5, "A"), (5, "A"), (5, "A"), (7, "B")], [(5, "A"), (7, "B")]),
    ([(None, "A"), (3, "A"), (None, "B"), (None, "B"), (None, "C")], [(None, "B"), (None, "C"), (3, "A")]),
])
def test_one_row_of_each_text_stays_whatever_its_id(spark, rows, left):
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for kept in (exact_dedup.drop_equal_texts(table), near_dedup.drop_near_duplicates(exact_dedup.drop_equal_texts(table))):
        assert sorted(map(tuple, kept.collect()), key=str) == sorted(left, key=str)


def test_near_copies_go_where_ids_repeat_or_are_missing(spark):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(5, long), (5, "another text under the same id"), (9, f"{long} end"), (None, f"{long} stop"), (5, long)]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(len(r.text) for r in kept) == sorted(map(len, (rows[0][1], rows[1][1]))) and {r.doc_id for r in kept} == {5}


def test_a_perfect_hash_has_no_empty_slot():
    digests = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4), dtype=np.uint64)
    assert sorted(exact_dedup.PerfectHash.build(digests).slots(digests)) == list(range(5000))


def shingles(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate({i: " " for i in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts, repeated, empty):
    sets = {i: shingles(t, 3) for i, t in texts.items()}
    smallest = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    rows = near_dedup.group_near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: r.component_id for r in rows} == smallest
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}
    assert near_dedup.group_near_duplicates(empty).count() == 0
    assert near_dedup.group_near_duplicates(repeated).count() == repeated.count()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component_id for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def without_repeats(texts, length):
    seen, result = set(), {}
    for i, text in texts.items():
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - length + 1):
            gone[at:at + length] |= raw[at:at + length] in seen
            seen.add(raw[at:at + length])
        result[i] = bytes(b for b, x in zip(raw, gone) if not x), int((np.diff(gone, prepend=False) & gone).sum())
    return result


def test_stretches_known_to_repeat_are_spread_over_all_groups():
    place = np.arange(8000)
    groups = repeated_passages.meeting_groups(np.zeros(8000, bool), np.full(8000, 5, np.uint64), place, 8)
    assert np.bincount(groups, minlength=8).min() > 800


def test_repeated_passages_match_a_scan_of_all_strings(docs, texts, repeated, empty):
    wanted = without_repeats(texts, 100)
    for r in repeated_passages.repeated_bytes(docs).collect():
        kept, gaps = wanted[r.doc_id]
        assert (r.n_removed, r.n_spans) == (r.n_bytes - len(kept), gaps)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
    cut = {r.doc_id: r.text for r in repeated_passages.drop_repeated_passages(docs).collect()}
    assert {i: t or "" for i, t in cut.items()} == {i: k.decode(errors="ignore") for i, (k, _) in wanted.items()}
    assert repeated_passages.repeated_bytes(empty).count() == 0
    assert repeated_passages.repeated_bytes(repeated).count() == repeated.count()


def test_levels_find_what_earlier_batches_held():
    levels, seen = repeated_passages.SuffixLevels(), set()
    for keys in np.random.default_rng(2).integers(0, 4000, (30, 100), dtype=np.uint64):
        wanted = [k in seen or k in keys[:i] for i, k in enumerate(keys)]
        assert levels.seen_before(keys, keys).tolist() == wanted
        seen |= set(keys)
    assert len(levels.levels) <= 12


def test_sequence_files_give_back_every_token(docs, texts, empty, repeated):
    rows = sequence_files.sequence_round_trip(docs, WORDS, length=64).collect()
    start = 0
    for r in sorted(rows, key=lambda r: r.doc_id):
        ids = library_ids(texts[r.doc_id], [2])
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    assert sequence_files.sequence_round_trip(empty, WORDS).count() == 0
    assert sequence_files.sequence_round_trip(repeated, WORDS).count() == repeated.count()


@pytest.mark.parametrize("block", [1, 37, 1_000_000])
def test_separators_are_stitched_across_blocks(docs, texts, block):
    small = docs.where("length(coalesce(text, '')) < 1000")
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    for r in token_counts.document_token_counts(small, WORDS, block_ids=block).collect():
        assert r.n_tokens == len(tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids)


def test_merge_dropout_is_lossless_and_repeatable(docs, texts, empty):
    rows = {r.doc_id: r for r in merge_dropout.encode_documents(docs, PIECES, seed=1).collect()}
    assert {i: r.decoded_crc32 for i, r in rows.items()} == {i: zlib.crc32((t or "").encode()) for i, t in texts.items()}
    other = {r.doc_id: r.ids for r in merge_dropout.encode_documents(docs, PIECES, seed=2).collect()}
    assert other[11] != rows[11].ids
    plain = {r.doc_id: r.ids for r in merge_dropout.encode_documents(docs, PIECES, dropout=0.0).collect()}
    library = SentencePieceProcessor(model_file=PIECES)
    assert all(plain[i] == library.encode(t or "") for i, t in texts.items() if "▁" not in (t or ""))
    assert merge_dropout.encode_documents(empty, PIECES).count() == 0
    again = {r.doc_id: r.ids for r in merge_dropout.encode_documents(docs.repartition(1), PIECES, seed=1).collect()}
    assert again == {i: r.ids for i, r in rows.items()}


def test_merge_dropout_cuts_a_word_anew_at_every_place(spark):
    library = SentencePieceProcessor(model_file=PIECES)
    for word in ("the", "international"):
        table = spark.createDataFrame([(i, f"{word}\n" * 300) for i in range(2)], "doc_id long, text string")
        texts = [library.id_to_piece(r.ids) for r in merge_dropout.encode_documents(table, PIECES).collect()]
        cuts = [[tuple(x.split("|")) for x in "|".join(pieces).split("|<0x0A>|")] for pieces in texts]
        assert cuts[0] != cuts[1]
        usual = tuple(library.encode(f"{word}\n{word}", out_type=str))
        usual = usual[usual.index("<0x0A>") + 1:]
        assert len(set(cuts[0])) > 2 and usual in cuts[0]


@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.95])
def test_texts_encoded_together_are_cut_as_if_alone(dropout):
    """The texts are made up: odd characters, runs of spaces and words too long to be remembered."""
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdethinso  \n▁é漢😀\0.,", k=rng.randint(1, 300))) + "x" * (i % 9 // 8 * 70)
             + " the international" * (i % 7) for i in range(100)]
    keys = [b"%d" % i for i in range(100)]
    pieces = merge_dropout.Segmenter(merge_dropout.PieceModel(PIECES))
    together = pieces.encode_together([" " + text for text in texts], keys, dropout)
    assert all(np.array_equal(ids, pieces.encode_alone(" " + text, key, dropout))
               for ids, text, key in zip(together, texts, keys))
    assert [pieces.model.decode(ids) for ids in together] == texts


def test_neighbours_are_nearly_those_of_a_full_search(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 32))
    vectors[300:340] = vectors[300]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 32), (1020, [float("nan")] * 32), (1040, [None] * 32), (None, [1.0] * 32)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10).collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], [scores[r.vec_id] for r in mine])
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        hits += len({r.vec_id for r in mine} & set(np.argsort(-scores, kind="stable")[:10]))
    assert len(found) == 300 and hits >= 0.9 * 300
    few = neighbours.nearest_neighbours(table.where("vec_id < 5"), F.col("vec_id") == 0)
    assert few.count() == 4


@pytest.mark.parametrize("width", [256, 768])
def test_wide_vectors_find_their_neighbours_too(spark, width):
    vectors = np.random.default_rng(7).normal(size=(600, width))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 30 == 0, 10).collect()}
    scores = vectors[::30] @ vectors.T
    scores[np.arange(20), np.arange(0, 600, 30)] = -np.inf
    best = {(30 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:10]}
    assert len(found & best) >= 0.9 * len(best)


def test_toxicity_is_learnt_from_labels(spark):
    """Labelled prose made up for the test: one invented insult marks the toxic documents."""
    rng = random.Random(8)
    common = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(1500):
        words = rng.choices(common, k=40)
        if i % 8 == 0:
            words[rng.randrange(40)] = rng.choice(["Grubhead", "snotling,"])
        rows.append((i, " ".join(words), int(i % 8 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic")).collect()
    assert all(r.predicted == (r.doc_id % 8 == 0) for r in scores if r.held_out)
    assert {r.held_out for r in scores} == {True, False}
    kept = toxicity.drop_toxic(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert kept.where("doc_id % 8 = 0").count() == 0 and kept.columns == ["doc_id", "text"]
    nothing = table.limit(0)
    scores = toxicity.toxicity(table.select("doc_id", "text"), nothing.select("doc_id", "toxic"))
    assert scores.select("score").distinct().count() == 1


def test_two_words_may_be_toxic_only_together(spark):
    """Made-up prose: "zorb" is an insult only beside "vexlar", which alone is as often toxic as any other word."""
    rng = np.random.default_rng(1)
    words = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in "prst"]
    rows = []
    for i in range(4000):
        mention, mild = rng.random() < 0.3, rng.random() < 0.12
        plain = not mention and rng.random() < 0.12
        text = [*rng.choice(words, 30), *["snark"] * plain, *["zorb"] * mild, *["vexlar"] * mention]
        rows.append((i, " ".join(rng.permutation(text)), int(plain or (mild and mention))))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))

    def wrong(vectors):
        used = dataclasses.replace(model, vectors=vectors)
        scores = {r["doc_id"]: r["_toxicity"] for r in toxicity.score_documents(table, used).collect()}
        return sum((scores[i] >= 0.5) != toxic for i, _, toxic in rows if zlib.crc32(str(i).encode()) % 5 == 0)

    assert wrong(model.vectors) <= 3
    assert wrong(np.zeros_like(model.vectors)) > 50
