"""Text operators against plain versions, over small rows with nulls, empty and very long texts, and repeats."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicklake.llm import idfiles, lengths, mixing, nearcopies, packing, quality, repeats
from clicklake.llm.tables import in_stored_order
from clicklake.llm.tokens import WordEncoder, tokenizer_path, with_end

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
SCHEMA = "doc_id long, text string, lang string, source string, place int, key string"  # the last two clash with inner names


@pytest.fixture(scope="module")
def docs(spark):
    """Invented prose: a shared passage, near and exact copies, repeated ids, and odd texts."""
    rng = random.Random(5)
    words = ["lorem", "ipsum", "dolor", "été", "amet,", "sed.", "don't", "x9"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(900)) for _ in range(n))
    shared = prose(70)
    rows = [(i, prose(rng.randrange(5, 200)) + shared * (i % 3 == 0)) for i in range(40)]
    rows += [(50, rows[1][1]), (51, rows[2][1] + " end"), (52, None), (53, ""), (54, " \n "), (55, "a  b   c\n d\n\ne <|endoftext|>")]
    rows += [(56, prose(20_000)), (57, "ab" * 3000), (3, rows[3][1]), (4, "other text"), (None, "no id"), (None, None)]
    rows = [(i, t, "en", None if n % 5 == 0 else f"s{n % 4}", n, "k") for n, (i, t) in enumerate(rows)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def ids_of(name, text, end):
    return [*Tokenizer.from_file(tokenizer_path(name)).encode(text, add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_words_encode_like_whole_texts(docs, name):
    texts = [t for _, t in texts_of(docs)] + ["\x1c a \x1c  b", "tab\t x", "  two", "end ", "1² ²", "\ue000 private"]
    ids, bounds = with_end(*WordEncoder(tokenizer_path(name), capacity=50).encode(pa.array(texts)), 0)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [ids_of(name, t, 0) for t in texts]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_every_letter_before_a_mark_encodes_like_plain_text(name):
    letters = [chr(c) for c in range(0x110000) if chr(c).isalpha() and not 0x3400 < c < 0xD7FF]
    texts = [f"a{c}{mark}b x" for c in letters for mark in ".,\n"]
    ids, bounds = WordEncoder(tokenizer_path(name)).encode(pa.array(texts))
    plain = Tokenizer.from_file(tokenizer_path(name)).encode_batch_fast(texts, add_special_tokens=False)
    found = ids.tolist()
    assert [t for t, a, b, p in zip(texts, bounds, bounds[1:], plain) if found[a:b] != p.ids] == []


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_letters_before_punctuation_encode_like_plain_text(name):
    marks = [chr(c) for c in range(33, 127) if not chr(c).isalnum()] + ["\n", "\n\n", " \n", "\t\n ", "=\u0338"]
    texts = [f"{a}word{b}{c}s{b}" for a in ("", " ", "\n", "É") for b in marks for c in ("", *marks)]
    texts += ["WORD word<|endoftext|>s", "", "it's\nIT'S", "<|ENDOFTEXT|>.\nNew"]
    ids, bounds = WordEncoder(tokenizer_path(name)).encode(pa.array(texts))
    plain = Tokenizer.from_file(tokenizer_path(name)).encode_batch_fast(texts, add_special_tokens=False)
    assert [t for t, a, b, p in zip(texts, bounds, bounds[1:], plain) if ids[a:b].tolist() != p.ids] == []
    assert WordEncoder(tokenizer_path(name)).encode(pa.array([], pa.string()))[1].tolist() == [0]


def test_a_word_is_encoded_once_however_it_is_written_or_followed(monkeypatch):
    encoder, learned = WordEncoder(tokenizer_path(WORDS), capacity=20), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (learned.extend(words), learn(words)))
    encoder.encode(pa.array(["word word! word? (word) word;\nword"]))
    for i in range(10):  # more words than are kept
        encoder.encode(pa.array(["word " + " ".join(f"{chr(97 + i)}{chr(97 + j)}" for j in range(6))]))
    assert learned.count("word") == 1 and not [w for w in learned if "word" in w and w not in ("word", "(word")]
    assert len(encoder.known) + len(encoder.older) < 40


def test_id_files_round_trip(spark, docs, empty, tmp_path):
    idfiles.write_id_files(docs, tokenizer_path(BYTES), 0, str(tmp_path / "ids"))
    got = sorted(map(tuple, idfiles.read_id_files(spark, str(tmp_path / "ids")).collect()), key=lambda r: r[1])
    want, start = [], 0
    for doc, text in sorted(texts_of(docs), key=lambda r: (-1 if r[0] is None else r[0], r[1])):
        ids = ids_of(BYTES, text, 0)
        want.append((doc, start, len(ids), crc(ids)))
        start += len(ids)
    assert got == want
    for r in idfiles.read_id_files(spark, str(tmp_path / "ids"), with_ids=True).collect():
        assert len(r["ids"]) == r["n_tokens"] and crc(r["ids"]) == r["ids_crc32"]
    idfiles.write_id_files(empty, tokenizer_path(BYTES), 0, str(tmp_path / "none"))
    assert idfiles.read_id_files(spark, str(tmp_path / "none")).count() == 0


def test_one_document_of_a_block():
    ids = np.array([1, 2, 1, 2, 0, 1, 2, 1, 2, 3, 0] * 40, "<u4")
    ends = np.flatnonzero(ids == 0) + 1
    first, rules, symbols = idfiles.repair(ids, ends)
    block = idfiles.Block(first, rules.tobytes(), symbols.tobytes(), ends)
    assert len(symbols) < len(ids) / 3
    assert block.ids(7, 8).tolist() == ids[ends[6] : ends[7]].tolist()


def test_repeated_passages_match_brute_force(docs, empty):
    seen, want = set(), {}
    for doc, text in sorted(set(texts_of(docs)), key=lambda r: (-1 if r[0] is None else r[0], hashlib.md5(r[1].encode()).digest())):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            gone[i : i + 100] |= data[i : i + 100] in seen
            seen.add(data[i : i + 100])
        want[doc, text] = bytes(np.frombuffer(data, np.uint8)[~gone])
    got = repeats.remove_repeats(docs).select("row.doc_id", "row.place", "kept").collect()
    texts = {r["place"]: r["text"] or "" for r in docs.collect()}
    assert len(got) == docs.count()
    assert [r["place"] for r in got if bytes(r["kept"]) != want[r["doc_id"], texts[r["place"]]]] == []
    assert repeats.drop_repeats(docs).columns == docs.columns
    assert repeats.drop_repeats(empty).count() == 0


def test_packing_fills_sequences_without_gaps(docs, empty):
    pieces = packing.token_pieces(docs, tokenizer_path(WORDS), 1, capacity=256)
    rows = packing.pack(pieces, 256).orderBy("sequence_id", "offset").collect()
    want = sorted((d or -1, a, ids[a : a + 256]) for d, t in texts_of(docs) for ids in [ids_of(WORDS, t, 1)] for a in range(0, len(ids), 256))
    assert sorted((r["doc_id"] or -1, r["start"], r["ids"]) for r in rows) == want
    filled = {}
    for r in rows:
        assert r["offset"] == filled.get(r["sequence_id"], 0) and r["length"] == len(r["ids"])
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 256 and len(filled) <= -(-sum(filled.values()) // 256) + 1
    assert packing.pack(packing.token_pieces(empty, tokenizer_path(WORDS), 1)).count() == 0


def test_packing_many_short_pieces(spark):
    """Empty texts are one token each; thousands of them fill sequences to the last place."""
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("").alias("text"))
    rows = packing.pack(packing.token_pieces(docs, tokenizer_path(WORDS), 1)).collect()
    assert sorted((r["sequence_id"], r["offset"]) for r in rows) == [(i // 4096, i % 4096) for i in range(5000)]
    plan = packing.plan_sequences({1: 3000, 2: 3000, 3: 3000, 4: 3000, 4000: 2}, 4096, visits=5)
    assert sum(times for _, times in plan) == -(-38_000 // 4096)


def fewest_bins(pieces, capacity):
    """The least number of bins, by trying every way to share them."""
    best = len(pieces)

    def place(at, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if at == len(pieces):
            best = len(bins)
            return
        for i, filled in enumerate(bins):
            if filled + pieces[at] <= capacity:
                place(at + 1, [*bins[:i], filled + pieces[at], *bins[i + 1 :]])
        place(at + 1, [*bins, pieces[at]])

    place(0, [])
    return best


def test_plans_need_the_fewest_sequences():
    rng = random.Random(2)
    for _ in range(150):
        pieces = [rng.randrange(8, 60) for _ in range(9)]
        plan = packing.plan_sequences(Counter(pieces), 100)
        assert Counter(x for filling, times in plan for x, n in filling.items() for _ in range(n * times)) == Counter(pieces)
        assert max(sum(x * n for x, n in filling.items()) for filling, _ in plan) <= 100
        assert sum(times for _, times in plan) == fewest_bins(pieces, 100), pieces


def test_plans_turn_from_the_fullest_sequence_where_others_need_its_pieces():
    counts = {1366: 300, 1367: 300, 1365: 10, 2048: 5, 2049: 400, 1000: 50}
    plan = packing.plan_sequences(counts, 4096)
    assert sum(times for _, times in plan) <= 506  # filling each sequence as far as possible needs 518
    assert all(sum(n * times for filling, times in plan if x in filling for n in [filling[x]]) == counts[x] for x in counts)


def test_sequences_follow_the_stored_order(spark, tmp_path):
    """Documents stored against the order of their ids and lengths: sequences come in the order of storage."""
    rows = [(1000 - i, "a " * (150 + i % 3 * 20)) for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "a"))
    docs = in_stored_order(spark.read.parquet(str(tmp_path / "a")))
    assert {r["doc_id"]: r["position"] for r in docs.collect()} == {1000 - i: i for i in range(300)}
    found = packing.pack(packing.token_pieces(docs, tokenizer_path(WORDS), 1, capacity=256), 256)
    means = [r["mean"] for r in found.groupBy("sequence_id").agg(F.avg("position").alias("mean")).orderBy("sequence_id").collect()]
    assert means == sorted(means) and means[0] < 5 and means[-1] > 294
    length = F.pmod(F.xxhash64("id"), F.lit(20)) + 1
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.col("id").alias("position"), F.lit(0).alias("piece"), length.alias("length"))
    many = packing.pack(many.withColumn("ids", F.array_repeat(F.lit(7), F.col("length").cast("int"))), 64)
    r = many.agg(F.corr("position", "sequence_id").alias("order"), F.sum("length").alias("tokens"), F.countDistinct("sequence_id").alias("n")).first()
    assert r["order"] > 0.99 and r["n"] <= 1.01 * r["tokens"] / 64 + 1


def test_packed_documents_carry_checksums(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = packing.packed_documents(spark, str(tmp_path)).collect()
    want = sorted((d or -1, a, crc(ids[a : a + 4096])) for d, t in texts_of(docs) for ids in [ids_of(WORDS, t, 1)] for a in range(0, len(ids), 4096))
    assert sorted((r["doc_id"] or -1, r["start"], r["ids_crc32"]) for r in rows) == want


def test_context_limits(docs, empty):
    sizes = np.array([len(ids_of(BYTES, t, 0)) - 1 for _, t in texts_of(docs)])
    got = lengths.context_limits(lengths.length_histogram(docs, tokenizer_path(BYTES))).collect()
    assert {r["context_limit"] for r in got} == set(sizes.tolist())
    for r in got:
        kept = np.minimum(sizes, r["context_limit"])
        assert (r["docs_within"], r["tokens_kept"], r["tokens_cut"]) == ((sizes <= r["context_limit"]).sum(), kept.sum(), (sizes - kept).sum())
    assert lengths.context_limits(lengths.length_histogram(empty, tokenizer_path(BYTES))).count() == 0


def test_near_copies(spark, docs, empty):
    texts = texts_of(docs)
    found = nearcopies.near_copies(docs)
    classes = {r["doc_id"]: r["class_id"] for r in found.collect()}
    assert found.count() == docs.count()
    assert classes[50] == 1 and classes[51] == 2 and classes[53] == classes[52]
    assert all(classes[i] == i for i in (5, 7, 8, 54, 55, 56, 57))
    kept = nearcopies.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == found.where("class_id is not null").select("class_id").distinct().count() + 2  # no id; id 4 twice
    assert nearcopies.drop_near_copies(empty).count() == 0 and len(texts) == docs.count()


def test_similarity_follows_text_order():
    one = np.arange(100, dtype=np.uint64)
    assert nearcopies.similarity(one, one[2:]) == 0.98
    assert nearcopies.similarity(one, np.r_[one[50:], one[:50]]) < 0.8


def test_mix_reaches_its_targets(docs, empty):
    sizes = docs.select("doc_id", "source", mixing.word_count(docs["text"]).alias("size"), "place")
    targets = mixing.source_targets(sizes)
    rows = mixing.curriculum(sizes, targets).collect()
    total = sum(r["size"] for r in rows)
    by_source = {r["source"]: r for r in rows}
    assert len(rows) == docs.count()
    assert sum(r["target"] for r in by_source.values()) == pytest.approx(1.5 * total)
    for source, r in by_source.items():
        mine = [x for x in rows if x["source"] == source]
        assert r["target"] <= 2 * r["source_size"] and abs(sum(x["taken"] for x in mine) - r["target"]) <= max(x["size"] for x in mine)
    assert all(0 <= p <= 1 for r in rows for p in r["positions"])
    assert mixing.mix_documents(docs).columns == docs.columns and mixing.mix_documents(empty).count() == 0


def test_classifier_on_held_out_labels(spark, empty):
    """Made-up texts: clean sentences are good, lists of symbols bad."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeionrst") for _ in range(rng.randrange(2, 8)))
    rows = [(i, " ".join(word() + ("***" if i % 4 == 0 else "") for _ in range(60)) + ".", int(i % 4 > 0)) for i in range(400)]
    docs = spark.createDataFrame([*[r[:2] for r in rows], (900, None), (None, ""), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*[(r[0], r[2]) for r in rows], (1, None), (None, 1)], "doc_id long, quality int")
    found = quality.judged_documents(docs, labels).withColumn("held", quality.held_out(F.col("doc_id"))).collect()
    assert len(found) == 403 and all(0 <= r["_score"] <= 1 and r["_good"] == (r["_score"] >= 0.3) for r in found)
    held = [r for r in found if r["held"] and r["doc_id"] < 400]
    assert len(held) > 40 and np.mean([r["_good"] == (r["doc_id"] % 4 > 0) for r in held]) > 0.95
    assert quality.drop_poor_documents(empty, labels).count() == 0
    assert quality.drop_poor_documents(docs, labels.limit(0)).count() == 403


def test_callers_columns_pass_through_every_stage(spark, docs, tmp_path):
    """Named like what the stages use inside; made-up values come back as they were."""
    names = ["_id", "_key", "_doc", "_worth", "_position", "position", "row", "carried", "an odd name"]
    plain = docs.select("doc_id", "text", "source").where("doc_id is not null").dropDuplicates(["doc_id"])
    marked = plain.select("*", *[F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names])
    labels = plain.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    stages = [lambda d: quality.drop_poor_documents(d, labels), nearcopies.drop_near_copies, repeats.drop_repeats, mixing.mix_documents]
    for stage in stages:
        rows = stage(marked).collect()
        assert rows and all(r.__fields__ == marked.columns and all(r[n] == f"{n}{r['doc_id']}" for n in names) for r in rows)
    marked.write.parquet(str(tmp_path / "d"))
    assert in_stored_order(spark.read.parquet(str(tmp_path / "d")), ["doc_id", "text"]).columns == ["doc_id", "text", "position"]


def test_features_of_long_texts_are_counted_in_parts(monkeypatch):
    texts = pa.array(["Some text, here.\n", "", None, "x", "éé 12 " * 40])
    whole = quality.features(texts)
    monkeypatch.setattr(quality, "PART_BYTES", 7)
    assert (quality.features(texts) == whole).all()


def test_full_word_cache_keeps_the_words_at_hand():
    encoder = WordEncoder(tokenizer_path(WORDS), capacity=2)
    encoder.encode(pa.array(["x some plain words"]))
    learn, learned = encoder._learn, []
    encoder._learn = lambda pieces: learned.extend(pieces) or learn(pieces)
    ids, _ = encoder.encode(pa.array(["x some plain words Größer"]))
    assert learned == ["Größer"]
    assert ids.tolist() == encoder.tokenizer.encode("x some plain words Größer", add_special_tokens=False).ids
