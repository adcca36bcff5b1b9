"""Phrase mining against plain counting, over small made-up texts."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from clicklake.llm import phrases, words as word_parts

SCHEMA = "doc_id long, lang string, text string, phrase string, n int"  # the last two clash with inner names


def plain_collocations(rows, least, cover, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        kept = []
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in known.items():
            if any(len(q) > len(p) and 100 * b >= cover * a and p in (q[:2], q[1:]) for q, b in known.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, text, l, r) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, text.decode(), -a, l, r, totals[lang], -score))
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["New", "york", "CITY", "été", "Été", "the", "of", "a b", "ﬁn", "x-1", "state", "\x1cq"]
    glue = [" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\x0b", " .", " ! "]
    text = lambda n: "".join(rng.choice(words[: rng.choice([3, 12])]) + rng.choice(glue) for _ in range(n))
    made = [(rng.choice(["en", "fr", None, ""]), text(rng.randrange(60))) for _ in range(120)]
    return made + [("en", None), ("de", ""), ("fr", " . "), ("en", text(9_000)), *[("de", "Guten Tag liebe Leute")] * 12]


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_match_plain_counting(spark, rows, top):
    df = spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], SCHEMA).repartition(3)
    got = phrases.collocations(df, top=top).collect()
    assert sorted(map(tuple, got)) == sorted(plain_collocations(rows, 10, 50, top))


def test_cuts_lose_and_double_no_phrase(rows, monkeypatch):
    data = max((t or "" for _, t in rows), key=len).encode()

    def counts():
        found = Counter()
        for texts, n in phrases.part_counts(data, "en", None, []):
            found.update(dict(zip(texts.to_pylist(), n.tolist())))
        return found

    whole = counts()
    monkeypatch.setattr(word_parts, "SLICE_BYTES", 50)
    assert counts() == whole and len(whole) > 500


def test_word_runs_overlap(monkeypatch):
    monkeypatch.setattr(word_parts, "SLICE_BYTES", 5)
    runs = [[b"|" if i < 0 else words[i].as_py() for i in at][overlap:] for words, at, overlap in phrases.piece_runs(b"Ab  cd ef.gh\tij kl")]
    assert sum(runs, []) == [b"ab", b"cd", b"ef", b"|", b"gh", b"ij", b"kl"]


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_word_hashes_tell_words_apart():
    words = [*{f"{a}{b}" for a in "abcdé" for b in range(3000)}, "ab", "ba", "", "x" * 5000, "x" * 5001]
    whole = word_parts.word_hashes(pa.array(words))
    assert len(set(whole.tolist())) == len(words) == len(set((whole >> 28).tolist()))
    assert (word_parts.word_hashes(pa.array(words).slice(7, 50)) == whole[7:57]).all()
    assert not set(word_parts.word_hashes(pa.array(words), 5).tolist()) & set(whole.tolist())
