"""Text operators against direct calculations, on made-up and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from actuarium.llm import (
    licenses,
    near_duplicates,
    packing,
    personal_data,
    quality,
    sentence_pieces,
    token_counts,
    toxicity,
)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
RANKS = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
WORDS = [f"{a}{b}{c}" for a in ("ba", "do", "li") for b in ("ra", "ne", "", "mo") for c in ("t", "s", "", "n")]


def texts(n: int, seed: int = 1) -> list[str]:
    """Made-up texts of ordinary words."""
    rng = random.Random(seed)
    return [" ".join(rng.choice(WORDS) for _ in range(rng.randint(30, 120))) for _ in range(n)]


def frame(spark, rows):
    """Documents with a column that clashes with results."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, kept string")


ODD = [None, "", " \n\t ", "a", "a a", "one two three one two three", "x\ny\nx\n\n\nx", "ñ 😀 |%% <b>", "same text", "same text",
       "word " * 5000, "y" * 50_000]


def test_toxicity_catches_disguised_insults_and_spares_clean_texts(spark):
    # Made-up insults in made-up texts.
    rng = random.Random(5)
    insults = ["blorgface", "snivelwit", "grunkhead"]
    clean = texts(300)
    bad = [f"{t} {rng.choice(insults)} {t[:40]}" for t in texts(80, 2)]
    model = toxicity.fit(clean + bad, [0] * len(clean) + [1] * len(bad))
    trial = [*texts(40, 3), "", None, "you blorgface", "you b.l.o.r.g.f.a.c.e", "you s n i v e l w i t", "a gruxnkhead here"]
    scored = toxicity.score_toxicity(frame(spark, trial), model).orderBy("doc_id").collect()
    assert [r.toxicity >= 0.5 for r in scored] == [False] * 42 + [True] * 4


def test_toxicity_without_both_labels_finds_nothing():
    assert toxicity.fit(["a", "b"], [0, 0]).weights.sum() == 0


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:], strict=False))
    often, covered, seen, repeated = Counter(windows), set(), set(), 0
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered |= {i, i + 1, i + 2}
    for line in (text or "").split("\n"):
        if line.strip(" \t\n\r\x0b\x0c"):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered))


def test_quality_counts_and_verdicts(spark):
    rows = ODD + texts(60) + [re.sub(" ", "%%% ", t) for t in texts(6, 4)]
    docs = frame(spark, rows)
    found = quality.judge(docs, docs.where("doc_id between 12 and 71").select("doc_id")).orderBy("doc_id").collect()
    for r, text in zip(found, rows, strict=True):
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text)
    assert not any(r.kept for r in found[:12]) and not any(r.kept for r in found[-6:])
    assert all(r.kept for r in found[12:72] if r.n_words >= 50 and 2 * r.n_repeat_words <= r.n_words)


@pytest.mark.parametrize("trusted", ["doc_id < 0", "doc_id = 0"])
def test_quality_without_trusted_texts_leaves_the_plain_rules(spark, trusted):
    docs = frame(spark, ["", *texts(400)])  # far more n-grams than buckets
    found = quality.judge(docs, docs.where(trusted).select("doc_id")).collect()
    assert {r.score for r in found} == {0.0} and all(r.kept != r.base_failed for r in found)
    assert sum(r.kept for r in found) > 200


FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def expected_spans(text):
    def valid(kind, hit):
        digits = re.sub("[^0-9]", "", hit)
        if kind == "ip":
            return all(int(x) <= 255 for x in hit.split("."))
        if kind == "card":
            odd = [int(d) for d in digits[::-1]]
            return 16 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(odd)) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [(k, m.start(), m.end()) for k, p in FORMATS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_personal_data_matches_the_formats(spark):
    # Made-up addresses and numbers, many of them deliberately malformed.
    rng = random.Random(8)
    parts = ["4111111111111111", "+1 (222) 333-4444", "4", "41", "-", "a@b.c", "1.2.3.4", ".", "300.1.1.1", "é"]
    rows = ["a@b.c_d@e.f", "a@b..c x@y.z..q", "1.2.3.4.5.6.7.8", "4111 1111-1111 1111", None, "", "%@-.-"]
    rows += ["".join(rng.choice("a1@.-+ 2_(é4") for _ in range(60)) for _ in range(400)]
    rows += [" ".join(rng.choice(parts) for _ in range(8)) for _ in range(200)]
    rows += ["1 " * 50_000, "a@" + "b." * 30_000, "x" * 100_000]
    found = personal_data.find_personal_data(frame(spark, rows), [[-1.0]]).orderBy("doc_id").collect()
    for r, text in zip(found[:-3], rows, strict=False):
        assert [tuple(s) for s in r.spans if s.kind != "secret"] == expected_spans(text)


def test_secrets_are_learned_and_masked(spark):
    # Made-up credentials.
    rows = [f"{t} password={hashlib.sha1(t.encode()).hexdigest()[:20]} end" for t in texts(40)]
    rows += [f"{t} part{i}number{i} end" for i, t in enumerate(texts(20, 2))] + [None, "mail me@x.org now"]
    docs = frame(spark, rows)
    masked = personal_data.redact(personal_data.find_personal_data(docs, personal_data.train(docs))).orderBy("doc_id").collect()
    assert all("password=<secret> end" in r.text for r in masked[:40])
    assert [r.text for r in masked[40:61]] == rows[40:61] and masked[61].text == "mail <email> now"


def test_personal_data_of_a_long_log_is_found_and_masked(spark):
    line = "user{0}@example.com used token=a1b2c3d4e5f6g7h8i9 from 10.0.0.7\n"  # invented for this test
    text = "".join(map(line.format, range(20_000)))
    found = personal_data.find_personal_data(frame(spark, [text, "é" + text]), [[1.0]])
    assert found.selectExpr("size(spans)").collect() == [(60_000,)] * 2
    masked = [r.text for r in personal_data.redact(found).orderBy("doc_id").collect()]
    assert masked[0] == "<email> used token=<secret> from <ip>\n" * 20_000
    assert masked[1] == "é" + masked[0]


def test_packing_keeps_every_token(spark):
    rows = ODD + texts(80)
    packed = packing.pack(frame(spark, rows), RANKS, capacity=64).collect()
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in rows]
    taken = Counter()
    for r in packed:
        assert r.ids_crc32 == crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        taken[r.doc_id] += r.length
    assert taken == Counter({i: len(x) for i, x in enumerate(ids)})
    ends = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.02 * sum(map(len, ids)) / 64 + 1


def test_packing_of_an_empty_table(spark):
    assert packing.pack(frame(spark, []).limit(0), RANKS).count() == 0


def word_pairs(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def test_near_sets_share_a_rare_key():
    rng = np.random.default_rng(7)
    common = np.unique(rng.integers(0, 1 << 63, 600).astype(np.uint64))
    often = np.zeros(near_duplicates.COUNTERS, np.int64)
    sets = []
    for _ in range(150):
        base = rng.choice(common, rng.integers(1, 40), replace=False)
        sets += [base, np.union1d(base, rng.choice(common, rng.integers(0, 9))), rng.permutation(base)[:max(1, len(base) * 9 // 10)]]
    sets = [np.unique(x) for x in sets]
    for x in sets:
        often[x % np.uint64(near_duplicates.COUNTERS)] += 1
    keys = [near_duplicates.rare_keys(x, often, 80) for x in sets]
    near = 0
    for i, x in enumerate(sets):
        for j, y in enumerate(sets):
            if i != j and len(x) <= len(y) and 100 * len(np.intersect1d(x, y)) >= 80 * len(np.union1d(x, y)):
                near += 1
                share = len(np.intersect1d(x, y))
                left = [dict(zip(k.tolist(), n.tolist(), strict=True)) for k, n in (keys[i], keys[j])]
                assert any(min(n, left[1].get(k, 0)) >= share for k, n in left[0].items())
    assert near > 100


def test_near_duplicates_form_exact_components(spark):
    rng = random.Random(4)
    rows = ODD + texts(60)
    for text in texts(12, 9):
        for _ in range(5):
            words = text.split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
            rows.append(" ".join(words))
    sets = [word_pairs(t) for t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                one, other = sorted((find(i), find(j)))
                root[other] = one
    found = near_duplicates.near_duplicates(frame(spark, rows), width=2).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == [(len(s), find(i)) for i, s in enumerate(sets)]
    stay = near_duplicates.one_per_group(frame(spark, rows), width=2)
    assert stay.columns == ["doc_id", "text", "kept"] and {r.doc_id for r in stay.collect()} == {find(i) for i in range(len(rows))}


def test_near_copies_among_form_letters_that_no_star_offers(spark, monkeypatch):
    # Made-up letters: 79 percent alike, each with one copy that is 81 percent alike. Only the first stars offer pairs.
    stars = near_duplicates._stars
    monkeypatch.setattr(near_duplicates, "_stars", lambda m, r, turn, p: stars(m, r, turn, p).where(F.lit(turn == 0)))
    form, rows = [f"form{i}" for i in range(120)], []
    for i in range(100):
        own = [f"own{i}x{j}" for j in range(30)]
        rows += [" ".join(form + own[:16]), " ".join(form + own[14:])]
    found = near_duplicates.near_duplicates(frame(spark, rows), width=1).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(200)}


def test_sentence_pieces_equal_the_library_and_decode_back(spark):
    rng = random.Random(6)
    rows = ODD + ["\x00a", "<s> <0x41>", "日本語 ñandú"] + ["".join(rng.choice("ab ethrinTHE  \n.,é日😀s") for _ in range(50)) for _ in range(300)]
    model = f"{TOKENIZERS}/piece_bpe_32k.model"
    encoded = sentence_pieces.encode_texts(frame(spark, rows), model)
    found = sentence_pieces.decode_pieces(encoded, model).orderBy("doc_id").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert [r.pieces for r in found] == [library.encode(t or "") for t in rows]
    assert [r.text for r in found] == [t or "" for t in rows]
    assert sentence_pieces.encode_texts(frame(spark, rows), model, decoded=True).orderBy("doc_id").collect() == [
        (r.doc_id, r.pieces, r.text) for r in found]


def test_pieces_follow_each_other_as_merging_says():
    codec = sentence_pieces.PieceCodec(f"{TOKENIZERS}/piece_bpe_32k.model")
    rng = np.random.default_rng(5)
    before, piece = rng.choice(codec.sorted_ids, (2, 20_000))
    joined = [[codec.pieces[a], codec.pieces[b]] for a, b in zip(before, piece, strict=True)]
    assert codec.all_follow(before, piece).tolist() == [codec.merged("".join(pair)) == pair for pair in joined]


def test_edited_texts_count_like_new_ones():
    rng, tokenizer = random.Random(3), packing.encoder(RANKS)
    for _ in range(400):
        text = "".join(rng.choice("ab  \n\t.,1é日s'") for _ in range(rng.randint(0, 900)))
        tree = token_counts.TokenTree(text, lambda part: len(tokenizer.encode_ordinary(part)))
        for _ in range(5):
            start, removed = rng.randint(0, len(text)), rng.randint(0, 12)
            inserted = "".join(rng.choice("ab  \n.1's") for _ in range(rng.randint(0, 8)))
            text = text[:start] + inserted + text[start + removed:]
            tree.edit(start, removed, inserted)
            assert tree.text == text and tree.tokens == len(tokenizer.encode_ordinary(text))


def test_licences_are_known_in_other_spellings(spark):
    mit = dict(licenses.KNOWN[:1])["MIT"]
    rows = [mit.upper().replace("LICENSE", "LICENCE").replace("\n", "  \n"), "Copyright (c) 2020 A. Person\n" + mit, mit + " not",
            "text\nreleased under the MIT licence\nmore", None, ""]
    found = licenses.find_licenses(frame(spark, rows), licenses.known_digests(spark)).collect()
    assert sorted((r.doc_id, r.line, r.license) for r in found if r.line == 0) == [(0, 0, "MIT"), (1, 0, "MIT")]
    assert [(r.doc_id, r.line) for r in found if r.doc_id > 1] == [(3, 2)]


def test_whole_licences_with_any_title_and_copyright_line(spark):
    mit, long = dict(licenses.KNOWN[:1])["MIT"], dict(licenses.known_texts())["Apache-2.0"]
    bsd = dict(licenses.KNOWN)["BSD-3-Clause"]
    rows = {
        "The MIT License (MIT)\n\nCopyright (c) A. Person\n\n" + mit: "MIT", mit: "MIT",
        "MIT License\n© A. Person\nAll rights reserved.\n" + mit: "MIT",
        "Copyright 2021, A. Person. All rights reserved.\n" + bsd.replace("\n1. ", "\n* ").replace("1.", "1"): None,
        "BSD 3-Clause License\n\n" + bsd: "BSD-3-Clause", " ".join(long.split()): "Apache-2.0", long.upper(): "Apache-2.0",
        bsd + mit: None,
    }
    found = licenses.find_licenses(frame(spark, rows), licenses.known_digests(spark)).where("line = 0").collect()
    assert {r.doc_id: r.license for r in found} == {i: v for i, v in enumerate(rows.values()) if v}


def test_known_licences_stay_apart(spark):
    known = {r.license for r in licenses.known_digests(spark).collect()}
    assert known == {name for name, _ in licenses.known_texts()}


@pytest.mark.parametrize("run", [
    lambda d: near_duplicates.near_duplicates(d), lambda d: quality.judge(d, d.select("doc_id")),
    lambda d: personal_data.find_personal_data(d, personal_data.train(d)),
    lambda d: licenses.find_licenses(d, licenses.known_digests(d.sparkSession)),
    lambda d: token_counts.recount(d.withColumn("edits", F.lit(None).cast("array<struct<start:int,removed:int,inserted:string>>")), RANKS),
])
def test_empty_tables_give_no_rows(spark, run):
    assert run(frame(spark, ["x"]).where("doc_id < 0")).count() == 0
