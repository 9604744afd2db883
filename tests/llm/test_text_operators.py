"""Quality scores and rules, line and near-duplicate removal, and encoding of made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from array import array
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from fitloom.llm import bpe, line_dedup, quality_classifier, quality_rules, simhash_dedup
from fitloom.llm.lexicon import Lexicon, compile_lexicon
from fitloom.llm.ngrams import Features
from fitloom.session import read_table

DOCUMENTS = "doc_id long, text string, source string"
ODD_TEXTS = [None, "", " \n\t ", "one", "a b c", "ünï 字 😀", "x" * 50_000, "word " * 20_000]


def odd_documents(spark):
    """Nulls, empty and very long texts, and repeated rows."""
    rows = [(i, t, None if i % 3 == 0 else "s") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[3:5], DOCUMENTS)


def test_features_and_dot_products_agree():
    texts = pa.array(["a b, c c c", None, "", "Ü ü ü !! !!", "abc"])
    for characters in (False, True):
        features = Features(10, characters)
        weights = np.random.default_rng(1).normal(size=features.width).astype(np.float32)
        slow = [weights[slots] @ values + 0.5 for slots, values in features.rows(texts)]
        assert np.allclose(features.margins(texts, weights, 0.5), slow, atol=1e-4)
        assert np.allclose(slow[1:3], 0.5)


def test_quality_is_learnt_without_the_held_out_labels(spark, root):
    scored = quality_classifier.document_quality_scores(spark, root)
    assert scored.count() == read_table(spark, root, "documents").count()
    judged = scored.where("held_out").join(read_table(spark, root, "labels"), "doc_id").collect()
    assert len(judged) > 50
    assert np.mean([r["predicted"] == r["quality"] for r in judged]) > 0.97


def test_quality_without_labels_is_undecided(spark):
    features = Features(8)
    labels = spark.createDataFrame([(1, None), (2, 7)], "doc_id long, quality int")
    rows = quality_classifier.labelled_rows(odd_documents(spark), labels, features)
    model = quality_classifier.fit_follow_the_leader(*rows, features)
    clash = odd_documents(spark).selectExpr("*", "'old' AS score")
    assert {r["score"] for r in quality_classifier.score_quality(clash, model).collect()} == {0.5}


def brute_counts(text: str | None) -> tuple:
    spaces = " \t\n\x0b\x0c\r"
    words = "".join(" " if c in spaces else c for c in text or "").split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(spaces)]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), repeated, len(again)


def test_rule_counts_match_a_plain_count():
    draw = random.Random(5)
    texts = ["".join(draw.choices(["a", "b ", "ü ", "\n", "a b a b ", "#", "\x85", "\t"], k=draw.randrange(60))) for _ in range(300)]
    texts += [None, "", "x y x y x y x y", "\n\n a \n a \n"]
    assert quality_rules.text_counts(pa.array(texts)).tolist() == [list(brute_counts(t)) for t in texts]


def test_rules_keep_good_documents_and_their_columns(spark, root):
    documents = read_table(spark, root, "documents").selectExpr("*", "'mine' AS kept", "7 AS n_words")
    kept = quality_rules.keep_good_documents(spark, documents, root)
    assert kept.columns == documents.columns
    rows = kept.join(read_table(spark, root, "labels").select("doc_id", "quality"), "doc_id").collect()
    assert rows and {(r["kept"], r["n_words"]) for r in rows} == {("mine", 7)}
    assert np.mean([r["quality"] for r in rows]) > 0.98
    model = quality_rules.fit_quality_model(documents, read_table(spark, root, "labels").limit(0))
    assert quality_rules.apply_quality_rules(odd_documents(spark), model).where("kept").count() == 0


def test_boilerplate_is_relative_to_its_site(spark):
    # Site a repeats a menu on every page; site b has the same line once. Page
    # copies count once, so the copied page of site b keeps its lines.
    rows = [(i, f"menu\nstory {i}\n\nend {i}", "a") for i in range(20)]
    rows += [(100 + i, f"tale {i}", "b") for i in range(20)] + [(130, "menu\nother", "b")]
    rows += [(140 + i, "copied\npage", "b") for i in range(15)] + [(200, "menu", None), (201, None, "a"), (202, "menu", "a")]
    df = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "'x' AS n_lines_dropped", "1 AS site", "2 AS _site", "3 AS boilerplate", "4 AS row", "5 AS kept")
    got = {r["doc_id"]: (r["text"], r["n_lines_dropped"]) for r in line_dedup.drop_boilerplate_lines(df).collect()}
    for doc_id, text, source in rows:
        if source == "a" and text:
            assert got[doc_id] == ("\n".join(line for line in text.split("\n") if line != "menu"), 1)
        else:
            assert got[doc_id] == (text, 0)
    assert line_dedup.drop_boilerplate_lines(df.limit(0)).count() == 0


def made_up_words(draw, n):
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))


def test_notices_and_passages_go_and_common_sentences_stay(spark):
    # Made-up texts: 1,000 pages, a notice at the end of 24 of them, a long passage on 10, a short sentence on 150.
    draw = random.Random(4)
    notice, passage, sentence = "Licensed under CC BY 4.0.", made_up_words(draw, 60), "Licensed under a name of his own, he sang."
    rows = []
    for i in range(1000):
        lines = [made_up_words(draw, 30), made_up_words(draw, 5)]
        lines = [sentence] * (i % 20 < 3) + [passage] * (100 <= i < 110) + lines + [notice] * (i < 24)
        rows.append((i, "\n".join(lines), "a"))
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate_lines(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    for i, text, _ in rows:
        assert got[i] == "\n".join(line for line in text.split("\n") if line not in (notice, passage))


def test_short_menu_goes_beside_a_long_notice(spark):
    # Made-up texts: a third of the pages share a menu and a notice, which is the longest line of each.
    draw = random.Random(6)
    notice = made_up_words(draw, 30)
    rows = [(i, "\n".join([made_up_words(draw, 12), made_up_words(draw, 14)]), "a") for i in range(300)]
    rows += [(i, "\n".join(["home news shop", made_up_words(draw, 12), made_up_words(draw, 14), notice]), "a") for i in range(300, 450)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate_lines(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    for i, text, _ in rows:
        assert got[i] == text.removeprefix("home news shop\n").removesuffix("\n" + notice)


def test_near_copies_keep_their_lines(spark):
    # Made-up texts: a third of the site's pages are one article with some words changed.
    draw = random.Random(5)
    article = [made_up_words(draw, n).split() for n in (50, 40, 30, 8, 5)]
    rows = [(i, "\n".join([made_up_words(draw, 40), made_up_words(draw, 6), "menu"]), "a") for i in range(400)]
    for i in range(400, 600):
        lines = [" ".join("changed" + str(i) if draw.random() < 0.02 else w for w in line) for line in article]
        rows.append((i, "\n".join([*lines, "menu"]), "a"))
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate_lines(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    for i, text, _ in rows:
        assert got[i] == text.removesuffix("\nmenu")


def brute_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in words).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_a_bitwise_vote():
    for text in [*ODD_TEXTS[:7], "The the THE the cat", "a b c d e f g", "Ä ä ß x"]:
        assert simhash_dedup.fingerprint(text) == brute_fingerprint(text)


@pytest.mark.parametrize("group_limit", [2000, 40])
def test_linked_fingerprints_form_the_right_groups(spark, group_limit):
    draw = random.Random(9)
    base = [draw.getrandbits(64) for _ in range(150)] + [0, (1 << 64) - 1]
    prints = set(base)
    for value in base[:40]:  # chains of close values, and one dense cluster
        for _ in range(4):
            value ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            prints.add(value)
    prints |= {base[0] ^ (1 << i) for i in range(64)} | {base[1] ^ (1 << i) for i in range(30)}
    prints = sorted(prints)
    group = {p: p for p in prints}
    changed = True
    close = [(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 2]
    while changed:
        changed = False
        for a, b in close:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    df = spark.createDataFrame([(signed(p),) for p in prints], "simhash long")
    roots = simhash_dedup.connected_groups(simhash_dedup.fingerprint_links(df, 2, group_limit)).collect()
    found = {r["node"]: r["root"] for r in roots}
    ours, wanted = {}, {}
    for p in prints:
        ours.setdefault(found.get(signed(p), signed(p)), set()).add(p)
        wanted.setdefault(group[p], set()).add(p)
    assert sorted(map(sorted, ours.values())) == sorted(map(sorted, wanted.values()))


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text, "s"), (3, text, "t"), (9, text + " end", "s"), (7, "quite another text here", "s"), (8, None, None), (2, "", "s")]
    documents = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 AS simhash")
    groups = {r["doc_id"]: r["component_id"] for r in simhash_dedup.near_duplicate_groups(documents).collect()}
    assert groups[5] == groups[3] == 3 and groups[7] == 7 and groups[8] == groups[2] == 2
    kept = simhash_dedup.keep_one_of_each_group(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))
    assert simhash_dedup.near_duplicate_groups(documents.limit(0)).count() == 0


def test_rows_with_repeated_or_missing_ids_are_judged_one_by_one(spark):
    copied, other = " ".join(f"w{i}" for i in range(400)), "this text shares its id with a copy"
    rows = [(1, copied, "s"), (2, copied, "s"), (2, other, "s"), (2, other, "s"), (None, "nobody numbered this text", "s"), (None, copied, "t")]
    kept = simhash_dedup.keep_one_of_each_group(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, "nobody numbered this text"), (1, copied), (2, other)]


def test_lexicon_returns_what_was_compiled(tmp_path):
    draw = random.Random(2)
    words = {bytes(draw.choices(b"abcde\xff\x00", k=draw.randrange(1, 9))) for _ in range(3000)}
    entries = {w: array("I", range(i % 4)).tobytes() + w[:1] * 4 for i, w in enumerate(sorted(words))}
    compile_lexicon(entries, str(tmp_path / "words"))
    found = Lexicon(str(tmp_path / "words"))
    others = [w + b"a" for w in words if w + b"a" not in words] + [b"", b"zz"]
    assert found.find(list(entries)) == list(entries.values())
    assert found.find(others) == [None] * len(others)


def test_encoding_equals_the_tokenizers_library():
    exact = Tokenizer.from_file(bpe.vocabulary_file())
    ours = bpe.BytePairTokenizer.from_file(bpe.vocabulary_file())
    pool = [*" \n\t\r'\x1c\x85\xa0　aBcé1٣字😀|<>.,!ß", "<|endoftext|>", "'s", "  ", "the", " of"]
    draw = random.Random(4)
    texts = ["".join(draw.choices(pool, k=draw.randrange(40))) for _ in range(2000)] + ["", "ab" * 4000, " " * 3000]
    for text, ids in zip(texts, ours.encode_all(texts), strict=True):
        wanted = exact.encode(text, add_special_tokens=False).ids
        assert list(memoryview(ids).cast("I")) == wanted
        assert ours.decode(ids) == exact.decode(wanted, skip_special_tokens=False)


def test_documents_survive_the_round_trip(spark):
    documents = odd_documents(spark).selectExpr("*", "'old' AS ids")
    tokenizer = bpe.with_lexicon(bpe.BytePairTokenizer.from_file(bpe.vocabulary_file()), documents, words=3)
    back = bpe.decode_documents(bpe.encode_documents(documents, tokenizer), tokenizer).collect()
    assert len(back) == len(ODD_TEXTS) + 2 and all(r["decoded"] == (r["text"] or "") for r in back)
    digests = {r["doc_id"]: r for r in bpe.round_trip_digests(documents, tokenizer).collect()}
    for r in back:
        assert digests[r["doc_id"]]["ids_sha256"] == hashlib.sha256(array("I", r["ids"]).tobytes()).hexdigest()
        assert digests[r["doc_id"]]["decoded_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()
    none = documents.limit(0)
    assert bpe.encode_documents(none, bpe.with_lexicon(tokenizer, none)).count() == 0
    assert os.path.isfile(bpe.vocabulary_file())
