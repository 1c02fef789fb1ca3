"""Every corpus operator against a plain version, an exact round trip or held-out labels."""

from __future__ import annotations

import os
from collections import defaultdict

import brute
import numpy as np
import pyarrow as pa
import pytest
from helpers import data_root
from pyspark.sql import functions as F

from ecolens.llm import (exact_dedup, line_dedup, mixing, near_duplicates, piece_codec, quality_classifier,
                         quality_rules, repeated_passages, token_counts, token_files)
from ecolens.llm.text import likely_members
from ecolens.session import work_dir

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PIECES = f"{TOKENIZERS}/piece_bpe_32k.model"


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_near_duplicates(docs, texts, nothing):
    found = near_duplicates.near_duplicate_links(docs, block=8)
    assert by_id(found, "class_id", "n_links") == brute.near_duplicates(texts)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for c, _ in brute.near_duplicates(texts).values()}
    assert near_duplicates.near_duplicate_links(nothing).count() == 0


def test_rows_that_repeat_an_id_count_as_one_document(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "u v w x y z"), (None, "a b c d e f")]
    found = near_duplicates.near_duplicate_links(spark.createDataFrame(rows, "doc_id int, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 0), (1, 1, 0), (2, 2, 0)]


def test_likely_members_keeps_every_member_and_little_else(spark):
    rows, members = spark.range(-50_000, 50_000), spark.range(-50_000, 50_000, 7).toDF("member")
    kept = {r.id for r in likely_members(rows, "id", members, "member").collect()}
    wanted = {r.member for r in members.collect()}
    assert wanted <= kept and len(kept) < 1.01 * len(wanted)
    assert likely_members(rows, "id", members.where("false"), "member").count() == 0


def test_posterior_test_drops_unlikely_pairs_only():
    needed = near_duplicates.least_matches(0.8, 1e-6)
    assert needed == sorted(needed) and needed[-1] < 0.8 * near_duplicates.COMPARED
    a = np.arange(128, dtype=np.uint16)
    b = np.where(np.arange(128) % 10 < 8, a, a + 1000)
    assert near_duplicates.plausible(a, b, needed) and not near_duplicates.plausible(a, a + 1000, needed)


def unigram_library(vocabulary, has_bytes=True):
    from tokenizers import Tokenizer, models, pre_tokenizers
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, has_bytes))
    library.pre_tokenizer = pre_tokenizers.Metaspace(split=False)  # so that pieces of several spaces count
    return library


def test_token_counts_equal_the_unigram_tokenizer(docs, texts, nothing):
    vocabulary = token_counts.piece_vocabulary(PIECES)
    library = unigram_library(vocabulary)
    found = by_id(token_counts.count_tokens(docs, vocabulary), "n_words", "n_tokens")
    for doc, text in texts.items():
        assert found[doc] == (len(brute.words(text)), len(library.encode(text or "").ids)), doc
    assert token_counts.count_tokens(nothing, vocabulary).count() == 0


def test_white_space_counts_as_tokens():
    vocabulary = token_counts.piece_vocabulary(PIECES)
    counter, library = token_counts.TokenCounter(vocabulary), unigram_library(vocabulary)
    assert counter.text_count("a\nb c\td") == 6          # ▁a, line feed, b, ▁c, tab, d
    assert counter.text_count("a    b") == 3             # ▁a ▁▁▁ ▁b
    rnd = np.random.default_rng(7)
    alphabet = list("etaoin   \n\n\t\r▁.;{}0é漢🙂\u3000") + ["the", "ing", "    ", "\n\t\t", "}\r\n"]
    for n in rnd.integers(0, 60, 2000):
        text = "".join(rnd.choice(alphabet, n))
        assert counter.text_count(text) == len(library.encode(text).ids), repr(text)


@pytest.mark.parametrize("pieces", ["▁ ▁a a b ab", "▁a a b", "▁ a b a▁b", "▁ a b a\nb \n", "▁ a ▁▁ \t"])
def test_units_change_no_count_under_small_vocabularies(pieces):
    vocabulary = [(p, -1.0 - i) for i, p in enumerate(pieces.split(" "))]
    counter, library = token_counts.TokenCounter(vocabulary), unigram_library(vocabulary, False)
    rnd = np.random.default_rng(9)
    for n in rnd.integers(0, 20, 500):
        text = "".join(rnd.choice(list("aabb  \n\t?"), n))
        assert counter.text_count(text) == len(library.encode(text).ids), repr(text)


def test_token_count_ties_and_unknown_characters():
    counter = token_counts.TokenCounter([("▁", -1.0), ("▁a", -1.0), ("b", -1.0), ("a", -1.0), ("ab", -1.0)])
    assert counter.count("▁ab") == 2          # ▁a b and ▁ ab score the same
    assert counter.count("▁b??b") == 4        # a run of unknown characters is one token


def test_quality_rules(docs, texts, nothing):
    found = by_id(quality_rules.apply_rules(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                  "n_repeat_words", "base_failed", "kept")
    for doc, text in texts.items():
        measures = brute.base_measures(text)
        assert found[doc][:5] == measures
        assert found[doc][5] == (measures[0] < 50 or 2 * measures[4] > measures[0])
        assert not (found[doc][5] and found[doc][6])
    assert quality_rules.apply_rules(nothing).count() == 0


def test_repeated_passages(docs, texts, nothing):
    found = (repeated_passages.remove_repeated_passages(docs, groups=5)
             .withColumn("digest", F.sha2("kept_text", 256)))
    assert by_id(found, "n_words", "n_removed", "digest") == brute.without_repeats(texts)
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_digest_index_keeps_the_first_of_all_batches(spark, docs, texts, nothing):
    path = work_dir(spark, "digest-index-test")
    index = exact_dedup.DigestIndex(spark, path, buckets=4)
    assert index.add(nothing).count() == 0
    later, first = docs.where("doc_id < 40 or doc_id = 71"), docs.where("doc_id >= 40 and doc_id != 71")
    kept = by_id(index.add(first), "keep_id", "group_size", "kept")
    assert kept[60] == (60, 2, True) and kept[61] == (60, 2, False)
    assert kept[63] == (63, 2, True) and kept[64] == (63, 2, False)
    again = exact_dedup.DigestIndex(spark, path, buckets=4)
    new = again.new_documents(later)
    assert new.columns == docs.columns
    known = {texts[i] for i in texts if i >= 40 and i != 71}
    fresh = {min(j for j in range(40) if texts[j] == texts[i]) for i in range(40) if texts[i] not in known}
    assert {r.doc_id for r in new.collect()} == fresh
    assert again.read().groupBy("digest").count().where("count > 1").count() == 0


def test_new_documents_are_one_row_for_each_new_text(spark):
    index = exact_dedup.DigestIndex(spark, work_dir(spark, "digest-index-test"), buckets=4)
    table = lambda rows: spark.createDataFrame(rows, "doc_id int, text string")
    batch = table([(1, "a"), (2, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "d"), (None, "d"), (None, "a"), (None, "e")])
    new = sorted(map(tuple, index.new_documents(batch).collect()), key=lambda r: r[1])
    assert new == [(1, "a"), (2, "b"), (3, "c"), (None, "d"), (None, "e")]
    assert index.new_documents(batch).count() == 0
    assert [tuple(r) for r in index.new_documents(table([(1, "a"), (1, "f"), (9, "d")])).collect()] == [(1, "f")]


def test_digest_index_lookup_reads_buckets_without_a_shuffle(spark, docs):
    index = exact_dedup.DigestIndex(spark, work_dir(spark, "digest-index-test"), buckets=4)
    index.add(docs).count()
    spark.sql(f"EXPLAIN SELECT digest, count(*) FROM {index.table} GROUP BY digest").first()
    plan = spark.sql(f"EXPLAIN SELECT digest, count(*) FROM {index.table} GROUP BY digest").first()[0]
    assert "Exchange" not in plan


def test_token_files(spark, docs, texts, nothing):
    from tokenizers import Tokenizer
    path, definition = work_dir(spark, "token-files-test"), f"{TOKENIZERS}/word_bpe_49k.json"
    token_files.write_token_files(docs, path, definition, 2, files=3)
    library, start = Tokenizer.from_file(definition), 0
    read = token_files.read_token_files(spark, path).join(
        token_files.segment_starts(spark, path), ["file", "segment"])
    found = {r.doc_id: (r.start + r.offset, np.frombuffer(r.ids, "<u4").tolist()) for r in read.collect()}
    for doc in sorted(texts):
        ids = library.encode(texts[doc] or "", add_special_tokens=False).ids + [2]
        assert found[doc] == (start, ids)
        start += len(ids)
    empty = work_dir(spark, "token-files-test")
    token_files.write_token_files(nothing, empty, definition, 2, files=3)
    assert token_files.read_token_files(spark, empty).count() == 0


@pytest.mark.parametrize("count", [0, 1, 65_536, 70_001])
def test_planes_round_trip(count):
    ids = np.random.default_rng(1).integers(0, 2 ** 32, count, dtype=np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids)) == ids).all()


def test_quality_classifier_separates_held_out_documents(spark, docs, nothing):
    # Made-up good and bad texts: plain words against words with symbols.
    rnd = np.random.default_rng(3)
    word = lambda: "".join(rnd.choice(list("abcdefgh"), 4))
    rows = [(i, " ".join(word() + ("$$$" if i % 4 == 0 and rnd.random() < 0.5 else "") for _ in range(60)),
             int(i % 4 != 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    labels = table.select("doc_id", F.when(F.col("doc_id") < 300, F.col("quality")).alias("quality"))
    model = quality_classifier.train(table, labels)
    held_out = table.where("doc_id >= 300")
    scores = {r.doc_id: r.score for r in quality_classifier.score_documents(held_out, model).collect()}
    assert all((scores[i] >= 0.3) == bool(q) for i, _, q in rows[300:])
    kept = quality_classifier.keep_good(held_out, model)
    assert kept.columns == table.columns and kept.count() == 75
    assert quality_classifier.score_documents(docs, model).where("score between 0 and 1").count() == docs.count()
    blank = quality_classifier.train(nothing, labels)
    assert blank.score(b"any text") == 0.5


def test_mixing(docs, texts, nothing):
    found = mixing.mix_sources(docs, ranges=3).join(docs.select("doc_id", "source"), "doc_id").collect()
    sources = defaultdict(list)
    for r in found:
        assert r["size"] == len(brute.words(texts[r.doc_id])) and 0 <= r.epochs <= 3
        sources[r.source].append(r)
    names = sorted(sources, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(r["size"] for r in sources[s]) for s in names}
    weight = dict(zip(names, [5, 2, 1, 5]))
    target, free, left = {}, set(names), sum(sizes.values())
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            target |= share
            break
        target |= {s: 3 * sizes[s] for s in over}
        left, free = left - sum(target[s] for s in over), free - over
    for s in names:
        assert sources[s][0].source_size == sizes[s] and sources[s][0].target == pytest.approx(target[s])
        taken = sum(r["size"] * r.epochs for r in sources[s])
        assert abs(taken - target[s]) <= max(r["size"] for r in sources[s])
        assert max(r.epochs for r in sources[s] if r["size"]) - min(r.epochs for r in sources[s] if r["size"]) <= 1
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix_sources(docs, ranges=3).join(
        docs.select("doc_id", "source"), "doc_id").collect()))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixing.mix_sources(nothing).count() == 0 and mixing.mixed_documents(nothing).count() == 0


def test_the_mix_takes_documents_without_an_id(spark, docs):
    rows = [(i if i % 2 else None, f"{i} " + "word " * 9, "s") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert sorted(r.text for r in mixing.mixed_documents(table).collect()) == sorted(t for _, t, _ in rows)
    half = mixing.mixed_documents(table, budget=0.5).collect()
    assert len(half) == 20 and {r.doc_id is None for r in half} == {True, False}
    epochs = {r.doc_id: r.epochs for r in mixing.mix_sources(docs).collect() if r.epochs}
    assert {r.doc_id: r["count"] for r in mixing.mixed_documents(docs).groupBy("doc_id").count().collect()} == epochs


def test_line_words_hash_alike_wherever_they_stand():
    words = ["", "a", "b", "ab", "ba", "aab", "aba", "naïve", "a" * 300, *(f"w{i}" for i in range(5000))]
    column = pa.array(words)
    found = line_dedup.word_hashes(column)
    assert len(set(found.tolist())) == len(words)
    assert (line_dedup.word_hashes(column[3:9]) == found[3:9]).all()
    assert (line_dedup.word_hashes(column[::-1]) == found[::-1]).all()
    assert len(line_dedup.word_hashes(column[:0])) == 0


def test_repeated_lines(docs, texts, nothing):
    found = by_id(line_dedup.repeated_lines(docs, block=8), "n_lines", "n_removed", "removed_lines")
    want = brute.removed_lines(texts)
    for doc, text in texts.items():
        lines = [x for x in (text or "").split("\n") if brute.words(x)]
        assert found[doc] == (len(lines), len(want[doc]), want[doc])
    assert line_dedup.repeated_lines(nothing).count() == 0


def test_short_lines_go_if_their_words_repeat(spark):
    rows = [(1, "Menu\n\nHome page\nRead more here\nMenu"), (2, " Home\tpage \nHome\npage Home\n \nRead more here now"),
            (3, "Read more here now\nRead more here\none two three four five\none two three four"), (4, "Home")]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id int, text string"))
    assert by_id(found, "n_lines", "removed_lines") == {1: (4, [4]), 2: (4, [0, 2]), 3: (4, [0, 1, 3]), 4: (1, [0])}


def test_lines_that_differ_in_one_word_match(spark):
    # Made-up lines; id 3 repeats with another text, and only its second line comes again.
    notice = "All rights reserved by the authors of this made up page since {} and for all time to come"
    rows = [(1, notice.format(2019)), (2, "x\n" + notice.format(2024)), (3, "plain text here\nfirst of three"),
            (3, "other\nsome words that nobody else has"), (5, "a\nsome words that nobody else has"), (None, "a")]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id int, text string"))
    assert sorted((r.doc_id, r.n_lines, r.removed_lines) for r in found.collect()) == [
        (1, 1, []), (2, 2, [1]), (3, 4, []), (3, 4, []), (5, 2, [1])]


def test_lines_of_real_documents(spark):
    table = spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet")
    found = by_id(line_dedup.repeated_lines(table), "removed_lines")
    want = brute.removed_lines({r.doc_id: r.text for r in table.select("doc_id", "text").collect()})
    assert {d: r for d, (r,) in found.items()} == want


def test_pieces_equal_the_library(docs, texts, nothing):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=PIECES)
    found = by_id(piece_codec.encode_documents(docs, PIECES), "ids", "decoded")
    for doc, text in texts.items():
        ids = library.encode(text or "")
        assert found[doc] == (ids + [2], library.decode(ids)), doc
    assert piece_codec.encode_documents(nothing, PIECES).count() == 0


def test_codec_on_random_text():
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=PIECES)
    with open(PIECES, "rb") as f:
        codec, rnd = piece_codec.PieceCodec(f.read()), np.random.default_rng(5)
    alphabet = list("etaoinshrdlu   \n\n▁.,'0123éüßñ漢字\t🙂​") + ["the", "ing", "    ", "==", "//"]
    for n in rnd.integers(1, 60, 3000):
        text = "".join(rnd.choice(alphabet, n))
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text), repr(text)
        assert codec.decode(ids) == library.decode(ids.tolist())
    for n in range(1, 130):
        assert codec.encode(" " * n + "x").tolist() == library.encode(" " * n + "x"), n
        assert codec.encode("x" + " " * n).tolist() == library.encode("x" + " " * n), n


def test_large_ids_beside_a_missing_one_stay_exact(spark):
    ids = [2 ** 60 + 1, None, 2 ** 60 + 2]
    rows = spark.createDataFrame([(i, "some words") for i in ids], "doc_id bigint, text string").coalesce(1)
    path = work_dir(spark, "token-files-test")
    token_files.write_token_files(rows, path, f"{TOKENIZERS}/word_bpe_49k.json", 2, files=1)
    model = quality_classifier.QualityModel(np.zeros((1 << 18) + 1, np.float32), 18)
    for found in (token_files.read_token_files(spark, path), quality_classifier.score_documents(rows, model),
                  token_counts.count_tokens(rows, token_counts.piece_vocabulary(PIECES))):
        assert {r.doc_id for r in found.collect()} == set(ids)


def test_no_text_is_lost_where_ids_repeat(spark):
    a, b = "one two three four five six seven eight", "quite another text of some words that nobody else has"
    rows = [(1, a, "x"), (2, b, "y"), (2, a, "z"), (None, a, "w")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, row_id string")
    kept = [tuple(r) for r in near_duplicates.keep_one_of_each(docs).collect()]
    assert (2, b, "y") in kept and (None, a, "w") in kept and len(kept) == 3


def test_a_batch_that_is_added_again_returns_the_same_texts(spark):
    index = exact_dedup.DigestIndex(spark, work_dir(spark, "digest-index-test"), buckets=4)
    batch = lambda *texts: spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)],
                                                 "doc_id int, text string, row_key string")
    new = lambda docs, name: sorted((r.text, r.row_key) for r in index.new_documents(docs, batch=name).collect())
    assert new(batch("a", "b", "a"), "first") == [("a", "own"), ("b", "own")]
    assert new(batch("b", "c"), "second") == [("c", "own")]
    assert new(batch("a", "b", "a"), "first") == [("a", "own"), ("b", "own")]
    assert new(batch("b", "c"), "second") == [("c", "own")] and index.read().count() == 3
    index.close()


def test_the_mix_keeps_columns_with_its_own_names(spark):
    docs = spark.createDataFrame([(i, "a b c", "s", -1, "m") for i in range(9)],
                                 "doc_id int, text string, source string, taken_epoch int, mixed_id string")
    found = mixing.mixed_documents(docs).collect()
    assert len(found) == 9 and {(r.taken_epoch, r.mixed_id) for r in found} == {(-1, "m")}
