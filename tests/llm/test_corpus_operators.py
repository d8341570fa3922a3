"""Corpus operators against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import gzip
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from wayline.llm import exact_dedup, importance_resampling, language_model, mixing, near_dedup, packing, quality_rules, token_lengths, warc
from wayline.llm.tokens import WordTokenizer, tokenizer_path
from wayline.llm.words import split

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, digest string"


def words(n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=4)) for _ in range(n)]


BASE = words(120, 1)
EDITED = [*BASE[:60], "other", *BASE[61:]]
#: Nulls, an empty text, white space only, copies, near copies, a repeated row, a long text, upper case.
ROWS = [
    (1, " ".join(BASE), "a"),
    (2, "\n".join(BASE), "a"),
    (3, " ".join(EDITED), "a"),
    (4, None, None),
    (5, "", "b"),
    (6, " \t\n", "b"),
    (7, " ".join(words(20_000, 2)), "b"),
    (8, "One two THREE", "c"),
    (8, "One two THREE", "c"),
    (9, "one two three", "c"),
    (None, "no id here", "c"),
    (10, "déjà vu ñ <|endoftext|> x y", "c"),
    (11, " ".join(BASE[:100]).upper(), "c"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", s, 0, "clash", "clash") for i, t, s in ROWS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def folded(text: str | None) -> list[str]:
    return (text or "").encode().lower().decode().translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).replace("  ", " ").split(" ") if (text or "").strip(" \t\n") else []


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.lit("one digest for all")])
def test_exact_duplicates(docs, digest):
    found = exact_dedup.duplicate_groups(docs, digest=digest).collect()
    assert len(found) == len(ROWS)
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == {
        1: (1, 2), 2: (1, 2), 3: (3, 1), 4: (6, 3), 5: (6, 3), 6: (6, 3), 7: (7, 1), 8: (8, 2), 9: (9, 1), None: (None, 1), 10: (10, 1), 11: (11, 1)}
    assert sorted(r.doc_id or 0 for r in found if r.kept) == [0, 1, 3, 6, 7, 8, 9, 10, 11]


def test_later_deliveries_meet_earlier_texts(spark, docs):
    seen = exact_dedup.SeenTexts(spark, batch_bytes=1)
    seen.add(docs.filter("doc_id = 2"))
    seen.add(docs.filter("doc_id = 1"))
    assert [(r.keep_id, r.group_size) for r in seen.groups().collect()] == [(1, 2)]


def test_documents_keep_their_columns(docs):
    for kept in (exact_dedup.without_copies(docs), near_dedup.without_near_copies(docs), mixing.mixed_documents(docs)):
        assert kept.columns == docs.columns
    assert exact_dedup.without_copies(docs).count() == 9


def test_near_duplicates(docs):
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    sets = {}
    for i, text, _ in ROWS:
        own = folded(text)
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(len(own) - 4, 1))} if own else set()
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    expected = {i: i for i in sets} | {2: 1, 3: 1, 9: 8}
    for a, b in ((1, 3), (1, 11)):
        linked = 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
        assert linked == (b == 3)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert all(r.kept == (i == expected[i]) for i, r in found.items())


def test_near_duplicates_of_texts_shorter_than_a_shingle(spark):
    for n in range(1, 5):
        rows = spark.createDataFrame([(1, " ".join(BASE[:n]))], "doc_id long, text string")
        assert [tuple(r) for r in near_dedup.near_duplicates(rows).collect()] == [(1, 1, 1, True)]


def test_pipeline_drops_near_copies_of_80_percent(spark):
    # two edits leave 106 of 126 runs, 84 %
    edited = [*BASE[:30], "other", *BASE[31:80], "other", *BASE[81:]]
    docs = spark.createDataFrame([(1, " ".join(BASE)), (2, " ".join(edited))], "doc_id long, text string")
    assert near_dedup.without_near_copies(docs, 85).count() == 2
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [1]


def test_bands_find_pairs_at_each_similarity():
    assert near_dedup.banding(85) == (30, 7)
    for percent in (60, 80, 85, 95, 100):
        bands, rows = near_dedup.banding(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= 1.01e-5


def test_links_connect_what_all_pairs_would():
    pick = np.random.default_rng(3)
    sets = [np.unique(pick.choice(60, 50, replace=False)).astype(np.uint64) for _ in range(60)]
    buckets = np.zeros((60, 1), np.int64)
    parts = lambda links: {frozenset(c) for c in _components(60, links)}
    every = [(i, j) for i in range(60) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))]
    found = near_dedup.links_within(sets, buckets, 75)
    assert parts(found) == parts(every) and len(found) < 60 < len(every)


def _components(n, links):
    groups = {i: {i} for i in range(n)}
    for a, b in links:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for i in groups[b]:
                groups[i] = groups[a]
    return groups.values()


def test_source_targets(spark):
    rows = [(1, "w " * 100, "a"), (2, "w " * 100, "b"), (3, "w " * 1000, "c"), (4, "w " * 50, None), (5, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.source: r.target for r in mixing.source_targets(docs).collect()}
    # weights 5, 2, 1, 5 and 2 for the null source; 1.5 * 1250 words, all others at their limit of twice their size
    assert found == pytest.approx({"a": 200, "b": 200, "c": 1375, "d": 0, None: 100})
    taken = mixing.with_copies(docs).collect()
    assert all(r.copies <= 2 for r in taken) and {r.doc.doc_id: r.copies for r in taken}[1] == 2


def test_quality_measurements(docs):
    text = "a b c a b c\nx $$\nx $$\n\n\na b c"
    row = quality_rules.ledger(docs.limit(1).withColumn("text", F.lit(text))).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (13, 15, 4, 1, 9)
    rows = quality_rules.ledger(docs)
    kept = {r.doc_id for r in rows.filter(quality_rules.passes("strict-1")).collect()}
    assert kept == {1, 2, 3, 7}
    counted = {r.rule: (r.failed, r.failed_alone, r.kept) for r in quality_rules.ablation(rows, "strict-1").collect()}
    assert counted["few_words"] == (8, 5, 4) and counted["capitals"][0] == 3


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(tokenizer_path())
    pieces = packing.packed(docs.filter("doc_id != 8")).orderBy("doc_id", "start").collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    found: dict = {}
    for p in pieces:
        assert p.length <= 2048 and p.length & (p.length - 1) == 0 and p.start == len(found.get(p.doc_id, []))
        assert p.ids_crc32 == zlib.crc32(np.array(p.input_ids, "<u4").tobytes())
        found.setdefault(p.doc_id, []).extend(p.input_ids)
    texts = {i: t or "" for i, t, _ in ROWS if i not in (8, None)}
    assert found == {i: [*encoder.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}


def test_special_tokens_as_the_tokenizer_takes_them():
    from tokenizers import Tokenizer

    texts = ["a <|endoftext|> b", "A<|endoftext|>B x", "a <|ENDOFTEXT|> b", "x A b", "<|startoftext|><|endoftext|>", None]
    ids, offsets = WordTokenizer(tokenizer_path()).encode(pa.array(texts))
    encoder = Tokenizer.from_file(tokenizer_path())
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert ids[start:stop].tolist() == encoder.encode(text or "", add_special_tokens=False).ids


def test_token_lengths(docs):
    counts = Counter(p.doc_tokens - 1 for p in packing.packed(docs, with_ids=False).filter("start = 0").collect())
    limits = token_lengths.context_limits(token_lengths.lengths(docs))
    for r in limits.collect():
        assert r.documents == counts[r.length]
        assert r.truncated_tokens == sum(min(n, r.length) * c for n, c in counts.items())
        assert r.tokens_beyond == sum(n * c for n, c in counts.items() if n > r.length)
    assert token_lengths.tokens_under(limits, 10).first()[0] == sum(min(n, 10) * c for n, c in counts.items())


def test_kth_largest(spark, monkeypatch):
    monkeypatch.setattr(importance_resampling, "SMALL", 5)
    values = [float(x % 97) ** 3 for x in range(400)] + [1e9]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 50, 399):
        assert importance_resampling.kth_largest(table, "v", k) == sorted(values, reverse=True)[k - 1]


def test_importance_sample_keeps_the_target_kind(spark):
    rows = [(i, " ".join(words(80, i)) if i % 4 else " | ".join(words(80, i)), int(i % 4 > 0), "en") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, lang string")
    found = importance_resampling.sampled(table, table.filter("doc_id < 100").select("doc_id", "quality")).collect()
    right = sum(r.kept == (r.doc_id % 4 > 0) for r in found if r.doc_id >= 100)
    assert right >= 97


def test_model_scores(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    found = {r.doc_id: r for r in language_model.scored(docs).collect()}
    texts = {r.doc_id: [*split_words(r.text), None] for r in docs.collect()}
    train = {i for i in texts if zlib.crc32(str(i).encode()) % 7 != 2}
    counts = Counter(w for i in train for w in texts[i])
    total = counts.total()
    for i, own in texts.items():
        assert (found[i].held_out, found[i].n_tokens, found[i].train_tokens) == (i not in train, len(own), total)
        assert found[i].n_known == sum(w in counts for w in own)
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
    unseen = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def split_words(text: str | None) -> list[str]:
    import pyarrow as pa

    found = split(pa.array([text]), lower=True)
    return [found.vocabulary[c] for c in found.codes]


def test_class_probabilities_sum_to_one():
    weights = np.random.default_rng(0).normal(size=(language_model.SLOTS, language_model.CLASSES))
    assert np.exp(language_model.class_log_probabilities(weights, np.arange(100))).sum(axis=1) == pytest.approx(np.ones(100))


def test_model_learns_which_word_follows_which(spark):
    # made up: all words end alike, so only the words themselves tell the order
    usual, swapped = "oneab twoab threeab fourab " * 5, "twoab oneab fourab threeab " * 5
    docs = spark.createDataFrame([(i, usual if i % 10 else swapped) for i in range(1, 61)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.scored(docs).collect()}
    assert scores[1] == pytest.approx(scores[2]) and scores[10] == pytest.approx(scores[20])
    assert scores[1] > scores[10] + 3


def alike(n: int) -> list[str]:
    """Made-up words of one class and one group, which only their counts tell apart."""
    same = (w for w in (f"w{i}ab" for i in range(10_000)) if not xxhash.xxh3_64_intdigest(w) & (1 << language_model.GROUP_BITS) - 1)
    return [next(same) for _ in range(n)]


def test_words_of_a_group_are_told_apart_by_the_words_before(spark):
    left, right = alike(2)
    texts = [f"one {left}", f"two {right}"] * 40 + [f"one {right}", f"two {left}"] * 4
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.scored(docs, most_common=0).collect()}
    assert found[0].score == pytest.approx(found[2].score) and found[0].score > found[80].score + 0.5
    for row in language_model.scored(docs).collect():
        own = found[row.doc_id]
        assert (own.n_known, own.train_tokens, own.base_score) == (row.n_known, row.train_tokens, pytest.approx(row.base_score))


def test_shares_of_a_group_sum_to_its_size():
    pick = random.Random(3)
    trained = [(g, 10 * g + pick.randrange(4), pick.randrange(3) << 32 | pick.randrange(3), True) for g in range(5) for _ in range(40)]
    asked = [(g, w, 1 << 32 | 2, False) for g in range(5) for w in [*{t[1] for t in trained if t[0] == g}, 10 * g + 9]]  # the last one is unseen
    rows = sorted(trained + asked)
    columns = dict(zip(("group", "word", "context", "trained"), map(list, zip(*rows))))
    batch = pa.RecordBatch.from_pydict(columns | {"row": list(range(len(rows)))})
    found = pa.Table.from_batches(language_model.group_shares(batch.slice(at, 7) for at in range(0, len(rows), 7))).to_pylist()
    assert [r["row"] for r in found] == list(range(len(rows)))
    for group in range(5):
        own = [r for r in found if rows[r["row"]][0] == group and not rows[r["row"]][3]]
        assert {rows[r["row"]][1]: r["n"] for r in own} == {w: sum(t[1] == w for t in trained) for g, w, *_ in asked if g == group}
        assert sum(10 ** r["share"] for r in own) == pytest.approx(40 + len(own))


def test_token_probabilities_sum_to_one():
    bits, pick = 3, np.random.default_rng(1)
    sizes = np.ceil(pick.pareto(0.5, (language_model.CLASSES, 1 << bits)) + 1)
    paths, depths, group_odds, levels = language_model.halved(sizes)
    logs = language_model.class_log_probabilities(pick.normal(size=(language_model.SLOTS, language_model.CLASSES)), np.arange(language_model.CLASSES**2))
    class_odds = language_model.class_splits(logs).ravel()
    kinds = np.concatenate([[0], np.repeat(np.arange(1, language_model.CLASSES), 1 << bits)])
    words = np.concatenate([[0], np.tile(np.arange(1 << bits), language_model.CLASSES - 1)])
    before = language_model.coded(np.array([5, 6]), np.array([7, 8]))
    codes = np.array([[*before, code, 0] for code in language_model.coded(words, kinds)], np.uint32).ravel()
    start = language_model.Model(bits, paths, depths, levels, np.log(sizes.ravel()), class_odds, group_odds, np.zeros(1 << 12, np.float32))
    found = np.exp(language_model.log_probabilities(codes, start)[2::4])
    own = np.exp(logs[7 * language_model.CLASSES + 8])[kinds] * np.where(kinds, (sizes / sizes.sum(axis=1, keepdims=True))[kinds, words], 1)
    assert found == pytest.approx(own, rel=1e-3)
    start.weights[:] = pick.normal(size=1 << 12)
    changed = np.exp(language_model.log_probabilities(codes, start)[2::4])
    assert changed.sum() == pytest.approx(1, rel=1e-4) and changed != pytest.approx(own, rel=1e-1)


def test_archive_audit(spark, tmp_path):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("http://a.example").alias("url"), F.repeat(F.lit("é\r\n\r\n"), F.col("id").cast("int") % 400).alias("html")).coalesce(1)
    rotten = pages.withColumn("html", F.when(F.col("page_id").isin(399, 2500), F.overlay("html", F.lit("e"), F.lit(1))).otherwise(F.col("html")))
    for name, rows in (("good", pages), ("same", pages), ("bad", rotten.filter("page_id != 2999"))):
        warc.write_archive(rows, str(tmp_path / name))
    good, same, bad = (warc.record_digests(spark, str(tmp_path / name)) for name in ("good", "same", "bad"))
    assert good.count() == 3000 and warc.audit(good, same).count() == 0
    found = {(r.page_id, r.fault) for r in warc.audit(good, bad).collect()}
    assert {(399, "altered"), (2999, "missing right")} <= found and (398, "altered") not in found


def test_a_flipped_bit_costs_only_what_follows_it(spark, tmp_path):
    """Also when both replicas have it."""
    pages = spark.range(1000).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.sha2(F.col("id").cast("string"), 512).alias("html")).coalesce(1)
    for name in ("good", "bad"):
        warc.write_archive(pages, str(tmp_path / name))
    file = next((tmp_path / "bad").glob("*.gz"))
    data = bytearray(file.read_bytes())
    data[len(data) // 2] ^= 16  # damage made up for the test
    file.write_bytes(data)
    next((tmp_path / "bad").glob(".*.gz.crc")).unlink()
    good, bad = (warc.record_digests(spark, str(tmp_path / name)) for name in ("good", "bad"))
    found = warc.audit(good, bad).collect()
    assert {r.fault for r in found} >= {"unreadable"} and min(r.page_id for r in found if r.page_id is not None) > 450
    assert [r.fault for r in warc.audit(bad, bad).collect()] == ["unreadable"]


def test_reading_goes_on_at_the_next_member():
    members = [gzip.compress(random.Random(n).randbytes(5000)) for n in range(3)]
    broken = members[1][:2000] + b"\xff" * 50 + members[1][2050:]  # made up for the test
    data, whole = warc._unzipped(members[0] + broken + members[2])
    assert not whole and data.startswith(gzip.decompress(members[0])) and data.endswith(gzip.decompress(members[2]))
    assert warc._unzipped(b"".join(members)) == (b"".join(map(gzip.decompress, members)), True)


def test_replicas_name_files_alike(spark):
    path = "file:/a/part-1-c2/part-00003-0b1e12a4-c93d-4e81-c551-1e12358bc4ad-c001.txt.gz"
    assert spark.range(1).select(warc.file_number(F.lit(path))).first()[0] == "00003-001"


def test_damaged_record_heads():
    record = b"WARC/1.1\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    damaged = record.replace(b"Length", b"L#ngth")  # made up for the test
    assert [(at, body) for at, _, body in warc.split_records(record + damaged + record)] == [(0, b"ab"), (len(record), damaged[:-4]), (2 * len(record), b"ab")]


def test_pipeline(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert packed.count() > 0 and packed.filter("length > 2048").count() == 0
