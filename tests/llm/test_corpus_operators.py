"""Corpus operators against brute force, round trips and held-out labels, on small rows with odd cases."""

from __future__ import annotations

import base64
import hashlib
import os
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lifecycle_marts.llm import (
    bitsliced_search, exact_dedup, jobs, language, licenses, mixing, quality, sharding, simhash, subword, warc,
)
from tests.conftest import data_dir

# Made-up documents: repeated rows, equal texts, nulls, an empty and a very long text, and a column that clashes.
TEXTS = ["one two three four", "one two three four", "", None, "é ▁ \n tab\tend ", "word " * 60_000, "one two three five"]
ROWS = [(n, text, "en", "ab"[n % 2] if n else None, 1) for n, text in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, lang string, source string, size int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*ROWS, ROWS[-1], (None, "no id", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_context_tree_is_a_probability_of_the_next_byte():
    data = np.frombuffer(b"the cat and the hat", np.uint8)
    keys, counts = np.unique(language.grams(data, np.array([0, len(data)]), 0, len(data), 3), return_counts=True)
    tree = language.ContextTree(keys, counts, 3)
    for context in (b"the", b" ha", b"zzz", b"zhe"):
        following = [int.from_bytes(bytes([x]) + context[::-1] + bytes(4), "big") for x in range(256)]
        assert np.exp2(-tree.bits(np.array(following, np.uint64))).sum() == pytest.approx(1)


def test_languages_of_held_out_documents(spark):
    found = jobs.identify_languages(spark, data_dir("sf0.01"))
    truth = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_language_of_odd_texts(docs, nothing):
    trees = language.learn_languages(docs)
    assert list(trees) == ["en"] and language.learn_languages(nothing) == {}
    for learned in (trees, {}):
        rows = docs.select("text", language.predicted_language(F.col("text"), learned).alias("p")).collect()
        assert all((r.p.lang == "und") == (not learned or not r.text) for r in rows)


def test_quality_of_held_out_documents(spark):
    found = jobs.score_quality(spark, data_dir("sf0.01")).where("held_out")
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet").dropna()
    right = found.join(labels, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_without_labels_or_words(docs, nothing):
    labels = docs.select("doc_id", F.lit(1).alias("label"))
    for known in (labels, labels.limit(0)):
        model = quality.learn_quality(docs, known)
        assert {r[0] for r in docs.select(quality.quality_score(F.col("text"), model)).collect()} == {1.0}
    assert nothing.select(quality.quality_score(F.col("text"), model)).count() == 0


def test_exact_copies(docs, nothing):
    found = {r.text_sha256: tuple(r)[1:] for r in exact_dedup.distinct_texts(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[digest(TEXTS[0])] == (1, 2, 1) and found[digest("")] == (3, 2, 1) and found[digest(TEXTS[6])] == (6, 2, 2)
    assert found[digest("no id")] == (None, 1, 1) and len(found) == 6
    assert exact_dedup.without_copies(docs).count() == 6 and exact_dedup.distinct_texts(nothing).count() == 0


def test_trie_keeps_every_text_apart():
    trie, texts = exact_dedup.OwnerTrie(largest=False), [b"", b"a", b"ab", b"abc", b"abd", b"b", b"abcdef", b"ab"]
    for number, text in enumerate(texts):
        trie.add(text, number)
    assert {text: (node.owner, node.rows) for text, node in trie.take()} == {t: (texts.index(t), texts.count(t)) for t in texts}


def test_every_occurrence_of_a_word_drops_merges_by_itself():
    encoder = subword.Encoder(jobs.piece_vocabulary(), 5, 0.1)
    text = "information " * 5000
    alone = encoder.encode(pa.array([text]))
    assert encoder.encode(pa.array(["some other words", None, text]))[2] == alone[0]
    surfaces = b"|".join(encoder.segmenter.vocabulary.surfaces[x] for x in alone[0].as_py())
    assert len(set(surfaces.split(b"| "))) > 8


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_pieces_decode_to_the_text(dropout):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary, texts = jobs.piece_vocabulary(), pa.array([*TEXTS, "  日本語 🙂  x", "y" * 5000])
    pieces = subword.Encoder(vocabulary, 5, dropout).encode(texts)
    assert subword.decoded_texts(pieces, vocabulary.surfaces).to_pylist() == [x or "" for x in texts.to_pylist()]
    plain = [SentencePieceProcessor(model_file=path).encode(x or "") for x in texts.to_pylist()]
    same = [a == b for a, b, x in zip(pieces.to_pylist(), plain, texts.to_pylist(), strict=True) if "▁" not in (x or "")]
    assert all(same) != bool(dropout)


def test_shards_are_even_and_hold_every_row(docs, nothing):
    rows = sharding.interleaved_shards(docs, 4).collect()
    slots = [sorted(r.slot for r in rows if r.shard == shard) for shard in range(4)]
    assert len(rows) == docs.count() and sorted(map(len, slots)) == [2, 2, 2, 3] and all(x == list(range(len(x))) for x in slots)
    assert sharding.interleaved_shards(nothing, 4).count() == 0


def test_gray_index_finds_the_components_of_all_pairs():
    random = np.random.default_rng(3)
    values = random.integers(0, 1 << 63, 5, dtype=np.uint64)[random.integers(0, 5, 1500)]
    for _ in range(5):
        values = values ^ (np.uint64(1) << random.integers(0, 64, 1500).astype(np.uint64))
    index, labels = simhash.GrayIndex(np.unique(values)), None
    labels = np.arange(len(index.values))
    for a, b in index.links(3):
        labels = simhash.join_components(labels, a, b)
    close = np.nonzero(np.bitwise_count(index.values[:, None] ^ index.values) <= 3)
    assert (labels == simhash.join_components(np.arange(len(labels)), *close)).all()


def test_crowded_groups_are_split_without_losing_links(spark):
    # Made-up fingerprints that share most bits, so that nearly all begin in one group.
    random = np.random.default_rng(4)
    values = np.unique(random.integers(0, 1 << 20, 3000) << 30)
    rows = spark.createDataFrame([(int(x), n) for n, x in enumerate(values)], "value long, node long")
    grouped = simhash._groups(rows, 3, 100).repartition("mask", "key").sortWithinPartitions("mask", "key")
    sizes = grouped.groupBy("mask", "key").count().where(F.bit_count("mask") < 49)
    assert sizes.agg(F.max("count")).first()[0] <= 100
    links = grouped.mapInArrow(simhash._held_together(3), "a long, b long").toPandas()
    labels = simhash.join_components(np.arange(len(values)), links["a"].to_numpy(), links["b"].to_numpy())
    close = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 3)
    assert (labels == simhash.join_components(np.arange(len(values)), *close)).all()


def test_kept_rows_keep_columns_with_any_name(spark):
    rows = [(n, "a b c", "s", n, n, "x", n) for n in (1, 2, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, keep_id long, keep_rows long, text_sha256 string, mixture long")
    assert [tuple(r) for r in exact_dedup.without_copies(docs).collect()] == [rows[2]]
    assert {tuple(r) for r in mixing.mixed_documents(docs).collect()} <= set(rows)


def test_near_duplicates_of_odd_rows(docs, nothing):
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {(0, 0), (1, 0), (2, 2), (3, 2), (None, None)} <= found
    assert simhash.without_near_duplicates(docs).where("doc_id IN (1, 3)").count() == 0
    assert simhash.near_duplicates(nothing).count() == 0


def test_search_equals_all_products(spark):
    random = np.random.default_rng(1)
    vectors = np.round(random.normal(size=(300, 7)), 1)
    rows = [(n, x.tolist()) for n, x in enumerate(vectors)] + [(900, None), (950, [float("nan")] * 7), (None, [1.0] * 7)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = bitsliced_search.nearest_vectors(table, table.where("vec_id % 50 = 0"), 4).collect()
    whole = np.floor(256 * vectors).astype(int)
    expected = set()
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        best = [x for x in np.lexsort((np.arange(300), -scores)) if x != query][:4]
        expected |= {(query, rank, int(x), int(scores[x])) for rank, x in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected
    assert bitsliced_search.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_mixture_meets_its_targets(spark, nothing):
    rows = [(n, "w " * (n % 9), f"s{n % 3}" if n % 4 else None) for n in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.with_times_taken(docs, mixing.plan_mixture(docs)).withColumn("size", mixing.word_count(F.col("text")))
    parts = taken.groupBy("source").agg(
        F.sum("size"), F.first("mixture.source_size"), F.first("mixture.target"), F.sum(F.col("size") * F.col("mixture.times")), F.max("mixture.times"))
    parts = [tuple(r)[1:] for r in parts.collect()]
    assert sum(p[2] for p in parts) == pytest.approx(1.5 * sum(p[0] for p in parts))
    assert all(p[0] == p[1] and abs(p[3] - p[2]) <= 9 and p[2] <= 2 * p[0] + 1e-6 and p[4] <= 2 for p in parts)
    assert mixing.mixed_documents(nothing).count() == 0


def test_archive_gives_back_the_records(spark, scratch):
    html = ["<p>é</p>", "<p>é</p>", None, "", "x\r\n\r\ny"]
    pages = spark.createDataFrame([(n, f"http://a/{n}\n", text) for n, text in enumerate(html)], "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch}/archive")
    found = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, f"{scratch}/archive").collect()}
    for number, text in enumerate(x or "" for x in html):
        first = [x or "" for x in html].index(text)
        kind = ("response", None) if first == number else ("revisit", first)
        digest = base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        assert found[number] == (len(text.encode()), digest, *kind)
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 3


def test_licences_in_other_spelling(spark, nothing):
    text = "Copyright (c) 2020 Ann\n\n" + dict(licenses.KNOWN_LICENSES[:1])["MIT"].lower().replace(" ", "\n", 9)
    rows = spark.createDataFrame([(0, text), (1, "Hello.\nreleased under the MIT Licence!"), (2, None), (3, text + " Not.")], "doc_id long, text string")
    found = {r.doc_id: (r.license, r.notices) for r in licenses.scan_licenses(rows).collect()}
    assert found == {0: ("MIT", []), 1: (None, ["MIT"]), 2: (None, []), 3: (None, [])}
    assert licenses.scan_licenses(nothing).count() == 0
def test_large_vectors_take_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [600_000.0, 1.0]), (2, [-1e6, 3.0]), (3, [2.0, 5.0]), (4, [float("inf"), 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = bitsliced_search.nearest_vectors(table, table.where("vec_id in (0, 2)"), 3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [
        (q, v, int(sum(a * b for a, b in zip(rows[q][1], rows[v][1], strict=True))) << 16) for q, v in ((0, 1), (0, 3), (0, 2), (2, 0), (2, 3), (2, 1))
    ]
    with pytest.raises(Exception, match="64 bits"):
        huge = spark.createDataFrame([(0, [1e12]), (1, [1e12])], table.schema)
        bitsliced_search.nearest_vectors(huge, huge).collect()


def test_the_last_stage_tells_whether_pieces_restore_the_text(spark, docs):
    rows = corpus_pipeline.encode(spark, docs, "").collect()
    assert len(rows) == len(ROWS) + 2 and all(r.restored for r in rows)


def test_licences_in_any_line_width(spark):
    # Made-up owners above the texts, which are wrapped as files have them.
    owners = ["Copyright (c) 2020 Ann", "Copyright Ann and other authors", "(c) 2020 Ann", "© Ann\nAll rights reserved."]
    texts = [(name, text) for name, text in licenses.KNOWN_LICENSES[:12] if len(text) > 400]
    rows = [(name, f"{owners[width % 4]}\n\n{textwrap.fill(text, width)}") for name, text in texts for width in range(60, 90)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == len(rows) and {r.doc_id for r in found} >= {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"}
    assert all(r.license == r.doc_id for r in found)


def test_whole_licences_are_known(spark):
    published = {name: text for name, text in reversed(licenses.KNOWN_LICENSES) if len(text) > 5000}
    assert published.keys() >= {"Apache-2.0", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"}
    short = {name: text for name, text in reversed(licenses.KNOWN_LICENSES[:12]) if name in ("ISC", "BSD-2-Clause", "BSD-3-Clause")}
    titled = {name: f"{name.replace('BSD-', 'BSD ')} License\n\nCopyright (c) 2020 Ann\n\n{text}" for name, text in short.items()}
    rows = [*published.items(), *titled.items()]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == len(rows) > len(published) + 2 and all(r.license == r.doc_id for r in found)




def test_a_lone_notice_is_no_licence(spark):
    rows = [(0, "Licensed under the MIT License."), (1, "SPDX-License-Identifier: ISC\n"), (2, dict(licenses.KNOWN_LICENSES[:1])["MIT"])]
    found = {r.doc_id: (r.license, r.notices) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: (None, ["MIT"]), 1: (None, ["ISC"]), 2: ("MIT", ["MIT"])}


def test_queries_come_to_the_index(spark, monkeypatch):
    random = np.random.default_rng(2)
    table = spark.createDataFrame([(n, x.tolist()) for n, x in enumerate(random.normal(size=(700, 5)))], "vec_id long, embedding array<double>")
    asked = table.where("vec_id % 2 = 0")
    whole = bitsliced_search.nearest_vectors(table, asked.unionAll(asked), 3)
    plan = whole._jdf.queryExecution().executedPlan().toString()
    assert "bitmaps" not in "".join(line for line in plan.splitlines() if "Exchange" in line)
    monkeypatch.setattr(bitsliced_search, "BROADCAST_BYTE_LIMIT", 1)
    assert {tuple(r) for r in whole.collect()} == {tuple(r) for r in bitsliced_search.nearest_vectors(table, asked, 3).collect()}
    assert whole.count() == 350 * 3


def test_pieces_do_not_depend_on_how_much_is_encoded_at_once(monkeypatch):
    texts = pa.array([*TEXTS, "information about repeated words " * 400, "ü" * 300])
    found = []
    for size in (1 << 8, 1 << 22):
        monkeypatch.setattr(subword, "_TEXT_AT_ONCE", size)
        found.append(subword.Encoder(jobs.piece_vocabulary(), 5, 0.2).encode(texts))
    assert found[0] == found[1]


def test_many_words_at_once_are_cut_like_single_ones():
    vocabulary = jobs.piece_vocabulary()
    words = ["▁information", "▁repeated", "▁über", "▁x", "▁▁▁lines", "▁日本語"] * 50
    keys = np.arange(len(words), dtype=np.uint64) * np.uint64(77)
    points = np.array([ord(x) for word in words for x in word])
    pool, counts = subword.Segmenter(vocabulary).segment(points, np.array([len(x) for x in words]), keys, 0.3)
    alone = [subword.segment_long(word, int(key), vocabulary, 0.3) for word, key in zip(words, keys, strict=True)]
    assert counts.tolist() == [len(x) for x in alone] and pool.tolist() == [number for some in alone for number in some]
