"""Collocations, packing, conversation repair and the pipeline's stages against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from lifecycle_marts.llm import conversations, packing, phrases, sharding, simhash

# Made-up texts: odd spaces and breaks, nulls, and a text without any break that is longer than a block.
_RANDOM = np.random.default_rng(7)
_WORDS = np.array(["the", "The", "old", "cat", "sat", "on", "mat", "über", "x'y", " ", "a\tb", "end.", "so,", "\n"])
TEXTS = [" ".join(_RANDOM.choice(_WORDS, n)) for n in (0, 1, 2, 40, 400, 4000, 4000)] + [None, "", " . ", "old cat " * 2000, "the old cat sat. " * 40]


def _collocations(rows, least, best):
    counts, totals, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, count in counts.items():
        phrases_ = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + n] for p, a in phrases_.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * count[p[i : i + n]]}
        scored = []
        for phrase, a in phrases_.items():
            score, cut = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
            if phrase not in inside:
                scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        found += [(lang, n, p.decode(), -a, left, right, totals[lang], -s) for n, (s, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return set(found)


def test_words_do_not_depend_on_blocks(monkeypatch):
    found = []
    for size in (1 << 6, 1 << 22):
        monkeypatch.setattr(phrases, "_BLOCK_BYTES", size)
        blocks = list(phrases.words_of(pa.array(TEXTS)))
        found.append([(words.names[int(n)].as_py(), int(place)) for words in blocks for n, place in zip(words.ids, words.places, strict=True)])
    assert found[0] == found[1] and len(found[0]) > 4000


def test_collocations_equal_brute_force(spark):
    rows = [(n, text, lang, 0) for n, text in enumerate(TEXTS) for lang in ("en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, rank int")
    found = {tuple(r) for r in phrases.collocations(docs, 5, 50).collect()}
    assert len(found) > 60 and found == _collocations([(r[2], r[1]) for r in rows], 5, 50)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_summaries_keep_every_frequent_key():
    keys = _RANDOM.zipf(1.2, 60_000) % 50_000
    summary = phrases.Summary(len(keys) // 30 + 1, 30)
    for part in np.array_split(keys.astype(np.uint32), 50):
        summary.add(*(x.astype(np.uint32) for x in np.unique(part, return_counts=True)))
    different, counts = np.unique(keys, return_counts=True)
    assert summary.lowered and set(different[counts >= 30]) <= set(summary.frequent().tolist())
    assert len(summary.keys) <= summary.capacity == len(keys) // 30 + 1 < len(different)


def test_packed_pieces_are_the_texts_tokens(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*TEXTS, "a  <|endoftext|> b", " x  y \n\n z ", "日本 語　x y é   z"]
    docs = spark.createDataFrame([(n, text, 1) for n, text in enumerate(texts)] * 2, "doc_id long, text string, piece int").repartition(3)
    rows = packing.packed_pieces(packing.token_pieces(docs, tokenizer, 64, 2), 64).collect()
    own, places = defaultdict(list), defaultdict(list)
    for r in rows:
        own[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for n, text in enumerate(texts):
        tokens = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted({(r.piece, r.start, r.length, bytes(r.tokens)) for r in own[n]})
        assert np.frombuffer(b"".join(p[3] for p in pieces), "<u4").tolist() == tokens and len(own[n]) == 2 * -(-len(tokens) // 64)
        assert all(length == 64 for _, _, length, _ in pieces[1:]) and [p[1] for p in pieces] == np.cumsum([0, *(p[2] for p in pieces)])[:-1].tolist()
    for taken in places.values():
        taken.sort()
        assert [offset for offset, _ in taken] == np.cumsum([0, *(length for _, length in taken)])[:-1].tolist() and sum(x[1] for x in taken) <= 64
    assert len(places) <= -(-sum(r.length for r in rows) // 64) + 2
    assert packing.packed_pieces(packing.token_pieces(docs.limit(0), tokenizer, 64, 2), 64).count() == 0


def test_words_met_before_are_not_cut_again(monkeypatch):
    tokenizer, cut = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), []
    lists = packing.TokenLists(tokenizer)
    monkeypatch.setattr(lists, "_tokens", lambda texts: cut.extend(texts) or packing.TokenLists._tokens(lists, texts))
    batches = [["the old cat", " cat the old mat"], ["old cat", "the old mat"], ["the old cat sat"]]
    for most, words in ((100, {"the", " old", " cat", " the", " mat", "old", " sat"}), (0, None)):
        monkeypatch.setattr(packing, "_KNOWN_WORDS", most)
        for texts in batches:
            tokens, ends = lists.encode(pa.array(texts))
            assert [x.tolist() for x in np.split(tokens, ends)[:-1]] == [tokenizer.encode(text).ids for text in texts]
        if words:
            assert sorted("".join(cut)) == sorted("".join(words))
    assert len(lists.known) == 0


def test_rounds_fill_the_emptiest_sequences(spark):
    pieces = spark.createDataFrame([(n, 3 if n % 2 else 6) for n in range(64)], "n int, length long").repartition(24, "n")
    packed = packing.packed_pieces(pieces, 9, passed_on=2)
    assert packed.count() == 64 and packed.groupBy("sequence_id").agg({"length": "sum", "offset": "max"}).where("`sum(length)` > 9").isEmpty()
    assert packed.select("sequence_id").distinct().count() < 48


def _repaired(turns):
    """Cheapest edits by best-first search; ties go to the letters that come first."""
    following = {0: (1, "user"), 3: (1, "user"), 1: (2, "assistant"), 2: (1, "user")}
    allowed = {(0, "s"): 3, (0, "u"): 1, (3, "u"): 1, (1, "a"): 2, (2, "u"): 1}
    waiting, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, n, state, lines = heapq.heappop(waiting)
        if n == len(turns) and state in (0, 2):
            return cost, audit, lines
        if (n, state) in done:
            continue
        done.add((n, state))
        after, role = following[state]
        heapq.heappush(waiting, (cost + 3, audit + "I", n, after, (*lines, f"{role}:")))
        if n < len(turns):
            own, text, fault = turns[n]
            heapq.heappush(waiting, (cost + 4, audit + "D", n + 1, state, lines))
            extra = 3 * (fault == "truncated")
            if fault in ("", "truncated"):
                heapq.heappush(waiting, (cost + extra + 3, audit + "R", n + 1, after, (*lines, f"{role}:{text}")))
                if (state, own[:1]) in allowed:
                    heapq.heappush(waiting, (cost + extra, audit + "K", n + 1, allowed[state, own[:1]], (*lines, f"{own}:{text}")))


def test_repairs_equal_a_search_for_the_cheapest_edits(spark):
    roles, texts = ["user", "assistant", "system", "", None, "tool"], ["Yes.", "no", "", None, "Why? \n", "Ok!", "and", "So."]
    rows = [
        (conv, None if n % 11 == 5 else int(_RANDOM.integers(0, 40)), roles[min(5, int(_RANDOM.exponential(1)))], texts[_RANDOM.integers(0, 8)] if n % 3 else f"Turn {n}.", n)
        for conv in [*range(60), None] for n in range(int(_RANDOM.integers(1, 40)))
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit int")
    reports = {r.conv_id: r for r in conversations.repair_reports(table).collect()}
    edited = defaultdict(list)
    for r in conversations.repaired_turns(table).orderBy("conv_id", "place").collect():
        edited[r.conv_id].append(r)
    by_conversation = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by_conversation[conv].append((turn, " " if role is None else role, " " if text is None else text))
    for conv, turns in by_conversation.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.sha256(t[2].encode()).digest()))
        seen, judged = set(), []
        for _, role, text in turns:
            visible = text.strip("\t\n\x0b\x0c\r ")
            fault = "blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated"
            seen.add((role, text))
            judged.append((role, text, fault))
        cost, audit, lines = _repaired(judged)
        report, faults = reports[conv], Counter(fault for *_, fault in judged)
        numbers = [t[0] for t in turns if t[0] is not None]
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert (report.blank, report.duplicate, report.truncated, report.cost, report.audit) == (faults["blank"], faults["duplicate"], faults["truncated"], cost, audit)
        assert report.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:], strict=False))
        assert report.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [f"{r.role}:{r.text}" for r in edited[conv] if r.edit != "D"] == list(lines) and "".join(r.edit for r in edited[conv]) == audit
    assert len(reports) == 61 and conversations.repair_reports(table.limit(0)).count() == 0


def test_long_conversations_keep_few_costs():
    turns = [conversations.Turn(n, "user" if n % 3 else "assistant", 1, 0) for n in range(10_000)]
    kept = conversations.Checkpoints(turns)
    assert len(kept.stored) < 300 and kept.spacing < 300
    assert sum(1 for _ in conversations.repair(kept, ((turn, "x.") for turn in turns))) >= 10_000


def test_every_shard_matches_the_mixture(spark):
    rows = [(n, "x" * (n % 7), "a" if n % 3 else "bc"[n % 2]) for n in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = sharding.interleaved_shards(docs, 7).join(docs.select("doc_id", "source"), "doc_id").groupBy("shard", "source").count().collect()
    sizes = Counter(source for *_, source in rows)
    assert len(found) == 21 and all(abs(r["count"] - sizes[r["source"]] / 7) <= 1 for r in found)


def test_fingerprints_equal_their_definition():
    for text in [x or "" for x in TEXTS]:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode(), 3) % (1 << 64) == expected


def test_stages_keep_one_of_each_group(spark, scratch):
    texts = [f"document {n} speaks of {n * 7} things and then some more words for good measure" for n in range(20)]
    rows = [(n, text, "en", "s", 1) for n, text in enumerate([*texts, *texts[:5], None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    distinct = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert distinct.columns == docs.columns and distinct.count() == 21
    apart = corpus_pipeline.drop_near_copies(spark, distinct, "")
    groups = simhash.near_duplicates(distinct).select("component_id").distinct().count()
    assert apart.columns == docs.columns and apart.count() == groups
    assert corpus_pipeline.mix_by_source(spark, distinct, "").columns == docs.columns
    docs.limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
