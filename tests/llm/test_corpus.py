"""Corpus operators against plain Python versions, on small made-up rows."""

import hashlib
import os
import re
import zlib
from collections import Counter
from itertools import combinations_with_replacement
from math import log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from streamledger.llm import (
    decontamination,
    fingerprints,
    language_model,
    licenses,
    sentences,
    shards,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from streamledger.llm.components import components
from streamledger.llm.tokenizer_files import ChunkTable, tokenizer_path
from streamledger.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, row long"
LONG = " ".join(f"word{i % 97} of{i % 7}," for i in range(6000))
TEXTS = [
    None, "", " ", "one", "The  MIT License\n\nand the Apache License, Version 2.0", "mit license mit license",
    "Licensed under CC BY-NC 4.0.", "Käse K İ ends here <|endoftext|> twice", "a b c d e f g", "a b c d e f h",
    LONG, LONG, LONG + " more", "don't  stop\n now \t", "GNU general-public license text", "▁ a ▁▁ b", "x\ny\nz",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, and extra columns named like the operators' own."""
    rows = [(i, text, "en", None, None, "own", 5) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (99, TEXTS[5], None, None, None, None, None)], SCHEMA).cache()


def found(df, *columns):
    return sorted((tuple(row[c] for c in columns) for row in df.collect()), key=repr)


def rows_of(docs):
    return [(row.doc_id, row.text or "") for row in docs.collect()]


def test_license_phrases_and_words(docs):
    want = []
    for doc_id, text in rows_of(docs):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text))
        at = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
              if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in at]
        want.append((doc_id, len(words), len(at), min(starts, default=None), max(starts, default=None),
                     ",".join(sorted({label for _, label in at}))))
    got = licenses.license_scan(docs)
    assert found(got, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == sorted(want, key=repr)
    labels = {row.doc_id: row.labels for row in got.collect()}
    assert labels[6] == "cc-by,cc-by-nc" and labels[1] == ""


def test_notices_are_found_by_their_words(spark):
    # Made-up text around a notice with one word left out.
    notice = next(text for label, text in licenses.NOTICES if label == "bsd").replace("source and", "source")
    texts = [("filler " * 90) + notice + (" tail" * 40), "redistribution and use " * 30, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert found(licenses.license_scan(df), "doc_id", "labels") == [(0, "bsd"), (1, ""), (2, "")]


def test_marginals_equal_sums_over_all_taggings():
    draw = np.random.default_rng(3)
    toxic, start, move = draw.uniform(0.1, 4, 11), np.array([0.7, 0.3]), draw.uniform(0.1, 1, (2, 2))
    first = np.zeros(11)
    first[[0, 5, 6]] = 1
    got = toxicity.marginals(toxic, first, start, move)
    for a, b in ((0, 5), (5, 6), (6, 11)):
        total, tagged = 0.0, np.zeros(b - a)
        for code in range(1 << (b - a)):
            tags = [code >> i & 1 for i in range(b - a)]
            weight = start[tags[0]] * np.prod([toxic[a + i] if t else 1 for i, t in enumerate(tags)])
            weight *= np.prod([move[x, y] for x, y in zip(tags, tags[1:])])
            total += weight
            tagged += weight * np.array(tags)
        assert np.allclose(got[a:b], tagged / total)


def test_toxic_documents_are_found_with_their_words(spark):
    # Invented words stand for insults.
    draw = np.random.default_rng(5)
    texts, labels = [], []
    for i in range(300):
        words = [f"{a}{b}" for a, b in zip(draw.choice(list("bdfglmn"), 30), draw.choice(["ala", "eme", "oro", "uvu"], 30))]
        if i % 3 == 0:
            words[int(draw.integers(30))] = "zurk" + str(draw.choice(["en", "ada", "ilo", "us"]))
        texts.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    df = spark.createDataFrame([*texts, (900, ""), (901, None)], "doc_id long, text string")
    got = toxicity.toxicity_scores(df, spark.createDataFrame([*labels, (902, None)], "doc_id long, toxic int")).collect()
    checked = [row for row in got if row.held_out and row.doc_id < 300]
    assert np.mean([row.predicted == (row.doc_id % 3 == 0) for row in checked]) > 0.95
    text = dict(texts)
    assert all(text[r.doc_id][s.start : s.end].startswith("zurk") for r in got for s in r.spans)
    assert all(r.predicted == 0 and 0 <= r.score <= 1 for r in got if r.doc_id >= 900)
    no_labels = toxicity.toxicity_scores(df, spark.createDataFrame([], "doc_id long, toxic int"))
    assert no_labels.where("predicted = 1").count() == 0


def test_long_toxic_texts_are_learnt_from(spark):
    # An invented word stands for an insult.
    draw = np.random.default_rng(4)
    texts = []
    for i in range(80):
        words = ["".join(x) for x in draw.choice(list("abdeglmno"), (1200, 5))]
        texts.append((i, " ".join([*words, "zurken"] if i % 3 == 0 else words)))
    df = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in texts], "doc_id long, toxic int")
    got = toxicity.toxicity_scores(df, labels).collect()
    assert np.mean([row.predicted == (row.doc_id % 3 == 0) for row in got]) > 0.95


def test_toxicity_scores_follow_the_share_of_toxic_documents():
    # An invented word stands for an insult; it is in 80% of toxic and 20% of clean texts.
    draw = np.random.default_rng(6)
    rows = []
    for i in range(1200):
        words = ["".join(draw.choice(list("abdeglmno"), 5)) for _ in range(12)]
        rows.append((" ".join([*words, "zurken"] if draw.random() < (0.8 if i < 600 else 0.2) else words), int(i < 600)))
    for totals, share in (((600, 600), 0.8), ((6000, 600), 0.08 / (0.08 + 0.2))):
        scores, _ = toxicity.train(rows, totals).score([text for text, _ in rows if "zurken" in text])
        assert abs(scores.mean() - share) < 0.08


def test_token_counts_and_cache(spark, docs):
    from tokenizers import Tokenizer

    path, cache = tokenizer_path("byte_bpe_50k.json"), run_dir(spark, "counts")
    encode = Tokenizer.from_file(path).encode
    want = sorted(((i, len(encode(t, add_special_tokens=False).ids)) for i, t in rows_of(docs)), key=repr)
    assert found(token_counts.count_tokens(docs, path, cache), "doc_id", "n_tokens") == want
    stored = spark.read.parquet(cache).count()
    assert stored == len({t for _, t in rows_of(docs)})
    assert found(token_counts.count_tokens(docs, path, cache), "doc_id", "n_tokens") == want
    assert spark.read.parquet(cache).count() == stored


def test_shards_are_the_smallest_possible():
    def brute(sizes, parts):
        return min(
            max(sum(sizes[a:b]) for a, b in zip((0, *cut), (*cut, len(sizes))))
            for cut in combinations_with_replacement(range(len(sizes) + 1), parts - 1)
        )

    draw = np.random.default_rng(7)
    for _ in range(60):
        runs = [(int(draw.integers(1, 20)), int(draw.integers(1, 4))) for _ in range(draw.integers(1, 5))]
        sizes, counts = map(list, zip(*runs))
        parts = int(draw.integers(2, 5))
        assert shards.least_capacity(sizes, counts, parts)[0] == brute([s for s, n in runs for _ in range(n)], parts)


def test_shards_keep_equal_texts_and_gapless_slots(spark, docs):
    many = spark.range(2000).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), F.col("id") % 700).alias("text"))
    for df, shard_count in ((docs, 16), (many, 16), (many.limit(0), 4)):
        rows = shards.assign_shards(df, shard_count).collect()
        assert len(rows) == df.count()
        text = {(i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in rows_of(df)}
        assert {(r.doc_id, r["size"], r.text_crc32) for r in rows} == text
        homes = {}
        for r in rows:
            homes.setdefault((r["size"], r.text_crc32), set()).add(r.shard)
        assert all(len(x) == 1 for x in homes.values())
        for shard in {r.shard for r in rows}:
            assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    loads = Counter()
    for r in shards.assign_shards(many).collect():
        loads[r.shard] += r["size"]
    assert len(loads) == 16 and max(loads.values()) - min(loads.values()) < 60


def test_shards_beside_many_copies_are_even(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") + 1000).alias("text"))
    for copies, others in ((2000, 15), (450, 15)):  # a third and a tenth of all bytes
        same = spark.range(copies).select((F.col("id") + 9000).alias("doc_id"), F.lit("copy 1000").alias("text"))
        loads = Counter()
        for r in shards.assign_shards(rows.union(same)).collect():
            loads[r.shard] += r["size"]
        even = sorted(loads.values())[:others]
        assert len(loads) == 16 and max(loads.values()) == copies * 10 and max(even) - min(even) < 60


def test_even_cuts_keep_to_the_least_capacity():
    draw = np.random.default_rng(8)
    for _ in range(300):
        runs = [(int(draw.integers(1, 20)), int(draw.integers(1, 4))) for _ in range(draw.integers(1, 6))]
        sizes, counts = map(list, zip(*runs))
        parts = int(draw.integers(1, 7))
        flat = [s for s, n in runs for _ in range(n)]
        at = [0, *(sum(counts[:run]) + n for run, n in shards.even_cuts(sizes, counts, parts)), len(flat)]
        assert len(at) <= parts + 1 and at == sorted(set(at))
        assert max(sum(flat[a:b]) for a, b in zip(at, at[1:])) == shards.least_capacity(sizes, counts, parts)[0]


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    encode, want, start = Tokenizer.from_file(path).encode, [], 0
    for doc_id, text in sorted(rows_of(docs)):
        ids = np.array([*encode(text, add_special_tokens=False).ids, 0], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = token_files.token_file_report(docs, path, f"{run_dir(spark, 'files')}/ids")
    assert found(got, "doc_id", "start", "n_tokens", "ids_crc32") == sorted(want, key=repr)


def test_packed_blocks_give_any_range():
    draw = np.random.default_rng(9)
    for bits in (1, 7, 15, 16, 17, 32):
        ids = [draw.integers(0, 1 << bits, n).astype("<u4") for n in (5, 0, 1, 300)]
        raw = token_files.block([3, None, 7, 7], ids, bits)
        content = raw + b"\n" + token_files.index([(0, 0, 306)], len(raw) + 1) + b"\n"
        assert [(d, x.tolist()) for d, x in token_files.read_block(content, 0)] == list(zip([3, None, 7, 7], [x.tolist() for x in ids]))
        assert token_files.read_ids(content, 3, 200).tolist() == np.concatenate(ids)[3:203].tolist()


def test_sketches(spark, docs):
    rows = sorted(rows_of(docs), key=lambda row: -row[0])
    got = {row.doc_id: row for row in fingerprints.edit_report(docs).collect()}
    runs = {doc_id: text for doc_id, text in rows}
    order = sorted(runs, reverse=True)
    for at, doc_id in enumerate(order):
        text, after = runs[doc_id], runs[order[(at + 1) % len(order)]]
        moved = len(text) // 3
        if doc_id != 4 and order[at - 1] != 4:  # the row that stands twice follows itself
            edited = text[: len(text) - moved] + after[:moved]
            assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[10].fingerprint == got[11].fingerprint and got[10].near_edited > 0.3
    pair = spark.createDataFrame([([f"w{i}" for i in range(3000)], [f"w{i}" for i in range(1000, 4000)])], "a array<string>, b array<string>")
    a, b = fingerprints.sketch("a", 512), fingerprints.sketch("b", 512)
    row = pair.select(fingerprints.resemblance(a, b, 512), fingerprints.containment(a, b, 512), fingerprints.distinct_shingles(a, 512)).first()
    assert abs(row[0] - 0.5) < 0.1 and abs(row[1] - 0.667) < 0.12 and abs(row[2] / 2996 - 1) < 0.2


def brute_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), text.encode()))
    runs = [words[i : i + 4] for i in range(len(words) - 3)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def least_reachable(nodes, links):
    root = {x: x for x in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_groups_equal_all_pairs(docs):
    prints = [(i, brute_simhash(t)) for i, t in rows_of(docs)]
    links = [(a, b) for a, x in prints for b, y in prints if (x ^ y).bit_count() <= 4]
    root = least_reachable([i for i, _ in prints], links)
    want = sorted(((i, f"{x:016x}", root[i]) for i, x in prints), key=repr)
    assert found(simhash.near_group_report(docs), "doc_id", "fingerprint", "component_id") == want
    kept = simhash.one_of_each_group(docs)
    assert found(kept, "doc_id") == sorted({(x,) for x in root.values()}, key=repr) and kept.columns == docs.columns
    assert simhash.near_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Different texts under one id, near copies without an id, and repeated rows."""
    long = " ".join(f"plain{i}" for i in range(300))
    rows = [(1, "alpha beta gamma delta epsilon"), (1, "one two three four five six"), (None, long), (None, f"{long} more"),
            (None, "no id but a text of its own"), (7, long), (7, long), (8, None), (9, "")]
    docs = spark.createDataFrame([(*row, "x", 0) for row in rows], "doc_id long, text string, digest string, component long")
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert found(kept, "doc_id", "text") == sorted([rows[0], rows[1], rows[4], rows[5], rows[7]], key=repr)


def test_no_close_fingerprints_are_missed(spark):
    draw = np.random.default_rng(11)
    base = [int(x) for x in draw.integers(-(2**63), 2**63 - 1, 40)]
    values = {x for y in base for x in [y, *(y ^ int(sum(1 << int(b) for b in draw.choice(63, n, replace=False))) for n in (1, 3, 4, 5))]}
    want = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    df = spark.createDataFrame([(x,) for x in values], "fingerprint long")
    for segments in (2, 3, 5):
        assert {tuple(r) for r in simhash.near_fingerprints(df, 4, segments).collect()} == want


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (7, 7), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100}


def test_leaks_equal_all_overlaps(spark):
    draw = np.random.default_rng(13)
    word = lambda: "".join(draw.choice(list("abcd"), draw.integers(1, 4)))
    items = [(i, " ".join(word() for _ in range(draw.integers(3, 40))) + ". End " + word()) for i in range(60)] + [(60, None), (61, "")]
    texts = []
    for i in range(120):
        words = [word() for _ in range(draw.integers(0, 300))]
        leak = items[int(draw.integers(60))][1].split()
        if i % 3 == 0:
            leak[int(draw.integers(len(leak)))] = "other"
        if i % 4:
            at = int(draw.integers(len(words) + 1))
            words[at:at] = leak
        texts.append((i, " ".join(words)))
    index = decontamination.ItemIndex([x for x in items if x[1]])
    runs = decontamination.shingles
    for _, text in texts:
        words = re.findall(r"\w+", text.lower())
        got = {x["item_id"] for x in index.leaks(text)}
        step = index.longest + decontamination.SHINGLE_WORDS
        want = set()
        for i in range(0, len(words), step):
            held = {x for size in range(1, 6) for x in runs(words[i : i + 2 * step], size)}
            for item_id, *parts in index.items:
                whole, *apart = (
                    sum(x in held for x in own) >= 0.8 * len(own) for own in map(runs, (parts[0] + parts[1], *parts))
                )
                if whole or all(apart):
                    want.add(item_id)
        assert got == want
    df = spark.createDataFrame([*texts, (500, None), (500, None)], "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    clean = {r.doc_id for r in decontamination.without_leaks(df, table).collect()}
    assert clean == {i for i, t in texts if not index.leaks(t)} | {500}
    assert decontamination.leaked_items(df, table.limit(0)).count() == 0


def test_leaks_with_words_between_question_and_answer():
    # Made-up benchmark items.
    items = [(1, "Which river runs past the old mill of the town? The long grey one"), (2, "Who sings at night? Owls")]
    index = decontamination.ItemIndex(items)
    text = "so it said which river runs past the old mill of the town? Answer: the long grey one and more"
    assert [x["item_id"] for x in index.leaks(text)] == [1]
    assert [x["item_id"] for x in index.leaks("Who sings at night? Answer: owls")] == [2]
    assert index.leaks("which river runs past the old mill of the town? Answer: none") == []


def test_language_scores(spark):
    draw = np.random.default_rng(15)
    texts = []
    for i in range(4000):
        pairs = [("red", "Fox"), ("blue", "sky"), ("old", "oak"), (f"rare{i % 50}", "thing")]
        texts.append((i, " ".join(" ".join(pairs[j]) for j in draw.integers(0, 4, 20))))
    texts += [(4001, None), (4002, "unseen words")]
    df = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in language_model.language_scores(df).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 10 == 0}
    counts = Counter(w for i, own in tokens.items() if i not in held for w in own)
    total, kinds = counts.total(), len(counts)
    for i, own in tokens.items():
        base = sum(log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(own), sum(counts[w] > 0 for w in own), total)
        assert abs(r.base_score - base) < 1e-6 * max(1, abs(base))
    assert sum(got[i].score for i in held) > 0.8 * sum(got[i].base_score for i in held)


def test_symbol_probabilities_sum_to_one():
    noise = np.full(9, 1 / 9)
    model = language_model.LogBilinear.new(9, noise)
    a, b = np.repeat(np.arange(9), 9), np.tile(np.arange(9), 9)
    total = sum(np.exp(model.log_probability(a, b, np.full(81, w))) for w in range(9))
    assert np.allclose(total, 1)


def test_pieces_equal_the_library(docs):
    import sentencepiece

    path = tokenizer_path("piece_bpe_32k.model")
    library, want = sentencepiece.SentencePieceProcessor(model_file=path), []
    for doc_id, text in rows_of(docs):
        ids = library.encode(text, add_eos=True)
        want.append((doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    got = sentences.piece_digests(docs, path)
    assert found(got, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(want, key=repr)


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "ids", "decoded"]
    kept = result.count()
    assert 0.5 * docs.count() < kept == result.select("doc_id").distinct().count()


def test_chunks_are_looked_up_once():
    class Counted(dict):
        lookups = 0

        def get(self, key, default=None):
            self.lookups += 1
            return super().get(key, default)

        def __getitem__(self, key):
            self.lookups += 1
            return super().__getitem__(key)

    def encode(texts):
        return [text.encode() for text in texts]

    chunks = ChunkTable(encode, encode, lambda text: True, 256)
    chunks.table = Counted()
    assert chunks.ids(["a b c b", "", "b d"]) == [b"abcb", b"", b"bd"]
    assert chunks.table.lookups == 4
