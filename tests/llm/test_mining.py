"""Phrases, mixes and aligned tokens against plain Python versions, on small made-up rows."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from streamledger.llm import alignment, mixing, phrases
from streamledger.llm.tokenizer_files import read_model, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, a long, size long, n long, row long"
LONG = " ".join(f"word{i % 97} of{i % 7}," for i in range(6000))
TEXTS = [
    None, "", " ", "one", "The  MIT License\n\nand", "naïve 漢字 𓀀x 🙂🙂", "tab\there\r\n  end ", "<|endoftext|> <s> <0x41>",
    "a ▁ b", "x y  z\x1c \x85 q", "é é ﬁ", LONG, LONG, "don't  stop\n now \t", "\n\n a", "  two  spaces  ", "\x00 nul",
]


def table(spark, rows):
    """Rows of id, text, language and source, beside columns named like the operators' own."""
    return spark.createDataFrame([(*row, 1, None, 2, 3) for row in rows], SCHEMA)


def plain_phrases(rows, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, own in counts.items():
        around = Counter()
        for phrase, n in own.items():
            for inner in (phrase[1:], phrase[:-1]):
                around[inner] = max(around[inner], n)
        found = []
        for phrase, a in own.items():
            if len(phrase) > 1 and a >= least and 100 * around[phrase] < 80 * a:
                cuts = [(2000000 * a // (own[phrase[:k]] + own[phrase[k:]]), k) for k in range(1, len(phrase))]
                low, k = min(cuts)
                found.append((-low, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        for rank, (low, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -low))
    return out


@pytest.mark.parametrize(("top", "first_open"), [(5, 1), (40, 1), (2000, 10)])
def test_strongest_phrases(spark, top, first_open):
    made = ["State of the Art, of the; new york city", "the art of the state of\tthe art.", "New York is new york", "ÉA b É a b"]
    rows = [(i, f"{made[i * i % 4]} {made[i % 3]} w{i % 5} w{i % 7} x", (None, "en", "fr")[i % 3], None) for i in range(60)]
    rows += [(99, None, "de", None), (99, "only", "es", None), (100, LONG, "en", None), (100, LONG, "en", None)]
    found = phrases.strongest_phrases(table(spark, rows), top, least=3, first_open=first_open).collect()
    assert {tuple(row) for row in found} == plain_phrases([row[1:3] for row in rows], top, 3)
    assert len(found) == len({tuple(row) for row in found})


def test_phrase_scores_keep_large_numbers(spark):
    a, both = 3 * 10**18, 7 * 10**18
    row = spark.sql(f"select {a}L a, {both}L b").select(phrases.score(phrases.F.col("a"), phrases.F.col("b"))).first()
    assert row[0] == 2_000_000 * a // both


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets, free, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while free and left > 1e-9:
        whole, spent = sum(weight[x] for x in free), 0.0
        for name in sorted(free, key=str):
            more = min(left * weight[name] / whole, most * sizes[name] - targets[name])
            targets[name] += more
            spent += more
        free = {x for x in free if targets[x] < most * sizes[x] - 1e-9}
        left -= spent
    return targets


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (i * 37 % 90), None, ("a", "b", "c", None, "é", "zz")[min(i % 11, 5)]) for i in range(900)]
    rows += [(None, "no id here", None, "a"), (5, "same id", None, "b"), (1000, None, None, "empty"), (1001, LONG, None, "long"), (3, rows[3][1], None, rows[3][3])]
    docs = table(spark, rows)
    found = mixing.mix_report(docs).collect()
    assert len(found) == len(rows)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_report(docs.repartition(7)).collect()))
    sizes, largest = Counter(), Counter()
    for _, text, _, source in rows:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += size
        largest[source] = max(largest[source], size)
    targets = plain_targets(sizes)
    taken = Counter()
    by_size = {size: name for name, size in sizes.items()}
    assert len(by_size) == len(sizes)
    for row in found:
        name = by_size[row.source_size]
        assert row.target == pytest.approx(targets[name])
        assert row.taken in [copies * row.size for copies in range(4)]
        assert (row.first_start is None) == (row.taken == 0)
        taken[name] += row.taken
    for name, target in targets.items():
        assert abs(taken[name] - target) <= largest[name] / 2


def test_mix_order_follows_finish_times(spark):
    rows = [(i, "w " * (1 + i % 5), None, "ab"[i % 2]) for i in range(200)]
    found = mixing.mix(mixing.queues(table(spark, rows))).collect()
    assert [row.finish for row in found] == sorted(row.finish for row in found)
    start = 0
    for row in found:
        assert row.start == start
        start += row.size


@pytest.fixture(scope="module")
def models():
    return tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


def plain_alignment(texts, models):
    """Whole texts by the libraries, cut wherever decoded bytes of both end."""
    own = alignment.Aligner(*map(read_model, models))
    out = []
    for text in texts:
        a = own.tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = own.processor.encode(text) if text else []
        ends = []
        for ids, names in ((a, own.a_bytes), (b, own.b_bytes)):
            at = [0]
            for i in ids:
                at.append(at[-1] + len(names[i]))
            ends.append(at)
        if not text or any(b"".join(names[i] for i in ids) != f" {text}".encode() for ids, names in ((a, own.a_bytes), (b, own.b_bytes))):
            out.append((0, 0, []))
            continue
        both, groups, start = set(ends[0]) & set(ends[1]), [], [0, 0]
        for end in sorted(both - {0}):
            stop = [at.index(end, low) for at, low in zip(ends, start)]
            groups.append((a[start[0] : stop[0]], b[start[1] : stop[1]]))
            start = stop
        out.append((len(a), len(b), groups))
    return out


@pytest.mark.parametrize("common", [0, 3, 500_000])
def test_alignment_equals_whole_texts(spark, models, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_LINKS", common)
    docs = table(spark, [(i, text, None, None) for i, text in enumerate(TEXTS)])
    plain = plain_alignment(TEXTS, models)
    links = [[(x, y) for a, b in groups for x in a for y in b] for _, _, groups in plain]
    counts = Counter(pair for own in links for pair in set(own))
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    want = []
    for i, ((n_a, n_b, groups), own) in enumerate(zip(plain, links)):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        want.append((
            i, n_a, n_b, len(groups), len(own), sum(counts[x] == most[x[0]] for x in own), sum(counts[x] for x in own),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        ))
    assert sorted(map(tuple, alignment.alignment_report(docs, *models).collect())) == want
    assert sum(row[1] > 0 for row in want) == len(TEXTS) - 3


def test_new_words_are_encoded_as_one_text(models):
    own = alignment.Aligner(*map(read_model, models))
    want = own.read(["one two\n three"])[0][:4]
    own.clear()

    class Whole:
        """The tokenizer without its call for many texts."""

        encode = own.tokenizer.encode

    own.tokenizer = Whole
    assert own.read(["one two\n three"])[0][:4] == want


def test_byte_ends_of_split_characters():
    def ends(spans, sizes, byte_at):
        start, stop = np.array(spans).T
        return alignment.token_ends(start, stop, np.array(sizes), np.array(byte_at)).tolist()

    assert ends([(0, 2), (1, 2), (2, 3)], [3, 1, 1], [0, 1, 4, 5]) == [3, 4, 5]
    assert ends([(0, 1), (1, 1), (1, 1), (1, 2)], [1, 1, 1, 1], [0, 1, 4]) == [1, 2, 3, 4]


def test_empty_table(spark, models):
    docs = table(spark, [])
    assert not phrases.strongest_phrases(docs).collect()
    assert not mixing.mix_report(docs).collect()
    assert not alignment.alignment_report(docs, *models).collect()
