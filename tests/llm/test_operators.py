"""Every text operator against a plain Python version, on rows built here."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import xxhash

from lexitag.llm import decontamination, repeated_passages
from lexitag.llm.chat_format import SPLIT_PATTERN, ChatCodec, format_chats, read_turns
from lexitag.llm.cuckoo import CuckooFilter
from lexitag.llm.decontamination import ItemBlock, align, drop_documents_with_items, find_items
from lexitag.llm.line_dedup import LineIndex
from lexitag.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups, near_links
from lexitag.llm.ngram_model import BigramModel
from lexitag.llm.piece_codec import PieceDecoder, PieceEncoder, PieceLattice, apply_changes, decode_pieces, encode_pieces
from lexitag.llm.quality_rules import QualityLimits, keep_good_texts, quality_report, text_statistics
from lexitag.llm.repeated_passages import PassageIndex
from lexitag.llm.secret_scan import KINDS, find_secrets, looks_random
from lexitag.llm.text_arrays import RangeHasher
from lexitag.llm.token_counts import count_tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["er", "th", "é", "on ", "ing ", "\n", "a ", "日", "B ", "  "]


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def made_up_texts(count: int, seed: int = 5) -> list[tuple[int | None, str | None]]:
    """Random texts with shared passages, copies, a long text and empty ones."""
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice(SYLLABLES) for _ in range(n))
    shared = [text(150) for _ in range(5)]
    rows: list[tuple[int | None, str | None]] = [(0, None), (1, ""), (2, "a" * 350), (3, " \n\n "), (4, text(9000))]
    for i in range(5, count):
        own = text(rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            passage, start = rng.choice(shared), rng.randint(0, 150)
            own += passage[start : start + rng.randint(20, 250)] + text(rng.randint(0, 20))
        rows.append((i, own))
    return rows + [(count, rows[4][1]), (count + 1, rows[10][1])]


ROWS = made_up_texts(120)


@pytest.fixture(scope="module")
def documents(spark):
    # The other columns have names that operators use themselves.
    return spark.createDataFrame(
        [(i, text, None, "x", 1) for i, text in ROWS],
        "doc_id long, text string, id string, key string, n_tokens int",
    ).repartition(3)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def test_near_duplicates_match_all_pairs(documents):
    marks = {}
    for i, text in ROWS:
        words = WORD.findall(lower(text or ""))
        shingles = [" ".join(words[j : j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        marks[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = by_id(near_duplicate_groups(documents))
    assert {i: (r["fingerprint"] % (1 << 64), r["component_id"]) for i, r in found.items()} == {
        i: (marks[i], group[i]) for i in marks
    }
    kept = keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_links_connect_what_close_pairs_connect():
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(20)]
    marks = np.array(sorted({c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres * 30}), np.uint64)
    a, b = near_links(marks, 3)
    assert (np.bitwise_count(marks[a] ^ marks[b]) <= 3).all() and len(a) < len(marks)
    group = list(range(len(marks)))

    def top(i):
        return i if group[i] == i else top(group[i])

    for i, j in zip(a.tolist(), b.tolist(), strict=True):
        group[top(i)] = top(j)
    for i in range(len(marks)):
        for j in np.flatnonzero(np.bitwise_count(marks ^ marks[i]) <= 3).tolist():
            assert top(i) == top(j)


def test_model_scores_follow_the_formula_and_sum_to_one(documents):
    texts = {i: [*WORD.findall(lower(text or "")), "\n"] for i, text in ROWS}
    words = Counter(w for t in texts.values() for w in t)
    pairs = Counter(p for t in texts.values() for p in zip(["<s>", *t], t, strict=False))

    def discount(values):
        n = Counter(values)
        share = n[1] / (n[1] + 2 * n[2])
        return [0, 1 - 2 * share * n[2] / n[1], 2 - 3 * share * n[3] / n[2], 3 - 4 * share * n[4] / n[3]]

    lefts = Counter(w for _, w in pairs)
    d, e = discount(pairs.values()), discount(lefts.values())
    total, rest = Counter(), Counter()
    for (before, _), n in pairs.items():
        total[before] += n
        rest[before] += d[min(n, 3)]
    over = sum(e[min(n, 3)] for n in lefts.values()) / len(pairs)

    def chance(before, word):
        single = (lefts[word] - e[min(lefts[word], 3)]) / len(pairs) + over / (len(words) + 1)
        n = pairs[before, word]
        return (n - d[min(n, 3)] + rest[before] * single) / total[before] if total[before] else single

    frequent = words.most_common(1)[0][0]
    assert math.isclose(sum(chance(frequent, w) for w in [*words, "never seen"]), 1)
    model = BigramModel.train(documents)
    for i, row in by_id(model.score(documents)).items():
        expected = sum(math.log10(chance(*p)) for p in zip(["<s>", *texts[i]], texts[i], strict=False))
        base = sum(math.log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in texts[i])
        assert row["n_tokens"] == row["n_known"] == len(texts[i])
        assert math.isclose(row["score"], expected, rel_tol=1e-9) and math.isclose(row["base_score"], base, rel_tol=1e-9)


def test_token_counts_equal_the_library(spark, documents):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    odd = [(i, t) for i, t in enumerate(["a ", "  ", "a  b   c", "▁ b▁▁ c ", "<s> </s>", "naïve ﬁ 🙂🙂\x00y"])]
    for frame, rows in ((documents, ROWS), (spark.createDataFrame(odd, "doc_id long, text string"), odd)):
        found = by_id(count_tokens(frame, model, limit=100))
        for i, text in rows:
            tokens = len(library.encode(text or ""))
            assert tuple(found[i])[1:] == (len((text or "").encode()), tokens, tokens > 100)


def test_quality_statistics_match_a_plain_count(documents):
    limits = QualityLimits(passage_words=4)
    rng = random.Random(2)
    texts = [None, "", "a\na\na b"] + ["".join(rng.choice(["a", "b", "é", "c d", " ", "\n", "#"]) for _ in range(60)) for _ in range(80)]
    found = text_statistics(pa.array(texts, pa.string()), limits)
    for row, text in enumerate(texts):
        words = WORD.findall(text or "")
        repeats = []
        for i in range(len(words)):
            both = [next((k for k in range(len(words)) if max(i, j) + k >= len(words) or words[i + k] != words[j + k]), 0) for j in range(len(words)) if j != i]
            repeats.append(max(both, default=0))
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = {x for i, n in enumerate(repeats) if n >= 3 for x in range(i, i + 3)}
        passages = {x for i, n in enumerate(repeats) if n >= 4 for x in range(i, i + n)}
        expected = len(words), sum(map(len, words)), (text or "").count("#"), len(lines) - len(set(lines)), len(windows), len(passages)
        names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_passage_words"
        assert tuple(int(found[name][row]) for name in names) == expected
    verdicts = {i for i, r in by_id(quality_report(documents)).items() if r["kept"]}
    kept = keep_good_texts(documents)
    assert kept.columns == documents.columns and {r["doc_id"] for r in kept.collect()} == verdicts


def test_repeated_passages_alone_reject_a_text():
    fresh = iter(range(10_000))
    new = lambda n: [f"w{next(fresh)}" for _ in range(n)]
    short, long = new(20), new(60)
    texts = {
        "many short repeats": sum((short + new(30) for _ in range(8)), []),
        "one long repeat": long + new(2000) + long,
        "three copies of a passage": long + new(110) + long + new(110) + long,
        "one short repeat": short + new(300) + short,
    }
    found = text_statistics(pa.array([" ".join(t) for t in texts.values()]), QualityLimits())
    assert not found["base_failed"].any()
    assert dict(zip(texts, found["kept"].tolist(), strict=True)) == {t: t == "one short repeat" for t in texts}
    share, limits = 100 * found["n_passage_words"] / found["n_words"], QualityLimits()
    assert share[0] > limits.passage_percent and found["longest_passage"][0] <= limits.longest_passage
    assert share[1] <= limits.passage_percent and found["longest_passage"][1] > limits.longest_passage


def test_benchmark_items_are_found_in_edited_copies(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(2000)]
    item = rng.choices(words, k=40)
    edited = [w if i % 8 else "other" for i, w in enumerate(item)]
    filler = lambda: " ".join(rng.choices(words, k=60))
    rows = [(1, f"{filler()} {' '.join(item).upper()}!! {filler()}"), (2, f"{filler()} {' '.join(edited)}"), (3, filler()), (4, None), (5, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "w1 w2")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in find_items(docs.drop("item_id"), bench).collect()}
    assert found.keys() == {(1, 7), (2, 7)} and found[1, 7] == 1.0
    assert sorted(r["doc_id"] for r in drop_documents_with_items(docs, bench).collect()) == [3, 4, 5]
    assert drop_documents_with_items(docs, bench.limit(0)).count() == 5
    assert ItemBlock.of([1], ["one two"]).levels == []


@pytest.mark.parametrize("beside_exact_copy", [False, True])
def test_benchmark_items_are_found_when_edits_break_most_runs(spark, beside_exact_copy):
    rng = random.Random(12)
    item = [f"w{i}" for i in rng.sample(range(2000), 40)]
    # A made-up copy with every fifth word changed.
    rows = [(1, " ".join(w if i % 5 else "other" for i, w in enumerate(item)))]
    rows += [(2, " ".join(item))] * beside_exact_copy + [(3, " ".join(item[::-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert {r["doc_id"] for r in find_items(docs, bench).collect()} == {i for i, _ in rows if i < 3}
    assert [r["doc_id"] for r in drop_documents_with_items(docs, bench).collect()] == [3]


def test_alignment_scores_equal_the_textbook_table():
    rng = random.Random(4)
    items = [[rng.randint(2, 6) for _ in range(rng.randint(1, 12))] for _ in range(60)]
    texts = [[rng.randint(2, 6) for _ in range(rng.randint(1, 20))] for _ in range(60)]

    def score(a, b):
        cells, best = defaultdict(int), 0
        for i in range(len(a)):
            for j in range(len(b)):
                step = cells[i - 1, j - 1] + (2 if a[i] == b[j] else -1)
                cells[i, j] = max(0, step, cells[i - 1, j] - 1, cells[i, j - 1] - 1)
                best = max(best, cells[i, j])
        return best

    pad = lambda rows, fill: np.array([r + [fill] * (max(map(len, rows)) - len(r)) for r in rows], np.uint64)
    found = align(pad(items, 0), np.array([len(x) for x in items]), pad(texts, 1))
    assert found.tolist() == [score(a, b) for a, b in zip(items, texts, strict=True)]


@pytest.mark.parametrize(("most", "bits"), [(20_000, 64), (1, 64), (20_000, 9)])
def test_repeated_passages_match_a_set_of_strings(documents, monkeypatch, most, bits):
    monkeypatch.setattr(repeated_passages, "_MOST_CONTEXTS", most)
    monkeypatch.setattr(repeated_passages, "_KEY_BITS", bits)  # few bits make different contexts clash
    seen, expected = set(), {}
    for i, text in sorted(ROWS):
        data = (text or "").encode()
        gone = [False] * len(data)
        for j in range(len(data) - 99):
            if data[j : j + 100] in seen:
                gone[j : j + 100] = [True] * 100
            seen.add(data[j : j + 100])
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        expected[i] = len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)
    found = by_id(PassageIndex.build(documents).remove(documents))
    assert {i: (*tuple(r)[1:4], bytes(r["kept"])) for i, r in found.items()} == expected
    assert any(e[1] for e in expected.values())


def without_repeated_lines(rows):
    key = lambda line: lower(line.strip("\x20\t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and i != max(holders[key(line)])
    return {i: "\n".join(line for line in (text or "").split("\n") if not gone(i, line)) for i, text in rows}


def test_line_dedup_and_its_reversal(spark):
    rng = random.Random(6)
    lines = [f"Line number {i} of the shared ones" for i in range(12)] + ["short", "", "  \t"]
    rows = [(i, "\n".join(rng.choice([x, x.upper(), f" {x} "]) for x in rng.choices(lines, k=rng.randint(1, 6)))) for i in range(40)]
    rows += [(40, None), (41, "")]
    frame = lambda part: spark.createDataFrame(part, "doc_id long, text string")
    texts = lambda index, part: {r["doc_id"]: r["text"] or "" for r in index.drop_lines(frame(part)).collect()}
    early, late = rows[:25], rows[25:]
    index = LineIndex.build(frame(early))
    assert texts(index, early) == without_repeated_lines(early)
    grown = index.update(added=frame(late))
    assert texts(grown, rows) == without_repeated_lines(rows)
    back = grown.update(removed=frame(late))
    assert texts(back, early) == without_repeated_lines(early)


def test_lines_built_to_have_equal_sums_stay_apart(spark):
    # The Thue-Morse sequence and its opposite, made up to defeat sums of powers.
    line = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    other = line.translate({97: 98, 98: 97})
    data = np.frombuffer((line + other).encode(), np.uint8)
    hasher, starts = RangeHasher(71), np.array([0, 4096])
    assert len(set(hasher.ranges(hasher.sums(data), starts, starts + 4096).tolist())) == 1
    assert len(set(hasher.hashes(data, starts, starts + 4096).tolist())) == 2
    rows = [(1, line), (2, line), (3, other), (4, other), (5, None)]
    index = LineIndex.build(frame := spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, index.drop_lines(frame).collect())) == [*rows[:4], (5, "")]


def test_cuckoo_filter_forgets_what_was_removed():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (2, 30_000)).astype(np.uint64)
    marks = CuckooFilter.sized_for(20_000)
    assert marks.add(*keys[:, :20_000]) and marks.contains(*keys[:, :20_000]).all()
    assert marks.contains(*keys[:, 20_000:]).mean() < 0.002
    marks.remove(*keys[:, :10_000])
    assert marks.contains(*keys[:, 10_000:20_000]).all() and marks.contains(*keys[:, :10_000]).mean() < 0.002


def test_chats_read_back_and_mask_assistant_text(spark):
    # Made-up turns that hold the template's own marks.
    turns = [(1, 1, "assistant", r"a </turn> <\text> b"), (1, 0, "user", "<turn>x<text>"), (1, 2, "assistant", "tail <"),
             (2, None, None, None), (2, 0, "user", "é" * 300_000), (None, 0, "assistant", "turn>")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    codec = ChatCodec(tokenizer_file("byte_bpe_50k.tiktoken"))
    found = {r["conv_id"]: r for r in format_chats(frame, tokenizer_file("byte_bpe_50k.tiktoken")).collect()}
    for conv in (1, 2, None):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1]))
        row = found[conv]
        assert read_turns(row["formatted"]) == [(t[2] or "", t[3] or "") for t in own]
        assert codec.masked_text(row["token_ids"], row["loss_mask"]) == "".join(t[3] for t in own if t[2] == "assistant")
        assert codec.render(row["token_ids"]) == row["formatted"]


def test_long_texts_get_the_ids_of_one_whole_encoding():
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    codec = ChatCodec(ranks)
    pairs = (line.split() for line in ranks.splitlines() if line)
    vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    rng = random.Random(13)
    parts = ["international ", "it's", "  \n", "word", " 1234", "。", "日本", "_x", "\x1c ", "...", "\u3000"]
    texts = ["".join(rng.choices(parts, k=90_000)), "international" * 20_000, "日本語。" * 60_000, "a" + " " * 250_000 + "b"]
    for text in texts:
        assert codec.encode(text) == whole.encode_ordinary(text)
    spaces = "a" + " " * 3_000_000 + "b"  # too long for one whole encoding
    assert whole.decode(codec.encode(spaces)) == spaces


def test_benchmark_items_in_several_blocks_are_all_found(spark, monkeypatch):
    rng = random.Random(11)
    items = [(i, " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12))) for i in range(30)]
    rows = [(i, f"before {text} after" if i % 3 else "nothing of the kind is in here") for i, text in items]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    held = {i for i, _ in rows if i % 3}
    for size in (decontamination.BLOCK_BYTES, 600):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        assert sorted(map(tuple, find_items(docs, bench).collect())) == [(i, i, 1.0) for i in sorted(held)]
        assert {r["doc_id"] for r in drop_documents_with_items(docs, bench).collect()} == set(range(30)) - held
    assert find_items(docs, bench.limit(0)).count() == 0
    assert drop_documents_with_items(docs, bench.limit(0)).count() == 30


def test_secrets_by_pattern_and_by_randomness(spark):
    # All credentials below are made up for the test.
    key = hashlib.sha256(b"made up").hexdigest()
    rng = random.Random(7)
    token = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(44))
    rows = [(1, f"é PassWord = 'hunter22' {key[:24]}"), (2, "AKIA" + "A1" * 8), (3, f"see {token} there"), (4, None), (5, "token: abc ordinaryidentifierwithoutanything")]
    found = by_id(find_secrets(spark.createDataFrame(rows, "doc_id long, text string")))
    spans = {i: [(KINDS[s["kind"]], s["start"], s["end"]) for s in r["spans"]] for i, r in found.items()}
    assert spans == {1: [("assign", 2, 22), ("hex", 24, 48)], 2: [("access", 0, 20)], 3: [("random", 4, 48)], 4: [], 5: []}
    assert looks_random(token) and not looks_random("a" * 40)


def test_random_keys_of_small_alphabets_are_told_from_ordinary_strings(spark):
    # All keys below are made up for the test.
    rng = random.Random(8)
    small = "abcdefghijklmnopqrstuvwxyz"
    prose = " ".join([re.__doc__, random.__doc__, hashlib.__doc__])
    words = [w for w in re.findall("[a-z]+", prose) if len(w) > 3]
    alphabets = {"base32": small.upper() + "234567", "lower": small, "lower and digits": small + "0123456789"}
    rows = [(name, "".join(rng.choices(alphabet, k=32))) for name, alphabet in alphabets.items() for _ in range(50)]
    for _ in range(200):
        long = "".join(rng.choices(words, k=9))[:34]
        rows += [("ordinary", long), ("ordinary", long[:33] + "7"), ("ordinary", long[:33].upper() + "2")]
    frame = spark.createDataFrame([*rows, ("prose", prose)], "doc_id string, text string")
    found = Counter(r["doc_id"] for r in find_secrets(frame).collect() if r["spans"])
    assert all(found[name] >= 45 for name in alphabets), found
    assert found["ordinary"] + found["prose"] <= 2, found


def test_pieces_have_the_best_segmentations_and_decode(documents):
    model = tokenizer_file("piece_bpe_32k.model")
    lattice = PieceLattice(model)

    def every(text):
        out = []

        def go(at, score, ids):
            if at == len(text):
                out.append((score, ids))
            for end in range(at + 1, len(text) + 1):
                if text[at:end] in lattice.edges:
                    i, more = lattice.edges[text[at:end]]
                    go(end, score + more, [*ids, i])

        go(0, 0, [])
        return sorted(out, key=lambda x: -x[0])

    texts = ["the cat, an", "ab  ab", "there", "e", "²."]
    for text, (ids, ways) in zip(texts, PieceEncoder(lattice, 3).encode(texts), strict=True):
        expected = every("▁" + text.replace(" ", "▁"))
        assert [round(way["score"] * 1e6) for way in ways] == [score for score, _ in expected[:3]]
        for way in ways:
            assert (round(way["score"] * 1e6), apply_changes(ids, way["changes"])) in expected
    encoder, decoder = PieceEncoder(lattice, 3), PieceDecoder(lattice)
    texts = ["▁", " ▁ a▁b▁▁", "x\u3000▁\n▁ 漢"]  # the model's own sign is text here
    for text, (ids, ways) in zip(texts, encoder.encode(texts), strict=True):
        assert {decoder.decode(apply_changes(ids, way["changes"])) for way in ways} == {text}
    coded = encode_pieces(documents, model)
    assert all(r["round_trip"] for r in coded.collect())
    assert {r["doc_id"]: r["text"] for r in decode_pieces(coded, model).collect()} == {i: t or "" for i, t in ROWS}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = tokenizer_file("piece_bpe_32k.model")
    frames = [
        near_duplicate_groups(none), BigramModel.train(none).score(none), count_tokens(none, model), quality_report(none),
        find_items(none, none.withColumnRenamed("doc_id", "item_id")), PassageIndex.build(none).remove(none),
        LineIndex.build(none).drop_lines(none), find_secrets(none), encode_pieces(none, model),
        format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), tokenizer_file("byte_bpe_50k.tiktoken")),
    ]
    assert [frame.count() for frame in frames] == [0] * len(frames)


def test_null_ids_and_repeated_rows_are_kept(spark):
    text = "one two three four five six seven eight"
    rows = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text)], "doc_id long, text string")
    model = tokenizer_file("piece_bpe_32k.model")
    for frame in (
        near_duplicate_groups(rows), BigramModel.train(rows).score(rows), count_tokens(rows, model), quality_report(rows),
        PassageIndex.build(rows).remove(rows), LineIndex.build(rows).drop_lines(rows), find_secrets(rows), encode_pieces(rows, model),
    ):
        assert Counter(r["doc_id"] for r in frame.collect()) == {None: 2, 3: 2}
