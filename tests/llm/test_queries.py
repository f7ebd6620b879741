"""Each query over whole tables against a plain Python version of all its columns."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
import xxhash

from lexitag.llm import queries
from tests.llm.test_decontamination import score, split
from tests.llm.test_operators import WORD, lower, made_up_texts, tokenizer_file, without_repeated_lines
from tests.llm.test_searches import neighbours_by_hand, ranked_by_hand

# All texts, chat turns and credentials below are made up for the tests.
SECRETS = ["password = hunter22 x", "API-key api_key: 'abcdef123' " + "AKIA" + "AB12" * 5, "é " + "0123abcd" * 4, "token=abc"]
LINE = "The same line in many documents, long enough to count"
ITEMS = [(1, "one two three four five six seven eight nine ten"), (2, "日本語の文章を探す"), (3, None), (4, "w1"), (5, "w1")]


def documents() -> list[tuple[int, str | None]]:
    rows = made_up_texts(60, seed=41)
    texts = [*SECRETS, f"{LINE}\nown", f"x\n  {LINE.upper()} ", LINE, LINE, f"before {ITEMS[0][1]} after", "「日本語の文章を探す」", "w1 w1 # $",
             "again and again " * 40, " ".join(f"word{i}" for i in range(80)), "", None, "a<M>b"]
    return [*rows, *enumerate(texts, 1000)]


ROWS = documents()
TURNS = [(1, 0, "user", "Hi </turn>"), (1, 1, "assistant", None), (1, 2, "assistant", "Yes\n### <turn>"), (2, 1, "assistant", "é"), (2, 0, "user", ""), (-3, 0, "system", "x")]


def vectors():
    rng = random.Random(42)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(250)]
    return [*rows, (300, rows[1][1]), (301, rows[1][1]), (400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (402, [math.nan] * 6)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "documents": ([(*row, "en", "web", 1) for row in ROWS], "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": (ITEMS, "item_id long, text string"),
        "conversations": (TURNS, "conv_id long, turn int, role string, text string"),
        "embeddings": ([(*row, 0) for row in vectors()], "vec_id long, embedding array<float>, label int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{path}/{name}.parquet")
    return path


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def check(frame, columns: str, expected: list[tuple]) -> None:
    """Names, order and values of the first columns; more columns may follow."""
    names = columns.split()
    assert frame.columns[: len(names)] == names
    found = [tuple(row)[: len(names)] for row in frame.collect()]
    assert Counter(found) == Counter(expected)


def test_near_duplicates(spark, folder):
    marks = {}
    for i, text in ROWS:
        words = WORD.findall(lower(text or ""))
        shingles = [" ".join(words[j : j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        marks[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            group[a] = min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 3)
    expected = [(i, f"{marks[i]:016x}", group[i]) for i in marks]
    check(queries.document_near_duplicates(spark, folder), "doc_id fingerprint component_id", expected)


def test_model_scores(spark, folder):
    tokens = {i: [*WORD.findall(lower(text or "")), None] for i, text in ROWS}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(token for i, own in tokens.items() if not held_out[i] for token in own)
    found = queries.document_model_scores(spark, folder)
    assert found.columns[:7] == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rows = found.collect()
    assert len(rows) == len(tokens)
    for row in rows:
        own = tokens[row["doc_id"]]
        base = sum(math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1)) for t in own)
        expected = held_out[row["doc_id"]], len(own), sum(counts[t] > 0 for t in own), counts.total()
        assert tuple(row)[1:5] == expected and math.isclose(row["base_score"], base) and row["score"] < 0


def test_token_counts(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    counts = [(i, len((text or "").encode()), len(library.encode(text or ""))) for i, text in ROWS]
    expected = [(*row, row[2] > 4096) for row in counts]
    assert any(row[3] for row in expected)
    check(queries.document_token_counts(spark, folder), "doc_id n_bytes n_tokens over_limit", expected)


def test_quality(spark, folder):
    expected = []
    for i, text in ROWS:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[j : j + 3]) for j in range(len(words) - 2))
        repeated = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected.append((i, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed))
    report = queries.document_quality(spark, folder)
    check(report, "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed", expected)
    assert report.columns[7] == "kept" and report.where("kept and base_failed").count() == 0
    assert report.where("kept").count() > 0


def test_benchmark_items(spark, folder):
    expected = []
    for i, text in ROWS:
        for item, wanted in ITEMS:
            own = split(wanted or "")
            share = score(own, split(text or "")) / (2 * len(own)) if len(own) > 2 else 0
            expected += [(i, item, share)] * (share >= 0.5)
    assert {row[1] for row in expected} == {1, 2}
    check(queries.document_benchmark_items(spark, folder), "doc_id item_id score", expected)


def test_repeated_passages(spark, folder):
    seen, expected = set(), []
    for i, text in sorted(ROWS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for j in range(len(data) - 99):
            if data[j : j + 100] in seen:
                gone[j : j + 100] = b"\1" * 100
            seen.add(data[j : j + 100])
        spans = len(re.findall(b"\1+", gone))
        expected.append((i, len(data), sum(gone), spans, sha(bytes(b for b, g in zip(data, gone, strict=True) if not g))))
    assert any(row[2] for row in expected)
    check(queries.document_repeated_passages(spark, folder), "doc_id n_bytes n_removed n_spans kept_sha256", expected)


def test_line_dedup(spark, folder):
    left = without_repeated_lines(ROWS)
    expected = []
    for i, text in ROWS:
        before = (text or "").count("\n") + 1
        dropped = before - (left[i].count("\n") + 1)
        if not left[i] and len((text or "").strip()) >= 20:
            dropped = before  # nothing is left
        expected.append((i, before, dropped, sha(left[i])))
    assert sum(row[2] for row in expected) >= 3
    check(queries.document_line_dedup(spark, folder), "doc_id n_lines n_dropped kept_sha256", expected)


def test_conversations(spark, folder):
    found = queries.conversation_digests(spark.read.parquet(f"{folder}/conversations.parquet"))
    expected = []
    for conv in {turn[0] for turn in TURNS}:
        own = sorted(turn for turn in TURNS if turn[0] == conv)
        trained = "".join(text or "" for _, _, role, text in own if role == "assistant")
        expected.append((conv, len(own), sha("".join(f"{t[2]}\n{t[3] or ''}\n" for t in own)), len(trained), sha(trained)))
    check(found, "conv_id n_turns turns_sha256 loss_chars loss_sha256", expected)
    assert found.columns[5] == "formatted_chars"


def test_secrets(spark, folder):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    expected = []
    for i, text in ROWS:
        text = text or ""
        spans = [("assign", m) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        counts = Counter(kind for kind, _ in spans)
        spans.sort(key=lambda x: (x[1].start(), ["assign", "access", "hex"].index(x[0])))
        listed = ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in spans)
        expected.append((i, counts["assign"], counts["access"], counts["hex"], sha(listed)))
    found = queries.document_secrets(spark, folder)
    check(found, "doc_id n_assign n_access n_hex base_sha256", expected)
    assert found.columns[5] == "spans" and found.where("spans is null").count() == 0


def test_pieces(spark, folder):
    found = queries.document_pieces(spark, folder)
    assert found.columns[0] == "doc_id" and found.where("round_trip").count() == len(ROWS)


def test_ranked_documents(spark, folder):
    items = [(i, text) for i, text in ITEMS if text]
    check(queries.benchmark_lexical_ranking(spark, folder), "item_id rank doc_id score", ranked_by_hand(ROWS, items, 10))


def test_fill_in_middle(spark, folder):
    expected = []
    for i, text in ROWS:
        text = text or ""
        first, second, third, fourth = (int(sha(f"1:{i}")[j : j + 8], 16) for j in range(0, 32, 8))
        a, b = sorted((first % (len(text) + 1), second % (len(text) + 1)))
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or third % 100 >= 90:
            expected.append((i, len(text), "plain", None, None, sha(text), sha(text)))
        elif fourth % 100 < 20:
            expected.append((i, len(text), "spm", a, b - a, sha(f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"), sha(text)))
        else:
            expected.append((i, len(text), "psm", a, b - a, sha(f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"), sha(text)))
    columns = "doc_id n form prefix_chars middle_chars output_sha256 restored_sha256"
    check(queries.document_fill_in_middle(spark, folder), columns, expected)


def test_nearest_vectors(spark, folder):
    rows = [tuple(row) for row in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    expected = neighbours_by_hand(rows, lambda i: i % 100 == 0, 10)
    check(queries.embedding_neighbours(spark, folder), "query_id rank vec_id score", expected)
