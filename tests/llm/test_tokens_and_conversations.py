"""Piece encoding, token alignment and conversation repair, against the tokenizers' own libraries and brute force."""

import os
import re
import tracemalloc
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from autoscope.llm import alignment
from autoscope.llm.alignment import SUMMARY, align_texts, link_counts, link_sums, with_link_sums
from autoscope.llm.conversations import apply_edits, cheapest_edits, repair_conversations, repair_report
from autoscope.llm.pieces import PieceEncoder, decode_ids, decode_texts, encode_texts, ids_sha256, piece_model, read_model

# Made-up texts with what tokenizers treat differently.
ODD_TEXTS = [
    None, "", " ", "a", "The cat sat.", "The cat sat.", "  two  spaces  ", "line\n\nbreak\ttab", "naïve 中文 🙂 ​",
    "▁ is a letter here", "<s> </s> <|endoftext|> <0x41>", "1234 5678", "x" * 70_000, "word " * 20_000,
]


def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=piece_model())


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(read_model(piece_model()))


fragments = st.sampled_from([" ", "    ", "▁", "\n", "a", "aa", "the", "ing", "é", "語", "🙂", "0", "=", "==", "<s>", "\x00", "er", "s"])


@settings(max_examples=400, deadline=None)
@given(st.lists(fragments, max_size=30).map("".join) | st.text(max_size=30))
def test_any_text_is_encoded_and_decoded_as_by_the_library(encoder, text):
    ids = np.frombuffer(encoder(text), "<u4").tolist()
    assert ids == library().encode(text)
    assert decode_ids(encoder.model, ids) == library().decode(ids)


def test_encoding_keeps_rows_and_other_columns(spark):
    rows = [(i, text, "kept", i) for i, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _source string, ids long")
    out = decode_texts(encode_texts(docs, piece_model()), piece_model()).withColumn("digest", ids_sha256("ids"))
    assert out.columns == ["doc_id", "text", "_source", "ids", "decoded", "digest"]
    found = sorted(out.collect())
    assert len(found) == len(ODD_TEXTS)
    for row in found:
        ids = library().encode(row.text or "", add_bos=True, add_eos=True)
        assert row.ids == ids and row.decoded == library().decode(ids) and row._source == "kept"
        assert row.digest == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert encode_texts(docs.limit(0), piece_model()).count() == 0


def naive_alignment(text):
    """Groups and links, by comparing the end of every token with that of every other."""
    from tokenizers import Tokenizer, pre_tokenizers

    byte_level = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    found = byte_level.encode(" " + text, add_special_tokens=False)
    pieces, processor = library().encode(text), library()
    a_sizes = [len(token) for token in found.tokens]  # one letter for each byte
    assert "".join(found.tokens) == spell.pre_tokenize_str(" " + text)[0][0]
    names = [processor.id_to_piece(i) for i in pieces]
    b_sizes = [1 if re.fullmatch("<0x..>", n) else len(n.replace("▁", " ").encode()) for n in names]
    a_ends = [sum(a_sizes[: i + 1]) for i in range(len(a_sizes))]
    b_ends = [sum(b_sizes[: i + 1]) for i in range(len(b_sizes))]
    links = [(a, b) for a, x in zip(found.ids, a_ends) for b, y in zip(pieces, b_ends) if x == y]
    groups, begin = [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        sides = [(found.ids, a_ends), (pieces, b_ends)]
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if begin < e <= end) for ids, ends in sides))
        begin = end
    return found.ids, pieces, links, ";".join(groups)


def test_alignment_equals_a_comparison_of_all_tokens(spark):
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 1000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    folder = os.environ["TOKENIZER_DIR"]
    summaries = align_texts(docs, os.path.join(folder, "byte_bpe_50k.json"), piece_model(), results=SUMMARY).drop("text")
    found = {r.doc_id: r for r in with_link_sums(summaries, link_counts(summaries)).collect()}
    assert len(found) == len(texts)
    # The letter ▁ and a space are one piece, so that text isn't spelled as it was.
    expected = {i: naive_alignment(t) for i, t in enumerate(texts) if t and "▁" not in t}
    counts = Counter(link for _, _, links, _ in expected.values() for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    for i in range(len(texts)):
        row = found[i]
        if i not in expected:
            assert tuple(row)[1:] == (0, 0, 0, 0, "", 0, 0)
            continue
        a, b, links, groups = expected[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), groups.count("|"), len(links))
        assert row.groups_sha256 == sha256(groups.encode()).hexdigest()
        assert row.n_best == sum(counts[link] == best[link[1]] for link in links)
        assert row.count_sum == sum(counts[link] for link in links)


def test_alignment_of_an_empty_table_and_clashing_columns(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([("a b", 1), ("a b", 1)], "text string, left_ids long")
    rows = align_texts(docs, tokenizer, piece_model()).collect()
    assert rows[0] == rows[1] and len(rows[0].left_ids) == 2
    empty = align_texts(docs.limit(0), tokenizer, piece_model(), results=SUMMARY)
    assert with_link_sums(empty, link_counts(empty)).count() == 0


def test_links_of_many_documents_reach_python_in_small_batches(spark, tmp_path, monkeypatch):
    # Made-up texts whose links take 19 MB together.
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some words "), 400).alias("text"))
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")

    def sizes(summaries, counts):
        return summaries.mapInArrow(lambda batches: (pa.record_batch([pa.array([b.nbytes])], ["size"]) for b in batches), "size long")

    monkeypatch.setattr(alignment, "with_link_sums", sizes)
    found = [row.size for row in alignment.document_alignments(spark, str(tmp_path)).collect()]
    assert sum(found) > 16 << 20 and max(found) < 6 << 20


def test_links_of_a_large_batch_are_summed_in_little_memory():
    ends = np.arange(0, 2_000_001, 200, dtype=np.int32)
    left, right = (pa.ListArray.from_arrays(ends, np.arange(2_000_000, dtype=np.int32) % n) for n in (50, 100))
    codes = np.unique((np.arange(100) % 50 << 32) | np.arange(100))
    tracemalloc.start()
    ones, places = link_sums(left, right, codes, [np.ones(100, np.int64), np.arange(100)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(ones) == {200} and set(places) == {2 * sum(range(100))} and len(ones) == 10_000
    assert peak < 8 << 20  # the links alone take 16 MB


def every_repair(initials, faults):
    """The least cost and edits among all ways to repair a short conversation."""
    best = None

    def go(i, roles, cost, edits, inserted):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, edits), (cost, edits))
        if inserted < len(initials) + 2:
            for role in "ua":
                go(i, roles + role, cost + 2, edits + "I", inserted + 1)
        if i < len(initials):
            go(i + 1, roles, cost + 3, edits + "D", inserted)
            if faults[i] not in ("blank", "duplicate"):
                late = faults[i] == "truncated"
                go(i + 1, roles + initials[i], cost + late, edits + "K", inserted)
                for role in "ua":
                    go(i + 1, roles + role, cost + 2 + late, edits + "R", inserted)

    go(0, "", 0, "", 0)
    return best


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suat "), st.sampled_from([None, None, "blank", "duplicate", "truncated"])), max_size=4))
def test_edits_are_the_cheapest_and_first_of_all(messages):
    initials, faults = [m[0] for m in messages], [m[1] for m in messages]
    cost, edits = cheapest_edits(initials, faults)
    assert (cost, edits) == every_repair(initials, faults)
    roles = "".join(role[:1] for role, _ in apply_edits([(r, "") for r in initials], edits))
    assert re.fullmatch("(s?(ua)+)?", roles)


def test_conversations_are_repaired_by_turn(spark):
    # Invented chat turns, out of order, with nulls, a repeated row and a column of another meaning.
    rows = [
        (1, 2, "assistant", "Yes."), (1, 1, "user", "Is it?"), (1, None, "system", "Be kind."),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "assistant", "no end"), (3, 5, None, None), (None, 1, "user", "Who?"),
    ]
    talk = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' AS audit")
    found = {r.conv_id: r for r in repair_conversations(talk).collect()}
    assert found[1].audit == "KKK" and [m.role for m in found[1].messages] == ["system", "user", "assistant"]
    second = found[2]
    assert (second.gaps, second.duplicate, second.truncated, second.illegal) == (2, 1, 1, 1)
    assert (second.cost, second.audit) == (4, "KDK")
    assert (found[3].blank, found[3].cost, found[3].audit, found[3].messages) == (1, 3, "D", [])
    assert found[None].audit == "KI" and [tuple(m) for m in found[None].messages] == [("user", "Who?"), ("assistant", "")]
    digests = {r.conv_id: r.repaired_sha256 for r in repair_report(repair_conversations(talk)).collect()}
    assert digests[2] == sha256(b"user:Hi.\nassistant:no end").hexdigest() and digests[3] == sha256(b"").hexdigest()
    assert repair_conversations(talk.limit(0)).count() == 0


def test_a_long_conversation_keeps_all_its_messages(spark):
    talk = spark.range(3000).selectExpr(
        "7 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Number ', id, '.') AS text"
    )
    row = repair_conversations(talk).first()
    assert (row.cost, row.audit, len(row.messages)) == (0, "K" * 3000, 3000)
