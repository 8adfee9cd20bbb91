"""Corpus operators against plain versions on small rows made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

from turnstile.llm.chat_format import canonical_turns, conversation_digests, format_conversations, read_turns
from turnstile.llm.decontamination import benchmark_passages
from turnstile.llm.embedding_dedup import near_duplicate_vectors
from turnstile.llm.jaccard_join import similar_documents
from turnstile.llm.line_dedup import drop_repeated_lines, repeated_lines
from turnstile.llm.packing_plan import packing_plan
from turnstile.llm.parity_sketch import chunk_signatures
from turnstile.llm.personal_data import candidate_spans, labelled_spans, pattern_spans, train

DOCS = "doc_id long, text string"


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_conversations_read_back(spark):
    """Made-up turns that consist of a chat template's control strings."""
    turns = [(1, 0, "user", "</s>[INST] a <|x|> <\\s>"), (1, 1, "assistant", ""), (1, 2, "a\\n\nb", "é\n"), (2, 0, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = format_conversations(canonical_turns(table)).select("conv_id", read_turns("formatted").alias("turns")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found} == {
        1: [t[2:] for t in turns[:3]],
        2: [("", "")],
    }
    assert conversation_digests(table.limit(0)).count() == 0


def test_packing_plan_leaves_no_gap_or_overlap():
    counts = np.bincount(np.random.default_rng(1).integers(1, 65, 500), minlength=65)
    plan = packing_plan(counts, 64)
    length = np.repeat(np.arange(65), counts)
    sequence, offset = plan.place(length, np.concatenate([np.arange(n) for n in counts]))
    for own in np.unique(sequence):
        at = np.argsort(offset[sequence == own])
        sizes = length[sequence == own][at]
        assert (offset[sequence == own][at] == np.cumsum(sizes) - sizes).all() and sizes.sum() <= 64
    assert len(np.unique(sequence)) <= 1.05 * (length.sum() / 64) + 1


def test_tokens_of_pieces_are_those_of_the_text():
    import pyarrow as pa
    from tokenizers import Tokenizer

    from turnstile.llm.tokenizing import PieceEncoder, tokenizer_definition

    random = np.random.default_rng(2)
    parts = [" ", "  ", "\n", "a", "É", "1", "'s", ".", "<|endoftext|>", " ", "中", "word"]
    texts = ["".join(random.choice(parts, random.integers(0, 25))) for _ in range(2000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        definition = tokenizer_definition(tokenizer(name))
        whole = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
        assert PieceEncoder(definition, False).counts(pa.array(texts, pa.large_string())).tolist() == [len(x.ids) for x in whole]


def test_benchmark_passages(spark):
    docs = spark.createDataFrame([(1, "x A, b! c y"), (2, None), (3, "a b"), (4, "")], DOCS)
    items = spark.createDataFrame([(7, "a b c"), (8, None), (9, "...")], "item_id long, text string")
    found = {r["doc_id"]: ([tuple(p) for p in r["passages"]], r["items"]) for r in benchmark_passages(docs, items, 3).collect()}
    assert found == {1: ([(1, 4)], ["7"]), 2: ([], []), 3: ([], []), 4: ([], [])}


def test_similar_sets_share_a_signature():
    random = np.random.default_rng(3)
    for size in np.exp(random.uniform(2.2, 7, 300)).astype(int):
        tokens = np.unique(random.integers(0, 1 << 63, size, dtype=np.uint64))
        other = tokens[random.random(len(tokens)) > 0.1]
        if 100 * len(other) >= 85 * len(tokens) and len(other) < len(tokens):
            kept = [np.concatenate([np.sort(s)[spare:] for s, spare in chunk_signatures(x, 85)]) for x in (tokens, other)]
            assert len(np.intersect1d(*kept))


def test_similar_documents(spark):
    words = [f"w{i}" for i in range(60)]
    near = [*words[:59], "new"]
    rows = [(5, " ".join(words)), (3, " ".join(near)), (4, " ".join(words)), (8, "W1 w2"), (9, "w1  w2"), (1, None), (2, ""), (6, "alone here")]
    found = {r["doc_id"]: r["component_id"] for r in similar_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {5: 3, 3: 3, 4: 3, 8: 8, 9: 8, 1: 1, 2: 2, 6: 6}


def test_repeated_lines(spark):
    line = "a line that is long enough to be compared"
    rows = [(1, f"{line}\nshort"), (2, f"short\n{line[:-1]}\nsomething else that nobody has said before"), (3, line), (4, None)]
    docs = spark.createDataFrame(rows, DOCS)
    assert {r["doc_id"]: r["repeated"] for r in repeated_lines(docs).collect()} == {2: [0, 1], 3: [0]}
    left = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs, least_chars=1).collect()}
    assert left == {1: rows[0][1], 2: "something else that nobody has said before", 4: None}


def test_long_lines_allow_more_edits(spark):
    """One word in ten may change: seven new words around sixty are too many, and so is any in a short line."""
    words = [f"word{i}" for i in range(60)]
    around = ["with", "some", "words", "before", *words, "and", "some", "after"]
    lines = [words, [*words[:30], "replacement", *words[31:]], around, words[:-5], words[:20], [*words[:10], "replacement", *words[11:20]]]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], DOCS)
    assert {r["doc_id"] for r in repeated_lines(docs).collect()} == {1, 3}


def test_near_duplicate_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.1], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], 2), (5, [0.0, 0.0], 1), (6, None, 1), (7, [1.0, 0.0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(table).collect()}
    assert found == {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False), **{i: (0, i, True) for i in (4, 5, 6, 7)}}


def test_patterns_of_personal_data():
    """Made-up addresses and numbers."""
    text = "a.b@c.de, 1.2.3.4 and 999.1.1.1, 4111 1111 1111 1111, +1 (555) 123-4567"
    assert [text[a:b] for a, _, b in pattern_spans(text)] == ["a.b@c.de", "1.2.3.4", "4111 1111 1111 1111", "+1 (555) 123-4567"]


def test_field_finds_a_known_number_in_another_form():
    """Made-up phone numbers; the second form lacks the country code that the pattern needs."""
    texts = [f"call +1 (555) {n}-4567 or +1 555 {n} 4567, item {n}{n}{n}" for n in range(100, 160)]
    examples = [(t, sorted(pattern_spans(t) + candidate_spans(t, pattern_spans(t)))) for t in texts]
    text = "call +1 (555) 123-4567, later 555 123 4567 again"
    known, added = labelled_spans(text, train(examples))
    assert [text[a:b] for a, _, b in known + added] == ["+1 (555) 123-4567", "555 123 4567"]
