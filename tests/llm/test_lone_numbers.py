"""Numbers in texts where no pattern finds anything."""

from __future__ import annotations

from turnstile.llm.personal_data import candidate_spans, labelled_spans, pattern_spans, train


def test_field_finds_a_number_that_stands_alone():
    """Made-up phone numbers; none of the patterns knows the one in the second text."""
    texts = [f"call +1 (555) {n}-4567 now, item {n}{n}{n}" for n in range(100, 160)]
    examples = [(t, sorted(pattern_spans(t) + candidate_spans(t, pattern_spans(t)))) for t in texts]
    text = "call (555) 123-4567 now"
    known, added = labelled_spans(text, train(examples))
    assert known == [] and [text[a:b] for a, _, b in added] == ["555) 123-4567"]
