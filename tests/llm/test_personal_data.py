from __future__ import annotations

import random
import re

import numpy as np

from tests.llm.support import (
    make_documents_df,
    assert_intact_and_get_ids,
    generate_text,
)
from tests.support import collect_sorted_tuples
from yardstar.llm.corpus import materialize
from yardstar.llm.personal_data import (
    find_candidate_spans,
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)
from yardstar.llm.weak_supervision import fit_classifier, fit_label_model

# All names, addresses, numbers and credentials in this module are synthetic.
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(pii_type: str, value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    if pii_type == "card":
        return (
            12 <= len(digits) <= 19
            and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10
            == 0
        )
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return pii_type == "email" or 9 <= len(digits) <= 15


def find_reference_base_spans(text: str) -> list[tuple]:
    matches = (
        (pii_type, match)
        for pii_type, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        (
            (*match.span(), pii_type)
            for pii_type, match in matches
            if is_valid(pii_type, match[0])
        ),
        key=lambda span: span[0],
    )


def generate_labelled_examples(seed: int) -> list[tuple[str, str, bool]]:
    """Generate (text, candidate, is_pii) tuples, where each text contains one candidate span."""
    rng, examples = random.Random(seed), []
    for index in range(300):
        hex_string = f"a1{rng.getrandbits(152):038x}"
        digits = (
            f"{rng.randint(200, 599)}-{rng.randint(20, 99)}-{rng.randint(1000, 9999)}"
        )
        prefix, candidate, is_pii = rng.choice(
            [
                ('token = "', hex_string, True),
                ("uses ", f"ghp_{hex_string}", True),
                ("commit ", hex_string, False),
                ("ssn: ", digits, True),
                ("order ", f"9{digits[1:]}", False),
                ("call ", f"({digits[:3]}) 555-01{digits[-2:]}", True),
                ("iban ", "GB82 WEST 1234 5698 7654 32", True),
                (
                    "my name is ",
                    f"{rng.choice(['Mary', 'José'])} {generate_text(index, 1).title()}",
                    True,
                ),
                ("under the ", "General Public License", False),
                ("near ", generate_text(index, 2).title(), False),
            ]
        )
        examples.append(
            (
                f"{generate_text(seed, 5)} {prefix}{candidate} {generate_text(index, 5)}",
                candidate,
                is_pii,
            )
        )
    return examples


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [*"  ..--+@()a1é😀\n", "255", "256", "007", "1.2.3.4", "a@b.example"]
    fragments += ["4111 1111 1111 1111", "+1 555 010 99"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(2_000)
    ]
    texts += [
        "a@b.cd_x@e.fg",
        "0" * 12,
        "0" * 20,
        "9" * 400 + ".1.1.1",
        "+4111111111119 x",
    ]
    for doc_id, spans in find_personal_data(
        make_documents_df(spark, enumerate(texts))
    ).collect():
        assert [
            tuple(span[:3]) for span in spans if span.base
        ] == find_reference_base_spans(texts[doc_id]), texts[doc_id]


def test_handles_nulls_duplicates_and_pathological_regex_inputs(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "1 " * 200_000),
        (4, "a" * 400_000 + " @"),
        (5, "a@b" + ".c" * 200_000),
    ]
    rows += [
        (6, "10.0.0.1, " * 5_000),
        (7, "Ab " * 10_000),
        (8, "a@b.c"),
        (8, "a@b.c"),
        (None, "a@b.c"),
    ]
    span_counts = sorted(
        (doc_id, len(spans))
        for doc_id, spans in find_personal_data(
            make_documents_df(spark, rows)
        ).collect()
    )
    assert span_counts == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 1),
        (6, 5_000),
        (7, 0),
        (8, 1),
        (8, 1),
    ]


def test_redaction_replaces_only_pii_spans(spark):
    cases = [
        (None, None),
        ("", ""),
        ("nothing to hide", "nothing to hide"),
        ("a@b.example", "[EMAIL]"),
        (
            "😀 write to a@b.example or call +1 555 010 9999.",
            "😀 write to [EMAIL] or call [PHONE].",
        ),
        ("at root@10.0.0.1.x10.0.0.2.example, then 10.0.0.3", "at [EMAIL], then [IP]"),
        ("my name is Mary Fobace, truly", "my name is [NAME], truly"),
        ("é 10.0.0.1\n" * 5_000, "é [IP]\n" * 5_000),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    redacted_df = materialize(
        redact_personal_data(
            make_documents_df(spark, [rows[0], *rows, (None, "a@b.example")])
        )
    )
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == [
        (0, None),
        *enumerate(expected for _, expected in cases),
    ]
    assert assert_intact_and_get_ids(redacted_df) == [0, *range(len(cases))]
    assert redact_personal_data(make_documents_df(spark, [])).collect() == []


def test_classifier_is_accurate_on_held_out_texts(spark):
    train_examples = generate_labelled_examples(1)
    held_out_examples = generate_labelled_examples(2)
    model = fit_span_model(
        find_candidate_spans(
            make_documents_df(spark, enumerate(text for text, _, _ in train_examples))
        )
    )
    held_out_df = make_documents_df(
        spark, enumerate(text for text, _, _ in held_out_examples)
    )
    spans_by_doc_id = dict(find_personal_data(held_out_df, model=model).collect())
    is_correct = [
        (candidate in [text[span.start : span.end] for span in spans_by_doc_id[doc_id]])
        == is_pii
        for doc_id, (text, candidate, is_pii) in enumerate(held_out_examples)
    ]
    assert np.mean(is_correct) >= 0.98


def test_expectation_maximisation_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.6, 0.6, 0.65])
    true_labels = np.where(rng.random(20_000) < 0.35, 1, -1)
    votes = (
        true_labels[:, None]
        * np.where(rng.random((20_000, 5)) < accuracies, 1, -1)
        * (rng.random((20_000, 5)) < 0.7)
    )
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    estimated_accuracies, positive_probs = fit_label_model(patterns, counts, 0.35)
    assert np.abs(estimated_accuracies - accuracies).max() < 0.02

    features = np.column_stack([patterns, np.ones(len(patterns))])
    predictions = (features @ fit_classifier(features, positive_probs, counts) > 0)[
        pattern_indices
    ]
    assert (
        np.mean(predictions == (true_labels > 0))
        > np.mean((votes.sum(axis=1) > 0) == (true_labels > 0)) + 0.03
    )
