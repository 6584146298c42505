"""Test PII detection against reference regexes, and bootstrapping. All PII values are synthetic."""

import hashlib
import re
from collections import Counter, defaultdict
from random import Random

from tests.llm.texts import (
    assert_columns_untouched,
    collect_multiset,
    documents,
    numbered,
    make_edge_case_rows,
    generate_text,
)
from tickloom.llm.corpus import read_documents
from tickloom.llm.pii import BootstrapSettings, find_pii, mask_pii
from tickloom.llm.queries import personal_data_spans

CARD = "4111111111111111"


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        )
        if is_valid(match[0])
    )


def base_spans(docs):
    rows = find_pii(docs).collect()
    return Counter((row.doc_id, tuple(map(tuple, row.base_spans))) for row in rows)


def masked(spark, texts, **options):
    masked_docs = mask_pii(documents(spark, numbered(texts)), **options).orderBy(
        "doc_id"
    )
    return [row.text for row in masked_docs.collect()]


def test_detectors_match_reference_regexes(spark):
    rng = Random(1)
    fragments = [*"ab.. @@+-()_é𝒳\n", "1", "25", "256", "007"]
    fragments += ["1.2.3.4", "a@b.c", "+49 30 ", "5555", CARD]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(600)]
    rows = (
        numbered([*texts, "a@b.c_d@e.f", "0000000000001.2.3.4.5.6.7.8"])
        + make_edge_case_rows()
    )
    assert base_spans(documents(spark, rows)) == Counter(
        (r[0], reference_pii_spans(r[1])) for r in rows
    )


def test_handles_long_character_runs_and_thousands_of_spans(spark):
    texts = ["7" * 200_000, "1-" * 100_000, "x" * 200_000 + "@", "a@b" + ".c" * 50_000]
    actual = dict(
        list(base_spans(documents(spark, numbered([*texts, "é a@b.cc " * 5000]))))
    )
    assert [len(actual[doc_id]) for doc_id in range(5)] == [0, 0, 0, 1, 5000]
    assert actual[4][-1] == ("email", 44_993, 44_999)


def test_patterns_propagate_confidence_from_seeds_to_unseen_identifiers(any_spark):
    rng = Random(2)
    # Confidence propagates: email seeds -> "reach me at" -> handles -> "ticket for" -> new handle.
    lines = [f"reach me at user{n}@example.org" for n in range(100)]
    lines += [
        f"{prefix} hx-{n}0042"
        for n in range(12)
        for prefix in ("reach me at", "ticket for")
    ]
    lines += [f"order number 55-{n}000" for n in range(30)]
    lines += ["order number user1@example.org"] * 99
    texts = ["Ticket for ZZ-99001.", "order number 77-12345", "reach me at home"]
    texts += [
        f"{generate_text(rng, 3)} {line} {generate_text(rng, 3)}" for line in lines
    ]
    assert masked(any_spark, texts)[:3] == ["Ticket for [ID].", *texts[1:3]]

    after_one_iteration = masked(
        any_spark, texts, settings=BootstrapSettings(iterations=1)
    )
    assert after_one_iteration[0] == texts[0]
    assert sum("[ID]" in text for text in after_one_iteration) == 24


def test_preserves_ordinary_numbers_and_masks_identifiers_in_pii_contexts(
    spark, sample_folder
):
    rng = Random(3)
    sample_texts = [row.text for row in read_documents(spark, sample_folder).collect()]
    words = [word for text in sample_texts for word in text.split() if word.isalpha()]

    def add_random_context(value):
        start = rng.randrange(len(words) - 8)
        return " ".join(
            [*words[start : start + 4], value, *words[start + 4 : start + 8]]
        )

    numbers = [
        f"{rng.randint(1, 2030)}{rng.choice(['', '', '.99'])}" for _ in range(500)
    ]
    clean_texts = [
        *map(add_random_context, numbers),
        "The bridge was built in 1999 by a team of 12 workers.",
    ]
    codes = [*(f"KX-{rng.randrange(10**6)}" for _ in range(40)), "12", "1999"]
    pii_texts = [add_random_context(f"customer reference: {code}") for code in codes]
    seed_texts = [
        add_random_context(f"customer reference: c{n}@example.org") for n in range(30)
    ]
    # Randomly placed emails make up nearly all the slot values of common-word patterns.
    seed_texts += [add_random_context(f"user{n}@example.org") for n in range(6000)]
    actual = masked(spark, [*clean_texts, *pii_texts, *seed_texts, *sample_texts])
    assert actual[: len(clean_texts)] == clean_texts
    assert all(
        "reference: [ID] " in text
        for text in actual[len(clean_texts) :][: len(pii_texts)]
    )


def test_masks_common_code_only_where_trusted_pattern_matches(spark):
    texts = [
        f"{prefix} {code}"
        for code in ("iso-9001", "zq-77120")
        for prefix in ("contact", "per")
    ]
    seed_texts = [f"{n}: contact user{n}@example.org about iso-9001" for n in range(30)]
    expected = ["contact [ID]", "per iso-9001", "contact [ID]", "per [ID]"]
    assert masked(spark, texts + seed_texts)[:4] == expected


def reference_bootstrap_masking(texts, settings):
    """Mask PII in texts made of lowercase words, emails and codes separated by single spaces."""
    rows = [text.split() for text in texts]
    slot_counts = defaultdict(Counter)
    patterns_by_position = {}
    for row_idx, row in enumerate(rows):
        for pos, token in enumerate(row):
            context_windows = (1, 0), (2, 0), (3, 0), (1, 1), (0, 2)
            spans = ((pos - left, pos + right + 1) for left, right in context_windows)
            template = [*row[:pos], "_", *row[pos + 1 :]]
            contexts = (
                template[start:end]
                for start, end in spans
                if 0 <= start < end <= len(row)
            )
            patterns_by_position[row_idx, pos] = {
                text for text in map(" ".join, contexts) if "@" not in text
            }
            for pattern in patterns_by_position[row_idx, pos]:
                slot_counts[pattern][token] += 1
    corpus_counts = Counter(token for row in rows for token in row)
    token_confidence = {token: 1.0 for token in corpus_counts if "@" in token}

    def is_code(token, count):
        return (
            not (token.isalpha() or token.isdigit())
            and count >= 0.1 * corpus_counts[token]
        )

    def is_seed_candidate(token, count):
        return is_code(token, count) and len(token) >= 6

    def score_pattern(counts):
        positive = {token: token_confidence.get(token, 0) for token in counts}
        total = {
            t: c + (1 - c) * (0.1 if is_code(t, counts[t]) else 1)
            for t, c in positive.items()
        }
        return min(
            sum(positive[t] * n for t, n in weights)
            / (sum(total[t] * n for t, n in weights) + 1)
            for weights in (
                counts.items(),
                [(token, not token.isalpha()) for token in counts],
            )
        )

    for _ in range(settings.iterations):
        scores = {
            p: score_pattern(counts)
            for p, counts in slot_counts.items()
            if len(counts.keys() & token_confidence) >= 5
        }
        trusted_patterns = {
            pattern for pattern, score in scores.items() if round(score, 9) >= 0.7
        }
        for pattern in trusted_patterns:
            for token in (
                t
                for t, count in slot_counts[pattern].items()
                if is_seed_candidate(t, count)
            ):
                token_confidence[token] = max(
                    scores[pattern], token_confidence.get(token, 0)
                )
    for (row_idx, pos), patterns in patterns_by_position.items():
        if not (token := rows[row_idx][pos]).isalpha() and (
            token in token_confidence or patterns & trusted_patterns
        ):
            rows[row_idx][pos] = "[EMAIL]" if "@" in token else "[ID]"
    return [" ".join(row) for row in rows]


def test_bootstrapping_matches_reference(spark):
    rng = Random(4)
    formats = "u{}@example.org", "code-{}", "n{}", "{}", "word"
    weights_by_prefix = {
        generate_text(rng, 1): [rng.random() ** 6 for _ in formats] for _ in range(40)
    }

    def generate_phrase():
        prefix = rng.choice(list(weights_by_prefix))
        return f"{prefix} {rng.choices(formats, weights_by_prefix[prefix])[0].format(rng.randrange(90))}"

    texts = [" then ".join(generate_phrase() for _ in range(3)) for _ in range(400)]
    expected = reference_bootstrap_masking(texts, BootstrapSettings())
    assert expected != reference_bootstrap_masking(
        texts, BootstrapSettings(iterations=1)
    )
    assert masked(spark, texts) == expected


def test_uses_known_values_as_seeds(spark):
    texts = [f"patient no. P{n}-0815 was seen" for n in range(12)]
    known_values = spark.createDataFrame(
        [(None,), *((f"p{n}-0815",) for n in range(10))], "value string"
    )
    assert set(masked(spark, texts, known=known_values)) == {
        "patient no. [ID] was seen"
    }


def test_masks_short_identifiers_matching_a_pattern_or_seed(spark):
    # The handles, codes and email addresses are synthetic.
    cases = {
        f"contact {value}": "contact [ID]"
        for value in ("4821", "A-123", "jdoe42", "j@x")
    }
    cases |= {
        "badge B7": "badge [ID]",
        "page 12": "page 12",
        "contact us@": "contact us@",
    }
    texts = [*cases, *(f"contact user{n}@example.org" for n in range(30))]
    known_values = spark.createDataFrame([("b7",)], "value string")
    assert masked(spark, texts, known=known_values)[: len(cases)] == list(
        cases.values()
    )


def test_fully_masks_adjacent_and_overlapping_spans(spark):
    cases = {
        "\ufeff𝒳 é a@b.cc\ufeff!": "\ufeff𝒳 é [EMAIL]\ufeff!",
        "to a@10.0.0.1 now": "to [EMAIL] now",
        f"10.0.0.17 {CARD}": "[IP] [CARD]",
        f"+1 (487) 555-7209 {CARD}": "[PHONE] [CARD]",
        "+1 (487) 555-7209 97.51.17.173": "[PHONE] [IP]",
        "version 2.0, page 1234567": "version 2.0, page 1234567",
    }
    assert masked(spark, list(cases)) == list(cases.values())


def test_report_groups_additional_spans_by_pii_type(spark, tmp_path):
    docs = documents(spark, numbered([f"+49 30 123456, 10.0.0.17 {CARD}"]))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = personal_data_spans(spark, str(tmp_path)).collect()
    assert (row.n_card, row.spans) == (0, "ip:15:24,card:25:41,phone:0:13")


def test_masking_preserves_all_rows_and_columns(any_spark):
    extra_rows = [(None, "a@b.cc"), (1, "a@b.cc"), (1, "a@b.cc"), (1, "clean")]
    docs = documents(any_spark, make_edge_case_rows() + extra_rows)
    actual = mask_pii(docs)
    texts = (
        (n, text and text.replace("a@b.cc", "[EMAIL]"))
        for n, text, *_ in make_edge_case_rows() + extra_rows
    )
    expected = Counter(
        (n, text, None if text is None else len(text)) for n, text in texts
    )
    assert collect_multiset(actual, "doc_id", "text", "n_chars") == expected
    assert_columns_untouched(actual, docs)


def test_sample_report_matches_reference_regexes(spark, sample_folder):
    texts = dict(
        read_documents(spark, sample_folder).select("doc_id", "text").collect()
    )
    rows = personal_data_spans(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_pii_spans(texts[row.doc_id])
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(formatted_spans.encode()).hexdigest()
        assert all(span in row.spans for span in formatted_spans.split(","))
        assert all(
            row[f"n_{kind}"] == formatted_spans.count(kind)
            for kind in REFERENCE_DETECTORS
        )
