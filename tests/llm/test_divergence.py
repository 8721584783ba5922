import random
import re
from collections import Counter, defaultdict

import pytest

from modelmill.llm.divergence import audit_sources
from modelmill.llm.jobs import source_divergence
from modelmill.llm.terms import Lexicon
from modelmill.runtime import create_local_dataframe
from modelmill.statements import collect_sql_statements
from tests.llm.texts import edge_case_rows, random_text
from tests.support import assert_same_rows, final_plan, run_sql

DOCS_SCHEMA = "text string, lang string, source string"


def terms(text):
    return [
        t.encode().lower()
        for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def reference_audit(rows, min_docs=10, top_k=10) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        counts[lang or ""][source or ""].update(terms(text))
        doc_freqs[lang or ""].update(set(terms(text)))

    def compute_smoothed_freqs(term_counts, vocab):
        total = sum(term_counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (term_counts[term] + 2) // total for term in vocab}

    def chi_square_distance(p, q):
        return (p - q) ** 2 // (p + q)

    report = []
    for lang, sources in counts.items():
        vocab = [term for term, n_docs in doc_freqs[lang].items() if n_docs >= min_docs]
        q = compute_smoothed_freqs(sum(sources.values(), Counter()), vocab)
        p = {
            source: compute_smoothed_freqs(term_counts, vocab)
            for source, term_counts in sources.items()
        }
        for source, freqs in p.items():
            pairs = {
                other: sum(chi_square_distance(freqs[t], p[other][t]) for t in vocab)
                for other in p
                if other != source
            }
            overused_terms = (
                term
                for term in vocab
                if sources[source][term] and freqs[term] > q[term]
            )
            term_scores = {
                term.decode(): chi_square_distance(freqs[term], q[term])
                for term in overused_terms
            }
            for section, scores, limit in (
                ("pair", pairs, None),
                ("term", term_scores, top_k),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                report += [
                    (lang, source, section, item, scores[item], rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(report)


def collect_audit_report(docs, **options) -> list[tuple]:
    return sorted(map(tuple, audit_sources(docs, **options).collect()))


def test_job_matches_reference_sql(spark, tiny):
    expected = run_sql(collect_sql_statements(["llm"])["source_divergence"], tiny)
    assert_same_rows(source_divergence(spark, tiny).toArrow(), expected)


def test_result_is_exact_with_hash_collisions_tiling_and_blocking(spark):
    rng = random.Random(1)
    words = [
        *random_text("words", 90).split(),
        "ÉCOLE",
        "École",
        "日本",
        "\U0001f642",
        "\uffee",
    ]
    rows = [
        (" ".join(rng.choices(words, k=12)), rng.choice("ab"), f"s{rng.randrange(7)}")
        for _ in range(150)
    ]
    rows += [("12 34", "a", "no terms"), ("rare", "c", "one"), ("scarce", "c", "two")]
    rows += [(" ".join(words), "ties", "all")] * 3 + [("x y " * 99, "ties", "few")] * 3
    options = {"digest_bits": 6, "sources_per_tile": 3, "terms_per_block": 20}
    report = collect_audit_report(
        create_local_dataframe(spark, rows, DOCS_SCHEMA), min_docs=3, **options
    )
    assert report == reference_audit(rows, min_docs=3)
    assert ("c", "one", "pair", "two", 0, 1) in report


def test_counts_are_shuffled_without_term_strings(spark):
    texts = create_local_dataframe(
        spark, [(0, "Ab ab, c"), (0, "ab " * 1_500_000)], "group long, text string"
    )
    lexicon = Lexicon.of(texts)
    counts = lexicon.count(texts)
    shuffle_plan = final_plan(counts).split("Project")[0]
    assert "Exchange" in shuffle_plan and not re.search(r"\bterm#", shuffle_plan)
    term_counts = lexicon.spell(counts).select("term", "n", "n_docs").collect()
    assert sorted(term_counts) == [("ab", 1_500_002, 2), ("c", 1, 1)]


def test_handles_edge_case_input_and_rejects_invalid_digest_bits(odd_docs, no_docs):
    assert collect_audit_report(odd_docs, min_docs=2) == reference_audit(
        [row[1:4] for row in edge_case_rows()], 2
    )
    assert collect_audit_report(no_docs) == []
    with pytest.raises(ValueError, match="digest"):
        audit_sources(odd_docs, digest_bits=64)
