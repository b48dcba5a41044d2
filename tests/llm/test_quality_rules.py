import re
from collections import Counter

from airledger.llm.quality_rules import Rule, apply_rules
from airledger.llm.queries import quality_rule_verdicts
from tests.llm.support import make_edge_case_rows, generate_text, read_sample_rows
from tests.support import sort_nulls_first, to_sorted_tuples

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_expected_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(corpus):
    texts = [
        "a a a",
        "a a a a",
        "a b c A b c",
        "x\nx\r\nx\n \n \n",
        "<#>*|",
        generate_text(1, 500, 6),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = sort_nulls_first(
        (doc_id, *compute_expected_counts(text or "")) for doc_id, text in rows
    )
    assert (
        to_sorted_tuples(apply_rules(corpus(rows)), "doc_id", *COUNT_COLUMNS)
        == expected
    )


def test_failed_rules_are_reported_by_name(corpus):
    lines = [f"The {generate_text(seed, 9)}" for seed in range(10)]
    texts_by_rule = {
        None: "\n".join(lines),
        "too_short": lines[0],
        "repeated_phrases": " ".join(lines[:4] * 2),
        "word_length": " ".join(lines) + " " + "z" * 900,
        "symbols": " ".join(lines) + "#" * 11,
        "few_stop_words": generate_text(1, 100, 900)
        .replace("de", "da")
        .replace("le", "lu"),
        "repeated_lines": "\n".join([*lines[:6], *lines[6:7] * 5]),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    results = to_sorted_tuples(
        apply_rules(corpus(enumerate(texts_by_rule.values()))),
        "doc_id",
        "failed_rules",
        "kept",
    )
    assert [row[1:] for row in results] == [
        ([name] if name else [], not name) for name in texts_by_rule
    ]


def test_bounds_are_inclusive_and_zero_denominator_passes(corpus):
    rules = [Rule("symbols", "n_symbols", "n_words", at_most=0.5)]
    docs_df = corpus([(1, "a #"), (2, "# #"), (3, None)])
    assert to_sorted_tuples(apply_rules(docs_df, rules), "doc_id", "kept") == [
        (1, True),
        (2, False),
        (3, True),
    ]
    assert apply_rules(docs_df, rules=[]).filter("kept").count() == 3
    assert apply_rules(corpus([])).count() == 0


def test_query_matches_quality_labels_without_python_udfs_or_shuffle(spark, sample):
    result_df = quality_rule_verdicts(spark, sample)
    assert not re.search(
        "Python|Arrow|Exchange", result_df._jdf.queryExecution().simpleString()
    )
    labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    rows = result_df.collect()
    assert all(
        r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        for r in rows
    )
    label_matches = [
        r.kept == labels[r.doc_id]
        for r in rows
        if r.doc_id in labels and not r.base_failed
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
