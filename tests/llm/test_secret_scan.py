import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.queries import secret_findings
from tallyhouse.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    find_secrets,
    mask_secrets,
)
from tallyhouse.llm.trigram_index import (
    MATCH_ALL,
    matching_keys,
    trigram_postings,
    trigram_query,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    document,
    prose,
    read_documents,
    has_python_udf,
    write_tables,
)
from tests.support import collect_sorted_rows

# All credentials in this file are fake test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP" * 2
TEXTS = [
    *EDGE_CASE_TEXTS,
    f'😀é PassWord\' =  "made/up+1" and {ACCESS}, not {ACCESS[:-1]} or {HEX[1:]}',
    f"token={HEX}\n{HEX.upper()} {HEX}{ACCESS}",
    "secret: token: madeupvalue, apikey=short, API_KEY:madeup12",
    "to\u212aen=madeupvalue İpasswd=madeupvalue",
    f"é {HEX}" * 30_000,
    prose(4, 50_000) + " passwd=madeupvalue",
]
ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 8),
    ("access", "(AKIA[A-Z0-9]+)", 16),
    ("hex", "([0-9a-f]+)", 32),
]
PATTERNS = [
    *(
        rule.pattern
        for rule in DEFAULT_RULES
        if rule.kind in ("assign", "access", "slack_token")
    ),
    "ab(cd|e)?fg+h{2,}ijk",
    "(abc|x)def|[gG]h[i-k]{2}",
    "(?:key){2,5}.*[^a]end",
    "x(abc)*yzz(ü|uvw)",
]


def reference_scan(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    serialized_spans = ",".join(span for _, _, span in spans)
    counts = [sum(rule_index == i for _, rule_index, _ in spans) for i in range(3)]
    return (
        doc_id,
        *counts,
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(max_examples=40, deadline=None)
@given(st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, alphabet=st.characters(max_codepoint=255)))
    query = trigram_query(pattern)
    assert query.holds(lambda trigram: trigram in text.lower())
    assert not query.holds(lambda trigram: False)


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{32,}", "abc|x", "(abc)?", r"\p{L}abc", "[a[b]cde]", r"ab\vc", "a.c"],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


def test_findings_match_full_scan(spark, tmp_path):
    rows = [*enumerate(TEXTS), (7, TEXTS[7]), (7, "clean"), (None, TEXTS[8])]
    findings = secret_findings(
        spark, write_tables(tmp_path, documents=[document(*r) for r in rows])
    )
    assert not has_python_udf(findings)
    assert collect_sorted_rows(findings) == collect_sorted_rows(
        [reference_scan(*row) for row in rows]
    )


def test_stored_index_prunes_candidates_for_new_rule(spark, tmp_path):
    texts = ["pin-1234", "a PIN- without digits", "nothing"]
    docs = read_documents(spark, tmp_path, [document(*row) for row in enumerate(texts)])
    trigram_postings(docs).write.parquet(str(tmp_path / "index"))
    postings = spark.read.parquet(str(tmp_path / "index"))
    rule = SecretRule("pin", r"pin-\d+")
    candidates = matching_keys(postings, [trigram_query(rule.pattern)]).collect()
    assert sorted(row.key.value for row in candidates) == [0, 1]
    findings = find_secrets(docs, [rule], postings)
    assert collect_sorted_rows(findings) == [(0, ((0, 0, 8, "pin"),)), (1, ()), (2, ())]


def test_masking_replaces_each_span_once_and_preserves_other_text(spark, tmp_path):
    private_key = (
        "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----"
    )
    expected = {
        **{text: text for text in EDGE_CASE_TEXTS},
        f"\ufeff😀 token={HEX}-tail\ufeffé {ACCESS}": "\ufeff😀 #\ufeffé #",
        f"{private_key} ghp_{'X' * 36} xoxb-made-up-token eyJmadeup00.eyJmadeup00.madeup00": "# # # #",
        f"é {HEX}" * 30_000: "é #" * 30_000,
    }
    docs = read_documents(
        spark, tmp_path, [document(*row) for row in enumerate(expected)]
    )
    masked = mask_secrets(docs, mask="#")
    assert masked.dtypes == docs.dtypes and not has_python_udf(masked)
    assert [row.text for row in sorted(masked.collect())] == list(expected.values())


def test_private_keys_are_fully_masked_across_formats(spark, tmp_path):
    begin, end = (f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END"))
    body = ["MadeUp/+" * 8, "NotAKey0" * 8, "bm8="]
    headers = ["Proc-Type: 4,ENCRYPTED"]
    headers += ["DEK-Info: AES-128-CBC,00FF", ""]
    keys = [
        "\n".join([begin, *body, end]),
        "\\n".join([begin, *body, end]),
        "\r\n".join([begin, *headers, *body, end]),
        '\\n" +\n  "'.join([begin, *body, end]),
        "\n# ".join([begin, *body, end]),
        "\n".join([begin, *body]),
        "\\r\\n".join([begin, *headers, *body]).replace("/", "\\/"),
        " ".join([begin, *body]),
        "\n".join([begin, *body * 20_000]),
        begin,
    ]
    docs = [
        document(i, f"Before:\n{key}\nAnd so on, after it.")
        for i, key in enumerate(keys)
    ]
    masked = mask_secrets(read_documents(spark, tmp_path, docs)).select(
        "doc_id", "text"
    )
    assert collect_sorted_rows(masked) == [
        (i, "Before:\n[SECRET]\nAnd so on, after it.") for i in range(10)
    ]
