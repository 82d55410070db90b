"""All credentials in these tests are fake."""

from itertools import product

import pytest
from pyspark.sql.functions import concat, monotonically_increasing_id

from legwork.llm.secret_examples import generate_training_findings
from legwork.llm.secret_scan import redact_secrets, scan_secrets, train_secret_model
from legwork.sources.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    get_physical_plan,
    uses_python_worker,
)

HEX = "9f1c2ab47d30e85c6b1f4a9d02c7e3581b6d4f0a"
KEY = "Zq8Lm3Vx7Rt2Kp9Wb4Nc6Yd1Hs5Jf0Ga"
PRIVATE_KEY = f"-----BEGIN RSA PRIVATE KEY-----\n{KEY}\n{KEY[::-1]}\n-----END RSA PRIVATE KEY-----"
SECRETS = [
    ('é token = "{}" ok', HEX),
    ('{{"apiKey": "{}"}}', KEY),
    ("curl -H 'Authorization: Bearer {}'", KEY),
    ("use {} here", f"ghp_{KEY}"),
    ("url=mysql://root:{}@localhost/shop", "x7Gq2Lp9Zt"),
    ("DB_PASSWORD={}\n", "r8#Kd2!vQm"),
    ("key:\n{}\n", PRIVATE_KEY),
    ("key: {}\n", PRIVATE_KEY),
    ('"private_key": "{}"', PRIVATE_KEY.replace("\n", "\\n")),
    (
        "{}\n",
        PRIVATE_KEY.replace(
            "\n", f"\nProc-Type: 4,ENCRYPTED\nDEK-Info: DES,{HEX}\n\n", 1
        ),
    ),
    ("{}\n", PRIVATE_KEY.replace("RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK")),
    ("{}\nthe rest was cut off.", PRIVATE_KEY.rpartition("\n")[0]),
    ("sent {} today", f"eyJ{KEY[:17]}.eyJ{KEY}.{KEY[::-1]}"),
    ("see https://host.invalid/a?access_token={}&b=1", KEY),
]
NON_SECRETS = [
    f"fixed in commit {HEX} yesterday",
    f'checksum = "{HEX}"',
    'api_key = "your_api_key_here"',
    "password: xxxxxxxxxxxx",
    "call createDefaultRequestHandler2 first",
    f'<script integrity="sha384-{KEY}{KEY[::-1]}">',
    f"data:image/png;base64,{KEY * 12}",
    f"https://docs.host.invalid/document/d/{KEY}/edit",
    f"https://www.host.invalid/watch?v={KEY[:11]}",
    "token = self._read_token(stream2)",
    "size = struct.calcsize(fmt64)",
    "return MAX_UINT32_PER_FRAME",
    "stamp = '%04d-%02d-%02dT%02d'",
    "built for manylinux2014_x86_64 only",
    "mac: 00:1A:2B:3C:4D:5E",
    "order 4845168114407329 at https://example.com/docs/index, mail bob.12@mail7.example.com",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(generate_training_findings(spark))


def test_locates_secrets_and_rejects_false_positives(spark, model):
    texts = [template.format(value) for template, value in SECRETS] + NON_SECRETS
    texts.append(" and ".join(texts))
    findings = scan_secrets(make_documents_df(spark, texts), model)
    assert not uses_python_worker(findings)
    rows = findings.orderBy("doc_id", "start").collect()
    assert all(texts[row.doc_id][row.start : row.end] == row.value for row in rows)
    assert [row.value for row in rows if row.is_secret] == [
        value for _, value in SECRETS
    ] * 2
    assert sum(not row.is_secret for row in rows) >= 2 * len(NON_SECRETS)


def test_redaction_changes_secrets_only(spark, model):
    clean_texts = NON_SECRETS + EDGE_CASE_TEXTS
    texts = [template.format(value) for template, value in SECRETS] + [
        f"token={HEX} " * 2000
    ]
    docs = make_documents_df(spark, texts + clean_texts).selectExpr(
        "*", "1 AS row", "2 AS features"
    )
    redacted_df = redact_secrets(docs, model, mask="#")
    assert redacted_df.dtypes == docs.dtypes
    assert not uses_python_worker(redacted_df) and "Exchange" not in get_physical_plan(
        redacted_df
    )
    expected = [template.format("#") for template, _ in SECRETS] + ["token=# " * 2000]
    assert [
        row.text for row in collect_sorted_by_id(redacted_df)
    ] == expected + clean_texts


def test_holdout_accuracy(spark, model):
    holdout_df = generate_training_findings(spark, 600, seed=1).select(
        monotonically_increasing_id().alias("doc_id"),
        concat("before", "value", "after").alias("text"),
        "path",
        "label",
    )
    flagged_ids = {
        row.doc_id
        for row in scan_secrets(holdout_df, model, "path").collect()
        if row.is_secret
    }
    is_correct = [
        (row.doc_id in flagged_ids) == row.label for row in holdout_df.collect()
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_flags_weak_passwords_outside_test_paths_and_api_keys_in_any_path(spark, model):
    texts = ['password = "Winter2031!"', f'api_key = "{KEY}"']
    rows = [
        (doc_id, *case)
        for doc_id, case in enumerate(product(texts, ["deploy/.env", "tests/db.py"]))
    ]
    docs = create_literal_df(spark, rows, "doc_id long, text string, file string")
    findings = collect_sorted_by_id(scan_secrets(docs, model, "file"))
    assert [row.is_secret for row in findings] == [True, False, True, True]


def test_very_long_and_unclosed_key_blocks(spark, model):
    header, _, _, footer = PRIVATE_KEY.splitlines()
    texts = [f"{header}\n" * 20_000, f"{header}\n" + f"{KEY}\n" * 20_000 + footer]
    texts += [header + " a-b" * 100_000, texts[1].removesuffix(f"\n{footer}")]
    findings = collect_sorted_by_id(
        scan_secrets(make_documents_df(spark, texts), model)
    )
    spans = [(row.doc_id, row.start, row.end) for row in findings]
    assert spans == [(doc_id, 0, len(texts[doc_id])) for doc_id in (1, 3)]


def test_learns_path_based_false_positives_from_custom_labels(spark):
    rows = [
        ("token=", HEX, "", "tests/data.py", 0),
        ("token=", HEX, None, "app.py", 1),
    ] * 20
    rows += [(None, None, None, None, 1), ("", HEX, "", "", None)]
    schema = "before string, value string, after string, path string, label int"
    model = train_secret_model(create_literal_df(spark, rows, schema), trees=101)
    docs = [(1, f"token={HEX}", "tests/a.py"), (2, f"token={HEX}", None)]
    docs = create_literal_df(spark, docs, "doc_id long, text string, file string")
    findings = collect_sorted_by_id(scan_secrets(docs.union(docs), model, "file"))
    assert [(row.doc_id, row.start) for row in findings] == [
        (1, 6),
        (1, 6),
        (2, 6),
        (2, 6),
    ]
    assert findings[0].score < findings[2].score


def test_empty_tables(spark, model):
    assert scan_secrets(make_documents_df(spark, []), model).count() == 0
    untrained_model = train_secret_model(generate_training_findings(spark).limit(0))
    assert (
        scan_secrets(make_documents_df(spark, NON_SECRETS[:1]), untrained_model)
        .first()
        .is_secret
    )
