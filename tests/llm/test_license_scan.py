import pytest
from pyspark.sql.functions import col, xxhash64

from legwork.llm.frames import literal_lookup
from legwork.llm.license_notices import generate_training_paragraphs, notice_templates
from legwork.llm.license_scan import (
    licenses_by_document,
    scan_licenses,
    train_license_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    get_physical_plan,
    uses_python_worker,
)

UNSEEN_NOTICES = [
    (
        "MIT",
        "Our code is provided under the terms of the MIT licence; see the file COPYING.",
    ),
    ("Apache", "// Licensed under the Apache License,\n// Version 2.0 (the License)."),
    ("GPL", "THIS GAME IS RELEASED UNDER THE GNU GENERAL PUBLIC LICENSE."),
    ("LGPL", "The bindings are available under the GNU Lesser General Public License."),
    ("AGPL", "# SPDX-License-Identifier: AGPL-3.0-or-later"),
    ("BSD", "Everything here is distributed under the terms of a BSD-style license."),
    ("CC-BY", "Photos are licensed under CC BY 4.0 unless noted."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA", "Articles are available under CC BY-SA 4.0; more terms may apply."),
    ("CC-BY-ND", "These slides are licensed under CC BY-ND 4.0."),
    ("Boost", "// Distributed under the Boost Software License, Version 1.0."),
    (
        "EPL",
        "This program is made available under the terms of the Eclipse Public License 2.0.",
    ),
    (
        "GFDL",
        "The manual is distributed under the terms of the GNU Free Documentation License.",
    ),
    ("GPL", "/* SPDX-License-Identifier: GPL-3.0-only */"),
    ("ISC", "The parser is released under the ISC licence."),
    ("proprietary", "(c) 2031 Example Ltd. All Rights Reserved."),
]
NON_LICENSE_TEXTS = [
    "Er kommt mit dem Zug.",
    "MIT released a study on public transport.",
    "Her license to practise was reserved for review.",
    "We moved the site from Apache to another server in version 3.",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        generate_training_paragraphs(spark), notice_templates(spark)
    )


def test_classifies_unseen_notices_and_ignores_non_license_text(spark, model):
    negative_texts = NON_LICENSE_TEXTS + EDGE_CASE_TEXTS
    docs = make_documents_df(
        spark, [text for _, text in UNSEEN_NOTICES] + negative_texts
    )
    report = licenses_by_document(
        docs.selectExpr("*", "1 AS family", "2 AS grams"), model
    )
    assert not uses_python_worker(report)
    expected = [[family] for family, _ in UNSEEN_NOTICES] + [[]] * len(negative_texts)
    assert [row.families for row in collect_sorted_by_id(report)] == expected


def test_classifies_each_paragraph_once_in_long_duplicated_document(spark, model):
    text = (
        "All rights reserved.\n"
        + "Nothing to see.\n" * 5000
        + "Title\n\nLicensed under MIT."
    )
    docs = make_documents_df(spark, [text])
    rows = scan_licenses(docs.union(docs), model).orderBy("paragraph").collect()
    assert [(row.paragraph, row.family) for row in rows] == [
        (0, "proprietary"),
        (5002, "MIT"),
    ]
    assert all(
        row.confirmed and row.probability > 0.5 > row.unknown_probability
        for row in rows
    )


def test_rights_reserved_directly_before_license_grant_is_not_proprietary(spark, model):
    reserved = "Copyright 2031 Example Ltd. All rights reserved."
    grant = "This project is released under the BSD License."
    texts = [f"{reserved}\n\n{grant}", f"{reserved}\n\nOther parts:\n\n{grant}"]
    texts += [f"{grant}\n\n{reserved}", f"{reserved}\n\n{reserved}"]
    report = collect_sorted_by_id(
        licenses_by_document(make_documents_df(spark, texts), model)
    )
    both_families = ["BSD", "proprietary"]
    assert [row.families for row in report] == [
        ["BSD"],
        both_families,
        both_families,
        ["proprietary"],
    ]


def test_prediction_without_matching_template_is_unconfirmed(spark, model):
    docs = make_documents_df(
        spark, ["licensed, SPDX identifier, released: GNU Affero General, AGPL"]
    )
    row = scan_licenses(docs, model).first()
    assert (row.family, row.confirmed) == ("AGPL", False)


def test_shared_boilerplate_does_not_confirm_any_family(spark, model):
    texts = [
        "This project is distributed under the terms of the Frobnitz Public License.",
        "The MIT logo is distributed under the terms of a separate license.",
        "This work is distributed under the terms of the Artistic License 2.0.",
    ]
    report = collect_sorted_by_id(
        licenses_by_document(make_documents_df(spark, texts), model)
    )
    assert [row.families for row in report] == [[]] * len(texts)
    assert any(row.unconfirmed for row in report)


def test_probabilities_are_calibrated_on_holdout_set(spark, model):
    holdout_df = generate_training_paragraphs(spark, seed=1).subtract(
        generate_training_paragraphs(spark)
    )
    holdout_df = holdout_df.select(
        xxhash64("text").alias("doc_id"), "text", col("family").alias("truth")
    )
    predictions_df = scan_licenses(holdout_df, model).join(holdout_df, "doc_id")
    accuracy, mean_probability = predictions_df.selectExpr(
        "avg(int(family = truth))", "avg(probability)"
    ).first()
    assert accuracy >= 0.93 and abs(accuracy - mean_probability) <= 0.05


def test_paragraphs_are_scored_once_and_before_any_shuffle(spark, model):
    findings = scan_licenses(make_documents_df(spark, NON_LICENSE_TEXTS), model)
    plan = get_physical_plan(findings)
    assert plan.count("hashpartitioning") == 1 and "collect_set" not in plan
    assert plan.count("explode(array(aggregate(") == 1 and "from_json" not in plan


def test_literal_lookup_returns_weights_only_for_matching_ngrams(spark):
    weights = {f"é {n}": [n / 4] for n in range(500)}
    ngrams = [*weights, "é 500", "", None]
    for mapping in (weights, {}):
        lookup = literal_lookup(mapping, "array<double>")
        rows = collect_sorted_by_id(
            make_documents_df(spark, ngrams).withColumn("weights", lookup(col("text")))
        )
        assert [row.weights for row in rows] == [mapping.get(ngram) for ngram in ngrams]


def test_empty_tables(spark, model):
    assert licenses_by_document(make_documents_df(spark, []), model).count() == 0
    with pytest.raises(ValueError, match="Training needs"):
        train_license_model(
            generate_training_paragraphs(spark).limit(0), notice_templates(spark)
        )
