"""Tests for the abuse grammar and toxicity model training. All insults and threats are synthetic test data."""

import random

import pyarrow as pa
import pytest

from scorebook.llm.abuse_grammar import Arc, Symbol, Transducer
from scorebook.llm.toxicity import (
    ToxicityModel,
    drop_toxic_documents,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import to_multiset, df_from_tuples

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "evidence"),
    [
        ("What an idiot", 1),
        ("You are an IDIOT", 2),
        ("you stupid idiot", 4.25),
        ("you know that film about an idiot", 1),
        ("you are not an idiot", 0),
        ("you aren’t stupid", 0),
        ("you are never not stupid", 2),
        ("you are not tall but stupid", 1),
        ("Not today. You idiot", 2),
        ("she said you are an idiot", 0.25),
        ("the sign read “you idiot” and was taken down", 0.25),
        ('"nice hat" you idiot', 2),
        ("I will hurt you", 2),
        ("I'll kill you", 2),
        ("I will never hurt you", 0),
        ("he shouted I will kill you", 0.25),
        ("the frost will hurt the crop", 0),
        ("You moron! What a loser.", 3),
    ],
)
def test_clause_weights(text, evidence):
    assert ToxicityModel().match(
        pa.array(["you are not", text, "idiot"])
    ).evidence.tolist() == [0, evidence, 1]


def test_composition_matches_running_transducers_sequentially():
    rng = random.Random(1)

    def make_random_transducer():
        return Transducer(
            0,
            lambda *_: Arc(
                rng.randrange(4), rng.choice(list(Symbol)), rng.randrange(5)
            ),
        )

    def run(transducer, symbols):
        state, output, weight = 0, [], 0
        for symbol in symbols:
            state, output_symbol, arc_weight = transducer.arcs[state][symbol]
            output = [*output, output_symbol]
            weight = weight + arc_weight
        return output, weight

    first = make_random_transducer()
    second = make_random_transducer()
    symbols = rng.choices(list(Symbol), k=200)
    intermediate, first_weight = run(first, symbols)
    output, second_weight = run(second, intermediate)
    assert run(first.compose(second), symbols) == (output, first_weight + second_weight)


def test_learns_new_insults_without_overfitting_to_near_duplicates(spark):
    insults = ["grobnik", "snarvel", "plütz"]
    rows = [
        (
            n,
            generate_text(n, 80, 2000)
            + f" {insults[n % 3]} {generate_text(-n, 9, 2000)}" * (n % 7 == 0),
        )
        for n in range(700)
    ]
    template = " ".join(f"rare{i}" for i in range(80))
    near_duplicates = [
        (1001 + 7 * i, f"{mutate_text(template, i, 1)} grobnik") for i in range(12)
    ]
    docs_df = documents(spark, rows + near_duplicates)
    labels = [
        (doc_id, int(doc_id % 7 == 0)) for doc_id, _ in rows[:500] + near_duplicates
    ]
    model = fit_toxicity(
        docs_df,
        df_from_tuples(
            spark,
            LABEL_SCHEMA,
            [*labels, labels[0], (600, None), (None, 1), (99_999, 1)],
        ),
    )
    assert set(model.insults) == set(insults)
    held_out_scores = score_toxicity(
        docs_df.filter("doc_id BETWEEN 500 AND 699"), model
    ).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 7 == 0) for row in held_out_scores)


@pytest.mark.parametrize(
    ("length", "changes"), [(300, 1), (80, 2)], ids=["close", "loose"]
)
def test_toxic_near_duplicates_with_common_words_count_as_one_example(
    spark, length, changes
):
    # The insults are made up. The near-duplicates contain one of them and form a third of the labelled rows.
    insults = ["grobnik", "snarvel", "plütz"]
    rows = [
        (n, generate_text(n, 80, 2000) + f" {insults[n % 3]}" * (n % 7 == 0))
        for n in range(700)
    ]
    template = generate_text("family", length, 2000)
    near_duplicates = [
        (1001 + 7 * i, f"{mutate_text(template, i, changes)} grobnik")
        for i in range(250)
    ]
    docs_df = documents(spark, rows + near_duplicates)
    labels = [
        (doc_id, int(doc_id % 7 == 0)) for doc_id, _ in rows[:500] + near_duplicates
    ]
    model, single_copy_model = (
        fit_toxicity(docs_df, df_from_tuples(spark, LABEL_SCHEMA, train_labels))
        for train_labels in (labels, labels[:501])
    )
    assert set(model.insults) == set(insults)
    assert model.insults == pytest.approx(single_copy_model.insults)
    assert model.calibration.coefficients == pytest.approx(
        single_copy_model.calibration.coefficients, abs=1e-3
    )
    held_out_scores = score_toxicity(
        docs_df.filter("doc_id BETWEEN 500 AND 699"), model
    ).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 7 == 0) for row in held_out_scores)


def test_scores_edge_case_rows_without_truncation_and_preserves_columns(spark):
    non_toxic_rows = make_edge_case_rows(10)
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*non_toxic_rows, (1, generate_text(1, 30_000) + ". You stupid idiot" * 3)],
        )
    )
    model = fit_toxicity(docs_df, df_from_tuples(spark, LABEL_SCHEMA, []))
    assert model == ToxicityModel()
    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == len(non_toxic_rows) + 1 and all(
        0 < row.score < 1 for row in scores
    )
    assert to_multiset(drop_toxic_documents(docs_df, model)) == to_multiset(
        (*row, *["kept"] * len(CONFLICTING_COLUMNS)) for row in non_toxic_rows
    )


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        score_toxicity(
            empty_df,
            fit_toxicity(empty_df, df_from_tuples(spark, LABEL_SCHEMA, [(1, 1)])),
        ).collect()
        == []
    )
