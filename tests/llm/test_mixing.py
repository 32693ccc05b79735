"""Tests for source mixing against reference implementations of token budget allocation and epoch sampling."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, explode, lit, xxhash64

from latemile.llm import queries
from latemile.llm.documents import word_count
from latemile.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    allocate_leaf_budgets,
    sample_mixture,
)
from latemile.operators.combine import literal_frame
from tests.llm.support import documents, edge_case_documents, stored_rows, uses_python
from tests.support import sorted_rows

LEVELS = (
    MixtureLevel("lang", {"en": 3, "de": 1, "xx": 0}, default=2),
    MixtureLevel("source", {"a": 4, ("de", "a"): 1}),
)


def collect_budgets(spark, supplies, config):
    leaves_df = literal_frame(
        spark, supplies.items(), "path array<string>, supply bigint"
    )
    return {
        tuple(row.path): row.budget
        for row in allocate_leaf_budgets(leaves_df, config).collect()
    }


def reference_budgets(supplies, config):
    """Allocate tokens one at a time, choosing the non-exhausted child with the lowest allocation-to-weight ratio."""
    allocated = Counter()

    def get_weight(path):
        level = config.levels[len(path) - 1]
        return level.weights.get(path, level.weights.get(path[-1], level.default))

    for _ in range(config.tokens):
        eligible = [
            leaf
            for leaf in supplies
            if allocated[leaf] < supplies[leaf] * config.max_epochs
            and get_weight(leaf[:1])
        ]
        for depth in (1, 2) if eligible else ():
            node = min(
                (leaf[:depth] for leaf in eligible),
                key=lambda path: (allocated[path] + 0.5) / get_weight(path),
            )
            allocated[node] += 1
            eligible = [leaf for leaf in eligible if leaf[:depth] == node]
    return {leaf: allocated[leaf] for leaf in supplies if allocated[leaf]}


def test_shortfall_is_redistributed_to_siblings_first(spark):
    supplies = {
        ("en", "a"): 100,
        ("en", "b"): 300,
        ("de", "a"): 5000,
        ("de", "b"): 5000,
    }
    assert list(
        map(
            collect_budgets(spark, supplies, MixtureConfig(LEVELS, tokens=400)).get,
            supplies,
        )
    ) == [100, 200, 50, 50]
    assert list(
        map(
            collect_budgets(spark, supplies, MixtureConfig(LEVELS, tokens=1000)).get,
            supplies,
        )
    ) == [100, 300, 300, 300]


@pytest.mark.parametrize("tokens", [3000, 12_000, 40_000])
def test_budgets_match_reference_for_skewed_supplies(spark, tokens):
    rng = random.Random(tokens)
    supplies = {
        (lang, source): rng.choice([20, 200, 2000])
        for lang in ("en", "de", "xx", None)
        for source in "abc"
    }
    config = MixtureConfig(LEVELS, tokens=tokens, max_epochs=2)
    assert collect_budgets(spark, supplies, config) == pytest.approx(
        reference_budgets(supplies, config), abs=2
    )


def test_each_leaf_is_sampled_in_epoch_order_until_budget_is_met(spark, no_broadcasts):
    rng = random.Random(0)
    languages = ["en", "de", None]
    rows = [
        (
            doc_id,
            "w " * rng.randint(0, 30),
            rng.choice(languages),
            rng.choice("abbbbbb"),
        )
        for doc_id in range(900)
    ]
    df = documents(spark, rows)
    config = MixtureConfig(LEVELS, share=1.4, max_epochs=3, seed=5)
    epochs_df = df.withColumn("epoch", explode(lit([0, 1, 2]).cast("array<long>")))
    rows_by_leaf = defaultdict(list)
    supplies = Counter()
    for row in epochs_df.orderBy(
        "epoch", xxhash64(lit(5), "epoch", "doc_id")
    ).collect():
        rows_by_leaf[row.lang, row.source].append(row)
        supplies[row.lang, row.source] += len(row.text) // 2 * (row.epoch == 0)
    expected = []
    for leaf, budget in collect_budgets(spark, supplies, config).items():
        full_epochs = budget // supplies[leaf]
        sampled_tokens = 0
        for row in rows_by_leaf[leaf]:
            if sampled_tokens < budget or row.epoch < full_epochs:
                expected.append((row.doc_id, row.epoch))
                sampled_tokens += len(row.text) // 2
    mixed_df = sample_mixture(df.repartition(3), config, word_count(col("text")))
    assert sorted(sorted_rows(mixed_df.select("doc_id", "epoch"))) == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}


def test_query_meets_token_budget_and_domain_weights(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    df = queries.source_mixture(spark, data_dir)
    assert not uses_python(df)
    tokens = dict(sorted_rows(df.groupBy("domain").sum("tokens")))
    budget = 1.5 * sum(len(row["text"].split()) for row in stored_rows(data_dir))
    expected_shares = {"web": 0.45, "books": 0.2, "news": 0.15, "science": 0.2}
    assert {
        domain: total / budget for domain, total in tokens.items()
    } == pytest.approx(expected_shares, abs=0.01)


def test_handles_edge_case_rows(spark):
    df = edge_case_documents(spark).withColumn("epoch", lit("stale"))
    token_count = word_count(col("text"))
    mixed_df = sample_mixture(
        df, MixtureConfig(LEVELS[1:], share=5, max_epochs=2), token_count
    )
    assert mixed_df.columns == df.columns
    assert sorted_rows(mixed_df.groupBy("doc_id").count()) == [
        (3, 2),
        (4, 4),
        (6, 2),
        (7, 2),
        (None, 2),
    ]
    assert sample_mixture(df, MixtureConfig(LEVELS, tokens=0), token_count).isEmpty()
    assert sample_mixture(
        documents(spark, []), MixtureConfig(LEVELS), token_count
    ).isEmpty()
