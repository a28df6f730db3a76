"""Test hierarchical token budgets against hand-computed quotas, and sampling against a per-leaf reference sort."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flatstar.llm import queries
from flatstar.llm.mixing import ADDED_COLUMNS, ANY, MixConfig, leaf_quotas, mix_sources
from tests.llm.corpus import table, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string"
SUPPLY = {
    ("web", "en", "a"): 1000,
    ("web", "en", "b"): 10,
    ("web", "fr", "a"): 1000,
    ("books", "en", "c"): 1000,
}


def collect_quotas(spark, config, supply=SUPPLY):
    leaves_df = table(
        spark,
        [(list(path), tokens) for path, tokens in supply.items()],
        "path array<string>, supply long",
    )
    quotas = {
        tuple(row.path): row.leaf_quota
        for row in leaf_quotas(leaves_df, 3, config).collect()
    }
    return [quotas.get(path) for path in supply]


@pytest.mark.parametrize(
    ("recipe", "expected"),
    [
        pytest.param(
            MixConfig(tokens=400),
            [90, 10, 100, 200],
            id="a sibling makes up the shortage",
        ),
        pytest.param(
            MixConfig({("web",): 4, (ANY, "en"): 9}, 2000),
            [1000, 10, 590, 400],
            id="then an uncle",
        ),
        pytest.param(
            MixConfig({("web",): 9}, 2500),
            [1000, 10, 1000, 490],
            id="then another domain",
        ),
        pytest.param(
            MixConfig({(ANY, "en"): 3, ("web", "en"): 0}, 400),
            [None, None, 200, 200],
            id="the exact path wins",
        ),
        pytest.param(
            MixConfig(share=9, max_epochs=2.5), [2500, 25, 2500, 2500], id="all run dry"
        ),
    ],
)
def test_allocates_budget_hierarchically(spark, recipe, expected):
    assert collect_quotas(spark, recipe) == expected


@pytest.mark.parametrize(
    ("supply", "expected"),
    [
        pytest.param(
            [300, 300, 200, 400],
            [300, 300, 200, 400],
            id="a balanced corpus stays whole",
        ),
        pytest.param(
            [270, 270, 180, 480], [270, 270, 180, 400], id="only the excess goes"
        ),
        pytest.param(
            [30, 30, 20, 1120],
            [30, 30, 20, 820],
            id="the share is the least that stays",
        ),
    ],
)
def test_keep_balanced_expands_budget_to_cover_tokens_within_targets(
    spark, supply, expected
):
    config = MixConfig({("web",): 2, (ANY, "en"): 3}, share=0.75, keep_balanced=True)
    assert collect_quotas(spark, config, dict(zip(SUPPLY, supply))) == expected


def expected_samples(rows, quota, seed):
    """Yield a leaf's (doc_id, epoch) pairs in seeded hash order until its token quota is reached."""
    for epoch in range(10):
        for doc_id, num_tokens in sorted(
            rows,
            key=lambda row: hashlib.md5(f"{seed}:{epoch}:{row[0]}".encode()).digest(),
        ):
            if quota <= 0:
                return
            quota -= num_tokens
            yield doc_id, epoch


@pytest.mark.parametrize("lookups", ["broadcast", "salted"])
def test_samples_each_leaf_in_seeded_order_until_quota(spark, request, lookups):
    if lookups == "salted":
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            "a " * rng.randint(1, 30),
            rng.choice(["en", "en", None]),
            rng.choice(["hot"] * 6 + ["b", None]),
        )
        for doc_id in range(-50, 900)
    ]
    config = MixConfig({(None,): 2}, share=0.9, max_epochs=3, seed=5)
    mixed_rows = mix_sources(
        table(spark, rows, SCHEMA), ["lang", "source"], config
    ).collect()
    docs_by_leaf = defaultdict(list)
    for doc_id, text, *path in rows:
        docs_by_leaf[tuple(path)].append((doc_id, len(text.split())))
    quotas = {(row.lang, row.source): row.leaf_quota for row in mixed_rows}
    expected = [
        sample
        for path, docs in docs_by_leaf.items()
        for sample in expected_samples(docs, quotas[path], 5)
    ]
    assert sorted((row.doc_id, row.epoch) for row in mixed_rows) == sorted(expected)
    assert sum(quotas.values()) == pytest.approx(
        0.9 * sum(len(row[1].split()) for row in rows), abs=len(docs_by_leaf)
    )
    assert max(row.epoch for row in mixed_rows) == 2


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "c"),
        (4, "w " * 300_000),
    ]
    input_df = with_conflicting_columns(
        table(spark, rows), "path", "document", "EPOCH", "stop"
    )
    mixed_df = mix_sources(input_df, [F.lit(None)], MixConfig())
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "path",
        "document",
        "stop",
        "odd.name",
        *ADDED_COLUMNS,
    ]
    mixed_rows = mixed_df.select("n_tokens", "doc_id", "path", "epoch").collect()
    assert sorted(mixed_rows) == [
        (1, None, "extra", 0),
        (2, 3, "extra", 0),
        (2, 3, "extra", 0),
        (300_000, 4, "extra", 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(
        table(spark, [], SCHEMA), ["source"], MixConfig(tokens=10)
    ).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        MixConfig({("web",): -1})


def test_training_mix_avoids_python_udfs_and_text_shuffle(spark, small_dir, capsys):
    mixed_df = queries.training_mix(spark, small_dir)
    mixed_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange hashpartitioning" not in plan
    by_leaf = mixed_df.toPandas().groupby(["domain", "lang", "source"])
    excess_tokens = by_leaf.n_tokens.sum() - by_leaf.leaf_quota.max()
    assert (excess_tokens >= 0).all() and (excess_tokens < by_leaf.n_tokens.max()).all()
