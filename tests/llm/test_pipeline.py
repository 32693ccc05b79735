"""Tests for each stage of the corpus pipeline."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from latemile.llm import queries
from latemile.sources.scratch import materialize
from tests.llm.support import documents, edge_case_documents, stored_rows
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.support import rows_by_key, sorted_rows


def test_each_stage_processes_previous_stage_output(spark, sample_data):
    dfs = [queries.read_table(spark, sample_data, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], sample_data)))
    packed_df = dfs.pop()
    raw, filtered, exact_deduped, fuzzy_deduped, mixed = tables = [
        rows_by_key(df, "doc_id") for df in dfs
    ]
    for before, after in zip(tables, tables[1:]):
        assert 0 < len(after) < len(before) and all(
            before[doc_id] == row for doc_id, row in after.items()
        )

    labels = stored_rows(sample_data, "labels")
    assert sum(
        (label["doc_id"] in filtered) == label["quality"] for label in labels
    ) > 0.98 * len(labels)
    min_id_by_text = {
        " ".join(f"<{raw[doc_id]['text']}>".split()): doc_id
        for doc_id in sorted(filtered, reverse=True)
    }
    assert exact_deduped.keys() == set(min_id_by_text.values())
    clusters = brute_force_clusters(
        {doc_id: row["text"] for doc_id, row in exact_deduped.items()}
    )
    assert fuzzy_deduped.keys() == {
        doc_id for doc_id, _, _, is_kept in clusters if is_kept
    }
    input_tokens, sampled_tokens = (
        sum(len(row["text"].split()) for row in table.values())
        for table in (fuzzy_deduped, mixed)
    )
    assert 0.8 <= sampled_tokens / input_tokens < 0.9
    assert {row.doc_id for row in packed_df.collect()} == mixed.keys()
    assert sorted_rows(corpus_pipeline.run(spark, sample_data)) == sorted_rows(
        packed_df
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_handles_edge_case_rows(spark, tiny_data, name, stage):
    df = edge_case_documents(spark).withColumns(
        {"domain": lit(1), "epoch": lit("extra")}
    )
    result_df = materialize(stage(spark, df, tiny_data))
    ids = [doc_id for (doc_id,) in sorted_rows(result_df.select("doc_id"))]
    if name == "packing":
        assert set(ids) == {1, 2, 3, 4, 6, 7, None}
    else:
        assert (
            result_df.dtypes == df.dtypes
            and result_df.exceptAll(df).isEmpty()
            and 6 in ids
        )
        assert ids == {
            "exact_dedup": [1, 3, 4, 6, 7],
            "jaccard_join": [1, 4, 6, 7],
        }.get(name, ids)
    assert stage(spark, documents(spark, []), tiny_data).isEmpty()
