"""The whole chain from raw documents to shards."""

from collections import Counter

import corpus_pipeline
from tests.conftest import data_dir


def test_pipeline_deals_whole_documents_into_equal_shards(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "shard", "slot"]
    rows = result.collect()
    given = {r.doc_id: r for r in docs.collect()}
    assert rows and all(tuple(r)[:-2] == tuple(given[r.doc_id]) for r in rows)
    assert max(Counter(r.doc_id for r in rows).values()) <= 3
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(shard, slot) for shard, size in sizes.items() for slot in range(size)}
