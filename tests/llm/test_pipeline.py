import os

import pytest

import corpus_pipeline as pipeline
from vitrine.llm.decontamination import contaminated
from vitrine.llm.exact import ascii_lower


@pytest.fixture(scope="module")
def stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [docs]
    for _, stage in pipeline.STAGES:
        kept.append(stage(spark, kept[-1], folder).cache())
        kept[-1].count()
    return folder, kept


def test_each_stage_keeps_columns_and_drops_some_rows(stages):
    _, kept = stages
    assert all(k.columns == kept[0].columns for k in kept[:-1])
    counts = [k.count() for k in kept[:-1]]
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[1] > counts[2] > counts[4] > counts[0] / 2


def test_nothing_unwanted_reaches_the_last_stage(spark, stages):
    folder, kept = stages
    clean = kept[-2]
    assert clean.select(ascii_lower("text")).distinct().count() == clean.count()
    assert contaminated(clean, spark.read.parquet(f"{folder}/benchmark.parquet")).count() == 0
    packed = kept[-1]
    assert packed.select("doc_id").distinct().count() == clean.count()
    assert packed.groupBy("doc_id").sum("length").count() == clean.count()


def test_run_returns_the_packed_documents(spark, stages):
    folder, kept = stages
    assert pipeline.run(spark, folder).count() == kept[-1].count()


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert pipeline.run(spark, str(tmp_path)).count() == 0
