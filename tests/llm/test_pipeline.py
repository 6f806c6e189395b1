"""Test the pipeline end to end on the sample corpus with injected synthetic documents."""

from __future__ import annotations

import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from holdfast.llm import bpe
from tests.llm.corpus import read_table_rows


def test_pipeline_removes_injected_defects_and_preserves_clean_text(
    spark, medium_dir, tmp_path, monkeypatch
):
    sample = pq.read_table(f"{medium_dir}/documents.parquet")
    high_quality_ids = {
        i
        for i, quality in read_table_rows(medium_dir, "labels", "doc_id", "quality")
        if quality
    }
    words = " ".join(
        d["text"] for d in sample.to_pylist() if d["doc_id"] in high_quality_ids
    ).split()
    rng = random.Random(1)
    original, banner, contaminated_prefix, *clean_texts = (
        " ".join(rng.choices(words, k=200)) for _ in range(9)
    )
    injected_texts = {
        -1: " ".join(f"{word}$$$" for word in clean_texts[5].split()),
        -2: None,
        -3: original,
        -4: f"{original} and more",
        -5: original,
        -6: f"{contaminated_prefix} {read_table_rows(medium_dir, 'benchmark', 'text')[0][0]}",
        **{-10 - n: f"{clean_texts[n]}\n{banner}" for n in range(5)},
    }
    records = [{"doc_id": i, "text": text} for i, text in injected_texts.items()]
    injected_table = pa.Table.from_pylist(records, sample.schema)
    pq.write_table(
        pa.concat_tables([sample, injected_table]), tmp_path / "documents.parquet"
    )
    for table in ("labels", "benchmark"):
        shutil.copy(f"{medium_dir}/{table}.parquet", tmp_path)
    output_dir = str(tmp_path / "stages")

    encoded_df = corpus_pipeline.run(spark, str(tmp_path), output_dir)

    texts = dict(bpe.decode(encoded_df, bpe.Tokenizer.load()).collect())
    assert {i: text.decode() for i, text in texts.items() if i < 0} == {
        -5: original,
        -10: injected_texts[-10],
        **{-10 - n: clean_texts[n] for n in range(1, 5)},
    }
    assert len(texts) > 0.6 * len(sample)
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert spark.read.parquet(f"{output_dir}/{name}").columns == sample.column_names

    # A rerun must skip every stage because all of them have already completed.
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, str(tmp_path), output_dir).count() == len(texts)
