import corpus_pipeline
from tests.llm.support import apply_random_edits, generate_text, write_corpus


def test_each_stage_consumes_previous_stage_output(spark, rng, tmp_path):
    item = generate_text(rng, 30)
    exact_dup = generate_text(rng, 80)
    near_dup = generate_text(rng, 200)
    texts = [
        None,
        "1234",
        exact_dup,
        exact_dup,
        near_dup,
        apply_random_edits(rng, near_dup, 1),
        f"{generate_text(rng, 50)} {item}",
    ]
    rows = [(doc_id, text, "aa", "web", None) for doc_id, text in enumerate(texts)]
    clean_rows = [
        (doc_id, generate_text(rng, 40, "bb"), "bb", (None, "books")[doc_id % 2], 1)
        for doc_id in range(10, 70)
    ]
    data_dir = write_corpus(
        tmp_path, documents=[*rows, *clean_rows, clean_rows[0]], benchmark=[(1, item)]
    )
    mix_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages"))

    def read_doc_ids(stage: str) -> list[int]:
        stage_df = spark.read.parquet(str(tmp_path / "stages" / stage))
        assert stage_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        return sorted(row.doc_id for row in stage_df.collect())

    assert read_doc_ids("language_id") == [2, 3, 4, 5, 6, 10, *range(10, 70)]
    assert read_doc_ids("exact_dedup") == [3, 4, 5, 6, *range(10, 70)]
    assert read_doc_ids("near_dedup") == [3, 4, 6, *range(10, 70)]
    assert read_doc_ids("decontamination") == [3, 4, *range(10, 70)]
    # Of the 2,680-word budget, web is capped at 3x its 280 words; books and the null source split the rest 1:3.
    assert dict(mix_df.groupBy("source").count().collect()) in [
        {"web": 6, "books": books_count, None: null_count}
        for books_count in (11, 12)
        for null_count in (34, 35)
    ]


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
