"""Each pipeline stage on documents, labels and a benchmark made up for the test."""

import random

import corpus_pipeline
from tests.llm.rows import sentence


def test_pipeline(spark, tmp_path):
    rng = random.Random(4)
    plain = [sentence(rng, 80) for _ in range(60)]
    item = " ".join(f"q{rng.randint(0, 10**6)}" for _ in range(30))
    rows = list(enumerate(plain)) + [(100, plain[0].upper().lower()), (101, plain[1] + " x"), (102, plain[2] + " " + item),
                                     (103, sentence(rng, 50).upper()), (104, None), (105, plain[5]), (105, plain[5]), (None, plain[6] + " unseen words")]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = [(i, text, None, "s", None) for i, text in rows]
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 60, 2)] + [(103, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids"]
    kept = sorted((r.doc_id for r in out.collect()), key=str)
    # 0 and 5 have copies with larger ids; 101 is near 1 and the last near 6; 102 leaks; 103 shouts; 104 is empty
    assert kept == sorted([*(i for i in range(60) if i not in (0, 5)), 100, 105], key=str)
