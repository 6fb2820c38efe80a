"""The stages one after the other, on the sample documents and some made up for the test."""

import random

import corpus_pipeline
from tillcast.llm import signature_join

rng = random.Random(12)
WORDS = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(2000)]


def prose(n, words=WORDS):
    return " ".join(rng.choice(words) for _ in range(n))


def test_each_stage_takes_its_own_documents_out(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    # Words of documents marked as clean, so that only what is planted takes a document out.
    clean = spark.read.parquet(f"{source}/documents.parquet").join(spark.read.parquet(f"{source}/labels.parquet").where("toxic = 0 and quality = 1"), "doc_id")
    words = sorted({w for r in clean.where("lang = 'en'").collect() for w in r.text.split() if w.isalpha()})
    item = spark.read.parquet(f"{source}/benchmark.parquet").where("length(text) > 100").first().text
    # The copies have other line breaks, so line dedup leaves them, but they share most runs of words.
    lines = [prose(7, words) for _ in range(60)]
    near = [*lines[:30], prose(7, words), *lines[31:]]
    repeated = prose(20, words)
    rows = {10**6: "\n".join(lines), 10**6 + 1: " ".join(near), 10**6 + 2: " ".join(lines), 10**6 + 3: f"{prose(60, words)} {item} {prose(60, words)}",
            10**6 + 4: f"{prose(40, words)}\n{repeated}", 10**6 + 5: f"{prose(40, words)}\n{repeated}", 10**6 + 6: prose(80, words)}
    docs = spark.read.parquet(f"{source}/documents.parquet")
    planted = spark.createDataFrame([(k, v, "en", "test", len(v)) for k, v in rows.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.unionByName(planted.select(*[planted[c].cast(t) for c, t in docs.dtypes])).write.parquet(f"{tmp_path}/documents.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {k for k in found if k >= 10**6} == {10**6, 10**6 + 4, 10**6 + 5, 10**6 + 6}
    assert 0.5 * docs.count() < len(found) < docs.count() + len(rows)


def test_stages_keep_columns_with_odd_names(spark):
    text = prose(50)
    docs = spark.createDataFrame([(1, text, "a"), (2, text, "b"), (3, prose(50), "c"), (None, text, "d")], "doc_id long, text string, _copy string")
    kept = signature_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r._copy for r in kept.collect()) == ["a", "c", "d"]
    assert corpus_pipeline.drop_repeated_lines(spark, docs.where("doc_id is not null"), "").count() == 2
