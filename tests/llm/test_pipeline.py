import random

from pyspark.sql import functions as F

from boxoffice.llm.mixing import mix_sources
from corpus_pipeline import STAGES, encode, mix_to_weights, run


def test_position_gives_the_order_of_the_mixture_over_several_files(spark, tmp_path):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"),
                                    F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mix_to_weights(spark, docs, "").write.option("maxRecordsPerFile", 400).parquet(f"{tmp_path}/mixed")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "mixed").glob("*.parquet"))) > 4
    encode(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").write.parquet(f"{tmp_path}/encoded")
    found = [r["doc_id"] for r in spark.read.parquet(f"{tmp_path}/encoded").orderBy("position").collect()]
    assert found == [r["doc_id"] for r in mix_sources(docs).orderBy("position").select("doc.doc_id").collect()]


def test_each_stage_decides_and_own_columns_survive(spark, tmp_path):
    # Made-up texts in two made-up languages.
    stock = {lang: ["".join(random.Random(f"{lang}{n}").choices(letters, k=5)) for n in range(300)]
             for lang, letters in (("xx", "abcdefg"), ("yy", "nopqrst"))}
    texts = {n: " ".join(random.Random(n).choices(stock["xx" if n % 2 else "yy"], k=80)) for n in range(40)}
    line = "one line of text that two documents hold"
    texts |= {40: "12 34", 41: None, 42: f"{texts[1]}", 43: f"start {texts[3]}", 44: f"{line}\n{texts[0]} a", 45: f"{' '.join(stock['xx'][:90])}\n{line}"}
    rows = [(n, t, None if n == 5 else "xx" if n % 2 else "yy", f"s{n % 3}", len(t or ""), n, n + 1, n + 2) for n, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, position long, score long, cut_lines long"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in STAGES[:4]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    assert set(texts) - set(kept["language"]) == {40, 41} and kept["language"][5]["lang"] == "xx"
    assert kept["lines"][45]["text"] == " ".join(stock["xx"][:90]) and 42 not in kept["lines"] and kept["lines"][45]["cut_lines"] == 47
    assert set(kept["lines"]) - set(kept["near duplicates"]) == {43}
    assert kept["mixing"] == kept["near duplicates"]
    final = run(spark, str(tmp_path))
    assert {r["doc_id"]: (r["document_position"], r["score"], r["cut_lines"]) for r in final.collect()} == {n: (n, n + 1, n + 2) for n in kept["mixing"]}
    assert final.select("position").distinct().count() == len(kept["mixing"])
