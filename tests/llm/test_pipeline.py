"""All stages of the corpus pipeline on made-up rows: nulls, repeats, ties and columns with clashing names."""

import corpus_pipeline
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ["_score", "_position", "position", "_first", "_rows", "component_id", "_number", "_key"]


def _docs(spark):
    topics = ["tea leaves and water", "boats on the river", "an old stone bridge", "seeds for the garden", "a map of the hills"]
    rows = [(i, f"Notes {i} about {topics[i % 5]}. " + " ".join(f"word{i * j % 97} is next to item{j * 7 % (i + 3)}" for j in range(40)), "en", "ab"[i % 2], 9) for i in range(40)]
    rows += [(100, rows[3][1], "en", "a", 9), (101, None, None, None, None), (102, "", "en", "c", 0), (103, "You are a stupid worthless idiot. Go away, idiot.", "en", "a", 9)]
    # A made-up address.
    rows += [(104, "Write to ana.made.up@example.org about the boats, please, before the end of the week.", "en", "b", 9), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, DOCS)
    return docs.select("*", *[F.lit("kept").alias(c) for c in CLASHING])


def test_stages(spark, scratch):
    labels = [(i, 1, int(i == 103)) for i in (*range(40), 103)] + [(500 + i, 0, 1) for i in range(9)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs, kept = _docs(spark), {}
    for at, (name, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, scratch).write.parquet(f"{scratch}/out-{at}")
        docs = spark.read.parquet(f"{scratch}/out-{at}")
        kept[name] = docs.toPandas()
        if at < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns[: len(columns)] == columns and set(kept[name]["_score"]) == {"kept"}, name
    near = sorted(kept["simhash"]["doc_id"])
    assert len(near) == len(set(near)) and {3, 5, 101, 104} <= set(near) and not {100, 102} & set(near)
    assert not kept["personal_data"]["text"].str.contains("ana.made.up").any()
    assert set(kept["mixing"]["doc_id"]) == set(near) and kept["mixing"]["place"].is_unique
    packed = kept["packing"]
    assert set(packed["doc_id"]) == set(near)
    ends = packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert all((g["offset"].to_numpy()[1:] == (g["offset"] + g["length"]).to_numpy()[:-1]).all() for _, g in ends)


def test_stages_on_an_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([], DOCS)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        assert docs.count() == 0
