"""The whole pipeline on a made-up folder of tables."""

import random

import corpus_pipeline


def test_every_text_that_should_stay_is_packed(spark, scratch):
    """Invented prose with a copy, a near copy and a repeated passage; "grubhead" marks the toxic texts."""
    rng = random.Random(21)
    vocabulary = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(500)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    texts = {i: prose(60) for i in range(400)}
    toxic = set(range(0, 400, 8))
    for i in toxic:
        texts[i] += " grubhead"
    texts[401] = texts[1]
    texts[402] = texts[2] + " changed"
    texts[403] = prose(40) + " " + texts[3][:200] + " " + prose(40)
    texts |= {404: None, 405: ""}
    spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, `_id` long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in texts], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, scratch).select("doc_id").distinct().collect()}
    assert packed == set(texts) - toxic - {1, 402, 404}
