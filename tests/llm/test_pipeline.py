"""Documents that repeat, or share a doc_id, on their way through the stages."""

import random

import corpus_pipeline


def test_decisions_hold_for_one_text_of_a_doc_id(spark, documents, monkeypatch):
    rng = random.Random(4)
    a, b, c, d, e, f, g = (" ".join(f"w{rng.randrange(10_000)}" for _ in range(300)) for _ in range(7))
    near = a + " end"
    leak = g + " " + " ".join(d.split()[40:100])
    benchmark = spark.createDataFrame([(1, " ".join(d.split()[50:90]))], "item_id long, text string")
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: benchmark)
    rows = [(1, a), (1, a), (2, a), (2, b), (3, near), (3, c), (4, d), (4, e), (4, e), (None, b), (None, leak), (None, f), (None, f)]
    docs = documents([t for _, t in rows], ids=[i for i, _ in rows])
    docs = docs.selectExpr("*", "map('k', n_chars) as more", "'mine' as row", "'mine' as document", "'mine' as digest", "'mine' as row_id")

    def left(table):
        assert table.columns == docs.columns
        found = table.collect()
        assert all((r.more, r["row"], r.document, r.digest, r.row_id) == ({"k": r.n_chars}, *["mine"] * 4) for r in found)
        return sorted(((r.doc_id or 0, r.text) for r in found))

    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert left(exact) == sorted([(1, a), (2, b), (3, near), (3, c), (4, d), (4, e), (0, leak), (0, f)])
    distinct = corpus_pipeline.drop_near_copies(spark, exact, "")
    assert left(distinct) == sorted([(1, a), (2, b), (3, c), (4, d), (4, e), (0, leak), (0, f)])
    assert left(corpus_pipeline.drop_benchmark_leaks(spark, distinct, "")) == sorted([(1, a), (2, b), (3, c), (4, e), (0, f)])


def test_all_stages_in_a_row(spark, documents, tmp_path):
    rng = random.Random(7)
    prose = {lang: [" ".join("".join(rng.choices(syllables, k=3)) for _ in range(60)) for _ in range(40)]
             for lang, syllables in (("en", ["the", "ing", "wh"]), ("de", ["sch", "ung", "ei"]))}
    texts = prose["en"] + prose["de"] + [prose["en"][3], prose["de"][5].upper(), "12345 67890", None, prose["en"][7]]
    documents(texts, ["en"] * 40 + ["de"] * 40 + ["en", "de", "en", "en", "en"]).write.parquet(str(tmp_path / "documents.parquet"))
    leak = " ".join(prose["en"][9].split()[10:40])
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(80)) - {9}
    assert all(r.offset + r.length <= 2048 for r in packed)
