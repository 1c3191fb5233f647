"""The whole corpus pipeline on the small tables."""

import os

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, found string, overlap string, row string"


def test_stages_keep_columns_and_decisions(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    given = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    ids = [row.doc_id for row in result.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0.5 * given.count() < len(ids) < given.count()
    assert result.where("not decodes or n_tokens <> size(token_ids)").count() == 0


def documents(spark, texts, lang=None):
    rows = [(i, text, lang, "web", len(text or ""), "own", "own", "own") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_without_languages_all_texts_with_letters_stay(spark):
    given = documents(spark, ["some words", None, "", "12 %", "été"])
    kept = corpus_pipeline.identify_language(spark, given, "")
    assert kept.columns == given.columns and {row.doc_id for row in kept.collect()} == {0, 4}


def test_one_of_several_copies_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    given = documents(spark, [text, "quite another text of more than five words", text, text + " more", None])
    kept = corpus_pipeline.drop_near_duplicates(spark, given.unionByName(given.limit(1).selectExpr("cast(null as long) doc_id", "* except (doc_id)")), "")
    assert kept.columns == given.columns and {row.doc_id for row in kept.collect()} == {0, 1, 4}


def test_benchmark_passages_go_and_short_items_of_enough_words(spark, tmp_path):
    item = "which of these nine rivers is the longest one of all in the north"
    items = [(1, item), (2, "name the capital city of France"), (3, "yes")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    given = documents(spark, [f"so, {item}?", "Name the capital city of France!", "yes", "which of these nine", None])
    kept = corpus_pipeline.drop_contaminated(spark, given, str(tmp_path))
    assert kept.columns == given.columns and {row.doc_id for row in kept.collect()} == {2, 3, 4}


def test_masked_texts_hold_no_addresses(spark):
    kept = corpus_pipeline.mask_personal_data(spark, documents(spark, ["write to ann@mail.example now", None]), "").orderBy("doc_id").collect()
    assert [(row.text, row.n_chars, row.row) for row in kept] == [("write to [EMAIL] now", 20, "own"), ("", 0, "own")]
