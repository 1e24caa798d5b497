import zstandard

from lendwise.llm.language import fit_dictionaries, keep_identified_documents, letters_of, predict_language, sampled_pieces

from .rows import documents, invented, odd_texts


def _labelled(spark, seeds):
    rows = [(seed, invented(seed, 60, lang), lang) for seed in seeds for lang in ("en", "de")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_texts_get_their_language(spark):
    model = fit_dictionaries(_labelled(spark, range(40)))
    held_out = _labelled(spark, range(100, 150))
    found = held_out.select("lang", predict_language(held_out["text"], model).alias("p")).collect()
    assert sum(row["lang"] == row["p"]["lang"] for row in found) >= 0.98 * len(found)
    assert all(0 <= row["p"]["score"] <= 1 and not row["p"]["rejected"] for row in found)


def test_odd_texts(spark):
    model = fit_dictionaries(_labelled(spark, range(20)))
    odd = documents(spark, odd_texts())
    found = {text: p for text, p in odd.select("text", predict_language(odd["text"], model)).collect()}
    for text, prediction in found.items():
        wordless = not any(map(str.isalpha, text or ""))
        assert (prediction["lang"] == "und") == wordless and prediction["rejected"] >= wordless


def test_a_text_that_fits_no_language_is_rejected(spark):
    model = fit_dictionaries(_labelled(spark, range(20)))
    rows = spark.createDataFrame([("qxzj " * 2000,), (invented(99, 80),)], "text string")
    assert [p["rejected"] for (p,) in rows.select(predict_language(rows["text"], model)).collect()] == [True, False]


def test_nothing_to_learn_from(spark):
    unlabelled = documents(spark, odd_texts(), lang=None)
    found = unlabelled.select(predict_language(unlabelled["text"], fit_dictionaries(unlabelled)).alias("p")).collect()
    assert {row["p"]["lang"] for row in found} == {"und"}


def test_stage_keeps_columns_and_clean_documents(spark):
    rows = documents(spark, [(i, invented(i, 60)) for i in range(12)] + [(50, None), (51, "12 34")])
    kept = keep_identified_documents(spark, rows, "")
    assert kept.columns == rows.columns and {row["doc_id"] for row in kept.collect()} == set(range(12))


def test_stage_without_labels_keeps_everything(spark):
    for rows in (documents(spark, odd_texts(), lang=None), documents(spark, [])):
        assert keep_identified_documents(spark, rows, "").count() == rows.count()


def _plain_prediction(text, dictionaries):
    """Compress each block with each dictionary through zstandard's plain interface."""
    data, sizes = letters_of(text), []
    for raw in dictionaries.texts:
        packer = zstandard.ZstdCompressor(level=5, dict_data=zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT), write_content_size=False)
        sizes.append(sum(len(packer.compress(data[at : at + 4096])) for at in range(0, len(data), 4096)))
    best = min(range(len(sizes)), key=sizes.__getitem__)
    rest = min(size for i, size in enumerate(sizes) if i != best)
    return dictionaries.languages[best], (rest - sizes[best]) / rest


def test_prediction_equals_plain_compression(spark):
    model = fit_dictionaries(_labelled(spark, range(20)))
    texts = [invented(seed, words, lang) for seed, (words, lang) in enumerate([(5, "en"), (60, "de"), (3000, "en"), (40, "de")])]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, found in rows.select("text", predict_language(rows["text"], model)).collect():
        lang, score = _plain_prediction(text, model)
        assert found["lang"] == lang and abs(found["score"] - score) < 0.02


def test_letters_only():
    assert letters_of("Élan, 12 BIS!\n") == "élan bis".encode() and letters_of(None) == b""


def test_copies_are_combined_before_texts_are_ranked(spark):
    rows = spark.createDataFrame([(invented(i % 3, 60), "en") for i in range(30)] + [(invented(5, 60, "de"), "de")], "text string, lang string")
    found = sampled_pieces(rows, 2, 100)
    assert sorted(row["lang"] for row in found.collect()) == ["de", "en", "en"]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Window ") < plan.index("Aggregate ")  # a plan is printed from its last step down
