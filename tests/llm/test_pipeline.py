import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from giftferry.llm import bpe
from giftferry.llm.tasks import stage
from tests.llm.support import documents, edited, random_text
from tests.support import make_df, read_rows, sample_dir, values

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_drops_targeted_documents_and_keeps_clean_ones(spark):
    data_dir = sample_dir("sf0.01")
    rng = random.Random(14)
    corpus = {
        doc["doc_id"]: (doc["text"], doc["lang"])
        for doc in read_rows(data_dir / "documents.parquet")
    }
    high_quality_ids = [
        row["doc_id"]
        for row in read_rows(data_dir / "labels.parquet")
        if row["quality"] == 1
    ]
    english_words = [
        word
        for doc_id in high_quality_ids
        if corpus[doc_id][1] == "en"
        for word in corpus[doc_id][0].split()
    ]
    benchmark_text = read_rows(data_dir / "benchmark.parquet")[0]["text"]

    def generate_text():
        starts = (rng.randrange(len(english_words)) for _ in range(40))
        return " ".join(
            word for start in starts for word in english_words[start : start + 8]
        )

    # Build synthetic documents for each stage to drop, plus clean documents to keep.
    original = generate_text()
    expected_drops = {
        "language_id": {
            5001: None,
            5002: "",
            5003: "12 34 !!",
            5004: "日本語のテキスト",
        },
        "quality_classifier": {
            5011: " | ".join(generate_text().split()),
            5012: "Thing " * 200,
        },
        "near_duplicates": {
            5021: original,
            5022: edited(rng, original, 3),
            None: original,
        },
        "decontamination": {
            5031: f"{generate_text()} {benchmark_text} {generate_text()}"
        },
    }
    clean_rows = [
        (5000, original),
        (5000, original),
        (5040, " ".join(generate_text() for _ in range(60))),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in corpus.items()] + clean_rows
    rows += [row for cases in expected_drops.values() for row in cases.items()]
    langs_df = make_df(
        spark,
        "doc_id long, lang string, quality int",
        [(n, lang, 7) for n, (_, lang) in corpus.items()],
    )
    docs = stage(documents(spark, rows).join(langs_df, "doc_id", "left"))

    for name, cases in expected_drops.items():
        assert set(cases) <= set(values(docs, "doc_id"))
        filtered_df = stage(STAGES[name](spark, docs, str(data_dir)))
        assert filtered_df.dtypes == docs.dtypes
        assert not set(cases) & set(values(filtered_df, "doc_id"))
        assert filtered_df.count() > 0.8 * docs.count()
        docs = filtered_df
    assert values(docs.filter("doc_id >= 5000"), "doc_id") == [5000, 5040]


def test_rows_are_filtered_by_text_regardless_of_ids_and_labels(spark):
    data_dir = sample_dir("sf0.001")
    rng = random.Random(15)
    text_a, text_b, text_c = (random_text(rng, 60) for _ in range(3))
    benchmark_text = read_rows(data_dir / "benchmark.parquet")[0]["text"]
    clean_rows = [
        (None, text_c),
        (-7, None),
        (-6, ""),
        *sorted([(-5, text_a), (-5, text_b)]),
    ]
    docs = documents(
        spark, [*clean_rows, (-5, text_a), (None, text_b), (-5, benchmark_text)]
    )
    docs = docs.withColumn("lang", F.lit(None).cast("string"))
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, str(data_dir)))
    assert values(docs, "doc_id", "text") == clean_rows
    tokenizer = bpe.load_tokenizer()
    encoded_df = corpus_pipeline.tokenize(spark, docs, str(data_dir))
    assert values(encoded_df, "token_ids") == sorted(
        tokenizer.encode(text or "").ids for _, text in clean_rows
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, name):
    docs = make_df(spark, "doc_id long, text string, lang string", [])
    assert STAGES[name](spark, docs, str(sample_dir("sf0.001"))).collect() == []


def test_full_pipeline_outputs_tokens_for_deduplicated_texts(spark):
    data_dir = sample_dir("sf0.001")
    tokenizer = bpe.load_tokenizer()
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_rows(data_dir / "documents.parquet")
    }
    rows = corpus_pipeline.run(spark, str(data_dir)).collect()
    assert (
        len(texts) / 2
        < len(rows)
        == len({texts[row.doc_id] for row in rows})
        < len(texts)
    )
    assert all(row.token_ids == tokenizer.encode(texts[row.doc_id]).ids for row in rows)
